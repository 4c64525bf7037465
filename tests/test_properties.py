"""Properties of the miner on the basket table: closure, containment, recount, partitioning."""

from __future__ import annotations

import itertools
import os

import pytest

from cohortmine.operators.baskets import transactions
from cohortmine.operators.itemsets import itemset_support, mine_itemsets
from cohortmine.sources.tables import load_table


@pytest.fixture(scope="module")
def tx(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    return transactions(load_table(spark, path, "baskets"))


def counts(df):
    return {tuple(r.itemset): r.support_count for r in df.collect()}


def test_every_subset_of_a_frequent_set_is_frequent_with_at_least_its_count(tx):
    got = counts(mine_itemsets(tx, 0.1, 4).itemsets)
    assert any(len(s) >= 3 for s in got)
    for itemset, count in got.items():
        for k in range(1, len(itemset)):
            for subset in itertools.combinations(itemset, k):
                assert got[subset] >= count


def test_strict_variant_is_contained_in_the_inclusive_one(tx):
    inclusive = counts(mine_itemsets(tx, 0.1, 4).itemsets)
    strict = counts(mine_itemsets(tx, 0.1, 4, strict_above_one=True).itemsets)
    assert strict.items() <= inclusive.items()


def test_containment_support_recounts_the_miner(tx):
    mined = mine_itemsets(tx, 0.1, 4).itemsets
    assert counts(itemset_support(tx, mined.select("itemset"))) == counts(mined)


def test_result_does_not_depend_on_partitioning(tx):
    base = counts(mine_itemsets(tx, 0.1, 3).itemsets)
    for n in (1, 5, 13):
        assert counts(mine_itemsets(tx.repartition(n), 0.1, 3).itemsets) == base
