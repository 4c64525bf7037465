"""Closed itemsets against brute force, in whole groups and in parts."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from cohortmine.operators import closed
from cohortmine.operators.itemsets import mine_itemsets
from cohortmine.plans import mining_jobs

SCHEMA = "site string, items array<int>"


def brute_force(baskets: list[list[int]], min_support: float) -> dict[tuple, int]:
    """Closed sets are the intersections of baskets; few baskets allow trying them all."""
    found, sets = {}, [frozenset(b) for b in baskets]
    intersections = set(sets)
    while True:
        more = {a & b for a in intersections for b in sets} - intersections
        if not more:
            break
        intersections |= more
    for items in intersections - {frozenset()}:
        count = sum(items <= b for b in sets)
        if count / len(sets) >= min_support:
            found[tuple(sorted(items))] = count
    return found


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[list[int]]]:
    rng = random.Random(4)
    many = [sorted({1000, *rng.sample(range(90), rng.randrange(1, 8))}) for _ in range(60)]
    skewed = [sorted({i for i in range(12) if rng.random() < 0.9 - 0.06 * i}) for _ in range(80)]
    return {"many": many, "skewed": skewed, "copies": skewed[:3] * 9, "one": [[3, 5, 8]], None: [[1, 2], [2, 3]], "empty": [[], []]}


@pytest.mark.parametrize("part_baskets,task_sets", [(200_000, 1_000), (7, 3)])
@pytest.mark.parametrize("min_support", [0.0, 0.3, 1.0])
def test_matches_brute_force(spark, many_partitions, monkeypatch, groups, part_baskets, task_sets, min_support):
    monkeypatch.setattr(closed, "PART_BASKETS", part_baskets)
    monkeypatch.setattr(closed, "TASK_SETS", task_sets)
    tx = spark.createDataFrame([(site, items) for site, own in groups.items() for items in own], SCHEMA)
    rows = closed.closed_itemsets(tx, min_support, keys=("site",)).collect()
    assert len({(r.site, tuple(r.itemset)) for r in rows}) == len(rows)
    for site, own in groups.items():
        found = {tuple(r.itemset): r.support_count for r in rows if r.site == site}
        assert found == brute_force(own, min_support)
    assert all(r.size == len(r.itemset) and r.support == r.support_count / len(groups[r.site]) for r in rows)


def test_without_groups_and_without_rows(spark, groups):
    tx = spark.createDataFrame([(None, items) for items in groups["skewed"]], SCHEMA)
    found = closed.closed_itemsets(tx, 0.3)
    assert found.columns == ["itemset", "size", "support_count", "support"]
    assert {tuple(r.itemset): r.support_count for r in found.collect()} == brute_force(groups["skewed"], 0.3)
    assert closed.closed_itemsets(spark.createDataFrame([], SCHEMA), 0.3, keys=("site",)).collect() == []


def test_summarises_the_frequent_gene_sets_of_each_diagnosis(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = mining_jobs.disease_closed_itemsets(spark, data_dir).collect()
    pairs = mine_itemsets(mining_jobs._disease_transactions(spark, data_dir), 0.3, 2, keys=("disease",)).itemsets
    highest: dict[tuple, int] = {}
    for row in rows:
        for size in (1, 2):
            for part in combinations(row.itemset, size):
                key = (row.disease, part)
                highest[key] = max(highest.get(key, 0), row.support_count)
    assert highest == {(r.disease, tuple(r.itemset)): r.support_count for r in pairs.collect()}
