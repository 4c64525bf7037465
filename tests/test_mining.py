"""Miner, candidate generation, support counting, reports and rules on hand-worked baskets."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cohortmine.operators.baskets import basket_stats, item_combinations, pair_counts, transactions
from cohortmine.operators.itemsets import extend_itemsets, itemset_support, mine_itemsets
from cohortmine.operators.reports import itemsets_by_support, level_summary
from cohortmine.operators.rules import association_rules

EIGHT = [[1, 2, 3], [1, 2, 3], [1, 2], [1, 3], [1], [1], [2, 3], [4]]


def baskets_df(spark, rows):
    data = [(i + 1, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "basket_id bigint, items array<int>")


def as_dict(df, key="itemset", value="support_count"):
    return {tuple(r[key]): r[value] for r in df.collect()}


def test_frequent_itemsets_hand_worked(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    got = as_dict(mine_itemsets(tx, 0.25, 10).itemsets)
    assert got == {(1,): 6, (2,): 4, (3,): 4, (1, 2): 3, (1, 3): 3, (2, 3): 3, (1, 2, 3): 2}


def test_strict_variant_drops_sets_at_exactly_the_threshold(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    got = as_dict(mine_itemsets(tx, 0.25, 11, strict_above_one=True).itemsets)
    assert (1, 2, 3) not in got
    assert got[(1, 2)] == 3 and got[(1,)] == 6


def test_support_boundary_compares_the_exact_ratio(spark):
    rows = [[1, 2]] * 7 + [[2]] * 93
    tx = transactions(baskets_df(spark, rows))
    assert mine_itemsets(tx, 0.07, 10).itemsets.count() == 3
    assert mine_itemsets(tx, 0.07, 10, strict_above_one=True).itemsets.count() == 2


def test_size_cap_and_empty_input(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    assert mine_itemsets(tx, 0.25, 1).itemsets.count() == 3
    assert mine_itemsets(tx, 0.25, 0).itemsets.count() == 0
    empty = transactions(baskets_df(spark, []))
    assert mine_itemsets(empty, 0.3, 10).itemsets.count() == 0


def test_support_outside_unit_interval_is_rejected(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    for bad in (-0.1, 1.5):
        with pytest.raises(ValueError):
            mine_itemsets(tx, bad, 3)


def test_odd_baskets_null_items_repeats_and_empty(spark):
    rows = [(1, [3, 1, 1, None]), (2, None), (3, []), (4, [1, 3]), (5, [None])]
    df = spark.createDataFrame(rows, "basket_id bigint, items array<int>")
    tx = transactions(df)
    # basket 2 is ignored; 1, 3, 4 and 5 are transactions (N = 4)
    got = {tuple(r.itemset): (r.support_count, r.support) for r in mine_itemsets(tx, 0.5, 10).itemsets.collect()}
    assert got == {(1,): (2, 0.5), (3,): (2, 0.5), (1, 3): (2, 0.5)}
    stats = basket_stats(df).first()
    assert (stats.n_baskets, stats.id_range, stats.n_distinct_items) == (4, 4, 2)


def test_item_combinations_and_pairs(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    assert as_dict(item_combinations(tx, 2), value="n_baskets") == {(1, 2): 3, (1, 3): 3, (2, 3): 3}
    pairs = {(r.item_a, r.item_b): r.n_baskets for r in pair_counts(tx).collect()}
    assert pairs == {(1, 2): 3, (1, 3): 3, (2, 3): 3}


def test_itemset_support_counts_zero_too(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    queries = spark.createDataFrame([([1, 2],), ([1, 4],), ([4],)], "itemset array<int>")
    assert as_dict(itemset_support(tx, queries)) == {(1, 2): 3, (1, 4): 0, (4,): 1}


def test_candidate_generation_with_and_without_pruning(spark):
    pairs = spark.createDataFrame([([1, 2],), ([1, 3],), ([2, 3],), ([2, 4],)], "itemset array<int>")
    pruned = {tuple(r.itemset) for r in extend_itemsets(pairs, prune=True).collect()}
    unpruned = {tuple(r.itemset) for r in extend_itemsets(pairs, prune=False).collect()}
    assert pruned == {(1, 2, 3)}
    assert unpruned == {(1, 2, 3), (1, 2, 4), (2, 3, 4)}


def test_report_by_support(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    report = itemsets_by_support(mine_itemsets(tx, 0.25, 10).itemsets)
    got = {r.support_count: r["items"] for r in report.collect()}
    assert got == {6: [1], 4: [2, 3], 3: [1, 2, 1, 3, 2, 3], 2: [1, 2, 3]}


def test_level_summary(spark):
    mined = mine_itemsets(transactions(baskets_df(spark, EIGHT)), 0.25, 10)
    rows = {r.size: (r.n_itemsets, r.n_baskets, r.rounded_threshold) for r in level_summary(mined.itemsets, mined.n_transactions, 0.25).collect()}
    assert rows == {1: (3, 8, 2), 2: (3, 8, 2), 3: (1, 8, 2), None: (7, 8, 2)}


def _rules(spark, conf):
    itemsets = mine_itemsets(transactions(baskets_df(spark, EIGHT)), 0.25, 10).itemsets
    return {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in association_rules(itemsets, conf).collect()}


def test_rules_use_the_whole_itemset_count(spark):
    rules = _rules(spark, 0.5)
    assert len(rules) == 7
    assert rules[((2,), (1,))] == pytest.approx(0.75)
    assert rules[((1, 2), (3,))] == pytest.approx(2 / 3)
    more = _rules(spark, 0.4)
    assert len(more) == 11
    # confidence of 2 -> {1, 3} is count({1,2,3}) / count({2}) = 2 / 4
    assert more[((2,), (1, 3))] == pytest.approx(0.5)


def brute_force(baskets, min_support, max_size):
    n = len(baskets)
    counts = {}
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, min(max_size, len(items)) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {s: c for s, c in counts.items() if n and c / n >= min_support}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_miner_equals_brute_force_on_random_baskets(spark, seed):
    rng = random.Random(seed)
    rows = [[rng.choice(range(8)) for _ in range(rng.randint(0, 6))] for _ in range(60)]
    tx = transactions(baskets_df(spark, rows))
    for support in (0.05, 0.2, 0.4):
        got = as_dict(mine_itemsets(tx, support, 4).itemsets)
        assert got == brute_force(rows, support, 4)


def test_miner_equals_fpgrowth_without_size_cap(spark):
    from pyspark.ml.fpm import FPGrowth

    rng = random.Random(7)
    rows = [sorted({rng.choice(range(10)) for _ in range(rng.randint(1, 7))}) for _ in range(100)]
    df = baskets_df(spark, rows)
    ours = as_dict(mine_itemsets(transactions(df), 0.1, None).itemsets)
    n = len(rows)
    smallest = next(c for c in range(1, n + 1) if c / n >= 0.1)
    fp = FPGrowth(itemsCol="items", minSupport=(smallest - 0.5) / n).fit(df)
    theirs = {tuple(sorted(r["items"])): r["freq"] for r in fp.freqItemsets.collect() if r["freq"] / n >= 0.1}
    assert ours == theirs


def test_grouped_mining_matches_separate_runs(spark):
    rows = [("a", [1, 2]), ("a", [1]), ("b", [2, 3]), ("b", [2, 3]), ("b", [3])]
    df = spark.createDataFrame(rows, "g string, items array<int>")
    grouped = mine_itemsets(df, 0.5, 3, keys=("g",)).itemsets
    for g in ("a", "b"):
        alone = as_dict(mine_itemsets(df.where(F.col("g") == g).select("items"), 0.5, 3).itemsets)
        assert as_dict(grouped.where(F.col("g") == g)) == alone


def test_rule_lift_and_leverage(spark):
    from cohortmine.operators.rules import rules_with_lift

    mined = mine_itemsets(transactions(baskets_df(spark, EIGHT)), 0.25, 10)
    rules = rules_with_lift(association_rules(mined.itemsets, 0.5), mined.itemsets, mined.n_transactions)
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.lift, r.leverage) for r in rules.collect()}
    # 2 -> 1: confidence 3/4, support(1) = 6/8, so lift 1; leverage 3/8 - (4/8)(6/8) = 0
    assert got[((2,), (1,))] == pytest.approx((1.0, 0.0))
    # 2 -> 3: confidence 3/4, support(3) = 4/8, lift 1.5; leverage 3/8 - (4/8)(4/8) = 1/8
    assert got[((2,), (3,))] == pytest.approx((1.5, 0.125))


def test_rule_expansion_bound_raises_instead_of_truncating(spark):
    itemsets = mine_itemsets(transactions(baskets_df(spark, EIGHT)), 0.25, 10).itemsets
    # three pairs give 2 splits each and the triple 6: 12 candidates
    with pytest.raises(ValueError):
        association_rules(itemsets, 0.5, max_candidates=11)
    assert len(association_rules(itemsets, 0.5, max_candidates=12).collect()) == 7


def test_pair_counts_split_long_baskets_count_in_full(spark):
    rng = random.Random(11)
    rows = [sorted({rng.randrange(40) for _ in range(rng.randint(0, 30))}) for _ in range(30)]
    rows.append(list(range(40)))
    tx = transactions(baskets_df(spark, rows))
    expected = brute_force(rows, 0.0, 2)
    for chunk in (3, 7, 1000):
        got = {(r.item_a, r.item_b): r.n_baskets for r in pair_counts(tx, chunk=chunk).collect()}
        assert got == {k: v for k, v in expected.items() if len(k) == 2}


def test_itemset_bound_raises_instead_of_truncating(spark):
    tx = transactions(baskets_df(spark, EIGHT))
    with pytest.raises(ValueError):
        mine_itemsets(tx, 0.25, 10, max_itemsets=6)
    assert mine_itemsets(tx, 0.25, 10, max_itemsets=7).itemsets.count() == 7
