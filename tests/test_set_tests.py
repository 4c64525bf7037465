"""Tests of itemsets against exact chances and against all ways to shuffle a small group."""

from __future__ import annotations

import os
import random
from itertools import combinations
from math import comb

import numpy as np
import pytest

from cohortmine.operators import set_tests
from cohortmine.plans import analysis_jobs


def tail(n_all: int, n_group: int, n_drawn: int, k: int) -> float:
    ways = sum(comb(n_group, i) * comb(n_all - n_group, n_drawn - i) for i in range(max(0, k), min(n_group, n_drawn) + 1))
    return ways / comb(n_all, n_drawn)


@pytest.mark.parametrize("n_all,n_group,n_drawn", [(10, 4, 5), (10, 10, 3), (10, 0, 3), (7, 5, 7), (900, 300, 450), (5000, 2500, 2500)])
def test_upper_tail(n_all, n_group, n_drawn):
    k = np.arange(max(0, n_drawn - n_all + n_group), min(n_drawn, n_group) + 1)[:: max(1, n_drawn // 40)]
    exact = [tail(n_all, n_group, n_drawn, int(i)) for i in k]
    expected = [p if p >= 1e-300 else 0.0 for p in exact]
    assert set_tests.upper_tail(n_all, n_group, n_drawn, k) == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize("limits", [{}, {"PART_BASKETS": 5, "BLOCK_SHUFFLES": 700, "CHUNK_SETS": 9, "SUMMED_SETS": 4, "PRODUCT_BASKETS": 2}])
def test_all_shuffles_of_a_small_group(spark, many_partitions, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(set_tests, name, value)
    rng = random.Random(8)
    n_all, n_group = 13, 5
    baskets = [sorted({i for i in range(6) if rng.random() < 0.5} | ({0, 1} if p < n_group else {5})) for p in range(n_all)]
    table = spark.createDataFrame([(b, p < n_group) for p, b in enumerate(baskets)], "items array<int>, own boolean")
    found = {tuple(r.itemset): r for r in set_tests.group_itemsets(table, 0.3, 3, 4000).collect()}

    held = {s: [p for p, b in enumerate(baskets) if set(s) <= set(b)] for n in (1, 2, 3) for s in combinations(range(6), n)}
    held = {s: own for s, own in held.items() if len(own) >= 0.3 * n_all}
    chance = {(len(own), k): tail(n_all, n_group, len(own), k) for own in held.values() for k in range(n_group + 1)}
    least = [min(chance[len(own), len(group.intersection(own))] for own in held.values()) for group in map(set, combinations(range(n_all), n_group))]
    assert found.keys() == held.keys()
    for itemset, own in held.items():
        row, n = found[itemset], sum(p < n_group for p in own)
        assert (row.n_group, row.n_other) == (n, len(own) - n)
        assert row.p_value == pytest.approx(chance[len(own), n], rel=1e-9)
        assert row.adjusted_p == pytest.approx(np.mean(np.array(least) <= row.p_value * (1 + 1e-9)), abs=0.035)
    assert set_tests.group_itemsets(table.limit(0)).count() == 0


@pytest.mark.parametrize("part_baskets", [100_000, 11])
def test_holders_are_counted_from_bits(spark, many_partitions, monkeypatch, part_baskets):
    monkeypatch.setattr(set_tests, "PART_BASKETS", part_baskets)
    rng = random.Random(3)
    baskets = [(sorted(i for i in "abcdefg" if rng.random() < 0.6), rng.random() < 0.4) for _ in range(45)]
    baskets += baskets[:7] + [([], True)]
    table = spark.createDataFrame(baskets, "items array<string>, in_group boolean")
    n_parts = -(-len(baskets) // part_baskets)
    found = set_tests.held_itemsets(set_tests.deal_baskets(table, len(baskets)), len(baskets), n_parts, 0.2, 3).collect()
    expected = {}
    for items in (s for n in (1, 2, 3) for s in combinations("abcdefg", n)):
        own = [in_group for basket, in_group in baskets if set(items) <= set(basket)]
        if len(own) >= 0.2 * len(baskets):
            expected[items] = (len(own), sum(own))
    assert {tuple(r.itemset): (r.support_count, r.n_group) for r in found} == expected


def test_cancer_gene_sets(spark, data_root):
    found = analysis_jobs.cancer_gene_set_tests(spark, os.path.join(data_root, "sf0.01"))
    assert found.columns == ["itemset", "n_cohort", "n_other", "p_value", "adjusted_p"]
    rows = sorted(found.collect(), key=lambda r: r.p_value)
    assert len(rows) > 200 and all(r.p_value <= r.adjusted_p + 0.03 for r in rows)
    assert all(a.adjusted_p <= b.adjusted_p for a, b in zip(rows, rows[1:]))
