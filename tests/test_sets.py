"""Gene sets of the highest total and similar patients against brute force."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from cohortmine.operators import heavy_sets
from cohortmine.plans import analysis_jobs, cohort_jobs
from cohortmine.session import materialize


def heaviest(holdings: dict[str, dict[int, float]], k: int, max_size: int) -> dict[tuple, tuple[int, float]]:
    totals: dict[tuple, tuple[int, float]] = {}
    for own in holdings.values():
        for size in range(1, max_size + 1):
            for items in combinations(sorted(own), size):
                n, total = totals.get(items, (0, 0.0))
                totals[items] = (n + 1, total + sum(own[i] for i in items))
    least = sorted((total for _, total in totals.values()), reverse=True)[:k][-1]
    return {s: v for s, v in totals.items() if v[1] >= least}


@pytest.mark.parametrize("limits", [{}, {"PART_SUBJECTS": 9, "TASK_SETS": 4}, {"PART_SUBJECTS": 9, "TASK_SETS": 4, "SENT_SETS": 0}, {"FEW_SUBJECTS": 0, "CHUNK_ROWS": 5}])
@pytest.mark.parametrize("k,max_size,step", [(12, 4, 0.01), (7, 10, 5.0)])
def test_heaviest_sets_match_brute_force(spark, many_partitions, monkeypatch, limits, k, max_size, step):
    for name, value in limits.items():
        monkeypatch.setattr(heavy_sets, name, value)
    rng = random.Random(k)
    # Few subjects with many items, so that large sets of few subjects compete; coarse values tie.
    holdings = {
        f"p{p}": {i: step * rng.randrange(1, 1 + int(20 / step)) for i in rng.sample(range(14), rng.randrange(5, 12))} for p in range(25)
    }
    rows = [(p, i, v) for p, own in holdings.items() for i, v in own.items()]
    rows += [("p0", 99, None), ("p0", 98, float("nan")), ("p1", 97, float("inf")), ("p2", 96, -1.0), (None, 1, 9.0)]
    table = spark.createDataFrame(rows, "who string, what int, worth double")
    found = heavy_sets.heaviest_itemsets(table, k, max_size).collect()
    expected = heaviest(holdings, k, max_size)
    assert {tuple(r.itemset): r.n_subjects for r in found} == {s: n for s, (n, _) in expected.items()}
    whole = sum(sum(own.values()) for own in holdings.values())
    for row in found:
        total = expected[tuple(row.itemset)][1]
        assert (row.size, row.total, row.share) == (len(row.itemset), pytest.approx(total), pytest.approx(total / whole))


def test_fewer_sets_than_asked_for(spark):
    table = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 1.0)], "who string, what int, worth double")
    assert {tuple(r.itemset) for r in heavy_sets.heaviest_itemsets(table).collect()} == {(1,), (2,), (1, 2)}
    assert heavy_sets.heaviest_itemsets(table.limit(0)).collect() == []


def test_set_search_does_not_shuffle_subjects(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(heavy_sets, "materialize", noted)
    monkeypatch.setattr(heavy_sets, "PART_SUBJECTS", 2)
    monkeypatch.setattr(heavy_sets, "TASK_SETS", 1)
    table = spark.createDataFrame([(p, i, 1.0 + i) for p in "abcde" for i in range(3)], "who string, what int, worth double")
    found = heavy_sets.heaviest_itemsets(table, 3).collect()
    assert {tuple(r.itemset): (r.n_subjects, r.total) for r in found} == {(0, 1, 2): (5, 30.0), (1, 2): (5, 25.0), (0, 2): (5, 20.0)}
    reads = [plan.split("MapInArrow")[1] for plan in plans if "MapInArrow" in plan]
    assert reads and not any("Exchange" in read for read in reads)


def test_top_expression_counts_whole_sets(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    baskets = [set(r.genes) for r in cohort_jobs.patient_gene_baskets(spark, data_dir).collect()]
    found = analysis_jobs.top_expression_gene_sets(spark, data_dir).collect()
    assert len(found) >= 100 and all(0 < r.share <= 1 for r in found)
    # Valid values are a part of all strong ones, so a set has no more patients than in the baskets.
    assert all(r.n_patients <= sum(set(r.itemset) <= b for b in baskets) for r in found)


def similar(sets: dict[str, list[int]], threshold: float) -> dict[tuple[str, str], tuple[int, float]]:
    out = {}
    for a, b in combinations(sorted(sets), 2):
        shared, union = set(sets[a]) & set(sets[b]), set(sets[a]) | set(sets[b])
        if union and len(shared) / len(union) >= threshold:
            out[a, b] = (len(shared), len(shared) / len(union))
    return out


def test_similar_patients_of_the_study(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    baskets = {r.patient_id: r.genes for r in cohort_jobs.patient_gene_baskets(spark, data_dir).collect()}
    diseases: dict[str, set] = {}
    for row in cohort_jobs.cancer_diagnoses(spark, data_dir).collect():
        diseases.setdefault(row.patient_id, set()).add(row.disease)
    found = analysis_jobs.similar_patients(spark, data_dir).collect()
    assert {(r.patient_a, r.patient_b): (r.n_shared, r.similarity) for r in found} == similar(baskets, 0.3)
    assert all(r.same_diagnosis == bool(diseases[r.patient_a] & diseases[r.patient_b]) for r in found)
