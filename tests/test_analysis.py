"""Markers, modules, suggestions and rule trends against reference SQL and brute force."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from itertools import combinations
from statistics import NormalDist

import pytest

from cohortmine import session
from cohortmine.operators import applied_rules as A
from cohortmine.operators import measurements
from cohortmine.operators.itemsets import mine_itemsets
from cohortmine.operators.measurements import check_measurements, latest_values
from cohortmine.operators.modules import item_modules
from cohortmine.operators.quality import repeated_measurements
from cohortmine.operators.rules import association_rules
from cohortmine.plans import analysis_jobs as J
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (J.analysis_ready_expression, J.ANALYSIS_READY_EXPRESSION_SQL),
        (J.drug_response_markers, J.DRUG_RESPONSE_MARKERS_SQL),
    ],
)
def test_matches_reference_sql(spark, data_root, dataset, job, sql):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, sql))


def test_differential_expression(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = J.differential_expression(spark, data_dir)
    assert_same_rows(spark_rows(found.drop("significant")), duckdb_rows(data_dir, J.DIFFERENTIAL_EXPRESSION_SQL))
    rows = found.collect()
    p = {r.gene_id: 2 * NormalDist().cdf(-abs(r.z)) for r in rows}
    ranked = sorted(p, key=p.get)
    passed = max((k for k, g in enumerate(ranked, 1) if p[g] <= 0.05 * k / len(ranked)), default=0)
    assert {r.gene_id for r in rows if r.significant} == set(ranked[:passed])


def test_quarantine_keeps_rows_and_reasons(spark, scratch):
    root, t = f"{scratch}/checked", datetime(2020, 1, 1)
    rows = [("p1 ", "007", 1.0), ("p1", "7", 3.0), ("px", "99", None), ("p1", "99", None), ("p1", "7", None), ("p1", "7", float("nan"))]
    rows = [(*r, t, t) for r in rows]
    columns = "patient_id string, gene_id string, expression_value double, measured_at timestamp_ntz, received_at timestamp_ntz"
    spark.createDataFrame(rows, columns).write.parquet(f"{root}/expression.parquet")
    spark.createDataFrame([("p1",)], "patient_id string").write.parquet(f"{root}/patients.parquet")
    spark.createDataFrame([(7,)], "gene_id int").write.parquet(f"{root}/genes.parquet")
    (row,) = J.analysis_ready_expression(spark, root, f"{root}/out").collect()
    assert (row.patient_id, row.gene_id, row.n_values, row.expression_value) == ("p1", 7, 2, 2.0)
    bad = spark.read.parquet(f"{root}/out/quarantine").collect()
    assert sorted((r.patient_id, r.gene_id, r.reason) for r in bad) == [
        ("p1", "7", "no_value"), ("p1", "7", "no_value"), ("p1", "99", "unknown_gene"), ("px", "99", "unknown_patient"),
    ]


def test_item_modules(spark):
    # 1-2 and 2-3 overlap by half or more, 4 stands alone.
    baskets = [[1, 2], [1, 2, 3], [2, 3], [4], []]
    tx = spark.createDataFrame([(b,) for b in baskets], "items array<int>")
    assert sorted(tuple(r) for r in item_modules(tx).collect()) == [(1, 1, 3, 1, 2), (2, 1, 3, 2, 3), (3, 1, 3, 1, 2), (4, 4, 1, 0, 1)]


def _rules(baskets: list[set], support: float = 0.3, confidence: float = 0.5) -> dict:
    """Rules by brute force: confidence by antecedent and consequent."""
    items = sorted(set().union(*baskets)) if baskets else []
    sets = [frozenset(c) for k in range(1, len(items) + 1) for c in combinations(items, k)]
    count = {s: sum(s <= b for b in baskets) for s in sets}
    return {
        (a, s - a): count[s] / count[a]
        for s in sets
        if count[s] and count[s] / len(baskets) >= support
        for a in sets
        if a < s and count[s] / count[a] > confidence
    }


@pytest.fixture(scope="module")
def timed():
    """Baskets of five items whose habits change, with many equal times."""
    draw = random.Random(7)
    start = datetime(2021, 3, 1, 23, 59, 58)
    baskets = [(k, start + timedelta(seconds=k // 7), {i for i in range(5) if draw.random() < (0.8 if i < k // 30 + 2 else 0.3)}) for k in range(90)]
    return baskets


def test_recommendations(spark, timed):
    tx = spark.createDataFrame([(k, sorted(b)) for k, _, b in timed], "basket_id long, items array<int>")
    itemsets = mine_itemsets(tx.select("items")).itemsets
    found = A.recommendations(tx, itemsets, association_rules(itemsets)).collect()
    rules = _rules([b for *_, b in timed])
    expected = {}
    for k, _, basket in timed:
        for (a, c), confidence in rules.items():
            for item in c - basket if a <= basket else ():
                best, n = expected.get((k, item), (0, 0))
                expected[k, item] = (max(best, confidence), n + 1)
    assert expected and {(r.basket_id, r.item): (r.confidence, r.n_rules) for r in found} == expected


def test_rule_stability(spark, timed):
    times = sorted(t for _, t, _ in timed)
    cut = times[(len(times) + 1) // 2 - 1]
    halves = [[b for _, t, b in timed if (t <= cut) == early] for early in (True, False)]
    early, late = (_rules(h) for h in halves)

    def share(half, a, c):
        holding = [b for b in half if a <= b]
        return sum(c <= b for b in holding) / len(holding) if holding else None

    expected = {
        (tuple(sorted(a)), tuple(sorted(c))): ((a, c) in early, (a, c) in late, *(share(h, a, c) for h in halves))
        for a, c in early.keys() | late.keys()
    }
    tx = spark.createDataFrame([(t, sorted(b)) for _, t, b in timed], "at timestamp_ntz, items array<int>")
    found = A.rule_stability(tx, "at").collect()
    assert len(found) == len(expected)
    assert {(tuple(r.antecedent), tuple(r.consequent)): (r.in_early, r.in_late, r.early_confidence, r.late_confidence) for r in found} == expected
    assert A.rule_stability(tx.limit(0), "at").count() == 0


def test_marker_itemsets(spark, scratch):
    root = f"{scratch}/markers"
    strong = [("c1", "1"), ("c1", "2"), ("c2", "1"), ("o1", "1"), ("o2", "3"), ("stranger", "2")]
    spark.createDataFrame([(*s, 2e6) for s in strong], "patient_id string, gene_id string, expression_value double").write.parquet(f"{root}/expression.parquet")
    patients = [("c1", "leukemia"), ("c2", "lymphoma"), ("o1", None), ("o2", ""), ("o3", "asthma")]
    spark.createDataFrame(patients, "patient_id string, diseases string").write.parquet(f"{root}/patients.parquet")
    found = {tuple(r.itemset): tuple(r)[1:] for r in J.cancer_marker_itemsets(spark, root).collect()}
    assert found == {(1,): (2, 1.0, 1, 0.5, 2.0), (2,): (1, 0.5, 0, 0.0, None), (1, 2): (1, 0.5, 0, 0.0, None)}


def _measurements(spark, n_patients: int):
    rows = [(f" p{p}", f"{g}", float(p * g), datetime(2024, 1, day), datetime(2024, 2, 1)) for p in range(n_patients) for g in (1, 2) for day in (1, 2)]
    return spark.createDataFrame(rows, "patient_id string, gene_id string, expression_value double, measured_at timestamp, received_at timestamp")


def test_latest_values_shuffle_once_into_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 15)
    expression = _measurements(spark, 50)
    patients = spark.createDataFrame([(f"p{p}",) for p in range(49)], "patient_id string")
    genes = spark.createDataFrame([(1,), (2,)], "gene_id int")
    found = latest_values(check_measurements(expression, patients, genes))
    assert found.rdd.getNumPartitions() == max(14, spark.sparkContext.defaultParallelism)
    assert {(r.patient_id, r.gene_id, r.n_values, r.expression_value) for r in found.collect()} == {
        (f"p{p}", g, 1, float(p * g)) for p in range(49) for g in (1, 2)
    }


def test_repeated_measurements_shuffle_once_into_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 15)
    found = repeated_measurements(_measurements(spark, 50))
    assert found.rdd.getNumPartitions() == max(14, spark.sparkContext.defaultParallelism)
    assert found.count() == 100 and all((r.n_rows, r.n_runs) == (2, 2) for r in found.collect())


def test_latest_values_sort_rows_once(spark):
    t = [datetime(2024, 1, day) for day in (1, 2, 3)]
    rows = [(1, -0.0, t[1], t[1]), (1, 0.0, t[1], t[1]), (1, 9.0, t[1], t[1]), (1, 9.0, t[1], t[2]), (1, 5.0, t[0], t[2]), (2, 4.0, t[1], t[2]), (2, 1.0, t[1], t[2])]
    columns = "patient string, gene int, expression_value double, measured_at timestamp, received_at timestamp, reason string"
    found = latest_values(spark.createDataFrame([("p", *r, None) for r in rows], columns))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert sorted((r.gene_id, r.measured_at, r.n_values, r.expression_value) for r in found.collect()) == [(1, t[1], 3, 9.0), (2, t[1], 2, 2.5)]


def test_differential_expression_ranks_in_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 15)
    stored = []
    monkeypatch.setattr(measurements, "materialize", lambda df: stored.append(session.materialize(df)) or stored[-1])
    values = [(f"p{p}", g, float(p * 7 % 300 // g)) for p in range(300) for g in (1, 2)]
    cohort = spark.createDataFrame([(f"p{p}",) for p in range(0, 300, 3)], "patient_id string")
    found = measurements.differential_expression(spark.createDataFrame(values, "patient_id string, gene_id int, expression_value double"), cohort)
    for r in found.collect():
        a, b = ([v for p, g, v in values if g == r.gene_id and (int(p[1:]) % 3 == 0) == inside] for inside in (True, False))
        assert r.superiority == pytest.approx(sum((x > y) + (x == y) / 2 for x in a for y in b) / len(a) / len(b))
    assert max(r["count"] for r in stored[0].groupBy("chunk").count().collect()) <= 2 * 15
    assert max(r["sum(n_distinct)"] for r in stored[0].groupBy("chunk").sum("n_distinct").collect()) <= 2 * 15


def test_differential_expression_shuffles_values_once(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return session.materialize(df)

    monkeypatch.setattr(measurements, "materialize", noted)
    infinite = float("inf")
    # One value that most patients share, a repeated row, a gene of one value, one of a single group and a missing id.
    rows = [(f"p{p}", 1, 0.0 if p % 5 else float(p)) for p in range(40)] + [("p0", 1, infinite), ("p1", 1, -infinite), ("p2", 1, 0.0), ("p2", 1, 0.0)]
    rows += [(f"p{p}", 2, 7.0) for p in range(6)] + [("p0", 3, 1.0), ("p1", None, 1.0), (None, 1, 3.0)]
    values = spark.createDataFrame(rows, "patient_id string, gene_id int, expression_value double")
    cohort = spark.createDataFrame([(f"p{p}",) for p in range(0, 40, 3)] * 2, "patient_id string")
    found = {r.gene_id: r for r in measurements.differential_expression(values, cohort).collect()}
    assert plans[0].count("Exchange") == 1 and "Exchange rangepartitioning" in plans[0]
    assert found.keys() == {1, 2} and (found[2].superiority, found[2].z) == (0.5, 0.0)
    a, b = ([v for p, g, v in rows if g == 1 and (p is not None and int(p[1:]) % 3 == 0) == inside] for inside in (True, False))
    assert (found[1].n_cohort, found[1].n_other) == (len(a), len(b))
    assert found[1].superiority == pytest.approx(sum((x > y) + (x == y) / 2 for x in a for y in b) / len(a) / len(b))
