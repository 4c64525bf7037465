"""Approximate jobs meet their stated error bounds against exact computations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortmine.operators.baskets import transactions
from cohortmine.operators.itemsets import mine_itemsets
from cohortmine.operators.sampling import required_sample_size, sampled_frequent_itemsets
from cohortmine.plans import cohort_jobs, model_jobs, quality_jobs
from cohortmine.sources.tables import load_table


def _dir(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sketch_carrier_counts_within_five_percent(spark, data_root, dataset):
    d = _dir(data_root, dataset)
    est = cohort_jobs.approx_carrier_counts(spark, d)
    exact = cohort_jobs.disease_gene_carrier_share(spark, d).select("disease", "gene_id", "n_carriers")
    joined = exact.join(est, ["disease", "gene_id"], "full_outer").collect()
    assert all(r.n_carriers is not None and r.n_carriers_est is not None for r in joined)
    good = sum(abs(r.n_carriers_est - r.n_carriers) <= 0.05 * r.n_carriers for r in joined)
    assert good >= 0.99 * len(joined)
    assert min(r.n_carriers_est for r in joined) >= 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, dataset):
    d = _dir(data_root, dataset)
    q = {r.gene_id: r for r in quality_jobs.expression_value_quantiles(spark, d).collect()}
    expression = load_table(spark, d, "expression")
    values = (
        expression.where(F.col("expression_value").isNotNull() & ~F.isnan("expression_value"))
        .groupBy("gene_id")
        .agg(F.sort_array(F.collect_list("expression_value")).alias("v"))
        .collect()
    )
    assert len(values) == len(q)
    for row in values:
        got = q[row.gene_id]
        n = len(row.v)
        assert got.n_values == n
        for p, value in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75), (0.9, got.p90)):
            lo = sum(x < value for x in row.v) / n
            hi = sum(x <= value for x in row.v) / n
            assert lo - 0.01 - 1 / n <= p <= hi + 0.01


def test_sample_size_formula():
    assert required_sample_size(1000, 3, 0.02, 0.009) > 30_000
    assert required_sample_size(10, 1, 0.1, 0.01) < 500


@pytest.mark.parametrize("dataset", ["sf0.1"])
def test_sampled_itemsets_respect_the_error_bound(spark, data_root, dataset):
    d = _dir(data_root, dataset)
    tx = transactions(load_table(spark, d, "baskets"))
    exact = {tuple(r.itemset): r.support for r in mine_itemsets(tx, 0.25, 3).itemsets.collect()}
    est = {tuple(r.itemset): r.support for r in sampled_frequent_itemsets(tx, 0.3, 3, 0.02, 0.01, seed=5).collect()}
    for itemset, support in exact.items():
        if support >= 0.32:
            assert itemset in est
    for itemset, support in est.items():
        assert exact.get(itemset, 0.0) >= 0.28
        assert abs(support - exact[itemset]) <= 0.02


def test_status_model_beats_majority_class_on_held_out_patients(spark, data_root):
    d = _dir(data_root, "sf0.1")
    m = model_jobs.cancer_status_model(spark, d).first()
    assert m.n_train > 0 and m.n_test > 0
    assert m.test_auc > 0.55
    assert m.test_accuracy > m.baseline_accuracy


def test_orphans_use_exact_id_matching(spark, data_root):
    d = _dir(data_root, "sf0.01")
    orphans = {r.patient_id for r in quality_jobs.expression_orphans(spark, d).collect()}
    registered = {r.patient_id for r in load_table(spark, d, "patients").select("patient_id").collect()}
    measured = {r.patient_id for r in load_table(spark, d, "expression").select("patient_id").distinct().collect()}
    assert orphans == measured - registered


def test_enrichment_is_group_share_over_overall_share(spark, data_root):
    d = _dir(data_root, "sf0.01")
    rows = cohort_jobs.disease_gene_enrichment(spark, d).collect()
    assert rows
    expression = load_table(spark, d, "expression")
    n_measured = expression.select("patient_id").distinct().count()
    strong = expression.where((F.col("expression_value") > 1250000) & ~F.isnan("expression_value"))
    carriers = {r.gene_id: r.n for r in strong.groupBy("gene_id").agg(F.countDistinct("patient_id").alias("n")).collect()}
    for r in rows:
        assert r.overall_share == pytest.approx(carriers[r.gene_id] / n_measured)
        assert r.lift == pytest.approx(r.share / r.overall_share)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_basket_size_profile_exact_columns_match_sql(spark, data_root, dataset):
    from cohortmine.plans import basket_jobs
    from tests.compare import duckdb_rows

    d = _dir(data_root, dataset)
    got = basket_jobs.basket_size_profile(spark, d).first()
    (expected,) = duckdb_rows(d, basket_jobs.BASKET_SIZE_PROFILE_SQL)
    exact = (got.n_baskets, got.n_empty, round(got.mean_items, 9), got.max_items, got.n_long, got.pair_rows)
    assert tuple(v[1] for v in expected) == tuple(float(x) for x in exact)
    assert got.p50_items <= got.p90_items <= got.p99_items <= got.max_items
