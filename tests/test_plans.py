"""Physical plans: no Python UDFs, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from cohortmine.plans import basket_jobs, cohort_jobs, quality_jobs, text_jobs

JOBS = [
    cohort_jobs.strong_expression,
    cohort_jobs.diagnosis_strong_join,
    cohort_jobs.disease_gene_strong_counts,
    cohort_jobs.cancer_gene42_patients,
    cohort_jobs.cohort_sizes,
    cohort_jobs.disease_gene_carrier_share,
    cohort_jobs.approx_carrier_counts,
    cohort_jobs.gene_pair_counts,
    cohort_jobs.gene_target_support,
    basket_jobs.canonical_baskets,
    basket_jobs.basket_stats,
    basket_jobs.pair_counts,
    basket_jobs.frequent_itemsets,
    basket_jobs.association_rules,
    basket_jobs.candidate_itemsets,
    quality_jobs.duplicate_expression_rows,
    quality_jobs.expression_orphans,
    quality_jobs.unknown_gene_ids,
    quality_jobs.repeated_measurements,
    quality_jobs.gene_strong_rates,
    quality_jobs.expression_value_quantiles,
    text_jobs.expression_line_audit,
    text_jobs.basket_file_stats,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_gene42_filter_and_projection_reach_the_scan(spark, data_root):
    df = cohort_jobs.gene42_carriers(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "EqualTo(gene_id,42)" in plan
    assert "GreaterThan(expression_value,1250000.0)]" in plan
    assert "ReadSchema: struct<patient_id:string,gene_id:string,expression_value:double,measured_at:timestamp_ntz>" in plan
