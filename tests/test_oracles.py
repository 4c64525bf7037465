"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from cohortmine.plans import basket_jobs, cohort_jobs, quality_jobs, text_jobs
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (cohort_jobs.strong_expression, cohort_jobs.STRONG_EXPRESSION_SQL, False),
    (cohort_jobs.gene42_carriers, cohort_jobs.GENE42_CARRIERS_SQL, False),
    (cohort_jobs.cohort_patients, cohort_jobs.COHORT_PATIENTS_SQL, False),
    (cohort_jobs.cancer_diagnoses, cohort_jobs.CANCER_DIAGNOSES_SQL, False),
    (cohort_jobs.diagnosis_strong_join, cohort_jobs.DIAGNOSIS_STRONG_JOIN_SQL, False),
    (cohort_jobs.disease_strong_row_counts, cohort_jobs.DISEASE_STRONG_ROW_COUNTS_SQL, True),
    (cohort_jobs.disease_gene_strong_counts, cohort_jobs.DISEASE_GENE_STRONG_COUNTS_SQL, False),
    (cohort_jobs.cancer_gene42_counts, cohort_jobs.CANCER_GENE42_COUNTS_SQL, True),
    (cohort_jobs.cancer_gene42_patients, cohort_jobs.CANCER_GENE42_PATIENTS_SQL, True),
    (cohort_jobs.cohort_sizes, cohort_jobs.COHORT_SIZES_SQL, False),
    (cohort_jobs.disease_gene_carrier_share, cohort_jobs.DISEASE_GENE_CARRIER_SHARE_SQL, False),
    (cohort_jobs.patient_gene_baskets, cohort_jobs.PATIENT_GENE_BASKETS_SQL, False),
    (cohort_jobs.gene_pair_counts, cohort_jobs.GENE_PAIR_COUNTS_SQL, False),
    (cohort_jobs.gene_target_support, cohort_jobs.GENE_TARGET_SUPPORT_SQL, False),
    (basket_jobs.canonical_baskets, basket_jobs.CANONICAL_BASKETS_SQL, False),
    (basket_jobs.basket_stats, basket_jobs.BASKET_STATS_SQL, False),
    (basket_jobs.frequent_items, basket_jobs.FREQUENT_ITEMS_SQL, False),
    (basket_jobs.pair_counts, basket_jobs.PAIR_COUNTS_SQL, False),
    (basket_jobs.basket_text_export, basket_jobs.BASKET_TEXT_EXPORT_SQL, False),
    (basket_jobs.frequent_itemsets, basket_jobs.FREQUENT_ITEMSETS_SQL, False),
    (basket_jobs.frequent_itemsets_strict, basket_jobs.FREQUENT_ITEMSETS_STRICT_SQL, False),
    (basket_jobs.all_frequent_itemsets, basket_jobs.ALL_FREQUENT_ITEMSETS_SQL, False),
    (basket_jobs.itemset_level_summary, basket_jobs.ITEMSET_LEVEL_SUMMARY_SQL, False),
    (basket_jobs.support_sweep, basket_jobs.SUPPORT_SWEEP_SQL, False),
    (basket_jobs.itemsets_by_support, basket_jobs.ITEMSETS_BY_SUPPORT_SQL, True),
    (basket_jobs.association_rules, basket_jobs.ASSOCIATION_RULES_SQL, False),
    (basket_jobs.candidate_itemsets, basket_jobs.CANDIDATE_ITEMSETS_SQL, False),
    (basket_jobs.candidate_itemsets_unpruned, basket_jobs.CANDIDATE_ITEMSETS_UNPRUNED_SQL, False),
    (quality_jobs.deduplicated_expression, quality_jobs.DEDUPLICATED_EXPRESSION_SQL, False),
    (quality_jobs.duplicate_expression_rows, quality_jobs.DUPLICATE_EXPRESSION_ROWS_SQL, False),
    (quality_jobs.expression_orphans, quality_jobs.EXPRESSION_ORPHANS_SQL, False),
    (quality_jobs.unknown_gene_ids, quality_jobs.UNKNOWN_GENE_IDS_SQL, False),
    (quality_jobs.repeated_measurements, quality_jobs.REPEATED_MEASUREMENTS_SQL, False),
    (quality_jobs.gene_strong_rates, quality_jobs.GENE_STRONG_RATES_SQL, False),
    (text_jobs.parse_expression_lines, text_jobs.PARSE_EXPRESSION_LINES_SQL, False),
    (text_jobs.expression_line_audit, text_jobs.EXPRESSION_LINE_AUDIT_SQL, False),
    (text_jobs.parse_patient_lines, text_jobs.PARSE_PATIENT_LINES_SQL, False),
    (text_jobs.patient_line_audit, text_jobs.PATIENT_LINE_AUDIT_SQL, False),
    (text_jobs.parse_basket_lines, text_jobs.PARSE_BASKET_LINES_SQL, False),
    (text_jobs.basket_file_stats, text_jobs.BASKET_FILE_STATS_SQL, False),
    (text_jobs.cancer_gene42_counts_text, text_jobs.CANCER_GENE42_COUNTS_TEXT_SQL, True),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, dataset, job, sql, ordered):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    actual = spark_rows(job(spark, data_dir))
    expected = duckdb_rows(data_dir, sql)
    assert_same_rows(actual, expected, ordered)
