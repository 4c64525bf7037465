"""Data-quality and profiling jobs over the measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmine.operators import quality as Q
from cohortmine.session import job_dir
from cohortmine.sources.sinks import write_table
from cohortmine.sources.tables import load_table


def deduplicated_expression(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The measurement table without exact repeated deliveries, written as a table."""
    out = job_dir(spark, "deduplicated_expression", output_dir)
    return write_table(Q.deduplicate(load_table(spark, data_dir, "expression")), f"{out}/table")


def duplicate_expression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows delivered more than once, with their number of copies."""
    return Q.duplicate_rows(load_table(spark, data_dir, "expression"))


def expression_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured patient ids that match no registered patient."""
    return Q.orphans(load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients"))


def unknown_gene_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene ids not written as a panel id, with the panel id they may mean."""
    return Q.unknown_gene_ids(load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "genes"))


def repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient and gene pairs measured more than once, with runs and value spread."""
    return Q.repeated_measurements(load_table(spark, data_dir, "expression"))


def gene_strong_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, the share of measured patients strongly expressing it."""
    return Q.gene_strong_rates(load_table(spark, data_dir, "expression"))


def expression_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of expression values per gene."""
    return Q.value_quantiles(load_table(spark, data_dir, "expression"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the tables registered as views).

DEDUPLICATED_EXPRESSION_SQL = """
SELECT DISTINCT patient_id, gene_id, expression_value, measured_at, received_at FROM expression
"""

DUPLICATE_EXPRESSION_ROWS_SQL = """
SELECT patient_id, gene_id, expression_value, measured_at, received_at, count(*) AS n_copies
FROM expression GROUP BY ALL HAVING count(*) >= 2
"""

EXPRESSION_ORPHANS_SQL = """
SELECT patient_id, count(*) AS n_rows, min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at
FROM expression WHERE patient_id NOT IN (SELECT patient_id FROM patients)
GROUP BY patient_id
"""

UNKNOWN_GENE_IDS_SQL = """
WITH ids AS (SELECT gene_id, count(*) AS n_rows FROM expression GROUP BY gene_id),
unknown AS (
  SELECT gene_id, n_rows,
         CASE WHEN regexp_full_match(gene_id, '[0-9]+') THEN TRY_CAST(gene_id AS INTEGER) END AS value
  FROM ids WHERE gene_id NOT IN (SELECT CAST(gene_id AS VARCHAR) FROM genes))
SELECT gene_id, value, coalesce(value IN (SELECT gene_id FROM genes), false) AS on_panel, n_rows FROM unknown
"""

REPEATED_MEASUREMENTS_SQL = """
SELECT patient_id, gene_id, count(*) AS n_rows, count(DISTINCT measured_at) AS n_runs,
       min(expression_value) FILTER (WHERE NOT isnan(expression_value)) AS min_value,
       max(expression_value) FILTER (WHERE NOT isnan(expression_value)) AS max_value,
       count(*) FILTER (WHERE expression_value > 1250000 AND NOT isnan(expression_value)) AS n_strong
FROM expression GROUP BY patient_id, gene_id HAVING count(*) > 1
"""

GENE_STRONG_RATES_SQL = """
SELECT gene_id, count(DISTINCT patient_id) AS n_patients,
       count(DISTINCT patient_id) FILTER (WHERE expression_value > 1250000) AS n_strong,
       count(DISTINCT patient_id) FILTER (WHERE expression_value > 1250000) / count(DISTINCT patient_id) AS rate
FROM expression WHERE expression_value IS NOT NULL AND NOT isnan(expression_value)
GROUP BY gene_id
"""
