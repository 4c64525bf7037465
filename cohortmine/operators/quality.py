"""Data-quality and profiling operators for the measurement table.

Grouping keys such as (patient, gene) are hot: replicate probes put many
rows on one patient and gene.  Distinct counts are therefore computed in
two aggregation steps (first collapse to the inner key, then count), which
keeps map-side combine effective and avoids Spark's row-expanding plan for
several distinct aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import STRONG_THRESHOLD, decimal_int, row_count, strong_flag
from cohortmine.session import together

EXPRESSION_COLUMNS = ["patient_id", "gene_id", "expression_value", "measured_at", "received_at"]


def deduplicate(expression: DataFrame) -> DataFrame:
    """One copy of every distinct full row (nulls equal, NaN equal to NaN)."""
    return expression.select(*EXPRESSION_COLUMNS).dropDuplicates()


def duplicate_rows(expression: DataFrame) -> DataFrame:
    """Groups of identical rows with at least two copies, with the group size."""
    return (
        expression.groupBy(*EXPRESSION_COLUMNS)
        .agg(row_count().alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def orphans(expression: DataFrame, patients: DataFrame) -> DataFrame:
    """Measured patient ids matching no registered patient exactly, with row counts and time span.

    Measurements are first reduced to one row per patient id, so only that
    summary meets the registry in the anti-join.
    """
    per_patient = expression.groupBy("patient_id").agg(
        row_count().alias("n_rows"),
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"),
    )
    return per_patient.join(patients.select("patient_id"), "patient_id", "left_anti")


def unknown_gene_ids(expression: DataFrame, genes: DataFrame) -> DataFrame:
    """Gene ids not written exactly as a panel id, with the panel id they may mean."""
    per_id = expression.groupBy("gene_id").agg(row_count().alias("n_rows"))
    panel = genes.select(F.col("gene_id").alias("panel_id"))
    exact = panel.select(F.col("panel_id").cast("string").alias("gene_id"))
    unknown = per_id.join(exact, "gene_id", "left_anti").withColumn("value", decimal_int("gene_id"))
    return unknown.join(panel, unknown["value"] == panel["panel_id"], "left").select(
        "gene_id",
        "value",
        F.col("panel_id").isNotNull().alias("on_panel"),
        "n_rows",
    )


def repeated_measurements(expression: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Per patient and gene measured more than once: rows, runs, value spread, strong rows.

    Most runs measure a gene once, so rows are shuffled as they are, once for both groupings.
    """
    value = F.col("expression_value")
    usable = F.when(~F.isnan(value), value)
    rows = expression.select("patient_id", "gene_id", "measured_at", "expression_value")
    rows = together(rows, expression.count(), "patient_id", "gene_id")
    per_run = rows.groupBy("patient_id", "gene_id", "measured_at").agg(
        row_count().alias("n"),
        F.min(usable).alias("lo"),
        F.max(usable).alias("hi"),
        F.count(F.when(strong_flag(value, threshold), 1)).alias("s"),
    )
    return (
        per_run.groupBy("patient_id", "gene_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("measured_at").alias("n_runs"),
            F.min("lo").alias("min_value"),
            F.max("hi").alias("max_value"),
            F.sum("s").alias("n_strong"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "patient_id",
            "gene_id",
            F.col("n_rows").cast("bigint"),
            F.col("n_runs").cast("bigint"),
            "min_value",
            "max_value",
            F.col("n_strong").cast("bigint"),
        )
    )


def gene_strong_rates(expression: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Per gene id: distinct patients with a usable value, those strongly expressing it, and the rate."""
    value = F.col("expression_value")
    usable = value.isNotNull() & ~F.isnan(value)
    per_patient = (
        expression.where(usable)
        .groupBy("gene_id", "patient_id")
        .agg(F.max(strong_flag(value, threshold)).alias("strong"))
    )
    return (
        per_patient.groupBy("gene_id")
        .agg(row_count().alias("n_patients"), F.count(F.when(F.col("strong"), 1)).alias("n_strong"))
        .select(
            "gene_id",
            "n_patients",
            "n_strong",
            (F.col("n_strong") / F.col("n_patients")).alias("rate"),
        )
    )


def value_quantiles(expression: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per gene id: usable value count and approximate 25/50/75/90th percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error about ``1 / accuracy``, so even the busiest gene is
    summarised with map-side partial aggregation.
    """
    value = F.col("expression_value")
    q = F.percentile_approx(value, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        expression.where(value.isNotNull() & ~F.isnan(value))
        .groupBy("gene_id")
        .agg(row_count().alias("n_values"), q.alias("q"))
        .select(
            "gene_id",
            "n_values",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            F.col("q")[3].alias("p90"),
        )
    )
