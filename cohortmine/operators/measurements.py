"""One trusted value per patient and gene, and tests that compare groups of patients by it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortmine.functions.columns import STRONG_THRESHOLD, decimal_int, row_count
from cohortmine.operators.itemsets import maybe_broadcast
from cohortmine.session import in_ranges, materialize, together


def check_measurements(expression: DataFrame, patients: DataFrame, genes: DataFrame) -> DataFrame:
    """Measurements with the patient and panel gene they mean, and what is wrong with them.

    Adds ``patient`` (the id without surrounding spaces), ``gene`` (the integer id) and
    ``reason``: ``unknown_patient``, ``unknown_gene`` or ``no_value``, the first that
    applies, or null for a good row.

    Few ids are unknown, so measurements meet those instead of all registered patients.
    """
    ids = expression.select(F.trim("patient_id").alias("patient")).distinct()
    unknown = ids.join(patients.select(F.col("patient_id").alias("patient")), "patient", "left_anti")
    unknown = materialize(unknown.withColumn("unknown", F.lit(True)))
    panel = genes.select(F.col("gene_id").alias("gene"), F.lit(True).alias("on_panel")).distinct()
    value = F.col("expression_value")
    reason = (
        F.when(F.col("unknown") | F.col("patient").isNull(), "unknown_patient")
        .when(F.col("on_panel").isNull(), "unknown_gene")
        .when(value.isNull() | F.isnan(value), "no_value")
    )
    return (
        expression.withColumns({"patient": F.trim("patient_id"), "gene": decimal_int("gene_id")})
        .join(maybe_broadcast(unknown, unknown.count()), "patient", "left")
        .join(F.broadcast(panel), "gene", "left")
        .select(*expression.columns, "patient", "gene", reason.alias("reason"))
    )


def latest_values(checked: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row per patient and gene from the good rows of ``check_measurements``.

    The value is the median of those measured at the latest time; exact repeated
    deliveries count once.  Returns ``patient_id, gene_id, measured_at, n_values, expression_value``.

    A patient's rows are brought together once, for all steps here and any later ones by patient.
    ``n_rows``, about how many rows there are, is counted if not given.
    """
    # Adding zero turns -0.0 into 0.0, which equals it.
    value = (F.col("expression_value") + F.lit(0.0)).alias("expression_value")
    good = checked.where(F.col("reason").isNull()).select(
        F.col("patient").alias("patient_id"), F.col("gene").alias("gene_id"), value, "measured_at", "received_at"
    )
    good = together(good, checked.count() if n_rows is None else n_rows, "patient_id")
    # Every step below follows this order: a task sorts its rows once and holds no second copy of them.
    one = Window.partitionBy("patient_id", "gene_id")
    ordered = one.orderBy(F.desc("measured_at"), "expression_value", "received_at")
    # Of equal rows, only the first has its rank as its number.
    single = good.withColumn("first", F.rank().over(ordered) == F.row_number().over(ordered)).where("first")
    latest = single.withColumn("age", F.rank().over(one.orderBy(F.desc("measured_at")))).where("age = 1")
    placed = latest.withColumns(
        {
            "nth": F.row_number().over(ordered),
            "lower": F.lag("expression_value").over(ordered),
            "n_values": F.count("*").over(one),
        }
    )
    value = F.col("expression_value")
    median = F.when(F.col("n_values") % 2 == 0, F.col("lower") * 0.5 + value * 0.5).otherwise(value)
    return placed.where("nth = n_values div 2 + 1").select(
        "patient_id", "gene_id", "measured_at", "n_values", median.alias("expression_value")
    )


@F.pandas_udf(DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))


_RANK_SUMS = "gene_id int, batch int, c long, o long, wins double, ties double, n_distinct long"


def _rank_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums per gene over each batch of its distinct values, which come in ascending order.

    ``c`` cohort patients and ``o`` others have a value; ``wins`` counts the others of the batch that cohort
    patients are above, ties half.
    """
    for number, rows in enumerate(batches):
        below = rows.groupby("gene_id")["o"].cumsum() - rows["o"]
        t = (rows["c"] + rows["o"]).astype(float)
        rows = rows.assign(wins=rows["c"] * (below + rows["o"] / 2), ties=t * t * t - t, n_distinct=1)
        yield rows.groupby("gene_id", as_index=False).sum().assign(batch=number)


def differential_expression(
    values: DataFrame, cohort: DataFrame, false_discovery_rate: float = 0.05, n_rows: int | None = None
) -> DataFrame:
    """Rank-sum test per gene of the patients in ``cohort`` against all others.

    ``values`` is a result of ``latest_values``.  ``superiority`` is the chance that a
    cohort patient's value is above another patient's, ties counting half; ``z`` is its
    normal score with the correction for ties.  ``significant`` applies the
    Benjamini-Hochberg procedure over all genes that have a value in both groups.

    A gene's values are ranked in chunks of a global sort, so that no task needs all
    patients of one gene.  Chunks have about the same size however many values there are;
    ``n_rows``, about how many, is counted if not given.
    """
    members = cohort.select("patient_id", F.lit(1).alias("in_cohort")).distinct()
    rows = values.where(F.col("gene_id").isNotNull()).join(members, "patient_id", "left")
    rows = rows.select("gene_id", F.col("expression_value").alias("value"), "in_cohort")
    n_rows = values.count() if n_rows is None else n_rows
    per_value = (
        # Chunks of half the usual size, as a task groups its rows and then sorts the groups.
        in_ranges(rows, 2 * n_rows, "gene_id", "value")
        .groupBy("gene_id", "value")
        .agg(F.count("in_cohort").alias("c"), (row_count() - F.count("in_cohort")).alias("o"))
        .sortWithinPartitions("gene_id", "value")
    )
    # The chunk numbers are stored with the sums, so a repeated task can't change them.
    sums = per_value.select("gene_id", "c", "o").mapInPandas(_rank_sums, _RANK_SUMS)
    sums = materialize(sums.withColumn("chunk", F.spark_partition_id()))
    earlier = Window.partitionBy("gene_id").orderBy("chunk", "batch").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        sums.withColumn("below", F.coalesce(F.sum("o").over(earlier), F.lit(0)))
        .groupBy("gene_id")
        .agg(
            F.sum("c").alias("n_cohort"),
            F.sum("o").alias("n_other"),
            F.sum(F.col("wins") + F.col("c") * F.col("below")).alias("wins"),
            F.sum("ties").alias("ties"),
            F.sum("n_distinct").alias("n_distinct"),
        )
        .where("n_cohort > 0 AND n_other > 0")
    )
    pairs = F.col("n_cohort").cast("double") * F.col("n_other")
    n = (F.col("n_cohort") + F.col("n_other")).cast("double")
    deviation = F.sqrt(pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    z = F.when(F.col("n_distinct") == 1, 0.0).otherwise((F.col("superiority") - 0.5) * pairs / deviation)
    tested = totals.withColumn("superiority", F.col("wins") / pairs).withColumn("z", z)
    tested = materialize(tested.select("gene_id", "n_cohort", "n_other", "superiority", "z").withColumn("p", _two_sided_p("z")))
    # One row per panel gene: small whatever the number of patients.
    n_genes = tested.count()
    rank = F.count("*").over(Window.orderBy("p").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    passing = tested.withColumn("rank", rank).where(F.col("p") * n_genes <= F.col("rank") * false_discovery_rate)
    cutoff = passing.agg(F.max("p")).first()[0]
    return tested.withColumn("significant", F.col("p") <= F.lit(-1.0 if cutoff is None else cutoff)).drop("p")


def response_markers(
    values: DataFrame, patients: DataFrame, diagnoses: DataFrame, threshold: float = STRONG_THRESHOLD
) -> DataFrame:
    """Per diagnosis and gene, Welch's t of drug response between strong and weak expression.

    Patients without a response or a value of the gene are left out.  Genes with fewer
    than two patients in either group have no row; ``t`` is null if responses don't vary
    within either group.
    """
    response = F.col("drug_response")
    known = patients.where(response.isNotNull() & ~F.isnan(response)).select("patient_id", "drug_response").distinct()
    rows = (
        values.select("patient_id", "gene_id", (F.col("expression_value") > threshold).alias("strong"))
        .join(known.join(diagnoses.select("patient_id", "disease").distinct(), "patient_id"), "patient_id")
    )
    measures = []
    for name, of in (("strong", F.col("strong")), ("weak", ~F.col("strong"))):
        x = F.when(of, response)
        varies = F.min(x) < F.max(x)
        measures += [
            F.count(x).alias(f"n_{name}"),
            F.avg(x).alias(f"mean_{name}"),
            F.when(varies, F.var_samp(x)).otherwise(0.0).alias(f"v_{name}"),
        ]
    error = F.sqrt(F.col("v_strong") / F.col("n_strong") + F.col("v_weak") / F.col("n_weak"))
    t = F.when(error > 0, F.round((F.col("mean_strong") - F.col("mean_weak")) / error, 6))
    return (
        rows.groupBy("disease", "gene_id")
        .agg(*measures)
        .where("n_strong >= 2 AND n_weak >= 2")
        .select("disease", "gene_id", "n_strong", "n_weak", "mean_strong", "mean_weak", t.alias("t"))
    )
