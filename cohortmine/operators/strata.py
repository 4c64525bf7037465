"""Strong genes of cases and controls, compared within strata of alike patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import decimal_int, names_cancer, row_count, strong_flag


def measured_strata(expression: DataFrame, patients: DataFrame, genes: DataFrame, site: int) -> DataFrame:
    """Per gene and stratum of one site, cases and controls with and without strong expression.

    A stratum is a gender, ignoring case, and a decade of age; patients without either are left
    out.  ``patients`` has one row per id.  Returns ``gene_id, site, gender, decade, a, b, c, d``:
    strong cases, strong controls, other cases and other controls among patients with a value.
    """
    known = patients.where(F.col("age").isNotNull() & (F.col("gender") != "")).select(
        "patient_id", F.lower("gender").alias("gender"), F.floor(F.col("age") / 10).alias("decade"), names_cancer("diseases").alias("case")
    )
    value = F.col("expression_value")
    rows = expression.where(value.isNotNull() & ~F.isnan(value)).select("patient_id", decimal_int("gene_id").alias("gene_id"), strong_flag(value).alias("strong"))
    measured = rows.join(genes.select("gene_id"), "gene_id", "left_semi").groupBy("patient_id", "gene_id").agg(F.max("strong").alias("strong"))

    def number(strong: bool, case: bool) -> Column:
        return F.count_if((F.col("strong") == strong) & (F.col("case") == case))

    return measured.join(known, "patient_id").groupBy("gene_id", F.lit(site).alias("site"), "gender", "decade").agg(
        number(True, True).alias("a"), number(True, False).alias("b"), number(False, True).alias("c"), number(False, False).alias("d"), row_count().alias("n")
    )


def pooled_odds_ratios(strata: DataFrame) -> DataFrame:
    """Mantel-Haenszel odds ratio of each gene at sites 1 and 2 and at both; null if its divisor is 0."""

    def ratio(of: Column) -> Column:
        parts = (F.sum(F.when(of, F.col(x) * F.col(y) / F.col("n"))) for x, y in ("ad", "bc"))
        return F.try_divide(*parts)

    first, second = F.col("site") == 1, F.col("site") == 2
    return strata.groupBy("gene_id").agg(
        F.sum(F.when(first, F.col("n")).otherwise(0)).alias("n_site1"),
        F.sum(F.when(second, F.col("n")).otherwise(0)).alias("n_site2"),
        ratio(first).alias("ratio_site1"),
        ratio(second).alias("ratio_site2"),
        ratio(F.lit(True)).alias("ratio_both"),
    )
