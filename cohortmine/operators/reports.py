"""Reports over mined itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import row_count


def itemsets_by_support(itemsets: DataFrame) -> DataFrame:
    """One row per support count: its itemsets ordered by (size, items) and their concatenation.

    This is the transaction-report layout, which puts every itemset sharing
    a count into one row; the itemset table itself is the form that scales.
    """
    grouped = itemsets.groupBy("support_count").agg(
        F.sort_array(F.collect_list(F.struct("size", "itemset"))).alias("entries")
    )
    sets = F.transform("entries", lambda e: e["itemset"])
    return grouped.select(
        "support_count",
        sets.alias("itemsets"),
        F.flatten(sets).alias("items"),
    )


def order_by_support(report: DataFrame) -> DataFrame:
    """Order report rows by support count, highest first."""
    return report.orderBy(F.desc("support_count"))


def level_summary(itemsets: DataFrame, n_baskets: int, min_support: float) -> DataFrame:
    """Itemsets per size plus a total row (size null), with N and round-half-up(N * support).

    The rounded threshold is informational; the cut-off is the exact ratio.
    """
    per_size = itemsets.groupBy("size").agg(row_count().alias("n_itemsets"))
    total = itemsets.agg(row_count().alias("n_itemsets")).select(F.lit(None).cast("int").alias("size"), "n_itemsets")
    rounded = F.round(F.lit(float(n_baskets)) * F.lit(float(min_support)), 0).cast("bigint")
    return (
        per_size.select(F.col("size").cast("int"), "n_itemsets")
        .unionByName(total)
        .select(
            "size",
            "n_itemsets",
            F.lit(n_baskets).cast("bigint").alias("n_baskets"),
            rounded.alias("rounded_threshold"),
        )
    )


def support_sweep(itemsets: DataFrame, supports: tuple[float, ...]) -> DataFrame:
    """Per support level and size: itemsets at or above it and their largest count.

    ``itemsets`` must be mined once at the lowest level in ``supports``;
    each higher level is a filter of it, because support counts do not
    depend on the threshold.
    """
    parts = []
    for s in supports:
        parts.append(
            itemsets.where(F.col("support") >= F.lit(float(s)))
            .groupBy("size")
            .agg(row_count().alias("n_itemsets"), F.max("support_count").alias("max_support_count"))
            .select(F.lit(float(s)).alias("min_support"), "size", "n_itemsets", "max_support_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
