"""Writers for tables, text reports and transaction files.

Every writer replaces earlier output at its path.  Report rows are written
from a globally sorted DataFrame: range partitioning keeps part files in
order, so reading the folder's parts in name order gives the report order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column string DataFrame as a text folder, replacing earlier output."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").text(path)


def tab_line(*cols: str | Column, trailing_tab: bool = False) -> Column:
    """Tab-joined text of the columns; arrays contribute one field per element."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col)
    line = F.concat_ws("\t", *parts)
    if trailing_tab:
        line = F.concat(line, F.lit("\t"))
    return line.alias("value")


def write_report(
    df: DataFrame,
    columns: list[str | Column],
    order_by: list[Column],
    path: str,
    trailing_tab: bool = False,
    single_file: bool = False,
) -> None:
    """Write ordered, headerless, tab-separated report lines to ``path``.

    A multi-part report is range-partitioned and sorted, so part files in
    name order hold the lines in order.  A single-file report (meant for
    small results) is sorted inside its one task instead.
    """
    if single_file:
        ordered = df.coalesce(1).sortWithinPartitions(*order_by)
    else:
        ordered = df.orderBy(*order_by)
    ordered.select(tab_line(*columns, trailing_tab=trailing_tab)).write.mode("overwrite").text(path)


def rule_line(antecedent: str = "antecedent", consequent: str = "consequent") -> Column:
    """A rule as text: ``[a, b]->[c] confidence = 0.75``."""
    return F.concat(
        F.lit("["),
        F.array_join(F.col(antecedent).cast("array<string>"), ", "),
        F.lit("]->["),
        F.array_join(F.col(consequent).cast("array<string>"), ", "),
        F.lit("] confidence = "),
        F.col("confidence").cast("string"),
    ).alias("value")


def write_rules(rules: DataFrame, path: str) -> None:
    """Write association rules, one text line per rule, replacing earlier output."""
    write_lines(rules.select(rule_line()), path)


def basket_line(items: str | Column = "items") -> Column:
    """A basket as a transaction line: items joined by single spaces."""
    col = F.col(items) if isinstance(items, str) else items
    return F.array_join(col.cast("array<string>"), " ")


def write_baskets(baskets: DataFrame, path: str, items: str = "items") -> None:
    """Write one space-separated transaction line per basket, replacing earlier output."""
    write_lines(baskets.select(basket_line(items).alias("value")), path)
