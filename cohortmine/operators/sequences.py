"""Frequent sequences of events with a largest gap.

Each item happens once per subject, so a subject shows a sequence at most once and a count
of rows is a support.  A subject's events are first cut into episodes wherever a gap is too
long: no sequence crosses such a gap, and a long history becomes many short rows.

Every level carries, for each occurrence of a frequent sequence, the rest of its episode.
An occurrence grows by one event that follows its last one closely enough.  Dropping the first item of
a sequence leaves one that is at least as frequent, so rows whose end isn't frequent are
dropped before they are counted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmine.functions.columns import decimal_int, row_count
from cohortmine.operators.baskets import validate_support
from cohortmine.operators.itemsets import maybe_broadcast
from cohortmine.session import materialize


def gene_onsets(strong: DataFrame, cohort_ids: DataFrame) -> DataFrame:
    """When each gene first turned strong in each cohort patient: ``patient_id, gene, onset``.

    ``strong`` holds strong rows with ``patient_id, gene_id, measured_at``.  Gene ids count as in the
    patients' baskets: runs of digits, by their value.
    """
    rows = strong.select("patient_id", decimal_int("gene_id").alias("gene"), "measured_at").where(F.col("gene").isNotNull())
    onsets = rows.groupBy("patient_id", "gene").agg(F.min("measured_at").alias("onset"))
    return onsets.join(cohort_ids.select("patient_id").distinct(), "patient_id", "left_semi")


def frequent_sequences(
    events: DataFrame, largest_gap: timedelta, min_support: float = 0.001, min_count: int = 2, max_size: int = 10
) -> DataFrame:
    """Sequences of 1 to ``max_size`` items that enough subjects show: ``items, size, support_count, support``.

    ``events`` has three columns: subject, item and time, one row per subject and item.
    Each item of a sequence happens later than the one before it, by ``largest_gap`` at
    most; other events may lie between.  A sequence needs ``min_count`` subjects and the
    share ``min_support`` of all subjects.  Rows with a null time are ignored.
    """
    validate_support(min_support)
    events = materialize(events.toDF("subject", "item", "time").where(F.col("time").isNotNull()))
    n = events.select("subject").distinct().count()
    gap = F.lit(largest_gap)

    in_time = Window.partitionBy("subject").orderBy("time")
    apart = F.coalesce(F.col("time") > F.lag("time").over(in_time) + gap, F.lit(False))
    episodes = events.withColumn("apart", apart.cast("int")).withColumn("episode", F.sum("apart").over(in_time))
    episodes = episodes.groupBy("subject", "episode").agg(F.sort_array(F.collect_list(F.struct("time", "item"))).alias("rest"))

    items = F.array().cast(f"array<{events.schema['item'].dataType.simpleString()}>")
    rows = episodes.select(items.alias("items"), F.lit(None).cast(events.schema["time"].dataType).alias("last"), "rest")
    levels, before, n_before = [], None, 0
    for size in range(1, max_size + 1):
        grown = rows.select("items", "last", "rest", F.posexplode("rest").alias("place", "event"))
        follows = (F.col("event.time") > F.col("last")) & (F.col("event.time") <= F.col("last") + gap)
        grown = grown.where(F.col("last").isNull() | follows).select(
            F.concat("items", F.array("event.item")).alias("items"),
            F.col("event.time").alias("last"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        )
        if size > 2:
            ends = before.select(F.col("items").alias("end"))
            grown = grown.join(maybe_broadcast(ends, n_before), F.slice("items", 2, size - 1) == F.col("end"), "left_semi")
        counts = grown.groupBy("items").agg(row_count().alias("support_count"))
        support = F.col("support_count") / F.lit(float(max(n, 1)))
        counts = counts.withColumn("support", support).where((F.col("support_count") >= min_count) & (support >= min_support))
        before = materialize(counts)
        n_before = before.count()
        levels.append(before.select("items", F.lit(size).alias("size"), "support_count", "support"))
        if not n_before or size == max_size:
            break
        alive = grown.where(F.size("rest") > 0).join(maybe_broadcast(before.select("items"), n_before), "items", "left_semi")
        rows = materialize(alive)
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found
