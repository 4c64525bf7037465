"""Level-wise frequent-itemset mining as DataFrame jobs.

The miner never pairs baskets with candidates.  Baskets are first pruned to
their frequent items and materialised once.  Level ``k`` then streams one
row per occurrence of a candidate k-itemset in a basket, ``(itemset,
rest)``, where ``rest`` holds the basket's frequent items after the
itemset's last item:

1. every row of level ``k-1`` whose itemset is frequent grows by one item
   of its ``rest`` (``posexplode``; a sorted basket yields each subset
   exactly once, so a row count *is* a support);
2. rows are counted per itemset with map-side combine (a hot itemset is
   pre-aggregated in every task) and the support test is applied;
3. the frequent k-itemsets are materialised.  That table is bounded
   independently of the data volume: at support ``s`` there are at most
   ``E[C(|basket|, k)] / s`` frequent k-itemsets.  Its row count is checked,
   and when it fits it is broadcast, so the next level's rows come from a
   narrow chain ``explode -> broadcast semi-join -> explode ...`` over the
   materialised baskets, inside one code-generated stage with no shuffle
   and no large intermediate write.  A level too large to broadcast is
   semi-joined with a shuffle (adaptive execution splits skewed keys) and
   its rows are checkpointed.

Lineage therefore never grows beyond one materialised input plus broadcast
tables that are themselves checkpointed in the session's reliable
checkpoint folder, so a lost executor only recomputes its own partitions.
Only scalars (the transaction count and each level's size) reach the Spark driver.

Transactions may be split into independent groups (``keys``), which mines
every group in the same jobs with per-group denominators.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmine.functions.columns import canonical_items, row_count
from cohortmine.operators.baskets import _extend, validate_support
from cohortmine.session import materialize

# Largest lookup table broadcast to every task without further checks.
BROADCAST_ROWS = 200_000

# Shares that candidate generation cuts the itemsets with one common part into.
COMMON_SHARES = 16

# Item combinations that one task expands at once.
TASK_COMBINATIONS = 1_000_000


def spread(baskets: DataFrame, n_baskets: int, n_items: int) -> DataFrame:
    """Deal baskets over tasks by the item pairs they will expand to, not by their bytes.

    ``n_items`` is the number of items in all baskets.
    """
    pairs = n_items * n_items / max(1, n_baskets)
    slots = baskets.sparkSession.sparkContext.defaultParallelism
    return baskets.repartition(max(slots, math.ceil(pairs / TASK_COMBINATIONS)))


def maybe_broadcast(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when its (already counted) size is within ``limit`` rows.

    A larger table gets a sort-merge hint, so that adaptive execution does
    not turn it into a broadcast from a compressed size estimate.
    """
    return F.broadcast(df) if n_rows <= limit else df.hint("merge")


class Mined(NamedTuple):
    """Result of a mining run."""

    itemsets: DataFrame
    """``keys..., itemset, size, support_count, support``."""
    n_transactions: int
    """Number of transactions (summed over groups)."""
    group_sizes: DataFrame | None
    """Per-group transaction counts ``keys..., n`` when mining by group."""


def _itemset_schema(tx: DataFrame, keys: tuple[str, ...], items: str) -> T.StructType:
    fields = [tx.schema[k] for k in keys]
    fields += [
        T.StructField("itemset", tx.schema[items].dataType, True),
        T.StructField("size", T.IntegerType(), False),
        T.StructField("support_count", T.LongType(), False),
        T.StructField("support", T.DoubleType(), True),
    ]
    return T.StructType(fields)


def mine_itemsets(
    tx: DataFrame,
    min_support: float = 0.3,
    max_size: int | None = 10,
    strict_above_one: bool = False,
    keys: tuple[str, ...] = (),
    items: str = "items",
    max_itemsets: int | None = None,
) -> Mined:
    """Mine all itemsets of 1 to ``max_size`` items (no cap when ``None``).

    ``tx`` holds canonical transactions (see ``baskets.transactions``).  A set
    is frequent when ``support_count / N >= min_support``; with
    ``strict_above_one`` sets of two or more items must exceed it instead.
    The ratio is compared in double precision, never a rounded count.

    There is no limit on the number of itemsets unless ``max_itemsets`` sets
    one; beyond it a ``ValueError`` is raised, never a partial result.
    """
    s = validate_support(min_support)
    keys = tuple(keys)
    spark = tx.sparkSession
    schema = _itemset_schema(tx, keys, items)
    empty = spark.createDataFrame([], schema)
    if max_size is not None and max_size < 1:
        return Mined(empty, 0, None)

    if keys:
        group_sizes = materialize(tx.groupBy(*keys).agg(row_count().alias("n")))
        n_groups = group_sizes.count()
        n_total = group_sizes.agg(F.sum("n")).first()[0] or 0
    else:
        group_sizes = None
        n_groups = 0
        n_total = tx.count()
    if n_total == 0:
        return Mined(empty, 0, group_sizes)

    def attach_support(counts: DataFrame) -> DataFrame:
        if keys:
            sizes = maybe_broadcast(group_sizes, n_groups)
            with_n = counts.join(sizes, list(keys))
            return with_n.withColumn("support", F.col("support_count") / F.col("n")).drop("n")
        return counts.withColumn("support", F.col("support_count") / F.lit(n_total))

    def frequent(counts: DataFrame, size: int) -> DataFrame:
        test = (F.col("support") > F.lit(s)) if (strict_above_one and size >= 2) else (F.col("support") >= F.lit(s))
        return attach_support(counts).where(test)

    # Level 1: item counts.
    items_only = tx.select(*keys, F.col(items).alias("items"))
    occ = items_only.select(*keys, F.explode("items").alias("item"))
    f1 = materialize(frequent(occ.groupBy(*keys, "item").agg(row_count().alias("support_count")), 1))
    n_f1 = f1.count()
    found = n_f1

    def check_bound() -> None:
        if max_itemsets is not None and found > max_itemsets:
            raise ValueError(
                f"more than max_itemsets={max_itemsets} frequent itemsets ({found} so far); "
                "raise the support, lower max_size or pass a larger bound"
            )

    check_bound()
    levels = [
        f1.select(
            *keys,
            F.array("item").alias("itemset"),
            F.lit(1).alias("size"),
            "support_count",
            "support",
        )
    ]
    if n_f1 > 0 and (max_size is None or max_size >= 2):
        # Prune every basket to its frequent items.  The basket id is only a
        # grouping key inside this one job, and the result is materialised.
        numbered = items_only.withColumn("tid", F.monotonically_increasing_id())
        kept = numbered.select(*keys, "tid", F.explode("items").alias("item")).join(
            maybe_broadcast(f1.select(*keys, "item"), n_f1), [*keys, "item"], "left_semi"
        )
        pruned = (
            kept.groupBy(*keys, "tid")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .where(F.size("rest") >= 2)
            .drop("tid")
        )
        n_items = f1.agg(F.sum("support_count")).first()[0]
        pruned = materialize(spread(pruned, n_total, n_items))
        seeds = pruned.select(*keys, F.array().cast(pruned.schema["rest"].dataType).alias("itemset"), "rest")
        rows = _extend(seeds, keys).where(F.size("rest") > 0)
        size = 1
        while max_size is None or size < max_size:
            size += 1
            candidates = _extend(rows, keys)
            counts = candidates.groupBy(*keys, "itemset").agg(row_count().alias("support_count"))
            fk = materialize(frequent(counts, size))
            n_fk = fk.count()
            if n_fk == 0:
                break
            found += n_fk
            check_bound()
            levels.append(
                fk.select(*keys, "itemset", F.lit(size).alias("size"), "support_count", "support")
            )
            if max_size is not None and size >= max_size:
                break
            survivors = candidates.where(F.size("rest") > 0).join(
                maybe_broadcast(fk.select(*keys, "itemset"), n_fk), [*keys, "itemset"], "left_semi"
            )
            rows = survivors if n_fk <= BROADCAST_ROWS else materialize(survivors)

    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    result = result.select(
        *keys,
        "itemset",
        F.col("size").cast("int"),
        F.col("support_count").cast("bigint"),
        F.col("support").cast("double"),
    )
    return Mined(result, n_total, group_sizes)


def frequent_itemsets(
    tx: DataFrame, min_support: float = 0.3, max_size: int | None = 10
) -> DataFrame:
    """Itemsets of 1 to ``max_size`` items with ``support >= min_support``."""
    return mine_itemsets(tx, min_support, max_size).itemsets


def frequent_itemsets_strict(
    tx: DataFrame, min_support: float = 0.3, max_size: int | None = 11
) -> DataFrame:
    """Single items with ``support >= min_support``; larger sets need ``support > min_support``."""
    return mine_itemsets(tx, min_support, max_size, strict_above_one=True).itemsets


def itemset_support(tx: DataFrame, itemsets: DataFrame, itemset: str = "itemset") -> DataFrame:
    """For each listed itemset, the number of transactions holding all of it (zero included).

    A set-containment join without pairing baskets with itemsets: baskets
    are pruned to the listed items and materialised, then walked level by
    level along the prefixes of the listed itemsets exactly as the miner
    does, so the work is proportional to the actual prefix occurrences.
    Prefix tables are counted and broadcast when they fit; a larger one is
    shuffle-joined and its rows checkpointed.  Returns ``itemset,
    support_count``.
    """
    queries = materialize(
        itemsets.select(canonical_items(itemset).alias("itemset")).where(F.size("itemset") > 0).distinct()
    )
    n_queries = queries.count()
    item_type = queries.schema["itemset"].dataType
    if n_queries == 0:
        return queries.select("itemset", F.lit(0).cast("bigint").alias("support_count"))
    max_k = queries.agg(F.max(F.size("itemset"))).first()[0]

    needed = materialize(queries.select(F.explode("itemset").alias("item")).distinct())
    n_needed = needed.count()
    numbered = tx.select("items").withColumn("tid", F.monotonically_increasing_id())
    occ = numbered.select("tid", F.explode("items").alias("item")).join(
        maybe_broadcast(needed, n_needed), "item", "left_semi"
    )
    pruned = occ.groupBy("tid").agg(F.sort_array(F.collect_list("item")).alias("rest")).drop("tid")
    size = tx.agg(F.count("*"), F.sum(F.size("items"))).first()
    pruned = materialize(spread(pruned, size[0], size[1] or 0))
    rows = pruned.select(F.array().cast(item_type).alias("itemset"), "rest")

    found = []
    for k in range(1, max_k + 1):
        prefixes = materialize(
            queries.where(F.size("itemset") >= k).select(F.slice("itemset", 1, k).alias("itemset")).distinct()
        )
        n_prefixes = prefixes.count()
        level = _extend(rows).join(maybe_broadcast(prefixes, n_prefixes), "itemset", "left_semi")
        if n_prefixes > BROADCAST_ROWS:
            level = materialize(level)
        found.append(
            materialize(
                level.groupBy("itemset")
                .agg(row_count().alias("support_count"))
                .join(queries.where(F.size("itemset") == k), "itemset", "left_semi")
            )
        )
        rows = level.where(F.size("rest") > 0)

    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    return queries.join(counts, "itemset", "left").select(
        "itemset", F.coalesce("support_count", F.lit(0).cast("bigint")).alias("support_count")
    )


def extend_itemsets(itemsets: DataFrame, prune: bool = True, itemset: str = "itemset") -> DataFrame:
    """The distinct (k+1)-itemsets that are unions of two listed k-itemsets differing in one item.

    Each k-set is exploded into ``(set minus one item, that item)``; a
    self-join on the first column pairs sets sharing k-1 items.  A (k+1)-set
    is produced once per pair of its k-subsets that are listed, so with
    ``prune`` (every k-subset listed) its pair count must be k(k+1)/2.
    The input is a frequent-itemset table, whose size is bounded by the
    support threshold rather than by the data volume.  An item in many sets
    makes one value of the first column hot, so one side is cut into shares by
    its other item and the other side is sent to each share.
    """
    sets = itemsets.select(canonical_items(itemset).alias("itemset")).distinct()
    sides = sets.select(
        F.col("itemset"),
        F.posexplode("itemset").alias("pos", "item"),
    ).select(
        F.filter("itemset", lambda x, i: i != F.col("pos")).alias("common"),
        F.col("item"),
        F.size("itemset").alias("k"),
    )
    left = sides.withColumn("share", F.pmod(F.xxhash64("item"), F.lit(COMMON_SHARES)).cast("int")).alias("l")
    right = sides.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(COMMON_SHARES - 1)))).alias("r")
    same = (F.col("l.common") == F.col("r.common")) & (F.col("l.share") == F.col("r.share"))
    unions = left.join(right, same & (F.col("l.item") < F.col("r.item"))).select(
        F.sort_array(F.concat(F.col("l.common"), F.array(F.col("l.item"), F.col("r.item")))).alias("itemset"),
        F.col("l.k").alias("k"),
    )
    grouped = unions.groupBy("itemset", "k").agg(row_count().alias("n_pairs"))
    if prune:
        grouped = grouped.where(F.col("n_pairs") == F.col("k") * (F.col("k") + 1) / 2)
    return grouped.select("itemset")
