"""Closed itemsets: frequent sets that no further item extends at equal support.

They summarise all frequent itemsets without loss, and there are never more of them than
intersections of transactions.  That matters in small groups, where nearly every subset
of a basket is frequent.

The search walks a tree of closed sets.  A set grows by one item, then takes every item
that all its baskets share (its closure).  The result is kept only if the closure adds
no item before the one it grew by, so that each closed set is reached on exactly one path
(Uno et al., "LCM ver. 2", 2004).  How often each two items occur together in the baskets of a
set gives the supports and closures of all its extensions at once.

A group whose different baskets fit one task is mined there completely, with the branches
of the tree dealt over several tasks.  A larger group is cut into parts: every round
counts the extensions of all sets of one depth part by part, and Spark adds up the counts
and intersects the closures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmine.functions.columns import row_count
from cohortmine.operators.baskets import validate_support
from cohortmine.session import materialize

# Different baskets of a group that one task holds, and rows expanded to numbers at once.
PART_BASKETS = 200_000
CHUNK_ROWS = 20_000
# Tasks that share the branches of a small group, and sets of a large group that one task extends.
BRANCH_SHARES = 16
TASK_SETS = 1_000


def _rows(baskets: pa.Table, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """Baskets as rows of a matrix of true and false, and how many transactions each stands for."""
    places = baskets["places"].combine_chunks()
    sizes = np.diff(places.offsets.to_numpy())
    out = np.zeros((len(places), n_items), bool)
    out[np.repeat(np.arange(len(places)), sizes), places.flatten().to_numpy()] = True
    return out, baskets["times"].to_numpy().astype(float)


def _extensions(
    rows: np.ndarray, times: np.ndarray, held: np.ndarray, closed: np.ndarray, last: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items after ``last`` that extend a ``closed`` set: item, support and closure.

    ``held`` are the positions of the ``rows`` that hold the set.
    """
    together = np.zeros((len(closed), len(closed)))
    for at in range(0, len(held), CHUNK_ROWS):
        own = held[at : at + CHUNK_ROWS]
        matrix = rows[own].astype(float)
        together += matrix.T @ (matrix * times[own, None])
    support = np.diagonal(together)
    items = np.flatnonzero((support > 0) & ~closed & (np.arange(len(closed)) > last))
    return items, support[items].astype(np.int64), together[items] == support[items, None]


def _mine_share(baskets: pa.Table, share: int, min_support: float) -> Iterator[tuple[np.ndarray, int]]:
    """All closed sets of a whole group that lie on the branches of one share."""
    n, n_items = baskets["n"][0].as_py(), baskets["n_items"][0].as_py()
    rows, times = _rows(baskets, n_items)
    held = np.arange(len(rows))
    root = rows.all(axis=0) & (times.sum() == n)
    if share == 0 and root.any():
        yield np.flatnonzero(root), n
    open_sets = [(root, -1, held)]
    while open_sets:
        closed, last, held = open_sets.pop()
        for item, support, closure in zip(*_extensions(rows, times, held, closed, last)):
            if last < 0 and item % BRANCH_SHARES != share:
                continue
            if support / n >= min_support and np.array_equal(closure[:item], closed[:item]):
                yield np.flatnonzero(closure), int(support)
                open_sets.append((closure, int(item), held[rows[held, item]]))


def _whole_group_miner(min_support: float):
    def mine(key: tuple, baskets: pa.Table) -> pa.Table:
        found = list(_mine_share(baskets, key[1].as_py(), min_support))
        columns = [
            baskets["group"].combine_chunks().take(pa.array(np.zeros(len(found), np.int64))),
            pa.array([places.tolist() for places, _ in found], pa.list_(pa.int32())),
            pa.array([support for _, support in found], pa.int64()),
        ]
        return pa.Table.from_arrays(columns, ["group", "places", "support_count"])

    return mine


def _count_part(baskets: pa.Table, sets: pa.Table) -> pa.Table:
    """Supports and closures, within one part of a group, of all extensions of some closed sets."""
    found = []
    if baskets.num_rows and sets.num_rows:
        n_items = baskets["n_items"][0].as_py()
        rows, times = _rows(baskets, n_items)
        for number, (places, last) in enumerate(zip(sets["places"].to_pylist(), sets["last"].to_pylist())):
            closed = np.zeros(n_items, bool)
            closed[places] = True
            held = np.flatnonzero(rows[:, places].all(axis=1))
            for item, support, closure in zip(*_extensions(rows, times, held, closed, last)):
                bits = np.packbits(closure, bitorder="little").tobytes()
                words = np.frombuffer(bits + bytes(-len(bits) % 8), "<i8").tolist()
                found.append((number, int(item), int(support), words))
    number, item, support, words = zip(*found) if found else ([], [], [], [])
    own = sets.take(pa.array(number, pa.int64()))
    columns = [own["group"], own["places"].cast(pa.list_(pa.int32()))]
    columns += [pa.array(item, pa.int32()), pa.array(support, pa.int64()), pa.array(words, pa.list_(pa.int64()))]
    return pa.Table.from_arrays(columns, ["group", "places", "item", "support_count", "words"])


def _mine_large_groups(baskets: DataFrame, roots: DataFrame, min_support: float, n_words: int) -> list[DataFrame]:
    """Closed sets of groups in several parts, one table per depth of the search."""
    group = baskets.schema["group"]
    counted = T.StructType(
        [group, T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("item", T.IntegerType())]
        + [T.StructField("support_count", T.LongType()), T.StructField("words", T.ArrayType(T.LongType()))]
    )
    sizes = baskets.select("group", "n", "n_items", "n_parts").distinct()
    sets, levels = roots, []
    n_sets = sets.count()
    while n_sets:
        shares = math.ceil(n_sets / TASK_SETS)
        dealt = sets.join(sizes.select("group", "n_parts"), "group").select(
            "group",
            "places",
            "last",
            F.pmod(F.xxhash64("places"), F.lit(shares)).cast("int").alias("share"),
            F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"),
        )
        part = F.pmod(F.xxhash64("places"), F.col("n_parts")).cast("int")
        parts = baskets.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
        dealt = dealt.toDF(*dealt.columns)  # columns of its own, as both sides come from ``baskets``
        keys = ["group", "part", "share"]
        partial = parts.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(_count_part, counted)
        words = F.array(*(F.bit_and(F.get("words", F.lit(k))) for k in range(n_words)))
        whole = partial.groupBy("group", "places", "item").agg(F.sum("support_count").alias("support_count"), words.alias("words"))

        def before(places: Column) -> Column:
            return F.filter(places, lambda place: place < F.col("item"))

        bit = F.lit(1).cast("long")
        closure = F.filter(
            F.sequence(F.lit(0), F.col("n_items") - 1),
            lambda i: F.get("words", F.floor(i / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", bit, i % 64)) != 0,
        )
        frequent = whole.join(sizes, "group").where(F.col("support_count") / F.col("n") >= min_support)
        grown = frequent.select("group", "places", "item", "support_count", closure.alias("closure"))
        grown = grown.where(before(F.col("closure")) == before(F.col("places")))
        sets = materialize(grown.select("group", F.col("closure").alias("places"), F.col("item").alias("last"), "support_count"))
        n_sets = sets.count()
        levels.append(sets.select("group", "places", "support_count"))
    return levels


def closed_itemsets(tx: DataFrame, min_support: float = 0.3, keys: tuple[str, ...] = (), items: str = "items") -> DataFrame:
    """Closed itemsets of any size with ``support_count / N >= min_support``.

    ``tx`` holds canonical transactions; with ``keys`` each group of transactions is mined
    by itself and N is its size.  Returns ``keys..., itemset, size, support_count,
    support``.  The empty set is never a row, and empty transactions only count in N.  A support of 0
    finds the closed sets of at least one transaction.
    """
    s = validate_support(min_support)
    group = F.struct(*(F.col(k) for k in keys)) if keys else F.struct(F.lit(0).alias("all"))
    tx = materialize(tx.select(group.alias("group"), F.col(items).alias("items"), F.monotonically_increasing_id().alias("tid")))
    sizes = tx.groupBy("group").agg(row_count().alias("n"))
    counts = tx.select("group", F.explode("items").alias("item")).groupBy("group", "item").agg(row_count().alias("times"))
    frequent = counts.join(sizes, "group").where(F.col("times") / F.col("n") >= s)
    by_times = Window.partitionBy("group").orderBy(F.desc("times"), "item")
    frequent = materialize(frequent.withColumn("place", F.row_number().over(by_times) - 1))
    most = frequent.agg(F.max("place")).first()[0]

    # Each different basket once, as the places of its frequent items.
    occurrences = tx.select("group", "tid", F.explode("items").alias("item")).join(frequent, ["group", "item"])
    baskets = occurrences.groupBy("group", "tid").agg(F.sort_array(F.collect_list("place")).alias("places"))
    baskets = materialize(baskets.groupBy("group", "places").agg(row_count().alias("times")))
    described = frequent.groupBy("group").agg(F.first("n").alias("n"), row_count().cast("int").alias("n_items"))
    parts = baskets.groupBy("group").agg(F.ceil(row_count() / PART_BASKETS).cast("int").alias("n_parts"))
    described = materialize(described.join(parts, "group"))
    baskets = baskets.join(described, "group")

    small = baskets.where("n_parts = 1").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(BRANCH_SHARES - 1))))
    found_schema = T.StructType(
        [tx.schema["group"], T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("support_count", T.LongType())]
    )
    found = small.groupBy("group", "share").applyInArrow(_whole_group_miner(s), found_schema)

    large = described.where("n_parts > 1").select("group")
    if large.count():
        # The search starts from the items that all transactions hold.
        shared = F.sort_array(F.collect_list(F.when(F.col("times") == F.col("n"), F.col("place"))))
        roots = frequent.join(large, "group").groupBy("group").agg(shared.alias("places"), F.first("n").alias("support_count"))
        roots = materialize(roots.select("group", "places", F.lit(-1).alias("last"), "support_count"))
        found = found.union(roots.where(F.size("places") > 0).select("group", "places", "support_count"))
        for level in _mine_large_groups(materialize(baskets.join(large, "group")), roots, s, most // 64 + 1):
            found = found.union(level)

    # Places back to items.
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    named = found.select("group", "row", "support_count", F.explode("places").alias("place")).join(frequent, ["group", "place"])
    sets = named.groupBy("row", "group", "support_count", "n").agg(F.sort_array(F.collect_list("item")).alias("itemset"))
    support = (F.col("support_count") / F.col("n")).alias("support")
    return sets.select(*(F.col("group")[k].alias(k) for k in keys), "itemset", F.size("itemset").alias("size"), "support_count", support)
