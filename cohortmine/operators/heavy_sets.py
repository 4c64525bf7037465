"""The item sets that carry the most value: high-utility itemsets.

The total of a set is the sum of its items' values over all subjects who hold the whole
set.  It is not monotone: one more item adds value but may lose subjects.  The search
therefore prunes by an upper bound.  If ``m`` subjects hold a larger set, each of its items
is held by ``m`` of the present subjects at least and adds at most the ``m`` largest of its values there; the
bound is the best over ``m`` of what the remaining places can add.

Totals and bounds of all extensions of a set add up over parts of the subjects, so a round
counts all sets of one size part by part and Spark sums them.  Subjects are dealt into parts
once, and the sets of each round, mostly few, are sent to them.  A first pass that follows
only the heaviest sets of each size finds a total that the result must reach, before the full
search starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmine.session import materialize

# Subjects that one task holds, rows expanded to numbers at once and sets that one task extends.
PART_SUBJECTS = 100_000
CHUNK_ROWS = 20_000
TASK_SETS = 500
# Up to this many sets are sent along with every task; more are shuffled.
SENT_SETS = 20_000
# Up to this many subjects the bound is worked out for every number of them that may remain.
FEW_SUBJECTS = 256
# Sums may differ in their last digits when rows come in another order.
ROUNDING = 1e-9

_EXTENDED = "places array<int>, last int, n long, total double, bound double"


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """Sum of the ``k`` largest values of each row."""
    if k <= 0:
        return np.zeros(len(values))
    return values.sum(axis=1) if k >= values.shape[1] else np.partition(values, -k, axis=1)[:, -k:].sum(axis=1)


def _few_subjects_bound(base: np.ndarray, values: np.ndarray, places: int) -> float:
    """Most that a set can total that adds up to ``places`` of the columns of ``values``.

    There is a row for each subject who holds the set so far, worth ``base`` to them.
    """
    kept = np.cumsum(np.sort(base)[::-1])
    columns = np.sort(values, axis=0)[::-1]
    # Row m - 1: the m largest values of each column that m subjects hold.
    best = np.where(columns > 0, np.cumsum(columns, axis=0), 0.0)
    return float((kept + _largest(best, places)).max())


def _extend(values: np.ndarray, held: np.ndarray, own: list[int], last: int, max_size: int, goal: float):
    """Items after ``last`` that extend a set, with their subjects, totals and bounds.

    A bound holds for all larger sets that add items of ever higher places.
    """
    n_items = values.shape[1]
    n, total, later = np.zeros(n_items), np.zeros(n_items), np.zeros((n_items, n_items))
    for at in range(0, len(held), CHUNK_ROWS):
        rows = values[held[at : at + CHUNK_ROWS]]
        holds = (rows > 0).astype(float)
        n += holds.sum(axis=0)
        total += holds.T @ rows[:, own].sum(axis=1) + rows.sum(axis=0)
        later += holds.T @ rows
    items = np.flatnonzero(n > 0)
    items = items[(items > last) & ~np.isin(items, own)]
    free = max_size - len(own) - 1
    after = np.where(np.arange(n_items) > items[:, None], later[items], 0.0)
    bound = total[items] + _largest(after, free)
    if free:
        for k in np.flatnonzero((bound >= goal) & (n[items] <= FEW_SUBJECTS)):
            rows = values[held]
            rows = rows[rows[:, items[k]] > 0]
            sharper = _few_subjects_bound(rows[:, [*own, items[k]]].sum(axis=1), rows[:, items[k] + 1 :], free)
            bound[k] = min(bound[k], sharper)
    return items, n[items], total[items], bound


def _extender(n_items: int, max_size: int, goal: float):
    def extend(subjects: pa.Table, sets: pa.Table) -> pa.Table:
        found = []
        if subjects.num_rows and sets.num_rows:
            places = subjects["places"].combine_chunks()
            values = np.zeros((len(places), n_items))
            rows = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
            values[rows, places.flatten().to_numpy()] = subjects["amounts"].combine_chunks().flatten().to_numpy()
            for own, last in zip(sets["places"].to_pylist(), sets["last"].to_pylist()):
                held = np.flatnonzero((values[:, own] > 0).all(axis=1))
                if len(held):
                    for item, n, total, bound in zip(*_extend(values, held, own, last, max_size, goal)):
                        found.append(([*own, int(item)], int(item), int(n), float(total), float(bound)))
        columns = list(zip(*found)) or [()] * 5
        kinds = [pa.list_(pa.int32()), pa.int32(), pa.int64(), pa.float64(), pa.float64()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["places", "last", "n", "total", "bound"])

    return extend


def _with_sets(sets: pa.Table, n_shares: int, extend):
    """``extend`` for tasks that get only subjects, whose rows all name one share of ``sets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            subjects = pa.Table.from_batches(found)
            own = sets.take(np.arange(subjects["share"][0].as_py(), sets.num_rows, n_shares))
            yield from extend(subjects, own).to_batches()

    return run


def heaviest_itemsets(holdings: DataFrame, k: int = 100, max_size: int = 10) -> DataFrame:
    """The ``k`` sets of 1 to ``max_size`` items with the largest total, ties with the last included.

    ``holdings`` has three columns: subject, item and a positive value, one row per subject
    and item.  Returns ``itemset, size, n_subjects, total, share``; ``share`` is the
    total over the sum of all values.  Rows with a null or a value that isn't positive
    and finite are ignored.  Tasks hold a table of all pairs of items, which suits panels of up to a
    few thousand items.
    """
    holdings = holdings.toDF("subject", "item", "amount")
    usable = (F.col("amount") > 0) & (F.col("amount") < float("inf")) & F.col("subject").isNotNull() & F.col("item").isNotNull()
    holdings = materialize(holdings.where(usable))
    items = holdings.groupBy("item").agg(F.sum("amount").alias("total"))
    # Heavy items last: a set then has few heavy items left to add.
    items = materialize(items.withColumn("place", F.row_number().over(Window.orderBy("total", "item")) - 1))
    n_items, whole = items.agg(F.count("*"), F.sum("total")).first()
    pairs = F.sort_array(F.collect_list(F.struct("place", "amount")))
    # One row per item: small whatever the number of subjects.
    subjects = holdings.join(F.broadcast(items.drop("total")), "item").groupBy("subject").agg(pairs.alias("pairs"))
    n_parts = max(1, math.ceil(holdings.select("subject").distinct().count() / PART_SUBJECTS))
    subjects = subjects.select(F.col("pairs.place").alias("places"), F.col("pairs.amount").alias("amounts"))
    # Each part is stored as one partition, which later tasks read where it is.
    subjects = materialize(subjects.repartition(n_parts).withColumn("part", F.spark_partition_id()))

    def extend(sets: DataFrame, n_sets: int, goal: float) -> DataFrame:
        shares = max(1, math.ceil(n_sets / TASK_SETS))
        extender = _extender(n_items, max_size, goal / n_parts)
        sums = [F.sum(c).alias(c) for c in ("n", "total", "bound")]
        if n_sets <= SENT_SETS:
            # A Cartesian product has one task per part and share, and shuffles neither.
            numbers = subjects.sparkSession.range(0, shares, 1, shares).toDF("share").hint("shuffle_replicate_nl")
            grown = subjects.crossJoin(numbers).mapInArrow(_with_sets(sets.toArrow(), shares, extender), _EXTENDED)
            return grown.groupBy("places", "last").agg(*sums)
        share = F.pmod(F.xxhash64("places", "last"), F.lit(shares)).cast("int").alias("share")
        dealt = sets.select("places", "last", share, F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
        copies = subjects.select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
        grown = copies.groupBy("part", "share").cogroup(dealt.groupBy("part", "share"))
        grown = grown.applyInArrow(extender, _EXTENDED)
        return grown.groupBy("places", "last").agg(*sums)

    def reached(totals: DataFrame) -> float:
        """The ``k``-th largest total so far, or 0."""
        best = totals.orderBy(F.desc("total")).limit(k).agg(F.count("*"), F.min("total")).first()
        return best[1] * (1 - ROUNDING) if best[0] == k else 0.0

    root = subjects.sparkSession.createDataFrame([([], -1)], "places array<int>, last int")
    seen, heaviest = None, root
    for _ in range(max_size):
        grown = extend(heaviest, k, float("inf")).select(F.sort_array("places").alias("places"), "total")
        best = grown.dropDuplicates(["places"]).orderBy(F.desc("total"), "places").limit(k)
        best = materialize(best.select("places", F.lit(-1).alias("last"), "total"))
        seen = best if seen is None else seen.union(best)
        heaviest = best.select("places", "last")
    goal = reached(seen)

    found, sets, n_sets = None, root, 1
    for _ in range(max_size):
        grown = materialize(extend(sets, n_sets, goal).where(F.greatest("total", "bound") >= goal))
        heavy = grown.where(F.col("total") >= goal).select("places", "n", "total")
        found = heavy if found is None else found.union(heavy)
        goal = max(goal, reached(found))
        sets = grown.where(F.col("bound") >= goal).select("places", "last")
        n_sets = sets.count()
        if not n_sets:
            break
    found = materialize(found.where(F.col("total") >= reached(found)).withColumn("row", F.monotonically_increasing_id()))
    named = found.select("row", "n", "total", F.explode("places").alias("place")).join(items.select("item", "place"), "place")
    sets = named.groupBy("row", "n", "total").agg(F.sort_array(F.collect_list("item")).alias("itemset"))
    share = (F.col("total") / F.lit(whole)).alias("share")
    return sets.select("itemset", F.size("itemset").alias("size"), F.col("n").alias("n_subjects"), "total", share)
