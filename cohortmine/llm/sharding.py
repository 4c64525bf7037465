"""Uniformly shuffled shards whose row counts are exact.

A hypergeometric communication matrix says how many rows each part of the table
sends to each shard.  The matrix has the distribution that a uniform permutation
of all rows would give, so permuting inside each part, sending the counted rows
and permuting inside each shard is a uniform shuffle, without a global sort.

Every random choice is a hash of the row or a draw from a seeded generator: a task
that runs again after an executor is lost makes the same choices.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortmine.llm.rows import add_columns, pack
from cohortmine.sources.tables import load_table

SHARDS = 16
# Rows that one task sorts at once; the number of parts follows from it.
PART_ROWS = 500_000
MIN_PARTS = 32


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good ones among ``draws`` taken without replacement, for totals of any size.

    Inverts the distribution over the values within 12 standard deviations of
    its mode, the rest having less mass than a double can hold.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    spread = math.sqrt(draws * (good / total) * (bad / total) * (total - draws) / max(1, total - 1))
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = int(12 * spread) + 20
    low, high = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(part_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard; its sums are exactly the given sizes."""
    rng = np.random.default_rng(seed)
    free = list(shard_rows)
    matrix = []
    for rows in part_rows:
        left, sent, rest = rows, [], sum(free)
        for room in free:
            rest -= room
            sent.append(draw_hypergeometric(rng, room, rest, left))
            left -= sent[-1]
        free = [room - n for room, n in zip(free, sent)]
        matrix.append(sent)
    return matrix


def _table(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(df.sparkSession.createDataFrame(rows, schema))


def shuffle_into_shards(docs: DataFrame, n_shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """Deal all rows into ``n_shards`` shards, in uniformly random order.

    Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... without gaps in
    each shard); existing columns of these names are replaced.  Shard sizes
    differ by one row at most, the first shards holding the extra ones.  Nulls and
    repeated rows are rows like any other; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.xxhash64(F.lit(seed), *(docs[f"`{c}`"] for c in kept if c in ("doc_id", "text", "size", "text_crc32")))
    rows = docs.select(pack(docs, ("shard", "slot")).alias("row"), key.alias("key"))
    n_rows = docs.count()
    n_parts = max(MIN_PARTS, math.ceil(n_rows / PART_ROWS))
    rows = rows.withColumn("part", F.pmod("key", F.lit(n_parts)))
    sizes = dict(rows.groupBy("part").count().collect())
    part_rows = [sizes.get(p, 0) for p in range(n_parts)]
    shard_rows = [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    matrix = communication_matrix(part_rows, shard_rows, seed)
    ends = [(p, [int(x) for x in np.cumsum(sent)]) for p, sent in enumerate(matrix)]

    # Equal rows are numbered, so that each copy gets a place of its own.  Rows that differ in
    # other columns have an order too, which a repeated task finds again.
    copy = F.row_number().over(W.partitionBy("part", "key").orderBy(F.xxhash64("row")))
    rows = rows.repartition("part").withColumn("key", F.xxhash64("key", copy))

    # Permute inside each part, then send its first rows to shard 0, the next to shard 1, ...
    order = W.partitionBy("part").orderBy(F.xxhash64(F.lit(seed + 1), "key"))
    dealt = (
        rows.withColumn("place", F.row_number().over(order))
        .join(_table(docs, ends, "part long, ends array<long>"), "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
        .drop("ends", "place", "part")
    )

    # Permute inside each shard: random stretches of slots, in random order inside.
    stretches = max(1, math.ceil(max(shard_rows) / PART_ROWS), MIN_PARTS // n_shards)
    dealt = dealt.withColumn("stretch", F.pmod(F.xxhash64(F.lit(seed + 2), "key"), F.lit(stretches)))
    counted = {(r[0], r[1]): r[2] for r in dealt.groupBy("shard", "stretch").count().collect()}
    starts = []
    for shard in range(n_shards):
        at = 0
        for stretch in range(stretches):
            starts.append((shard, stretch, at))
            at += counted.get((shard, stretch), 0)
    order = W.partitionBy("shard", "stretch").orderBy(F.xxhash64(F.lit(seed + 3), "key"))
    return (
        dealt.withColumn("place", F.row_number().over(order))
        .join(_table(docs, starts, "shard int, stretch long, start long"), ["shard", "stretch"])
        .select(*add_columns("row", shard=F.col("shard"), slot=F.col("start") + F.col("place") - 1))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum that prove a shard's content.

    ``size`` counts the text's UTF-8 bytes and a separator.  The law is ``rows``:
    shards are equal in rows, so there is no assignment by key to grow and
    ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(docs).select("*", F.lit(None).cast("int").alias("grown_shard"))
