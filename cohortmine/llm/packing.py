"""Packing tokenised documents into training sequences of a fixed capacity.

Documents longer than a sequence are cut; all pieces are then packed by hierarchical
best fit.  Pieces are dealt at random into groups of bounded size, and every group packs
its own, longest first, each into the fullest sequence that still has room.  Sequences
that could still take another one become items themselves: groups merge like the
branches of a tree, and each merged group runs best fit again over its underfull
sequences, so that the remainders of many groups end up together.  No task ever holds
more than a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.rows import broadcast_if_small
from cohortmine.llm.tokens import byte_bpe_ids
from cohortmine.llm.words import pieces as text_pieces
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

CAPACITY = 1024
END_ID = 2
# Items that one group packs, and groups that merge into one in the next round.
GROUP_ITEMS = 50_000
FAN_IN = 8

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _cutter(capacity: int, end_id: int, tokenizer_dir: str | None):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), byte_bpe_ids(texts, tokenizer_dir, special=True)):
                ids = np.append(ids, end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
            names = ["doc_id", "piece", "start", "length", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return cut


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``: ``doc_id, piece, start, length, ids``.

    Every document ends with ``end_id``, so a null or empty text has one token.  All pieces
    of a document hold ``capacity`` tokens but the first, which takes the rest.  ``ids`` are
    little-endian unsigned 32-bit numbers.  Repeated rows and rows without ``doc_id`` are
    documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_cutter(capacity, end_id, tokenizer_dir), _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit in the order given: each item's bin, its offset there and, for a bin, how full it is.

    A bin is named by the position of its first item.
    """
    bins = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    fill = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    for item, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            at, room = item, capacity
        bins[item], offsets[item] = at, capacity - room
        room -= length
        fill[at] = capacity - room
        by_room[room].append(at)
        rooms |= 1 << room
    return bins, offsets, fill


def _packer(capacity: int):
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets, fill = best_fit(group["length"].to_numpy(), capacity)
        group = group.drop_columns(["bin", "offset", "fill"])
        return (
            group.append_column("bin", pa.array(group["item"].to_numpy()[bins]))
            .append_column("offset", pa.array(offsets))
            .append_column("fill", pa.array(fill))
        )

    return pack_group


def _pack_groups(items: DataFrame, groups: int, level: int, capacity: int) -> DataFrame:
    """Deal ``items`` into ``groups`` and pack each; adds ``bin, offset, fill``."""
    none = F.lit(0).cast("long")
    items = items.select("*", none.alias("bin"), none.alias("offset"), none.alias("fill"))
    group = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(groups))
    return items.groupBy(group).applyInArrow(_packer(capacity), items.schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS, fan_in: int = FAN_IN
) -> DataFrame:
    """Give every piece its place in a sequence: all columns plus ``sequence_id, offset``.

    ``pieces`` needs ``length``; null counts as 0, and a piece longer than ``capacity``
    raises.  Columns named ``sequence_id`` or ``offset`` are replaced.  Places in a
    sequence follow each other without gaps.  No pieces give no rows.
    """
    row = F.struct(*(pieces[f"`{c}`"] for c in pieces.columns if c not in ("sequence_id", "offset")))
    too_long = F.raise_error(F.lit(f"a piece is longer than {capacity}")).cast("long")
    length = F.coalesce(F.col("length").cast("long"), F.lit(0).cast("long"))
    length = F.when(length <= capacity, length).otherwise(too_long)
    items = materialize(pieces.select(row.alias("row"), length.alias("length"), F.monotonically_increasing_id().alias("item")))
    part = items.where(F.col("length") < capacity)
    groups = max(1, math.ceil(part.count() / group_items))
    packed = materialize(_pack_groups(part, groups, 0, capacity))

    # Sequences that moved into another one: where to, and by how much.
    moved = None
    bins = packed.where("bin = item").select("item", F.col("fill").alias("length"))
    level = 0
    while groups > 1:
        groups, level = math.ceil(groups / fan_in), level + 1
        least = bins.agg(F.min("length")).first()[0]
        underfull = bins.where(F.col("length") + least <= capacity)
        n_underfull = underfull.count()
        if n_underfull < 2:
            break
        merged = materialize(_pack_groups(underfull, max(groups, math.ceil(n_underfull / group_items)), level, capacity))
        bins = merged.where("bin = item").select("item", F.col("fill").alias("length"))
        new = merged.where("bin != item").select("item", F.col("bin").alias("sequence"), F.col("offset").alias("shift"))
        if moved is not None:
            further = new.toDF("sequence", "next", "more")
            moved = moved.join(further, "sequence", "left").select(
                "item", F.coalesce("next", "sequence").alias("sequence"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            )
        moved = materialize(new if moved is None else moved.union(new))

    whole = items.where(F.col("length") == capacity).select("row", F.col("item").alias("bin"), F.lit(0).cast("long").alias("offset"))
    packed = packed.select("row", "bin", "offset")
    if moved is not None:
        packed = packed.join(broadcast_if_small(moved.withColumnRenamed("item", "bin")), "bin", "left").select(
            "row", F.coalesce("sequence", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
        )
    return packed.union(whole).select("row.*", F.col("bin").alias("sequence_id"), "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, its pieces in order: ``sequence_id, n_tokens, n_pieces, ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    found = packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
    return found.select("sequence_id", "n_tokens", F.size("parts").alias("n_pieces"), joined.alias("ids"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024, with a checksum of each piece."""
    pieces = token_pieces(load_table(spark, data_dir, "documents"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)
