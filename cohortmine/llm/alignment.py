"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so their incidence matrices of tokens and bytes share
their columns: the product of one with the transpose of the other links the tokens that
overlap.  Where both end a token at the same byte, a group ends; the product of the two
incidence matrices of tokens and groups links the tokens of the same group.

How often a link occurs over the whole corpus then tells usual counterparts from
chance overlaps.  Spark counts them; tasks only ever hold a few megabytes of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.incidence import Incidence, product, runs
from cohortmine.llm.rows import broadcast_if_small
from cohortmine.llm.tokens import byte_bpe_bytes, byte_bpe_ids, piece_bpe_bytes, piece_bpe_ids
from cohortmine.llm.words import pieces
from cohortmine.session import materialize, scratch_dir
from cohortmine.sources.tables import load_table

_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, "
    "links array<struct<a: int, b: int, times: int>>"
)
# Characters that end an id in a written group: inside a side, after its a ids, after its b ids.
_INSIDE, _SIDE, _GROUP = range(3)


def _decimals(n_ids: int) -> np.ndarray:
    """Every id in decimal before each of the three separators, as strings filled up with zero bytes."""
    ids = np.arange(n_ids)
    table = np.zeros((3, n_ids, len(str(n_ids)) + 1), np.uint8)
    lengths = np.char.str_len(ids.astype(str))
    for place in range(table.shape[2] - 1):
        has = lengths > place
        table[:, has, place] = ids[has] // 10 ** (lengths[has] - place - 1) % 10 + ord("0")
    for separator, mark in enumerate(b",|;"):
        table[separator, ids, lengths] = mark
    return table.view(f"S{table.shape[2]}")[:, :, 0]


def _written_groups(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, table: np.ndarray) -> np.ndarray:
    """All groups in writing, ``a1,a2|b1;a3|b2,b3;``, as one string per id."""
    a_ends, b_ends = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    out = np.empty(len(a) + len(b), table.dtype)
    out[np.arange(len(a)) + np.concatenate([[0], b_ends])[a_group]] = table[np.where(a_last, _SIDE, _INSIDE), a]
    out[np.arange(len(b)) + a_ends[b_group]] = table[np.where(b_last, _GROUP, _INSIDE), b]
    return out


def _aligner(tokenizer_dir: str | None):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, b_bytes = byte_bpe_bytes(tokenizer_dir), piece_bpe_bytes(tokenizer_dir)
        table = _decimals(max(len(a_bytes.lengths), len(b_bytes.lengths)))
        none = np.zeros(0, np.int64)
        for batch in pieces(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            a_ids = byte_bpe_ids([f" {t}" for t in texts], tokenizer_dir)
            b_ids = piece_bpe_ids(texts, tokenizer_dir)
            for i, text in enumerate(texts):
                whole = f" {text}".encode()
                same = text and a_bytes.join(a_ids[i]).tobytes() == whole and b_bytes.join(b_ids[i]).tobytes() == whole
                if not same:
                    a_ids[i] = b_ids[i] = none
            yield _align_batch(batch["doc_id"], a_ids, b_ids, a_bytes.lengths, b_bytes.lengths, table)

    return align


def _align_batch(
    doc_id: pa.Array, a_ids: list[np.ndarray], b_ids: list[np.ndarray], a_lengths: np.ndarray, b_lengths: np.ndarray, table: np.ndarray
) -> pa.RecordBatch:
    n = len(doc_id)
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
    a, b = (np.concatenate(side).astype(np.int64) for side in (a_ids, b_ids))
    doc_of_a = np.repeat(np.arange(n), n_a)

    a_on_bytes, b_on_bytes = runs(a_lengths[a]), runs(b_lengths[b])
    a_ends, b_ends = np.zeros((2, a_on_bytes.n_columns + 1), bool)
    a_ends[a_on_bytes.starts[1:]] = True
    b_ends[b_on_bytes.starts[1:]] = True
    a_last, b_last = b_ends[a_on_bytes.starts[1:]], a_ends[b_on_bytes.starts[1:]]
    n_groups = np.bincount(doc_of_a[a_last], minlength=n)

    # Distinct linked ids of each document.
    n_links, keys = np.zeros(n, np.int64), []
    for left, right, _ in product(a_on_bytes, b_on_bytes.transpose()):
        n_links += np.bincount(doc_of_a[left], minlength=n)
        keys.append((doc_of_a[left] << 40) | (a[left] << 20) | b[right])
    keys, times = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(n + 1) << 40).astype(np.int32)
    links = [(keys >> 20) & 0xFFFFF, keys & 0xFFFFF, times]
    links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in links], ["a", "b", "times"])

    in_group = Incidence(np.arange(len(a) + 1), np.cumsum(a_last) - a_last, int(a_last.sum()))
    group_sizes = np.diff(np.concatenate([[0], np.flatnonzero(b_last) + 1]))
    n_group_links = np.zeros(n, np.int64)
    for left, _, _ in product(in_group, runs(group_sizes)):
        n_group_links += np.bincount(doc_of_a[left], minlength=n)

    written = _written_groups(a, b, a_last, b_last, table)
    ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
    groups = []
    for start, end in zip(ends[:-1], ends[1:]):
        own = written[start:end].view(np.uint8)
        groups.append(hashlib.sha256(own[own != 0][:-1].tobytes()).hexdigest() if len(own) else "")
    columns = [doc_id, *(pa.array(c.astype(np.int64)) for c in (n_a, n_b, n_groups, n_links, n_group_links))]
    columns += [pa.array(groups), pa.ListArray.from_arrays(offsets, links)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups", "links"])


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level BPE tokens (a) and the SentencePiece tokens (b) of every document.

    Returns ``doc_id``, the numbers of tokens, groups, overlap links and shared-group links,
    ``groups`` (SHA-256 of the groups' ids, written ``a1,a2|b1;a3|b2,b3``) and ``links``, the
    different pairs of overlapping ids with how often each occurs.

    Both tokenizers see a space before the text.  A text that is null or empty, or whose
    bytes a tokenizer doesn't keep, has no tokens: zeros, ``''`` and no links.  Repeated
    rows and rows without ``doc_id`` are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_aligner(tokenizer_dir), _ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many documents two ids are linked: ``a, b, n_docs, best``.

    ``best`` marks the most frequent partners of ``a``, all of them if several tie.  The
    table grows with the vocabularies and hardly with the documents.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("n_docs"))
    counts = materialize(counts)
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's two tokenisations align, and how usual its links are in the corpus.

    ``n_best`` counts the links to a most frequent partner, and ``count_sum`` adds up the
    numbers of documents that hold each link.
    """
    path = scratch_dir(spark, "aligned-tokens")
    aligned = align_tokens(load_table(spark, data_dir, "documents"))
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = broadcast_if_small(materialize(count_links(aligned)))
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    times = F.col("times").cast("long")
    usual = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("n_docs")).alias("count_sum")
    )
    return aligned.drop("links").join(usual, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
        "n_group_links",
    )
