"""Removing passages that an earlier document already has.

A word goes if it lies in a run of 13 words that also stands in a document with a smaller
``doc_id``.  Copies are found with FM-indexes, one per shard of the corpus.

Shards are made by content.  The smallest hash of three words inside a window is its
anchor, and neighbouring windows mostly share it; such a stretch of text goes to the
shard of its anchor.  Equal windows have equal anchors, so all copies of a window meet in
one shard, and every stretch is searched in a single index, however large the corpus is.

Documents are grouped into buckets of bounded size.  A bucket sends each different
stretch once, whatever the number of its copies, and gets back one bit per window.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.fm_index import FMIndex
from cohortmine.llm.words import hash_words, mix
from cohortmine.sources.tables import load_table

WINDOW = 13
ANCHOR = 3
# Windows of a stretch at most; longer ones are cut.
STRETCH = 32
BUCKET_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_REQUEST = "bucket long, shard long, n_stretches long, lengths binary, docs binary, words binary"
_ANSWER = "bucket long, shard long, earlier binary"


def _anchors(codes: np.ndarray, window: int) -> np.ndarray:
    """Smallest hash of ``ANCHOR`` words in the window that starts at each word."""
    padded = np.concatenate([codes.astype(np.uint64), np.zeros(window, np.uint64)])
    n = len(padded) - ANCHOR + 1
    least = np.zeros(n, np.uint64)
    for place in range(ANCHOR):
        least = least * np.uint64(0x9E3779B97F4A7C15) + padded[place : place + n]
    least = mix(least)
    width, wanted = 1, window - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least[: len(codes)]


class _Stretches:
    """The different stretches of a bucket's documents, in an order that a second reading repeats."""

    def __init__(self, docs: pa.Table, n_shards: int, window: int) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = self.docs["text"].combine_chunks()
        hashes, self.offsets = hash_words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        self.codes = (hashes >> np.uint64(32)).astype(np.uint32)
        known = self.docs["doc_id"].is_valid().to_numpy()
        ids = self.docs["doc_id"].fill_null(0).to_numpy()
        counts = np.diff(self.offsets)
        # Windows that fit into their document; rows without an id have none.
        fits = np.where(known, np.maximum(counts - window + 1, 0), 0)
        owner = np.repeat(np.arange(len(ids)), fits)
        starts = np.arange(len(owner)) + np.repeat(self.offsets[:-1] - np.cumsum(fits) + fits, fits)
        anchor = _anchors(self.codes, window)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])
        first = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        new |= (np.arange(len(starts)) - first[run]) % STRETCH == 0 if len(first) else new
        first = np.flatnonzero(new)
        self.window = window
        self.begin, self.n_windows = starts[first], np.diff(np.append(first, len(starts)))
        self.doc = ids[owner[first]]
        # Equal stretches: the first in order has the smallest doc_id.
        length = self.n_windows + window - 1
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        words = self.codes[np.repeat(self.begin, length) + place].astype(np.uint64)
        salted = mix(words + mix(place.astype(np.uint64) + np.uint64(1)))
        key = np.add.reduceat(salted, np.cumsum(length) - length) if len(length) else np.zeros(0, np.uint64)
        _, self.chosen, self.copy_of = np.unique(mix(key) + length.astype(np.uint64), return_index=True, return_inverse=True)
        shard = (mix(anchor[first][self.chosen]) % np.uint64(n_shards)).astype(np.int64)
        self.order = np.lexsort((self.chosen, shard))
        self.shard = shard[self.order]


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def _ask(bucket: int, docs: pa.Table, n_shards: int, window: int) -> pa.Table:
    s = _Stretches(docs, n_shards, window)
    picked = s.chosen[s.order]
    length = s.n_windows[picked] + window - 1
    ends = np.cumsum(length)
    words = s.codes[np.repeat(s.begin[picked] - ends + length, length) + np.arange(length.sum())]
    shards, at = np.unique(s.shard, return_index=True)
    to = np.append(at[1:], len(s.shard))
    word_at = np.append(0, ends)
    return pa.table(
        {
            "bucket": pa.array(np.full(len(shards), bucket), pa.int64()),
            "shard": pa.array(shards, pa.int64()),
            "n_stretches": pa.array(to - at, pa.int64()),
            "lengths": pa.array([_packed(length[i:j].astype(np.uint8)) for i, j in zip(at, to)], pa.binary()),
            "docs": pa.array([_packed(np.diff(s.doc[picked[i:j]], prepend=0)) for i, j in zip(at, to)], pa.binary()),
            "words": pa.array([_packed(words[word_at[i] : word_at[j]]) for i, j in zip(at, to)], pa.binary()),
        }
    )


def _search(requests: pa.Table, window: int) -> pa.Table:
    """Build the index of a shard's stretches and look every window up in it."""
    sizes = requests["n_stretches"].to_pylist()
    lengths = [_unpacked(x, n, np.uint8).astype(np.int64) for x, n in zip(requests["lengths"].to_pylist(), sizes)]
    docs = np.concatenate([np.cumsum(_unpacked(x, n, np.int64)) for x, n in zip(requests["docs"].to_pylist(), sizes)])
    words = [_unpacked(x, int(n.sum()), np.uint32) for x, n in zip(requests["words"].to_pylist(), lengths)]
    length, words = np.concatenate(lengths), np.concatenate(words)
    begin = np.cumsum(length) - length
    n_windows = length - window + 1
    first_bit = np.cumsum(n_windows) - n_windows
    earlier = np.zeros(n_windows.sum(), bool)

    # An anchor of one document only can't belong to a repeated window.
    anchor = _anchors(words, window)[begin]
    by_anchor = np.argsort(anchor, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(anchor[by_anchor]) != 0]))
    several = np.minimum.reduceat(docs[by_anchor], starts) < np.maximum.reduceat(docs[by_anchor], starts)
    shared = np.empty(len(docs), bool)
    shared[by_anchor] = np.repeat(several, np.diff(np.append(starts, len(docs))))

    kept = np.flatnonzero(shared)
    if len(kept):
        # Each stretch is followed by a 0, which no word has as its code.
        own = length[kept]
        at = np.cumsum(own + 1) - own - 1
        place = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        known, codes = np.unique(words[np.repeat(begin[kept], own) + place], return_inverse=True)
        text = np.zeros(at[-1] + own[-1] + 1, np.int64)
        text[np.repeat(at, own) + place] = codes + 1
        index = FMIndex(text, len(known))
        start, low, high = index.windows(at, own, window)
        owner = np.searchsorted(at, start, side="right") - 1
        doc_at = np.append(np.repeat(docs[kept], own + 1)[index.places], np.iinfo(np.int64).max)
        ranges, which = np.unique(low, return_index=True)
        bounds = np.column_stack([ranges, high[which]]).ravel()
        least = np.minimum.reduceat(doc_at, bounds)[::2]
        smallest = least[np.searchsorted(ranges, low)]
        earlier[first_bit[kept][owner] + start - at[owner]] = smallest < docs[kept][owner]

    stops = np.append(first_bit, len(earlier))[np.cumsum(sizes)]
    parts = [np.packbits(p).tobytes() for p in np.split(earlier, stops[:-1])]
    return pa.table({"bucket": requests["bucket"], "shard": requests["shard"], "earlier": pa.array(parts, pa.binary())})


def _remove(docs: pa.Table, answers: pa.Table, n_shards: int, window: int) -> pa.Table:
    s = _Stretches(docs, n_shards, window)
    covered = np.zeros(len(s.codes) + 1, np.int64)
    if len(s.begin):
        bits = dict(zip(answers["shard"].to_pylist(), answers["earlier"].to_pylist()))
        shards, at = np.unique(s.shard, return_index=True)
        picked = s.chosen[s.order]
        found = []
        for shard, group in zip(shards, np.split(picked, at[1:])):
            found.append(np.unpackbits(np.frombuffer(bits[shard], np.uint8), count=int(s.n_windows[group].sum())))
        found = np.concatenate(found).astype(bool)
        # Back from the order of sending to the stretches, then to all their copies.
        sent = np.cumsum(s.n_windows[picked]) - s.n_windows[picked]
        sent_at = np.empty(len(picked), np.int64)
        sent_at[s.order] = sent
        place = np.arange(s.n_windows.sum()) - np.repeat(np.cumsum(s.n_windows) - s.n_windows, s.n_windows)
        gone = found[np.repeat(sent_at[s.copy_of], s.n_windows) + place]
        gone |= np.repeat(s.doc > s.doc[s.chosen][s.copy_of], s.n_windows)
        start = (np.repeat(s.begin, s.n_windows) + place)[gone]
        covered += np.bincount(start, minlength=len(covered))
        covered -= np.bincount(np.minimum(start + window, len(covered) - 1), minlength=len(covered))
    keep = np.cumsum(covered)[:-1] == 0
    kept, removed = [], []
    for text, i, j in zip(s.docs["text"], s.offsets[:-1], s.offsets[1:]):
        words = (text.as_py() or "").encode().split()
        kept.append(b" ".join(compress(words, keep[i:j])))
        removed.append(int(j - i - np.count_nonzero(keep[i:j])))
    return pa.table(
        {
            "doc_id": s.docs["doc_id"],
            "n_words": pa.array(np.diff(s.offsets), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every passage of ``window`` words or more that an earlier document has.

    Returns ``doc_id, n_words, n_removed, kept_text``, one row per row of ``docs``; the
    kept words are joined by single spaces.  Windows are judged on the texts as given,
    not on what is left of them.  Null and empty texts have no words.  Rows that repeat
    a ``doc_id`` count as the same document; a row without one keeps all its words
    and takes none from others.  ``window`` is from 5 to 16.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets, n_shards = (max(1, math.ceil(total / size)) for size in (BUCKET_BYTES, SHARD_BYTES))
    bucket = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_buckets)).alias("bucket")
    docs = docs.select(bucket, F.col("doc_id").cast("long").alias("doc_id"), "text").groupBy("bucket")
    requests = docs.applyInArrow(lambda key, rows: _ask(key[0].as_py(), rows, n_shards, window), _REQUEST)
    answers = requests.groupBy("shard").applyInArrow(lambda rows: _search(rows, window), _ANSWER)
    return docs.cogroup(answers.groupBy("bucket")).applyInArrow(
        lambda rows, answers: _remove(rows, answers, n_shards, window),
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses to earlier ones, with a digest of what it keeps."""
    kept = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
