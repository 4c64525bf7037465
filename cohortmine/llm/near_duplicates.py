"""Near-duplicate documents: a similarity join on sets of word n-grams.

Two documents are linked when the Jaccard similarity of their sets of five-word
runs is 0.8 or more.  MinHash banding finds the candidates: with 20 bands of 5
rows a pair at 0.8 shares a band with probability 1 - (1 - 0.8^5)^20 = 0.9996.
Every candidate is then verified on the full n-gram sets.

* Documents with equal word sequences collapse into one text first, so a mass of
  exact copies costs one row.
* Inside a band bucket texts are compared by their signatures; what remains joins
  candidate groups, and each text's words travel to its own group only.
* Groups larger than a block are cut into blocks, and each pair of blocks is a unit
  of work of its own.  A task returns link counts and a spanning forest of the
  links, never the pairs, so the output stays linear in the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.words import fingerprints, hash_ngrams, hash_words, mix, pieces
from cohortmine.operators.components import connected_components
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

NGRAM = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
# Signature agreement below which a pair can't reach the similarity: with 64
# values the estimate of a pair at 0.8 has a standard deviation of 0.05.
SIGNATURE_BYTES = 64
SIGNATURE_MARGIN = 0.25
# Texts of a block, and n-grams of a block, that one task compares at once.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 1 << 21

_SKETCH = "doc_id long, fingerprint binary, n_grams long, signature binary, bands array<long>"


def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _min_hashes(grams: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """One row of ``n_hashes`` minima per text that has n-grams."""
    filled = np.flatnonzero(np.diff(offsets))
    out = np.empty((len(filled), n_hashes), np.uint64)
    for k, factor in enumerate(_multipliers(n_hashes)):
        out[:, k] = np.minimum.reduceat(grams * factor, offsets[:-1][filled]) if len(filled) else 0
    return out


def _sketcher(ngram: int, bands: int, rows: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, word_offsets = hash_words(batch["text"])
            grams, offsets = hash_ngrams(words, word_offsets, ngram)
            minima = _min_hashes(grams, offsets, bands * rows)
            keys = np.zeros((len(minima), bands), np.uint64)
            for k in range(bands):
                for value in minima[:, k * rows : (k + 1) * rows].T:
                    keys[:, k] = mix(keys[:, k] * np.uint64(31) + value + np.uint64(k))
            signature = (mix(minima[:, :SIGNATURE_BYTES]) >> np.uint64(56)).astype(np.uint8)
            filled = np.cumsum(np.diff(offsets) > 0)
            has = np.diff(offsets) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(fingerprints(words, word_offsets), pa.binary()),
                    pa.array(np.diff(offsets)),
                    pa.array([signature[i - 1].tobytes() if h else None for i, h in zip(filled, has)], pa.binary()),
                    pa.array([keys[i - 1].view(np.int64) if h else None for i, h in zip(filled, has)], pa.list_(pa.int64())),
                ],
                ["doc_id", "fingerprint", "n_grams", "signature", "bands"],
            )

    return sketch


def _in_block_pairs(rows: DataFrame, key: str, member: str, n_blocks: str) -> DataFrame:
    """Send each row to every pair of blocks of its group that its own block is part of.

    Adds ``low``, ``high`` (the pair) and ``block`` (the row's own).
    """
    own = F.pmod(F.xxhash64(member, F.lit(3)), F.col(n_blocks))
    return (
        rows.withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_blocks) - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", n_blocks)
        .repartition(key, "low", "high")
        .sortWithinPartitions(key, "low", "high", member)
    )


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join the batches of sorted rows and cut them into whole groups, many small ones at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        change = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if held and any(held[-1][k][-1].as_py() != batch[k][0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        if len(change):
            yield pa.Table.from_batches([*held, batch.slice(0, change[-1])])
            held = []
            batch = batch.slice(change[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    values = [table[k].to_numpy() for k in keys]
    change = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
    return np.concatenate([[0], change, [table.num_rows]])


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest linked position of each of ``n`` positions, over the links (a, b)."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


_EDGES = "u long, v long"


def _compare_signatures(least: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["key", "low", "high"]
        for table in _groups(batches, keys):
            starts = _starts(table, keys)
            size = np.repeat(np.diff(starts), np.diff(starts))
            place = np.arange(table.num_rows) - np.repeat(starts[:-1], np.diff(starts))
            width = len(table["signature"][0].as_py())
            signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, width)
            text, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
            cross = table["low"].to_numpy() != table["high"].to_numpy()
            label = np.arange(table.num_rows)
            left, right, waiting = [], [], 0
            for step in range(1, int(size.max())):
                a = np.flatnonzero(place + step < size)
                a = a[~cross[a] | (block[a] != block[a + step])]
                same = np.count_nonzero(signature[a] == signature[a + step], axis=1) >= least * width
                left.append(label[a[same]])
                right.append(label[a[same] + step])
                waiting += len(left[-1])
                if waiting > 1 << 20:
                    label = _forest(table.num_rows, np.concatenate([*left, label]), np.concatenate([*right, np.arange(table.num_rows)]))
                    left, right, waiting = [], [], 0
            if left:
                label = _forest(table.num_rows, np.concatenate([*left, label]), np.concatenate([*right, np.arange(table.num_rows)]))
            linked = np.flatnonzero(label != np.arange(table.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array(text[linked]), pa.array(text[label[linked]])], ["u", "v"])

    return compare


def _shared_grams(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` texts share; (gram, owner) pairs are distinct."""
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    times = np.diff(np.append(first, len(grams)))
    column = np.repeat(np.cumsum(times > 1) - 1, times)
    shared = np.repeat(times > 1, times)
    column, owner = column[shared], owner[shared]
    out = np.zeros((n, n))
    width = max(256, (8 << 20) // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at, to = np.searchsorted(column, [low, low + width])
        holds = np.zeros((n, min(width, int(column[-1]) + 1 - low)), np.float32)
        holds[owner[at:to], column[at:to] - low] = 1
        out += holds @ holds.T
    return out


_LINKS = "doc_id long, links long, root long"


def _verify(ngram: int, similarity: float) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["component", "low", "high"]
        for table in _groups(batches, keys):
            starts = _starts(table, keys)
            for at, to in zip(starts[:-1], starts[1:]):
                own = table.slice(at, to - at)
                n = own.num_rows
                if n < 2:
                    continue
                words, offsets = hash_words(pa.concat_arrays(own["text"].chunks))
                grams, offsets = hash_ngrams(words, offsets, ngram)
                sets = [np.unique(grams[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
                sizes = np.array([len(s) for s in sets])
                common = _shared_grams(np.concatenate(sets), np.repeat(np.arange(n), sizes), n)
                near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
                np.fill_diagonal(near, False)
                if own["low"][0] != own["high"][0]:
                    block = own["block"].to_numpy()
                    near &= block[:, None] != block[None, :]
                a, b = np.nonzero(near)
                if not len(a):
                    continue
                links = near @ own["copies"].to_numpy()
                text = own["doc_id"].to_numpy()
                root = text[_forest(n, a, b)]
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(text[found]), pa.array(links[found]), pa.array(root[found])], ["doc_id", "links", "root"])

    return verify


def similarity_classes(
    docs: DataFrame, ngram: int = NGRAM, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """The class and the number of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, class_id, n_links``: documents that are linked directly or through
    others share the smallest ``doc_id`` among them as ``class_id``; ``n_links``
    counts the other documents at ``similarity`` or more.

    Words are compared as they stand.  A text of one to four words has one
    n-gram, the whole text.  Null and wordless texts equal each other and nothing
    else.  Rows that repeat a ``doc_id`` are copies like any other and get one
    row each; a row without ``doc_id`` takes part in no link and comes back with
    nulls and no links.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(known.mapInArrow(_sketcher(ngram, bands, rows), _SKETCH))
    texts = materialize(
        sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    )

    # Band buckets with more than one text, each text with its signature.
    chosen = sketches.join(texts.select("fingerprint", F.col("text_id").alias("doc_id"), "copies"), ["fingerprint", "doc_id"])
    chosen = chosen.where("n_grams > 0").dropDuplicates(["fingerprint", "doc_id"])
    banded = chosen.select("doc_id", "signature", F.explode("bands").alias("key"))
    blocks = F.ceil(F.count("*") / F.lit(BLOCK_TEXTS)).alias("n_blocks")
    buckets = banded.groupBy("key").agg(F.count("*").alias("n"), blocks).where("n > 1").drop("n")
    units = _in_block_pairs(banded.join(buckets, "key"), "key", "doc_id", "n_blocks")
    candidates = connected_components(units.mapInArrow(_compare_signatures(similarity - SIGNATURE_MARGIN), _EDGES))

    # Verify whole candidate groups on the full sets.
    members = materialize(
        candidates.withColumnRenamed("node", "doc_id").join(chosen.select("doc_id", "copies", "n_grams"), "doc_id")
    )
    needed = F.ceil(F.greatest(F.count("*") / F.lit(BLOCK_TEXTS), F.sum("n_grams") / F.lit(BLOCK_GRAMS)))
    groups = members.groupBy("component").agg(needed.alias("n_blocks"))
    members = members.join(groups, "component").drop("n_grams")
    candidate_texts = known.join(members, "doc_id").dropDuplicates(["doc_id"])
    units = _in_block_pairs(candidate_texts, "component", "doc_id", "n_blocks")
    links = materialize(units.mapInArrow(_verify(ngram, similarity), _LINKS))

    classes = connected_components(links.select("doc_id", "root"))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    described = (
        texts.join(classes.select(F.col("node").alias("text_id"), "component"), "text_id", "left")
        .join(counts.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
        .select(
            "fingerprint",
            F.coalesce("component", "text_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = sketches.select("doc_id", "fingerprint").join(described, "fingerprint").drop("fingerprint")
    unknown = docs.where(F.col("doc_id").isNull())
    return found.union(unknown.select(F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document, that with the smallest ``doc_id``, of each class of near-duplicates.

    Rows without ``doc_id`` stay; rows that repeat a ``doc_id`` stay or go together.
    """
    others = similarity_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicates of every document of the corpus."""
    return similarity_classes(load_table(spark, data_dir, "documents"))
