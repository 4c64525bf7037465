"""Quality scores from gradient-boosted trees over document statistics.

The trees split on histogram bins of the statistics and are flattened into arrays,
so that a batch of documents walks a tree level by level in numpy.  The statistics
are computed once, in one pass over the texts; only they, never texts, reach the
training step and the scoring step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.rows import broadcast_if_small, uniform
from cohortmine.llm.words import hash_ngrams, hash_words, pieces, text_bytes
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

# Labelled documents that the trees are fitted on, at most; drawn at random.
TRAINING_ROWS = 200_000
THRESHOLD = 0.3
FOLDS = 5

STATISTICS = (
    "log_words", "word_bytes", "upper", "digit", "symbol", "exclamation", "bar", "sentence", "comma",
    "newline", "other_sign", "high_byte", "distinct_words", "distinct_runs", "distinct_lines",
)


def _byte_classes() -> np.ndarray:
    """Which bytes count for which statistic, one column each."""
    sets = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>{}=\\^~", b"!", b"|", b".?", b",;:", b"\n", b"@\"'()[]/_+-"]
    table = np.zeros((256, len(sets) + 1))
    for k, members in enumerate(sets):
        table[list(members), k] = 1
    table[128:, -1] = 1
    return table


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = _byte_classes()
    for batch in pieces(batches):
        data, at = text_bytes(batch["text"])
        words, offsets = hash_words(batch["text"])
        runs, run_offsets = hash_ngrams(words, offsets, 3)
        n_words = np.diff(offsets)
        n_bytes = np.maximum(np.diff(at), 1)
        counts = np.array([np.bincount(data[i:j], minlength=256) for i, j in zip(at[:-1], at[1:])]) @ classes

        def distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.array([len(np.unique(values[i:j])) / max(1, j - i) for i, j in zip(bounds[:-1], bounds[1:])])

        lines = [text.split("\n") if text else [] for text in batch["text"].to_pylist()]
        columns = [
            np.log1p(n_words),
            n_bytes / np.maximum(n_words, 1),
            *(counts / n_bytes[:, None]).T,
            distinct(words, offsets),
            distinct(runs, run_offsets),
            np.array([len(set(x)) / max(1, len(x)) for x in lines]),
        ]
        matrix = np.column_stack(columns)
        values = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "statistics"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``statistics`` (see ``STATISTICS``) of every row; null texts count as empty."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_statistics, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Trees:
    """A boosted ensemble as arrays of shape (trees, nodes); node i has children 2i + 1 and 2i + 2.

    A leaf that ends early passes rows on to its left child, so that every row takes
    ``depth`` steps and then reads its value.
    """

    base: float
    depth: int
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for every row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - (len(value) - 1)]
        return 1 / (1 + np.exp(-total))

    def scorer(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """A function for ``mapInArrow`` from ``doc_id, statistics`` to ``doc_id, score``."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(self.predict(x))], ["doc_id", "score"])

        return score


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int = 80,
    depth: int = 3,
    rate: float = 0.15,
    n_bins: int = 64,
    min_weight: float = 3.0,
    shrink: float = 1.0,
) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms of binned values.

    With one class only, or no rows, the ensemble predicts the smoothed share of
    label 1.
    """
    n, n_features = x.shape
    share = (y.sum() + 0.5) / (n + 1.0)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((n_trees, inner), np.int64)
    limit = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, leaves))
    if not 0 < y.sum() < n:
        return Trees(base, depth, feature[:0], limit[:0], value[:0])
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins + 1)[1:-1])) for f in range(n_features)]
    bins = np.column_stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(n_features)])
    score = np.full(n, base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            cut = np.full(width, n_bins)
            for f in range(n_features):
                cell = (node - first) * n_bins + bins[:, f]
                g = np.bincount(cell, slope, width * n_bins).reshape(width, n_bins)
                h = np.bincount(cell, weight, width * n_bins).reshape(width, n_bins)
                gl, hl = g.cumsum(1), h.cumsum(1)
                gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
                gain = gl**2 / (hl + shrink) + gr**2 / (hr + shrink) - gl[:, -1:] ** 2 / (hl[:, -1:] + shrink)
                gain[(hl < min_weight) | (hr < min_weight)] = 0
                gain[:, len(edges[f]) :] = 0
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                cut[better] = at[better]
                feature[t, first + better] = f
                limit[t, first + better] = edges[f][at[better]]
            own = feature[t, node]
            node = 2 * node + 1 + (bins[np.arange(n), own] > cut[node - first])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, weight, leaves)
        value[t] = rate * g / (h + shrink)
        score += value[t][leaf]
    return Trees(base, depth, feature, limit, value)


def held_out(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def labelled_rows(table: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """Rows of ``table`` with a learnable label (``y``), about ``limit`` at most, drawn by document id."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("double").alias("y"))
    known = known.where(uniform("doc_id", seed=3) < min(1.0, limit / max(1, known.count()))).dropDuplicates(["doc_id"])
    return table.join(broadcast_if_small(known), "doc_id")


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Fit the trees on the labelled documents and score every document.

    ``labels`` has ``doc_id, quality``.  Returns ``doc_id, held_out, score,
    predicted``, one row per row of ``docs``; ``score`` is the chance of good quality.
    Null and empty texts are scored like any others, from statistics of zero.
    Without labels every document gets the same score of 0.5.
    """
    table = materialize(document_statistics(docs))
    rows = labelled_rows(table, labels, "quality").select("statistics", "y").toPandas()
    x = np.array(rows["statistics"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    trees = fit_trees(x, rows["y"].to_numpy(dtype=float))

    scored = table.mapInArrow(trees.scorer(), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject; rows without ``doc_id`` stay."""
    rejected = materialize(score_quality(docs, labels).where("predicted = 0").select("doc_id").distinct())
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(docs.columns)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of the corpus."""
    return score_quality(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
