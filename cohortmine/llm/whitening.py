"""Whitening of embeddings: leading components of equal variance without correlation.

The fit reads each different vector once, so that masses of copies don't bend the axes.
Vectors lie on an integer grid, which keeps their sums exact at any number of rows; the
covariance is summed from centred values.  Only that matrix, whose size depends on the
dimension and not on the rows, reaches the Spark driver, where ``eigen`` slices its spectrum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.eigen import leading_eigenpairs
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

COMPONENTS = 16
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
# Entries from here on have no place on the grid.
GRID_LIMIT = 2.0**56


class Whitening(NamedTuple):
    """A fitted whitening: ``((x - sums / n) @ axes) / sqrt(variances)``."""

    n: int
    """Number of different vectors of the fit."""
    sums: list[int]
    """Their sum in each dimension."""
    axes: np.ndarray
    """Unit eigenvectors of their covariance as columns, by falling eigenvalue."""
    variances: np.ndarray
    """The eigenvalues of ``axes``."""
    total: float
    """Trace of the covariance."""
    identity_error: float
    """Largest difference between the covariance of the whitened vectors and the identity."""


def grid_vectors(vectors: DataFrame, embedding: str = "embedding", steps: int = GRID_STEPS, origin: int = GRID_ORIGIN) -> DataFrame:
    """Put embeddings on an integer grid: ``vec_id, x`` with ``x = floor(steps * entry) + origin``.

    Rows whose embedding is null or holds a null, non-finite or enormous entry are left out.
    """
    usable = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < GRID_LIMIT))
    x: Column = F.transform(embedding, lambda c: F.floor(c.cast("double") * steps) + origin)
    return vectors.where(usable).select("vec_id", x.alias("x"))


def _integers(values: np.ndarray, growth: float) -> np.ndarray:
    """``values`` as Python integers where results ``growth`` times as large could overflow."""
    return values if float(np.abs(values.astype(float)).max(initial=0.0)) * growth < 2.0**62 else values.astype(object)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            sums = [str(s) for s in _integers(x, batch.num_rows).sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums)], ["place", "total"])


def _centre(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """``x`` less the whole part of the mean, and ``x`` less the mean."""
    whole = np.array([s // n for s in sums], np.int64)
    return x - whole, (x - whole) - np.array([s % n for s in sums], object).astype(float) / n


def _products(n: int, sums: list[int], axes: np.ndarray) -> Callable:
    """Sums of the products of every two centred coordinates along ``axes``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, len(sums))
            along = _centre(x, n, sums)[1] @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    return multiply


def _covariance(fit: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> np.ndarray:
    found = fit.mapInArrow(_products(n, sums, axes), "place long, total double").groupBy("place").agg(F.sum("total"))
    out = np.zeros(axes.shape[1] ** 2)
    for place, total in found.collect():
        out[place] = total / n
    out = out.reshape(axes.shape[1], -1)
    return (out + out.T) / 2


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit up to ``components`` axes to the different ``x`` vectors (arrays of LONG) of a table.

    Vectors of another length than most are ignored.  Directions without variance are
    no components, so equal vectors and an empty table have none.
    """
    fit = materialize(vectors.select("x").distinct())
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length, n = lengths.first() or (0, 0)
    fit = fit.where(F.size("x") == length)
    sums = [0] * length
    if length:
        partial = fit.mapInArrow(_sum_up, "place long, total string")
        total = F.sum(F.col("total").cast("decimal(38,0)"))
        for place, value in partial.groupBy("place").agg(total).collect():
            sums[place] = int(value)
    covariance = _covariance(fit, n, sums, np.eye(length)) if length else np.zeros((0, 0))
    variances, axes = leading_eigenpairs(covariance, components)
    error = 0.0
    if len(variances):
        error = float(np.abs(_covariance(fit, n, sums, axes / np.sqrt(variances)) - np.eye(len(variances))).max())
    return Whitening(n, sums, axes, variances, float(np.trace(covariance)), error)


def apply_whitening(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Whitened coordinates of every vector: ``vec_id, whitened, deviation``.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sums) ** 2`` as a decimal,
    null beyond 38 digits.  Vectors of another length than the model's are left out.
    """
    n, sums, axes, variances = model[:4]
    rest = np.array([s % n if n else 0 for s in sums], object)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, len(sums))
            whole, centred = _centre(x, n, sums)
            exact = _integers(whole, float(len(sums)) * max(n, float(np.abs(whole.astype(float)).max(initial=0.0))))
            squares = (exact * exact).sum(axis=1).tolist()
            crossed = (exact @ rest.astype(exact.dtype)).tolist()
            own = sum(r * r for r in rest.tolist())
            deviation = [n * n * s - 2 * n * c + own for s, c in zip(squares, crossed)]
            along = (centred @ axes) / np.sqrt(variances)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * along.shape[1], along.ravel())
            text = [str(d) if d < 10**38 else None for d in deviation]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], lists, pa.array(text, pa.string())], ["vec_id", "whitened", "deviation"])

    rows = vectors.where(F.size("x") == len(sums)).select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    found = rows.mapInArrow(whiten, "vec_id long, whitened array<double>, deviation string")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings, one row per vector and component.

    ``deviation`` is null where it exceeds a LONG.
    """
    vectors = grid_vectors(load_table(spark, data_dir, "embeddings"))
    model = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    found = apply_whitening(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
