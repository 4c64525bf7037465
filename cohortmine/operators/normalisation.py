"""Quantile normalisation: every subject's values get the same distribution.

A subject's sorted values are the knots of a curve over positions from 0 to 1, and the common
curve is the mean of all subjects' curves.  Subjects with equally many values have their knots at
the same positions, so each such group is first averaged to one curve.  What remains depends on
how many values subjects have, not on how many subjects there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmine.operators.itemsets import maybe_broadcast
from cohortmine.session import materialize


def _at_all_places(sizes: list[int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sum of a task's curves, each weighed by its subjects, at every place a value can take.

    Among ``size`` values the places are the positions ``place / (2 * size)``: odd places belong to
    single values and those between them to ties.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = None
        for batch in batches:
            for size, n_subjects, curve in zip(batch["size"], batch["n_subjects"], batch["curve"]):
                sums = sums or {m: np.zeros(2 * m - 1) for m in sizes}
                knots = np.arange(1, 2 * size, 2) / (2 * size)
                for m, total in sums.items():
                    total += n_subjects * np.interp(np.arange(1, 2 * m) / (2 * m), knots, curve)
        for m, total in (sums or {}).items():
            yield pd.DataFrame({"size": m, "place": np.arange(1, 2 * m), "total": total})

    return add


def quantile_normalised(values: DataFrame) -> DataFrame:
    """Add ``normalised`` to rows of ``subject, item, value``, the first three columns of ``values``.

    Of ``n`` values in ascending order, the one at rank ``r`` lies at position ``(r - 0.5) / n``; equal
    values take the mean of their positions.  Null, NaN and infinite values are left out.
    """
    subject, item, value = values.columns[:3]
    rows = values.select(F.col(subject).alias("subject"), F.col(item).alias("item"), F.col(value).cast("double").alias("value"))
    rows = rows.where(F.abs("value") < float("inf"))
    own = Window.partitionBy("subject")
    ranked = own.orderBy("value")
    rows = materialize(
        # One sort serves all: the sum of the ranks of the first and the last of equal values, up to
        # which the count runs, and then the number of all values.
        rows.withColumns(
            {"nth": F.row_number().over(ranked), "place": F.rank().over(ranked) + F.count("*").over(ranked) - 1}
        ).withColumn("size", F.count("*").over(own).cast("int"))
    )
    knots = rows.groupBy("size", "nth").agg(F.avg("value").alias("mean"), F.count("*").alias("n_subjects"))
    curves = knots.groupBy("size").agg(
        F.max("n_subjects").alias("n_subjects"), F.transform(F.sort_array(F.collect_list(F.struct("nth", "mean"))), lambda k: k["mean"]).alias("curve")
    )
    curves = materialize(curves)
    # One number per distinct count of values.
    counts = {row["size"]: row["n_subjects"] for row in curves.select("size", "n_subjects").collect()}
    summed = curves.mapInPandas(_at_all_places(sorted(counts)), "size int, place long, total double")
    common = summed.groupBy("size", "place").agg((F.sum("total") / F.lit(float(sum(counts.values()) or 1))).alias("normalised"))
    # One row per place: their number grows with the items of a subject, not with the subjects.
    common = maybe_broadcast(common, sum(2 * size - 1 for size in counts))
    return rows.join(common, ["size", "place"]).select(
        F.col("subject").alias(subject), F.col("item").alias(item), F.col("value").alias(value), "normalised"
    )
