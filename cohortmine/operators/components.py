"""Connected components of a graph held in a DataFrame of edges.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn any graph into stars around the
smallest node of each component in a logarithmic number of rounds.  Every step
is a partial aggregation and a join, so no component is ever gathered in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the smallest node of its component.

    ``edges`` holds two LONG columns, in any order and with repeats; loops are
    ignored.  Returns ``node, component``, one row per node, the smallest nodes
    included.  No edges give no rows.
    """
    a, b = edges.columns
    edges = materialize(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = materialize(_small_star(_large_star(edges)))
        last, state = state, _state(edges)
        if state == last:
            break
    return edges.toDF("node", "component").union(edges.select("v", "v").distinct())
