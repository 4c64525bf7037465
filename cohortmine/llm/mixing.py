"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws the exponential key ``-ln(u) / weight`` (Efraimidis and
Spirakis, 2006); taking a source's documents in key order is a weighted sample
without replacement.  A source whose budget exceeds its size is taken whole as
often as it fits, and the rest of the budget is filled in key order.

The order is never made by one task: documents fall into buckets of the key, and
bucket totals decide all but the one bucket per source in which the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortmine.llm.rows import add_columns, broadcast_if_small, pack, uniform, words
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
BUCKET_ROWS = 20_000


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Word budget of every source: shares by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source with ``source, source_size``.  Sources take the
    weights in turn by code point order, null last.  What a full source can't take
    goes to the others by weight.  Adds ``target``.

    Filling all sources to a common level per weight gives these targets.  With the
    sources ordered by how soon they are full, the level is the largest of
    (budget - capacity before) / (weight from here on).
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("capacity", F.col("source_size") * float(max_epochs))
    every = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    by_fill = W.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(W.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(W.currentRow, W.unboundedFollowing)
    budget = F.sum("source_size").over(every) * share
    level = (budget - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        table.withColumn("level", level)
        .withColumn("target", F.least("capacity", F.max("level").over(every) * F.col("weight")))
        .drop("weight", "capacity", "level")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 5,
) -> DataFrame:
    """How often each document goes into the mix.

    ``size`` measures a document against the budgets; ``quality`` (above 0, at most
    1; anything else counts as 1) makes its selection likelier.  Adds ``size,
    source_size, target, times``; existing columns of these names are replaced.
    Documents are taken whole, so each source ends within half a document of its
    budget.  Rows that repeat a document are taken or left together.  Null is a
    source of its own.  The same rows always give the same mix.
    """
    new = ("size", "source_size", "target", "times")
    measured = docs.select(
        pack(docs, new).alias("row"),
        "doc_id",
        "source",
        size.cast("long").alias("size"),
        (F.lit(1.0) if quality is None else quality).alias("quality"),
    )
    weight = F.when((F.col("quality") > 0) & (F.col("quality") <= 1), F.col("quality")).otherwise(1.0)
    measured = measured.withColumn("key", -F.log(uniform("doc_id", "size", seed=seed)) / weight)
    n_buckets = max(16, math.ceil(docs.count() / BUCKET_ROWS))
    measured = measured.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * n_buckets))

    slim = materialize(measured.select("source", "size", "key", "bucket"))
    totals = materialize(slim.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sizes = totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = materialize(
        source_targets(sizes, weights, share, max_epochs)
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )

    # The bucket of each source in which its budget ends, and the last key taken there.
    same_source = F.col("source").eqNullSafe(F.col("of"))
    upto = F.sum("bucket_size").over(W.partitionBy("source").orderBy("bucket"))
    last = (
        totals.withColumn("before", upto - F.col("bucket_size"))
        .join(targets, same_source)
        .where("before < rest")
        .groupBy("of", "rest")
        .agg(F.max(F.struct("bucket", "before")).alias("last"))
        .select("of", "rest", F.col("last.bucket").alias("last_bucket"), "last.before")
    )
    last = materialize(last)
    in_order = W.partitionBy("of").orderBy("key").rowsBetween(W.unboundedPreceding, W.currentRow)
    cut = (
        slim.join(broadcast_if_small(last), same_source & (F.col("bucket") == F.col("last_bucket")))
        .withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("of", "last_bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("last_key"))
        .withColumnRenamed("of", "cut_of")
    )
    plan = materialize(targets.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "rest"))
    sampled = (F.col("bucket") < F.col("last_bucket")) | (
        (F.col("bucket") == F.col("last_bucket")) & (F.col("key") <= F.col("last_key"))
    )
    return measured.join(broadcast_if_small(plan), same_source).select(
        *add_columns(
            "row",
            size=F.col("size"),
            source_size=F.col("source_size"),
            target=F.col("target"),
            times=(F.col("epochs") + F.when(sampled, 1).otherwise(0)).cast("int"),
        )
    )


def word_count(text: str = "text") -> Column:
    return F.size(words(text)).cast("long")


def plain_text_share(text: str = "text") -> Column:
    """A quality weight from 0.05 to 1 that falls with the markup symbols per word."""
    symbols = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[#*$%&|<>]"))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(word_count(text), F.lit(1)))


def resample_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as many times as its source's budget takes it, with unchanged columns."""
    mixed = mix_sources(docs, word_count(), plain_text_share())
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("times")))
    return mixed.where("times > 0").withColumn("repeat", repeats).select(*(f"`{c}`" for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    docs = load_table(spark, data_dir, "documents")
    docs = materialize(docs.select("doc_id", "source", word_count().alias("n_words"), plain_text_share().alias("weight")))
    mixed = mix_sources(docs, F.col("n_words"), F.col("weight"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source")
