"""Frequent itemsets kept current while baskets arrive.

Besides the frequent sets, the state counts their border: sets that aren't frequent although all
their subsets are.  No other set can become frequent first, so a batch usually needs only its own
baskets.  All earlier baskets are read only for sets that enter the border, and then once per size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmine.functions.columns import row_count
from cohortmine.operators.baskets import transactions, validate_support
from cohortmine.operators.itemsets import extend_itemsets, itemset_support
from cohortmine.session import materialize
from cohortmine.streaming.jobs import MAX_FILE_AGE, _refuse_new_start, _run

COUNTS = "itemset array<int>, support_count bigint"


def update_counts(counts: DataFrame, new: DataFrame, all_baskets: DataFrame, n: int, min_support: float, max_size: int) -> DataFrame:
    """Counts of all items, all frequent sets and their border after the baskets ``new``.

    ``counts`` (``itemset, support_count``) is the result for the baskets before;
    ``all_baskets`` are those and the new ones, ``n`` in number.
    """
    items = new.select(F.explode("items").alias("item")).groupBy(F.array("item").alias("itemset")).agg(row_count().alias("support_count"))
    larger = materialize(counts.where(F.size("itemset") > 1))
    grown = larger.union(itemset_support(new, larger.select("itemset"))).union(items).union(counts.where(F.size("itemset") == 1))
    grown = materialize(grown.groupBy("itemset").agg(F.sum("support_count").alias("support_count")))
    levels = [grown.where(F.size("itemset") == 1)]
    for _ in range(1, max_size):
        frequent = levels[-1].where(F.col("support_count") / F.lit(n) >= F.lit(min_support))
        border = materialize(extend_itemsets(frequent.select("itemset")).select("itemset"))
        if border.isEmpty():
            break
        level = grown.join(border, "itemset", "left_semi")
        entered = materialize(border.join(grown, "itemset", "left_anti"))
        if not entered.isEmpty():
            level = level.union(itemset_support(all_baskets, entered))
        levels.append(materialize(level))
    return reduce(DataFrame.union, levels)


def _last_version(spark: SparkSession, table_dir: str, below: int | None = None) -> tuple[int | None, int]:
    """The newest finished batch (before ``below``) and the number of baskets up to it."""
    try:
        log = spark.read.schema("version bigint, n bigint").parquet(f"{table_dir}/versions/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, 0
    if below is not None:
        log = log.where(F.col("version") < below)
    last = log.agg(F.max(F.struct("version", "n")).alias("last")).first()["last"]
    return (last["version"], last["n"]) if last else (None, 0)


def _counts(spark: SparkSession, table_dir: str, version: int | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(f"{table_dir}/counts/batch={version}")


def current_itemsets(spark: SparkSession, table_dir: str, min_support: float = 0.3) -> DataFrame:
    """Frequent itemsets of all baskets so far: ``itemset, size, support_count, support``.

    ``min_support`` may not be below the one that the stream runs with.
    """
    version, n = _last_version(spark, table_dir)
    support = F.col("support_count") / F.lit(float(max(n, 1)))
    found = _counts(spark, table_dir, version).select("itemset", F.size("itemset").alias("size"), "support_count", support.alias("support"))
    return found.where(F.col("support") >= F.lit(min_support))


def start_frequent_itemsets_stream(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str,
    min_support: float = 0.3, max_size: int = 10, trigger: dict | None = None, max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start counting the itemsets of baskets that land as Parquet files with a column ``items``.

    Batch ``n`` writes its baskets and the new counts to folders of its own and then records
    itself in ``versions``.  A batch that runs again starts from the version before it and writes
    the same folders anew, so no basket counts twice; readers only see recorded versions.
    """
    validate_support(min_support)
    _refuse_new_start(spark, checkpoint_dir, table_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        own_dir = f"{table_dir}/baskets/batch={batch_id}"
        transactions(batch).write.mode("overwrite").parquet(own_dir)
        new = spark.read.schema("items array<int>").parquet(own_dir)
        before, n = _last_version(spark, table_dir, below=batch_id)
        n += new.count()
        # A folder of a later batch can't exist, as batches run in order.
        all_baskets = spark.read.schema("items array<int>").parquet(f"{table_dir}/baskets/*")
        counts = update_counts(_counts(spark, table_dir, before), new, all_baskets, n, min_support, max_size)
        counts.write.mode("overwrite").parquet(f"{table_dir}/counts/batch={batch_id}")
        version = spark.createDataFrame([(batch_id, n)], "version bigint, n bigint").coalesce(1)
        version.write.mode("overwrite").parquet(f"{table_dir}/versions/batch={batch_id}")

    baskets = spark.readStream.schema("items array<int>").option("maxFileAge", MAX_FILE_AGE)
    return (
        baskets.option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(count)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def frequent_itemsets_stream(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str, min_support: float = 0.3, max_size: int = 10
) -> DataFrame:
    """Count newly landed baskets and return the frequent itemsets of all baskets so far."""
    _run(start_frequent_itemsets_stream(spark, landing_dir, checkpoint_dir, table_dir, min_support, max_size))
    return current_itemsets(spark, table_dir, min_support)
