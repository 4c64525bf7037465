"""Streaming jobs over landed measurement and text files.

Every ``*_stream`` function runs its query with an ``availableNow``
trigger: it processes whatever has landed since the last run, commits the
progress to its checkpoint and returns the current result table.  The
matching ``start_*`` function returns the running query for continuous use.

Exactly-once output comes from three patterns:

* file sink (``strong_expression_stream``): the sink's own commit log;
* aggregation in complete mode (``cancer_counts_stream``,
  ``daily_gene42_counts_stream``): state lives in the checkpoint and each
  micro-batch replaces the small result table;
* ``foreachBatch`` outputs keyed by batch id (``expression_file_ingest``,
  ``patient_baskets_upsert``): a replayed batch overwrites exactly what it
  wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmine.functions.columns import CANCERS, STRONG_THRESHOLD, is_strong, row_count
from cohortmine.operators import cohort as C
from cohortmine.session import materialize
from cohortmine.sources import text as T
from cohortmine.sources.tables import EXPRESSION_SCHEMA, LINES_SCHEMA


# Files are never too old to be read; the file source's default would skip
# those a week older than the newest.
MAX_FILE_AGE = "36500d"


def expression_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Measurements landing as Parquet files, read in arrival (file modification) order."""
    reader = spark.readStream.schema(EXPRESSION_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def utc_day(ts: str) -> F.Column:
    """Calendar day of a UTC wall-clock timestamp (stored without zone), whatever the session zone."""
    return F.to_date(F.col(ts).cast("timestamp_ntz"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _read_or_empty(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The table at ``path``, or ``empty`` while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return empty


def _refuse_new_start(spark: SparkSession, checkpoint_dir: str, table_dir: str) -> None:
    """Batches are numbered by the checkpoint, so a new one must not write over an existing table."""

    def exists(path: str) -> bool:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)

    if exists(table_dir) and not exists(f"{checkpoint_dir}/metadata"):
        raise ValueError(f"{table_dir} was written with another checkpoint than {checkpoint_dir}; use that one or a new table")


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


# --------------------------------------------------------- running counts


def static_diagnoses(patients: DataFrame, cancers: tuple[str, ...] = CANCERS) -> DataFrame:
    """Cancer diagnoses of the registry, kept in executor storage for a stream's micro-batches.

    Without this every micro-batch of a stream-static join would re-read
    the registry and re-split every disease list.
    """
    return C.cancer_diagnoses(patients, cancers).persist(StorageLevel.MEMORY_AND_DISK)


def gene42_pairs(stream: DataFrame, patients: DataFrame, gene: str = "42", threshold: float = STRONG_THRESHOLD,
                 cancers: tuple[str, ...] = CANCERS, diagnoses: DataFrame | None = None) -> DataFrame:
    """Strong measurements of ``gene`` joined to the (static) cancer diagnoses."""
    carriers = stream.where((F.col("gene_id") == F.lit(gene)) & is_strong("expression_value", threshold))
    static = diagnoses if diagnoses is not None else C.cancer_diagnoses(patients, cancers)
    return carriers.select("patient_id", "measured_at").join(static, "patient_id")


def start_cancer_counts_stream(
    spark: SparkSession, landing_dir: str, patients: DataFrame, checkpoint_dir: str, result_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query keeping per-diagnosis strong gene-42 counts current in ``result_dir``."""
    counts = (
        gene42_pairs(expression_stream(spark, landing_dir), patients, diagnoses=static_diagnoses(patients))
        .groupBy("disease")
        .agg(row_count().alias("n_rows"))
    )
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_table(result_dir))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def cancer_counts_stream(
    spark: SparkSession, landing_dir: str, patients: DataFrame, checkpoint_dir: str, result_dir: str
) -> DataFrame:
    """Process newly landed measurements and return the current per-diagnosis counts."""
    _run(start_cancer_counts_stream(spark, landing_dir, patients, checkpoint_dir, result_dir))
    empty = spark.createDataFrame([], "disease string, n_rows bigint")
    return _read_or_empty(spark, result_dir, empty)


def start_daily_gene42_counts_stream(
    spark: SparkSession, landing_dir: str, patients: DataFrame, checkpoint_dir: str, result_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query counting strong gene-42 pairs per measurement day and diagnosis.

    No watermark is set, because rows may arrive more than a year after
    they were measured and none may be dropped; the state is one counter per
    (day, diagnosis), bounded by the calendar rather than by the data volume.
    """
    counts = (
        gene42_pairs(expression_stream(spark, landing_dir), patients, diagnoses=static_diagnoses(patients))
        .groupBy(utc_day("measured_at").alias("day"), "disease")
        .agg(row_count().alias("n_rows"))
    )
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_table(result_dir))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def daily_gene42_counts_stream(
    spark: SparkSession, landing_dir: str, patients: DataFrame, checkpoint_dir: str, result_dir: str
) -> DataFrame:
    """Process newly landed measurements and return the current per-day, per-diagnosis counts."""
    _run(start_daily_gene42_counts_stream(spark, landing_dir, patients, checkpoint_dir, result_dir))
    empty = spark.createDataFrame([], "day date, disease string, n_rows bigint")
    return _read_or_empty(spark, result_dir, empty)


# ------------------------------------------------------------ append sinks


def start_strong_expression_stream(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start appending strong measurements, unchanged, to a Parquet table (exactly once)."""
    strong = expression_stream(spark, landing_dir).where(is_strong("expression_value"))
    return (
        strong.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def strong_expression_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str) -> DataFrame:
    """Append newly landed strong measurements and return the table written so far."""
    _run(start_strong_expression_stream(spark, landing_dir, checkpoint_dir, table_dir))
    return _read_or_empty(spark, table_dir, spark.createDataFrame([], EXPRESSION_SCHEMA))


def start_expression_file_ingest(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str, quarantine_dir: str,
    trigger: dict | None = None, files_per_batch: int = 1000,
) -> StreamingQuery:
    """Start parsing landed expression files, up to ``files_per_batch`` files per micro-batch.

    Good lines go to ``table_dir`` and unparsable ones to ``quarantine_dir``,
    each below a ``batch_id=<n>`` folder that a replay of the batch replaces.
    The file source remembers processed files in the checkpoint.  A file
    delivered again under a new path adds nothing: lines whose ``file_name``
    and ``line_no`` an earlier batch or an earlier file has handled are left out.
    """
    _refuse_new_start(spark, checkpoint_dir, table_dir)
    keys = ["file_name", "line_no"]
    handled = spark.createDataFrame([], "file_name string, line_no bigint, batch_id int")
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    lines = lines.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"))

    def write(batch: DataFrame, batch_id: int) -> None:
        unnamed = F.col("file_name").isNull() | F.col("line_no").isNull()
        first = F.min("file").over(Window.partitionBy(*keys))
        batch = batch.withColumn("first", first).where(unnamed | (F.col("file") == F.col("first"))).drop("file", "first")
        earlier = [_read_or_empty(spark, path, handled).select(*keys, "batch_id") for path in (table_dir, quarantine_dir)]
        earlier = earlier[0].union(earlier[1]).where(F.col("batch_id") < batch_id)
        parsed = T.parse_expression_lines(materialize(batch.join(earlier, keys, "left_anti")))
        parsed.rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        parsed.quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    return (
        lines.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def expression_file_ingest(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Parse newly landed expression files and return all parsed rows so far."""
    _run(start_expression_file_ingest(spark, landing_dir, checkpoint_dir, table_dir, quarantine_dir))
    empty = spark.createDataFrame(
        [], "file_name string, line_no bigint, patient_id string, gene_id string, expression_value double"
    )
    return _read_or_empty(spark, table_dir, empty.withColumn("batch_id", F.lit(0))).drop("batch_id")


# ------------------------------------------------------------------ upsert

# Hash buckets of the basket table; a batch rewrites only the buckets it touches.
BASKET_BUCKETS = 64


def patient_bucket(n_buckets: int = BASKET_BUCKETS) -> F.Column:
    """Bucket of a patient id in the basket table."""
    return F.pmod(F.xxhash64("patient_id"), F.lit(n_buckets)).cast("int")


def _latest_versions(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    try:
        log = spark.read.parquet(f"{table_dir}/versions").select("bucket", "version")
    except AnalysisException:
        return None
    if below is not None:
        log = log.where(F.col("version") < below)
    return log.groupBy("bucket").agg(F.max("version").alias("version"))


def current_baskets(
    spark: SparkSession, table_dir: str, below: int | None = None, buckets: DataFrame | None = None
) -> DataFrame | None:
    """The basket table as committed (before version ``below``, restricted to ``buckets`` if given).

    Each bucket's newest committed version comes from the small version log
    (at most one row per bucket, so it is collected), and only those
    snapshot folders are read.
    """
    latest = _latest_versions(spark, table_dir, below)
    if latest is None:
        return None
    if buckets is not None:
        latest = latest.join(buckets, "bucket", "left_semi")
    pairs = latest.collect()
    if not pairs:
        return None
    root = f"{table_dir}/snapshots"
    paths = [f"{root}/bucket={r['bucket']}/version={r['version']}" for r in pairs]
    return spark.read.option("basePath", root).parquet(*paths).select("patient_id", "genes", "bucket")


def merge_baskets(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """Union of old and new genes per patient; a patient seen first gets a new row."""
    if current is None:
        return new.select("patient_id", "genes")
    empty = F.array().cast("array<int>")
    old = current.select("patient_id", F.col("genes").alias("old"))
    add = new.select("patient_id", F.col("genes").alias("add"))
    return old.join(add, "patient_id", "full_outer").select(
        "patient_id",
        F.sort_array(F.array_union(F.coalesce("old", empty), F.coalesce("add", empty))).alias("genes"),
    )


def start_patient_baskets_upsert(
    spark: SparkSession, landing_dir: str, patients: DataFrame, checkpoint_dir: str, table_dir: str,
    trigger: dict | None = None, n_buckets: int = BASKET_BUCKETS,
) -> StreamingQuery:
    """Start merging each batch's strong genes into the per-patient basket table.

    The table is split into hash buckets of ``patient_id``.  Batch ``n``
    writes ``bucket=b/version=n`` for each bucket it touches, as the merge of
    that bucket's newest version before ``n`` with the batch's baskets, then
    records ``(b, n)`` in the version log.  Re-running a batch rebuilds the
    same folders, so it is harmless; readers only see logged versions.
    Older versions are kept (the job never deletes what earlier runs wrote).
    """
    _refuse_new_start(spark, checkpoint_dir, table_dir)
    cohort = static_diagnoses(patients).select("patient_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = materialize(
            C.patient_gene_baskets(C.strong_expression(batch), cohort).withColumn("bucket", patient_bucket(n_buckets))
        )
        touched = new.select("bucket").distinct()
        previous = current_baskets(spark, table_dir, below=batch_id, buckets=touched)
        merged = materialize(
            merge_baskets(previous, new).withColumn("bucket", patient_bucket(n_buckets))
        )
        (
            merged.withColumn("version", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "version")
            .parquet(f"{table_dir}/snapshots")
        )
        touched.withColumn("version", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table_dir}/versions/batch={batch_id}"
        )

    return (
        expression_stream(spark, landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def patient_baskets_upsert(
    spark: SparkSession, landing_dir: str, patients: DataFrame, checkpoint_dir: str, table_dir: str
) -> DataFrame:
    """Merge newly landed measurements into the basket table and return its current state."""
    _run(start_patient_baskets_upsert(spark, landing_dir, patients, checkpoint_dir, table_dir))
    current = current_baskets(spark, table_dir)
    if current is None:
        return spark.createDataFrame([], "patient_id string, genes array<int>")
    return current.drop("bucket")
