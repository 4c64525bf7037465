"""Session-level helpers: recommended settings, checkpoint and output folders.

Jobs never hard-code storage locations.  Lineage is cut in the folder the
cluster names in ``spark.checkpoint.dir``; reports go below
``spark.cohortmine.output.dir`` (or the SQL warehouse when that is unset),
both of which are shared file systems on a real cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cohortmine.output.dir"

# Rows that one task groups or sorts.
TASK_ROWS = 1_000_000

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# measured shuffle sizes, coalesces small partitions and splits skewed ones;
# UTC keeps calendar-day logic independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are tuned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _strip(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is set.

    ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``) wins.  When
    neither exists, a local session uses a folder below the SQL warehouse and a
    cluster session raises, as executors can't read each other's local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{_strip(warehouse)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable (executor-loss safe) checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession, n_rows: int) -> int:
    """How many tasks of about ``TASK_ROWS`` hold ``n_rows``, but enough to keep every core busy."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))


def together(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Bring rows of equal ``keys`` together, in tasks of about ``TASK_ROWS`` however many rows there are.

    Groups, windows and joins that need these keys together then shuffle nothing again.
    """
    return df.repartition(task_count(df.sparkSession, n_rows), *keys)


def in_ranges(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Bring rows into ascending ranges of ``keys``, one for each task of about ``TASK_ROWS``.

    Spark reads the rows twice, first to choose the ranges, so they are stored instead of worked out twice.
    Groups by these keys then shuffle nothing again.
    """
    return materialize(df).repartitionByRange(task_count(df.sparkSession, n_rows), *keys)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and reports by default."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return _strip(configured)
    return f"{_strip(spark.conf.get('spark.sql.warehouse.dir'))}/cohortmine"


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Output folder of one job: ``output_dir`` if given, else below the root."""
    return _strip(output_dir) if output_dir else f"{output_root(spark)}/{job}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint folder for intermediate tables."""
    return f"{_strip(checkpoint_dir(spark))}/{purpose}-{uuid.uuid4().hex}"
