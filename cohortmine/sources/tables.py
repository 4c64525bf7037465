"""Loading the study's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Reads are lazy, so the
filters and projections of the operators reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = (
    "expression",
    "patients",
    "genes",
    "expression_lines",
    "patient_lines",
    "basket_lines",
    "baskets",
)


# Layout of a measurement row, as delivered and as landed for streaming.
# Times are UTC wall-clock values stored without a zone.
EXPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("gene_id", T.StringType()),
        T.StructField("expression_value", T.DoubleType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Layout of a delivered text file, one row per physical line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: tuple[str, ...] = TABLES) -> None:
    """Expose the tables as temporary views for ``spark.sql``."""
    for name in names:
        load_table(spark, data_dir, name).createOrReplaceTempView(name)
