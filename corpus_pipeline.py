"""From raw documents to the shuffled shards of a training corpus.

Each stage is a function of ``(spark, docs, data_dir)`` that returns the documents it
keeps.  ``run`` stores every stage's result as Parquet in the shared checkpoint folder and
reads it back for the next one, so that a lost executor costs a stage's missing tasks
and never an earlier stage.

All stages but the last return the columns of ``documents``.  Null and empty texts pass or
fail by the same rules as others, rows without ``doc_id`` are kept by the filters, and an
empty table gives an empty result; each operator's docstring says more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmine.llm.decontamination import drop_contaminated
from cohortmine.llm.mixing import resample_documents
from cohortmine.llm.near_duplicates import drop_near_duplicates
from cohortmine.llm.quality_classifier import drop_low_quality
from cohortmine.llm.sharding import shuffle_into_shards
from cohortmine.session import scratch_dir
from cohortmine.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, load_table(spark, data_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its share of the words."""
    return resample_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts; adds ``shard`` and ``slot``."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
