"""Model-training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmine.operators.model import fit_status_model, labelled_baskets
from cohortmine.sources.tables import load_table


def cancer_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancer-status classifier on strong-gene baskets; one row of held-out metrics.

    Columns: ``n_train, n_test, test_auc, test_accuracy, baseline_accuracy``
    (the accuracy of always predicting the majority class of the test fold).
    """
    data = labelled_baskets(load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients"))
    return fit_status_model(data).metrics
