"""Predicting cancer status from a patient's strong-expression gene basket.

Features are built with Spark ML (a binary ``CountVectorizer`` over the
basket's gene ids) and a logistic regression is fitted on a deterministic
hash split of patients, so the split, the vocabulary count and the fit are
all distributed and repeatable.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import CANCERS, STRONG_THRESHOLD, names_cancer, strong_flag


class StatusModel(NamedTuple):
    model: PipelineModel
    metrics: DataFrame
    predictions: DataFrame


def labelled_baskets(
    expression: DataFrame,
    patients: DataFrame,
    threshold: float = STRONG_THRESHOLD,
    cancers: tuple[str, ...] = CANCERS,
) -> DataFrame:
    """One row per registered, measured patient: ``label`` (has a studied cancer) and strong ``genes``.

    Genes are the delivered ids as text; a measured patient with no strong
    gene has an empty basket.  ``collect_set`` combines map-side, so a
    patient's replicate rows never leave their partition.
    """
    strong_gene = F.when(strong_flag("expression_value", threshold), F.col("gene_id"))
    baskets = expression.groupBy("patient_id").agg(F.sort_array(F.collect_set(strong_gene)).alias("genes"))
    labels = patients.select("patient_id", names_cancer("diseases", cancers).cast("double").alias("label"))
    return labels.join(baskets, "patient_id")


def held_out(patient_id: str = "patient_id", folds: int = 5) -> F.Column:
    """Deterministic test-set membership: one fold in ``folds`` by hash of the patient id."""
    return F.pmod(F.xxhash64(patient_id), F.lit(folds)) == 0


def fit_status_model(data: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> StatusModel:
    """Fit on the training fold and report held-out AUC, accuracy and the majority-class baseline."""
    train = data.where(~held_out())
    test = data.where(held_out())
    # Without a size the vocabulary would keep the commonest genes only.
    n_genes = train.select(F.explode("genes").alias("gene")).agg(F.count_distinct("gene")).first()[0]
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="genes", outputCol="features", binary=True, vocabSize=max(1, n_genes)),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(train)
    predictions = model.transform(test).select("patient_id", "label", "prediction", "rawPrediction", "probability")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(predictions)
    summary = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.avg("label").alias("test_positive_rate"),
    )
    metrics = summary.select(
        F.lit(train.count()).cast("bigint").alias("n_train"),
        "n_test",
        F.lit(float(auc)).alias("test_auc"),
        "test_accuracy",
        F.greatest(F.col("test_positive_rate"), 1 - F.col("test_positive_rate")).alias("baseline_accuracy"),
    )
    return StatusModel(model, metrics, predictions.select("patient_id", "label", "prediction"))
