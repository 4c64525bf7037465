"""All three study jobs on a user's own measurements, with the user's own settings.

``study_from_text`` reads delivered text files by path; ``study`` takes two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import CANCERS, STRONG_THRESHOLD
from cohortmine.operators import cohort as C
from cohortmine.operators.itemsets import mine_itemsets
from cohortmine.operators.reports import itemsets_by_support
from cohortmine.operators.rules import association_rules
from cohortmine.plans.mining_jobs import write_support_report
from cohortmine.sources import text as T
from cohortmine.sources.sinks import write_report, write_rules, write_table


def study(
    expression: DataFrame,
    patients: DataFrame,
    output_dir: str,
    gene: str = "42",
    threshold: float = STRONG_THRESHOLD,
    cancers: tuple[str, ...] = CANCERS,
    min_support: float = 0.3,
    iterations: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Run jobs 1 to 3 and write their reports below ``output_dir``, replacing earlier ones.

    ``expression`` has ``patient_id, gene_id, expression_value`` and ``patients`` has
    ``patient_id, diseases``.  A diagnosis counts when it contains one of ``cancers``.
    Returns one row per result, ``job, items, consequent, n, confidence``: the strong
    measurements of ``gene`` per diagnosis (job 1), the frequent gene sets (job 2)
    and the rules between gene sets (job 3).
    """
    strong = C.strong_expression(expression, threshold)
    diagnoses = C.cancer_diagnoses(patients, cancers)
    cohort = diagnoses.select("patient_id")

    counts = C.count_pairs_by_disease(C.gene_carriers(expression.withColumn("measured_at", F.lit(None)), gene, threshold), diagnoses)
    counts = write_table(counts, f"{output_dir}/job1/table")
    order = [F.desc("n_rows"), F.asc("disease")]
    write_report(counts, ["disease", "n_rows"], order, f"{output_dir}/job1/report", single_file=True)

    baskets = write_table(C.patient_gene_baskets(strong, cohort, True), f"{output_dir}/job2/baskets")
    itemsets = mine_itemsets(baskets.select(F.col("genes").alias("items")), min_support, iterations).itemsets
    itemsets = write_table(itemsets, f"{output_dir}/job2/itemsets")
    write_support_report(itemsets_by_support(itemsets), f"{output_dir}/job2/report")

    baskets = write_table(C.patient_gene_baskets(strong, cohort, False), f"{output_dir}/job3/baskets")
    mined = mine_itemsets(
        baskets.select(F.col("genes").alias("items")), min_support, iterations + 1, strict_above_one=True
    )
    rules = write_table(association_rules(mined.itemsets, min_confidence), f"{output_dir}/job3/table")
    write_rules(rules, f"{output_dir}/job3/report")

    none, unknown = F.array().cast("array<string>"), F.lit(None).cast("double")
    parts = [
        counts.select(F.lit(1), F.array("disease"), none, F.col("n_rows"), unknown),
        itemsets.select(F.lit(2), F.col("itemset").cast("array<string>"), none, F.col("support_count"), unknown),
        rules.select(F.lit(3), "antecedent", "consequent", "support_count", "confidence"),
    ]
    columns = ("job", "items", "consequent", "n", "confidence")
    return parts[0].toDF(*columns).union(parts[1].toDF(*columns)).union(parts[2].toDF(*columns))


def study_from_text(spark: SparkSession, expression_path: str, patients_path: str, output_dir: str, **settings) -> DataFrame:
    """``study`` on folders of comma-separated text; unparsable values are kept in ``output_dir``/quarantine."""
    parsed = T.parse_expression_lines(T.read_lines(spark, expression_path))
    write_table(parsed.quarantine, f"{output_dir}/quarantine")
    expression = write_table(parsed.rows, f"{output_dir}/expression")
    return study(expression, T.read_patients(spark, patients_path), output_dir, **settings)
