"""Analyses of the cohort and of mined rules: markers, gene modules, suggestions and trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import canonical_items, is_strong
from cohortmine.operators import applied_rules as A
from cohortmine.operators import cohort as C
from cohortmine.operators import measurements as M
from cohortmine.operators.chains import target_chains
from cohortmine.operators.heavy_sets import heaviest_itemsets
from cohortmine.operators.itemsets import itemset_support, mine_itemsets
from cohortmine.operators.modules import item_modules
from cohortmine.operators.normalisation import quantile_normalised
from cohortmine.operators.rules import association_rules
from cohortmine.operators.sequences import frequent_sequences, gene_onsets
from cohortmine.operators.set_tests import group_itemsets
from cohortmine.operators.similar_sets import similar_sets
from cohortmine.plans.cohort_jobs import gene_baskets
from cohortmine.session import job_dir, materialize
from cohortmine.sources.sinks import write_table
from cohortmine.sources.tables import load_table


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.check_measurements(*(load_table(spark, data_dir, name) for name in ("expression", "patients", "genes")))


def _latest(spark: SparkSession, data_dir: str, checked: DataFrame | None = None) -> DataFrame:
    checked = _checked(spark, data_dir) if checked is None else checked
    return M.latest_values(checked, load_table(spark, data_dir, "expression").count())


def analysis_ready_expression(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One valid value per registered patient and panel gene, written as a table.

    Rows that can't be used are written unchanged, with the reason, to ``quarantine``.
    """
    out = job_dir(spark, "analysis_ready_expression", output_dir)
    checked = _checked(spark, data_dir)
    write_table(checked.where(F.col("reason").isNotNull()).drop("patient", "gene"), f"{out}/quarantine")
    return write_table(_latest(spark, data_dir, checked), f"{out}/table")


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes whose expression differs between cancer patients and all other patients."""
    cohort = C.cohort_patients(load_table(spark, data_dir, "patients"))
    n_rows = load_table(spark, data_dir, "expression").count()
    return M.differential_expression(_latest(spark, data_dir), cohort, n_rows=n_rows)


def drug_response_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis, the genes whose strong expression goes with another drug response."""
    patients = load_table(spark, data_dir, "patients")
    return M.response_markers(_latest(spark, data_dir), patients, C.cancer_diagnoses(patients))


def gene_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modules of genes that cancer patients tend to express strongly together."""
    baskets = gene_baskets(load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients"))
    found = item_modules(materialize(baskets.select(F.col("genes").alias("items"))))
    return found.withColumnsRenamed({"item": "gene_id", "n_baskets": "n_patients"})


def cancer_marker_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, max_size: int = 10
) -> DataFrame:
    """Frequent gene sets of cancer patients with their support among all other patients.

    ``ratio`` is the support in the cohort over that of the others, whose baskets
    follow the same rules; it is null if no other patient holds the set.
    """
    expression, patients = load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients")
    cohort = materialize(gene_baskets(expression, patients).select(F.col("genes").alias("items")))
    itemsets = materialize(mine_itemsets(cohort, min_support, max_size).itemsets)
    others = patients.join(C.cohort_patients(patients).select("patient_id"), "patient_id", "left_anti")
    baskets = C.patient_gene_baskets(C.strong_expression(expression), others)
    baskets = materialize(baskets.select(F.col("genes").alias("items")))
    n_others = baskets.count()
    counts = itemset_support(baskets, itemsets).withColumnRenamed("support_count", "other_count")
    other_support = F.try_divide("other_count", F.lit(n_others))
    return itemsets.join(counts, "itemset").select(
        "itemset",
        "support_count",
        "support",
        "other_count",
        other_support.alias("other_support"),
        F.try_divide("support", other_support).alias("ratio"),
    )


def _baskets(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    baskets = load_table(spark, data_dir, "baskets").where(F.col("items").isNotNull())
    return baskets.select(column, canonical_items("items").alias("items"))


def basket_recommendations(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, max_size: int = 10, min_confidence: float = 0.5
) -> DataFrame:
    """Items that each basket lacks and that rules mined from all baskets suggest for it."""
    tx = _baskets(spark, data_dir, "basket_id")
    itemsets = materialize(mine_itemsets(tx.select("items"), min_support, max_size).itemsets)
    return A.recommendations(tx, itemsets, association_rules(itemsets, min_confidence))


def rule_stability(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, max_size: int = 10, min_confidence: float = 0.5
) -> DataFrame:
    """Rules of the earlier and the later half of the baskets, with the change in confidence."""
    return A.rule_stability(_baskets(spark, data_dir, "created_at"), "created_at", min_support, max_size, min_confidence)


# Reference SQL (DuckDB dialect, over the tables registered as views).

_VALUES = """
good AS (
  SELECT DISTINCT trim(e.patient_id) AS patient_id, g.gene_id, expression_value, measured_at, received_at
  FROM expression e
  JOIN (SELECT DISTINCT gene_id FROM genes) g
    ON regexp_full_match(e.gene_id, '[0-9]+') AND TRY_CAST(e.gene_id AS INTEGER) = g.gene_id
  WHERE trim(e.patient_id) IN (SELECT patient_id FROM patients)
    AND expression_value IS NOT NULL AND NOT isnan(expression_value)
),
vals AS (
  SELECT patient_id, gene_id, measured_at, count(*) AS n_values, median(expression_value) AS expression_value
  FROM good GROUP BY patient_id, gene_id, measured_at
  QUALIFY row_number() OVER (PARTITION BY patient_id, gene_id ORDER BY measured_at DESC) = 1
),
diagnoses AS (
  SELECT DISTINCT patient_id, disease
  FROM (SELECT patient_id, unnest(string_split(diseases, ' ')) AS disease FROM patients)
  WHERE regexp_matches(disease, 'prostate-cancer|breast-cancer|pancreatic-cancer|leukemia|lymphoma')
)"""

ANALYSIS_READY_EXPRESSION_SQL = "WITH" + _VALUES + " SELECT * FROM vals"

# All columns but ``significant``.
DIFFERENTIAL_EXPRESSION_SQL = "WITH" + _VALUES + """,
placed AS (
  SELECT gene_id, patient_id IN (SELECT patient_id FROM diagnoses) AS c,
    rank() OVER (PARTITION BY gene_id ORDER BY expression_value) AS r,
    count(*) OVER (PARTITION BY gene_id, expression_value) AS t
  FROM vals
),
sums AS (
  SELECT gene_id, count(*) FILTER (c) AS n_cohort, count(*) FILTER (NOT c) AS n_other, count(*)::DOUBLE AS n,
    sum(r + (t - 1) / 2) FILTER (c) AS ranks, sum(t * t - 1)::DOUBLE AS ties
  FROM placed GROUP BY gene_id
),
shares AS (
  SELECT *, (ranks - n_cohort * (n_cohort + 1) / 2) / (n_cohort * n_other) AS superiority
  FROM sums WHERE n_cohort > 0 AND n_other > 0
)
SELECT gene_id, n_cohort, n_other, superiority,
  CASE WHEN ties = n * n * n - n THEN 0 ELSE
    (superiority - 0.5) * n_cohort * n_other / sqrt(n_cohort * n_other / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
FROM shares
"""

DRUG_RESPONSE_MARKERS_SQL = "WITH" + _VALUES + """,
grouped AS (
  SELECT disease, gene_id, expression_value > 1250000 AS strong, drug_response AS x
  FROM vals
  JOIN diagnoses USING (patient_id)
  JOIN (SELECT DISTINCT patient_id, drug_response FROM patients) USING (patient_id)
  WHERE drug_response IS NOT NULL AND NOT isnan(drug_response)
),
stats AS (
  SELECT disease, gene_id, count(*) FILTER (strong) AS n_strong, count(*) FILTER (NOT strong) AS n_weak,
    avg(x) FILTER (strong) AS mean_strong, avg(x) FILTER (NOT strong) AS mean_weak,
    var_samp(x) FILTER (strong) AS v_strong, var_samp(x) FILTER (NOT strong) AS v_weak
  FROM grouped GROUP BY ALL
)
SELECT disease, gene_id, n_strong, n_weak, mean_strong, mean_weak,
  round((mean_strong - mean_weak) / nullif(sqrt(v_strong / n_strong + v_weak / n_weak), 0), 6) AS t
FROM stats WHERE n_strong >= 2 AND n_weak >= 2
"""


def strong_gene_sequences(
    spark: SparkSession, data_dir: str, largest_gap_days: int = 90, min_support: float = 0.001, max_size: int = 10
) -> DataFrame:
    """Genes that turn strong one after another in cancer patients, each soon after the one before.

    A gene turns strong at its earliest strong measurement.  A sequence needs two patients
    and the share ``min_support`` of all cohort patients with a strong gene.
    """
    expression, patients = load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients")
    onsets = gene_onsets(expression.where(is_strong("expression_value")), C.cohort_patients(patients))
    found = frequent_sequences(onsets, timedelta(days=largest_gap_days), min_support, max_size=max_size)
    return found.withColumnRenamed("items", "genes")


def top_expression_gene_sets(spark: SparkSession, data_dir: str, k: int = 100, max_size: int = 10) -> DataFrame:
    """The gene sets that carry the most expression in cancer patients.

    The total of a set is the sum of its genes' strong values over all patients who
    strongly express every one of them, from the analysis-ready measurements.
    """
    strong = _latest(spark, data_dir).where(is_strong("expression_value"))
    cohort = C.cohort_patients(load_table(spark, data_dir, "patients")).select("patient_id").distinct()
    strong = strong.join(cohort, "patient_id", "left_semi").select("patient_id", "gene_id", "expression_value")
    return heaviest_itemsets(strong, k, max_size).withColumnsRenamed({"n_subjects": "n_patients", "total": "total_expression"})


def similar_patients(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """All pairs of cancer patients with similar strongly expressed genes, within and across diagnoses.

    ``same_diagnosis`` tells whether the two have a diagnosis in common, as written.
    """
    expression, patients = load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients")
    diagnoses = C.cancer_diagnoses(patients).groupBy("patient_id").agg(F.collect_set("disease").alias("diseases"))
    baskets = gene_baskets(expression, patients).join(diagnoses, "patient_id")
    found = similar_sets(baskets.select("patient_id", "genes", "diseases"), threshold)
    return found.withColumnsRenamed({"a": "patient_a", "b": "patient_b", "same_label": "same_diagnosis"})


def regulation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gene's chain of regulated genes, and the cancer patients who strongly express all of it."""
    genes = load_table(spark, data_dir, "genes").select("gene_id", F.when(F.col("target") >= 0, F.col("target")))
    baskets = gene_baskets(load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients"))
    found = target_chains(genes, baskets.select("patient_id", F.explode("genes")))
    return found.withColumnsRenamed({"item": "gene_id", "n_subjects": "n_patients"})


def normalised_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-ready expression values, made comparable between patients by quantile normalisation."""
    values = _latest(spark, data_dir).select("patient_id", "gene_id", "expression_value")
    return quantile_normalised(values).withColumnRenamed("normalised", "normalised_value")


def cancer_gene_set_tests(spark: SparkSession, data_dir: str, min_support: float = 0.1, max_size: int = 10) -> DataFrame:
    """Gene sets that go with cancer among all registered patients, corrected for the number of sets tested."""
    patients = load_table(spark, data_dir, "patients")
    baskets = C.patient_gene_baskets(C.strong_expression(load_table(spark, data_dir, "expression")), patients)
    cohort = C.cohort_patients(patients).select("patient_id").distinct().withColumn("in_group", F.lit(True))
    marked = baskets.join(cohort, "patient_id", "left").select("genes", F.coalesce("in_group", F.lit(False)))
    return group_itemsets(marked, min_support, max_size).withColumnRenamed("n_group", "n_cohort")
