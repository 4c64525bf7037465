"""Jobs over the measurement and patient tables.

Every job takes the session and the folder holding the tables.  Jobs that
publish a report also take an output folder (default: below
``cohortmine.session.output_root``); they write it, replacing earlier
output, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import CANCERS, STRONG_THRESHOLD
from cohortmine.operators import cohort as C
from cohortmine.operators.baskets import gene_target_support as _gene_target_support
from cohortmine.operators.baskets import pair_counts
from cohortmine.session import job_dir, materialize
from cohortmine.sources.sinks import write_baskets, write_report, write_table
from cohortmine.sources.tables import load_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "expression"), load_table(spark, data_dir, "patients")


def strong_expression(spark: SparkSession, data_dir: str, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Measurements above the strong threshold, as (patient, gene) pairs; a multiset."""
    return C.strong_expression(load_table(spark, data_dir, "expression"), threshold)


def gene42_carriers(spark: SparkSession, data_dir: str, gene: str = "42", threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Strong measurements of gene 42 (exact text), one row per measurement."""
    return C.gene_carriers(load_table(spark, data_dir, "expression"), gene, threshold)


def cohort_patients(spark: SparkSession, data_dir: str, cancers: tuple[str, ...] = CANCERS) -> DataFrame:
    """Patients whose disease list names a studied cancer."""
    return C.cohort_patients(load_table(spark, data_dir, "patients"), cancers)


def cancer_diagnoses(spark: SparkSession, data_dir: str, cancers: tuple[str, ...] = CANCERS) -> DataFrame:
    """One row per cancer diagnosis token of each patient."""
    return C.cancer_diagnoses(load_table(spark, data_dir, "patients"), cancers)


def diagnosis_strong_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (strong measurement, diagnosis) pairing of the same patient."""
    expression, patients = _inputs(spark, data_dir)
    return C.diagnosis_strong_join(C.strong_expression(expression), C.cancer_diagnoses(patients))


def disease_strong_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis, strong measurements over all genes of its patients, largest first."""
    expression, patients = _inputs(spark, data_dir)
    counts = C.count_pairs_by_disease(C.strong_expression(expression), C.cancer_diagnoses(patients))
    return C.order_disease_counts(counts)


def disease_gene_strong_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 for every gene at once: strong measurements per diagnosis and gene."""
    expression, patients = _inputs(spark, data_dir)
    counts = C.count_pairs_by_disease(
        C.strong_expression(expression), C.cancer_diagnoses(patients), by=("gene_id",)
    )
    return counts.select("disease", "gene_id", "n_rows")


def cancer_gene42_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gene: str = "42",
    threshold: float = STRONG_THRESHOLD,
    cancers: tuple[str, ...] = CANCERS,
) -> DataFrame:
    """Job 1: per cancer diagnosis, strong measurements of one gene joined to its patients.

    Writes the count table and the ordered report ``disease<TAB>n_rows``
    below ``output_dir``; returns the table ordered by count descending,
    then disease ascending.
    """
    expression, patients = _inputs(spark, data_dir)
    counts = C.count_pairs_by_disease(
        C.gene_carriers(expression, gene, threshold), C.cancer_diagnoses(patients, cancers)
    )
    out = job_dir(spark, "cancer_gene42_counts", output_dir)
    table = write_table(counts, f"{out}/table")
    write_report(
        table,
        ["disease", "n_rows"],
        [F.desc("n_rows"), F.asc("disease")],
        f"{out}/report",
        single_file=True,
    )
    return C.order_disease_counts(table)


def cancer_gene42_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis, distinct patients with a strong gene-42 measurement."""
    expression, patients = _inputs(spark, data_dir)
    counts = C.distinct_patients_by_disease(
        C.gene_carriers(expression), C.cancer_diagnoses(patients)
    )
    return C.order_disease_counts(counts, "n_patients")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis: patients, those measured, and those with a strong measurement."""
    expression, patients = _inputs(spark, data_dir)
    return C.cohort_sizes(expression, C.cancer_diagnoses(patients))


def disease_gene_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis and gene: distinct strong carriers and their share of the group."""
    expression, patients = _inputs(spark, data_dir)
    return C.disease_gene_carrier_share(C.strong_expression(expression), C.cancer_diagnoses(patients))


def approx_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis and gene, sketch-estimated distinct strong carriers."""
    expression, patients = _inputs(spark, data_dir)
    return C.approx_carrier_counts(C.strong_expression(expression), C.cancer_diagnoses(patients))


def disease_gene_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis and gene: carrier share in the group relative to all measured patients."""
    expression, patients = _inputs(spark, data_dir)
    return C.disease_gene_enrichment(C.strong_expression(expression), C.cancer_diagnoses(patients), expression)


def gene_baskets(expression: DataFrame, patients: DataFrame, integer_genes: bool = True) -> DataFrame:
    """Each cohort patient's strong genes as one basket ``(patient_id, genes)``."""
    cohort = C.cancer_diagnoses(patients).select("patient_id")
    return C.patient_gene_baskets(C.strong_expression(expression), cohort, integer_genes)


def patient_gene_baskets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-patient strong-gene baskets; also written as a transaction text folder."""
    expression, patients = _inputs(spark, data_dir)
    out = job_dir(spark, "patient_gene_baskets", output_dir)
    table = write_table(gene_baskets(expression, patients), f"{out}/table")
    write_baskets(table, f"{out}/transactions", items="genes")
    return table


def gene_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of genes, the cohort patients strongly expressing both."""
    expression, patients = _inputs(spark, data_dir)
    baskets = gene_baskets(expression, patients).select(F.col("genes").alias("items"))
    return pair_counts(baskets, "gene_a", "gene_b", "n_patients")


def gene_target_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each panel gene with a target, cohort baskets holding both genes."""
    expression, patients = _inputs(spark, data_dir)
    genes = load_table(spark, data_dir, "genes")
    # Materialised once: the operator counts the baskets and then joins them.
    return _gene_target_support(materialize(gene_baskets(expression, patients)), genes)


def comorbidity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two or three diseases patients have together, and how far that exceeds chance."""
    return C.comorbidity_sets(load_table(spark, data_dir, "patients"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the tables registered as views).  Each
# constant states what the job of the same name returns; the tests compare.

_DIAGNOSES = """
diagnoses AS (
  SELECT patient_id, disease
  FROM (SELECT patient_id, unnest(string_split(diseases, ' ')) AS disease FROM patients)
  WHERE disease LIKE '%prostate-cancer%' OR disease LIKE '%breast-cancer%'
     OR disease LIKE '%pancreatic-cancer%' OR disease LIKE '%leukemia%' OR disease LIKE '%lymphoma%'
),
strong AS (
  SELECT * FROM expression WHERE expression_value > 1250000 AND NOT isnan(expression_value)
)"""

STRONG_EXPRESSION_SQL = """
SELECT patient_id, gene_id FROM expression
WHERE expression_value > 1250000 AND NOT isnan(expression_value)
"""

GENE42_CARRIERS_SQL = """
SELECT patient_id, measured_at FROM expression
WHERE gene_id = '42' AND expression_value > 1250000 AND NOT isnan(expression_value)
"""

COHORT_PATIENTS_SQL = """
SELECT patient_id, diseases FROM patients
WHERE diseases LIKE '%prostate-cancer%' OR diseases LIKE '%breast-cancer%'
   OR diseases LIKE '%pancreatic-cancer%' OR diseases LIKE '%leukemia%' OR diseases LIKE '%lymphoma%'
"""

CANCER_DIAGNOSES_SQL = "WITH" + _DIAGNOSES + " SELECT patient_id, disease FROM diagnoses"

DIAGNOSIS_STRONG_JOIN_SQL = "WITH" + _DIAGNOSES + """
SELECT s.patient_id, s.gene_id, d.disease FROM strong s JOIN diagnoses d ON s.patient_id = d.patient_id
"""

DISEASE_STRONG_ROW_COUNTS_SQL = "WITH" + _DIAGNOSES + """
SELECT d.disease, count(*) AS n_rows
FROM strong s JOIN diagnoses d ON s.patient_id = d.patient_id
GROUP BY d.disease ORDER BY n_rows DESC, d.disease
"""

DISEASE_GENE_STRONG_COUNTS_SQL = "WITH" + _DIAGNOSES + """
SELECT d.disease, s.gene_id, count(*) AS n_rows
FROM strong s JOIN diagnoses d ON s.patient_id = d.patient_id
GROUP BY d.disease, s.gene_id
"""

CANCER_GENE42_COUNTS_SQL = "WITH" + _DIAGNOSES + """
SELECT d.disease, count(*) AS n_rows
FROM strong s JOIN diagnoses d ON s.patient_id = d.patient_id
WHERE s.gene_id = '42'
GROUP BY d.disease ORDER BY n_rows DESC, d.disease
"""

CANCER_GENE42_PATIENTS_SQL = "WITH" + _DIAGNOSES + """
SELECT d.disease, count(DISTINCT s.patient_id) AS n_patients
FROM strong s JOIN diagnoses d ON s.patient_id = d.patient_id
WHERE s.gene_id = '42'
GROUP BY d.disease ORDER BY n_patients DESC, d.disease
"""

COHORT_SIZES_SQL = "WITH" + _DIAGNOSES + """
, pd AS (SELECT DISTINCT patient_id, disease FROM diagnoses)
SELECT disease,
       count(*) AS n_patients,
       count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM expression)) AS n_measured,
       count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM strong)) AS n_with_basket
FROM pd GROUP BY disease
"""

DISEASE_GENE_CARRIER_SHARE_SQL = "WITH" + _DIAGNOSES + """
, pd AS (SELECT DISTINCT patient_id, disease FROM diagnoses),
sizes AS (SELECT disease, count(*) AS n_patients FROM pd GROUP BY disease),
carriers AS (
  SELECT pd.disease, s.gene_id, count(DISTINCT s.patient_id) AS n_carriers
  FROM strong s JOIN pd ON s.patient_id = pd.patient_id GROUP BY pd.disease, s.gene_id)
SELECT c.disease, c.gene_id, c.n_carriers, z.n_patients, c.n_carriers / z.n_patients AS share
FROM carriers c JOIN sizes z ON c.disease = z.disease
"""

PATIENT_GENE_BASKETS_SQL = "WITH" + _DIAGNOSES + """
SELECT patient_id, list_sort(list(DISTINCT CAST(gene_id AS INTEGER))) AS genes
FROM strong
WHERE regexp_full_match(gene_id, '[0-9]+') AND patient_id IN (SELECT patient_id FROM diagnoses)
GROUP BY patient_id
"""

GENE_PAIR_COUNTS_SQL = "WITH" + _DIAGNOSES + """
, pg AS (
  SELECT DISTINCT patient_id, CAST(gene_id AS INTEGER) AS gene FROM strong
  WHERE regexp_full_match(gene_id, '[0-9]+') AND patient_id IN (SELECT patient_id FROM diagnoses))
SELECT a.gene AS gene_a, b.gene AS gene_b, count(*) AS n_patients
FROM pg a JOIN pg b ON a.patient_id = b.patient_id AND a.gene < b.gene
GROUP BY a.gene, b.gene
"""

GENE_TARGET_SUPPORT_SQL = "WITH" + _DIAGNOSES + """
, pg AS (
  SELECT DISTINCT patient_id, CAST(gene_id AS INTEGER) AS gene FROM strong
  WHERE regexp_full_match(gene_id, '[0-9]+') AND patient_id IN (SELECT patient_id FROM diagnoses)),
n AS (SELECT count(DISTINCT patient_id) AS n FROM pg)
SELECT g.gene_id, g.target,
       (SELECT count(*) FROM pg a JOIN pg b ON a.patient_id = b.patient_id
        WHERE a.gene = g.gene_id AND b.gene = g.target) AS support_count,
       CASE WHEN (SELECT n FROM n) = 0 THEN NULL
            ELSE (SELECT count(*) FROM pg a JOIN pg b ON a.patient_id = b.patient_id
                  WHERE a.gene = g.gene_id AND b.gene = g.target) / (SELECT n FROM n) END AS support
FROM genes g WHERE g.target >= 0
"""
