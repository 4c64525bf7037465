"""Cohort operators: strong measurements, cancer diagnoses and their joins.

Measurements are large and skewed (one gene carries replicate probes, so a
single patient can own many rows); diagnoses are roughly one row per
patient.  Counting operators therefore aggregate each side to one row per
join key *before* the join, so the shuffle moves per-patient counts instead
of raw measurements and a hot patient is collapsed by map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import (
    CANCERS,
    STRONG_THRESHOLD,
    decimal_int,
    is_strong,
    names_cancer,
    row_count,
    strong_flag,
)
from cohortmine.operators.baskets import item_combinations


def strong_expression(expression: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Measurements strictly above ``threshold`` as ``(patient_id, gene_id)``; a multiset."""
    return expression.where(is_strong("expression_value", threshold)).select("patient_id", "gene_id")


def gene_carriers(
    expression: DataFrame, gene: str = "42", threshold: float = STRONG_THRESHOLD
) -> DataFrame:
    """Strong measurements of one gene, matched as exact text, one row per measurement."""
    return expression.where(
        (F.col("gene_id") == F.lit(gene)) & is_strong("expression_value", threshold)
    ).select("patient_id", "measured_at")


def cohort_patients(patients: DataFrame, cancers: tuple[str, ...] = CANCERS) -> DataFrame:
    """Patients whose disease list names one of ``cancers`` anywhere (case-sensitive)."""
    return patients.where(names_cancer("diseases", cancers)).select("patient_id", "diseases")


def cancer_diagnoses(patients: DataFrame, cancers: tuple[str, ...] = CANCERS) -> DataFrame:
    """One ``(patient_id, disease)`` row per disease token naming a studied cancer.

    Tokens come from splitting on single spaces and keep their spelling, so
    ``acute-leukemia`` is its own disease.  A repeated token gives two rows.
    Patients are pre-filtered on the whole field before the explode.
    """
    return (
        patients.where(names_cancer("diseases", cancers))
        .select("patient_id", F.explode(F.split("diseases", " ", -1)).alias("disease"))
        .where(names_cancer("disease", cancers))
    )


def diagnosis_strong_join(strong: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Every pairing of a strong measurement with a diagnosis of the same patient."""
    return strong.join(diagnoses, "patient_id").select("patient_id", "gene_id", "disease")


def count_pairs_by_disease(
    rows: DataFrame, diagnoses: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Number of (row, diagnosis) pairs sharing a patient, per disease (and ``by``).

    Equal to ``rows.join(diagnoses).groupBy(disease, *by).count()`` but both
    sides are first reduced to one row per key, so the join is one-to-few and
    no raw measurement crosses the network.
    """
    per_patient = rows.groupBy("patient_id", *by).agg(row_count().alias("n"))
    per_diagnosis = diagnoses.groupBy("patient_id", "disease").agg(row_count().alias("m"))
    return (
        per_patient.join(per_diagnosis, "patient_id")
        .groupBy("disease", *by)
        .agg(F.sum(F.col("n") * F.col("m")).alias("n_rows"))
    )


def order_disease_counts(counts: DataFrame, value: str = "n_rows") -> DataFrame:
    """Order by count descending, then disease name ascending."""
    return counts.orderBy(F.desc(value), F.asc("disease"))


def distinct_patients_by_disease(patient_ids: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per disease, distinct patients that are in ``patient_ids`` and have that diagnosis."""
    ids = patient_ids.select("patient_id").distinct()
    return (
        diagnoses.select("patient_id", "disease")
        .distinct()
        .join(ids, "patient_id", "left_semi")
        .groupBy("disease")
        .agg(row_count().alias("n_patients"))
    )


def cohort_sizes(
    expression: DataFrame,
    diagnoses: DataFrame,
    threshold: float = STRONG_THRESHOLD,
) -> DataFrame:
    """Per disease: patients, those measured at all, and those with a strong row."""
    measured = expression.groupBy("patient_id").agg(
        F.max(strong_flag("expression_value", threshold)).alias("has_strong")
    )
    return (
        diagnoses.select("patient_id", "disease")
        .distinct()
        .join(measured, "patient_id", "left")
        .groupBy("disease")
        .agg(
            row_count().alias("n_patients"),
            F.count("has_strong").alias("n_measured"),
            F.count(F.when(F.col("has_strong"), 1)).alias("n_with_basket"),
        )
    )


def disease_gene_carrier_share(strong: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per disease and gene: distinct strong carriers, group size and their ratio."""
    carriers = strong.select("patient_id", "gene_id").distinct()
    diag = diagnoses.select("patient_id", "disease").distinct()
    group_sizes = diag.groupBy("disease").agg(row_count().alias("n_patients"))
    return (
        carriers.join(diag, "patient_id")
        .groupBy("disease", "gene_id")
        .agg(row_count().alias("n_carriers"))
        .join(group_sizes, "disease")
        .select(
            "disease",
            "gene_id",
            "n_carriers",
            "n_patients",
            (F.col("n_carriers") / F.col("n_patients")).alias("share"),
        )
    )


def approx_carrier_counts(
    strong: DataFrame, diagnoses: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Per disease and gene, distinct strong carriers estimated with HLL sketches.

    Each (disease, gene) group builds a mergeable DataSketches HLL sketch of
    patient ids with map-side partial aggregation, so no per-group distinct
    set is ever materialised.  ``lg_config_k=14`` gives about 0.8% relative
    standard error; small groups are counted nearly exactly.
    """
    diag = diagnoses.select("patient_id", "disease").distinct()
    return (
        strong.select("patient_id", "gene_id")
        .join(diag, "patient_id")
        .groupBy("disease", "gene_id")
        .agg(F.hll_sketch_agg("patient_id", lg_config_k).alias("sketch"))
        .select(
            "disease",
            "gene_id",
            F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)).cast("bigint").alias("n_carriers_est"),
        )
    )


def patient_gene_baskets(
    strong: DataFrame,
    cohort_ids: DataFrame,
    integer_genes: bool = True,
    patient_col: str = "patient_id",
    gene_col: str = "gene_id",
) -> DataFrame:
    """Each cohort patient's strongly expressed genes as one sorted, distinct basket.

    ``strong`` holds strong ``(patient, gene)`` rows.  With ``integer_genes``
    a gene counts only when its text is a run of decimal digits and the
    basket holds its integer value (``042`` is 42); otherwise genes are text
    compared exactly.  Patients without a contributed gene get no basket.
    ``collect_set`` combines map-side, so replicate rows never leave their
    partition and a basket is bounded by the number of distinct genes.
    """
    gene = decimal_int(gene_col) if integer_genes else F.col(gene_col)
    pairs = strong.select(F.col(patient_col).alias("patient_id"), gene.alias("gene")).where(
        F.col("gene").isNotNull()
    )
    # Reduce before joining: one row per patient meets the cohort.
    baskets = pairs.groupBy("patient_id").agg(F.sort_array(F.collect_set("gene")).alias("genes"))
    return baskets.join(cohort_ids.select("patient_id").distinct(), "patient_id", "left_semi")


def disease_gene_enrichment(strong: DataFrame, diagnoses: DataFrame, measured: DataFrame) -> DataFrame:
    """Per disease and gene: carrier share within the diagnosis group over the share among all measured patients.

    ``measured`` holds the patient ids with any measurement; both shares are of
    measured patients.  A ``lift``
    above 1 marks a gene that is strongly expressed more often in that
    cancer than across everyone measured.
    """
    ids = measured.select("patient_id").distinct()
    share = disease_gene_carrier_share(strong, diagnoses.join(ids, "patient_id", "left_semi"))
    n_measured = ids.count()
    overall = (
        strong.select("patient_id", "gene_id")
        .distinct()
        .groupBy("gene_id")
        .agg(row_count().alias("n_carriers_all"))
    )
    overall_share = F.col("n_carriers_all") / F.lit(float(max(n_measured, 1)))
    return share.join(overall, "gene_id").select(
        "disease",
        "gene_id",
        "n_carriers",
        "n_patients",
        "share",
        overall_share.alias("overall_share"),
        (F.col("share") / overall_share).alias("lift"),
    )


def row_grain_transactions(
    strong: DataFrame, diagnoses: DataFrame, integer_genes: bool = True, gene_col: str = "gene_id"
) -> DataFrame:
    """One single-gene transaction per (strong row, diagnosis) pair of the same patient.

    This is the literal per-row layout: a patient with two diagnoses
    contributes each strong row twice, and only single genes can be
    frequent.  Returns ``items``.
    """
    gene = decimal_int(gene_col) if integer_genes else F.col(gene_col)
    rows = strong.select("patient_id", gene.alias("gene")).where(F.col("gene").isNotNull())
    return rows.join(diagnoses.select("patient_id"), "patient_id").select(F.array("gene").alias("items"))


def comorbidity_sets(patients: DataFrame) -> DataFrame:
    """Every two or three diseases that some patient has together, against chance.

    All distinct diseases of a patient count, as written.  ``expected`` is the number of
    patients that would have the set if diseases were independent, and ``ratio`` is
    ``n_patients`` over it.  Patients without a disease field are left out.
    """
    tokens = F.array_remove(F.array_distinct(F.split("diseases", " ")), "")
    lists = patients.where(F.col("diseases").isNotNull()).select(F.sort_array(tokens).alias("items"))
    n = float(max(1, lists.count()))
    single = item_combinations(lists, 1).select(F.get("itemset", 0).alias("disease"), (F.col("n_baskets") / n).alias("share"))
    sets = item_combinations(lists, 2).union(item_combinations(lists, 3)).toDF("diseases", "n_patients")
    expected = F.lit(n)
    for place in range(3):
        share = single.toDF(f"disease_{place}", f"share_{place}")
        sets = sets.join(share, F.get("diseases", place) == F.col(f"disease_{place}"), "left")
        expected = expected * F.coalesce(f"share_{place}", F.lit(1.0))
    return sets.select(
        "diseases", F.size("diseases").alias("size"), "n_patients", expected.alias("expected"), (F.col("n_patients") / expected).alias("ratio")
    )
