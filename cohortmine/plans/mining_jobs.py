"""Gene-set mining jobs over the measurement tables (jobs 2 and 3, and per-diagnosis mining).

Baskets are one per cohort patient: the distinct genes strongly expressed
in that patient.  They are written once as a table, which cuts the lineage
and is the input every mining level re-reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.operators import cohort as C
from cohortmine.operators.baskets import validate_support
from cohortmine.operators.closed import closed_itemsets
from cohortmine.operators.itemsets import mine_itemsets
from cohortmine.operators.reports import itemsets_by_support
from cohortmine.operators.rules import association_rules, rules_with_lift
from cohortmine.plans.cohort_jobs import gene_baskets
from cohortmine.session import job_dir, materialize
from cohortmine.sources.sinks import write_baskets, write_report, write_rules, write_table
from cohortmine.sources.tables import load_table


def write_support_report(report: DataFrame, path: str) -> None:
    """Write rows of ``itemsets_by_support`` as ``count<TAB>item<TAB>...<TAB>``, highest count first.

    The lines are globally sorted and written by many tasks; reading the
    part files in name order gives the report order.
    """
    write_report(
        report,
        ["support_count", F.col("items").cast("array<string>")],
        [F.desc("support_count")],
        path,
        trailing_tab=True,
    )


def _transactions(spark: SparkSession, data_dir: str, out: str, grain: str, integer_genes: bool) -> DataFrame:
    """Write the job's transactions (table and text) and return them as ``items``.

    ``grain="patient"``: one basket per cohort patient.  ``grain="row"``:
    one single-gene transaction per (strong row, diagnosis) pair.
    """
    expression = load_table(spark, data_dir, "expression")
    patients = load_table(spark, data_dir, "patients")
    if grain == "patient":
        baskets = gene_baskets(expression, patients, integer_genes).select(F.col("genes").alias("items"))
    elif grain == "row":
        baskets = C.row_grain_transactions(
            C.strong_expression(expression), C.cancer_diagnoses(patients), integer_genes
        )
    else:
        raise ValueError("grain must be 'patient' or 'row'")
    table = write_table(baskets, f"{out}/baskets")
    write_baskets(table, f"{out}/transactions")
    return table


def gene_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    iterations: int = 10,
    grain: str = "patient",
) -> DataFrame:
    """Job 2: sets of up to ``iterations`` genes often strongly expressed together in cancer patients.

    Gene ids are taken as integers (``042`` is 42; non-numeric ids are
    skipped).  Writes the transactions as a table and as text, the itemset
    table and the support report; returns the itemset table.
    """
    validate_support(min_support)
    out = job_dir(spark, "gene_itemsets", output_dir)
    baskets = _transactions(spark, data_dir, out, grain, integer_genes=True)
    mined = mine_itemsets(baskets, min_support, iterations)
    itemsets = write_table(mined.itemsets, f"{out}/itemsets")
    write_support_report(itemsets_by_support(itemsets), f"{out}/report")
    return itemsets


def gene_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    iterations: int = 10,
    min_confidence: float = 0.5,
    grain: str = "patient",
) -> DataFrame:
    """Job 3: association rules between gene sets strongly expressed in cancer patients.

    Genes are the delivered text ids compared exactly.  Single genes need
    the minimum support, larger sets (up to ``iterations + 1`` genes) must
    exceed it.  Writes the rules as text lines and returns them.  At
    ``grain="row"`` every transaction holds one gene, so no rule exists.
    """
    validate_support(min_support)
    validate_support(min_confidence, "min_confidence")
    out = job_dir(spark, "gene_rules", output_dir)
    baskets = _transactions(spark, data_dir, out, grain, integer_genes=False)
    mined = mine_itemsets(baskets, min_support, iterations + 1, strict_above_one=True)
    rules = write_table(association_rules(mined.itemsets, min_confidence), f"{out}/table")
    write_rules(rules, f"{out}/rules")
    return rules


def gene_rule_lift(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.3,
    iterations: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Job 3's rules with lift and leverage, to tell genuine co-expression from a near-universal gene."""
    expression = load_table(spark, data_dir, "expression")
    patients = load_table(spark, data_dir, "patients")
    baskets = materialize(gene_baskets(expression, patients, integer_genes=False))
    mined = mine_itemsets(
        baskets.select(F.col("genes").alias("items")), min_support, iterations + 1, strict_above_one=True
    )
    rules = association_rules(mined.itemsets, min_confidence)
    return rules_with_lift(rules, mined.itemsets, mined.n_transactions)


def _disease_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    expression = load_table(spark, data_dir, "expression")
    patients = load_table(spark, data_dir, "patients")
    baskets = gene_baskets(expression, patients, integer_genes=True)
    diagnoses = C.cancer_diagnoses(patients).select("patient_id", "disease").distinct()
    # Materialised once: the miner reads its transactions three times.
    return materialize(baskets.join(diagnoses, "patient_id").select("disease", F.col("genes").alias("items")))


def disease_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, max_size: int = 10
) -> DataFrame:
    """Frequent gene sets mined within each cancer diagnosis group, all groups in one run."""
    tx = _disease_transactions(spark, data_dir)
    return mine_itemsets(tx, min_support, max_size, keys=("disease",)).itemsets


def disease_closed_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.3) -> DataFrame:
    """Each cancer diagnosis group's frequent gene sets in short: those that no further gene extends at equal support.

    Every frequent gene set lies within a row of its group, and its support is the
    highest among those rows.  Unlike ``disease_itemsets`` the result stays small in
    groups of a few patients.
    """
    return closed_itemsets(_disease_transactions(spark, data_dir), min_support, keys=("disease",))


def disease_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.3,
    max_size: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Association rules between gene sets within each cancer diagnosis group."""
    tx = _disease_transactions(spark, data_dir)
    itemsets = mine_itemsets(tx, min_support, max_size, keys=("disease",)).itemsets
    return association_rules(itemsets, min_confidence, keys=("disease",))


def disease_pair_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, min_confidence: float = 0.5
) -> DataFrame:
    """Which gene suggests which other within each cancer diagnosis group.

    One row per ordered pair of genes that at least ``min_support`` of the group's
    baskets hold together, with ``confidence`` above ``min_confidence`` and ``lift``, the
    confidence over the second gene's share in the group.  The result has at most one
    row per group and pair of genes, however few patients a group has.
    """
    tx = _disease_transactions(spark, data_dir)
    mined = mine_itemsets(tx, min_support, 2, keys=("disease",))
    rules = association_rules(mined.itemsets, min_confidence, keys=("disease",))
    single = mined.itemsets.where("size = 1").select(
        "disease", F.col("itemset").alias("consequent"), F.col("support").alias("share")
    )
    return rules.join(single, ["disease", "consequent"]).select(
        "disease",
        F.get("antecedent", 0).alias("gene"),
        F.get("consequent", 0).alias("suggests"),
        "support_count",
        "confidence",
        (F.col("confidence") / F.col("share")).alias("lift"),
    )
