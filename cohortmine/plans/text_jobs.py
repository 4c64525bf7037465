"""Jobs over the second site's delivered text files.

Lines are parsed with the fixed field layouts of ``cohortmine.sources.text``;
lines with unparsable values are written to a quarantine folder with their
file and line number instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import STRONG_THRESHOLD, is_strong
from cohortmine.operators import cohort as C
from cohortmine.operators.baskets import transactions, validate_support
from cohortmine.operators.itemsets import itemset_support, mine_itemsets
from cohortmine.operators.reports import itemsets_by_support
from cohortmine.operators.rules import association_rules
from cohortmine.plans.mining_jobs import write_support_report
from cohortmine.session import job_dir, materialize
from cohortmine.sources import text as T
from cohortmine.sources.sinks import write_baskets, write_report, write_rules, write_table
from cohortmine.sources.tables import load_table


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name).select("file_name", "line_no", "line")


# ------------------------------------------------------------------ parsing


def parse_expression_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed measurements from expression text; bad values go to quarantine. Written as tables."""
    parsed = T.parse_expression_lines(_lines(spark, data_dir, "expression_lines"))
    out = job_dir(spark, "parse_expression_lines", output_dir)
    write_table(parsed.quarantine, f"{out}/quarantine")
    return write_table(parsed.rows, f"{out}/table")


def expression_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expression file: blank, short, header, unparsable and good line counts."""
    return T.expression_line_audit(_lines(spark, data_dir, "expression_lines"))


def parse_patient_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed patient rows from patient text, written as a table."""
    rows = T.parse_patient_lines(_lines(spark, data_dir, "patient_lines"))
    out = job_dir(spark, "parse_patient_lines", output_dir)
    return write_table(rows, f"{out}/table")


def patient_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient file: blank, short, header and good line counts."""
    return T.patient_line_audit(_lines(spark, data_dir, "patient_lines"))


def parse_basket_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Integer baskets from a transaction file; lines with non-integer tokens quarantined."""
    parsed = T.parse_basket_lines(_lines(spark, data_dir, "basket_lines"))
    out = job_dir(spark, "parse_basket_lines", output_dir)
    write_table(parsed.quarantine, f"{out}/quarantine")
    return write_table(parsed.rows, f"{out}/table")


def basket_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, item id range and quarantined lines of a transaction file."""
    return T.basket_line_stats(_lines(spark, data_dir, "basket_lines"))


# ----------------------------------------------------------- transaction files


def _file_itemsets(spark: SparkSession, data_dir: str, out: str, min_support: float, max_size: int) -> DataFrame:
    parsed = T.parse_basket_lines(_lines(spark, data_dir, "basket_lines"))
    write_table(parsed.quarantine, f"{out}/quarantine")
    baskets = write_table(parsed.rows, f"{out}/baskets")
    itemsets = mine_itemsets(baskets.select("items"), min_support, max_size).itemsets
    return write_table(itemsets, f"{out}/itemsets")


def basket_file_itemset_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    max_size: int = 10,
) -> DataFrame:
    """Job 2's miner on a transaction file: itemsets reported per support count."""
    out = job_dir(spark, "basket_file_itemset_report", output_dir)
    itemsets = _file_itemsets(spark, data_dir, out, min_support, max_size)
    report = write_table(itemsets_by_support(itemsets), f"{out}/table")
    write_support_report(report, f"{out}/report")
    return report.orderBy(F.desc("support_count"))


def basket_file_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    iterations: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Job 3's miner on a transaction file of text items: association rules, written as text."""
    validate_support(min_confidence, "min_confidence")
    out = job_dir(spark, "basket_file_rules", output_dir)
    baskets = write_table(T.parse_text_baskets(_lines(spark, data_dir, "basket_lines")), f"{out}/baskets")
    itemsets = mine_itemsets(baskets.select("items"), min_support, iterations + 1, strict_above_one=True).itemsets
    rules = write_table(association_rules(itemsets, min_confidence), f"{out}/table")
    write_rules(rules, f"{out}/rules")
    return rules


def itemset_transfer_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    max_size: int = 10,
) -> DataFrame:
    """Support in the basket table of the itemsets frequent in the transaction file."""
    out = job_dir(spark, "itemset_transfer_support", output_dir)
    file_sets = _file_itemsets(spark, data_dir, out, min_support, max_size)
    tx = materialize(transactions(load_table(spark, data_dir, "baskets")))
    n = tx.count()
    counts = itemset_support(tx, file_sets.select("itemset"))
    support = F.lit(None).cast("double") if n == 0 else F.col("support_count") / F.lit(n)
    return file_sets.select("itemset", F.col("support_count").alias("file_support_count")).join(
        counts, "itemset"
    ).select("itemset", "file_support_count", "support_count", support.alias("support"))


# ------------------------------------------------------- jobs 1-3 from text


def _parsed_inputs(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    parsed = T.parse_expression_lines(_lines(spark, data_dir, "expression_lines"))
    write_table(parsed.quarantine, f"{out}/quarantine")
    patients = T.parse_patient_lines(_lines(spark, data_dir, "patient_lines"))
    return parsed.rows, patients


def cancer_gene42_counts_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gene: str = "42",
    threshold: float = STRONG_THRESHOLD,
) -> DataFrame:
    """Job 1 from text: per cancer diagnosis, strong gene-42 lines joined to patient lines.

    Gene-42 lines with an unparsable value are written to the quarantine.
    """
    out = job_dir(spark, "cancer_gene42_counts_text", output_dir)
    parsed = T.parse_expression_lines(_lines(spark, data_dir, "expression_lines"))
    write_table(parsed.quarantine.where(F.col("gene_id") == F.lit(gene)), f"{out}/quarantine")
    patients = T.parse_patient_lines(_lines(spark, data_dir, "patient_lines"))
    counted = parsed.rows.where((F.col("gene_id") == F.lit(gene)) & is_strong("expression_value", threshold))
    counts = C.count_pairs_by_disease(counted, C.cancer_diagnoses(patients))
    table = write_table(counts, f"{out}/table")
    write_report(table, ["disease", "n_rows"], [F.desc("n_rows"), F.asc("disease")], f"{out}/report", single_file=True)
    return C.order_disease_counts(table)


def _text_baskets(rows: DataFrame, patients: DataFrame, integer_genes: bool) -> DataFrame:
    strong = rows.where(is_strong("expression_value")).select("patient_id", "gene_id")
    cohort = C.cancer_diagnoses(patients).select("patient_id")
    return C.patient_gene_baskets(strong, cohort, integer_genes)


def gene_itemset_report_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    iterations: int = 10,
) -> DataFrame:
    """Job 2 from text: gene sets often strongly expressed together, reported per support count."""
    validate_support(min_support)
    out = job_dir(spark, "gene_itemset_report_text", output_dir)
    rows, patients = _parsed_inputs(spark, data_dir, out)
    baskets = write_table(_text_baskets(rows, patients, True), f"{out}/baskets")
    write_baskets(baskets, f"{out}/transactions", items="genes")
    itemsets = write_table(
        mine_itemsets(baskets.select(F.col("genes").alias("items")), min_support, iterations).itemsets,
        f"{out}/itemsets",
    )
    report = write_table(itemsets_by_support(itemsets), f"{out}/table")
    write_support_report(report, f"{out}/report")
    return report.orderBy(F.desc("support_count"))


def gene_rule_report_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    iterations: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Job 3 from text: association rules between gene sets (gene ids as exact text)."""
    validate_support(min_support)
    validate_support(min_confidence, "min_confidence")
    out = job_dir(spark, "gene_rule_report_text", output_dir)
    rows, patients = _parsed_inputs(spark, data_dir, out)
    baskets = write_table(_text_baskets(rows, patients, False), f"{out}/baskets")
    itemsets = mine_itemsets(
        baskets.select(F.col("genes").alias("items")), min_support, iterations + 1, strict_above_one=True
    ).itemsets
    rules = write_table(association_rules(itemsets, min_confidence), f"{out}/table")
    write_rules(rules, f"{out}/rules")
    return rules


def gene_itemset_report_row_grain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    iterations: int = 10,
) -> DataFrame:
    """Job 2 at row grain: each (strong line, diagnosis) pair is a one-gene transaction."""
    validate_support(min_support)
    out = job_dir(spark, "gene_itemset_report_row_grain", output_dir)
    rows, patients = _parsed_inputs(spark, data_dir, out)
    strong = rows.where(is_strong("expression_value")).select("patient_id", "gene_id")
    pairs = C.row_grain_transactions(strong, C.cancer_diagnoses(patients))
    itemsets = write_table(mine_itemsets(pairs, min_support, iterations).itemsets, f"{out}/itemsets")
    report = write_table(itemsets_by_support(itemsets), f"{out}/table")
    write_support_report(report, f"{out}/report")
    return report.orderBy(F.desc("support_count"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the tables registered as views).

_EXPRESSION_FIELDS = r"""
ef AS (
  SELECT file_name, line_no, line, f,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
  FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM expression_lines)),
classified AS (
  SELECT *, CASE
    WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
    WHEN len(f) < 3 THEN 'short'
    WHEN v = 'expression_value' THEN 'header'
    WHEN NOT (regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR v = 'NaN') THEN 'bad_value'
    ELSE 'ok' END AS outcome
  FROM ef)"""

PARSE_EXPRESSION_LINES_SQL = "WITH" + _EXPRESSION_FIELDS + """
SELECT file_name, line_no, f[1] AS patient_id, f[2] AS gene_id, CAST(v AS DOUBLE) AS expression_value
FROM classified WHERE outcome = 'ok'
"""

EXPRESSION_LINE_AUDIT_SQL = "WITH" + _EXPRESSION_FIELDS + """
SELECT file_name, outcome, count(*) AS n_lines FROM classified GROUP BY file_name, outcome
"""

_PATIENT_FIELDS = r"""
pf AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM patient_lines),
pclass AS (
  SELECT *, CASE
    WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
    WHEN len(f) < 6 THEN 'short'
    WHEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'diseases' THEN 'header'
    ELSE 'ok' END AS outcome,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS age_text,
    regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS response_text
  FROM pf)"""

PARSE_PATIENT_LINES_SQL = "WITH" + _PATIENT_FIELDS + """
SELECT file_name, line_no, f[1] AS patient_id,
       CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age,
       f[3] AS gender, f[4] AS postcode, f[5] AS diseases,
       CASE WHEN regexp_full_match(response_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(response_text AS DOUBLE) END AS drug_response
FROM pclass WHERE outcome = 'ok'
"""

PATIENT_LINE_AUDIT_SQL = "WITH" + _PATIENT_FIELDS + """
SELECT file_name, outcome, count(*) AS n_lines FROM pclass GROUP BY file_name, outcome
"""

_BASKET_TOKENS = r"""
bt AS (
  SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '[ \t]+'), lambda t: t <> '') AS tokens
  FROM basket_lines),
bv AS (
  SELECT *, list_transform(tokens, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END) AS vals
  FROM bt WHERE len(tokens) > 0),
tagged AS (SELECT *, list_count(vals) < len(vals) AS bad FROM bv)"""

PARSE_BASKET_LINES_SQL = "WITH" + _BASKET_TOKENS + """
SELECT file_name, line_no, list_sort(list_distinct(vals)) AS items FROM tagged WHERE NOT bad
"""

BASKET_FILE_STATS_SQL = "WITH" + _BASKET_TOKENS + """
SELECT count(*) FILTER (WHERE NOT bad) AS n_baskets,
       coalesce(max(list_max(vals)) FILTER (WHERE NOT bad) + 1, 0) AS id_range,
       count(*) FILTER (WHERE bad) AS n_quarantined
FROM tagged
"""

CANCER_GENE42_COUNTS_TEXT_SQL = "WITH" + _EXPRESSION_FIELDS + "," + _PATIENT_FIELDS + """,
diagnoses AS (
  SELECT patient_id, disease
  FROM (SELECT f[1] AS patient_id, unnest(string_split(f[5], ' ')) AS disease FROM pclass WHERE outcome = 'ok')
  WHERE disease LIKE '%prostate-cancer%' OR disease LIKE '%breast-cancer%'
     OR disease LIKE '%pancreatic-cancer%' OR disease LIKE '%leukemia%' OR disease LIKE '%lymphoma%'),
counted AS (
  SELECT f[1] AS patient_id FROM classified
  WHERE outcome = 'ok' AND f[2] = '42' AND CAST(v AS DOUBLE) > 1250000 AND NOT isnan(CAST(v AS DOUBLE)))
SELECT d.disease, count(*) AS n_rows
FROM counted c JOIN diagnoses d ON c.patient_id = d.patient_id
GROUP BY d.disease ORDER BY n_rows DESC, d.disease
"""
