"""Studies over both sites: the measurement tables and the second site's delivered text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.operators.strata import measured_strata, pooled_odds_ratios
from cohortmine.plans.text_jobs import PARSE_EXPRESSION_LINES_SQL, PARSE_PATIENT_LINES_SQL
from cohortmine.sources import text as T
from cohortmine.sources.tables import load_table


def two_site_gene_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes whose strong expression goes with cancer at both sites, given age and gender.

    A patient delivered more than once by the second site counts as first delivered.
    """
    expression, patients, genes, lines, patient_lines = (
        load_table(spark, data_dir, name) for name in ("expression", "patients", "genes", "expression_lines", "patient_lines")
    )
    delivered = T.parse_patient_lines(patient_lines)
    fields = F.struct("age", "gender", "diseases")
    first = delivered.groupBy("patient_id").agg(F.min_by(fields, F.struct("file_name", "line_no")).alias("row")).select("patient_id", "row.*")
    one = measured_strata(expression, patients, genes, 1)
    return pooled_odds_ratios(one.union(measured_strata(T.parse_expression_lines(lines).rows, first, genes, 2)))


TWO_SITE_GENE_STUDY_SQL = f"""
WITH people AS (
  SELECT 1 AS site, patient_id, age, gender, diseases FROM patients
  UNION ALL
  SELECT 2, patient_id, age, gender, diseases FROM ({PARSE_PATIENT_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_name, line_no) = 1
),
measured AS (
  SELECT site, patient_id, TRY_CAST(gene_id AS INTEGER) AS gene_id, max(expression_value) > 1250000 AS strong
  FROM (SELECT 1 AS site, patient_id, gene_id, expression_value FROM expression
        UNION ALL SELECT 2, patient_id, gene_id, expression_value FROM ({PARSE_EXPRESSION_LINES_SQL}))
  WHERE regexp_full_match(gene_id, '[0-9]+') AND NOT isnan(expression_value)
    AND TRY_CAST(gene_id AS INTEGER) IN (SELECT gene_id FROM genes)
  GROUP BY ALL
),
strata AS (
  SELECT gene_id, site, count(*) AS n, count(*) FILTER (strong AND ill) AS a, count(*) FILTER (strong AND NOT ill) AS b,
    count(*) FILTER (NOT strong AND ill) AS c, count(*) FILTER (NOT strong AND NOT ill) AS d
  FROM measured JOIN (
    SELECT site, patient_id, lower(gender) AS gender, floor(age / 10) AS decade,
      coalesce(regexp_matches(diseases, 'prostate-cancer|breast-cancer|pancreatic-cancer|leukemia|lymphoma'), false) AS ill
    FROM people WHERE age IS NOT NULL AND gender <> '') USING (site, patient_id)
  GROUP BY gene_id, site, gender, decade
)
SELECT gene_id, coalesce(sum(n) FILTER (site = 1), 0)::BIGINT AS n_site1, coalesce(sum(n) FILTER (site = 2), 0)::BIGINT AS n_site2,
  sum(a * d / n) FILTER (site = 1) / nullif(sum(b * c / n) FILTER (site = 1), 0) AS ratio_site1,
  sum(a * d / n) FILTER (site = 2) / nullif(sum(b * c / n) FILTER (site = 2), 0) AS ratio_site2,
  sum(a * d / n) / nullif(sum(b * c / n), 0) AS ratio_both
FROM strata GROUP BY gene_id
"""
