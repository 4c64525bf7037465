"""Jobs on small hand-made tables, with results worked out by hand."""

from __future__ import annotations

import os

import pytest

from cohortmine.operators import cohort as C
from cohortmine.operators.itemsets import mine_itemsets, spread
from cohortmine.plans import mining_jobs
from cohortmine.plans.study import study_from_text
from cohortmine.sources import text as T
from cohortmine.streaming import jobs as S


@pytest.fixture(scope="module")
def study_dir(spark, scratch):
    """Four patients of one diagnosis: genes 1 and 2 together in three, gene 3 in one."""
    root = f"{scratch}/study"
    strong = [("p1", "1"), ("p1", "2"), ("p2", "1"), ("p2", "2"), ("p3", "1"), ("p3", "2"), ("p4", "3")]
    rows = [(p, g, 2e6) for p, g in strong] + [("p4", "1", 5.0)]
    spark.createDataFrame(rows, "patient_id string, gene_id string, expression_value double").write.parquet(f"{root}/expression.parquet")
    patients = [(f"p{k}", "leukemia asthma" if k < 3 else "leukemia") for k in range(1, 5)]
    spark.createDataFrame(patients, "patient_id string, diseases string").write.parquet(f"{root}/patients.parquet")
    return root


def test_gene_itemsets_and_rules(spark, study_dir, scratch):
    found = mining_jobs.gene_itemsets(spark, study_dir, f"{scratch}/itemsets")
    assert {(tuple(r.itemset), r.support_count) for r in found.collect()} == {((1,), 3), ((2,), 3), ((1, 2), 3)}
    rules = mining_jobs.gene_rules(spark, study_dir, f"{scratch}/rules")
    assert {(*r.antecedent, *r.consequent, r.support_count, r.confidence) for r in rules.collect()} == {
        ("1", "2", 3, 1.0),
        ("2", "1", 3, 1.0),
    }


def test_rules_within_a_diagnosis(spark, study_dir):
    rules = mining_jobs.disease_pair_rules(spark, study_dir).collect()
    assert {(r.disease, r.gene, r.suggests, r.support_count) for r in rules} == {("leukemia", 1, 2, 3), ("leukemia", 2, 1, 3)}
    assert all(r.lift == pytest.approx(1 / 0.75) for r in rules)
    itemsets = mining_jobs.disease_itemsets(spark, study_dir).collect()
    assert {(tuple(r.itemset), r.support_count) for r in itemsets} == {((1,), 3), ((2,), 3), ((1, 2), 3)}


def test_comorbidity_against_chance(spark):
    lists = ["a b", "a b b", " a  c", "c", "", None]
    rows = C.comorbidity_sets(spark.createDataFrame([(x,) for x in lists], "diseases string")).collect()
    found = {tuple(r.diseases): (r.n_patients, r.expected, r.ratio) for r in rows}
    assert found.keys() == {("a", "b"), ("a", "c")}
    assert found["a", "b"] == pytest.approx((2, 5 * 3 / 5 * 2 / 5, 2 / 1.2))


def test_enrichment_compares_measured_patients_only(spark):
    strong = spark.createDataFrame([("p1", "7"), ("p2", "7")], "patient_id string, gene_id string")
    diagnoses = spark.createDataFrame([("p1", "leukemia"), ("unmeasured", "leukemia")], "patient_id string, disease string")
    measured = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("p4",)], "patient_id string")
    row = C.disease_gene_enrichment(strong, diagnoses, measured).first()
    assert (row.share, row.overall_share, row.lift) == (1.0, 0.5, 2.0)


def test_baskets_are_spread_by_the_work_they_make(spark):
    tx = spark.createDataFrame([([1, 2, 3],)] * 20, "items array<int>").coalesce(1)
    assert spread(tx, 20, 60).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(tx, 10, 20_000).rdd.getNumPartitions() >= 40
    assert mine_itemsets(tx, 0.5).itemsets.count() == 7


def test_basket_lines_ignore_outer_white_space(spark):
    lines = spark.createDataFrame([("f", 1, "1 2 3\r"), ("f", 2, "\r"), ("f", 3, " 5\t4 ")], "file_name string, line_no bigint, line string")
    parsed = T.parse_basket_lines(lines)
    assert sorted(tuple(r[0]) for r in parsed.rows.select("items").collect()) == [(1, 2, 3), (4, 5)]
    assert parsed.quarantine.count() == 0


def test_study_from_text_files(spark, scratch):
    root = f"{scratch}/text-study"
    os.makedirs(root)
    with open(f"{root}/expression.txt", "w") as out:
        out.write("patientid,geneid, expression_value\np1,7,2000000\np1,8,2000000\np2,7,3000000\np2,9,1\np3,7,n/a\n")
    with open(f"{root}/patients.txt", "w") as out:
        out.write("id, age, gender, postcode, diseases, drug_response\np1,50,f,1000,rare-cancer,1.5\np2,51,m,1001,rare-cancer flu,2.5\n")
    found = study_from_text(
        spark, f"{root}/expression.txt", f"{root}/patients.txt", f"{root}/out", gene="7", threshold=1e6, cancers=("cancer",), min_support=0.6
    )
    assert [(r.job, r["items"], r.n) for r in found.collect()] == [(1, ["rare-cancer"], 2), (2, ["7"], 2)]
    assert spark.read.parquet(f"{root}/out/quarantine").count() == 1


def test_old_files_are_still_read(spark, scratch):
    root = f"{scratch}/old-files"
    rows = spark.createDataFrame([("p1", "42", 2e6, None, None)], S.EXPRESSION_SCHEMA)
    rows.coalesce(1).write.parquet(f"{root}/landing")
    S.strong_expression_stream(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/table")
    rows.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    newest = max((os.path.getmtime(f"{root}/landing/{f}"), f) for f in os.listdir(f"{root}/landing") if f.endswith(".parquet"))
    os.utime(f"{root}/landing/{newest[1]}", (newest[0] - 10 * 86400,) * 2)
    assert S.strong_expression_stream(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/table").count() == 2


def test_a_file_delivered_again_adds_nothing(spark, scratch):
    root = f"{scratch}/again"
    lines = spark.createDataFrame([("f", 1, "p1,42,2000000"), ("f", 2, "p1,42,n/a")], S.LINES_SCHEMA).coalesce(1)
    for _ in range(2):
        lines.write.mode("append").parquet(f"{root}/landing")
        found = S.expression_file_ingest(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/table", f"{root}/quarantine")
    assert found.count() == 1
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    with pytest.raises(ValueError, match="another checkpoint"):
        S.expression_file_ingest(spark, f"{root}/landing", f"{root}/new", f"{root}/table", f"{root}/quarantine")


def test_files_that_land_together_are_parsed_together(spark, scratch):
    root = f"{scratch}/together"
    lines = spark.createDataFrame([("f", 1, "p1,42,2000000"), ("f", 2, "p1,42,n/a")], S.LINES_SCHEMA).coalesce(1)
    for _ in range(3):
        lines.write.mode("append").parquet(f"{root}/landing")
    lines.replace("f", "g", "file_name").write.mode("append").parquet(f"{root}/landing")
    found = S.expression_file_ingest(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/table", f"{root}/quarantine")
    assert sorted((r.file_name, r.line_no) for r in found.collect()) == [("f", 1), ("g", 1)]
    assert spark.read.parquet(f"{root}/quarantine").count() == 2
    assert spark.read.parquet(f"{root}/table").select("batch_id").distinct().count() == 1
