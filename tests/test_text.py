"""Delivered-text parsers and job 1/2 semantics on a hand-worked case with odd lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortmine.operators import cohort as C
from cohortmine.operators.itemsets import mine_itemsets
from cohortmine.operators.reports import itemsets_by_support
from cohortmine.sources import text as T

# Made-up delivered lines for the test: a header, a value at the threshold,
# exponent form, a short line, a repeated line, a blank line, an extra field,
# NaN, an unparsable value and a carriage return.
EXPRESSION = [
    "patientid,geneid, expression_value",
    "p1,42,1250000.01",
    "p1,7,2000000",
    "p2,42,1250000",
    "p2,7,1.3e6",
    "p2,42,",
    "p3,42,3000000",
    "p3,42,3000000",
    "",
    "p4,42,2000000,extra",
    "p5,42,2000000",
    "p6,42,NaN",
    "p7,42,2000000",
    "p8,42,2000000",
    "p9,42,2000000",
    "p9,42,n/a",
    " \t\r",
]

PATIENTS = [
    "id, age, gender, postcode, diseases, drug_response",
    "p1,40,f,2000,breast-cancer lymphoma,10.5",
    "p2,50,m,2001,lymphoma,20.0",
    "p3,60,m,2002,leukemia asthma,30.0",
    "p4,70,f,2003,acute-leukemia,40.0",
    "p5,30,f,2004,lymphoma,",
    "p6,35,m,2005,lymphoma,50.0",
    "p7,45,m,2006,Leukemia,60.0",
    "p8,55,f,2007,asthma,70.0",
    "p10, 33 ,m,2008,lymphoma,\r",
]


def lines(spark, texts, name="f.txt"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")


def test_expression_audit_outcomes(spark):
    audit = {r.outcome: r.n_lines for r in T.expression_line_audit(lines(spark, EXPRESSION)).collect()}
    assert audit == {"header": 1, "ok": 12, "short": 1, "blank": 2, "bad_value": 1}


def test_expression_parse_keeps_nan_and_quarantines_bad_values(spark):
    parsed = T.parse_expression_lines(lines(spark, EXPRESSION))
    rows = parsed.rows.collect()
    assert len(rows) == 12
    assert any(r.patient_id == "p6" and r.expression_value != r.expression_value for r in rows)
    assert [r.line for r in parsed.quarantine.collect()] == ["p9,42,n/a"]


def test_patient_parse_drops_short_and_keeps_carriage_return_field(spark):
    rows = {r.patient_id: r for r in T.parse_patient_lines(lines(spark, PATIENTS)).collect()}
    assert "p5" not in rows and "id" not in rows
    assert rows["p10"].age == 33 and rows["p10"].drug_response is None
    audit = {r.outcome: r.n_lines for r in T.patient_line_audit(lines(spark, PATIENTS)).collect()}
    assert audit == {"header": 1, "ok": 8, "short": 1}


def _inputs(spark):
    expr = T.parse_expression_lines(lines(spark, EXPRESSION)).rows
    patients = T.parse_patient_lines(lines(spark, PATIENTS))
    return expr, patients


def test_job1_counts_and_order(spark):
    expr, patients = _inputs(spark)
    counted = expr.where((F.col("gene_id") == "42") & C.is_strong("expression_value"))
    counts = C.order_disease_counts(C.count_pairs_by_disease(counted, C.cancer_diagnoses(patients)))
    assert [(r.disease, r.n_rows) for r in counts.collect()] == [
        ("leukemia", 2), ("acute-leukemia", 1), ("breast-cancer", 1), ("lymphoma", 1)
    ]


def test_patient_baskets_and_job2_report_both_grains(spark):
    expr, patients = _inputs(spark)
    strong = expr.where(C.is_strong("expression_value")).select("patient_id", "gene_id")
    cohort = C.cancer_diagnoses(patients).select("patient_id")
    baskets = C.patient_gene_baskets(strong, cohort)
    assert {r.patient_id: r.genes for r in baskets.collect()} == {"p1": [7, 42], "p2": [7], "p3": [42], "p4": [42]}
    per_patient = itemsets_by_support(mine_itemsets(baskets.select(F.col("genes").alias("items")), 0.3, 10).itemsets)
    assert {r.support_count: r["items"] for r in per_patient.collect()} == {3: [42], 2: [7]}
    pairs = strong.join(C.cancer_diagnoses(patients), "patient_id").select(F.array(F.col("gene_id").cast("int")).alias("items"))
    row_grain = itemsets_by_support(mine_itemsets(pairs, 0.3, 10).itemsets)
    assert {r.support_count: r["items"] for r in row_grain.collect()} == {5: [42], 3: [7]}


def test_basket_lines(spark):
    # Made-up transaction lines: tabs, doubled spaces, repeats, a blank line and a bad token.
    texts = ["3 1\t1  2 ", "", "   ", "5 x7 1", "9", "3 1\t1  2 "]
    parsed = T.parse_basket_lines(lines(spark, texts))
    assert [r["items"] for r in parsed.rows.orderBy("line_no").collect()] == [[1, 2, 3], [9], [1, 2, 3]]
    assert [r.line_no for r in parsed.quarantine.collect()] == [4]
    stats = T.basket_line_stats(lines(spark, texts)).first()
    assert (stats.n_baskets, stats.id_range, stats.n_quarantined) == (3, 10, 1)
    text_items = {r.line_no: r["items"] for r in T.parse_text_baskets(lines(spark, texts)).collect()}
    assert text_items[4] == ["1", "5", "x7"]


def test_raw_text_readers_round_trip(spark, tmp_path):
    from cohortmine.sources.sinks import write_baskets

    # Made-up baskets, including repeats, an empty basket and a null element.
    df = spark.createDataFrame(
        [(1, [3, 1, 1]), (2, []), (3, [7, None, 2]), (4, [3, 1])], "basket_id bigint, items array<int>"
    )
    from cohortmine.operators.baskets import transactions

    canonical = transactions(df, keep=("basket_id",))
    write_baskets(canonical, str(tmp_path / "tx"))
    back = T.read_baskets(spark, str(tmp_path / "tx"))
    expected = sorted(tuple(r["items"]) for r in canonical.collect() if r["items"])
    assert sorted(tuple(r["items"]) for r in back.collect()) == expected

    (tmp_path / "expr").mkdir()
    (tmp_path / "expr" / "a.txt").write_text("\n".join(EXPRESSION) + "\n")
    with pytest.raises(ValueError):
        T.read_expression(spark, str(tmp_path / "expr"))
    assert T.read_expression(spark, str(tmp_path / "expr"), on_bad="drop").count() == 12
    (tmp_path / "pat").mkdir()
    (tmp_path / "pat" / "p.txt").write_text("\n".join(PATIENTS) + "\n")
    # In a file the trailing carriage return of p10 is part of the line break, so its
    # last field is empty and the line is short; in the line table it is content.
    assert T.read_patients(spark, str(tmp_path / "pat")).count() == 7
