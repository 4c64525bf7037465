"""Written reports and transaction files have the documented text layouts."""

from __future__ import annotations

import glob
import os
import re

from cohortmine.plans import cohort_jobs, mining_jobs


def read_text(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def test_job1_report_lines(spark, data_root, tmp_path):
    out = str(tmp_path / "job1")
    table = cohort_jobs.cancer_gene42_counts(spark, os.path.join(data_root, "sf0.001"), output_dir=out)
    expected = [f"{r.disease}\t{r.n_rows}" for r in table.collect()]
    assert read_text(f"{out}/report") == expected


def test_job2_report_and_transactions(spark, data_root, tmp_path):
    out = str(tmp_path / "job2")
    itemsets = mining_jobs.gene_itemsets(spark, os.path.join(data_root, "sf0.01"), output_dir=out)
    report = read_text(f"{out}/report")
    assert report and all(re.fullmatch(r"\d+(\t\d+)+\t", line) for line in report)
    counts = [int(line.split("\t")[0]) for line in report]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) == len(counts)
    assert set(counts) == {r.support_count for r in itemsets.collect()}
    baskets = read_text(f"{out}/transactions")
    assert baskets and all(re.fullmatch(r"\d+( \d+)*", line) for line in baskets)


def test_job3_rule_lines(spark, data_root, tmp_path):
    out = str(tmp_path / "job3")
    rules = mining_jobs.gene_rules(spark, os.path.join(data_root, "sf0.01"), output_dir=out)
    lines = read_text(f"{out}/rules")
    assert len(lines) == rules.count() > 0
    pattern = r"\[[^\]]+\]->\[[^\]]+\] confidence = [0-9.E-]+"
    assert all(re.fullmatch(pattern, line) for line in lines)


def test_row_grain_mines_only_single_genes(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    itemsets = mining_jobs.gene_itemsets(spark, d, output_dir=str(tmp_path / "rows"), min_support=0.0, grain="row")
    sizes = {r.size for r in itemsets.select("size").distinct().collect()}
    assert sizes == {1}
    rules = mining_jobs.gene_rules(spark, d, output_dir=str(tmp_path / "rules"), min_support=0.0, grain="row")
    assert rules.count() == 0
