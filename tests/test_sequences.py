"""Sequences of strong genes against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from cohortmine.operators.sequences import frequent_sequences
from cohortmine.plans import analysis_jobs

START = datetime(2020, 1, 1)


def brute_force(histories: dict[str, dict[int, datetime]], gap: timedelta, min_support: float, max_size: int) -> dict[tuple, int]:
    """Every sequence that every subject shows, counted."""
    counts: Counter = Counter()
    for own in histories.values():
        shown = [(item,) for item in own]
        for _ in range(max_size):
            counts.update(shown)
            shown = [(*s, i) for s in shown for i in own if timedelta(0) < own[i] - own[s[-1]] <= gap]
    return {s: n for s, n in counts.items() if n >= 2 and n / len(histories) >= min_support}


@pytest.mark.parametrize("min_support,max_size", [(0.0, 4), (0.1, 10)])
def test_matches_brute_force(spark, min_support, max_size):
    rng = random.Random(6)
    histories = {
        f"p{k}": {i: START + timedelta(hours=12 * rng.randrange(60)) for i in rng.sample(range(9), rng.randrange(1, 9))}
        for k in range(40)
    }
    histories["even"] = {i: START + timedelta(days=5 * i) for i in range(9)}
    histories["at once"] = dict.fromkeys(range(9), START)
    gap = timedelta(days=5)
    rows = [(s, i, t) for s, own in histories.items() for i, t in own.items()] + [("even", 99, None)]
    events = spark.createDataFrame(rows, "who string, gene int, since timestamp_ntz").repartition(4)
    found = frequent_sequences(events, gap, min_support, max_size=max_size).collect()
    assert {tuple(r["items"]): r.support_count for r in found} == brute_force(histories, gap, min_support, max_size)
    assert all(r.size == len(r["items"]) and r.support == r.support_count / len(histories) for r in found)


def test_no_events_give_no_sequences(spark):
    none = spark.createDataFrame([], "who string, gene int, since timestamp_ntz")
    assert frequent_sequences(none, timedelta(days=1)).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_onsets_of_the_study_tables(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    cancers = ("prostate-cancer", "breast-cancer", "pancreatic-cancer", "leukemia", "lymphoma")
    patients = spark.read.parquet(f"{data_dir}/patients.parquet").collect()
    cohort = {p.patient_id for p in patients if any(c in (p.diseases or "") for c in cancers)}
    histories: dict[str, dict[int, datetime]] = {}
    for row in spark.read.parquet(f"{data_dir}/expression.parquet").where("expression_value > 1250000").collect():
        if row.patient_id in cohort and row.gene_id.isascii() and row.gene_id.isdigit() and row.expression_value == row.expression_value:
            own = histories.setdefault(row.patient_id, {})
            gene = int(row.gene_id)
            own[gene] = min(own.get(gene, row.measured_at), row.measured_at)
    found = analysis_jobs.strong_gene_sequences(spark, data_dir, max_size=4).collect()
    assert {tuple(r.genes): r.support_count for r in found} == brute_force(histories, timedelta(days=90), 0.001, 4)
