"""Regulation chains and quantile normalisation against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from cohortmine.operators import normalisation
from cohortmine.operators.chains import target_chains
from cohortmine.operators.itemsets import maybe_broadcast
from cohortmine.operators.normalisation import quantile_normalised
from cohortmine.plans import analysis_jobs, cohort_jobs
from cohortmine.session import materialize


def follow(links: dict[int, int | None]) -> dict[int, tuple[list[int], str]]:
    found = {}
    for item in links:
        chain, target = [item], links[item]
        while target is not None and target in links and target not in chain:
            chain.append(target)
            target = links[target]
        found[item] = chain, "none" if target is None else "cycle" if target in links else "unknown"
    return found


def check_chains(found: list, links: dict[int, int | None], baskets: list[set[int]]) -> None:
    chains = follow(links)
    assert {r[0]: (r[1], r[3]) for r in found} == chains and len(found) == len(links)
    for item, chain, length, _, n_upstream, n_subjects in found:
        assert length == len(chain)
        assert n_upstream == sum(item in other for other, _ in chains.values()) - 1
        assert n_subjects == sum(set(chain) <= basket for basket in baskets)


def test_chains(spark, many_partitions):
    links = {i: i + 1 for i in range(37)} | {37: None, 40: 41, 41: 42, 42: 40, 43: 41, 44: 43, 50: 50, 51: 50, 52: 99, 53: 52, 54: 0}
    rng = random.Random(3)
    links |= {i: rng.randrange(100, 165) for i in range(100, 160)}
    baskets = [set(rng.sample(sorted(links), rng.randrange(60, len(links)))) for _ in range(20)] + [set(links), {7, 12345}, {40, 41, 42, 43}]
    holdings = [(p, i) for p, basket in enumerate(baskets) for i in basket]
    table = spark.createDataFrame(list(links.items()), "gene int, target int")
    found = target_chains(table, spark.createDataFrame(holdings, "who int, gene int"))
    check_chains(found.collect(), links, baskets)
    assert target_chains(table.limit(0), spark.createDataFrame(holdings, "who int, gene int")).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_regulation_chains(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    genes = spark.read.parquet(f"{folder}/genes.parquet").select("gene_id", "target").collect()
    links = {g: None if t is None or t < 0 else t for g, t in genes}
    baskets = [set(r.genes) for r in cohort_jobs.gene_baskets(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("expression", "patients"))).collect()]
    found = analysis_jobs.regulation_chains(spark, folder)
    assert found.columns == ["gene_id", "chain", "length", "ending", "n_upstream", "n_patients"]
    check_chains(found.collect(), links, baskets)


def check_normalised(rows: list) -> None:
    own: dict = {}
    for subject, _, value, _ in rows:
        own.setdefault(subject, []).append(value)
    knots = {s: ((np.arange(len(v)) + 0.5) / len(v), np.sort(v)) for s, v in own.items()}
    common: dict[float, float] = {}
    for subject, _, value, normalised in rows:
        values = knots[subject][1]
        first, last = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
        position = (first + last) / 2 / len(values)
        if position not in common:
            common[position] = np.mean([np.interp(position, x, y) for x, y in knots.values()])
        assert normalised == pytest.approx(common[position], rel=1e-9)


def test_quantile_normalisation(spark, many_partitions):
    rng = random.Random(4)
    rows = [(f"p{p}", i, float(rng.randrange(30) if p % 2 else rng.random() * 99)) for p in range(30) for i in range(rng.choice([1, 2, 7, 7, 12]))]
    odd = [("p0", 90, None), ("p0", 91, float("nan")), ("p1", 92, float("inf")), ("q", 1, float("-inf"))]
    found = quantile_normalised(spark.createDataFrame(rows + odd, "who string, what int, worth double")).collect()
    assert sorted(r[:3] for r in found) == sorted(rows)
    check_normalised(found)
    assert quantile_normalised(spark.createDataFrame([], "who string, what int, worth double")).count() == 0


def test_normalised_expression(spark, data_root):
    found = analysis_jobs.normalised_expression(spark, os.path.join(data_root, "sf0.001"))
    assert found.columns == ["patient_id", "gene_id", "expression_value", "normalised_value"]
    check_normalised(found.collect())


def test_quantile_normalisation_sorts_rows_once(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(normalisation, "materialize", noted)
    rows = [(p, i, float(i // 2)) for p in "ab" for i in range(5)]
    check_normalised(quantile_normalised(spark.createDataFrame(rows, "who string, what int, worth double")).collect())
    assert plans[0].count("Sort [") == 1


@pytest.mark.parametrize("limit,n_shuffled", [(200_000, 0), (3, 1)])
def test_quantile_normalisation_shuffles_rows_only_for_many_places(spark, monkeypatch, limit, n_shuffled):
    monkeypatch.setattr(normalisation, "maybe_broadcast", lambda df, n_rows: maybe_broadcast(df, n_rows, limit))
    rows = [(p, i, float(i // 2)) for p in "ab" for i in range(5)] + [("b", 5, None), (None, 1, 3.0)]
    found = quantile_normalised(spark.createDataFrame(rows, "who string, what int, worth double"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == n_shuffled
    check_normalised(found.collect())
