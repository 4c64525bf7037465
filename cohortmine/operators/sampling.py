"""Frequent itemsets estimated from a uniform sample of transactions.

The sample size follows Hoeffding's bound (which also holds for sampling
without replacement) with a union bound over every itemset that could be
reported: with ``d`` distinct items and sets of at most ``m`` items there
are ``M = sum_k C(d, k)`` of them, and

    n >= ln(2 M / delta) / (2 eps^2)

transactions give every support estimate within ``eps`` of the truth with
probability ``1 - delta``.  The sample is a Bernoulli sample drawn by every
task independently, so it scales with the table; it is mined with the
ordinary miner, whose output count and threshold refer to the sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.operators.baskets import validate_support
from cohortmine.operators.itemsets import mine_itemsets
from cohortmine.session import materialize


def required_sample_size(n_items: int, max_size: int, error: float, failure: float) -> int:
    """Transactions needed so that all estimates are within ``error`` w.p. ``1 - failure``."""
    n_sets = sum(math.comb(n_items, k) for k in range(1, max_size + 1))
    n_sets = max(n_sets, 1)
    return math.ceil(math.log(2.0 * n_sets / failure) / (2.0 * error * error))


def sampled_frequent_itemsets(
    tx: DataFrame,
    min_support: float = 0.3,
    max_size: int = 3,
    error: float = 0.02,
    failure: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Itemsets of up to ``max_size`` items whose sampled support is at least ``min_support``.

    Returns ``itemset, size, support`` where support is the estimate.  Nine
    tenths of ``failure`` bound the estimation error; the rest bounds the
    chance that the Bernoulli sample comes out smaller than required.  When
    the table is no larger than the required sample, every transaction is
    used and the result is exact.
    """
    s = validate_support(min_support)
    validate_support(failure, "failure")
    if not 0.0 < error < 1.0:
        raise ValueError("error must be within (0, 1)")
    profile = tx.select(F.explode("items").alias("item")).agg(F.count_distinct("item")).first()[0]
    n_total = tx.count()
    needed = required_sample_size(int(profile or 0), max_size, error, 0.9 * failure)
    # The expected size exceeds ``needed`` by 3.1 standard deviations,
    # so a shortfall has probability below failure / 10.
    target = needed + 3.1 * math.sqrt(needed)
    fraction = min(1.0, target / max(1, n_total))
    sample = materialize(tx.sample(withReplacement=False, fraction=fraction, seed=seed))
    mined = mine_itemsets(sample, s, max_size)
    return mined.itemsets.select("itemset", "size", "support")
