"""Mining jobs over the basket table.

Transactions are the baskets whose item list is not null, reduced to their
distinct non-null items (empty baskets stay and count in N).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.operators import baskets as B
from cohortmine.operators.itemsets import extend_itemsets, mine_itemsets
from cohortmine.operators.reports import itemsets_by_support as _by_support
from cohortmine.operators.reports import level_summary, support_sweep as _sweep
from cohortmine.operators.rules import association_rules as _rules
from cohortmine.operators.sampling import sampled_frequent_itemsets as _sampled
from cohortmine.plans.mining_jobs import write_support_report
from cohortmine.session import job_dir, materialize
from cohortmine.sources.sinks import write_lines, write_table
from cohortmine.sources.tables import load_table


def basket_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical transactions of the basket table."""
    return B.transactions(load_table(spark, data_dir, "baskets"))


def canonical_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets as sorted distinct non-null items, with their number."""
    return B.canonical_baskets(load_table(spark, data_dir, "baskets"))


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket count, item id range and distinct items, in one row."""
    return B.basket_stats(load_table(spark, data_dir, "baskets"))


def frequent_items(spark: SparkSession, data_dir: str, min_support: float = 0.3) -> DataFrame:
    """Items held by at least ``min_support`` of the baskets."""
    return B.frequent_items(basket_transactions(spark, data_dir), min_support)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, max_size: int = 10
) -> DataFrame:
    """Itemsets of up to ``max_size`` items held by at least ``min_support`` of the baskets."""
    return mine_itemsets(basket_transactions(spark, data_dir), min_support, max_size).itemsets


def frequent_itemsets_strict(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, max_size: int = 11
) -> DataFrame:
    """Single items at ``>= min_support``, larger sets (up to ``max_size``) at ``> min_support``."""
    return mine_itemsets(
        basket_transactions(spark, data_dir), min_support, max_size, strict_above_one=True
    ).itemsets


def all_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.3) -> DataFrame:
    """Frequent itemsets of any size; mining stops at the first empty level."""
    return mine_itemsets(basket_transactions(spark, data_dir), min_support, None).itemsets


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of items held together, the baskets holding both."""
    return B.pair_counts(basket_transactions(spark, data_dir))


def _frequent_pairs(spark: SparkSession, data_dir: str, min_support: float) -> DataFrame:
    mined = mine_itemsets(basket_transactions(spark, data_dir), min_support, 2)
    return materialize(mined.itemsets.where(F.col("size") == 2).select("itemset"))


def candidate_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Item triples from frequent pairs whose three 2-subsets are all frequent."""
    return extend_itemsets(_frequent_pairs(spark, data_dir, min_support), prune=True)


def candidate_itemsets_unpruned(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Item triples that are unions of two frequent pairs sharing one item, unchecked."""
    return extend_itemsets(_frequent_pairs(spark, data_dir, min_support), prune=False)


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.3,
    max_size: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Association rules (multi-item sides allowed) from the baskets' frequent itemsets."""
    itemsets = mine_itemsets(basket_transactions(spark, data_dir), min_support, max_size).itemsets
    return _rules(itemsets, min_confidence)


def itemsets_by_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.3,
    max_size: int = 10,
) -> DataFrame:
    """Frequent itemsets grouped per support count; also written as report lines."""
    itemsets = mine_itemsets(basket_transactions(spark, data_dir), min_support, max_size).itemsets
    out = job_dir(spark, "itemsets_by_support", output_dir)
    table = write_table(_by_support(itemsets), f"{out}/table")
    write_support_report(table, f"{out}/report")
    return table.orderBy(F.desc("support_count"))


def itemset_level_summary(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, max_size: int = 10
) -> DataFrame:
    """Frequent itemsets per size and in total, with the transaction count."""
    mined = mine_itemsets(basket_transactions(spark, data_dir), min_support, max_size)
    return level_summary(mined.itemsets, mined.n_transactions, min_support)


def support_sweep(
    spark: SparkSession,
    data_dir: str,
    supports: tuple[float, ...] = (0.3, 0.1, 0.05),
    max_size: int = 3,
) -> DataFrame:
    """Itemsets per size at several support levels, from a single mining run at the lowest."""
    itemsets = mine_itemsets(basket_transactions(spark, data_dir), min(supports), max_size).itemsets
    return _sweep(itemsets, supports)


def sampled_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.3,
    max_size: int = 3,
    error: float = 0.02,
    failure: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Frequent itemsets estimated from a uniform sample sized for the error bound."""
    return _sampled(basket_transactions(spark, data_dir), min_support, max_size, error, failure, seed)


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of distinct items per basket, the input that drives mining cost."""
    return B.basket_size_profile(basket_transactions(spark, data_dir))


def basket_text_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Baskets as transaction lines; written as a text folder the basket reader reads."""
    lines = B.basket_text_lines(load_table(spark, data_dir, "baskets"))
    out = job_dir(spark, "basket_text_export", output_dir)
    table = write_table(lines, f"{out}/table")
    write_lines(table.select(F.col("line").alias("value")), f"{out}/transactions")
    return table


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the tables registered as views).  The
# itemset queries enumerate subsets of each basket restricted to its frequent
# items (every item of a frequent set is frequent, so counts are unchanged).

_TX = """
tx AS (SELECT row_number() OVER () AS tid, list_distinct(items) AS items FROM baskets WHERE items IS NOT NULL),
n AS (SELECT count(*) AS n FROM tx),
occ AS (SELECT tid, unnest(items) AS item FROM tx)"""


def _subsets_sql(min_support: float, max_size: int) -> str:
    return f"""WITH RECURSIVE {_TX},
f1 AS (SELECT item FROM occ GROUP BY item HAVING count(*) / (SELECT n FROM n) >= {min_support}),
bi AS (SELECT tid, item FROM occ WHERE item IN (SELECT item FROM f1)),
sub(tid, itemset, last_item) AS (
  SELECT tid, [item], item FROM bi
  UNION ALL
  SELECT s.tid, list_append(s.itemset, b.item), b.item
  FROM sub s JOIN bi b ON b.tid = s.tid AND b.item > s.last_item
  WHERE len(s.itemset) < {max_size}),
counted AS (
  SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, count(*) AS support_count,
         count(*) / (SELECT n FROM n) AS support
  FROM sub GROUP BY itemset)"""


CANONICAL_BASKETS_SQL = """
SELECT basket_id, list_sort(list_distinct(items)) AS items, CAST(len(list_distinct(items)) AS INTEGER) AS n_items
FROM baskets WHERE items IS NOT NULL
"""

BASKET_STATS_SQL = """
SELECT (SELECT count(*) FROM baskets WHERE items IS NOT NULL) AS n_baskets,
       coalesce(max(item) + 1, 0) AS id_range,
       count(DISTINCT item) AS n_distinct_items
FROM (SELECT unnest(items) AS item FROM baskets WHERE items IS NOT NULL)
"""

FREQUENT_ITEMS_SQL = "WITH" + _TX + """
SELECT item, count(*) AS support_count, count(*) / (SELECT n FROM n) AS support
FROM occ GROUP BY item HAVING count(*) / (SELECT n FROM n) >= 0.3
"""

PAIR_COUNTS_SQL = "WITH" + _TX + """
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_baskets
FROM occ a JOIN occ b ON a.tid = b.tid AND a.item < b.item
GROUP BY a.item, b.item
"""

BASKET_SIZE_PROFILE_SQL = """
WITH s AS (SELECT len(list_distinct(items)) AS n FROM baskets WHERE items IS NOT NULL)
SELECT count(*) AS n_baskets, count(*) FILTER (WHERE n = 0) AS n_empty, avg(n) AS mean_items,
       max(n) AS max_items, count(*) FILTER (WHERE n > 1000) AS n_long,
       CAST(sum(CAST(n AS BIGINT) * (n - 1) / 2) AS BIGINT) AS pair_rows
FROM s
"""

BASKET_TEXT_EXPORT_SQL = """
SELECT basket_id, array_to_string(list_sort(list_distinct(items)), ' ') AS line
FROM baskets WHERE items IS NOT NULL
"""

FREQUENT_ITEMSETS_SQL = _subsets_sql(0.3, 10) + """
SELECT * FROM counted WHERE support >= 0.3
"""

FREQUENT_ITEMSETS_STRICT_SQL = _subsets_sql(0.3, 11) + """
SELECT * FROM counted WHERE support > 0.3 OR (size = 1 AND support >= 0.3)
"""

ALL_FREQUENT_ITEMSETS_SQL = _subsets_sql(0.3, 1000) + """
SELECT * FROM counted WHERE support >= 0.3
"""

ITEMSET_LEVEL_SUMMARY_SQL = _subsets_sql(0.3, 10) + """
, f AS (SELECT * FROM counted WHERE support >= 0.3)
SELECT size, count(*) AS n_itemsets, (SELECT n FROM n) AS n_baskets,
       CAST(round((SELECT n FROM n) * 0.3) AS BIGINT) AS rounded_threshold
FROM f GROUP BY size
UNION ALL
SELECT NULL, (SELECT count(*) FROM f), (SELECT n FROM n), CAST(round((SELECT n FROM n) * 0.3) AS BIGINT)
"""

SUPPORT_SWEEP_SQL = _subsets_sql(0.05, 3) + """
, levels AS (SELECT unnest([0.3, 0.1, 0.05]) AS min_support)
SELECT CAST(l.min_support AS DOUBLE) AS min_support, c.size, count(*) AS n_itemsets,
       max(c.support_count) AS max_support_count
FROM counted c JOIN levels l ON c.support >= l.min_support
GROUP BY l.min_support, c.size
"""

ITEMSETS_BY_SUPPORT_SQL = _subsets_sql(0.3, 10) + """
, f AS (SELECT * FROM counted WHERE support >= 0.3),
g AS (SELECT support_count, list(itemset ORDER BY size, itemset) AS itemsets FROM f GROUP BY support_count)
SELECT support_count, itemsets, flatten(itemsets) AS items FROM g ORDER BY support_count DESC
"""

ASSOCIATION_RULES_SQL = _subsets_sql(0.3, 10) + """
, f AS (SELECT * FROM counted WHERE support >= 0.3)
SELECT a.itemset AS antecedent, list_filter(i.itemset, lambda x: NOT list_contains(a.itemset, x)) AS consequent,
       i.support_count, i.support_count / a.support_count AS confidence
FROM f i JOIN f a ON a.size < i.size AND list_has_all(i.itemset, a.itemset)
WHERE i.size >= 2 AND i.support_count / a.support_count > 0.5
"""

_F2 = """WITH""" + _TX + """,
f2 AS (
  SELECT [a.item, b.item] AS itemset, a.item AS x, b.item AS y
  FROM occ a JOIN occ b ON a.tid = b.tid AND a.item < b.item
  GROUP BY a.item, b.item HAVING count(*) / (SELECT n FROM n) >= 0.05),
edges AS (SELECT x AS u, y AS v FROM f2 UNION ALL SELECT y, x FROM f2),
wedges AS (
  SELECT DISTINCT list_sort([e1.u, e1.v, e2.v]) AS itemset
  FROM edges e1 JOIN edges e2 ON e1.u = e2.u AND e1.v < e2.v)"""

CANDIDATE_ITEMSETS_UNPRUNED_SQL = _F2 + """
SELECT itemset FROM wedges
"""

CANDIDATE_ITEMSETS_SQL = _F2 + """
SELECT w.itemset FROM wedges w
WHERE [w.itemset[1], w.itemset[2]] IN (SELECT itemset FROM f2)
  AND [w.itemset[1], w.itemset[3]] IN (SELECT itemset FROM f2)
  AND [w.itemset[2], w.itemset[3]] IN (SELECT itemset FROM f2)
"""
