"""Basket (transaction) operators: canonical form, profiles and co-occurrence counts.

A transaction is a row holding a canonical item array: distinct, non-null,
ascending.  All counting here explodes baskets row by row and aggregates
with map-side combine, so a popular item is pre-aggregated in every task
before its partial counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import canonical_items, row_count


def validate_support(min_support: float, name: str = "min_support") -> float:
    """Reject a support or confidence outside [0, 1]."""
    value = float(min_support)
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"{name} must be within [0, 1], got {min_support!r}")
    return value


def transactions(
    baskets: DataFrame, items: str = "items", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Canonical transactions: baskets with non-null ``items``, as sorted distinct non-null arrays.

    Empty baskets stay (they count in the denominator of every support).
    """
    return baskets.where(F.col(items).isNotNull()).select(
        *keep, canonical_items(items).alias("items")
    )


def canonical_baskets(baskets: DataFrame) -> DataFrame:
    """``basket_id``, canonical ``items`` and their number, for every non-null basket."""
    return transactions(baskets, keep=("basket_id",)).select(
        "basket_id", "items", F.size("items").alias("n_items")
    )


def basket_stats(baskets: DataFrame, items: str = "items") -> DataFrame:
    """One row: baskets with non-null items, item id range (max + 1, or 0), distinct items.

    One scan: ``posexplode_outer`` marks each basket's first (or only, for an
    empty basket) row, the per-item aggregation collapses repeats map-side,
    and a final global aggregation sums the markers and counts the items.
    """
    exploded = baskets.where(F.col(items).isNotNull()).select(
        F.posexplode_outer(items).alias("pos", "item")
    )
    per_item = exploded.groupBy("item").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("n_first")
    )
    return per_item.agg(
        F.sum("n_first").cast("bigint").alias("n_baskets"),
        F.coalesce(F.max("item").cast("bigint") + 1, F.lit(0).cast("bigint")).alias("id_range"),
        F.count("item").alias("n_distinct_items"),
    ).select(
        F.coalesce("n_baskets", F.lit(0).cast("bigint")).alias("n_baskets"),
        "id_range",
        "n_distinct_items",
    )


def item_counts(tx: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Number of transactions holding each item (per ``keys`` group)."""
    return (
        tx.select(*keys, F.explode("items").alias("item"))
        .groupBy(*keys, "item")
        .agg(row_count().alias("support_count"))
    )


def frequent_items(tx: DataFrame, min_support: float = 0.3) -> DataFrame:
    """Items held by at least ``min_support`` of the transactions: item, support_count, support."""
    s = validate_support(min_support)
    n = tx.count()
    if n == 0:
        item_type = tx.schema["items"].dataType.elementType.simpleString()
        return tx.sparkSession.createDataFrame([], f"item {item_type}, support_count bigint, support double")
    support = F.col("support_count") / F.lit(n)
    return (
        item_counts(tx)
        .where(support >= F.lit(s))
        .select("item", "support_count", support.alias("support"))
    )


def _extend(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Grow each ``(itemset, rest)`` row by one item of ``rest`` in every possible way.

    ``rest`` holds the basket's items after the itemset's last one, so every
    subset of a sorted basket is produced exactly once per basket.
    """
    exploded = rows.select(*keys, "itemset", "rest", F.posexplode("rest").alias("pos", "item"))
    return exploded.select(
        *keys,
        F.concat("itemset", F.array("item")).alias("itemset"),
        F.slice("rest", F.col("pos") + 2, F.size("rest") - F.col("pos") - 1).alias("rest"),
    )


def item_combinations(tx: DataFrame, k: int) -> DataFrame:
    """Every k-item subset of every transaction, counted across transactions.

    A transaction shorter than ``k`` adds nothing.  Rows are generated per
    basket row by chained ``posexplode``; the count combines map-side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = tx.select(F.array().cast(tx.schema["items"].dataType).alias("itemset"), F.col("items").alias("rest"))
    for _ in range(k):
        rows = _extend(rows)
    return rows.groupBy("itemset").agg(row_count().alias("n_baskets"))


# Baskets longer than this are split into chunks of first items whose pair
# emission is spread over tasks instead of running in the task that read them.
PAIR_CHUNK = 256


def _pairs_from(rows, a: str, b: str) -> DataFrame:
    """Pairs (item at ``pos``, each later item) for rows ``items, pos``."""
    return rows.select(
        F.col("items")[F.col("pos")].alias(a),
        F.explode(F.slice("items", F.col("pos") + 2, F.size("items") - F.col("pos") - 1)).alias(b),
    )


def pair_counts(
    tx: DataFrame,
    a: str = "item_a",
    b: str = "item_b",
    count: str = "n_baskets",
    chunk: int = PAIR_CHUNK,
) -> DataFrame:
    """For every pair of items held together, the number of transactions holding both.

    A basket of m items emits m(m-1)/2 pairs, counted with map-side combine
    so a popular pair is pre-aggregated before any shuffle.  Baskets of up
    to ``chunk`` items emit their pairs in the task that read them.  Longer
    ones are cut into chunks of ``chunk`` first items; the chunk rows are
    hash-distributed over the cluster before emitting, so one very long
    basket is spread over many tasks instead of stalling one.
    """
    short = tx.where(F.size("items") <= chunk)
    long = tx.where(F.size("items") > chunk)
    short_pairs = _pairs_from(short.select("items", F.posexplode("items").alias("pos", "item")), a, b)
    starts = F.sequence(F.lit(0), F.size("items") - 1, F.lit(chunk))
    chunks = long.select("items", F.explode(starts).alias("start"))
    spread = chunks.repartition(F.xxhash64("start", F.hash("items")))
    positions = spread.select(
        "items",
        F.explode(F.sequence("start", F.least(F.col("start") + chunk, F.size("items")) - 1)).alias("pos"),
    )
    long_pairs = _pairs_from(positions, a, b)
    return short_pairs.unionByName(long_pairs).groupBy(a, b).agg(row_count().alias(count))


def gene_target_support(baskets: DataFrame, genes: DataFrame) -> DataFrame:
    """For each panel gene with a target, the baskets holding both gene and target.

    ``baskets`` is ``(patient_id, genes)``.  Baskets are exploded to
    ``(patient, gene)`` occurrences; occurrences of a regulating gene are
    matched to the panel, then semi-joined to occurrences of its target in
    the same basket.  Genes with no such basket get zero.
    """
    n = baskets.count()
    occ = baskets.select("patient_id", F.explode("genes").alias("gene"))
    links = genes.where(F.col("target") >= 0).select("gene_id", "target")
    both = (
        occ.join(links, occ["gene"] == links["gene_id"])
        .select("patient_id", "gene_id", "target")
        .join(
            occ.select("patient_id", F.col("gene").alias("target")),
            ["patient_id", "target"],
            "left_semi",
        )
        .groupBy("gene_id")
        .agg(row_count().alias("support_count"))
    )
    support = (
        F.lit(None).cast("double") if n == 0 else F.col("support_count") / F.lit(n)
    )
    return (
        links.join(both, "gene_id", "left")
        .select(
            "gene_id",
            "target",
            F.coalesce("support_count", F.lit(0).cast("bigint")).alias("support_count"),
        )
        .select("gene_id", "target", "support_count", support.alias("support"))
    )


def basket_text_lines(baskets: DataFrame) -> DataFrame:
    """``basket_id`` and its canonical items as one space-separated line ('' when empty)."""
    return transactions(baskets, keep=("basket_id",)).select(
        "basket_id", F.array_join(F.col("items").cast("array<string>"), " ").alias("line")
    )


def basket_size_profile(tx: DataFrame, long_basket: int = 1000, accuracy: int = 10_000) -> DataFrame:
    """One row describing basket lengths (distinct items), which drive mining cost.

    ``n_baskets``, ``n_empty``, ``mean_items``, approximate ``p50_items``,
    ``p90_items`` and ``p99_items``, ``max_items``, the number of baskets
    longer than ``long_basket`` and ``pair_rows`` = sum of C(n, 2), the rows
    pair counting emits.
    """
    n = F.size("items")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return tx.agg(
        row_count().alias("n_baskets"),
        F.count(F.when(n == 0, 1)).alias("n_empty"),
        F.avg(n).alias("mean_items"),
        q.alias("q"),
        F.max(n).alias("max_items"),
        F.count(F.when(n > long_basket, 1)).alias("n_long"),
        F.sum((n.cast("bigint") * (n - 1)) / 2).cast("bigint").alias("pair_rows"),
    ).select(
        "n_baskets",
        "n_empty",
        "mean_items",
        F.col("q")[0].alias("p50_items"),
        F.col("q")[1].alias("p90_items"),
        F.col("q")[2].alias("p99_items"),
        "max_items",
        "n_long",
        "pair_rows",
    )
