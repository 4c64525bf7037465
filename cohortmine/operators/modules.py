"""Groups of items that tend to occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import row_count
from cohortmine.operators.baskets import item_counts, pair_counts
from cohortmine.operators.components import connected_components
from cohortmine.session import materialize


def item_modules(tx: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Modules of items connected by links; two items are linked when at least
    ``min_overlap`` of the transactions with either of them hold both.

    Returns ``item, module, module_size, n_links, n_baskets``, one row per item; ``module``
    is the smallest item of the module.
    """
    counts = materialize(item_counts(tx).select("item", F.col("support_count").alias("n_baskets")))
    pairs = pair_counts(tx, "a", "b", "both")
    for side in ("a", "b"):
        pairs = pairs.join(counts.toDF(side, f"n_{side}"), side)
    either = F.col("n_a") + F.col("n_b") - F.col("both")
    links = materialize(pairs.where(F.col("both") / either >= min_overlap).select("a", "b"))
    n_links = links.union(links.select("b", "a")).groupBy(F.col("a").alias("item")).agg(row_count().alias("n_links"))
    modules = connected_components(links).toDF("item", "module")
    items = (
        counts.join(n_links, "item", "left")
        .join(modules, "item", "left")
        .select("item", F.coalesce("module", "item").alias("module"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_baskets")
    )
    sizes = items.groupBy("module").agg(row_count().alias("module_size"))
    return items.join(sizes, "module").select("item", "module", "module_size", "n_links", "n_baskets")
