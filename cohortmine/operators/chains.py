"""Chains of items that each point to one other, and the subjects that hold a whole chain.

Every round joins the links with themselves, so that the known part of each chain doubles:
a chain of a million items takes twenty rounds.  What subjects hold doubles along with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import row_count
from cohortmine.session import materialize


def target_chains(links: DataFrame, holdings: DataFrame) -> DataFrame:
    """Follow each item to its target, that one's target and so on, until a chain ends.

    ``links`` has two columns, a unique item and its target; ``holdings`` has two, subject and item,
    each pair once.  Returns ``item, chain, length, ending, n_upstream, n_subjects``.  ``ending`` is
    ``none`` (the last item has no target), ``unknown`` (its target is no item) or ``cycle``
    (its target is in the chain already).  ``n_upstream`` counts the other items whose chains
    hold this one, ``n_subjects`` the subjects that hold every item of the chain.
    """
    links = materialize(links.toDF("item", "target").where(F.col("item").isNotNull()))
    known = links.select(F.col("item").alias("next"))
    chains = links.join(known, F.col("target") == F.col("next"), "left").select(
        "item",
        F.array("item").alias("chain"),
        # The item after the known part; links in a cycle never run out.
        "next",
        F.when(F.col("target").isNull(), "none").when(F.col("next").isNull(), "unknown").alias("ending"),
    )
    chains = materialize(chains)
    held = materialize(holdings.toDF("subject", "item").join(chains.select("item"), "item", "left_semi").select("subject", "item"))

    while not chains.where(F.col("ending").isNull()).isEmpty():
        steps = held.join(chains.select("item", "next"), "item").select("subject", "item", "next")
        ended = steps.where(F.col("next").isNull()).select("subject", "item")
        follows = held.toDF("subject", "next")
        going = steps.where(F.col("next").isNotNull()).join(follows, ["subject", "next"], "left_semi")
        held = materialize(ended.union(going.select("subject", "item")))

        rest = chains.toDF("next", "more", "after", "end")
        joined = chains.join(rest, "next", "left").withColumn("both", F.concat("chain", F.coalesce("more", F.array().cast(chains.schema["chain"].dataType))))
        # After the first repeated item all others repeat too.
        unique = F.array_distinct("both")
        cycle = F.when(F.size(unique) < F.size("both"), "cycle")
        open_chain = F.col("ending").isNull()
        chains = materialize(
            joined.select(
                "item",
                F.when(open_chain, unique).otherwise(F.col("chain")).alias("chain"),
                F.col("after").alias("next"),
                F.coalesce("ending", cycle, "end").alias("ending"),
            )
        )

    upstream = chains.select(F.explode("chain").alias("item")).groupBy("item").agg((row_count() - 1).alias("n_upstream"))
    subjects = held.groupBy("item").agg(row_count().alias("n_subjects"))
    return chains.join(upstream, "item").join(subjects, "item", "left").select(
        "item", "chain", F.size("chain").alias("length"), "ending", "n_upstream", F.coalesce("n_subjects", F.lit(0).cast("long")).alias("n_subjects")
    )
