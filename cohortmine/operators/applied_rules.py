"""Using association rules: suggestions for baskets, and how rules change over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmine.functions.columns import row_count
from cohortmine.operators.baskets import _extend
from cohortmine.operators.itemsets import itemset_support, maybe_broadcast, mine_itemsets
from cohortmine.operators.rules import association_rules
from cohortmine.session import materialize


def recommendations(tx: DataFrame, itemsets: DataFrame, rules: DataFrame, key: str = "basket_id") -> DataFrame:
    """Items that a basket lacks and that rules applying to it suggest.

    ``tx`` has ``key`` and canonical ``items``; ``itemsets`` are the frequent itemsets that
    ``rules`` come from.  Returns ``key, item, confidence, n_rules`` with the highest
    confidence and the number of the rules behind a suggestion.

    Only frequent items matter to rules, so the rules are applied once to each different
    set of frequent items and the suggestions then joined to the baskets.
    """
    itemsets = materialize(itemsets.select("itemset", "size"))
    sizes = [r[0] for r in itemsets.select("size").distinct().orderBy("size").collect()]
    frequent = itemsets.where("size = 1").select(F.get("itemset", 0).alias("item"))
    held = (
        tx.select(key, F.explode("items").alias("item"))
        .join(maybe_broadcast(frequent, frequent.count()), "item", "left_semi")
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("item")).alias("held"))
    )
    held = materialize(held)
    sets = held.select("held").distinct()
    rows = sets.select("held", F.array().cast(held.schema["held"].dataType).alias("itemset"), F.col("held").alias("rest"))
    levels = [rows.select("held", F.col("itemset").alias("antecedent"))]
    for size in sizes:
        level = itemsets.where(F.col("size") == size).select("itemset")
        rows = materialize(_extend(rows, ("held",)).join(maybe_broadcast(level, level.count()), "itemset", "left_semi"))
        levels.append(rows.select("held", F.col("itemset").alias("antecedent")))
    rules = materialize(rules.select("antecedent", "consequent", "confidence"))
    suggested = (
        reduce(DataFrame.union, levels)
        .join(maybe_broadcast(rules, rules.count()), "antecedent")
        .select("held", "confidence", F.explode(F.array_except("consequent", "held")).alias("item"))
        .groupBy("held", "item")
        .agg(F.max("confidence").alias("confidence"), row_count().alias("n_rules"))
    )
    suggested = materialize(suggested)
    return held.join(maybe_broadcast(suggested, suggested.count()), "held").select(key, "item", "confidence", "n_rules")


def median_time(rows: DataFrame, time: str) -> Column:
    """The earliest time by which at least half of the rows lie, as a literal; null without any.

    The search narrows from days to seconds to exact times, so each step sorts a number
    of values that the calendar bounds.  Rows without a time don't count.
    """
    t = F.col(time)
    rows = rows.where(t.isNotNull()).select(time)
    n, below = rows.count(), 0
    start = F.lit(None).cast(rows.schema[time].dataType)
    second = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    for part in (F.to_date(t), second, t) if n else ():
        counts = rows.groupBy(part.alias("part")).agg(row_count().alias("n"))
        upto = counts.withColumn("upto", F.sum("n").over(Window.orderBy("part")) + below)
        # As text, the value doesn't pass through the time zone of the Python process.
        found = upto.where(F.col("upto") * 2 >= n).orderBy("part").select("n", "upto", F.col("part").cast("string")).first()
        below, start = found.upto - found.n, F.lit(found.part).cast(counts.schema["part"].dataType)
        rows = rows.where(part == start)
    return start


def rule_stability(
    tx: DataFrame, time: str, min_support: float = 0.3, max_size: int = 10, min_confidence: float = 0.5
) -> DataFrame:
    """Rules of the earlier and the later half of the transactions, side by side.

    ``tx`` has canonical ``items`` and a ``time``; equal times stay in one half.  Each rule
    found in at least one half has its confidence in both, null where no transaction
    holds the antecedent.
    """
    tx = materialize(tx.select(time, "items"))
    cut = median_time(tx, time)
    halves = {"early": tx.where(F.col(time) <= cut), "late": tx.where(F.col(time) > cut)}
    found = []
    for name, half in halves.items():
        mined = mine_itemsets(half.select("items"), min_support, max_size).itemsets
        found.append(association_rules(mined, min_confidence).select("antecedent", "consequent", F.lit(name).alias("half")))
    rules = found[0].union(found[1]).groupBy("antecedent", "consequent").agg(F.collect_set("half").alias("halves"))
    rules = materialize(rules.withColumn("both", F.sort_array(F.concat("antecedent", "consequent"))))
    needed = rules.select(F.col("antecedent").alias("itemset")).union(rules.select("both"))
    for name, half in halves.items():
        counts = materialize(itemset_support(half, needed))
        rules = rules.join(counts.toDF("antecedent", f"{name}_n"), "antecedent").join(counts.toDF("both", f"{name}_both"), "both")

    def confidence(name: str) -> Column:
        return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_both") / F.col(f"{name}_n"))

    return rules.select(
        "antecedent",
        "consequent",
        F.array_contains("halves", "early").alias("in_early"),
        F.array_contains("halves", "late").alias("in_late"),
        confidence("early").alias("early_confidence"),
        confidence("late").alias("late_confidence"),
        (confidence("late") - confidence("early")).alias("change"),
    )
