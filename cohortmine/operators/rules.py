"""Association rules from a table of frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.operators.baskets import validate_support
from cohortmine.operators.itemsets import maybe_broadcast


def candidate_rule_count(itemsets: DataFrame) -> int:
    """Number of (antecedent, consequent) splits of the itemsets with two or more items."""
    total = (
        itemsets.where(F.size("itemset") >= 2)
        .agg(F.sum(F.pow(F.lit(2), F.size("itemset")) - 2))
        .first()[0]
    )
    return int(total or 0)


def association_rules(
    itemsets: DataFrame,
    min_confidence: float = 0.5,
    keys: tuple[str, ...] = (),
    max_candidates: int | None = None,
) -> DataFrame:
    """Rules ``A -> I \\ A`` for every itemset I of two or more items and proper subset A.

    ``itemsets`` must hold every non-empty subset of each listed itemset
    with its ``support_count`` (any frequent-itemset table does).  Each
    itemset of n items is expanded to its 2^n - 2 antecedents as bit masks,
    so a rule is produced once; its antecedent's count comes from an
    equi-join back to the itemset table (broadcast when its counted size
    allows).  Confidence is ``count(I) / count(A)`` and must exceed
    ``min_confidence`` strictly.  Consequents may hold several items.

    With ``max_candidates`` the candidate rules are counted first, and a
    ``ValueError`` is raised above that number rather than a partial result returned.
    """
    c = validate_support(min_confidence, "min_confidence")
    if max_candidates is not None:
        n_candidates = candidate_rule_count(itemsets)
        if n_candidates > max_candidates:
            raise ValueError(
                f"{n_candidates} candidate rules exceed max_candidates={max_candidates}; "
                "raise the support, lower the itemset size or pass a larger bound"
            )
    keys = tuple(keys)
    table = itemsets.select(*keys, "itemset", "support_count")
    parents = table.where(F.size("itemset") >= 2)
    masks = parents.select(
        *keys,
        "itemset",
        "support_count",
        F.explode(
            F.sequence(F.lit(1).cast("bigint"), F.pow(F.lit(2), F.size("itemset")).cast("bigint") - 2)
        ).alias("mask"),
    )

    def bit(i):
        return F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("bigint"))

    def in_mask(x, i):
        return bit(i) != 0

    def out_mask(x, i):
        return bit(i) == 0

    candidates = masks.select(
        *keys,
        F.filter("itemset", in_mask).alias("antecedent"),
        F.filter("itemset", out_mask).alias("consequent"),
        "support_count",
    )
    n_sets = table.count()
    antecedents = maybe_broadcast(
        table.select(*keys, F.col("itemset").alias("antecedent"), F.col("support_count").alias("antecedent_count")),
        n_sets,
    )
    confidence = F.col("support_count") / F.col("antecedent_count")
    return (
        candidates.join(antecedents, [*keys, "antecedent"])
        .select(*keys, "antecedent", "consequent", "support_count", confidence.alias("confidence"))
        .where(F.col("confidence") > F.lit(c))
    )


def rules_with_lift(rules: DataFrame, itemsets: DataFrame, n_transactions: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lift = confidence / support(consequent)`` and ``leverage`` to rules.

    The consequent's count comes from the same itemset table (every subset
    of a frequent itemset is in it), joined on the consequent array.
    """
    keys = tuple(keys)
    table = itemsets.select(*keys, F.col("itemset").alias("consequent"), F.col("support_count").alias("consequent_count"))
    n_sets = table.count()
    joined = rules.join(maybe_broadcast(table, n_sets), [*keys, "consequent"])
    consequent_support = F.col("consequent_count") / F.lit(float(n_transactions))
    antecedent_support = F.col("support_count") / F.col("confidence") / F.lit(float(n_transactions))
    rule_support = F.col("support_count") / F.lit(float(n_transactions))
    return joined.select(
        *keys,
        "antecedent",
        "consequent",
        "support_count",
        "confidence",
        (F.col("confidence") / consequent_support).alias("lift"),
        (rule_support - antecedent_support * consequent_support).alias("leverage"),
    )
