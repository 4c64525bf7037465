"""Rule-based quality filter that runs its rules in the cheapest order.

A document is dropped as soon as one rule rejects it.  Rules differ in what they
cost and in how much they reject, so a sample is used to measure both, and the rules
run in descending order of rejections per second.  The order changes the time that
the cascade takes, never its verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.rows import SPACE, let, words
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

MIN_WORDS = 50
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document that fails; null counts as a pass."""

    name: str
    rejects: Column


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by rejections per second, measured on about ``sample_rows`` documents."""
    total = docs.count()
    if not total:
        return rules
    sample = materialize(text_features(docs.sample(fraction=min(1.0, sample_rows / total), seed=1)))
    gain = {}
    for rule in rules:
        start = time.monotonic()
        rejected = sample.agg(F.count_if(F.coalesce(rule.rejects, F.lit(False)))).first()[0]
        gain[rule.name] = rejected / (time.monotonic() - start)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def cascade(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a document, later rules not being run; null if none does."""
    return reduce(lambda rest, rule: F.when(rule.rejects, F.lit(rule.name)).otherwise(rest), reversed(rules), F.lit(None).cast("string"))


def repeated_run_words(tokens: Column, n: int = 3) -> Column:
    """Number of words inside runs of ``n`` words that are found twice or more among ``tokens``.

    A run is packed as (hash, position) in one long, so that one sort of plain
    numbers brings equal runs together; the full hashes then confirm them.  The
    position takes the low bits, as many as the number of words needs.
    """
    runs = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    hashes = F.transform(
        F.slice(tokens, 1, runs), lambda word, i: F.xxhash64(word, *(F.get(tokens, i + k) for k in range(1, n)))
    )
    width = F.ceil(F.log2(F.size(tokens) + 2.0)).cast("int")

    def count(hashes: Column, width: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
        packed = F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, width).bitwiseOR(i.cast("long")))
        return let(F.sort_array(packed), lambda packed: let(_places(packed, hashes, mask), lambda at: _covered(at, n)))

    return let(F.struct(hashes.alias("hashes"), width.alias("width")), lambda x: count(x["hashes"], x["width"]))


def _places(packed: Column, hashes: Column, mask: Column) -> Column:
    """Positions, in order, of the runs whose neighbour in ``packed`` has the same hash."""

    def run(x: Column) -> Column:
        return F.get(hashes, x.bitwiseAND(mask).cast("int"))

    def repeated(x: Column, i: Column) -> Column:
        same = [F.coalesce(run(x) == run(F.get(packed, i + step)), F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    return F.sort_array(F.transform(F.filter(packed, repeated), lambda x: x.bitwiseAND(mask)))


def _covered(places: Column, n: int) -> Column:
    """Words in runs of ``n`` words at ``places``: each adds those that the one before hasn't covered."""
    added = F.transform(places, lambda at, i: F.coalesce(F.least(F.lit(n), at - F.get(places, i - 1)), F.lit(n)))
    return F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and the counts that the rules use, all as LONG.

    * ``n_words``, ``word_chars``: words and the characters in them
    * ``n_symbols``: characters that belong to markup or code (``#*$%&|<>``)
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside three-word runs found twice or more
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("tokens", words("text"))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""))
    return docs.select(
        "doc_id",
        "text",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_run_words(F.col("tokens")).alias("n_repeat_words"),
    )


def default_rules() -> list[Rule]:
    """Rules for web prose, on the columns of ``text_features``."""
    n_words = F.col("n_words")
    return [
        Rule("markup symbols", F.col("n_symbols") > 0.1 * n_words),
        Rule("repeated runs", F.col("n_repeat_words") > 0.3 * n_words),
        Rule("repeated lines", F.col("n_dup_lines") >= 5),
        Rule("word length", (F.col("word_chars") < 2.5 * n_words) | (F.col("word_chars") > 12 * n_words)),
        Rule("exclamation", F.regexp_count("text", F.lit("!")) > 0.1 * n_words),
        Rule("capitals", F.regexp_count("text", F.lit(r"\p{Lu}")) > 0.4 * F.col("word_chars")),
    ]


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Features and verdict of every document.

    A document fails the base test with fewer than 50 words, or when more than half
    of its words lie in repeated runs.  Others are kept unless a rule of the cascade
    rejects them; ``rejected_by`` names the first that did, in the order measured.
    Null and empty texts have no words and fail the base test.  Returns one row per
    row of ``docs``, repeated ones included.
    """
    rules = default_rules() if rules is None else rules
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ordered = order_rules(docs, rules)
    judged = text_features(docs).withColumn("base_failed", failed)
    judged = judged.withColumn("rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(cascade(ordered)))
    kept = F.col("rejected_by").isNull()
    return judged.select(*[c for c in judged.columns if c not in ("text", "rejected_by")], kept.alias("kept"), "rejected_by")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule features and verdict of every document of the corpus."""
    return judge_quality(load_table(spark, data_dir, "documents"))
