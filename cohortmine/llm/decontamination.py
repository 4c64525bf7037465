"""Finding benchmark questions in a corpus, re-parameterised ones included.

Numbers, numbers with units and names become typed placeholders, so that a question
keeps its template when its values change.  Windows of eight template words are
joined by hash.  The matches of one question at one place of a document must then
agree on their slots: a value of the question always stands for the same value of
the document, and different values for different ones.

Items shorter than a window may be everyday phrases.  How many documents hold one tells:
common phrases prove nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.rows import broadcast_if_small, let, words
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

WINDOW = 8
# Consecutive windows that prove a copy: six windows are a passage of 13 words.
MIN_WINDOWS = 6
# Fixed words that the windows of a copy cover, so that a row of numbers is no template.
MIN_FIXED = 4
# A short item is a common phrase if more documents than this hold it, in number and as a share of all.
COMMON_DOCS = 3
COMMON_SHARE = 0.001

UNITS = (
    "kilometers kilometres miles meters metres feet inches kilograms grams pounds ounces tons "
    "liters litres gallons seconds minutes hours days weeks months years dollars euros cents percent "
    "km cm mm kg mg lb oz ml mph kph kwh hz ghz mhz gb mb tb"
).split()

# ASCII and common other punctuation and symbols.
_PUNCTUATION = r"[\u0005!-/:-@\[-`{-~\u00A1-\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF\u2010-\u2027\u2030-\u205E\u20A0-\u20BF\u3001-\u3011]+"

# Marks of a slot word, followed by its value; a unit follows its number after a mark of its own.
_NUMBER, _UNIT, _NAME = "\u0001", "\u0002", "\u0003"
# Stands after each name while neighbouring names are joined.
_JOINT = "\u0005"


def template_words(text: Column, every_capital: bool = False) -> Column:
    """The words of a text in template form.

    Case and punctuation are dropped.  A slot is one word: a mark of its type and
    its value.  A capitalised word counts as a name after a lower-case word or a
    comma, and with ``every_capital`` also at the start of a sentence.  Names that follow
    each other, as in "New York", are one slot.
    """
    # Each pattern starts with the rare character and looks back from there.
    inside = r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{Ll}+"
    elsewhere = r"\p{Lu}(?<![\p{L}0-9\u0003]\p{P}?\p{Lu})\p{Ll}+"
    number = r"[0-9](?<![\p{L}0-9][0-9])(?:[.,:/]?[0-9]+)*"
    unit = f"(?i:{'|'.join(UNITS)})\\b|%"
    text = F.regexp_replace(F.coalesce(text, F.lit("")), f"({inside})", f"{_NAME}$1{_JOINT}")
    text = F.replace(text, F.lit(f"{_JOINT} {_NAME}"), F.lit(""))
    if every_capital:
        text = F.regexp_replace(text, f"({elsewhere})", f"{_NAME}$1")
    text = F.regexp_replace(text, f"({number})(?: ?({unit}))?", f"{_NUMBER}$1{_UNIT}$2")
    return words(F.regexp_replace(F.lower(text), _PUNCTUATION, ""))


def _is_slot(word: Column) -> Column:
    return word < F.lit("\u0004")


def _kind(slot: Column) -> Column:
    """Name, plain number or quantity: a plain number has no unit after its mark."""
    return F.when(slot.startswith(_NUMBER) & ~slot.endswith(_UNIT), _UNIT).otherwise(F.substring(slot, 1, 1))


def _windows(found: Column, reading: Column, lengths: dict[int, int] | Column) -> Column:
    """The windows of a text's template words: an array of ``place, template, slots``.

    ``lengths`` gives the step between windows for each length in words, or is one
    length whose windows start at every word.  ``template`` hashes the words with
    slots reduced to their type; ``slots`` holds the slot words, types and values,
    in order.
    """
    kinds = F.transform(found, lambda w: F.when(_is_slot(w), _kind(w)).otherwise(w))
    steps = [(F.lit(n), step) for n, step in lengths.items()] if isinstance(lengths, dict) else [(lengths, 1)]

    def windows(x: Column, n: Column, step: int) -> Column:
        last = F.size(found) - n
        starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))

        def window(i: Column) -> Column:
            slots = F.when(x["has_slots"], F.filter(F.slice(found, i + 1, n), _is_slot))
            template = F.xxhash64(reading, F.slice(x["kinds"], i + 1, n))
            slots = F.coalesce(slots, F.array().cast("array<string>"))
            return F.struct(i.alias("place"), template.alias("template"), slots.alias("slots"))

        return F.transform(starts, window)

    return let(
        F.struct(kinds.alias("kinds"), F.exists(found, _is_slot).alias("has_slots")),
        lambda x: F.concat(*(windows(x, n, step) for n, step in steps)),
    )


def _document_windows(docs: DataFrame, readings: dict[int, dict[int, int]]) -> DataFrame:
    """One row per window of each document: ``doc_id, place, template, slots``."""

    def read(reading: int, lengths: dict[int, int]) -> Column:
        return let(template_words(F.col("text"), reading == 1), lambda found: _windows(found, F.lit(reading), lengths))

    windows = [read(reading, lengths) for reading, lengths in readings.items()]
    return docs.select("doc_id", F.explode(F.concat(*windows)).alias("window")).select("doc_id", "window.*")


def _item_readings(text: Column) -> Column:
    """The readings of a benchmark text: an array of ``words, plain``.

    A text that starts a sentence with a name is read a second time, with every
    capitalised word as a slot.  A name is a word that also stands capitalised inside
    a sentence; the others are ``plain`` and must have the same value in a copy.
    """

    def readings(x: Column) -> Column:
        names = F.filter(x["inside"], _is_slot)
        plain = F.array_except(F.filter(x["every"], lambda w: w.startswith(_NAME)), names)
        first = F.struct(x["inside"].alias("words"), F.array().cast("array<string>").alias("plain"))
        second = F.struct(x["every"].alias("words"), plain.alias("plain"))
        n_slots = F.size(F.filter(x["every"], lambda w: _is_slot(w) & ~F.array_contains(plain, w)))
        return F.when(n_slots > F.size(names), F.array(first, second)).otherwise(F.array(first))

    return let(F.struct(template_words(text).alias("inside"), template_words(text, True).alias("every")), readings)


def _proven(window: Column) -> Column:
    """Whether ``needed`` of the matched ``places`` follow each other and cover enough fixed words."""

    def extend(run: Column, place: Column) -> Column:
        follows = place == run["last"] + 1
        first = F.when(follows, run["first"]).otherwise(place)
        added = F.get("fixed", place + window - 1).cast("int")
        whole = F.size(F.filter(F.slice("fixed", place + 1, window), lambda is_fixed: is_fixed))
        n_fixed = F.when(follows, run["n_fixed"] + added).otherwise(whole)
        proven = run["proven"] | ((place - first + 1 >= F.col("needed")) & (n_fixed >= MIN_FIXED))
        return F.struct(place.alias("last"), first.alias("first"), n_fixed.alias("n_fixed"), proven.alias("proven"))

    none = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("first"), F.lit(0).alias("n_fixed"), F.lit(False).alias("proven"))
    return F.aggregate("places", none, extend, lambda run: run["proven"])


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_windows: int = MIN_WINDOWS
) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id, item_id, n_windows``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  An item is
    held if ``min_windows`` of its windows in a row, or all windows of a shorter item,
    stand at one place of the document with consistent slots and cover ``MIN_FIXED``
    fixed words.  An item of fewer than ``window`` words is one window.  Where fixed
    words are too few, the whole item must stand there with its own values.  Either kind
    only counts if it is no common phrase, and items of one word never do.  Null and
    empty texts match nothing; rows without an id are ignored; a repeated row counts once.
    """
    texts = benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    items = texts.select("item_id", F.xxhash64("text").alias("version"), F.posexplode(_item_readings(F.col("text"))))
    item = F.struct("item_id", "version", F.col("pos").alias("reading"))
    items = items.select(item.alias("item"), "col.*").where(F.size("words") > 1)
    length = F.least(F.size("words"), F.lit(window))
    n_windows = F.size("words") - length + 1
    items = materialize(
        items.select(
            "item",
            "words",
            "plain",
            F.transform("words", lambda w: ~_is_slot(w) | F.array_contains("plain", w)).alias("fixed"),
            length.alias("length"),
            n_windows.alias("item_windows"),
            F.least(n_windows, F.lit(min_windows)).alias("needed"),
        )
    )
    # Every run of that many windows has one at a multiple of the shortest run.
    readings: dict[int, dict[int, int]] = {}
    for reading, n, shortest in items.groupBy("item.reading", "length").agg(F.min("needed")).collect():
        readings.setdefault(reading, {})[n] = shortest
    readings = readings or {0: {window: 1}}

    own = F.explode(_windows(F.col("words"), F.col("item.reading"), F.col("length")))
    parts = items.select("item", "plain", own.alias("window")).select("item", "plain", "window.*")
    parts = materialize(parts.toDF("item", "plain", "item_place", "template", "item_slots"))
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    templates = broadcast_if_small(materialize(parts.select("template").distinct()))
    hit = _document_windows(docs, readings).join(templates, "template", "left_semi").select("doc_id")
    hit = materialize(hit.distinct())

    every = {reading: dict.fromkeys(lengths, 1) for reading, lengths in readings.items()}
    found = _document_windows(docs.join(broadcast_if_small(hit), "doc_id", "left_semi"), every)
    found = found.join(broadcast_if_small(parts), "template").select(
        "doc_id",
        "item",
        "item_place",
        "plain",
        (F.col("place") - F.col("item_place")).alias("start"),
        F.arrays_zip("item_slots", F.col("slots").alias("doc_slots")).alias("slots"),
    )
    changed = F.exists("slots", lambda s: (s["item_slots"] != s["doc_slots"]) & F.array_contains("plain", s["item_slots"]))
    placed = found.where(~changed).groupBy("doc_id", "item", "start").agg(
        F.sort_array(F.collect_set("item_place")).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    pairs = F.size("slots")
    consistent = (F.size(F.array_distinct(F.col("slots.item_slots"))) == pairs) & (
        F.size(F.array_distinct(F.col("slots.doc_slots"))) == pairs
    )
    word_for_word = (F.size("places") == F.col("item_windows")) & F.forall(
        "slots", lambda s: s["item_slots"] == s["doc_slots"]
    )
    held = (
        placed.where(consistent)
        .join(broadcast_if_small(items.drop("words", "plain")), "item")
        .withColumn("proven", _proven(F.col("length")))
        .where(F.col("proven") | word_for_word)
        .groupBy("doc_id", "item.item_id")
        .agg(
            F.max(F.size("places")).cast("long").alias("n_windows"),
            F.max(F.col("proven") & (F.col("length") == window)).alias("certain"),
        )
    )
    held = materialize(held)
    n_common = max(COMMON_DOCS, int(COMMON_SHARE * docs.count()))
    common = held.where("not certain").groupBy("item_id").count().where(F.col("count") > n_common).select("item_id")
    common = broadcast_if_small(materialize(common))
    phrases = held.where("not certain").join(common, "item_id", "left_anti").select(held.columns)
    return held.where("certain").union(phrases).drop("certain")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without ``doc_id`` stay."""
    found = materialize(contaminated_documents(docs, benchmark).select("doc_id").distinct())
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it holds benchmark items, which ones, and the windows found."""
    docs = load_table(spark, data_dir, "documents")
    found = contaminated_documents(docs, load_table(spark, data_dir, "benchmark"))
    found = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"), F.sum("n_windows").alias("n_windows")
    )
    return (
        docs.select("doc_id")
        .join(broadcast_if_small(materialize(found)), "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            F.coalesce("n_windows", F.lit(0).cast("long")).alias("n_windows"),
        )
    )
