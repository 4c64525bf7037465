"""Parsers for delivered text files.

The second site delivers comma-separated expression and patient files and
space-separated transaction files.  They arrive as tables of physical lines
``(file_name, line_no, line)``; every parser judges each line on its own,
so the work is a single narrow projection that scales with the input.

Each parser returns the good rows and, where a line can be rejected, a
quarantine of the rejected lines with their file name and line number.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import (
    DECIMAL_INT_RE,
    decimal_int,
    is_blank_line,
    is_decimal_number,
    java_fields,
    trim_ws,
)

LINE_KEYS = ["file_name", "line_no"]


class Parsed(NamedTuple):
    """Good rows of a parse and the quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame


# ---------------------------------------------------------------- expression


def _expression_fields(lines: DataFrame) -> DataFrame:
    fields = java_fields("line")
    value = trim_ws(F.get(fields, 2))
    outcome = (
        F.when(is_blank_line("line"), "blank")
        .when(F.size(fields) < 3, "short")
        .when(value == "expression_value", "header")
        .when(~(is_decimal_number(value) | (value == "NaN")), "bad_value")
        .otherwise("ok")
    )
    return lines.select(
        *LINE_KEYS,
        "line",
        F.get(fields, 0).alias("patient_id"),
        F.get(fields, 1).alias("gene_id"),
        value.alias("value_text"),
        outcome.alias("outcome"),
    )


def classify_expression_lines(lines: DataFrame) -> DataFrame:
    """Tag every expression line with its outcome.

    Outcomes, first match wins: ``blank`` (only spaces, tabs, carriage
    returns), ``short`` (fewer than three fields once trailing empty fields
    are dropped), ``header`` (third field is ``expression_value``),
    ``bad_value`` (third field neither a decimal number nor ``NaN``), ``ok``.
    """
    return _expression_fields(lines).select(*LINE_KEYS, "outcome")


def parse_expression_lines(lines: DataFrame) -> Parsed:
    """Typed measurements from expression text, with unparsable values quarantined.

    ``patient_id`` and ``gene_id`` keep the text exactly as delivered; the
    value is the parsed number, ``NaN`` kept.  Extra fields are ignored.
    """
    tagged = _expression_fields(lines)
    rows = tagged.where(F.col("outcome") == "ok").select(
        *LINE_KEYS,
        "patient_id",
        "gene_id",
        F.col("value_text").try_cast("double").alias("expression_value"),
    )
    quarantine = tagged.where(F.col("outcome") == "bad_value").select(
        *LINE_KEYS, "line", "patient_id", "gene_id", F.lit("bad_value").alias("reason")
    )
    return Parsed(rows, quarantine)


def expression_line_audit(lines: DataFrame) -> DataFrame:
    """Per file and outcome, the number of expression lines."""
    return (
        classify_expression_lines(lines)
        .groupBy("file_name", "outcome")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


# ------------------------------------------------------------------ patients


def _patient_fields(lines: DataFrame) -> DataFrame:
    fields = java_fields("line")
    outcome = (
        F.when(is_blank_line("line"), "blank")
        .when(F.size(fields) < 6, "short")
        .when(trim_ws(F.get(fields, 4)) == "diseases", "header")
        .otherwise("ok")
    )
    age = trim_ws(F.get(fields, 1))
    response = trim_ws(F.get(fields, 5))
    return lines.select(
        *LINE_KEYS,
        F.get(fields, 0).alias("patient_id"),
        F.when(age.rlike(DECIMAL_INT_RE), age.try_cast("int")).alias("age"),
        F.get(fields, 2).alias("gender"),
        F.get(fields, 3).alias("postcode"),
        F.get(fields, 4).alias("diseases"),
        F.when(is_decimal_number(response), response.try_cast("double")).alias("drug_response"),
        outcome.alias("outcome"),
    )


def classify_patient_lines(lines: DataFrame) -> DataFrame:
    """Tag every patient line: ``blank``, ``short`` (under six fields), ``header`` or ``ok``."""
    return _patient_fields(lines).select(*LINE_KEYS, "outcome")


def parse_patient_lines(lines: DataFrame) -> DataFrame:
    """Typed patient rows from patient text; blank, short and header lines dropped.

    Id, gender, postcode and diseases keep the delivered text; age and drug
    response are parsed after trimming and are null when not numbers.
    """
    return (
        _patient_fields(lines)
        .where(F.col("outcome") == "ok")
        .drop("outcome")
    )


def patient_line_audit(lines: DataFrame) -> DataFrame:
    """Per file and outcome, the number of patient lines."""
    return (
        classify_patient_lines(lines)
        .groupBy("file_name", "outcome")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


# ------------------------------------------------------------------- baskets


def _tokens(line: Column, separators: str) -> Column:
    return F.filter(F.split(line, separators, -1), lambda t: t != "")


def _tag_basket_lines(lines: DataFrame) -> DataFrame:
    tokens = _tokens(F.btrim("line", F.lit(" \t\r\n\u000b\f")), "[ \t]+")
    values = F.transform(tokens, lambda t: decimal_int(t, signed=True))
    tagged = lines.select(*LINE_KEYS, "line", tokens.alias("tokens"), values.alias("values")).where(
        F.size("tokens") > 0
    )
    return tagged.withColumn("bad", F.exists("values", lambda v: v.isNull()))


def parse_basket_lines(lines: DataFrame) -> Parsed:
    """One canonical integer basket per non-blank transaction line.

    Tokens are separated by runs of spaces and tabs.  A line holding a token
    that is not a decimal integer (or overflows INT) goes to quarantine.
    Identical lines stay separate baskets.
    """
    tagged = _tag_basket_lines(lines)
    rows = tagged.where(~F.col("bad")).select(
        *LINE_KEYS, F.sort_array(F.array_distinct("values")).alias("items")
    )
    quarantine = tagged.where(F.col("bad")).select(
        *LINE_KEYS, "line", F.lit("non_integer_token").alias("reason")
    )
    return Parsed(rows, quarantine)


def basket_line_stats(lines: DataFrame) -> DataFrame:
    """One row: baskets read, item id range (largest item + 1, or 0) and quarantined lines."""
    tagged = _tag_basket_lines(lines)
    good = ~F.col("bad")
    return tagged.agg(
        F.count(F.when(good, 1)).alias("n_baskets"),
        F.coalesce(
            F.max(F.when(good, F.array_max("values"))).cast("bigint") + 1, F.lit(0).cast("bigint")
        ).alias("id_range"),
        F.count(F.when(F.col("bad"), 1)).alias("n_quarantined"),
    )


def parse_text_baskets(lines: DataFrame) -> DataFrame:
    """One basket of text items per non-blank line, split on runs of white space."""
    tokens = _tokens(F.col("line"), r"\s+")
    return lines.select(*LINE_KEYS, F.sort_array(F.array_distinct(tokens)).alias("items")).where(
        F.size("items") > 0
    )


# ------------------------------------------------------------ raw text files


def read_lines(spark, path: str) -> DataFrame:
    """Lines of delivered text files as ``(file_name, line_no, line)``.

    Files are read line by line and split across tasks like any text
    source, so a physical line number is not known; ``line_no`` is null and
    quarantined lines are identified by file and content.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )


def read_expression(spark, path: str, on_bad: str = "fail") -> DataFrame:
    """Measurements from comma-separated expression files.

    ``on_bad`` decides what an unparsable value does: ``"fail"`` raises,
    ``"drop"`` skips the line.  Returns ``patient_id, gene_id,
    expression_value`` with ids exactly as delivered.
    """
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    parsed = parse_expression_lines(read_lines(spark, path))
    if on_bad == "fail":
        bad = parsed.quarantine.select("file_name", "line").limit(1).collect()
        if bad:
            raise ValueError(f"unparsable expression value in {bad[0]['file_name']}: {bad[0]['line']!r}")
    return parsed.rows.select("patient_id", "gene_id", "expression_value")


def read_patients(spark, path: str) -> DataFrame:
    """Patient rows from comma-separated patient files (blank, header and short lines dropped)."""
    return parse_patient_lines(read_lines(spark, path)).drop("file_name", "line_no")


def read_baskets(spark, path: str, item_type: str = "int", on_bad: str = "fail") -> DataFrame:
    """One canonical basket per non-blank line of transaction files.

    ``item_type="int"`` reads decimal-integer items; ``on_bad`` decides whether a
    line with another token raises (``"fail"``) or is skipped (``"drop"``).
    ``"string"`` keeps every token as a text item.  Each
    basket gets a generated ``basket_id``; identical lines stay separate.
    """
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    lines = read_lines(spark, path)
    if item_type == "int":
        parsed = parse_basket_lines(lines)
        bad = parsed.quarantine.select("file_name", "line").limit(1).collect() if on_bad == "fail" else []
        if bad:
            raise ValueError(f"item that is no integer in {bad[0]['file_name']}: {bad[0]['line']!r}")
        rows = parsed.rows
    elif item_type == "string":
        rows = parse_text_baskets(lines)
    else:
        raise ValueError("item_type must be 'int' or 'string'")
    return rows.select(F.monotonically_increasing_id().alias("basket_id"), "items")
