"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and is evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five cancers that define the study cohort, matched case-sensitively
# as substrings of a disease name.
CANCERS = ("prostate-cancer", "breast-cancer", "pancreatic-cancer", "leukemia", "lymphoma")

# Expression level above which a gene counts as strongly expressed.
STRONG_THRESHOLD = 1_250_000.0

# A decimal number as delivered in text: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed run of decimal digits.
DECIMAL_INT_RE = r"^[+-]?[0-9]+\z"
# A plain run of decimal digits (no sign, no white space).
DIGITS_RE = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strong(value: str | Column, threshold: float = STRONG_THRESHOLD) -> Column:
    """Filter predicate: the value is a number strictly above ``threshold``.

    Spark orders NaN above every number, so the NaN test is explicit.  A null
    value gives null, which a filter drops; the plain comparison stays first
    so that it reaches the Parquet scan as a pushed filter.
    """
    v = _col(value)
    return (v > F.lit(float(threshold))) & ~F.isnan(v)


def strong_flag(value: str | Column, threshold: float = STRONG_THRESHOLD) -> Column:
    """Like :func:`is_strong` but never null (null values give false)."""
    return F.coalesce(is_strong(value, threshold), F.lit(False))


def names_cancer(text: str | Column, cancers: tuple[str, ...] = CANCERS) -> Column:
    """True when ``text`` contains one of ``cancers`` (case-sensitive substring)."""
    t = _col(text)
    cond = None
    for name in cancers:
        hit = t.contains(name)
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def trim_ws(text: str | Column) -> Column:
    """Remove leading and trailing control characters and spaces (code points <= 32)."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def is_blank_line(line: str | Column) -> Column:
    """True for a line holding only spaces, tabs or carriage returns (or nothing)."""
    return _col(line).rlike(r"^[ \t\r]*\z")


def java_fields(line: str | Column, sep: str = ",") -> Column:
    """Split ``line`` on ``sep`` and drop trailing empty fields.

    This is the field list a delimited-text reader sees when it discards
    empty trailing fields: ``"p,42,"`` gives two fields, ``"p,42, "`` three.
    """
    return F.split(F.regexp_replace(_col(line), sep + r"+\z", ""), sep, -1)


def is_decimal_number(text: str | Column) -> Column:
    """True for decimal text, exponent form allowed."""
    return F.coalesce(_col(text).rlike(DECIMAL_NUMBER_RE), F.lit(False))


def is_digits(text: str | Column) -> Column:
    """True for a plain run of decimal digits."""
    return F.coalesce(_col(text).rlike(DIGITS_RE), F.lit(False))


def decimal_int(text: str | Column, signed: bool = False) -> Column:
    """Integer value of decimal text, or null when it is not one or overflows INT."""
    t = _col(text)
    ok = t.rlike(DECIMAL_INT_RE if signed else DIGITS_RE)
    return F.when(ok, t.try_cast("int"))


def row_count() -> Column:
    """``count(1)``: the number of rows of a group."""
    return F.count(F.lit(1))


def canonical_items(items: str | Column) -> Column:
    """The distinct non-null elements of an array, ascending."""
    return F.sort_array(F.array_distinct(F.filter(_col(items), lambda x: x.isNotNull())))
