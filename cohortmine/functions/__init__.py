"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cohortmine.functions.columns import (
    CANCERS,
    STRONG_THRESHOLD,
    canonical_items,
    decimal_int,
    is_blank_line,
    is_decimal_number,
    is_digits,
    is_strong,
    java_fields,
    names_cancer,
    row_count,
    strong_flag,
    trim_ws,
)

__all__ = [
    "CANCERS",
    "STRONG_THRESHOLD",
    "canonical_items",
    "decimal_int",
    "is_blank_line",
    "is_decimal_number",
    "is_digits",
    "is_strong",
    "java_fields",
    "names_cancer",
    "row_count",
    "strong_flag",
    "trim_ws",
]
