"""Table loaders, delivered-text parsers and sinks."""

from cohortmine.sources.sinks import (
    basket_line,
    rule_line,
    write_baskets,
    write_lines,
    write_report,
    write_rules,
    write_table,
)
from cohortmine.sources.tables import TABLES, load_table, register_views, table_path
from cohortmine.sources.text import (
    Parsed,
    basket_line_stats,
    classify_expression_lines,
    classify_patient_lines,
    expression_line_audit,
    parse_basket_lines,
    parse_expression_lines,
    parse_patient_lines,
    parse_text_baskets,
    patient_line_audit,
    read_baskets,
    read_expression,
    read_lines,
    read_patients,
)

__all__ = [
    "TABLES",
    "Parsed",
    "basket_line",
    "basket_line_stats",
    "classify_expression_lines",
    "classify_patient_lines",
    "expression_line_audit",
    "load_table",
    "parse_basket_lines",
    "parse_expression_lines",
    "parse_patient_lines",
    "parse_text_baskets",
    "patient_line_audit",
    "read_baskets",
    "read_expression",
    "read_lines",
    "read_patients",
    "register_views",
    "rule_line",
    "table_path",
    "write_baskets",
    "write_lines",
    "write_report",
    "write_rules",
    "write_table",
]
