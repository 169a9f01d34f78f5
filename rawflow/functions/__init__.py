"""Column expressions shared by the operators.  All are built-in Spark SQL functions, so they stay
inside whole-stage code generation."""

from rawflow.functions.columns import (
    blank_to_null,
    is_finite,
    is_missing,
    strip_text,
    utc_date,
    utc_month,
    utc_year,
)
from rawflow.functions.jsonkind import json_kind
from rawflow.functions.timestamps import date_form, parse_utc_timestamp

__all__ = [
    "blank_to_null",
    "date_form",
    "is_finite",
    "is_missing",
    "json_kind",
    "parse_utc_timestamp",
    "strip_text",
    "utc_date",
    "utc_month",
    "utc_year",
]
