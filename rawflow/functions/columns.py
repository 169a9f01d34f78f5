"""Text clean-up, missing-value tests and time-zone independent calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Unicode defines it: ASCII controls \t \n \v \f \r, the separators \x1c-\x1f,
# NEL, and every Unicode space, line or paragraph separator (category Z).
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_EDGES = rf"^{_WS}+|{_WS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.  Case is kept."""
    return F.regexp_replace(_col(c), _EDGES, "")


def blank_to_null(c: str | Column) -> Column:
    """Strip white space and turn the empty text that remains into null."""
    s = strip_text(c)
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def is_missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """True when the cell is null, or NaN in a floating-point column (never null itself)."""
    x = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def is_finite(c: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor an infinity."""
    x = _col(c)
    return F.coalesce(
        ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))), F.lit(False)
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: str | Column) -> Column:
    """UTC calendar year of an instant."""
    return F.year(utc_date(ts))
