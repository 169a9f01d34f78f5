"""ISO-8601 sampling dates to UTC instants.

Accepted written forms: a bare date (midnight UTC), a date-time with an optional fraction of a
second ending in `Z`, ending in a `+HH:MM`/`-HH:MM` offset, or with no zone (read as UTC).
Null and empty text give null.  Anything else is junk.  The zone is always made explicit
before parsing, so the session time zone never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"^\d{4}-\d{2}-\d{2}$"
_DT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC = rf"^{_DT}Z$"
_OFFSET = rf"^{_DT}[+-]\d{{2}}:\d{{2}}$"
_ZONELESS = rf"^{_DT}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_form(text: str | Column) -> Column:
    """Written form of a date text: `null`, `empty`, `date`, `utc`, `offset`, `zoneless` or
    `other`."""
    s = _col(text)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(s == F.lit(""), F.lit("empty"))
        .when(s.rlike(_DATE), F.lit("date"))
        .when(s.rlike(_UTC), F.lit("utc"))
        .when(s.rlike(_OFFSET), F.lit("offset"))
        .when(s.rlike(_ZONELESS), F.lit("zoneless"))
        .otherwise(F.lit("other"))
    )


def _with_zone(s: Column) -> Column:
    s = F.regexp_replace(s, r"(\.\d{9})\d+", "$1")  # finer than a timestamp can hold
    return (
        F.when(s.rlike(_DATE), F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(_UTC) | s.rlike(_OFFSET), s)
        .when(s.rlike(_ZONELESS), F.concat(s, F.lit("Z")))
    )


def parse_utc_timestamp(text: str | Column, *, strict: bool = False) -> Column:
    """Parse date text into a TIMESTAMP instant.

    Junk (any other non-empty text, or an impossible calendar date) gives null, or raises an
    error when `strict` is true.
    """
    s = _col(text)
    parsed = F.try_to_timestamp(_with_zone(s), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    if not strict:
        return parsed
    junk = s.isNotNull() & (s != F.lit("")) & parsed.isNull()
    return F.when(junk, F.raise_error(F.concat(F.lit("unparseable date: "), s))).otherwise(parsed)
