"""Numbers of JSON text that keep every digit.

Spark's variants hold up to 38 digits and the range of a double; what goes beyond is rounded or
becomes "Infinity".  `mark_long_numbers` turns such numbers into marked strings before a text is
parsed, and `unmark_long_numbers` turns them back in the text made from the parsed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# characters of private use: a marked number, an escaped backslash and an escaped quote
_MARK, _BACKSLASH, _QUOTE = map(chr, (0xE000, 0xE001, 0xE002))
# a number with an exponent or of 17 digits or more, where a JSON value may stand
_LONG = (r"(?<![\w.+-])-?(?=[\d.]{17}|[\d.]+[eE])(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
         r"(?=\s*[,\]}])")


def mark_long_numbers(body: str | Column) -> Column:
    """JSON text with long numbers as marked strings.  Texts without any, and those that hold the
    marks' own characters, stay as they are."""
    b = F.col(body) if isinstance(body, str) else body
    plain = F.replace(F.replace(b, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    # every other part lies between two quotes
    parts = F.transform(F.split(plain, '"'), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, _LONG, f'"{_MARK}$0"')).otherwise(part))
    marked = F.replace(F.replace(F.array_join(parts, '"'), F.lit(_QUOTE), F.lit('\\"')),
                       F.lit(_BACKSLASH), F.lit("\\\\"))
    return F.when(b.rlike(_LONG) & ~b.rlike(f"[{_MARK}-{_QUOTE}]"), marked).otherwise(b)


def unmark_long_numbers(text: Column) -> Column:
    """JSON text with marked strings as the numbers they were."""
    return F.regexp_replace(text, f'"{_MARK}(-?[0-9][0-9.eE+-]*)"', "$1")


def unmarked_value(rec: str | Column) -> Column:
    """A variant parsed from marked text, with marked strings as numbers within a variant's range."""
    r = F.col(rec) if isinstance(rec, str) else rec
    text = F.to_json(r)
    return F.when(text.contains(f'"{_MARK}'), F.parse_json(unmark_long_numbers(text))).otherwise(r)
