"""Telling the rows of a large table that have to meet others from those that can stay where they are.

Hashes are kept in a bit map of fixed size, which every task gets.  A bit may be shared by several
hashes, so marked rows still have to be compared in full; a row without a mark has no match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 28  # 32 MB of bits at most


def _slot(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_SLOTS - 1)) + 1


def mark(df: DataFrame, value: Column, hashes: DataFrame) -> DataFrame:
    """`df` with a column `_marked`, true where the hash `value` may be in the one column of `hashes`."""
    kept, slot = _slot(F.col(hashes.columns[0])), _slot(value)
    bits = hashes.groupBy(F.bitmap_bucket_number(kept).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(kept)).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = F.getbit(byte.cast("int"), place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return (df.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left")
            .withColumn("_marked", F.coalesce(marked, F.lit(False))).drop("_bucket", "_bits"))


def split(df: DataFrame, value: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` whose hash `value` may be in `hashes`, and those whose hash isn't."""
    rows = mark(df, value, hashes)
    return rows.where("_marked").drop("_marked"), rows.where("NOT _marked").drop("_marked")


def split_repeated(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` that may share their values of `columns` with another row, and those that don't."""
    value = F.xxhash64(*columns)
    several = df.groupBy(value.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return split(df, value, several.select("_hash"))
