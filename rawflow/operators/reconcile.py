"""Comparing two copies of a table in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rawflow.operators.marks import split

BUCKETS = 1 << 28


def _row_hash(df: DataFrame, seed: int) -> Column:
    """A hash that tells apart in which columns and fields nulls stand."""
    values = [F.to_json(f.name) if isinstance(f.dataType, (ArrayType, StructType)) else F.col(f.name)
              for f in df.schema.fields]
    return F.xxhash64(F.lit(seed), *(x for v in values for x in (v, v.isNull())))


def differing_rows(left: DataFrame, right: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Rows of both tables, with column `_side` (1 or -1), that may have other numbers of copies there.

    Each row is reduced to two hashes, whose copies are counted on both sides.  Hashes are dealt to
    buckets, and all rows of buckets with a difference are returned.
    """
    sides = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    differing = (sides.groupBy(_row_hash(left, 0).alias("_hash"), _row_hash(left, 1).alias("_other"))
                 .agg(F.sum("_side").alias("_rows")).where("_rows <> 0"))
    bucket = lambda value: F.pmod(value, F.lit(buckets))
    return split(sides, bucket(_row_hash(left, 0)), differing.select(bucket(F.col("_hash")).alias("_hash")))[0]


def reconcile_tables(left: DataFrame, right: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The distinct rows of which two tables with equal columns hold different numbers of copies,
    with both numbers.  Null equals null, NaN equals NaN, and the order of rows doesn't matter.

    Only `differing_rows` are compared in full, so what is shuffled grows with the differences.
    """
    copies = lambda side: F.count_if(F.col("_side") == side)
    return differing_rows(left, right, buckets).groupBy(*left.columns).agg(
        copies(1).alias("left_copies"), copies(-1).alias("right_copies")).where(
            "left_copies <> right_copies")
