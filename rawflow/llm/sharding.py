"""Random order for a corpus too large for one machine, and its division into shards.

The shuffle takes two passes.  The first scatters rows into buckets that fit in a task's memory,
by a seeded hash of the row's place in the input, so equal rows and hot keys spread evenly.  The
second puts each bucket in random order with a Fisher-Yates shuffle (Spark's `shuffle` function)
and writes it.  The buckets one after another are the corpus in random order; shards are dealt
from that order on reading, so one stored shuffle serves any number of shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def write_shuffled(rows: DataFrame, path: str, seed: int = 42,
                   bucket_bytes: int = BUCKET_BYTES, size_of: str = "text") -> None:
    """Write `rows` in random order to the new folder `path` as (bucket, position, record), where
    record holds all columns of a row.  The string column `size_of` makes up most of a row."""
    size = F.coalesce(F.octet_length(size_of), F.lit(0)).cast("long") + 64
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = total // bucket_bytes + 1
    place = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("record"),
                        F.monotonically_increasing_id().alias("place"))
    # a fixed order before the shuffle, whichever order rows arrive in
    by_place = F.array_sort("rows", lambda a, b: F.signum(a["place"] - b["place"]).cast("int"))
    (place.groupBy(F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).alias("bucket"))
     .agg(F.collect_list(F.struct("place", "record")).alias("rows"))
     .select("bucket", F.posexplode(F.shuffle(by_place, seed)).alias("position", "row"))
     .select("bucket", "position", "row.record")
     .write.parquet(path))


def read_shards(spark: SparkSession, path: str, shards: int) -> DataFrame:
    """The shuffled rows with `shard` (from 0) and `slot`, the place in the shard without gaps.
    Rows go to the shards in turn, so their counts differ by one at most."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # one short row for each bucket
    starts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("position")
    return rows.join(starts, "bucket").select(
        "record", (place % shards).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"))
