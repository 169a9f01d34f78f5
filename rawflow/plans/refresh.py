"""Applying extraction batches to a department-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawflow.operators.changes import KEY, merge_parts, winning_updates
from rawflow.operators.marks import split
from rawflow.plans.publish import partition_key, read_apart, read_partitions, refresh_partitions


def dynamic_partition_refresh(spark: SparkSession, name: str, updates: DataFrame,
                              partition: str = "code_departement",
                              root: str | None = None) -> DataFrame:
    """Upsert `updates` into partitioned table `name`, rewriting only touched partitions.

    A partition is touched when it receives a winning update row or holds a stored row of an
    updated key.  Finding them reads three columns of the table; the merge then opens the files of
    touched partitions only, and the new version reuses those of every other partition.  Stored rows
    without an update go from their old file to a new one without a shuffle.
    """
    stored, winners = spark.table(name), winning_updates(updates, KEY)
    updated = updates.select(*KEY)
    met, _ = split(stored.select(*KEY, F.col(partition).alias("_partition")), F.xxhash64(*KEY),
                   updated.select(F.xxhash64(*KEY).alias("_hash")))
    touched = winners.select(F.col(partition).alias("_partition")).union(
        met.join(updated, KEY, "left_semi").select("_partition"))
    # one short text for each partition
    keys = [r["key"] for r in touched.select(partition_key("_partition").alias("key")).distinct()
            .collect()]
    unmoved, _ = merge_parts(read_apart(spark, name, keys, partition), updates, KEY)
    _, moved = merge_parts(read_partitions(spark, name, keys, partition), updates, KEY)
    return refresh_partitions(moved.select(*stored.columns), name, keys, partition, root,
                              unmoved.select(*stored.columns))
