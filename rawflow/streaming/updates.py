"""Streaming jobs over extraction batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawflow.functions.columns import strip_text, utc_date
from rawflow.operators.changes import KEY, winning_updates
from rawflow.operators.marks import split
from rawflow.plans.publish import publish_partitioned
from rawflow.plans.refresh import dynamic_partition_refresh
from rawflow.schema import BATCH_SCHEMA
from rawflow.streaming.common import file_stream, read_batches, run_available, write_batch


def stream_upsert_updates(spark: SparkSession, stored: DataFrame, source: str, root: str,
                          checkpoint: str, table: str, *, table_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Upsert extraction batches into `table` as they arrive.

    `table` is partitioned by department and starts as the rows of `stored`.  Each micro-batch
    keeps its winning rows under `<root>/winners/batch_id=N`, compares them with the earlier
    winners of the same keys, and rewrites only the partitions that these keys touch.  The result
    doesn't depend on arrival order or batch boundaries, and re-applying a batch changes nothing.
    """
    winners_root = f"{root.rstrip('/')}/winners"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_batch(winning_updates(batch.select(*BATCH_SCHEMA.names)), winners_root, batch_id)
        winners = read_batches(s, winners_root, BATCH_SCHEMA, before=batch_id + 1)
        if batch_id == 0 or not s.catalog.tableExists(table):
            publish_partitioned(stored, table, root=table_root)
        else:
            arrived, value = winners.where(F.col("batch_id") == batch_id).select(*KEY), F.xxhash64(*KEY)
            met, _ = split(winners, value, arrived.select(value.alias("_hash")))
            winners = met.join(arrived, KEY, "left_semi")
        dynamic_partition_refresh(s, table, winners.select(*BATCH_SCHEMA.names), root=table_root)

    run_available(file_stream(spark, source, BATCH_SCHEMA, max_files_per_trigger), handle,
                  checkpoint)


COUNT_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                             T.StructField("code_commune", T.StringType()),
                             T.StructField("code_prelevement", T.StringType()),
                             T.StructField("results", T.LongType())])


def stream_daily_sample_counts(spark: SparkSession, source: str, root: str, checkpoint: str, *,
                               max_files_per_trigger: int | None = None) -> None:
    """Partial counts per (UTC day, stripped commune, sample) of each micro-batch, appended.

    No streaming state and no watermark: late samples simply add to their own day's counts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = (batch.where(F.col("date_prelevement").isNotNull())
                .groupBy(utc_date("date_prelevement").alias("day"),
                         strip_text("code_commune").alias("code_commune"), "code_prelevement")
                .agg(F.count(F.lit(1)).alias("results")))
        write_batch(part, root, batch_id)

    run_available(file_stream(spark, source, BATCH_SCHEMA, max_files_per_trigger), handle,
                  checkpoint)


def daily_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples and results per (day, commune) from the appended partial counts."""
    parts = read_batches(spark, root, COUNT_SCHEMA)
    per_sample = parts.groupBy("day", "code_commune", "code_prelevement").agg(
        F.sum("results").alias("results"))
    return per_sample.groupBy("day", "code_commune").agg(
        F.count("code_prelevement").alias("samples"),
        F.sum("results").cast("bigint").alias("results"))


def stream_dedup_updates(spark: SparkSession, source: str, root: str, checkpoint: str, *,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep each distinct row once: a micro-batch's distinct rows minus the rows kept by
    earlier batches (null-safe equality on all columns, NaN equal to NaN)."""
    cols = BATCH_SCHEMA.names

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        kept = read_batches(s, root, BATCH_SCHEMA, before=batch_id).drop("batch_id")
        new = batch.select(*cols).distinct().alias("n")
        k = kept.alias("k")
        cond = None
        for c in cols:
            e = F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}"))
            cond = e if cond is None else cond & e
        write_batch(new.join(k, cond, "left_anti"), root, batch_id)

    run_available(file_stream(spark, source, BATCH_SCHEMA, max_files_per_trigger), handle,
                  checkpoint)


def deduplicated_rows(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rows kept so far."""
    return read_batches(spark, root, BATCH_SCHEMA).drop("batch_id")
