"""Streaming ingestion of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawflow.operators.records import decode_records
from rawflow.schema import PAGES_SCHEMA, STORED_NAMES, STORED_SCHEMA
from rawflow.sources.landed import parse_landings
from rawflow.streaming.common import file_stream, read_batches, run_available, write_batch

ROW_KEY = ["scope_id", "page_no", "pos"]
ROWS_SCHEMA = T.StructType([T.StructField("scope_id", T.LongType()),
                            T.StructField("page_no", T.IntegerType()),
                            T.StructField("pos", T.IntegerType())] + list(STORED_SCHEMA.fields))
TAKEN_SCHEMA = T.StructType([T.StructField("scope_id", T.LongType()),
                             T.StructField("page_no", T.IntegerType())])


def _paths(root: str) -> tuple[str, str, str]:
    r = root.rstrip("/")
    return f"{r}/rows", f"{r}/quarantine", f"{r}/pages"


def stream_ingest_pages(spark: SparkSession, source: str, root: str, checkpoint: str, *,
                        max_files_per_trigger: int | None = None) -> None:
    """Append decoded records of newly arrived pages, once per (scope_id, page_no).

    A page is taken from its first valid landing to arrive (earliest fetched_at, then smaller
    page_id, within the micro-batch that first brings one); later landings of a taken page are
    ignored.  Good records go to `<root>/rows`, bad ones with their reason to
    `<root>/quarantine`, the pages taken to `<root>/pages`.
    """
    rows_root, bad_root, taken_root = _paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        valid = parse_landings(batch).where(F.col("valid"))
        first = (valid.groupBy("scope_id", "page_no")
                 .agg(F.min(F.struct("fetched_at", "page_id")).alias("_f"))
                 .select("scope_id", "page_no", F.col("_f.page_id").alias("page_id")))
        taken = read_batches(s, taken_root, TAKEN_SCHEMA, before=batch_id).select(
            "scope_id", "page_no")
        new = first.join(taken, ["scope_id", "page_no"], "left_anti")
        chosen = valid.join(new.select("page_id"), "page_id", "left_semi")
        recs = chosen.select("scope_id", "page_no", F.posexplode("_data").alias("pos", "rec"))
        decoded = decode_records(recs, keep=ROW_KEY).persist()
        try:
            write_batch(decoded.where(F.col("reason").isNull()).select(*ROW_KEY, *STORED_NAMES),
                        rows_root, batch_id)
            write_batch(decoded.where(F.col("reason").isNotNull()).select(*ROW_KEY, "reason"),
                        bad_root, batch_id)
        finally:
            decoded.unpersist()
        write_batch(new.select("scope_id", "page_no"), taken_root, batch_id)

    run_available(file_stream(spark, source, PAGES_SCHEMA, max_files_per_trigger), handle,
                  checkpoint)


def ingested_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The records ingested so far (scope_id, page_no, pos, 32 columns)."""
    rows_root, _, _ = _paths(root)
    return read_batches(spark, rows_root, schema).drop("batch_id")
