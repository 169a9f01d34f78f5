"""Streaming jobs over extraction batches and landed pages, fed file by file, against the batch
jobs over the same rows; a restart with the same checkpoint neither loses nor repeats a batch."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from rawflow.operators import changes
from rawflow.schema import PAGES_SCHEMA
from rawflow.streaming import pages as stream_pages
from rawflow.streaming import updates as stream_updates
from tests.compare import spark_rows


def _split(spark, tables, name, order, parts, folder):
    """Write a table as `parts` files in `order` (the arrival order of the stream)."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    size = n // parts + 1
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i}"
        ranked.where((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r") \
            .coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, src):
    os.makedirs(src, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, os.path.basename(p) + ".parquet"))


def test_stream_updates_match_batch_and_survive_restart(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _split(spark, sf01, "result_updates", ["extracted_at", "batch_no"], 3,
                   f"{work}/parts")
    src = f"{work}/src"
    _feed(paths[:2], src)
    stored = spark.read.parquet(f"{sf01}/water_results.parquet")
    updates = spark.read.parquet(f"{sf01}/result_updates.parquet")
    ck = f"{work}/ck"
    stream_updates.stream_upsert_updates(spark, stored, src, f"{work}/up", f"{ck}/up",
                                         "stream_test_results", max_files_per_trigger=1)
    stream_updates.stream_dedup_updates(spark, src, f"{work}/dd", f"{ck}/dd",
                                        max_files_per_trigger=1)
    stream_updates.stream_daily_sample_counts(spark, src, f"{work}/dc", f"{ck}/dc",
                                              max_files_per_trigger=1)
    # the rest arrives; the same checkpoints continue where they stopped
    _feed(paths[2:], src)
    stream_updates.stream_upsert_updates(spark, stored, src, f"{work}/up", f"{ck}/up",
                                         "stream_test_results", max_files_per_trigger=1)
    stream_updates.stream_dedup_updates(spark, src, f"{work}/dd", f"{ck}/dd",
                                        max_files_per_trigger=1)
    stream_updates.stream_daily_sample_counts(spark, src, f"{work}/dc", f"{ck}/dc",
                                              max_files_per_trigger=1)
    assert spark_rows(spark.table("stream_test_results")) == spark_rows(
        changes.merge_updates(stored, updates))
    assert spark_rows(stream_updates.deduplicated_rows(spark, f"{work}/dd")) == spark_rows(
        updates.distinct())
    from rawflow.functions.columns import strip_text, utc_date
    batch_counts = (updates.where(F.col("date_prelevement").isNotNull())
                    .groupBy(utc_date("date_prelevement").alias("day"),
                             strip_text("code_commune").alias("code_commune"))
                    .agg(F.count_distinct("code_prelevement").alias("samples"),
                         F.count(F.lit(1)).alias("results")))
    assert spark_rows(stream_updates.daily_sample_counts(spark, f"{work}/dc")) == spark_rows(
        batch_counts)


def test_stream_pages_take_each_page_once(spark, sf01):
    from rawflow.operators.records import decode_records
    from rawflow.sources.landed import parse_landings
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _split(spark, sf01, "result_pages", ["fetched_at", "page_id"], 3, f"{work}/parts")
    src = f"{work}/src"
    _feed(paths[:1], src)
    stream_pages.stream_ingest_pages(spark, src, f"{work}/out", f"{work}/ck",
                                     max_files_per_trigger=1)
    _feed(paths[1:], src)
    stream_pages.stream_ingest_pages(spark, src, f"{work}/out", f"{work}/ck",
                                     max_files_per_trigger=1)
    got = stream_pages.ingested_rows(spark, f"{work}/out", stream_pages.ROWS_SCHEMA)
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{sf01}/result_pages.parquet")
    valid = parse_landings(pages).where("valid")
    first = valid.groupBy("scope_id", "page_no").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("f")).select(F.col("f.page_id").alias("pid"))
    chosen = valid.join(first, valid.page_id == first.pid, "left_semi")
    recs = chosen.select("scope_id", "page_no", F.posexplode("_data").alias("pos", "rec"))
    want = decode_records(recs, keep=["scope_id", "page_no", "pos"]).where(
        F.col("reason").isNull()).drop("reason")
    assert spark_rows(got) == spark_rows(want)
    assert got.groupBy("scope_id", "page_no", "pos").count().where("count > 1").count() == 0
