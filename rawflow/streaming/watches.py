"""Watching streams for what fails to arrive: samples of a commune, or the last page of a scope.

Each micro-batch writes the state that later ones need, and its own reports, into folders of its
own.  A repeated batch starts from the same earlier state and overwrites its folders, so a restart
neither loses nor repeats a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawflow.functions.columns import blank_to_null
from rawflow.schema import BATCH_SCHEMA, PAGES_SCHEMA
from rawflow.sources.landed import landing_meta
from rawflow.streaming.common import file_stream, read_batches, run_available, write_batch

DAY = 86_400_000_000  # microseconds
_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "boolean": T.BooleanType(), "timestamp": T.TimestampType()}


def _schema(columns: str) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind])
                         for name, kind in map(str.split, columns.split(","))])


SAMPLED = _schema("code_commune string, last_sample timestamp, silent boolean, clock timestamp")
SCOPES_SCHEMA = _schema("scope_id bigint, code_commune string, code_parametre string, page_size int, "
                        "requested_at timestamp, run_id bigint")
_REQUEST = ("scope_id bigint, run_id bigint, code_commune string, code_parametre string, "
            "deadline timestamp")
ASKED = _schema(f"{_REQUEST}, clock timestamp")
OVERDUE = _schema(f"{_REQUEST}, pages_landed bigint")
LANDED = _schema("scope_id bigint, page_no int, at timestamp, last_at timestamp")


def _before(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The state that the previous micro-batch left."""
    return read_batches(spark, root, schema).where(F.col("batch_id") == batch_id - 1).drop("batch_id")


def watch_sampling(spark: SparkSession, stored: DataFrame, source: str, root: str, checkpoint: str, *,
                   silence: dt.timedelta = dt.timedelta(days=365),
                   max_files_per_trigger: int | None = None) -> None:
    """Report communes whose latest sample lies more than `silence` before the latest extraction.

    `stored` holds the results known at the start.  A silence is reported once, under
    `<root>/reports`; a commune that is sampled again can fall silent again.  The state is one row
    for each commune.
    """
    limit = silence // dt.timedelta(microseconds=1)
    commune = blank_to_null("code_commune").alias("code_commune")
    sampled = lambda df: df.select(commune, F.col("date_prelevement").alias("last_sample")).dropna()

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        state = _before(s, f"{root}/state", SAMPLED, batch_id)
        known = state if batch_id else sampled(stored).withColumns(
            {"silent": F.lit(False), "clock": F.lit(None).cast("timestamp")})
        clock = F.lit(state.select("clock").union(batch.select("extracted_at"))
                      .agg(F.max("clock")).first()[0])
        new = sampled(batch).withColumns({"silent": F.lit(False), "clock": clock})
        # of equally late samples the one already reported comes last
        last = known.unionByName(new).groupBy("code_commune").agg(
            F.max(F.struct("last_sample", "silent")).alias("last")).select("code_commune", "last.*")
        silent = F.unix_micros(clock) - F.unix_micros("last_sample") > limit
        write_batch(last.where(silent & ~F.col("silent")).select("code_commune", "last_sample"),
                    f"{root}/reports", batch_id)
        write_batch(last.select("code_commune", "last_sample", silent.alias("silent"),
                                clock.cast("timestamp").alias("clock")), f"{root}/state", batch_id)

    run_available(file_stream(spark, source, BATCH_SCHEMA, max_files_per_trigger), handle, checkpoint)


def silent_communes(spark: SparkSession, root: str) -> DataFrame:
    """The communes that are silent after the latest micro-batch, and for how many whole days."""
    states = read_batches(spark, f"{root}/state", SAMPLED)
    newest = states.agg(F.max("batch_id")).first()[0]
    return states.where((F.col("batch_id") == newest) & F.col("silent")).select(
        "code_commune", "last_sample",
        F.floor((F.unix_micros("clock") - F.unix_micros("last_sample")) / DAY).alias("silent_days"))


def watch_scopes(spark: SparkSession, scopes: str, pages: str, root: str, checkpoint: str, *,
                 patience: dt.timedelta = dt.timedelta(hours=1),
                 max_files_per_trigger: int | None = None) -> None:
    """Report requested scopes whose last page hasn't landed within `patience`.

    Both streams are read in order of time.  Time is the latest landing; a scope is judged once,
    when it passes the scope's deadline, and leaves the state with its pages.  Landings may come
    before their scope.
    """
    limit = F.make_dt_interval(secs=F.lit(patience.total_seconds()))
    asked = file_stream(spark, scopes, SCOPES_SCHEMA, max_files_per_trigger).select(
        "scope_id", "run_id", "code_commune", "code_parametre",
        (F.col("requested_at") + limit).alias("deadline"))
    last = F.col("has_next_key") & (F.coalesce("next_url", F.lit("")) == "")
    landed = landing_meta(file_stream(spark, pages, PAGES_SCHEMA, max_files_per_trigger)).select(
        "scope_id", "page_no", "fetched_at", "valid", F.when(last, F.col("fetched_at")).alias("last_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.persist()
        state = _before(s, f"{root}/asked", ASKED, batch_id)
        now = state.select("clock").union(batch.select("fetched_at")).agg(F.max("clock")).first()[0]
        clock = F.lit(now).cast("timestamp")
        names = ASKED.names[:-1]
        # the state's row without a scope only keeps the time
        open_ = state.select(*names).union(batch.where("code_parametre IS NOT NULL").select(*names)).where(
            "scope_id IS NOT NULL")
        due = F.coalesce(F.col("deadline") < clock, F.lit(False))
        pages = _before(s, f"{root}/landed", LANDED, batch_id).union(batch.where("valid").select(
            "scope_id", "page_no", "fetched_at", "last_at")).groupBy("scope_id", "page_no").agg(
            F.min("at").alias("at"), F.min("last_at").alias("last_at"))
        judged = open_.where(due).join(pages, "scope_id", "left").groupBy(*names).agg(
            F.count_if(F.col("at") <= F.col("deadline")).alias("pages_landed"),
            F.min("last_at").alias("last_at"))
        write_batch(judged.where("last_at IS NULL OR last_at > deadline").select(*OVERDUE.names),
                    f"{root}/reports", batch_id)
        write_batch(pages.join(open_.where(due), "scope_id", "left_anti"), f"{root}/landed", batch_id)
        time = s.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in ASKED[:-1]))
        write_batch(open_.where(~due).union(time).withColumn("clock", clock), f"{root}/asked", batch_id)
        batch.unpersist()

    run_available(asked.unionByName(landed, allowMissingColumns=True), handle, checkpoint)


def overdue_scopes(spark: SparkSession, root: str) -> DataFrame:
    """All scopes reported so far, with the pages that had landed at the deadline."""
    return read_batches(spark, f"{root}/reports", OVERDUE).drop("batch_id")
