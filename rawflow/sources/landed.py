"""Landed pages: one row per HTTP response, as the API returned it.

A landing is *valid* when its status is 200 and its body parses as a JSON object whose `data`
member is an array.  Bodies are parsed once per job into Spark VARIANT values (JVM side); records
then leave the body as compact JSON text or as variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawflow.functions.long_numbers import mark_long_numbers, unmark_long_numbers

PAGE_COLUMNS = ["page_id", "scope_id", "run_id", "page_no", "request_url", "fetched_at",
                "http_status", "body"]

_NEXT_PAGE = r"(?:^|[?&])page=(\d+)(?:&|#|$)"


def next_page_no(url: str | Column) -> Column:
    """The `page` query parameter of a page link, as an int (null when there is none)."""
    u = F.col(url) if isinstance(url, str) else url
    p = F.regexp_extract(u, _NEXT_PAGE, 1)
    return F.when(p != F.lit(""), p.cast("int"))


def parse_landings(pages: DataFrame) -> DataFrame:
    """Add `_v` (the parsed body, null when it is not one JSON value), `_data` (the `data` array of
    variants, null when absent or not an array) and `valid`.

    A key given twice keeps its last value, which is a session setting of Spark's JSON parser.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # the parser ignores what follows a value; as the one element of an array, nothing may follow
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return (
        pages.withColumn("_v", F.when(alone, F.try_variant_get(listed, "$[0]", "variant")))
        .withColumn("_data", F.try_variant_get(F.col("_v"), "$.data", "array<variant>"))
        .withColumn("valid", F.coalesce((F.col("http_status") == 200) & F.col("_data").isNotNull(),
                                        F.lit(False)))
    )


def landing_meta(pages: DataFrame) -> DataFrame:
    """Small per-landing facts: validity, record count, declared count and the `next` link.

    has_next_key is true when the body has a `next` member (even a null one); next_url is its
    text; next_page its `page` parameter.
    """
    p = parse_landings(pages)
    nxt = F.variant_get(F.col("_v"), "$.next", "variant")
    return p.select(
        "page_id", "scope_id", "run_id", "page_no", "request_url", "fetched_at", "http_status",
        "valid",
        F.when(F.col("valid"), F.size("_data")).alias("n_records"),
        F.try_variant_get(F.col("_v"), "$.count", "bigint").alias("declared"),
        nxt.isNotNull().alias("has_next_key"),
        F.try_variant_get(F.col("_v"), "$.next", "string").alias("next_url"),
    ).withColumn("next_page", next_page_no("next_url"))


def choose_landings(meta: DataFrame) -> DataFrame:
    """One valid landing per (scope_id, page_no): the latest fetched_at, then larger page_id.

    Implemented as a max over a (fetched_at, page_id) struct, so the aggregation is partial on
    the map side and no group is ever buffered whole.
    """
    cols = [c for c in meta.columns if c not in ("scope_id", "page_no")]
    best = F.max(F.struct(F.col("fetched_at"), F.col("page_id"),
                          *[F.col(c) for c in cols if c not in ("fetched_at", "page_id")]))
    return (
        meta.where(F.col("valid"))
        .groupBy("scope_id", "page_no")
        .agg(best.alias("w"))
        .select("scope_id", "page_no", *[F.col("w")[c].alias(c) for c in cols])
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Every element of the `data` array of every valid landing, as compact JSON text.

    Numbers keep every digit.  Landings of the same page by several runs each give their rows;
    nothing is de-duplicated.
    """
    marked = pages.withColumn("body", mark_long_numbers("body"))
    return record_variants(marked).select("page_id", "scope_id", "page_no", "pos",
                                          unmark_long_numbers(F.to_json("rec")).alias("record"))


def record_variants(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "scope_id", "page_no")
                    ) -> DataFrame:
    """Like page_records but keeps each record as a variant `rec` for field access."""
    p = parse_landings(pages).where(F.col("valid"))
    return p.select(*keep, F.posexplode("_data").alias("pos", "rec"))


def page_summary(pages: DataFrame) -> DataFrame:
    """Per landing: whether the body is a JSON object, its sorted top-level keys, the length of
    `data` when it is an array, whether a `next` key exists and the `next` text."""
    p = parse_landings(pages)
    keys = F.json_object_keys(F.col("body"))
    is_json = F.col("_v").isNotNull() & keys.isNotNull()
    nxt = F.variant_get(F.col("_v"), "$.next", "variant")
    return p.select(
        "page_id",
        "http_status",
        F.coalesce(is_json, F.lit(False)).alias("is_json"),
        F.when(is_json, F.sort_array(F.array_distinct(keys))).alias("keys"),
        F.size("_data").alias("_n"),
        F.coalesce(is_json & nxt.isNotNull(), F.lit(False)).alias("has_next_key"),
        F.when(is_json, F.try_variant_get(F.col("_v"), "$.next", "string")).alias("next_url"),
    ).select("page_id", "http_status", "is_json", "keys",
             F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("n_records"),
             "has_next_key", "next_url")


def dedupe_landed_pages(pages: DataFrame) -> DataFrame:
    """Keep the winning valid landing of each (scope_id, page_no), with all its columns.

    The winner is picked from per-landing metadata without moving bodies; the bodies of the
    winners are then taken with a join on page_id.
    """
    winners = choose_landings(landing_meta(pages)).select("page_id")
    return pages.join(winners, "page_id", "left_semi").select(*PAGE_COLUMNS)


def failed_landings(pages: DataFrame) -> DataFrame:
    """Scope pages with landings but no valid one: attempts, last status and request URL."""
    meta = landing_meta(pages)
    last = F.max(F.struct("fetched_at", "page_id", "http_status", "request_url"))
    return (
        meta.groupBy("scope_id", "page_no")
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.max(F.col("valid").cast("int")).alias("_any_valid"),
             last.alias("_last"))
        .where(F.col("_any_valid") == 0)
        .select("scope_id", "page_no", "attempts",
                F.col("_last.http_status").alias("last_status"),
                F.col("_last.request_url").alias("request_url"))
    )


def scope_record_completeness(pages: DataFrame) -> DataFrame:
    """Per scope with a valid page 1: declared count, landed pages and records, and the gap."""
    chosen = choose_landings(landing_meta(pages))
    return (
        chosen.groupBy("scope_id")
        .agg(F.max(F.when(F.col("page_no") == 1, F.col("declared"))).alias("declared"),
             F.max((F.col("page_no") == 1).cast("int")).alias("_has_first"),
             F.count(F.lit(1)).cast("int").alias("pages"),
             F.sum("n_records").cast("bigint").alias("received"))
        .where(F.col("_has_first") == 1)
        .select("scope_id", "declared", "pages", "received",
                (F.col("declared") - F.col("received")).alias("missing"))
    )


def run_report(scopes: DataFrame, pages: DataFrame) -> DataFrame:
    """Operational figures per fetch run."""
    meta = landing_meta(pages)
    # A landing repeats when another run landed the same page validly earlier.  For each scope
    # page, the earliest valid landing of each run is enough to decide that.
    per_run_first = (
        meta.where(F.col("valid")).groupBy("scope_id", "page_no", "run_id")
        .agg(F.min("fetched_at").alias("run_first"))
    )
    # The earliest valid fetch by any other run is the earliest one overall, unless that one is
    # by this run, in which case it is the second run's earliest.
    two_first = (
        per_run_first.groupBy("scope_id", "page_no")
        .agg(F.min(F.struct("run_first", "run_id")).alias("_a"))
    )
    second = (
        per_run_first.join(two_first, ["scope_id", "page_no"])
        .where(F.col("run_id") != F.col("_a.run_id"))
        .groupBy("scope_id", "page_no")
        .agg(F.min(F.struct("run_first", "run_id")).alias("_b"))
    )
    firsts = two_first.join(second, ["scope_id", "page_no"], "left")
    tagged = meta.join(firsts, ["scope_id", "page_no"], "left").withColumn(
        "_other_first",
        F.when(F.col("run_id") == F.col("_a.run_id"), F.col("_b.run_first"))
        .otherwise(F.col("_a.run_first")),
    )
    per_run = tagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(F.col("valid")).alias("valid_landings"),
        F.count_if(F.col("http_status") != 200).alias("error_status"),
        F.count_if((F.col("http_status") == 200) & ~F.col("valid")).alias("bad_bodies"),
        F.count_if(F.col("_other_first") < F.col("fetched_at")).alias("repeat_landings"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("n_records"))), F.lit(0))
        .cast("bigint").alias("records"),
    )
    req = scopes.groupBy("run_id").agg(F.count(F.lit(1)).alias("scopes_requested"))
    zero = F.lit(0).cast("bigint")
    return (
        req.join(per_run, "run_id", "full")
        .select(
            "run_id",
            F.coalesce("scopes_requested", zero).alias("scopes_requested"),
            *[F.coalesce(c, zero).alias(c) for c in
              ["landings", "valid_landings", "error_status", "bad_bodies", "repeat_landings",
               "records"]],
        )
    )
