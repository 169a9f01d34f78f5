"""Recorded API answers, replayed as a run over the API would have received them.

A recording holds one row per answer: `response_id`, `request_url`, `attempt` (1 for the first
request of a URL, 2 for its repetition, and so on), `http_status` and `body`.  A URL is asked until
an answer is usable, the server refuses for good, or the attempts are used up.  An answer is usable
when its status is 200 and its body is one JSON object with an array `data` and a `next` member.

The usable answers come out as landed pages, so chains are walked and records decoded by the same
code as for a live run, and no task has to follow a chain request by request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawflow.session import cut_lineage
from rawflow.sources.chains import ChainWalk
from rawflow.sources.landed import next_page_no, parse_landings


@dataclass
class Replay:
    """What a run over the recording receives.

    pages: the usable answers, with the landed-pages columns
    asked: scope_id, page_no, request_url, requests and last_status of every recorded page
    """

    pages: DataFrame
    asked: DataFrame


def _parameter(name: str) -> Column:
    return F.try_url_decode(F.regexp_extract("request_url", rf"[?&]{name}=([^&#]*)", 1))


def replay(scopes: DataFrame, responses: DataFrame, attempts: int = 4) -> Replay:
    """Answers for distinct `scopes` (scope_id, code_commune, code_parametre, page_size), with at
    most `attempts` requests of each URL.  An answer recorded twice counts once."""
    parsed = parse_landings(responses.where(F.col("attempt") <= attempts))
    usable = F.col("valid") & F.variant_get("_v", "$.next", "variant").isNotNull()
    refused = F.col("http_status").between(400, 499) & ~F.col("http_status").isin(408, 429)
    answers = parsed.select("request_url", "attempt", "http_status", "response_id",
                            F.coalesce(usable, F.lit(False)).alias("usable"),
                            refused.alias("refused"))
    answer = F.struct("attempt", "response_id", "http_status", "usable")
    asked = (answers.groupBy("request_url")
             .agg(F.coalesce(F.min(F.when(F.col("usable") | F.col("refused"), answer)),
                             F.max(answer)).alias("last"))
             .select("request_url", _parameter("code_commune").alias("code_commune"),
                     _parameter("code_parametre").alias("code_parametre"),
                     _parameter("size").try_cast("int").alias("page_size"),
                     next_page_no("request_url").alias("page_no"), "last"))
    plan = scopes.select("scope_id", "code_commune", "code_parametre", "page_size")
    asked = cut_lineage(
        asked.join(plan, ["code_commune", "code_parametre", "page_size"])
        .select("scope_id", "page_no", "request_url", F.col("last.attempt").cast("long").alias("requests"),
                F.col("last.http_status").alias("last_status"), "last.usable",
                F.col("last.response_id").alias("response_id")))
    pages = responses.join(asked.where("usable").drop("request_url"), "response_id").select(
        F.col("response_id").alias("page_id"), "scope_id", F.lit(0).cast("long").alias("run_id"),
        "page_no", "request_url", F.timestamp_seconds(F.lit(0)).alias("fetched_at"), "http_status",
        "body")
    return Replay(pages, asked.drop("usable", "response_id"))


def received(scopes: DataFrame, responses: DataFrame, answers: Replay, walk: ChainWalk) -> DataFrame:
    """Every answer that the run received: scope_id, page_no (the page's place in the chain, from
    1), attempt, request_url, http_status and body."""
    stopped = scopes.select("scope_id").join(walk.scopes, "scope_id", "left").where(
        "status IS NULL OR status NOT IN ('complete', 'cycle')").select(
        "scope_id", F.coalesce("resume_page_no", F.lit(1)).alias("page_no"),
        (F.coalesce("pages_walked", F.lit(0)) + 1).alias("place"))
    reached = walk.visits.select("scope_id", "page_no", (F.col("step") + 1).alias("place"))
    asked = answers.asked.join(reached.unionByName(stopped), ["scope_id", "page_no"]).select(
        "scope_id", F.col("place").cast("int").alias("page_no"), "request_url", "requests")
    # an answer recorded twice counts once
    once = responses.groupBy("request_url", "attempt").agg(
        F.min_by(F.struct("http_status", "body"), "response_id").alias("answer"))
    return asked.join(once, "request_url").where("attempt <= requests").select(
        "scope_id", "page_no", "attempt", "request_url", "answer.http_status", "answer.body")


def run_report(scopes: DataFrame, asked: DataFrame, walk: ChainWalk, records: DataFrame) -> DataFrame:
    """One row per scope: how its run ended and what it brought.

    outcome is `complete`, `cycle` (a link led back to a page already requested) or `failed` (a page
    got no usable answer).  `records` holds a row for each record of the walked pages, with scope_id
    and the reason why it is bad (null for good ones); only complete scopes are stored.
    """
    ends = scopes.select("scope_id").join(walk.scopes, "scope_id", "left").select(
        "scope_id", F.when(F.col("status").isin("complete", "cycle"), F.col("status"))
        .otherwise("failed").alias("outcome"),
        F.coalesce("pages_walked", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records_fetched"),
        F.when(F.col("status").isNull(), 1).otherwise(F.col("resume_page_no")).alias("page_no"))
    reached = (walk.visits.select("scope_id", "page_no")
               .unionByName(ends.where("outcome = 'failed'").select("scope_id", "page_no")))
    requests = (asked.join(reached, ["scope_id", "page_no"], "left_semi")
                .groupBy("scope_id").agg(F.sum("requests").alias("requests")))
    failures = asked.select("scope_id", "page_no", "last_status")
    bad = records.groupBy("scope_id").agg(F.count_if(F.col("reason").isNotNull()).alias("bad"))
    records_bad = F.coalesce("bad", F.lit(0)).cast("long")
    return (ends.join(requests, "scope_id", "left").join(bad, "scope_id", "left")
            .join(failures, ["scope_id", "page_no"], "left")
            .select("scope_id", "outcome",
                    F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "pages",
                    # every walked page ended with status 200
                    F.coalesce(F.when(F.col("outcome") == "failed", F.col("last_status")),
                               F.when(F.col("pages") > 0, 200)).cast("int").alias("last_status"),
                    "records_fetched", records_bad.alias("records_bad"),
                    F.when(F.col("outcome") == "complete", F.col("records_fetched") - records_bad)
                    .otherwise(0).cast("long").alias("rows_stored")))
