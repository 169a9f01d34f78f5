"""End-to-end ingestion runs over landed pages.

`ingest_water_results` is the production run: it follows every requested scope's chain of
landed pages, decodes the records of complete chains, sets bad records aside with a reason,
conforms the rows to the 32-column schema and replaces the stored table.  `gated_ingest` adds the
opt-in quality gate.  Decoded rows are written once, in the folder of the table's next version:
counts, checks and quarantine read them there, and publishing only switches the catalog.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawflow.functions.columns import blank_to_null
from rawflow.functions.long_numbers import mark_long_numbers
from rawflow.operators.checks import _duplicates
from rawflow.operators.records import decode_records
from rawflow.plans.publish import append_rows, fresh_location, replace_table, switch_table
from rawflow.schema import STORED_NAMES, STORED_SCHEMA, conform_schema
from rawflow.session import checkpoint_dir
from rawflow.sources.chains import ChainWalk, complete_visits, page_chain_integrity, walk_chains
from rawflow.sources.landed import record_variants
from rawflow.sources.recorded import replay, run_report

RECORD_KEY = ["scope_id", "page_no", "pos"]


class EmptyExtraction(RuntimeError):
    """Raised instead of publishing an empty table."""


@dataclass
class Candidate:
    """Rows decoded from the complete chains of a set of scopes, written but not yet published.

    Good and bad records lie in folders of their own below `folder`, so that publishing the good
    ones means pointing the table at their folder.
    """

    folder: str
    decoded: DataFrame      # scope_id, page_no, pos, reason, 32 columns
    incomplete: DataFrame   # page_chain_integrity rows whose status is not `complete`
    walk: ChainWalk

    @property
    def good(self) -> DataFrame:
        return conform_schema(self.decoded.where(~F.col("bad")).select(*STORED_NAMES),
                              STORED_SCHEMA)

    @property
    def quarantine(self) -> DataFrame:
        return self.decoded.where("bad").select(*RECORD_KEY, "reason")

    def publish(self, table: str) -> DataFrame:
        """Make the good records table `table`."""
        spark = self.decoded.sparkSession
        if self.good.isEmpty():  # nothing was written for them
            return replace_table(spark.createDataFrame([], STORED_SCHEMA), table)
        return switch_table(spark, table, f"{self.folder}/bad=false", STORED_SCHEMA)


def plan_scopes(scopes: DataFrame) -> DataFrame:
    """Distinct valid (commune, parameter) scopes: codes stripped, blank codes dropped; the
    smallest scope_id, number of requests and largest page size per pair."""
    s = scopes.select(blank_to_null("code_commune").alias("code_commune"),
                      blank_to_null("code_parametre").alias("code_parametre"),
                      "scope_id", "page_size")
    return (s.where(F.col("code_commune").isNotNull() & F.col("code_parametre").isNotNull())
            .groupBy("code_commune", "code_parametre")
            .agg(F.min("scope_id").alias("scope_id"), F.count(F.lit(1)).alias("requests"),
                 F.max("page_size").cast("int").alias("page_size")))


def decode_scope_records(pages: DataFrame, visits: DataFrame) -> DataFrame:
    """Decode the records of the chosen landings in `visits` (page_id, scope_id, page_no)."""
    chosen = pages.join(visits.select("page_id"), "page_id", "left_semi")
    recs = record_variants(chosen, keep=("scope_id", "page_no"))
    return decode_records(recs, keep=RECORD_KEY)


def build_candidate(scopes: DataFrame, pages: DataFrame, folder: str | None = None) -> Candidate:
    """Walk the chains, report incomplete ones and write the records of complete ones to the new
    folder `folder`, by default one below the shared checkpoint folder."""
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/candidates/{uuid.uuid4().hex}"
    walk = walk_chains(pages)
    integrity = page_chain_integrity(scopes, pages, walk)
    rows = decode_scope_records(pages, complete_visits(scopes, walk)).withColumn(
        "bad", F.col("reason").isNotNull())
    rows.write.partitionBy("bad").parquet(folder)
    return Candidate(folder=folder, decoded=spark.read.schema(rows.schema).parquet(folder),
                     incomplete=integrity.where(F.col("status") != "complete"), walk=walk)


@dataclass
class IngestReport:
    """The published table and the run's reports, which are also stored beside it: tables
    `<table>_incomplete_scopes`, `<table>_quarantine` and, with a row for each run,
    `<table>_runs`."""

    table: DataFrame
    records_fetched: int
    rows_stored: int
    quarantined: int
    incomplete_scopes: DataFrame
    quarantine: DataFrame
    candidate: Candidate


def _add_to_log(row: DataFrame, log: str) -> None:
    if row.sparkSession.catalog.tableExists(log):
        append_rows(row, log)
    else:
        replace_table(row, log)


def ingest_water_results(scopes: DataFrame, pages: DataFrame, table: str, *,
                         root: str | None = None, allow_empty: bool = False) -> IngestReport:
    """Production run: complete chains → decoded rows → quarantine → 32 columns → replace
    `table`.  Refuses to publish an empty result unless `allow_empty`; the reports on incomplete
    scopes and bad records are stored even then."""
    spark = pages.sparkSession
    cand = build_candidate(scopes, pages, fresh_location(spark, table, root))
    incomplete = replace_table(cand.incomplete, f"{table}_incomplete_scopes", root)
    quarantine = replace_table(cand.quarantine, f"{table}_quarantine", root)
    fetched, bad = cand.decoded.count(), quarantine.count()
    if fetched == bad and not allow_empty:
        raise EmptyExtraction("no good record in any complete chain; the table is left as is")
    published = cand.publish(table)
    stored = published.count()
    _add_to_log(spark.range(1).select(
        F.current_timestamp().alias("finished_at"), F.lit(fetched).cast("long").alias("fetched"),
        F.lit(stored).cast("long").alias("stored"), F.lit(bad).cast("long").alias("quarantined")),
        f"{table}_runs")
    return IngestReport(table=published, records_fetched=fetched, rows_stored=stored,
                        quarantined=bad, incomplete_scopes=incomplete, quarantine=quarantine,
                        candidate=cand)


def ingest_from_api(scopes: DataFrame, responses: DataFrame, table: str, *,
                    root: str | None = None) -> tuple[IngestReport, DataFrame]:
    """The whole run from planned scopes to the stored table, answered by recorded `responses`.

    Returns the run's report and one row per scope on how its requests ended, which is also stored
    as `<table>_scopes`.
    """
    plan = plan_scopes(scopes)
    answers = replay(plan, responses)
    report = ingest_water_results(plan, answers.pages, table, root=root)
    walk = report.candidate.walk
    records = decode_scope_records(answers.pages, walk.visits)
    return report, replace_table(run_report(plan, answers.asked, walk, records),
                                 f"{table}_scopes", root)


GATE_CHECKS = ("dates", "duplicates", "nested_list", "not_empty")


def gate_results(good: DataFrame, key: str = "reference_analyse") -> DataFrame:
    """The gate's checks in one pass: candidate rows and the sorted names of failing checks."""
    g = good.groupBy().agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        _duplicates([key]).alias("_dups"),
        F.count_if(F.col("date_prelevement").isNull()).alias("_null_dates"),
        F.count_if(F.col("reseaux").isNull()).alias("_null_lists"),
    )
    failing = F.array(
        F.when(F.col("_null_dates") > 0, F.lit("dates")),
        F.when(F.col("_dups") > 0, F.lit("duplicates")),
        F.when(F.col("_null_lists") > 0, F.lit("nested_list")),
        F.when(F.col("candidate_rows") == 0, F.lit("not_empty")),
    )
    return g.select("candidate_rows",
                    F.array_sort(F.filter(failing, lambda x: x.isNotNull())).alias("failed_checks"))


def gated_ingest(scopes: DataFrame, pages: DataFrame, table: str, *,
                 root: str | None = None) -> DataFrame:
    """Build the candidate without touching `table`, run the gate, and replace `table` only
    when every check passes.  Returns the recorded gate result (one row)."""
    spark = pages.sparkSession
    cand = build_candidate(scopes, pages, fresh_location(spark, table, root))
    gate = gate_results(cand.good).first()
    passed = len(gate["failed_checks"]) == 0
    if passed:
        cand.publish(table)
    result = spark.createDataFrame(
        [(int(gate["candidate_rows"]), list(gate["failed_checks"]), passed)],
        "candidate_rows bigint, failed_checks array<string>, published boolean")
    _add_to_log(result.withColumn("finished_at", F.current_timestamp()), f"{table}_gates")
    return result


def quarantine_bad_records(scopes: DataFrame, pages: DataFrame,
                           walk: ChainWalk | None = None) -> DataFrame:
    """Records of complete chains that cannot be decoded, with the first reason that applies
    (`bad_date`, `bad_reseaux`, `bad_number`) and their compact JSON text."""
    from rawflow.operators.records import quarantine
    walk = walk or walk_chains(pages)
    visits = complete_visits(scopes, walk)
    chosen = pages.join(visits.select("page_id"), "page_id", "left_semi")
    recs = record_variants(chosen.withColumn("body", mark_long_numbers("body")),
                           keep=("scope_id", "page_no"))
    return quarantine(recs, keep=RECORD_KEY)


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
_STRIP = r"'^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$'"
PLAN_SCOPES_SQL = f"""
WITH s AS (
  SELECT nullif(regexp_replace(code_commune, {_STRIP}, '', 'g'), '') AS code_commune,
         nullif(regexp_replace(code_parametre, {_STRIP}, '', 'g'), '') AS code_parametre,
         scope_id, page_size
  FROM fetch_scopes
)
SELECT code_commune, code_parametre, min(scope_id) AS scope_id, count(*)::BIGINT AS requests,
       max(page_size)::INTEGER AS page_size
FROM s WHERE code_commune IS NOT NULL AND code_parametre IS NOT NULL
GROUP BY code_commune, code_parametre
"""
