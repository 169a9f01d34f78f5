"""Runnable jobs: each reads the tables it needs from a folder of Parquet tables
(`<tables>/<name>.parquet`) and returns the resulting DataFrame.

These are the entry points a scheduler calls; the operators they use live in `rawflow.sources`,
`rawflow.operators`, `rawflow.plans` and `rawflow.streaming` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawflow.operators import (
    analytics,
    changes,
    checks,
    duplicates,
    model,
    networks,
    profile,
    records,
    relational,
    timelines,
)
from rawflow.plans import ingest, publish, refresh, warehouse
from rawflow.plans.profiles import GrowingProfile
from rawflow.plans.versions import TableVersions
from rawflow.schema import STORED_NAMES, STORED_SCHEMA
from rawflow.session import checkpoint_dir
from rawflow.sources import chains, landed, recorded
from rawflow.streaming import pages as stream_pages
from rawflow.streaming import updates as stream_updates
from rawflow.streaming import watches


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the folder, as Parquet."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _results(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "water_results")


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "result_pages")


def _scopes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fetch_scopes")


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return landed.record_variants(_pages(spark, tables))


# ---- landed pages and chains -------------------------------------------------------------

def page_records(spark: SparkSession, tables: str) -> DataFrame:
    return landed.page_records(_pages(spark, tables))


def page_summary(spark: SparkSession, tables: str) -> DataFrame:
    return landed.page_summary(_pages(spark, tables))


def dedupe_landed_pages(spark: SparkSession, tables: str) -> DataFrame:
    return landed.dedupe_landed_pages(_pages(spark, tables))


def failed_landings(spark: SparkSession, tables: str) -> DataFrame:
    return landed.failed_landings(_pages(spark, tables))


def scope_record_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return landed.scope_record_completeness(_pages(spark, tables))


def run_report(spark: SparkSession, tables: str) -> DataFrame:
    return landed.run_report(_scopes(spark, tables), _pages(spark, tables))


def page_chain_integrity(spark: SparkSession, tables: str) -> DataFrame:
    return chains.page_chain_integrity(_scopes(spark, tables), _pages(spark, tables))


def resume_incomplete_scopes(spark: SparkSession, tables: str) -> DataFrame:
    return chains.resume_incomplete_scopes(_scopes(spark, tables), _pages(spark, tables))


# ---- raw records -------------------------------------------------------------------------

def build_raw(spark: SparkSession, tables: str) -> DataFrame:
    return records.build_raw(_records(spark, tables))


def parse_utc_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    return records.parse_dates_report(_records(spark, tables))


def infer_fields(spark: SparkSession, tables: str) -> DataFrame:
    return records.infer_fields(_records(spark, tables))


def value_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    return records.value_type_counts(_records(spark, tables), "reseaux")


def timestamp_format_profile(spark: SparkSession, tables: str) -> DataFrame:
    return records.timestamp_format_profile(_records(spark, tables), "date_prelevement")


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    return records.schema_drift_report(_records(spark, tables))


def check_nested_list(spark: SparkSession, tables: str) -> DataFrame:
    return records.nested_list_check(_records(spark, tables), "reseaux")


def _scope_check(spark: SparkSession, tables: str, column: str) -> DataFrame:
    pages = _pages(spark, tables)
    winners = landed.choose_landings(landed.landing_meta(pages)).select("page_id", "scope_id")
    recs = landed.record_variants(pages.join(winners.select("page_id"), "page_id", "left_semi"))
    return checks.check_scope_values(_scopes(spark, tables), winners, recs, column)


def check_commune_scope(spark: SparkSession, tables: str) -> DataFrame:
    return _scope_check(spark, tables, "code_commune")


def check_parameter_scope(spark: SparkSession, tables: str) -> DataFrame:
    return _scope_check(spark, tables, "code_parametre")


# ---- stored table: relational ------------------------------------------------------------

def scope_filter(spark: SparkSession, tables: str) -> DataFrame:
    return relational.scope_filter(_results(spark, tables), _scopes(spark, tables))


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    return relational.project_columns(_results(spark, tables))


def unnest_networks(spark: SparkSession, tables: str) -> DataFrame:
    return relational.unnest_networks(_results(spark, tables))


def unnest_preview(spark: SparkSession, tables: str) -> DataFrame:
    return relational.unnest_preview(_results(spark, tables), 20)


def period_filter(spark: SparkSession, tables: str) -> DataFrame:
    utc = dt.timezone.utc
    return relational.period_filter(_results(spark, tables), dt.datetime(2024, 1, 1, tzinfo=utc),
                                    dt.datetime(2025, 1, 1, tzinfo=utc))


def union_batches(spark: SparkSession, tables: str) -> DataFrame:
    return relational.union_batches(_results(spark, tables),
                                    read_table(spark, tables, "result_updates"))


# ---- stored table: profiles and checks ---------------------------------------------------

def table_shape(spark: SparkSession, tables: str) -> DataFrame:
    return profile.table_shape(_results(spark, tables))


def volume_summary(spark: SparkSession, tables: str) -> DataFrame:
    return profile.volume_summary(_results(spark, tables))


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile.null_profile(_results(spark, tables))


def null_total(spark: SparkSession, tables: str) -> DataFrame:
    return profile.null_total(_results(spark, tables))


def distinct_values(spark: SparkSession, tables: str) -> DataFrame:
    return profile.distinct_values(_results(spark, tables), "code_commune")


def time_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return profile.time_coverage(_results(spark, tables))


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile.column_profile(_results(spark, tables))


def null_profile_by_scope(spark: SparkSession, tables: str) -> DataFrame:
    return profile.null_profile_by_scope(_results(spark, tables), "code_commune")


def approx_distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    return profile.approx_distinct_keys(_results(spark, tables))


def approx_result_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return profile.approx_result_quantiles(_results(spark, tables))


def check_row_count(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_row_count(_results(spark, tables), 301)


def check_column_count(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_column_count(_results(spark, tables), 32)


def check_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_duplicates(_results(spark, tables), ["reference_analyse"])


def check_numeric(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_numeric(_results(spark, tables))


def check_dates(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_dates(_results(spark, tables))


def notebook_quality_checks(spark: SparkSession, tables: str) -> DataFrame:
    return checks.notebook_quality_checks(_results(spark, tables))


def quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    return checks.quality_summary(_results(spark, tables))


def quality_checks_by_scope(spark: SparkSession, tables: str) -> DataFrame:
    return checks.quality_checks_by_scope(_results(spark, tables))




def _updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "result_updates")


def _communes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "communes")


def _parametres(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "parametres")


def stream_source(tables: str, name: str) -> str:
    """A glob matching exactly one table's file: the file stream source watches folders or
    patterns, not single files."""
    return f"{tables.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _scratch(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/rawflow_runs/{job}-{uuid.uuid4().hex}"


# ---- stored table: model, duplicates, analytics ------------------------------------------

def stage_results(spark: SparkSession, tables: str) -> DataFrame:
    return model.stage_results(_results(spark, tables))


def dim_commune(spark: SparkSession, tables: str) -> DataFrame:
    return model.dim_commune(_results(spark, tables))


def dim_parametre(spark: SparkSession, tables: str) -> DataFrame:
    return model.dim_parametre(_results(spark, tables))


def bridge_analysis_network(spark: SparkSession, tables: str) -> DataFrame:
    return model.bridge_analysis_network(_results(spark, tables))


def dim_reseau(spark: SparkSession, tables: str) -> DataFrame:
    return model.dim_reseau(_results(spark, tables))


def network_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return model.network_name_conflicts(_results(spark, tables))


def fact_measurements(spark: SparkSession, tables: str) -> DataFrame:
    return model.fact_measurements(_results(spark, tables), _communes(spark, tables),
                                   _parametres(spark, tables))


def test_not_null(spark: SparkSession, tables: str) -> DataFrame:
    return model.test_not_null(_results(spark, tables))


def test_unique(spark: SparkSession, tables: str) -> DataFrame:
    return model.test_unique(_results(spark, tables))


def test_accepted_values(spark: SparkSession, tables: str) -> DataFrame:
    return model.test_accepted_values(_results(spark, tables))


def orphan_communes(spark: SparkSession, tables: str) -> DataFrame:
    return model.orphan_communes(_results(spark, tables), _communes(spark, tables))


def drop_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return duplicates.drop_exact_duplicates(_results(spark, tables))


def exact_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    return duplicates.exact_duplicate_rows(_results(spark, tables))


def duplicate_key_report(spark: SparkSession, tables: str) -> DataFrame:
    return duplicates.duplicate_key_report(_results(spark, tables))


def conflicting_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return duplicates.conflicting_duplicates(_results(spark, tables))


def monthly_parameter_stats(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.monthly_parameter_stats(_results(spark, tables))


def latest_result_per_scope(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.latest_result_per_scope(_results(spark, tables))


def sample_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.sample_gaps(_results(spark, tables))


def results_by_operator(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.results_by_operator(_results(spark, tables))


def results_by_department(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.results_by_department(_results(spark, tables))


def conformity_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.conformity_breakdown(_results(spark, tables))


def commune_parameter_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.commune_parameter_coverage(_communes(spark, tables), _results(spark, tables))


def top_communes(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.top_communes(_results(spark, tables), 10)


def trend_slope(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.trend_slope(_results(spark, tables), 10)


def limit_exceedances(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.limit_exceedances(_results(spark, tables), _parametres(spark, tables))


def kpi_indicators(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.kpi_indicators(_results(spark, tables))


def indicator_rollups(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.indicator_rollups(_results(spark, tables))


def nonconformity_episodes(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.nonconformity_episodes(_results(spark, tables))


def previous_bacteriology(spark: SparkSession, tables: str) -> DataFrame:
    return timelines.previous_bacteriology(_results(spark, tables))


def results_in_episodes(spark: SparkSession, tables: str) -> DataFrame:
    return timelines.results_in_episodes(_results(spark, tables))


def level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    return timelines.level_shifts(_results(spark, tables))


def network_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return networks.network_clusters(_results(spark, tables))


# ---- extraction batches --------------------------------------------------------------------

def merge_result_updates(spark: SparkSession, tables: str) -> DataFrame:
    """The merged table.  Updates without a whole key are set aside in merged_results_quarantine."""
    updates = _updates(spark, tables)
    publish.replace_table(changes.quarantine_null_keys(updates), "merged_results_quarantine")
    return publish.replace_table(changes.merge_updates(_results(spark, tables), updates),
                                 "merged_results")


def append_new_results(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table with new results appended.  A store belongs to one state of the source's
    files: a rerun appends to it, and changed files start another."""
    stored = _results(spark, tables)
    files = stored.select("_metadata.file_path", "_metadata.file_size",
                          "_metadata.file_modification_time")
    state = files.distinct().agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
    name = f"appended_results_{state}".lower()
    if not spark.catalog.tableExists(name):
        publish.replace_table(stored.select(*STORED_NAMES), name)
    new = changes.new_results(spark.table(name), _updates(spark, tables))
    return publish.append_rows(new, name)


def result_history(spark: SparkSession, tables: str) -> DataFrame:
    return changes.result_history(_updates(spark, tables))


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    return changes.snapshot_diff(_results(spark, tables), _updates(spark, tables))


def late_arrivals_report(spark: SparkSession, tables: str) -> DataFrame:
    return changes.late_arrivals_report(_updates(spark, tables), 365)


def incremental_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How the profile of the stored columns changes with each extraction batch."""
    updates = _updates(spark, tables)
    growing = GrowingProfile(spark, "results_profile")
    growing.start(_results(spark, tables).select(*STORED_NAMES))
    # one number for each batch
    for number, in updates.select("batch_no").distinct().orderBy("batch_no").collect():
        growing.add(updates.where(F.col("batch_no") == number).select(*STORED_NAMES), number)
    return growing.report()


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    from rawflow.schema import conform_schema as conform
    return conform(_updates(spark, tables), STORED_SCHEMA, drop_extra=["batch_no", "extracted_at"])


# ---- publishing ------------------------------------------------------------------------------

def replace_table(spark: SparkSession, tables: str) -> DataFrame:
    return publish.replace_table(_results(spark, tables), "stored_results")


def table_stats(spark: SparkSession, tables: str) -> DataFrame:
    return publish.table_stats(_results(spark, tables))


def publish_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    return publish.publish_partitioned(_results(spark, tables), "results_by_department_table")


def dynamic_partition_refresh(spark: SparkSession, tables: str) -> DataFrame:
    name = "refreshed_results"
    publish.publish_partitioned(_results(spark, tables), name)
    return refresh.dynamic_partition_refresh(spark, name, _updates(spark, tables))


# ---- production runs ---------------------------------------------------------------------

def paged_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The records of complete chains.  The other scopes are listed, with the reason, in table
    scanned_incomplete_scopes."""
    scopes, pages = _scopes(spark, tables), _pages(spark, tables)
    walk = chains.walk_chains(pages)
    verdicts = chains.page_chain_integrity(scopes, pages, walk)
    publish.replace_table(verdicts.where("status <> 'complete'"), "scanned_incomplete_scopes")
    return chains.paged_scan(scopes, pages, walk)


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    return chains.preview_rows(_scopes(spark, tables), _pages(spark, tables), 5)


def quarantine_bad_records(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.quarantine_bad_records(_scopes(spark, tables), _pages(spark, tables))


def ingest_water_results(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.ingest_water_results(_scopes(spark, tables), _pages(spark, tables),
                                       "ingested_results").table


def gated_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.gated_ingest(_scopes(spark, tables), _pages(spark, tables), "gated_results")


def plan_scopes(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.plan_scopes(_scopes(spark, tables))


def fetch_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every answer to the planned scopes' requests, stored once.  Recorded answers stand for the
    API; rawflow.sources.api.fetch_pages asks a live one.  Scopes that stopped early are listed, with
    the reason, in table fetched_answers_stopped."""
    plan, responses = ingest.plan_scopes(_scopes(spark, tables)), read_table(spark, tables, "api_responses")
    answers = recorded.replay(plan, responses)
    walk = chains.walk_chains(answers.pages)
    stopped = plan.select("scope_id").join(walk.scopes.select("scope_id", "status"), "scope_id", "left")
    publish.replace_table(stopped.fillna("missing", ["status"]).where("status <> 'complete'"),
                          "fetched_answers_stopped")
    return publish.replace_table(recorded.received(plan, responses, answers, walk), "fetched_answers")


def ingest_from_api(spark: SparkSession, tables: str) -> DataFrame:
    """The results table after a run answered by the recorded API responses."""
    return ingest.ingest_from_api(_scopes(spark, tables), read_table(spark, tables, "api_responses"),
                                  "api_results")[0].table


def api_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """How each scope of the same run ended, with its requests, records and stored rows."""
    return ingest.ingest_from_api(_scopes(spark, tables), read_table(spark, tables, "api_responses"),
                                  "reported_api_results")[1]


def build_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """The test results of the model's tables, which are published together."""
    return warehouse.build_warehouse(_results(spark, tables), _communes(spark, tables),
                                     _parametres(spark, tables), "warehouse_tests")


def expire_table_versions(spark: SparkSession, tables: str, keep: int = 3) -> DataFrame:
    """Replace a table with each extraction batch in turn, remove all but the newest `keep`
    versions and count the rows of those that are left."""
    updates = _updates(spark, tables)
    versions = TableVersions(spark, "versioned_results")
    # one number for each batch
    numbers = [r[0] for r in updates.select("batch_no").distinct().orderBy("batch_no").collect()]
    for number in numbers:
        versions.replace(updates.where(F.col("batch_no") == number).select(*STORED_NAMES))
    left = versions.expire(keep)
    counts = [spark.read.schema(STORED_SCHEMA).parquet(folder).groupBy().agg(
        F.lit(number).cast("int").alias("batch_no"), F.count(F.lit(1)).alias("rows"),
        F.lit(folder == left[-1]).alias("is_current"))
        for number, folder in zip(numbers[-keep:], left)]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame(
        [], "batch_no int, rows bigint, is_current boolean")


# ---- streams -----------------------------------------------------------------------------

def stream_ingest_pages(spark: SparkSession, tables: str) -> DataFrame:
    root = _scratch(spark, "ingest_pages")
    stream_pages.stream_ingest_pages(spark, stream_source(tables, "result_pages"), f"{root}/out",
                                     f"{root}/checkpoint")
    return stream_pages.ingested_rows(spark, f"{root}/out", stream_pages.ROWS_SCHEMA)


def stream_upsert_updates(spark: SparkSession, tables: str) -> DataFrame:
    root = _scratch(spark, "upsert_updates")
    name = "streamed_results_by_department"
    stream_updates.stream_upsert_updates(spark, _results(spark, tables),
                                         stream_source(tables, "result_updates"), f"{root}/out",
                                         f"{root}/checkpoint", name)
    return spark.table(name)


def stream_daily_sample_counts(spark: SparkSession, tables: str) -> DataFrame:
    root = _scratch(spark, "daily_counts")
    stream_updates.stream_daily_sample_counts(spark, stream_source(tables, "result_updates"),
                                              f"{root}/out", f"{root}/checkpoint")
    return stream_updates.daily_sample_counts(spark, f"{root}/out")


def stream_dedup_updates(spark: SparkSession, tables: str) -> DataFrame:
    root = _scratch(spark, "dedup_updates")
    stream_updates.stream_dedup_updates(spark, stream_source(tables, "result_updates"),
                                        f"{root}/out", f"{root}/checkpoint")
    return stream_updates.deduplicated_rows(spark, f"{root}/out")


def silent_communes(spark: SparkSession, tables: str) -> DataFrame:
    root = _scratch(spark, "silent_communes")
    watches.watch_sampling(spark, _results(spark, tables), stream_source(tables, "result_updates"),
                           f"{root}/out", f"{root}/checkpoint")
    return watches.silent_communes(spark, f"{root}/out")


def stream_overdue_scopes(spark: SparkSession, tables: str) -> DataFrame:
    root = _scratch(spark, "overdue_scopes")
    watches.watch_scopes(spark, stream_source(tables, "fetch_scopes"),
                         stream_source(tables, "result_pages"), f"{root}/out", f"{root}/checkpoint")
    return watches.overdue_scopes(spark, f"{root}/out")


def ingested_volume_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Volume summary of the rows a production run would publish: complete chains only, bad
    records left out.  No table is published."""
    cand = ingest.build_candidate(_scopes(spark, tables), _pages(spark, tables))
    return profile.volume_summary(cand.good)
