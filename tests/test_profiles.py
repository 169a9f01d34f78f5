"""Profiles, checks and indicators against values worked out by hand or row by row."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from rawflow import jobs
from rawflow.functions.columns import strip_text, utc_year
from rawflow.operators import analytics, checks, changes
from rawflow.schema import STORED_NAMES, STORED_SCHEMA
from rawflow.sources import landed
from tests import brute
from tests.compare import spark_rows
from tests.test_traps import body, pages_df, rec, scopes_df

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_dir
    return os.path.join(data_dir(), request.param)


def _missing(v):
    return v is None or isinstance(v, float) and math.isnan(v)


def _stored(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in STORED_NAMES) for r in rows], STORED_SCHEMA)


def test_column_profile(spark, tables):
    rows = brute.load(tables, "water_results")
    got = {r["column_name"]: r for r in jobs.column_profile(spark, tables).collect()}
    assert [n for n, _ in sorted(got.items(), key=lambda x: x[1]["position"])] == STORED_NAMES
    for name in STORED_NAMES:
        values = [r[name] for r in rows]
        full = [v for v in values if not _missing(v)]
        low, high = (None, None) if name == "reseaux" else (min(full), max(full))
        text = (lambda v: v.astimezone(UTC).isoformat().replace("+00:00", "Z")
                if isinstance(v, dt.datetime) else v if v is None else str(v))
        found = got[name]
        assert found["nulls"] == len(values) - len(full), name
        assert found["distinct_values"] == len({repr(v) for v in values if v is not None}), name
        assert (found["min_value"], found["max_value"]) == (text(low), text(high)), name


def test_null_profile_by_scope(spark, tables):
    rows, missing = Counter(), Counter()
    for r in brute.load(tables, "water_results"):
        rows[r["code_commune"]] += 1
        for name in STORED_NAMES:
            if name != "code_commune" and _missing(r[name]):
                missing[r["code_commune"], name] += 1
    want = Counter((c, name, n, rows[c]) for (c, name), n in missing.items())
    assert spark_rows(jobs.null_profile_by_scope(spark, tables)) == want


def test_notebook_quality_checks(spark):
    rows = [{"reference_analyse": "a", "resultat_numerique": float("inf"), "reseaux": []},
            {"reference_analyse": "a", "resultat_numerique": float("nan"),
             "date_prelevement": dt.datetime(2026, 1, 1, tzinfo=UTC)},
            {"resultat_numerique": 1.0, "reseaux": []}]
    got = {r["check"]: (r["value"], r["passed"]) for r in
           checks.notebook_quality_checks(_stored(spark, rows), expected_rows=3).collect()}
    filled = sum(not _missing(v) for r in rows for v in r.values())
    assert got == {"row_count": (3, True), "column_count": (32, True), "duplicates": (1, False),
                   "null_cells": (96 - filled, True), "numeric": (1, True),
                   "numeric_infinite": (1, True), "dates": (2, False), "nested_list": (1, False)}


def test_indicators_count_decisive_flags(spark):
    day = dt.datetime(2025, 6, 1, tzinfo=UTC)
    flags = [("s1", "C"), ("s1", "c "), ("s2", "C"), ("s2", "n"), ("s3", "S"), ("s4", None)]
    rows = [{"code_departement": "45", "date_prelevement": day, "code_prelevement": s,
             "conformite_limites_bact_prelevement": f, "resultat_numerique": 1.0 if f else None}
            for s, f in flags]
    got = analytics.kpi_indicators(_stored(spark, rows)).first()
    assert (got["samples"], got["results"]) == (4, 6)
    assert got["bact_conformity_rate"] == 0.5 and got["pc_conformity_rate"] is None
    assert got["numeric_share"] == pytest.approx(5 / 6)


def test_limit_exceedances_at_the_bounds(spark):
    limits = spark.createDataFrame(
        [("1", "<=50 mg/L", None), ("2", "<0,5 µg/L", None), ("3", None, ">=6,5")],
        "code_parametre string, limite_qualite_parametre string, reference_qualite_parametre string")
    values = [("1", 50.0), ("1", 50.1), ("2", 0.5), ("2", 0.4), ("3", 6.5), ("3", 6.4),
              ("1", float("nan")), ("9", 99.0)]
    got = analytics.limit_exceedances(_stored(spark, [
        {"code_parametre": p, "resultat_numerique": v} for p, v in values]), limits)
    assert spark_rows(got.select("code_parametre", "resultat_numerique", "above_limit",
                                 "outside_reference")) == Counter(
        [("1", 50.1, True, False), ("2", 0.5, True, False), ("3", 6.4, False, True)])


def test_unnest_preview_rows_belong_to_the_unnest(spark, tables):
    some, again = (spark_rows(jobs.unnest_preview(spark, tables)) for _ in range(2))
    assert some == again and sum(some.values()) == 20
    assert not some - spark_rows(jobs.unnest_networks(spark, tables))


def test_parameter_scope_names_what_was_found(spark):
    # scope 1 asks for parameter 1340
    p = pages_df(spark, [(1, 1, 200, body([rec("a"), rec("b", code_parametre="1301")], None))])
    meta = landed.choose_landings(landed.landing_meta(p))
    got = checks.check_scope_values(scopes_df(spark, [1]), meta, landed.record_variants(p),
                                    "code_parametre").first()
    assert tuple(got) == (1, "1340", ["1301", "1340"], False)


def test_updates_without_a_key_are_set_aside(spark, tables):
    jobs.merge_result_updates(spark, tables)
    want = sum(r["reference_analyse"] is None or r["code_parametre"] is None
               for r in brute.load(tables, "result_updates"))
    assert spark.table("merged_results_quarantine").count() == want
    assert changes.quarantine_null_keys(spark.table("merged_results_quarantine")).count() == want


def test_volume_summary_of_ingested_rows(spark, tables):
    good = [brute.decode(r) for *_, r in brute.complete_records(tables) if brute.bad_reason(r) is None]
    keys, dates = ([r[STORED_NAMES.index(c)] for r in good] for c in
                   ("reference_analyse", "date_prelevement"))
    got = jobs.ingested_volume_summary(spark, tables).selectExpr(
        "nombre_lignes", "nombre_analyses_uniques", "unix_micros(date_min)",
        "unix_micros(date_max)").first()
    dates = [brute.micros(d) for d in dates if d is not None]
    assert tuple(got) == (len(good), len(set(keys) - {None}), min(dates), max(dates))


def test_indicator_rollups_of_every_level(spark, tables):
    keys = ["code_departement", "year", "code_type_parametre"]
    rows = spark.read.parquet(f"{tables}/water_results.parquet").select(
        strip_text(keys[0]).alias(keys[0]), utc_year("date_prelevement").alias("year"),
        strip_text(keys[2]).alias(keys[2]), "code_prelevement", "code_commune").collect()
    groups = {}
    for *key, sample, commune in rows:
        for level in range(8):
            kept = tuple(None if level & bit else v for v, bit in zip(key, (4, 2, 1)))
            group = groups.setdefault((level, *kept), [0, set(), set()])
            group[0] += 1
            group[1].add(sample)
            group[2].add(commune)
    found = jobs.indicator_rollups(spark, tables).collect()
    assert len(found) == len(groups)
    for r in found:
        n, samples, communes = groups[r["level"], *(r[k] for k in keys)]
        assert r["results"] == n
        assert r["samples"] == pytest.approx(len(samples - {None}), rel=0.06)
        assert r["communes"] == pytest.approx(len(communes - {None}), rel=0.06)
