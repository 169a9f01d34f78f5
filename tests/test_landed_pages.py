"""Landed-page jobs against plain-Python versions computed row by row (tests/brute.py), on the
regular and the odd tables."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rawflow import jobs
from rawflow.schema import PAGES_SCHEMA
from rawflow.sources import landed
from tests import brute
from tests.compare import spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request):
    from tests.conftest import data_dir
    return os.path.join(data_dir(), request.param)


def _records_json(df, cols):
    return Counter(tuple(r[c] for c in cols[:-1]) + (brute.canonical(json.loads(r[cols[-1]])),)
                   for r in df.select(*cols).collect())


def test_page_records(spark, tables):
    got = _records_json(jobs.page_records(spark, tables),
                        ["page_id", "scope_id", "page_no", "pos", "record"])
    want = Counter((p["page_id"], p["scope_id"], p["page_no"], pos, brute.canonical(rec))
                   for p, pos, rec in brute.all_records(tables))
    assert got == want


def test_page_summary(spark, tables):
    got = spark_rows(jobs.page_summary(spark, tables))
    want = Counter()
    for p in brute.load(tables, "result_pages"):
        try:
            doc = json.loads(p["body"]) if p["body"] is not None else None
        except ValueError:
            doc = None
        is_json = isinstance(doc, dict)
        data = doc.get("data") if is_json else None
        want[(p["page_id"], p["http_status"], is_json,
              tuple(sorted(doc)) if is_json else None,
              len(data) if isinstance(data, list) else None,
              is_json and "next" in doc,
              brute.as_text(doc.get("next")) if is_json else None)] += 1
    assert got == want


def test_repeated_keys_are_listed_once(spark):
    # a body made up for the test
    page = (1, 1, 1, 1, "u", None, 200, '{"next": "a", "data": [1], "next": null, "data": []}')
    r = landed.page_summary(spark.createDataFrame([page], PAGES_SCHEMA)).first()
    assert (r["keys"], r.n_records, r.has_next_key, r.next_url) == (["data", "next"], 0, True, None)


def test_page_chain_integrity(spark, tables):
    assert spark_rows(jobs.page_chain_integrity(spark, tables)) == brute.integrity(tables)


def test_paged_scan(spark, tables):
    got = _records_json(jobs.paged_scan(spark, tables),
                        ["scope_id", "page_no", "pos", "seq", "record"])
    want = Counter((s, p, pos, seq, brute.canonical(rec))
                   for s, p, pos, seq, rec in brute.complete_records(tables))
    assert got == want


def test_preview_rows(spark, tables):
    got = _records_json(jobs.preview_rows(spark, tables), ["scope_id", "seq", "record"])
    want = Counter((s, seq, brute.canonical(rec))
                   for s, p, pos, seq, rec in brute.complete_records(tables) if seq <= 5)
    assert got == want


def test_resume_incomplete_scopes(spark, tables):
    assert spark_rows(jobs.resume_incomplete_scopes(spark, tables)) == brute.resume(tables)


def test_quarantine_bad_records(spark, tables):
    got = _records_json(jobs.quarantine_bad_records(spark, tables),
                        ["scope_id", "page_no", "pos", "reason", "record"])
    want = Counter()
    for s, p, pos, seq, rec in brute.complete_records(tables):
        reason = brute.bad_reason(rec)
        if reason:
            want[(s, p, pos, reason, brute.canonical(rec))] += 1
    assert got == want


def _decoded_rows(df):
    rows = Counter()
    for r in spark_rows(df).elements():
        rows[r] += 1
    return rows


def test_build_raw(spark, tables):
    got = _decoded_rows(jobs.build_raw(spark, tables))
    want = Counter()
    for p, pos, rec in brute.all_records(tables):
        if brute.bad_reason(rec) is None:
            row = list(brute.decode(rec))
            i = brute.STORED_NAMES.index("date_prelevement")
            row[i] = brute.micros(row[i])
            want[tuple(spark_norm(v) for v in row)] += 1
    assert got == want


def spark_norm(v):
    from tests.compare import _norm
    return _norm(v)


def test_ingest_water_results(spark, tables):
    got = _decoded_rows(jobs.ingest_water_results(spark, tables))
    want = Counter()
    for s, p, pos, seq, rec in brute.complete_records(tables):
        if brute.bad_reason(rec) is None:
            row = list(brute.decode(rec))
            i = brute.STORED_NAMES.index("date_prelevement")
            row[i] = brute.micros(row[i])
            want[tuple(spark_norm(v) for v in row)] += 1
    assert got == want


def test_parse_utc_timestamp(spark, tables):
    got = spark_rows(jobs.parse_utc_timestamp(spark, tables))
    want = Counter()
    for p, pos, rec in brute.all_records(tables):
        text = brute.as_text(rec.get("date_prelevement"))
        ok, t = brute.parse_date(text)
        want[(p["page_id"], pos, text, brute.micros(t), ok)] += 1
    assert got == want


def test_infer_fields(spark, tables):
    got = spark_rows(jobs.infer_fields(spark, tables))
    stats = {}
    for _, _, rec in brute.all_records(tables):
        for k, v in rec.items():
            s = stats.setdefault(k, [0, 0, set()])
            s[0] += 1
            if v is not None:
                s[1] += 1
                s[2].add(brute.kind(v))
    want = Counter((k, a, b, "null" if not ks else (ks.pop() if len(ks) == 1 else "mixed"))
                   for k, (a, b, ks) in stats.items())
    assert got == want


def test_value_type_counts(spark, tables):
    got = spark_rows(jobs.value_type_counts(spark, tables))
    c = Counter("absent" if "reseaux" not in rec else brute.kind(rec["reseaux"])
                for _, _, rec in brute.all_records(tables))
    assert got == Counter((k, n) for k, n in c.items())


def test_timestamp_format_profile(spark, tables):
    import re

    def form(rec):
        if "date_prelevement" not in rec:
            return "absent"
        v = rec["date_prelevement"]
        if v is None:
            return "null"
        t = brute.as_text(v)
        if t == "":
            return "empty"
        for name, pat in [("date", r"\d{4}-\d{2}-\d{2}"), ("utc", brute.DT + "Z"),
                          ("offset", brute.DT + r"[+-]\d{2}:\d{2}"), ("zoneless", brute.DT)]:
            if re.fullmatch(pat, t):
                return name
        return "other"
    c = Counter(form(rec) for _, _, rec in brute.all_records(tables))
    assert spark_rows(jobs.timestamp_format_profile(spark, tables)) == Counter(c.items())


def test_schema_drift_report(spark, tables):
    recs = [rec for _, _, rec in brute.all_records(tables)]
    keys = set(brute.STORED_NAMES) | {k for r in recs for k in r}
    want = Counter()
    for k in keys:
        n = sum(1 for r in recs if k in r)
        want[(k, k in brute.STORED_NAMES, n, len(recs) - n)] += 1
    assert spark_rows(jobs.schema_drift_report(spark, tables)) == want


def test_check_nested_list(spark, tables):
    recs = [rec for _, _, rec in brute.all_records(tables)]
    bad = sum(1 for r in recs if not isinstance(r.get("reseaux"), list))
    assert spark_rows(jobs.check_nested_list(spark, tables)) == Counter(
        [(len(recs), bad, bad == 0)])


def test_dedupe_and_failed_landings(spark, tables):
    pages = brute.load(tables, "result_pages")
    best = brute.chosen(pages)
    got = Counter(r["page_id"] for r in jobs.dedupe_landed_pages(spark, tables).collect())
    assert got == Counter(p["page_id"] for p in best.values())
    groups = brute.group(pages, lambda p: (p["scope_id"], p["page_no"]))
    want = Counter()
    for (s, n), ps in groups.items():
        if (s, n) in best:
            continue
        last = max(ps, key=lambda p: (p["fetched_at"], p["page_id"]))
        want[(s, n, len(ps), last["http_status"], last["request_url"])] += 1
    assert spark_rows(jobs.failed_landings(spark, tables)) == want


def test_scope_record_completeness(spark, tables):
    best = brute.chosen(brute.load(tables, "result_pages"))
    want = Counter()
    for s in {k[0] for k in best}:
        if (s, 1) not in best:
            continue
        mine = [v for k, v in best.items() if k[0] == s]
        declared = best[(s, 1)]["doc"].get("count")
        received = sum(len(v["doc"]["data"]) for v in mine)
        want[(s, declared, len(mine), received,
              None if declared is None else declared - received)] += 1
    assert spark_rows(jobs.scope_record_completeness(spark, tables)) == want


def test_check_commune_scope(spark, tables):
    best = brute.chosen(brute.load(tables, "result_pages"))
    scopes = brute.load(tables, "fetch_scopes")
    want = Counter()
    for s in scopes:
        mine = [v for k, v in best.items() if k[0] == s["scope_id"]]
        if not mine:
            continue
        found = sorted({brute.as_text(r.get("code_commune")) for v in mine
                        for r in v["doc"]["data"] if r.get("code_commune") is not None})
        want[(s["scope_id"], s["code_commune"], tuple(found),
              len(found) == 1 and found[0] == s["code_commune"])] += 1
    assert spark_rows(jobs.check_commune_scope(spark, tables)) == want


def test_run_report(spark, tables):
    pages, scopes = brute.load(tables, "result_pages"), brute.load(tables, "fetch_scopes")
    runs = {s["run_id"] for s in scopes} | {p["run_id"] for p in pages}
    valid_first = {}
    for p in pages:
        if brute.parse_body(p) is not None:
            valid_first.setdefault((p["scope_id"], p["page_no"]), []).append(p)
    want = Counter()
    for r in runs:
        mine = [p for p in pages if p["run_id"] == r]
        valid = [p for p in mine if brute.parse_body(p) is not None]
        repeats = sum(1 for p in mine if any(
            q["run_id"] != r and q["fetched_at"] < p["fetched_at"]
            for q in valid_first.get((p["scope_id"], p["page_no"]), [])))
        want[(r, sum(1 for s in scopes if s["run_id"] == r), len(mine), len(valid),
              sum(1 for p in mine if p["http_status"] != 200),
              sum(1 for p in mine if p["http_status"] == 200 and brute.parse_body(p) is None),
              repeats, sum(len(brute.parse_body(p)["data"]) for p in valid))] += 1
    assert spark_rows(jobs.run_report(spark, tables)) == want


def test_gated_ingest_records_its_checks(spark, tables):
    row = jobs.gated_ingest(spark, tables).first()
    assert row["published"] == (len(row["failed_checks"]) == 0)
    assert list(row["failed_checks"]) == sorted(row["failed_checks"])


def test_plan_scopes(spark, tables):
    scopes = brute.load(tables, "fetch_scopes")
    g = {}
    for s in scopes:
        c = (s["code_commune"] or "").strip() or None
        p = (s["code_parametre"] or "").strip() or None
        if c is None or p is None:
            continue
        g.setdefault((c, p), []).append(s)
    want = Counter((c, p, min(x["scope_id"] for x in v), len(v), max(x["page_size"] for x in v))
                   for (c, p), v in g.items())
    assert spark_rows(jobs.plan_scopes(spark, tables)) == want


def test_walk_is_distributed(spark, tables):
    """The chain walk plan never evaluates Python: it is joins and aggregations only."""
    from rawflow.sources.chains import walk_chains
    w = walk_chains(spark.read.parquet(f"{tables}/result_pages.parquet"))
    plan = w.scopes._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert w.scopes.where(F.col("pages_walked") < 1).count() == 0
