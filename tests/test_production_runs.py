"""Whole runs: from recorded API answers to the stored table, the model as one, and table versions.
Runs over the API are compared with a plain walk that asks one URL after another."""

import os
from collections import Counter, defaultdict
from urllib.parse import urlencode

import pytest

from rawflow import jobs
from rawflow.plans import ingest, publish, warehouse
from rawflow.plans.versions import TableVersions
from rawflow.sources.recorded import replay
from tests import brute
from tests.compare import _norm, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_dir
    return os.path.join(data_dir(), request.param)


def _run(tables):
    """scope_id, outcome, answers and usable bodies of every planned scope, one URL at a time."""
    recorded, base = defaultdict(dict), None
    for r in brute.load(tables, "api_responses"):
        recorded[r["request_url"]][r["attempt"]] = r
        base = r["request_url"].split("?")[0]
    plan = {}
    for s in brute.load(tables, "fetch_scopes"):
        pair = ((s["code_commune"] or "").strip(), (s["code_parametre"] or "").strip())
        if all(pair):
            first, size = plan.get(pair, (s["scope_id"], 0))
            plan[pair] = min(first, s["scope_id"]), max(size, s["page_size"])
    for (commune, parametre), (scope, size) in plan.items():
        url = f"{base}?" + urlencode({"code_commune": commune, "code_parametre": parametre,
                                      "page": 1, "size": size})
        seen, answers, docs, outcome = set(), [], [], None
        while outcome is None:
            seen.add(url)
            doc = None
            for attempt in range(1, 5):
                answer = recorded[url].get(attempt)
                if answer is None:
                    break
                answers.append(answer)
                doc = brute.parse_body(answer)
                doc = doc if doc and "next" in doc else None
                if doc or 400 <= answer["http_status"] < 500 and answer["http_status"] != 429:
                    break
            if doc is None:
                outcome = "failed"
                break
            docs.append(doc)
            url = doc["next"]
            outcome = "complete" if not url else "cycle" if url in seen else None
        yield scope, outcome, answers, docs


def test_api_run_report(spark, tables):
    want = Counter()
    for scope, outcome, answers, docs in _run(tables):
        records = [r for d in docs for r in d["data"]]
        bad = sum(brute.bad_reason(r) is not None for r in records)
        want[(scope, outcome, len(answers), len(docs), answers[-1]["http_status"], len(records), bad,
              len(records) - bad if outcome == "complete" else 0)] += 1
    assert spark_rows(jobs.api_run_report(spark, tables)) == want


def test_ingest_from_api(spark, tables):
    want = Counter()
    for _, outcome, _, docs in _run(tables):
        for record in (r for d in docs for r in d["data"] if outcome == "complete"):
            if brute.bad_reason(record) is None:
                row = dict(zip(brute.STORED_NAMES, brute.decode(record)))
                row["date_prelevement"] = brute.micros(row["date_prelevement"])
                want[tuple(map(_norm, row.values()))] += 1
    assert spark_rows(jobs.ingest_from_api(spark, tables)) == want
    # the run's reports can be read afterwards
    log = spark.table("api_results_runs").orderBy("finished_at").collect()[-1]
    assert log["stored"] == sum(want.values())
    assert log["fetched"] - log["quarantined"] == log["stored"]
    assert spark.table("api_results_quarantine").count() == log["quarantined"]


def test_replay_stops_at_a_refusal_and_uses_up_attempts(spark):
    # answers made up for the test
    url = "https://api.example.org/r?code_commune={}&code_parametre=1&page=1&size=20"
    good = '{"data": [], "next": null}'
    rows = [("a", 1, 503, None), ("a", 2, 200, good), ("a", 2, 200, good), ("b", 1, 404, "{}"),
            ("b", 2, 200, good), ("c", 1, 429, None), ("c", 5, 200, good), ("d", 1, 408, None),
            ("d", 2, 200, good)]
    responses = spark.createDataFrame(
        [(i, url.format(c), n, status, body) for i, (c, n, status, body) in enumerate(rows)],
        "response_id bigint, request_url string, attempt int, http_status int, body string")
    scopes = spark.createDataFrame([(i, c, "1", 20) for i, c in enumerate("abcd", 1)],
                                   "scope_id bigint, code_commune string, code_parametre string, "
                                   "page_size int")
    got = replay(scopes, responses)
    assert spark_rows(got.asked) == Counter(
        (i, 1, url.format(c), requests, status) for i, c, requests, status in
        [(1, "a", 2, 200), (2, "b", 1, 404), (3, "c", 1, 429), (4, "d", 2, 200)])
    assert sorted(r["scope_id"] for r in got.pages.collect()) == [1, 4]


def test_warehouse_reports_failures_and_switches_as_one(spark, tables):
    results, communes, parametres = (spark.read.parquet(f"{tables}/{n}.parquet") for n in
                                     ("water_results", "communes", "parametres"))
    tests = warehouse.build_warehouse(results, communes, parametres, "trap_warehouse")
    assert tests.count() == 12
    found = warehouse.read_warehouse(spark, "trap_warehouse")
    facts = found["fact_measurements"]
    row = tests.where("column_name = 'date_prelevement'").first()
    assert (row["rows"], row["failures"]) == (
        facts.count(), facts.where("date_prelevement IS NULL").count())
    assert row["passed"] == (row["failures"] == 0)
    with pytest.raises(Exception):
        warehouse.build_warehouse(results, communes.drop("code_commune"), parametres,
                                  "trap_warehouse")
    again = warehouse.read_warehouse(spark, "trap_warehouse")["fact_measurements"]
    assert again.inputFiles() == facts.inputFiles()


def test_model_tests_count_rows(spark):
    facts = [("r1", "c1", "p1", None), ("r2", "c9", "p1", "d"), ("r3", None, "p1", "d"),
             ("r4", "c9", None, "d")]
    tables = {"dim_commune": spark.createDataFrame([("c1",), ("c1",), (None,), (None,)],
                                                   "code_commune string"),
              "dim_parametre": spark.createDataFrame([("p1",)], "code_parametre string"),
              "dim_reseau": spark.createDataFrame([], "code_reseau string"),
              "bridge_analysis_network": spark.createDataFrame(
                  [("r1", "n1"), ("r8", None)], "reference_analyse string, code_reseau string"),
              "fact_measurements": spark.createDataFrame(
                  facts, "reference_analyse string, code_commune string, code_parametre string, "
                         "date_prelevement string")}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in warehouse.test_models(tables).collect()}
    assert len(got) == 12
    assert got["dim_commune", "unique", "code_commune"] == (4, 2, False)
    assert got["dim_commune", "not_null", "code_commune"] == (4, 2, False)
    assert got["dim_reseau", "unique", "code_reseau"] == (0, 0, True)
    assert got["fact_measurements", "relationships", "code_commune"] == (4, 2, False)
    assert got["fact_measurements", "relationships", "code_parametre"] == (4, 0, True)
    assert got["bridge_analysis_network", "relationships", "code_reseau"] == (2, 1, False)
    assert got["bridge_analysis_network", "relationships", "reference_analyse"] == (2, 1, False)


def test_expired_versions_are_gone_and_the_rest_readable(spark):
    other = publish.replace_table(spark.range(7), "trap_versions")  # not written by the object
    kept_files = other.inputFiles()
    versions = TableVersions(spark, "trap_versions")
    for n in range(1, 5):
        versions.replace(spark.range(n))
    all_folders = list(versions.folders)
    left = versions.expire(2)
    assert left == all_folders[2:] == versions.expire(2)
    assert [spark.read.parquet(f).count() for f in left] == [3, 4]
    assert spark.table("trap_versions").count() == 4
    assert not any(os.path.exists(f.removeprefix("file:")) for f in all_folders[:2])
    assert spark.read.parquet(*kept_files).count() == 7
    with pytest.raises(ValueError):
        versions.expire(0)


def test_versions_job(spark, tables):
    batches = Counter(r["batch_no"] for r in brute.load(tables, "result_updates"))
    newest = sorted(batches)[-3:]
    assert spark_rows(jobs.expire_table_versions(spark, tables)) == Counter(
        (n, batches[n], n == newest[-1]) for n in newest)


def test_refused_run_keeps_its_reports(spark):
    from rawflow.schema import PAGES_SCHEMA, SCOPES_SCHEMA
    with pytest.raises(ingest.EmptyExtraction):
        ingest.ingest_water_results(
            spark.createDataFrame([(1, "01001", "1340", 20, None, 1)], SCOPES_SCHEMA),
            spark.createDataFrame([], PAGES_SCHEMA), "trap_refused")
    assert not spark.catalog.tableExists("trap_refused")
    assert [r["status"] for r in spark.table("trap_refused_incomplete_scopes").collect()] == [
        "no_first_page"]
