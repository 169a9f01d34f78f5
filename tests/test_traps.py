"""Edge cases, each on small rows built here (made up for the test)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rawflow.functions.render import utc_wall_clock
from rawflow.functions.timestamps import parse_utc_timestamp
from rawflow.operators import analytics, changes, checks, duplicates, networks, profile, records
from rawflow.plans import ingest, publish
from rawflow.schema import PAGES_SCHEMA, SCOPES_SCHEMA, STORED_SCHEMA, SchemaMismatch, conform_schema
from rawflow.sources import chains, landed

UTC = dt.timezone.utc
T0 = dt.datetime(2027, 1, 4, 6, 0, tzinfo=UTC)
URL = "https://api.test/v1/results?code_commune=45234&code_parametre=1340&page={}&size=2"


def rec(ref, **kw):
    r = {"code_commune": "45234", "code_parametre": "1340", "reference_analyse": ref,
         "date_prelevement": "2026-05-11T13:59:00Z", "resultat_numerique": 3.5, "reseaux": []}
    r.update(kw)
    return r


def body(data, nxt="absent", count=None):
    d = {"count": count if count is not None else len(data), "data": data}
    if nxt != "absent":
        d["next"] = nxt
    return json.dumps(d)


def pages_df(spark, rows):
    out = []
    for i, (scope, page_no, status, b) in enumerate(rows):
        out.append((i + 1, scope, 1, page_no, URL.format(page_no), T0 + dt.timedelta(seconds=i),
                    status, b))
    return spark.createDataFrame(out, PAGES_SCHEMA)


def scopes_df(spark, ids):
    return spark.createDataFrame([(s, "45234", "1340", 2, T0, 1) for s in ids], SCOPES_SCHEMA)


def test_timestamps_ignore_session_zone(spark):
    df = spark.createDataFrame([("2026-05-11T13:59:00Z",), ("2026-05-11T15:59:00+02:00",),
                                ("2026-05-11T13:59:00",), (None,), ("",), ("junk",),
                                ("2026-05-11",)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_utc_timestamp("t"))).collect()]
    inst = int(dt.datetime(2026, 5, 11, 13, 59, tzinfo=UTC).timestamp() * 1e6)
    midnight = int(dt.datetime(2026, 5, 11, tzinfo=UTC).timestamp() * 1e6)
    assert got == [inst, inst, inst, None, None, None, midnight]
    with pytest.raises(Exception):
        df.select(parse_utc_timestamp("t", strict=True)).collect()


def test_duplicates_null_keys_equal(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "a", None, None, "b"]],
                               "reference_analyse string")
    row = checks.check_duplicates(df).first()
    assert (row["rows"], row["distinct_keys"], row["duplicates"], row["passed"]) == (6, 3, 3, False)
    assert profile.volume_summary(df.withColumn("date_prelevement", F.current_timestamp())
                                  ).first()["nombre_analyses_uniques"] == 2


def test_missing_values_count_nan_not_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("-inf"),)],
                               "resultat_numerique double")
    row = checks.check_numeric(df).first()
    assert (row["missing"], row["infinite"], row["passed"]) == (2, 1, True)


def test_nested_list_kinds_on_raw_records(spark):
    bodies = [rec("a", reseaux=[]), rec("b", reseaux=None), rec("c"), rec("d", reseaux="x"),
              rec("e", reseaux={"a": 1})]
    del bodies[2]["reseaux"]
    p = pages_df(spark, [(1, 1, 200, body(bodies, None))])
    recs = landed.record_variants(p)
    row = records.nested_list_check(recs).first()
    assert (row["records"], row["not_list"], row["passed"]) == (5, 4, False)
    kinds = {r["kind"]: r["n"] for r in records.value_type_counts(recs).collect()}
    assert kinds == {"array": 1, "null": 1, "absent": 1, "string": 1, "object": 1}
    empty = landed.record_variants(pages_df(spark, [(1, 1, 200, body([], None))]))
    assert records.nested_list_check(empty).first()["passed"] is True


def test_unnest_drops_empty_and_null_lists(spark):
    from rawflow.operators.relational import unnest_networks
    nets = [Row(code="1", nom="a", debit=None), Row(code="1", nom="b", debit="100 %")]
    df = spark.createDataFrame([("r1", "c", None, nets), ("r2", "c", None, []),
                                ("r3", "c", None, None)],
                               "reference_analyse string, code_commune string, "
                               "date_prelevement timestamp, "
                               "reseaux array<struct<code:string,nom:string,debit:string>>")
    assert unnest_networks(df).count() == 2


def _walk(spark, rows, scope_ids=(1,)):
    p = pages_df(spark, rows)
    return chains.page_chain_integrity(scopes_df(spark, list(scope_ids)), p).collect()


def test_chain_problems(spark):
    page2 = URL.format(2)
    broken = _walk(spark, [(1, 1, 200, body([rec("a")], URL.format(5)))])[0]
    assert (broken["status"], broken["pages_walked"], broken["last_page_no"]) == (
        "missing_link", 1, 1)
    nokey = _walk(spark, [(1, 1, 200, body([rec("a")], page2)), (1, 2, 200, body([rec("b")]))])[0]
    assert (nokey["status"], nokey["pages_walked"], nokey["records"]) == ("missing_next_key", 2, 2)
    cycle = _walk(spark, [(1, 1, 200, body([rec("a")], page2)),
                          (1, 2, 200, body([rec("b")], URL.format(1)))])[0]
    assert (cycle["status"], cycle["pages_walked"], cycle["last_page_no"]) == ("cycle", 2, 2)
    hole = _walk(spark, [(1, 1, 200, body([rec("a")], page2)), (1, 2, 200, body([], URL.format(3))),
                         (1, 3, 200, body([rec("c")], None))])[0]
    assert (hole["status"], hole["pages_walked"], hole["records"]) == ("complete", 3, 2)
    none = _walk(spark, [(1, 1, 503, '{"error": "down"}')])[0]
    assert none["status"] == "no_first_page"


def test_long_chain_walk_matches_order(spark):
    n = 37  # long enough for several doubling rounds
    rows = [(1, i, 200, body([rec(f"r{i}")], URL.format(i + 1) if i < n else None))
            for i in range(n, 0, -1)]
    p = pages_df(spark, rows)
    scan = chains.paged_scan(scopes_df(spark, [1]), p).orderBy("seq").collect()
    assert [json.loads(r["record"])["reference_analyse"] for r in scan] == [
        f"r{i}" for i in range(1, n + 1)]
    assert [r["seq"] for r in scan] == list(range(1, n + 1))


def test_records_from_two_partitions_keep_page_order(spark):
    p = pages_df(spark, [(1, 2, 200, body([rec("analyse_002")], None)),
                         (1, 1, 200, body([rec("analyse_001")], URL.format(2)))]).repartition(2)
    first = chains.preview_rows(scopes_df(spark, [1]), p, 1).collect()
    assert json.loads(first[0]["record"])["reference_analyse"] == "analyse_001"


def test_empty_extraction_is_not_published(spark):
    p = pages_df(spark, [(1, 1, 200, body([], None))])
    cand = ingest.build_candidate(scopes_df(spark, [1]), p)
    assert cand.good.count() == 0 and cand.good.schema == STORED_SCHEMA
    with pytest.raises(ingest.EmptyExtraction):
        ingest.ingest_water_results(scopes_df(spark, [1]), p, "never_published")
    assert not spark.catalog.tableExists("never_published")


def test_conform_schema_fills_and_rejects(spark):
    df = spark.createDataFrame([("45234", "1340", 3.5)],
                               "code_commune string, code_parametre string, "
                               "resultat_numerique double")
    out = conform_schema(df)
    assert out.schema == STORED_SCHEMA
    row = out.first()
    assert sum(1 for v in row if v is None) == 29
    with pytest.raises(SchemaMismatch):
        conform_schema(df.withColumn("code_reseau_principal", F.lit("x")))
    with pytest.raises(SchemaMismatch):
        conform_schema(df.withColumn("resultat_numerique", F.lit("3.5")))


def test_scope_check_verdicts(spark):
    def verdict(communes):
        data = [rec(str(i), code_commune=c) for i, c in enumerate(communes)]
        p = pages_df(spark, [(1, 1, 200, body(data, None))])
        meta = landed.choose_landings(landed.landing_meta(p))
        return checks.check_scope_values(scopes_df(spark, [1]), meta, landed.record_variants(p),
                                         "code_commune").first()["passed"]
    assert verdict(["45234", None]) is True
    assert verdict([None, None]) is False
    assert verdict([]) is False


def test_failed_replace_keeps_previous_table(spark):
    first = spark.createDataFrame([(i,) for i in range(3)], "x int")
    publish.replace_table(first, "trap_table")
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
        .cast("int").alias("x"))
    with pytest.raises(Exception):
        publish.replace_table(failing, "trap_table")
    assert sorted(r[0] for r in spark.table("trap_table").collect()) == [0, 1, 2]
    again = publish.replace_table(first, "trap_table")
    assert again.count() == 3


def test_partition_refresh_rewrites_only_touched(spark):
    from rawflow.plans.refresh import dynamic_partition_refresh
    base = spark.createDataFrame(
        [("01", "a", "p", 1.0, None), ("02", "b", "p", 2.0, None), (None, "c", "p", 3.0, None)],
        "code_departement string, reference_analyse string, code_parametre string, "
        "resultat_numerique double, resultat_alphanumerique string")
    publish.publish_partitioned(base, "trap_parts")
    before = dict(publish.partition_locations(spark, "trap_parts"))
    upd = spark.createDataFrame(
        [("02", "b", "p", 20.0, None, 1, T0)],
        "code_departement string, reference_analyse string, code_parametre string, "
        "resultat_numerique double, resultat_alphanumerique string, batch_no int, "
        "extracted_at timestamp")
    out = dynamic_partition_refresh(spark, "trap_parts", upd)
    after = dict(publish.partition_locations(spark, "trap_parts"))
    assert after["v01"] == before["v01"] and after["null"] == before["null"]
    assert after["v02"] != before["v02"]
    got = sorted(((r[0] or ""), r[3]) for r in out.collect())
    assert got == [("", 3.0), ("01", 1.0), ("02", 20.0)]


def test_conflicting_columns_named(spark):
    df = spark.createDataFrame(
        [("a", "p", 1.0, "x"), ("a", "p", 1.0, None), ("b", "p", float("nan"), "y"),
         ("b", "p", float("nan"), "y")],
        "reference_analyse string, code_parametre string, resultat_numerique double, "
        "nom_moa string")
    got = {r["reference_analyse"]: list(r["differing_columns"]) for r in
           duplicates.conflicting_duplicates(df, columns=df.columns).collect()}
    assert got == {"a": ["nom_moa"]}


def test_network_clusters_match_union_find(spark):
    rows = [("1", [("n1",)]), ("2", [("n1",), ("n2",)]), ("3", [("n2",)]), ("4", [("n9",)]),
            ("5", []), (" 1", None)]
    df = spark.createDataFrame(
        [(c, [Row(code=x[0], nom=None, debit=None) for x in n] if n is not None else None)
         for c, n in rows],
        "code_commune string, reseaux array<struct<code:string,nom:string,debit:string>>")
    got = {r["code_commune"]: (r["cluster"], r["cluster_size"])
           for r in networks.network_clusters(df).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1)}


def test_approximations_within_stated_error(spark, sf01):
    df = spark.read.parquet(os.path.join(sf01, "water_results.parquet"))
    exact = {r[0]: r[1] for r in df.groupBy("code_commune").agg(
        F.count_distinct("reference_analyse")).collect()}
    for r in profile.approx_distinct_keys(df).collect():
        e = exact[r["code_commune"]]
        assert abs(r["approx_keys"] - e) <= (0.05 * e if e >= 1000 else 50)
    x = F.col("resultat_numerique")
    fin = df.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    values = {}
    for r in fin.select("code_parametre", "resultat_numerique").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in profile.approx_result_quantiles(df).collect():
        v = sorted(values[r["code_parametre"]])
        n = len(v)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(1 for y in v if y < r[name])
            hi = sum(1 for y in v if y <= r[name])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_history_versions(spark):
    upd = spark.createDataFrame(
        [("a", "p", 1.0, None, "C", 1, T0), ("a", "p", 1.0, None, "C", 2, T0 + dt.timedelta(1)),
         ("a", "p", 2.0, None, "C", 3, T0 + dt.timedelta(2))],
        "reference_analyse string, code_parametre string, resultat_numerique double, "
        "resultat_alphanumerique string, conformite_limites_pc_prelevement string, batch_no int, "
        "extracted_at timestamp")
    h = changes.result_history(upd).orderBy("valid_from").collect()
    assert [(r["resultat_numerique"], r["is_current"]) for r in h] == [(1.0, False), (2.0, True)]
    assert h[0]["valid_to"] == h[1]["valid_from"]


def test_top_communes_ties_by_code(spark):
    df = spark.createDataFrame([(f"{c:05d}", f"s{c}{i}") for c in range(12) for i in range(2)],
                               "code_commune string, code_prelevement string")
    got = [(r["rank"], r["code_commune"]) for r in analytics.top_communes(df).collect()]
    assert got == [(i + 1, f"{i:05d}") for i in range(10)]


def test_reruns_are_idempotent(spark, sf01):
    from rawflow import jobs
    first = jobs.append_new_results(spark, sf01).count()
    assert jobs.append_new_results(spark, sf01).count() == first
    stored = spark.read.parquet(os.path.join(sf01, "water_results.parquet"))
    updates = spark.read.parquet(os.path.join(sf01, "result_updates.parquet"))
    once = changes.merge_updates(stored, updates)
    from tests.compare import spark_rows
    assert spark_rows(changes.merge_updates(once, updates)) == spark_rows(once)


def test_filters_and_columns_reach_the_scan(spark, sf01):
    from rawflow import jobs
    plan = jobs.period_filter(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_prelevement), GreaterThanOrEqual(date_prelevement" in plan
    plan = jobs.volume_summary(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date_prelevement:timestamp,reference_analyse:string>" in plan


def test_gate_publishes_only_clean_candidates(spark):
    clean = pages_df(spark, [(1, 1, 200, body([rec("a"), rec("b")], None))])
    dirty = pages_df(spark, [(1, 1, 200, body([rec("a"), rec("a", reseaux=None)], None))])
    ok = ingest.gated_ingest(scopes_df(spark, [1]), clean, "gate_table").first()
    assert (ok["candidate_rows"], list(ok["failed_checks"]), ok["published"]) == (2, [], True)
    bad = ingest.gated_ingest(scopes_df(spark, [1]), dirty, "gate_table").first()
    assert (list(bad["failed_checks"]), bad["published"]) == (["duplicates", "nested_list"], False)
    assert sorted(r["reference_analyse"] for r in spark.table("gate_table").collect()) == ["a", "b"]


def test_only_one_json_object_is_a_valid_page(spark):
    # corrupted on purpose: text after the object, a second object, keys given twice
    good = '{"data":[{"a":1,"a":2},{"b":3}],"next":null}'
    rows = [(1, 1, 200, good), (2, 1, 200, good + " x"), (3, 1, 200, good + '{"c":1}'),
            (4, 1, 200, good + "," + good), (5, 1, 200, " " + good + "\n"), (6, 1, 200, None)]
    got = [(r.scope_id, r.record) for r in landed.page_records(pages_df(spark, rows)).collect()]
    assert sorted(got) == [(s, x) for s in (1, 5) for x in ('{"a":2}', '{"b":3}')]


def test_failed_schema_change_keeps_the_table(spark):
    publish.replace_table(spark.range(3), "kept_table")
    odd = spark.range(2).select(F.struct(F.col("id").alias("a b")).alias("s"))
    assert publish.replace_table(odd, "kept_table").collect()[0].s["a b"] in (0, 1)
    assert spark.table("kept_table").count() == 2


def test_readers_see_a_table_at_every_step_of_a_schema_change(spark, monkeypatch):
    publish.replace_table(spark.range(3), "switched_table")
    run, seen = type(spark).sql, []

    def stopped(session, text, *args, **kwargs):
        seen.append(run(session, "SELECT count(*) FROM switched_table").first()[0])
        if text.startswith("CREATE OR REPLACE VIEW"):
            raise KeyboardInterrupt  # the driver is lost just before the switch
        return run(session, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopped)
    with pytest.raises(KeyboardInterrupt):
        publish.replace_table(spark.range(5).selectExpr("id", "id AS more"), "switched_table")
    monkeypatch.undo()
    assert set(seen) == {3} and spark.table("switched_table").columns == ["id"]
    for n in range(4, 8):
        publish.replace_table(spark.range(n).selectExpr("id", "id AS `m.o``re`"), "switched_table")
    assert publish.append_rows(spark.table("switched_table"), "switched_table").count() == 14


def test_record_text_keeps_long_numbers(spark):
    # made up: numbers beyond a double, beside strings that look like them
    long = "123456789012345678901234567890123456789012"
    record = f'{{"a":{long},"b":-1e400,"c":"x \\\\\\", {long}, 1e400 ]","d":[0.{long},2]}}'
    rows = [(1, 1, 200, f'{{"data": [ {record} , {long} ], "next": null}}'),
            (2, 1, 200, f'{{"data":[0{long}],"next":null}}'),
            (3, 1, 200, f'{{"data":[{{{long}:1}}],"next":null}}'),
            (4, 1, 200, f'{{"data":[{{"reseaux":1,"resultat_numerique":{long}}}],"next":null}}')]
    pages, scopes = pages_df(spark, rows), scopes_df(spark, [1, 2, 3, 4])
    bad = rows[3][3][9:-14]
    want = [(1, record), (1, long), (4, bad)]
    for found in (landed.page_records(pages), chains.paged_scan(scopes, pages),
                  chains.preview_rows(scopes, pages)):
        assert sorted((r.scope_id, r.record) for r in found.collect()) == sorted(want)
    found = ingest.quarantine_bad_records(scopes, pages).where("scope_id = 4").first()
    assert (found.reason, found.record) == ("bad_reseaux", bad)


def test_long_fractions_and_utc_text(spark):
    df = spark.createDataFrame([("2026-10-25T01:30:00.1234567891234Z",)], "t string")
    assert df.select(F.unix_micros(parse_utc_timestamp("t"))).first()[0] % 10**6 == 123456
    assert df.select(utc_wall_clock(parse_utc_timestamp("t")).cast("string")).first()[0] == (
        "2026-10-25 01:30:00.123456")


def test_partitions_keep_empty_text_and_null_apart(spark):
    rows = [("", 1), (None, 2), ("01", 3), ("a/b =%", 4), ("null", 5)]
    out = publish.publish_partitioned(spark.createDataFrame(rows, "code_departement string, x int"),
                                      "trap_empty_text")
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == rows
    some = publish.read_partitions(spark, "trap_empty_text", ["v", "null"])
    assert sorted(r["x"] for r in some.collect()) == [1, 2]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [code_departement_key" in plan


def test_partition_files_do_not_grow_with_tasks(spark):
    df = spark.range(0, 4000, 1, 16).select((F.col("id") % 40).cast("string").alias(
        "code_departement"), "id")
    publish.publish_partitioned(df, "trap_few_files")
    assert len(spark.table("trap_few_files").inputFiles()) <= 50


def test_cycles_beside_a_long_chain_add_no_rows(spark):
    link = "https://api.example.org/r?page="
    rows = [(1, n, body([rec("a")], link + str(n + 1) if n < 70 else None)) for n in range(1, 71)]
    rows += [(s, n, body([rec("b")], link + str(3 - n))) for s in range(2, 12) for n in (1, 2)]
    pages = spark.createDataFrame(
        [(i, s, 1, n, link + str(n), T0, 200, b) for i, (s, n, b) in enumerate(rows)],
        "page_id bigint, scope_id bigint, run_id bigint, page_no int, request_url string, "
        "fetched_at timestamp, http_status int, body string")
    walk = chains.walk_chains(pages)
    assert walk.visits.count() == 70 + 20
    found = {r["scope_id"]: (r["status"], r["pages_walked"]) for r in walk.scopes.collect()}
    assert found == {1: ("complete", 70)} | {s: ("cycle", 2) for s in range(2, 12)}
