"""The API reader's chain following, with responses made up for the test (no network)."""

import json

from rawflow.sources.api import SCHEMA, fetch_pages, first_page_url, land_pages, walk_scope

BASE = "https://api.test/v1/results"


def fake(responses):
    calls = []

    def get(url):
        calls.append(url)
        return responses[url]
    return get, calls


def page(n, nxt, data):
    return json.dumps({"count": 3, "data": data, "next": nxt})


def test_follows_next_links_in_order():
    u1 = first_page_url(BASE, "45234", "1340", 2)
    u2 = u1.replace("page=1", "page=2")
    get, calls = fake({u1: (200, page(1, u2, [{"reference_analyse": "analyse_001"}])),
                       u2: (200, page(2, None, [{"reference_analyse": "analyse_002"}]))})
    rows = list(walk_scope(7, u1, get))
    assert [r[0] for r in rows] == [1, 2] and calls == [u1, u2]
    assert [json.loads(r[5])["data"][0]["reference_analyse"] for r in rows] == [
        "analyse_001", "analyse_002"]


def test_stops_on_lasting_errors_and_cycles():
    u1 = first_page_url(BASE, "45234", "1340", 2)
    get, _ = fake({u1: (503, '{"error": "down"}')})
    assert [r[4] for r in walk_scope(1, u1, get, 3, wait=0)] == [503] * 3
    get, _ = fake({u1: (404, "")})
    assert [r[4] for r in walk_scope(1, u1, get, 3, wait=0)] == [404]
    get, calls = fake({u1: (200, page(1, u1, []))})
    assert len(list(walk_scope(1, u1, get))) == 1 and calls == [u1]


def test_goes_on_after_an_interrupted_transfer():
    u1 = first_page_url(BASE, "45234", "1340", 2)
    u2 = u1.replace("page=1", "page=2")
    # answers made up for the test: a body cut short, then the whole one
    answers = {u1: [(200, '{"data": [{"a"'), (-1, "{}"), (200, page(1, u2, []))],
               u2: [(200, page(2, None, []))]}
    rows = list(walk_scope(1, u1, lambda url: answers[url].pop(0), wait=0))
    assert [(r[0], r[4]) for r in rows] == [(1, 200), (1, -1), (1, 200), (2, 200)]


def test_page_ids_differ_between_runs(spark):
    one = spark.createDataFrame([(1, 5, "u", None, 200, "{}")] * 3, SCHEMA)
    land_pages(one, "landed_twice", 7)
    assert land_pages(one, "landed_twice", 7).select("page_id").distinct().count() == 6


def test_resumed_scopes_start_at_the_named_page(spark):
    # a scheme that no client speaks, so every request fails at once and is landed
    scopes = spark.createDataFrame(
        [(1, "45234", "1340", 20, 7, "none://api/r?page=7"), (2, "45234", "1301", 20, None, None)],
        "scope_id bigint, code_commune string, code_parametre string, page_size int, "
        "resume_page_no int, resume_url string")
    first = "none://api/r?code_commune=45234&code_parametre={}&page=1&size=20"
    ask = lambda s: {(r["scope_id"], r["page_no"], r["request_url"], r["http_status"])
                     for r in fetch_pages(s, "none://api/r", attempts=1).collect()}
    assert ask(scopes) == {(1, 7, "none://api/r?page=7", -1), (2, 1, first.format(1301), -1)}
    assert ask(scopes.drop("resume_page_no", "resume_url")) == {
        (1, 1, first.format(1340), -1), (2, 1, first.format(1301), -1)}


def test_data_source_follows_the_pages_of_each_scope(spark, tmp_path):
    from rawflow.sources.page_format import ApiPages
    base, want = f"file://{tmp_path}/answers", []
    scopes = [(i, f"0100{i}", "1340", 20) for i in range(1, 6)] + [(6, None, "1340", 20)]
    for scope, commune, parametre, size in scopes[:4]:  # the fifth has no answer
        urls = [first_page_url(base, commune, parametre, size)]
        urls += [f"file://{tmp_path}/next?scope={scope}&page={n}" for n in range(2, scope + 1)]
        for n, url in enumerate(urls, 1):
            body = page(n, urls[n] if n < len(urls) else None, [{"n": n}])
            (tmp_path / url.rsplit("/", 1)[1]).write_text(body)
            want.append((scope, n, url, 200, body))
    table = f"{tmp_path}/scopes.parquet"
    spark.createDataFrame(scopes, "scope_id long, code_commune string, code_parametre string, "
                                  "page_size int").repartition(2).write.parquet(table)
    spark.dataSource.register(ApiPages)
    for each in (1, 4):
        found = (spark.read.format("api_pages").option("url", base).option("scopesPerTask", each)
                 .option("attempts", 1).load(table))
        rows = [tuple(r) for r in found.select("scope_id", "page_no", "request_url", "http_status",
                                               "body").collect()]
        assert sorted(r for r in rows if r[0] != 5) == sorted(want)
        assert [r[3] for r in rows if r[0] == 5] == [-1]
