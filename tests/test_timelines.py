"""As-of matching, table comparison, growing profiles and replayed requests on rows made for the
test."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from rawflow import jobs
from rawflow.operators.reconcile import reconcile_tables
from rawflow.operators.timelines import latest_before
from rawflow.plans.ingest import plan_scopes
from rawflow.plans.profiles import GrowingProfile
from rawflow.sources.api import first_page_url, walk_scope
from tests.conftest import data_dir


def test_latest_event_before_each_point(spark):
    rng = random.Random(5)
    points = [(k, rng.randint(-50, 50)) for k in "ab" for _ in range(60)] + [("c", 3)]
    events = [(k, rng.randint(-50, 50), rng.choice("CN")) for k in "aad" for _ in range(8)]
    p = spark.createDataFrame(points, "k string, at long")
    e = spark.createDataFrame(events, "k string, at long, value string")
    for span in (1, 7, 1000):
        for same in (False, True):
            got = {(r.k, r.at): r.found and tuple(r.found)
                   for r in latest_before(p, e, "k", span, same).collect()}
            for k, at in points:
                assert got[k, at] == max(((t, v) for key, t, v in events
                                          if key == k and (t < at or same and t == at)), default=None)


def test_differing_rows_of_two_tables(spark):
    nan = float("nan")
    left = [("a", None, 1.0, [("x", None)]), (None, "a", 1.0, [("x", None)]), ("n", "n", nan, None),
            ("n", "n", nan, None), ("z", "z", 0.0, []), ("r", "r", 2.0, [(None, "y")])]
    right = [("a", None, 1.0, [("x", None)]), ("a", None, 1.0, [("x", None)]), ("n", "n", nan, None),
             ("z", "z", 0.0, []), ("r", "r", 2.0, [("y", None)])]
    schema = "a string, b string, c double, d array<struct<e:string,f:string>>"
    one, two = (spark.createDataFrame(rows, schema) for rows in (left, right))
    count = lambda rows: Counter(repr(r) for r in rows)
    want = {k: (count(left)[k], count(right)[k]) for k in {*count(left), *count(right)}
            if count(left)[k] != count(right)[k]}
    plain = lambda r: repr((r.a, r.b, r.c, None if r.d is None else [tuple(x) for x in r.d]))
    for buckets in (1, 3, 65_536):
        got = reconcile_tables(one, two, buckets).collect()
        assert {plain(r): (r.left_copies, r.right_copies) for r in got} == want
    assert reconcile_tables(one, one.repartition(3)).isEmpty()


def test_profile_grows_by_batches(spark):
    growing = GrowingProfile(spark, "profile_of_batches")
    frame = lambda a, b: spark.range(a, b).select(
        (F.col("id") % 1500).alias("n"), F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias("x"),
        F.lit(float("nan")).alias("nan"), F.array(F.struct(F.col("id") % 10)).alias("list"))
    growing.start(frame(0, 1000))
    assert growing.add(frame(1000, 6000), 4) and growing.add(frame(0, 1), 9)
    before = growing.report().collect()
    assert not growing.add(frame(0, 500), 4) and sorted(growing.report().collect(), key=str) == sorted(
        before, key=str)
    exact = {(None, "n"): (1000, 0, 1000), (4, "n"): (6000, 0, 1500), (9, "n"): (6001, 0, 1500),
             (None, "x"): (1000, 334, 666), (4, "x"): (6000, 2000, 4000), (9, "x"): (6001, 2001, 4000),
             (9, "nan"): (6001, 6001, 0), (9, "list"): (6001, 0, 10)}
    got = {(r.batch_no, r.column_name): r for r in before}
    assert len(before) == 12
    for key, (rows, nulls, distinct) in exact.items():
        r = got[key]
        assert (r.rows, r.nulls) == (rows, nulls) and abs(r.approx_distinct - distinct) <= 0.05 * distinct


def test_replayed_requests_equal_a_walk_of_each_scope(spark):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_dir(), folder)
        answers = {}
        for r in jobs.read_table(spark, tables, "api_responses").orderBy("response_id").collect():
            answers.setdefault((r.request_url, r.attempt), (r.http_status, r.body))
        base = next(iter(answers))[0].split("?")[0]
        want = []
        for s in plan_scopes(jobs.read_table(spark, tables, "fetch_scopes")).collect():
            asked, place = Counter(), {}

            def get(url):
                asked[url] += 1
                return answers.get((url, asked[url]), (404, None))
            url = first_page_url(base, s.code_commune, s.code_parametre, s.page_size)
            seen = Counter()
            for _, _, url, _, status, body in walk_scope(s.scope_id, url, get, wait=0):
                seen[url] += 1
                if (url, seen[url]) in answers:
                    want.append((s.scope_id, place.setdefault(url, len(place) + 1), seen[url], url,
                                 status, body))
        assert len(want) > 40
        assert Counter(map(tuple, jobs.fetch_pages(spark, tables).collect())) == Counter(want)
