"""Streams watched for what doesn't arrive, against plain counts; whole, in parts and restarted."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rawflow.jobs import read_table
from rawflow.session import checkpoint_dir
from rawflow.streaming import watches
from tests.conftest import data_dir


@pytest.fixture
def folder(spark):
    return f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def in_parts(df, order, folder, parts):
    """The rows as files in order of time; gives a function that makes the next one visible."""
    cuts = df.select(F.ntile(parts).over(Window.orderBy(order)).alias("part"), "*")
    for part in range(1, parts + 1):
        cuts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        yield


def test_silent_communes(spark, folder):
    tables = os.path.join(data_dir(), "odd")
    results, updates = (read_table(spark, tables, t) for t in ("water_results", "result_updates"))
    last = {}
    both = results.select("code_commune", "date_prelevement").union(
        updates.select("code_commune", "date_prelevement"))
    for commune, day in both.select("code_commune", F.unix_micros("date_prelevement")).collect():
        if commune and commune.strip() and day is not None:
            last[commune.strip()] = max(last.get(commune.strip(), day), day)
    clock = updates.agg(F.max(F.unix_micros("extracted_at"))).first()[0]
    for days in (365, 1200):
        want = {c: (clock - at) // watches.DAY for c, at in last.items() if clock - at > days * watches.DAY}
        root = f"{folder}/{days}"
        for _ in in_parts(updates, "extracted_at", f"{root}/in", 3):  # each part is a restart
            watches.watch_sampling(spark, results, f"{root}/in", f"{root}/out", f"{root}/checkpoint",
                                   silence=dt.timedelta(days=days))
        got = watches.silent_communes(spark, f"{root}/out").collect()
        assert {r.code_commune: r.silent_days for r in got} == want and len(got) == len(want)
        reports = spark.read.parquet(f"{root}/out/reports").select("code_commune", "last_sample").collect()
        assert len(reports) == len({*reports}) and {*want} <= {r.code_commune for r in reports}


def test_overdue_scopes(spark, folder):
    tables = os.path.join(data_dir(), "sf0.01")
    scopes, pages = (read_table(spark, tables, t) for t in ("fetch_scopes", "result_pages"))
    landed, clock = {}, dt.datetime.min
    for r in pages.collect():
        clock = max(clock, r.fetched_at)
        try:
            body = json.loads(r.body) if r.http_status == 200 else None
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("data"), list):
            landed.setdefault(r.scope_id, []).append(
                (r.fetched_at, r.page_no, "next" in body and not body["next"]))
    for minutes in (10, 60):
        want = {}
        for r in scopes.where("code_parametre IS NOT NULL").collect():
            deadline = r.requested_at + dt.timedelta(minutes=minutes)
            there = [p for p in landed.get(r.scope_id, []) if p[0] <= deadline]
            if deadline < clock and not any(end for _, _, end in there):
                want[r.scope_id] = len({page for _, page, _ in there})
        for parts in (1, 3):
            root = f"{folder}/{minutes}-{parts}"
            asked = in_parts(scopes, "requested_at", f"{root}/scopes", parts)
            for _ in in_parts(pages, "fetched_at", f"{root}/pages", parts):
                next(asked)
                watches.watch_scopes(spark, f"{root}/scopes", f"{root}/pages", f"{root}/out",
                                     f"{root}/checkpoint", patience=dt.timedelta(minutes=minutes))
            got = watches.overdue_scopes(spark, f"{root}/out").collect()
            assert {r.scope_id: r.pages_landed for r in got} == want and len(got) == len(want) > 0
