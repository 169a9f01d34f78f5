"""Requesting pages from the paginated JSON API, in parallel over scopes.

`fetch_pages(scopes, base_url)` takes a DataFrame of scopes.  Each task walks the chains of its
scopes on an executor: it requests page 1 with the scope's parameters, then follows `next` links
as given, and yields one row per response with the landed-pages columns.  HTTP errors are landed
with their status and body; a transport failure is landed with status -1.  A request that fails
for a passing reason is repeated a few times first, and every answer is landed.  A chain stops on a
lasting error, a missing or null `next`, or a link already visited, however long it is.  The pages
of one scope follow from each other's links, so one task requests them in turn.  Rows should be
written out once (see `land_pages`) so that a retry never requests the API again for pages already
landed.  Interrupted chains go on from the page that `resume_incomplete_scopes` names.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("page_no int, scope_id bigint, request_url string, fetched_at timestamp, "
          "http_status int, body string")


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Status and body of a response; a file that answers for the API has status 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return int(r.status or 200), r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return int(e.code), e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as e:
        return -1, json.dumps({"error": str(e)})


def first_page_url(base_url: str, code_commune: str, code_parametre: str, size: int) -> str:
    q = urllib.parse.urlencode({"code_commune": code_commune, "code_parametre": code_parametre,
                                "page": 1, "size": size})
    return f"{base_url}?{q}"


def _usable(status: int, body: str | None) -> dict | None:
    """The body of a usable answer, one JSON object with an array `data` and a key `next`; else
    None."""
    try:
        doc = json.loads(body or "") if status == 200 else None
    except ValueError:
        return None
    return doc if (isinstance(doc, dict) and isinstance(doc.get("data"), list)
                   and "next" in doc) else None


def walk_scope(scope_id: int, url: str, get: Callable[[str], tuple[int, str]],
               attempts: int = 4, wait: float = 1.0, page_no: int = 1) -> Iterator[tuple]:
    """Request a chain from `url`, its page `page_no`, yielding landed-page rows in order.

    Server errors, refusals for lateness or too many requests, lost connections and unusable bodies
    are requested up to `attempts` times, with twice the `wait` (in seconds) before each repetition.
    """
    seen: set[str] = set()
    while url and url not in seen:
        seen.add(url)
        for attempt in range(attempts):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            status, body = get(url)
            yield (page_no, scope_id, url, dt.datetime.now(dt.timezone.utc), status, body)
            doc = _usable(status, body)
            if doc is not None or 400 <= status < 500 and status not in (408, 429):
                break
        nxt = (doc or {}).get("next")
        if not isinstance(nxt, str) or not nxt:
            return
        qs = urllib.parse.parse_qs(urllib.parse.urlparse(nxt).query)
        page_no = int(qs["page"][0]) if qs.get("page", [""])[0].isdigit() else page_no + 1
        url = nxt


def fetch_pages(scopes: DataFrame, base_url: str, *, partitions: int | None = None,
                timeout: float = 30, attempts: int = 4, wait: float = 1.0) -> DataFrame:
    """Request the pages of every scope (scope_id, code_commune, code_parametre, page_size).

    With columns resume_page_no and resume_url, a scope starts there instead of at its first page;
    where they are null it starts from the beginning.

    Scopes are spread over `partitions` tasks (which caps the number of concurrent requests);
    each task walks the chains of its scopes with `mapInPandas`, so the scope list never passes
    through the driver.
    """
    resumes = {"resume_page_no", "resume_url"} <= set(scopes.columns)
    s = scopes.select(
        "scope_id", "code_commune", "code_parametre", "page_size",
        *(("resume_page_no", "resume_url") if resumes else
          (F.lit(None).cast("int").alias("resume_page_no"),
           F.lit(None).cast("string").alias("resume_url"))))
    if partitions:
        s = s.repartition(partitions, "scope_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def get(url: str) -> tuple[int, str]:
            return http_get(url, timeout)

        cols = ["page_no", "scope_id", "request_url", "fetched_at", "http_status", "body"]
        for b in batches:
            for scope_id, commune, parametre, size, page_no, url in b.itertuples(index=False):
                if pd.isna(page_no) or not isinstance(url, str):
                    page_no, url = 1, first_page_url(base_url, commune, parametre, int(size))
                for row in walk_scope(int(scope_id), url, get, attempts, wait, int(page_no)):
                    yield pd.DataFrame([row], columns=cols)  # no task holds a whole chain

    return s.mapInPandas(run, SCHEMA)


def land_pages(fetched: DataFrame, table: str, run_id: int) -> DataFrame:
    """Write fetched responses once into the landing table (appending), tagging them with the
    run, and return the landing table.  New page ids follow the largest one landed so far."""
    spark = fetched.sparkSession
    last = (spark.table(table).agg(F.max("page_id")).first()[0]
            if spark.catalog.tableExists(table) else None)
    out = fetched.select(
        (F.lit(last or 0) + 1 + F.monotonically_increasing_id()).alias("page_id"), "scope_id",
        F.lit(run_id).cast("bigint").alias("run_id"), "page_no", "request_url", "fetched_at", "http_status", "body")
    if spark.catalog.tableExists(table):
        out.write.mode("append").insertInto(table)
    else:
        out.write.saveAsTable(table, format="parquet")
    spark.catalog.refreshTable(table)
    return spark.table(table)
