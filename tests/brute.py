"""Plain-Python versions of the landed-page jobs, computed row by row on small tables, to test
the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import duckdb

from rawflow.schema import STORED_NAMES

UTC = dt.timezone.utc
DT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def load(tables: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def parse_body(row: dict):
    if row["http_status"] != 200 or row["body"] is None:
        return None
    try:
        doc = json.loads(row["body"])
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("data"), list):
        return doc
    return None


def canonical(value) -> str:
    def norm(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [norm(x) for x in v]
        return {k: norm(x) for k, x in v.items()}
    return json.dumps(norm(value), sort_keys=True)


def chosen(pages: list[dict]) -> dict[tuple, dict]:
    best: dict[tuple, dict] = {}
    for p in pages:
        doc = parse_body(p)
        if doc is None:
            continue
        k = (p["scope_id"], p["page_no"])
        if k not in best or (p["fetched_at"], p["page_id"]) > (best[k]["fetched_at"],
                                                              best[k]["page_id"]):
            best[k] = dict(p, doc=doc)
    return best


def page_param(url: str):
    m = re.search(r"(?:^|[?&])page=(\d+)(?:&|#|$)", url)
    return int(m.group(1)) if m else None


def walk(best: dict, scope_id) -> dict:
    out = {"status": None, "pages": [], "resume": None}
    if (scope_id, 1) not in best:
        out["status"] = "no_first_page"
        return out
    cur = 1
    while True:
        out["pages"].append(cur)
        doc = best[(scope_id, cur)]["doc"]
        if "next" not in doc:
            out["status"] = "missing_next_key"
            return out
        nxt = doc["next"]
        if nxt is None or nxt == "":
            out["status"] = "complete"
            return out
        target = page_param(str(nxt))
        if target is None or (scope_id, target) not in best:
            out["status"] = "missing_link"
            out["resume"] = (target, nxt)
            return out
        if target in out["pages"]:
            out["status"] = "cycle"
            return out
        cur = target


def integrity(tables: str) -> Counter:
    pages, scopes = load(tables, "result_pages"), load(tables, "fetch_scopes")
    best = chosen(pages)
    rows = []
    for s in scopes:
        w = walk(best, s["scope_id"])
        status = "no_parameter" if s["code_parametre"] is None else w["status"]
        recs = sum(len(best[(s["scope_id"], p)]["doc"]["data"]) for p in w["pages"])
        first = best.get((s["scope_id"], 1))
        declared = first["doc"].get("count") if first else None
        rows.append((s["scope_id"], status, len(w["pages"]), recs, declared,
                     w["pages"][-1] if w["pages"] else None))
    return Counter(rows)


def complete_records(tables: str):
    """(scope_id, page_no, pos, seq, record) of complete chains of requested scopes."""
    pages, scopes = load(tables, "result_pages"), load(tables, "fetch_scopes")
    best = chosen(pages)
    for s in scopes:
        if s["code_parametre"] is None:
            continue
        w = walk(best, s["scope_id"])
        if w["status"] != "complete":
            continue
        seq = 0
        for p in w["pages"]:
            for pos, rec in enumerate(best[(s["scope_id"], p)]["doc"]["data"]):
                seq += 1
                yield s["scope_id"], p, pos, seq, rec


def resume(tables: str) -> Counter:
    pages, scopes = load(tables, "result_pages"), load(tables, "fetch_scopes")
    best = chosen(pages)
    first_url = {}
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"])):
        if p["page_no"] == 1:
            first_url[p["scope_id"]] = p["request_url"]
    rows = []
    for s in scopes:
        if s["code_parametre"] is None:
            continue
        w = walk(best, s["scope_id"])
        if w["status"] == "no_first_page":
            rows.append((s["scope_id"], s["code_commune"], s["code_parametre"], 1,
                         first_url.get(s["scope_id"])))
        elif w["status"] == "missing_link":
            rows.append((s["scope_id"], s["code_commune"], s["code_parametre"], w["resume"][0],
                         w["resume"][1]))
    return Counter(rows)


def parse_date(text):
    """(ok, instant) for a date text."""
    if text is None or text == "":
        return True, None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        s = text + "T00:00:00+00:00"
    elif re.fullmatch(DT + r"Z", text):
        s = text[:-1] + "+00:00"
    elif re.fullmatch(DT + r"[+-]\d{2}:\d{2}", text):
        s = text
    elif re.fullmatch(DT, text):
        s = text + "+00:00"
    else:
        return False, None
    try:
        return True, dt.datetime.fromisoformat(s).astimezone(UTC)
    except ValueError:
        return False, None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def bad_reason(rec: dict):
    d = rec.get("date_prelevement")
    ok, _ = parse_date(as_text(d))
    if not ok:
        return "bad_date"
    r = rec.get("reseaux")
    if r is not None and (not isinstance(r, list) or any(not isinstance(e, dict) for e in r)):
        return "bad_reseaux"
    n = rec.get("resultat_numerique")
    if n is not None:
        if isinstance(n, bool) or not isinstance(n, (int, float, str)):
            return "bad_number"
        if isinstance(n, str) and not NUMERIC.match(n):
            return "bad_number"
    return None


def decode(rec: dict) -> tuple:
    out = []
    for name in STORED_NAMES:
        v = rec.get(name)
        if name == "date_prelevement":
            v = parse_date(as_text(v))[1]
        elif name == "resultat_numerique":
            v = None if v is None else float(v.strip() if isinstance(v, str) else v)
        elif name == "reseaux":
            v = None if v is None else tuple(
                (as_text(e.get("code")), as_text(e.get("nom")), as_text(e.get("debit")))
                for e in v)
        else:
            v = as_text(v)
        out.append(v)
    return tuple(out)


def all_records(tables: str):
    for p in load(tables, "result_pages"):
        doc = parse_body(p)
        if doc is None:
            continue
        for pos, rec in enumerate(doc["data"]):
            yield p, pos, rec


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def micros(t: dt.datetime | None):
    return None if t is None else int(round(t.timestamp() * 1_000_000))


def finite(x) -> bool:
    return x is not None and not math.isnan(x) and not math.isinf(x)


def group(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g
