"""Each job whose result plain SQL can state is compared with DuckDB running that SQL over the
same tables."""

import os

import pytest

from rawflow import jobs
from rawflow.operators import (analytics, changes, checks, duplicates, model, profile, relational,
                               timelines)
from rawflow.plans import ingest, publish
from tests.compare import assert_same, duck

MODULES = [analytics, changes, checks, duplicates, model, profile, relational, timelines, ingest,
           publish]
CASES = sorted({
    (name[: -len("_SQL")].lower(), getattr(m, name))
    for m in MODULES for name in dir(m) if name.endswith("_SQL") and name.isupper()
})


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, sql, folder):
    from tests.conftest import data_dir
    tables = os.path.join(data_dir(), folder)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, duck(tables), sql)
