"""Rendering values as text independently of the session time zone."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    # counted from the epoch: a local wall-clock time is ambiguous when daylight saving ends
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit("1970-01-01")) + F.make_dt_interval(secs=seconds)


def utc_iso_text(ts: Column, spark: SparkSession) -> Column:
    """ISO-8601 UTC text of an instant, e.g. `2024-01-01T00:09:58Z` (micros only when set)."""
    wall = utc_wall_clock(ts)
    with_fraction = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    plain = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.when(F.unix_micros(ts) % 1000000 == 0, plain).otherwise(with_fraction)


@F.pandas_udf(T.StringType())
def shortest_float_text(x: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back to the same double (`inf`, `-inf` for infinities)."""
    return x.map(lambda v: None if pd.isna(v) else repr(float(v)))
