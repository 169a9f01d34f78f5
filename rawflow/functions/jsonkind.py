"""Runtime kind of a JSON value held as a Spark VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_kind(v: Column) -> Column:
    """`object`, `array`, `string`, `number`, `boolean` or `null` for a variant value, and SQL
    null when the value is absent (a missing object key gives a SQL null variant)."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == F.lit("STRING"), F.lit("string"))
        .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(t == F.lit("VOID"), F.lit("null"))
        .otherwise(F.lit("number"))
    )
