"""Duplicate rows and duplicate keys.

Whole rows compare column by column with null equal to null, NaN equal to NaN and arrays element
by element; Spark's grouping already has these semantics, so every operator here is a grouped
aggregation with map-side partial aggregation (a hot key never sits in one buffer whole).  Hashes
are counted first, so that only rows that may have a double are shuffled with all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawflow.operators.marks import split_repeated
from rawflow.schema import STORED_NAMES

KEY = ["reference_analyse", "code_parametre"]


def drop_exact_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct row."""
    columns = columns or df.columns
    repeated, single = split_repeated(df.select(*columns), columns)
    return single.union(repeated.distinct())


def exact_duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows occurring two or more times, with their number of copies."""
    columns = columns or df.columns
    repeated, _ = split_repeated(df.select(*columns), columns)
    return (repeated.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _keyed(df: DataFrame, key: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def duplicate_key_report(df: DataFrame, key: list[str] | None = None,
                         columns: list[str] | None = None) -> DataFrame:
    """Keys on two or more rows: copies (rows) and versions (distinct whole rows)."""
    key = key or KEY
    columns = columns or STORED_NAMES
    repeated, _ = split_repeated(_keyed(df, key), key)
    versions = repeated.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*key)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


def _differs(c: str) -> Column:
    x = F.col(c)
    some_null = (F.count(F.lit(1)) > F.count(x)) & (F.count(x) > 0)
    return some_null | (F.min(x) != F.max(x))


def conflicting_duplicates(df: DataFrame, key: list[str] | None = None,
                           columns: list[str] | None = None) -> DataFrame:
    """Keys whose rows are not all equal, with the sorted names of the columns that differ.

    A column differs within a key when its min and max differ or when it is null on some rows
    only.  Most keys have one row; they are left out first, so that only rows of repeated keys are
    compared on all columns.
    """
    key = key or KEY
    columns = columns or STORED_NAMES
    others = [c for c in columns if c not in key]
    repeated, _ = split_repeated(_keyed(df, key), key)
    g = repeated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.coalesce(_differs(c), F.lit(False)).alias(f"_d_{i}") for i, c in enumerate(others)],
    )
    names = F.array(*[F.when(F.col(f"_d_{i}"), F.lit(c)) for i, c in enumerate(others)])
    diff = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return (g.select(*key, "copies", diff.alias("differing_columns"))
            .where(F.size("differing_columns") > 0))


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM water_results"

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM water_results GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_KEY_REPORT_SQL = """
WITH v AS (
  SELECT *, count(*) AS n FROM water_results
  WHERE reference_analyse IS NOT NULL AND code_parametre IS NOT NULL GROUP BY ALL
)
SELECT reference_analyse, code_parametre, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM v GROUP BY 1, 2 HAVING sum(n) >= 2
"""
