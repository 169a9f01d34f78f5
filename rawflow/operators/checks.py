"""Data-quality checks.  Each check returns its measurements and a `passed` flag and never
raises on bad data.  Verdicts are written with counts, so they are never null, even on no rows.

Checks fuse into one aggregation where they share a table (`notebook_quality_checks`,
`quality_summary`, `quality_checks_by_scope`); only the exact distinct counts shuffle more than a
handful of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawflow.functions.columns import is_missing
from rawflow.operators.records import field


def _type_of(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def _duplicates(keys: list[str]) -> Column:
    """Rows minus distinct key tuples, a null key being one value (a struct is never null)."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def _null_cells(df: DataFrame) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return sum((is_missing(c, types[c]).cast("long") for c in df.columns), F.lit(0).cast("long"))


def check_row_count(df: DataFrame, expected: int = 301) -> DataFrame:
    """Row count against an expected number."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(expected).cast("bigint").alias("expected"),
        (F.col("rows") == F.lit(expected)).alias("passed"))


def check_column_count(df: DataFrame, expected: int = 32) -> DataFrame:
    """Number of top-level columns against an expected number; names are not compared."""
    n = len(df.columns)
    return df.groupBy().agg(F.count(F.lit(1)).alias("_rows")).select(
        F.lit(n).cast("int").alias("columns"), F.lit(expected).cast("int").alias("expected"),
        F.lit(n == expected).alias("passed"))


def check_duplicates(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows repeating an earlier row's key; null keys count as equal to each other."""
    key = key or ["reference_analyse"]
    d = F.count_distinct(F.struct(*[F.col(k) for k in key]))
    return df.groupBy().agg(F.count(F.lit(1)).alias("rows"), d.alias("distinct_keys")).select(
        "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
        (F.col("rows") == F.col("distinct_keys")).alias("passed"))


def check_numeric(df: DataFrame, column: str = "resultat_numerique") -> DataFrame:
    """Whether the column is numeric; missing and infinite values are only reported."""
    dtype = _type_of(df, column)
    numeric = isinstance(dtype, T.NumericType)
    x = F.col(column)
    inf = (F.abs(x) == F.lit(float("inf"))) if numeric else F.lit(False)
    return df.groupBy().agg(
        F.count_if(is_missing(column, dtype)).alias("missing"),
        F.count_if(F.coalesce(inf, F.lit(False))).alias("infinite"),
    ).select(F.lit(numeric).alias("is_numeric"), "missing", "infinite",
             F.lit(numeric).alias("passed"))


def check_dates(df: DataFrame, column: str = "date_prelevement") -> DataFrame:
    """Whether the column is a timestamp with no nulls; the range is only reported."""
    is_ts = isinstance(_type_of(df, column), (T.TimestampType, T.TimestampNTZType))
    return df.groupBy().agg(
        F.count_if(F.col(column).isNull()).alias("nulls"),
        F.min(column).alias("min_date"),
        F.max(column).alias("max_date"),
    ).select(F.lit(is_ts).alias("is_timestamp"), "nulls", "min_date", "max_date",
             (F.lit(is_ts) & (F.col("nulls") == 0)).alias("passed"))


def check_scope_values(scopes: DataFrame, landed: DataFrame, recs: DataFrame,
                       column: str) -> DataFrame:
    """Per requested scope with a valid landing: the distinct non-null values of `column` in its
    records, and whether they are exactly the requested one.

    `landed` lists the scope_id of every chosen landing; `recs` holds their record variants
    (`rec`) with their scope_id.  Values are de-duplicated per scope
    before they are gathered, so a scope's list is only as long as its distinct values.
    """
    found = (
        recs.select("scope_id", field("rec", column, "string").alias("v"))
        .where(F.col("v").isNotNull()).distinct()
        .groupBy("scope_id").agg(F.sort_array(F.collect_list("v")).alias("found"))
    )
    present = landed.select("scope_id").distinct()
    s = scopes.select("scope_id", F.col(column).alias("requested"))
    return (
        s.join(present, "scope_id")
        .join(found, "scope_id", "left")
        .select("scope_id", "requested",
                F.coalesce("found", F.array().cast("array<string>")).alias("found"))
        .withColumn("passed", F.coalesce(
            (F.size("found") == 1) & (F.col("found")[0] == F.col("requested")), F.lit(False)))
    )


def notebook_quality_checks(df: DataFrame, expected_rows: int = 301, expected_columns: int = 32,
                            key: str = "reference_analyse", numeric: str = "resultat_numerique",
                            ts: str = "date_prelevement", nested: str = "reseaux") -> DataFrame:
    """The notebook's checks in one pass, one row per check: name, measured value, verdict."""
    num_type = _type_of(df, numeric)
    is_num = isinstance(num_type, T.NumericType)
    is_ts = isinstance(_type_of(df, ts), (T.TimestampType, T.TimestampNTZType))
    is_list = isinstance(_type_of(df, nested), T.ArrayType)
    x = F.col(numeric)
    inf = (F.abs(x) == F.lit(float("inf"))) if is_num else F.lit(False)
    wide = df.groupBy().agg(
        F.count(F.lit(1)).alias("rows"),
        _duplicates([key]).alias("duplicates"),
        F.sum(_null_cells(df)).alias("null_cells"),
        F.count_if(is_missing(numeric, num_type)).alias("numeric"),
        F.count_if(F.coalesce(inf, F.lit(False))).alias("numeric_infinite"),
        F.count_if(F.col(ts).isNull()).alias("dates"),
        F.count_if(F.col(nested).isNull()).alias("nested_list"),
    )
    ncol = len(df.columns)
    checks = [
        ("row_count", F.col("rows"), F.col("rows") == F.lit(expected_rows)),
        ("column_count", F.lit(ncol).cast("bigint"), F.lit(ncol == expected_columns)),
        ("duplicates", F.col("duplicates"), F.col("duplicates") == 0),
        ("null_cells", F.coalesce("null_cells", F.lit(0)).cast("bigint"), F.lit(True)),
        ("numeric", F.col("numeric"), F.lit(is_num)),
        ("numeric_infinite", F.col("numeric_infinite"), F.lit(True)),
        ("dates", F.col("dates"), F.lit(is_ts) & (F.col("dates") == 0)),
        ("nested_list", F.col("nested_list"), F.lit(is_list) & (F.col("nested_list") == 0)),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("check"), v.cast("bigint").alias("value"),
                              F.coalesce(p, F.lit(False)).alias("passed"))
                     for n, v, p in checks])
    return wide.select(F.inline(rows))


def quality_summary(df: DataFrame, key: str = "reference_analyse") -> DataFrame:
    """The nine figures the notebook prints, as one row.

    Distinct keys are counted apart: beside them, Spark would gather the lists for every key.
    """
    keys = df.groupBy().agg(_duplicates([key]).alias("duplicates"))
    return df.groupBy().agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_null_cells(df)).alias("null_cells"),
        F.sort_array(F.collect_set("code_commune")).alias("communes"),
        F.sort_array(F.collect_set("code_parametre")).alias("parametres"),
        F.min("date_prelevement").alias("min_date"),
        F.max("date_prelevement").alias("max_date"),
        F.count_if(F.col("reseaux").isNull()).alias("_null_lists"),
    ).crossJoin(keys).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"), "duplicates",
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        "communes", "parametres", "min_date", "max_date",
        (F.col("_null_lists") == 0).alias("lists_ok"),
    )


def quality_checks_by_scope(df: DataFrame, scope: tuple[str, str] = ("code_commune",
                                                                       "code_parametre"),
                            key: str = "reference_analyse") -> DataFrame:
    """The notebook checks for every (commune, parameter) group in one grouped pass."""
    x = F.col("resultat_numerique")
    g = df.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("rows"),
        _duplicates([key]).alias("duplicates"),
        F.sum(_null_cells(df)).cast("bigint").alias("null_cells"),
        F.count_if(x.isNull() | F.isnan(x)).alias("missing_results"),
        F.count_if(F.abs(x) == F.lit(float("inf"))).alias("infinite_results"),
        F.count_if(F.col("date_prelevement").isNull()).alias("null_dates"),
        F.min("date_prelevement").alias("min_date"),
        F.max("date_prelevement").alias("max_date"),
        F.count_if(F.col("reseaux").isNull()).alias("not_list"),
    )
    return g.withColumn("passed", (F.col("duplicates") == 0) & (F.col("null_dates") == 0)
                        & (F.col("not_list") == 0))


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
CHECK_ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS rows, 301::BIGINT AS expected, count(*) = 301 AS passed
FROM water_results
"""

CHECK_DUPLICATES_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT row(reference_analyse))::BIGINT AS distinct_keys,
       (count(*) - count(DISTINCT row(reference_analyse)))::BIGINT AS duplicates,
       count(*) = count(DISTINCT row(reference_analyse)) AS passed
FROM water_results
"""

CHECK_NUMERIC_SQL = """
SELECT true AS is_numeric,
       count_if(resultat_numerique IS NULL OR isnan(resultat_numerique))::BIGINT AS missing,
       count_if(coalesce(isinf(resultat_numerique), false))::BIGINT AS infinite,
       true AS passed
FROM water_results
"""

CHECK_DATES_SQL = """
SELECT true AS is_timestamp, count_if(date_prelevement IS NULL)::BIGINT AS nulls,
       min(date_prelevement) AS min_date, max(date_prelevement) AS max_date,
       count_if(date_prelevement IS NULL) = 0 AS passed
FROM water_results
"""

QUALITY_CHECKS_BY_SCOPE_SQL = """
SELECT code_commune, code_parametre, count(*)::BIGINT AS rows,
       (count(*) - count(DISTINCT row(reference_analyse)))::BIGINT AS duplicates,
       sum((code_departement IS NULL)::INT + (nom_departement IS NULL)::INT
         + (code_prelevement IS NULL)::INT + (code_parametre IS NULL)::INT
         + (code_parametre_se IS NULL)::INT + (code_parametre_cas IS NULL)::INT
         + (libelle_parametre IS NULL)::INT + (libelle_parametre_maj IS NULL)::INT
         + (libelle_parametre_web IS NULL)::INT + (code_type_parametre IS NULL)::INT
         + (code_lieu_analyse IS NULL)::INT + (resultat_alphanumerique IS NULL)::INT
         + (resultat_numerique IS NULL OR isnan(resultat_numerique))::INT
         + (libelle_unite IS NULL)::INT + (code_unite IS NULL)::INT
         + (limite_qualite_parametre IS NULL)::INT + (reference_qualite_parametre IS NULL)::INT
         + (code_commune IS NULL)::INT + (nom_commune IS NULL)::INT + (nom_uge IS NULL)::INT
         + (nom_distributeur IS NULL)::INT + (nom_moa IS NULL)::INT
         + (date_prelevement IS NULL)::INT + (conclusion_conformite_prelevement IS NULL)::INT
         + (conformite_limites_bact_prelevement IS NULL)::INT
         + (conformite_limites_pc_prelevement IS NULL)::INT
         + (conformite_references_bact_prelevement IS NULL)::INT
         + (conformite_references_pc_prelevement IS NULL)::INT
         + (reference_analyse IS NULL)::INT + (code_installation_amont IS NULL)::INT
         + (nom_installation_amont IS NULL)::INT + (reseaux IS NULL)::INT)::BIGINT AS null_cells,
       count_if(resultat_numerique IS NULL OR isnan(resultat_numerique))::BIGINT
         AS missing_results,
       count_if(coalesce(isinf(resultat_numerique), false))::BIGINT AS infinite_results,
       count_if(date_prelevement IS NULL)::BIGINT AS null_dates,
       min(date_prelevement) AS min_date, max(date_prelevement) AS max_date,
       count_if(reseaux IS NULL)::BIGINT AS not_list,
       (count(*) = count(DISTINCT row(reference_analyse))) AND count_if(date_prelevement IS NULL) = 0
         AND count_if(reseaux IS NULL) = 0 AS passed
FROM water_results
GROUP BY code_commune, code_parametre
"""

QUALITY_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS rows, 32::INTEGER AS columns,
       (count(*) - count(DISTINCT row(reference_analyse)))::BIGINT AS duplicates,
       (SELECT null_cells FROM (""" + """
SELECT sum((code_departement IS NULL)::INT + (nom_departement IS NULL)::INT
         + (code_prelevement IS NULL)::INT + (code_parametre IS NULL)::INT
         + (code_parametre_se IS NULL)::INT + (code_parametre_cas IS NULL)::INT
         + (libelle_parametre IS NULL)::INT + (libelle_parametre_maj IS NULL)::INT
         + (libelle_parametre_web IS NULL)::INT + (code_type_parametre IS NULL)::INT
         + (code_lieu_analyse IS NULL)::INT + (resultat_alphanumerique IS NULL)::INT
         + (resultat_numerique IS NULL OR isnan(resultat_numerique))::INT
         + (libelle_unite IS NULL)::INT + (code_unite IS NULL)::INT
         + (limite_qualite_parametre IS NULL)::INT + (reference_qualite_parametre IS NULL)::INT
         + (code_commune IS NULL)::INT + (nom_commune IS NULL)::INT + (nom_uge IS NULL)::INT
         + (nom_distributeur IS NULL)::INT + (nom_moa IS NULL)::INT
         + (date_prelevement IS NULL)::INT + (conclusion_conformite_prelevement IS NULL)::INT
         + (conformite_limites_bact_prelevement IS NULL)::INT
         + (conformite_limites_pc_prelevement IS NULL)::INT
         + (conformite_references_bact_prelevement IS NULL)::INT
         + (conformite_references_pc_prelevement IS NULL)::INT
         + (reference_analyse IS NULL)::INT + (code_installation_amont IS NULL)::INT
         + (nom_installation_amont IS NULL)::INT + (reseaux IS NULL)::INT)::BIGINT AS null_cells
FROM water_results""" + """)) AS null_cells,
       list_sort(list(DISTINCT code_commune) FILTER (WHERE code_commune IS NOT NULL)) AS communes,
       list_sort(list(DISTINCT code_parametre) FILTER (WHERE code_parametre IS NOT NULL))
         AS parametres,
       min(date_prelevement) AS min_date, max(date_prelevement) AS max_date,
       count_if(reseaux IS NULL) = 0 AS lists_ok
FROM water_results
"""

CHECK_COLUMN_COUNT_SQL = """
SELECT 32::INTEGER AS columns, 32::INTEGER AS expected, true AS passed
FROM (SELECT count(*) FROM water_results)
"""
