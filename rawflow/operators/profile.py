"""Profiles of a results frame: shape, volume, missing values, distinct values, ranges and
approximate sketches.  Each profile is a single aggregation pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawflow.functions.columns import is_missing
from rawflow.functions.render import shortest_float_text, utc_iso_text


def _missing_counts(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = columns or df.columns
    return [F.count_if(is_missing(c, types[c])).alias(c) for c in columns]


def _unpivot(wide: DataFrame, ids: list[str], columns: list[str], name: str,
             value: str) -> DataFrame:
    return wide.unpivot(ids, columns, name, value)


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and number of top-level columns."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def volume_summary(df: DataFrame, key: str = "reference_analyse",
                   ts: str = "date_prelevement") -> DataFrame:
    """Rows, exact distinct non-null keys, earliest and latest sample."""
    return df.groupBy().agg(
        F.count(F.lit(1)).alias("nombre_lignes"),
        F.count_distinct(F.col(key)).alias("nombre_analyses_uniques"),
        F.min(ts).alias("date_min"),
        F.max(ts).alias("date_max"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Missing cells per column (null, or NaN in doubles), columns with some only, most first."""
    wide = df.groupBy().agg(*_missing_counts(df))
    return (_unpivot(wide, [], df.columns, "column_name", "nulls")
            .where(F.col("nulls") > 0)
            .orderBy(F.col("nulls").desc(), F.col("column_name")))


def null_total(df: DataFrame) -> DataFrame:
    """Missing cells over the whole table."""
    types = {f.name: f.dataType for f in df.schema.fields}
    per_row = sum((is_missing(c, types[c]).cast("long") for c in df.columns), F.lit(0).cast("long"))
    return df.groupBy().agg(F.sum(per_row).alias("null_cells")).select(
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one column, compared exactly."""
    return df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()


def time_coverage(df: DataFrame, ts: str = "date_prelevement") -> DataFrame:
    """Null instants, earliest and latest instant."""
    return df.groupBy().agg(
        F.count_if(F.col(ts).isNull()).alias("nulls"),
        F.min(ts).alias("min_date"),
        F.max(ts).alias("max_date"),
    )


def _range_text(c: str, dtype: T.DataType, agg) -> Column:
    x = F.col(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.lit(None).cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return agg(F.when(~F.isnan(x), x))
    return agg(x)


def _exact_text(f: T.StructField) -> Column:
    """A text that is the same for equal values only."""
    x = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        x = F.when(x == 0, F.lit(0).cast(f.dataType)).otherwise(x)  # 0 equals -0
    elif isinstance(f.dataType, T.TimestampType):
        x = F.unix_micros(x)
    elif isinstance(f.dataType, T.BinaryType):
        x = F.hex(x)
    return x.cast("string")


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values by column position; columns without any may be missing.

    Single values are counted as pairs of position and text, which keeps the groups small: counting
    them side by side would make each a row with room for all columns.  Nested values are counted whole.
    """
    flat, nested = [], []
    for i, f in enumerate(df.schema.fields, 1):
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            nested.append(df.select(F.col(f.name).alias("value")).groupBy().agg(
                F.count_distinct("value").alias("distinct_values")).select(F.lit(i).alias("position"),
                                                                           "distinct_values"))
        else:
            flat.append(F.struct(F.lit(i).alias("position"), _exact_text(f).alias("value")))
    counts = [df.select(F.inline(F.array(*flat))).where("value IS NOT NULL").distinct()
              .groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values"))] if flat else []
    return reduce(DataFrame.union, counts + nested)


def column_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: position, SQL type, missing cells, exact distinct non-null values,
    and smallest and largest value as text.

    One aggregation over the table finds missing cells and ranges, `_distinct_counts` the rest; their
    per-column rows are joined on the column name.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    ranges = df.groupBy().agg(*[
        a for f in fields for a in (
            F.count_if(is_missing(f.name, f.dataType)).alias(f"n__{f.name}"),
            _range_text(f.name, f.dataType, F.min).alias(f"lo__{f.name}"),
            _range_text(f.name, f.dataType, F.max).alias(f"hi__{f.name}"),
        )
    ])

    def text(f: T.StructField, prefix: str) -> Column:
        x = F.col(f"{prefix}__{f.name}")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return shortest_float_text(x.cast("double"))
        if isinstance(f.dataType, T.TimestampType):
            return utc_iso_text(x, spark)
        return x.cast("string")

    range_rows = ranges.select(F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n__{f.name}").cast("bigint").alias("nulls"),
            text(f, "lo").alias("min_value"),
            text(f, "hi").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ])))
    return range_rows.join(_distinct_counts(df), "position", "left").select(
        "column_name", "position", "data_type", "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "min_value",
        "max_value")


def null_profile_by_scope(df: DataFrame, scope: str = "code_commune") -> DataFrame:
    """Missing cells per column within each scope value (null its own group), with the group's
    row count; columns without missing cells in a group are left out."""
    others = [c for c in df.columns if c != scope]
    wide = df.groupBy(scope).agg(F.count(F.lit(1)).alias("rows"), *_missing_counts(df, others))
    return (_unpivot(wide, [scope, "rows"], others, "column_name", "nulls")
            .where(F.col("nulls") > 0)
            .select(scope, "column_name", "nulls", "rows"))


def approx_distinct_keys(df: DataFrame, group: str = "code_commune",
                         key: str = "reference_analyse", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per group (relative standard deviation `rsd`)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).alias("approx_keys"),
    )


def approx_result_quantiles(df: DataFrame, group: str = "code_parametre",
                            value: str = "resultat_numerique",
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketch per group over finite values (rank error 1/accuracy)."""
    x = F.col(value)
    finite = df.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    g = finite.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    return g.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS rows, 32::INTEGER AS columns FROM water_results
"""

VOLUME_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS nombre_lignes,
       count(DISTINCT reference_analyse)::BIGINT AS nombre_analyses_uniques,
       min(date_prelevement) AS date_min, max(date_prelevement) AS date_max
FROM water_results
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT code_commune AS value FROM water_results WHERE code_commune IS NOT NULL
"""

TIME_COVERAGE_SQL = """
SELECT count_if(date_prelevement IS NULL)::BIGINT AS nulls,
       min(date_prelevement) AS min_date, max(date_prelevement) AS max_date
FROM water_results
"""

NULL_TOTAL_SQL = """
SELECT (count_if(code_departement IS NULL) + count_if(nom_departement IS NULL)
  + count_if(code_prelevement IS NULL) + count_if(code_parametre IS NULL)
  + count_if(code_parametre_se IS NULL) + count_if(code_parametre_cas IS NULL)
  + count_if(libelle_parametre IS NULL) + count_if(libelle_parametre_maj IS NULL)
  + count_if(libelle_parametre_web IS NULL) + count_if(code_type_parametre IS NULL)
  + count_if(code_lieu_analyse IS NULL) + count_if(resultat_alphanumerique IS NULL)
  + count_if(resultat_numerique IS NULL OR isnan(resultat_numerique))
  + count_if(libelle_unite IS NULL) + count_if(code_unite IS NULL)
  + count_if(limite_qualite_parametre IS NULL) + count_if(reference_qualite_parametre IS NULL)
  + count_if(code_commune IS NULL) + count_if(nom_commune IS NULL) + count_if(nom_uge IS NULL)
  + count_if(nom_distributeur IS NULL) + count_if(nom_moa IS NULL)
  + count_if(date_prelevement IS NULL) + count_if(conclusion_conformite_prelevement IS NULL)
  + count_if(conformite_limites_bact_prelevement IS NULL)
  + count_if(conformite_limites_pc_prelevement IS NULL)
  + count_if(conformite_references_bact_prelevement IS NULL)
  + count_if(conformite_references_pc_prelevement IS NULL)
  + count_if(reference_analyse IS NULL) + count_if(code_installation_amont IS NULL)
  + count_if(nom_installation_amont IS NULL) + count_if(reseaux IS NULL))::BIGINT AS null_cells
FROM water_results
"""

NULL_PROFILE_SQL = """
WITH m AS (
  SELECT * REPLACE (CASE WHEN isnan(resultat_numerique) THEN NULL
                         ELSE resultat_numerique END AS resultat_numerique)
  FROM water_results
), u AS (
  SELECT 'code_departement' AS column_name, count_if(code_departement IS NULL) AS nulls FROM m
  UNION ALL SELECT 'nom_departement', count_if(nom_departement IS NULL) FROM m
  UNION ALL SELECT 'code_prelevement', count_if(code_prelevement IS NULL) FROM m
  UNION ALL SELECT 'code_parametre', count_if(code_parametre IS NULL) FROM m
  UNION ALL SELECT 'code_parametre_se', count_if(code_parametre_se IS NULL) FROM m
  UNION ALL SELECT 'code_parametre_cas', count_if(code_parametre_cas IS NULL) FROM m
  UNION ALL SELECT 'libelle_parametre', count_if(libelle_parametre IS NULL) FROM m
  UNION ALL SELECT 'libelle_parametre_maj', count_if(libelle_parametre_maj IS NULL) FROM m
  UNION ALL SELECT 'libelle_parametre_web', count_if(libelle_parametre_web IS NULL) FROM m
  UNION ALL SELECT 'code_type_parametre', count_if(code_type_parametre IS NULL) FROM m
  UNION ALL SELECT 'code_lieu_analyse', count_if(code_lieu_analyse IS NULL) FROM m
  UNION ALL SELECT 'resultat_alphanumerique', count_if(resultat_alphanumerique IS NULL) FROM m
  UNION ALL SELECT 'resultat_numerique', count_if(resultat_numerique IS NULL) FROM m
  UNION ALL SELECT 'libelle_unite', count_if(libelle_unite IS NULL) FROM m
  UNION ALL SELECT 'code_unite', count_if(code_unite IS NULL) FROM m
  UNION ALL SELECT 'limite_qualite_parametre', count_if(limite_qualite_parametre IS NULL) FROM m
  UNION ALL SELECT 'reference_qualite_parametre', count_if(reference_qualite_parametre IS NULL)
    FROM m
  UNION ALL SELECT 'code_commune', count_if(code_commune IS NULL) FROM m
  UNION ALL SELECT 'nom_commune', count_if(nom_commune IS NULL) FROM m
  UNION ALL SELECT 'nom_uge', count_if(nom_uge IS NULL) FROM m
  UNION ALL SELECT 'nom_distributeur', count_if(nom_distributeur IS NULL) FROM m
  UNION ALL SELECT 'nom_moa', count_if(nom_moa IS NULL) FROM m
  UNION ALL SELECT 'date_prelevement', count_if(date_prelevement IS NULL) FROM m
  UNION ALL SELECT 'conclusion_conformite_prelevement',
    count_if(conclusion_conformite_prelevement IS NULL) FROM m
  UNION ALL SELECT 'conformite_limites_bact_prelevement',
    count_if(conformite_limites_bact_prelevement IS NULL) FROM m
  UNION ALL SELECT 'conformite_limites_pc_prelevement',
    count_if(conformite_limites_pc_prelevement IS NULL) FROM m
  UNION ALL SELECT 'conformite_references_bact_prelevement',
    count_if(conformite_references_bact_prelevement IS NULL) FROM m
  UNION ALL SELECT 'conformite_references_pc_prelevement',
    count_if(conformite_references_pc_prelevement IS NULL) FROM m
  UNION ALL SELECT 'reference_analyse', count_if(reference_analyse IS NULL) FROM m
  UNION ALL SELECT 'code_installation_amont', count_if(code_installation_amont IS NULL) FROM m
  UNION ALL SELECT 'nom_installation_amont', count_if(nom_installation_amont IS NULL) FROM m
  UNION ALL SELECT 'reseaux', count_if(reseaux IS NULL) FROM m
)
SELECT column_name, nulls::BIGINT AS nulls FROM u WHERE nulls > 0
ORDER BY nulls DESC, column_name
"""
