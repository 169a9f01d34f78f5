"""Filters, projections and the network unnest over the stored results table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawflow.schema import BATCH_SCHEMA, STORED_NAMES

UNNEST_COLUMNS = ["reference_analyse", "code_commune", "date_prelevement", "code_reseau",
                  "nom_reseau", "debit_reseau"]


def scope_filter(results: DataFrame, scopes: DataFrame,
                 keys: tuple[str, str] = ("code_commune", "code_parametre")) -> DataFrame:
    """Rows whose (commune, parameter) equals some requested pair, exact text, null never
    matching.  A semi join, so a pair requested several times never repeats a row."""
    pairs = scopes.select(*keys).where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    return results.join(pairs, list(keys), "left_semi").select(*results.columns)


def project_columns(results: DataFrame) -> DataFrame:
    """A narrow view: renamed result and unit, first network code and network count."""
    nets = F.col("reseaux")
    return results.select(
        "reference_analyse", "code_commune", "code_parametre", "date_prelevement",
        F.col("resultat_numerique").alias("resultat"),
        F.col("libelle_unite").alias("unite"),
        F.get(nets, 0)["code"].alias("code_reseau_principal"),
        F.when(nets.isNotNull(), F.size(nets)).cast("int").alias("nb_reseaux"),
    )


def unnest_networks(results: DataFrame) -> DataFrame:
    """One row per result and network it lists (a lateral join of a row with its own array).

    Rows with a null or empty list give nothing; repeated elements and rows each give a row.
    """
    return results.select("reference_analyse", "code_commune", "date_prelevement",
                          F.explode("reseaux").alias("r")).select(
        "reference_analyse", "code_commune", "date_prelevement",
        F.col("r.code").alias("code_reseau"), F.col("r.nom").alias("nom_reseau"),
        F.col("r.debit").alias("debit_reseau"))


def unnest_preview(results: DataFrame, n: int = 20) -> DataFrame:
    """`n` rows of the unnest, the same ones for the same input: a top-k under a total order,
    computed per partition before a single small merge."""
    u = unnest_networks(results)
    return u.orderBy(*[F.col(c).asc_nulls_first() for c in UNNEST_COLUMNS]).limit(n)


def period_filter(results: DataFrame, start: dt.datetime, end: dt.datetime,
                  column: str = "date_prelevement") -> DataFrame:
    """Rows sampled in [start, end).  Instants are compared, so the session zone is irrelevant
    and the predicate reaches the Parquet scan."""
    for t in (start, end):
        if t.tzinfo is None:
            raise ValueError("period bounds must be time-zone aware instants")
    c = F.col(column)
    return results.where((c >= F.lit(start)) & (c < F.lit(end)))


def union_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Bag union of the stored table and extraction batches by column name; batch columns are
    null for stored rows."""
    cols = [f.name for f in BATCH_SCHEMA.fields]
    s = stored.select(*STORED_NAMES,
                      *[F.lit(None).cast(f.dataType).alias(f.name) for f in BATCH_SCHEMA.fields
                        if f.name not in STORED_NAMES])
    return s.unionByName(batches.select(*cols))


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
SCOPE_FILTER_SQL = """
SELECT w.* FROM water_results w
WHERE EXISTS (SELECT 1 FROM fetch_scopes s
              WHERE s.code_commune = w.code_commune AND s.code_parametre = w.code_parametre)
"""

PROJECT_COLUMNS_SQL = """
SELECT reference_analyse, code_commune, code_parametre, date_prelevement,
       resultat_numerique AS resultat, libelle_unite AS unite,
       reseaux[1].code AS code_reseau_principal, len(reseaux)::INTEGER AS nb_reseaux
FROM water_results
"""

UNNEST_NETWORKS_SQL = """
SELECT reference_analyse, code_commune, date_prelevement, r.code AS code_reseau,
       r.nom AS nom_reseau, r.debit AS debit_reseau
FROM (SELECT reference_analyse, code_commune, date_prelevement, unnest(reseaux) AS r
      FROM water_results)
"""

PERIOD_FILTER_SQL = """
SELECT * FROM water_results
WHERE date_prelevement >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND date_prelevement < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

UNION_BATCHES_SQL = """
SELECT *, NULL::INTEGER AS batch_no, NULL::TIMESTAMPTZ AS extracted_at FROM water_results
UNION ALL
SELECT * FROM result_updates
"""
