"""Warehouse model built from the stored results: staging, dimensions, bridge, fact, and model
tests (not null, unique, accepted values, relationships)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawflow.functions.columns import blank_to_null, is_finite
from rawflow.schema import NETWORK_TYPE

KEY = ["reference_analyse", "code_parametre"]


def stage_results(df: DataFrame) -> DataFrame:
    """Same grain and columns: strings stripped of white space (empty becomes null), NaN results
    become null (infinities stay), network fields stripped the same way."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
        elif isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        elif f.name == "reseaux":
            c = F.transform(c, lambda e: F.struct(*[blank_to_null(e[n.name]).alias(n.name)
                                                    for n in NETWORK_TYPE.fields]))
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def dim_commune(df: DataFrame) -> DataFrame:
    """One row per commune code (stripped) with the names of its latest dated row and its
    sampling span.  The latest row is a max over a struct, combined on the map side."""
    d = df.withColumn("code_commune", blank_to_null("code_commune")).where(
        F.col("code_commune").isNotNull())
    latest = F.max(F.struct("date_prelevement", "nom_commune", "nom_departement",
                            "code_departement"))
    return d.groupBy("code_commune").agg(
        latest.alias("_l"),
        F.min("date_prelevement").alias("first_sample"),
        F.max("date_prelevement").alias("last_sample"),
        F.count(F.lit(1)).alias("n_results"),
    ).select("code_commune", F.col("_l.nom_commune").alias("nom_commune"),
             F.col("_l.code_departement").alias("code_departement"),
             F.col("_l.nom_departement").alias("nom_departement"),
             "first_sample", "last_sample", "n_results")


def dim_parametre(df: DataFrame) -> DataFrame:
    """One row per parameter code with the labels and unit of its latest dated row."""
    latest = F.max(F.struct("date_prelevement", "libelle_parametre", "code_type_parametre",
                            "code_unite", "libelle_unite"))
    return df.where(F.col("code_parametre").isNotNull()).groupBy("code_parametre").agg(
        latest.alias("_l"),
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(is_finite("resultat_numerique")).alias("n_numeric"),
    ).select("code_parametre", *[F.col(f"_l.{c}").alias(c) for c in
                                 ["libelle_parametre", "code_type_parametre", "code_unite",
                                  "libelle_unite"]],
             "n_results", "n_numeric")


def _elements(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, F.posexplode("reseaux").alias("position", "r"))


def bridge_analysis_network(df: DataFrame) -> DataFrame:
    """Distinct (analysis, position, network code, name, flow) tuples."""
    return (_elements(df.where(F.col("reference_analyse").isNotNull()), "reference_analyse")
            .select("reference_analyse", F.col("position").cast("int").alias("position"),
                    F.col("r.code").alias("code_reseau"), F.col("r.nom").alias("nom_reseau"),
                    F.col("r.debit").alias("debit_reseau"))
            .distinct())


def dim_reseau(df: DataFrame) -> DataFrame:
    """One row per network code: its sorted distinct names, analyses and communes reached."""
    e = _elements(df, "reference_analyse", "code_commune").where(F.col("r.code").isNotNull())
    return e.groupBy(F.col("r.code").alias("code_reseau")).agg(
        F.array_sort(F.collect_set("r.nom")).alias("noms"),
        F.count_distinct("reference_analyse").alias("n_analyses"),
        F.count_distinct("code_commune").alias("n_communes"),
    )


def network_name_conflicts(df: DataFrame) -> DataFrame:
    """Network codes seen under two or more distinct names, with the rows listing them."""
    names = (_elements(df).where(F.col("r.code").isNotNull() & F.col("r.nom").isNotNull())
             .select(F.col("r.code").alias("code_reseau"), F.col("r.nom").alias("nom"))
             .distinct()
             .groupBy("code_reseau").agg(F.array_sort(F.collect_list("nom")).alias("noms"))
             .where(F.size("noms") >= 2))
    rows = (df.select(F.explode(F.array_distinct(F.transform("reseaux", lambda r: r["code"])))
                      .alias("code_reseau"))
            .where(F.col("code_reseau").isNotNull())
            .groupBy("code_reseau").agg(F.count(F.lit(1)).alias("n_rows")))
    return names.join(rows, "code_reseau").select("code_reseau", "noms", "n_rows")


def fact_measurements(df: DataFrame, communes: DataFrame, parametres: DataFrame) -> DataFrame:
    """Distinct measurement rows, flagged against the commune and parameter references.

    The commune and parameter lists are joined on their unique codes; Catalyst broadcasts them
    when their size statistics allow, and falls back to a shuffle join otherwise.
    """
    known_c = communes.select("code_commune").distinct().withColumn("known_commune", F.lit(True))
    known_p = parametres.select("code_parametre").distinct().withColumn("known_parametre",
                                                                        F.lit(True))
    x = F.col("resultat_numerique")
    base = df.where(F.col("reference_analyse").isNotNull() & F.col("code_parametre").isNotNull())
    facts = base.select(
        "reference_analyse", "code_prelevement",
        blank_to_null("code_commune").alias("code_commune"), "code_parametre",
        "date_prelevement", F.when(~F.isnan(x), x).alias("resultat_numerique"),
        "resultat_alphanumerique", "code_unite",
    ).distinct()
    return (facts.join(known_c, "code_commune", "left").join(known_p, "code_parametre", "left")
            .select("reference_analyse", "code_prelevement", "code_commune", "code_parametre",
                    "date_prelevement", "resultat_numerique", "resultat_alphanumerique",
                    "code_unite",
                    F.coalesce("known_commune", F.lit(False)).alias("known_commune"),
                    F.coalesce("known_parametre", F.lit(False)).alias("known_parametre")))


REQUIRED = ["reference_analyse", "code_commune", "code_parametre", "date_prelevement"]


def test_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null rows per required column (empty text is not null)."""
    columns = columns or REQUIRED
    wide = df.groupBy().agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "failures").withColumn(
        "passed", F.col("failures") == 0)


def test_unique(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keys on two or more rows and the rows carrying them (rows with a null part ignored)."""
    key = key or KEY
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    per_key = df.where(cond).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    rep = F.col("n") >= 2
    return per_key.groupBy().agg(
        F.count_if(rep).alias("keys_repeated"),
        F.coalesce(F.sum(F.when(rep, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_involved"),
    ).withColumn("passed", F.col("keys_repeated") == 0)


# Accepted codes: parameter result type (numeric or text), place of analysis (laboratory or
# field), and the sample conformity flags.
ACCEPTED = {
    "code_type_parametre": ["N", "T"],
    "code_lieu_analyse": ["L", "T"],
    "conformite_limites_bact_prelevement": ["C", "N", "S", "D"],
    "conformite_limites_pc_prelevement": ["C", "N", "S", "D"],
    "conformite_references_bact_prelevement": ["C", "N", "S", "D"],
    "conformite_references_pc_prelevement": ["C", "N", "S", "D"],
}


def test_accepted_values(df: DataFrame, accepted: dict[str, list[str]] | None = None
                         ) -> DataFrame:
    """(column, value, rows) for every non-null value outside its column's accepted set."""
    accepted = accepted or ACCEPTED
    bad = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, vals in accepted.items()
    ])
    return (df.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"))
            .groupBy("b.column_name", "b.value").agg(F.count(F.lit(1)).alias("rows")))


def orphan_communes(df: DataFrame, communes: DataFrame) -> DataFrame:
    """Commune codes of the results (exact text) that the commune reference does not list."""
    counts = (df.where(F.col("code_commune").isNotNull()).groupBy("code_commune")
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.join(communes.select("code_commune"), "code_commune", "left_anti")


# Reference SQL (DuckDB, over views named after the tables) used by the tests.  `STRIP` is the
# white-space class of `rawflow.functions.columns.strip_text` in RE2 syntax.
STRIP = r"'^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$'"

DIM_COMMUNE_SQL = f"""
WITH c AS (
  SELECT nullif(regexp_replace(code_commune, {STRIP}, '', 'g'), '') AS code, *
  FROM water_results
), r AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY date_prelevement DESC NULLS LAST,
           nom_commune DESC NULLS LAST, nom_departement DESC NULLS LAST,
           code_departement DESC NULLS LAST) AS rn,
         min(date_prelevement) OVER (PARTITION BY code) AS first_sample,
         max(date_prelevement) OVER (PARTITION BY code) AS last_sample,
         count(*) OVER (PARTITION BY code) AS n_results
  FROM c WHERE code IS NOT NULL
)
SELECT code AS code_commune, nom_commune, code_departement, nom_departement, first_sample,
       last_sample, n_results::BIGINT AS n_results
FROM r WHERE rn = 1
"""

DIM_PARAMETRE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY code_parametre ORDER BY date_prelevement DESC NULLS
           LAST, libelle_parametre DESC NULLS LAST, code_type_parametre DESC NULLS LAST,
           code_unite DESC NULLS LAST, libelle_unite DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY code_parametre) AS n_results,
         count(*) FILTER (WHERE resultat_numerique IS NOT NULL AND isfinite(resultat_numerique))
           OVER (PARTITION BY code_parametre) AS n_numeric
  FROM water_results WHERE code_parametre IS NOT NULL
)
SELECT code_parametre, libelle_parametre, code_type_parametre, code_unite, libelle_unite,
       n_results::BIGINT AS n_results, n_numeric::BIGINT AS n_numeric
FROM r WHERE rn = 1
"""

BRIDGE_ANALYSIS_NETWORK_SQL = """
SELECT DISTINCT reference_analyse, (i - 1)::INTEGER AS position, reseaux[i].code AS code_reseau,
       reseaux[i].nom AS nom_reseau, reseaux[i].debit AS debit_reseau
FROM (SELECT reference_analyse, reseaux, generate_subscripts(reseaux, 1) AS i
      FROM water_results WHERE reference_analyse IS NOT NULL)
"""

DIM_RESEAU_SQL = """
WITH e AS (
  SELECT reference_analyse, code_commune, unnest(reseaux) AS r FROM water_results
)
SELECT r.code AS code_reseau,
       list_sort(list(DISTINCT r.nom) FILTER (WHERE r.nom IS NOT NULL)) AS noms,
       count(DISTINCT reference_analyse)::BIGINT AS n_analyses,
       count(DISTINCT code_commune)::BIGINT AS n_communes
FROM e WHERE r.code IS NOT NULL GROUP BY r.code
"""

NETWORK_NAME_CONFLICTS_SQL = """
WITH n AS (
  SELECT r.code AS code_reseau, list_sort(list(DISTINCT r.nom)) AS noms
  FROM (SELECT unnest(reseaux) AS r FROM water_results)
  WHERE r.code IS NOT NULL AND r.nom IS NOT NULL GROUP BY r.code
), c AS (
  SELECT code AS code_reseau, count(*)::BIGINT AS n_rows
  FROM (SELECT unnest(list_distinct(list_transform(reseaux, lambda x: x.code))) AS code
        FROM water_results)
  WHERE code IS NOT NULL GROUP BY code
)
SELECT n.code_reseau, noms, n_rows FROM n JOIN c USING (code_reseau) WHERE len(noms) >= 2
"""

FACT_MEASUREMENTS_SQL = f"""
SELECT DISTINCT reference_analyse, code_prelevement,
       nullif(regexp_replace(code_commune, {STRIP}, '', 'g'), '') AS code_commune,
       code_parametre, date_prelevement,
       CASE WHEN isnan(resultat_numerique) THEN NULL ELSE resultat_numerique END
         AS resultat_numerique,
       resultat_alphanumerique, code_unite,
       nullif(regexp_replace(code_commune, {STRIP}, '', 'g'), '') IN
         (SELECT code_commune FROM communes) IS TRUE AS known_commune,
       code_parametre IN (SELECT code_parametre FROM parametres) AS known_parametre
FROM water_results
WHERE reference_analyse IS NOT NULL AND code_parametre IS NOT NULL
"""

TEST_NOT_NULL_SQL = """
SELECT 'reference_analyse' AS column_name, count_if(reference_analyse IS NULL)::BIGINT AS failures,
       count_if(reference_analyse IS NULL) = 0 AS passed FROM water_results
UNION ALL SELECT 'code_commune', count_if(code_commune IS NULL)::BIGINT,
       count_if(code_commune IS NULL) = 0 FROM water_results
UNION ALL SELECT 'code_parametre', count_if(code_parametre IS NULL)::BIGINT,
       count_if(code_parametre IS NULL) = 0 FROM water_results
UNION ALL SELECT 'date_prelevement', count_if(date_prelevement IS NULL)::BIGINT,
       count_if(date_prelevement IS NULL) = 0 FROM water_results
"""

TEST_UNIQUE_SQL = """
WITH k AS (
  SELECT count(*) AS n FROM water_results
  WHERE reference_analyse IS NOT NULL AND code_parametre IS NOT NULL
  GROUP BY reference_analyse, code_parametre
)
SELECT count_if(n >= 2)::BIGINT AS keys_repeated,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS rows_involved,
       count_if(n >= 2) = 0 AS passed
FROM k
"""

TEST_ACCEPTED_VALUES_SQL = """
WITH u AS (
  SELECT 'code_type_parametre' AS column_name, code_type_parametre AS value FROM water_results
    WHERE code_type_parametre NOT IN ('N', 'T')
  UNION ALL SELECT 'code_lieu_analyse', code_lieu_analyse FROM water_results
    WHERE code_lieu_analyse NOT IN ('L', 'T')
  UNION ALL SELECT 'conformite_limites_bact_prelevement', conformite_limites_bact_prelevement
    FROM water_results WHERE conformite_limites_bact_prelevement NOT IN ('C', 'N', 'S', 'D')
  UNION ALL SELECT 'conformite_limites_pc_prelevement', conformite_limites_pc_prelevement
    FROM water_results WHERE conformite_limites_pc_prelevement NOT IN ('C', 'N', 'S', 'D')
  UNION ALL SELECT 'conformite_references_bact_prelevement',
    conformite_references_bact_prelevement FROM water_results
    WHERE conformite_references_bact_prelevement NOT IN ('C', 'N', 'S', 'D')
  UNION ALL SELECT 'conformite_references_pc_prelevement', conformite_references_pc_prelevement
    FROM water_results WHERE conformite_references_pc_prelevement NOT IN ('C', 'N', 'S', 'D')
)
SELECT column_name, value, count(*)::BIGINT AS rows FROM u GROUP BY column_name, value
"""

ORPHAN_COMMUNES_SQL = """
SELECT code_commune, count(*)::BIGINT AS rows FROM water_results
WHERE code_commune IS NOT NULL AND code_commune NOT IN (SELECT code_commune FROM communes)
GROUP BY code_commune
"""


def _stage_sql() -> str:
    from rawflow.schema import STORED_COLUMNS

    def clean(expr: str) -> str:
        return f"nullif(regexp_replace({expr}, {STRIP}, '', 'g'), '')"
    cols = []
    for name, dtype in STORED_COLUMNS:
        if isinstance(dtype, T.StringType):
            cols.append(f"{clean(name)} AS {name}")
        elif name == "resultat_numerique":
            cols.append(f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}")
        elif name == "reseaux":
            cols.append("list_transform(reseaux, lambda e: {'code': " + clean("e.code")
                        + ", 'nom': " + clean("e.nom") + ", 'debit': " + clean("e.debit")
                        + "}) AS reseaux")
        else:
            cols.append(name)
    return "SELECT " + ",\n       ".join(cols) + "\nFROM water_results"


STAGE_RESULTS_SQL = _stage_sql()
