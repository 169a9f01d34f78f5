"""Analytical views of the stored results: trends, coverage, regularity and breakdowns.

Commune codes are stripped of white space where the view groups by commune (null is a group of
its own).  Calendar fields are UTC whatever the session time zone.  Every view is a grouped
aggregation with map-side partial aggregation; the only windows run over bounded groups
(distinct sample days of one commune and parameter, or the ten top communes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawflow.functions.columns import blank_to_null, is_finite, strip_text, utc_date, utc_month, utc_year

FLAGS = ["conformite_limites_bact_prelevement", "conformite_limites_pc_prelevement",
         "conformite_references_bact_prelevement", "conformite_references_pc_prelevement"]


def _commune() -> Column:
    return strip_text("code_commune").alias("code_commune")


def monthly_parameter_stats(df: DataFrame) -> DataFrame:
    """Per parameter and UTC month: results, finite numeric results and their mean, min, max."""
    x = F.col("resultat_numerique")
    fin = is_finite(x)
    v = F.when(fin, x)
    return (df.where(F.col("date_prelevement").isNotNull())
            .groupBy("code_parametre", utc_month("date_prelevement").alias("month"))
            .agg(F.count(F.lit(1)).alias("results"), F.count_if(fin).alias("n_numeric"),
                 F.avg(v).alias("mean_value"), F.min(v).alias("min_value"),
                 F.max(v).alias("max_value")))


def latest_result_per_scope(df: DataFrame) -> DataFrame:
    """Per (commune, parameter): the latest sample and its result; ties go to the larger
    reference_analyse, then the larger numeric result (NaN above every number)."""
    latest = F.max(F.struct("date_prelevement", "reference_analyse", "resultat_numerique",
                            "resultat_alphanumerique"))
    return (df.where(F.col("date_prelevement").isNotNull())
            .groupBy(_commune(), "code_parametre")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_results"))
            .select("code_commune", "code_parametre",
                    F.col("_l.date_prelevement").alias("last_sample"),
                    F.col("_l.resultat_numerique").alias("resultat_numerique"),
                    F.col("_l.resultat_alphanumerique").alias("resultat_alphanumerique"),
                    "n_results"))


def sample_gaps(df: DataFrame) -> DataFrame:
    """Per (commune, parameter): distinct UTC sample days, span, largest and mean gap in days.

    Rows are first reduced to distinct days per pair, so the window that measures gaps holds at
    most one row per calendar day of the period.
    """
    days = (df.where(F.col("date_prelevement").isNotNull())
            .select(_commune(), "code_parametre", utc_date("date_prelevement").alias("day"))
            .distinct())
    w = Window.partitionBy("code_commune", "code_parametre").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    g = gaps.groupBy("code_commune", "code_parametre").agg(
        F.count(F.lit(1)).alias("sample_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    return g.withColumn("mean_gap_days", F.when(
        F.col("sample_days") > 1,
        F.datediff("last_day", "first_day") / (F.col("sample_days") - 1)).cast("double"))


def results_by_operator(df: DataFrame) -> DataFrame:
    """Per distribution operator (stripped): results, samples, communes, parameters, span."""
    return df.groupBy(strip_text("nom_distributeur").alias("nom_distributeur")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("code_prelevement").alias("samples"),
        F.count_distinct(strip_text("code_commune")).alias("communes"),
        F.count_distinct("code_parametre").alias("parametres"),
        F.min("date_prelevement").alias("first_sample"),
        F.max("date_prelevement").alias("last_sample"),
    )


def results_by_department(df: DataFrame) -> DataFrame:
    """Per department (stripped) and UTC year: results, samples and communes."""
    return df.groupBy(strip_text("code_departement").alias("code_departement"),
                      utc_year("date_prelevement").alias("year")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("code_prelevement").alias("samples"),
        F.count_distinct(strip_text("code_commune")).alias("communes"),
    )


def conformity_breakdown(df: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Samples and results per commune, conformity flag and flag value (null its own value)."""
    flags = flags or FLAGS
    pairs = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in flags])
    e = df.select(_commune(), "code_prelevement", F.explode(pairs).alias("p"))
    return e.groupBy("code_commune", F.col("p.flag").alias("flag"),
                     F.col("p.value").alias("value")).agg(
        F.count_distinct("code_prelevement").alias("samples"),
        F.count(F.lit(1)).alias("results"))


def commune_parameter_coverage(communes: DataFrame, df: DataFrame) -> DataFrame:
    """Every listed commune with its measured parameters, results and latest sample (zero when
    never sampled).  Results are aggregated per commune before the join."""
    per = df.groupBy(_commune()).agg(
        F.count_distinct("code_parametre").alias("parametres"),
        F.count(F.lit(1)).alias("results"),
        F.max("date_prelevement").alias("last_sample"))
    return (communes.select("code_commune", "nom_commune").join(per, "code_commune", "left")
            .select("code_commune", "nom_commune",
                    F.coalesce("parametres", F.lit(0)).cast("bigint").alias("parametres"),
                    F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
                    "last_sample"))


def top_communes(df: DataFrame, n: int = 10) -> DataFrame:
    """The `n` communes with most distinct samples, ties by code; ranked 1..n."""
    samples = (df.select(strip_text("code_commune").alias("code_commune"), "code_prelevement")
               .where(F.col("code_commune").isNotNull() & F.col("code_prelevement").isNotNull())
               .groupBy("code_commune").agg(F.count_distinct("code_prelevement").alias("samples")))
    top = samples.orderBy(F.col("samples").desc(), F.col("code_commune")).limit(n)
    w = Window.orderBy(F.col("samples").desc(), F.col("code_commune"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code_commune", "samples")


def trend_slope(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Least-squares slope of finite results on time in years (365.25 days) per (commune,
    parameter) with at least `min_rows` rows; null when all times are equal."""
    t = F.unix_micros("date_prelevement") / F.lit(365.25 * 86400 * 1e6)
    d = (df.where(F.col("date_prelevement").isNotNull() & F.col("code_parametre").isNotNull()
                  & is_finite("resultat_numerique"))
         .select(_commune(), "code_parametre", t.alias("t"), "resultat_numerique"))
    g = d.groupBy("code_commune", "code_parametre").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("resultat_numerique", "t").alias("slope_per_year"),
        F.avg("resultat_numerique").alias("mean_value"),
        F.var_pop("t").alias("_vt"))
    return (g.where(F.col("n") >= min_rows)
            .select("code_commune", "code_parametre", "n",
                    F.when(F.col("_vt") > 0, F.col("slope_per_year")).alias("slope_per_year"),
                    "mean_value"))


def _bound(text: Column, ops: tuple[str, ...]) -> tuple[Column, Column]:
    """The first bound in `text` whose operator is one of `ops`: (operator, value)."""
    pattern = r"(" + "|".join(ops) + r")\s*([+-]?\d+(?:[.,]\d+)?)"
    op = F.regexp_extract(text, pattern, 1)
    val = F.regexp_replace(F.regexp_extract(text, pattern, 2), ",", ".")
    return (F.when(op != "", op), F.when(val != "", val.try_cast("double")))


def limit_exceedances(df: DataFrame, parametres: DataFrame) -> DataFrame:
    """Finite numeric results above their parameter's quality limit or outside its reference
    range, as written in the parameter reference (`<=50 mg/L`, `>=6,5 et <=9`...).

    One row per flagged result with the limit and reference texts and which test failed.
    """
    ref = parametres.select("code_parametre",
                            F.col("limite_qualite_parametre").alias("limite"),
                            F.col("reference_qualite_parametre").alias("reference"))
    lim_op, lim = _bound(F.col("limite"), ("<=", "<"))
    lo_op, lo = _bound(F.col("reference"), (">=", ">"))
    hi_op, hi = _bound(F.col("reference"), ("<=", "<"))
    x = F.col("resultat_numerique")
    above = F.when(lim_op == "<=", x > lim).when(lim_op == "<", x >= lim)
    below_ref = F.when(lo_op == ">=", x < lo).when(lo_op == ">", x <= lo)
    above_ref = F.when(hi_op == "<=", x > hi).when(hi_op == "<", x >= hi)
    j = (df.where(is_finite(x))
         .select("reference_analyse", "code_prelevement", strip_text("code_commune")
                 .alias("code_commune"), "code_parametre", "date_prelevement",
                 "resultat_numerique")
         .join(ref, "code_parametre"))
    flagged = j.select(
        "reference_analyse", "code_prelevement", "code_commune", "code_parametre",
        "date_prelevement", "resultat_numerique", "limite", "reference",
        F.coalesce(above, F.lit(False)).alias("above_limit"),
        F.coalesce(below_ref | above_ref, below_ref, above_ref, F.lit(False))
        .alias("outside_reference"))
    return flagged.where(F.col("above_limit") | F.col("outside_reference"))


def kpi_indicators(df: DataFrame) -> DataFrame:
    """Water-quality indicators per department and UTC year for dashboards: samples, results, the
    share of conforming samples by bacteriological and by physico-chemical limits, and the share of
    results with a finite numeric value.

    A sample fails a check when any of its rows carries flag `N`, and conforms when there is none
    but some `C`, in either case of letters; samples with other flags only are left out of that
    share.  Samples are reduced first, so each is counted once in the department roll-up.
    """
    # N comes after C, so the larger of a sample's flags decides
    decisive = lambda c: F.max(F.when(F.upper(strip_text(c)).isin("C", "N"),
                                      F.upper(strip_text(c))))
    per_sample = (df.where(F.col("code_prelevement").isNotNull())
                  .groupBy(strip_text("code_departement").alias("code_departement"),
                           utc_year("date_prelevement").alias("year"), "code_prelevement")
                  .agg(decisive("conformite_limites_bact_prelevement").alias("bact"),
                       decisive("conformite_limites_pc_prelevement").alias("pc"),
                       F.count(F.lit(1)).alias("results"),
                       F.count_if(is_finite("resultat_numerique")).alias("numeric")))
    g = per_sample.groupBy("code_departement", "year").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("results").alias("results"),
        F.count(F.col("bact")).alias("_nb"), F.count_if(F.col("bact") == "C").alias("_cb"),
        F.count(F.col("pc")).alias("_np"), F.count_if(F.col("pc") == "C").alias("_cp"),
        F.sum("numeric").alias("_num"))
    return g.select(
        "code_departement", "year", "samples", F.col("results").cast("bigint").alias("results"),
        (F.col("_cb") / F.when(F.col("_nb") > 0, F.col("_nb"))).alias("bact_conformity_rate"),
        (F.col("_cp") / F.when(F.col("_np") > 0, F.col("_np"))).alias("pc_conformity_rate"),
        (F.col("_num") / F.col("results")).alias("numeric_share"))


def indicator_rollups(df: DataFrame) -> DataFrame:
    """Totals for every combination of department, UTC year and parameter type, and for all of their
    sums up to the grand total, from one pass over the results.

    `level` tells which columns a row sums over: 4 for the department, 2 for the year and 1 for the
    type, added up; those columns are null.  samples and communes are estimated by sketches that are
    built for the finest groups and merged for the others, with a standard error of 1.6%.
    """
    keys = ["code_departement", "year", "code_type_parametre"]
    finest = df.groupBy(strip_text(keys[0]).alias(keys[0]), utc_year("date_prelevement").alias("year"),
                        strip_text(keys[2]).alias(keys[2])).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_finite("resultat_numerique")).alias("finite"),
        F.hll_sketch_agg("code_prelevement", 12).alias("s"),
        F.hll_sketch_agg("code_commune", 12).alias("c"))
    return finest.cube(*keys).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("results"),
        F.sum("finite").alias("numeric_results"),
        F.hll_sketch_estimate(F.hll_union_agg("s")).alias("samples"),
        F.hll_sketch_estimate(F.hll_union_agg("c")).alias("communes"))


def nonconformity_episodes(df: DataFrame) -> DataFrame:
    """Each commune's periods of non-conforming water.

    A day is bad when any result of the commune carries flag N in the bacteriological or the
    physico-chemical limit check, and good when there is none but some C; other days say nothing.
    An episode is a run of bad days without a good day between them; recovered_on is the first
    good day after it.  Rows are reduced to one per commune and day before they are put in order.
    """
    bact, pc = (F.coalesce(F.upper(strip_text(c)), F.lit("")) for c in FLAGS[:2])
    days = (df.select(blank_to_null("code_commune").alias("code_commune"),
                      utc_date("date_prelevement").alias("day"), bact.alias("b"), pc.alias("p"))
            .where(F.col("code_commune").isNotNull() & F.col("day").isNotNull())
            .groupBy("code_commune", "day")
            .agg(F.bool_or(F.col("b") == "N").alias("bact"), F.bool_or(F.col("p") == "N").alias("pc"),
                 F.bool_or((F.col("b") == "C") | (F.col("p") == "C")).alias("c"))
            .withColumn("bad", F.col("bact") | F.col("pc")).where("bad OR c"))
    by_day = Window.partitionBy("code_commune").orderBy("day")
    # bad days with the same number of good days before them belong together
    return (days.withColumn("good_before", F.count_if(~F.col("bad")).over(
                by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("code_commune", "good_before")
            .agg(F.min(F.when(~F.col("bad"), F.col("day"))).alias("good_day"),
                 F.min(F.when(F.col("bad"), F.col("day"))).alias("first_day"),
                 F.max(F.when(F.col("bad"), F.col("day"))).alias("last_day"),
                 F.count_if("bad").alias("bad_days"), F.bool_or("bact").alias("bact"),
                 F.bool_or("pc").alias("pc"))
            .withColumn("recovered_on", F.lead("good_day").over(
                Window.partitionBy("code_commune").orderBy("good_before")))
            .where("bad_days > 0").drop("good_before", "good_day"))


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
_STRIP = r"'^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$'"
_UTC_DAY = "(date_prelevement AT TIME ZONE 'UTC')::DATE"
_FINITE = "(resultat_numerique IS NOT NULL AND isfinite(resultat_numerique))"

MONTHLY_PARAMETER_STATS_SQL = f"""
SELECT code_parametre, date_trunc('month', {_UTC_DAY})::DATE AS month,
       count(*)::BIGINT AS results, count_if({_FINITE})::BIGINT AS n_numeric,
       avg(resultat_numerique) FILTER (WHERE {_FINITE}) AS mean_value,
       min(resultat_numerique) FILTER (WHERE {_FINITE}) AS min_value,
       max(resultat_numerique) FILTER (WHERE {_FINITE}) AS max_value
FROM water_results WHERE date_prelevement IS NOT NULL
GROUP BY ALL
"""

LATEST_RESULT_PER_SCOPE_SQL = f"""
WITH r AS (
  SELECT regexp_replace(code_commune, {_STRIP}, '', 'g') AS cc, *,
         row_number() OVER (PARTITION BY regexp_replace(code_commune, {_STRIP}, '', 'g'),
           code_parametre ORDER BY date_prelevement DESC, reference_analyse DESC NULLS LAST,
           resultat_numerique DESC NULLS LAST, resultat_alphanumerique DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY regexp_replace(code_commune, {_STRIP}, '', 'g'),
           code_parametre) AS n
  FROM water_results WHERE date_prelevement IS NOT NULL
)
SELECT cc AS code_commune, code_parametre, date_prelevement AS last_sample, resultat_numerique,
       resultat_alphanumerique, n::BIGINT AS n_results
FROM r WHERE rn = 1
"""

SAMPLE_GAPS_SQL = f"""
WITH d AS (
  SELECT DISTINCT regexp_replace(code_commune, {_STRIP}, '', 'g') AS code_commune,
         code_parametre, {_UTC_DAY} AS day
  FROM water_results WHERE date_prelevement IS NOT NULL
), g AS (
  SELECT *, day - lag(day) OVER (PARTITION BY code_commune, code_parametre ORDER BY day) AS gap
  FROM d
)
SELECT code_commune, code_parametre, count(*)::BIGINT AS sample_days, min(day) AS first_day,
       max(day) AS last_day, max(gap)::INTEGER AS max_gap_days,
       CASE WHEN count(*) > 1 THEN (max(day) - min(day)) / (count(*) - 1) END::DOUBLE
         AS mean_gap_days
FROM g GROUP BY code_commune, code_parametre
"""

RESULTS_BY_OPERATOR_SQL = f"""
SELECT regexp_replace(nom_distributeur, {_STRIP}, '', 'g') AS nom_distributeur,
       count(*)::BIGINT AS results, count(DISTINCT code_prelevement)::BIGINT AS samples,
       count(DISTINCT regexp_replace(code_commune, {_STRIP}, '', 'g'))::BIGINT AS communes,
       count(DISTINCT code_parametre)::BIGINT AS parametres,
       min(date_prelevement) AS first_sample, max(date_prelevement) AS last_sample
FROM water_results GROUP BY 1
"""

RESULTS_BY_DEPARTMENT_SQL = f"""
SELECT regexp_replace(code_departement, {_STRIP}, '', 'g') AS code_departement,
       year({_UTC_DAY})::INTEGER AS year, count(*)::BIGINT AS results,
       count(DISTINCT code_prelevement)::BIGINT AS samples,
       count(DISTINCT regexp_replace(code_commune, {_STRIP}, '', 'g'))::BIGINT AS communes
FROM water_results GROUP BY 1, 2
"""

CONFORMITY_BREAKDOWN_SQL = f"""
WITH u AS (
  SELECT regexp_replace(code_commune, {_STRIP}, '', 'g') AS code_commune, code_prelevement,
         unnest([
           {{'flag': 'conformite_limites_bact_prelevement',
             'value': conformite_limites_bact_prelevement}},
           {{'flag': 'conformite_limites_pc_prelevement',
             'value': conformite_limites_pc_prelevement}},
           {{'flag': 'conformite_references_bact_prelevement',
             'value': conformite_references_bact_prelevement}},
           {{'flag': 'conformite_references_pc_prelevement',
             'value': conformite_references_pc_prelevement}}]) AS p
  FROM water_results
)
SELECT code_commune, p.flag AS flag, p.value AS value,
       count(DISTINCT code_prelevement)::BIGINT AS samples, count(*)::BIGINT AS results
FROM u GROUP BY 1, 2, 3
"""

COMMUNE_PARAMETER_COVERAGE_SQL = f"""
WITH w AS (
  SELECT regexp_replace(code_commune, {_STRIP}, '', 'g') AS code_commune,
         count(DISTINCT code_parametre) AS parametres, count(*) AS results,
         max(date_prelevement) AS last_sample
  FROM water_results GROUP BY 1
)
SELECT c.code_commune, c.nom_commune, coalesce(w.parametres, 0)::BIGINT AS parametres,
       coalesce(w.results, 0)::BIGINT AS results, w.last_sample
FROM communes c LEFT JOIN w ON w.code_commune = c.code_commune
"""

TOP_COMMUNES_SQL = f"""
WITH s AS (
  SELECT regexp_replace(code_commune, {_STRIP}, '', 'g') AS code_commune,
         count(DISTINCT code_prelevement)::BIGINT AS samples
  FROM water_results WHERE code_commune IS NOT NULL AND code_prelevement IS NOT NULL
  GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY samples DESC, code_commune))::INTEGER AS rank, code_commune,
       samples
FROM s ORDER BY samples DESC, code_commune LIMIT 10
"""

TREND_SLOPE_SQL = f"""
WITH d AS (
  SELECT regexp_replace(code_commune, {_STRIP}, '', 'g') AS code_commune, code_parametre,
         epoch_us(date_prelevement) / (365.25 * 86400 * 1e6) AS t, resultat_numerique AS v
  FROM water_results
  WHERE date_prelevement IS NOT NULL AND code_parametre IS NOT NULL AND {_FINITE}
)
SELECT code_commune, code_parametre, count(*)::BIGINT AS n,
       CASE WHEN var_pop(t) > 0 THEN regr_slope(v, t) END AS slope_per_year, avg(v) AS mean_value
FROM d GROUP BY 1, 2 HAVING count(*) >= 10
"""

NONCONFORMITY_EPISODES_SQL = f"""
WITH r AS (
  SELECT nullif(regexp_replace(code_commune, {_STRIP}, '', 'g'), '') AS code_commune,
         {_UTC_DAY} AS day,
         coalesce(upper(regexp_replace(conformite_limites_bact_prelevement, {_STRIP}, '', 'g')), '') AS b,
         coalesce(upper(regexp_replace(conformite_limites_pc_prelevement, {_STRIP}, '', 'g')), '') AS p
  FROM water_results
), d AS (
  SELECT code_commune, day, bool_or(b = 'N') AS bact, bool_or(p = 'N') AS pc,
         bool_or(b = 'C' OR p = 'C') AS c
  FROM r WHERE code_commune IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), good AS (SELECT code_commune, day FROM d WHERE c AND NOT (bact OR pc)),
bad AS (
  SELECT d.*, (SELECT min(good.day) FROM good
               WHERE good.code_commune = d.code_commune AND good.day > d.day) AS recovered_on
  FROM d WHERE bact OR pc
)
SELECT code_commune, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS bad_days,
       bool_or(bact) AS bact, bool_or(pc) AS pc, recovered_on
FROM bad GROUP BY code_commune, recovered_on
"""
