"""What was in force, came before or changed at a point in time, per commune."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawflow.functions.columns import blank_to_null, is_finite, strip_text, utc_date
from rawflow.operators.analytics import (_FINITE, _STRIP, _UTC_DAY, NONCONFORMITY_EPISODES_SQL,
                                         nonconformity_episodes)

DAY = 86_400_000_000  # microseconds
LEAST_PART = 10  # days before and after a shift


def latest_before(points: DataFrame, events: DataFrame, key: str, span: int,
                  same: bool = False) -> DataFrame:
    """For each distinct point (`key`, `at`) the latest event (`key`, `at`, `value`) before it, as
    the struct `found` of `at` and `value`; with `same` also one at the same moment.

    `at` is a whole number of any unit.  Of several events at one moment the greatest value counts.
    Time is cut into blocks of `span` units, and only each block's last event is carried on to later
    ones, so a key with very many points is spread over many tasks.
    """
    kind = events.schema["value"].dataType
    line = (points.select(key, "at", F.lit(None).cast(kind).alias("value"))
            .union(events.select(key, "at", "value"))
            .groupBy(key, "at").agg(F.max("value").alias("value"))
            .withColumn("block", F.floor(F.col("at") / span))
            .withColumn("event", F.when(F.col("value").isNotNull(), F.struct("at", "value"))))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy(key, "block").agg(F.max("event").alias("last")).select(
        key, "block", F.last("last", True).over(earlier).alias("carried"))
    inside = Window.partitionBy(key, "block").orderBy("at").rowsBetween(
        Window.unboundedPreceding, 0 if same else -1)
    return line.withColumn("inside", F.last("event", True).over(inside)).join(
        carried, [key, "block"]).select(key, "at", F.coalesce("inside", "carried").alias("found"))


def previous_bacteriology(df: DataFrame) -> DataFrame:
    """Each result beside its commune's latest earlier bacteriological verdict (`C` or `N`, and `N`
    if samples of one moment disagree) and the age of that verdict in whole days."""
    flag = F.upper(strip_text("conformite_limites_bact_prelevement"))
    rows = df.select("reference_analyse", "code_parametre", "date_prelevement", "resultat_numerique",
                     blank_to_null("code_commune").alias("code_commune"), flag.alias("value"),
                     F.unix_micros("date_prelevement").alias("at"))
    known = rows.where("code_commune IS NOT NULL AND at IS NOT NULL")
    found = latest_before(known, known.where("value IN ('C', 'N')"), "code_commune", 90 * DAY)
    return rows.drop("value").join(found, ["code_commune", "at"], "left").select(
        "reference_analyse", "code_parametre", "date_prelevement", "resultat_numerique",
        "code_commune", F.timestamp_micros("found.at").alias("previous_at"),
        F.col("found.value").alias("previous_verdict"),
        F.floor((F.col("at") - F.col("found.at")) / DAY).alias("age_days"))


def results_in_episodes(df: DataFrame) -> DataFrame:
    """The results whose samples were taken while their commune's water did not conform, with the
    first day of that period and the number of the day in it."""
    rows = df.select(blank_to_null("code_commune").alias("code_commune"),
                     F.unix_date(utc_date("date_prelevement")).alias("at"), "code_prelevement",
                     "reference_analyse", "code_parametre", "date_prelevement", "resultat_numerique",
                     "resultat_alphanumerique").where("code_commune IS NOT NULL AND at IS NOT NULL")
    # episodes of one commune never overlap, so only the latest to begin can be in force
    episodes = nonconformity_episodes(df).select(
        "code_commune", F.unix_date("first_day").alias("at"), F.struct("recovered_on").alias("value"))
    days = latest_before(rows, episodes, "code_commune", 365, same=True).where(
        "found IS NOT NULL AND (found.value.recovered_on IS NULL "
        "OR at < unix_date(found.value.recovered_on))")
    return rows.join(days, ["code_commune", "at"]).select(
        "code_commune", F.date_from_unix_date("found.at").alias("first_day"),
        (F.col("at") - F.col("found.at") + 1).cast("int").alias("day_no"), *rows.columns[2:])


def level_shifts(df: DataFrame, least_part: int = LEAST_PART) -> DataFrame:
    """For each commune and parameter the day from which on the measured level differs most clearly
    from before: the split of the daily means in two parts with the least squared error.

    A series has at most one value a day, so ordering one is cheap however many results it has.
    """
    series = ["code_commune", "code_parametre"]
    days = (df.where(is_finite("resultat_numerique"))
            .select(blank_to_null("code_commune").alias("code_commune"), "code_parametre",
                    utc_date("date_prelevement").alias("day"), "resultat_numerique").dropna()
            .groupBy(*series, "day").agg(F.avg("resultat_numerique").alias("level")))
    whole = Window.partitionBy(*series)
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # sums of differences from the series' mean, which lose no digits when the level is high
    apart = F.col("level") - F.col("mean")
    splits = (days.withColumns({"days": F.count("*").over(whole), "mean": F.avg("level").over(whole),
                                "low": F.min("level").over(whole), "high": F.max("level").over(whole)})
              .where((F.col("days") >= 2 * least_part)
                     & (F.col("high") - F.col("low") > 1e-9 * F.greatest(F.abs("high"), F.abs("low"))))
              .withColumns({"k": F.count("*").over(before), "sum": F.sum(apart).over(before),
                            "unsplit": F.sum(apart * apart).over(whole)})
              .where(F.col("k").between(least_part, F.col("days") - least_part)))
    rest = F.col("days") - F.col("k")
    error = F.col("unsplit") - F.col("sum") * F.col("sum") * F.col("days") / (F.col("k") * rest)
    best = splits.withColumn("error", error).withColumn("least", F.min("error").over(whole)).where(
        F.col("error") <= F.col("least") + 1e-9 * F.abs("least") + 1e-13 * F.col("unsplit"))
    found = best.groupBy(*series).agg(F.min(F.struct(
        "day", "days", "k", "sum", "mean", "error", "unsplit")).alias("s")).select(*series, "s.*")
    return found.select(
        *series, "days", F.col("day").alias("shift_day"),
        (F.col("mean") + F.col("sum") / F.col("k")).alias("mean_before"),
        (F.col("mean") - F.col("sum") / rest).alias("mean_after"),
        (1 - F.col("error") / F.col("unsplit")).alias("explained"))


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
_COMMUNE = f"nullif(regexp_replace(code_commune, {_STRIP}, '', 'g'), '')"
_VERDICT = f"upper(regexp_replace(conformite_limites_bact_prelevement, {_STRIP}, '', 'g'))"

PREVIOUS_BACTERIOLOGY_SQL = f"""
WITH r AS (SELECT *, {_COMMUNE} AS c, {_VERDICT} AS v FROM water_results),
verdicts AS (
  SELECT c, date_prelevement AS at, max(v) AS v FROM r
  WHERE c IS NOT NULL AND date_prelevement IS NOT NULL AND v IN ('C', 'N') GROUP BY ALL
)
SELECT reference_analyse, code_parametre, date_prelevement, resultat_numerique,
       r.c AS code_commune, verdicts.at AS previous_at, verdicts.v AS previous_verdict,
       (epoch_us(date_prelevement) - epoch_us(verdicts.at)) // 86400000000 AS age_days
FROM r ASOF LEFT JOIN verdicts ON r.c = verdicts.c AND r.date_prelevement > verdicts.at
"""

RESULTS_IN_EPISODES_SQL = f"""
WITH e AS ({NONCONFORMITY_EPISODES_SQL}),
r AS (SELECT *, {_COMMUNE} AS c, {_UTC_DAY} AS day FROM water_results)
SELECT r.c AS code_commune, first_day, (day - first_day + 1)::INTEGER AS day_no, code_prelevement,
       reference_analyse, code_parametre, date_prelevement, resultat_numerique,
       resultat_alphanumerique
FROM r JOIN e ON r.c = e.code_commune AND day >= first_day
  AND (recovered_on IS NULL OR day < recovered_on)
"""

LEVEL_SHIFTS_SQL = f"""
WITH series AS (
  SELECT {_COMMUNE} AS code_commune, code_parametre, {_UTC_DAY} AS day,
         avg(resultat_numerique) AS level
  FROM water_results
  WHERE {_FINITE} AND {_COMMUNE} IS NOT NULL AND code_parametre IS NOT NULL
    AND date_prelevement IS NOT NULL
  GROUP BY ALL
), splits AS (
  SELECT code_commune, code_parametre, day, count(*) OVER a AS days, count(*) OVER b AS k,
         avg(level) OVER b AS mean_before, avg(level) OVER f AS mean_after,
         var_pop(level) OVER b * count(*) OVER b + var_pop(level) OVER f * count(*) OVER f AS error,
         var_pop(level) OVER a * count(*) OVER a AS unsplit, min(level) OVER a AS low,
         max(level) OVER a AS high
  FROM series
  WINDOW a AS (PARTITION BY code_commune, code_parametre),
    b AS (PARTITION BY code_commune, code_parametre ORDER BY day
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    f AS (PARTITION BY code_commune, code_parametre ORDER BY day
          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), fit AS (
  SELECT *, min(error) OVER (PARTITION BY code_commune, code_parametre) AS least FROM splits
  WHERE k >= 10 AND days - k >= 10 AND high - low > 1e-9 * greatest(abs(high), abs(low))
)
SELECT code_commune, code_parametre, days, day AS shift_day, mean_before, mean_after,
       1 - error / unsplit AS explained
FROM fit WHERE error <= least * (1 + 1e-9) + 1e-13 * unsplit
QUALIFY row_number() OVER (PARTITION BY code_commune, code_parametre ORDER BY day) = 1
"""
