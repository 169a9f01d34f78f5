"""Change handling between the stored table and later extraction batches.

Key: (reference_analyse, code_parametre), exact text.  Update rows with a null key part are
ignored (and can be set aside with `quarantine_null_keys`).  The winning update of a key is the
row with the latest extracted_at, then larger batch_no, then larger resultat_numerique (null
lowest), then larger resultat_alphanumerique; it is found with a max over a struct, an
aggregation that combines on the map side.  Keys with a single update need no comparison, and stored
rows without an update stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawflow.operators.marks import split, split_repeated
from rawflow.schema import STORED_NAMES

KEY = ["reference_analyse", "code_parametre"]
ORDER = ["extracted_at", "batch_no", "resultat_numerique", "resultat_alphanumerique"]


def _has_key(key: list[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def quarantine_null_keys(updates: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Update rows that cannot be applied because a key part is null."""
    return updates.where(~_has_key(key or KEY))


def winning_updates(updates: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key of `updates`: its winning update, with all its columns."""
    key = key or KEY
    rest = [c for c in updates.columns if c not in key and c not in ORDER]
    best = F.max(F.struct(*[F.col(c) for c in ORDER + rest]))
    repeated, single = split_repeated(updates.where(_has_key(key)), key)
    return single.union(repeated.groupBy(*key).agg(best.alias("_w"))
                        .select(*key, *[F.col("_w")[c].alias(c) for c in ORDER + rest])
                        .select(*updates.columns))


def merge_updates(stored: DataFrame, updates: DataFrame, key: list[str] | None = None
                  ) -> DataFrame:
    """Upsert: each updated key's winning row replaces all its stored rows; other stored rows,
    including those with a null key part, stay as they are.  Idempotent."""
    key = key or KEY
    unmoved, moved = merge_parts(stored, updates, key)
    return unmoved.union(moved)


def merge_parts(stored: DataFrame, updates: DataFrame, key: list[str] | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """The merged rows in two parts: stored rows that are read, filtered and passed on in place, and
    the rest, which had to be compared with other rows."""
    key = key or KEY
    value, updated = F.xxhash64(*key), updates.where(_has_key(key)).select(*key)
    met, others = split(stored, value, updated.select(value.alias("_hash")))
    kept = met.join(updated, key, "left_anti").select(*stored.columns)
    return others, kept.union(winning_updates(updates, key).select(*stored.columns))


def new_results(stored: DataFrame, updates: DataFrame, key: list[str] | None = None
                ) -> DataFrame:
    """Winning update rows whose key is not stored yet (32 columns)."""
    key = key or KEY
    win = winning_updates(updates, key).select(*stored.columns)
    return win.join(stored.where(_has_key(key)).select(*key), key, "left_anti")


def snapshot_diff(stored: DataFrame, updates: DataFrame, key: list[str] | None = None
                  ) -> DataFrame:
    """Each update key as `added`, `changed` or `unchanged` against the stored table.

    A key is unchanged when some stored row equals its winning update on every column.  Stored rows
    are joined with the one winner of their key and compared there.
    """
    key = key or KEY
    others = [c for c in STORED_NAMES if c not in key]
    row = F.struct(*others)
    win = winning_updates(updates, key).select(*key, row.alias("_new"))
    old = stored.where(_has_key(key)).select(*key, row.alias("_old"))
    return (win.join(old, key, "left").groupBy(*key)
            .agg(F.count("_old").alias("stored_rows"),
                 F.bool_or(F.col("_old").eqNullSafe(F.col("_new"))).alias("_same"))
            .select(*key, F.when(F.col("stored_rows") == 0, "added").when(F.col("_same"), "unchanged")
                    .otherwise("changed").alias("status"), "stored_rows"))


VALUE_COLUMNS = ["resultat_numerique", "resultat_alphanumerique",
                 "conformite_limites_pc_prelevement"]


def result_history(updates: DataFrame, key: list[str] | None = None,
                   values: list[str] | None = None) -> DataFrame:
    """Versions of each key's values across batches, with validity intervals.

    Exact repeats are collapsed first (they are adjacent in the version order), so a key's
    window holds only its distinct (extracted_at, batch_no, values) rows.
    """
    key = key or KEY
    values = values or VALUE_COLUMNS
    rows = updates.where(_has_key(key)).select(*key, "extracted_at", "batch_no", *values).distinct()
    order = [F.col("extracted_at"), F.col("batch_no"),
             F.col("resultat_numerique").asc_nulls_first()]
    order += [F.col(v).asc_nulls_first() for v in values if v != "resultat_numerique"]
    w = Window.partitionBy(*key).orderBy(*order)
    same = None
    for v in values:
        e = F.col(v).eqNullSafe(F.lag(v).over(w))
        same = e if same is None else same & e
    first = F.lag(F.lit(1)).over(w).isNull()
    starts = rows.withColumn("_start", first | ~same).where("_start")
    w2 = Window.partitionBy(*key).orderBy(*order)
    return starts.select(
        *key,
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(w2).alias("valid_to"),
        *values,
    ).select(*key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
             *values)


def late_arrivals_report(updates: DataFrame, lateness_days: int = 365) -> DataFrame:
    """Per batch: rows, rows sampled more than `lateness_days` before extraction, null dates and
    the oldest sample."""
    micros = lateness_days * 86400 * 1_000_000
    limit = F.timestamp_micros(F.unix_micros("extracted_at") - F.lit(micros))
    d = F.col("date_prelevement")
    return updates.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d.isNotNull() & (d < limit)).alias("late_rows"),
        F.count_if(d.isNull()).alias("null_dates"),
        F.min(d).alias("oldest_sample"),
    )


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
_COLUMNS = ", ".join(STORED_NAMES)
# ties beyond the documented order go to the greatest remaining columns, in stored order
_REST = ", ".join(f"{c} DESC NULLS LAST" for c in STORED_NAMES
                  if c not in KEY and c not in ("resultat_numerique", "resultat_alphanumerique"))
_WINNERS = f"""
winners AS (
  SELECT {_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY reference_analyse, code_parametre
      ORDER BY extracted_at DESC, batch_no DESC, resultat_numerique DESC NULLS LAST,
               resultat_alphanumerique DESC NULLS LAST, {_REST}) AS rn
    FROM result_updates
    WHERE reference_analyse IS NOT NULL AND code_parametre IS NOT NULL)
  WHERE rn = 1
)"""

MERGE_RESULT_UPDATES_SQL = f"""
WITH {_WINNERS}
SELECT {_COLUMNS} FROM water_results s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.reference_analyse = s.reference_analyse
                  AND w.code_parametre = s.code_parametre)
UNION ALL
SELECT * FROM winners
"""

APPEND_NEW_RESULTS_SQL = f"""
WITH {_WINNERS}
SELECT {_COLUMNS} FROM water_results
UNION ALL
SELECT * FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM water_results s WHERE w.reference_analyse = s.reference_analyse
                  AND w.code_parametre = s.code_parametre)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_WINNERS},
counts AS (
  SELECT reference_analyse, code_parametre, count(*) AS n FROM water_results
  WHERE reference_analyse IS NOT NULL AND code_parametre IS NOT NULL GROUP BY 1, 2
),
same AS (
  SELECT DISTINCT w.reference_analyse, w.code_parametre FROM winners w JOIN water_results s
  ON {" AND ".join(f"w.{c} IS NOT DISTINCT FROM s.{c}" for c in STORED_NAMES)}
)
SELECT w.reference_analyse, w.code_parametre,
       CASE WHEN c.n IS NULL THEN 'added'
            WHEN x.reference_analyse IS NOT NULL THEN 'unchanged' ELSE 'changed' END AS status,
       coalesce(c.n, 0)::BIGINT AS stored_rows
FROM winners w
LEFT JOIN counts c USING (reference_analyse, code_parametre)
LEFT JOIN same x USING (reference_analyse, code_parametre)
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT batch_no, count(*)::BIGINT AS rows,
       count_if(date_prelevement IS NOT NULL
                AND epoch_us(date_prelevement)
                    < epoch_us(extracted_at) - 31536000000000::BIGINT)::BIGINT AS late_rows,
       count_if(date_prelevement IS NULL)::BIGINT AS null_dates,
       min(date_prelevement) AS oldest_sample
FROM result_updates GROUP BY batch_no
"""

RESULT_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT reference_analyse, code_parametre, extracted_at, batch_no, resultat_numerique,
         resultat_alphanumerique, conformite_limites_pc_prelevement
  FROM result_updates WHERE reference_analyse IS NOT NULL AND code_parametre IS NOT NULL
), o AS (
  SELECT *, lag(row(resultat_numerique, resultat_alphanumerique,
                    conformite_limites_pc_prelevement)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM r
  WINDOW w AS (PARTITION BY reference_analyse, code_parametre ORDER BY extracted_at, batch_no,
               resultat_numerique NULLS FIRST, resultat_alphanumerique NULLS FIRST,
               conformite_limites_pc_prelevement NULLS FIRST)
), s AS (
  SELECT * FROM o
  WHERE rn = 1 OR prev IS DISTINCT FROM row(resultat_numerique, resultat_alphanumerique,
                                            conformite_limites_pc_prelevement)
)
SELECT reference_analyse, code_parametre, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY reference_analyse, code_parametre
                                ORDER BY rn) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY reference_analyse, code_parametre
                                ORDER BY rn) IS NULL AS is_current,
       resultat_numerique, resultat_alphanumerique, conformite_limites_pc_prelevement
FROM s
"""
