"""Raw JSON records: decoding to the stored schema, and profiles of the untyped records.

Records arrive as VARIANT values (see `rawflow.sources.landed.record_variants`).  Decoding keeps
text exactly, reads zoneless dates as UTC, accepts numeric text for the numeric result and keeps
the networks nested.  A record is *bad* when its date is junk, its `reseaux` is present but not
an array of objects, or its numeric result is neither a number, numeric text nor null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawflow.functions.jsonkind import json_kind
from rawflow.functions.long_numbers import unmark_long_numbers, unmarked_value
from rawflow.functions.timestamps import date_form, parse_utc_timestamp
from rawflow.schema import NETWORKS_TYPE, STORED_COLUMNS, STORED_NAMES

_NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_NETWORKS_DDL = NETWORKS_TYPE.simpleString()


def field(rec: str | Column, name: str, type_: str = "variant") -> Column:
    """A top-level member of a record variant (SQL null when absent)."""
    r = F.col(rec) if isinstance(rec, str) else rec
    return F.try_variant_get(r, f"$.{name}", type_)


def _field_kind(rec: Column, name: str) -> Column:
    return F.coalesce(json_kind(field(rec, name)), F.lit("absent"))


def bad_reason(rec: str | Column) -> Column:
    """`bad_date`, `bad_reseaux`, `bad_number` (first that applies) or null for a good record."""
    r = F.col(rec) if isinstance(rec, str) else rec
    date_text = field(r, "date_prelevement", "string")
    date_bad = (date_text.isNotNull() & (date_text != F.lit(""))
                & parse_utc_timestamp(date_text).isNull())
    rk = _field_kind(r, "reseaux")
    elems = field(r, "reseaux", "array<variant>")
    nets_bad = ~rk.isin("absent", "null") & (
        (rk != F.lit("array")) | F.exists(elems, lambda e: F.coalesce(json_kind(e), F.lit("null"))
                                          != F.lit("object")))
    nk = _field_kind(r, "resultat_numerique")
    num_text = field(r, "resultat_numerique", "string")
    num_bad = ~nk.isin("absent", "null", "number") & ~(
        (nk == F.lit("string")) & num_text.rlike(_NUMERIC_TEXT))
    return (F.when(date_bad, F.lit("bad_date"))
            .when(nets_bad, F.lit("bad_reseaux"))
            .when(num_bad, F.lit("bad_number")))


def decoded_columns(rec: str | Column) -> list[Column]:
    """The 32 stored columns, in stored order, decoded from a record variant."""
    r = F.col(rec) if isinstance(rec, str) else rec
    out = []
    for name, dtype in STORED_COLUMNS:
        if name == "date_prelevement":
            c = parse_utc_timestamp(field(r, name, "string"))
        elif name == "resultat_numerique":
            nk = _field_kind(r, name)
            c = (F.when(nk == F.lit("number"), field(r, name, "double"))
                 .when(nk == F.lit("string"),
                       F.trim(field(r, name, "string")).try_cast("double")))
        elif name == "reseaux":
            c = field(r, name, _NETWORKS_DDL)
        else:
            c = field(r, name, "string")
        out.append(c.cast(dtype).alias(name))
    return out


def decode_records(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every record of `recs` (column `rec`), adding `reason` for bad ones."""
    keep = keep or []
    return recs.select(*keep, bad_reason("rec").alias("reason"), *decoded_columns("rec"))


def build_raw(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Good records as rows of the stored schema: absent keys null, dates parsed, networks kept
    nested.  Bad records are left out (see `quarantine`)."""
    keep = keep or []
    return decode_records(recs, keep).where(F.col("reason").isNull()).select(*keep, *STORED_NAMES)


def quarantine(recs: DataFrame, keep: list[str]) -> DataFrame:
    """Bad records with their reason and compact JSON text.  Numbers keep every digit where the
    records were parsed from text with marked long numbers."""
    read = recs.withColumn("value", unmarked_value("rec"))
    return (read.select(*keep, bad_reason("value").alias("reason"), "rec")
            .where(F.col("reason").isNotNull())
            .select(*keep, "reason", unmark_long_numbers(F.to_json("rec")).alias("record")))


def parse_dates_report(recs: DataFrame) -> DataFrame:
    """Per record: the date text, the parsed instant and whether the text was acceptable."""
    t = field("rec", "date_prelevement", "string")
    parsed = parse_utc_timestamp(t)
    return recs.select(
        "page_id", "pos", t.alias("date_text"), parsed.alias("parsed"),
        (t.isNull() | (t == F.lit("")) | parsed.isNotNull()).alias("ok"))


def _members(recs: DataFrame) -> DataFrame:
    return recs.select(F.explode(F.try_variant_get("rec", "$", "map<string,variant>"))
                       .alias("field", "value"))


def infer_fields(recs: DataFrame) -> DataFrame:
    """Columns as the union of record keys, with presence counts and the kind of their values.

    Values are counted by field and kind first, since comparing texts over all of them would sort them.
    """
    m = (_members(recs).groupBy("field", json_kind(F.col("value")).alias("kind"))
         .agg(F.count(F.lit(1)).alias("n")))
    nn = F.col("kind") != F.lit("null")
    g = m.groupBy("field").agg(
        F.sum("n").alias("records_with"),
        F.coalesce(F.sum(F.when(nn, F.col("n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.min(F.when(nn, F.col("kind"))).alias("_lo"),
        F.max(F.when(nn, F.col("kind"))).alias("_hi"),
    )
    kind = (F.when(F.col("_lo").isNull(), F.lit("null"))
            .when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
            .otherwise(F.lit("mixed")))
    return g.select("field", "records_with", "non_null", kind.alias("kind"))


def value_type_counts(recs: DataFrame, name: str = "reseaux") -> DataFrame:
    """Records by runtime kind of one field (`absent` when the key is missing), most first."""
    return (recs.select(_field_kind(F.col("rec"), name).alias("kind"))
            .groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("kind")))


def timestamp_format_profile(recs: DataFrame, name: str = "date_prelevement") -> DataFrame:
    """Records by written form of their date text."""
    k = _field_kind(F.col("rec"), name)
    form = (F.when(k == F.lit("absent"), F.lit("absent"))
            .when(k == F.lit("null"), F.lit("null"))
            .otherwise(date_form(field("rec", name, "string"))))
    return recs.select(form.alias("form")).groupBy("form").agg(F.count(F.lit(1)).alias("n"))


def schema_drift_report(recs: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Per field that is expected or occurs as a key: records with and without it."""
    expected = expected or STORED_NAMES
    spark = recs.sparkSession
    per_key = _members(recs).groupBy("field").agg(F.count(F.lit(1)).alias("records_with"))
    # one extra group, keyed by null, counts every record
    total = recs.groupBy().agg(F.count(F.lit(1)).alias("records_with")).select(
        F.lit(None).cast("string").alias("field"), "records_with")
    exp = spark.createDataFrame([(n,) for n in expected], "field string").withColumn(
        "expected", F.lit(True))
    # the null-keyed row of `counts` matches nothing and carries the record total
    counts = per_key.unionByName(total)
    w = Window.partitionBy()
    j = counts.join(exp, "field", "full")
    total_all = F.max(F.when(F.col("field").isNull(), F.col("records_with"))).over(w)
    j = j.withColumn("_total", total_all).where(F.col("field").isNotNull())
    return j.select(
        "field",
        F.coalesce("expected", F.lit(False)).alias("expected"),
        F.coalesce("records_with", F.lit(0)).cast("bigint").alias("records_with"),
        (F.coalesce("_total", F.lit(0)) - F.coalesce("records_with", F.lit(0)))
        .cast("bigint").alias("records_without"),
    )


def nested_list_check(recs: DataFrame, name: str = "reseaux") -> DataFrame:
    """On untyped records: how many have a `reseaux` that is absent, null or not an array."""
    not_list = _field_kind(F.col("rec"), name) != F.lit("array")
    return recs.groupBy().agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(not_list).alias("not_list"),
    ).select("records", "not_list", (F.col("not_list") == 0).alias("passed"))
