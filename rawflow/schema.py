"""Schemas of the stored results table and of the landed page envelope, and schema conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NETWORK_TYPE = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("debit", T.StringType()),
    ]
)
NETWORKS_TYPE = T.ArrayType(NETWORK_TYPE)

# The 32 stored columns in stored order.  All are nullable strings except the numeric result,
# the sampling instant and the nested list of distribution networks.
STORED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("code_departement", T.StringType()),
    ("nom_departement", T.StringType()),
    ("code_prelevement", T.StringType()),
    ("code_parametre", T.StringType()),
    ("code_parametre_se", T.StringType()),
    ("code_parametre_cas", T.StringType()),
    ("libelle_parametre", T.StringType()),
    ("libelle_parametre_maj", T.StringType()),
    ("libelle_parametre_web", T.StringType()),
    ("code_type_parametre", T.StringType()),
    ("code_lieu_analyse", T.StringType()),
    ("resultat_alphanumerique", T.StringType()),
    ("resultat_numerique", T.DoubleType()),
    ("libelle_unite", T.StringType()),
    ("code_unite", T.StringType()),
    ("limite_qualite_parametre", T.StringType()),
    ("reference_qualite_parametre", T.StringType()),
    ("code_commune", T.StringType()),
    ("nom_commune", T.StringType()),
    ("nom_uge", T.StringType()),
    ("nom_distributeur", T.StringType()),
    ("nom_moa", T.StringType()),
    ("date_prelevement", T.TimestampType()),
    ("conclusion_conformite_prelevement", T.StringType()),
    ("conformite_limites_bact_prelevement", T.StringType()),
    ("conformite_limites_pc_prelevement", T.StringType()),
    ("conformite_references_bact_prelevement", T.StringType()),
    ("conformite_references_pc_prelevement", T.StringType()),
    ("reference_analyse", T.StringType()),
    ("code_installation_amont", T.StringType()),
    ("nom_installation_amont", T.StringType()),
    ("reseaux", NETWORKS_TYPE),
]

STORED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STORED_COLUMNS])
STORED_NAMES: list[str] = [n for n, _ in STORED_COLUMNS]
STRING_NAMES: list[str] = [n for n, t in STORED_COLUMNS if isinstance(t, T.StringType)]

# Extraction batches carry the stored columns plus their batch number and extraction instant.
BATCH_COLUMNS: list[tuple[str, T.DataType]] = [
    ("batch_no", T.IntegerType()),
    ("extracted_at", T.TimestampType()),
]
BATCH_SCHEMA = T.StructType(
    list(STORED_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in BATCH_COLUMNS]
)

# Landed HTTP responses, one per request.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("scope_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Requested extraction scopes.
SCOPES_SCHEMA = T.StructType(
    [
        T.StructField("scope_id", T.LongType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("code_parametre", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when a frame cannot be conformed to a target schema."""


def _is_safe_cast(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(target, T.DoubleType):
        return isinstance(source, (T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                                   T.DecimalType))
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.TimestampNTZType, T.DateType))
    if isinstance(target, T.IntegerType):
        return isinstance(source, (T.ShortType, T.ByteType))
    if isinstance(target, T.LongType):
        return isinstance(source, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return _is_safe_cast(source.elementType, target.elementType)
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        src = {f.name: f.dataType for f in source.fields}
        return set(src) <= {f.name for f in target.fields} and all(
            _is_safe_cast(src[f.name], f.dataType) for f in target.fields if f.name in src
        )
    return False


def _conform_column(name: str, source: T.DataType | None, target: T.DataType) -> Column:
    if source is None:
        return F.lit(None).cast(target).alias(name)
    if source == target:
        return F.col(name)
    if isinstance(target, T.StructType) or (
        isinstance(target, T.ArrayType) and isinstance(target.elementType, T.StructType)
    ):
        elem = target.elementType if isinstance(target, T.ArrayType) else target
        src_elem = source.elementType if isinstance(source, T.ArrayType) else source
        have = {f.name for f in src_elem.fields}
        def fill(x: Column) -> Column:
            return F.struct(*[
                (x[f.name].cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
                .alias(f.name)
                for f in elem.fields
            ])
        if isinstance(target, T.ArrayType):
            return F.transform(F.col(name), fill).alias(name)
        return fill(F.col(name)).alias(name)
    return F.col(name).cast(target).alias(name)


def conform_schema(df: DataFrame, schema: T.StructType = STORED_SCHEMA, *,
                   drop_extra: bool | list[str] = False) -> DataFrame:
    """Give `df` exactly the columns of `schema`, in order, with their types.

    Missing nullable columns are filled with nulls.  A column that is not in `schema` is an error
    unless `drop_extra` is true or lists that column.  Casts are explicit and limited to widening
    ones (integers and decimals to double, dates to timestamps, struct fields added as null):
    a string column is never turned into a number silently.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in wanted]
    if isinstance(drop_extra, (list, tuple, set)):
        unexpected = [c for c in extra if c not in set(drop_extra)]
    else:
        unexpected = [] if drop_extra else extra
    if unexpected:
        raise SchemaMismatch(f"unknown columns: {unexpected}")
    cols = []
    for f in schema.fields:
        src = have.get(f.name)
        if src is not None and not _is_safe_cast(src, f.dataType):
            raise SchemaMismatch(f"column {f.name}: cannot convert {src.simpleString()} "
                                 f"to {f.dataType.simpleString()} safely")
        cols.append(_conform_column(f.name, src, f.dataType))
    return df.select(*cols)
