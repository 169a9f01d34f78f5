"""Publishing tables so that a failed or interrupted write never loses the previous copy.

Every publish writes a complete new version into a fresh folder, registers it as a table of its own
and only then switches readers to it, by replacing the view that carries the published name.  That is
one catalog operation, also when the columns change.  Earlier versions stay on storage until an
operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PROPERTY = "rawflow.version"
PREVIOUS_PROPERTY = "rawflow.previous"
MANIFEST = "_partitions"
MANIFEST_PROPERTY = "rawflow.manifest"


def storage_root(spark: SparkSession) -> str:
    """Default folder for published tables: below the session's SQL warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rawflow_tables"


def fresh_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new folder for the next version of table `name`."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{(root or storage_root(spark)).rstrip('/')}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace table `name` with the rows of `df` and return the table read back.

    The rows go to a new folder first; the catalog is switched only after that write has
    committed, so a failed write leaves the previous table readable and a rerun never appends.
    """
    loc = fresh_location(df.sparkSession, name, root)
    df.write.mode("errorifexists").parquet(loc)
    return switch_table(df.sparkSession, name, loc, df.schema)


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _version_name(name: str) -> str:
    return f"{name}__{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}".lower()


def _point_view(spark: SparkSession, name: str, schema: StructType, properties: dict[str, str]) -> None:
    """Let readers of `name` see the version that `properties` name."""
    listed = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS "
              f"SELECT {', '.join(_name(f.name) for f in schema)} FROM {properties[VERSION_PROPERTY]}")


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def switch_table(spark: SparkSession, name: str, loc: str, schema: StructType) -> DataFrame:
    """Let table `name` read the Parquet files in folder `loc` from now on, and return it.

    The catalog keeps the previous version too, for readers that have just looked it up.  A name
    that belongs to a table not published by this module is refused.
    """
    before = _properties(spark, name) if spark.catalog.tableExists(name) else {}
    version = _version_name(name)
    spark.catalog.createTable(version, loc, "parquet", schema)
    _point_view(spark, name, schema, {VERSION_PROPERTY: version,
                                      PREVIOUS_PROPERTY: before.get(VERSION_PROPERTY, "")})
    if before.get(PREVIOUS_PROPERTY):  # leaves its files
        spark.sql(f"DROP TABLE IF EXISTS {before[PREVIOUS_PROPERTY]}")
    return spark.table(name)


def current_version(spark: SparkSession, name: str) -> str:
    """The catalog table that readers of the published table `name` see."""
    return _properties(spark, name)[VERSION_PROPERTY]


def append_rows(df: DataFrame, name: str) -> DataFrame:
    """Append `df` to a published table without rewriting its rows.  New files are committed by
    Spark's output committer, so a failed append adds nothing."""
    spark, version = df.sparkSession, current_version(df.sparkSession, name)
    df.select(*map(_name, spark.table(name).columns)).write.mode("append").insertInto(version)
    spark.catalog.refreshTable(version)
    return spark.table(name)


def table_stats(table: DataFrame) -> DataFrame:
    """Row count, number of top-level columns and their names, read back from a table."""
    return table.groupBy().agg(F.count(F.lit(1)).alias("num_rows")).select(
        "num_rows", F.lit(len(table.columns)).cast("int").alias("num_columns"),
        F.array(*[F.lit(c) for c in table.columns]).alias("column_names"))


# ---- partitioned tables behind a view ----------------------------------------------------
#
# Folder names can't tell empty text from null, so rows are partitioned by a text key made from the
# value, and the value itself stays in the files.

def partition_key(value: Column | str) -> Column:
    """The text that names a value's partition: `v` and the value, or `null`."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(text.isNull(), "null").otherwise(F.concat(F.lit("v"), text))


def _key_column(partition: str) -> str:
    return f"{partition}_key"


def _register_version(spark: SparkSession, name: str, schema: StructType, partition: str, loc: str,
                      parts: list[tuple[str, str]]) -> None:
    """Record the partition manifest, register the version table and switch the view to it."""
    manifest, key = f"{loc}/{MANIFEST}", _key_column(partition)
    spark.createDataFrame(parts, "key string, location string").coalesce(1).write.mode(
        "errorifexists").parquet(manifest)
    version = _version_name(name)
    columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {version} ({columns}, `{key}` string) USING parquet "
              f"PARTITIONED BY (`{key}`) LOCATION {_quote(loc)}")
    if parts:
        specs = " ".join(f"PARTITION (`{key}` = {_quote(k)}) LOCATION {_quote(p)}"
                         for k, p in parts)
        spark.sql(f"ALTER TABLE {version} ADD IF NOT EXISTS {specs}")
    _point_view(spark, name, schema, {VERSION_PROPERTY: version, MANIFEST_PROPERTY: manifest})


def _write_partitions(df: DataFrame, partition: str, loc: str,
                      placed: DataFrame | None = None) -> list[tuple[str, str]]:
    """Write `df` under `loc`, one folder for each key; return (key, folder) pairs, listed from
    storage so that the data is computed only once.

    Rows are brought together by key first, so a small partition is one file, while Spark splits
    a large one over several tasks.  Rows of `placed` are written where they are read: each of its
    tasks must hold rows of one partition only.
    """
    spark, key = df.sparkSession, _key_column(partition)
    rows = df.withColumn(key, partition_key(partition)).hint("rebalance", F.col(key))
    if placed is not None:
        rows = rows.union(placed.withColumn(key, partition_key(partition)))
    (rows.write.mode("errorifexists").partitionBy(key).parquet(loc))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(loc)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [st.getPath() for st in fs.listStatus(path) if st.isDirectory()]
    return [(unquote(p.getName().split("=", 1)[1]), p.toString()) for p in folders
            if p.getName().startswith(key + "=")]


def publish_partitioned(df: DataFrame, name: str, partition: str = "code_departement",
                        root: str | None = None) -> DataFrame:
    """Publish `df` as a table partitioned by the exact values of `partition` (null and empty text
    in partitions of their own), readable as one table `name` in the original column order.

    Data is written to a new folder; readers are switched by replacing the view `name` once the
    version table is registered.  `partition` should have few values: the catalog lists them all.
    """
    spark = df.sparkSession
    loc = fresh_location(spark, name, root)
    _register_version(spark, name, df.schema, partition, loc, _write_partitions(df, partition, loc))
    return spark.table(name)


def partition_locations(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """(key, folder) of every partition of the current version behind view `name`; see
    `partition_key`."""
    manifest = _properties(spark, name).get(MANIFEST_PROPERTY)
    if not manifest:
        raise ValueError(f"{name} is not a partitioned table published by rawflow")
    return [(r["key"], r["location"]) for r in spark.read.parquet(manifest).collect()]


def read_partitions(spark: SparkSession, name: str, keys: list[str],
                    partition: str = "code_departement") -> DataFrame:
    """The rows of some partitions of table `name`; no file of another partition is opened."""
    version = spark.table(current_version(spark, name))
    return version.where(F.col(_key_column(partition)).isin(keys)).drop(_key_column(partition))


def read_apart(spark: SparkSession, name: str, keys: list[str],
               partition: str = "code_departement") -> DataFrame:
    """The same rows, in tasks that each read one partition."""
    return reduce(DataFrame.union, (read_partitions(spark, name, [key], partition) for key in keys or [""]))


def refresh_partitions(new_rows: DataFrame, name: str, keys: list[str],
                       partition: str = "code_departement", root: str | None = None,
                       placed: DataFrame | None = None) -> DataFrame:
    """Publish a new version of partitioned table `name` in which only the partitions `keys` are
    rewritten, with the rows of `new_rows` and of `placed`, rows of `read_apart` that kept their
    tasks; every other partition keeps its existing files.  Readers switch when the view is replaced."""
    spark = new_rows.sparkSession
    kept = [(k, p) for k, p in partition_locations(spark, name) if k not in set(keys)]
    loc = fresh_location(spark, name, root)
    rewritten = _write_partitions(new_rows, partition, loc, placed)
    _register_version(spark, name, spark.table(name).schema, partition, loc, kept + rewritten)
    return spark.table(name)


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
TABLE_STATS_SQL = """
SELECT count(*)::BIGINT AS num_rows, 32::INTEGER AS num_columns,
       ['code_departement', 'nom_departement', 'code_prelevement', 'code_parametre',
        'code_parametre_se', 'code_parametre_cas', 'libelle_parametre', 'libelle_parametre_maj',
        'libelle_parametre_web', 'code_type_parametre', 'code_lieu_analyse',
        'resultat_alphanumerique', 'resultat_numerique', 'libelle_unite', 'code_unite',
        'limite_qualite_parametre', 'reference_qualite_parametre', 'code_commune', 'nom_commune',
        'nom_uge', 'nom_distributeur', 'nom_moa', 'date_prelevement',
        'conclusion_conformite_prelevement', 'conformite_limites_bact_prelevement',
        'conformite_limites_pc_prelevement', 'conformite_references_bact_prelevement',
        'conformite_references_pc_prelevement', 'reference_analyse', 'code_installation_amont',
        'nom_installation_amont', 'reseaux'] AS column_names
FROM water_results
"""

REPLACE_TABLE_SQL = "SELECT * FROM water_results"

PUBLISH_PARTITIONED_SQL = "SELECT * FROM water_results"
