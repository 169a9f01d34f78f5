"""The whole model, built, tested and published as one.

The five tables and the results of their tests lie side by side in one new folder per run.  The
catalog knows the test results as table `name`; pointing it to the new folder is one operation, and
`read_warehouse` takes all tables from the folder it points to.  So readers never see tables of two
runs together, and a failed run changes nothing for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawflow.operators import model
from rawflow.plans.publish import current_version, fresh_location, switch_table

MODELS = ("dim_commune", "dim_parametre", "dim_reseau", "bridge_analysis_network",
          "fact_measurements")
KEYS = (("dim_commune", "code_commune"), ("dim_parametre", "code_parametre"),
        ("dim_reseau", "code_reseau"))
REQUIRED = (*KEYS, ("fact_measurements", "code_commune"), ("fact_measurements", "date_prelevement"))
# table, column, and the table that must have its values in a column of the same name
RELATIONSHIPS = (("fact_measurements", "code_commune", "dim_commune"),
                 ("fact_measurements", "code_parametre", "dim_parametre"),
                 ("bridge_analysis_network", "code_reseau", "dim_reseau"),
                 ("bridge_analysis_network", "reference_analyse", "fact_measurements"))


def _result(found: DataFrame, name: str, test: str, column: str, rows: Column,
            failures: Column) -> DataFrame:
    """The one row that reports a test."""
    zero = F.lit(0).cast("long")
    return found.groupBy().agg(F.coalesce(rows, zero).alias("rows"),
                               F.coalesce(failures, zero).alias("failures")).select(
        F.lit(name).alias("model"), F.lit(test).alias("test"), F.lit(column).alias("column_name"),
        "rows", "failures", (F.col("failures") == 0).alias("passed"))


def test_models(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per test of the model: model, test, column_name, rows, failures and passed."""
    results = []
    for name, column in REQUIRED:
        results.append(_result(tables[name], name, "not_null", column, F.count(F.lit(1)),
                               F.count_if(F.col(column).isNull())))
    for name, column in KEYS:
        values = tables[name].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        repeated = F.col(column).isNotNull() & (F.col("n") > 1)
        results.append(_result(values, name, "unique", column, F.sum("n"),
                               F.sum(F.when(repeated, F.col("n")))))
    for name, column, other in RELATIONSHIPS:
        known = tables[other].select(column).distinct().withColumn("known", F.lit(True))
        # counted by value first, so that a frequent value is one row in the join
        values = tables[name].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        lost = F.col(column).isNotNull() & F.col("known").isNull()
        results.append(_result(values.join(known, column, "left"), name, "relationships", column,
                               F.sum("n"), F.sum(F.when(lost, F.col("n")))))
    return reduce(DataFrame.unionByName, results)


def build_warehouse(results: DataFrame, communes: DataFrame, parametres: DataFrame, name: str,
                    root: str | None = None) -> DataFrame:
    """Build all tables of the model from the stored results, test what was written, publish
    everything together and return the test results.  A failed test is reported only."""
    spark = results.sparkSession
    folder = fresh_location(spark, name, root)
    built = {"dim_commune": model.dim_commune(results),
             "dim_parametre": model.dim_parametre(results),
             "dim_reseau": model.dim_reseau(results),
             "bridge_analysis_network": model.bridge_analysis_network(results),
             "fact_measurements": model.fact_measurements(results, communes, parametres)}
    for table, rows in built.items():
        rows.write.parquet(f"{folder}/{table}")
    tests = test_models(_read(spark, folder))
    tests.coalesce(1).write.parquet(f"{folder}/tests")
    return switch_table(spark, name, f"{folder}/tests", spark.read.parquet(f"{folder}/tests").schema)


def _read(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {table: spark.read.parquet(f"{folder}/{table}") for table in MODELS}


def read_warehouse(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """The model's tables by name, all of the run that was published last."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {current_version(spark, name)}").where("col_name = 'Location'")
    return _read(spark, described.first()["data_type"].rsplit("/", 1)[0])
