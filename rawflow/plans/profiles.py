"""A profile of all columns that grows with each load and never rereads earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rawflow.functions.columns import is_missing
from rawflow.plans.publish import append_rows, replace_table

SKETCH_BITS = 14  # a standard error of about 0.8 %


def _counted(field: StructField) -> Column:
    """A column's present values as text, equal exactly for equal values."""
    value = F.to_json(field.name) if isinstance(field.dataType, (ArrayType, StructType)) else (
        F.col(field.name) if isinstance(field.dataType, StringType)
        else F.col(field.name).cast("string"))
    return F.when(~is_missing(field.name, field.dataType), value)


def profile_rows(df: DataFrame) -> DataFrame:
    """Per column: its name, all rows, missing values, and a sketch of its distinct values."""
    figures = df.agg(F.count("*").alias("rows"), *(
        F.struct(F.lit(f.name).alias("column_name"), F.count(_counted(f)).alias("filled"),
                 F.hll_sketch_agg(_counted(f), SKETCH_BITS).alias("sketch")).alias(f"c{i}")
        for i, f in enumerate(df.schema.fields)))
    return figures.select("rows", F.explode(F.array(*(f"c{i}" for i in range(len(df.columns)))))
                          .alias("c")).select("c.column_name", "rows",
                                              (F.col("rows") - F.col("c.filled")).alias("nulls"),
                                              "c.sketch")


class GrowingProfile:
    """The stored states of a table's profile, one for each load.

    A state is computed from the state before it and the new rows alone.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def start(self, df: DataFrame) -> None:
        """The state of the first rows; earlier states are replaced."""
        replace_table(profile_rows(df).select(F.lit(0).alias("state"), F.lit(None).cast("int").alias(
            "batch_no"), "column_name", "rows", "nulls", "sketch"), self.name)

    def add(self, df: DataFrame, batch_no: int) -> bool:
        """Add the rows of a batch, unless it was added before; tells whether it was new."""
        states = self.spark.table(self.name)
        if not states.where(F.col("batch_no") == batch_no).isEmpty():
            return False
        last = states.agg(F.max("state")).first()[0]
        old = states.where(F.col("state") == last)
        both = old.select("column_name", "rows", "nulls", "sketch").union(profile_rows(df))
        append_rows(both.groupBy("column_name").agg(
            F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
            F.hll_union_agg("sketch").alias("sketch")).select(
                F.lit(last + 1).alias("state"), F.lit(batch_no).alias("batch_no"), "column_name",
                "rows", "nulls", "sketch"), self.name)
        return True

    def report(self) -> DataFrame:
        """All states, with the estimated numbers of distinct values."""
        return self.spark.table(self.name).select(
            "batch_no", "column_name", "rows", "nulls",
            F.hll_sketch_estimate("sketch").alias("approx_distinct"))
