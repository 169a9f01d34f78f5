"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files under `path` (a folder or a glob)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output into its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All batch outputs under `root` (with their batch_id), or an empty frame when none."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], T.StructType(
            list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    df = (spark.read.schema(T.StructType(list(schema.fields)
                                         + [T.StructField("batch_id", T.LongType())]))
          .option("basePath", root).parquet(root))
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
