"""Session helpers: where to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster names (`spark.checkpoint.dir`, or one set on the context).  When
    none is set, a local session gets a folder below its SQL warehouse; on a cluster that folder
    may be visible to one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and return a frame reading it back, so
    that a lost executor never forces recomputation of the whole lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
