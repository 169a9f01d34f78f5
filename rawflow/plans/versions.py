"""Full replacements of one table, with the outdated ones removed from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawflow.plans.publish import fresh_location, switch_table


class TableVersions:
    """The versions of table `name` that this object wrote, oldest first.

    Each replacement lies in a new folder.  Only folders written through this object are ever
    deleted, so versions of other runs and files of other tables are safe.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark, self.name, self.root = spark, name, root
        self.folders: list[str] = []

    def replace(self, df: DataFrame) -> DataFrame:
        """Make the rows of `df` the current version and return the table."""
        folder = fresh_location(self.spark, self.name, self.root)
        df.write.mode("errorifexists").parquet(folder)
        table = switch_table(self.spark, self.name, folder, df.schema)
        self.folders.append(folder)
        return table

    def expire(self, keep: int = 3) -> list[str]:
        """Delete all but the newest `keep` versions and return the folders that are left.  The
        current version is always among them."""
        if keep < 1:
            raise ValueError("at least the current version must stay")
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        while len(self.folders) > keep:
            path = hadoop.Path(self.folders[0])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            del self.folders[0]
        return list(self.folders)
