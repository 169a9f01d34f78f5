"""From raw documents to training tokens, stage by stage.

`run` applies the stages in order.  Each gets all rows its predecessor kept, written as Parquet
and read again, so an interrupted run can go on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawflow.llm import bpe, decontamination, quality, secret_scan, simhash
from rawflow.session import checkpoint_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, _table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secret_scan.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and token ids of every document."""
    ids = bpe.encode("text", bpe.word_file()).alias("ids")
    return docs.select("doc_id", "source", ids).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact_secrets),
    ("tokens", tokenize),
]


def _complete(spark: SparkSession, folder: str, number: int) -> str | None:
    """Where an attempt at a stage was written whole, if one was."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number}-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """The result of the last stage over the documents table.

    Each attempt at a stage is written to a new folder inside `folder`.  A run that is given the
    folder of an interrupted one goes on after its last complete stage; the tables and the code must
    be the same.  By default a new folder below the session's shared checkpoint folder is taken.
    """
    new_name = lambda: spark.sql("SELECT uuid()").first()[0]
    folder = (folder or f"{checkpoint_dir(spark).rstrip('/')}/corpus-{new_name()}").rstrip("/")
    docs = _table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        made = _complete(spark, folder, number)
        if not made:
            made = f"{folder}/{number}-{new_name()}"
            stage(spark, docs, sf_dir).write.parquet(made)
        docs = spark.read.parquet(made)
    return docs
