"""The text operators applied to a folder of tables: one function per job, taking
`(spark, tables)` and reading `<tables>/<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawflow.llm import (bpe, byte_bpe, collocations, decontamination, html_text, passages, quality,
                         repeats, secret_scan, sharding, simhash, token_files, url_filter)
from rawflow.session import checkpoint_dir


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, rule failures and the quality verdict of every document."""
    return quality.quality_rules(_read(spark, tables, "documents"), _read(spark, tables, "labels"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in how many items'."""
    found = decontamination.mark_contaminated(
        _read(spark, tables, "documents").select("doc_id", "text"),
        _read(spark, tables, "benchmark"))
    return found.select("doc_id", "leak.n_words", "leak.n_hit",
                        F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
                        (F.col("leak.n_hit") > 0).alias("contaminated"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets in every document: counts of each fixed pattern and all spans."""
    found = _read(spark, tables, "documents").select(
        "doc_id", secret_scan.secrets_in("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("found", lambda s: s["kind"] != "value")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    found = _read(spark, tables, "documents").select(
        "doc_id", bpe.round_trip("text", bpe.word_file()).alias("found"))
    ids = F.col("found.ids").cast("array<string>")
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(ids, " "), 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def _new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run's files on storage that all executors share."""
    run = spark.sql("SELECT uuid()").first()[0]
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{run}"


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in random order, dealt to eight shards of equal row counts."""
    path = _new_folder(spark, "shuffled")
    sharding.write_shuffled(_read(spark, tables, "documents"), path)
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return sharding.read_shards(spark, path, 8).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by classifier."""
    return url_filter.judge_urls(_read(spark, tables, "pages"))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, tables, "pages").select(
        "page_id", "url", html_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The passages of 50 words or more that documents share with others."""
    return passages.repeated_passages(_read(spark, tables, "documents"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids written to compressed files, and what the files hold."""
    path = _new_folder(spark, "tokens")
    token_files.write_tokens(_read(spark, tables, "documents"), path, token_files.byte_file())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of two or three words that hold together most firmly in each language."""
    return collocations.collocations(_read(spark, tables, "documents"), _new_folder(spark, "phrases"))


def byte_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to byte-level token ids and decoded again, as counts and digests."""
    found = byte_bpe.encode(_read(spark, tables, "documents"), byte_bpe.rank_file(), decoded=True)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """The stretches of each document that repeat the same words, and its text without them."""
    found = docs.select("doc_id", repeats.repeats("text").alias("found"))
    lines = F.transform("found.runs", lambda r: F.format_string(
        "%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select("doc_id", *(f"found.{name}" for name in (
        "n_runs", "start", "length", "period", "exponent_milli")),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
