"""The corpus pipeline and its stages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rawflow.llm import decontamination, quality, secret_scan, simhash


def test_restarted_run_goes_on_and_equals_the_stages(spark, sf01, tmp_path, monkeypatch):
    stages, calls = corpus_pipeline.STAGES, []

    def counted(name, stage):
        def one(*args):
            calls.append(name)
            if len(calls) == 3:
                raise RuntimeError("lost")
            return stage(*args)
        return name, one

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf01, str(tmp_path))
    found = corpus_pipeline.run(spark, sf01, str(tmp_path))
    names = [name for name, _ in stages]
    assert calls == names[:3] + names[2:]

    documents = docs = spark.read.parquet(f"{sf01}/documents.parquet")
    sizes = [docs.count()]
    for number, (_, stage) in enumerate(stages):
        docs = stage(spark, docs, sf01).checkpoint()
        sizes.append(docs.count())
        if number < len(stages) - 1:
            assert docs.columns == documents.columns
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5]
    rows = lambda df: sorted((r.doc_id, r.ids) for r in df.select("doc_id", "ids").collect())
    assert rows(found) == rows(docs)


def test_columns_of_any_name_come_through(spark, sf01):
    names = ["_id", "_print", "_clean", "_found", "leak", "id", "print", "row", "clean", "unnamed", "label",
             "kept", "hits", "more.less"]
    text = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, text), (2, text), (None, "other words here"), (3, None)],
                                 "doc_id long, text string").select(
        "*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    benchmark = spark.createDataFrame([("a", "other words here")], "item_id string, text string")
    for found, ids in ((simhash.drop_near_duplicates(docs), {1, 3, None}),
                       (decontamination.drop_contaminated(docs, benchmark), {1, 2, 3}),
                       (secret_scan.redact(docs), {1, 2, 3, None}),
                       (quality.keep_good(docs, labels, 0.0), {1, 2})):
        assert found.columns == docs.columns
        rows = found.collect()
        assert {r[0] for r in rows} == ids and len(rows) == len(ids)
        assert all(r[2:] == tuple(r[0] and f"{n}{r[0]}" for n in names) for r in rows)
