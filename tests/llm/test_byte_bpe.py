"""Byte-level token ids against the library that the rank file is made for."""

import random

import numpy as np
import tiktoken

from rawflow.llm import byte_bpe
from rawflow.llm.long_words import merge_long

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_match_the_library(spark):
    path = byte_bpe.rank_file()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                special_tokens={})
    rng = random.Random(1)
    # odd texts made up for the test
    texts = [None, "", " ", "it's  a\n\n x'll été 日本語 🤖🏽 12345 \x1c\x85\xa0 \x1f!!!", "a" * 30_000,
             "".join(rng.choices("ACGT", k=20_000)), "".join(rng.choices("abcdefghijklmnop", k=20_000)),
             "!!\x00\x00!  x", "<|endoftext|>"]
    texts += ["".join(rng.choices(" aest'nh\n1!é\x1c", k=120)) for _ in range(200)]
    texts += ["".join(rng.choices("aetnhsion", k=60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x")],
                                 "doc_id long, text string, ids string").repartition(3)
    got = byte_bpe.encode(docs, path, decoded=True)
    got = got.select("*", byte_bpe.decode("ids", path).alias("back")).collect()
    assert sorted(r.doc_id for r in got) == [0, *range(len(texts))]
    for r in got:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text), text[:100]
        assert bytes(r.back) == bytes(r.decoded) == text.encode()
    assert byte_bpe.encode(docs.limit(0), path).collect() == []


def test_blocks_share_their_words(spark, monkeypatch):
    path, rng = byte_bpe.rank_file(), random.Random(2)
    texts = [" ".join(rng.choices(["tap", "water", "Paris", "x-y", "été"], k=9)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    split = byte_bpe._split
    want = {r.doc_id: bytes(r.ids) for r in byte_bpe.encode(docs, path).collect()}
    monkeypatch.setattr(byte_bpe, "_BLOCK", 100)
    for kept in (1, 1000):
        monkeypatch.setattr(byte_bpe, "KEPT_WORDS", kept)
        batches = [*split(iter(docs.toArrow().to_batches()), path)]
        assert len(batches) > 10
        # a block's words are new ones, or all of them after a fresh start
        assert sum(b["first"][0].as_py() == 0 for b in batches) == (1 if kept == 1000 else len(batches))
    assert len(want) == 60


def test_texts_pass_through_python_once(spark):
    docs = spark.createDataFrame([(1, "tap water")], "doc_id int, text string")
    found = byte_bpe.encode(docs, byte_bpe.rank_file(), decoded=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "aggregate(" not in plan


def test_long_words():
    pairs = {(1, 1): (0, 2), (2, 2): (1, 3), (3, 1): (5, 4)}
    assert merge_long([1] * 5, lambda a, b: pairs.get((a, b))) == [4]
    assert merge_long([1] * 7, lambda a, b: pairs.get((a, b))) == [3, 2, 1]
    assert merge_long([], pairs.get) == []
