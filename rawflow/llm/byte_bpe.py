"""Byte-level byte-pair encoding and decoding with a file of token ranks.

Texts consist of few distinct words, so each is merged once per task.  A first step cuts the texts
and numbers their words; the words that are new in a block are merged together, as rows of one array.
A second step puts the words' ids together in the order of the texts.  Both work in one Spark stage,
without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from rawflow.llm.bpe import Merges
from rawflow.llm.texts import blocks, flat, text_udf
from rawflow.llm.word_ids import cut_words, joined

RANK_FILE = "byte_bpe_50k.tiktoken"
# the split pattern that belongs to the vocabulary
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_PLAIN = re.compile(rb" ?[A-Za-z]+").fullmatch  # words that the pattern leaves whole
KEPT_WORDS = 1_000_000  # a task forgets its words beyond this number
_BLOCK = 1 << 21  # bytes of text whose words are looked up together


def rank_file(folder: str | None = None) -> str:
    """The rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token's bytes, which is also its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteMerges(Merges):
    """Merges by the ranks of the tokens that they make, whatever two tokens those consist of."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 2
        made = {(ranks[token[:cut]] + 1) * self.size + ranks[token[cut:]] + 1: rank
                for token, rank in ranks.items() for cut in range(1, len(token))
                if token[:cut] in ranks and token[cut:] in ranks}
        self.keys = np.array(sorted(made), "i8")
        self.order = np.array([made[key] for key in self.keys.tolist()], "i8")
        self.made = np.arange(self.size)  # a token's rank is its id
        self.inside = self.last = np.array([ranks[bytes([b])] for b in range(256)])
        self.ranks = ranks
        self.find = regex.compile(WORDS).findall

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers."""
        split = {word: [piece.encode() for piece in self.find(word.decode())]
                 for word in words if not _PLAIN(word)}
        pieces = [*{*chain.from_iterable(split.values()), *(w for w in words if w not in split)}]
        new = [piece for piece in pieces if piece not in self.ranks]
        found = [*self.apply([piece.decode("latin-1") for piece in new]),
                 *((self.ranks[piece],) for piece in pieces if piece in self.ranks)]
        new += [piece for piece in pieces if piece in self.ranks]
        ends = (4 * np.cumsum([0, *map(len, found)])).tolist()
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ids = {piece: data[a:b] for piece, a, b in zip(new, ends, ends[1:])}
        return [b"".join(map(ids.__getitem__, split[word])) if word in split else ids[word]
                for word in words]


@cache
def _merges(path: str) -> ByteMerges:
    return ByteMerges(read_ranks(path))


def _split(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[dict[str, pa.Array]]:
    """Blocks of texts as numbers of words, and the token ids of the words that are new in each."""
    number = defaultdict(count().__next__)
    for batch in batches:
        row = 0
        for data, offsets in blocks(batch[1], _BLOCK):
            if len(number) > KEPT_WORDS:
                number = defaultdict(count().__next__)
            old = len(number)
            words, cuts = cut_words(data, offsets)
            places = np.fromiter(map(number.__getitem__, words.dictionary.to_pylist()), "i8")
            new = _merges(path).encode([*islice(number, old, None)])
            yield {"doc_id": batch[0].slice(row, len(cuts) - 1), "cuts": pa.array(cuts),
                   "first": pa.array([old]), "places": pa.array(places).take(words.indices),
                   "words": pa.array(new, pa.large_binary())}
            row += len(cuts) - 1


def _put_together(split: Iterator[dict[str, pa.Array]], path: str,
                  decoded: bool) -> Iterator[pa.RecordBatch]:
    """The token ids of each text, out of blocks in the order in which they were made."""
    known = pa.array([], pa.large_binary())
    for block in split:
        known = pa.concat_arrays([known.slice(0, block["first"][0].as_py()), block["words"]])
        ids = joined(known, block["places"], block["cuts"].to_numpy())
        found = {"doc_id": block["doc_id"], "ids": ids.cast(pa.binary())}
        if decoded:
            found["decoded"] = _decode(ids, path)
        yield pa.RecordBatch.from_pydict(found)


@cache
def _tokens(path: str) -> pa.LargeBinaryArray:
    """The bytes of each token by id; none for an id without a token."""
    ranks = read_ranks(path)
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def _decode(arrays: pa.Array, path: str) -> pa.Array:
    data, offsets = flat(arrays)
    text = joined(_tokens(path), pa.array(data.view("<u4")), offsets // 4)
    return pc.if_else(arrays.is_valid(), text.cast(pa.binary()), None)


def encode(docs: DataFrame, path: str, decoded: bool = False) -> DataFrame:
    """`doc_id` of each document and `ids`, the token ids of its whole text as little-endian
    unsigned 32-bit integers, without special tokens.  A null or empty text has none.  Repeated
    rows stay, other columns don't.  With `decoded`, that column holds what `decode` makes of the ids.
    Every machine needs the rank file at `path`."""
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _put_together(_split(batches, path), path, decoded),
        f"doc_id {key}, ids binary" + ", decoded binary" * decoded)


def decode(ids: Column | str, path: str) -> Column:
    """The bytes of the tokens in `encode`'s form, one after the other; null for null."""
    return text_udf(lambda arrays: _decode(arrays, path), "binary")(ids)
