"""Byte-pair encoding and decoding with a vocabulary file of the `tokenizers` library.

A word being merged is a row of parts with the rank of each adjacent pair beside it.  The smallest
rank is looked up again and again, the boundary between its two parts is deleted, and the ranks on
both sides are refreshed.  All new words of a block of texts take these steps together, as rows of
one array.  Very long words, whose rows would be shifted again and again, are merged with a
priority queue instead.  Words repeat, so each Python worker keeps the results for the words it has seen, up to
a fixed number.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from rawflow.llm.long_words import merge_long
from rawflow.llm.texts import table, text_udf, utf8

WORD_FILE = "word_bpe_49k.json"
KEPT_WORDS = 150_000
_BLOCK = 1 << 20  # bytes of text whose words are looked up together
_NEVER = 1 << 30
_LONG = 256  # symbols from which a word is merged on its own
# The file's split pattern for printable ASCII, where each character is its own symbol; saves two
# calls into the library for most words
_PLAIN = re.compile(r"[!-~]*").fullmatch
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall


class Merges:
    """The merge table: the rank of each pair of token ids and the id that it makes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str):
        self.size = max(vocabulary.values()) + 2
        keys = np.array([(vocabulary[a] + 1) * self.size + vocabulary[b] + 1 for a, b in merges])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.made = np.array([vocabulary[a + b] for a, b in merges])
        # the ids of single symbols by code point, inside a word and at its end
        symbols = [*map(chr, range(512))]
        self.inside = np.array([vocabulary.get(c, -1) for c in symbols])
        self.last = np.array([vocabulary.get(c + suffix, -1) for c in symbols])

    @cached_property
    def pairs(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and made id by pair, for looking up one at a time."""
        first, second = np.divmod(self.keys, self.size)
        return dict(zip(zip((first - 1).tolist(), (second - 1).tolist()),
                        zip(self.order.tolist(), self.made[self.order].tolist())))

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = (first + 1) * self.size + second + 1
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], _NEVER)

    def apply(self, words: list[str]) -> list[tuple[int, ...]]:
        """The token ids left of each word after all merges, the lowest rank first and the
        leftmost of equal ranks."""
        done: list[tuple[int, ...]] = [()] * len(words)
        lengths = np.fromiter(map(len, words), "i8", len(words))
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids = self.inside[codes]
        ids[ends - 1] = self.last[codes[ends - 1]]
        order = np.argsort(lengths, kind="stable")
        short = np.searchsorted(lengths[order], _LONG)
        for i in order[short:].tolist():
            word = ids[ends[i] - lengths[i]:ends[i]].tolist()
            done[i] = tuple(merge_long(word, lambda a, b: self.pairs.get((a, b))))
        order = order[:short]
        while len(order):
            # words of like length, so that short ones aren't padded to the longest
            width = max(8, 2 * lengths[order[0]])
            fits = np.searchsorted(lengths[order], width, "right")
            rows, order = order[:fits], order[fits:]
            place = np.arange(width + 1)
            parts = ids[np.minimum((ends - lengths)[rows, None] + place, len(ids) - 1)]
            parts[place >= lengths[rows, None]] = -1
            ranks = self.rank(parts[:, :-1], parts[:, 1:])
            while len(rows):
                each = np.arange(len(rows))
                at = ranks.argmin(axis=1)
                least = ranks[each, at]
                if (ready := least == _NEVER).any():
                    for i, left in zip(rows[ready].tolist(), parts[ready].tolist()):
                        done[i] = tuple(left[:left.index(-1)])
                    rows, parts, ranks, at, least = (
                        x[~ready] for x in (rows, parts, ranks, at, least))
                    each = each[:len(rows)]
                parts[each, at] = self.made[least]
                # delete the boundary: what stands right of it moves one place to the left
                place = np.arange(parts.shape[1] - 1)
                parts[:, :-1] = np.take_along_axis(parts, place + (place > at[:, None]), axis=1)
                ranks[:, :-1] = np.take_along_axis(ranks, place[:-1] + (place[:-1] >= at[:, None]), 1)
                ranks[each, at] = self.rank(parts[each, at], parts[each, at + 1])
                before = np.maximum(at - 1, 0)
                ranks[each, before] = self.rank(parts[each, before], parts[each, before + 1])
        return done


class WordEncoder:
    """Encodes texts whose tokenizer drops white space, so that words stand alone.

    The file's own normaliser and splitter are applied to each new word; special tokens inside a
    word are cut out first, as the library does.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokens = Tokenizer.from_file(path)
        self.merges = Merges(spec["model"]["vocab"], spec["model"]["merges"],
                             spec["model"]["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.seen: dict[bytes, tuple[int, ...]] = {}

    def _pieces(self, text: str) -> list[str]:
        """The pieces that merges stay within, in the symbols of the vocabulary."""
        if _PLAIN(text):
            return _PIECES(text.lower())
        return [piece for piece, _ in self.tokens.pre_tokenizer.pre_tokenize_str(
            self.tokens.normalizer.normalize_str(text))]

    def _learn(self, words: list[bytes]) -> None:
        pieces, ends, special = [], [], []
        for text in map(bytes.decode, words):
            while "<|" in text and (found := [(text.find(s), s) for s in self.special if s in text]):
                at, name = min(found)
                pieces += [*self._pieces(text[:at]), "."]
                special.append((len(pieces) - 1, self.special[name]))
                text = text[at + len(name):]
            pieces += self._pieces(text)
            ends.append(len(pieces))
        ids, start = self.merges.apply(pieces), 0
        for at, token in special:
            ids[at] = (token,)
        for word, end in zip(words, ends):
            self.seen[word] = ids[start] if end == start + 1 else sum(ids[start:end], ())
            start = end

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        # lower case is the normaliser's first effect on A-Z; only special tokens must keep theirs
        texts = [(text if b"<|" in text else text.lower()).split() for text in texts]
        new = [*set(chain.from_iterable(texts)).difference(self.seen)]
        self._learn(new)
        ids = [np.fromiter(chain.from_iterable(map(self.seen.__getitem__, words)), "i4")
               for words in texts]
        if len(self.seen) > KEPT_WORDS:
            for word in new:
                del self.seen[word]
        return ids


@cache
def encoder(path: str) -> WordEncoder:
    """The worker's one encoder for a file."""
    return WordEncoder(path)


@cache
def token_names(path: str) -> list[str]:
    """The names of all tokens by id; ids without a token have an empty name."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    by_id = {i: name for name, i in names.items()}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def word_file(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def _encode(texts: pa.Array, path: str) -> pa.ListArray:
    ids, block, size = [np.empty(0, "i4")], [], 0
    for text in utf8(texts):
        block.append(text)
        size += len(text)
        if size > _BLOCK:
            ids += encoder(path).encode(block)
            block, size = [], 0
    ids += encoder(path).encode(block)
    ends = np.cumsum([*map(len, ids)], dtype="i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def _decode(arrays: pa.ListArray, path: str) -> pa.Array:
    name = token_names(path).__getitem__
    return pa.array((" ".join(map(name, ids.values.to_numpy().tolist())) if ids.is_valid else ""
                     for ids in arrays), pa.string())


def encode(text: Column | str, path: str) -> Column:
    """The token ids of each whole text as an array of ints, without special tokens around it.
    A null text gives an empty array.  Every machine needs the file at `path`."""
    return text_udf(lambda texts: _encode(texts, path), "array<int>")(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of each array of token ids: their names joined by spaces, special tokens included.
    A null array gives an empty text."""
    return text_udf(lambda arrays: _decode(arrays, path), "string")(ids)


def round_trip(text: Column | str, path: str) -> Column:
    """A struct of `encode`'s ids and the text that `decode` makes of them, from one pass."""
    def run(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, path)
        return table({"ids": ids, "decoded": _decode(ids, path)})
    return text_udf(run, "struct<ids:array<int>,decoded:string>")(text)
