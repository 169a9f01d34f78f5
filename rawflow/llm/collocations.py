"""Phrases whose words occur together more often than apart, mined as relations.

Every word occurrence is a row (piece, place, word) of a relation that is stored in blocks, sorted by
piece and place.  Merging it with itself at adjacent places gives all phrases of two words; Spark
counts them over all blocks, and only occurrences of frequent ones are joined with the next word, and
so on.  A piece is a stretch of one text without punctuation, and never spans two blocks.

Words are held as 64-bit hashes of language and text.  The hash's seed is chosen so that no two
words share one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

LEAST = 10  # occurrences of a phrase
LONGEST = 3  # words
TOP = 2000  # phrases of each language
COVERED = 50  # percent of a phrase's occurrences within a longer one, from which on it is left out
_BLOCK = 2_000_000  # words in a block of the relation
_SLOTS = 1 << 26
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ENDS = re.compile(rb"[.,;:!?\x0A-\x0D]").split


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[list[bytes]]]]:
    """Language of each text and the words of its pieces."""
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
            pieces = _ENDS((text.as_py() or b"").translate(_LOWER))
            yield "und" if lang is None else lang, [piece.split() for piece in pieces]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, Counter] = defaultdict(Counter)

    def close() -> Iterator[pa.RecordBatch]:
        for lang, words in found.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(words)), "f": pa.array(words.values(), pa.int64()),
                "word": pa.array(words, pa.binary()).cast(pa.string())})
        found.clear()
    for lang, pieces in _texts(batches):
        found[lang].update(chain.from_iterable(pieces))
        if sum(map(len, found.values())) > 500_000:
            yield from close()
    yield from close()


def _store_words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the occurrence relation in order of piece and place: the number of each word in the
    block, the length of each piece, and the hash of each numbered word."""
    words: list[int] = []
    sizes: list[int] = []
    # of each language, but with common numbers
    numbers: dict[str, dict[bytes, int]] = {}

    def close() -> pa.RecordBatch:
        hashes = np.empty(sum(map(len, numbers.values())), "<u8")
        for lang, known in numbers.items():
            start = f"{seed}\t{lang}\t".encode()
            for word, n in known.items():
                hashes[n] = xxh64_intdigest(start + word, 42)  # as xxhash64() of the same text
        block = {"words": np.array(words, "<u4"), "sizes": np.array(sizes, "<u4"), "hashes": hashes}
        return pa.RecordBatch.from_pydict({name: [part.tobytes()] for name, part in block.items()})

    fresh = count()
    for lang, pieces in _texts(batches):
        number = numbers.setdefault(lang, defaultdict(fresh.__next__)).__getitem__
        pieces = [piece for piece in pieces if len(piece) > 1]
        sizes.extend(map(len, pieces))
        words.extend(map(number, chain.from_iterable(pieces)))
        if len(words) > _BLOCK:
            yield close()
            words, sizes, numbers, fresh = [], [], {}, count()
    if words:
        yield close()


def _frequent(bits: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
    """Which phrases, given as their words' hashes, have their bit in a map of frequent ones."""
    slot = reduce(np.bitwise_xor, (h >> np.uint64(7 * i) for i, h in enumerate(hashes))) % _SLOTS
    return (bits[slot >> 3] >> (slot & 7).astype("u1") & 1).astype(bool)


def _count_phrases(batches: Iterator[pa.RecordBatch], length: int, frequent: list) -> Iterator[pa.RecordBatch]:
    """How often each phrase of `length` words occurs in each block, if its shorter starts are
    frequent and its last word is."""
    for batch in batches:
        for row in batch.to_pylist():
            words, sizes = (np.frombuffer(row[name], "<u4").astype("i8") for name in ("words", "sizes"))
            hashes = np.frombuffer(row["hashes"], "<u8")
            piece = np.repeat(np.arange(len(sizes)), sizes)
            often = _frequent(frequent[0].value, [hashes])  # by word number
            last = np.flatnonzero(often[words])
            phrase = [words[last]]
            for k in range(1, length):
                if k > 1:
                    kept = _frequent(frequent[k - 1].value, [hashes[w] for w in phrase])
                    last, phrase = last[kept], [w[kept] for w in phrase]
                # the relation is sorted, so only the next row can be the next place of the piece
                following = np.minimum(last + 1, len(words) - 1)
                joined = (following > last) & (piece[following] == piece[last]) & often[words[following]]
                last = following[joined]
                phrase = [*(w[joined] for w in phrase), words[last]]
            group = phrase[0]
            for word in phrase[1:]:
                group = np.unique(group * len(hashes) + word, return_inverse=True)[1]
            first, n = np.unique(group, return_index=True, return_counts=True)[1:]
            yield pa.RecordBatch.from_pydict({
                **{f"w{i}": hashes[w[first]].view("i8") for i, w in enumerate(phrase, 1)}, "f": n})


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


class Occurrences:
    """The word occurrences of a corpus and the counts of its words and frequent phrases, stored in
    a new folder."""

    def __init__(self, docs: DataFrame, folder: str, least: int = LEAST):
        self.folder, self.least, docs = folder, least, docs.select("lang", "text")
        words = (docs.mapInArrow(_count_words, "lang string, f long, word string")
                 .groupBy("lang", "word").agg(F.sum("f").alias("f")))
        for seed in count():
            self.words = _store(words.withColumn("w1", F.xxhash64(
                F.concat_ws("\t", F.lit(str(seed)), "lang", "word"))), f"{folder}/words{seed}")
            if self.words.groupBy("w1").count().where("count > 1").isEmpty():
                break
        self.blocks = _store(docs.mapInArrow(lambda batches: _store_words(batches, seed),
                                             "words binary, sizes binary, hashes binary"),
                             f"{folder}/occurrences")

    def _map(self, phrases: DataFrame, length: int):
        """A map of fixed size in which each frequent phrase has its bit.  Others may share one; they
        are counted in vain, but never come out as frequent."""
        slot = reduce(Column.bitwiseXOR, (F.shiftrightunsigned(f"w{i + 1}", 7 * i) for i in range(length)))
        slot = slot.bitwiseAND(_SLOTS - 1) + 1
        bits = np.zeros(_SLOTS // 8, "u1")
        for bucket, part in phrases.groupBy(F.bitmap_bucket_number(slot)).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
            bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, "u1")
        return phrases.sparkSession.sparkContext.broadcast(bits)

    def mine(self, longest: int = LONGEST) -> list[DataFrame]:
        """The words, and the frequent phrases of 2, 3... words, with their counts `f`."""
        groups = [self.words.select("w1", "f")]
        frequent = [self._map(groups[0].where(F.col("f") >= self.least), 1)]
        for length in range(2, longest + 1):
            names = [f"w{i}" for i in range(1, length + 1)]
            found = self.blocks.mapInArrow(
                lambda batches, n=length, maps=tuple(frequent): _count_phrases(batches, n, maps),
                ", ".join(f"{name} long" for name in [*names, "f"]))
            groups.append(_store(found.groupBy(*names).agg(F.sum("f").alias("f"))
                                 .where(F.col("f") >= self.least), f"{self.folder}/phrases{length}"))
            if length < longest:
                frequent.append(self._map(groups[-1], length))
        return groups


def _part(counts: DataFrame, first: int, length: int, name: int, f: str) -> DataFrame:
    """The counts `f` of phrases by `length` of their words from `first`, named w`name` and so on."""
    return counts.select(*(F.col(f"w{first + i}").alias(f"w{name + i}") for i in range(length)),
                         F.col("f").alias(f))


def collocations(docs: DataFrame, folder: str, least: int = LEAST,
                 longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words that occur `least` times or more, by
    how firmly they hold together.

    Texts are lower-cased (A-Z), cut at punctuation and line ends, and split at blanks; a null
    text has no words, a null language counts as `und`.  Repeated rows count each time; other
    columns are ignored.  A phrase cut in two parts scores a²/(l·r) in millionths, from its own
    count and those of its parts; the lowest of its cuts counts.  Phrases that mostly occur within
    a longer one are left out.  Ties go to the more frequent phrase, then by text.  Intermediate
    tables are written to `folder`, which must be new.
    """
    found = Occurrences(docs, folder, least)
    groups, scored = found.mine(longest), []
    for length in range(2, longest + 1):
        phrases, cuts = groups[length - 1].withColumnRenamed("f", "a"), []
        if length < longest:
            longer = reduce(DataFrame.union, (
                _part(groups[length], first, length, 1, "longer") for first in (1, 2)))
            names = longer.columns[:-1]
            phrases = phrases.join(longer.groupBy(*names).agg(F.max("longer").alias("longer")), names,
                                   "left").where(f"longer IS NULL OR 100 * longer < {COVERED} * a")
        for k in range(1, length):
            for part in (_part(groups[k - 1], 1, k, 1, "l"),
                         _part(groups[length - k - 1], 1, length - k, k + 1, "r")):
                phrases = phrases.join(part.withColumnRenamed(part.columns[-1], f"{part.columns[-1]}{k}"),
                                       part.columns[:-1])
            cuts.append(F.struct(F.expr(
                f"1000000BD * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) div "
                f"(CAST(l{k} AS DECIMAL(15)) * CAST(r{k} AS DECIMAL(15)))").alias("score"),
                F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        for i in range(1, length + 1):
            text = found.words.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"t{i}"),
                                      *(["lang"] if i == 1 else []))
            phrases = phrases.join(text, f"w{i}")
        phrase = F.concat_ws(" ", *(f"t{i}" for i in range(1, length + 1)))
        # with one cut there is nothing to compare
        least_cut = F.least(*cuts) if len(cuts) > 1 else cuts[0]
        scored.append(phrases.select("lang", phrase.alias("phrase"), "a", least_cut.alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    total = found.words.groupBy("lang").agg(F.sum("f").alias("n"))
    best = reduce(DataFrame.union, scored).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        "cut.score")
