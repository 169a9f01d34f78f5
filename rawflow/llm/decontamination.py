"""Benchmark passages inside documents, found with Wu-Manber multi-pattern search.

The alphabet is words.  The patterns are the benchmark's windows of ten words (an item with fewer
words is one pattern).  For the last two words under the search window a shift table tells how far
the window may move without missing a pattern; where it says zero, the patterns that end in those
two words are compared with the text directly.  Patterns of one length are searched together, so
short items do not shorten the shifts of the rest.

The benchmark goes to the tasks in blocks of a fixed size, so a large one costs more passes and
not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawflow.llm.texts import text_udf, utf8
from rawflow.session import cut_lineage

WINDOW = 10
BLOCK_WORDS = 500_000
# a-z, 0-9 and all bytes of non-ASCII characters stay, A-Z is lower-cased, the rest separates
_WORD_BYTES = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122
                    else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for patterns of `length` words.  `patterns` maps each to its items."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set]):
        self.length, self.patterns = length, patterns
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = {}
        for pattern in patterns:
            for end in range(self.block, length + 1):
                part = pattern[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.far), length - end)
            self.ending.setdefault(pattern[-self.block:], []).append(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """The start of every occurrence and the items that hold it."""
        shift, far, block, length = self.shift, self.far, self.block, self.length
        end, last = length, len(words)
        while end <= last:
            part = tuple(words[end - block:end])
            step = shift.get(part, far)
            if step:
                end += step
                continue
            for pattern in self.ending[part]:
                if all(a == b for a, b in zip(pattern, words[end - length:end])):
                    yield end - length, self.patterns[pattern]
            end += 1


@lru_cache(1)
def searches(items: tuple[tuple[str | None, str], ...]) -> list[PatternSearch]:
    """One search for each pattern length in the given (item_id, text) rows.  A Python worker
    keeps the last result, as all its tasks search for the same items."""
    by_length: dict[int, dict[tuple[bytes, ...], set]] = {}
    for item, text in items:
        words = words_of(text.encode())
        length = min(WINDOW, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[i:i + length]), set()).add(item)
    return [PatternSearch(n, patterns) for n, patterns in sorted(by_length.items())]


def _spans(text: Column | str, benchmark: tuple[tuple[str | None, str], ...]) -> Column:
    """n_words, the hit stretches of words in order, and the items found, for each text."""
    def one(text: bytes, tables: list[PatternSearch]) -> dict:
        words, hits, items = words_of(text), [], set()
        for search in tables:
            for start, found in search.find(words):
                items |= found
                if hits and hits[-1][0] <= start <= hits[-1][1]:
                    hits[-1][1] = max(hits[-1][1], start + search.length)
                else:
                    hits.append([start, start + search.length])
        return {"n_words": len(words), "items": sorted(items - {None}),
                "hits": [{"start": a, "end": b} for a, b in hits]}

    kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("hits", pa.list_(
        pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    return text_udf(lambda texts: pa.array(map(one, utf8(texts), repeat(searches(benchmark))), kind),
                    "struct<n_words:long,items:array<string>,hits:array<struct<start:long,end:long>>>"
                    )(text)


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[tuple]:
    """The benchmark's (item_id, text) rows, for about `block_words` words at a time."""
    items, size = [], 0
    for item, text in (benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
                       .toLocalIterator()):
        items.append((item, text))
        size += len(text) // 6 + 1
        if size >= block_words:
            yield tuple(items)
            items, size = [], 0
    yield tuple(items)


# The union of stretches sorted by start: each adds the words past the furthest end so far.
_COVERED = """aggregate(array_sort(hits), named_struct('n', 0L, 'end', 0L), (a, h) ->
    named_struct('n', a.n + greatest(0L, h.end - greatest(h.start, a.end)),
                 'end', greatest(a.end, h.end)), a -> a.n)"""


def mark_contaminated(docs: DataFrame, benchmark: DataFrame,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """`docs` with a struct column `leak`: n_words, n_hit (words inside benchmark passages) and
    items (the item_ids found, as sorted strings).

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased.
    Null texts have no words.  Passages of an item without an id are hits but name no item.
    """
    found = None
    for items in _blocks(benchmark, block_words):
        if found is None:
            found = docs.withColumn("leak", _spans("text", items))
            continue
        # a lineage cut between blocks lets each pass hold one block's tables
        found = cut_lineage(found).withColumn("_more", _spans("text", items)).withColumn(
            "leak", F.struct("leak.n_words", F.array_union("leak.items", "_more.items")
                             .alias("items"), F.concat("leak.hits", "_more.hits").alias("hits"))
        ).drop("_more")
    return found.withColumn("leak", F.struct(
        "leak.n_words", F.expr(_COVERED.replace("hits", "leak.hits")).alias("n_hit"),
        F.array_sort("leak.items").alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    # the row is one column, so no name of its own can clash
    rows = docs.select(F.struct("*").alias("row"), "text")
    return mark_contaminated(rows, benchmark).where("leak.n_hit = 0").select("row.*")
