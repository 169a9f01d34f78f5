"""Passages that several documents share, found with a sparse suffix array.

Of all suffixes of all texts only those are kept that start at a minimiser: the place with the
smallest hash of eight words within a window.  The choice depends on the words alone, so copies of
a passage keep the same places, and every passage of the wanted length holds at least one.  The
suffixes are sorted, which brings equal continuations together; neighbours from different
documents are compared, and their match is extended to the right and to the left of the place.
Long passages come out whole as the union of the matches around their places.

Where more suffixes have a common start than are compared, equal ones may lie apart.  There each
stretch of the wanted length is also looked up by its hash, which finds all that two documents share.

Suffixes with a common start meet in one partition, which Spark sorts on disk where needed; the
comparison reads it as a stream and holds a few rows.  Words are compared by 16-bit hashes, so an
end of a passage is a word too far about once in 65,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8  # words whose hash picks the places
NEIGHBOURS = 3  # suffixes before each one that it is compared with
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FACTOR = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in a text's bytes."""
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, "u8")
    sums = np.zeros(len(starts), "u8")
    lengths = ends - starts
    # Horner's rule over all words at once, one letter a step
    for i in range(int(lengths.max())):
        on = np.flatnonzero(lengths > i) if i else slice(None)
        sums[on] = (sums[on] + data[starts[on] + i] + np.uint64(1)) * np.uint64(_FACTOR)
    return _mix(sums)


def _places(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the smallest value in each window, the rightmost of equal ones, and how many
    windows have each.  They follow one another, as the windows do."""
    views = np.lib.stride_tricks.sliding_window_view(grams[::-1], window)
    found = [np.arange(i, i + len(part)) + part.argmin(axis=1)
             for i in range(0, len(views), 1 << 14) for part in [views[i:i + (1 << 14)]]]
    return np.unique(len(grams) - 1 - np.concatenate(found), return_counts=True)


def _suffixes(least: int):
    """A function from batches of documents to the suffixes at their places: the hash they start
    with, the words right of the place and, read backwards, those left of it."""
    window = least - GRAM + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer((text.as_py() or "").encode(), "u1")
                words = word_hashes(data)
                if len(words) < least:
                    continue
                grams = np.zeros(len(words) - GRAM + 1, "u8")
                for i in range(GRAM):
                    grams = _mix(grams + words[i:len(words) - GRAM + 1 + i])
                at, counts = _places(grams, window)
                firsts = np.cumsum(counts) - counts
                # codes 1 to 65535; 0 stands for the end of the text
                codes = np.pad((words % np.uint64(65535) + np.uint64(1)).astype(">u2"), least)
                for i in range(0, len(at), 4096):
                    some = at[i:i + 4096]
                    right = codes[some[:, None] + least + np.arange(least)]
                    left = codes[some[:, None] + least - 1 - np.arange(window - 1)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(some), doc, "i8")), pa.array(some),
                        pa.array(firsts[i:i + 4096]), pa.array(counts[i:i + 4096]),
                        pa.array(grams[some].view("i8")),
                        pa.array(map(bytes, right), pa.binary()),
                        pa.array(map(bytes, left), pa.binary())],
                        ["doc_id", "place", "first", "count", "start", "right", "left"])
    return cut


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes rows have in common from their start, ends of texts excluded."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _stretch_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row the hashes of all stretches as long as `right` that hold the place, by start."""
    words = _mix(np.concatenate([left[:, ::-1], right], axis=1).astype("u8"))
    power = lambda base, n: np.cumprod(np.full(n, base, "u8")) if n else np.empty(0, "u8")
    sums = np.cumsum(words * power(_FACTOR, words.shape[1]), axis=1)
    sums = np.pad(sums, ((0, 0), (1, 0)))
    n = left.shape[1] + 1
    return _mix((sums[:, right.shape[1]:] - sums[:, :n]) * power(pow(_FACTOR, -1, 1 << 64), n))


def _matches(least: int):
    """A function from sorted suffixes to the passages that neighbours share, with `other`, and to
    the stretches around places with a crowded start, without it."""
    def stretches(doc, place, first, count, left, right) -> pa.RecordBatch:
        row = np.repeat(np.arange(len(doc)), count)
        start = first[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
        keys = _stretch_hashes(left, right)[row, start - place[row] + left.shape[1]]
        return pa.RecordBatch.from_pydict({
            "doc_id": doc[row], "place": place[row], "start": start, "end": start + least,
            "other": pa.nulls(len(row), pa.int64()), "key": keys.view("i8")})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            codes = lambda name: np.frombuffer(
                b"".join(batch.column(name).to_pylist()), ">u2").reshape(batch.num_rows, -1)
            rows = [batch.column(n).to_numpy() for n in ("doc_id", "place", "first", "count", "start")]
            rows += [codes("right"), codes("left")]
            if held is not None:
                rows = [np.concatenate([h, r]) for h, r in zip(held, rows)]
            doc, place, first, count, start, right, left = rows
            for k in range(1, NEIGHBOURS + 1):
                near = np.flatnonzero((start[k:] == start[:-k]) & (doc[k:] != doc[:-k]))
                after, before = _same(right[near], right[near + k]), _same(left[near], left[near + k])
                long = after + before >= least
                near, after, before = near[long], after[long], before[long]
                for own, other in ((near, near + k), (near + k, near)):
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc[own], "place": place[own], "start": place[own] - before,
                        "end": place[own] + after, "other": doc[other],
                        # matches need no look-up; keys of their own spread them
                        "key": _mix(_mix(doc[own].view("u8")) + place[own].view("u8")).view("i8")})
            # one more row than is compared shows that a start is crowded
            far = np.flatnonzero(start[NEIGHBOURS + 1:] == start[:-NEIGHBOURS - 1])
            crowded = np.unique(far[:, None] + np.arange(NEIGHBOURS + 2))
            for some in np.split(crowded, range(4096, len(crowded), 4096)):
                yield stretches(*(r[some] for r in (doc, place, first, count, left, right)))
            held = [r[-NEIGHBOURS - 1:] for r in rows]
    return compare


# Overlapping or touching stretches joined, in order
_JOINED = """aggregate(array_sort(found), cast(array() AS array<struct<start:long,end:long>>),
    (done, s) -> CASE WHEN size(done) > 0 AND s.start <= element_at(done, -1).end
        THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
            'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end))))
        ELSE concat(done, array(s)) END)"""


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """For each document that shares a passage of `least` words or more with another: doc_id, the
    passages as (start, end) in words with the end exclusive, the words in them, and the smallest
    doc_id seen with one of them.

    Words are runs of anything but ASCII white space.  Rows without a doc_id or text take no part;
    rows with the same doc_id count as one document.
    """
    suffixes = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
                .select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(_suffixes(least), "doc_id long, place long, first long, count long, "
                                              "start long, right binary, left binary"))
    sorted_ones = suffixes.repartition("start").sortWithinPartitions("start", "right", "left", "doc_id")
    found = sorted_ones.mapInArrow(_matches(least), "doc_id long, place long, start long, end long, "
                                                    "other long, key long")
    shared = (found.where("other IS NULL").groupBy("key")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"))
    # all that is found around one place holds the place, so it is one stretch
    around = (found.join(shared, "key", "left").where("other IS NOT NULL OR low IS NOT NULL")
              .groupBy("doc_id", "place")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                   F.min(F.expr("coalesce(other, if(low = doc_id, high, low))")).alias("other")))
    return (around.groupBy("doc_id")
            .agg(F.collect_set(F.struct("start", "end")).alias("found"),
                 F.min("other").alias("other_doc_id"))
            .select("doc_id", F.expr(_JOINED).alias("passages"), "other_doc_id")
            .select("doc_id", "passages", F.expr(
                "aggregate(passages, 0L, (n, s) -> n + s.end - s.start)").alias("n_words"),
                "other_doc_id"))
