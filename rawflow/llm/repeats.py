"""Runs of repeated words in documents, such as a menu or a sentence written many times over.

A run is a stretch of words that repeats with a smallest period and can't be extended.  Runs are
found with an enhanced suffix array over the words.  Each interval of suffixes with a common start
of `depth` words is split in two; for each suffix of the smaller half the inverse suffix array tells
whether the suffix `depth` words before or after it lies in the other half.  If so, a square (twice
the same words) stands there that no word to the right extends.  Moving it to the left as long as
the words repeat gives the run.

A word that occurs less than three times in a text can't lie in a run of three periods, so the
suffix array covers only the stretches between such words.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rawflow.llm.texts import text_udf, utf8

LEAST_WORDS = 24  # a run's least length, and
LEAST_PERIODS = 3  # how often its period must fit into it
_BLOCK = 1 << 22  # bytes of text that share one suffix array
RESULT = ("n_words long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs array<struct<start:long,length:long,period:long>>, collapsed string")

_TYPES = [*[pa.int64()] * 6, pa.list_(pa.struct(
    [(name, pa.int64()) for name in ("start", "length", "period")])), pa.string()]


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array, its inverse, and how many words each suffix shares with the one before."""
    n = len(words)
    # ranks by the first 1, 2, 4... words: how many suffixes are smaller
    _, number, alike = np.unique(words, return_inverse=True, return_counts=True)
    ranks = [(np.cumsum(alike) - alike)[number].astype("i4")]
    unsure, width = np.arange(n), 1
    while len(unsure):
        now = ranks[-1]
        after = unsure + width
        key = now[unsure] * np.int64(n + 1) + np.where(after < n, now[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        key, unsure = key[order], unsure[order]
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.concatenate([[True], now[unsure[1:]] != now[unsure[:-1]]])
        place = np.arange(len(unsure))
        ahead = place[fresh][np.cumsum(fresh) - 1] - place[group][np.cumsum(group) - 1]
        new = now.copy()
        new[unsure] += ahead.astype("i4")
        ranks.append(new)
        width *= 2
        alone = fresh & np.concatenate([fresh[1:], [True]])
        unsure = unsure[~alone]
    place = ranks[-1]
    order = np.empty(n, "i8")
    order[place] = np.arange(n)
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, "i8")
    for level in range(len(ranks) - 1, -1, -1):
        same = np.flatnonzero(np.maximum(a, b) < n)
        same = same[ranks[level][a[same]] == ranks[level][b[same]]]
        a[same] += 1 << level
        b[same] += 1 << level
        common[same + 1] += 1 << level
    return order, place, common


def _halves(common: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each interval of suffixes and each place where it is split: the depth, and the first and
    last suffix of the smaller half and of the other."""
    depth = common.tolist()
    first, last, open_ = [0] * len(depth), [len(depth) - 1] * len(depth), []
    for k, d in enumerate(depth):
        while open_ and depth[open_[-1]] >= d:
            last[open_.pop()] = k - 1
        first[k] = open_[-1] if open_ else 0
        open_.append(k)
    split = np.flatnonzero(common)
    left = np.array(first, "i8")[split], split - 1
    right = split, np.array(last, "i8")[split]
    small = left[1] - left[0] < right[1] - right[0]
    return (common[split], *(np.where(small, a, b) for a, b in zip(left, right)),
            *(np.where(small, b, a) for a, b in zip(left, right)))


def _squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares that the next word to the right doesn't extend."""
    order, place, common = _suffixes(words)
    found = [np.empty((2, 0), "i8")]
    halves = np.array(_halves(common))
    sizes = np.cumsum(halves[2] - halves[1] + 1)
    cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, 1 << 20), "right")
    for a, b in zip(cuts, [*cuts[1:], len(sizes)]):  # bounds the memory
        depth, first, last, low, high = halves[:, a:b]
        size = last - first + 1
        depth, low, high = (np.repeat(x, size) for x in (depth, low, high))
        here = order[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)]
        for other in (here + depth, here - depth):
            inside = (other >= 0) & (other < len(words))
            at = place[np.where(inside, other, 0)]
            hit = inside & (low <= at) & (at <= high)
            found.append(np.array([np.minimum(here, other)[hit], depth[hit]]))
    return tuple(np.concatenate(found, axis=1))


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in an array of word numbers, by start and period."""
    start, period = _squares(words)
    end = start + 2 * period
    needed = end - np.maximum(least_words, least_periods * period)
    for back in range(1, 9):  # most squares can't be moved far enough to the left
        at = np.maximum(start - back, 0)
        fits = (needed >= 0) & ((start - back < needed) | (words[at] == words[at + period]))
        start, period, end, needed = (x[fits] for x in (start, period, end, needed))
    runs, ends = [], defaultdict(list)
    for i in np.lexsort([period, end]):
        s, p, e = int(start[i]), int(period[i]), int(end[i])
        if any(p % q == 0 and first <= s for first, q in ends[e]):
            continue  # the same run with a multiple of its period
        step = 16
        while s:
            back = min(step, s)
            other = np.flatnonzero(words[s - back:s] != words[s - back + p:s + p])
            if len(other):
                s -= back - 1 - int(other[-1])
                break
            s, step = s - back, 2 * step
        ends[e].append((s, p))
        if e - s >= max(least_words, least_periods * p):
            runs.append((s, e - s, p))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words."""
    number, ids, starts = count(), [], [0]
    for words in texts:
        # no word number is shared between texts, and one of its own ends each text
        known = defaultdict(number.__next__)
        ids.append(np.fromiter(map(known.__getitem__, words), "i8", len(words)))
        ids.append(np.array([next(number)]))
        starts.append(starts[-1] + len(words) + 1)
    ids = np.concatenate([*ids, np.empty(0, "i8")])
    often = np.bincount(ids, minlength=1)[ids] >= LEAST_PERIODS
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]]).astype("i1")))
    first, after = edges[::2], edges[1::2]
    long = after - first >= LEAST_WORDS
    first, after = first[long], after[long]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(first):
        size = after - first + 1  # with the word behind the stretch, which gets a number of its own
        ends = np.cumsum(size)
        chosen = np.arange(ends[-1]) + np.repeat(first - ends + size, size)
        words = ids[chosen]
        words[ends - 1] = ids.max() + 1 + np.arange(len(ends))
        for start, length, period in find_runs(words):
            text = int(np.searchsorted(starts, chosen[start], "right")) - 1
            runs[text].append((int(chosen[start]) - starts[text], length, period))
    return runs


def _describe(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [*compress(words, kept.tolist())]
    return (*best, 1000 * best[1] // best[2] if runs else None,
            [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode())


def _repeats(texts: pa.Array) -> pa.Array:
    rows, block, size = [], [], 0

    def close() -> None:
        for words, runs in zip(block, _runs_of(block)):
            rows.append((len(words), len(runs), *_describe(words, runs)))
        block.clear()
    for text in utf8(texts):
        block.append(text.split())  # at the white space of ASCII
        size += len(text)
        if size > _BLOCK:
            close()
            size = 0
    close()
    names = ("n_words", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed")
    return pa.StructArray.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)] if rows else
        [pa.array([], kind) for kind in _TYPES], names)


def repeats(text: Column | str) -> Column:
    """The runs of repeated words in each whole text, as a struct: the numbers of words and of runs;
    start, length, period and thousandths of length by period of the run that repeats most often
    (null without one; of equal ones the first, then the shorter period); all runs by start and
    period; and the text without repetitions, its words joined by one space.

    Words are split at white space of ASCII and numbered from 0.  A null text counts as empty."""
    return text_udf(_repeats, RESULT)(text)
