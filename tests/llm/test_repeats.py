"""Runs of repeated words against a search of every period."""

import random

import numpy as np

from rawflow.llm import repeats


def every_run(words, least_words, least_periods):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i >= start + period:
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()
                   if n >= max(least_words, least_periods * p)), key=lambda r: (r[0], r[2]))


def texts(n):
    rng = random.Random(3)
    for _ in range(n):
        words = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(1, 90))
        at, period = rng.randrange(len(words)), rng.randint(1, 12)
        yield [w if i < at or rng.random() < 0.01 else words[at + (i - at) % min(period, len(words) - at)]
               for i, w in enumerate(words)]


def test_runs_match_a_search_of_every_period():
    for words in texts(500):
        codes = np.array([*map(ord, words)])
        for least in ((24, 3), (1, 2)):
            assert repeats.find_runs(codes, *least) == every_run(words, *least), words


def test_runs_of_texts(spark):
    lists = [*texts(200), ["tap", "water"] * 4000, ["one"], ["x"] * 24, ["x"] * 23]
    rows = [(i, "\n ".join(words), "n") for i, words in enumerate(lists)]
    rows += [(len(rows), None, "n"), (len(rows) + 1, " \t", "n"), (0, rows[0][1], "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = docs.select("doc_id", "runs", repeats.repeats("text").alias("found")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = lists[r.doc_id] if r.doc_id < len(lists) else []
        want = every_run(words, 24, 3)
        dropped = {i for start, n, period in want for i in range(start + period, start + n)}
        assert [tuple(run) for run in r.found.runs] == want
        assert (r.found.n_words, r.found.n_runs) == (len(words), len(want))
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(want, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert (r.found.start, r.found.length, r.found.period) == best
        assert r.found.exponent_milli == (1000 * best[1] // best[2] if want else None)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(repeats.repeats("text")).collect() == []
