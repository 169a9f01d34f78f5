"""Mined phrases against counts of every phrase."""

import random
import re
import uuid
from collections import Counter

import pytest

from rawflow.llm.collocations import collocations
from rawflow.session import checkpoint_dir


def every_phrase(docs, least, top):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for phrase, a in f.items():
        lang, words = phrase[0], phrase[1:]
        if len(words) == 1 or a < least or len(words) == 2 and any(
                len(q) == 4 and q[0] == lang and words in (q[1:3], q[2:4]) and b >= least
                and 100 * b >= 50 * a for q, b in f.items()):
            continue
        parts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks = Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score


def mined(spark, docs, **options):
    return collocations(docs, f"{checkpoint_dir(spark)}/phrases-{uuid.uuid4()}", **options)


@pytest.mark.parametrize("top", [7, 1000])
def test_phrases_match_counts_of_all(spark, top):
    rng = random.Random(1)
    words = ["A", "b", "É", "é", "a.", "c,", "d\n", "e-f", "g\t"]
    docs = [(rng.choice(["en", "fr", None, "und"]), " ".join(
        rng.choices(words, [5, 4, 3, 2, 1, 1, 1, 2, 1], k=rng.randint(0, 60)))) for _ in range(200)]
    docs += [("en", None), ("en", ""), ("xx", "a b c " * 3000), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, 1, "w") for d in docs],
                                  "lang string, text string, f int, w1 string").repartition(5)
    got = [tuple(r) for r in mined(spark, table, top=top).collect()]
    assert sorted(got) == [*every_phrase(docs, 10, top)]


def test_no_documents(spark):
    assert mined(spark, spark.createDataFrame([], "lang string, text string")).collect() == []
