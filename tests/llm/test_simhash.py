"""Near-duplicate groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from rawflow.llm.simhash import (allocate, connected_labels, drop_near_duplicates, links,
                                 near_duplicates)


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, most):
    """fingerprint -> smallest reachable fingerprint."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= most and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


# texts made up for the test
def made_up_texts():
    rng = random.Random(5)
    words = ["tap", "Water", "pipe", "é", "flow", "well", "pump", "lake", "x1", "SPRING"]
    base = " ".join(rng.choices(words, k=300)).split()
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "a\x0bb c d e", "ü ü ü ü ü"]
    for _ in range(40):
        copy = list(base)
        for i in rng.sample(range(300), rng.choice([0, 1, 2, 5, 30])):
            copy[i] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts


def test_documents_match_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    rows += [rows[10], (None, texts[9], None), (None, "nothing like it at all here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {plain_fingerprint(t) for _, t, _ in rows}
    label = plain_groups(prints, 4)
    least = {}
    for i, t, _ in rows:
        g = label[plain_fingerprint(t)]
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    want = sorted((i is None, i or 0, plain_fingerprint(t), least[label[plain_fingerprint(t)]])
                  for i, t, _ in rows)
    mine = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint % 2**64, r.component_id)
                  for r in got)
    assert mine == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(label.values()))


def test_crowded_values_lose_no_link(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
              for c in centres for _ in range(40)}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "print long")
    for most in (3, 4):
        want = plain_groups(prints, most)
        for crowd in (3, 5000):
            got = {r.node % 2**64: r.label for r in
                   connected_labels(links(df, most, crowd=crowd)).collect()}
            groups = {}
            for p in prints:
                groups.setdefault(want[p], set()).add(got.get(p, ("alone", p)))
            assert all(len(g) == 1 for g in groups.values())
            assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0


def test_thresholds_take_the_cheapest_split():
    costs = [[0, 1, 9, 90], [0, 5, 6, 7], [0, 4, 50, 500]]
    assert allocate(costs, 2) == [0, 2, 0] or sum(allocate(costs, 2)) == 2
    best = min((sum(c[t + 1] for c, t in zip(costs, ts)), ts) for ts in
               [(a, b, 2 - a - b) for a in range(-1, 3) for b in range(-1, 3)
                if -1 <= 2 - a - b <= 2])
    assert sum(c[t + 1] for c, t in zip(costs, allocate(costs, 2))) == best[0]
