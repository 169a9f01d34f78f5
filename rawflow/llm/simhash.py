"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents are linked when their fingerprints differ in few bits, and
linked documents form groups.  Candidate pairs come from the general pigeonhole principle (Qin
et al., "GPH: Similarity Search in Hamming Space", 2018): when the 64 bits are dealt into m parts
and the parts get thresholds that add up to `max_bits - m + 1`, two fingerprints within `max_bits`
are within the threshold of at least one part.  Correlated bits are put in one part, and a small
dynamic program gives the parts the thresholds with the fewest expected candidates.

All work is on distinct fingerprints, so copies of a text cost nothing here.  A part value that
very many fingerprints share is not compared pair by pair; those fingerprints are linked through
the bit patterns between them (see `_dense_links`), which takes linear work and loses no link.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawflow.llm.texts import text_udf, utf8
from rawflow.operators.networks import connected_labels
from rawflow.session import cut_lineage

BITS = 64
SEED = 42
CROWD = 5000  # fingerprints sharing a part value that are still compared pair by pair
_SLICE = 1 << 16  # shingles whose bits are unpacked at a time


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()  # bytes: only A-Z changes, only ASCII white space splits
    if not words:
        return 0
    starts = [words[i:] for i in range(shingle_words)]
    shingles = map(b" ".join, zip(*starts)) if all(starts) else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, "i8")
    for i in range(0, len(hashes), _SLICE):
        octets = hashes[i:i + _SLICE].view("u1").reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype="i4")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a long.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A bit is set when it
    is set in over half the XXH64 hashes of the text's word shingles, repeats included.  A text
    with fewer words than a shingle is one shingle; a null text or one without words gives 0.
    """
    return text_udf(lambda texts: pa.array([_fingerprint(t, shingle_words) for t in utf8(texts)],
                                           pa.int64()), "long")(text)


def _bit_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """The 64 bit positions in `parts` groups of near equal size, correlated bits together.  The
    correlations cover all fingerprints; each task adds up a 64 x 64 matrix."""
    def count(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.unpackbits(octets.view("u1").reshape(-1, 8), axis=1, bitorder="little")
            signs = bits.astype("f4") * 2 - 1
            both += signs.T @ signs
            n += len(signs)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS, dtype="i4"),
                                          "same": both.ravel(), "n": np.full(BITS * BITS, n)})

    cells = (prints.select("print").mapInArrow(count, "cell int, same double, n long")
             .groupBy("cell").agg(F.sum("same"), F.sum("n")).collect())
    alike = np.zeros(BITS * BITS)
    for cell, same, n in cells:
        alike[cell] = abs(same) / max(n, 1)
    alike = alike.reshape(BITS, BITS)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(alike[np.ix_(group, free)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """One threshold for each part, adding up to `total`, with the least total cost.
    `costs[i][t + 1]` is the cost of threshold t in part i; threshold -1 skips the part."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, c in enumerate(cost, start=-1):
                if used + t not in step or spent + c < step[used + t][0]:
                    step[used + t] = (spent + c, [*chosen, t])
        best = step
    return best[total][1]


def _part_value(bits: list[int]) -> Column:
    mask = sum(1 << b for b in bits)
    return F.col("print").bitwiseAND(F.lit(_signed(mask)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: list[int], most: int) -> Column:
    """All masks of up to `most` of the given bits, as an array literal."""
    masks = [_signed(sum(1 << b for b in some))
             for k in range(most + 1) for some in combinations(bits, k)]
    return F.from_json(F.lit(str(masks)), "array<long>")


def _probes(part: int, bits: list[int], threshold: int) -> Column:
    """The part values within `threshold` of a fingerprint's own."""
    own = _part_value(bits)
    return F.transform(_flips(bits, threshold), lambda mask: F.struct(
        F.lit(part).alias("part"), own.bitwiseXOR(mask).alias("value"), own.alias("own")))


def _dense_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that crowd together, without comparing them pair by pair.

    Two fingerprints within `max_bits` have a bit pattern between them that is within half of it
    of both.  Each fingerprint goes to all patterns so near to it; those that meet at a pattern
    are chained to the smallest.  A pattern has a bounded number of neighbours, so no group of
    rows grows with the data.  Chained fingerprints may be up to twice the half apart, which is
    within `max_bits`; for an odd `max_bits` one side reaches a bit further and pairs are checked.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    around = prints.select("print", F.explode(_flips(list(range(BITS)), far)).alias("mask"))
    met = (around.select(F.col("print").bitwiseXOR(F.col("mask")).alias("middle"), "print")
           .groupBy("middle").agg(F.collect_set("print").alias("met")).where(F.size("met") > 1))
    if near == far:
        return met.select(F.array_min("met").alias("u"), F.explode("met").alias("v")).where("u < v")
    return (met.select(F.explode("met").alias("u"), "met")
            .select("u", F.explode("met").alias("v"))
            .where(f"u < v AND bit_count(u ^ v) <= {max_bits}").distinct())


def links(prints: DataFrame, max_bits: int = 4, parts: int = 3,
          crowd: int = CROWD) -> DataFrame:
    """(u, v) pairs of fingerprints that connect all fingerprints within `max_bits` of each other.

    `prints` holds distinct longs in the column `print`.  Every pair within `max_bits` is linked
    directly or, where over `crowd` fingerprints share a part value, through others as near.
    """
    groups = _bit_parts(prints, parts)
    values = F.array(*(F.struct(F.lit(i).alias("part"), _part_value(g).alias("value"))
                       for i, g in enumerate(groups)))
    index = prints.select("print", F.inline(values))
    sizes = index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    same = {r["part"]: r for r in sizes.groupBy("part").agg(
        F.sum(F.col("n") * F.col("n")).alias("pairs"), F.sum("n").alias("rows"),
        F.max("n").alias("most")).collect()}
    if not same:
        return prints.select(F.col("print").alias("u"), F.col("print").alias("v"))
    costs = []
    for i, bits in enumerate(groups):
        # expected candidates and the probes themselves, for thresholds 0, 1, ...
        reach = [sum(comb(len(bits), k) for k in range(t + 1)) for t in range(max_bits + 1)]
        costs.append([0.0, *(r * float(same[i]["pairs"] + same[i]["rows"]) for r in reach)])
    thresholds = allocate(costs, max_bits - parts + 1)
    probes = F.concat(*(_probes(i, bits, t)
                        for i, (bits, t) in enumerate(zip(groups, thresholds)) if t >= 0))
    # of two fingerprints with different part values only the one with the smaller value probes
    asked = (prints.select(F.col("print").alias("u"), F.inline(probes))
             .where("value >= own"))
    crowded = None
    if max(r["most"] for r in same.values()) > crowd:
        crowded = cut_lineage(sizes.where(F.col("n") > crowd).select("part", "value"))
        # a fingerprint that has a crowded value, or asks for one, may have partners there
        dense = (asked.select("part", "value", F.col("u").alias("print"))
                 .unionByName(index).join(crowded, ["part", "value"], "left_semi"))
        index = index.join(crowded, ["part", "value"], "left_anti")
    pairs = (asked.join(index, ["part", "value"])
             .where("value > own OR u < print")
             .where(f"bit_count(u ^ print) <= {max_bits}")
             .select("u", F.col("print").alias("v")))
    if crowded is not None:
        pairs = pairs.unionByName(_dense_links(dense.select("print").distinct(), max_bits))
    return pairs.distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, crowd: int) -> DataFrame:
    """doc_id, print, component_id and the group's own name `label` for every document."""
    prints = cut_lineage(docs.select("doc_id", fingerprint("text", shingle_words).alias("print")))
    first = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    labels = connected_labels(links(first.select("print"), max_bits, crowd=crowd))
    named = first.join(labels.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("label", "print").alias("label"))
    ids = named.groupBy("label").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(ids, "label").drop("least"), "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    crowd: int = CROWD) -> DataFrame:
    """For every document: doc_id, fingerprint (long) and component_id, the smallest doc_id that
    can be reached over fingerprints differing in at most `max_bits` bits.

    Null and empty texts share fingerprint 0 and are linked like any other.  Rows without a
    doc_id keep their row; they connect others but never name a group, so component_id is null
    only where no linked row has a doc_id.  Repeated rows are returned as often as they occur.
    """
    return _grouped(docs, shingle_words, max_bits, crowd).select(
        "doc_id", F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all
    its columns.  Of repeated rows one stays; a group without any doc_id keeps one row."""
    keep = (_grouped(docs, shingle_words, max_bits, CROWD)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("label").agg(F.min("print").alias("print"), F.min("doc_id").alias("id"))
            .select("print", F.coalesce("id", F.lit(-1)).alias("id"),
                    F.col("id").isNull().alias("unnamed")))
    keys = ["id", "unnamed", "print"]
    # the row is one column, so no name of its own can clash
    marked = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("id"),
                         F.col("doc_id").isNull().alias("unnamed"),
                         fingerprint("text", shingle_words).alias("print"))
    return marked.join(keep, keys).dropDuplicates(keys).select("row.*")
