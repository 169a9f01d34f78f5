"""Quality rules for documents: fixed counts and a classifier trained on labelled rows.

The classifier is a logistic regression over hashed character trigrams and hashed words and word
pairs.  A text's score is the mean weight of its n-grams, so long and short texts compare; the
score becomes a probability by a second, one-variable regression on labelled rows that the first
did not see.  Training uses Spark ML on a bounded sample of labelled rows; scoring runs over Arrow
batches of whole texts with the weights, which have a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from rawflow.llm.texts import blocks, table, text_udf, utf8
from rawflow.session import cut_lineage

CHAR_SLOTS = WORD_SLOTS = 1 << 12
SYMBOLS = b"#*$%&|<>"
SCALE = 100.0  # n-gram shares are small; this brings them near 1 for the regularisation
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _slots(hashes: np.ndarray, count: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)).astype("i8") % count


def _grams(data: np.ndarray, offsets: np.ndarray):
    """For the texts in a block: the slots of all their n-grams as two arrays, characters and
    words, each with the first and last index that belong to each text."""
    raw = data.astype("u8")
    chars = _slots(raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:], CHAR_SLOTS)
    first = offsets[:-1]
    yield chars, first, np.maximum(first, offsets[1:] - 2)
    # words, broken at white space and between texts
    solid = ~_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], solid])
    starts = np.flatnonzero(solid & (~before[:-1] | border[:-1]))
    ends = np.flatnonzero(solid & (~np.append(solid[1:], False) | border[1:])) + 1
    # the hash of any stretch of bytes from running sums
    powers = np.full(len(data) + 1, _FACTOR, "u8")
    powers[0] = 1
    powers = np.cumprod(powers)
    inverse = np.full(len(data) + 1, pow(_FACTOR, -1, 1 << 64), "u8")
    inverse[0] = 1
    inverse = np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((raw + np.uint64(1)) * powers[:-1])])
    words = _slots((sums[ends] - sums[starts]) * inverse[starts], WORD_SLOTS)
    pairs = _slots((sums[ends[1:]] - sums[starts[:-1]]) * inverse[starts[:-1]], WORD_SLOTS)
    first, last = np.searchsorted(starts, offsets[:-1]), np.searchsorted(starts, offsets[1:])
    yield CHAR_SLOTS + words, first, last
    yield CHAR_SLOTS + pairs, first, np.maximum(first, last - 1)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's n-grams, of each kind, added up."""
    found = []
    for data, offsets in blocks(texts):
        score = np.zeros(len(offsets) - 1)
        for slots, first, last in _grams(data, offsets) if len(data) > 2 else ():
            sums = np.concatenate([[0.0], np.cumsum(weights[slots])])
            last = np.minimum(last, len(slots))
            first = np.minimum(first, last)
            score += (sums[last] - sums[first]) / np.maximum(last - first, 1)
        found.append(score * SCALE)
    return np.concatenate(found or [np.zeros(0)])


def _features(batches):
    """Labelled texts as sparse vectors of scaled n-gram shares."""
    for batch in batches:
        rows = []
        for text, quality, held_out in zip(*batch.columns):
            shares = np.zeros(CHAR_SLOTS + WORD_SLOTS)
            for data, offsets in blocks(pa.array([text.as_py()], pa.string())):
                for slots, first, last in _grams(data, offsets) if len(data) > 2 else ():
                    slots = slots[first[0]:last[0]]
                    shares += np.bincount(slots, minlength=len(shares)) / max(len(slots), 1)
            used = np.flatnonzero(shares)
            rows.append({"quality": quality.as_py(), "held_out": held_out.as_py(), "features": {
                "type": 0, "size": len(shares), "indices": used, "values": shares[used] * SCALE}})
        vector = pa.struct([("type", pa.int8()), ("size", pa.int32()),
                            ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([("quality", pa.int32()), ("held_out", pa.bool_()),
                             ("features", vector)]))


@dataclass
class QualityModel:
    """N-gram weights, and slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 2000) -> QualityModel | None:
    """A model of `labels.quality` (1 good, 0 bad) from at most `max_rows` labelled documents,
    chosen by a hash of doc_id; every fourth serves for calibration.

    Rows with a null doc_id or label are left out; of contradictory labels the lower holds.
    Returns None where either class is missing, since nothing can be learned then.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_rows))
    # at most max_rows short rows are broadcast
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("text", "quality", F.expr("pmod(xxhash64(doc_id, 2), 4) = 0")
                     .alias("held_out")))
    rows = cut_lineage(texts.mapInArrow(_features, StructType([
        StructField("quality", IntegerType()), StructField("held_out", BooleanType()),
        StructField("features", VectorUDT())])))
    seen = {(r["held_out"], r["quality"]) for r in rows.select("held_out", "quality").distinct()
            .collect()}
    if {q for _, q in seen} != {0, 1}:
        return None
    split = len(seen) == 4
    fit = rows.where("NOT held_out") if split else rows
    model = LogisticRegression(labelCol="quality", regParam=0.0005, standardization=False,
                               maxIter=30).fit(fit)
    weights = model.coefficients.toArray()
    slope, offset = 1.0, model.intercept
    if split:
        raw = model.transform(rows.where("held_out")).select("quality", array_to_vector(
            F.array(vector_to_array("rawPrediction")[1])).alias("features"))
        scaled = LogisticRegression(labelCol="quality", regParam=0.01, maxIter=20).fit(raw)
        slope = float(scaled.coefficients[0])
        offset = slope * model.intercept + scaled.intercept
    return QualityModel(weights, slope, offset)


def _repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows that occur twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen, again = set(), set()
    for run in runs:
        (again if run in seen else seen).add(run)
    ends = covered = 0
    for i, run in enumerate(runs):
        if run in again:
            covered += i + window - max(ends, i)
            ends = i + window
    return covered


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, lines, repeats = [], [], []
    for text in utf8(texts):
        found = text.split()  # bytes: splits at ASCII white space only
        words.append(len(found))
        full = [line for line in text.split(b"\n") if line.strip()]
        lines.append(len(full) - len(set(full)))
        repeats.append(_repeated_words(found))
    chars, symbols = [], []
    for data, offsets in blocks(texts):
        for counts, flags in ((chars, (data & 0xC0 != 0x80) & ~_SPACE[data]),
                              (symbols, np.isin(data, list(SYMBOLS)))):
            sums = np.concatenate([[0], np.cumsum(flags)])
            counts.append(np.diff(sums[offsets]))
    whole = lambda parts: np.concatenate(parts or [np.zeros(0)]).astype("i8")
    return {"n_words": np.array(words, "i8"), "word_chars": whole(chars),
            "n_symbols": whole(symbols), "n_dup_lines": np.array(lines, "i8"),
            "n_repeat_words": np.array(repeats, "i8")}


FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, probability double, kept boolean")


def judge(text: Column | str, model: QualityModel | None, keep_from: float = 0.5) -> Column:
    """A struct with the counts of a text, whether it fails the fixed rules, the probability that
    it is good, and the verdict `kept`.

    Words are runs of anything but ASCII white space.  A text fails the rules with under 10 words
    or when over a fifth of its words stand in repeated windows of five.  Otherwise it is kept if
    its probability is `keep_from` or more; without a model the probability is null and the rules
    decide alone.  A null text counts as empty.
    """
    def run(texts: pa.Array) -> pa.Array:
        found = _counts(texts)
        failed = (found["n_words"] < 10) | (
            100 * found["n_repeat_words"] > 20 * found["n_words"])
        if model is None:
            good, kept = pa.nulls(len(texts), pa.float64()), ~failed
        else:
            good = 1 / (1 + np.exp(-(model.slope * _scores(texts, model.weights) + model.offset)))
            kept = ~failed & (good >= keep_from)
        return table(found | {"base_failed": failed, "probability": good, "kept": kept})

    return text_udf(run, f"struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>")(text)


def quality_rules(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """doc_id and the fields of `judge` for every document, with a model trained on `labels`."""
    found = judge("text", train(docs, labels), keep_from)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """The documents that `judge` keeps, with all their columns."""
    return docs.where(judge("text", train(docs, labels), keep_from)["kept"])
