"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_udf(make: Callable[[pa.Array], pa.Array], schema: str) -> Callable[..., Column]:
    """An Arrow UDF of a string column.  It is marked non-deterministic so that a filter on its
    result does not make Spark run it a second time."""
    def run(texts: pa.Array) -> pa.Array:
        return make(texts)
    return F.arrow_udf(run, schema).asNondeterministic()


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each begins and the last one ends.
    Null texts count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, "u1"), np.zeros(1, "i8")
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, "u1") if data is not None else np.empty(0, "u1")
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as (bytes, offsets) in runs of about `size` bytes, so that array work on them
    needs little memory.  A longer text makes a run of its own; null texts count as empty."""
    data, offsets = flat(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def table(columns: dict[str, object]) -> pa.StructArray:
    """A struct array out of named columns."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.StructArray.from_arrays(arrays, list(columns))


def with_fields(df: DataFrame, found: Column, *names: str) -> DataFrame:
    """`doc_id` and the named fields of the struct that `found` computes for each row."""
    return df.select("doc_id", found.alias("found")).select(
        "doc_id", *(F.col("found")[n].alias(n) for n in names))
