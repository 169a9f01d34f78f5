"""Token ids of a corpus in compressed files, in ascending order of doc_id.

The documents are dealt to tasks by ranges of doc_id.  Each task turns runs of whole documents into
chunks: the documents' ids and lengths, and all their token ids packed by `id_coder`.  Spark writes
and reads the chunks as rows of binary data, so the files can lie on any storage it knows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rawflow.llm.id_coder import pack, unpack
from rawflow.llm.texts import blocks, flat
from rawflow.llm.word_ids import cut_words, joined

BYTE_FILE = "byte_bpe_50k.json"
CHUNK_IDS = 4_000_000
KEPT_WORDS = 500_000
_BLOCK = 1 << 22  # bytes of text whose words are looked up together
_JOINED = 30  # words that the library gets as one text
_PLAIN = re.compile(r" \S[^ ]*").fullmatch


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer, which sees each new word once."""

    def __init__(self, path: str):
        self.tokens = Tokenizer.from_file(path)
        names = self.tokens.get_vocab()
        self.spaced = np.zeros(max(names.values()) + 1, bool)
        self.spaced[[i for name, i in names.items() if name.startswith("\u0120")]] = True
        self.seen: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u2") for found in
                self.tokens.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Words whose only space is their first character are encoded many at a time: each
        begins at the next token with a space."""
        texts = [word.decode() for word in words]
        plain = [text for text in texts if _PLAIN(text)]
        ids = np.concatenate([np.empty(0, "<u2"), *self._ids(
            ["".join(plain[i:i + _JOINED]) for i in range(0, len(plain), _JOINED)])])
        starts = [*(2 * np.flatnonzero(self.spaced[ids])).tolist(), 2 * len(ids)]
        data = ids.tobytes()
        self.seen.update((text.encode(), data[a:b])
                         for text, a, b in zip(plain, starts[:-1], starts[1:], strict=True))
        others = [text for text in texts if not _PLAIN(text)]
        self.seen.update((text.encode(), found.tobytes())
                         for text, found in zip(others, self._ids(others)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        for data, offsets in blocks(texts, _BLOCK):
            words, cuts = cut_words(data, offsets)
            distinct = words.dictionary.to_pylist()
            new = [word for word in distinct if word not in self.seen]
            self._learn(new)
            ids = pa.array([*map(self.seen.__getitem__, distinct)], pa.large_binary())
            found, ends = flat(joined(ids, words.indices, cuts))
            yield from np.split(found.view("<u2"), ends[1:-1] // 2)
            if len(self.seen) > KEPT_WORDS:
                for word in new:
                    del self.seen[word]


@cache
def encoder(path: str) -> ByteEncoder:
    """The worker's one encoder for a file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return ByteEncoder(path)


def byte_file(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_FILE)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0,
                 chunk_ids: int = CHUNK_IDS) -> None:
    """Encode every whole text, append `end_id` to each and write the chunks to the new folder
    `path`.  A null text counts as empty; rows without a doc_id come first."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, parts, size, number = [], [], 0, 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "number": [number], "n_ids": [size],
                "docs": pa.array([docs], pa.list_(pa.int64())),
                "lengths": pa.array([[*map(len, parts)]], pa.list_(pa.int64())),
                "packed": pa.array([pack(np.concatenate(parts))], pa.binary())})

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), encoder(vocabulary).encode(batch.column(1)))

        for doc, ids in encoded():
            docs.append(doc)
            parts.append(np.append(ids, np.uint16(end_id)))
            size += len(ids) + 1
            if size >= chunk_ids:
                yield chunk()
                docs, parts, size, number = [], [], 0, number + 1
        if docs:
            yield chunk()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(chunks, "part long, number long, n_ids long, docs array<long>, lengths array<long>, "
                         "packed binary").write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the ids of all documents before it) and ids (little-endian unsigned 32-bit
    integers, the end id included) of every document in the files.  Damaged blocks raise."""
    stored = spark.read.parquet(path)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # one short row for each chunk
    starts = stored.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0))
                           .alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids = unpack(row["packed"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            begins = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["docs"], pa.int64()), pa.array(begins + row["start"]),
                pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                ["doc_id", "start", "ids"])

    return (stored.drop("n_ids").join(starts, ["part", "number"])
            .select("start", "docs", "lengths", "packed")
            .mapInArrow(documents, "doc_id long, start long, ids binary"))
