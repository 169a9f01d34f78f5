"""A compressed form of token ids.

Ids are cut into blocks that are compressed on their own, each with a checksum of what is stored, so a
damaged block is found before anything is read from it.  Zstandard sees the ids as they are, two bytes
each: repeated phrases are repeated bytes, and the rest is coded by frequency.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # ids
_CODEC = pa.Codec("zstd", compression_level=6)


def pack(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as bytes: the number of blocks, each block's ids, bytes and checksum, and
    then the blocks."""
    blocks = [ids[i:i + BLOCK].astype("<u2") for i in range(0, len(ids), BLOCK)]
    coded = [_CODEC.compress(block.tobytes(), asbytes=True) for block in blocks]
    heads = [struct.pack("<III", len(b), len(c), crc32(c)) for b, c in zip(blocks, coded)]
    return b"".join([struct.pack("<I", len(blocks)), *heads, *coded])


def unpack(data: bytes) -> np.ndarray:
    """The ids that `pack` was given; a ValueError names the first block that is damaged."""
    count = struct.unpack_from("<I", data)[0]
    at, blocks = 4 + 12 * count, [np.empty(0, "<u2")]
    for i in range(count):
        ids, size, check = struct.unpack_from("<III", data, 4 + 12 * i)
        if crc32(data[at:at + size]) != check:
            raise ValueError(f"block {i} is damaged")
        blocks.append(np.frombuffer(_CODEC.decompress(data[at:at + size], 2 * ids), "<u2"))
        at += size
    return np.concatenate(blocks)
