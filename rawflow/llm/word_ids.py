"""Texts as numbers of their distinct words, for tokenizers that give a word the same ids anywhere.

Arrow cuts a block of texts, tells its distinct words and later copies their ids into the places of
the texts, so Python handles each distinct word once and no other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rawflow.llm.texts import flat


def _bytes(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*members]] = True
    return table


_SPACE = _bytes(b" \t\n\v\f\r")
# what surely isn't white space: four lead bytes begin white space outside ASCII too
_FULL = _bytes(bytes({*range(33, 256)} - {0xC2, 0xE1, 0xE2, 0xE3}))
_LETTER = _bytes(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _bytes(b".,;:!?)\"&*$%#")  # neither in contractions nor in the names of special tokens


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of texts that lie in `data` one after the other, and at which word each text begins
    and the last one ends.

    Words begin with the white space before them, and a letter and a following mark are parted.
    Byte-level tokenizers split their input at all these borders.
    """
    border = np.zeros(len(data) + 1, bool)
    if len(data):
        border[:-2] = _SPACE[data[:-1]] & _FULL[data[1:]]
        border[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    border[offsets - 1] = False  # what follows a text's last character belongs to the next text
    border[offsets] = True
    starts = np.flatnonzero(border)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def joined(parts: pa.LargeBinaryArray, places: pa.Array, cuts: np.ndarray) -> pa.LargeBinaryArray:
    """The parts at `places` one after the other, as one value from each cut to the next."""
    found = parts.take(places)
    if found.null_count:
        raise ValueError("a place names no part")
    data, ends = flat(found)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(ends[cuts]), pa.py_buffer(data)])
