"""Splitting a batch of texts into words and hashing every word, in numpy.

The texts of a batch lie in one byte buffer, so the cost is a few vector
operations a byte and no Python object is made for a word. Letters A-Z are
lower-cased, nothing else is changed. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes that belong to words: all but the blank and tab to carriage return.
NOT_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: Bytes that belong to words: digits, letters and all of other scripts.
LETTERS_DIGITS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])

_LANES = 8
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MUL = np.uint64(0x9E3779B97F4A7C15)
_MUL2 = np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MUL
    h = (h ^ (h >> np.uint64(29))) * _MUL2
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch: their hashes, their places in ``data``, and for text
    i the words ``first[i]`` to ``first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def of(self, text: int) -> slice:
        return slice(int(self.first[text]), int(self.first[text + 1]))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]]


def _hash(data: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    length = ends - starts
    out = mix(length.astype(np.uint64) * _MUL)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    todo = np.arange(len(starts))
    for lane in range(_LANES):
        if not len(todo):
            return out
        part = eight[starts[todo] + 8 * lane].view("<u8").ravel()
        part &= _MASK[np.minimum(length[todo] - 8 * lane, 8)]
        out[todo] = mix(out[todo] ^ part)
        todo = todo[length[todo] > 8 * (lane + 1)]
    for i in todo:  # longer than 64 bytes: seldom
        out[i] = xxhash.xxh64_intdigest(raw[starts[i]:ends[i]])
    return out


def split(texts: pa.Array, belongs: np.ndarray = NOT_BLANK, hashed: bool = True) -> Words:
    """Words of every text: longest runs of bytes that belong to words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    # a blank before and after every text keeps words of neighbours apart
    raw = b"\n" + b"\n".join(texts.to_pylist()).translate(_LOWER) + b"\n" * 72
    data = np.frombuffer(raw, np.uint8)
    inside = belongs[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    begins = offsets - offsets[0] + np.arange(len(offsets)) + 1
    first = np.searchsorted(starts, begins)
    return Words(raw, starts, ends, first, _hash(data, raw, starts, ends) if hashed else np.empty(0, np.uint64))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of at most ``size`` bytes of text, or
    one row, so that memory stays bounded however many long texts meet."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        begin = 0
        while begin < len(total):
            done = int(total[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
