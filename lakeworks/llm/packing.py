"""Words of a batch side by side in one buffer, with one blank after each, so
that every phrase is a single span of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one span after the other."""
    ends = np.cumsum(lengths)
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def pack(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buffer, starts, ends) of the words data[starts[i]:ends[i]] after packing."""
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    packed = gather(data, starts, lengths)
    packed[after - 1] = 32
    return packed, after - lengths, after - 1


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as a string column."""
    offsets = np.append(0, np.cumsum(ends - starts))
    text = pa.py_buffer(gather(data, starts, ends - starts).tobytes())
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), text)
