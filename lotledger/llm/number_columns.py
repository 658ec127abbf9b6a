"""Columns of numbers as compressed bytes, to store and shuffle them in few rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(x: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes before all second ones: the high bytes of small numbers take no room then."""
    return pa.compress(x.view(np.uint8).reshape(len(x), -1).T.tobytes(), "zstd", asbytes=True) if len(x) else b""


def unpacked(data: bytes, kind, n: int) -> np.ndarray:
    """The `n` numbers of type `kind` that `packed` stored."""
    if not n:
        return np.empty(0, kind)
    size = np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, n * size, "zstd"), np.uint8).reshape(size, n).T.copy().view(kind)[:, 0]
