"""Hashes of words and byte windows over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15 | 1)
_INVERSE = U64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: ASCII white space, which separates words.
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to n at least."""
    if len(_powers[0]) <= n:
        for at, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(n + n // 4 + 2, base, U64)
            factors[0] = 1
            _powers[at] = np.multiply.accumulate(factors)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def byte_blocks(column: pa.Array, most: int = 1 << 17) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the first text, bytes, offsets) of stretches of texts with at most `most` bytes, or of one longer text.

    Null texts count as empty. Offsets start at 0 and have one entry more than there are texts.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def in_stretches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most `most` bytes of text, or with one longer text."""
    for batch in batches:
        for row, _, offsets in byte_blocks(batch.column("text"), most):
            yield batch.slice(row, len(offsets) - 1)


def _sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * _grown(len(data))[0][: len(data)], out=out[1:])
    return out


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each `width` bytes of `data`, by the position where they start."""
    if len(data) < width:
        return np.empty(0, U64)
    sums = _sums(data)
    return mixed((sums[width:] - sums[:-width]) * _powers[1][: len(data) - width + 1])


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of each word: what lies between the bytes that the table `breaks` marks, within one text."""
    inner = np.zeros(len(data) + 1, bool)
    inner[:-1] = ~breaks[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inner[:-1]
    before[offsets] = False  # a text's first byte starts a word
    starts = np.flatnonzero(inner & ~before)
    after = np.ones(len(data) + 1, bool)
    after[:-1] = inner[:-1]
    after[offsets] = False
    # A word ends where a break or the next text begins.
    return starts, np.flatnonzero(np.concatenate([[False], inner[:-1] & ~(inner[1:] & after[1:])]))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    sums = _sums(data)
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, first word of each text and the number of words): words are what ASCII white space separates, A-Z lower-cased."""
    if not len(data):
        return np.empty(0, U64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    return span_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `words` words, as sorted hashes; a shorter text is one shingle, one without words has none."""
    hashes, firsts = word_hashes(data, offsets)
    factors = mixed(np.arange(1, words + 1, dtype=U64)) | U64(1)
    joined = np.zeros(max(0, len(hashes) - words + 1), U64)
    for at, factor in enumerate(factors):
        joined += hashes[at : at + len(joined)] * factor
    joined = mixed(joined)
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if end - start >= words:
            yield np.unique(joined[start : end - words + 1])
        elif end > start:
            yield mixed((hashes[start:end] * factors[: end - start]).sum(keepdims=True) + U64(end - start))
        else:
            yield np.empty(0, U64)
