"""Word hashes of whole Arrow text columns, computed on the UTF-8 bytes with numpy.

Words are runs of bytes other than space and tab to carriage return; A-Z count as a-z.
A column is handled in blocks of a quarter of a megabyte, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: (first row, bytes, offsets of each text and the end).

    A null counts as an empty text. A text longer than a block makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, raw[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the word number at which each text starts and ends."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)  # the byte before belongs to no word of this text
    fresh[1:len(data)] = ~word[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(word & fresh[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~word[1:]
    last[offsets[(offsets > 0)] - 1] = True
    ends = np.flatnonzero(word & last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text of a block, the sorted distinct hashes of its `width`-word shingles.

    A text with fewer words has its whole word sequence as one shingle; without words, none.
    """
    words, at = word_hashes(data, offsets)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - width + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined += words[k:k + n] * factors[k]
    joined = mix(joined)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            yield np.unique(joined[a:b - width + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * factors[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield words[:0]
