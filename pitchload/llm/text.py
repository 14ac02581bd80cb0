"""Vectorised hashing of many texts at once, for use inside tasks.

Texts of an Arrow column are seen as one array of UTF-8 bytes with offsets. Sums of
byte values times powers of an odd number, modulo 2^64, give the fingerprint of any
stretch from two look-ups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: White space that separates words, as a Java regular expression class and as bytes.
SPACE_CLASS = r"[\x20\x09-\x0D]"
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(count, _BASE, np.uint64)
    down = np.full(count, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Fingerprints:
    """Fingerprints of stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(1 << max(16, len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_of(self, length: int) -> np.ndarray:
        """Fingerprints of all stretches of ``length`` values, by start."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:length + count] - self.sums[:count]) * self.down[:count])


def byte_fingerprints(data: np.ndarray) -> Fingerprints:
    return Fingerprints(_BYTE_VALUES[data])


def bytes_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column without nulls as one byte array, and where each begins;
    the last offset is the end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Cut rows into blocks of about ``size`` bytes; a longer text is a block of its own."""
    found, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        found.append((first, last))
        first = last
    return found


def word_bounds(data: np.ndarray, offsets: np.ndarray, separates: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words between bytes that separate them, and the number of the first word of each text
    (with the total as last entry). No word crosses from one text into the next."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~separates[data]
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner + 1]
    last[inner - 1] = solid[inner]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)
