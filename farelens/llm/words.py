"""Hashes of words and word shingles for whole columns of text, computed on their bytes.

A word is a run of bytes other than space and the ASCII controls 9 to 13; A-Z count as
a-z. Two texts have the same hashes exactly when they have the same words, up to the
negligible chance of a 64-bit collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
#: Texts are hashed in runs of about this many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_STEP = 0x9E3779B97F4A7C15
_PLACE = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each text starts and the last ends."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def runs(at: np.ndarray, most: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into consecutive runs of at most ``most`` bytes, or one longer text."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield first, last
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP, np.uint64), np.full(size, pow(_STEP, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE) -> np.ndarray:
    """A hash of the bytes of each span; ``codes`` stand for the byte values."""
    up, down = _powers(1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words start and the last end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return span_hashes(data, starts, ends, _FOLDED), np.searchsorted(starts, at)


def shingle_sets(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes; one for a text of fewer words."""
    words, first = word_hashes(data, at)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    shingles = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        shingles += padded[k : k + len(words)] * _PLACE[k]
    shingles = mix(shingles)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a : b - SHINGLE + 1])
        elif b > a:
            yield mix(np.array([(words[a:b] * _PLACE[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def column_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """:func:`shingle_sets` over a whole column, in runs of bounded size."""
    data, at = text_bytes(column)
    for a, b in runs(at):
        yield from shingle_sets(data[at[a] : at[b]], at[a : b + 1] - at[a])
