"""Vectorised word and shingle hashes over Arrow string columns.

Words are runs of bytes other than ASCII white space, compared with A-Z in
lower case.  A word's hash is a polynomial over its bytes modulo 2**64, read off
one running sum per slice of text, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17
ROWS_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        _powers["up"] = np.cumprod(np.full(size, _STEP, dtype=np.uint64))
        _powers["down"] = np.cumprod(np.full(size, _STEP_INVERSE, dtype=np.uint64))
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: no bytes)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and per row the position of its first word (one more at the end)."""
    starts, hashes = [], []
    at, total = 0, len(data)
    while at < total:
        end = min(at + SLICE_BYTES, total)
        while end < total:  # cut at white space, or else at the next row
            gap = np.flatnonzero(_SPACE[data[end:end + 4096]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + 4096, total)
        part = data[at:end]
        solid = ~_SPACE[part]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        rows = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        first[rows] = solid[rows]
        last[rows - 1] = solid[rows - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _power_tables(len(part) + 1)
        sums = np.cumsum(_BYTE[part] * up[:len(part)], dtype=np.uint64)
        before = np.where(begins > 0, sums[begins - 1], np.uint64(0))
        hashes.append(mix((sums[ends] - before) * down[begins]))
        starts.append(begins + at)
        at = end
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(starts, offsets)


def row_slices(offsets: np.ndarray, most: int = ROWS_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``most`` bytes of text each, or one longer row."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, end
        at = end


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its word ``size``-grams.

    A row with fewer words has its whole word sequence as its one shingle; a row
    without words has none.  Hashes are held for a few rows at a time.
    """
    data, offsets = text_buffer(column)
    for first, end in row_slices(offsets):
        words, bounds = word_hashes(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
        grams = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            grams = (grams + words[k:k + len(grams)]) * _STEP
        grams = mix(grams)
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo >= size:
                own = np.sort(grams[lo:hi - size + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            elif hi > lo:
                short = np.array([hi - lo], dtype=np.uint64)
                for k in range(lo, hi):
                    short = (short + words[k:k + 1]) * _STEP
                yield mix(short)
            else:
                yield np.zeros(0, dtype=np.uint64)


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a non-empty shingle set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
