"""Whole columns of text as NumPy arrays: word positions, word hashes, shingles.

A word is a maximal run of bytes other than space and tab to carriage return.
Every word gets a 64-bit hash of its bytes; two different words share a hash
with a chance of about 2**-64, so a hash stands for its word everywhere in this
package. The cost is a few vectorised passes over the bytes, whatever the
number of texts, and the working memory does not depend on a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
SLICE_BYTES = 8 << 20
SHINGLE_WORDS = 5

_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def is_white(data: np.ndarray) -> np.ndarray:
    """True at spaces and at tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


class Words(NamedTuple):
    """One entry per word, in reading order."""

    doc: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n + 1 offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about limit bytes of text, one row at least."""
    for batch in batches:
        sizes = text_sizes(batch.column(column))
        ends = np.cumsum(sizes)
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_sizes(column: pa.Array) -> np.ndarray:
    """Bytes in each text."""
    return np.diff(text_bytes(column)[1])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), np.uint64)
    filled = 1
    while filled < n:
        step = min(filled, n - filled)
        out[filled:filled + step] = out[:step] * np.uint64(pow(base, filled, 1 << 64))
        filled += step
    return out


_TABLES = [_powers(_BASE, CHUNK_BYTES + 1), _powers(_INVERSE, CHUNK_BYTES + 1)]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray) -> np.ndarray:
    """Hash data[start:end] for each span: differences of one running sum."""
    up, down = _TABLES
    if len(data) >= len(up):
        up, down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.take(codes, data) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Every word of every text; lower makes A-Z equal to a-z."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    hashes, begins, finishes = [], [], []
    at = 0
    while at < len(data):
        to = _cut(data, first, at)
        inside = ~is_white(data[at:to])
        before = np.zeros(to - at, bool)
        before[1:] = inside[:-1] & ~first[at + 1:to]
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(to - at, bool)
        after[:-1] = before[1:] & inside[1:]
        ends = np.flatnonzero(inside & ~after) + 1
        hashes.append(_hash_spans(data[at:to], starts, ends, codes))
        begins.append(starts + at)
        finishes.append(ends + at)
        at = to
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none, np.zeros(0, np.uint64), none, none)
    start = np.concatenate(begins)
    return Words(np.searchsorted(offsets, start, "right") - 1, np.concatenate(hashes), start,
                 np.concatenate(finishes))


def _cut(data: np.ndarray, first: np.ndarray, at: int) -> int:
    """End of the chunk from at on: a place no word crosses, however long that word is."""
    size = CHUNK_BYTES
    while at + size < len(data):
        tail = is_white(data[at:at + size]) | first[at:at + size]
        tail[0] = False
        places = np.flatnonzero(tail[-4096:]) if size == CHUNK_BYTES else np.flatnonzero(tail)
        if len(places):
            return at + int(places[-1]) + (size - 4096 if size == CHUNK_BYTES else 0)
        size *= 2
    return len(data)


def find_units(data: np.ndarray, offsets: np.ndarray, white: np.ndarray) -> Words:
    """Cut every text before each run of bytes marked white, so that the units cover all of it."""
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first[1:-1] |= white[1:] & ~white[:-1]
    start = np.flatnonzero(first[:-1]) if len(data) else np.zeros(0, np.int64)
    end = np.append(start[1:], len(data)) if len(start) else start
    hashes = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + CHUNK_BYTES, "right")))
        base = start[at]
        hashes[at:to] = _hash_spans(data[base:end[to - 1]], start[at:to] - base, end[at:to] - base,
                                    _BYTE_CODES)
        at = to
    return Words(np.searchsorted(offsets, start, "right") - 1, hashes, start, end)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of size words; a shorter text's words count as one run."""
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    same = np.ones(n, bool)
    for k in range(size):
        same[n - k:] = False
        inside = same[:n - k] & (words.doc[:n - k] == words.doc[k:])
        same[:n - k] = inside
        part = words.hash[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        runs[:n - k] += np.where(inside, part, np.uint64(0))
    begins = np.ones(n, bool)
    begins[1:] = words.doc[1:] != words.doc[:-1]
    keep = same | begins
    return words.doc[keep], mix(runs[keep])
