"""Piece ids of whole columns of text, each distinct word encoded once.

A text is cut before every run of spaces. No piece of the vocabularies used here
crosses such a place, so a text's ids are those of its units put together, and a
worker needs to encode a unit only the first time it meets it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd

from almanac.llm.words import Words

MOST_UNITS = 1_000_000


def stacked(values: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The lists' lengths, and their items one after the other."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    return sizes, np.fromiter(chain.from_iterable(values), np.int32, int(sizes.sum()))


class UnitCache:
    """Integer arrays of any length by unit hash; encode maps a list of units to stacked arrays."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        # Hashes in ascending order, and the row in which each one's values stand.
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._start = np.zeros(1 << 16, np.int64)
        self._size = np.zeros(1 << 16, np.int64)
        self._flat = np.zeros(1 << 18, np.int32)
        self._used = 0

    def _append(self, hashes: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> None:
        first, total = len(self._hashes), len(values)
        while first + len(hashes) > len(self._start):
            self._start, self._size = (np.resize(x, 2 * len(x)) for x in (self._start, self._size))
        while self._used + total > len(self._flat):
            self._flat = np.resize(self._flat, 2 * len(self._flat))
        self._flat[self._used:self._used + total] = values
        self._start[first:first + len(hashes)] = self._used + np.cumsum(sizes) - sizes
        self._size[first:first + len(hashes)] = sizes
        self._used += total
        all_hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(all_hashes, kind="stable")
        self._hashes = all_hashes[order]
        self._rows = np.concatenate([self._rows, np.arange(first, first + len(hashes))])[order]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, -1 for an unknown one."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, self._rows[at], -1)

    def look_up(self, data: np.ndarray, units: Words) -> tuple[np.ndarray, np.ndarray]:
        """Number of values of each unit, and the values of all units one after the other."""
        if len(self._hashes) > MOST_UNITS or self._used > 8 * MOST_UNITS:
            self._clear()
        codes, distinct = pd.factorize(units.hash)
        places = self._find(distinct)
        new = np.flatnonzero(places < 0)
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            spans = zip(units.start[example[new]].tolist(), units.end[example[new]].tolist())
            places[new] = np.arange(len(self._hashes), len(self._hashes) + len(new))
            self._append(distinct[new], *self._encode([raw[a:b] for a, b in spans]))
        rows = places[codes]
        sizes = self._size[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        index = np.repeat(self._start[rows] - (ends - sizes), sizes) + np.arange(total)
        return sizes, self._flat[index]
