"""A run-length grammar of a sequence, built by recompression, that compares any two suffixes or prefixes.

Levels alternate.  A block level replaces each stretch of one repeated symbol by a new
symbol; a pair level splits the symbols into left and right ones by a hash and replaces
each left symbol followed by a right one.  Equal stretches are replaced alike except at
their ends, so two positions are compared by climbing while the symbols agree and coming
down to the first difference, with at most one step a level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from pitwall.llm.text import mix


class Level(NamedTuple):
    """One level: its symbols, the place of each in the next level, and where the next level's symbols start."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    pairs: bool

    def mirrored(self) -> Level:
        size = len(self.symbols)
        return Level(self.symbols[::-1], self.parent[-1] - self.parent[::-1], size - self.first[::-1], self.pairs)


def _replaced(symbols: np.ndarray, starts: np.ndarray, joined: np.ndarray, second: np.ndarray, used: int):
    """The next level: symbols at ``starts``, those ``joined`` renamed by their (symbol, second) pair."""
    out = symbols[starts]
    names, different = pd.factorize(out[joined] << 32 | second[joined])
    out[joined] = used + names
    return out, used + len(different)


class Grammar:
    """Levels over ``symbols``: whole numbers from 0, and a different negative number at both ends and between texts."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        symbols = symbols.astype(np.int64)
        used = int(symbols.max(initial=0)) + 1
        pairs = False
        while ((symbols[1:] >= 0) & (symbols[:-1] >= 0)).any():
            starts_here = np.ones(len(symbols), bool)
            if pairs:
                side = mix(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 40)) & np.uint64(1) == 0
                text = symbols >= 0
                starts_here[1:] = ~(side[:-1] & ~side[1:] & text[:-1] & text[1:])
            else:
                starts_here[1:] = symbols[1:] != symbols[:-1]
            first = np.flatnonzero(starts_here)
            ends = np.append(first[1:], len(symbols))
            second = symbols[ends - 1] if pairs else ends - first
            upper, used = _replaced(symbols, first, ends - first > 1, second, used)
            self.levels.append(Level(symbols, np.cumsum(starts_here) - 1, np.append(first, len(symbols)), pairs))
            symbols, pairs = upper, not pairs
        self.top = symbols
        self.mirror = [level.mirrored() for level in self.levels]

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` and ``b`` on are equal (the places of a pair differ)."""
        return self._common(self.levels, a, b)

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols just before places ``a`` and ``b`` are equal."""
        size = len(self.levels[0].symbols) if self.levels else len(self.top)
        return self._common(self.mirror, size - a, size - b)

    @staticmethod
    def _common(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        start, a, b = a, a.copy(), b.copy()
        differs_at = np.full(len(a), len(levels))       # the level at which the symbols at a and b differ
        climbing = np.arange(len(a))
        for number, level in enumerate(levels):
            x, y = a[climbing], b[climbing]
            same = level.symbols[x] == level.symbols[y]
            differs_at[climbing[~same]] = number
            climbing, x, y = climbing[same], x[same], y[same]
            up_x, up_y = level.parent[x], level.parent[y]
            inside = (level.first[up_x] != x) | (level.first[up_y] != y)
            # From inside a block or pair, take what both have left of it; unequal blocks differ right after that.
            left = np.minimum(level.first[up_x + 1] - x, level.first[up_y + 1] - y)
            step = np.where(inside, 1 if level.pairs else left, 0)
            x, y = x + step, y + step
            up_x, up_y = level.parent[x], level.parent[y]
            at_start = (level.first[up_x] == x) & (level.first[up_y] == y)
            a[climbing], b[climbing] = np.where(at_start, up_x, x), np.where(at_start, up_y, y)
            differs_at[climbing[~at_start]] = number
            climbing = climbing[at_start]
        for number in range(len(levels) - 1, -1, -1):
            level = levels[number]
            falling = np.flatnonzero(differs_at > number)
            up_x, up_y = a[falling], b[falling]
            x, y = level.first[up_x], level.first[up_y]
            left = np.minimum(level.first[up_x + 1] - x, level.first[up_y + 1] - y)
            step = np.where(level.symbols[x] == level.symbols[y], 1 if level.pairs else left, 0)
            a[falling], b[falling] = x + step, y + step
        return a - start
