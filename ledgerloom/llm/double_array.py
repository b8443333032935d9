"""A double-array trie over number sequences, walked for many positions at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

DEAD, ROOT = 0, 1


class DoubleArray:
    """The child of a state by symbol s is slot ``base[state] + s``, if that slot's
    ``check`` is the same base. Symbols are positive; no two states share a base."""

    def __init__(self, paths: Iterable[tuple[int, ...]]):
        children: dict[tuple[int, ...], set[int]] = defaultdict(set)
        for path in paths:
            for depth, symbol in enumerate(path):
                children[path[:depth]].add(symbol)
        self.check = np.full(1 << 16, -1, np.int64)
        self.check[[DEAD, ROOT]] = 0
        bases, used = {}, {0}
        start = ROOT + 1  # all slots below are taken
        # States with many children need much free room, so they come first.
        for path in sorted(children, key=lambda p: (-len(children[p]), p)):
            symbols = np.array(sorted(children[path]))
            bases[path] = base = self._room(symbols, start, used)
            used.add(base)
            self.check[base + symbols] = base
            while self.check[start] >= 0:
                start += 1
        self.base = np.zeros_like(self.check)
        self.states = {(): ROOT}  # the slot of every path and beginning of one
        for path in sorted(children, key=len):
            self.base[self.states[path]] = bases[path]
            self.states |= {(*path, s): bases[path] + s for s in children[path]}

    def _room(self, symbols: np.ndarray, start: int, used: set[int]) -> int:
        """The first unused base for which the slots of all symbols are free."""
        width = 256
        at = max(start, int(symbols[0]) + 1)
        while True:
            if (need := at + width + int(symbols[-1]) + 1) > len(self.check):
                self.check = np.concatenate([self.check, np.full(need, -1, np.int64)])
            tried = np.flatnonzero(self.check[at:at + width] < 0) + at - symbols[0]
            for base in tried[(self.check[tried[:, None] + symbols] < 0).all(axis=1)].tolist():
                if base not in used:
                    return base
            at += width

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state of every position; DEAD where there is none or no symbol (0)."""
        base = self.base[states]
        to = np.where(symbols > 0, base + symbols, DEAD)
        to[to >= len(self.check)] = DEAD
        return np.where((base > 0) & (self.check[to] == base), to, DEAD)
