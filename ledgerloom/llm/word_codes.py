"""Words of many texts as arrays of numbers, for counting with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A byte that no UTF-8 text has. As a word of its own it ends a text or a piece of one.
MARK = b"\xff"
# Bytes of text that are cut into words at a time.
SLICE_BYTES = 4 << 20


class WordCodes(dict):
    """Numbers words in the order in which they first come; MARK is number 0."""

    def __init__(self, known: list[bytes] | None = None) -> None:
        """``known`` lists all words by code; several dictionaries may share one list."""
        self.known = [MARK] if known is None else known
        super().__init__({MARK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self.known)
        self.known.append(word)
        return code

    def of(self, text: bytes) -> np.ndarray:
        """The codes of the text's words, which ASCII white space separates."""
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[tuple[int, int, bytes]]:
    """first, last and the texts from first to before last, each ended by MARK."""
    first = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or i == len(texts):
            yield first, i, b"".join(t + b" " + MARK + b" " for t in texts[first:i])
            first, held = i, 0


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in order, and the sum of each value over equal keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[starts], *[np.add.reduceat(v[order], starts) if len(starts) else v[:0]
                           for v in values]
