"""Greedy word-piece counts by a linear longest-match automaton.

Greedy segmentation takes the longest vocabulary entry that starts the rest of
a word, again and again. The automaton is the vocabulary's trie. Where a word
leaves the trie, a failure link leads to the state that stands for the rest
after the longest pieces are taken off, and the link knows how many pieces
that are. So each character is read once, nothing is read back, and the
pieces themselves are never built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Counts of words seen before, for each task; started anew when full.
REMEMBERED = 200_000


class PieceCounter:
    """Counts greedy pieces of single words.

    ``first`` are the entries that may begin a word, ``later`` those that may
    continue it. An empty entry in ``first`` is a piece before the word: a word
    that no other one begins is spelled by it and ``later`` entries.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # state 0 begins, state 1 continues a word
        whole = [False, False]
        bare = False
        for start, entries in ((0, first), (1, later)):
            for entry in entries:
                bare |= start == 0 and not entry
                state = start
                for c in entry:
                    if c not in self.next[state]:
                        self.next[state][c] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                    state = self.next[state][c]
                if entry:
                    whole[state] = True
        self.fail: list[int] = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        if bare:
            self.fail[0], self.popped[0] = 1, 1
        queue = deque([0, 1])
        while queue:
            state = queue.popleft()
            for c, child in self.next[state].items():
                if whole[child]:
                    self.fail[child], self.popped[child] = 1, 1
                else:
                    to, popped = self.fail[state], self.popped[state]
                    while to >= 0 and c not in self.next[to]:
                        to, popped = self.fail[to], popped + self.popped[to]
                    if to >= 0:
                        self.fail[child], self.popped[child] = self.next[to][c], popped
                queue.append(child)

    def count(self, word: str) -> int:
        """The number of pieces, or 0 if greedy matching gets stuck."""
        state = pieces = 0
        for c in word:
            while c not in self.next[state]:
                pieces += self.popped[state]
                state = self.fail[state]
                if state < 0:
                    return 0
            state = self.next[state][c]
        while state > 1:
            pieces += self.popped[state]
            state = self.fail[state]
        return pieces if state == 1 else 0


def token_counts(docs: DataFrame, first: Iterable[str], later: Iterable[str],
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_tokens and n_unknown (longs) of every row.

    Words are split at white space. A word that the vocabulary can't spell is
    one unknown token. A null or empty text has no words.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((sorted(set(first)), sorted(set(later))))

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter, known = PieceCounter(*vocabulary.value), {}
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").split()
                if len(known) > REMEMBERED:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(word)
                pieces = [known[w] for w in words]
                unknown = pieces.count(0)
                rows.append((len(words), sum(pieces) + unknown, unknown))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"], dtype="int64")

    return (docs.select(F.col(id_col).alias("doc_id"), counts(F.col(text_col)).alias("c"))
            .select("doc_id", "c.*"))
