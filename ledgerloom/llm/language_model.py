"""Log-probabilities of texts under a language model learnt from the same table.

The model is an automaton. A state is the word before; an arc for each word that
followed it in training leads on with that pair's smoothed probability. For any other
word the failure arc, at a price, leads to the root, which has an arc for every word.
A text is scored in one walk from left to right that carries the state and adds up.

The whole automaton grows with the corpus, so no task holds it. Documents are gathered
in chunks of bounded size. A chunk needs only the arcs of its own word pairs, so it
counts them, learns how often they occur in all chunks, and builds the part of the
automaton that its texts can reach.

Words and pairs travel as 64-bit keys. A range of keys from a chunk is one packed row,
and what comes back has only the totals, in the order of the keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ledgerloom.llm.columns import stored
from ledgerloom.llm.word_codes import WordCodes, slices, texts_of

# Tokens of a chunk; a longer text makes a chunk of its own.
CHUNK_TOKENS = 1_000_000
# Keys from all chunks that are added up at a time, on average.
RANGE_KEYS = 1_000_000
# How many occurrences of a word the general word shares weigh as much as its own pairs.
PRIOR = 20.0
END = 0  # the code of the token that ends a text

CHUNK = ("chunk long, ids array<{id}>, learnt array<boolean>, n_codes long, n_learnt long, "
         "codes binary, keys binary")


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def chunks(docs: DataFrame) -> DataFrame:
    """Documents (id, learnt, text) as coded tokens, many to a row.

    ``keys`` has the 64-bit hash of each word of the chunk, by code.
    """
    kind = docs.schema["id"].dataType

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ids, learnt, found, made = WordCodes(), [], [], [], 0

        def row() -> pa.RecordBatch:
            tokens = np.concatenate(found).astype(np.int32)
            keys = np.array([xxhash.xxh64_intdigest(w) for w in codes.known], np.uint64)
            task = TaskContext.get().partitionId()
            use = np.array([x for part in learnt for x in part], bool)
            return pa.record_batch({
                "chunk": pa.array([task << 32 | made]), "ids": pa.concat_arrays(
                    [pa.ListArray.from_arrays([0, sum(map(len, ids))], pa.concat_arrays(ids))]),
                "learnt": pa.array([use.tolist()]), "n_codes": pa.array([len(tokens)]),
                "n_learnt": pa.array([int(use[np.cumsum(tokens == END) - (tokens == END)].sum())]),
                "codes": pa.array([_packed(tokens)]),
                "keys": pa.array([keys.tobytes()])})

        for batch in batches:
            texts = texts_of(batch.column("text"))
            for first, last, text in slices(texts):
                found.append(codes.of(text.lower()))
                ids.append(batch.column("id").slice(first, last - first))
                learnt.append(batch.column("learnt").slice(first, last - first).to_pylist())
                if sum(map(len, found)) >= CHUNK_TOKENS:
                    yield row()
                    codes, ids, learnt, found, made = WordCodes(), [], [], [], made + 1
        if found:
            yield row()

    return docs.select("id", "learnt", "text").mapInArrow(
        gather, CHUNK.format(id=kind.simpleString()))


@dataclass
class Chunk:
    """The tokens of a chunk's texts with their counts in training."""

    ids: pa.Array
    learnt: np.ndarray  # of each text
    codes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, columns: pa.Table | pa.RecordBatch, row: int) -> Chunk:
        get = lambda name: columns.column(name)[row]
        return cls(get("ids").values, np.array(get("learnt").as_py(), bool),
                   _unpacked(get("codes").as_py(), get("n_codes").as_py(), np.int32)
                   .astype(np.int64), np.frombuffer(get("keys").as_py(), np.uint64))

    def _in_training(self) -> np.ndarray:
        """Whether each token belongs to a text that the model learns from."""
        text = np.cumsum(self.codes == END) - (self.codes == END)
        return self.learnt[text]

    def words(self) -> np.ndarray:
        """Occurrences in training of each word, by code."""
        return np.bincount(self.codes, self._in_training(), len(self.keys)).astype(np.int64)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs (state and word) and their occurrences in training. A
        text begins in the state after an end."""
        before = np.concatenate([[END], self.codes[:-1]])
        pairs, group = np.unique(before << 32 | self.codes, return_inverse=True)
        return pairs, np.bincount(group, self._in_training(), len(pairs)).astype(np.int64)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pairs, and for words and then pairs: keys that are the same in every chunk,
        odd for words and even for pairs, occurrences in training, and the keys' order."""
        pairs, times = self.pairs()
        mixed = self.keys[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + self.keys[pairs & 0xFFFFFFFF]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        one = np.uint64(1)
        keys = np.concatenate([self.keys | one, mixed & ~one])
        return pairs, keys, np.concatenate([self.words(), times]), np.argsort(keys)


def _key_ranges(texts: DataFrame, bits: int) -> DataFrame:
    """chunk, range, size, keys and n: the keys of a chunk by their first ``bits`` bits."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, keys, n, order = Chunk.of(batch, row).counts()
                keys, n = keys[order], n[order]
                part = (keys >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                ends = np.append(starts[1:], len(keys))
                steps = np.diff(keys, prepend=keys[:1])
                steps[starts] = keys[starts]
                yield pa.record_batch({
                    "chunk": np.full(len(starts), batch.column("chunk")[row].as_py()),
                    "range": part[starts], "size": ends - starts,
                    "keys": [_packed(steps[a:b]) for a, b in zip(starts, ends)],
                    "n": [_packed(n[a:b]) for a, b in zip(starts, ends)]})

    return texts.mapInArrow(cut, "chunk long, range long, size long, keys binary, n binary")


def _totals(rows: pa.Table) -> pa.Table:
    """For one range of keys: each chunk's keys' occurrences in the whole corpus. The first
    row also has the number of words among them that occur in training."""
    rows = rows.combine_chunks()
    sizes = rows.column("size").to_numpy()
    column = lambda name, kind: [_unpacked(data, size, kind) for data, size in
                                 zip(rows.column(name).to_pylist(), sizes.tolist())]
    keys, group = np.unique(np.concatenate([np.cumsum(k, dtype=np.uint64)
                                            for k in column("keys", np.uint64)]),
                            return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, group, np.concatenate(column("n", np.int64)))
    known = np.zeros(len(sizes), np.int64)
    known[0] = np.count_nonzero((keys & np.uint64(1) > 0) & (total > 0))
    parts = np.split(total[group], np.cumsum(sizes)[:-1])
    return pa.table({"chunk": rows.column("chunk"), "range": rows.column("range"),
                     "size": rows.column("size"), "totals": [_packed(p) for p in parts],
                     "known": known})


class BackoffAutomaton:
    """The states and arcs that a chunk's texts can reach, with log10 weights."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray, times: np.ndarray, tokens: int,
                 known: int, prior: float = PRIOR):
        share = (words + 1) / (tokens + known + 1)
        self.root = np.log10(share).tolist()
        self.failure = np.log10(prior / (words + prior)).tolist()
        seen = times > 0
        before, word = pairs[seen] >> 32, pairs[seen] & 0xFFFFFFFF
        weight = np.log10((times[seen] + prior * share[word]) / (words[before] + prior))
        self.arcs = dict(zip(pairs[seen].tolist(), weight.tolist()))

    def scores(self, codes: np.ndarray) -> list[float]:
        """The log-probability of each text, ends included."""
        arcs, failure, root = self.arcs, self.failure, self.root
        found, state, total = [], END, 0.0
        for word in codes.tolist():
            weight = arcs.get(state << 32 | word)
            total += failure[state] + root[word] if weight is None else weight
            state = word
            if word == END:
                found.append(total)
                total = 0.0
        return found


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The id column, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows for which ``training`` holds; the others are held
    out. Tokens are the text's words, A-Z lower-cased, and one end. n_known counts those
    that occur in training, which has train_tokens. base_score is the log10 probability
    by single tokens with one added to each count, score that of the whole model.

    A null text counts as empty and has an end only. Repeated ids keep a row each. If
    all rows are held out, every token is as likely as any. No documents: no rows.
    """
    texts = stored(chunks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                      F.coalesce(training, F.lit(False)).alias("learnt"))),
                   "chunks")
    size = texts.agg(F.sum("n_codes")).first()[0] or 0
    bits = max(0, size // RANGE_KEYS).bit_length()
    totals = stored(_key_ranges(texts, bits).groupBy("range").applyInArrow(
        _totals, "chunk long, range long, size long, totals binary, known long"), "totals")
    known = totals.agg(F.sum("known")).first()[0] or 0
    tokens = texts.select(F.sum("n_learnt")).first()[0] or 0

    def score(row: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = Chunk.of(row.combine_chunks(), 0)
        pairs, _, n, order = chunk.counts()
        parts = sorted(zip(*[totals.column(c).to_pylist() for c in ("range", "size", "totals")]))
        n[order] = np.concatenate([_unpacked(data, size, np.int64) for _, size, data in parts])
        n, times = np.split(n, [len(chunk.keys)])
        automaton = BackoffAutomaton(n, pairs, times, tokens, known)
        ends = np.flatnonzero(chunk.codes == END)
        starts = np.concatenate([[0], ends[:-1] + 1])
        base = np.log10(n + 1) - math.log10(tokens + known + 1)
        return pa.table({
            "id": chunk.ids, "held_out": ~chunk.learnt, "n_tokens": ends - starts + 1,
            "n_known": np.add.reduceat((n[chunk.codes] > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(ends), tokens),
            "base_score": np.add.reduceat(base[chunk.codes], starts),
            "score": pa.array(automaton.scores(chunk.codes), pa.float64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return (texts.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double").withColumnRenamed("id", id_col))
