"""BPE encoding through a lexicon of frequent words, and decoding.

The corpus's frequent words are encoded once and compiled into a minimal acyclic
transducer: an automaton over bytes in which words share beginnings and
endings. The numbers on the arcs along a word add up to the word's place in
the table of ids. The automaton is a few megabytes in one file in the shared
work folder. Spark copies it to each executor, where all tasks map the same
memory. Words outside the lexicon are merged exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerloom.llm.byte_bpe import Splitter, Vocabulary, merge
from ledgerloom.llm.columns import filled, stored
from ledgerloom.session import work_path

LEXICON_WORDS = 50_000
# Words that a task remembers before it starts anew, and rows and characters that
# it works on at a time.
REMEMBERED = 250_000
CHUNK_ROWS = 256
CHUNK_CHARS = 500_000


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of letters, with the space before them: at most
    ``limit``, and all that are as frequent as the last of them."""
    words = F.explode(F.regexp_extract_all(text_col, F.lit(r" ?\p{L}+"), 0)).alias("word")
    counts = stored(docs.select(words).groupBy("word").agg(F.count("*").alias("n"))
                    .where("n > 1"), "word-counts")
    more = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = (counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("held", more)
             .where(F.col("held") <= limit).agg(F.min("n")).first()[0])
    return [] if least is None else [r["word"] for r in counts.where(F.col("n") >= least).collect()]


class Lexicon:
    """A compiled lexicon: one array of numbers, in memory or mapped from a file.

    It starts with the number of arcs, states and words. Then come, for each arc
    in order, its key (state times 256 plus byte), target and number; for each
    state, whether a word ends there; where each word's ids start; the ids.
    """

    def __init__(self, cells: np.ndarray):
        arcs, states, words = cells[:3].tolist()
        ends = np.cumsum([3, arcs, arcs, arcs, states, words + 1])
        (self.keys, self.targets, self.numbers, self.final, self.starts) = (
            cells[a:b] for a, b in zip(ends, ends[1:]))
        self.ids, self.cells = cells[ends[-1]:], cells

    @classmethod
    def compile(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        words = sorted(entries)
        arcs: list[dict[int, int]] = [{}]
        final, below = [False], [0]  # below: words that end at or after a state
        known: dict[tuple, int] = {}
        path, last = [0], b""

        def close(depth: int) -> None:
            """Finish the states of the last word beyond ``depth``; equal ones become one."""
            while len(path) > depth + 1:
                state = path.pop()
                below[state] = final[state] + sum(below[s] for s in arcs[state].values())
                same = (final[state], *arcs[state].items())
                arcs[path[-1]][last[len(path) - 1]] = known.setdefault(same, state)

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b),
                          min(len(word), len(last)))
            close(shared)
            for _ in word[shared:]:
                path.append(len(arcs))
                arcs.append({})
                final.append(False)
                below.append(0)
            final[path[-1]] = True
            last = word
        close(0)

        used = {s: i for i, s in enumerate([0, *known.values()])}
        rows = []
        for state, number in used.items():
            before = int(final[state])
            for byte, target in arcs[state].items():
                rows.append((number * 256 + byte, used[target], before))
                before += below[target]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        ids = [entries[w] for w in words]
        return cls(np.concatenate([
            np.array([len(table), len(used), len(words)], np.int64), *table.T,
            np.array([final[s] for s in used], np.int64),
            np.cumsum([0, *map(len, ids)]), np.array([*chain.from_iterable(ids)], np.int64)]))

    def look_up(self, words: list[bytes]) -> list[tuple[int, ...] | None]:
        """The ids of each word, or None for one that isn't in the lexicon."""
        lengths = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(lengths) - lengths
        state, place = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.flatnonzero((lengths > 0) & (len(self.keys) > 0))
        found = np.zeros(len(words), bool)
        at = 0
        while len(alive):
            key = state[alive] * 256 + letters[first[alive] + at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            alive, arc = alive[known], arc[known]
            state[alive], place[alive] = self.targets[arc], place[alive] + self.numbers[arc]
            at += 1
            done = lengths[alive] == at
            found[alive[done]] = self.final[state[alive[done]]] == 1
            alive = alive[~done]
        starts, ids = self.starts, self.ids
        return [tuple(ids[starts[p]:starts[p + 1]].tolist()) if f else None
                for p, f in zip(place.tolist(), found.tolist())]


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Put the lexicon in the shared work folder and on every executor, also on
    those that join later. Returns the name under which tasks find it."""
    jvm = spark.sparkContext._jvm
    path = work_path(spark, "llm", "lexicon")
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(lexicon.cells.astype("<i8").tobytes()))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


class Encoder:
    """Encodes texts in one task."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.special, self.lexicon = vocabulary.special, lexicon
        self.splitter, self.merges = Splitter(vocabulary.special), vocabulary.encoding()
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.splitter.words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(words)).difference(self.known))
        for word, ids in zip(new, self.lexicon.look_up([w.encode() for w in new])):
            self.known[word] = tuple(merge(self.merges, word, self.special)) if ids is None else ids
        get = self.known.__getitem__
        return [np.fromiter(chain.from_iterable(map(get, w)), np.int32) for w in words]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


def _chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of about CHUNK_CHARS characters, of one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                 text_col: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """doc_id and ids, the token ids of every whole text. A null text counts as
    empty and has no ids; special strings in a text become their own ids."""
    spark = docs.sparkSession
    merges = vocabulary.encoding()
    name = share_lexicon(spark, Lexicon.compile({
        w.encode(): merge(merges, w, vocabulary.special)
        for w in frequent_words(docs, text_col, lexicon_words)}))
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, Lexicon(np.memmap(SparkFiles.get(name), "<i8", "r")))
        for batch in _slices(batches):
            texts = batch.column(1).to_pylist()
            for part in _chunks(texts):
                ids = encoder.encode(texts[part])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), filled(text_col).alias("text"))
    return rows.mapInArrow(encode, StructType([
        StructField("doc_id", rows.schema["doc_id"].dataType),
        StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``encoded`` and the text that their ids stand for.

    Bytes that aren't valid UTF-8 become replacement characters."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in _slices(batches):
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [b"".join(map(piece, i.values.to_numpy().tolist())).decode("utf-8", "replace")
                     if i.is_valid else None for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([
        *encoded.schema.fields, StructField("decoded", StringType())]))
