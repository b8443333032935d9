"""Phrases whose words stand together more often than the words' own numbers suggest.

Phrases are counted by their number of words, from single words up. A phrase can only
be frequent if all shorter ones in it are, so each pass looks only at places whose
shorter phrases are frequent, as a filter of fixed size tells (it may let others
through, but holds none back).

Of those candidates, the ones that a small sample of texts has most often stand in a
double-array trie that every task gets. Its states advance for all places of a text at
once, word by word, and the accepting states are counted in place, so that a frequent
phrase gives one row per task. All other candidates travel as rows. Either way every
occurrence counts, whatever the sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from ledgerloom.llm.columns import filled, stored
from ledgerloom.llm.double_array import DEAD, ROOT, DoubleArray
from ledgerloom.llm.word_codes import MARK, WordCodes, slices, texts_of

# Characters that end a piece of text; phrases don't reach across them.
ENDS = b".,;:!?\n\x0b\x0c\r"
TO_MARK = bytes.maketrans(ENDS, MARK * len(ENDS))
# Bits of the filter for frequent phrases, documents of the sample, phrases in the trie.
FILTER_BITS = 1 << 27
SAMPLE_DOCS = 5_000
TRIE_PHRASES = 50_000
# Makes a phrase's place in the filter depend on the order of its words.
MIXER = 1_000_003
# Texts, and bytes of them, that a task looks at at a time; places and words that it holds
# before it passes them on, and rows that it passes on at a time.
TEXTS_AT_ONCE = 500
SLICE_BYTES = 1 << 20
HELD_PLACES = 500_000
HELD_WORDS = 300_000
ROWS_AT_ONCE = 50_000
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
# Parts in which a language's phrases are ranked before those that stay are ranked together.
RANKED_PARTS = 256


@dataclass
class Trie:
    """Phrases by language: a path is the language's symbol and those of its words."""

    symbols: dict[bytes, int]
    langs: dict[str, int]
    array: DoubleArray
    named: dict[int, list[tuple[int, str, str]]]  # slot, lang and phrase by number of words

    @classmethod
    def of(cls, phrases: list[tuple[str, str]]) -> Trie:
        split = [(lang, phrase.encode().split(b" ")) for lang, phrase in phrases]
        langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in split), 1)}
        words = dict.fromkeys(w for _, phrase in split for w in phrase)
        symbols = {w: i for i, w in enumerate(words, 1)}
        array = DoubleArray((langs[lang], *map(symbols.get, phrase)) for lang, phrase in split)
        lang_of, word_of = dict(enumerate(langs, 1)), dict(enumerate(words, 1))
        named: dict[int, list[tuple[int, str, str]]] = {}
        for path, slot in array.states.items():
            if len(path) > 2:
                phrase = b" ".join(word_of[s] for s in path[1:]).decode()
                named.setdefault(len(path) - 1, []).append((slot, lang_of[path[0]], phrase))
        return cls(symbols, langs, array, named)


def _mixed(before, word_hash):
    """A phrase's place in the filter, from its place before the last word and that word's
    hash. It starts with the language's hash; Spark columns and numpy arrays both will do."""
    return (before * MIXER + word_hash) % FILTER_BITS


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """Bits that are set for every lang and phrase of the table, FILTER_BITS in all."""
    place = F.aggregate(F.split("phrase", " "), F.crc32("lang"),
                        lambda before, word: _mixed(before, F.crc32(word)))
    blocks = (phrases.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("block"))
              .agg(F.bitmap_construct_agg(F.col("place") % (1 << 15)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in blocks:
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _keys(columns: np.ndarray) -> np.ndarray:
    """One number for each column of numbers, the same for equal columns."""
    width = int(columns.max(initial=1)).bit_length()
    keys, used = columns[0].astype(np.int64), width
    for row in columns[1:]:
        if used + width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
            used = len(keys).bit_length()
        keys, used = keys << width | row, used + width
    return keys


def count_in_texts(batches: Iterator[pa.RecordBatch], length: int,
                   frequent: np.ndarray | None = None,
                   trie: Trie | None = None) -> Iterator[pa.RecordBatch]:
    """``phrase_counts`` of one task, in memory that the number of texts doesn't change."""
    # A word's code tells its language too.
    known, langs, codes, places = [MARK], [""], {}, []
    hashes = symbols = np.zeros(0, np.int64)
    in_trie = np.zeros(len(trie.array.base) if trie else 0, np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        columns = np.concatenate(places, axis=1)
        places.clear()
        _, first, n = np.unique(_keys(columns), return_index=True, return_counts=True)
        words, lang_of = pa.array(known, pa.binary()), pa.array(langs, pa.string())
        for start in range(0, len(first), ROWS_AT_ONCE):
            some = columns[:, first[start:start + ROWS_AT_ONCE]]
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(c)) for c in some], b" ")
            yield pa.record_batch([lang_of.take(pa.array(some[0])), phrase.cast(pa.string()),
                                   pa.array(n[start:start + ROWS_AT_ONCE])], schema=COUNTS)

    def extended(numbers: np.ndarray, number_of: Callable[[bytes], int]) -> np.ndarray:
        """The number of every known word, given those of the first ones."""
        new = [number_of(word) for word in known[len(numbers):]]
        return np.concatenate([numbers, np.array(new, np.int64)])

    def texts_by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                some = texts_of(texts.slice(start, TEXTS_AT_ONCE))
                for _, _, text in slices(some, SLICE_BYTES):
                    yield lang.as_py(), text

    for batch in batches:
        for lang, text in texts_by_lang(batch):
            if lang not in codes:
                codes[lang] = WordCodes(known)
            found = codes[lang].of(text.lower().translate(TO_MARK).replace(MARK, b" \xff "))
            langs += [lang] * (len(known) - len(langs))
            if len(found) < length:
                continue
            n = len(found) - length + 1
            counts = np.ones(n, bool)  # places where a phrase to be counted begins
            for i in range(length):
                counts &= found[i:i + n] > 0
            if frequent is not None:
                hashes = extended(hashes, zlib.crc32)
                place = np.full(n + 1, zlib.crc32(lang.encode()))
                for i in range(length - 1):
                    place = _mixed(place, hashes[found[i:i + n + 1]])
                good = (frequent[place >> 3] >> (place & 7) & 1).astype(bool)
                counts &= good[:-1] & good[1:]
            at = np.flatnonzero(counts)
            columns = np.stack([found[at + i] for i in range(length)])
            if trie:
                symbols = extended(symbols, lambda word: trie.symbols.get(word, 0))
                state = trie.array.step(np.array([ROOT]), np.array([trie.langs.get(lang, 0)]))
                state = np.repeat(state, len(at))
                for words in columns:
                    state = trie.array.step(state, symbols[words])
                np.add.at(in_trie, state, 1)
                columns = columns[:, state == DEAD]
            places.append(columns.astype(np.int32))
            if sum(p.shape[1] for p in places) > HELD_PLACES or len(known) > HELD_WORDS:
                yield from rows()
                known, langs, codes = [MARK], [""], {}
                hashes = symbols = np.zeros(0, np.int64)
    if places:
        yield from rows()
    if trie:
        named = [(lang, phrase, int(in_trie[slot]))
                 for slot, lang, phrase in trie.named.get(length, []) if in_trie[slot]]
        yield pa.record_batch([list(c) for c in zip(*named)] or [[], [], []], schema=COUNTS)


def phrase_counts(docs: DataFrame, length: int, frequent: np.ndarray | None = None,
                  trie: Trie | None = None) -> DataFrame:
    """lang, phrase and n of the phrases of ``length`` words in texts with lang.

    A row is a share of the phrase's number; add them up. ``frequent`` is the filter of
    the phrases with one word less; without it all phrases count.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, trie))
    return docs.select("lang", "text").mapInArrow(
        lambda batches: count_in_texts(batches, length, *shared.value),
        "lang string, phrase string, n long")


def _common_candidates(docs: DataFrame, words: np.ndarray, max_words: int) -> Trie:
    """The phrases of frequent words that a bounded sample of the texts has most often."""
    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    sample = stored(docs.sample(share, seed=1), "phrase-sample")
    found = phrase_counts(sample, 2, words)
    for length in range(3, max_words + 1):
        found = found.union(phrase_counts(sample, length))
    best = (found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where("n > 1")
            .orderBy(F.desc("n"), "lang", "phrase").limit(TRIE_PHRASES).collect())
    known, safe = set(), []
    for lang, phrase in sorted(((r["lang"], r["phrase"]) for r in best),
                               key=lambda p: p[1].count(" ")):
        parts = phrase.split(" ")
        if len(parts) == 2 or {(lang, " ".join(parts[:-1])), (lang, " ".join(parts[1:]))} <= known:
            known.add((lang, phrase))
            safe.append((lang, phrase))
    return Trie.of(safe)


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3,
                 covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's ``top`` phrases.

    a is how often the phrase occurs, n all words of the language. The phrase is cut
    where its two parts, with l and r occurrences, say least that they belong together:
    the score is 1,000,000 a a / (l r), rounded down. A phrase is left out if a longer
    one with ``min_count`` occurrences or more covers ``covered_percent`` of its own.

    A null text counts as empty, a null lang as ``und``. No documents: no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), filled("text").alias("text"))
    # Tasks have added up their rows already, so those go straight to their phrase.
    total = lambda rows: (rows.repartition("lang", "phrase").groupBy("lang", "phrase")
                          .agg(F.sum("n").alias("n")))
    words = stored(total(phrase_counts(docs, 1)), "words")
    by_length = [words.where(F.col("n") >= min_count)]
    bits = frequent_filter(by_length[0])
    trie = _common_candidates(docs, bits, max_words)
    for length in range(2, max_words + 1):
        found = total(phrase_counts(docs, length, bits, trie)).where(F.col("n") >= min_count)
        by_length.append(stored(found, f"phrases-{length}"))
        if length < max_words:
            bits = frequent_filter(by_length[-1])

    scored = None
    for length in range(2, max_words + 1):
        rows = by_length[length - 1].select("lang", "phrase", F.col("n").alias("a"))
        for k in range(1, length):
            left = by_length[k - 1].select("lang", F.col("phrase").alias("left"),
                                           F.col("n").alias("l"))
            right = by_length[length - k - 1].select("lang", F.col("phrase").alias("right"),
                                                     F.col("n").alias("r"))
            rows = (rows.withColumn("left", F.substring_index("phrase", " ", k))
                    .withColumn("right", F.substring_index("phrase", " ", k - length))
                    .join(left, ["lang", "left"]).join(right, ["lang", "right"])
                    .withColumn(f"cut_{k}", F.expr(f"""struct(
                        (1000000bd * cast(a as decimal(15,0)) * cast(a as decimal(15,0)))
                        div (cast(l as decimal(15,0)) * cast(r as decimal(15,0))) as score,
                        {k} as k, l, r)""")).drop("left", "right", "l", "r"))
        cuts = [F.col(f"cut_{k}") for k in range(1, length)]
        rows = rows.select("lang", "phrase", "a",
                           (F.least(*cuts) if len(cuts) > 1 else cuts[0]).alias("cut"))
        scored = rows if scored is None else scored.union(rows)

    inner = None
    for length in range(3, max_words + 1):
        parts = [F.substring_index(F.substring_index("phrase", " ", end), " ", start - end)
                 for end in range(2, length + 1) for start in range(end - 1)
                 if end - start < length]
        rows = by_length[length - 1].select("lang", F.explode(F.array(*parts)).alias("phrase"), "n")
        inner = rows if inner is None else inner.union(rows)
    if inner is not None:
        inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        scored = (scored.join(inner, ["lang", "phrase"], "left")
                  .where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a")))
    # The best of each part of a language first, so that no task ranks a whole language.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    scored = (scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
              .withColumn("place", place("lang", "part")).where(F.col("place") <= top))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (scored.withColumn("rank", place("lang")).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n",
                    "cut.score"))
