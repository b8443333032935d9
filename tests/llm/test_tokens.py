"""Token counts, BPE encoding and packing against plain versions of the same."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import bpe_lexicon, packing, queries, token_counts
from ledgerloom.llm.byte_bpe import Splitter, Vocabulary, encode, merge

# Made-up texts with what trips tokenizers: marks, long white space, special strings.
TEXTS = [
    None, "", " ", "the cat sat on the mat", "the cat sat on the mat",
    "It's  we'll\n\n\tstop… ½ ١٢٣ 日本語 é 🙂🙂", "x" * 3000, " " * 500 + "y",
    "a <|endoftext|> b<|endoftext|>", "\x1c\x85 ​ end", "0123456789 " * 700,
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    return Vocabulary.read(vocabulary_file)


@pytest.fixture(scope="module")
def tokenizer(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file)


def greedy(word, first, later):
    """Pieces of a word, longest first, or 0 if it can't be spelled."""
    count = at = 0
    while at < len(word):
        entries = later if at else first
        end = next((e for e in range(len(word), at, -1) if word[at:e] in entries), None)
        if end is None:
            return 0
        at, count = end, count + 1
    return count


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(5)
    for _ in range(200):
        first, later = ({"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(8)}
                        for _ in range(2))
        counter = token_counts.PieceCounter(first, later)
        for _ in range(50):
            word = "".join(rng.choices("abcd", (9, 9, 9, 1), k=rng.randint(0, 14)))
            assert counter.count(word) == greedy(word, first, later), (word, first, later)


def test_token_counts_of_documents(documents):
    docs = documents((1, "ab abab xx"), (2, None), (3, ""), (4, " ab\n"), (4, " ab\n"))
    docs = docs.withColumn("n_words", F.lit("taken"))
    found = token_counts.token_counts(docs, ["a", "ab"], ["b", "ab"])
    assert sorted(map(tuple, found.collect())) == [
        (1, 3, 4, 1), (2, 0, 0, 0), (3, 0, 0, 0), (4, 1, 1, 0), (4, 1, 1, 0)]
    assert token_counts.token_counts(docs.limit(0), ["a"], []).count() == 0


def test_words_that_only_the_bare_mark_begins(documents, tmp_path):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    rng = random.Random(8)
    words = ["2024", "1", "3.14159", "7th", "état", "über", "the", "unbelievable", "½", "\U0001F9FF",
             *("".join(rng.choices("0123456789aeéßтж.-", k=rng.randint(1, 9))) for _ in range(300))]
    documents(*enumerate(words)).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_token_counts(documents((0, "")).sparkSession, str(tmp_path)).collect()
    later = {p for p in pieces if "▁" not in p}
    for r in found:
        word = "▁" + words[r["doc_id"]]
        start = next(e for e in range(len(word), 0, -1) if word[:e] in pieces)
        rest = greedy(word[start:], later, later)
        spelled = start == len(word) or rest > 0
        assert (r["n_tokens"], r["n_unknown"]) == ((1 + rest, 0) if spelled else (1, 1)), word
    assert {r["doc_id"]: r["n_unknown"] for r in found}[0] == 0


def test_words_are_cut_and_merged_as_the_library_does(vocabulary, tokenizer):
    encoding, splitter = vocabulary.encoding(), Splitter(vocabulary.special)
    letters = [chr(c) for c in [*range(0x3000), *range(0x3000, 0x110000, 997)]
               if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Cn", "Co")]
    for text in [*(f"a{c}b {c}{c}1" for c in letters), *(t or "" for t in TEXTS)]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(encoding, splitter, text) == expected
        assert [i for w in splitter.words(text)
                for i in merge(encoding, w, vocabulary.special)] == expected


def test_very_long_white_space_is_encoded(vocabulary):
    ids = encode(vocabulary.encoding(), Splitter(vocabulary.special), " " * 2_000_000)
    assert b"".join(vocabulary.pieces[i] for i in ids) == b" " * 2_000_000


def test_lexicon_finds_its_words_and_no_others():
    rng = random.Random(3)
    words = {"".join(rng.choices("stopé", k=rng.randint(1, 7))).encode(): [i, *range(i % 3)]
             for i in range(2000)}
    lexicon = bpe_lexicon.Lexicon.compile(words)
    asked = [*words, b"", b"x", b"stopstopstop", *(w + b"s" for w in words)]
    expected = [tuple(words[w]) if w in words else None for w in asked]
    assert lexicon.look_up(asked) == expected
    assert bpe_lexicon.Lexicon(lexicon.cells.copy()).look_up(asked) == expected
    assert bpe_lexicon.Lexicon.compile({}).look_up([b"a"]) == [None]


def test_lexicon_shares_endings():
    endings = {f"{a}{b}ing".encode(): [1] for a in "abcdefgh" for b in "abcdefgh"}
    states = int(bpe_lexicon.Lexicon.compile(endings).cells[1])
    assert states == 6


@pytest.mark.parametrize("lexicon_words", [0, 5, 1000])
def test_encoding_and_decoding_equal_the_library(documents, vocabulary, tokenizer, lexicon_words):
    docs = documents(*enumerate(TEXTS)).withColumn("ids", F.lit("taken"))
    encoded = bpe_lexicon.encode_texts(docs, vocabulary, lexicon_words=lexicon_words)
    rows = {r["doc_id"]: r for r in bpe_lexicon.decode_ids(encoded, vocabulary).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i]["ids"] == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["decoded"] == (text or "")
    assert bpe_lexicon.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(1)
    for capacity in (1, 7, 100):
        lengths = rng.integers(1, capacity + 1, 300)
        sequence, offset = packing.best_fit_decreasing(lengths, capacity)
        room = []  # the same by looking at every open sequence
        for i in np.argsort(-lengths, kind="stable"):
            fitting = [r for r in room if r >= lengths[i]]
            if fitting:
                room.remove(min(fitting))
            room.append((min(fitting) if fitting else capacity) - lengths[i])
        assert len(set(sequence)) == len(room)
        for s in set(sequence):
            parts = sorted(zip(offset[sequence == s], lengths[sequence == s]))
            assert [p[0] for p in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
            assert sum(n for _, n in parts) <= capacity


def test_packed_documents_hold_every_token_once(documents, vocabulary, tokenizer):
    docs = documents(*enumerate(TEXTS)).withColumn("offset", F.lit("taken"))
    rows = packing.pack_documents(docs, vocabulary, capacity=64, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [t for r in own for t in r["ids"]] == ids
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert all(r["length"] == 64 for r in own[1:])
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k])
                                             for k in range(len(own))]
    full = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == full.get(r["sequence_id"], 0)
        full[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(full.values()) <= 64
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_packing_keeps_large_ids_beside_nulls(spark, vocabulary):
    ids = [2 ** 60 + 1, None, 2 ** 60 + 3, -2 ** 63]
    docs = spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string")
    rows = packing.pack_documents(docs.coalesce(1), vocabulary, capacity=64).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(map(str, ids))


def test_equal_rows_fill_several_groups(spark):
    pieces = spark.range(200_000).select(F.lit(7).alias("doc_id"), F.lit(30).alias("length"))
    rows = packing.pack(pieces, capacity=100, group_pieces=20_000)
    groups = rows.groupBy((F.col("sequence_id") / 2 ** 32).cast("long")).count().collect()
    assert len(groups) == 10 and max(g["count"] for g in groups) < 22_000
    places = rows.groupBy("sequence_id", "offset").count()
    assert places.count() == 200_000
