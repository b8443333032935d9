"""Source divergence, collocations and language-model scores against plain versions."""

from __future__ import annotations

import math
import pathlib
import random
import re
import tracemalloc
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import ledgerloom.llm
from compare import same_rows
from ledgerloom.llm.collocations import FILTER_BITS, collocations, count_in_texts
from ledgerloom.llm.double_array import DEAD, ROOT, DoubleArray
from ledgerloom.llm.language_model import BackoffAutomaton, score_texts
from ledgerloom.llm.source_divergence import source_divergence

SQL = pathlib.Path(ledgerloom.llm.__file__).parent / "sql"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module")
def odd_texts(documents):
    """Made-up texts with few words, so that phrases repeat, among odd rows."""
    choose = random.Random(7)
    words = ["the", "The", "sea", "of", "salt", "Été", "é", "x1", "new", "york", "a\tb", "end."]
    rows = [(i, " ".join(choose.choices(words, k=choose.randrange(1, 60))),
             choose.choice(["en", "en", "fr", None]), choose.choice(["a", "b", None]))
            for i in range(400)]
    rows += [(1000, None, "en", "c"), (1001, "", "zz", None), (1002, " \n\t", "zz", "a"),
             (1003, "sea " * 5000, "en", "a"), (5, "new york " * 30, "en", "b"), rows[0]]
    return documents(*rows)


def _plain_phrases(rows, min_count=10, top=2000):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in (1, 2, 3)
                     for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if a >= min_count and len(p) > 2}
    found = {}
    for p, a in candidates.items():
        if any(len(q) > len(p) and q[0] == p[0] and p[1:] in (q[1:3], q[2:4]) and 2 * b >= a
               for q, b in candidates.items()):
            continue
        cuts = [(p[:k + 1], (p[0], *p[k + 1:])) for k in range(1, len(p) - 1)]
        score, k = min((10 ** 6 * a * a // (f[l] * f[r]), k) for k, (l, r) in enumerate(cuts))
        found.setdefault(p[0], []).append(
            (-score, -a, " ".join(p[1:]).encode(), f[cuts[k][0]], f[cuts[k][1]]))
    return [(lang, i, phrase.decode(), -a, l, r, n[lang], -score) for lang, rows in found.items()
            for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)]


def test_collocations_equal_plain_count(odd_texts):
    got = [tuple(r) for r in collocations(odd_texts).collect()]
    want = _plain_phrases([tuple(r) for r in odd_texts.collect()])
    assert want
    ok, message = same_rows(got, want)
    assert ok, message


def test_phrases_outside_the_trie_count_as_well(odd_texts, monkeypatch):
    whole = collocations(odd_texts).collect()
    monkeypatch.setattr("ledgerloom.llm.collocations.TRIE_PHRASES", 3)
    assert sorted(collocations(odd_texts).collect()) == sorted(whole)


def test_phrases_are_counted_in_little_memory():
    texts = [" ".join(f"w{(i * 7919 + j * j) % 50021}" for j in range(300)) for i in range(6000)]
    batch = pa.record_batch([["en"] * len(texts), texts], names=["lang", "text"])
    every = np.full(FILTER_BITS >> 3, 255, np.uint8)
    tracemalloc.start()
    counted = sum(pa.compute.sum(rows["n"]).as_py() for rows in count_in_texts([batch], 3, every))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 6000 * 298
    assert peak < 150e6


def test_no_documents(documents):
    empty = documents((1, "a", "en", "a")).limit(0)
    assert collocations(empty).count() == 0
    assert source_divergence(empty).count() == 0
    assert score_texts(empty, F.lit(True)).count() == 0


def test_double_array_knows_its_paths_only():
    choose = random.Random(3)
    paths = {tuple(choose.choices(range(1, 60), k=choose.randrange(1, 5))) for _ in range(900)}
    array = DoubleArray(paths)
    known = {p[:k] for p in paths for k in range(1, len(p) + 1)}
    tried = [tuple(choose.choices(range(60), k=3)) for _ in range(20_000)]
    states = np.full(len(tried), ROOT)
    for depth in range(3):
        states = array.step(states, np.array([p[depth] for p in tried]))
        assert [s != DEAD for s in states.tolist()] == [p[:depth + 1] in known for p in tried]


@pytest.mark.parametrize("source", ["odd_texts", "sf0.001"])
def test_source_divergence_equals_sql(spark, request, data_dir, source):
    docs = request.getfixturevalue(source) if source == "odd_texts" else \
        spark.read.parquet(f"{data_dir}/{source}/documents.parquet")
    # Every row is a document of its own, also where ids repeat.
    documents = docs.toPandas().assign(doc_id=range(docs.count()))
    con = duckdb.connect()
    con.register("documents", documents)
    want = con.execute((SQL / "source_divergence.sql").read_text()).fetchall()
    ok, message = same_rows([tuple(r) for r in source_divergence(docs).collect()], want)
    assert ok, message


def test_scores_equal_plain_model(odd_texts, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.language_model.CHUNK_TOKENS", 500)
    rows = [(r["doc_id"], ["", *(r["text"] or "").translate(LOWER).split(), ""])
            for r in odd_texts.collect()]
    train = [words for i, words in rows if i % 3]
    n = Counter(w for words in train for w in words[1:])
    pairs = Counter(p for words in train for p in zip(words, words[1:]))
    tokens, known = sum(n.values()), len(n)
    share = lambda w: (n[w] + 1) / (tokens + known + 1)
    want = []
    for i, words in rows:
        base = sum(math.log10(share(w)) for w in words[1:])
        score = sum(math.log10((pairs[v, w] + 20 * share(w)) / (n[v] + 20))
                    for v, w in zip(words, words[1:]))
        want.append((i, i % 3 == 0, len(words) - 1, sum(n[w] > 0 for w in words[1:]), tokens,
                     base, score))
    got = [tuple(r) for r in score_texts(odd_texts, F.col("doc_id") % 3 != 0).collect()]
    ok, message = same_rows(got, want)
    assert ok, message


def test_all_held_out(odd_texts):
    rows = score_texts(odd_texts, F.lit(None).cast("boolean")).collect()
    assert {(r["held_out"], r["n_known"], r["base_score"], r["score"]) for r in rows} == {
        (True, 0, 0.0, 0.0)}


def test_model_predicts_held_out_texts_better_than_single_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = score_texts(docs, F.col("doc_id") % 5 != 0).where("held_out")
    total = held_out.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert total[0] > total[1] + 0.2 * total[2]


def test_each_state_shares_out_one():
    words, pairs = np.array([3, 5, 2, 0]), {(0, 1): 2, (0, 2): 1, (1, 1): 2, (1, 0): 3, (2, 2): 2}
    keys = np.array([a << 32 | b for a, b in pairs])
    model = BackoffAutomaton(words, keys, np.array(list(pairs.values())), tokens=10, known=3)
    for state in range(4):
        weights = [model.arcs.get(state << 32 | w, model.failure[state] + model.root[w])
                   for w in range(4)]
        assert math.isclose(sum(10 ** w for w in weights), 1)
