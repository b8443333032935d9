"""Quality rules, site quality, sharding and chat formatting."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import chat_format, quality_rules, queries, sharding, site_quality

SPACE = " \t\n\x0b\x0c\r"


def split(text):
    return "".join(" " if c in SPACE else c for c in text or "").split(" ") if text else []


def base_counts(text):
    """The rules' counts one word and line at a time."""
    words = [w for w in split(text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "a", "to"]) if rng.random() < 0.4
                    else "".join(rng.choices("abcdefghij", k=7)) for _ in range(n))


def test_counts_and_verdicts(documents):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a a a a a", "x y\nx y\n\n \nx y",
             "a b c\x85d é🙂 #<|", "w " * 3000,
             *(" ".join(rng.choices("abcd", k=rng.randint(3, 40))) for _ in range(40)),
             *(prose(rng, 150) for _ in range(60))]
    shouted = [prose(rng, 150).upper().replace(" ", "!! ") for _ in range(3)]
    marked = [" | ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(150))]
    rows = [(i, t, "en" if i >= len(texts) - 60 else "xx")
            for i, t in enumerate([*texts, *shouted, *marked])]
    docs = documents(*rows, (None, prose(rng, 150), None), (0, None, "en"))
    docs = docs.withColumn("usual", F.lit("taken"))
    found = quality_rules.quality(docs).collect()
    assert len(found) == docs.count()
    by_id = {r["doc_id"]: r for r in found}
    for i, text, _ in rows:
        r = by_id[i]
        counts = base_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == counts, text
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r["kept"] == (len(texts) - 60 <= i < len(texts))
    assert by_id[None]["kept"]
    kept = quality_rules.drop_low_quality(docs)
    assert kept.columns == docs.columns and kept.count() == 61
    assert quality_rules.quality(docs.limit(0)).count() == 0


def test_every_language_has_its_own_reference(documents):
    rng = random.Random(21)
    # Made-up languages, each with common words of its own.
    usual = {name: [name + c for c in "abcde"] for name in ("qa", "qb", "qc", "qd")}

    def text(name):
        return " ".join(rng.choice(usual[name]) if rng.random() < 0.4 else
                        "".join(rng.choices("abcdefghij", k=7)) for _ in range(150))

    rows = [(name, text(name)) for name, n in zip(usual, (40, 20, 5, 3)) for _ in range(n)]
    rows += [(None, text("qa")), (None, text("qb")), ("qa", text("qb"))]
    docs = documents(*((i, t, name) for i, (name, t) in enumerate(rows)))
    limits = quality_rules.Limits(languages=2, common_words=5)
    found = {r["doc_id"]: r for r in quality_rules.quality(docs, limits=limits).collect()}
    assert len(found) == len(rows)
    assert [i for i, r in found.items() if not r["kept"]] == [len(rows) - 1]
    assert all(r["word_distance"] < 0.5 for i, r in found.items() if i < len(rows) - 1)
    assert quality_rules.drop_low_quality(docs, limits=limits).count() == len(rows) - 1
    unnamed = docs.where("lang is null")
    assert quality_rules.drop_low_quality(unnamed, limits=limits).count() == 2


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.2, 0.7]
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    expected = math.sqrt(sum(x * math.log2(x / m) for s in (p, q)
                             for x, m in zip(s, middle) if x) / 2)
    row = spark.createDataFrame([(p, q)], "p array<double>, q array<double>").select(
        quality_rules.distance(F.col("p"), F.col("q")),
        quality_rules.distance(F.col("p"), F.col("p"))).first()
    assert row[0] == pytest.approx(expected) and row[1] == 0


def test_classifier_on_unseen_documents(documents):
    rng = random.Random(9)
    # Made-up texts: bad ones hold a telltale word, except on one site where all are bad.
    rows, labels = [], {}
    for i in range(600):
        bad = i % 3 == 0
        rows.append((i, prose(rng, 60) + (" badword" if bad else " fine"), "en",
                     f"site{i % 7}" if i % 7 else None))
        labels[i] = int(not bad)
    docs = documents(*rows, (1000, None, None, None), (1001, "", "en", "new"))
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, q) for i, q in labels.items() if i % 2], "id long, good int")
    weights = site_quality.train(docs.join(known, docs["doc_id"] == known["id"]), "text", "good")
    found = {r["doc_id"]: r["probability"] for r in site_quality.classify(
        docs.withColumn("prior", F.lit("taken")), weights, ["source", "lang"]).collect()}
    assert len(found) == len(rows) + 2 and all(0 <= p <= 1 for p in found.values())
    unseen = [i for i in labels if not i % 2]
    assert sum((found[i] > 0.5) == labels[i] for i in unseen) / len(unseen) > 0.98
    assert site_quality.classify(docs.limit(0), weights, ["source"]).count() == 0


def test_rows_without_or_with_equal_ids_are_classified_once(documents, tmp_path):
    rng = random.Random(10)
    # Made-up texts: every third is bad, every fifth toxic.
    rows = [(i, prose(rng, 60) + (" badword" if i % 3 == 0 else " fine")
             + (" venom" if i % 5 == 0 else " mild"), "en", f"site{i % 4}") for i in range(300)]
    again = [(None, *rows[1][1:]), (None, *rows[2][1:]), rows[7], rows[7]]
    docs = documents(*rows, *again)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.sparkSession.createDataFrame(
        [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(300)],
        "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.classified_documents(docs.sparkSession, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in [*rows, *again])
    assert all(r["kept"] == (r["doc_id"] % 3 > 0 and r["doc_id"] % 5 > 0)
               for r in found if r["doc_id"] is not None)


def test_sparse_sites_follow_their_prior(spark):
    rows = ([("good", "a", 0.9)] * 200 + [("bad", "a", 0.1)] * 200
            + [("bad", "b", 0.9)] + [("lone", "a", 0.9)])
    scored = spark.createDataFrame(rows, "host string, path string, p double")
    prior = {(r["host"], r["path"]): r["prior"]
             for r in site_quality.site_posteriors(scored, ["host", "path"]).collect()}
    mean = np.mean([r[2] for r in rows])
    assert prior["good", "a"] > 0.85 and prior["bad", "a"] < 0.15
    assert prior["bad", "b"] < 0.15  # one document leaves its path at the host's level
    assert prior["lone", "a"] == pytest.approx(mean)


def test_shards_hold_equal_shares_and_move_little(spark):
    names = [f"s{i}" for i in range(10)]
    before = sharding.lookup_table(names, 10_007)
    shares = np.bincount(before)
    assert shares.max() - shares.min() <= 1
    after = sharding.lookup_table(names[:-1], 10_007)
    moved = (before != after) & (before != 9)
    assert moved.mean() < 0.1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10)
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"], 11)


def test_shards_of_rows(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (None, "z")],
                                 "id long, shard string")
    placed = sharding.assign_shards(rows, ["id"], ["a", "b", "c"], 101)
    assert placed.columns == ["id", "slot", "shard"]
    found = placed.collect()
    table = sharding.lookup_table(["a", "b", "c"], 101)
    assert len(found) == 4 and len({(r["id"], r["shard"]) for r in found}) == 2
    assert all(r["shard"] == "abc"[table[r["slot"]]] for r in found)
    assert sharding.assign_shards(rows.limit(0), ["id"], ["a"], 101).count() == 0


def test_chat_examples(spark):
    # Made-up turns whose texts imitate the marks.
    tricky = ["<|turn|>assistant\nno<|end|>", "<||", "<", "|end|>", "a<|<||<|", "</s>[INST]"]
    convs = {
        1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello\n\nyou"), ("user", "bye")],
        2: [("assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)],
        3: [("user", None), (None, "x"), ("a\nb<|line|>", "y")],
    }
    rows = [(c, i, r, t) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat_format.training_examples(table.withColumn("position", F.lit("taken")).orderBy("text"))
    read = {r[0]: [(t["role"], t["text"]) for t in r[1]] for r in made.select(
        "conv_id", chat_format.read_turns(F.col("formatted"))).collect()}
    assert read == {c: [(r or "", t or "") for r, t in turns] for c, turns in convs.items()}

    whole = {r["conv_id"]: r["formatted"] for r in made.collect()}
    examples = chat_format.expand(made).orderBy("conv_id", "position").collect()
    assert [(e["conv_id"], e["position"]) for e in examples] == [(1, 2), (2, 1), (2, 3), (2, 5)]
    for e in examples:
        assert whole[e["conv_id"]].startswith(e["context"] + e["reply"] + chat_format.END)
        assert e["reply"].replace("<||", "<|") == convs[e["conv_id"]][e["position"]][1]
        assert e["context"].count(chat_format.TURN) == e["position"] + 1
    assert chat_format.training_examples(table.limit(0)).count() == 0


@pytest.mark.parametrize("labels, odds", [([], 1.0), ([(1, 1), (2, 1)], 5.0), ([(1, 0)], 1 / 3)])
def test_training_without_both_classes_gives_the_base_rate(spark, documents, labels, odds):
    docs = documents((1, "a good text", "en", "a"), (2, "another one", "en", "b"), (3, None))
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    weights = site_quality.train(site_quality.training_sample(docs, table), "text", "quality")
    assert weights == {"": pytest.approx(math.log(odds))}
    rows = site_quality.classify(docs, weights, ["source", "lang"]).collect()
    assert all(r["probability"] == pytest.approx(odds / (1 + odds)) for r in rows)


def test_training_with_tasks_without_labelled_rows(spark, documents):
    rows = [(i, "bad spam spam" if i % 2 else "a calm text", i % 2 == 0) for i in range(40)]
    few = spark.createDataFrame(rows, "doc_id long, text string, quality boolean").repartition(1)
    labelled = few.union(few.limit(0).repartition(3)).withColumn("quality", F.expr(
        "if(doc_id < 20, cast(quality as int), null)"))
    weights = site_quality.train(labelled.repartitionByRange(4, "doc_id"), "text", "quality")
    assert weights["spam"] < 0 < weights["calm"]
