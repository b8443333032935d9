"""The way from raw documents to packed sequences."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

CHOOSE = random.Random(11)
WORDS = [f"{a}{b}" for a in ("sal", "mer", "ton", "vi", "or", "pel") for b in
         ("a", "en", "is", "our", "ed", "it", "al", "o", "un", "er")]


def prose(n):
    """Made-up text of n words."""
    return " ".join(CHOOSE.choices(WORDS, k=n))


def test_packed_sequences_hold_the_kept_texts(spark, documents, tmp_path):
    copy, passage = prose(120), prose(90)
    rows = [(i, prose(100 + i), "en", "a") for i in range(12)]
    rows += [(20, copy, "en", "a"), (21, copy, "en", "b"), (22, f"{passage} {prose(100)}", "en", "a"),
             (23, f"{prose(100)} {passage}", "en", "a"), (24, "too short", "en", "a"),
             (25, None, None, None), (26, "", "en", "a"), (3, rows[3][1], "en", "a")]
    documents(*rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = {i: tokenizer.decode([t for r in sorted(pieces, key=lambda r: r["piece"])
                                 if r["doc_id"] == i for t in r["ids"][:-1]])
            for i in {r["doc_id"] for r in pieces}}
    assert set(text) == {*range(12), 20, 22, 23}
    assert all(text[i] == rows[i][1] for i in range(12)) and text[20] == copy
    assert passage in text[22] and passage not in text[23]
    for r in pieces:
        assert len(r["ids"]) == r["length"] and r["offset"] + r["length"] <= 2048


def test_pipeline_without_documents(spark, documents, tmp_path):
    documents((1, "a", "en", "a")).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
