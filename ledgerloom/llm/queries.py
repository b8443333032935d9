"""The corpus operators applied to the whole tables of a data folder.

Each function takes the session and the folder that holds ``documents.parquet``
and the other tables. Tokenizer files are looked for in ``tokenizer_dir``, which
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.llm import (
    bpe_lexicon, collocations, exact_dedup, language_model, packing, quality_rules, sharding,
    simhash_dedup, site_quality, source_divergence, token_counts,
)
from ledgerloom.llm.byte_bpe import Vocabulary

SHARDS = [f"shard-{i:03}" for i in range(256)]
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, out of 256."""
    docs = _table(spark, base_dir, "documents").select("doc_id")
    return sharding.assign_shards(docs, ["doc_id"], SHARDS)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component that it links to."""
    found = simhash_dedup.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_token_counts(spark: SparkSession, base_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document, over the 32k piece vocabulary.

    Its entries that start with a word mark begin words; the others continue them.
    The mark alone is an entry too, for words that no longer one begins.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    entries = [model.id_to_piece(i) for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    mark = "▁"
    return token_counts.token_counts(
        _table(spark, base_dir, "documents"),
        [e[1:] for e in entries if e.startswith(mark)],
        [e for e in entries if mark not in e])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances to the language's usual text and verdict of every document."""
    return quality_rules.quality(_table(spark, base_dir, "documents"))


def classified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document to be of good quality and to be toxic, from
    its text, its source and the language section of its source. Documents that
    are more likely bad or toxic than not aren't kept."""
    docs = _table(spark, base_dir, "documents")
    labelled = site_quality.training_sample(docs.select("doc_id", "text"),
                                            _table(spark, base_dir, "labels"))
    weights = {label: site_quality.train(labelled, "text", label) for label in ("quality", "toxic")}
    return (site_quality.classify_labels(docs, weights, ["source", "lang"])
            .select("doc_id", *[F.col(label)["probability"].alias(label) for label in weights])
            .withColumn("kept", F.expr("quality >= 0.5 and toxic < 0.5")))


def encoded_documents(spark: SparkSession, base_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary.read(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    ids = bpe_lexicon.encode_texts(_table(spark, base_dir, "documents"), vocabulary)
    return bpe_lexicon.decode_ids(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    vocabulary = Vocabulary.read(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return packing.pack_documents(_table(spark, base_dir, "documents"), vocabulary,
                                  SEQUENCE_TOKENS)


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's words differ from those of its language's other sources,
    and the 50 terms that it overuses most."""
    return source_divergence.source_divergence(_table(spark, base_dir, "documents"))


def fixed_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return collocations.collocations(_table(spark, base_dir, "documents"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log-probability under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, base_dir, "documents"), ~held_out)
