"""How far the sources of each language differ in the words that they use.

Every group (a source within a language) gives each of the language's common terms
a smoothed share of its text, in billionths. Two groups differ by the sum of the
differences between their shares over all terms.

That sum doesn't go through all terms of each pair. Terms are numbered, and a group
has a set of term numbers for each count that occurs in it, as bits of 64-bit words.
The AND of two such sets has a bit for each term with the one count here and the
other there; their number times the difference of the two shares is what those terms
add. Terms that a group lacks have no set: their number follows from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerloom.llm.columns import filled, stored
from ledgerloom.llm.word_codes import WordCodes, slices, summed, texts_of

# Letters stay, A-Z as a-z, and so do all characters beyond ASCII; the rest parts terms.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
# Cells and words that a task holds before it passes them on.
HELD_CELLS = 2_000_000
HELD_WORDS = 500_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and docs from texts with lang and source: occurrences
    and documents with the term. A row is one task's share; add them up."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, groups, cells = WordCodes(), {}, []

        def rows() -> pa.RecordBatch:
            keys, n, docs = summed(*map(np.concatenate, zip(*cells)))
            named = list(groups)
            lang, source = (pa.array([g[i] for g in named]).take(pa.array(keys >> 40))
                            for i in (0, 1))
            terms = pa.array(codes.known, pa.binary()).take(pa.array(keys & (1 << 40) - 1)).cast(pa.string())
            return pa.record_batch([lang, source, terms, pa.array(n), pa.array(docs)],
                                   schema=schema)

        for batch in batches:
            lang, source, text = (batch.column(c) for c in ("lang", "source", "text"))
            group = np.array([groups.setdefault(g, len(groups)) for g in
                              zip(lang.to_pylist(), source.to_pylist())], np.int64)
            for first, last, part in slices(texts_of(text)):
                found = codes.of(part.translate(LETTERS))
                doc = np.cumsum(found == 0)
                terms = found > 0
                pairs, n = summed(doc[terms] << 40 | found[terms],
                                  np.ones(np.count_nonzero(terms), np.int64))
                of_doc = group[first:last][pairs >> 40]
                cells.append(summed(of_doc << 40 | pairs & (1 << 40) - 1, n, np.ones_like(n)))
                if sum(len(c[0]) for c in cells) > HELD_CELLS:
                    cells = [summed(*map(np.concatenate, zip(*cells)))]
                    if len(cells[0][0]) > HELD_CELLS // 2 or len(codes) > HELD_WORDS:
                        yield rows()
                        codes, cells = WordCodes(), []
        if cells:
            yield rows()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def share(count: str, size: str, terms: str) -> str:
    """SQL of a term's smoothed share in billionths, from its count, the occurrences of
    all terms and their number. Decimals keep it exact for counts of any size."""
    return (f"1 + (cast(1000000000 as decimal(10,0)) * ({count} + 5)) "
            f"div nullif({size} + 5 * {terms}, 0)")


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, source, term, n and total of the terms in ``min_docs`` documents of their
    language or more: occurrences in the group and in the language."""
    term = Window.partitionBy("lang", "term")
    return (term_counts(docs).repartition("lang", "term")
            .groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumns({"total": F.sum("n").over(term), "docs": F.sum("docs").over(term)})
            .where(F.col("docs") >= min_docs).drop("docs"))


def count_sets(cells: DataFrame) -> DataFrame:
    """lang, source, n, word and bits: for each group and count the set of its terms,
    as the 64-bit words that have a bit. Terms are numbered from the most to the least
    common one, so that a word's terms have few different counts."""
    numbered = stored(cells.select("lang", "term", "total").distinct()
                      .orderBy("lang", F.desc("total"), "term")
                      .select("lang", "term", F.monotonically_increasing_id().alias("id")),
                      "term-numbers")
    return (cells.join(numbered, ["lang", "term"])
            .groupBy("lang", "source", "n", F.expr("id div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(id % 64 as int)))").alias("bits")))


def _joint(sets: pd.DataFrame) -> pd.DataFrame:
    """What the terms that both groups have add, beyond their sum as missing ones."""
    sets = sets.sort_values("source", kind="stable")
    names, starts = np.unique(sets["source"].to_numpy(), return_index=True)
    bits, p, zero = (sets[c].to_numpy() for c in ("bits", "p", "zero"))
    found = []
    for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(sets)])):
        a, z = p[start:end, None], zero[start]
        terms = np.bitwise_count((bits[start:end, None] & bits).view(np.uint64)).astype(np.int64)
        more = np.abs(a - p) - np.abs(a - zero) - np.abs(z - p) + np.abs(z - zero)
        added = np.add.reduceat((terms * more).sum(axis=0), starts)
        found.append(pd.DataFrame({"lang": sets["lang"].iloc[0], "source": names[i],
                                   "item": np.delete(names, i), "joint": np.delete(added, i)}))
    return pd.concat(found)


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank of every group.

    Part ``pair`` has each other source of the language, by the difference of all
    shares. Part ``term`` has the ``top_terms`` terms that the group uses more than its
    language does, by that difference. Ranks start at 1, ties go by item.

    Null text, lang and source count as empty. A language without common terms has
    pairs with value 0. No documents: no rows.
    """
    docs = docs.select(*[filled(c).alias(c) for c in ("lang", "source", "text")])
    cells = stored(common_terms(docs, min_docs), "terms")

    terms = (cells.groupBy("lang", "source").agg(F.sum("n").alias("size")))
    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"),
                                      F.sum("n").alias("lang_size"))
    groups = stored(
        docs.select("lang", "source").distinct().join(terms, ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["size", "terms", "lang_size"])
        .withColumn("zero", F.coalesce(F.expr(share("0", "size", "terms")), F.lit(0))), "groups")

    # The sets with the shares that stand for their counts.
    sets = stored(count_sets(cells).join(groups, ["lang", "source"])
                  .select("lang", "source", "word", "bits", "zero",
                          F.expr(share("n", "size", "terms")).alias("p")), "count-sets")
    joint = (sets.groupBy("lang", "word")
             .applyInPandas(_joint, "lang string, source string, item string, joint long")
             .groupBy("lang", "source", "item").agg(F.sum("joint").alias("joint")))

    # Terms that one group has and the other lacks add |p - zero|, where p is at least
    # the group's own zero. Only where the other's zero is above p does this need p itself.
    levels = sets.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).alias("n"))
    had = levels.groupBy("lang", "source").agg(F.sum("n").alias("had"),
                                               F.sum(F.col("n") * F.col("p")).alias("shares"))
    mine = groups.join(had, ["lang", "source"], "left").na.fill(0, ["had", "shares"])
    other = mine.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero"),
                        F.col("had").alias("item_had"), F.col("shares").alias("item_shares"))
    low = (levels.join(other.select("lang", "item", "item_zero"), "lang")
           .where("p < item_zero and source <> item").groupBy("lang", "source", "item")
           .agg(F.sum(F.expr("2 * n * (item_zero - p)")).alias("low")))
    back = low.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                      F.col("low").alias("item_low"))
    value = F.expr("""
        (terms - had - item_had) * abs(zero - item_zero)
        + shares - had * item_zero + item_shares - item_had * zero
        + coalesce(low, 0) + coalesce(item_low, 0) + coalesce(joint, 0)""")
    pairs = mine.join(other, "lang").where("source <> item")
    for more in (joint, low, back):
        pairs = pairs.join(more, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item",
                         value.alias("value"))

    more_used = (cells.join(groups, ["lang", "source"])
                 .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                         F.expr(f"{share('n', 'size', 'terms')} - "
                                f"({share('total', 'lang_size', 'terms')})").alias("value"))
                 .where("value > 0"))
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(more_used.withColumn("rank", rank).where(F.col("rank") <= top_terms)))
