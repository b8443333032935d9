"""Near duplicates by SimHash fingerprints and tables of pivot distances.

Every text gets a 64-bit fingerprint; texts are linked when their fingerprints
differ in few bits. All fingerprints are first measured against fixed
reference fingerprints (pivots). If two fingerprints lie within ``max_bits`` of
each other, so do their distances to any pivot, so most pairs are discarded by
their distance tables alone and the few survivors are compared bit by bit.

Pairs to look at come from buckets: cut into ``max_bits + 2`` blocks, two linked
fingerprints agree in at least two of them. A bucket with very many different
fingerprints isn't paired up. There each fingerprint joins the balls of radius
``max_bits / 2`` around itself and its neighbours: two fingerprints are linked
exactly if they meet in such a ball, and a ball has few members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgerloom.llm.columns import stored
from ledgerloom.llm.components import components

SEED = 42
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}") for i in range(8)]
CROWDED = 64


def fingerprint(text: str | None, width: int = 3) -> int:
    """A bit is set where over half the shingles' hashes have it set. Words are
    split at ASCII white space, A-Z lower-cased; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) \
        if len(words) >= width else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int = 3) -> DataFrame:
    """doc_id and fp, the fingerprint as a signed long, of every row."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64)
                            .view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fp"))


def _long(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _pivot_table(fp: Column) -> Column:
    """Distances to the eight pivots, a byte each."""
    return reduce(lambda a, b: a.bitwiseOR(b), (
        F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(_long(p)))).cast("long"), 8 * i)
        for i, p in enumerate(PIVOTS)))


def _largest_difference(a: Column, b: Column) -> Column:
    def coordinate(t: Column, i: int) -> Column:
        return F.shiftright(t, 8 * i).bitwiseAND(F.lit(255))

    return F.greatest(*[F.abs(coordinate(a, i) - coordinate(b, i)) for i in range(len(PIVOTS))])


def _block_pairs(max_bits: int) -> list[int]:
    """Masks that each cover two of the blocks."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_long(a | b) for a, b in combinations(blocks, 2)]


def _neighbours(fp: Column, radius: int) -> Column:
    flips = [sum(1 << b for b in bits)
             for r in range(radius + 1) for bits in combinations(range(64), r)]
    return F.transform(F.array(*[F.lit(_long(x)) for x in flips]), lambda x: fp.bitwiseXOR(x))


def links(fps: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs a, b of different fingerprints whose components are those of all
    pairs that differ in at most ``max_bits`` (an even number) bits.

    ``fps`` has one column fp without repeats.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(_block_pairs(max_bits))])
    keyed = fps.select("fp", _pivot_table(F.col("fp")).alias("pivots"), F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(keyed.join(sizes, "key"), "buckets")

    small = shared.where(F.col("members") <= crowded)
    a, b = small.alias("a"), small.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
                   & (_largest_difference(F.col("a.pivots"), F.col("b.pivots")) <= max_bits)
                   & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits))
    met = (shared.where(F.col("members") > crowded).select("fp").distinct()
           .select("fp", F.explode(_neighbours(F.col("fp"), max_bits // 2)).alias("centre"))
           .groupBy("centre").agg(F.collect_set("fp").alias("ball"))
           .where(F.size("ball") > 1)
           .select(F.array_min("ball").alias("a"), F.explode("ball").alias("b"))
           .where("a != b"))
    return pairs.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).union(met).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fp and component_id, the smallest id that
    links reach from it, itself included.

    A null text counts as empty. Rows without an id are linked like others but
    never name a component that has an id. An empty table gives an empty result.
    """
    own = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    each = own.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = components(links(each.select("fp"), max_bits))
    rooted = each.join(found, each["fp"] == found["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(rooted.join(names, "root").select("fp", "component_id"), "fp") \
        .select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with the smallest id of their component, with all columns."""
    staying = (near_duplicates(docs, id_col, text_col, width, max_bits)
               .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
               .select("doc_id").distinct())
    return docs.join(staying, docs[id_col].eqNullSafe(staying["doc_id"]), "left_semi")
