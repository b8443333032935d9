"""Document quality from a text classifier and from the sites around a document.

A logistic classifier gives each document log odds of being good. Documents
of one site tend to be alike, so each level of the site (host, then path) has a
posterior: the mean probability of its documents, shrunk towards the level above
and in the end towards the share of good documents overall. How strongly follows
from the sites themselves (empirical Bayes): the less their means vary beyond
chance, the more a site with few documents follows its prior. A document's final
odds are its own evidence with its site's posterior as prior.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, functions as F

from ledgerloom.llm.columns import stored

ALWAYS = "always\n"
MARKS = re.compile(r"[^\w\s]+")
# Features that the classifier uses, and labelled documents that it learns from.
FEATURES = 4000
TRAINING_ROWS = 50_000
# Different features that a task counts before it passes them on.
COUNTED = 200_000


def features(text: str | None) -> set[str]:
    """What the classifier sees of a text: its lower-case words, its runs of
    marks, its length, and whether it shouts or repeats itself."""
    words = (text or "").split()
    found = {w.lower().strip(".,;:!?\"'()") for w in words}
    found.add(ALWAYS)
    found |= {"mark " + m for m in set(MARKS.findall(text or ""))}
    found.add(f"length {len(words).bit_length()}")
    if words:
        found.add(f"different {10 * len(set(words)) // len(words)}")
        found.add(f"capitals {10 * sum(map(str.isupper, words)) // len(words)}")
        found.add(f"repeats {10 * sum(a == b for a, b in zip(words, words[1:])) // len(words)}")
    return found


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    limit: int = TRAINING_ROWS) -> DataFrame:
    """Documents with their labels, stored: all labelled ones, or if there are more
    than ``limit``, so many of them at random. The labels joined are no more either."""
    chosen = labels.orderBy(F.xxhash64(id_col), id_col).limit(limit)
    return stored(docs.join(F.broadcast(chosen), id_col), "training-sample")


def train(labelled: DataFrame, text_col: str, label_col: str,
          limit: int = FEATURES) -> dict[str, float]:
    """Log-odds weight of each telling feature; "" has the log odds of the base rate.

    All rows count whose label is 0 or 1. The ``limit`` features that differ most
    surely between the two classes go into a logistic regression. Without rows of both
    classes no feature tells anything, and only the base rate is returned, with half a
    document added to each class: even odds if there are no labels at all.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def rows() -> pd.DataFrame:
            names = list(seen[0].keys() | seen[1].keys())
            return pd.DataFrame({"feature": names, "bad": [seen[0][f] for f in names],
                                 "good": [seen[1][f] for f in names]})

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update(features(text))
                seen[label]["\n"] += 1  # documents; no feature has a line feed
                if len(seen[0]) + len(seen[1]) > COUNTED:
                    yield rows()
                    seen[0].clear(), seen[1].clear()
        if seen[0] or seen[1]:  # pandas has no type for the columns of no rows
            yield rows()

    label = F.col(label_col).cast("int")
    counts = (labelled.where(label.isin(0, 1))
              .select(F.col(text_col).alias("text"), label.alias("label"))
              .mapInPandas(count, "feature string, bad long, good long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    counts = stored(counts, "features")
    total = counts.where(F.col("feature") == "\n").first()
    bad, good = (total["bad"], total["good"]) if total else (0, 0)
    if not bad or not good:
        return {"": math.log((good + 0.5) / (bad + 0.5))}

    share = (F.col("good") + 0.5) * (bad + 1) / ((F.col("bad") + 0.5) * (good + 1))
    sure = F.abs(F.log(share)) / F.sqrt(1 / (F.col("good") + 0.5) + 1 / (F.col("bad") + 0.5))
    telling = [r["feature"] for r in counts.where(~F.col("feature").isin("\n", "", ALWAYS))
               .orderBy(F.desc(sure), "feature").limit(limit).collect()]

    @F.pandas_udf("array<string>")
    def seen_in(texts: pd.Series) -> pd.Series:
        known = set(telling)
        return pd.Series([sorted(features(t) & known) for t in texts], dtype="object")

    rows = stored(labelled.where(label.isin(0, 1))
                  .select(seen_in(F.col(text_col)).alias("seen"), label.alias("label")), "examples")
    vectors = CountVectorizerModel.from_vocabulary(telling, "seen", "features")
    model = LogisticRegression(regParam=1e-4, standardization=False, maxIter=50).fit(
        vectors.transform(rows))
    base = math.log(good / bad)
    return {"": base, ALWAYS: model.intercept - base} | dict(zip(telling, model.coefficients.tolist()))


def evidence(text: Column, weights: dict[str, float]) -> Column:
    """Log odds that the text alone gives, without the base rate."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        return pd.Series([sum(weights[f] for f in features(t) & known) for t in texts],
                         dtype="float64")

    return score(text)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a level counts for, from the spread of its
    groups' means beyond that of chance."""
    within = mean * (1 - mean)
    row = groups.where("n > 1").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - mean, 2)).alias("spread")).first()
    if row["k"] < 2 or within <= 0:
        return 1e6
    between = (row["spread"] - row["k"] * within) / row["n"]
    return float(np.clip(within / max(between, 1e-9) - 1, 1.0, 1e6))


def site_posteriors(scored: DataFrame, levels: Sequence[str]) -> DataFrame:
    """``scored`` with ``prior``, the posterior of its most exact site level.

    ``levels`` go from host to path; a level's groups are told apart by it and
    all before it, and null is a value. The document's own probability ``p`` is
    left out of its sites' sums, so that it doesn't count twice.
    """
    mean = scored.agg(F.avg("p")).first()[0]
    if mean is None:
        return scored.withColumn("prior", F.lit(0.5))
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    out = scored.withColumn("prior", F.lit(mean))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        groups = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("p").alias("s"))
        strength = _strength(groups, mean)
        site = groups.select(*[F.col(k).alias(f"site_{k}") for k in keys], "n", "s")
        same = [out[k].eqNullSafe(site[f"site_{k}"]) for k in keys]
        out = (out.join(site, same)
               .withColumn("prior", (F.col("s") - F.col("p") + strength * F.col("prior"))
                           / (F.col("n") - 1 + strength))
               .select(*scored.columns, "prior"))
    return out


def classify(docs: DataFrame, weights: dict[str, float], levels: Sequence[str],
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_probability, site_prior and probability of every document.

    A null or empty text has next to no evidence and follows its site.
    """
    return classify_labels(docs, {"label": weights}, levels, id_col, text_col).select(
        "doc_id", "label.*")


def classify_labels(docs: DataFrame, weights: dict[str, dict[str, float]], levels: Sequence[str],
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and, for each label with weights, a struct of its text_probability,
    site_prior and probability. Every row has its own, whether or not ids repeat."""
    sites = [f"level_{i}" for i in range(len(levels))]
    scored = stored(
        docs.select(F.col(id_col).alias("doc_id"),
                    *[F.col(c).alias(s) for c, s in zip(levels, sites)],
                    *[evidence(F.col(text_col), w).alias(f"odds_{i}")
                      for i, w in enumerate(weights.values())]), "scores")
    prior = F.least(F.greatest("prior", F.lit(1e-3)), F.lit(1 - 1e-3))
    for i, (label, known) in enumerate(weights.items()):
        odds = F.col(f"odds_{i}")
        p = 1 / (1 + F.exp(-(odds + known[""])))
        scored = site_posteriors(scored.withColumn("p", p), sites).withColumn(
            f"found_{i}", F.struct(
                F.col("p").alias("text_probability"), prior.alias("site_prior"),
                (1 / (1 + F.exp(-(odds + _logit(prior))))).alias("probability"))
        ).drop("p", "prior")
    return scored.select("doc_id", *[F.col(f"found_{i}").alias(label)
                                     for i, label in enumerate(weights)])
