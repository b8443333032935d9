"""Quality rules: repetition checks and divergence from a language's usual text.

A document first has to pass two base rules on its length and its repeated
three-word windows. Then two histograms of it are compared with those of its
language by Jensen-Shannon distance: characters by class, and the language's
most common words. The references come from all documents of the language.
A document without a language is held against the large languages, and the
nearest counts.
Short texts give noisy histograms, so each comparison has a least length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerloom.llm.columns import SPACES, filled, let, stored, without, without_space, words

SYMBOLS = "#*$%&|<>"

# Everything but lower-case letters and white space, by class.
CLASSES = {
    "upper": r"\P{Lu}+",
    "digit": r"\P{Nd}+",
    "stop": r"[^.,;:?'\x22()-]+",
}


@dataclass(frozen=True)
class Limits:
    """Thresholds. Distances lie between 0 and 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    class_distance: float = 0.33
    class_min_chars: int = 200
    common_words: int = 20
    word_distance: float = 0.8
    word_min_words: int = 80
    # The largest languages, whose references every task holds. Documents in
    # other languages meet theirs in a join.
    languages: int = 200


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    def windows(t: Column) -> Column:
        return F.slice(F.transform(t, lambda w, i: F.xxhash64(w, F.get(t, i + 1), F.get(t, i + 2))),
                       1, F.greatest(F.size(t) - 2, F.lit(0)))

    def repeats(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                _covered))

    return let(tokens, lambda t: let(windows(t), repeats))


def _covered(placed: Column) -> Column:
    """Words under repeated windows, given all windows in order of their hash.

    A window covers three words, less those that the one before it covers."""
    def same(x: Column, at: Column) -> Column:
        return F.coalesce(F.get(placed, at)["h"] == x["h"], F.lit(False))

    starts = F.array_sort(F.transform(
        F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"),
                              i.alias("last")),
        lambda s: s["n"])


def marked(text: Column) -> Column:
    """The text without its lower-case letters and white space: a small part."""
    return F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")


def class_counts(word_chars: Column, marks: Column) -> Column:
    """Characters outside white space by class: lower-case, the classes, the rest."""
    counts = [F.char_length(F.regexp_replace(marks, rest, "")) for rest in CLASSES.values()]
    held = F.char_length(marks)
    return F.array(*[c.cast("double") for c in
                     (word_chars - held, *counts, held - sum(counts[1:], counts[0]))])


def _shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x),
               lambda n: F.transform(counts, lambda x: F.when(n > 0, x / n).otherwise(0.0)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (square root of the divergence in bits) of two shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def references(docs: DataFrame, lang_col: str, text_col: str, limits: Limits) -> DataFrame:
    """lang, docs and ``usual``: each language's class shares, common words and
    their shares. Documents without a language count as the language ""."""
    text, lang = filled(text_col), F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    names = [f"c{i}" for i in range(len(CLASSES) + 2)]
    counts = let(marked(text), lambda m: class_counts(F.char_length(without_space(text)), m))
    classes = (docs.select(lang.alias("lang"), counts.alias("c")).groupBy("lang")
               .agg(F.count("*").alias("docs"),
                    *[F.sum(F.col("c")[i]).alias(c) for i, c in enumerate(names)])
               .select("lang", "docs", _shares(F.array(*names)).alias("classes")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = (docs.select(lang.alias("lang"), F.explode(words(text)).alias("word"))
              .groupBy("lang", "word").agg(F.count("*").alias("n"))
              .withColumn("place", place).where(F.col("place") <= limits.common_words)
              .groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("place", "word", "n"))).alias("top"))
              .select("lang", F.col("top.word").alias("common"),
                      _shares(F.transform("top.n", lambda n: n.cast("double"))).alias("shares")))
    return stored(classes.join(common, "lang", "left").select(
        "lang", "docs", F.struct("classes", "common", F.col("shares").alias("usual"))
        .alias("usual")), "references")


def _word_distance(tokens: Column, usual: Column) -> Column:
    """Distance of the common words' shares in a text from the usual shares;
    1 for a text without any of them."""
    def compare(u: Column) -> Column:
        counts = F.transform(u["common"], lambda word: (
            F.size(tokens) - F.size(F.array_remove(tokens, word))).cast("double"))
        return let(counts, lambda n: F.when(F.forall(n, lambda x: x == 0), 1.0)
                   .otherwise(distance(_shares(n), u["usual"])))

    return let(usual, compare)


def _judged(docs: DataFrame, carried: Column, text_col: str, lang_col: str,
            limits: Limits) -> DataFrame:
    """``carried`` of every row, with its counts, distances and verdict."""
    found = references(docs, lang_col, text_col, limits)
    large = found.where("lang != ''").orderBy(F.desc("docs"), "lang").limit(limits.languages)
    # Without any language, the documents are compared with each other.
    known = F.broadcast(
        large.agg(F.map_from_entries(F.collect_list(F.struct("lang", "usual"))).alias("known"))
        .crossJoin(found.where("lang = ''").agg(F.collect_list("usual").alias("unnamed"))))
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    text = F.col("text")
    given = (docs.select(carried.alias("carried"), filled(text_col).alias("text"),
                         lang.alias("lang")).crossJoin(known))
    held = (F.col("lang") == "") | F.map_contains_key("known", F.col("lang"))
    any_large = F.when(F.size("known") > 0, F.map_values("known")).otherwise(F.col("unnamed"))
    measured = (
        given.where(held).select("carried", "text", F.when(F.col("lang") == "", any_large)
                                 .otherwise(F.array(F.try_element_at("known", F.col("lang"))))
                                 .alias("usual"))
        .unionByName(given.where(~held).select("carried", "text", "lang")
                     .join(found.select("lang", F.array("usual").alias("usual")), "lang")
                     .drop("lang"))
        .select("carried", "usual",
                let(words(text), lambda t: F.struct(
                    F.size(t).cast("long").alias("n_words"),
                    repeated_words(t).cast("long").alias("n_repeat_words"),
                    F.when(F.size(t) >= limits.word_min_words, F.array_min(
                        F.transform("usual", lambda u: _word_distance(t, u))))
                    .alias("distance"))).alias("w"),
                let(marked(text), lambda m: F.struct(
                    (F.char_length(m) - F.char_length(without(m, SYMBOLS)))
                    .cast("long").alias("n_symbols"),
                    class_counts(F.char_length(without_space(text)), m).alias("classes"))
                    ).alias("m"),
                duplicate_lines(text).cast("long").alias("n_dup_lines")))
    word_chars = F.aggregate("m.classes", F.lit(0.0), lambda a, x: a + x).cast("long")
    compared = (
        measured.withColumn("word_chars", word_chars)
        .select("carried", "w.n_words", "word_chars", "m.n_symbols", "n_dup_lines",
                "w.n_repeat_words",
                F.when(F.col("word_chars") >= limits.class_min_chars,
                       let(_shares(F.col("m.classes")), lambda c: F.array_min(
                           F.transform("usual", lambda u: distance(c, u["classes"])))))
                .alias("class_distance"),
                F.col("w.distance").alias("word_distance")))
    base_failed = ((F.col("n_words") < limits.min_words)
                   | (100 * F.col("n_repeat_words")
                      > limits.max_repeat_percent * F.col("n_words")))
    usual = (F.coalesce(F.col("class_distance") <= limits.class_distance, F.lit(True))
             & F.coalesce(F.col("word_distance") <= limits.word_distance, F.lit(True)))
    return (compared.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & usual))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """One row per document: its counts, distances and verdict.

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows. kept: neither
    that nor a distance above its limit. A distance is null for a text below
    its least length, and then never rejects. A null text has no words; a
    document without a language gets its smallest distances to any of the
    ``languages`` largest ones.
    """
    return (_judged(docs, F.col(id_col), text_col, lang_col, limits)
            .withColumnRenamed("carried", "doc_id"))


def drop_low_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     limits: Limits = Limits()) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return (_judged(docs, F.struct("*"), text_col, lang_col, limits)
            .where("kept").select("carried.*"))
