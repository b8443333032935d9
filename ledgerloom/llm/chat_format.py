"""Chat training examples: one for every assistant turn.

Each reply becomes an example of its own. Its context is everything before it
and only the reply itself is trained on. As every context is the beginning of
the same conversation, the text is formatted once and examples are spans of it;
``expand`` writes them out where a trainer wants plain prompts.

A turn reads ``<|turn|>role``, a line feed, the text, ``<|end|>``. Inside texts
and roles ``<|`` is written ``<||``, so no text can pass for a mark, and reading
it back gives the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerloom.llm.columns import filled

TURN, END, LINE = "<|turn|>", "<|end|>", "<|line|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def training_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text",
                      reply_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted text and its examples.

    An example has the reply's position among the turns (from 0) and the spans
    of text, in characters from 0: the context is ``[0, reply_start)``, the
    trained reply ``[reply_start, reply_end)``. Turns with equal numbers are put
    in order of role and text; repeated rows stay. A null role or text is
    empty. A conversation without replies has no examples.
    """
    role, text = filled(F.col(role_col).cast("string")), filled(text_col)
    header = F.concat(F.lit(TURN), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                     role.alias("role"), text.alias("text"),
                     header.alias("header"), escape(text).alias("body"))
        .withColumn("position", F.row_number().over(order) - 1)
        .withColumn("end", F.sum(F.char_length("header") + F.char_length("body")
                                 + len(END)).over(upto) - len(END)))
    example = F.when(F.col("role") == reply_role, F.struct(
        "position", (F.col("end") - F.char_length("body")).alias("reply_start"),
        F.col("end").alias("reply_end")))
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "position", F.concat("header", "body", F.lit(END)).alias("turn")))).alias("turns"),
            F.array_sort(F.collect_list(example)).alias("examples"))
        .select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "examples"))


def expand(formatted: DataFrame) -> DataFrame:
    """One row per example: conv_id, position, and the context and reply as they
    stand in the formatted text."""
    return (formatted.select("conv_id", "formatted", F.explode("examples").alias("e"))
            .select("conv_id", "e.position",
                    F.expr("substring(formatted, 1, e.reply_start)").alias("context"),
                    F.expr("substring(formatted, e.reply_start + 1, e.reply_end - e.reply_start)")
                    .alias("reply")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""
    def read(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN) + 1)), "\n", 2)
        return F.struct(unescape(F.replace(parts[0], F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescape(parts[1]).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != ""), read)
