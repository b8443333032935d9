"""Column expressions and storage helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerloom.session import work_path

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"


def filled(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without(text: Column, characters: str) -> Column:
    """The text after deleting every one of the given characters."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def without_space(text: Column) -> Column:
    """The text after deleting every ASCII white-space character."""
    return without(text, SPACES)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it.

    A lambda inside ``use`` would otherwise compute the value for each element.
    """
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that any executor can read, so a lost
    executor never makes the steps before run again.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
