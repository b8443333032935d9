"""What JSON payloads really hold, against the fields that are declared for them.

Payloads nest to any depth and may have keys that nobody knows, so a task reads each one
whole and counts paths and types; only those counts travel.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Paths that a task counts before it passes them on.
HELD_PATHS = 100_000
TYPES = {tuple: "object", list: "list", str: "string", bool: "boolean", type(None): "null",
         int: "integer", float: "number"}


def _invalid(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


# Objects become tuples of keys and values, so that repeated keys stay; numbers only tell
# how they are written.
DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=lambda text: 0,
                           parse_float=lambda text: 0.0, parse_constant=_invalid)


def found_in(payload: str) -> set[tuple[str, str]]:
    """Path and type of every value below the top of a JSON object; none for any other
    text. Objects nested too deep for the JSON reader count as unreadable."""
    try:
        top = DECODER.decode(payload)
    except (ValueError, RecursionError):
        return set()
    found, open_values = set(), [("$", top)] if isinstance(top, tuple) else []
    while open_values:
        path, value = open_values.pop()
        inner = ([(f"{path}.{key}", v) for key, v in value] if isinstance(value, tuple)
                 else [(f"{path}[*]", v) for v in value])
        found |= {(p, TYPES[type(v)]) for p, v in inner}
        open_values += [x for x in inner if isinstance(x[1], (tuple, list))]
    return found


def payload_paths(payloads: DataFrame, col: str) -> DataFrame:
    """path, type and n: payloads that have such a value there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            paths, types = zip(*seen)
            return pa.record_batch({"path": pa.array(paths), "type": pa.array(types),
                                    "n": pa.array(list(seen.values()), pa.int64())})

        for batch in batches:
            for payload in batch.column(0).to_pylist():
                seen.update(found_in(payload))
                if len(seen) > HELD_PATHS:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    return (payloads.select(col).where(F.col(col).isNotNull())
            .mapInArrow(count, "path string, type string, n long")
            .groupBy("path", "type").agg(F.sum("n").alias("n")))


def payload_drift(payloads: DataFrame, col: str, declared: Sequence[str]) -> DataFrame:
    """path, type, n and declared of everything that the payloads hold.

    ``declared`` lists paths such as ``$.txn.fee``. A path counts as declared if it is
    one, leads to one or lies within one. A declared path that no payload has gives one
    row of type ``absent``.
    """
    found = payload_paths(payloads, col)
    known = payloads.sparkSession.createDataFrame([(d,) for d in declared], "field string")
    leads = lambda a, b: F.startswith(b, F.concat(a, F.lit("."))) | F.startswith(b, F.concat(a, F.lit("[")))
    path, field = F.col("path"), F.col("field")
    match = (path == field) | leads(path, field) | leads(field, path)
    # The declared fields are a short fixed list.
    rows = found.join(F.broadcast(known), match, "left_semi").withColumn("declared", F.lit(True))
    other = found.join(F.broadcast(known), match, "left_anti").withColumn("declared", F.lit(False))
    absent = (known.join(found.select("path").distinct(), path == field, "left_anti")
              .select(field.alias("path"), F.lit("absent").alias("type"),
                      F.lit(0).cast("long").alias("n"), F.lit(True).alias("declared")))
    return rows.union(other).union(absent)
