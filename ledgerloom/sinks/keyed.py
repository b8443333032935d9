"""Keyed tables fed batch by batch, without a table-format dependency.

A keyed table holds, per business key, the newest version seen so far, delete
markers included: a delete that arrived before an older, late version of the
same key must keep hiding it.

``merge`` writes the newest versions of a batch into a folder ``v=<n>`` of
their own and looks at nothing else, so a batch costs what the batch holds,
however large the table is. Readers pick the newest version per key over the
folders. ``compact`` is a job of its own: it writes the table as of version n
into ``full=<n>``; readers then start from there and need no version pick until
the next batch arrives.

A folder counts once its ``_COMMITTED`` marker is written. Version numbers are
streaming epoch ids, so a replayed epoch rewrites its own folder with the same
rows. A table belongs to one checkpoint: a job that starts over with a new
checkpoint needs a new table. Old folders stay until whoever owns the table
removes them; all before the newest ``full=<n>`` are unused.

Where a transactional table format with MERGE is available it can replace
this class; the semantics (newest version per key by change sequence number,
deletes kept as markers) stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.operators.changelog import duplicate_keys, latest_versions, live_rows
from ledgerloom.sinks.storage import is_committed, list_dirs, mark_committed


def _numbers(names: list[str], prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order_col: str = "cdc_lsn"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_col = order_col

    def _batch_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def _full_path(self, version: int) -> str:
        return f"{self.path}/full={version}"

    def versions(self) -> list[int]:
        """Committed batches, in order."""
        return [v for v in _numbers(list_dirs(self.spark, self.path), "v=")
                if is_committed(self.spark, self._batch_path(v))]

    def _folders(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """The newest compacted folder (none or one) and the batches after it."""
        names = list_dirs(self.spark, self.path)
        start, full = -1, []
        for n in reversed(_numbers(names, "full=")):
            if (before is None or n < before) and is_committed(self.spark, self._full_path(n)):
                start, full = n, [self._full_path(n)]
                break
        later = [self._batch_path(v) for v in _numbers(names, "v=")
                 if v > start and (before is None or v < before)
                 and is_committed(self.spark, self._batch_path(v))]
        return full, later

    def read(self, before: int | None = None,
             shape: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
        """Newest version of every key, over the batches older than ``before``.

        ``shape`` turns each stored row into the row that is wanted, with the keys and the
        order column. It comes before the newest versions are picked, so what it leaves out
        of a large column is never moved. None if nothing has been written yet."""
        full, later = self._folders(before)
        if not full + later:
            return None
        rows = self.spark.read.parquet(*full, *later)
        rows = shape(rows) if shape else rows
        one_row_per_key = len(full + later) == 1
        return rows if one_row_per_key else latest_versions(rows, self.keys, self.order_col)

    def read_live(self, shape: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
        """Current rows: ``read`` without the keys whose newest version is a delete."""
        df = self.read(shape=shape)
        return None if df is None else live_rows(df)

    def check_unique(self) -> None:
        """Raise if any folder in use holds a key more than once.

        A merge only looks at its own batch. This reads the keys of the whole
        table, so it also finds rows that files copied or written by others add.
        """
        full, later = self._folders()
        if not full + later:
            return
        # Every row needs its folder, so no regular expression looks for it in the path.
        folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
        keys = self.spark.read.parquet(*full, *later).select(folder.alias("folder"), *self.keys)
        repeated = duplicate_keys(keys, ["folder", *self.keys]).first()
        if repeated:
            raise RuntimeError(f"repeated key in {self.path}: {repeated.asDict()}")

    def merge(self, changes: DataFrame, version: int) -> DataFrame:
        """Add a batch of change rows, commit it as ``version`` and return it as stored."""
        return self._write(latest_versions(changes, self.keys, self.order_col),
                           self._batch_path(version))

    def compact(self) -> None:
        """Write the table as of its last batch into one folder."""
        versions = self.versions()
        if versions and not is_committed(self.spark, self._full_path(versions[-1])):
            self._write(self.read(before=versions[-1] + 1), self._full_path(versions[-1]))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(path)
        stored = self.spark.read.schema(rows.schema).parquet(path)
        if not duplicate_keys(stored, self.keys).isEmpty():
            raise RuntimeError(f"duplicate keys in {path}")
        mark_committed(self.spark, path)
        return stored

    def merge_batch(self, columns: Sequence[str]):
        """A ``foreachBatch`` function merging the given columns."""
        def _run(batch: DataFrame, epoch_id: int) -> None:
            self.merge(batch.select(*columns), epoch_id)
        return _run


def epoch_append(spark: SparkSession, path: str, rows: DataFrame, epoch_id: int) -> DataFrame:
    """Append a batch as folder ``epoch=<id>``, idempotent under replay, and return it as
    stored."""
    folder = f"{path.rstrip('/')}/epoch={epoch_id}"
    rows.write.mode("overwrite").parquet(folder)
    mark_committed(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def read_epochs(spark: SparkSession, path: str) -> DataFrame | None:
    """All committed epoch folders of an epoch-appended table."""
    base = path.rstrip("/")
    done = [d for d in list_dirs(spark, base)
            if d.startswith("epoch=") and is_committed(spark, f"{base}/{d}")]
    if not done:
        return None
    return spark.read.option("basePath", base).parquet(*[f"{base}/{d}" for d in done])


def latest_by_epoch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final state of an update-mode output: per key, the row of the last epoch."""
    return latest_versions(df, keys, "epoch").drop("epoch")


__all__ = ["KeyedTable", "epoch_append", "read_epochs", "latest_by_epoch"]
