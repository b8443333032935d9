"""Best-fit packing of tokenised documents into sequences of fixed size.

Documents are taken from longest to shortest. Each goes into the open sequence
with the least room that still fits it, found through a segment tree over the
room left, in logarithmic time; if none fits, a new sequence is opened.

Only lengths travel: pieces are dealt at random into groups of bounded size
that are packed side by side. A group leaves at most a few sequences open, which
is a vanishing part of the thousands it fills.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.byte_bpe import Splitter, Vocabulary, encode
from ledgerloom.llm.columns import stored

GROUP_PIECES = 50_000


class OpenSequences:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.leaves)  # sequences below each node of the tree
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.held[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, if any."""
        node = self.leaves + length
        if not self.held[node]:
            while node > 1 and (node & 1 or not self.held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.held[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.by_room[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it for each length."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, free = 0, OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take_tightest(length)
        if found is None:
            room, at = capacity, opened
            opened += 1
        else:
            room, at = found
        sequence[i], offset[i] = at, capacity - room
        if room > length:
            free.put(room - length, at)
    return sequence, offset


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Documents as token pieces: doc_id, piece, start, length and ids_crc32.

    A document is its token ids and ``end_id``. Longer ones than ``capacity`` are
    cut into full pieces, of which the first may be shorter. ``with_ids`` adds
    the ids themselves. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, splitter = shared.value.encoding(), Splitter(shared.value.special)
        for batch in batches:
            row, piece, start, length, crc, parts = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(encoding, splitter, text or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for k, (begin, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    part = ids[begin:end]
                    row.append(i), piece.append(k), start.append(begin), length.append(end - begin)
                    crc.append(zlib.crc32(part.tobytes()))
                    if with_ids:
                        parts.append(part.astype(np.int32))
            columns = {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
                       "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                       "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(parts, pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """All rows and columns, plus sequence_id and offset (longs).

    Lengths lie between 1 and ``capacity``. Sequence ids are unique but not
    consecutive. ``pieces`` should be a stored table, as it is read twice. Rows are
    dealt to groups by their place in it, so equal rows fill several groups too.
    Values pass through unchanged, nulls included. No rows: no rows.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    dealt = pieces.select(place.alias("group"), F.struct(*pieces.columns).alias("row"))
    length = F.col("row")[length_col].cast("long")

    def fill(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(group.column("length").to_numpy(), capacity)
        first = group.column("group")[0].as_py() << 32
        return pa.table({"row": group.column("row"), "sequence_id": first + sequence,
                         "offset": offset})

    # The row's own type also says which of its fields are never null.
    packed = StructType([dealt.schema["row"]]).add("sequence_id", "long").add("offset", "long")
    return (dealt.select("group", length.alias("length"), "row").groupBy("group")
            .applyInArrow(fill, packed)
            .select("row.*", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their place in a sequence.

    Token ids stay out of the groups: they join the packed pieces afterwards, by a
    number that is stored with each piece.
    """
    pieces = token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col, with_ids)
    if not with_ids:
        return pack(stored(pieces, "pieces"), capacity)
    numbered = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    packed = pack(numbered.drop("ids"), capacity)
    return packed.join(numbered.select("number", "ids"), "number").select(
        *pieces.columns, "sequence_id", "offset")
