"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when they are identical after deleting ASCII white space.
Every text gets a 64-bit key, and the first bits of the key are its slot in the
index's directory. The directory doubles until no slot has more than
``bucket_rows`` keys. Neighbouring slots that have few keys share a bucket, so
a bucket is a range of keys.

The directory deals the texts to their buckets. One task owns a bucket and
compares the bytes of its texts: different texts that share a key become a chain
of records under that key. Where a slot has far more rows than keys, its copies
are combined before they travel, so a text may be repeated any number of times.
Documents then find their record through the directory, by bucket, key and digest.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from ledgerloom.llm.columns import filled, stored, without_space

BUCKET_ROWS = 4096
# Directories of up to 2**20 slots, about 50 MB, are sent to every task; Spark
# picks the join for larger ones.
SENT_BITS = 20

# A row's rank among equal texts is one number, so that a hash aggregate can
# keep the best: code points first, then the smaller id.
_ID_SPAN = Decimal(2**64)
_MAX_ID = Decimal(2**63 - 1)


def _rank(chars: Column, doc_id: Column) -> Column:
    return (chars.cast("decimal(10,0)") * F.lit(_ID_SPAN)
            + F.coalesce(F.lit(_MAX_ID) - doc_id.cast("decimal(20,0)") + 1, F.lit(Decimal(0))))


def _ranked_id(rank: Column) -> Column:
    below = rank % F.lit(_ID_SPAN)
    return F.when(below > 0, (F.lit(_MAX_ID) + 1 - below).cast("long"))


def slot_of(key: Column, bits: int) -> Column:
    """The slot of a key in a directory of 2**bits slots."""
    return F.shiftrightunsigned(key, 64 - bits)


def directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """The directory of a table of different keys, and its number of bits.

    ``keys`` has the columns key and copies, the number of rows with that key.
    The directory has the columns slot, bucket (its first slot), depth (the bits
    that the bucket's keys share) and crowded (many more rows than keys). Slots
    without keys are left out. A bucket has at most eight slots.
    """
    bits = max(1, (keys.count() // bucket_rows).bit_length())
    while True:
        slots = keys.groupBy(slot_of(F.col("key"), bits).alias("slot")).agg(
            F.count("*").alias("n"), F.sum("copies").alias("copies"))
        if slots.where(F.col("n") > bucket_rows).isEmpty():
            break
        bits += 1
    depths = F.explode(F.sequence(F.lit(max(0, bits - 3)), F.lit(bits))).alias("depth")
    first = F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
    shared = slots.select("*", depths).withColumn("bucket", first)
    fitting = (shared.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
               .where(F.col("held") <= bucket_rows).drop("held"))
    owners = (shared.join(fitting, ["depth", "bucket"])
              .groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("owner"),
                                   F.max("copies").alias("copies"))
              .select("slot", "owner.bucket", "owner.depth",
                      (F.col("copies") > 2 * bucket_rows).alias("crowded")))
    return stored(owners, "text-directory"), bits


def _dealt(rows: DataFrame, owners: DataFrame, bits: int) -> DataFrame:
    """Rows with a key, each with its bucket."""
    owners = owners.select("slot", "bucket", "crowded")
    return rows.join(F.broadcast(owners) if bits <= SENT_BITS else owners,
                     slot_of(F.col("key"), bits) == F.col("slot")).drop("slot")


def _compared(texts: DataFrame) -> DataFrame:
    """One record for each different text of a bucket."""
    return (texts.groupBy("bucket", "key", "body")
            .agg(F.max(_rank(F.col("chars"), F.col("id"))).alias("best"),
                 F.count("*").alias("group_size"))
            .select("bucket", "key", F.sha2("body", 256).alias("digest"),
                    _ranked_id(F.col("best")).alias("keep_id"), "group_size"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, DataFrame, int]:
    """The stored records (bucket, key, digest, keep_id and group_size of every
    different text), their directory and its number of bits."""
    text = filled(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.char_length(text).alias("chars"),
                        without_space(text).alias("body")).withColumn("key", F.xxhash64("body"))
    keys = stored(texts.groupBy("key").agg(F.count("*").alias("copies")), "text-keys")
    owners, bits = directory(keys, bucket_rows)
    dealt = _dealt(texts, owners, bits)
    records = _compared(dealt.where("not crowded").repartition("bucket")).union(
        _compared(dealt.where("crowded")))
    return stored(records, "text-index"), owners, bits


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the one with the most code points, then the smallest id,
    stays. A null text counts as empty. A row without an id is counted in
    group_size but stays only if no equal text has an id (keep_id is then
    null). Rows that repeat both id and text all get the same values.
    An empty table gives an empty result.
    """
    index, owners, bits = build_index(docs, id_col, text_col, bucket_rows)
    body = without_space(filled(text_col))
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(body).alias("key"),
                      F.sha2(body, 256).alias("digest"))
    return (_dealt(own, owners, bits).join(index, ["bucket", "key", "digest"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns. Rows that repeat
    an id all stay or all go."""
    staying = exact_duplicates(docs, id_col, text_col).where("kept").select("doc_id").distinct()
    return docs.join(staying, docs[id_col].eqNullSafe(staying["doc_id"]), "left_semi")
