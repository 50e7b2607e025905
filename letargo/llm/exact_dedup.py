"""Exact deduplication with an extendible-hash index on shared files.

Texts that are equal once white space is unified share an index entry. Entries
are made where they are read (partial aggregation), so a text with any number of
copies reaches its owner once per task; entries with the same key are told apart by
their bytes. A directory then spreads the entries over buckets: it starts with
as many buckets as the capacity asks for, and doubles for those that are too
full. Each bucket is a range of keys that one task owns, sorts and writes.

Everything is DataFrame expressions; no Python runs in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY_BITS = 60
BUCKET_ENTRIES = 100_000
DOUBLINGS = 5


def unified(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _key(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("long")


def bucket_directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Bucket of each directory slot, and the directory's depth in bits.

    A slot is the leading bits of a key. Slots share a bucket at the first depth
    at which it holds at most ``capacity`` entries. Buckets are numbered by a
    leading one followed by the bits their keys share.
    """
    first = max(0, (entries.count() // capacity).bit_length())
    depth = first + DOUBLINGS
    slots = entries.groupBy(F.shiftright("key", KEY_BITS - depth).alias("slot")).count()
    choice = None
    for bits in range(depth, first - 1, -1):
        prefix = F.shiftright("slot", depth - bits)
        name = prefix + F.lit(1 << bits)
        fits = F.sum("count").over(Window.partitionBy(prefix)) <= capacity
        choice = name if choice is None else F.when(fits, name).otherwise(choice)
    return slots.select("slot", choice.alias("bucket")), depth


def build_index(docs: DataFrame, folder: str, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write and return the index of ``docs`` (``doc_id``, ``text``).

    One entry per different text: ``key``, ``digest`` (SHA-256 of the unified
    text), ``keep_id`` (smallest id), ``group_size``, stored by ``bucket``.
    """
    spark = docs.sparkSession
    text = unified(F.col("text"))
    (
        docs.groupBy(text.alias("unified"))
        .agg(F.min(F.col("doc_id").cast("long")).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("unified", 256).alias("digest"), "keep_id", "group_size")
        .withColumn("key", _key(F.col("digest")))
        .write.parquet(f"{folder}/entries")
    )
    entries = spark.read.parquet(f"{folder}/entries")
    directory, depth = bucket_directory(entries, capacity)
    (
        entries.withColumn("slot", F.shiftright("key", KEY_BITS - depth))
        .join(directory, "slot")
        .drop("slot")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .write.partitionBy("bucket")
        .parquet(f"{folder}/index")
    )
    return spark.read.schema("key long, digest string, keep_id long, group_size long, bucket long").parquet(f"{folder}/index")


def find_copies(docs: DataFrame, folder: str, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """For each row of ``docs`` the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept, text_sha256; other columns are
    ignored. Null and empty texts are equal. Null ids never stay beside a row that has
    one; a group without any id keeps its rows, as does a group whose smallest id
    is repeated. An empty table gives no rows.
    """
    index = build_index(docs, folder, capacity).select("digest", "keep_id", "group_size")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(unified(F.col("text")), 256).alias("digest"))
    return rows.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
