"""A keyed snapshot table updated in place by merges.

Rows are stored in hash buckets of the key (``cubeta=<k>`` folders). A merge
computes the rows that change (new keys, or keys whose row differs), and
rewrites only the buckets they fall in, with dynamic partition overwrite;
untouched buckets are not read again or written. To find the changes, stored
rows are compared by a digest of their values, which is all that is shuffled of
them. A merge that changes nothing writes nothing, so repeating a merge is a
no-op. Keys match with null-safe equality: the null key is one key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letargo.operators.dedup import keep_first
from letargo.session import materialize, read_or_empty
from letargo.sources.runs import COMPRESSION

# Bytes kept of a row's SHA-256 digest.
_DIGEST_BYTES = 16


def _digest(columns: list[str]) -> Column:
    """Digest of a row's values; null differs from every text."""
    values = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))
    return F.substring(F.unhex(F.sha2(values, 256)), 1, _DIGEST_BYTES)


@dataclass(frozen=True)
class SnapshotTable:
    spark: SparkSession
    root: str
    schema: T.StructType
    key: str
    buckets: int = 64

    def _bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("cubeta", F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        stored = T.StructType(self.schema.fields + [T.StructField("cubeta", T.IntegerType())])
        return read_or_empty(self.spark, self.root, stored).select(*self.schema.fieldNames())

    def _changes(self, updates: DataFrame, current: DataFrame) -> DataFrame:
        """Rows of ``updates`` that ``current`` lacks or holds with other values.

        The join is on plain equality, so updates that are dealt out by key already, as
        deduplicated ones are, stay where they are. The row of the null key is looked up apart.
        """
        cols = self.schema.fieldNames()
        stored = current.select(F.col(self.key).alias("__k"), _digest(cols).alias("__stored"))
        of_null = stored.where(F.col("__k").isNull()).agg(F.max("__stored")).scalar()
        joined = updates.join(stored, updates[self.key] == stored["__k"], "left")
        before = F.when(F.col(self.key).isNull(), of_null).otherwise(F.col("__stored"))
        return joined.where(~_digest(cols).eqNullSafe(before)).select(*cols)

    def merge(self, updates: DataFrame) -> int:
        """Merge one-row-per-key ``updates``; returns the number of changed rows."""
        cols = self.schema.fieldNames()
        current = self.read()
        stage = f"{self.root}_etapas/{uuid.uuid4().hex[:12]}"
        changed = materialize(self._changes(updates.select(*cols), current), f"{stage}/cambios", compression=COMPRESSION)
        n = changed.count()
        if n == 0:
            return 0
        fresh = self._bucket(changed)
        touched = fresh.select("cubeta").distinct()
        stored = self._bucket(current).join(F.broadcast(touched), "cubeta", "left_semi")
        both = fresh.withColumn("__stored", F.lit(0)).unionByName(stored.withColumn("__stored", F.lit(1)))
        rows = keep_first(both.repartition("cubeta"), ["cubeta", self.key], "__stored").drop("__stored")
        # New files take the place of a bucket's old ones only when all are written, so they may be made from them.
        writer = rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression=COMPRESSION)
        writer.partitionBy("cubeta").parquet(self.root)
        return n
