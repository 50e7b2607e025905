"""Every version of a keyed record across dated exports, with its period of validity.

Exports may arrive in any order. What each export states about each key is stored as it came
and never changed. The history is derived from it, in buckets of the key: a load works out
again only the buckets that its keys fall in, so a late export takes its place between
versions stored earlier. A statement that repeats the version before it opens no new one, but
stays stored, because an export that arrives later may come in between.

A bucket's history can always be derived again. Loading an export once more therefore finishes
a load that was stopped, and otherwise changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letargo.operators.dedup import keep_first
from letargo.policy import require_columns
from letargo.session import read_or_empty

_STATED = [T.StructField("_ord", T.LongType()), T.StructField("exportado_en", T.TimestampNTZType())]
_PERIOD = [T.StructField("version", T.IntegerType()), T.StructField("desde", T.TimestampNTZType()), T.StructField("hasta", T.TimestampNTZType())]
_BUCKET = [T.StructField("cubeta", T.IntegerType())]


@dataclass(frozen=True)
class VersionTable:
    """Versions of the records that ``key`` names, with the columns of ``schema``, under ``root``.

    ``buckets`` is fixed for the life of the table. A load rewrites whole buckets of the
    history, so there should be enough of them for a task to hold one.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    key: str
    buckets: int = 64

    def load(self, export: DataFrame) -> None:
        """Add the rows of one or more exports.

        ``export`` has ``_ord``, the columns of the schema and ``exportado_en``, which is null for
        the table that all dated exports follow. Of rows with the same key and export the one
        with the smallest ``_ord`` counts, also when they arrive in separate loads. Null keys
        count as one key.
        """
        columns = ["_ord", "exportado_en", *self.schema.fieldNames()]
        require_columns(export, columns, "export", T.StructType(_STATED + self.schema.fields))
        stated = keep_first(export.select(*columns), [self.key, "exportado_en"])
        stated = stated.withColumn("cubeta", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))
        batch = f"{self.root}/declarado/lote={uuid.uuid4().hex}"
        stated.repartition("cubeta").write.partitionBy("cubeta").parquet(batch)
        added = read_or_empty(self.spark, batch, T.StructType(_STATED + _BUCKET))
        touched = [r["cubeta"] for r in added.select("cubeta").distinct().collect()]  # at most ``buckets``
        if touched:
            history = self._history(touched)
            writer = history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("cubeta").parquet(f"{self.root}/historia")

    def _history(self, touched: list[int]) -> DataFrame:
        """The history of some buckets, dealt out by bucket once: all its steps need no more than that."""
        stored = T.StructType([*_STATED, *self.schema.fields, T.StructField("lote", T.StringType()), *_BUCKET])
        stated = read_or_empty(self.spark, f"{self.root}/declarado", stored).drop("lote")
        stated = stated.where(F.col("cubeta").isin(touched)).repartition("cubeta")
        values = F.struct(*[c for c in self.schema.fieldNames() if c != self.key])
        inside = Window.partitionBy("cubeta", self.key).orderBy("exportado_en")
        known = keep_first(stated, ["cubeta", self.key, "exportado_en"])
        changes = known.withColumn("__same", values.eqNullSafe(F.lag(values).over(inside))).where(~F.col("__same"))
        return changes.select(
            *self.schema.fieldNames(),
            F.row_number().over(inside).alias("version"),
            F.col("exportado_en").alias("desde"),
            F.lead("exportado_en").over(inside).alias("hasta"),
            "cubeta",
        )

    def read(self) -> DataFrame:
        """All versions: the columns of the schema, ``version`` from 1, ``desde`` and ``hasta``.

        ``desde`` is null for what came before all dated exports, ``hasta`` for what still holds.
        """
        stored = T.StructType(self.schema.fields + _PERIOD + _BUCKET)
        return read_or_empty(self.spark, f"{self.root}/historia", stored).drop("cubeta")

    def at(self, moment: dt.datetime | None = None) -> DataFrame:
        """The version of each record that held at ``moment``, by default the latest."""
        rows = self.read()
        if moment is None:
            return rows.where(F.col("hasta").isNull()).drop("version", "desde", "hasta")
        when = F.lit(moment).cast("timestamp_ntz")
        held = (F.col("desde").isNull() | (F.col("desde") <= when)) & (F.col("hasta").isNull() | (F.col("hasta") > when))
        return rows.where(held).drop("version", "desde", "hasta")
