"""Append-only ledgers of notified addresses.

A ledger has one column, ``correo``. It may start from read-only seed files
(for example a table exported by an earlier system) and grows in its own
folder, where every append is one ``lote=<batch>`` sub-folder. Batches are
never rewritten except by a replay of the same batch id, which makes an
append repeatable: writing the same batch twice leaves one copy.

A ledger can be compacted while runs read it and deliveries are appended. A
compaction writes each stored value once beside the ledger, then publishes a
list of the files it read, as a single file. From then on readers take the
compacted values and every file that is not on the list. No file is removed:
who began to read earlier finishes on a complete ledger, files that appear
during a compaction stay in force, and a compaction that stops before it
publishes changes nothing.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letargo.operators.ledgers import stored_values
from letargo.session import materialize, read_or_empty

LEDGER_SCHEMA = T.StructType([T.StructField("correo", T.StringType())])
_BATCHED_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("lote", T.StringType())])


_INDEX_SCHEMA = T.StructType(
    [T.StructField("archivo", T.StringType()), T.StructField("datos", T.StringType()), T.StructField("generacion", T.LongType())]
)


def _read_seed(spark: SparkSession, path: str) -> DataFrame:
    """``correo`` and ``archivo`` of a Parquet table or, when the name ends in .csv, of CSV text.

    In CSV the column is found by its name in the header; two quotes inside quotes mean one.
    """
    if not path.endswith(".csv"):
        return read_or_empty(spark, path, LEDGER_SCHEMA, file_col="archivo")
    if read_or_empty(spark, path, "value string", fmt="text").isEmpty():
        return spark.createDataFrame([], "correo string, archivo string")
    rows = spark.read.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select("correo", F.col("_metadata.file_path").alias("archivo"))


def stream_name(run_id: str, query_id: str) -> str:
    """Name of one stream of a run: a stream that starts anew gets another query id."""
    return f"{run_id}.{query_id}"


def of_run(run_id: str) -> Column:
    """Whether ``lote`` is a micro-batch of any stream of this run."""
    return F.col("lote").startswith(f"{run_id}.")


def stream_batch(stream: str, number: int) -> str:
    """Batch id of a stream's micro-batch."""
    return f"{stream}-{number:012d}"


def of_stream(stream: str) -> Column:
    """Whether ``lote`` is a micro-batch of exactly this stream."""
    return F.regexp_replace("lote", "-[0-9]{12}$", "") == stream


@dataclass(frozen=True)
class Ledger:
    """A ledger stored in ``location`` on top of optional read-only ``seeds``."""

    spark: SparkSession
    location: str
    seeds: tuple[str, ...] = ()

    def _published(self) -> tuple[int, str | None, list[str]]:
        """The last compaction: its number, where its values are, and the files it stands for."""
        index = read_or_empty(self.spark, f"{self.location}_compactado/indice", _INDEX_SCHEMA)
        last = index.agg(F.max("generacion")).first()[0]
        if last is None:
            return 0, None, []
        rows = index.where(F.col("generacion") == last).collect()  # one row per file, as in Spark's own listing
        return last, rows[0]["datos"], [r["archivo"] for r in rows if r["archivo"] is not None]

    def _rows(self, exclude_stream: str | None = None) -> tuple[DataFrame, int, list[str]]:
        """Rows in force with their file, the last compaction's number and the files it stands for."""
        number, compacted, replaced = self._published()
        own = read_or_empty(self.spark, self.location, _BATCHED_SCHEMA, file_col="archivo")
        if exclude_stream is not None:
            own = own.where(~of_stream(exclude_stream))
        parts = [*(_read_seed(self.spark, s) for s in self.seeds), own.select("correo", "archivo")]
        rows = functools.reduce(DataFrame.unionByName, parts)
        if replaced:
            rows = rows.where(~F.col("archivo").isin(replaced))
        if compacted is not None:
            rows = rows.unionByName(self.spark.read.schema(LEDGER_SCHEMA).parquet(compacted).withColumn("archivo", F.lit(None).cast("string")))
        return rows, number, replaced

    def read(self, exclude_stream: str | None = None) -> DataFrame:
        """All rows as stored, blank lines included; compacted values stand once.

        ``exclude_stream`` leaves out the batches of one stream, which is how it
        sees the ledger as it was before its own appends. Batches compacted since
        then stay in; their addresses are stored already, so nothing is lost.
        """
        return self._rows(exclude_stream)[0].select("correo")

    def prepare_compaction(self) -> DataFrame:
        """Write the compacted values; returns the index that ``publish`` puts in force.

        Only files that are complete now are taken in. Appends may go on. One compaction
        may run at a time.
        """
        rows, number, replaced = self._rows()
        target = f"{self.location}_compactado/datos/{uuid.uuid4().hex}"
        stored_values(rows).distinct().write.parquet(target)
        taken = rows.select("archivo").where(F.col("archivo").isNotNull()).distinct()
        before = self.spark.createDataFrame([(a,) for a in [*replaced, None]], "archivo string")
        listed = taken.unionByName(before).select("archivo", F.lit(target).alias("datos"), F.lit(number + 1).cast("long").alias("generacion"))
        return materialize(listed, f"{target}_indice")

    def publish(self, index: DataFrame) -> None:
        """Put a prepared compaction in force, at one stroke: the index is a single file."""
        number = index.first()["generacion"]
        target = f"{self.location}_compactado/indice/generacion={number}"
        index.drop("generacion").coalesce(1).write.mode("errorifexists").parquet(target)

    def compact(self) -> None:
        """Store every value once. A repeat after a stop finishes the work."""
        self.publish(self.prepare_compaction())

    def scan(self) -> DataFrame:
        """Stored values only: null and empty rows are blank lines and are skipped."""
        return stored_values(self.read())

    def append(self, addresses: DataFrame, batch: str | None = None) -> str | None:
        """Append the ``correo`` values of ``addresses`` as one batch.

        ``addresses`` should be materialised (checkpointed or read from a
        written table), because it is read once to test for emptiness and once
        to write. Nothing is written when it has no rows. Returns the batch id.
        """
        if addresses.isEmpty():
            return None
        batch = batch or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        addresses.select("correo").write.mode("overwrite").parquet(f"{self.location}/lote={batch}")
        return batch


def scan_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger file or folder as stored, skipping blank lines; missing reads empty."""
    return stored_values(_read_seed(spark, path))
