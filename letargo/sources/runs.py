"""Per-run tables: the outbox that delivery reads and the run audit.

Both are Parquet tables partitioned by ``run_id`` and ``audiencia``. A run is
written by overwriting its own ``run_id=<id>`` folder, so rewriting a run
replaces exactly that run's rows, drops an audience that no longer has rows,
and leaves other runs untouched. Readers filter on ``run_id``, which prunes
to that run's folders.

The audit has a row for every dormant account. Its message ids are hashes, which
don't compress and follow from the other columns, so they are worked out on reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letargo.operators.audit import message_id
from letargo.policy import check_run_id
from letargo.session import read_or_empty

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("audiencia", T.StringType()),
        T.StructField("id_destinatario", T.LongType()),
        T.StructField("destinatario", T.StringType()),
        T.StructField("remitente", T.StringType()),
        T.StructField("asunto", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("mime", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("orden", T.LongType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("audiencia", T.StringType()),
        T.StructField("id_destinatario", T.LongType()),
        T.StructField("destinatario", T.StringType()),
        T.StructField("resultado", T.StringType()),
        T.StructField("message_id", T.StringType()),
    ]
)

_PARTITIONS = ("run_id", "audiencia")

# Messages of a run repeat their template, which this finds over longer distances than Spark's default.
COMPRESSION = "zstd"

# The digest of a manager with many users can take hundreds of megabytes. A dictionary and the least
# and greatest value of a page would each hold further copies of it, and no reader looks bodies up.
BODIES = ("mime", "html")
_BODY_OPTIONS = {f"{option}#{c}": "false" for option in ("parquet.enable.dictionary", "parquet.column.statistics.enabled") for c in BODIES}
# Spark reads a column into a buffer of twice the size needed; from 1 MB on, this keeps it to a fifth more.
_READ_SETTINGS = {"spark.sql.inMemoryColumnarStorage.hugeVectorThreshold": "1m", **_BODY_OPTIONS}


def spare_copies(spark: SparkSession) -> None:
    """Read large bodies, and store what was read of them, without spare copies, unless the session sets its own way.

    Spark plans a read when its rows are asked for, so the session keeps these settings. Those for
    storing only concern columns with the names of bodies.
    """
    for name, value in _READ_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@dataclass(frozen=True)
class RunTable:
    """A table of per-run rows stored under ``root``."""

    spark: SparkSession
    root: str
    schema: T.StructType
    stores_message_id: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def write_run(self, rows: DataFrame, run_id: str, audiences=None) -> None:
        """Store ``rows`` as run ``run_id``, replacing what the run had stored.

        With ``audiences``, only those audiences of the run are replaced and
        each is written even when it has no rows.
        """
        check_run_id(run_id)
        # The longest column comes first: a row's buffer then grows once, not again for each body.
        bodies = [c for c in BODIES if c in self.columns]
        data = bodies + [c for c in self.columns if c not in (*_PARTITIONS, *bodies)]
        if not self.stores_message_id:
            data.remove("message_id")
        options = {"compression": COMPRESSION, **(_BODY_OPTIONS if bodies else {})}
        if audiences is None:
            out = rows.select(*data, "audiencia")
            writer = out.write.mode("overwrite").options(**options)
            writer.partitionBy("audiencia").parquet(f"{self.root}/run_id={run_id}")
            return
        for audience in audiences:
            part = rows.where(F.col("audiencia") == audience).select(*data)
            writer = part.write.mode("overwrite").options(**options)
            writer.parquet(f"{self.root}/run_id={run_id}/audiencia={audience}")

    def read(self, run_id: str | None = None) -> DataFrame:
        """Stored rows, of one run when ``run_id`` is given."""
        if any(c in self.columns for c in BODIES):
            spare_copies(self.spark)
        df = read_or_empty(self.spark, self.root, self.schema)
        if run_id is not None:
            df = df.where(F.col("run_id") == check_run_id(run_id))
        if not self.stores_message_id:
            df = df.withColumn("message_id", message_id(F.col("run_id"), F.col("audiencia"), "id_destinatario"))
        return df.select(*self.columns)


def outbox(spark: SparkSession, root: str) -> RunTable:
    return RunTable(spark, root, OUTBOX_SCHEMA)


def audit(spark: SparkSession, root: str) -> RunTable:
    return RunTable(spark, root, AUDIT_SCHEMA, stores_message_id=False)
