"""Receipt streams: continuous ledger appends and hourly delivery monitoring.

Both queries keep their progress in a Structured Streaming checkpoint and
write each micro-batch idempotently (the output of batch N always goes to
the same place and is overwritten on replay), so a restart after a stop
neither loses nor repeats rows.
"""

from __future__ import annotations

import functools
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from letargo.functions.dates import floor_to_hour
from letargo.operators import receipts as rc
from letargo.operators.ledgers import exclude_notified
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE
from letargo.session import read_or_empty
from letargo.sources.ledger import Ledger, of_run, of_stream, stream_batch, stream_name

JOURNAL_SCHEMA = "audiencia string, id_destinatario bigint, correo string, lote string"


def ledger_appender(
    outbox: DataFrame,
    ledgers: dict[str, Ledger],
    run_id: str,
    journal: str,
    checkpoint: str,
):
    """The foreachBatch function of the receipt-to-ledger stream.

    For micro-batch N: messages of ``outbox`` with an ok=true receipt of the
    run in the batch, not appended by an earlier batch of this stream, whose
    address is not in their ledger as it was before the stream's own appends.
    They go to ``journal/lote=<run_id>.<query id>-N``, then to each audience's
    ledger under the same batch id, both overwritten on replay. The query id is
    the one that ``checkpoint`` keeps: a restart goes on under it, while a stream
    with a new checkpoint counts its batches from 0 again but under a new id, and
    so replaces nothing that an earlier stream appended.
    """

    @functools.cache
    def stream(spark) -> str:
        lines = spark.read.text(f"{checkpoint}/metadata", wholetext=True)
        return stream_name(run_id, json.loads(lines.first()["value"])["id"])

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = stream(spark)
        lote = stream_batch(name, batch_id)
        delivered = rc.reconcile(outbox, batch, run_id).select("audiencia", "id_destinatario", "destinatario")
        earlier = read_or_empty(spark, journal, JOURNAL_SCHEMA).where(of_stream(name) & (F.col("lote") < lote))
        fresh = rc.match_messages(delivered, earlier.select("audiencia", "id_destinatario"), "left_anti")
        parts = []
        for audience, ledger in ledgers.items():
            mine = fresh.where(F.col("audiencia") == audience)
            parts.append(exclude_notified(mine, ledger.read(exclude_stream=name), "destinatario"))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        rows = rows.select("audiencia", "id_destinatario", F.col("destinatario").alias("correo"))
        rows.write.mode("overwrite").parquet(f"{journal}/lote={lote}")
        written = read_or_empty(spark, journal, JOURNAL_SCHEMA).where(F.col("lote") == lote)
        for audience, ledger in ledgers.items():
            ledger.append(written.where(F.col("audiencia") == audience), lote)

    return append


def start_ledger_stream(
    receipts: DataFrame,
    outbox: DataFrame,
    user_ledger: Ledger,
    manager_ledger: Ledger,
    run_id: str,
    journal: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending delivered addresses of run ``run_id`` as receipts stream in."""
    relevant = receipts.where((F.col("run_id") == run_id) & (F.col("ok") == F.lit(True)))
    ledgers = {USER_AUDIENCE: user_ledger, MANAGER_AUDIENCE: manager_ledger}
    writer = relevant.writeStream.foreachBatch(ledger_appender(outbox, ledgers, run_id, journal, checkpoint))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_journal(spark, journal: str, run_id: str | None = None) -> DataFrame:
    """Rows that the streams of ``run_id``, or of all runs, have appended."""
    rows = read_or_empty(spark, journal, JOURNAL_SCHEMA)
    if run_id is not None:
        rows = rows.where(of_run(run_id))
    return rows.select("audiencia", "id_destinatario", "correo")


def hourly_counts(receipts: DataFrame) -> DataFrame:
    """Receipts per run, audience and hour of ``recibido_en``, by outcome."""
    hour = floor_to_hour("recibido_en")
    return receipts.groupBy("run_id", "audiencia", hour.alias("ventana")).agg(
        F.count(F.when(F.col("ok") == F.lit(True), 1)).alias("n_ok"),
        F.count(F.when(F.col("ok") == F.lit(False), 1)).alias("n_fallo"),
        F.count(F.when(F.col("ok").isNull(), 1)).alias("n_sin_dato"),
    )


def start_hourly_stream(receipts: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain hourly counts over the receipt stream in table ``output``.

    Late receipts count in their own hour: there is no watermark, and the
    state holds one row per run, audience and hour, which grows with time
    only. Each micro-batch rewrites the whole (small) result table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    counts = hourly_counts(receipts)
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
