"""Delivery receipts: which messages arrived, latest outcomes and statistics.

Receipts arrive late, out of order and replayed. Every operator reduces them
first to one row per message key, (run_id, audiencia, id_destinatario), with
a partial aggregate, so replays of one message never pile up in one task.
Message ids match with null-safe equality: the user with a null id is one
message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.functions.text import strip_space

MESSAGE_KEY = ("run_id", "audiencia", "id_destinatario")

_LONG_MAX = (1 << 63) - 1


def delivered_keys(receipts: DataFrame, run_id: str) -> DataFrame:
    """(audiencia, id_destinatario) of the run's messages with an ok=true receipt."""
    return (
        receipts.where((F.col("run_id") == run_id) & (F.col("ok") == F.lit(True)))
        .select("audiencia", "id_destinatario")
        .distinct()
    )


def attempt_outcomes(receipts: DataFrame, run_id: str) -> DataFrame:
    """Per message of the run with any receipt: whether one of them has ok=true."""
    return (
        receipts.where(F.col("run_id") == run_id)
        .groupBy("audiencia", "id_destinatario")
        .agg(F.max(F.coalesce(F.col("ok"), F.lit(False))).alias("entregado"))
    )


def match_messages(messages: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join messages with per-message receipt rows on audience and null-safe id."""
    k = keys.withColumnRenamed("audiencia", "__aud").withColumnRenamed("id_destinatario", "__id")
    cond = (messages["audiencia"] == k["__aud"]) & messages["id_destinatario"].eqNullSafe(k["__id"])
    out = messages.join(k, cond, how)
    return out.drop("__aud", "__id") if how not in ("left_semi", "left_anti") else out


def reconcile(messages: DataFrame, receipts: DataFrame, run_id: str) -> DataFrame:
    """Messages of run ``run_id`` with at least one successful receipt, each once."""
    return match_messages(messages, delivered_keys(receipts, run_id), "left_semi")


def _micros(ts: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def latest_receipt(receipts: DataFrame) -> DataFrame:
    """The latest receipt of each message, whatever its arrival order.

    Among receipts with the same time, ok true wins over false over null, then
    the smallest error, null first. One aggregate orders candidates by a
    struct key, so no per-message window is needed.
    """
    ok_rank = F.when(F.col("ok") == F.lit(True), 0).when(F.col("ok") == F.lit(False), 1).otherwise(2)
    newest_first = F.coalesce(-_micros(F.col("recibido_en")), F.lit(_LONG_MAX))
    key = F.struct(
        newest_first.alias("k1"),
        ok_rank.alias("k2"),
        F.col("error").isNotNull().alias("k3"),
        F.col("error").alias("k4"),
        F.col("ok").alias("ok"),
        F.col("recibido_en").alias("recibido_en"),
    )
    return receipts.groupBy(*MESSAGE_KEY).agg(
        F.min(key).alias("w"), F.count(F.lit(1)).alias("n_recibos")
    ).select(
        *MESSAGE_KEY,
        F.col("w.ok").alias("ok"),
        F.col("w.k4").alias("error"),
        F.col("w.recibido_en").alias("recibido_en"),
        "n_recibos",
    )


def delivery_stats(receipts: DataFrame) -> DataFrame:
    """Receipts, messages, delivered and failed messages per run and audience."""
    per_message = receipts.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(F.col("ok"), F.lit(False))).alias("entregado"),
    )
    return per_message.groupBy("run_id", "audiencia").agg(
        F.sum("n").alias("n_recibos"),
        F.count(F.lit(1)).alias("n_mensajes"),
        F.count(F.when(F.col("entregado"), 1)).alias("n_entregados"),
        F.count(F.when(~F.col("entregado"), 1)).alias("n_fallidos"),
    )


def repeat_deliveries(receipts: DataFrame) -> DataFrame:
    """Recipients delivered successfully in two or more runs."""
    runs = (
        receipts.where((F.col("ok") == F.lit(True)) & F.col("id_destinatario").isNotNull() & F.col("run_id").isNotNull())
        .select("audiencia", "id_destinatario", "run_id")
        .distinct()
    )
    return (
        runs.groupBy("audiencia", "id_destinatario")
        .agg(F.count(F.lit(1)).alias("n_corridas"), F.sort_array(F.collect_list("run_id")).alias("corridas"))
        .where(F.col("n_corridas") >= 2)
    )


def error_kinds(receipts: DataFrame) -> DataFrame:
    """Failed receipts per run and reply code (first three digits of the error)."""
    head = F.substring(strip_space(F.col("error")), 1, 3)
    code = F.when(head.rlike("^[0-9]{3}$"), head).otherwise(F.lit("otro"))
    return (
        receipts.where(F.col("ok") == F.lit(False))
        .groupBy("run_id", code.alias("codigo"))
        .agg(F.count(F.lit(1)).alias("n_recibos"))
    )
