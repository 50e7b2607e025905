"""Run audit: one outcome per dormant user and per digest of a run.

Outcomes, first rule that applies: ``undeliverable`` (no address),
``skipped`` (address already in the audience's ledger as read before the
run), ``sent`` (a receipt of the run with ok=true), ``failed`` (receipts, none
ok) and ``queued`` (no receipt yet). Before delivery only the first two and
``queued`` occur; settling with receipts changes queued and failed rows only, so
a late success counts and the audit never depends on ledgers that delivery has
already extended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.operators.ledgers import flag_notified
from letargo.operators.receipts import attempt_outcomes, match_messages
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE

UNDELIVERABLE, SKIPPED, SENT, FAILED, QUEUED = "undeliverable", "skipped", "sent", "failed", "queued"

AUDIT_COLUMNS = ("run_id", "audiencia", "id_destinatario", "destinatario", "resultado", "message_id")


def message_id(run_id: str | F.Column, audience, recipient_id) -> F.Column:
    """Stable id of a message: a hash of run, audience and recipient id (null marked)."""
    aud = F.lit(audience) if isinstance(audience, str) else audience
    rid = F.col(recipient_id) if isinstance(recipient_id, str) else recipient_id
    return F.sha2(F.concat_ws("|", F.lit(run_id), aud, F.coalesce(rid.cast("string"), F.lit("<null>"))), 256)


def with_message_id(rows: DataFrame, run_id: str) -> DataFrame:
    """Audit rows of run ``run_id`` with the ids of their messages."""
    return rows.withColumn("message_id", message_id(run_id, F.col("audiencia"), "id_destinatario")).select(*AUDIT_COLUMNS)


def _outcomes(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    flagged = flag_notified(rows, ledger, "destinatario")
    result = (
        F.when(F.col("destinatario").isNull(), F.lit(UNDELIVERABLE))
        .when(F.col("en_registro"), F.lit(SKIPPED))
        .otherwise(F.lit(QUEUED))
    )
    return flagged.withColumn("resultado", result).drop("en_registro")


def pending_audit(
    dormant: DataFrame, summary: DataFrame, user_ledger: DataFrame, manager_ledger: DataFrame, run_id: str
) -> DataFrame:
    """Audit rows of a run before any receipt."""
    users = dormant.select(
        F.lit(USER_AUDIENCE).alias("audiencia"),
        F.col("id_usuario").alias("id_destinatario"),
        F.col("correo").alias("destinatario"),
    )
    managers = summary.select(
        F.lit(MANAGER_AUDIENCE).alias("audiencia"),
        F.col("id_jefatura").alias("id_destinatario"),
        F.col("correo_jefatura").alias("destinatario"),
    )
    rows = _outcomes(users, user_ledger).unionByName(_outcomes(managers, manager_ledger))
    return rows.select(
        F.lit(run_id).alias("run_id"),
        "audiencia",
        "id_destinatario",
        "destinatario",
        "resultado",
        message_id(run_id, F.col("audiencia"), "id_destinatario").alias("message_id"),
    )


def settle(audit_rows: DataFrame, receipts: DataFrame, run_id: str) -> DataFrame:
    """Turn queued rows into sent or failed, and failed ones into sent, by the run's receipts.

    Message ids are hashes, which don't compress, so they are worked out again after the join
    rather than shuffled.
    """
    joined = match_messages(audit_rows.drop("message_id"), attempt_outcomes(receipts, run_id), "left")
    result = (
        F.when(~F.col("resultado").isin(QUEUED, FAILED), F.col("resultado"))
        .when(F.col("entregado"), F.lit(SENT))
        .when(F.col("entregado").isNotNull(), F.lit(FAILED))
        .otherwise(F.col("resultado"))
    )
    return with_message_id(joined.withColumn("resultado", result), run_id)
