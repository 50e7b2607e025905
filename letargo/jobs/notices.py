"""Jobs of the notice run: bodies, messages, outbox, audit and delivery follow-up.

Each job call works in a fresh folder below the session's checkpoint folder:
the given ledgers are read-only seeds and appends go to that folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letargo.functions.template import load_template
from letargo.jobs import RUN_DATE, RUN_ID, SENDER
from letargo.operators import receipts as rc
from letargo.operators.ledgers import exclude_notified
from letargo.plans import delivery, history
from letargo.plans.run import NoticeRun, RunInputs
from letargo.policy import MANAGER_AUDIENCE, RECEIPT_SCHEMA, USER_AUDIENCE, Policy, RunSettings
from letargo.session import job_folder, materialize, table
from letargo.sources.ledger import Ledger, scan_ledger as scan_ledger_source

OUTBOX_COLUMNS = (
    "run_id",
    "audiencia",
    "id_destinatario",
    "destinatario",
    "remitente",
    "asunto",
    "html",
    "mime",
    "message_id",
)


def standard_run(
    spark: SparkSession,
    folder: str,
    work: str,
    run_id: str = RUN_ID,
    as_of: dt.date = RUN_DATE,
    sender: str = SENDER,
) -> NoticeRun:
    """A run over the tables of ``folder`` that stores its state under ``work``."""
    inputs = RunInputs(
        users=table(spark, folder, "usuarios"),
        managers=table(spark, folder, "jefaturas"),
        user_ledger=Ledger(spark, f"{work}/ledgers/usuario", (f"{folder}/notificados_usuario.parquet",)),
        manager_ledger=Ledger(spark, f"{work}/ledgers/jefatura", (f"{folder}/notificados_jefatura.parquet",)),
        templates=table(spark, folder, "plantillas"),
        resources=table(spark, folder, "recursos"),
    )
    return NoticeRun(spark, inputs, Policy(as_of), RunSettings(run_id, sender), work)


def receipts_of(spark: SparkSession, folder: str) -> DataFrame:
    """All delivery receipts."""
    return table(spark, folder, "entregas").select(*[f.name for f in RECEIPT_SCHEMA.fields])


def _run(spark, folder, job, **kw) -> NoticeRun:
    return standard_run(spark, folder, job_folder(spark, job), **kw)


def user_notice_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return this run's notices to dormant users never notified."""
    run = _run(spark, folder, "user_notice_outbox")
    stored = run.write(audiences=(USER_AUDIENCE,))
    return stored.where(F.col("audiencia") == USER_AUDIENCE).select(*OUTBOX_COLUMNS)


def manager_digest_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return this run's digests to managers never notified."""
    run = _run(spark, folder, "manager_digest_outbox")
    stored = run.write(audiences=(MANAGER_AUDIENCE,))
    return stored.where(F.col("audiencia") == MANAGER_AUDIENCE).select(*OUTBOX_COLUMNS)


def notification_run(spark: SparkSession, folder: str) -> DataFrame:
    """A whole notice run: outbox and audit written, ledgers untouched."""
    return _run(spark, folder, "notification_run").write().select(*OUTBOX_COLUMNS, "orden")


def write_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The stored outbox rows of the run after writing it twice (a rerun replaces)."""
    run = _run(spark, folder, "write_outbox")
    run.write()
    return run.write().select(*OUTBOX_COLUMNS, "orden")


def render_user_notices(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "render_user_notices").user_messages().select("id_destinatario", "html")


def render_manager_digests(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "render_manager_digests").manager_messages().select("id_destinatario", "html")


def build_messages(spark: SparkSession, folder: str) -> DataFrame:
    msgs = _run(spark, folder, "build_messages").messages(with_order=False)
    return msgs.select("audiencia", "id_destinatario", "remitente", "destinatario", "asunto", "html", "mime")


def attach_inline_image(spark: SparkSession, folder: str) -> DataFrame:
    msgs = _run(spark, folder, "attach_inline_image").messages(with_order=False)
    return msgs.select("audiencia", "id_destinatario", "tiene_banner")


def dispatch_order(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "dispatch_order").dispatch_order()


def render_template(spark: SparkSession, folder: str, escape: bool = True) -> DataFrame:
    """The user template rendered per user row with name, area and banner id bound."""
    template = load_template(table(spark, folder, "plantillas"), USER_AUDIENCE)
    users = table(spark, folder, "usuarios")
    bindings = {"NOMBRE_USUARIO": F.col("nombre"), "NOMBRE_JEFATURA": F.col("area"), "BANNER_CID": "bannerimage"}
    return users.select("_ord", template.render(bindings, escape=escape).alias("html"))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The run's audit settled with its receipts, written under the run id."""
    run = _run(spark, folder, "run_audit")
    settled = delivery.store_settled(run, run.pending_audit(), receipts_of(spark, folder))
    return settled.select("run_id", "audiencia", "id_destinatario", "destinatario", "resultado")


def reconcile_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages of the run that have a successful receipt."""
    run = _run(spark, folder, "reconcile_delivery")
    run.write()
    delivered = delivery.delivered_messages(run, receipts_of(spark, folder))
    return delivered.select("audiencia", "id_destinatario", "destinatario", "message_id")


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Append delivered addresses to the ledgers and settle the audit."""
    work = job_folder(spark, "delivery_reconciliation")
    run = standard_run(spark, folder, work)
    run.write()
    return delivery.reconcile_run(run, receipts_of(spark, folder), f"{work}/journal")


def append_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows appended for the run's delivered messages."""
    work = job_folder(spark, "append_ledger")
    run = standard_run(spark, folder, work)
    run.write()
    return delivery.append_delivered(run, receipts_of(spark, folder), f"{work}/journal")


def resume_run(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the stopped run that still need sending, from the stored outbox."""
    run = _run(spark, folder, "resume_run")
    run.write()
    return delivery.resume(run, receipts_of(spark, folder)).select(*OUTBOX_COLUMNS)


def next_run_queue(spark: SparkSession, folder: str) -> DataFrame:
    """What a second run on the same date queues after the first was reconciled."""
    work = job_folder(spark, "next_run_queue")
    first = standard_run(spark, folder, work)
    first.write()
    delivery.reconcile_run(first, receipts_of(spark, folder), f"{work}/journal")
    second = first.rerun(f"{RUN_ID}b")
    return second.write().select("audiencia", "id_destinatario", "destinatario")


def ledger_growth_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every run named in the receipts, oldest first, and report ledger growth.

    Each run queues on its own date against the ledgers as the earlier runs
    left them, is reconciled with its receipts, and appends its delivered
    addresses; per run and audience the result counts messages queued,
    delivered and appended to the ledger. This shows how fast the ledgers
    grow and how much each run's queue shrinks because of earlier runs.
    """
    work = job_folder(spark, "ledger_growth_by_run")
    receipts = receipts_of(spark, folder)
    schedule = history.recorded_runs(receipts)
    journal = f"{work}/journal"

    def make_run(run_id, day):
        return standard_run(spark, folder, work, run_id=run_id, as_of=day)

    history.replay(make_run, schedule, receipts, journal)
    return history.ledger_growth(spark, work, journal, schedule)


def ledger_live_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Both ledgers after compactions before, between and after the appends of a delivered run.

    Delivered addresses arrive in three batches: one before a compaction begins, one after it
    has read the ledger but before it is in force, one after that.
    """
    work = job_folder(spark, "ledger_live_compaction")
    run = standard_run(spark, folder, work)
    delivered = delivery.rows_to_append(run, rc.reconcile(run.recipients(), receipts_of(spark, folder), run.run_id))
    rows = materialize(delivered.withColumn("entrega", F.pmod(F.xxhash64("id_destinatario"), F.lit(3))), f"{work}/entregados")
    compacted = []
    for audience, ledger in ((USER_AUDIENCE, run.inputs.user_ledger), (MANAGER_AUDIENCE, run.inputs.manager_ledger)):
        first, second, third = (rows.where((F.col("audiencia") == audience) & (F.col("entrega") == n)) for n in range(3))
        ledger.append(first)
        prepared = ledger.prepare_compaction()
        ledger.append(second)
        ledger.publish(prepared)
        ledger.append(third)
        ledger.compact()
        compacted.append(ledger.scan().select(F.lit(audience).alias("audiencia"), "correo"))
    return compacted[0].unionByName(compacted[1])


def scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The user ledger as stored, blank lines skipped."""
    return scan_ledger_source(spark, f"{folder}/notificados_usuario.parquet")


def exclude_notified_users(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder, "exclude_notified_users")
    kept = exclude_notified(run.candidates, run.inputs.user_ledger.read(), "correo")
    return kept.select("_ord", "id_usuario", "correo")


def exclude_notified_managers(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder, "exclude_notified_managers")
    kept = exclude_notified(run.summary, run.inputs.manager_ledger.read(), "correo_jefatura")
    return kept.select("id_jefatura", "correo_jefatura", "n_candidatos")


def manager_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder, "manager_summary")
    return run.summary


def digest_rows(spark: SparkSession, folder: str) -> DataFrame:
    from letargo.operators.digests import digest_rows as rows

    return rows(_run(spark, folder, "digest_rows").candidates)


def digest_member_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    from letargo.operators.digests import member_outcomes

    run = _run(spark, folder, "digest_member_outcomes")
    return member_outcomes(run.candidates, run.inputs.user_ledger.read())


def digest_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every digest of the run: members, body bytes and message bytes.

    Digests grow with the share of users a manager holds; this shows, before
    delivery, which ones approach mail-size limits.
    """
    run = _run(spark, folder, "digest_sizes")
    msgs = run.messages(audiences=(MANAGER_AUDIENCE,), with_order=False)
    members = run.summary.select("id_jefatura", "n_candidatos")
    sized = msgs.select(
        F.col("id_destinatario").alias("id_jefatura"),
        F.octet_length("html").cast("long").alias("bytes_html"),
        F.octet_length("mime").cast("long").alias("bytes_mime"),
    )
    return sized.join(members, "id_jefatura", "inner").select("id_jefatura", "n_candidatos", "bytes_html", "bytes_mime")
