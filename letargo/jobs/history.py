"""Jobs over dated exports: account history, comparison of runs, follow-up of notices.

``cambios_usuarios`` and ``cambios_jefaturas`` hold the rows of later exports, each with the time
of its export, on top of ``usuarios`` and ``jefaturas``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letargo.jobs import RUN_DATE, RUN_ID, SENDER
from letargo.jobs.notices import receipts_of, standard_run
from letargo.operators import receipts as rc
from letargo.plans import delivery, followup
from letargo.plans.run import NoticeRun, RunInputs
from letargo.policy import MANAGER_SCHEMA, USER_AUDIENCE, USER_SCHEMA, Policy, RunSettings
from letargo.session import job_folder, materialize, table
from letargo.sources.versions import VersionTable

# The run after the last export.
NEXT_RUN_DATE = dt.date(2026, 8, 3)
NEXT_RUN_ID = "run-20260803"


def _without_position(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "_ord"])


def _load(spark: SparkSession, folder: str, name: str, changes: str, versions: VersionTable) -> VersionTable:
    base = table(spark, folder, name).withColumn("exportado_en", F.lit(None).cast("timestamp_ntz"))
    versions.load(base)
    versions.load(table(spark, folder, changes))
    return versions


def user_versions(spark: SparkSession, folder: str, work: str) -> VersionTable:
    """All versions of every account, stored under ``work``."""
    versions = VersionTable(spark, f"{work}/historia_usuarios", _without_position(USER_SCHEMA), "id_usuario")
    return _load(spark, folder, "usuarios", "cambios_usuarios", versions)


def manager_versions(spark: SparkSession, folder: str, work: str) -> VersionTable:
    """All versions of every manager, stored under ``work``."""
    versions = VersionTable(spark, f"{work}/historia_jefaturas", _without_position(MANAGER_SCHEMA), "id_jefatura")
    return _load(spark, folder, "jefaturas", "cambios_jefaturas", versions)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each account with its period of validity."""
    history = user_versions(spark, folder, job_folder(spark, "user_history")).read()
    return history.select("id_usuario", "version", "desde", "hasta", "nombre", "correo", "ultimo_login", "id_jefatura", "area")


def _in_id_order(rows: DataFrame, key: str) -> DataFrame:
    """One row per id, placed by id, the null id first: versions have no sheet position."""
    return rows.withColumn("_ord", F.coalesce(F.col(key), F.lit(-(1 << 63))))


def later_run(first: NoticeRun, users: DataFrame, managers: DataFrame, run_id: str, day: dt.date) -> NoticeRun:
    """A run on ``day`` over other users and managers, with the ledgers and templates of ``first``."""
    inputs = RunInputs(
        _in_id_order(users, "id_usuario"),
        _in_id_order(managers, "id_jefatura"),
        first.inputs.user_ledger,
        first.inputs.manager_ledger,
        first.inputs.templates,
        first.inputs.resources,
    )
    return NoticeRun(first.spark, inputs, Policy(day), RunSettings(run_id, SENDER), first.folder)


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the standard run that the run after the last export doesn't queue, with the reason."""
    work = job_folder(spark, "run_comparison")
    first = standard_run(spark, folder, work)
    queued = materialize(first.recipients().select("audiencia", "id_destinatario", "destinatario"), f"{work}/en_cola")
    delivery.append_reached(first, rc.reconcile(queued, receipts_of(spark, folder), RUN_ID), f"{work}/journal")
    users, managers = (load(spark, folder, work).at() for load in (user_versions, manager_versions))
    return followup.dropped_messages(queued, later_run(first, users, managers, NEXT_RUN_ID, NEXT_RUN_DATE))


def notice_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts with a delivered notice were used in time, too late or not at all."""
    work = job_folder(spark, "notice_followup")
    run = standard_run(spark, folder, work)
    notices = rc.reconcile(run.recipients((USER_AUDIENCE,)), receipts_of(spark, folder), RUN_ID)
    return followup.use_after_notice(notices, user_versions(spark, folder, work).read(), Policy(RUN_DATE))
