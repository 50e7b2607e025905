"""Jobs about recipients: who can't be reached, who must not be written to again, who was never told.

They read ``usuarios``, ``jefaturas``, ``entregas`` and both ledgers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letargo.functions.dates import idle_days
from letargo.jobs import RUN_DATE, RUN_ID
from letargo.jobs.notices import receipts_of
from letargo.operators import recipients
from letargo.operators.accounts import filter_candidates, with_parsed_login
from letargo.plans.dormant import classified_users
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE, Policy
from letargo.session import job_folder, materialize, table
from letargo.sources.ledger import Ledger


def _addresses(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.current_addresses(table(spark, folder, "usuarios"), table(spark, folder, "jefaturas"))


def _ledgers(spark: SparkSession, folder: str, work: str) -> dict[str, Ledger]:
    """Both ledgers by audience; appends go to ``work``."""
    names = {USER_AUDIENCE: "notificados_usuario", MANAGER_AUDIENCE: "notificados_jefatura"}
    return {audience: Ledger(spark, f"{work}/ledgers/{audience}", (f"{folder}/{name}.parquet",)) for audience, name in names.items()}


def unreachable_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients refused for good in every run: each run writes to them until their address is corrected."""
    return recipients.unreachable(receipts_of(spark, folder), _addresses(spark, folder))


def repair_ledgers(ledgers: dict[str, Ledger], receipts: DataFrame, addresses: DataFrame, open_run: str, work: str) -> DataFrame:
    """Append to each ledger the addresses that earlier runs reached and it lacks; returns them.

    The rows are stored under ``work`` before any ledger changes. A repair that stopped halfway
    is finished by another one, and one after a finished repair appends nothing.
    """
    stored = {audience: ledger.read() for audience, ledger in ledgers.items()}
    missing = materialize(recipients.missing_from_ledgers(receipts, addresses, stored, open_run), f"{work}/faltantes")
    for audience, ledger in ledgers.items():
        ledger.append(missing.where(F.col("audiencia") == audience))
    return missing


def ledger_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Put back ledger addresses lost after earlier runs, so that nobody who was reached is written to again."""
    work = job_folder(spark, "ledger_repair")
    return repair_ledgers(_ledgers(spark, folder, work), receipts_of(spark, folder), _addresses(spark, folder), RUN_ID, work)


def false_alarms(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Dormant accounts that another row of the same id shows in recent use, to hold their notices back."""
    policy, users = Policy(as_of), table(spark, folder, "usuarios")
    dormant = filter_candidates(classified_users(users, policy))
    idle = idle_days("login", as_of, policy.missing_days) >= policy.inactive_days
    return recipients.false_alarms(with_parsed_login(users, policy), dormant, table(spark, folder, "notificados_usuario"), idle)


def unannounced_dormancy(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Dormant accounts of which the user or manager never hears, because a ledger skips them."""
    policy = Policy(as_of)
    dormant = filter_candidates(classified_users(table(spark, folder, "usuarios"), policy))
    ledgers = {USER_AUDIENCE: table(spark, folder, "notificados_usuario"), MANAGER_AUDIENCE: table(spark, folder, "notificados_jefatura")}
    return recipients.unannounced(dormant, table(spark, folder, "jefaturas"), receipts_of(spark, folder), ledgers, policy)
