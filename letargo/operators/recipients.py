"""What receipts of all runs say about recipients: reached, refused for good, or never told.

Recipients are users and managers, told apart by audience and id. Receipts hold no
address, so the current one counts. Receipts are first reduced to one row per recipient
(and run), however often they were replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.functions.text import normalize_email, strip_space
from letargo.operators.accounts import keep_first_users, manager_dimension
from letargo.operators.ledgers import distinct_values, flag_notified
from letargo.operators.receipts import match_messages
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE, Policy

PERMANENT_REFUSAL = "^5[0-9]{2}"  # SMTP replies of the 4xx kind are temporary


def run_day(run_id: Column) -> Column:
    """Date in a run id of the form ``run-yyyyMMdd``; null for other ids."""
    return F.when(run_id.rlike("^run-[0-9]{8}$"), F.try_to_timestamp(F.substring(run_id, 5, 8), F.lit("yyyyMMdd")).cast("date"))


def current_addresses(users: DataFrame, managers: DataFrame) -> DataFrame:
    """Address of every user and manager with an id: ``audiencia``, ``id_destinatario``, ``correo`` (null if none)."""
    firsts = keep_first_users(users.where(F.col("id_usuario").isNotNull()))
    return firsts.select(
        F.lit(USER_AUDIENCE).alias("audiencia"), F.col("id_usuario").alias("id_destinatario"), normalize_email("correo").alias("correo")
    ).unionAll(
        manager_dimension(managers).select(F.lit(MANAGER_AUDIENCE), "id_jefatura", "correo_jefatura")
    )


def unreachable(receipts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Recipients whose mail server refused every run's message for good, with their current address.

    A recipient with a single success in any run is reachable. Unknown outcomes count for nothing.
    """
    code = F.when(F.col("ok") == F.lit(False), F.regexp_extract(strip_space(F.col("error")), PERMANENT_REFUSAL, 0))
    known = receipts.where(F.col("audiencia").isin(USER_AUDIENCE, MANAGER_AUDIENCE) & F.col("id_destinatario").isNotNull())
    per_run = known.groupBy("audiencia", "id_destinatario", "run_id").agg(
        F.max(F.coalesce("ok", F.lit(False))).alias("reached"), F.collect_set(F.nullif(code, F.lit(""))).alias("codes")
    )
    refused = F.size("codes") > 0
    per_recipient = per_run.groupBy("audiencia", "id_destinatario").agg(
        F.max("reached").alias("reached"),
        F.count_if(refused & F.col("run_id").isNotNull()).alias("n_corridas"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codigos"),
    )
    never = per_recipient.where(~F.col("reached") & (F.size("codigos") > 0))
    return never.join(addresses, ["audiencia", "id_destinatario"], "left").select("audiencia", "id_destinatario", "correo", "n_corridas", "codigos")


def missing_from_ledgers(receipts: DataFrame, addresses: DataFrame, ledgers: dict[str, DataFrame], open_run: str) -> DataFrame:
    """Addresses reached by earlier runs that their audience's ledger doesn't hold.

    ``ledgers`` has the stored values by audience. Receipts of ``open_run`` are left to its own
    reconciliation. Recipients without a current address are left out.
    """
    earlier = receipts.where((F.col("ok") == F.lit(True)) & F.col("id_destinatario").isNotNull() & (F.col("run_id") != open_run))
    reached = earlier.groupBy("audiencia", "id_destinatario").agg(F.max("run_id").alias("ultima_corrida"))
    by_address = (
        reached.join(addresses.where(F.col("correo").isNotNull()), ["audiencia", "id_destinatario"])
        .groupBy("audiencia", "correo")
        .agg(F.count(F.lit(1)).alias("n_destinatarios"), F.max("ultima_corrida").alias("ultima_corrida"))
    )
    stored = [distinct_values(ledger).select(F.lit(audience).alias("audiencia"), "correo") for audience, ledger in ledgers.items()]
    for more in stored[1:]:
        stored[0] = stored[0].unionAll(more)
    return by_address.join(stored[0], ["audiencia", "correo"], "left_anti")


def false_alarms(users: DataFrame, dormant: DataFrame, ledger: DataFrame, idle: Column) -> DataFrame:
    """Dormant accounts that another row of their id shows in recent use.

    ``users`` has every row with its parsed ``login``; ``idle`` says whether that login makes an
    account dormant. It is asked of each id's latest login only: a filter on single rows would
    be moved below the parsing and repeat it for every mention of ``login``.
    """
    latest = users.where(F.col("id_usuario").isNotNull()).groupBy("id_usuario").agg(F.max("login").alias("login"))
    latest = latest.where(F.col("login").isNotNull() & ~idle).withColumnRenamed("login", "login_reciente")
    found = flag_notified(dormant.join(latest, "id_usuario"), ledger, "correo")
    queued = F.col("correo").isNotNull() & ~F.col("en_registro")
    return found.select("id_usuario", "estado", "dias_inactivo", "login_reciente", queued.alias("en_cola"))


def _last_notices(receipts: DataFrame, before: dt.date) -> DataFrame:
    """Date of the latest dated run before ``before`` that reached each recipient."""
    day = run_day(F.col("run_id"))
    return receipts.where((F.col("ok") == F.lit(True)) & (day < F.lit(before))).groupBy("audiencia", "id_destinatario").agg(F.max(day).alias("ultimo_aviso"))


def unannounced(dormant: DataFrame, managers: DataFrame, receipts: DataFrame, ledgers: dict[str, DataFrame], policy: Policy) -> DataFrame:
    """Dormant accounts that a ledger keeps silent although nobody was told since they became dormant.

    One row per audience and account. What is known of a manager (ledger, last notice) is
    found once per manager, before the join with its accounts.
    """
    notices = _last_notices(receipts, policy.as_of)
    midnight = F.col("ultimo_login") == F.date_trunc("day", "ultimo_login").cast("timestamp_ntz")
    since = F.date_add(F.col("ultimo_login").cast("date"), F.lit(policy.inactive_days) + F.when(midnight, 0).otherwise(1))
    accounts = dormant.select("id_usuario", "id_jefatura", "correo", since.alias("inactiva_desde"))

    def silenced(recipients: DataFrame, audience: str, key: str, address: str) -> DataFrame:
        listed = flag_notified(recipients, ledgers[audience], address).where("en_registro").drop("en_registro", address)
        named = listed.withColumns({"audiencia": F.lit(audience), "id_destinatario": F.col(key)})
        return match_messages(named, notices, "left").drop("id_destinatario")

    columns = ["audiencia", "id_usuario", "id_jefatura", "inactiva_desde", "ultimo_aviso"]
    users = silenced(accounts, USER_AUDIENCE, "id_usuario", "correo").select(*columns)
    silent = silenced(manager_dimension(managers).drop("nombre_jefatura"), MANAGER_AUDIENCE, "id_jefatura", "correo_jefatura")
    both = users.unionAll(accounts.join(silent, "id_jefatura").select(*columns))
    return both.where(F.col("ultimo_aviso").isNull() | (F.col("ultimo_aviso") < F.col("inactiva_desde")))
