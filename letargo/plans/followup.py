"""After a run: what became of the accounts it wrote about, and why a later run writes to fewer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.operators.accounts import with_parsed_login
from letargo.operators.receipts import match_messages
from letargo.plans.run import NoticeRun
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE, Policy

# Why a message of one run has no counterpart in the next; the first that applies counts.
STATUS_CHANGE = "estado"
ADDRESS_CHANGE = "direccion"
IN_LEDGER = "notificado"

# What happened to an account after its notice.
IN_TIME = "a_tiempo"
LATE = "tarde"
UNUSED = "sin_actividad"


def dropped_messages(messages: DataFrame, later: NoticeRun) -> DataFrame:
    """Messages (audiencia, id_destinatario, destinatario) that ``later`` doesn't queue again, each with its reason.

    ``estado``: the user isn't dormant any more, or the manager has no dormant users;
    ``direccion``: there is another address now, or none; ``notificado``: the ledger holds the
    address. Null ids match as one id.
    """
    gone = match_messages(messages, later.recipients().select("audiencia", "id_destinatario"), "left_anti")
    users = later.candidates.select(F.lit(USER_AUDIENCE).alias("audiencia"), F.col("id_usuario").alias("id_destinatario"), F.col("correo").alias("__now"))
    managers = later.summary.select(F.lit(MANAGER_AUDIENCE).alias("audiencia"), F.col("id_jefatura").alias("id_destinatario"), F.col("correo_jefatura").alias("__now"))
    state = match_messages(gone, users.unionByName(managers).withColumn("__dormant", F.lit(True)), "left")
    reason = (
        F.when(F.col("__dormant").isNull(), STATUS_CHANGE)
        .when(F.col("__now").isNull() | (F.col("__now") != F.col("destinatario")), ADDRESS_CHANGE)
        .otherwise(IN_LEDGER)
    )
    return state.select("audiencia", "id_destinatario", "destinatario", reason.alias("motivo"))


def use_after_notice(notices: DataFrame, versions: DataFrame, policy: Policy) -> DataFrame:
    """Per delivered user notice, whether the account was used before the deadline.

    ``notices`` has one row per notice (id_destinatario, destinatario), ``versions`` every known
    version of the accounts. Logins from the run date on count; they must come before the
    day of the deadline to be in time. Versions are reduced to one row per account before the
    join, so a notice gives one row whatever the number of exports.
    """
    since = F.lit(policy.as_of).cast("timestamp_ntz")
    deadline = F.lit(policy.as_of + dt.timedelta(days=policy.grace_days)).cast("timestamp_ntz")
    used = with_parsed_login(versions.select("id_usuario", "ultimo_login"), policy).where(F.col("login") >= since)
    first = used.groupBy(F.col("id_usuario").alias("__id")).agg(F.min("login").alias("primera_actividad"))
    joined = notices.join(first, notices["id_destinatario"].eqNullSafe(first["__id"]), "left")
    result = (
        F.when(F.col("primera_actividad").isNull(), UNUSED).when(F.col("primera_actividad") < deadline, IN_TIME).otherwise(LATE)
    )
    return joined.select(F.col("id_destinatario").alias("id_usuario"), "destinatario", "primera_actividad", result.alias("resultado"))
