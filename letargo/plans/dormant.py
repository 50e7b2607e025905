"""Dormant accounts: from raw user and manager tables to notice candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.functions.text import normalize_email
from letargo.operators.accounts import (
    attach_manager,
    check_managers,
    check_users,
    filter_candidates,
    keep_first_users,
    manager_dimension,
    with_activity,
    with_parsed_login,
)
from letargo.policy import DORMANT_STATUSES, Policy

DORMANT_COLUMNS = (
    "_ord",
    "id_usuario",
    "nombre",
    "correo",
    "ultimo_login",
    "dias_inactivo",
    "estado",
    "id_jefatura",
    "area",
    "nombre_jefatura",
    "correo_jefatura",
)


def _details_of_dormant(users: DataFrame, policy: Policy, order) -> DataFrame:
    """Rows with ``login``, where accounts in use keep only their id, position and login."""
    kept = {"id_usuario", "login", *([order] if isinstance(order, str) else order)}
    marked = with_activity(users, policy).withColumn("__dormant", F.col("estado").isin(*DORMANT_STATUSES))
    return marked.select(*[c if c in kept else F.when(F.col("__dormant"), F.col(c)).alias(c) for c in users.columns])


def classified_users(users: DataFrame, policy: Policy, order="_ord", dormant_details: bool = False) -> DataFrame:
    """Deduplicated users with normalised address, parsed login, idle days and status.

    ``ultimo_login`` holds the parsed timestamp; the status filter is applied
    by callers above the deduplication, never below it. Logins are parsed
    below the deduplication window, which keeps the parsing out of the status
    filter that the optimizer pushes down to the window.

    ``dormant_details`` is for callers that go on with dormant accounts only: every
    row still takes part in the deduplication, but those of accounts in use come with
    nulls for what nobody will read, and so cost little to shuffle.
    """
    check_users(users, order if isinstance(order, str) else None)
    parsed = with_parsed_login(users, policy)
    firsts = keep_first_users(_details_of_dormant(parsed, policy, order) if dormant_details else parsed, order)
    return (
        with_activity(firsts, policy)
        .withColumn("correo", normalize_email("correo"))
        .withColumn("ultimo_login", F.col("login"))
        .drop("login")
    )


def dormant_accounts(users: DataFrame, managers: DataFrame, policy: Policy, order="_ord") -> DataFrame:
    """Every Inactivo or Desactivado account on the run date, with its manager.

    Both inputs are validated before any row is read. Columns other than the
    required ones pass through (``area`` when present).
    """
    check_managers(managers)
    candidates = filter_candidates(classified_users(users, policy, order, dormant_details=True))
    joined = attach_manager(candidates, manager_dimension(managers))
    if "area" not in joined.columns:
        joined = joined.withColumn("area", F.lit(None).cast("string"))
    first = [c for c in DORMANT_COLUMNS if c in joined.columns]
    rest = [c for c in joined.columns if c not in DORMANT_COLUMNS]
    return joined.select(*first, *rest)
