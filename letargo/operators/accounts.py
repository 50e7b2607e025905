"""Account activity, the manager dimension and the join between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.functions.dates import idle_days, with_login
from letargo.functions.status import classify_status
from letargo.functions.text import normalize_email
from letargo.operators.dedup import keep_first
from letargo.policy import (
    DORMANT_STATUSES,
    MANAGER_REQUIRED,
    MANAGER_SCHEMA,
    USER_REQUIRED,
    USER_SCHEMA,
    Policy,
    require_columns,
)


def check_users(users: DataFrame, order: str | None = "_ord") -> None:
    required = USER_REQUIRED + ((order,) if order else ())
    require_columns(users, required, "user table", USER_SCHEMA)


def check_managers(managers: DataFrame) -> None:
    require_columns(managers, MANAGER_REQUIRED + ("_ord",), "manager table", MANAGER_SCHEMA)


def keep_first_users(users: DataFrame, order="_ord") -> DataFrame:
    """One row per user id, the first in input order; null ids count as one id."""
    return keep_first(users, "id_usuario", order)


def with_parsed_login(users: DataFrame, policy: Policy, login_col: str = "ultimo_login") -> DataFrame:
    """Add ``login``, the parsed login timestamp."""
    return with_login(users, login_col, "login", policy.login_formats)


def with_activity(users: DataFrame, policy: Policy) -> DataFrame:
    """Add ``dias_inactivo`` and ``estado`` to user rows that have ``login``."""
    return (
        users.withColumn("dias_inactivo", idle_days("login", policy.as_of, policy.missing_days))
        .withColumn(
            "estado",
            classify_status("dias_inactivo", policy.inactive_days, policy.deactivated_days),
        )
    )


def filter_candidates(df: DataFrame, statuses=DORMANT_STATUSES) -> DataFrame:
    """Keep rows whose status is one of ``statuses`` (Inactivo and Desactivado)."""
    return df.where(F.col("estado").isin(*statuses))


def manager_dimension(managers: DataFrame, order="_ord") -> DataFrame:
    """One row per non-null manager id: the first row wins; address normalised."""
    firsts = keep_first(managers.where(F.col("id_jefatura").isNotNull()), "id_jefatura", order)
    return firsts.select(
        "id_jefatura",
        F.col("nombre").alias("nombre_jefatura"),
        normalize_email("correo").alias("correo_jefatura"),
    )


def attach_manager(users: DataFrame, dimension: DataFrame) -> DataFrame:
    """Many-to-one left join; users with a null or unknown manager keep null columns.

    No hint is given: AQE broadcasts the dimension when its measured size is
    under the broadcast threshold and otherwise sort-merges, splitting the
    partition of a manager that holds a large share of users.
    """
    return users.join(dimension, on="id_jefatura", how="left")
