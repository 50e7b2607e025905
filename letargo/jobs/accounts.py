"""Jobs about accounts: cleaning, activity, status and managers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from letargo.functions.dates import idle_days as idle_days_col
from letargo.functions.dates import with_login
from letargo.functions.status import classify_status as classify_col
from letargo.functions.status import manager_label as label_col
from letargo.functions.text import normalize_email as email_col
from letargo.jobs import RUN_DATE
from letargo.operators import accounts as ops
from letargo.operators.dedup import normalize_headers
from letargo.plans.dormant import DORMANT_COLUMNS, classified_users
from letargo.plans.dormant import dormant_accounts as dormant_plan
from letargo.policy import Policy
from letargo.session import table


def _users(spark, folder):
    return table(spark, folder, "usuarios")


def _managers(spark, folder):
    return table(spark, folder, "jefaturas")


def dormant_accounts(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Dormant accounts on ``as_of`` with idle days, status and manager."""
    plan = dormant_plan(_users(spark, folder), _managers(spark, folder), Policy(as_of))
    return plan.select(*DORMANT_COLUMNS)


def parse_login(spark: SparkSession, folder: str) -> DataFrame:
    """Each user row's login text and its parsed timestamp."""
    return with_login(_users(spark, folder)).select("_ord", "ultimo_login", "login")


def idle_days(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Idle days of every user row on ``as_of``."""
    users = with_login(_users(spark, folder))
    return users.select("_ord", idle_days_col("login", as_of).alias("dias_inactivo"))


def classify_status(
    spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE, inactive_days: int = 90, deactivated_days: int = 120
) -> DataFrame:
    """Idle days and status of every user row."""
    users = with_login(_users(spark, folder))
    days = idle_days_col("login", as_of)
    return users.select("_ord", days.alias("dias_inactivo")).withColumn(
        "estado", classify_col("dias_inactivo", inactive_days, deactivated_days)
    )


def manager_label(spark: SparkSession, folder: str) -> DataFrame:
    """The label used for each manager row: its name or 'Jefatura <id>'."""
    managers = _managers(spark, folder)
    return managers.select("_ord", "id_jefatura", label_col("nombre", "id_jefatura").alias("etiqueta"))


def normalize_email(spark: SparkSession, folder: str) -> DataFrame:
    """Each user row's address, normalised for comparison."""
    return _users(spark, folder).select("_ord", email_col("correo").alias("correo"))


def keep_first_users(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of every user id, all columns unchanged."""
    users = _users(spark, folder)
    ops.check_users(users)
    return ops.keep_first_users(users)


def filter_candidates(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Deduplicated users that are Inactivo or Desactivado."""
    users = classified_users(_users(spark, folder), Policy(as_of))
    return ops.filter_candidates(users).select("_ord", "id_usuario", "dias_inactivo", "estado")


def manager_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per manager id."""
    managers = _managers(spark, folder)
    ops.check_managers(managers)
    return ops.manager_dimension(managers)


def attach_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated user with its manager's name and address."""
    users, managers = _users(spark, folder), _managers(spark, folder)
    ops.check_users(users)
    ops.check_managers(managers)
    firsts = ops.keep_first_users(users).select("_ord", "id_jefatura")
    joined = ops.attach_manager(firsts, ops.manager_dimension(managers))
    return joined.select("_ord", "id_jefatura", "nombre_jefatura", "correo_jefatura")


def normalize_user_headers(users: DataFrame) -> DataFrame:
    """A user table exported with untidy headers, with usable column names."""
    return normalize_headers(users)
