"""Report jobs: status distributions, data-quality findings, ledgers and receipts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from letargo.functions.dates import with_login
from letargo.jobs import RUN_DATE
from letargo.operators import approx, ledgers, quality, receipts, reports
from letargo.operators.accounts import check_managers, check_users, keep_first_users, manager_dimension
from letargo.operators.digests import manager_summary
from letargo.plans.dormant import classified_users, dormant_accounts
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE, Policy
from letargo.session import job_folder, table


def _users(spark, folder):
    users = table(spark, folder, "usuarios")
    check_users(users)
    return users


def _managers(spark, folder):
    managers = table(spark, folder, "jefaturas")
    check_managers(managers)
    return managers


def _classified(spark, folder, as_of=RUN_DATE):
    return classified_users(_users(spark, folder), Policy(as_of))


def _dormant(spark, folder, as_of=RUN_DATE):
    return dormant_accounts(_users(spark, folder), _managers(spark, folder), Policy(as_of))


def status_counts(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return reports.status_counts(_classified(spark, folder, as_of))


def status_by_manager(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return reports.status_by(_classified(spark, folder, as_of), "id_jefatura")


def status_by_area(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return reports.status_by(_classified(spark, folder, as_of), "area")


def idle_days_buckets(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return reports.idle_day_buckets(_classified(spark, folder, as_of))


def status_changes_between_dates(
    spark: SparkSession, folder: str, before: dt.date = dt.date(2026, 6, 1), after: dt.date = RUN_DATE
) -> DataFrame:
    firsts = keep_first_users(with_login(_users(spark, folder)))
    return reports.status_changes(firsts, before, after)


def duplicate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_ids(_users(spark, folder), "id_usuario")


def duplicate_manager_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_manager_ids(_managers(spark, folder))


def undeliverable_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.undeliverable(_dormant(spark, folder))


def shared_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shared_addresses(keep_first_users(_users(spark, folder)))


def orphan_manager_refs(spark: SparkSession, folder: str) -> DataFrame:
    firsts = keep_first_users(_users(spark, folder))
    return reports.orphan_manager_refs(firsts, _managers(spark, folder), _dormant(spark, folder))


def managers_without_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.managers_without_candidates(manager_dimension(_managers(spark, folder)), _dormant(spark, folder))


def top_managers_by_dormant(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    dormant = _dormant(spark, folder)
    return reports.top_managers(manager_summary(dormant, manager_dimension(_managers(spark, folder))), k)


def idle_days_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.idle_day_quantiles(_classified(spark, folder))


def distinct_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_addresses(keep_first_users(_users(spark, folder)))


def hot_managers_approx(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    return approx.hot_keys(keep_first_users(_users(spark, folder)), "id_jefatura", min_share)


def quarantine_user_rows(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Every defect of every user row, written to a quarantine table and read back."""
    defects = quality.user_defects(_users(spark, folder), _managers(spark, folder), as_of)
    target = f"{job_folder(spark, 'quarantine_user_rows')}/cuarentena"
    defects.write.mode("overwrite").partitionBy("motivo").parquet(target)
    return spark.read.schema(defects.schema).parquet(target).select("_ord", "motivo", "id_usuario")


def ledger_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Both ledgers rewritten with one row per stored value, read back."""
    users = ledgers.compact(table(spark, folder, "notificados_usuario"), USER_AUDIENCE)
    managers = ledgers.compact(table(spark, folder, "notificados_jefatura"), MANAGER_AUDIENCE)
    target = f"{job_folder(spark, 'ledger_compaction')}/registros"
    both = users.unionByName(managers)
    both.write.mode("overwrite").partitionBy("audiencia").parquet(target)
    return spark.read.schema(both.schema).parquet(target).select("audiencia", "correo", "n_veces")


def ledger_case_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.case_mismatches(table(spark, folder, "notificados_usuario"), _dormant(spark, folder))


def ledger_stale_entries(spark: SparkSession, folder: str) -> DataFrame:
    firsts = keep_first_users(_users(spark, folder))
    return ledgers.stale_entries(table(spark, folder, "notificados_usuario"), firsts)


def delivery_stats_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.delivery_stats(table(spark, folder, "entregas"))


def latest_receipt_per_message(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.latest_receipt(table(spark, folder, "entregas"))


def repeat_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.repeat_deliveries(table(spark, folder, "entregas"))


def delivery_error_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.error_kinds(table(spark, folder, "entregas"))


def dormancy_forecast(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE, horizon_days: int = 30) -> DataFrame:
    """Accounts that turn Inactivo or Desactivado within ``horizon_days`` of ``as_of``."""
    return reports.dormancy_forecast(_classified(spark, folder, as_of), as_of, horizon_days)
