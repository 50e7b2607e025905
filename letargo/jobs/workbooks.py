"""Jobs over raw exported files: workbook scan and ingest, ledger files, dormant accounts, a whole run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letargo.jobs import RUN_DATE, RUN_ID, SENDER
from letargo.jobs.notices import OUTBOX_COLUMNS
from letargo.plans.dormant import dormant_accounts
from letargo.plans.run import NoticeRun, RunInputs
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE, Policy, RunSettings
from letargo.session import job_folder, materialize, table
from letargo.sources import ledger_files as lf
from letargo.sources import workbooks as wb
from letargo.sources.ledger import Ledger

ORDERED = ("path", "fila", "_ord")


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty row of the first sheet of every workbook."""
    return wb.scan_workbooks(table(spark, folder, "libros"))


def ingest(files: DataFrame, work: str, sheet: wb.Sheet = wb.USER_SHEET) -> tuple[DataFrame, DataFrame]:
    """Decode, validate headers and write the table of a kind of sheet; returns (rows, rejected).

    Decoded records are written once, so files are parsed a single time.
    Files whose header lacks a required column, or that cannot be read, are
    written to ``rejected`` and contribute no row. Accepted rows are sorted by
    (path, fila) and numbered with increasing ``_ord`` before being written.
    """
    spark = files.sparkSession
    wb.decode_files(files, sheet).write.mode("overwrite").parquet(f"{work}/registros")
    records = spark.read.parquet(f"{work}/registros")
    headers = records.where(F.col("es_cabecera"))
    rejected = headers.where(F.col("columnas_faltantes").isNotNull() | F.col("error").isNotNull())
    rejected.select("path", "columnas_faltantes", "error").write.mode("overwrite").parquet(f"{work}/rechazados")
    accepted = records.where(~F.col("es_cabecera") & F.col("columnas_faltantes").isNull())
    numbered = accepted.orderBy("path", "fila").withColumn("_ord", F.monotonically_increasing_id())
    numbered.select(*ORDERED, *sheet.columns).write.mode("overwrite").parquet(f"{work}/filas")
    return spark.read.parquet(f"{work}/filas"), spark.read.parquet(f"{work}/rechazados")


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The user table written from all accepted workbooks, with input order."""
    return ingest(table(spark, folder, "libros"), job_folder(spark, "workbook_ingest"))[0]


def manager_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The manager table written from all intact manager workbooks, with input order."""
    return ingest(table(spark, folder, "libros_jefaturas"), job_folder(spark, "manager_workbook_ingest"), wb.MANAGER_SHEET)[0]


def ledger_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every address of the ledgers kept as CSV files, exactly as written."""
    return lf.usable(lf.read_ledger_files(table(spark, folder, "archivos_notificados")))


def run_from_files(spark: SparkSession, folder: str, work: str) -> NoticeRun:
    """A notice run whose users, managers and ledgers come from exported files.

    Rows are ordered by file and sheet row, whatever order the files are listed in. Unusable
    files add nothing and are reported: those of each kind in ``work``, below ``usuarios``,
    ``jefaturas`` and ``registros_previos``, as ``rechazados``. The files stay as they are.
    """
    users, _ = ingest(table(spark, folder, "libros"), f"{work}/usuarios")
    managers, _ = ingest(table(spark, folder, "libros_jefaturas"), f"{work}/jefaturas", wb.MANAGER_SHEET)
    seeds = f"{work}/registros_previos"
    stored = materialize(lf.read_ledger_files(table(spark, folder, "archivos_notificados")), f"{seeds}/leidos")
    lf.rejected(stored).write.parquet(f"{seeds}/rechazados")
    ledgers = {}
    for audience in (USER_AUDIENCE, MANAGER_AUDIENCE):
        lf.usable(stored).where(F.col("audiencia") == audience).select("correo").write.parquet(f"{seeds}/{audience}")
        ledgers[audience] = Ledger(spark, f"{work}/ledgers/{audience}", (f"{seeds}/{audience}",))
    inputs = RunInputs(
        users.drop("path", "fila"),
        managers.drop("path", "fila"),
        ledgers[USER_AUDIENCE],
        ledgers[MANAGER_AUDIENCE],
        table(spark, folder, "plantillas"),
        table(spark, folder, "recursos"),
    )
    return NoticeRun(spark, inputs, Policy(RUN_DATE), RunSettings(RUN_ID, SENDER), work)


def notification_run_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """A whole notice run from workbooks and CSV ledgers: outbox, audit and rejected files written."""
    return run_from_files(spark, folder, job_folder(spark, "notification_run_from_files")).write().select(*OUTBOX_COLUMNS, "orden")


def workbook_dormant_accounts(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Dormant accounts computed from raw workbooks and the manager table."""
    users, _ = ingest(table(spark, folder, "libros"), job_folder(spark, "workbook_dormant_accounts"))
    dormant = dormant_accounts(users, table(spark, folder, "jefaturas"), Policy(as_of))
    return dormant.select(
        "path", "fila", "id_usuario", "correo", "dias_inactivo", "estado",
        "id_jefatura", "nombre_jefatura", "correo_jefatura",
    )
