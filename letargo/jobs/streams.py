"""Streaming jobs over the receipt table and the user table read as streams.

Each job starts a stream over the stored table (files in stored order, in
batches of a bounded size), runs it until everything available has been
processed, and returns the stream's stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from letargo.jobs import RUN_DATE, RUN_ID
from letargo.jobs.notices import standard_run
from letargo.operators.accounts import manager_dimension
from letargo.policy import RECEIPT_SCHEMA, USER_SCHEMA, Policy
from letargo.session import job_folder, table
from letargo.streaming import receipts as rs
from letargo.streaming import users as us

# Every batch reads what earlier ones stored, so batches are large and their number does not
# depend on how many files hold the table.
BATCH_BYTES = 16 << 30


def _stream(spark: SparkSession, folder: str, name: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` of ``folder`` in stored order, about ``batch_bytes`` of files at a time.

    The table is named through a glob matching only itself, because a file
    stream source needs a directory to watch: the glob's directory is
    ``folder`` whether the table is one file or a directory of files.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{folder}/{name}.parque[t]")


def receipt_stream_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows appended while the receipt table streams in."""
    work = job_folder(spark, "receipt_stream_ledger")
    run = standard_run(spark, folder, work)
    run.write()
    receipts = _stream(spark, folder, "entregas", RECEIPT_SCHEMA)
    query = rs.start_ledger_stream(
        receipts,
        run.outbox.read(RUN_ID),
        run.inputs.user_ledger,
        run.inputs.manager_ledger,
        RUN_ID,
        f"{work}/journal",
        f"{work}/checkpoint-ledger",
    )
    query.awaitTermination()
    return rs.read_journal(spark, f"{work}/journal")


def receipt_stream_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly receipt counts by outcome, maintained over the receipt stream."""
    work = job_folder(spark, "receipt_stream_windows")
    receipts = _stream(spark, folder, "entregas", RECEIPT_SCHEMA)
    query = rs.start_hourly_stream(receipts, f"{work}/ventanas", f"{work}/checkpoint-windows")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/ventanas")


def user_stream_candidates(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Dormant accounts found while the user table streams in."""
    work = job_folder(spark, "user_stream_candidates")
    users = _stream(spark, folder, "usuarios", USER_SCHEMA)
    dimension = manager_dimension(table(spark, folder, "jefaturas"))
    query = us.start_dormant_stream(users, dimension, Policy(as_of), f"{work}/candidatos", f"{work}/checkpoint-users")
    query.awaitTermination()
    return us.read_candidates(spark, f"{work}/candidatos")
