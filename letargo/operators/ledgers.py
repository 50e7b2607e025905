"""Operators over already-notified ledgers.

A ledger is an append-only list of addresses as stored. Comparisons with it
are exact text: a stored ' X@Y.TEST' does not match 'x@y.test'. Ledgers grow
without bound, so they are never collected or force-broadcast; they are
deduplicated with a map-side partial aggregate before any join, and AQE
broadcasts the result only when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.functions.text import normalize_email


def stored_values(ledger: DataFrame) -> DataFrame:
    """Rows of a ledger that hold a value: null and empty entries are blank lines."""
    return ledger.select("correo").where(F.col("correo").isNotNull() & (F.col("correo") != ""))


def distinct_values(ledger: DataFrame) -> DataFrame:
    """Each stored value once; repeats skip exactly like a single entry."""
    return stored_values(ledger).distinct()


def exclude_notified(df: DataFrame, ledger: DataFrame, address_col: str) -> DataFrame:
    """Drop rows whose ``address_col`` equals a stored ledger value.

    Rows with a null address are kept; they are reported as undeliverable.
    """
    values = distinct_values(ledger).withColumnRenamed("correo", "__ledger")
    return df.join(values, df[address_col] == values["__ledger"], "left_anti")


def flag_notified(df: DataFrame, ledger: DataFrame, address_col: str, flag: str = "en_registro") -> DataFrame:
    """Add boolean ``flag``: whether the address equals a stored ledger value."""
    values = distinct_values(ledger).select(F.col("correo").alias("__ledger"), F.lit(True).alias("__hit"))
    joined = df.join(values, df[address_col] == values["__ledger"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__ledger", "__hit")


def compact(ledger: DataFrame, audience: str) -> DataFrame:
    """One row per distinct stored value with its number of rows."""
    return (
        stored_values(ledger)
        .groupBy("correo")
        .agg(F.count(F.lit(1)).alias("n_veces"))
        .select(F.lit(audience).alias("audiencia"), "correo", "n_veces")
    )


def case_mismatches(ledger: DataFrame, dormant: DataFrame) -> DataFrame:
    """Ledger values that match a dormant address only after normalising.

    These users are notified again although the ledger seems to list them.
    """
    addresses = (
        dormant.where(F.col("correo").isNotNull())
        .groupBy("correo")
        .agg(F.count(F.lit(1)).alias("n_candidatos"))
    )
    values = ledger.select("correo").where(F.col("correo").isNotNull()).distinct()
    unmatched = values.join(addresses.select("correo"), "correo", "left_anti")
    normalised = unmatched.select(F.col("correo").alias("ledger_correo"), normalize_email("correo").alias("correo"))
    return normalised.join(addresses, "correo", "inner").select("ledger_correo", "correo", "n_candidatos")


def stale_entries(ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Ledger values that equal no normalised user address, with their row count."""
    addresses = users.select(normalize_email("correo").alias("correo")).where(F.col("correo").isNotNull()).distinct()
    counted = stored_values(ledger).groupBy("correo").agg(F.count(F.lit(1)).alias("n_veces"))
    stale = counted.join(addresses, "correo", "left_anti")
    return stale.select("correo", "n_veces", normalize_email("correo").alias("normalizado"))
