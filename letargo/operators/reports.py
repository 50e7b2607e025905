"""Operational reports over classified users, managers and candidates.

All counts are hash aggregates with map-side partial aggregation; joins are
between aggregated, one-row-per-key sides wherever the report allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letargo.functions.dates import idle_days
from letargo.functions.status import classify_status
from letargo.functions.text import normalize_email


def _count(name: str = "n_usuarios"):
    return F.count(F.lit(1)).alias(name)


def status_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("estado").agg(_count())


def status_by(classified: DataFrame, key: str) -> DataFrame:
    """Accounts per ``key`` value (null is its own group) and status."""
    return classified.groupBy(key, "estado").agg(_count())


def idle_day_buckets(classified: DataFrame, width: int = 30) -> DataFrame:
    """Accounts per bucket of ``width`` idle days; unreadable logins form the null bucket."""
    start = F.when(
        F.col("ultimo_login").isNotNull(),
        (F.floor(F.col("dias_inactivo") / F.lit(width)) * width).cast("int"),
    )
    return classified.groupBy(start.alias("desde")).agg(_count())


def status_changes(firsts_with_login: DataFrame, before: dt.date, after: dt.date, inactive=90, deactivated=120):
    """Accounts whose status differs between run dates ``before`` and ``after``."""
    d0 = idle_days("login", before)
    d1 = idle_days("login", after)
    df = firsts_with_login.select(
        "_ord",
        "id_usuario",
        classify_status(d0, inactive, deactivated).alias("estado_antes"),
        classify_status(d1, inactive, deactivated).alias("estado_despues"),
        d1.alias("dias_despues"),
    )
    return df.where(F.col("estado_antes") != F.col("estado_despues"))


def duplicate_ids(df: DataFrame, key: str, order: str = "_ord") -> DataFrame:
    """Key values on two or more rows, with the kept (smallest) position and all positions."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_filas"),
            F.min(order).alias("ord_conservado"),
            F.sort_array(F.collect_list(order)).alias("ords"),
        )
        .where(F.col("n_filas") >= 2)
    )


def duplicate_manager_ids(managers: DataFrame) -> DataFrame:
    """Manager ids listed on several rows, with the winning row's name and address."""
    return (
        managers.where(F.col("id_jefatura").isNotNull())
        .groupBy("id_jefatura")
        .agg(
            F.count(F.lit(1)).alias("n_filas"),
            F.min("_ord").alias("ord_conservado"),
            F.min_by("nombre", "_ord").alias("nombre_conservado"),
            F.min_by("correo", "_ord").alias("correo_bruto"),
        )
        .where(F.col("n_filas") >= 2)
        .select(
            "id_jefatura",
            "n_filas",
            "ord_conservado",
            "nombre_conservado",
            normalize_email("correo_bruto").alias("correo_conservado"),
        )
    )


def undeliverable(dormant: DataFrame) -> DataFrame:
    return dormant.where(F.col("correo").isNull()).select("_ord", "id_usuario", "nombre", "estado", "id_jefatura")


def shared_addresses(firsts: DataFrame) -> DataFrame:
    """Normalised addresses held by two or more users, with their non-null ids."""
    return (
        firsts.select(normalize_email("correo").alias("correo"), "id_usuario")
        .where(F.col("correo").isNotNull())
        .groupBy("correo")
        .agg(_count(), F.sort_array(F.collect_list("id_usuario")).alias("ids"))
        .where(F.col("n_usuarios") >= 2)
    )


def orphan_manager_refs(firsts: DataFrame, managers: DataFrame, dormant: DataFrame) -> DataFrame:
    """Manager ids used by users but absent from the manager table."""
    known = managers.select("id_jefatura").where(F.col("id_jefatura").isNotNull()).distinct()
    used = firsts.where(F.col("id_jefatura").isNotNull()).groupBy("id_jefatura").agg(_count())
    orphans = used.join(known, "id_jefatura", "left_anti")
    dormant_counts = dormant.groupBy("id_jefatura").agg(_count("n_candidatos"))
    return orphans.join(dormant_counts, "id_jefatura", "left").select(
        "id_jefatura", "n_usuarios", F.coalesce("n_candidatos", F.lit(0)).alias("n_candidatos")
    )


def managers_without_candidates(dimension: DataFrame, dormant: DataFrame) -> DataFrame:
    with_candidates = dormant.select("id_jefatura").where(F.col("id_jefatura").isNotNull()).distinct()
    return dimension.join(with_candidates, "id_jefatura", "left_anti")


def top_managers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` groups with most dormant users; ties go to the smaller id.

    The limit is planned as a per-task top-k merged once; numbering happens
    on the at most ``k`` rows that remain.
    """
    order = [F.col("n_candidatos").desc(), F.col("id_jefatura").asc()]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("puesto"),
        "id_jefatura",
        "n_candidatos",
        "etiqueta",
    )


def dormancy_forecast(classified: DataFrame, as_of: dt.date, horizon_days: int = 30, inactive=90, deactivated=120):
    """Accounts whose status will rise within ``horizon_days`` if nobody logs in.

    For an Activo account the next threshold is ``inactive``, for an Inactivo
    one ``deactivated``; the change happens on the day idle days reach it.
    Accounts with a null (never readable) login are already Desactivado.
    """
    days = F.col("dias_inactivo")
    nxt = F.when(days < inactive, F.lit(inactive)).when(days < deactivated, F.lit(deactivated))
    label = F.when(days < inactive, F.lit("Inactivo")).when(days < deactivated, F.lit("Desactivado"))
    wait = nxt - days
    rows = classified.select("_ord", "id_usuario", "estado", "dias_inactivo", label.alias("proximo_estado"), wait.alias("dias_para_cambio"))
    return rows.where(F.col("proximo_estado").isNotNull() & (F.col("dias_para_cambio") <= horizon_days)).select(
        "_ord",
        "id_usuario",
        "estado",
        "dias_inactivo",
        "proximo_estado",
        F.col("dias_para_cambio").cast("int").alias("dias_para_cambio"),
        F.date_add(F.lit(as_of), F.col("dias_para_cambio").cast("int")).alias("fecha_cambio"),
    )
