"""Sketch-based and share-based summaries for sizing work at scale.

Quantiles and distinct counts use Spark's mergeable sketches (percentile
sketch and HyperLogLog++), which aggregate partially on every task and merge
in the shuffle, so a group of any size costs a bounded sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.functions.text import normalize_email


def idle_day_quantiles(classified: DataFrame, key: str = "id_jefatura", accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of idle days per group.

    Rank error is at most n / ``accuracy``; small groups are exact.
    """
    readable = classified.where(F.col("ultimo_login").isNotNull())
    q = F.percentile_approx("dias_inactivo", [0.5, 0.9], accuracy)
    return readable.groupBy(key).agg(F.count(F.lit(1)).alias("n_usuarios"), q.alias("q")).select(
        key, "n_usuarios", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def distinct_addresses(firsts: DataFrame, key: str = "area", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised addresses per group (relative error ``rsd``)."""
    return firsts.groupBy(key).agg(
        F.approx_count_distinct(normalize_email("correo"), rsd).cast("double").alias("n_aprox")
    )


def hot_keys(firsts: DataFrame, key: str = "id_jefatura", min_share: float = 0.05) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows with a non-null key.

    Shares are exact: per-key counts are a partial hash aggregate, and the
    total is a scalar subquery over those counts, evaluated once.
    """
    counts = firsts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.select(key, (F.col("n") / total).alias("cuota"))
    return shares.where(F.col("cuota") >= min_share)
