"""Header normalisation and first-row-wins deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class HeaderCollision(ValueError):
    """Two column names become equal after trimming and lower-casing."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name, keeping column order.

    Fails, before any row is read, when two names collide.
    """
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise HeaderCollision(f"columns {seen[name]!r} and {original!r} both become {name!r}")
        seen[name] = original
    return df.toDF(*names)


def keep_first(df: DataFrame, keys, order="_ord") -> DataFrame:
    """Keep, per key, the row that comes first by ``order``; null keys form one group.

    ``order`` must be unique so the winner never depends on storage order.
    The row_number filter is planned with a partial WindowGroupLimit before the
    shuffle, so each map task sends at most one row per key: a hot key, or the
    group of null ids, costs one row per task rather than all of its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).asc() for o in orders])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
