"""Positions of rows within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letargo.session import materialize

_LOW_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def number_rows(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) and ``group_rows`` within each value of ``group``.

    Rows are sorted across tasks, so a group that holds a third of all rows is spread over a
    third of them; a group's start in each task follows from the counts of the tasks before.
    Rows that ``order`` can't tell apart are numbered in any order, fixed in ``folder``.
    """
    rows = materialize(rows, f"{folder}/rows")  # sorting across tasks reads its input twice
    ranked = materialize(rows.orderBy(group, *order).withColumn("__at", F.monotonically_increasing_id()), f"{folder}/sorted")
    ranked = ranked.withColumn("__part", F.shiftright("__at", _LOW_BITS))
    runs = ranked.groupBy(group, "__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(group).alias("__group"),
        F.col("__part").alias("__run"),
        "__first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"),
        F.sum("n").over(whole).alias("group_rows"),
    )
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__run"))
    placed = ranked.join(runs, same).withColumn("position", F.col("__start") + F.col("__at") - F.col("__first"))
    return placed.drop("__at", "__part", "__first", "__group", "__run", "__start")
