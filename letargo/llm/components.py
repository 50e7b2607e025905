"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.session import materialize


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest id reachable from each id of ``links`` (``a``, ``b``): ``id``, ``component``.

    Every round an id takes the smallest label around it, then that label's own
    label, so distances halve. Only a count of changes reaches the driver.
    """
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/edges")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), f"{folder}/labels-0")
    step = 0
    while True:
        step += 1
        around = both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearest = labels.join(around, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = nearest.join(jump, "next", "left").select("id", "old", F.least("next", F.coalesce("beyond", "next")).alias("component"))
        labels = materialize(moved, f"{folder}/labels-{step}")
        if not labels.where(F.col("old") != F.col("component")).limit(1).count():
            return labels.select("id", "component")
        labels = labels.drop("old")
