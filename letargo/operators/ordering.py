"""Consecutive positions over a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted, each row takes
``monotonically_increasing_id`` (partition index in the high bits, position
within the partition in the low 33 bits), and the ranked rows are written
once to a stage folder so those ids are fixed. Per-partition row counts (one
number per partition, bounded by the partition count) give each partition
its offset, which is broadcast back: position = offset + index within
partition + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.session import materialize

_LOW_BITS = 33


def ordinal(df: DataFrame, order_by, stage: str, name: str = "orden") -> DataFrame:
    """Add ``name``: 1-based consecutive position of each row in ``order_by`` order.

    ``order_by`` must give a total order (ties broken by a unique column).
    """
    spark = df.sparkSession
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    ranked = materialize(df.orderBy(*cols).withColumn("__pos", F.monotonically_increasing_id()), stage, compression="zstd")
    part = F.shiftright("__pos", _LOW_BITS)
    counts = sorted(
        (r["p"], r["n"]) for r in ranked.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    table = spark.createDataFrame(offsets, "__p long, __offset long")
    index = F.col("__pos").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    out = ranked.join(F.broadcast(table), part == F.col("__p"), "inner")
    return out.withColumn(name, F.col("__offset") + index + 1).drop("__pos", "__p", "__offset")
