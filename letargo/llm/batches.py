"""The size of the Arrow batches in which whole texts reach Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python about ``BATCH_BYTES`` at a time, unless the session sets its own size.

    Spark's default of 64 MB can put a task's whole input into one batch, which the executor
    and its Python worker both hold, in growing buffers that they don't give back.
    """
    if spark.conf.get(_SETTING, None) is None:
        spark.conf.set(_SETTING, BATCH_BYTES)
