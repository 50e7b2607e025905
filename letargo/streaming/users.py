"""Dormant candidates from a stream of user exports.

The row with the smallest input position wins for each user id, whatever the order in
which files arrive. Spark's streaming aggregation keeps that row per id: each task first
reduces its own rows, so an id on many rows, or the null id, costs one row per task. The
state keeps every id seen; at scale use the RocksDB state store provider.

Candidates are appended as they are found. When a row with a smaller position arrives
later, it is appended too, even if it is no candidate, and takes the place of the earlier
one: ``read_candidates`` gives what holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from letargo.operators.accounts import attach_manager, filter_candidates, keep_first_users, with_activity, with_parsed_login
from letargo.policy import DORMANT_STATUSES, Policy
from letargo.session import read_or_empty

_COLUMNS = ("_ord", "id_usuario", "ultimo_login", "id_jefatura")
_SCHEMA = (
    "_ord bigint, id_usuario bigint, dias_inactivo int, estado string, id_jefatura bigint, "
    "nombre_jefatura string, correo_jefatura string"
)


def first_rows(users: DataFrame) -> DataFrame:
    """Streaming first row per id, over all rows so far; null ids count as one id."""
    first = users.groupBy(F.col("id_usuario").alias("id")).agg(F.min_by(F.struct(*_COLUMNS), "_ord").alias("first"))
    return first.select("first.*")


def candidate_writer(dimension: DataFrame, policy: Policy, output: str):
    """The foreachBatch function of the user stream.

    Of the ids in a micro-batch, it appends first rows that are candidates or replace a
    stored row. Rows stored before are not written again, so a replay adds nothing.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        stored = read_or_empty(batch.sparkSession, output, _SCHEMA).groupBy(F.col("id_usuario").alias("stored_id")).agg(F.min("_ord").alias("stored_ord"))
        rows = with_activity(with_parsed_login(batch, policy), policy)
        rows = rows.join(stored, F.col("id_usuario").eqNullSafe(F.col("stored_id")), "left")
        dormant = F.col("estado").isin(*DORMANT_STATUSES)
        fresh = rows.where((F.col("stored_ord").isNull() & dormant) | (F.col("_ord") < F.col("stored_ord")))
        attach_manager(fresh, dimension).select(
            "_ord", "id_usuario", "dias_inactivo", "estado", "id_jefatura", "nombre_jefatura", "correo_jefatura"
        ).write.mode("append").parquet(output)

    return append


def start_dormant_stream(
    users: DataFrame, dimension: DataFrame, policy: Policy, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append dormant candidates to Parquet ``output`` as user exports arrive (exactly once)."""
    writer = first_rows(users).writeStream.outputMode("update").foreachBatch(candidate_writer(dimension, policy, output))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_candidates(spark: SparkSession, output: str) -> DataFrame:
    """Dormant candidates that a stream has stored in ``output``, without replaced rows."""
    return filter_candidates(keep_first_users(read_or_empty(spark, output, _SCHEMA)))
