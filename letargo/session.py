"""Session helpers: table loading and per-job storage folders.

Jobs that write (outbox, audit, ledgers, checkpoints) keep their files under
the shared folder the cluster names in ``spark.checkpoint.dir``. A fresh
sub-folder is taken for every job call so that two calls never see each
other's state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without one gets a fresh temporary folder; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="letargo-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one call of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root}/letargo/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, **options) -> DataFrame:
    """Write ``df`` once to Parquet at a new ``path`` and read it back.

    This fixes a stage's result (and any non-deterministic ids in it) and
    cuts the lineage; unlike ``DataFrame.checkpoint`` the plan runs once.
    ``options`` are those of the Parquet writer, such as ``compression``.
    """
    df.write.mode("errorifexists").parquet(path, **options)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet", file_col: str | None = None, **options) -> DataFrame:
    """Read ``path``; a path that does not exist yet reads as zero rows.

    ``file_col`` adds a column with the file that each row comes from.
    """
    try:
        df = spark.read.schema(schema).options(**options).format(fmt).load(path)
        return df if file_col is None else df.withColumn(file_col, F.col("_metadata.file_path"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or "") or "Path does not exist" in str(exc):
            empty = spark.createDataFrame([], schema)
            return empty if file_col is None else empty.withColumn(file_col, F.lit(None).cast("string"))
        raise
