"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the one before kept, written and read again as
Parquet, and works on all of them. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letargo.llm import decontamination, mixing, ngram_join, quality, token_files
from letargo.session import job_folder, materialize, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly of low quality."""
    labels = table(spark, sf_dir, "labels").where(~quality.held_out(F.col("doc_id"))).withColumnRenamed("quality", "label")
    return quality.select_good(docs, quality.train(table(spark, sf_dir, "documents"), labels))


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``__key``, which tells rows apart whose ids are missing or shared; only full copies have the same."""
    return docs.withColumn("__key", F.xxhash64("doc_id", "text"))


def _rows(keyed: DataFrame, *columns: str) -> DataFrame:
    """Text and ``columns`` of each row, with its key for an id."""
    return keyed.select(F.col("__key").alias("doc_id"), "text", *columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed = _keyed(docs)
    groups = ngram_join.near_duplicates(_rows(keyed), job_folder(spark, "pipeline-near-duplicates"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key"))
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    keyed = _keyed(docs)
    found = decontamination.contamination(_rows(keyed), table(spark, sf_dir, "benchmark"), job_folder(spark, "pipeline-contamination"))
    return keyed.join(found.where("contaminated").select(F.col("doc_id").alias("__key")), "__key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its target number of words."""
    keyed = _keyed(docs).withColumn("__key", F.xxhash64("__key", "source"))  # copies may come from several sources
    mixed = mixing.mix_sources(_rows(keyed, "source"), job_folder(spark, "pipeline-mix"))
    copies = mixed.groupBy(F.col("doc_id").alias("__key")).agg(F.sum("copies").cast("int").alias("__copies")).where("__copies > 0")
    one_each = keyed.dropDuplicates(["__key"]).join(copies, "__key")
    return one_each.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents as token ids; returns where each one stands and its checksum."""
    out = job_folder(spark, "pipeline-tokens")
    token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), out)
    return token_files.token_checksums(spark, out)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder, docs = job_folder(spark, "pipeline"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
