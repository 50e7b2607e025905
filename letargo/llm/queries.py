"""Ready-to-run corpus jobs ``(spark, folder)`` over a folder of Parquet tables.

``folder`` holds ``documents`` (``doc_id``, ``text``, ``source``, ``lang``, ``n_chars``), ``benchmark``
(``item_id``, ``text``), ``labels`` (``doc_id``, ``quality``) and ``pages`` (``page_id``,
``url``, ``html``) as ``<name>.parquet``. Every job covers whole tables and whole
texts, and keeps its intermediate tables in a new folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letargo.llm import (
    decontamination,
    exact_dedup,
    main_text,
    merkle,
    mixing,
    ngram_join,
    prefix_tree,
    privacy,
    quality,
    quality_rules,
    repeated_text,
    token_files,
)
from letargo.llm.sketches import rows_with_ids
from letargo.session import job_folder, table

QUALITY_FROM = 0.7


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays for each text that is equal up to white space."""
    return exact_dedup.find_copies(table(spark, folder, "documents"), job_folder(spark, "exact-copies"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the words that disclose it."""
    return privacy.span_digest(privacy.find_private(table(spark, folder, "documents"), job_folder(spark, "private-spans")))


def token_checksums(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Store all documents as token ids and check what the files give back.

    ``tokenizer`` is a ``tokenizers`` JSON file; by default ``byte_bpe_50k.json`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    out = job_folder(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(table(spark, folder, "documents"), tokenizer, out)
    return token_files.token_checksums(spark, out)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document holds of the benchmark items, in windows of 13 words."""
    return decontamination.contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), job_folder(spark, "contamination")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from each document."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), job_folder(spark, "source-mix"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~quality.held_out(F.col("doc_id")))
    scored = quality.score(docs, quality.train(docs, labels.withColumnRenamed("quality", "label")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word sequences."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), job_folder(spark, "near-duplicates"), size=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that stand anywhere else."""
    left = repeated_text.remove_repeats(table(spark, folder, "documents"), job_folder(spark, "repeated-passages"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    labels = table(spark, folder, "labels").withColumnRenamed("quality", "label")
    return quality_rules.judge(table(spark, folder, "documents"), labels, job_folder(spark, "quality-rules"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document and its proof against one root over all of them."""
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaves = table(spark, folder, "documents").select("doc_id", "lang", merkle.row_digest(*row).alias("digest"))
    return merkle.manifest(leaves, "lang", ["doc_id"], job_folder(spark, "manifest"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Beginnings that conversations share, with totals below each."""
    work = job_folder(spark, "conversation-tree")
    return prefix_tree.prefix_tree(prefix_tree.turns_of(table(spark, folder, "conversations"), f"{work}/turns"), work)
