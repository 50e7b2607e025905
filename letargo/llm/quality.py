"""Quality scores by nearest labelled neighbours in a latent-semantic space.

A document is described by the share of its characters' class pairs (letters,
digits, white space, single punctuation marks), by its words, hashed, and by how
many words repeat the one before or any earlier one. A truncated
singular value decomposition of labelled documents gives the latent space. Each
document is compared with every labelled vector by cosine, in blocks, and its
nearest neighbours vote, weighted by similarity.

At most ``SAMPLE`` labelled documents, those with the smallest hash of their id,
make up the model, so what is broadcast has a fixed size. Every document is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.llm.batches import small_batches
from letargo.llm.words import ALNUM, Slice, Words, slices, words

SAMPLE = 6000
RANK = 32
NEIGHBOURS = 10
SHARPNESS = 8.0
PART = 1 << 18  # bytes of text described at a time
_CLASSES = 32
_WORDS = 1024
WIDTH = _CLASSES * _CLASSES + _WORDS + 2
REPEATS_WEIGHT = 8.0  # of each repeat column, against thousands of others


def _class_table() -> np.ndarray:
    """Class of each byte: small and capital letters, digits, blank, line end, non-ASCII, then punctuation."""
    table = np.full(256, 6, np.int64)
    for i, group in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n\v\f")):
        table[list(group)] = i
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[marks] = 7 + np.arange(len(marks)) % (_CLASSES - 7)
    return table


_CLASS = _class_table()


class Model(NamedTuple):
    """Column weights, latent axes, and the unit vectors and labels of the labelled documents."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _repeats(found: Words) -> np.ndarray:
    """Share of words that equal the word before, and that stand earlier in the document."""
    counts = np.diff(found.bounds)
    doc = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((found.hashes, doc))
    shares = []
    for hashes, owner in ((found.hashes, doc), (found.hashes[order], doc[order])):
        again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        shares.append(np.bincount(owner[1:][again], minlength=len(counts)) / np.maximum(counts, 1))
    return np.stack(shares, axis=1).astype(np.float32)


def describe(part: Slice) -> np.ndarray:
    """One row per document: class pairs and hashed words, each scaled to unit length (square roots of shares)."""
    n = len(part.offsets) - 1
    kinds = _CLASS[part.data]
    owner = np.repeat(np.arange(n), np.diff(part.offsets))
    same = owner[1:] == owner[:-1]
    pairs = np.bincount((owner[1:] * _CLASSES**2 + kinds[:-1] * _CLASSES + kinds[1:])[same], minlength=n * _CLASSES**2)
    found = words(part, ALNUM)
    terms = np.bincount(np.repeat(np.arange(n), np.diff(found.bounds)) * _WORDS + (found.hashes % np.uint64(_WORDS)).astype(np.int64), minlength=n * _WORDS)
    blocks = [b.reshape(n, -1).astype(np.float32) for b in (pairs, terms)]
    return np.concatenate([*(np.sqrt(b / np.maximum(b.sum(1, keepdims=True), 1)) for b in blocks), _repeats(found)], axis=1)


def _project(rows: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    latent = (rows * weights) @ axes
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def fit(rows: np.ndarray, labels: np.ndarray, rank: int = RANK) -> Model:
    """Latent space of the labelled rows by subspace iteration from a fixed start."""
    weights = (1.0 / np.sqrt(rows.var(0) + 1e-4)).astype(np.float32) if len(rows) else np.ones(WIDTH, np.float32)
    weights[-2:] *= REPEATS_WEIGHT
    scaled = rows * weights
    axes = np.random.default_rng(0).standard_normal((WIDTH, rank)).astype(np.float32)
    for _ in range(8):
        axes = np.linalg.qr(scaled.T @ (scaled @ axes) + 1e-6 * axes)[0]
    return Model(weights, axes, _project(rows, weights, axes), labels.astype(np.float32))


def vote(model: Model, rows: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Similarity-weighted share of label 1 among the nearest labelled vectors."""
    if not len(model.labels):
        return np.full(len(rows), 0.5)
    cosine = _project(rows, model.weights, model.axes) @ model.vectors.T
    k = min(neighbours, cosine.shape[1])
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.exp(SHARPNESS * np.take_along_axis(cosine, near, 1).astype(np.float64))
    return (weight * model.labels[near]).sum(1) / weight.sum(1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            rows = describe(part)
            yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()), batch["label"].slice(part.first, len(rows))], names=["row", "label"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on labelled documents; ``labels`` has ``doc_id`` and ``label`` (0 or 1, null rows are ignored).

    An id labelled more than once takes its highest label.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").mapInArrow(_describe, "row binary, label int").toArrow()
    rows = np.frombuffer(b"".join(found["row"].to_pylist()), np.float32).reshape(-1, WIDTH)
    return fit(rows, found["label"].to_numpy())


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], PART):
                scores = vote(Model(*model.value), describe(part))
                others = batch.slice(part.first, len(scores)).drop_columns(["text"])
                yield pa.record_batch([*others.columns, pa.array(scores)], names=[*others.schema.names, "score"])

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row.

    Null text counts as empty and is scored like any other. Without labelled documents
    all scores are 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # executors need not know the class
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(shared), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the quarter of rows that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _select(model, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], PART):
                scores = vote(Model(*model.value), describe(part))
                yield batch.slice(part.first, len(scores)).filter(pa.array(scores >= least))

    return run


def select_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    small_batches(docs.sparkSession)
    return docs.mapInArrow(_select(docs.sparkSession.sparkContext.broadcast(tuple(model)), least), docs.schema)
