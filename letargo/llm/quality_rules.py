"""Quality rules: fixed limits, then an isolation forest over each document's rule statistics.

Statistics are counted over whole texts. Two fixed limits reject what is too short or
mostly repeats itself. The rest is judged by an isolation forest: trees of random splits
over a sample of the statistics, in which unusual documents end up alone after few
splits. How unusual is too much comes from labelled rows.

Each tree is grown over ``TREE_ROWS`` rows, as isolation needs few; they are drawn from the
``SAMPLE`` labelled documents with the smallest hash of their id. Every labelled document
counts for the threshold, and every document is counted and judged.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
TREES = 200
TREE_ROWS = 256
DEPTH = 10
BINS = 4096  # of strangeness, to add up labels below a score in parallel
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("n_lines", "n_capitals", "n_marks", "n_digits", "n_echoes")
_SPACE = b" \t\n\v\f\r"
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first


def _without(text: bytes, drop: bytes) -> int:
    return len(text.translate(None, drop))


def repeats(words: list[bytes]) -> tuple[int, int]:
    """Words inside 3-word windows that occur twice or more, and words equal to the one before."""
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    echoes = int((code[1:] == code[:-1]).sum())
    if len(words) < 4:
        return 0, echoes
    pairs = np.unique(code[:-1] * len(ids) + code[1:], return_inverse=True)[1]
    _, window, found = np.unique(pairs[:-1] * len(ids) + code[2:], return_inverse=True, return_counts=True)
    again = found[window] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : len(words) - 2 + i] |= again
    return int(inside.sum()), echoes


def statistics(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` and the further counts of one text, in order."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated, echoes = repeats(words)
    size = len(raw)
    return (
        len(words),
        _without(raw, _FOLLOWING + _SPACE),
        size - _without(raw, b"#*$%&|<>"),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        size - _without(raw, string.ascii_uppercase.encode()),
        size - _without(raw, string.punctuation.encode()),
        size - _without(raw, string.digits.encode()),
        echoes,
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([statistics(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(COUNTS + _MORE))
        yield pa.record_batch([batch["doc_id"], *(pa.array(c) for c in rows.T)], names=["doc_id", *COUNTS, *_MORE])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every document (``doc_id``, ``text``); null texts have none, other columns are ignored."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_count, ", ".join(f"{c} long" for c in ("doc_id", *COUNTS, *_MORE)))


def breaks_limits() -> Column:
    """Whether a row of statistics is too short or repeats itself too much."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _shares(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """What the forest looks at: rates that don't depend on a text's length."""
    c = {name: np.asarray(batch[name], np.float64) for name in COUNTS + _MORE}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            c["n_echoes"] / words,
            c["n_capitals"] / chars,
            c["n_marks"] / words,
            c["n_digits"] / chars,
        ],
        axis=1,
    )


class Forest(NamedTuple):
    """Complete binary trees, level by level: column and value of each split, and the path length of each leaf."""

    column: np.ndarray
    value: np.ndarray
    length: np.ndarray


def _more_splits(n: np.ndarray | float) -> np.ndarray:
    """Expected splits that would still tell ``n`` rows of a leaf apart."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n < 2, 0.0, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n)


def grow(points: np.ndarray, seed: int = 7) -> Forest:
    """Grow ``TREES`` trees, each over ``TREE_ROWS`` random rows of ``points``."""
    random = np.random.default_rng(seed)
    inner = (1 << DEPTH) - 1
    column, value, length = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    for t in range(TREES):
        rows = {0: points[random.choice(len(points), min(TREE_ROWS, len(points)), replace=False)]}
        ends: dict[int, float] = {0: 0.0}
        for node in range(inner):
            own, depth = rows.pop(node, points[:0]), (node + 1).bit_length() - 1
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
            splits = np.flatnonzero(high > low)
            left = np.ones(len(own), bool)
            if len(splits):
                k = random.choice(splits)
                column[t, node], value[t, node] = k, random.uniform(low[k], high[k])
                left = own[:, k] <= value[t, node]
            for child, part in ((2 * node + 1, own[left]), (2 * node + 2, own[~left])):
                rows[child] = part
                ends[child] = depth + 1 + float(_more_splits(len(part))) if len(splits) else ends[node]
        length[t] = [ends[inner + i] for i in range(inner + 1)]
    return Forest(column, value, length)


def strangeness(points: np.ndarray, forest: Forest) -> np.ndarray:
    """Anomaly of each row, 0 to 1: the shorter its mean path, the higher."""
    total = np.zeros(len(points))
    rows = np.arange(len(points))
    for column, value, length in zip(*forest, strict=True):
        node = np.zeros(len(points), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (points[rows, column[node]] > value[node])
        total += length[node - len(column)]
    return np.exp2(-total / len(forest.column) / max(float(_more_splits(TREE_ROWS)), 1))


def threshold(labelled: DataFrame) -> float | None:
    """The limit that best separates bad rows from good ones: highest share of good ones up to it less bad ones.

    ``labelled`` has ``strangeness`` and ``label`` (1 for good) of every row that counts. Without
    bad rows the limit is infinite, without good ones minus infinity, without any row None.
    """
    good = F.col("label") == 1
    scores = labelled.groupBy("strangeness").agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
    scores = scores.withColumn("bin", F.floor(F.col("strangeness") * BINS))
    n_good, n_bad = scores.agg(F.sum("good"), F.sum("bad")).first()
    if not n_good or not n_bad:
        return None if n_good is None else float("inf") if n_good else float("-inf")
    lower = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)  # one row per bin
    sums = scores.groupBy("bin").agg(F.sum("good").alias("g"), F.sum("bad").alias("b"))
    before = sums.select("bin", *(F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_before") for c in ("g", "b")))
    inside = Window.partitionBy("bin").orderBy("strangeness")
    gain = (F.col("g_before") + F.sum("good").over(inside)) / n_good - (F.col("b_before") + F.sum("bad").over(inside)) / n_bad
    ranked = scores.join(F.broadcast(before), "bin").select("strangeness", gain.alias("gain"))
    best = ranked.agg(F.max_by("strangeness", F.struct("gain", -F.col("strangeness")))).first()[0]
    above = scores.where(F.col("strangeness") > best).agg(F.min("strangeness")).first()[0]
    return best if above is None else (best + above) / 2


def _known(labels: DataFrame) -> DataFrame:
    """One label for each labelled document; null labels are ignored."""
    return labels.where("label is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("label").alias("label"))


def fit(counted: DataFrame, labels: DataFrame) -> Forest | None:
    """A forest from labelled rows (``doc_id``, ``label``) within the fixed limits.

    ``counted`` are rule statistics. Without any usable row there is nothing to learn from,
    and the result is None.
    """
    rows = counted.where(~breaks_limits()).join(_known(labels), "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS, *_MORE).limit(SAMPLE).toArrow()
    return grow(_shares(rows)) if len(rows) else None


def _score(forest: Forest | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    trees = tuple(forest) if forest else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = strangeness(_shares(batch), Forest(*trees)) if trees else np.zeros(len(batch))
            names = ["doc_id", *COUNTS, "strangeness"]
            yield pa.record_batch([*(batch[c] for c in names[:-1]), pa.array(score)], names=names)

    return run


def judge(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Which documents the rules keep.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad).
    Returns doc_id, the counts in ``COUNTS``, base_failed (a fixed limit is broken),
    strangeness (0 to 1) and kept. Each row is judged by its own text, so repeated rows
    and missing ids do no harm; null and empty texts fail. With no usable label only the
    fixed limits count. An empty table gives no rows.
    """
    rule_statistics(docs).write.parquet(f"{folder}/statistics")
    counted = docs.sparkSession.read.parquet(f"{folder}/statistics")
    scored = counted.mapInArrow(_score(fit(counted, labels)), ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)) + ", strangeness double")
    scored.write.parquet(f"{folder}/scores")
    judged = docs.sparkSession.read.parquet(f"{folder}/scores").withColumn("base_failed", breaks_limits())
    limit = threshold(judged.where(~F.col("base_failed")).join(_known(labels), "doc_id"))
    usual = F.lit(True) if limit is None else F.col("strangeness") <= F.lit(limit)
    return judged.withColumn("kept", ~F.col("base_failed") & usual)
