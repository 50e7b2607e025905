"""Find test items in training documents through a positional inverted index.

The index is split by documents: each segment covers about a megabyte of text
and lists, for every term, the positions at which it stands. Test items are cut
into windows of ``size`` words. A window is looked up from its rarest term in
the corpus: that term's positions, shifted by its offset, are the candidate
starts, and each further term's shifted list thins them out. ``slack`` lets every
word stand up to so many places from where the exact phrase has it.

The index holds only terms that the test items use, as no other term can take
part in a match; where those are more than ``VOCABULARY``, it holds all. Test items
are searched in blocks of about ``BLOCK_BYTES`` bytes, so no task holds more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.llm.words import ALNUM, Slice, shingles, slices, words
from letargo.session import materialize

VOCABULARY = 4_000_000
BLOCK_BYTES = 2 << 20
_SEGMENT = "segment string, doc_ids array<long>, bounds binary, terms binary, counts binary, positions binary"


class Windows(NamedTuple):
    """Windows of a block of test items; row w of ``terms`` holds numbers into ``vocabulary``, -1 past its end."""

    vocabulary: np.ndarray
    terms: np.ndarray
    owners: np.ndarray
    items: list[str]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            yield pa.record_batch([pa.array(np.unique(words(part, ALNUM).hashes).view(np.int64))], names=["term"])


def _index(vocabulary: np.ndarray | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch["text"]):
                hashes, bounds = words(part, ALNUM)
                kept = np.arange(len(hashes))
                if vocabulary is not None:
                    at = np.searchsorted(vocabulary, hashes)
                    kept = np.flatnonzero(np.append(vocabulary, 0)[at] == hashes) if len(vocabulary) else kept[:0]
                order = kept[np.argsort(hashes[kept], kind="stable")]
                terms, counts = np.unique(hashes[order], return_counts=True)
                ids = batch["doc_id"].slice(part.first, len(bounds) - 1)
                values = [bounds.astype(np.int64), terms, counts.astype(np.int64), order.astype(np.uint32)]
                yield pa.record_batch(
                    [pa.array([f"{task}-{n}"]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), *(pa.array([v.tobytes()]) for v in values)],
                    names=["segment", "doc_ids", "bounds", "terms", "counts", "positions"],
                )
                n += 1

    return run


def build_index(docs: DataFrame, folder: str, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Store the positional index of ``docs`` (``doc_id``, ``text``) under ``folder``; null text has no words."""
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialize(columns.mapInArrow(_index(vocabulary), _SEGMENT), folder)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in the index, summed per batch of segments."""
    for batch in batches:
        terms = np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int64)
        found, at = np.unique(terms, return_inverse=True)
        n = np.bincount(at, np.frombuffer(b"".join(batch["counts"].to_pylist()), np.int64), len(found))
        yield pa.record_batch([pa.array(found), pa.array(n.astype(np.int64))], names=["term", "n"])


def cut_windows(items: list[str], texts: pa.Array, size: int) -> Windows:
    """All different windows of ``size`` words; an item of fewer words, but not none, is one window."""
    rows, owners, hashes = [], [], []
    for part in slices(texts):
        found = words(part, ALNUM)
        runs = shingles(found, size).bounds
        n = np.diff(runs)
        start = np.repeat(found.bounds[:-1] - runs[:-1], n) + np.arange(runs[-1])
        at = start[:, None] + np.arange(size)
        inside = at < np.repeat(found.bounds[1:], n)[:, None]
        hashes.append(np.where(inside, np.append(found.hashes, np.zeros(1, np.uint64))[np.minimum(at, len(found.hashes))], np.uint64(0)))
        rows.append(inside)
        owners.append(part.first + np.repeat(np.arange(len(n)), n))
    if not rows:
        return Windows(np.zeros(0, np.uint64), np.zeros((0, size), np.int32), np.zeros(0, np.int64), items)
    inside, grams = np.concatenate(rows), np.concatenate(hashes)
    vocabulary = np.unique(grams[inside])
    terms = np.where(inside, np.searchsorted(vocabulary, grams), -1).astype(np.int32)
    return Windows(vocabulary, terms, np.concatenate(owners), items)


def _search(windows: Windows, frequency: np.ndarray, slack: int) -> Callable:
    """Look every window up in each segment, rarest term first."""
    order = np.argsort(np.where(windows.terms < 0, np.inf, np.append(frequency, 0)[windows.terms]), axis=1, kind="stable")
    terms, lengths = np.take_along_axis(windows.terms, order, 1), (windows.terms >= 0).sum(1)
    owners, items, vocabulary = windows.owners, np.array(windows.items, object), windows.vocabulary

    def find(bounds: np.ndarray, own: np.ndarray, counts: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and their start positions in one segment; ``own`` are its terms' numbers, ascending."""
        total = int(bounds[-1]) + 1
        keys = np.repeat(own, counts) * total + positions
        first, last = (np.searchsorted(own, terms[:, 0], side) for side in ("left", "right"))
        ends = np.concatenate([[0], np.cumsum(counts)])
        n = ends[last] - ends[first]
        window = np.repeat(np.arange(len(terms)), n)
        start = positions[np.repeat(ends[first] - (np.cumsum(n) - n), n) + np.arange(n.sum())].astype(np.int64) - order[window, 0]
        doc = np.searchsorted(bounds, start + order[window, 0], "right") - 1
        fits = (start >= bounds[doc] - slack) & (start + lengths[window] <= bounds[doc + 1] + slack)
        window, start, doc = window[fits], start[fits], doc[fits]
        for rank in range(1, terms.shape[1]):
            term, at = terms[window, rank].astype(np.int64), start + order[window, rank]
            low = term * total + np.maximum(at - slack, bounds[doc])
            high = term * total + np.minimum(at + slack, bounds[doc + 1] - 1)
            met = (np.append(keys, np.iinfo(np.int64).max)[np.searchsorted(keys, low)] <= high) | (term < 0)
            window, start, doc = window[met], start[met], doc[met]
        return window, start

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds, counts = (np.frombuffer(row[k], np.int64) for k in ("bounds", "counts"))
                held, positions = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["positions"], np.uint32)
                known = np.append(vocabulary, 0)[np.searchsorted(vocabulary, held)] == held if len(vocabulary) else np.zeros(len(held), bool)
                window, start = find(bounds, np.searchsorted(vocabulary, held[known]), counts[known], positions[np.repeat(known, counts)])
                doc = np.searchsorted(bounds, np.maximum(start, 0), "right") - 1
                step = np.zeros(int(bounds[-1]) + 1, np.int64)
                np.add.at(step, np.maximum(start, bounds[doc]), 1)
                np.add.at(step, np.minimum(start + lengths[window], bounds[doc + 1]), -1)
                hit = np.flatnonzero(np.cumsum(step)[:-1])
                at = np.searchsorted(hit, bounds)
                pairs = np.unique(doc * len(items) + owners[window]) if len(items) else np.zeros(0, np.int64)
                owner_at = np.searchsorted(pairs, np.arange(len(bounds)) * len(items))
                docs = range(len(bounds) - 1)
                yield pa.record_batch(
                    [
                        pa.array([row["segment"]] * len(docs), pa.string()), pa.array(docs, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(bounds)),
                        pa.array([(hit[at[i] : at[i + 1]] - bounds[i]).tolist() for i in docs], pa.list_(pa.int32())),
                        pa.array([items[pairs[owner_at[i] : owner_at[i + 1]] % max(1, len(items))].tolist() for i in docs], pa.list_(pa.string())),
                    ],
                    names=["segment", "nth", "doc_id", "n_words", "hits", "items"],
                )

    return run


def find_items(docs: DataFrame, items: DataFrame, folder: str, size: int = 13, slack: int = 0) -> DataFrame:
    """Words of each document that stand in an occurrence of a test window.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Returns one row per document row: doc_id, n_words,
    hits (word positions, ascending), items (ids as text, sorted). Texts without
    words match nothing, items without words are never found, and repeated items
    count once per id. Items without an id are named by the empty string. An empty
    table on either side gives no hits.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    terms = materialize(items.select("text").mapInArrow(_terms, "term long").distinct(), f"{folder}/terms")
    vocabulary = np.sort(terms.toPandas()["term"].to_numpy(np.int64).view(np.uint64)) if terms.count() <= VOCABULARY else None
    index = build_index(docs, f"{folder}/index", vocabulary)
    counts = materialize(
        index.select("terms", "counts").mapInArrow(_document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")), f"{folder}/counts"
    )
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toArrow()
        windows = cut_windows(own["item_id"].to_pylist(), own["text"].combine_chunks(), size)
        wanted = docs.sparkSession.createDataFrame([(t,) for t in windows.vocabulary.view(np.int64).tolist()], "term long")
        known = counts.join(wanted, "term", "left_semi").toPandas()
        frequency = np.zeros(len(windows.vocabulary))
        frequency[np.searchsorted(windows.vocabulary, known["term"].to_numpy(np.int64).view(np.uint64))] = known["n"]
        hits = index.mapInArrow(_search(windows, frequency, slack), "segment string, nth int, doc_id long, n_words long, hits array<int>, items array<string>")
        found = hits if found is None else found.unionAll(hits)
    if n_blocks > 1:
        joined = {c: F.array_distinct(F.flatten(F.collect_list(c))) for c in ("hits", "items")}
        found = found.groupBy("segment", "nth").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *(v.alias(c) for c, v in joined.items()))
    return found.select("doc_id", "n_words", F.sort_array("hits").alias("hits"), F.sort_array(F.array_distinct("items")).alias("items"))


def contamination(docs: DataFrame, items: DataFrame, folder: str, share: int = 20) -> DataFrame:
    """Documents with what they hold of the test items; contaminated from a ``share``-th of their words on."""
    found = find_items(docs, items, folder).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
    )
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))
