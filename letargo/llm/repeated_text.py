"""Remove every byte that a long string repeated anywhere in the corpus covers.

All strings of ``length`` bytes that start in a document are judged, by sorting suffixes in
shards that keep equal strings together:

1. Each string is filed under its smallest ``GRAM``-byte hash. Neighbours mostly share it, so
   a document falls into few runs of strings. Runs whose hash stands nowhere else
   hold no repeats and go no further.
2. The other runs, as text, are dealt out by hash. Each shard ranks its suffixes by their first
   8 bytes and doubles that length until the ranks tell strings of ``length`` bytes apart; a
   string whose rank another one shares is repeated.
3. Hashes that stand in more than ``CROWD`` places, as around a licence line, are too many for
   one shard. Their strings are counted under a 64-bit hash of all their bytes instead, in as
   many tasks as their texts need, and these counts are added up. The smallest hashes of a
   string's two halves first rule out those that reach into surroundings found nowhere else.
4. Repeated strings are joined into spans and cut out of their documents.

In shards, equal ranks mean equal bytes, and hashes only decide where strings meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.llm.sketches import in_bitmap, key_bitmap
from letargo.llm.words import _BASE, _INVERSE, Slice, _power, mix, slices
from letargo.session import materialize

GRAM = 64
SHARD_BYTES = 1 << 20
CROWD = 1000
COMMON = 1 << 20  # at most so many of the most frequent strings are looked up without a join
_SPAN = pa.schema([(n, pa.int64()) for n in ("doc_id", "text_key", "start", "end")])
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any stretch of ``data``."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _power(_BASE, len(data)), dtype=np.uint64)])


def runs(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings under one hash: hash, document, first and last start, and how often the hash stands in the run."""
    total = len(part.data)
    if total < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, *[np.int64] * 4))
    ends = _sums(part.data)
    grams = mix((ends[GRAM:] - ends[:-GRAM]) * _power(_INVERSE, total)[: total - GRAM + 1])
    key = _smallest(grams, length - GRAM + 1)
    start = np.arange(len(key))
    doc = np.searchsorted(part.offsets, start, "right") - 1
    whole = start + length <= part.offsets[doc + 1]
    key, start, doc = key[whole], start[whole], doc[whole]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key)) - 1
    if not len(first):
        return key, doc, start, start, start
    span = last - first + length - GRAM + 1
    at = np.cumsum(span) - span
    inside = np.repeat(start[first] - at, span) + np.arange(span.sum())
    times = np.add.reduceat((grams[inside] == np.repeat(key[first], span)).astype(np.int64), at)
    return key[first], doc[first], start[first], start[last], times


def _keys(length: int) -> Callable:
    """How often each hash stands for a run, within the texts of one slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                key, _, _, _, times = runs(part, length)
                found, at = np.unique(key, return_inverse=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.bincount(at, times, len(found)).astype(np.int64))], names=["key", "n"])

    return run


def _excerpts(length: int, wanted, others=None) -> Callable:
    """Text of the runs whose hash is in ``wanted`` and not in ``others``, with its place in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                key, doc, first, last, _ = runs(part, length)
                kept = in_bitmap(key, wanted.value)
                kept = kept if others is None else np.setdiff1d(kept, in_bitmap(key, others.value))
                raw, row = part.data.tobytes(), pa.array(part.first + doc[kept])
                texts = [raw[a : b + length] for a, b in zip(first[kept].tolist(), last[kept].tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array(key[kept].view(np.int64)), batch["doc_id"].take(row), batch["text_key"].take(row), pa.array(first[kept] - part.offsets[doc[kept]]), pa.array(texts, pa.binary())],
                    names=["key", "doc_id", "text_key", "at", "excerpt"],
                )

    return run


def _strings(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, hash of all bytes, and hash of the halves of every string in a slice."""
    total, per_string = len(part.data), length - GRAM + 1
    n = np.maximum(np.diff(part.offsets) - length + 1, 0)
    start = np.repeat(part.offsets[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
    if not len(start):
        return start, start, start, start
    ends, inverse, half = _sums(part.data), _power(_INVERSE, total), (per_string + 1) // 2
    low = _smallest(mix((ends[GRAM:] - ends[:-GRAM]) * inverse[: total - GRAM + 1]), half)
    halves = mix(low[start] * np.uint64(3) + low[start + per_string - half])
    return np.repeat(np.arange(len(n)), n), start, mix((ends[start + length] - ends[start]) * inverse[start]).view(np.int64), halves.view(np.int64)


def _half_counts(length: int) -> Callable:
    """For each hash of halves, how often its most frequent string stands in one slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["excerpt"]):
                _, _, string, halves = _strings(part, length)
                _, first, n = np.unique(string, return_index=True, return_counts=True)
                found, at = np.unique(halves[first], return_inverse=True)
                most = np.zeros(len(found), np.int64)
                np.maximum.at(most, at, n)
                yield pa.record_batch([pa.array(found, pa.int64()), pa.array(most)], names=["halves", "n"])

    return run


def _string_counts(length: int, shared) -> Callable:
    """How often each string whose halves may stand elsewhere stands in one slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["excerpt"]):
                _, _, string, halves = _strings(part, length)
                found, n = np.unique(string[in_bitmap(halves, shared.value)], return_counts=True)
                yield pa.record_batch([pa.array(found, pa.int64()), pa.array(n, pa.int64())], names=["string", "n"])

    return run


def _crowded_spans(length: int, common, repeated) -> Callable:
    """Spans of common strings, and with their hash those of strings that may be repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["excerpt"]):
                doc, start, string, _ = _strings(part, length)
                sure = np.isin(string, common.value)
                maybe = np.setdiff1d(in_bitmap(string, repeated.value), np.flatnonzero(sure))
                own, at = doc[sure], start[sure]
                new = np.ones(len(at), bool)
                new[1:] = (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at))[: len(first)] - 1
                docs = np.concatenate([own[first], doc[maybe]])
                starts, ends = np.concatenate([at[first], start[maybe]]), np.concatenate([at[last], start[maybe]]) + length
                strings = pa.array(np.concatenate([np.zeros(len(first), np.int64), string[maybe]]), mask=np.arange(len(docs)) < len(first))
                row, offset = pa.array(part.first + docs), part.offsets[docs] - batch["at"].to_numpy()[part.first + docs]
                yield pa.record_batch(
                    [batch["doc_id"].take(row), batch["text_key"].take(row), pa.array(starts - offset), pa.array(ends - offset), strings],
                    names=["doc_id", "text_key", "start", "end", "string"],
                )

    return run


def crowded_repeats(excerpts: DataFrame, folder: str, length: int) -> DataFrame:
    """Spans of the repeated strings in excerpts that are filed under crowded hashes."""
    broadcast = excerpts.sparkSession.sparkContext.broadcast
    halves = excerpts.mapInArrow(_half_counts(length), "halves long, n long").groupBy("halves").agg(F.sum("n").alias("n")).where("n > 1")
    shared = broadcast(key_bitmap(halves, "halves"))
    # Equal strings are filed under one hash. Side by side, they are counted by few tasks, however many hold the texts.
    gathered = excerpts.repartitionByRange("key", "doc_id").sortWithinPartitions("key")
    counts = gathered.mapInArrow(_string_counts(length, shared), "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))
    repeated = materialize(counts.where("n > 1"), f"{folder}/strings")
    places = repeated.agg(F.sum("n")).first()[0] or 0
    common = repeated.where(F.col("n") > places // COMMON).select("string").toArrow()["string"].to_numpy()
    task = _crowded_spans(length, broadcast(np.sort(common)), broadcast(key_bitmap(repeated, "string")))
    found = materialize(excerpts.mapInArrow(task, "doc_id long, text_key long, start long, end long, string long"), f"{folder}/crowded")
    others = found.where(F.col("string").isNotNull()).join(repeated, "string", "left_semi")
    return found.where(F.col("string").isNull()).drop("string").unionByName(others.drop("string"))


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and position of every string of ``length`` bytes that starts in two places."""
    sizes = np.array([len(t) for t in texts], np.int64)
    raw = np.frombuffer(b"".join(texts) + bytes(8), np.uint8).astype(np.uint64)
    total, width = len(raw) - 8, 8
    rank = np.zeros(total, np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | raw[i : i + total]
    rank = np.unique(rank, return_inverse=True)[1]
    while 2 * width <= length:
        rank = np.unique(rank * total + np.append(rank[width:], np.zeros(min(width, total), np.int64)), return_inverse=True)[1]
        width *= 2
    strings = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), strings)
    position = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = position + np.repeat(np.cumsum(sizes) - sizes, strings)
    _, at, times = np.unique(rank[start] * total + rank[start + length - width], return_inverse=True, return_counts=True)
    repeated = times[at] > 1
    return text[repeated], position[repeated]


def _shard_spans(length: int) -> Callable:
    """Judge sorted excerpts in shards that end between two hashes."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        different: dict[bytes, int] = {}
        which = [different.setdefault(r[4], len(different)) for r in rows]
        text, position = repeated_starts(list(different), length)
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (position[1:] != position[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(text))[: len(first)] - 1
        found: list[list[tuple[int, int]]] = [[] for _ in different]
        for i, start, end in zip(text[first].tolist(), position[first].tolist(), (position[last] + length).tolist(), strict=True):
            found[i].append((start, end))
        for i in np.flatnonzero(np.bincount(which) > 1).tolist():
            found[i] = [(0, -1)]  # an excerpt with a copy is repeated as a whole
        out = [(r[1], r[2], r[3] + s, r[3] + (e if e >= 0 else len(r[4]))) for r, i in zip(rows, which, strict=True) for s, e in found[i]]
        return pa.RecordBatch.from_pylist([dict(zip(_SPAN.names, o, strict=True)) for o in out], schema=_SPAN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield spans(rows)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, kept = [], [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            raw, parts, at, n = (text or "").encode(), [], 0, 0
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if s["start"] > at or not n:
                    parts.append(raw[at : s["start"]])
                    n += 1
                at = max(at, s["end"])
            parts.append(raw[at:])
            sizes.append(len(raw))
            kept.append(b"".join(parts))
            removed.append(len(raw) - len(kept[-1]))
            counts.append(n)
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, folder: str, length: int = 400) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``) without the bytes of repeated strings.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (UTF-8 bytes, which
    may end within a character). Texts are judged as given, so all copies of a
    string go. Null text is empty; texts shorter than ``length`` stay whole; repeated rows
    are copies of each other; other columns are ignored; an empty table gives no rows.
    ``length`` must be at least ``GRAM``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    keys = docs.select("text").mapInArrow(_keys(length), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    keys = materialize(keys, f"{folder}/keys")
    crowd = key_bitmap(keys.where(F.col("n") > CROWD), "key")
    shared, crowded = (docs.sparkSession.sparkContext.broadcast(bits) for bits in (key_bitmap(keys, "key"), crowd))
    schema = "key long, doc_id long, text_key long, at long, excerpt binary"
    excerpts = docs.mapInArrow(_excerpts(length, shared, crowded), schema)
    found = materialize(excerpts.repartition("key").sortWithinPartitions("key").mapInArrow(_shard_spans(length), "doc_id long, text_key long, start long, end long"), f"{folder}/spans")
    if crowd.any():
        crowds = materialize(docs.mapInArrow(_excerpts(length, crowded), schema), f"{folder}/crowds")
        found = found.unionByName(crowded_repeats(crowds, folder, length))
    spans = found.groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
