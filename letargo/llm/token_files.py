"""Token-id files: tokenize texts, store the ids Huffman-coded in id order, read them back.

Three passes: tokenize (ids staged as plain integers), count ids over the
whole corpus, then code and store. A stored dataset has two Parquet tables:

``codebook``  ``id``, ``length``: the canonical code, told by its lengths.
``tokens``    one row per document in ascending id order over parts 0, 1, ...:
              ``part``, ``doc_id``, ``start`` (tokens before it in its part),
              ``n_tokens``, ``bits`` and ``marks`` (bit offset of every 128th token).
``parts``     ``part``, ``offset``: tokens in all earlier parts.

Only the codebook (bounded by the vocabulary) and one number per part pass
through the driver.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letargo.llm import huffman
from letargo.llm.batches import small_batches

STORE_BYTES = 1 << 24  # of known words and their ids
JOINED_WORDS = 256
SPACES = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"  # every white-space character of Unicode
TEXT_BYTES = 1 << 21  # encoded at a time
PART_TOKENS = 8_000_000
GROUP_TOKENS = 1 << 20


class Encoder:
    """Encodes texts with a tokenizer, keeping the ids of words already seen.

    A byte-level tokenizer never joins a word to the one before it when a
    single space parts them, so words are encoded once and looked up after.
    New words are encoded many at a time, joined by spaces; the ids of each
    begin at a token that starts with a space. Texts with a space between two
    other white-space characters or with a special token's string, and all
    texts of other kinds of tokenizer, are encoded whole.

    Known words stand in one Arrow array and their ids in one flat array, so a
    word costs some 25 bytes. Beyond ``STORE_BYTES`` all are forgotten.
    """

    def __init__(self, definition: str, kind: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.kind = Tokenizer.from_str(definition), kind
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) == (
            "ByteLevel", False, True,
        ) and not parts.get("normalizer")
        self.specials = [t["content"] for t in parts.get("added_tokens", [])]
        self.heads = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.heads[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("\u0120")]] = True  # how these vocabularies write a space
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.counts = pa.array([], pa.string()), np.zeros(0, self.kind), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Store the ids of words, each with a space before it; returns the order in which they are stored."""
        spaced = pc.or_(pc.equal(new, ""), pc.match_substring_regex(new, SPACES)).to_numpy(zero_copy_only=False)
        words, plain = new.to_pylist(), np.flatnonzero(~spaced)
        groups = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        order, ids, counts, alone = [], [self.ids], [self.counts], [np.flatnonzero(spaced)]
        for group, found in zip(groups, self._encode([" " + " ".join([words[i] for i in g]) for g in groups]), strict=True):
            starts = np.flatnonzero(self.heads[found])
            if len(starts) == len(group):
                order.append(group)
                ids.append(found)
                counts.append(np.diff(starts, append=len(found)))
            else:
                alone.append(group)
        order.append(np.concatenate(alone))
        found = self._encode([" " + words[i] for i in order[-1]])
        self.ids = np.concatenate([*ids, *found])
        self.counts = np.concatenate([*counts, np.array([len(x) for x in found], np.int64)])
        order = np.concatenate(order)
        self.words = pa.concat_arrays([self.words, new.take(pa.array(order))])
        return order

    def _positions(self, words: pa.Array) -> np.ndarray:
        """Where each word stands in the store, once all are in it."""
        if self.words.nbytes + self.ids.nbytes + self.counts.nbytes > STORE_BYTES:
            self._forget()
        known = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing, n = np.flatnonzero(known < 0), len(self.words)
        known[missing[self._learn(words.take(pa.array(missing)))]] = np.arange(n, n + len(missing))
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row; those of text i stand at ``bounds[i]:bounds[i + 1]``."""
        whole = pc.match_substring_regex(texts, f"  |{SPACES} {SPACES}") if self.by_word else pa.array(np.ones(len(texts), bool))
        for special in self.specials:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        borders, pieces = cut.offsets.to_numpy(), cut.values
        first = np.zeros(len(pieces), bool)
        first[borders[:-1]] = True
        begun = self._encode(pc.if_else(whole, texts, pieces.filter(pa.array(first))).to_pylist())
        others = pieces.filter(pa.array(~first)).dictionary_encode()
        known = self._positions(others.dictionary)

        at = np.empty(len(pieces), np.int64)
        at[~first] = known[others.indices.to_numpy()]
        at[first] = len(self.words) + np.arange(len(texts))
        ids = np.concatenate([self.ids, *begun])
        counts = np.concatenate([self.counts, np.array([len(x) for x in begun], np.int64)])
        starts = (np.cumsum(counts) - counts)[at]
        ends = np.concatenate([[0], np.cumsum(counts[at])])
        return ids[np.repeat(starts - ends[:-1], counts[at]) + np.arange(ends[-1])], ends[borders]


def _tokenize(definition: str, end_id: int, kind: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already, and each thread keeps memory of its own
        encoder, width = Encoder(definition, kind), np.dtype(kind).itemsize
        for batch in batches:
            for part in _groups(batch, "text", TEXT_BYTES):
                ids, bounds = encoder.encode(pc.fill_null(part["text"], ""))
                ended = np.insert(ids, bounds[1:], end_id)
                yield pa.record_batch([part["doc_id"], _pieces(ended.tobytes(), bounds + np.arange(len(bounds)), width)], names=["doc_id", "ids"])

    return run


def _count(kind: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), kind)
            own = np.bincount(ids, minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return run


def _groups(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose values add up to about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def _pieces(data: bytes, borders: np.ndarray, size: int) -> pa.Array:
    b = (borders * size).tolist()
    return pa.array([data[x:y] for x, y in zip(b, b[1:], strict=False)], pa.binary())


def _code(lengths: np.ndarray, borders: list[int], kind: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, width = huffman.canonical(lengths), np.dtype(kind).itemsize
        for whole in batches:
            for batch in _groups(whole, "ids", GROUP_TOKENS * width):
                ids = batch["ids"].to_pylist()
                counts = np.array([len(x) // width for x in ids], np.int64)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                bits, at, marks, marks_at = huffman.encode(np.frombuffer(b"".join(ids), kind), bounds, code)
                keys = pc.fill_null(batch["doc_id"], 0).to_numpy(zero_copy_only=False)  # null or not, ids stay whole numbers
                missing = pc.is_null(batch["doc_id"]).to_numpy(zero_copy_only=False)
                part = np.where(missing, len(borders), np.searchsorted(np.array(borders, np.int64), keys, "left"))
                yield pa.record_batch(
                    [pa.array(part.astype(np.int32)), batch["doc_id"], pa.array(counts), _pieces(bits.tobytes(), at, 4), _pieces(marks.tobytes(), marks_at, 4)],
                    names=["part", "doc_id", "n_tokens", "bits", "marks"],
                )

    return run


def _add_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens before each row of the sorted partition."""
    before = 0
    for batch in batches:
        counts = batch["n_tokens"].to_numpy()
        ends = before + np.cumsum(counts)
        yield pa.record_batch([*batch.columns, pa.array(ends - counts)], names=[*batch.schema.names, "start"])
        before = int(ends[-1]) if len(ends) else before


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and store the ids under ``folder``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the driver. Null
    text counts as empty; every document ends with ``end_id``. Rows without
    an id come last; repeated ids stay separate rows, ordered by their ids'
    code. An empty table stores no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    small_batches(spark)
    from tokenizers import Tokenizer

    kind = "H" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "I"
    staged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tokenize(definition, end_id, kind), "doc_id long, ids binary")
    staged.write.option("compression", "zstd").parquet(f"{folder}/staged")
    ids = spark.read.parquet(f"{folder}/staged")

    counts = ids.select("ids").mapInArrow(_count(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(int(counts["id"].max() if len(counts) else end_id) + 1, np.int64)
    totals[counts["id"]] = counts["n"]
    lengths = huffman.code_lengths(totals)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, length int").coalesce(1).write.parquet(f"{folder}/codebook")

    n_parts = max(1, round(int(totals.sum()) / PART_TOKENS))
    borders = sorted({min(int(x), (1 << 63) - 1) for x in ids.approxQuantile("doc_id", [i / n_parts for i in range(1, n_parts)], 0.1 / n_parts)}) if n_parts > 1 else []
    (
        ids.mapInArrow(_code(lengths, borders, kind), "part int, doc_id long, n_tokens long, bits binary, marks binary")
        .repartitionById(len(borders) + 1, "part")
        .sortWithinPartitions("part", F.col("doc_id").asc_nulls_last(), "n_tokens", "bits")
        .mapInArrow(_add_starts, "part int, doc_id long, n_tokens long, bits binary, marks binary, start long")
        .write.option("compression", "none")
        .parquet(f"{folder}/tokens")
    )
    sizes = spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toPandas()
    offsets = (sizes["n"].cumsum() - sizes["n"]).tolist()
    spark.createDataFrame(list(zip(sizes["part"].tolist(), offsets, strict=True)), "part int, offset long").coalesce(1).write.parquet(f"{folder}/parts")


def _decode(lengths: np.ndarray, finish: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(huffman.canonical(lengths))
        for whole in batches:
            for batch in _groups(whole, "bits", GROUP_TOKENS):
                bits, marks = batch["bits"].to_pylist(), batch["marks"].to_pylist()
                counts = batch["n_tokens"].to_numpy()
                n_marks = np.array([len(m) // 4 for m in marks], np.int64)
                base = np.cumsum([0, *(len(b) for b in bits)])[:-1] * 8
                starts = np.frombuffer(b"".join(marks), "<u4").astype(np.int64) + np.repeat(base, n_marks)
                sizes = np.full(len(starts), huffman.STRIDE, np.int64)
                last = np.cumsum(n_marks) - 1
                sizes[last[n_marks > 0]] = (counts - (n_marks - 1) * huffman.STRIDE)[n_marks > 0]
                ids = huffman.decode(b"".join(bits), starts, sizes, table).astype("<u4").tobytes()
                ends = np.cumsum(counts) * 4
                values = [finish(ids[e - 4 * n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.record_batch([batch["doc_id"], batch["part"], batch["start"], batch["n_tokens"], pa.array(values)], names=["doc_id", "part", "start", "n_tokens", "value"])

    return run


def _read(spark: SparkSession, folder: str, finish: Callable, kind: str) -> DataFrame:
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max() if len(book) else 0) + 1, np.uint8)
    lengths[book["id"]] = book["length"]
    schema = f"doc_id long, part int, start long, n_tokens long, value {kind}"
    rows = spark.read.parquet(f"{folder}/tokens").mapInArrow(_decode(lengths, finish), schema)
    parts = spark.read.parquet(f"{folder}/parts")
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents: doc_id, start, n_tokens and ``ids`` as little-endian unsigned 32-bit integers."""
    return _read(spark, folder, bytes, "binary").withColumnRenamed("value", "ids")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents with the crc32 of their decoded ids: doc_id, start, n_tokens, ids_crc32."""
    return _read(spark, folder, zlib.crc32, "long").withColumnRenamed("value", "ids_crc32")
