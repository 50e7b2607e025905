"""Token files: optimal code lengths, and an exact round trip against plain tokenizing."""

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from letargo.llm import huffman
from letargo.llm.token_files import Encoder, read_tokens, token_checksums, write_tokens


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _heap_cost(counts):
    heap, cost = sorted(int(c) for c in counts if c), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@pytest.mark.parametrize("n", [2, 3, 17, 1000])
def test_lengths_are_optimal_and_within_the_limit(n):
    counts = np.random.default_rng(n).zipf(1.3, n).clip(0, 10**9)
    free, tight = huffman.code_lengths(counts, 60), huffman.code_lengths(counts, 11)
    assert (counts * free).sum() == _heap_cost(counts)
    assert tight.max() <= 11 and (2.0 ** -tight.astype(float)).sum() == 1


def test_streams_decode_from_their_checkpoints():
    rng = np.random.default_rng(1)
    ids = rng.geometric(0.01, 3000) - 1
    bounds = np.array([0, 0, 1, 129, 1000, 3000])
    code = huffman.canonical(huffman.code_lengths(np.bincount(ids)))
    bits, at, marks, marks_at = huffman.encode(ids, bounds, code)
    starts = marks.astype(int) + np.repeat(at[:-1] * 32, np.diff(marks_at))
    sizes = [min(128, n - i) for n in np.diff(bounds) for i in range(0, n, 128)]
    assert (huffman.decode(bits.tobytes(), starts, np.array(sizes), huffman.decoding_table(code)) == ids).all()


TEXTS = ["a\n \nb", "p \u00a0q r\u3000 \u3000s \x1ct", "Hello  there, you're  \n\n here", " lead", "tail ", "a   b", "a \n b", "x\t y\n\nz", "", None, "<|endoftext|> x", "ñandú 日本 12 345!!", "w " * 500, "It's\n 'll", "q" * 300 + " " + "r" * 200]


def test_round_trip_in_id_order(spark, scratch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(_path())
    rows = [(100 - i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (95, "again", "x")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, bits string"), _path(), scratch)
    got = read_tokens(spark, scratch).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted(r[0] for r in rows if r[0]) + [None]
    start = 0
    texts = {}
    for i, t, _ in rows:
        texts.setdefault(i, []).append([*plain.encode(t or "", add_special_tokens=False).ids, 2])
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids in texts[r["doc_id"]] and r["n_tokens"] == len(ids) and r["start"] == start
        start += len(ids)
    sums = {(r["doc_id"], r["ids_crc32"]) for r in token_checksums(spark, scratch).collect()}
    assert sums == {(r["doc_id"], zlib.crc32(r["ids"])) for r in got}


def test_large_ids_keep_their_order_beside_a_missing_one(spark, scratch, monkeypatch):
    monkeypatch.setattr("letargo.llm.token_files.PART_TOKENS", 20)
    first = (1 << 60) + 1
    rows = [(first + (i * 37) % 101, f"text {i}") for i in range(101)] + [(None, "none")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), _path(), scratch)
    assert [r["doc_id"] for r in read_tokens(spark, scratch).orderBy("start").collect()] == [*range(first, first + 101), None]


def test_empty_table(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), _path(), scratch)
    assert read_tokens(spark, scratch).collect() == []


def test_word_lookup_equals_whole_texts(spark, tiny):
    from tokenizers import Tokenizer

    with open(_path(), encoding="utf-8") as file:
        encoder = Encoder(file.read(), "H")
    texts = [r["text"] or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    plain = Tokenizer.from_file(_path()).encode_batch(texts, add_special_tokens=False)
    for _ in range(2):  # with new words, then with known ones
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [e.ids for e in plain]


def test_words_are_forgotten_and_met_again(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("letargo.llm.token_files.STORE_BYTES", 100)
    plain = Tokenizer.from_file(_path())
    encoder = Encoder(plain.to_str(), "H")
    for text in ["some words here", "some other words", "", "some words here again " + "long" * 100]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
