"""Repeated strings against a dictionary of all strings."""

import pathlib
import random
import uuid
from collections import Counter

import pytest

from letargo.llm import repeated_text as r


def _plain(rows, length):
    raw = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k : k + length] for _, b in raw for k in range(len(b) - length + 1))
    out = []
    for i, b in raw:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        out.append((i, len(b), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("length, shard", [(80, 1), (100, 1 << 20)])
def test_kept_bytes_equal_a_plain_search(spark, scratch, monkeypatch, length, shard):
    monkeypatch.setattr(r, "SHARD_BYTES", shard)
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = text(150)
    rows = [(i, text(rng.randint(0, 200)) + passage[rng.randint(0, 60) : rng.randint(90, 150)] + text(rng.randint(0, 200))) for i in range(60)]
    rows += [(100, "x" * 500), (101, "xy" * 100), (102, rows[0][1]), (103, rows[1][1] + "!"), (0, rows[0][1]), (None, rows[2][1]), (104, None), (105, ""), (106, text(length // 2)), (107, text(90) * 3)]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, key int")
    got = sorted(((*x[:4], bytes(x[4])) for x in r.remove_repeats(docs, scratch, length).collect()), key=str)
    assert got == _plain(rows, length)


@pytest.mark.parametrize("common", [1, 1 << 20])
def test_a_passage_in_most_texts_is_never_gathered_in_one_task(spark, scratch, monkeypatch, common):
    monkeypatch.setattr(r, "CROWD", 10)
    monkeypatch.setattr(r, "COMMON", common)
    monkeypatch.setattr(r, "_shard_spans", lambda length, judge=r._shard_spans: _few_of_each(judge(length)))
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = text(90)
    rows = [(i, text(rng.randint(0, 90)) + passage[: rng.randint(70, 90)] + text(rng.randint(0, 90))) for i in range(80)]
    rows += [(100, rows[0][1]), (None, rows[1][1]), (101, text(200)), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((*x[:4], bytes(x[4])) for x in r.remove_repeats(docs, scratch, 80).collect()), key=str)
    assert got == _plain(rows, 80)


def _few_of_each(judge):
    def run(batches):
        batches = list(batches)
        assert max(Counter(k for b in batches for k in b["key"].to_pylist()).values(), default=0) <= 10
        return judge(iter(batches))

    return run


def test_equal_strings_are_counted_side_by_side(spark, scratch, monkeypatch):
    counted = pathlib.Path(scratch) / "counted"
    counted.mkdir()
    monkeypatch.setattr(r, "CROWD", 10)
    monkeypatch.setattr(r, "_string_counts", lambda length, shared, count=r._string_counts: _noted(count(length, shared), str(counted)))
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcde ") for _ in range(n))
    passage = text(120)
    docs = spark.createDataFrame([(i, text(50) + passage + text(50)) for i in range(80)], "doc_id long, text string").repartition(20)
    assert min(x["n_removed"] for x in r.remove_repeats(docs, scratch, 80).collect()) >= len(passage)
    strings = [int(s) for file in counted.iterdir() for s in file.read_text().split()]
    assert 1 <= max(Counter(strings).values()) <= 2


def _noted(count, folder):
    def run(batches):
        for batch in count(batches):
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
                file.write(" ".join(map(str, batch["string"].to_pylist())))
            yield batch

    return run


def test_empty_table(spark, scratch):
    assert r.remove_repeats(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
