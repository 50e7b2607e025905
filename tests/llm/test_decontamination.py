"""Positional search against a scan of every document for every window."""

import random
import re

import pytest

from letargo.llm import decontamination as d


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _scan(docs, items, size):
    out = []
    for doc_id, text in docs:
        own, hits, found = _words(text), set(), set()
        for item_id, item in items:
            w = _words(item)
            for window in [w[i : i + size] for i in range(max(1, len(w) - size + 1))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hits.update(range(at, at + len(window)))
                        found.add(str(item_id) if item_id is not None else "")
        out.append((doc_id, len(own), sorted(hits), sorted(found)))
    return sorted(out, key=str)


def _case():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "C", "dé", "e1"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(3, text(7)), (None, "zz q"), (90, None), (91, "..")]
    docs = [(i, text(rng.randint(0, 60)) + rng.choice(["", "-zz. Q!"])) for i in range(60)]
    return [*docs, (5, docs[5][1]), (None, docs[7][1]), (70, None), (71, " ")], items


@pytest.mark.parametrize("block_bytes", [d.BLOCK_BYTES, 40])
def test_hits_equal_a_full_scan(spark, scratch, monkeypatch, block_bytes):
    monkeypatch.setattr(d, "BLOCK_BYTES", block_bytes)
    docs, items = _case()
    frames = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((tuple(r) for r in d.find_items(*frames, scratch, size=4).collect()), key=str)
    assert got == _scan(docs, items, 4)


def test_words_may_stand_apart_within_the_slack(spark, scratch):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one x two three four"), (3, "one x y two z three four")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    got = {r["doc_id"]: r["items"] for r in d.find_items(docs, items, scratch, size=4, slack=1).collect()}
    assert got == {1: ["i"], 2: ["i"], 3: []}


def test_rule_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "k l m " + "n " * 57), (2, "k l m " + "n " * 58), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "K, l. M")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in d.contamination(docs, items, str(tmp_path / "a")).collect()}
    assert [rows[i]["contaminated"] for i in (1, 2, 3)] == [True, False, False]
    assert rows[2]["n_hit"] == 3 and rows[3]["n_words"] == 0
    assert d.contamination(docs.limit(0), items, str(tmp_path / "b")).count() == 0
    assert not d.contamination(docs, items.limit(0), str(tmp_path / "c")).where("contaminated").count()
