"""Quality rules: counts against plain ones, verdicts on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from letargo.llm import quality_rules as qr

SCHEMA = "doc_id long, text string, n_words string, usual int"


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("text", [None, "", " \n\t", "a a a a", "a b c a b c", "x\nx \nx\n\n\n", "é ñ # <b>|x|\r\n日本 %", "a b\x0bc a b c d"])
def test_counts_of_odd_texts(text):
    assert qr.statistics(text)[:5] == _plain(text)


def test_counts_of_random_texts():
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "é", " ", "\n", "#"]) for _ in range(rng.randint(0, 200)))
        assert qr.statistics(text)[:5] == _plain(text)


def _text(rng, bad):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
    return " ".join(w + "###" if bad and rng.random() < 0.7 else w for w in words)


def test_verdicts_on_held_out_rows(spark, scratch):
    # Made-up texts; bad ones are full of symbols, and few, as isolation needs them to be.
    rng = random.Random(1)
    rows = [(i, _text(rng, i % 10 == 0), "", 0) for i in range(600)] + [(None, "short", None, 0), (1000, None, None, 0), (1001, "a b c " * 60, "", 0)]
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(300)] + [(3, None)], "doc_id long, label int")
    got = {r["doc_id"]: r for r in qr.judge(spark.createDataFrame(rows, SCHEMA), labels, scratch).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (None, 1000, 1001))
    right = [got[i]["kept"] == (i % 10 != 0) for i in range(300, 600)]
    assert np.mean(right) > 0.9


def test_without_labels_only_limits_count(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, label int")
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60))), "", 0), (2, "few", "", 0)], SCHEMA)
    assert {r["doc_id"]: r["kept"] for r in qr.judge(docs, labels, str(tmp_path / "a")).collect()} == {1: True, 2: False}
    assert qr.judge(docs.limit(0), labels, str(tmp_path / "b")).collect() == []


def test_every_labelled_row_counts_for_the_threshold(spark, tmp_path, monkeypatch):
    # Made-up scores. Most labels stand behind the first few, and good ones reach further up there.
    rng = random.Random(3)
    rows = [(round(rng.uniform(0.3, 0.7), 3), int(rng.random() < 0.5)) for _ in range(3000)]
    rows += [(round(rng.uniform(0.2, 0.5), 3), 1) for _ in range(2000)]

    def gain(limit):
        shares = [sum(s <= limit for s, label in rows if label == k) / sum(label == k for _, label in rows) for k in (0, 1)]
        return shares[1] - shares[0]

    scores = sorted({s for s, _ in rows})
    best = max(scores, key=gain)
    limit = qr.threshold(spark.createDataFrame(rows, "strangeness double, label int"))
    assert limit == pytest.approx((best + scores[scores.index(best) + 1]) / 2)

    # The sample shapes the trees only: with a sample of good rows, bad ones are still rejected.
    monkeypatch.setattr(qr, "SAMPLE", 20)
    docs = spark.createDataFrame([(i, _text(rng, i % 10 == 0), "", 0) for i in range(400)], SCHEMA)
    first = {r[0] for r in docs.selectExpr("doc_id").orderBy(qr.F.xxhash64("doc_id")).limit(20).collect()}
    labels = spark.createDataFrame([(i, int(i in first or i % 10 != 0)) for i in range(400)], "doc_id long, label int")
    assert any(not r["kept"] for r in qr.judge(docs, labels, str(tmp_path)).collect())
