"""Source mixing: targets by hand, rates and copies by their promises."""

import pytest

from letargo.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, n_docs int, rate string"


def _words(n):
    return " ".join(["w"] * n)


def _mix(spark, rows, scratch):
    return mix_sources(spark.createDataFrame(rows, SCHEMA), scratch).collect()


def test_targets_follow_weights_caps_and_null_order(spark, scratch):
    rows = [(i, _words(1 + i % 7), s, 0, "x") for i, s in enumerate(["a"] * 300 + ["b"] * 10 + ["Z"] * 200 + [None] * 100)]
    got = _mix(spark, rows, scratch)
    sizes = {s: sum(1 + i % 7 for i, r in enumerate(rows) if r[2] == s) for s in ("a", "b", "Z", None)}
    total = sum(sizes.values())
    # Order Z, a, b, null with weights 1, 2, 3, 1; b stops at three times its size.
    rest = (total - 3 * sizes["b"]) / 4
    targets = {"Z": rest, "a": 2 * rest, "b": 3.0 * sizes["b"], None: rest}
    assert 3 * sizes["b"] < 3 * rest and all(t <= 3 * sizes[s] for s, t in targets.items())
    assert len(got) == len(rows)
    for s, target in targets.items():
        own = [r for r in got if r["source"] == s]
        assert {r["source_size"] for r in own} == {sizes[s]}
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 4
    assert all(0 <= r["copies"] <= 3 for r in got)
    assert sum(t for t in targets.values()) == pytest.approx(total)


def test_odd_rows_and_reruns(spark, tmp_path):
    rows = [(1, None, None, 0, ""), (1, None, None, 0, ""), (None, "", "a", 0, None), (3, " \n ", "a", 0, ""), (4, "x y", "b", 0, "")]
    first, again = (sorted(map(str, _mix(spark, rows, str(tmp_path / d)))) for d in "ab")
    assert first == again and len(first) == 5
    assert _mix(spark, [], str(tmp_path / "none")) == []
    assert all(r["copies"] >= 0 for r in _mix(spark, rows[:2], str(tmp_path / "empty")))


def test_prior_rates_tilt_by_document(spark, scratch):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(i, _words(5), "ab"[i % 2], 0, "") for i in range(400)], SCHEMA)
    got = mix_sources(docs, scratch, prior=F.when(F.col("doc_id") < 200, 2.0).otherwise(1.0)).collect()
    taken = {s: sum(r["copies"] * r["size"] for r in got if r["source"] == s) for s in "ab"}
    assert taken["a"] == pytest.approx(2000 / 3, abs=6) and taken["b"] == pytest.approx(4000 / 3, abs=6)
    early = sum(r["copies"] for r in got if r["doc_id"] < 200)
    assert early > 1.8 * sum(r["copies"] for r in got if r["doc_id"] >= 200)
