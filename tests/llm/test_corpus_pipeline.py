"""Stages of the corpus pipeline on rows that share ids or have none, and a whole run."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, copies int, size string, component_id long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, source, 9, "x", 1) for i, text, source in rows], SCHEMA)


def _text(word, n=40):
    return " ".join(f"{word}{i}" for i in range(n))


def test_contaminated_rows_go_by_id_and_text(spark, scratch):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "clean one"), (5, item), (5, "clean two"), (6, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(None, "clean one"), (5, "clean two"), (6, None)}


def test_one_of_each_group_stays_whatever_its_id(spark, scratch):
    rows = [(1, _text("a"), "s"), (7, _text("a"), "s"), (7, _text("b"), "s"), (9, _text("b") + " end", "s"), (None, _text("c"), "s")]
    rows += [(None, _text("c"), "t"), (None, _text("d"), "s"), (3, None, "s"), (4, "", "s")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, rows), scratch)
    assert kept.columns == _docs(spark, []).columns
    texts = sorted((r["text"] or "-")[:2] for r in kept.collect())
    assert texts == ["-", "-", "a0", "b0", "c0", "d0"]


def test_mixed_rows_meet_their_targets(spark, scratch):
    rows = [(None if i % 3 else 5, _text(f"w{i}-", 10), "ab"[i % 2]) for i in range(300)] + [(5, _text("same", 10), "a")] * 60 + [(6, None, None)]
    mixed = corpus_pipeline.mix_sources(spark, _docs(spark, rows), scratch)
    assert mixed.columns == _docs(spark, []).columns
    words = {r["source"]: r["n"] * 10 for r in mixed.where("text is not null").groupBy("source").count().withColumnRenamed("count", "n").collect()}
    assert words["a"] == pytest.approx(3600 / 3, abs=20) and words["b"] == pytest.approx(2 * 3600 / 3, abs=20)
    assert corpus_pipeline.mix_sources(spark, _docs(spark, []), f"{scratch}/none").collect() == []


def test_whole_run_over_odd_rows(spark, odd):
    stored = sorted(corpus_pipeline.run(spark, odd).collect(), key=lambda r: r["start"])
    assert len(stored) > 100
    at = 0
    for r in stored:
        assert r["start"] == at
        at += r["n_tokens"]
    ids = [r["doc_id"] for r in stored if r["doc_id"] is not None]
    assert ids == sorted(ids)
