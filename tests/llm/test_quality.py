"""Quality scores: held-out accuracy, and votes against a plain search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from letargo.llm import quality as q
from letargo.llm.batches import BATCH_BYTES
from letargo.llm.words import slices


def test_held_out_documents_are_told_apart(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    model = q.train(docs, labels.where(~q.held_out(F.col("doc_id"))).withColumnRenamed("quality", "label"))
    assert len(model.labels) <= q.SAMPLE
    scored = q.score(docs, model).join(labels.where(q.held_out(F.col("doc_id"))), "doc_id").toPandas()
    good, bad = (scored.loc[scored["quality"] == k, "score"].to_numpy() for k in (1, 0))
    assert len(bad) > 5 and scored["score"].between(0, 1).all()
    assert (good[:, None] > bad).mean() > 0.9


def test_votes_equal_a_search_of_all_neighbours():
    rng = np.random.default_rng(2)
    rows = np.abs(rng.standard_normal((60, q.WIDTH))).astype(np.float32)
    labels = rng.integers(0, 2, 60)
    model = q.fit(rows, labels, rank=8)
    got = q.vote(model, rows[:10], neighbours=5)
    own = (rows * model.weights) @ model.axes
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    for i in range(10):
        cosine = own @ own[i]
        near = np.argsort(-cosine)[:5]
        weight = np.exp(q.SHARPNESS * cosine[near])
        assert got[i] == pytest.approx((weight * labels[near]).sum() / weight.sum(), abs=1e-3)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good text", 5), (1, "good text", 5), (None, None, 5), (3, "", 5), (4, "x" * 300_000, 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, 0), (None, 1), (4, None)], "doc_id long, label int")
    scores = q.score(docs, q.train(docs, labels)).collect()
    assert len(scores) == 5 and all(0 <= r["score"] <= 1 for r in scores)
    assert len({r["score"] for r in scores if r["doc_id"] == 1}) == 1
    unlabelled = q.train(docs, labels.limit(0))
    assert {r["score"] for r in q.score(docs, unlabelled).collect()} == {0.5}
    assert q.score(docs.limit(0), unlabelled).count() == 0


def test_description_does_not_depend_on_the_slice():
    texts = pa.array(["One two. Two", None, "a | b | b\nb", "ÉÉ é"])
    together = np.concatenate([q.describe(p) for p in slices(texts)])
    apart = np.concatenate([q.describe(p) for p in slices(texts, 1)])
    assert (together == apart).all()


def test_selected_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    try:
        spark.conf.unset(name)
        docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
        model = q.train(docs, spark.createDataFrame([], "doc_id long, label int"))
        assert q.select_good(docs, model).count() == 1
        assert int(spark.conf.get(name)) == BATCH_BYTES
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
