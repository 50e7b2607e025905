"""Merkle manifest against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from letargo.llm import merkle

SCHEMA = "doc_id long, lang string, text string, block int, member string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _manifest(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", merkle.row_digest(F.col("doc_id"), F.col("text")))
    return merkle.manifest(docs, "lang", ["doc_id"], folder)


@pytest.mark.parametrize("step", [1, 2, 8])
def test_roots_and_proofs(spark, scratch, monkeypatch, step):
    monkeypatch.setattr(merkle, "STEP", step)
    sizes = {None: 1, "": 2, "de": 37, "en": 5, "ñ": 16}
    rows = [(i, lang, None if i % 5 == 0 else f"té {i}", 0, "x") for lang, n in sizes.items() for i in range(n)]
    got = _manifest(spark, rows, scratch).withColumn("again", merkle.folded("digest")).withColumn("wrong", merkle.folded(F.sha2("digest", 256))).collect()
    leaves = {lang: [_sha(_field(i) + _field(t)) for i, l, t, _, _ in rows if l == lang] for lang in sizes}
    subroots = {lang: _root(nodes) for lang, nodes in leaves.items()}
    root = _root([subroots[lang] for lang in sizes])
    assert len(got) == len(rows)
    for r in got:
        assert r["digest"] == leaves[r["lang"]][r["doc_id"]]
        assert (r["subroot"], r["root"], r["again"]) == (subroots[r["lang"]], root, root)
        assert r["wrong"] != root
    path = next(r["path"] for r in got if r["lang"] == "en" and r["doc_id"] == 4)
    assert [(s["left"], s["right"]) for s in path][:3] == [("", ""), ("", ""), (_root(leaves["en"][:4]), "")]


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(None, "en", None, 0, "")] * 3 + [(7, "en", "a", 0, None)] * 2 + [(7, "en", "b", 1, None)]
    first, again = (_manifest(spark, r, str(tmp_path / n)).collect() for n, r in (("a", rows), ("b", rows[::-1])))
    assert len(first) == 6 and {r["root"] for r in first + again} == {first[0]["root"]}
    assert _manifest(spark, [], str(tmp_path / "none")).collect() == []


def test_fields_do_not_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None)], "x string, y string")
    digests = [r[0] for r in rows.select(merkle.row_digest(F.col("x"), F.col("y"))).collect()]
    assert digests[0] == _sha("1:a2:bc") and len(set(digests)) == 4
