"""Exact copies against grouping in Python."""

import hashlib
import re
from collections import defaultdict

import pytest

from letargo.llm.exact_dedup import bucket_directory, build_index, find_copies

ROWS = [(5, "a b"), (3, "a \t\nb"), (9, "a b"), (1, " a b"), (7, None), (8, ""), (None, "a b"), (None, "only"), (2, "x" * 100_000), (4, "x" * 100_000), (6, "ab"), (6, "ab"), (10, "A b")]


def _expected(rows):
    unified = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[unified(t)].append(i)
    out = []
    for i, t in rows:
        ids = groups[unified(t)]
        keep = min((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(unified(t).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("capacity", [1, 3, 1000])
def test_rows_and_groups(spark, scratch, capacity):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, digest string")
    assert sorted((tuple(r) for r in find_copies(docs, scratch, capacity).collect()), key=str) == _expected(ROWS)


def test_full_buckets_split_and_every_entry_is_stored(spark, scratch):
    docs = spark.range(3000).selectExpr("id doc_id", "cast(id % 2000 as string) text")
    index = build_index(docs, scratch, capacity=100)
    assert index.count() == 2000
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert max(sizes) <= 100 and len(sizes) >= 20
    directory, depth = bucket_directory(index, 100)
    assert directory.count() <= 1 << depth


def test_empty_table(spark, scratch):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0


def test_plan_runs_no_python(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    plan = find_copies(docs, scratch)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
