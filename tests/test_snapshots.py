"""Merging exports into a stored snapshot."""

from __future__ import annotations

from pyspark.sql import types as T

from letargo.sources.snapshots import SnapshotTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("nombre", T.StringType()), T.StructField("area", T.StringType())])


def test_a_merge_stages_changed_rows_only(spark, scratch):
    snapshot = SnapshotTable(spark, f"{scratch}/usuarios", SCHEMA, "id", buckets=3)
    first = [(i, f"n{i}", None) for i in range(20)] + [(None, "sin id", "x")]
    assert snapshot.merge(spark.createDataFrame(first, SCHEMA)) == 21
    # One value moves to the next column, one null becomes the text, the null id changes, one id is new.
    changes = [(1, None, "n1"), (2, "n2", "null"), (None, "sin id", None), (50, "n50", None)]
    export = [(3, "n3", None), *changes]
    assert snapshot.merge(spark.createDataFrame(export, SCHEMA)) == 4
    assert snapshot.merge(spark.createDataFrame(export, SCHEMA)) == 0
    expected = {r[0]: r for r in [*first, *changes]}
    assert {r["id"]: tuple(r) for r in snapshot.read().collect()} == expected
    assert snapshot.read().count() == len(expected)
    staged = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/usuarios_etapas")
    assert staged.count() == 21 + 4
