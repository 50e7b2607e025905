"""Account history: exports in any order give the same periods."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import types as T

from letargo.sources.versions import VersionTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("correo", T.StringType())])
ROWS = "_ord long, exportado_en timestamp_ntz, id long, correo string, extra int"
DAY = [None, *(dt.datetime(2026, 7, d) for d in (8, 15, 22))]

EXPORTS = [
    [(5, DAY[0], 1, "a", 0), (2, DAY[0], 1, "first", 0), (3, DAY[0], 2, None, 0), (4, DAY[0], None, "x", 0)],
    [(1, DAY[1], 1, "b", 0), (9, DAY[1], 2, None, 0)],
    [(2, DAY[2], 1, "b", 0), (3, DAY[2], None, "y", 0), (4, DAY[2], None, "z", 0)],
    [(1, DAY[3], 1, "first", 0), (7, DAY[3], 3, "new", 0)],
]
EXPECTED = {
    (1, 1, None, DAY[1], "first"), (1, 2, DAY[1], DAY[3], "b"), (1, 3, DAY[3], None, "first"),
    (2, 1, None, None, None), (None, 1, None, DAY[2], "x"), (None, 2, DAY[2], None, "y"), (3, 1, DAY[3], None, "new"),
}


def _history(table):
    return {(r["id"], r["version"], r["desde"], r["hasta"], r["correo"]) for r in table.read().collect()}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_any_order_gives_one_history(spark, scratch, order):
    table = VersionTable(spark, f"{scratch}/t", SCHEMA, "id", buckets=3)
    for i in order:
        table.load(spark.createDataFrame(EXPORTS[i], ROWS))
    assert _history(table) == EXPECTED
    table.load(spark.createDataFrame(EXPORTS[order[0]], ROWS))
    assert _history(table) == EXPECTED


def test_late_export_comes_between_equal_statements(spark, scratch):
    table = VersionTable(spark, f"{scratch}/t", SCHEMA, "id")
    table.load(spark.createDataFrame([(1, DAY[1], 1, "a", 0), (1, DAY[3], 1, "a", 0)], ROWS))
    assert _history(table) == {(1, 1, DAY[1], None, "a")}
    table.load(spark.createDataFrame([(1, DAY[2], 1, "b", 0)], ROWS))
    assert _history(table) == {(1, 1, DAY[1], DAY[2], "a"), (1, 2, DAY[2], DAY[3], "b"), (1, 3, DAY[3], None, "a")}


def test_versions_at_a_moment(spark, scratch):
    table = VersionTable(spark, f"{scratch}/t", SCHEMA, "id")
    assert table.read().collect() == [] and table.at().collect() == []
    table.load(spark.createDataFrame([], ROWS))
    table.load(spark.createDataFrame(list(itertools.chain(*EXPORTS)), ROWS))
    now = {tuple(r) for r in table.at().collect()}
    assert now == {(1, "first"), (2, None), (None, "y"), (3, "new")}
    assert {tuple(r) for r in table.at(DAY[1]).collect()} == {(1, "b"), (2, None), (None, "x")}
    assert {tuple(r) for r in table.at(DAY[1] - dt.timedelta(seconds=1)).collect()} == {(1, "first"), (2, None), (None, "x")}


def test_a_history_is_dealt_out_once(spark, scratch, capsys):
    table = VersionTable(spark, f"{scratch}/t", SCHEMA, "id", buckets=3)
    table.load(spark.createDataFrame(EXPORTS[0], ROWS))
    capsys.readouterr()
    table._history([0, 1, 2]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
