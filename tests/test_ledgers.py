"""Ledgers: CSV files as written, and compaction beside readers and appends. All addresses are made up."""

import csv
import io
import random

import pytest

from letargo.sources import ledger_files as lf
from letargo.sources.ledger import Ledger, scan_ledger


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_equal_the_csv_module(end):
    rng = random.Random(4)
    rows = [["".join(rng.choice('a ,"ñ\n') for _ in range(rng.randint(0, 5))) for _ in range(3)] for _ in range(300)]
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    assert list(lf.records(out.getvalue())) == rows


FILES = {
    "/plain.csv": ("usuario", b"correo\r\n\r\n A@x.test \r\n\"b@x.test\"\r\na@x.test\r\na@x.test"),
    "/last.csv": ("jefatura", 'nota,correo\n"llamó, no está",c@x.test\n,\nsin correo\n"dijo ""no""","d,e@x.test"\n'.encode()),
    "/first.csv": ("usuario", b"\xef\xbb\xbfcorreo,nota\n\ne@x.test,baja\n"),
    "/header.csv": ("usuario", b"correo"),
    "/empty.csv": ("usuario", b""),
    "/other.csv": ("usuario", b"nombre\nx\n"),
    "/latin.csv": ("usuario", b"correo\n\xf1@x.test\n"),
}


def test_ledger_files_as_written(spark, monkeypatch):
    monkeypatch.setattr(lf, "ROWS_AT_A_TIME", 2)
    files = [(path, audience, len(content), content, 0) for path, (audience, content) in FILES.items()]
    read = lf.read_ledger_files(spark.createDataFrame(files, "path string, audiencia string, longitud long, contenido binary, error int"))
    assert sorted(tuple(r) for r in lf.usable(read).collect()) == sorted([
        ("/plain.csv", "usuario", " A@x.test "), ("/plain.csv", "usuario", "b@x.test"), ("/plain.csv", "usuario", "a@x.test"),
        ("/plain.csv", "usuario", "a@x.test"), ("/last.csv", "jefatura", "c@x.test"), ("/last.csv", "jefatura", "d,e@x.test"),
        ("/first.csv", "usuario", "e@x.test"),
    ])
    assert {r["path"] for r in lf.rejected(read).collect()} == {"/empty.csv", "/other.csv", "/latin.csv"}


def test_csv_seed_finds_its_column(spark, scratch):
    with open(f"{scratch}/seed.csv", "w") as fh:
        fh.write('nota,correo\n\n"a, ""b""", X@y.test \n,\n,z@y.test\n')
    assert [r["correo"] for r in scan_ledger(spark, f"{scratch}/seed.csv").collect()] == [" X@y.test ", "z@y.test"]
    assert scan_ledger(spark, f"{scratch}/none.csv").collect() == []


def _addresses(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "correo string")


def _values(df):
    return sorted(r["correo"] for r in df.collect())


def test_compaction_beside_readers_and_appends(spark, scratch):
    seed = f"{scratch}/seed"
    _addresses(spark, "a", "a", "A ", None, "").write.parquet(seed)
    ledger = Ledger(spark, f"{scratch}/ledger", (seed,))
    ledger.append(_addresses(spark, "b", "a"))
    reader = ledger.scan()
    prepared = ledger.prepare_compaction()
    assert _values(ledger.scan()) == ["A ", "a", "a", "a", "b"]  # a compaction that stops here has changed nothing
    ledger.append(_addresses(spark, "c", "b"))
    ledger.publish(prepared)
    assert _values(ledger.scan()) == ["A ", "a", "b", "b", "c"]
    assert _values(reader) == ["A ", "a", "a", "a", "b"]
    ledger.append(_addresses(spark, "d"))
    for _ in range(2):
        ledger.compact()
        assert _values(ledger.read()) == ["A ", "a", "b", "c", "d"]
    ledger.append(_addresses(spark, "d"))
    assert _values(ledger.read()) == ["A ", "a", "b", "c", "d", "d"]


def test_compacting_an_empty_ledger(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    ledger.compact()
    assert ledger.read().collect() == []
    ledger.append(_addresses(spark, "a"))
    assert _values(ledger.read()) == ["a"]
