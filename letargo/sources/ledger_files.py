"""Already-notified ledgers kept as CSV files, read with every address exactly as written.

Spark's CSV reader takes lines from files, while these files come as values of a column and may
differ in their columns. Each is split into records inside a task, a bounded number at a time.
"""

from __future__ import annotations

import io
import itertools
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.sources.workbooks import spread_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "path string, audiencia string, correo string, error string"
ROWS_AT_A_TIME = 50_000
# One field and what ends it: perhaps a quoted part, then plain text up to a comma or the end of the line.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)")?([^,\n]*)(,|\n|\Z)')


def records(text: str) -> Iterator[list[str]]:
    """Records of a comma-separated text, blank lines included, without line ends.

    Lines end in LF or CRLF. Inside double quotes, commas and line ends are text and two quotes
    mean one; a quote that is never closed is text itself.
    """
    at, fields = 0, []
    while at < len(text) or fields:
        field = _FIELD.match(text, at)
        quoted, plain, end = field.groups()
        at = field.end()
        if end != "," and plain.endswith("\r"):
            plain = plain[:-1]
        fields.append((quoted or "").replace('""', '"') + plain)
        if end != ",":
            yield fields
            fields = []


def addresses(content: bytes, column: str = "correo") -> Iterator[str]:
    """Non-empty values of ``column``, wherever it stands; fails when the header lacks it."""
    rows = records(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="").read())
    names = [name.strip().lower() for name in next(rows, [])]
    if column not in names:
        raise ValueError(f"no column {column}")
    at = names.index(column)
    return (row[at] for row in rows if len(row) > at and row[at])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(path, audience, values, error=None):
        columns = [[path] * len(values), [audience] * len(values), values, [error] * len(values)]
        return pa.record_batch([pa.array(c, pa.string()) for c in columns], names=["path", "audiencia", "correo", "error"])

    for batch in batches:
        for i in range(len(batch)):
            path, audience = batch["path"][i].as_py(), batch["audiencia"][i].as_py()
            try:
                found = addresses(batch["contenido"][i].as_py() or b"")
                while values := list(itertools.islice(found, ROWS_AT_A_TIME)):
                    yield out(path, audience, values)
            except ValueError as exc:  # bytes that are no UTF-8 text count here too
                yield out(path, audience, [None], str(exc))


def read_ledger_files(files: DataFrame) -> DataFrame:
    """Every stored address of a listing of CSV ledgers (path, audiencia, longitud, contenido).

    Returns path, audiencia, correo and error. A file without a column ``correo``, or that is no
    UTF-8 text, gives one row with the error and no address.
    """
    return spread_files(files, "path", "audiencia", "contenido").mapInArrow(_read, SCHEMA)


def usable(rows: DataFrame) -> DataFrame:
    """The addresses alone."""
    return rows.where(F.col("error").isNull()).select("path", "audiencia", "correo")


def rejected(rows: DataFrame) -> DataFrame:
    """Files that could not be read, with the reason."""
    return rows.where(F.col("error").isNotNull()).select("path", "error")
