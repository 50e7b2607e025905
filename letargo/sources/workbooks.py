"""Raw user and manager workbooks (Office Open XML) as a parallel scan.

Spark has no spreadsheet source, so each file is decoded inside
``mapInPandas`` with the standard library (``zipfile`` and streaming
``ElementTree``). Only the first sheet in the workbook's own order is read,
whatever its part name. Files are spread over tasks by path, with the task
count sized from the total file bytes, so a large set of workbooks never
lands in one task and one task never holds more than a bounded share.

Every file yields one header record (``es_cabecera`` true) carrying the
header check, followed by one record per sheet row that has a non-empty cell.
A file that can't be read, for whatever reason, gives its header record alone.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"


@dataclass(frozen=True)
class Sheet:
    """What a kind of sheet holds, in any column order.

    ``required`` columns must be in the header; ``dates`` may hold date cells. With ``intact``,
    a file is read only when every part of it matches its checksum, read or not.
    """

    columns: tuple[str, ...]
    required: tuple[str, ...]
    ids: tuple[str, ...]
    dates: tuple[str, ...] = ()
    intact: bool = False

    @property
    def schema(self) -> str:
        values = ", ".join(f"{c} {'bigint' if c in self.ids else 'string'}" for c in self.columns)
        return f"path string, fila int, {values}, es_cabecera boolean, columnas_faltantes string, error string"


USER_SHEET = Sheet(
    columns=("id_usuario", "nombre", "correo", "ultimo_login", "id_jefatura", "area"),
    required=("id_usuario", "nombre", "correo", "ultimo_login", "id_jefatura"),
    ids=("id_usuario", "id_jefatura"),
    dates=("ultimo_login",),
)
MANAGER_SHEET = Sheet(
    columns=("id_jefatura", "nombre", "correo", "sede"),
    required=("id_jefatura", "nombre", "correo"),
    ids=("id_jefatura",),
    intact=True,
)

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)])

# Sheet rows put into columns at a time.
FRAME_ROWS = 20_000

# Target bytes of workbook content per task.
TARGET_TASK_BYTES = 64 << 20

_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\\.|_.|\*.', "", code)
    code = re.sub(r"\[(?![hms]+\])[^\]]*\]", "", code, flags=re.IGNORECASE)
    return code.lower() != "general" and re.search(r"[dmyhs]", code, re.IGNORECASE) is not None


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + ord(ch) - 64
        elif "a" <= ch <= "z":
            n = n * 26 + ord(ch) - 96
        else:
            break
    return n - 1


def _text_of(elem) -> str:
    """Text of a string item: all runs, leaving out phonetic hints."""
    parts = []
    for child in elem:
        tag = child.tag
        if tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif tag == f"{_MAIN}r":
            for t in child.iter(f"{_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _part_path(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target[1:]
    return posixpath.normpath(posixpath.join(base_dir, target))


def _relationships(z: zipfile.ZipFile, part: str) -> dict:
    rels_path = posixpath.join(posixpath.dirname(part), "_rels", posixpath.basename(part) + ".rels")
    if rels_path not in z.namelist():
        return {}
    root = ET.fromstring(z.read(rels_path))
    base = posixpath.dirname(part)
    return {
        r.get("Id"): (r.get("Type", ""), _part_path(base, r.get("Target", "")))
        for r in root.iter(f"{_PKG}Relationship")
    }


def _workbook_part(z: zipfile.ZipFile) -> str:
    for kind, target in _relationships(z, "").values():
        if kind.endswith("/officeDocument"):
            return target
    return "xl/workbook.xml"


class Workbook:
    """The parts of a workbook needed to read its first sheet."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        wb_part = _workbook_part(self.zip)
        root = ET.fromstring(self.zip.read(wb_part))
        pr = root.find(f"{_MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904", "").lower() in ("1", "true")
        rels = _relationships(self.zip, wb_part)
        sheets = root.find(f"{_MAIN}sheets")
        first = next(iter(sheets), None) if sheets is not None else None
        if first is None:
            raise ValueError("workbook has no sheets")
        self.sheet_part = rels[first.get(f"{_REL}id")][1]
        self.shared = self._shared_strings(rels)
        self.date_styles = self._date_styles(rels)

    def _part_of_type(self, rels: dict, suffix: str) -> str | None:
        for kind, target in rels.values():
            if kind.endswith(suffix) and target in self.zip.namelist():
                return target
        return None

    def _shared_strings(self, rels: dict) -> list[str]:
        part = self._part_of_type(rels, "/sharedStrings")
        if part is None:
            return []
        out = []
        with self.zip.open(part) as fh:
            for _, elem in ET.iterparse(fh):
                if elem.tag == f"{_MAIN}si":
                    out.append(_text_of(elem))
                    elem.clear()
        return out

    def _date_styles(self, rels: dict) -> set[int]:
        part = self._part_of_type(rels, "/styles")
        if part is None:
            return set()
        root = ET.fromstring(self.zip.read(part))
        custom = {}
        fmts = root.find(f"{_MAIN}numFmts")
        if fmts is not None:
            for f in fmts:
                custom[int(f.get("numFmtId"))] = _is_date_format(f.get("formatCode", ""))
        xfs = root.find(f"{_MAIN}cellXfs")
        dates = set()
        if xfs is not None:
            for i, xf in enumerate(xfs):
                fid = int(xf.get("numFmtId", "0"))
                if custom.get(fid, fid in _DATE_FORMAT_IDS):
                    dates.add(i)
        return dates

    def serial_to_text(self, serial: float) -> str:
        """A date serial as 'yyyy-MM-dd HH:mm:ss', rounded to the nearest second."""
        if self.date1904:
            base = dt.datetime(1904, 1, 1)
        elif serial >= 61:
            base = dt.datetime(1899, 12, 30)
        else:
            base = dt.datetime(1899, 12, 31)
        seconds = math.floor(serial * 86400 + 0.5)
        return (base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")

    def rows(self):
        """(row number, {column index: (kind, value, style)}) for every stored row."""
        with self.zip.open(self.sheet_part) as fh:
            next_row = 1
            for _, elem in ET.iterparse(fh):
                if elem.tag != f"{_MAIN}row":
                    continue
                number = int(elem.get("r")) if elem.get("r") else next_row
                next_row = number + 1
                cells, next_col = {}, 0
                for c in elem.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else next_col
                    next_col = col + 1
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        value = _text_of(node) if node is not None else None
                    else:
                        v = c.find(f"{_MAIN}v")
                        value = v.text if v is not None else None
                        if kind == "s" and value is not None:
                            value = self.shared[int(value)]
                    cells[col] = (kind, value, int(c.get("s", "0")))
                elem.clear()
                yield number, cells


def _integer(kind: str, value: str | None):
    if value is None:
        return None
    if kind == "n":
        try:
            d = Decimal(value)
        except InvalidOperation:
            return None
        n = int(d) if d.is_finite() else None
    elif kind in ("s", "inlineStr", "str"):
        text = value.strip()
        n = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
    else:
        return None
    return n if n is not None and _LONG_MIN <= n <= _LONG_MAX else None


def _text(book: Workbook, kind: str, value: str | None, style: int, as_date: bool):
    if value is None:
        return None
    if kind == "n" and as_date and style in book.date_styles:
        try:
            return book.serial_to_text(float(value))
        except (ValueError, OverflowError):
            return value
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    return value


def decode_workbook(path: str, content: bytes, sheet: Sheet = USER_SHEET) -> list[dict]:
    """The header record and the data records of one workbook file.

    A damaged file gives only a header record, with the error and all required
    columns missing.
    """
    try:
        return list(_records(path, content, sheet))
    except Exception as exc:  # whatever is wrong with one file must not stop the others
        return [_unreadable(path, sheet, exc)]


def _unreadable(path: str, sheet: Sheet, exc: Exception) -> dict:
    return {"path": path, "fila": None, "es_cabecera": True, "columnas_faltantes": ",".join(sheet.required),
            "error": f"{type(exc).__name__}: {exc}"}


def _records(path: str, content: bytes, sheet: Sheet) -> Iterator[dict]:
    book = Workbook(content)
    if sheet.intact and (broken := book.zip.testzip()) is not None:
        raise zipfile.BadZipFile(f"bad checksum of {broken}")
    rows = book.rows()
    first = next(rows, None)
    positions: dict[str, int] = {}
    if first is not None and first[0] == 1:
        for col, (kind, value, style) in sorted(first[1].items()):
            name = (_text(book, kind, value, style, False) or "").strip().lower()
            positions.setdefault(name, col)
    elif first is not None:
        rows = itertools.chain([first], rows)
    missing = ",".join(c for c in sheet.required if c not in positions) or None
    yield {"path": path, "fila": 1 if positions else None, "es_cabecera": True, "columnas_faltantes": missing, "error": None}
    for number, cells in rows:
        if not any(v is not None and v != "" for _, v, _ in cells.values()):
            continue
        rec = {"path": path, "fila": number, "es_cabecera": False, "columnas_faltantes": missing, "error": None}
        for name in sheet.columns:
            cell = cells.get(positions[name]) if name in positions else None
            if cell is None:
                rec[name] = None
            elif name in sheet.ids:
                rec[name] = _integer(cell[0], cell[1])
            else:
                rec[name] = _text(book, cell[0], cell[1], cell[2], name in sheet.dates)
        yield rec


def _frame(records: list[dict], names: list[str]) -> pd.DataFrame:
    # Object columns keep 64-bit ids exact and nulls as None.
    return pd.DataFrame({c: pd.Series([r.get(c) for r in records], dtype=object) for c in names})


def _decoder(sheet: Sheet):
    names = [c.split()[0] for c in sheet.schema.split(", ")]

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["contenido"]):
                # A file's rows are held back until all of it has been read: it counts whole or not at all.
                frames = []
                try:
                    records = _records(path, bytes(content), sheet)
                    while some := list(itertools.islice(records, FRAME_ROWS)):
                        frames.append(_frame(some, names))
                except Exception as exc:  # whatever is wrong with one file must not stop the others
                    frames = [_frame([_unreadable(path, sheet, exc)], names)]
                yield from frames

    return decode


def spread_files(files: DataFrame, *columns: str, length_col: str | None = "longitud") -> DataFrame:
    """``columns`` of a file listing, the first of which is the path, dealt to tasks by path.

    There are enough tasks for each to hold about TARGET_TASK_BYTES of content, and at least
    one per core.
    """
    tasks = files.sparkSession.sparkContext.defaultParallelism
    if length_col is not None:
        total = files.agg(F.sum(length_col)).first()[0] or 0
        tasks = max(tasks, math.ceil(total / TARGET_TASK_BYTES))
    return files.select(*columns).repartition(tasks, columns[0])


def decode_files(files: DataFrame, sheet: Sheet = USER_SHEET) -> DataFrame:
    """Header and data records of every workbook in a file listing (path, longitud, contenido)."""
    return spread_files(files, "path", "contenido").mapInPandas(_decoder(sheet), sheet.schema)


def scan_workbooks(files: DataFrame, sheet: Sheet = USER_SHEET) -> DataFrame:
    """One row per non-empty sheet row: path, fila and the values of the sheet's columns."""
    records = decode_files(files, sheet)
    return records.where(~F.col("es_cabecera")).select("path", "fila", *sheet.columns)
