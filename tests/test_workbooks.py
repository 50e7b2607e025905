"""Workbook decoding on files built here with zipfile, and the scan over the stored files."""

import io
import zipfile

import pytest

from letargo.jobs import workbooks as jobs
from letargo.session import table
from letargo.sources.workbooks import MANAGER_SHEET, decode_files, decode_workbook, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(ref, value):
    kind, v, *style = value
    s = f' s="{style[0]}"' if style else ""
    if kind == "s":
        return f'<c r="{ref}" t="s"{s}><v>{v}</v></c>'
    if kind == "i":
        return f'<c r="{ref}" t="inlineStr"{s}><is><t xml:space="preserve">{v}</t></is></c>'
    return f'<c r="{ref}"{s}><v>{v}</v></c>'


def build(rows, shared=(), date1904=False, first_part="sheet2.xml", custom_date=False):
    """A workbook whose first sheet (by workbook order) is stored as ``first_part``."""
    sheet_rows = []
    for number, cells in rows:
        body = "".join(_cell(f"{col}{number}", val) for col, val in cells)
        sheet_rows.append(f'<row r="{number}">{body}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    notes = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>42</v></c></row></sheetData></worksheet>'
    other = "sheet1.xml" if first_part != "sheet1.xml" else "sheet9.xml"
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    workbook = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
        '<sheet name="Usuarios" sheetId="1" r:id="rId7"/><sheet name="Notas" sheetId="2" r:id="rId8"/>'
        "</sheets></workbook>"
    )
    rels = (
        f'<Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId8" Type="{REL}/worksheet" Target="worksheets/{other}"/>'
        f'<Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/{first_part}"/>'
        f'<Relationship Id="rId3" Type="{REL}/styles" Target="styles.xml"/>'
        f'<Relationship Id="rId4" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>"
    )
    fmts = '<numFmts count="1"><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
    styles = (
        f'<styleSheet xmlns="{MAIN}">{fmts if custom_date else ""}<cellXfs count="3">'
        f'<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="{170 if custom_date else 2}"/>'
        "</cellXfs></styleSheet>"
    )
    sst = f'<sst xmlns="{MAIN}">' + "".join(
        f'<si><t xml:space="preserve">{s}</t></si>' if "|" not in s
        else "<si>" + "".join(f"<r><t>{p}</t></r>" for p in s.split("|")) + "</si>"
        for s in shared
    ) + "</sst>"
    root = f'<Relationships xmlns="{PKG}"><Relationship Id="r1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", root)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr(f"xl/worksheets/{first_part}", sheet)
        z.writestr(f"xl/worksheets/{other}", notes)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


# Made-up people and addresses for the tests.
SHARED = (" ID_Usuario", "Nombre ", "CORREO", "Ultimo_Login", " id_Jefatura ", " AREA", "Ana &amp; Co", "Be|to")
HEADER = (1, [("A", ("s", 0)), ("B", ("s", 1)), ("C", ("s", 2)), ("D", ("s", 3)), ("E", ("s", 4)), ("F", ("s", 5))])


def test_decode_cells_and_dates():
    rows = [
        HEADER,
        (2, [("A", ("n", "1000090000001")), ("B", ("s", 6)), ("C", ("i", " X@Y.test ")),
             ("D", ("n", "45951.44652777778", 1)), ("E", ("n", "7000000278")), ("F", ("i", "Gerencia"))]),
        (4, [("A", ("i", " 77 ")), ("B", ("s", 7)), ("D", ("i", "  29/06/2026 18:44 ")), ("E", ("i", "x7"))]),
        (5, [("B", ("i", ""))]),
        (6, [("A", ("n", "5.0E0")), ("D", ("n", "45000", 0))]),
    ]
    out = decode_workbook("/a.xlsx", build(rows, SHARED))
    header, *data = out
    assert header["es_cabecera"] and header["columnas_faltantes"] is None and header["fila"] == 1
    assert [r["fila"] for r in data] == [2, 4, 6]
    first, second, third = data
    assert first["id_usuario"] == 1000090000001 and first["nombre"] == "Ana & Co"
    assert first["correo"] == " X@Y.test " and first["ultimo_login"] == "2025-10-21 10:43:00"
    assert first["id_jefatura"] == 7000000278 and first["area"] == "Gerencia"
    assert second["id_usuario"] == 77 and second["nombre"] == "Beto"
    assert second["ultimo_login"] == "  29/06/2026 18:44 " and second["id_jefatura"] is None
    assert second["correo"] is None and second["area"] is None
    assert third["id_usuario"] == 5 and third["ultimo_login"] == "45000"


def test_date_systems_and_custom_formats():
    rows = [HEADER, (2, [("A", ("n", "1")), ("D", ("n", "0.5", 2))])]
    d1904 = decode_workbook("/b.xlsx", build(rows, SHARED, date1904=True, custom_date=True))[1]
    assert d1904["ultimo_login"] == "1904-01-01 12:00:00"
    rows = [HEADER, (2, [("A", ("n", "1")), ("D", ("n", "61.99999999", 1))])]
    d1900 = decode_workbook("/c.xlsx", build(rows, SHARED, first_part="sheet1.xml"))[1]
    assert d1900["ultimo_login"] == "1900-03-02 00:00:00"


def test_missing_header_is_reported():
    shared = ("id_usuario", "nombre", "correo")
    rows = [(1, [("A", ("s", 0)), ("B", ("s", 1)), ("C", ("s", 2))]), (2, [("A", ("n", "3"))])]
    header, *data = decode_workbook("/d.xlsx", build(rows, shared))
    assert header["columnas_faltantes"] == "ultimo_login,id_jefatura"
    assert data and data[0]["columnas_faltantes"] == "ultimo_login,id_jefatura"


def test_unreadable_file_is_reported():
    (header,) = decode_workbook("/e.xlsx", b"not a zip")
    assert header["error"] and header["columnas_faltantes"]


def _encrypted(content):
    """The same file with the flag of encryption set on every entry."""
    out = bytearray(content)
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = content.find(mark)
        while at >= 0:
            out[at + flags] |= 1
            at = content.find(mark, at + 4)
    return bytes(out)


def test_no_single_file_stops_a_scan(spark):
    good = build([HEADER, (2, [("A", ("n", "1"))]), (3, [("A", ("n", "2"))])], SHARED)
    broken = good.replace(b"<v>2</v>", b"<v>3</v>")
    files = {"/locked.xlsx": _encrypted(good), "/sum.xlsx": broken, "/cut.xlsx": good[: len(good) // 2], "/none.xlsx": b"", "/good.xlsx": good}
    listing = spark.createDataFrame([(p, c, len(c)) for p, c in files.items()], "path string, contenido binary, longitud bigint")
    records = decode_files(listing).collect()
    assert {r["path"] for r in records if r["error"]} == set(files) - {"/good.xlsx"}
    assert [r["id_usuario"] for r in records if not r["es_cabecera"]] == [1, 2]


def test_manager_sheet_without_a_site(spark, scratch):
    shared = (" Correo ", "ID_JEFATURA", "nombre")
    rows = [(1, [("A", ("s", 0)), ("B", ("s", 1)), ("C", ("s", 2))]), (3, [("A", ("i", " x ")), ("B", ("n", "7"))])]
    other = build(rows, shared).replace(b"<v>42</v>", b"<v>43</v>")  # only the second sheet is damaged
    files = [("/b.xlsx", build(rows, shared)), ("/a.xlsx", other)]
    listing = spark.createDataFrame([(p, c, len(c)) for p, c in files], "path string, contenido binary, longitud bigint")
    managers, rejected = jobs.ingest(listing, scratch, MANAGER_SHEET)
    assert [tuple(r) for r in managers.drop("_ord").collect()] == [("/b.xlsx", 3, 7, None, " x ", None)]
    assert [r["path"] for r in rejected.collect()] == ["/a.xlsx"]


def test_ingest_rejects_whole_files_and_orders(spark, scratch):
    good = build([HEADER, (2, [("A", ("n", "1"))]), (3, [("A", ("n", "2"))])], SHARED)
    bad = build([(1, [("A", ("s", 0))]), (2, [("A", ("n", "9"))])], SHARED)
    files = spark.createDataFrame(
        [("/z.xlsx", good, len(good)), ("/a.xlsx", bad, len(bad)), ("/m.xlsx", good, len(good))],
        "path string, contenido binary, longitud bigint",
    )
    users, rejected = jobs.ingest(files, scratch)
    rows = sorted((r["path"], r["fila"], r["_ord"]) for r in users.collect())
    assert [(p, f) for p, f, _ in rows] == [("/m.xlsx", 2), ("/m.xlsx", 3), ("/z.xlsx", 2), ("/z.xlsx", 3)]
    ords = [o for *_, o in rows]
    assert ords == sorted(ords) and len(set(ords)) == 4
    assert [r["path"] for r in rejected.collect()] == ["/a.xlsx"]


def test_scan_matches_file_by_file_decoding(spark, small):
    files = table(spark, small, "libros")
    expected = []
    for r in files.select("path", "contenido").collect():
        expected += [
            (d["path"], d["fila"], d["id_usuario"], d["nombre"], d["correo"], d["ultimo_login"], d["id_jefatura"], d["area"])
            for d in decode_workbook(r["path"], bytes(r["contenido"]))
            if not d["es_cabecera"]
        ]
    got = [tuple(r) for r in scan_workbooks(files).collect()]
    def key(t):
        return (t[0], t[1])

    assert sorted(got, key=key) == sorted(expected, key=key)
    assert len(got) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_workbook_dormant_accounts_runs(spark, request, which):
    folder = request.getfixturevalue(which)
    df = jobs.workbook_dormant_accounts(spark, folder)
    rows = df.collect()
    assert all(r["estado"] in ("Inactivo", "Desactivado") for r in rows)
    assert len({(r["path"], r["fila"]) for r in rows}) == len(rows)


def test_run_from_files_in_any_order(spark, tmp_path):
    # Made-up people; user 1 is in both files, and the first file in path order counts.
    def users(*rows):
        return build([HEADER, *((n, [("A", ("n", str(i))), ("B", ("i", name)), ("C", ("i", mail)), ("E", ("n", "5"))]) for n, i, name, mail in rows)], SHARED)

    def managers(name):
        shared = ("id_jefatura", "nombre", "correo", "sede")
        return build([(1, [(c, ("s", i)) for i, c in enumerate("ABCD")]), (2, [("A", ("n", "5")), ("B", ("i", name)), ("C", ("i", "jefa@x.test"))])], shared)

    books = [("/b.xlsx", users((2, 1, "late", "late@x.test"), (9, 3, "Cy", "cy@x.test"))), ("/a.xlsx", users((4, 2, "Bo", "bo@x.test"), (7, 1, "Al", "al@x.test"))), ("/c.xlsx", b"?")]
    sheets = [("/n.xlsx", managers("second")), ("/m.xlsx", managers("Jefa")), ("/l.xlsx", b"")]
    ledgers = [("/u.csv", "usuario", b"nota,correo\r\n\r\nx,bo@x.test\r\n"), ("/j.csv", "jefatura", b"correo\nBO@x.test\n"), ("/z.csv", "usuario", b"")]
    results = []
    for turn in (1, -1):
        folder = str(tmp_path / f"in{turn}")
        for name, files in (("libros", books), ("libros_jefaturas", sheets)):
            listing = [(p, c, len(c)) for p, c in files[::turn]]
            spark.createDataFrame(listing, "path string, contenido binary, longitud bigint").write.parquet(f"{folder}/{name}.parquet")
        listing = [(p, a, c, len(c)) for p, a, c in ledgers[::turn]]
        spark.createDataFrame(listing, "path string, audiencia string, contenido binary, longitud bigint").write.parquet(f"{folder}/archivos_notificados.parquet")
        templates = [("usuario", "{{NOMBRE_USUARIO}} {{NOMBRE_JEFATURA}}"), ("jefatura", "{{NOMBRE_JEFATURA}} {{N_ENVIADOS}} {{FILAS_TABLA}}")]
        spark.createDataFrame(templates, "nombre string, html string").write.parquet(f"{folder}/plantillas.parquet")
        spark.createDataFrame([], "nombre string, contenido binary").write.parquet(f"{folder}/recursos.parquet")
        work = str(tmp_path / f"out{turn}")
        results.append([tuple(r) for r in jobs.run_from_files(spark, folder, work).write().orderBy("orden").collect()])
        rejected = [spark.read.parquet(f"{work}/{kind}/rechazados").collect() for kind in ("usuarios", "jefaturas", "registros_previos")]
        assert [[r["path"] for r in rows] for rows in rejected] == [["/c.xlsx"], ["/l.xlsx"], ["/z.csv"]]
    rows = [(r[1], r[2], r[3], r[9]) for r in results[0]]
    assert rows == [("usuario", 1, "al@x.test", 1), ("usuario", 3, "cy@x.test", 2), ("jefatura", 5, "jefa@x.test", 3)]
    assert results[0][0][6] == "Al Jefa" and results[0][2][6].startswith("Jefa 3 <tr><td>2</td>")
    assert results[0] == results[1]
