"""Column functions on small rows built here, including odd ones."""

import base64
import datetime as dt
from email import message_from_string
from email.header import decode_header, make_header

import pytest
from pyspark.sql import functions as F

from letargo.functions.dates import format_shapes, idle_days, parse_login, with_login
from letargo.functions.mime import encode_header_text, inline_image_part, message
from letargo.functions.status import classify_status, manager_label
from letargo.functions.template import Template
from letargo.functions.text import html_escape, normalize_email
from letargo.operators.dedup import HeaderCollision, normalize_headers

AS_OF = dt.date(2026, 7, 1)

LOGINS = [
    ("02/04/2026 00:00", dt.datetime(2026, 4, 2)),
    ("2/4/2026 9:30", dt.datetime(2026, 4, 2, 9, 30)),
    ("  02/04/2026 09:30:15 ", dt.datetime(2026, 4, 2, 9, 30, 15)),
    (" 02/04/2026\t", dt.datetime(2026, 4, 2)),
    ("02-04-2026", dt.datetime(2026, 4, 2)),
    ("2026-04-02 23:59:59", dt.datetime(2026, 4, 2, 23, 59, 59)),
    ("2026-04-02", dt.datetime(2026, 4, 2)),
    ("31/02/2025 00:00", None),
    ("04/13/2025", None),
    ("02/04/26", None),
    ("2026-4-2", None),
    ("02/04/2026 24:00", None),
    ("02/04/2026 10:00:60", None),
    ("nunca", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("29/02/2024", dt.datetime(2024, 2, 29)),
    ("29/02/2025", None),
    ("٠٢/٠٤/٢٠٢٦", None),
    ("002/04/2026", None),
    ("2026-04-02T10:00:00", None),
]


def test_parse_login_formats(spark):
    df = spark.createDataFrame([(t,) for t, _ in LOGINS], "t string")
    got = [r[0] for r in df.select(parse_login("t")).collect()]
    assert got == [e for _, e in LOGINS]
    staged = [r["login"] for r in with_login(df, "t", "login").collect()]
    assert staged == got


def test_format_shapes_place_every_field():
    shapes = format_shapes("d/M/yyyy H:mm")
    assert len(shapes) == 8
    # year at 6 for 4 digits, month at 4, day at 1 (two digits), hour at 11, minute at 13.
    assert shapes["99/9/9999 9:99"] == (6, 4, 4, 1, 1, 2, 11, 1, 13, 2, 0, 0)
    assert format_shapes("yyyy-MM-dd") == {"9999-99-99": (1, 4, 6, 2, 9, 2, 0, 0, 0, 0, 0, 0)}
    with pytest.raises(ValueError):
        format_shapes("d/M/yyyy 9")


def test_earlier_format_wins_a_shared_shape(spark):
    df = spark.createDataFrame([("01/02/2026",)], "t string")
    day_first = df.select(parse_login("t", ("d/M/yyyy", "MM/dd/yyyy"))).first()[0]
    month_first = df.select(parse_login("t", ("MM/dd/yyyy", "d/M/yyyy"))).first()[0]
    assert (day_first, month_first) == (dt.datetime(2026, 2, 1), dt.datetime(2026, 1, 2))


@pytest.mark.parametrize(
    "login,days",
    [
        (dt.datetime(2026, 4, 2), 90),
        (dt.datetime(2026, 4, 2, 9, 30), 89),
        (dt.datetime(2026, 7, 1, 8, 0), -1),
        (dt.datetime(2026, 7, 3), -2),
        (dt.datetime(2026, 7, 1), 0),
        (None, 999),
    ],
)
def test_idle_days_floor(spark, login, days):
    df = spark.createDataFrame([(login,)], "ts timestamp_ntz")
    assert df.select(idle_days("ts", AS_OF)).first()[0] == days


def test_classify_thresholds(spark):
    df = spark.createDataFrame([(d,) for d in (-5, 0, 89, 90, 119, 120, 999)], "d int")
    got = [r[0] for r in df.select(classify_status("d")).collect()]
    assert got == ["Activo", "Activo", "Activo", "Inactivo", "Inactivo", "Desactivado", "Desactivado"]


def test_normalize_email_laws(spark):
    raw = [" BETO@Example.Test ", "\tana@x.test ", "   ", "", None, "sin correo", "A B@X"]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    once = [r[0] for r in df.select(normalize_email("c")).collect()]
    assert once == ["beto@example.test", "ana@x.test", None, None, None, "sin correo", "a b@x"]
    twice = [r[0] for r in df.select(normalize_email(normalize_email("c"))).collect()]
    assert twice == once


def test_manager_label(spark):
    rows = [("Marta", 10), (None, 30), ("", 40), ("  ", 50), (None, None)]
    df = spark.createDataFrame(rows, "n string, i bigint")
    got = [r[0] for r in df.select(manager_label("n", "i")).collect()]
    assert got == ["Marta", "Jefatura 30", "Jefatura 40", "  ", None]


def test_html_escape_once(spark):
    df = spark.createDataFrame([("Ivo <b>&amp;\"'",)], "s string")
    assert df.select(html_escape("s")).first()[0] == "Ivo &lt;b&gt;&amp;amp;&#34;&#39;"


def test_template_single_pass_and_unbound(spark):
    tpl = Template.parse("Hola {{NOMBRE}}, {{ ESTADO }}{{FALTA}}!{{NOMBRE}}")
    df = spark.createDataFrame([("{{ESTADO}} <i>", "x"), (None, "y")], "n string, e string")
    bindings = {"NOMBRE": F.col("n"), "ESTADO": F.col("e")}
    got = [r[0] for r in df.select(tpl.render(bindings)).collect()]
    assert got == ["Hola {{ESTADO}} &lt;i&gt;, x!{{ESTADO}} &lt;i&gt;", "Hola , y!"]
    raw = df.select(tpl.render(bindings, escape=False)).first()[0]
    assert raw == "Hola {{ESTADO}} <i>, x!{{ESTADO}} <i>"


def test_template_without_placeholders(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert df.select(Template.parse("plain").render({})).first()[0] == "plain"


def test_encoded_subject_round_trip():
    for subject in ("Notificación de Inactividad", "ASCII only", "ñ" * 80):
        encoded = encode_header_text(subject)
        assert "\r" not in encoded and "\n" not in encoded
        assert str(make_header(decode_header(encoded))) == subject


def test_message_parses_back(spark):
    png = bytes(range(256)) * 3
    df = spark.createDataFrame(
        [("avisos@x.test", "ana@x.test", "<p>Hola Ñandú & co</p>" * 30, png)],
        "s string, r string, h string, b binary",
    )
    part = inline_image_part("b", "banner.png", "bannerimage")
    text = df.select(message(F.col("s"), F.col("r"), "Resumen ñ", F.col("h"), part)).first()[0]
    msg = message_from_string(text)
    assert msg["From"] == "avisos@x.test" and msg["To"] == "ana@x.test"
    assert str(make_header(decode_header(msg["Subject"]))) == "Resumen ñ"
    assert msg.get_content_type() == "multipart/related"
    alt, img = msg.get_payload()
    assert alt.get_content_type() == "multipart/alternative"
    (html,) = alt.get_payload()
    assert html.get_content_type() == "text/html" and html.get_content_charset() == "utf-8"
    assert html.get_payload(decode=True).decode("utf-8") == "<p>Hola Ñandú & co</p>" * 30
    assert img.get_content_type() == "image/png"
    assert img["Content-ID"] == "<bannerimage>"
    assert img.get_filename() == "banner.png" and img.get_content_disposition() == "inline"
    assert img.get_payload(decode=True) == png
    assert base64.b64decode(img.get_payload()) == png


def test_header_values_have_no_line_breaks(spark):
    df = spark.createDataFrame([("a@x\r\nBcc: b@y",)], "r string")
    text = df.select(message(F.lit("s@x"), F.col("r"), "S", F.lit("x"))).first()[0]
    headers = text.split("\r\n\r\n", 1)[0].split("\r\n")
    assert not any(h.startswith("Bcc") for h in headers)


def test_normalize_headers_collision(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF(" ID ", "id")
    with pytest.raises(HeaderCollision):
        normalize_headers(df)
    ok = normalize_headers(spark.createDataFrame([(1, 2)], "a int, b int").toDF(" _ORD", "Nombre "))
    assert ok.columns == ["_ord", "nombre"]
