"""Login parsing and idle-day arithmetic.

Login text is parsed against an explicit list of day-first formats, so that
the row order of the input can never change how a value is read. Each format
is expanded into the text shapes it accepts (digits written as 9); a row's
shape, found with one ``translate``, picks its format from a literal map and
says where each field sits, so no regular expression runs per row. Fields are
assembled with ``try_make_timestamp_ntz``, which gives null for impossible
dates such as 31/02.
"""

from __future__ import annotations

import datetime as dt
import itertools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.functions.text import strip_space

# Pattern letters and the regular expression each one reads.
_FIELDS = {
    "d": ("day", r"(\d{1,2})"),
    "dd": ("day", r"(\d{2})"),
    "M": ("month", r"(\d{1,2})"),
    "MM": ("month", r"(\d{2})"),
    "yyyy": ("year", r"(\d{4})"),
    "H": ("hour", r"(\d{1,2})"),
    "HH": ("hour", r"(\d{2})"),
    "mm": ("minute", r"(\d{2})"),
    "ss": ("second", r"(\d{2})"),
}


def compile_format(fmt: str) -> tuple[str, list[str]]:
    """Turn a pattern such as ``d/M/yyyy H:mm`` into (regex, field names)."""
    parts, names = ["^"], []
    for token in re.findall(r"yyyy|dd|MM|HH|mm|ss|d|M|H|.", fmt):
        if token in _FIELDS:
            name, rx = _FIELDS[token]
            if name in names:
                raise ValueError(f"field {name} repeated in format {fmt!r}")
            names.append(name)
            parts.append(rx)
        elif token.isalpha():
            raise ValueError(f"unsupported pattern letter {token!r} in {fmt!r}")
        else:
            parts.append(re.escape(token))
    parts.append("$")
    if not {"day", "month", "year"} <= set(names):
        raise ValueError(f"format {fmt!r} needs day, month and year")
    return "".join(parts), names


_ORDER = ("year", "month", "day", "hour", "minute", "second")
_DIGITS = "0123456789"


def format_shapes(fmt: str) -> dict[str, tuple[int, ...]]:
    """Every text shape ``fmt`` accepts, with where each field sits in it.

    A shape is the text with each digit written as ``9`` (``d/M/yyyy`` gives
    ``9/9/9999``, ``99/9/9999`` and so on). Its value is the 1-based start and
    the length of year, month, day, hour, minute and second, length 0 for a
    field the format lacks. Fields are digit runs between non-digit
    separators, so a shape fixes every field's place.
    """
    compile_format(fmt)
    tokens = re.findall(r"yyyy|dd|MM|HH|mm|ss|d|M|H|.", fmt)
    if any(t.isdigit() for t in tokens):
        raise ValueError(f"digits are not allowed as separators in {fmt!r}")
    widths = [
        ((1, 2) if t in ("d", "M", "H") else (len(t),)) if t in _FIELDS else (None,) for t in tokens
    ]
    shapes = {}
    for combo in itertools.product(*widths):
        shape, pos, spans = [], 1, {}
        for token, width in zip(tokens, combo):
            if width is None:
                shape.append(token)
                pos += len(token)
            else:
                spans[_FIELDS[token][0]] = (pos, width)
                shape.append("9" * width)
                pos += width
        shapes["".join(shape)] = tuple(v for name in _ORDER for v in spans.get(name, (0, 0)))
    return shapes


def _layout(text: Column, formats) -> Column:
    """The field layout of ``text`` as array<int>, null when no format fits.

    Formats are looked up by shape in one literal map; when two formats share
    a shape the earlier one wins.
    """
    entries: dict[str, tuple[int, ...]] = {}
    for fmt in formats:
        for shape, spans in format_shapes(fmt).items():
            entries.setdefault(shape, spans)
    table = F.create_map(
        *[x for shape, spans in entries.items() for x in (F.lit(shape), F.array(*[F.lit(v) for v in spans]))]
    )
    return F.try_element_at(table, F.translate(text, _DIGITS, "9" * len(_DIGITS)))


def _assemble(text: Column, layout: Column) -> Column:
    """A timestamp from ``text`` cut by ``layout``; null for impossible dates or times.

    Absent fields count as 0. The seconds are added to the minute, which
    avoids decimal seconds arithmetic.
    """

    def field(i: int) -> Column:
        start, length = layout.getItem(2 * i), layout.getItem(2 * i + 1)
        return F.when(length > 0, text.substr(start, length).cast("int")).otherwise(F.lit(0))

    y, mo, d, h, mi, sec = (field(i) for i in range(6))
    minute = F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0))
    # A parser rejects second 60; make_timestamp would roll it over.
    return F.when(layout.isNotNull() & (sec < 60), F.timestamp_add("SECOND", sec, minute))


def parse_login(col: Column | str, formats=None) -> Column:
    """Parse login text to ``timestamp_ntz``; unreadable text gives null.

    Surrounding white space is ignored. The text's shape picks the first
    format that accepts it, and the fields are cut out by position. For large
    plans prefer ``with_login``, which evaluates each stage once per row.
    """
    from letargo.policy import DEFAULT_LOGIN_FORMATS

    c = F.col(col) if isinstance(col, str) else col
    text = strip_space(c.cast("string"))
    return _assemble(text, _layout(text, formats or DEFAULT_LOGIN_FORMATS))


def with_login(df: DataFrame, src: str = "ultimo_login", dst: str = "login", formats=None) -> DataFrame:
    """Add ``dst``, the parsed ``src``, in three projections.

    The stripped text and its field layout are separate columns, so each is
    computed once per row and generated code stays small; the optimizer does
    not merge projections that would repeat a costly expression.
    """
    from letargo.policy import DEFAULT_LOGIN_FORMATS

    fmts = formats or DEFAULT_LOGIN_FORMATS
    staged = df.withColumn("__login_text", strip_space(F.col(src).cast("string")))
    staged = staged.withColumn("__login_layout", _layout(F.col("__login_text"), fmts))
    parsed = _assemble(F.col("__login_text"), F.col("__login_layout"))
    return staged.withColumn(dst, parsed).drop("__login_text", "__login_layout")


def idle_days(login: Column | str, as_of: dt.date, missing_days: int = 999) -> Column:
    """Whole days from ``login`` to midnight of ``as_of``, rounded down.

    A login later on the run date gives -1; a null login gives ``missing_days``.
    ``datediff`` counts calendar days, so one is taken off when the login is
    after its own midnight.
    """
    ts = F.col(login) if isinstance(login, str) else login
    day = F.to_date(ts)
    past_midnight = ts > day.cast("timestamp_ntz")
    days = F.datediff(F.lit(as_of), day) - F.when(past_midnight, 1).otherwise(0)
    return F.coalesce(days, F.lit(missing_days)).cast("int")


def floor_to_hour(ts: Column | str) -> Column:
    """The start of the hour holding a ``timestamp_ntz``, with no time zone involved.

    ``date_trunc`` works in the session time zone; this is plain arithmetic on
    microseconds since the epoch.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, t)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(3_600_000_000)), t)


def deadline_text(as_of: dt.date, grace_days: int = 14, fmt: str = "dd/MM/yyyy") -> Column:
    """The reply deadline of every notice of a run, as text."""
    return F.date_format(F.date_add(F.lit(as_of), grace_days), fmt)
