"""Message templates with ``{{NAME}}`` placeholders, rendered as one concat.

A template is split once, when the plan is built, into literal text and
placeholder names. Rendering a row is then a single ``concat`` of literals and
bound columns: one pass, so text that comes from a value is never scanned for
placeholders again, and everything stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.functions.text import as_text, html_escape

# '{{', optional spaces, a name, optional spaces, '}}'.
PLACEHOLDER = re.compile(r"\{\{ *([A-Za-z_][A-Za-z0-9_]*) *\}\}")


@dataclass(frozen=True)
class Template:
    """Literal pieces interleaved with placeholder names."""

    pieces: tuple[str, ...]
    names: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> "Template":
        pieces, names, pos = [], [], 0
        for m in PLACEHOLDER.finditer(text):
            pieces.append(text[pos:m.start()])
            names.append(m.group(1))
            pos = m.end()
        pieces.append(text[pos:])
        return cls(tuple(pieces), tuple(names))

    def render(self, bindings: dict, escape: bool = True, raw=()) -> Column:
        """A column holding the rendered text for every row.

        ``bindings`` maps names to columns or Python values. Values are
        HTML-escaped unless ``escape`` is false or the name is in ``raw``; a
        null value or an unbound name renders as empty text.
        """
        parts: list[Column] = []
        for i, name in enumerate(self.names):
            if self.pieces[i]:
                parts.append(F.lit(self.pieces[i]))
            if name in bindings:
                value = bindings[name]
                value = value if isinstance(value, Column) else F.lit(value)
                value = as_text(value)
                if escape and name not in raw:
                    value = html_escape(value)
                parts.append(value)
        if self.pieces[-1] or not parts:
            parts.append(F.lit(self.pieces[-1]))
        return F.concat(*parts) if len(parts) > 1 else parts[0]


def load_template(templates: DataFrame, name: str) -> Template:
    """Fetch template ``name`` from a (nombre, html) table.

    The table is a handful of configuration rows; at most two rows are
    fetched, to detect a duplicated name, and their size is checked.
    """
    rows = (
        templates.where(F.col("nombre") == name)
        .select("html")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one template named {name!r}, found {len(rows)}")
    return Template.parse(rows[0]["html"])
