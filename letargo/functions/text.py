"""Text cleaning and HTML escaping as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# HTML-special characters and their entities; '&' must be replaced first so
# that no entity is escaped twice.
HTML_ENTITIES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&#34;"),
    ("'", "&#39;"),
)


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space of any Unicode kind.

    Spark's one-argument trim() removes only spaces; given a character set it
    removes any of them from both ends, without a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def normalize_email(col: Column | str) -> Column:
    """Strip surrounding white space and lower-case; null or blank gives null.

    Nothing else is checked: text that is not an address is kept.
    """
    return F.nullif(F.lower(strip_space(col)), F.lit(""))


def html_escape(col: Column | str) -> Column:
    """Escape & < > " ' for HTML text and attribute values."""
    c = F.col(col) if isinstance(col, str) else col
    for raw, entity in HTML_ENTITIES:
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def as_text(col: Column | str) -> Column:
    """A value as text, with null as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))
