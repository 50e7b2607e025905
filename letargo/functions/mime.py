"""Internet mail messages assembled as column expressions.

Every message has the same shape: ``multipart/related`` holding a
``multipart/alternative`` part with one UTF-8 ``text/html`` part, optionally
followed by one inline image. Bodies are base64 encoded; Spark's ``base64``
already wraps lines at 76 characters with CRLF. Boundaries start with ``--``
and contain ``_``, which base64 text never holds, so no body can contain one.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column
from pyspark.sql import functions as F

CRLF = "\r\n"
RELATED_BOUNDARY = "letargo_related_boundary"
ALTERNATIVE_BOUNDARY = "letargo_alternative_boundary"

# Bytes of text per RFC 2047 encoded word, so a word stays within 75 characters.
_WORD_BYTES = 45


def encode_header_text(text: str) -> str:
    """Header text with CR and LF removed; non-ASCII text as encoded words."""
    text = " ".join(text.splitlines())
    if text.isascii():
        return text
    words, chunk = [], b""
    for ch in text:
        b = ch.encode("utf-8")
        if len(chunk) + len(b) > _WORD_BYTES:
            words.append(chunk)
            chunk = b""
        chunk += b
    if chunk:
        words.append(chunk)
    return " ".join(f"=?utf-8?b?{base64.b64encode(w).decode('ascii')}?=" for w in words)


def header_column(col: Column | str) -> Column:
    """A header value taken from data, with CR and LF replaced by spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[\r\n]+", " ")


def inline_image_part(content: Column | str, filename: str, cid: str, mime_type: str = "image/png") -> Column:
    """The MIME part of an inline image, including its opening delimiter."""
    c = F.col(content) if isinstance(content, str) else content
    head = CRLF.join(
        [
            f"--{RELATED_BOUNDARY}",
            f"Content-Type: {mime_type}",
            "MIME-Version: 1.0",
            "Content-Transfer-Encoding: base64",
            f"Content-ID: <{cid}>",
            f'Content-Disposition: inline; filename="{filename}"',
            "",
            "",
        ]
    )
    return F.concat(F.lit(head), F.base64(c), F.lit(CRLF))


def message(sender: Column, recipient: Column, subject: str, html: Column, image_part: Column | None = None) -> Column:
    """A complete message as text; ``image_part`` comes from inline_image_part."""
    head = CRLF.join(
        [
            "MIME-Version: 1.0",
            f'Content-Type: multipart/related; boundary="{RELATED_BOUNDARY}"',
            f"Subject: {encode_header_text(subject)}",
        ]
    )
    body_head = CRLF.join(
        [
            "",
            "",
            f"--{RELATED_BOUNDARY}",
            f'Content-Type: multipart/alternative; boundary="{ALTERNATIVE_BOUNDARY}"',
            "MIME-Version: 1.0",
            "",
            f"--{ALTERNATIVE_BOUNDARY}",
            'Content-Type: text/html; charset="utf-8"',
            "MIME-Version: 1.0",
            "Content-Transfer-Encoding: base64",
            "",
            "",
        ]
    )
    parts = [
        F.lit(head + CRLF + "From: "),
        header_column(sender),
        F.lit(CRLF + "To: "),
        header_column(recipient),
        F.lit(body_head),
        F.base64(F.encode(F.coalesce(html, F.lit("")), "UTF-8")),
        F.lit(f"{CRLF}--{ALTERNATIVE_BOUNDARY}--{CRLF}"),
    ]
    if image_part is not None:
        parts.append(F.coalesce(image_part, F.lit("")))
    parts.append(F.lit(f"--{RELATED_BOUNDARY}--{CRLF}"))
    return F.concat(*parts)
