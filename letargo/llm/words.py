"""Vectorised word hashing for Arrow text columns.

Texts are taken as UTF-8 bytes and cut into slices of whole documents, so the
working arrays stay a small multiple of ``SLICE`` bytes (or of the longest
document). A word is a maximal run of bytes that a 256-entry table does not
mark as separators; its 64-bit hash depends on its bytes alone, so equal words
hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_powers: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    """Documents ``first`` .. ``first + len(offsets) - 2`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word hashes of a slice; document i has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


def byte_table(separators: bytes) -> np.ndarray:
    """Random code of each byte, 0 for separators; A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and every non-ASCII character.
ALNUM = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def slices(texts: pa.Array, limit: int = SLICE) -> Iterator[Slice]:
    """Cut a string column into slices of whole documents of about ``limit`` bytes; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Slice(first, raw[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def _power(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def words(part: Slice, table: np.ndarray) -> Words:
    """Hash every word of a slice."""
    code = table[part.data]
    inside = code != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = part.offsets[:-1][part.offsets[:-1] < len(code)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, part.offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds)
    code *= _power(_BASE, len(code))
    return Words(mix(np.add.reduceat(code, starts) * _power(_INVERSE, len(code))[starts]), bounds)


def shingles(found: Words, k: int) -> Words:
    """Hashes of all runs of ``k`` words; a document of fewer words, but not none, is one run."""
    h, bounds = found
    counts = np.diff(bounds)
    n = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    starts = np.repeat(bounds[:-1] - out[:-1], n) + np.arange(out[-1])
    rest = np.repeat(bounds[1:], n) - starts
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([h, np.zeros(k, np.uint64)])
    for i in range(k):
        total = mix(total * np.uint64(_BASE) + np.where(i < rest, padded[starts + i], np.uint64(0)))
    return Words(total, out)
