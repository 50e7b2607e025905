"""Canonical length-limited Huffman codes for arrays of small integers.

Codes are told by their lengths alone: symbols sorted by (length, symbol) take
consecutive code words. Every stream starts on a 32-bit border and has a
checkpoint, the bit offset of each ``STRIDE``-th symbol. Decoding steps all
stretches between checkpoints at once through one lookup table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STRIDE = 128
MAX_BITS = 18  # at most 25, so that a code fits into a 32-bit window at any bit offset


class Code(NamedTuple):
    """Code word and length by symbol; length 0 marks a symbol that has none."""

    words: np.ndarray
    lengths: np.ndarray


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal lengths of at most ``limit`` bits (package-merge); symbols that don't occur get 0.

    The limit is raised where the symbols need more.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    n = len(used)
    if n <= 1:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(n - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = np.asarray(counts, np.float64)[used]
    row, from_leaf = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        merged = np.concatenate([leaves, row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)])
        order = np.argsort(merged, kind="stable")
        row = merged[order]
        from_leaf.append(order < n)
    take, sizes = 2 * n - 2, np.zeros(n, np.uint8)
    for leaf in reversed(from_leaf):
        own = int(leaf[:take].sum())
        sizes[:own] += 1
        take = 2 * (take - own)
    lengths[used] = sizes
    return lengths


def canonical(lengths: np.ndarray) -> Code:
    """Consecutive code words in order of (length, symbol)."""
    words = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        step = np.uint64(1) << (top - lengths[order].astype(np.uint64)).astype(np.uint64)
        start = np.concatenate([np.zeros(1, np.uint64), np.cumsum(step)[:-1]])
        words[order] = start >> (top - lengths[order]).astype(np.uint64)
    return Code(words, lengths)


def decoding_table(code: Code) -> tuple[np.ndarray, int]:
    """Symbol * 32 + length for every window of the longest code's bits, and that number of bits."""
    top = max(1, int(code.lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(code.lengths)), code.lengths))
    order = order[code.lengths[order] > 0]
    table = np.repeat(order * 32 + code.lengths[order], 1 << (top - code.lengths[order].astype(np.int64)))
    return np.concatenate([table, np.ones((1 << top) - len(table), np.int64)]), top


def encode(ids: np.ndarray, bounds: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode the streams ``ids[bounds[i]:bounds[i + 1]]``.

    Returns the bits as big-endian 32-bit words with the border of each stream
    in them, and the checkpoints with the border of each stream in those.
    """
    length = code.lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(length)])
    n_words = (ends[bounds[1:]] - ends[bounds[:-1]] + 31) >> 5
    borders = np.concatenate([[0], np.cumsum(n_words)])
    counts = np.diff(bounds)
    at = ends[:-1] + np.repeat(borders[:-1] * 32 - ends[bounds[:-1]], counts)
    out = np.zeros(int(borders[-1]) + 1, np.uint64)
    if len(ids):
        value = code.words[ids] << (64 - (at & 31) - length).astype(np.uint64)
        word = at >> 5
        heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        out[word[heads]] += np.add.reduceat(value >> np.uint64(32), heads)
        out[word[heads] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), heads)
    n_marks = -(-counts // STRIDE)
    mark_borders = np.concatenate([[0], np.cumsum(n_marks)])
    nth = np.arange(mark_borders[-1]) - np.repeat(mark_borders[:-1], n_marks)
    marked = np.repeat(bounds[:-1], n_marks) + nth * STRIDE
    marks = at[marked] - np.repeat(borders[:-1] * 32, n_marks) if len(marked) else np.zeros(0, np.int64)
    return out[:-1].astype(">u4"), borders, marks.astype("<u4"), mark_borders


def decode(bits: bytes, starts: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, int]) -> np.ndarray:
    """Decode stretches that start at the bit offsets ``starts`` and hold ``counts`` symbols, in order."""
    lookup, top = table
    raw = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    out = np.zeros(int(counts.sum()), np.uint32)
    longest_first = np.argsort(-counts, kind="stable")
    at, to = starts[longest_first].astype(np.int64), (np.cumsum(counts) - counts)[longest_first]
    left = np.searchsorted(-counts[longest_first], -np.arange(counts.max(initial=0)), "left")
    for step, lanes in enumerate(left.tolist()):
        here = at[:lanes]
        found = lookup[(window[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - top)]
        out[to[:lanes] + step] = found >> 5
        here += found & 31
    return out
