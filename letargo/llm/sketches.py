"""Fixed-size summaries of unbounded key sets, for tasks to look up without a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 26


def key_bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """``BITMAP_BITS`` bits, as bytes, with the bit of every key in ``column`` set: a 64-bit hash whose low bits are well mixed."""
    slots = rows.select(F.col(column).bitwiseAND(F.lit(BITMAP_BITS - 1)).alias("slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(bits).toArrow()
    bitmap = np.zeros(BITMAP_BITS >> 6, "<i8")
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint8)


def in_bitmap(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Positions of the keys whose bit is set: all that were added, and a few others."""
    slot = keys.view(np.int64) & (BITMAP_BITS - 1)
    return np.flatnonzero(bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose integer ``column`` stands in ``ids``, null excepted.

    A bitmap of ``BITMAP_BITS`` hashed ids, sent to all tasks, first rules out nearly all other
    rows, so a join of long texts with many ids shuffles little more than what it returns.
    """
    slot = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITMAP_BITS))
    block, bit = F.shiftright(slot, 15), slot.bitwiseAND(F.lit((1 << 15) - 1))
    bitmap = ids.where(F.col(column).isNotNull()).groupBy(block.alias("__block")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.expr("1 << cast(__bit & 7 as int)")
    likely = rows.join(F.broadcast(bitmap), block == F.col("__block")).withColumn("__bit", bit).where(byte.bitwiseAND(marked) != 0)
    # An inner join, as Spark would do a semi join first, with all rows.
    return likely.join(ids.select(column).distinct(), column).select(*rows.columns)


def tally(parts: Iterator[tuple[np.ndarray, np.ndarray]], limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up counts of 64-bit keys: each key once, or once more for every ``limit`` different keys held."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([np.zeros(0, np.int64), *(k for k, _ in held)]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, np.concatenate([np.zeros(0, np.int64), *(n for _, n in held)]))
        return keys, total

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > 2 * limit:
            held = [merged()]
            size = len(held[0][0])
            if size > limit:
                yield held.pop()
                size = 0
    yield merged()


def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of counts (``layer``, ``at``, ``counts``) that this task owns, one at a time."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for layer, at, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = np.frombuffer(counts, np.int64)
            totals[layer, at] = totals[layer, at] + own if (layer, at) in totals else own
    keys = list(totals)
    yield pa.record_batch(
        [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int64()), pa.array([totals[k].tobytes() for k in keys], pa.binary())],
        names=["layer", "at", "counts"],
    )
