"""All conversations as one tree of shared beginnings, with totals below every node.

Each distinct sequence of first turns is a node, named by a 128-bit digest. Nodes are dealt
to shards as whole subtrees. In a shard, a minimal perfect hash gives every digest a slot in
flat arrays; counts go there, and each depth, deepest first, is added to its parents' slots.

Subtrees are cut where few enough conversations pass: below such a cut a shard holds at
most ``light`` of them. What is above the cuts are at most ``HEAVY`` nodes, as each takes
more than its share of all turns; they make up one last shard. Nodes of a single
conversation need no arrays: nothing branches below them and nothing is shared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letargo.llm.numbering import number_rows
from letargo.llm.words import mix
from letargo.session import materialize

HEAVY = 1 << 20
LIGHT = 256
SHARD_NODES = 1 << 16
_BLOCK_BITS = 12  # turns of a conversation, or ids of equal conversations, handled at a time


class NodeTable:
    """A slot from 0 to n - 1 for each of n distinct 128-bit digests.

    Digests that fall alone into a place of a table twice their number take it; the others
    try the next, smaller table.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.tables: list[np.ndarray] = []
        rest, used = np.arange(len(high)), 0
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        while len(rest):
            place = self._places(high[rest], low[rest], 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            table = np.where(alone, used + np.cumsum(alone) - 1, -1)
            settled = alone[place]
            slots = table[place[settled]]
            self.high[slots], self.low[slots] = high[rest[settled]], low[rest[settled]]
            self.tables.append(table)
            used += int(alone.sum())
            rest = rest[~settled]

    def _places(self, high: np.ndarray, low: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        seed = np.uint64(len(self.tables) if level is None else level)
        return (mix(high + mix(low + seed)) % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        out, rest = np.full(len(high), -1), np.arange(len(high))
        for level, table in enumerate(self.tables):
            slot = table[self._places(high[rest], low[rest], len(table), level)]
            same = (slot >= 0) & (self.high[slot] == high[rest]) & (self.low[slot] == low[rest])
            out[rest[same]] = slot[same]
            rest = rest[slot < 0]
        return out


def _accumulate(nodes: pa.Table) -> pa.Table:
    """Add ``leaves`` and ``saved`` of every node to all nodes above it in the same shard."""
    high, low, up_high, up_low = (np.asarray(nodes[c].fill_null(0), np.int64).view(np.uint64) for c in ("high", "low", "up_high", "up_low"))
    depth = np.asarray(nodes["depth"])
    table = NodeTable(high, low)
    slot = table.slots(high, low)
    parent = np.empty(len(slot), np.int64)
    parent[slot] = np.where(depth > 0, table.slots(up_high, up_low), -1)
    totals = np.empty((2, len(slot)), np.int64)
    totals[:, slot] = [np.asarray(nodes["leaves"]), np.asarray(nodes["saved"])]
    order = slot[np.argsort(-depth, kind="stable")]
    for level in np.split(order, np.flatnonzero(np.diff(np.sort(-depth))) + 1):
        inside = level[parent[level] >= 0]
        for total in totals:
            np.add.at(total, parent[inside], total[inside])
    return pa.table({"high": nodes["high"], "low": nodes["low"], "n_leaves": totals[0, slot], "saved_tokens": totals[1, slot]})


def _sums(nodes: DataFrame) -> DataFrame:
    given = nodes.select("shard", "high", "low", "up_high", "up_low", "depth", "leaves", "saved")
    return given.groupBy("shard").applyInArrow(_accumulate, "high long, low long, n_leaves long, saved_tokens long")


def turns_of(conversations: DataFrame, folder: str) -> DataFrame:
    """Numbered turns: ``conv_id``, ``position``, ``group_rows``, ``digest`` of role and text, ``chars``.

    Turns are ordered by ``turn``, null first, then by role and digest, so repeated turns have a
    fixed place. Null roles and texts count as empty; rows without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.length(text).cast("long").alias("chars"),
    )
    return number_rows(turns, "conv_id", ["turn", "role", "digest"], folder).drop("turn", "role")


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Add the digest of each beginning (``high``, ``low``) and of the one before it."""
    rows = turns.withColumn("block", F.shiftright("depth", _BLOCK_BITS))
    for name, seed in (("high", 1), ("low", 2)):
        rows = rows.withColumn(f"own_{name}", F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "digest")).otherwise(0))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("own_high").alias("all_high"), F.bit_xor("own_low").alias("all_low"))
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(f"all_{n}").over(before), F.lit(0)).alias(f"before_{n}") for n in ("high", "low")])
    rows = rows.select("*", *[F.bit_xor(f"own_{n}").over(within).alias(f"to_{n}") for n in ("high", "low")]).join(blocks, ["conv_id", "block"])
    for name in ("high", "low"):
        rows = rows.withColumn(name, F.col(f"to_{name}").bitwiseXOR(F.col(f"before_{name}")))
        rows = rows.withColumn(f"up_{name}", F.when(F.col("depth") > 0, F.col(name).bitwiseXOR(F.col(f"own_{name}"))))
    return rows.select("conv_id", "depth", "high", "low", "up_high", "up_low", "chars")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ``ids`` of consecutive rows with one digest."""
    node, state = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids"))):
            if node != (high, low):
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield _ended(done)
    if node is not None:
        yield _ended([(*node, state.hexdigest())])


def _ended(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"high": pa.int64(), "low": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))


def _end_digests(paths: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of conversations that end there, in order."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct("high", "low"), "depth").alias("end")).select("conv_id", "end.*")
    parts = ends.groupBy("high", "low", F.shiftright("conv_id", _BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    ordered = parts.repartition("high", "low").sortWithinPartitions("high", "low", "block")
    return ordered.mapInArrow(_hash_ids, "high long, low long, ends_sha256 string")


def prefix_tree(turns: DataFrame, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``position`` (from 0, without gaps), ``digest`` and ``chars``, as
    ``turns_of`` gives them; ``ids`` names all conversations (``conv_id``) where some may have
    no turn. Returns, per node, conv_id (the
    smallest that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves (beginnings
    below it, itself included, that nothing follows), saved_tokens (characters that
    conversations below it share with an earlier one) and ends_sha256 (digest of the ids of
    conversations that end there). Without conversations there are no rows.
    """
    spark, key = turns.sparkSession, ["high", "low"]
    roots = (ids or turns).select("conv_id").distinct().select("conv_id", F.lit(0).alias("depth"), F.lit("").alias("digest"), F.lit(0).alias("chars"))
    steps = roots.unionByName(turns.select("conv_id", (F.col("position") + 1).alias("depth"), "digest", "chars"))
    paths = materialize(_with_prefixes(steps), f"{folder}/paths")
    counted = paths.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_convs"),
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "up_high", "up_low", "chars")],
    )
    counted = materialize(counted, f"{folder}/counted")
    children = counted.where("depth > 0").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low"))
    children = children.agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = counted.join(children, key, "left").fillna(0, ["n_children", "single"])
    nodes = nodes.withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")))
    nodes = materialize(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), f"{folder}/nodes")

    light = max(LIGHT, math.ceil(paths.count() / HEAVY))
    heavy = materialize(nodes.where(F.col("n_convs") > light), f"{folder}/heavy")
    above = F.broadcast(heavy.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id")))
    shared = nodes.where(F.col("n_convs").between(2, light))
    shards = max(1, math.ceil(shared.count() / SHARD_NODES), spark.sparkContext.defaultParallelism)
    cut = paths.join(F.broadcast(heavy.select(*key)), key, "left_anti").groupBy("conv_id").agg(F.min_by(F.struct(*key), "depth").alias("cut"))
    cut = cut.select("conv_id", F.pmod(F.xxhash64("cut"), F.lit(shards)).alias("shard"))
    below = materialize(_sums(shared.join(cut, "conv_id")), f"{folder}/below")
    up = ["up_high", "up_low"]
    brought = below.join(shared.select(*key, *up), key).join(above, up).groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low"))
    brought = brought.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    top = heavy.join(brought, key, "left").fillna(0, ["more_leaves", "more_saved"])
    top = top.withColumn("leaves", F.col("leaves") + F.col("more_leaves")).withColumn("saved", F.col("saved") + F.col("more_saved"))
    sums = below.unionByName(_sums(top.withColumn("shard", F.lit(0))))

    parents = nodes.where(F.col("n_convs") <= light).select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(above, up).unionByName(nodes.join(above, up, "left_anti").join(parents, up, "left"))
    placed = placed.join(sums, key, "left").join(_end_digests(paths), key, "left")
    return placed.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
