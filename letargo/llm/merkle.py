"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree per group, ordered within it; the groups' roots are the
leaves of a last tree. Of each tree only every ``STEP``-th level is stored. Proofs go from
the top down: a task takes the stored nodes below one node of the next stored level, hashes
the levels between again, writes each node's siblings and forgets the rest. No task sees
more than 2 ** ``STEP`` nodes of a tree at a time, whatever the size of its group.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.llm.numbering import number_rows
from letargo.session import materialize

STEP = 8
_PATH = "array<struct<left: string, right: string>>"
_NODE = "tree string, position long, height int, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all columns, each as ``<bytes>:<value>``, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(digests: list[str], count: int) -> list[list[str]]:
    """``digests`` and the ``count`` levels above them; a node without a partner is hashed alone."""
    out = [digests]
    for _ in range(count):
        below = out[-1]
        out.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return out


def _summit(level: int):
    """Of the stored nodes below one node, that node; trees that end lower keep their root."""

    def run(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        tree, height = nodes["tree"][0].as_py(), nodes["height"][0].as_py()
        top = _levels(nodes["digest"].to_pylist(), min(STEP, max(height - level, 0)))[-1][0]
        return pa.table({"tree": [tree], "position": [nodes["position"][0].as_py() >> STEP], "height": pa.array([height], pa.int32()), "digest": [top]})

    return run


def _siblings(level: int):
    """Paths of the stored nodes below one node, which has its own path already."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        levels = _levels(nodes["digest"].to_pylist(), min(STEP, max(nodes["height"][0].as_py() - level, 0)))[:-1]
        left, right, ends = [], [], [0]
        rest = above["path"][0].as_py()
        for i in range(len(nodes)):
            for k, row in enumerate(levels):
                at = i >> k
                left.append(row[at - 1] if at % 2 else "")
                right.append(row[at + 1] if at % 2 == 0 and at + 1 < len(row) else "")
            left += [s["left"] for s in rest]
            right += [s["right"] for s in rest]
            ends.append(len(left))
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        out = nodes.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
        return out

    return run


def _grow(leaves: DataFrame, order: list[str], folder: str) -> list[DataFrame]:
    """Every stored level of all trees, from the leaves (``tree``, ``digest``) to one root per tree."""
    placed = number_rows(leaves, "tree", order, f"{folder}/numbered")
    bits = F.when(F.col("group_rows") > 1, F.length(F.bin(F.col("group_rows") - 1))).otherwise(0)
    levels = [materialize(placed.withColumn("height", bits.cast("int")).drop("group_rows"), f"{folder}/level-0")]
    highest = levels[0].agg(F.max("height")).first()[0] or 1
    for level in range(0, highest, STEP):
        blocks = levels[-1].select("tree", "position", "height", "digest").groupBy("tree", F.shiftright("position", STEP))
        levels.append(materialize(blocks.applyInArrow(_summit(level), _NODE), f"{folder}/level-{level + STEP}"))
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add path, subroot and root to the leaves; ``above`` has those of each tree's root."""
    for number in reversed(range(len(levels) - 1)):
        nodes = levels[number]
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", F.shiftright("position", STEP).alias("block"))
        paths = above.select("tree", F.col("position").alias("block"), "path", "subroot", "root").groupBy("tree", "block")
        above = blocks.cogroup(paths).applyInArrow(_siblings(number * STEP), f"{kept}, path {_PATH}, subroot string, root string")
    return above


def manifest(leaves: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Add to each row its proof against one root over all rows.

    ``leaves`` has the row's ``digest`` (see ``row_digest``), the column ``group`` and those in
    ``order``; other columns are kept, but ``tree``, ``position``, ``height``, ``path``,
    ``subroot`` and ``root`` are taken. Groups are ordered as UTF-8 text, null first. Rows of a
    group are ordered by ``order``, nulls first, then by digest, so repeated rows have a fixed
    place. New columns: subroot, root and path, the siblings from the leaf up: digests to the
    left and right, empty where there is none. An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    trees = _grow(leaves.withColumn("tree", name), [*order, "digest"], f"{folder}/rows")
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    whole = _grow(tops, ["member"], f"{folder}/groups")
    root = whole[-1].select("tree", F.lit(0).cast("long").alias("position"), F.array().cast(_PATH).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(whole, root).select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    return _descend(trees, above).drop("tree", "position", "height")


def folded(digest: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf's digest and its path."""
    leaf = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column | str = "path") -> Column:
    """SHA-256 over all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
