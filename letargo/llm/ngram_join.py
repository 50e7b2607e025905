"""Link documents whose word n-gram sets have a Jaccard similarity of at least a threshold.

Documents and n-grams form a sparse incidence matrix; its product with its own transpose
holds the overlap of every pair. Most of that product is never formed:

- Documents with equal sets share one row.
- Two sets of ``n`` n-grams or fewer can only reach the threshold if they share one of the
  first ``n - ceil(threshold * n) + 1`` in any fixed order. Only these columns are
  multiplied. The order puts n-grams last that a first look at the leading columns found
  in several sets, and common ones behind rare ones, so shared passages stay out of the product.
- A pair is discarded where its sizes, less the n-grams that come before the shared column,
  rule the threshold out. At the first n-gram that two sets share, all earlier ones are unshared,
  so a pair that does reach the threshold passes there. Copies with many edits of their own fail.
- Each row carries parity bits of its set. Bits that differ between two rows prove at least as
  many unshared n-grams, which rules most of the remaining pairs out before any set is fetched.

What is left is counted exactly. As the result is components, a column with many similar
rows isn't multiplied out at once: each round compares a few leaders per column, the one with
the fewest n-grams of its own among them, with the others, and pairs already connected are
skipped. Once few rows stand apart, or a round removes less than a quarter of them, they are
compared with all others of their columns. No pair between different components is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.llm.batches import small_batches
from letargo.llm.components import components
from letargo.llm.sketches import in_bitmap, key_bitmap, sum_blocks
from letargo.llm.words import SPACED, Slice, Words, mix, shingles, slices, words
from letargo.session import materialize

CELLS = 1 << 20
PART = 1 << 18  # bytes of text hashed at a time; working arrays take some eighty times as much
BLOCK = 1 << 15
LEADERS = 4
PARITY_WORDS = 4
PARITY = "struct<" + ", ".join(f"p{i}: long" for i in range(PARITY_WORDS)) + ">"
PAIRS_PER_ROW = 32  # pairs left per incidence row at which leaders give way to full columns


def _owners(bounds: np.ndarray) -> np.ndarray:
    """Document of each n-gram, in the smallest integer type, which sorts fastest."""
    n = len(bounds) - 1
    return np.repeat(np.arange(n, dtype=np.min_scalar_type(n)), np.diff(bounds))


def _within(doc: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` regrouped by document."""
    return order[np.argsort(doc[order], kind="stable")]


def distinct_shingles(part: Slice, size: int) -> Words:
    """The n-gram set of each document, ascending."""
    found = shingles(words(part, SPACED), size)
    doc = _owners(found.bounds)
    order = _within(doc, np.argsort(found.hashes))
    hashes, doc = found.hashes[order], doc[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return Words(hashes[first], np.concatenate([[0], np.cumsum(np.bincount(doc[first], minlength=len(found.bounds) - 1))]))


def _set_ids(found: Words) -> np.ndarray:
    """One hash per set, the same for equal sets; 0 for empty ones."""
    ends = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found.hashes + np.uint64(1)), dtype=np.uint64)])
    total = ends[found.bounds[1:]] - ends[found.bounds[:-1]]
    n = np.diff(found.bounds)
    return np.where(n > 0, mix(total + n.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _parity(found: Words) -> pa.StructArray:
    """64 ``PARITY_WORDS`` bits per set: whether an odd number of its n-grams falls on each."""
    bits = np.uint64(1) << (found.hashes & np.uint64(63))
    word = (found.hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    columns = []
    for i in range(PARITY_WORDS):
        ends = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.where(word == i, bits, np.uint64(0)))])
        columns.append(pa.array((ends[found.bounds[1:]] ^ ends[found.bounds[:-1]]).view(np.int64)))
    return pa.StructArray.from_arrays(columns, [f"p{i}" for i in range(PARITY_WORDS)])


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) % CELLS


def _frequencies(size: int) -> Callable:
    """How often the n-grams of each cell occur; this only decides their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices(batch["text"], PART):
                np.add.at(total, _cell(shingles(words(part, SPACED), size).hashes), 1)
        for at in range(0, CELLS, BLOCK):
            yield pa.record_batch([pa.array([0], pa.int32()), pa.array([at]), pa.array([total[at : at + BLOCK].tobytes()])], names=["layer", "at", "counts"])

    return run


def _rows(size: int, percent: int, levels, shared=None) -> Callable:
    """Set id, size and leading columns of each document, rarest first, those known to be shared last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], PART):
                found = distinct_shingles(part, size)
                n = np.diff(found.bounds)
                doc = _owners(found.bounds)
                level = levels.value[_cell(found.hashes)]
                if shared is not None:
                    level[in_bitmap(found.hashes, shared.value)] += 64
                order = _within(doc, np.argsort(level, kind="stable"))
                lead = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
                rank = np.arange(len(doc)) - found.bounds[doc]
                kept = found.hashes[order][rank < lead[doc]].view(np.int64)
                ends = np.concatenate([[0], np.cumsum(lead)]).astype(np.int32)
                yield pa.record_batch(
                    [batch["doc_id"].slice(part.first, len(n)), pa.array(_set_ids(found)), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), pa.array(kept)), _parity(found)],
                    names=["doc_id", "set_id", "n_shingles", "columns", "parity"],
                )

    return run


def _vectors(size: int, bitmap) -> Callable:
    """Whole sets of the documents whose set id may be asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], PART):
                found = distinct_shingles(part, size)
                ids = _set_ids(found)
                wanted = in_bitmap(ids, bitmap.value)
                values = [found.hashes[found.bounds[i] : found.bounds[i + 1]].tobytes() for i in wanted]
                yield pa.record_batch([pa.array(ids[wanted]), pa.array(values, pa.binary())], names=["id", "vector"])

    return run


def _linked(percent: int) -> Callable:
    """Pairs whose exact overlap reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["vector_a"], batch["vector_b"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                overlap = int((both[1:] == both[:-1]).sum())
                keep.append(100 * overlap >= percent * (len(both) - overlap))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _reachable(a: Column, b: Column, percent: int) -> Column:
    """Whether two rows of a column (``n``, ``before``, ``parity``) allow the threshold if it is the first they share."""
    unshared = reduce(add, (F.bit_count(a["parity"][f"p{i}"].bitwiseXOR(b["parity"][f"p{i}"])) for i in range(PARITY_WORDS)))
    overlap = F.least(a["n"] - a["before"], b["n"] - b["before"], F.shiftright(a["n"] + b["n"] - unshared, 1))
    return overlap * 100 >= (a["n"] + b["n"] - overlap) * percent


def _near(row: Column, percent: int) -> Column:
    """Whether a row allows the threshold with a set of its own size; one side of every reachable pair does."""
    return (row["n"] - row["before"]) * 100 >= (row["n"] + row["before"]) * percent


def _commonest(leaders: str) -> Column:
    """The component that most of a column's leaders belong to."""
    counted = F.transform(leaders, lambda x: F.struct(F.size(F.filter(leaders, lambda y: y["component"] == x["component"])).alias("n"), x["component"].alias("component")))
    return F.array_max(counted)["component"]


def _link_sets(incidence: DataFrame, docs: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Component of every set that is linked with another: ``id``, ``component``."""
    spark = incidence.sparkSession
    links, labels = None, spark.createDataFrame([], "id long, component long")

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        chosen = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/pairs-{name}")
        if chosen.isEmpty():
            return chosen
        wanted = spark.sparkContext.broadcast(key_bitmap(chosen.select(F.explode(F.array("a", "b")).alias("id")), "id"))
        vectors = materialize(docs.select("text").mapInArrow(_vectors(size, wanted), "id long, vector binary").dropDuplicates(["id"]), f"{folder}/vectors-{name}")
        sides = [vectors.select(F.col("id").alias(s), F.col("vector").alias(f"vector_{s}")) for s in "ab"]
        return materialize(chosen.join(sides[0], "a").join(sides[1], "b").select("a", "b", "vector_a", "vector_b").mapInArrow(_linked(percent), "a long, b long"), f"{folder}/links-{name}")

    step, n_rows, before = 0, incidence.count(), 0
    while True:
        placed = incidence.join(labels, "id", "left").select("column", F.struct("id", "cell.n", "cell.before", "cell.parity", F.coalesce("component", "id").alias("component")).alias("cell"))
        near = _near(F.col("cell"), percent)
        ranks = [F.xxhash64("cell.id", F.lit(step * LEADERS + i)) for i in range(LEADERS)]
        leaders = F.array(F.min_by("cell", F.struct("cell.before", ranks[0])), *(F.min_by("cell", F.struct(~near, rank)) for rank in ranks[1:]))
        heads = placed.groupBy("column").agg(
            leaders.alias("leaders"), F.count(F.lit(1)).alias("size"), F.count_if(near).alias("n_near"), F.min("cell.component").alias("low"), F.max("cell.component").alias("high")
        )
        open_rows = materialize(placed.join(heads.where("low != high and n_near > 0").drop("low", "high"), "column"), f"{folder}/open-{step}")
        apart = open_rows.where(F.col("cell.component") != _commonest("leaders"))
        left = apart.agg(F.sum(F.when(near, F.col("size")).otherwise(F.col("n_near")))).first()[0] or 0
        if not left or (step and (left <= PAIRS_PER_ROW * n_rows or 4 * left > 3 * before)):
            break
        led = open_rows.select("cell", F.explode("leaders").alias("leader")).where(F.col("cell.component") != F.col("leader.component"))
        pairs = led.where(_reachable(F.col("cell"), F.col("leader"), percent)).select(F.col("cell.id").alias("a"), F.col("leader.id").alias("b"))
        found = compare(pairs, str(step))
        links = found if links is None else links.unionAll(found)
        labels = components(links, f"{folder}/components-{step}")
        before, step = left, step + 1
    others = open_rows.select("column", F.col("cell").alias("other"))
    rest = apart.join(others, "column").where((F.col("cell.component") != F.col("other.component")) & _reachable(F.col("cell"), F.col("other"), percent))
    found = compare(rest.select(F.col("cell.id").alias("a"), F.col("other.id").alias("b")), "rest")
    return components(found if links is None else links.unionAll(found), f"{folder}/components")


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of each row of ``docs`` (``doc_id``, ``text``) under links of at least ``percent`` % similarity.

    Words are split at ASCII white space, A-Z lower-cased; a text of fewer than ``size`` words,
    but not none, is one n-gram. Returns doc_id, n_shingles, component_id (smallest id
    reachable). Texts without words link with nothing. Repeated rows are linked; rows
    without an id belong to a component but never name it unless it has no id at all.
    Other columns are ignored; an empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = docs.select("text").mapInArrow(_frequencies(size), "layer int, at long, counts binary").repartition("at").mapInArrow(sum_blocks, "layer int, at long, counts binary")
    levels = np.zeros(CELLS, np.uint8)
    for row in blocks.collect():  # CELLS counts in all
        levels[row["at"] : row["at"] + BLOCK] = np.log2(np.frombuffer(row["counts"], np.int64) + 1)
    levels = context.broadcast(levels)
    schema = "doc_id long, set_id long, n_shingles long, columns array<long>, parity " + PARITY
    half = F.shiftright("set_id", 32).cast("int")
    leading = docs.mapInArrow(_rows(size, percent, levels), schema).select(half.alias("half"), F.explode("columns").alias("column"))
    repeated = leading.groupBy("column").agg(F.min("half").alias("low"), F.max("half").alias("high")).where("low != high")
    shared = context.broadcast(key_bitmap(repeated, "column"))
    rows = materialize(docs.mapInArrow(_rows(size, percent, levels, shared), schema), f"{folder}/rows")

    sets = rows.where("n_shingles > 0").groupBy(F.col("set_id").alias("id")).agg(F.min("doc_id").alias("first_id"))
    cells = rows.select(F.posexplode("columns").alias("before", "column"), F.col("set_id").alias("id"), F.col("n_shingles").alias("n"), "parity")
    cells = cells.select("column", "id", F.struct("n", "before", "parity").alias("cell"))
    spread = cells.groupBy("column").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("column")
    incidence = materialize(cells.join(spread, "column").distinct(), f"{folder}/incidence")
    labels = _link_sets(incidence, docs, size, percent, folder)

    named = sets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = materialize(named.join(names, "component").select(F.col("id").alias("set_id"), "component_id"), f"{folder}/members")
    return rows.join(members, "set_id", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
