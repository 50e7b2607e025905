"""Mix sources to target weights by entropy balancing.

Among all document rates that give each source its target number of words, the
balanced ones are closest in relative entropy to the prior rates. They are the
prior tilted exponentially by one multiplier per source, capped at ``cap``.
Newton steps on the convex dual find the multipliers; each step is one grouped
sum over the documents. Rates then become whole copies: within blocks of one
source, documents are taken from long to short and the rounding error is carried
on, so a block misses its share by about half its shortest document.

A source may hold any share of the rows: sums are pre-aggregated, and rounding
works on blocks of about ``BLOCK_ROWS`` documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.operators.ordering import ordinal
from letargo.session import materialize

BLOCK_ROWS = 20_000
TOLERANCE = 1e-9
MAX_STEPS = 50


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: float, folder: str) -> DataFrame:
    """Targets of all sources: shares by weight of the total size, none above ``cap`` times its size.

    ``sizes`` has ``source``, ``source_size`` and ``n_docs``. Sources by code
    point, null last, take the weights in turn. What exceeds a source's cap is
    shared anew among the others by weight. Adds ``source_no`` and ``target``.
    """
    numbered = ordinal(sizes, [F.col("source").asc_nulls_last()], f"{folder}/sources", "source_no")
    turn = F.array(*(F.lit(float(w)) for w in weights))
    table = materialize(
        numbered.withColumn("weight", F.element_at(turn, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))),
        f"{folder}/weights",
    )
    limit = F.col("source_size") * F.lit(cap)
    unit = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(unit)
        total, held, open_weight = table.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        raised = (total - held) / open_weight if open_weight else unit
        if raised <= unit * (1 + 1e-12):
            break
        unit = raised
    return table.withColumn("target", F.least(limit, F.col("weight") * F.lit(unit))).drop("weight")


def tilt(docs: DataFrame, targets: DataFrame, cap: float, folder: str) -> DataFrame:
    """Multiplier of each source: Newton steps on the dual until every target is met.

    ``docs`` has ``source_no``, ``size`` and ``prior``; a document's rate is
    ``least(cap, prior * exp(multiplier))``. A source whose documents all reach
    the cap stays there.
    """
    start = F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.log(F.col("target") / F.col("source_size")))
    state = materialize(targets.select("source_no", "target", start.alias("multiplier")), f"{folder}/tilt-0")
    words, rate = F.col("size"), F.col("prior") * F.exp("multiplier")
    for step in range(1, MAX_STEPS + 1):
        sums = (
            docs.join(state, "source_no")
            .groupBy("source_no")
            .agg(F.sum(words * F.least(F.lit(cap), rate)).alias("got"), F.sum(F.when(rate < cap, words * rate).otherwise(0.0)).alias("slope"))
        )
        gap = F.col("target") - F.col("got")
        moving = (F.abs(gap) > F.col("target") * TOLERANCE) & (F.col("slope") > 0)
        move = F.when(moving, F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / F.col("slope")))).otherwise(0.0)
        state = materialize(
            state.join(sums, "source_no", "left").select("source_no", "target", (F.col("multiplier") + F.coalesce(move, F.lit(0.0))).alias("multiplier"), move.alias("move")),
            f"{folder}/tilt-{step}",
        )
        if not state.where(F.abs("move") > TOLERANCE).limit(1).count():
            break
        state = state.drop("move")
    return state.select("source_no", "multiplier")


def _round_block(cap: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        owed, copies = 0.0, []
        for size, rate in zip(block["size"].tolist(), block["rate"].tolist(), strict=True):
            owed += size * rate
            n = min(cap, max(0, round(owed / size))) if size else min(cap, round(rate))
            owed -= n * size
            copies.append(n)
        block["copies"] = copies
        return block[["doc_id", "source", "size", "source_size", "target", "copies"]]

    return run


def mix_sources(
    docs: DataFrame, folder: str, weights: tuple[int, ...] = (1, 2, 3), cap: int = 3, prior: Column | None = None
) -> DataFrame:
    """Copies of each document in a mix whose sources meet their target sizes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``prior`` is a document's own rate before balancing (default 1).
    Returns one row per row: doc_id, source, size, source_size, target, copies.
    Null and empty texts have size 0 and add no words. Null sources count as one
    source. Repeated ids are separate documents; rows alike in id and size may
    swap their copies. An empty table gives no rows.
    """
    slim = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (prior if prior is not None else F.lit(1.0)).cast("double").alias("prior")),
        f"{folder}/sizes",
    )
    sums = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = materialize(source_targets(sums, weights, cap, folder), f"{folder}/targets")
    numbered = slim.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    rated = numbered.join(tilt(numbered.select("source_no", "size", "prior"), targets, cap, folder), "source_no").withColumn(
        "rate", F.coalesce(F.least(F.lit(float(cap)), F.col("prior") * F.exp("multiplier")), F.lit(0.0))
    )
    blocks = F.ceil(F.col("n_docs") / F.lit(BLOCK_ROWS))
    return (
        rated.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .groupBy("source_no", "block")
        .applyInPandas(_round_block(cap), "doc_id long, source string, size long, source_size long, target double, copies int")
    )
