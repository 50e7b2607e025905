"""Find personal data, and the words that give it away.

Patterns find the protected entities: e-mail and IP addresses, payment cards and
phone numbers. Co-occurrence in whole documents, over the whole corpus, then estimates
how much a word discloses an entity: a word is revealing when it shares at least
``support`` documents with one entity, in as many different surroundings (so copies of
one passage count once), most documents that hold the word hold that entity, and seeing
the word makes the entity at least ``bits`` bits more likely. Such words are marked
wherever they stand, for removal or a general label.

Word tables stay distributed. Tasks get a bitmap of the words in question, of a
fixed size, which only saves rows; an exact join follows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.llm.sketches import in_bitmap, key_bitmap, tally
from letargo.llm.words import ALNUM, slices, words
from letargo.session import materialize

KINDS = ("email", "ip", "card", "phone")
REACH = 60  # characters on either side that count as surroundings

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of all entities, by kind and start.

    Matches of one kind don't overlap and are taken from the left; one that fails
    its check (range, length, check digit) is dropped without another try.
    """
    found, free = [], 0
    for host in _HOST.finditer(text) if "@" in text else ():
        local = text[max(free, text.rfind("@", 0, host.start()) + 1) : host.start()]
        start = len(local.rstrip(_LOCAL)) - len(local) + host.start()
        if start < host.start():
            found.append(("email", start, free := host.end()))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and _luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def hash_bytes(value: str) -> int:
    """Stable signed 64-bit hash of a string."""
    import xxhash

    return xxhash.xxh3_64_intdigest(value.encode()) - (1 << 63)


def _entity_keys(text: str) -> dict[int, list[tuple[int, int]]]:
    """Places of each different entity of a text, by its hash."""
    found: dict[int, list[tuple[int, int]]] = {}
    for _, start, end in entities(text):
        found.setdefault(hash_bytes(text[start:end]), []).append((start, end))
    return found


def _held_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each entity once per document."""
    for batch in batches:
        keys = [key for text in batch["text"].to_pylist() for key in _entity_keys(text or "")]
        yield pa.record_batch([pa.array(keys, pa.int64())], names=["entity"])


def _together(known) -> Callable:
    """Each pair of a known entity and a word once per document that holds both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(batch["text"]):
                hashes, bounds = words(part, ALNUM)
                for i in range(len(bounds) - 1):
                    keys = np.array(list(_entity_keys(texts[part.first + i] or "")), np.int64)
                    held = keys[in_bitmap(keys, known.value)]
                    terms = np.unique(hashes[bounds[i] : bounds[i + 1]].view(np.int64)) if len(held) else held
                    for key in held:
                        yield pa.record_batch([pa.array(np.full(len(terms), key)), pa.array(terms)], names=["entity", "term"])

    return run


def _places(texts: list[str], column: pa.Array, bitmap: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Documents with words that may be in the bitmap, and hash, start and end of these words."""
    for part in slices(column):
        hashes, bounds = words(part, ALNUM)
        held = in_bitmap(hashes, bitmap)
        doc = np.searchsorted(bounds, held, "right") - 1
        for i in np.unique(doc).tolist():
            spans = [m.span() for m in _TERM.finditer(texts[part.first + i])]
            own = held[doc == i]
            yield part.first + i, [(int(h), *spans[k]) for h, k in zip(hashes[own].view(np.int64), (own - bounds[i]).tolist(), strict=True)]


def _surroundings(known, terms) -> Callable:
    """Hash of all surroundings of a word, one row per document, known entity and word in question.

    They reach to either side of the word, and of the entity where the two stand close together.
    Parts of entities, numbers and words of one or two letters are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = [t or "" for t in batch["text"].to_pylist()], []
            for i, places in _places(texts, batch["text"], terms.value):
                text, found = texts[i], _entity_keys(texts[i])
                taken = [span for spans in found.values() for span in spans]
                places = [(h, s, e) for h, s, e in places if e - s > 2 and not text[s:e].isdigit() and not any(a < e and s < b for a, b in taken)]
                keys = np.array(list(found), np.int64)
                for key in keys[in_bitmap(keys, known.value)].tolist():
                    around: dict[int, set[str]] = {}
                    for term, s, e in places:
                        close = [(a, b) for a, b in found[key] if a - REACH <= s and e <= b + REACH] or [(s, e)]
                        around.setdefault(term, set()).update(text[max(0, min(s, a) - REACH) : max(e, b) + REACH] for a, b in close)
                    rows += [(key, term, hash_bytes("\0".join(sorted(a)))) for term, a in around.items()]
            yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["entity", "term", "around"])

    return run


def _term_documents(bitmap) -> Callable:
    """In how many documents of the task each word in question stands."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in slices(batch["text"]):
                hashes, bounds = words(part, ALNUM)
                held = in_bitmap(hashes, bitmap.value)
                doc = np.searchsorted(bounds, held, "right")
                pairs = np.unique(np.stack([hashes[held].view(np.int64), doc]), axis=1)
                yield np.unique(pairs[0], return_counts=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, n in tally(counts(batches)):
            yield pa.record_batch([pa.array(terms), pa.array(n)], names=["term", "n"])

    return run


def revealing_terms(docs: DataFrame, folder: str, support: int, share: float, bits: float) -> DataFrame:
    """Hashes of the words that disclose an entity, over all documents."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts, total = docs.select("text"), F.lit(float(max(1, docs.count())))
    # An entity in so many documents that even a sure sign of it tells less than ``bits`` needs no pairs.
    held = texts.mapInArrow(_held_entities, "entity long").groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"))
    known = materialize(held.where((F.col("with_entity") >= support) & (F.log2(total / F.col("with_entity")) >= bits)), f"{folder}/entities")
    entity_bitmap = broadcast(key_bitmap(known, "entity"))
    both = texts.mapInArrow(_together(entity_bitmap), "entity long, term long").groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"))
    pairs = materialize(both.where(F.col("both") >= support).join(known, "entity"), f"{folder}/pairs")
    with_term = texts.mapInArrow(_term_documents(broadcast(key_bitmap(pairs, "term"))), "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))
    given = F.col("both") / F.col("with_term")
    gain = F.log2(given * total / F.col("with_entity"))
    told = materialize(pairs.join(with_term, "term").where((given >= share) & (gain >= bits)).select("entity", "term"), f"{folder}/told")
    around = texts.mapInArrow(_surroundings(entity_bitmap, broadcast(key_bitmap(told, "term"))), "entity long, term long, around long")
    varied = around.distinct().groupBy("entity", "term").count().where(F.col("count") >= support)
    return materialize(told.join(varied, ["entity", "term"]).select("term").distinct(), f"{folder}/terms")


def _scan(bitmap) -> Callable:
    """Entities of each document, and its words that may be revealing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            maybe: list[list[dict]] = [[] for _ in texts]
            for i, places in _places(texts, batch["text"], bitmap.value):
                maybe[i] = [{"term": h, "start": start, "end": end} for h, start, end in places]
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in entities(t)] for t in texts]
            yield pa.record_batch(
                [
                    batch["doc_id"], pa.array([hash_bytes(t) for t in texts], pa.int64()),
                    pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(maybe, pa.list_(pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))),
                ],
                names=["doc_id", "text_key", "base", "maybe"],
            )

    return run


def find_private(docs: DataFrame, folder: str, support: int = 3, share: float = 0.5, bits: float = 6.0) -> DataFrame:
    """Entities and revealing words of each document of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: doc_id, text_key (hash of the text), base and terms,
    arrays of (kind, start, end) in code points, end exclusive. Entities never
    depend on other documents. Null text counts as empty; rows alike in id and text get
    the same spans; other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = revealing_terms(docs, folder, support, share, bits)
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(terms, "term"))
    rows = materialize(docs.mapInArrow(_scan(bitmap), f"doc_id long, text_key long, base {_SPANS}, maybe array<struct<term:long,start:int,end:int>>"), f"{folder}/spans")
    span = F.struct(F.lit("term").alias("kind"), F.col("m.start").alias("start"), F.col("m.end").alias("end"))
    held = (
        rows.where(F.size("maybe") > 0).select("doc_id", "text_key", F.explode("maybe").alias("m")).join(terms, F.col("m.term") == F.col("term"))
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(span)).alias("terms"))
        .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "terms")
    )
    joined = rows.join(held, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")), "left")
    return joined.select("doc_id", "text_key", "base", F.coalesce("terms", F.array().cast(_SPANS)).alias("terms"))


def _replace(labels: dict[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                parts, at = [], 0
                for s in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        parts += [text[at : s["start"]], labels.get(s["kind"], "")]
                    at = max(at, s["end"])
                out.append(None if text is None else "".join(parts) + text[at:])
            yield pa.record_batch([batch["doc_id"], pa.array(out, pa.string())], names=["doc_id", "text"])

    return run


def sanitise(docs: DataFrame, folder: str, labels: dict[str, str] | None = None, **thresholds) -> DataFrame:
    """``doc_id`` and ``text`` with entities generalised to labels and revealing words removed.

    ``labels`` maps kinds (``email``, ``ip``, ``card``, ``phone``, ``term``) to what stands
    in their place; a kind without a label is removed. Null text stays null.
    """
    labels = {k: f"<{k.upper()}>" for k in KINDS} if labels is None else labels

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["doc_id"], b["text"], pa.array([hash_bytes(t or "") for t in b["text"].to_pylist()], pa.int64())], names=["doc_id", "text", "text_key"])

    spans = find_private(docs, folder, **thresholds).select("text_key", F.concat("base", "terms").alias("spans")).dropDuplicates(["text_key"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(keys, "doc_id long, text string, text_key long")
    return rows.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(_replace(labels), "doc_id long, text string")


def span_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, and all spans as text ``kind:start:end``, by kind and start."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "terms")).alias("spans"))
