"""Personal data: patterns against plain regular expressions, and revealing words. All data here is made up."""

import random
import re

from letargo.llm.privacy import KINDS, entities, find_private, sanitise, span_digest

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def _plain(text):
    out = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(d) <= 19 and _luhn(d), "phone": 9 <= len(d) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    parts = ["a@b.co", "@", "x.y", "1.2.3.4", "300.1.1.1", "4425414259157784", "4111 1111 1111 1111", "+1 (319) 555-5132", "+", " ", "-", ".", "7", "0255", "é", "b@c.d@e.f", "\n", "a-b@c-.d", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 7)))
        assert entities(text) == _plain(text), text
    assert entities("9" * 100_000 + "." * 100_000) == []


def test_revealing_words_are_marked_everywhere(spark, tmp_path):
    fill = [f"word{i:03d}" for i in range(100)]
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(fill, k=30))) for i in range(400)]
    rows += [(1000 + i, " ".join(rng.choices(fill, k=5)) + " Zorblat wrote from z@mail.example é " + " ".join(rng.choices(fill, k=5))) for i in range(6)]
    rows += [(2000, "ask Zorblat, not me"), (2001, None), (None, "x@y.example"), (2002, "")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, term string")
    found = {r["doc_id"]: r for r in span_digest(find_private(docs, str(tmp_path / "a"), bits=4)).collect()}
    assert len(found) == len(rows)
    assert found[2000]["spans"] == "term:4:11" and found[2001]["spans"] == "" and found[None]["n_email"] == 1
    assert not any(r["spans"] for i, r in found.items() if i is not None and i < 1000)
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, str(tmp_path / "b"), bits=4).collect()}
    assert clean[2000] == "ask , not me" and clean[None] == "<EMAIL>" and clean[2001] is None
    assert "mail" not in clean[1000] and "Zorblat" not in clean[1000]


def test_names_with_other_capitals_are_revealing(spark, tmp_path):
    rng = random.Random(2)
    fill = [f"word{i:03d}" for i in range(100)]
    rows = [(i, " ".join(rng.choices(fill, k=30))) for i in range(400)]
    for n, name in enumerate(["Émilezor", "Özilbrat", "Жанна"]):
        rows += [(1000 + 10 * n + i, " ".join([*rng.choices(fill, k=5), name, f"wrote from z{n}@mail.example now", *rng.choices(fill, k=5)])) for i in range(6)]
        rows.append((2000 + n, f"ask {name}, not me"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, str(tmp_path), bits=4).collect()}
    assert [clean[2000 + n] for n in range(3)] == ["ask , not me"] * 3


def test_words_far_from_the_entity_and_at_the_start_are_revealing(spark, tmp_path):
    rng = random.Random(3)
    fill = [f"word{i:03d}" for i in range(100)]
    some = lambda n: " ".join(rng.choices(fill, k=n))
    rows = [(i, some(30)) for i in range(400)]
    rows += [(1000 + i, f"Dear Zorblat, {some(60)} yours, z@mail.example") for i in range(6)]
    rows += [(1100 + i, f"Quimbex: q@mail.example {some(20)}") for i in range(6)]
    rows += [(1200 + i, f"copied Passagium {'of the same text ' * 10} p@mail.example") for i in range(6)]
    rows += [(2000, "ask Zorblat, not me"), (2001, "ask Quimbex, not me"), (2002, "ask Passagium, not me")]
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), bits=4).collect()}
    assert [clean[i] for i in (2000, 2001, 2002)] == ["ask , not me", "ask , not me", "ask Passagium, not me"]
    assert all("word" in clean[i] for i in range(400))


def test_empty_table(spark, scratch):
    assert find_private(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
