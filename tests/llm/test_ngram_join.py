"""Near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from letargo.llm import ngram_join as j


def _all_pairs(rows, size, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(k)
    names = {}
    for i, (doc_id, _) in enumerate(rows):
        names.setdefault(root(i), []).append(doc_id)
    named = {r: min((d for d in ids if d is not None), default=None) for r, ids in names.items()}
    return sorted(((doc_id, len(sets[i]), named[root(i)]) for i, (doc_id, _) in enumerate(rows)), key=str)


def _texts(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyzuvw") + str(rng.randint(0, 9))
    base = [[word() for _ in range(rng.randint(40, 90))] for _ in range(6)]
    passage = [word() for _ in range(12)]
    out = []
    for i in range(130):
        words = list(base[0] if i % 3 else rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = word()
        out.append(" ".join(words + (passage if i % 5 == 0 else [])))
    out += [" ".join([word() for _ in range(20)] + passage) for _ in range(20)]
    return out + ["a b", "A  b", "one", "", " \n", None, "q " * 400, "q " * 90]


@pytest.mark.parametrize("size, percent, pairs_per_row", [(3, 90, 4), (3, 90, 0), (5, 80, 0.5)])
def test_components_equal_all_pairs(spark, scratch, monkeypatch, size, percent, pairs_per_row):
    monkeypatch.setattr(j, "PAIRS_PER_ROW", pairs_per_row)
    rows = [(500 - i, t) for i, t in enumerate(_texts(size))]
    rows += [rows[3], (None, rows[5][1]), (None, "nowhere else at all")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, id int")
    got = sorted((tuple(r) for r in j.near_duplicates(docs, scratch, size, percent).collect()), key=str)
    assert got == _all_pairs(rows, size, percent)


def test_empty_table(spark, scratch):
    assert j.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
