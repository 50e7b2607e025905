"""The conversation tree against one grown turn by turn."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from letargo.llm import prefix_tree as pt

SCHEMA = "conv_id long, turn int, role string, text string, depth string, high int"


def _plain(rows, ids=()):
    convs = {c: [] for c in ids}
    for conv, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            for up in range(d + 1):
                below[tuple(turns[:up])].add(tuple(turns[:d]))
    out = []
    for node, own in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = [n for n in below[node] if len(below[n]) == 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n)
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((own[0], len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _tree(spark, rows, folder, ids=None):
    turns = pt.turns_of(spark.createDataFrame(rows, SCHEMA), f"{folder}/turns")
    return sorted((tuple(r) for r in pt.prefix_tree(turns, folder, ids).collect()), key=str)


@pytest.mark.parametrize("light", [1, 4, 256])
def test_tree_of_random_conversations(spark, scratch, monkeypatch, light):
    monkeypatch.setattr(pt, "LIGHT", light)
    monkeypatch.setattr(pt, "_BLOCK_BITS", 2)
    rng = random.Random(light)
    # Made-up turns from a tiny vocabulary, so that many conversations begin alike.
    rows = [(c, t, "user", rng.choice(["a", "a", "bé", ""]), "", 0) for c in range(120) for t in range(rng.randint(1, 9))]
    rows += [(c, t, "user", "same", "", 0) for c in range(200, 260) for t in range(6)]
    assert _tree(spark, rows, scratch) == _plain(rows)


def test_missing_values_and_conversations_without_turns(spark, tmp_path):
    rows = [(1, 0, "user", None, "", 0), (2, None, None, "x", "", 0), (2, 0, "user", "", "", 0), (None, 0, "user", "lost", "", 0), (3, 5, "user", "", "", 0)]
    ids = spark.createDataFrame([(1,), (2,), (3,), (9,), (9,)], "conv_id long")
    assert _tree(spark, rows, str(tmp_path / "a"), ids) == _plain(rows, ids=(1, 2, 3, 9))
    assert _tree(spark, [], str(tmp_path / "none")) == []


def test_every_digest_has_its_own_slot():
    rng = np.random.default_rng(3)
    high, low = rng.integers(0, 50, (2, 4000)).astype(np.uint64)
    high, low = np.unique(np.stack([high, low]), axis=1)
    table = pt.NodeTable(high, low)
    assert sorted(table.slots(high, low)) == list(range(len(high)))
    assert set(table.slots(high + np.uint64(1000), low)) == {-1}
    assert list(pt.NodeTable(high[:0], low[:0]).slots(high[:2], low[:2])) == [-1, -1]
