"""Word hashing against a plain tokenizer."""

import re

import numpy as np
import pyarrow as pa
import pytest

from letargo.llm import words as w

TEXTS = ["The cat  sat\non THE mat", None, "", "  ", "one", "añadió été x", "the cat sat", "a1-b2 c_d"]


def _plain(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("limit", [1, 12, 1 << 20])
@pytest.mark.parametrize(
    "table, pattern", [(w.SPACED, r"[^\x20\x09-\x0D]+"), (w.ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]
)
def test_equal_words_hash_alike_and_others_differ(limit, table, pattern):
    seen, count = {}, 0
    for part in w.slices(pa.array(TEXTS), limit):
        found = w.words(part, table)
        for i in range(len(part.offsets) - 1):
            got = found.hashes[found.bounds[i] : found.bounds[i + 1]].tolist()
            expected = _plain(TEXTS[part.first + i], pattern)
            assert len(got) == len(expected)
            for h, word in zip(got, expected, strict=True):
                assert seen.setdefault(word, h) == h
            count += 1
    assert count == len(TEXTS)
    assert len(set(seen.values())) == len(seen)


def test_shingles_stay_within_documents():
    (part,) = w.slices(pa.array(["a b c d", "b c", None, "a b c", "b c d"]))
    runs = w.shingles(w.words(part, w.SPACED), 3)
    assert np.diff(runs.bounds).tolist() == [2, 1, 0, 1, 1]
    first, second, short, third, fourth = runs.hashes.tolist()
    assert (first, second) == (third, fourth)
    assert short not in (first, second)
