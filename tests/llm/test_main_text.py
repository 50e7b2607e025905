"""Main text: exact marginals, held-out layouts, and broken markup. All pages are made up."""

import itertools
import math
import random
import re

import pytest

from letargo.llm import main_text as m
from letargo.llm.page_examples import PAGES


def test_messages_give_the_marginals_of_the_whole_tree():
    rng = random.Random(0)
    model = m.Potentials({f"f{i}": rng.uniform(-2, 2) for i in range(7)}, ((math.log(0.8), math.log(0.2)), (math.log(0.3), math.log(0.7))))
    parents = [-1, 0, 0, 1, 1, 3, 2]
    evidence = [[f"f{i}"] for i in range(7)]
    weights = [0.0] * 7, [0.0] * 7
    for states in itertools.product((0, 1), repeat=7):
        if states[0]:
            continue
        weight = math.exp(sum(model.features[f"f{i}"] * s for i, s in enumerate(states)) + sum(model.edges[states[parents[i]]][states[i]] for i in range(1, 7)))
        for i, s in enumerate(states):
            weights[s][i] += weight
    got = m.marginals(parents, evidence, model)
    assert got[1:] == pytest.approx([math.log(a / b) for a, b in zip(weights[1][1:], weights[0][1:], strict=True)])


@pytest.mark.parametrize("held_out", range(len(PAGES)))
def test_pages_left_out_of_training_are_read_right(held_out):
    model = m.learn(p for i, p in enumerate(PAGES) if i != held_out)
    tree = m.Tree(PAGES[held_out])
    odds = m.marginals(tree.parents, tree.evidence(), model)
    right = [(odds[node] > 0) == bool(tree.labels[node]) for node, parts in tree.runs if "".join(parts).strip()]
    assert sum(right) / len(right) > 0.85


def test_broken_markup_and_references():
    model = m.learn()
    page = "<html><body><nav><li>Menu</nav><article><h1>A &amp; B</h1><p><b>one<br>t<i>w</i>o\n x<p>th&eacute; &lt;end</p></article><footer>f</footer>"
    assert m.main_text(page, model) == "A & B one two x thé <end"
    assert [m.main_text(p, model) for p in ("", "<", "<p", "</p></p>", "<script>x</script>")][0] == ""
    assert m.main_text("<article><h1>t</h1>" + "<div>" * 3 + "<p>deep", model) == "t deep"
    assert isinstance(m.main_text("<article>" + "<div>" * 20_000 + "deep", model), str)


@pytest.mark.parametrize("start", ["<head><title>t</title><body>", "<head><meta charset=utf-8><title>t</title>", "<head><noscript><link><body>", "<head></head><body><svg/>"])
def test_silence_ends_with_the_head_and_with_empty_elements(start):
    page = f"<html>{start}<article><h1>Title</h1><p>Some words <svg class=i />stand here.</p></article>"
    assert m.main_text(page, m.learn()) == "Title Some words stand here."


def test_text_ends_an_open_head():
    assert "".join(m.Tree("<head><title>t</title> plain words").runs[0][1]).strip() == "plain words"


def test_articles_of_the_pages_table(spark, small):
    rows = m.extract(spark.read.parquet(f"{small}/pages.parquet")).join(spark.read.parquet(f"{small}/pages.parquet").select("page_id", "html"), "page_id").collect()
    import html

    for r in rows:
        inner = re.search("<article>(.*)</article>", r["html"], re.S)[1]
        plain = html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner)))
        assert r["text"] == " ".join(plain.split()) and r["n_chars"] == len(r["text"])


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "t"), (1, "u", "", "t"), (None, "u", "<article><p>Some words stand here.</p></article>", "t")], "page_id long, url string, html string, text string")
    assert [r["n_chars"] for r in m.extract(pages).orderBy("n_chars").collect()] == [0, 0, 22]
    assert m.extract(pages.limit(0)).count() == 0
