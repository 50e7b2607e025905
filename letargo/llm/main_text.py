"""Extract a page's main text with a tree-structured graphical model.

The elements of a page form a tree of yes-or-no variables: does this element belong to
the main text? Its tag, its class and id words and its links speak for or against
(node potentials); parent-child potentials make neighbours agree. Sum-product messages
up and down the tree give each element's exact marginal. All potentials are estimated
from labelled pages.

A page is one row, so the pages spread over tasks and nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from letargo.llm.page_examples import PAGES

#: Elements within a line of text: they neither break it nor get a variable.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
SILENT = frozenset("script style noscript template head title svg button select option textarea iframe object".split())
#: Elements that may stand in a page's head; any other start tag ends an open head.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A start tag of the key ends an open element of these kinds.
CLOSES = {t: ("p",) for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()} | {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
_SCOPES = frozenset(("table", "ul", "ol", "dl", "td", "th", "article", "section", "div", "body"))
_ATTRIBUTE_WORD = re.compile("[a-z]+")


class Tree(HTMLParser):
    """Block elements in document order, so a parent stands before its children, and runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.labels = [-1], [["root"]], [0]
        self.linked, self.length = [0], [0]
        self.runs: list[tuple[int, list[str]]] = []
        self.open, self.silent, self.links, self.broken = [("", 0)], 0, 0, True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD and self.open[-1][0] == "head":
            self.handle_endtag("head")
        if tag in CLOSES:
            self._end_open(CLOSES[tag])
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        node = self.open[-1][1]
        if tag not in INLINE:
            known, parent = dict(attrs), node
            node, self.broken = len(self.parents), True
            names = _ATTRIBUTE_WORD.findall(f"{known.get('class')} {known.get('id')} {known.get('role')}".replace("None", "").lower())
            self.parents.append(parent)
            self.features.append([f"<{tag}>", *sorted(set(names))])
            self.labels.append(1 if "data-main" in known else 0 if "data-rest" in known else self.labels[parent])
            self.linked.append(0)
            self.length.append(0)
        self.open.append((tag, node))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)

    def _end_open(self, tags: tuple[str, ...]) -> None:
        for tag, _ in reversed(self.open):
            if tag in tags:
                self.handle_endtag(tag)
                return
            if tag in _SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or not any(t == tag for t, _ in reversed(self.open[1:])):
            return
        while True:
            own, _ = self.open.pop()
            self.silent -= own in SILENT
            self.links -= own == "a"
            self.broken |= own not in INLINE
            if own == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if self.silent:
            return
        node = self.open[-1][1]
        if self.broken or not self.runs:
            self.runs.append((node, []))
            self.broken = False
        self.runs[-1][1].append(data)
        self.length[node] += len(data.strip())
        self.linked[node] += len(data.strip()) if self.links else 0

    def evidence(self) -> Iterable[list[str]]:
        """Features of each element: tag, class words, and whether its own text is mostly links."""
        for names, linked, length in zip(self.features, self.linked, self.length, strict=True):
            yield [*names, "linked" if 2 * linked > length else "plain"] if length else names


#: Added to each count, so that what was never seen is unlikely rather than impossible.
ADDED = 0.1


class Potentials(NamedTuple):
    """Log-odds of main text by feature, and log probabilities of a child's state given its parent's."""

    features: dict[str, float]
    edges: tuple[tuple[float, float], tuple[float, float]]


def learn(pages: Iterable[str] = PAGES) -> Potentials:
    """Estimate the potentials from labelled pages (see ``page_examples``), with ``ADDED`` on each count."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    totals, edges = [0, 0], [[ADDED, ADDED], [ADDED, ADDED]]
    for html in pages:
        tree = Tree(html)
        for i, names in enumerate(tree.evidence()):
            label = tree.labels[i]
            seen[label].update(names)
            totals[label] += 1
            if i:
                edges[tree.labels[tree.parents[i]]][label] += 1
    odds = {n: math.log((seen[1][n] + ADDED) / (totals[1] + 2 * ADDED)) - math.log((seen[0][n] + ADDED) / (totals[0] + 2 * ADDED)) for n in seen[0] | seen[1]}
    return Potentials(odds, tuple(tuple(math.log(n / sum(row)) for n in row) for row in edges))


def _add(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def marginals(parents: list[int], evidence: Iterable[list[str]], model: Potentials) -> list[float]:
    """Log-odds that each element is main text, given the whole tree. The root is rest."""
    (stay0, go1), (go0, stay1) = model.edges
    below = [sum(model.features.get(n, 0.0) for n in names) for names in evidence]
    up = [0.0] * len(parents)
    for i in range(len(parents) - 1, 0, -1):
        up[i] = _add(go0, stay1 + below[i]) - _add(stay0, go1 + below[i])
        below[parents[i]] += up[i]
    out = [-50.0] * len(parents)
    for i in range(1, len(parents)):
        rest = out[parents[i]] - up[i]
        out[i] = below[i] + _add(go1, stay1 + rest) - _add(stay0, go0 + rest)
    return out


def main_text(html: str, model: Potentials) -> str:
    """Text of all main elements in page order; white space within a block is one space, as is the gap between blocks."""
    tree = Tree(html)
    odds = marginals(tree.parents, tree.evidence(), model)
    blocks = (" ".join("".join(parts).split()) for node, parts in tree.runs if odds[node] > 0)
    return " ".join(filter(None, blocks))


def _extract(model: Potentials) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [main_text(h or "", model) for h in part["html"].to_pylist()]
                yield pa.record_batch([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts])], names=["page_id", "url", "text", "n_chars"])

    return run


def extract(pages: DataFrame, model: Potentials | None = None) -> DataFrame:
    """Main text of each row of ``pages`` (``page_id``, ``url``, ``html``): page_id, url, text, n_chars.

    Null, empty and text-free pages give an empty text. Repeated rows stay, other columns
    are dropped, and an empty table gives no rows. ``model`` defaults to what the library's
    own labelled pages teach.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(_extract(model or learn()), f"page_id {kinds['page_id']}, url string, text string, n_chars long")
