"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and commas and passes them to its ancestors,
less to the farther ones.  A container's points are discounted by the share of its text
that lies in links.  The best container gives the main text, together with what stands
beside it or beside one of its ancestors and reads like part of it: headings, paragraphs
and containers with enough points of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article blockquote body center dd details dialog div dl dt fieldset figcaption
figure h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr
ul header footer nav aside form""".split())
LEFT_OUT = frozenset("""aside audio button canvas dialog embed footer form head iframe input menu nav noscript
object option script select style svg template textarea title video""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDS_P = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}
OWN_KIND = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "table tr", "th": "table tr",
            "option": "select"}
NOT_MAIN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|comments?|"
    r"disqus|respond|replies|side-?bar|menu|nav\w*|breadcrumbs?|footer|masthead|social|share|sharing|related|"
    r"recommend\w*|newsletter|subscribe|signup|login|pagination|pager|widget|toolbar|skip)(?:$|[\s_-])", re.I)
NOT_MAIN_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "out", "points", "chars", "linked", "own_chars", "commas")

    def __init__(self, tag: str, parent: Node | None, out: bool = False) -> None:
        self.tag, self.parent, self.out = tag, parent, out
        self.parts: list[Node | str] = []
        self.points = 0.0
        self.chars = self.linked = self.own_chars = self.commas = 0

    @property
    def link_share(self) -> float:
        return self.linked / self.chars if self.chars else 0.0


class PageTree(HTMLParser):
    """Builds the tree of a page, closing what authors leave open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.now = Node("html", None)
        self.nodes: list[Node] = []
        self.open: Counter[str] = Counter()

    def _close(self, tags: frozenset[str] | set[str], within: set[str]) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.now
        while node.parent is not None and node.tag not in within:
            if node.tag in tags:
                while self.now is not node.parent:
                    self.open[self.now.tag] -= 1
                    self.now = self.now.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_P:
            self._close({"p"}, {"td", "th", "button", "object"})
        if tag in OWN_KIND:
            self._close({"dt", "dd"} if tag[0] == "d" else {"td", "th"} if tag in ("td", "th") else {tag},
                        set(OWN_KIND[tag].split()))
        named = dict(attrs)
        label = f"{named.get('class') or ''} {named.get('id') or ''}"
        out = (tag in LEFT_OUT or "hidden" in named or named.get("role") in NOT_MAIN_ROLES
               or tag not in ("article", "main") and bool(NOT_MAIN.search(label)))
        if tag == "header":
            out = out or not (self.open["article"] or self.open["main"])
        node = Node(tag, self.now, out)
        self.now.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.now = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, {"td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "article", "main")
                        else set())

    def handle_data(self, data: str) -> None:
        self.now.parts.append(data)


def _blocks(top: Node) -> list[str]:
    """Texts of the blocks under a node in page order, without parts that are left out."""
    blocks, text, stack = [], [], [iter(top.parts)]
    tags = [top.tag]

    def end() -> None:
        words = "".join(text).split()
        if words:
            blocks.append(" ".join(words))
        text.clear()

    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if tags.pop() in BLOCKS:
                end()
        elif isinstance(part, str):
            text.append(part)
        elif not part.out:
            if part.tag in BLOCKS:
                end()
            elif part.tag == "br":
                text.append(" ")
            stack.append(iter(part.parts))
            tags.append(part.tag)
    return blocks


def _measure(nodes: list[Node]) -> None:
    """Characters, link characters and commas of all nodes; ``nodes`` has parents before their children."""
    blocks: dict[Node, Node] = {}
    for node in nodes:
        node.out = node.out or node.parent is not None and node.parent.out
        block = blocks[node] = node if node.tag in BLOCKS or node.parent is None else blocks[node.parent]
        for text in (" ".join(p.split()) for p in node.parts if isinstance(p, str)):
            node.chars += len(text)
            block.own_chars += len(text)
            block.commas += text.count(",")
    for node in reversed(nodes):
        if node.tag == "a":
            node.linked = node.chars
        if node.parent is not None and not node.out:
            node.parent.chars += node.chars
            node.parent.linked += node.linked


def _best_container(nodes: list[Node]) -> Node:
    """The node with most points after its links are discounted; paragraphs pass theirs to their ancestors."""
    for node in nodes:
        if node.out or not node.own_chars:
            continue
        inner = node.tag in ("p", "pre", "td", "blockquote", "li", "dd", "dt") or node.tag in HEADINGS
        holder, points = (node.parent or node) if inner else node, _text_points(node.own_chars, node.commas)
        for _ in range(5):
            if holder is None:
                break
            holder.points += points
            holder, points = holder.parent, points / 2
    return max(nodes, key=lambda n: n.points * (1 - n.link_share))


def _text_points(chars: int, commas: int) -> float:
    return 0.1 + (chars >= 25) + commas + min(chars / 100, 3)


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, one a line; empty when there is none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    nodes = [tree.root, *tree.nodes]
    _measure(nodes)
    best = _best_container(nodes)
    least, before, after, node = max(10.0, 0.2 * best.points), [], [], best
    while node.parent is not None:
        beside = [p for p in node.parent.parts if p is node or not isinstance(p, str) and not p.out and (
            p.link_share < 0.25 if p.tag == "p" or p.tag in HEADINGS else p.points * (1 - p.link_share) >= least)]
        place = beside.index(node)
        before.append([text for part in beside[:place] for text in _blocks(part)])
        after.append([text for part in beside[place + 1:] for text in _blocks(part)])
        node = node.parent
    return "\n".join([*(t for part in reversed(before) for t in part), *_blocks(best), *(t for part in after for t in part)])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, its main text, and ``n_chars``.

    Null, empty and textless pages give an empty text.  Columns named ``text`` or
    ``n_chars`` are replaced; other columns are kept.
    """
    base = pages.drop("text", "n_chars").withColumnRenamed("html", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[main_text(h) for h in batch["text"]])

    return base.mapInPandas(run, base.schema).withColumn("n_chars", F.length("text").cast("long"))
