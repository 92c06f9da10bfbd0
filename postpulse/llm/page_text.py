"""Main text of web pages by a tree-structured graphical model.

The block elements of a page are the nodes of a tree. Each is main text or not; a
potential between parent and child says how often that changes, and the element's
own features (tag, class words, amount of text, share of links) say how likely each
is. Messages passed up to the root and down again give every node's exact marginal
probability. All tables are counts over labelled pages.

Text whose element is more likely main text than not is kept: character references
decoded, white space within a block as one space, blocks in page order.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.labelled_pages import PAGES

#: Elements whose content is never page text.
_DROPPED = frozenset("head title script style template noscript svg annotation iframe object select textarea button canvas audio video".split())
#: What a head can hold; any other element ends it.
_IN_HEAD = frozenset("title meta link base script style template noscript".split())
#: Elements that run within a line of text; all others are blocks.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q s samp small span"
    " strike strong sub sup time tt u var wbr"
    " math semantics mi mn mo ms mtext mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover mtable mtr mtd".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends these open elements, unless one of the second set stands between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words in class, id and role that tell what an element and those within are for.
_NAMES = (
    ("aside", r"nav|navigation|\w*(?:navbar|menus?|sidebar|footer|header|breadcrumbs?)|side|masthead|copyright|widgets?|related|shar(?:e|ing)|social|tags?"),
    ("reader", r"\w*comments?|disqus|repl(?:y|ies)"),
    ("offer", r"ads?|advert\w*|sponsor\w*|promo\w*|\w*banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w*|login|search"),
    ("text", r"\w*(?:article|content)|entry|post|story|body|text|main"),
)
#: Words that say how an element is built or placed, not what it holds.
_PLACES = frozenset("area bar block bottom box buttons col column container group icons inner items item left links list media outer panel right row section slot this top wrap wrapper".split())
#: The same for elements that say it by their tag; a header within an article is its title.
_TAG_NAMES = {"nav": "aside", "aside": "aside", "footer": "aside", "header": "aside", "form": "offer", "article": "text", "main": "text"}
_NAME = re.compile("|".join(f"(?P<{name}>{words})" for name, words in _NAMES))
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@functools.lru_cache(4096)
def named_purpose(names: str) -> str | None:
    """What the first telling name of ``names`` says.

    The last word of a name counts: "share-buttons" are for sharing, but
    "social-history" is a history.
    """
    for name in names.split():
        words = [w for w in map(str.lower, _WORD.findall(name)) if w not in _PLACES]
        if words and (found := _NAME.fullmatch(words[-1])):
            return found.lastgroup
    return None


@dataclasses.dataclass
class Node:
    tag: str
    parent: int
    name: str
    content: bool
    chars: int = 0
    link_chars: int = 0


class _Tree(HTMLParser):
    """Block elements of a page, parents first, and its pieces of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, "", False)]
        self.open = [0]
        self.dropped: list[str] = []
        self.links = 0
        #: Node and text of each block; a new one starts at every block tag.
        self.blocks: list[tuple[int, list[str]]] = [(0, [])]

    def handle_starttag(self, tag, attrs):
        if self.dropped == ["head"] and tag not in _IN_HEAD:
            self.dropped = []
        if self.dropped or tag in _DROPPED:
            if tag not in _VOID:
                self.dropped.append(tag)
            return
        if tag in _INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.blocks[-1][1].append(" ")
            return
        if self.nodes[self.open[-1]].tag == "p":
            self.open.pop()
        ends, within = _ENDS.get(tag, ((), ()))
        for k in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[k]].tag in within:
                break
            if self.nodes[self.open[k]].tag in ends:
                del self.open[k:]
                break
        attributes = dict(attrs)
        found = named_purpose(" ".join(attributes.get(k) or "" for k in ("class", "id", "role")))
        parent = self.open[-1]
        above = self.nodes[parent].name
        name = found if found else above if tag == "header" and above == "text" else _TAG_NAMES.get(tag, above)
        content = "content" in attributes or (self.nodes[parent].content and "other" not in attributes)
        self.nodes.append(Node(tag, parent, name, content))
        if tag not in _VOID:
            self.open.append(len(self.nodes) - 1)
        self.links = 0
        self.blocks.append((self.open[-1], []))

    def handle_endtag(self, tag):
        if self.dropped:
            if tag in self.dropped:
                del self.dropped[len(self.dropped) - 1 - self.dropped[::-1].index(tag):]
                return
            if all(self.nodes[k].tag != tag for k in self.open[1:]):
                return
            self.dropped = []  # the end of an element is that of all within
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[k]].tag == tag:
                del self.open[k:]
                break
        self.links = 0
        self.blocks.append((self.open[-1], []))

    def handle_data(self, data):
        if not self.dropped:
            node = self.nodes[self.open[-1]]
            self.blocks[-1][1].append(data)
            size = len(data.strip())
            node.chars += size
            node.link_chars += size if self.links else 0


def parse(html: str) -> _Tree:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    for node in reversed(tree.nodes[1:]):
        tree.nodes[node.parent].chars += node.chars
        tree.nodes[node.parent].link_chars += node.link_chars
    return tree


def _features(node: Node) -> tuple[tuple[str, object], ...]:
    return (
        ("tag", node.tag),
        ("name", node.name),
        ("size", 0 if not node.chars else 1 + (node.chars > 40) + (node.chars > 200)),
        ("links", 0 if not node.chars else 1 + (node.link_chars > 0.3 * node.chars) + (node.link_chars > 0.7 * node.chars)),
    )


@dataclasses.dataclass(frozen=True)
class PageModel:
    """Log potentials for labels 0 (other) and 1 (main text)."""

    root: tuple[float, float]
    change: tuple[tuple[float, float], tuple[float, float]]
    features: dict[tuple[str, object], float]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability that each node is main text, by sum-product."""
        ratio = [sum(self.features.get(f, 0.0) for f in _features(n)) for n in nodes]
        # Beliefs as exp(log odds) would overflow on wide trees, so messages are log odds.
        up = [0.0] * len(nodes)
        below = ratio[:]

        def through(odds: float, table) -> float:
            """Log odds after the potentials between two nodes."""
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            return math.log((1 - p) * table[0][1] + p * table[1][1]) - math.log((1 - p) * table[0][0] + p * table[1][0])

        change = self.change
        turned = tuple(zip(*change))
        for k in range(len(nodes) - 1, 0, -1):
            up[k] = through(below[k], turned)
            below[nodes[k].parent] += up[k]
        belief = below[:]
        belief[0] += math.log(self.root[1] / self.root[0])
        for k in range(1, len(nodes)):
            belief[k] = below[k] + through(belief[nodes[k].parent] - up[k], change)
        return [1 / (1 + math.exp(-max(-500.0, min(500.0, b)))) for b in belief]


def train(pages: tuple[str, ...] = PAGES, smoothing: float = 0.5) -> PageModel:
    """Count labels, changes from parent to child and features over labelled pages."""
    labels, roots, changes, seen = Counter(), Counter(), Counter(), Counter()
    for page in pages:
        nodes = parse(page).nodes
        roots[nodes[0].content] += 1
        for node in nodes:
            labels[node.content] += 1
            seen.update((f, node.content) for f in _features(node))
            if node.parent >= 0:
                changes[nodes[node.parent].content, node.content] += 1

    def share(counts, *key):
        both = [counts[(*key, label) if key else label] + smoothing for label in (False, True)]
        return both[0] / sum(both), both[1] / sum(both)

    features = {
        f: math.log((seen[f, True] + smoothing) / (labels[True] + smoothing)) - math.log((seen[f, False] + smoothing) / (labels[False] + smoothing))
        for f, _ in seen
    }
    return PageModel(share(roots), (share(changes, False), share(changes, True)), features)


@functools.cache
def default_model() -> PageModel:
    return train()


def main_text(html: str, model: PageModel | None = None) -> str:
    """The main text of one page, blocks parted by an empty line."""
    tree = parse(html)
    likely = (model or default_model()).marginals(tree.nodes)
    blocks = (" ".join("".join(parts).split()) for node, parts in tree.blocks if likely[node] > 0.5)
    return "\n\n".join(block for block in blocks if block)


def page_text(html: Column, model: PageModel | None = None) -> Column:
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in pages], dtype=object)

    return texts(html)


def extract_pages(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    A null page counts as empty and has an empty text. Repeated rows are each
    extracted; other columns are ignored.
    """
    return pages.select("page_id", "url", page_text(F.coalesce("html", F.lit("")), model).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
