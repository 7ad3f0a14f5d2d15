"""Extract the main text of web pages by a minimum cut.

A page becomes a row of text blocks. What a block's containers, links and
sentences say about it gives two costs: one for keeping it, one for dropping it.
No single sign decides: a container named after a sidebar may hold the whole
page, so such a mark counts less the more of the page's prose it holds.
Neighbouring blocks pay a cost when they are treated differently, a higher one
when they stand in the same container. The cheapest labelling of the whole page
is a minimum cut between content and boilerplate, found by maximum flow. So a
short paragraph between long ones is kept, and a long line in a menu is not.

A block whose own costs outweigh all its neighbours is settled at once, which
changes nothing in the result; flow is only computed for what remains.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from stormfare.llm.rows import map_batches, texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*+>)"
    r"|<[!?/][^>]*+>"
    r"|(?P<endless><[a-z!?/][^>]*+\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s>=])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
LETTERS = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
SPACED = frozenset("br td th img input hr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer form head label menu nav".split())
# Of these, the ones that never hold a page's body.
SECTION_TAGS = BOILERPLATE_TAGS - {"form", "fieldset"}
CONTENT_TAGS = frozenset(["article", "main"])
# Blocks that hold no other block, so that a missing end doesn't matter.
LEAF_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Words in class, id and role that mark boilerplate, whole or as a beginning.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv alert banner bottom breadcrumb breadcrumbs byline consent disclaimer disqus foot footer gdpr login masthead "
    "menu menus modal nav navbar notice notices overlay pager pagination popup promo rail related replies "
    "reply search share sharing signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
BOILERPLATE_BEGINNINGS = ("advert", "comment", "cookie", "navigation", "newsletter", "recommend", "sidebar")
CONTENT_WORDS = frozenset("article content entry main post story".split())
# ``has-sidebar`` tells what else is inside, not what the element is.
ABOUT_OTHERS = frozenset("has no with without".split())

# Costs. Long prose between content blocks can outweigh a mark, and links can outweigh an article around them.
MARKED = 3.2
IN_CONTENT = 2.0
LINKED = 5.5
NEIGHBOUR = 0.4
SAME_CONTAINER = 1.2


@dataclass
class Block:
    text: str
    linked: float
    container: int
    heading: bool


@dataclass
class Element:
    """A container: its tag, the one around it, its own mark and the characters of text in it, without links and sections."""

    tag: str
    outer: int
    mark: str
    prose: int = 0


def mark_of(tag: str, rest: str) -> str:
    """What an element says about itself: ``section``, ``boilerplate``, ``content`` or nothing."""
    if tag in SECTION_TAGS:
        return "section"
    if tag in BOILERPLATE_TAGS or HIDDEN.search(rest):
        return "boilerplate"
    if tag in ("html", "body") or "=" not in rest:
        return "content" if tag in CONTENT_TAGS else ""
    names = [LETTERS.findall(n) for _, value in ATTRIBUTE.findall(rest) for n in value.lower().split()]
    words = {w for name in names if name and name[0] not in ABOUT_OTHERS for w in name}
    if words & BOILERPLATE_WORDS or any(w.startswith(BOILERPLATE_BEGINNINGS) for w in words):
        return "boilerplate"
    return "content" if tag in CONTENT_TAGS or words & CONTENT_WORDS else ""


def weigh(elements: list[Element]) -> list[float]:
    """What the marks on and around each element add to the cost of dropping its text.

    The strongest boilerplate mark holds for all inside it, up to a ``main`` or
    the page's longest ``article``. Other articles in it are teasers or comments.
    """
    whole = max(1, elements[0].prose)
    longest = max((e.prose for e in elements if e.tag == "article" and e.mark == "content"), default=0)
    weights = [0.0]
    for element in elements[1:]:
        outer = weights[element.outer]
        if element.mark == "section" or (element.tag == "header" and not element.mark and outer <= 0):
            weights.append(-MARKED)
        elif element.mark == "boilerplate":
            # Full up to four fifths of the page's prose, nothing for all of it.
            weights.append(min(outer, 0.0, -MARKED * min(1.0, 5 * (1 - element.prose / whole))))
        elif element.tag == "main" or (element.tag == "article" and element.prose == longest):
            weights.append(IN_CONTENT)
        elif element.mark == "content":
            weights.append(min(IN_CONTENT, outer + IN_CONTENT) if outer > -MARKED else outer)
        else:
            weights.append(outer)
    return weights


def split_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Text blocks of a page in order, without scripts, styles, comments and markup, and their containers."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    links = 0
    heading = False
    elements = [Element("", 0, "")]
    stack = [0]
    opened: Counter[str] = Counter()

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(1.0, linked / len(text)), stack[-1], heading))
            elements[stack[-1]].prose += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token["endless"]:
            # No later tag ends either, so all that is left is text.
            break
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += links and token.start() - at
        at = token.end()
        if not token["name"]:
            continue
        tag = token["name"].lower()
        if tag == "a":
            links = 0 if token["close"] else 1
        if tag in SPACED:
            parts.append(" ")
        if tag in INLINE or tag in SPACED:
            continue
        flush()
        heading = tag in ("h1", "h2") and not token["close"]
        if token["close"]:
            closed = not opened[tag]
            while not closed:
                inner = elements[stack.pop()].tag
                opened[inner] -= 1
                closed = inner == tag
        elif tag not in EMPTY and tag not in LEAF_TAGS:
            elements.append(Element(tag, stack[-1], mark_of(tag, token["rest"])))
            stack.append(len(elements) - 1)
            opened[tag] += 1
    parts.append(page[at:])
    flush()
    for element in reversed(elements[1:]):
        if element.mark != "section":
            elements[element.outer].prose += element.prose
    return blocks, elements


def costs(block: Block, weight: float) -> float:
    """What dropping the block costs more than keeping it; below 0, keeping costs more.

    ``weight`` is the part of its containers. A line that is mostly links leads
    elsewhere, unless it is a heading, which often links to its own page.
    """
    words = block.text.count(" ") + 1
    own = min(3.0, words / 8) * (1 - block.linked) + 0.5 * block.text.endswith((".", "!", "?", "…")) - 1.0
    leads_away = 0.0 if block.heading else min(1.0, max(0.0, 5 * block.linked - 2))
    return own + weight - LINKED * leads_away


@dataclass
class Cut:
    """A minimum cut over blocks with terminal costs and symmetric edges."""

    surplus: list[float]
    edges: list[dict[int, float]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.edges = [{} for _ in self.surplus]

    def join(self, a: int, b: int, cost: float) -> None:
        self.edges[a][b] = self.edges[a].get(b, 0.0) + cost
        self.edges[b][a] = self.edges[b].get(a, 0.0) + cost

    def solve(self) -> list[bool]:
        """True for each block on the content side."""
        side: list[bool | None] = [None] * len(self.surplus)
        waiting = deque(range(len(side)))
        while waiting:
            node = waiting.popleft()
            if side[node] is not None or abs(self.surplus[node]) < sum(self.edges[node].values()):
                continue
            side[node] = self.surplus[node] > 0
            for other, cost in self.edges[node].items():
                self.surplus[other] += cost if side[node] else -cost
                del self.edges[other][node]
                waiting.append(other)
            self.edges[node].clear()
        open_nodes = [i for i, s in enumerate(side) if s is None]
        reached = self._flow(open_nodes) if open_nodes else set()
        return [i in reached if s is None else s for i, s in enumerate(side)]

    def _flow(self, nodes: list[int]) -> set[int]:
        """Push flow along shortest paths; what content still reaches is its side of the cut."""
        left = {i: max(0.0, self.surplus[i]) for i in nodes}
        room = {i: max(0.0, -self.surplus[i]) for i in nodes}
        edges = {i: dict(self.edges[i]) for i in nodes}
        while True:
            before: dict[int, int | None] = {i: None for i in nodes if left[i] > 1e-9}
            queue, end = deque(before), None
            while queue and end is None:
                node = queue.popleft()
                if room[node] > 1e-9:
                    end = node
                    break
                for other, cost in edges[node].items():
                    if cost > 1e-9 and other not in before:
                        before[other] = node
                        queue.append(other)
            if end is None:
                return set(before)
            path = [end]
            while before[path[-1]] is not None:
                path.append(before[path[-1]])
            flow = min([room[end], left[path[-1]], *(edges[a][b] for b, a in zip(path, path[1:]))])
            room[end] -= flow
            left[path[-1]] -= flow
            for b, a in zip(path, path[1:]):
                edges[a][b] -= flow
                edges[b][a] += flow


def main_text(page: str) -> str:
    """The page's content blocks, one a line."""
    blocks, elements = split_blocks(page)
    weights = weigh(elements)
    cut = Cut([costs(b, weights[b.container]) for b in blocks])
    last_in: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            cut.join(i - 1, i, NEIGHBOUR)
        if block.container in last_in:
            cut.join(last_in[block.container], i, SAME_CONTAINER)
        last_in[block.container] = i
    return "\n".join(b.text for b, content in zip(blocks, cut.solve()) if content)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page with its address and main ``text``, which is empty if the page has none.

    A null page is empty. Repeated rows are read each for itself.
    """
    kinds = [f.dataType.simpleString() for f in pages.select(id_col, url_col).schema]

    def extract(batch: pa.RecordBatch) -> list:
        return [batch.column(0), batch.column(1), [main_text(t) for t in texts(batch.column(2))]]

    return map_batches(pages.select(id_col, url_col, html_col), extract, f"{id_col} {kinds[0]}, {url_col} {kinds[1]}, text string")
