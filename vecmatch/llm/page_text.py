"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text. A classifier's log-odds of being content tie each block to one
of two terminals; smoothness edges tie it to its neighbours in the page, the more strongly the more
of the DOM they share. The minimum cut between the terminals is the labelling of lowest total cost,
so a short paragraph inside an article stays with it, and a long advert beside it does not.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements without text of the page. Those of the first kind hold plain characters, and without an end tag go on to the page's end.
_RAW = {"script", "style", "textarea", "title"}
_SKIPPED = {"noscript", "template", "svg", "iframe", "select", "canvas", "object"}
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
_SKIPPED_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(_RAW))})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)({'|'.join(sorted(_SKIPPED))})(?=[\s/>])({_ATTRIBUTES})>", re.S | re.I,
)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
#: Elements that a new element of the given name closes when it is left open.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
_CONTENT_TAGS = {"article", "main"}
_OTHER_TAGS = {"nav", "footer", "aside", "form", "header", "button", "dialog", "menu"}
#: Elements that hold the page or its article, whatever their names say.
_FRAME_TAGS = _CONTENT_TAGS | {"html", "body"}
_OTHER_WORD = (
    r"(?:ads?|adverts?|advertis(?:ing|ements?)|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|popup|promo|promotions?|related|replies|search|share|sharing|sidebar|social|sponsor|sponsored|sponsors|subscribe|toolbar|widget)"
)
_PLACE_WORD = (
    r"(?:area|bar|block|bottom|box|container|form|global|inner|items?|left|links?|list|main|outer|page|posts?|primary|right|secondary"
    r"|section|site|slot|top|wrap|wrapper|\d+)"
)
#: Names of reader comments in the languages of the pages. They are no article, however long.
_COMMENT_WORD = r"(?:comments?|disqus|replies|respond|kommentare?|leserkommentare|antworten|comentarios?|respuestas|commentaires?|r[eé]ponses|comentários?|commenti|reacties)"
_COMMENT_NAME = re.compile(rf"(?:{_PLACE_WORD}[_-]+)*{_COMMENT_WORD}(?:[_-]+{_PLACE_WORD})*", re.I)
#: A whole name that marks something else than the article: "comments", "cookie-notice" or "site-footer", not "no-sidebar".
_OTHER_NAME = re.compile(rf"(?:{_PLACE_WORD}[_-]+)*{_OTHER_WORD}(?:[_-]+(?:{_OTHER_WORD}|{_PLACE_WORD}))*", re.I)


class Element(NamedTuple):
    """An open block element, and what it and those around it say about the text inside."""

    name: str
    parent: int  # its number among the page's elements; the page itself is number 0
    depth: int
    content: bool  # marks the article, or lies in an element that does
    other: int  # elements around the text, inside the article's if there is one, that mark something else
    named: int  # the nearest of these elements whose name marks something else, or -1


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    parent: int  # element around the element that holds the text; blocks with the same one are siblings
    linked: float  # share of the characters inside links
    content: bool
    other: int
    named: bool = False  # whether an element's name marks it as something else


class Costs(NamedTuple):
    """Log-odds of content that the classifier adds up, and the strength of the smoothness edges."""

    start: float = -0.5
    per_length: float = 0.4  # times the logarithm of the number of words
    linked: float = -4.0  # times the share of linked characters
    content: float = 4.0
    other: float = -9.0
    named: float = -2.5  # long text, or text among content, outweighs it
    neighbour: float = 0.5
    same_parent: float = 1.0


def _skipped_ends(page: str) -> dict[int, int]:
    """Where each element of ``_SKIPPED`` that has an end tag ends, by the place after its start tag."""
    ends: dict[int, int] = {}
    open_tags: dict[str, list[int]] = {}
    for found in _SKIPPED_TAG.finditer(page):
        if found[3]:
            starts = open_tags.setdefault(found[3].lower(), [])
            if not found[2]:
                if not _is_empty(found[3], found[4]):
                    starts.append(found.end())
            elif starts:
                ends[starts.pop()] = found.end()
    return ends


def _is_empty(name: str, attributes: str) -> bool:
    return name.lower() == "svg" and attributes.endswith("/")


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of a page in order, white space inside each as one space, and its elements; tolerates unclosed tags.

    The name of an element that holds most of the page's text says nothing about that text, unless it
    names comments.
    """
    elements = [Element("", 0, 0, False, 0, -1)]
    found_in: list[tuple[str, int, float]] = []  # text, element and share in links
    stack = [0]
    open_names: Counter[str] = Counter()
    pieces: list[str] = []
    linked = links = at = 0
    ends: dict[int, int] | None = None

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found_in.append((text, stack[-1], min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def close_element() -> None:
        open_names[elements[stack.pop()].name] -= 1

    def open_element(name: str, attributes: str) -> None:
        around, number = elements[stack[-1]], len(elements)
        if name in _CONTENT_TAGS:
            element = Element(name, stack[-1], around.depth + 1, True, 0, -1)
        else:
            names = " ".join(x for m in _NAMES.findall(attributes) for x in m).split() if name not in _FRAME_TAGS else ()
            comments = any(map(_COMMENT_NAME.fullmatch, names))
            other = around.other + (2 if comments else int(name in _OTHER_TAGS))
            named = number if any(map(_OTHER_NAME.fullmatch, names)) else around.named
            element = Element(name, stack[-1], around.depth + 1, around.content, other, named)
        elements.append(element)
        stack.append(number)
        open_names[name] += 1

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            pieces.append(text)
            linked += len(text) if links else 0

    while found := _TOKEN.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name, closing = found[2].lower(), bool(found[1])
        if name in _RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in _SKIPPED and not closing:
            ends = _skipped_ends(page) if ends is None else ends
            at = ends.get(at, at)
        elif name in _INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
            if name == "br":
                pieces.append(" ")
        else:
            close_block()
            links = 0
            if closing:
                if open_names[name]:
                    while elements[stack[-1]].name != name:
                        close_element()
                    close_element()
                continue
            while len(stack) > 1 and (elements[stack[-1]].name == "p" or elements[stack[-1]].name in _CLOSES.get(name, ())):
                close_element()
            if name not in _VOID:
                open_element(name, found[3] or "")
    add(page[at:])
    close_block()

    held = [0] * len(elements)  # characters in each element
    for text, number, _ in found_in:
        held[number] += len(text)
    for number in range(len(elements) - 1, 0, -1):
        held[elements[number].parent] += held[number]
    blocks = []
    for text, number, share in found_in:
        element = elements[number]
        named = element.named >= 0 and held[element.named] <= held[0] / 2
        # text right inside a named element is no sibling of the text around the element
        parent = number if named and element.named == number else element.parent
        blocks.append(Block(text, parent, share, element.content, element.other, named))
    return blocks, elements


def log_odds(block: Block, costs: Costs) -> float:
    """How much likelier the block is content than not, on a logarithmic scale."""
    return (
        costs.start + costs.per_length * math.log(1 + block.text.count(" ")) + costs.linked * block.linked
        + (costs.named if block.named else costs.content * block.content) + costs.other * min(block.other, 2)
    )


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut separates it from the sink.

    A node with positive odds is tied to the source, one with negative odds to the sink. Flow is pushed
    along all shortest paths at once, until no path is left (Dinitz, 1970).
    """
    source, sink = len(odds), len(odds) + 1
    ends: list[int] = []  # edge i leads to ends[i]; edge i ^ 1 leads back
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(len(odds) + 2)]

    def tie(a: int, b: int, forth: float, back: float) -> None:
        leaving[a].append(len(ends))
        leaving[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((forth, back))

    for i, value in enumerate(odds):
        tie(*((source, i) if value > 0 else (i, sink)), abs(value), 0.0)
    for a, b, weight in edges:
        tie(a, b, weight, weight)
    while True:
        steps = [-1] * len(leaving)
        steps[source] = 0
        waiting = deque([source])
        while waiting:
            node = waiting.popleft()
            for e in leaving[node]:
                if room[e] > 1e-9 and steps[ends[e]] < 0:
                    steps[ends[e]] = steps[node] + 1
                    waiting.append(ends[e])
        if steps[sink] < 0:
            return [steps[i] >= 0 for i in range(len(odds))]
        tried, path, node = [0] * len(leaving), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                node = ends[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(leaving[node]):
                e = leaving[node][tried[node]]
                if room[e] > 1e-9 and steps[ends[e]] == steps[node] + 1:
                    path.append(e)
                    node = ends[e]
                else:
                    tried[node] += 1
            elif path:
                node = ends[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def _shared_depth(elements: list[Element], a: int, b: int) -> int:
    """Depth of the innermost element around both."""
    while a != b:
        if elements[a].depth >= elements[b].depth:
            a = elements[a].parent
        else:
            b = elements[b].parent
    return elements[a].depth


def label_blocks(blocks: list[Block], elements: list[Element], costs: Costs = Costs()) -> list[bool]:
    """Whether each block is main text.

    Neighbours with the same parent and the same sign of odds can never be cut apart cheaper than
    together, so such runs enter the graph as one node.
    """
    odds, run_of, parents = [], [], []
    for block in blocks:
        value = log_odds(block, costs)
        if odds and parents[-1] == block.parent and (odds[-1] > 0) == (value > 0):
            odds[-1] += value
        else:
            odds.append(value)
            parents.append(block.parent)
        run_of.append(len(odds) - 1)
    edges = []
    last: dict[int, int] = {}
    for i, parent in enumerate(parents):
        if i:
            before = parents[i - 1]
            shared = _shared_depth(elements, parent, before) / max(1, elements[parent].depth, elements[before].depth)
            edges.append((i - 1, i, costs.neighbour * shared))
        if parent in last:
            edges.append((last[parent], i, costs.same_parent))
        last[parent] = i
    keep = minimum_cut(odds, [e for e in edges if e[2] > 0])
    return [keep[run] for run in run_of]


def main_text(page: str | None, costs: Costs = Costs()) -> str:
    """Content blocks of a page in order, joined by an empty line; empty for a page without any."""
    blocks, elements = read_blocks(page or "")
    return "\n\n".join(b.text for b, keep in zip(blocks, label_blocks(blocks, elements, costs)) if keep)


def extract_pages(
    pages: DataFrame, costs: Costs = Costs(), id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id, url, text`` for every row; a null page gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), costs) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
