"""Main text of web pages by scoring the element tree.

Every paragraph gives points, for its length and its commas, to the elements
around it.  An element's points are discounted by the share of its text that
lies in links.  The best element and its comparable siblings are the article;
menus, adverts, comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text, and elements that never hold the article.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
OUTSIDE = {
    "aside", "button", "datalist", "dialog", "fieldset", "footer", "form", "head", "header",
    "input", "menu", "nav", "object", "select", "svg", "canvas", "audio", "video",
}
# Words in an element's class, id or role that mark it as no part of the article.
OUTSIDE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "commentlist", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion",
    "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Elements that hold the article by meaning; their class names don't exclude them.
ARTICLE = {"article", "main", "body", "html"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | OUTSIDE - {"button", "input", "select", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# What a new element of the named kind closes, if it is open, and where the search stops.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
# A quote opens a value after "=" alone; elsewhere it is a stray character of the tag.
_ATTRIBUTES = r"(?:[^<>\"'=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+"
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)({_ATTRIBUTES})>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


class _Node:
    __slots__ = ("tag", "parent", "outside", "parts", "points", "chars", "linked")

    def __init__(self, tag: str, parent: _Node | None, outside: bool):
        self.tag, self.parent, self.outside = tag, parent, outside
        self.parts: list[str | _Node] = []
        self.points = 0.0
        self.chars = self.linked = 0


def _is_outside(tag: str, attributes: str) -> bool:
    if tag in ARTICLE:
        return False
    if tag in OUTSIDE or tag in RAW:
        return True
    if "=" not in attributes and "hidden" not in attributes:
        return False
    names = {w.lower() for m in _NAMES.finditer(attributes) for w in _NAME_WORDS.findall("".join(filter(None, m.groups())))}
    return not OUTSIDE_NAMES.isdisjoint(names) or bool(_HIDDEN.search(attributes))


def parse(page: str) -> _Node:
    """The element tree of a page; missing end tags are supplied, stray ones ignored."""
    root = node = _Node("html", None, False)
    opened: Counter[str] = Counter()
    at = 0
    while True:
        match = _TAG.search(page, at)
        text = page[at : match.start() if match else len(page)]
        if text:
            node.parts.append(text)
        if not match:
            return root
        at = match.end()
        closing, tag, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3) or ""
        if not tag:
            continue
        if closing:
            ends, limits = {tag}, BLOCKS if tag not in BLOCKS else ()
        else:
            ends, limits = CLOSES.get(tag, ({"p"} if tag in BLOCKS else (), {"td", "th", "table", "button", "object"}))
        # The search upwards is left out where nothing of the kind is open.
        up = node if any(opened[x] for x in ends) else root
        while up is not root and up.tag not in ends and up.tag not in limits:
            up = up.parent
        if up is not root and up.tag in ends:
            while node is not up.parent:
                opened[node.tag] -= 1
                node = node.parent
        if closing:
            continue
        child = _Node(tag, node, _is_outside(tag, attributes))
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            node = child
            opened[tag] += 1


def _blocks(top: _Node) -> Iterator[tuple[_Node, str]]:
    """Each run of text under ``top`` between block borders, with the block it stands in."""
    run: list[str] = []
    stack: list[tuple[_Node, Iterator]] = [(top, iter(top.parts))]
    block = [top]

    def flush() -> Iterator[tuple[_Node, str]]:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            yield block[-1], text

    while stack:
        node, parts = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            if node.tag in BLOCKS and len(block) > 1:
                yield from flush()
                block.pop()
        elif isinstance(part, str):
            run.append(part)
        elif part.outside:
            if part.tag in BLOCKS:
                yield from flush()
        elif part.tag == "br":
            run.append(" ")
        else:
            if part.tag in BLOCKS:
                yield from flush()
                block.append(part)
            stack.append((part, iter(part.parts)))
    yield from flush()


def _measure(root: _Node) -> list[_Node]:
    """Fill every element's points, text length and linked length; returns those with points."""
    stack, order, found = [(root, False)], [], []
    while stack:
        node, linked = stack.pop()
        linked = linked or node.tag == "a"
        node.chars = sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        node.linked = node.chars * linked
        order.append(node)
        stack += [(part, linked) for part in node.parts if not isinstance(part, str) and not part.outside]
    for node in order[:0:-1]:  # Children come before their parents.
        node.parent.chars += node.chars
        node.parent.linked += node.linked
    for block, text in _blocks(root):
        if block.linked * 2 > block.chars:
            continue
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up, share = block.parent or block, 1.0
        while up is not None and share > 0.2:
            if not up.points:
                found.append(up)
            up.points += points * share
            up, share = up.parent, share / 2
    return found


def _standing(node: _Node) -> float:
    """An element's points after the discount for links."""
    return node.points * (1 - node.linked / max(1, node.chars))


def main_text(page: str | None) -> str:
    """The article of one page, a line per block; empty if there is none."""
    root = parse(page or "")
    scored = _measure(root)
    if not scored:
        return ""
    best = max(scored, key=_standing)
    up = best
    while up is not None and up.tag not in ("article", "main"):
        up = up.parent
    if up is None:
        return "\n".join(text for _, text in _blocks(_with_siblings(best)))
    # Beside a marked article stand comparable ones, and headings or paragraphs that are not mostly links.
    least = max(2.0, 0.2 * _standing(up))
    chosen = []
    for x in up.parent.parts:
        if isinstance(x, str) or x.outside:
            continue
        plain = x.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") and x.linked * 4 <= x.chars
        if x is up or plain or _standing(x) >= least:
            chosen.append(x)
    return "\n".join(text for x in chosen for _, text in _blocks(x))


def _with_siblings(best: _Node) -> _Node:
    """The element around ``best``, in which siblings that are mostly links now count as outside."""
    around = best.parent or best
    running_text = any(isinstance(x, str) and x.strip() for x in around.parts)
    for x in around.parts:
        # A link inside running text belongs to its sentence.
        if not isinstance(x, str) and x is not best and x.linked * 4 > x.chars and (x.tag in BLOCKS or not running_text):
            x.outside = True
    return around


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page's whole HTML.

    Character references are decoded, white space inside a block becomes one
    space, blocks are joined by a line feed in page order.  A null or empty page,
    or one without article text, gives an empty text.  All rows and the other
    columns stay; a column named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c != "text"]
    source = pages.select(*kept, F.col(html_col).cast("string").alias("_page"))
    schema = source.drop("_page").schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, "text"])

    return source.mapInArrow(extract, schema)
