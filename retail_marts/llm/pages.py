"""The main text of web pages by tree scoring.

A page becomes a tree of elements without those that never hold the article: menus,
headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments, told by
tag, role, class and id. Role, class and id don't count for an element that holds nearly all of the text. Each paragraph earns points for its length and its commas and
passes them to the elements around it, fewer the further up. Links in an element lower its
points. The element with most points holds the article; what stands beside it is kept
unless it is mostly links.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A quote only hides the end of a tag where it begins a value; anywhere else it is a stray one.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements whose content is no markup, with the tag that ends them.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NEVER = _RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg",
                 "object", "canvas", "audio", "video", "math", "label", "fieldset"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt",
           "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
           "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
           "thead", "tr", "ul"}
_CONTAINERS = _BLOCKS - {"p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "hr"}
#: Elements that end an open one of these kinds when they begin.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}}
#: Names for what isn't part of an article, in a class, id or role.
_MARKS = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|consent|discussion|disqus|footer|"
                    r"gdpr|header|masthead|menu|modal|nav\w*|newsletter|notice|opinions|pager|pagination|popup|promo\w*|"
                    r"reactions|related|replies|reply|responses|search|share|sharing|sidebar|skip|social|sponsor\w*|"
                    r"subscribe|toolbar|widget", re.I)
#: What else may stand in such a name: site-footer is a footer, but share-price isn't about sharing.
_PLACES = re.compile(r"[a-z]?\d*|area|bar|block|bottom|box|buttons?|container|content|form|global|group|inner|items?|left|"
                     r"links?|list|main|outer|page|panel|posts?|reader|right|section|site|slot|thread|top|user|wrap|wrapper",
                     re.I)
#: Elements that hold text of their own are never told by their names.
_TEXTS = {"html", "body", "article", "main", "p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Deeper elements are read as if they stood beside each other, as browsers do.
_DEPTH = 500
#: How many times the points of all unmarked text a marked element must hold to be kept.
_HOLDS_PAGE = 4
#: Points aren't passed up any further once their share is this small.
_LEAST_SHARE = 1e-6
_WHITE = re.compile(r"\s+")


class Node:
    """An element with its children, which are elements and pieces of text in page order."""

    __slots__ = ("tag", "parent", "depth", "children", "dropped", "marked", "earned", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Node | str] = []
        self.marked = False
        self.earned = self.points = 0.0
        self.chars = self.linked = 0


def _marked(tag: str, attributes: str) -> bool:
    if tag in _TEXTS or not attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        for value in "".join(values).replace("_", "-").split():
            others = [part for part in value.split("-") if not _MARKS.fullmatch(part)]
            if len(others) <= value.count("-") and all(_PLACES.fullmatch(part) for part in others):
                return True
    return False


def _hidden(attributes: str) -> bool:
    return any(name.lower() == "hidden" for name, *_ in _ATTRIBUTE.findall(attributes))


def _around(node: Node | None):
    while node:
        yield node
        node = node.parent


def parse(html: str) -> Node:
    """The page's tree. Elements left open end where HTML ends them; stray end tags are ignored."""
    root = here = Node("html", None)
    at, last = 0, html.rfind(">")
    if (unclosed := html.find("<!--", last + 1)) >= 0:
        html = html[:unclosed]
    while at < len(html):
        match = _TOKEN.search(html, at) if at <= last else None  # what follows the last > is text
        text = html[at:match.start() if match else len(html)]
        if text and not here.dropped:
            here.children.append(unescape(text))
        if not match:
            break
        at = match.end()
        ends, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if ends:
            opened = next((n for n in _around(here) if n.tag == tag), None)
            if opened and opened.parent:
                here = opened.parent
            continue
        if tag in _BLOCKS:
            ended = _CLOSES.get(tag, set()) | {"p"}
            for node in _around(here):
                if node.tag in ended:
                    here = node.parent
                elif node.tag in _CONTAINERS:
                    break
        if tag in _VOID:
            if not here.dropped:
                here.children.append("\n" if tag == "br" else Node(tag, here))
            continue
        node = Node(tag, here, here.dropped or tag in _NEVER or _hidden(attributes) and tag not in (
            "html", "body", "article", "main"))
        node.marked = not node.dropped and _marked(tag, attributes)
        if not node.dropped:
            here.children.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif not attributes.endswith("/") and node.depth < _DEPTH:
            here = node
    return root


def blocks(node: Node) -> list[str]:
    """The node's text, a string for each block, white space reduced to single spaces."""
    out, piece = [], []

    def end() -> None:
        if text := _WHITE.sub(" ", "".join(piece)).strip():
            out.append(text)
        piece.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            piece.append(part)
        else:
            if part.tag in _BLOCKS:
                end()
                stack.append(None)
            stack.extend(reversed(part.children))
    end()
    return out


def score(root: Node) -> list[Node]:
    """Gives every element its points, characters and linked characters; returns all, outer first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        node.earned = node.points = 0.0
        node.chars = node.linked = 0
        stack.extend(child for child in node.children if isinstance(child, Node))
    for node in reversed(order):
        text = "".join(child for child in node.children if isinstance(child, str))
        own = len(text.strip())
        node.chars += own
        if node.tag == "a":
            node.linked = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
        counts = node.tag in _BLOCKS and (node.tag not in _CONTAINERS or own >= 25)
        earned = 1 + text.count(",") + min(node.chars / 100, 3) if counts else 0.0
        node.earned += earned * (1 - node.linked / max(1, node.chars))
        if node.parent:
            node.parent.earned += node.earned
        if not counts:
            continue
        share = 1.0
        for outer in _around(node if node.tag in _CONTAINERS else node.parent):
            if outer.tag in _CONTAINERS:
                outer.points += earned * share
                share /= 2
                if share < _LEAST_SHARE:
                    break
    for node in order:
        node.points *= 1 - node.linked / max(1, node.chars)
    return order


def _outermost_marked(node: Node) -> list[Node]:
    """The marked elements in ``node`` that are in no other marked one."""
    found, stack = [], [node]
    while stack:
        for child in stack.pop().children:
            if isinstance(child, Node):
                (found if child.marked else stack).append(child)
    return found


def without_marked(root: Node) -> Node:
    """Takes marked elements out of a scored tree, except those that hold nearly all of the page's points."""
    marked = _outermost_marked(root)
    rest = root.earned - sum(node.earned for node in marked)
    while marked:
        most = max(marked, key=lambda node: node.earned)
        if most.earned <= _HOLDS_PAGE * max(rest, 0.0) + 1e-6:
            break
        marked.remove(most)
        inside = _outermost_marked(most)
        rest += most.earned - sum(node.earned for node in inside)
        marked += inside
    gone = set(map(id, marked))
    for parent in {id(node.parent): node.parent for node in marked}.values():
        parent.children = [child for child in parent.children if id(child) not in gone]
    return root


def main_text(html: str | None) -> str:
    """The article's blocks joined by newlines; empty if the page has none."""
    root = parse(html or "")
    if _outermost_marked(root):
        score(root)
        without_marked(root)
    nodes = score(root)
    best = max(nodes, key=lambda node: node.points)
    if not best.points:  # short text without a paragraph, or links only
        return "\n".join(blocks(root)) if 2 * root.linked < root.chars else ""
    # An article or main element around the best one is the author's own word for where the text begins and ends.
    best = next((n for n in reversed([*_around(best)]) if n.tag in ("article", "main")), best)
    if best.tag in ("article", "main", "body", "html") or not best.parent:
        beside = [best]
    else:
        beside = [n for n in best.parent.children if isinstance(n, Node) and (
            n is best or 2 * n.linked < n.chars)]  # a low score alone is no reason to drop text
    return "\n".join(text for node in beside for text in blocks(node))


def page_texts(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` plus ``out``, the main text of each page; a column of that name is replaced.

    A NULL or empty page, and one without an article, gives an empty text. Repeated pages
    are extracted each; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(out, extract(html_col))


def page_text_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``pages``: its id, address, main text and the text's length."""
    pages = spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url", "html")
    return page_texts(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
