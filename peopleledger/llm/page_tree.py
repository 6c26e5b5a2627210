"""Parse a web page into block elements with their text and the features of each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np

_MARK = re.compile(r"<(?:!--|[!?]|(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*))")
_ATTRIBUTE_PART = re.compile(r"""[^>"']+|"[^"]*"|'[^']*'""")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+>""")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
PARAGRAPHS = frozenset({"p", "pre", "blockquote", "figcaption", "dd"})
LISTS = frozenset({"ul", "ol", "li", "dl", "dt", "menu"})
TABLES = frozenset({"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"})
SECTIONS = frozenset({"div", "section", "html", "body", "center", "details", "summary", "address", "figure", "hr"})
ARTICLES = frozenset({"article", "main"})
FRAMES = frozenset({"nav", "aside", "footer", "header", "form", "fieldset", "button", "select", "option", "dialog"})
BLOCKS = HEADINGS | PARAGRAPHS | LISTS | TABLES | SECTIONS | ARTICLES | FRAMES
UNREAD = frozenset({"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object"})
EMPTY = frozenset({"hr"})
# A start tag ends an open element of these tags right above it.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

# Parts of class names, ids and roles that sites give to main text and to what surrounds it.
CONTENT_NAMES = frozenset("article content post entry story main body text prose".split())
FRAME_NAMES = frozenset(
    "nav navigation navbar menu breadcrumb breadcrumbs sidebar side widget aside related recommended comment comments reply respond discussion "
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal newsletter subscribe signup "
    "footer copyright header masthead share social toolbar pagination pager login search form hidden complementary contentinfo".split()
)


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    names: frozenset[str]
    blocks: int = 0
    children: list[int] = field(default_factory=list)


@dataclass
class Page:
    nodes: list[Node]  # parents before children
    blocks: list[tuple[int, str, int]]  # node, text, and how many of its characters are links


class _TagEnds:
    """Finds where tags end in time that grows with the page, whatever its quotes.

    A tag ends at the first ">" outside quotes. If quotes hide every ">" up to
    the end of the page, one of them is a stray, and the tag ends at the first
    ">" of any kind. Tags that start where such a reading passed outside quotes
    would fare the same, so at most three readings go to the end in vain.
    """

    def __init__(self, html: str):
        self.html, self.last, self.vain = html, html.rfind(">"), None

    def find(self, at: int) -> int:
        """The position after the ">" of the tag whose attributes start at `at`; -1 if there is none."""
        if at > self.last:
            return -1
        if not (self.vain and self.vain[at]):
            if found := _ATTRIBUTES.match(self.html, at):
                return found.end()
            self.vain = self.vain or bytearray(len(self.html) + 1)
            end = at
            while part := _ATTRIBUTE_PART.match(self.html, end):
                outside = 1 if self.html[end] in "\"'" else len(part[0])
                self.vain[end : end + outside] = b"\1" * outside
                end = part.end()
            self.vain[end] = 1
        return self.html.find(">", at) + 1


def parse(html: str) -> Page:
    """Block elements and text blocks of a page, whatever its errors; the first node is the page itself."""
    page = Page([Node("html", -1, 0, frozenset())], [])
    open_nodes, text, linked, in_link, at, seek = [0], [], 0, False, 0, 0
    tags, open_tags = _TagEnds(html), Counter()

    def flush() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        if block:
            page.blocks.append((open_nodes[-1], block, min(linked, len(block))))
        text.clear()
        linked = 0

    def read(end: int) -> None:
        nonlocal linked
        if end > at:
            part = unescape(html[at:end])
            text.append(part)
            linked += len(part) * in_link

    while mark := _MARK.search(html, seek):
        tag = (mark["tag"] or "").lower()
        if mark[0] == "<!--":
            seek = html.find("-->", mark.end()) + 3
            seek = seek if seek > 2 else len(html)
        else:
            seek = tags.find(mark.end()) if tag else html.find(">", mark.end()) + 1 if mark.end() <= tags.last else -1
            if seek < 0:  # no tag ends from here on, so all is text but for a comment
                if (seek := html.find("<!--", mark.start() + 1)) < 0:
                    break
                continue
        read(mark.start())
        attributes = html[mark.end() : seek - 1]
        at = seek
        if tag in UNREAD and not mark["close"] and not attributes.endswith("/"):
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = seek = html.find(">", end.end()) + 1 or len(html) if end else len(html)
        elif tag == "a":
            in_link = not mark["close"]
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            flush()
            in_link = False
            if mark["close"]:
                left = max(0, open_tags[tag] - 1)
                while open_tags[tag] > left:
                    open_tags[page.nodes[open_nodes.pop()].tag] -= 1
            elif tag != "html":
                while page.nodes[open_nodes[-1]].tag in _ENDS.get(tag, {"p"}):
                    open_tags[page.nodes[open_nodes.pop()].tag] -= 1
                names = frozenset(part.lower() for m in _NAMES.finditer(attributes) for part in _NAME_PART.findall(m[1] or m[2] or m[3] or ""))
                parent = open_nodes[-1]
                page.nodes[parent].children.append(len(page.nodes))
                page.nodes.append(Node(tag, parent, len(open_nodes), names))
                if tag not in EMPTY:
                    open_nodes.append(len(page.nodes) - 1)
                    open_tags[tag] += 1
    read(len(html))
    flush()
    return page


FEATURES = 24


def features(page: Page) -> np.ndarray:
    """One row per node: its tag and names, those above it, its subtree's text, and its place among siblings."""
    n = len(page.nodes)
    size, links, stops, blocks, controls = (np.zeros(n) for _ in range(5))
    for node, text, linked in page.blocks:
        size[node] += len(text)
        links[node] += linked
        stops[node] += text.count(".") + text.count(",")
        blocks[node] += 1
    for i in range(n - 1, 0, -1):
        controls[i] += page.nodes[i].tag in FRAMES
        for total in (size, links, stops, blocks, controls):
            total[page.nodes[i].parent] += total[i]
    alike = Counter((node.parent, node.tag) for node in page.nodes)
    found = np.zeros((n, FEATURES))
    for i, node in enumerate(page.nodes):
        content, frame = not node.names.isdisjoint(CONTENT_NAMES), not node.names.isdisjoint(FRAME_NAMES)
        above = found[node.parent] if node.parent >= 0 else np.zeros(FEATURES)
        siblings = page.nodes[node.parent].children if node.parent >= 0 else [i]
        found[i] = (
            node.tag in HEADINGS, node.tag in PARAGRAPHS, node.tag in LISTS, node.tag in TABLES, node.tag in SECTIONS, node.tag in ARTICLES, node.tag in FRAMES,
            content, frame, max(above[9], above[5], above[7]), max(above[10], above[6], above[8]),  # any such element above
            node.depth, np.log1p(size[i]), links[i] / max(1, size[i]), size[i] / max(1, size[0]), stops[i] / max(1, size[i]), size[i] / max(1, blocks[i]),
            controls[i], len(node.children), len(siblings), (i - siblings[0]) / max(1, siblings[-1] - siblings[0]), alike[node.parent, node.tag] / len(siblings), above[13], above[14],
        )
    return found
