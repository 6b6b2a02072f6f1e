"""The main text of web pages, by composite text density of their DOM nodes.

A node's density is its characters per tag, adjusted by how many of its
characters and tags belong to links. The densities of a node's children add up
to its density sum, which is greatest where many text blocks lie side by side.
The least density on the way from the body to the node with the greatest sum is
the threshold: wherever a node reaches it, the subtree with the greatest
density sum below it is main text.

Before that, parts that are never main text go: scripts, styles, forms, menus,
headers, footers, sidebars, notices, adverts and reader comments, told by their
tag, role, class or id. Names can mislead: ``no-sidebar`` and ``has-comments``
describe the text around them, and a ``widget`` may hold the only article. Such
parts stay, and density decides.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.work import mapped, slices, table

#: A comment, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
DROPPED = frozenset("head script style noscript template form button select textarea input nav header "
                    "footer aside iframe object svg canvas dialog menu noembed noframes".split())
#: Names (whole words of class, id or role) of parts that are not main text.
NOISE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner comment comments "
    "respond disqus replies nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager "
    "sidebar aside complementary contentinfo footer masthead cookie cookies consent gdpr notice notices "
    "newsletter subscribe signup popup modal overlay share sharing social related recommended "
    "search login widget toolbar".split())
#: Words before one of ``NOISE`` that make it a property of other text.
ABOUT = frozenset("no not has have with without hide hides show shows is".split())
#: Names of main text; an element that has one as a name of its own is judged by its density.
CONTENT = frozenset("article content entry post story".split())
#: The main text takes up the whole of an element like these around its densest part.
WHOLE = frozenset(("article", "main"))

#: An open element of the key ends where one of these begins.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 "
                   "h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option", "optgroup"]),
}


class Node:
    """An element with its texts and child elements in page order, and its counts."""

    __slots__ = ("tag", "dropped", "named", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, dropped: bool = False, named: bool = False):
        self.tag, self.dropped, self.named = tag, dropped, named
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def attributes_of(text: str) -> dict[str, str]:
    """The attributes of a tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), value.strip("\"'"))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or bool(INVISIBLE.search(attributes.get("style", ""))))


def names_noise(attributes: dict[str, str]) -> bool:
    """Whether a class, id or role names a part that is not main text, and none names main text."""
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).lower().split()
    if not CONTENT.isdisjoint(names):
        return False
    return any(word in NOISE and before not in ABOUT
               for words in map(WORD.findall, names) for before, word in zip(["", *words], words))


def parse(page: str) -> Node:
    """The element tree of a page; unclosed and stray tags are mended as browsers do."""
    root = Node("html")
    open_nodes, at = [root], 0
    while match := MARKUP.search(page, at):
        if match.start() > at:
            open_nodes[-1].parts.append(page[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[depth].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        if tag in ("html", "body") and len(open_nodes) == 1:
            continue
        if tag not in INLINE:
            # Text formatting left open does not keep a paragraph open.
            depth = len(open_nodes) - 1
            while depth > 0 and open_nodes[depth].tag in INLINE:
                depth -= 1
            if depth > 0 and tag in ENDED_BY.get(open_nodes[depth].tag, ()):
                del open_nodes[depth:]
        attributes = attributes_of(match[3]) if match[3] and tag not in ("html", "body") else {}
        dropped, named = tag in DROPPED or is_hidden(attributes), names_noise(attributes)
        if tag in INLINE and tag != "a" and not dropped and not named:
            # Plain text formatting is no block of its own.
            continue
        node = Node(tag, dropped, named)
        open_nodes[-1].parts.append(" " if tag in VOID else node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            node.parts.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in VOID:
            open_nodes.append(node)
    if at < len(page):
        open_nodes[-1].parts.append(page[at:])
    return root


def heed_names(root: Node) -> None:
    """Drop the parts whose names say that they are not main text.

    Articles and main elements stay whatever they are called. So do the parts
    around the only article of a page, unless it is named like them, as reader
    comments are.
    """
    named, articles, waiting = [], [], [(root, ())]
    while waiting:
        node, around = waiting.pop()
        if node.tag in WHOLE:
            if not node.named and node.tag == "article":
                articles.append(around)
        elif node.named:
            named.append(node)
            around = (node, around)
        waiting.extend((p, around) for p in node.parts if not isinstance(p, str) and not p.dropped)
    for node in named:
        node.dropped = True
    around = articles[0] if len(articles) == 1 else ()
    while around:
        around[0].dropped = False
        around = around[1]


def _in_order(root: Node) -> list[Node]:
    """The nodes that are kept, each after its parent."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.dropped]
        found.append(node)
        waiting.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return found


def measure(root: Node) -> list[Node]:
    """Fill in counts, densities and density sums; return all nodes, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part) - part.count(" ") - part.count("\n")
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.chars if part.tag == "a" else part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            node.density = node.chars / tags * math.log(node.chars / links * tags / link_tags + 1, base + 1)
        node.total = sum(p.density for p in node.parts if isinstance(p, Node)) or node.density
    return nodes


def main_nodes(root: Node) -> list[Node]:
    """The subtrees that are main text, in page order."""
    nodes = measure(root)
    parent = {id(p): n for n in nodes for p in n.parts if isinstance(p, Node)}
    best = max(nodes, key=lambda n: n.total)
    threshold, node, chosen = best.density, best, set()
    while node := parent.get(id(node)):
        threshold = min(threshold, node.density)
        if node.tag in WHOLE:
            chosen.add(id(node))
    # The greatest density sum at or below each node, and where it is.
    top: dict[int, Node] = {}
    for node in reversed(nodes):
        top[id(node)] = max([node, *(top[id(p)] for p in node.parts if isinstance(p, Node))],
                            key=lambda n: n.total)
    for node in nodes:
        if node.chars and node.density >= threshold:
            chosen.add(id(top[id(node)]))
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if id(node) in chosen:
            found.append(node)
        else:
            waiting.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return found


def text_of(node: Node) -> str:
    """A subtree's text: references decoded, blocks in page order joined by one space."""
    pieces, waiting = [], [node]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            pieces.append(html.unescape(part))
            continue
        edge = "" if part.tag in INLINE else " "
        pieces.append(edge)
        waiting.append(edge)
        waiting.extend(reversed(part.parts))
    return " ".join("".join(pieces).split())


def main_text(page: str | None) -> str:
    """The main text of a page; empty if there is none."""
    if not page or page.isspace():
        return ""
    root = parse(page)
    heed_names(root)
    return " ".join(text for node in main_nodes(root) if (text := text_of(node)))


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text`` of every row; a null or blank page gives an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.record_batch([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    url = F.col("url") if "url" in pages.columns else F.lit(None)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), url.cast("string").alias("url"),
                        F.col(html_col).alias("html"))
    return mapped(rows, run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract(table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
