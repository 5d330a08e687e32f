"""Main text of web pages, found with the page template that the pages of a host share.

Every page becomes a tree of its block elements. The most frequent tree of a host is its template
candidate; simple tree matching aligns the host's other pages with it. A node whose text is the
same on all pages belongs to the template, a node whose text varies is a slot for content. Menus,
adverts and the like vary as well, so that slots inside elements named for such use don't count.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize

#: Comments, elements without markup inside, tags and text. All but text may lack their end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|noembed|noframes|xmp)\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>?.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>?"
    r"|<[/!?][^>]*>?"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b\s*=?\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]*)", re.IGNORECASE)
#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rb rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: An open element that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose text is never an article's.
FURNITURE_TAGS = frozenset(
    "head nav footer aside form button select option menu dialog noscript template svg object canvas audio video".split()
)
#: Words in an element's class, id or role that tell the same.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr"
    " notice notices alert popup modal overlay newsletter subscribe signup sidebar widget related recommended share"
    " sharing social menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar masthead footer"
    " complementary contentinfo search login hidden".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
#: Elements that hold an article's own text, which copies of the article repeat.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre td th figcaption".split())
#: Elements nested deeper are treated as children of the one at this depth.
DEPTH = 60
#: Pages that must agree on a text before it counts as template.
AGREEING_PAGES = 3

Shape = tuple[str, tuple]


class Element:
    """A block element with its texts, each with its place on the page."""

    __slots__ = ("label", "children", "texts")

    def __init__(self, label: str):
        self.label, self.children, self.texts = label, [], []


@lru_cache(1 << 16)
def label_of(tag: str, attributes: str) -> str:
    """Tag, a mark for its use (``!`` furniture, ``*`` article) and its class words without digits."""
    found = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
    classes = re.findall(r"[^\W\d_]+", found.get("class", ""))
    words = {*classes, *re.findall(r"[^\W\d_]+", f"{found.get('id', '')} {found.get('role', '')}"), *("hidden" for _ in found.keys() & {"hidden"})}
    article = tag in ("article", "main") or found.get("role") in ("article", "main")
    if words & COMMENT_WORDS or tag in FURNITURE_TAGS or (words & FURNITURE_WORDS and not article and tag not in ("html", "body")):
        mark = "!"
    else:
        mark = "*" if article else ""
    return " ".join([tag + mark, *classes])


def parse(html: str) -> Element:
    """Tree of a page's block elements; tolerates missing and stray tags."""
    root = Element("")
    stack, tags, opened = [root], [""], Counter()
    line: list[str] = []
    place = 0

    def end_line() -> None:
        nonlocal place
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            stack[-1].texts.append((place, text))
            place += 1

    def close(until: int) -> None:
        while len(stack) > until:
            stack.pop()
            opened[tags.pop()] -= 1

    for token in TOKEN.finditer(html):
        text, tag = token[5], token[3]
        if text:
            line.append(unescape(text) if "&" in text else text)
        elif tag:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "br":
                    line.append(" ")
                continue
            end_line()
            if token[2]:
                if opened[tag]:
                    close(len(tags) - 1 - tags[::-1].index(tag))
                continue
            if tags[-1] == "p" or tags[-1] in ENDED_BY.get(tag, ()):
                close(len(stack) - 1)
            if tag in VOID:
                continue
            element = Element(label_of(tag, token[4]))
            if len(stack) <= DEPTH:
                stack[-1].children.append(element)
            else:
                stack[DEPTH].children.append(element)
            stack.append(element)
            tags.append(tag)
            opened[tag] += 1
    end_line()
    return root


def fold(element: Element) -> tuple[Shape, list[list]]:
    """Shape of an element, with repeated children as one, and the texts of every node of the shape.

    Nodes are in the order of their first appearance. Children repeat where neighbours have one
    shape, or where elements without children have one label.
    """
    shapes: list[Shape] = []
    texts: list[list[list]] = []
    leaves: dict[str, int] = {}
    for child in element.children:
        shape, own = fold(child)
        at = leaves.get(shape[0]) if not shape[1] else len(shapes) - 1 if shapes and shapes[-1] == shape else None
        if at is not None and shapes[at] == shape:
            for known, new in zip(texts[at], own):
                known.extend(new)
            continue
        if not shape[1]:
            leaves[shape[0]] = len(shapes)
        shapes.append(shape)
        texts.append(own)
    return (element.label, tuple(shapes)), [element.texts, *(node for own in texts for node in own)]


@lru_cache(1 << 14)
def size(shape: Shape) -> int:
    return 1 + sum(map(size, shape[1]))


@lru_cache(1 << 12)
def match(a: Shape, b: Shape) -> tuple[tuple[int, int], ...]:
    """Simple tree matching: the most pairs of equally labelled nodes that keep ancestors and order."""
    if a == b:
        return tuple((i, i) for i in range(size(a)))
    if a[0] != b[0]:
        return ()
    start_a, start_b = ([1, *(1 for _ in shape[1])] for shape in (a, b))
    for starts, shape in ((start_a, a), (start_b, b)):
        for i, child in enumerate(shape[1]):
            starts[i + 1] = starts[i] + size(child)
    places: dict[str, list[int]] = {}
    for j, child in enumerate(b[1]):
        places.setdefault(child[0], []).append(j)
    # Best chains by the last child of b they use: both the child and the number of pairs rise.
    ends, weights, chains = [-1], [0], [None]
    for i, child in enumerate(a[1]):
        longer = []
        for j in places.get(child[0], ()):
            pairs = match(child, b[1][j])
            before = bisect_left(ends, j) - 1
            longer.append((j, weights[before] + len(pairs), (chains[before], i, j, pairs)))
        for j, weight, chain in longer:
            at = bisect_left(ends, j)
            if weights[at - 1] >= weight or (at < len(ends) and ends[at] == j and weights[at] >= weight):
                continue
            after = at
            while after < len(ends) and weights[after] <= weight:
                after += 1
            ends[at:after], weights[at:after], chains[at:after] = [j], [weight], [chain]
    found, chain = [], chains[-1]
    while chain:
        chain, i, j, pairs = chain
        found.extend((start_a[i] + x, start_b[j] + y) for x, y in pairs)
    return ((0, 0), *found)


@lru_cache(1 << 12)
def from_text(outline: str) -> Shape:
    def tuples(node: list) -> Shape:
        return node[0], tuple(map(tuples, node[1]))

    return tuples(json.loads(outline))


@lru_cache(1 << 12)
def uses(shape: Shape) -> tuple[tuple[bool, bool, bool], ...]:
    """Of every node: whether it may hold content, lies in an article, and holds prose."""
    found = []

    def visit(node: Shape, content: bool, article: bool) -> None:
        name = node[0].split(" ")[0]
        content, article = content and not name.endswith("!"), article or name.endswith("*")
        # The heading of an article may stand in a header of its own.
        content = content and (article or name != "header")
        found.append((content, article and content, name in PROSE))
        for child in node[1]:
            visit(child, content, article)

    visit(shape, True, False)
    return tuple(found)


def main_text(html: str, outline: str | None, template: list[int]) -> str:
    """Texts of the page's content slots, one block a line.

    ``template`` lists the nodes of the host's ``outline`` whose text never changes. Where a page
    has an article, only that counts, and headings and paragraphs in it stay even if other pages
    repeat them.
    """
    shape, texts = fold(parse(html))
    use = uses(shape)
    in_article = any(article and own for (_, article, _), own in zip(use, texts))
    constant = set()
    if template:
        fixed = set(template)
        constant = {own for own, there in match(shape, from_text(outline)) if there in fixed}
    content = [i for i, (usable, article, _) in enumerate(use) if (article if in_article else usable) and texts[i]]
    varying = [i for i in content if i not in constant or (in_article and use[i][2])]
    return "\n".join(text for _, text in sorted(block for i in varying or content for block in texts[i]))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outlines = [json.dumps(fold(parse(html))[0], separators=(",", ":")) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(outlines, pa.string())], names=["host", "outline"])


def _aligned_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page and node of its host's outline that it has text for: a hash of that text."""
    for batch in batches:
        hosts, nodes, hashes = [], [], []
        for host, html, outline in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "outline"))):
            shape, texts = fold(parse(html))
            for own, there in match(shape, from_text(outline)):
                if texts[own]:
                    text = "\n".join(t for _, t in texts[own]).encode("utf-8", "replace")
                    hosts.append(host)
                    nodes.append(there)
                    hashes.append(int.from_bytes(blake2b(text, digest_size=8).digest(), "big", signed=True))
        columns = [pa.array(hosts, pa.string()), pa.array(nodes, pa.int32()), pa.array(hashes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "node", "hash"])


def _extract(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(*(batch.column(c).to_pylist() for c in ("html", "outline", "template")))
        texts = [main_text(html or "", outline, template or []) for html, outline, template in pages]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", name])


def induce_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``outline`` and ``template`` (its constant nodes) from pages with ``host``, ``html``.

    Counts are taken before the shuffle, so that a host with a third of all pages is no burden.
    """
    outlines = pages.mapInArrow(_outlines, "host string, outline string").groupBy("host", "outline").count()
    hosts = outlines.groupBy("host").agg(F.sum("count").alias("pages"), F.max(F.struct("count", "outline")).alias("best"))
    hosts = materialize(hosts.filter(F.col("pages") >= AGREEING_PAGES).select("host", F.col("best.outline").alias("outline")))
    aligned = pages.join(broadcast_if_small(hosts), "host").select("host", "html", "outline")
    texts = aligned.mapInArrow(_aligned_texts, "host string, node int, hash long").groupBy("host", "node")
    same = texts.agg(F.count("*").alias("pages"), (F.min("hash") == F.max("hash")).alias("same"))
    constant = same.filter(F.col("same") & (F.col("pages") >= AGREEING_PAGES))
    return materialize(hosts.join(constant.groupBy("host").agg(F.collect_list("node").alias("template")), "host"))


def extract_main_text(df: DataFrame, url: str, html: str, name: str = "main_text") -> DataFrame:
    """All rows with the main text of their page, its blocks joined by line ends, as column ``name``.

    Character references are decoded, and white space within a block becomes one space. A NULL or
    empty page, or one without content, gives an empty text. Pages without an address share no
    template. A column called ``name`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    kept = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != name]).alias("row")
    pages = df.select(kept, host.alias("host"), F.col(html).alias("html"))
    templates = induce_templates(pages.filter((F.col("host") != "") & F.col("html").isNotNull()).select("host", "html"))
    placed = pages.join(broadcast_if_small(templates), "host", "left")
    schema = StructType([placed.schema["row"], StructField(name, StringType())])
    return placed.select("row", "html", "outline", "template").mapInArrow(partial(_extract, name=name), schema).select("row.*", name)
