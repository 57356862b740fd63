"""Main text of web pages by wrapper induction.

The pages of a host share a template.  The element tree of each page is aligned with that
of one page of its host from the top, parents with parents: of the children of two elements,
those that are wholly equal are paired in order, between them those of the same layout, and
between these those of the same tag.  Text that pairs in half of the host's different
pages is template; what varies is content.  The page to align with follows from the pages'
hashes and copies count once, so the result is the same however pages are partitioned.

Where a page marks its article, all of that is content, with text that other pages share.
Menus, forms, adverts, comments and other furniture, which vary too, are left out by
element and class name.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm.columns import add_from_text
from rostra.sources.tables import read
from rostra.storage import publish

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|textarea|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|
    <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+(?:>|\Z)|[^<]++|<""", re.S | re.I | re.X)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr input link meta param source track".split())
FURNITURE = set("head nav footer aside form button select dialog menu svg object".split())
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAMES = re.compile(r"""nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|aside|widget|cookies?|consent|notice|banner|popup|modal|ads?|advert\w*|sponsor\w*|promo\w*|
    newsletter|subscribe|signup|login|search|share|sharing|social|related|comments?|disqus|respond|pagination|pager|copyright|complementary""", re.X)
HEADER = re.compile("header|masthead")
#: Words that may stand beside such a name in a hyphenated one: main-menu is a menu, with-sidebar is no sidebar.
PLAIN = re.compile(r"main|site|page|top|bottom|left|right|primary|secondary|global|mobile|header|area|bar|block|box|buttons?|container|form|inner|items?|links?|list|posts?|articles?|section|slot|thread|unit|wrap|wrapper|\d+")
#: Furniture by tag, whatever it holds; a form may be wrapped around a whole page.
FIXED = FURNITURE - {"form"} | {"header"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements nested deeper lend their text to the one above, unless it is furniture or an article.
DEPTH = 60


class Node:
    """An element, or a piece of text with ``tag`` "" and the text's hash as ``name``."""

    __slots__ = ("tag", "name", "children", "furniture", "text", "linked", "kinds")

    def __init__(self, tag: str, furniture: bool = False, text: str = "", linked: int = 0):
        self.tag, self.furniture, self.text, self.linked = tag, furniture, text, linked
        self.name = int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True) if text else 0
        self.children: list[Node] = []
        #: What a node is aligned by, from the most it can have in common with another to the least.
        self.kinds: tuple[int, int, int] | None = None


def _named(attributes: str, names: re.Pattern, ids: bool = True) -> bool:
    """Whether a whole class, role or, with ``ids``, id is one of ``names``."""
    for m in ATTRIBUTE.finditer(attributes):
        if ids or m[1].lower() != "id":
            for token in (m[2] or m[3] or m[4] or "").lower().split():
                parts = [x for x in re.split("[-_]+", token) if x]
                if any(map(names.fullmatch, parts)) and all(names.fullmatch(x) or NAMES.fullmatch(x) or PLAIN.fullmatch(x) for x in parts):
                    return True
    return False


def parse(page: str) -> Node:
    """The tree of block elements of any text; inline elements only lend their text, of which
    ``linked`` counts the characters within links.  A link ends with its block."""
    root = Node("#page")
    stack, open_tags, open_nodes, pieces, linked, link = [("#page", root)], Counter(), 1, [], 0, 0

    def close() -> str:
        nonlocal open_nodes
        tag, node = stack.pop()
        open_tags[tag] -= 1
        open_nodes -= node is not stack[-1][1]
        return tag

    def end_text() -> None:
        nonlocal linked, link
        text = " ".join("".join(pieces).split())
        if text:
            stack[-1][1].children.append(Node("", text=text, linked=min(linked, len(text))))
        pieces.clear()
        linked = link = 0

    for m in TOKEN.finditer(page):
        whole, tag = m[0], (m[3] or "").lower()
        if not tag:
            if whole[0] != "<" or whole == "<":
                text = html.unescape(whole)
                pieces.append(text)
                linked += link * len(text.strip())
        elif tag == "br":
            pieces.append(" ")
        elif tag in INLINE:
            link = int(not m[2]) if tag == "a" else link
        elif m[2]:
            end_text()
            if open_tags[tag]:
                while close() != tag:
                    pass
        else:
            end_text()
            if tag not in VOID:
                last = stack[-1][0]
                if tag in ("p", "li", "tr", "td", "dd", "dt", "option") and last == tag or last == "p":
                    close()
                above = stack[-1][1]
                in_article = open_tags["article"] > 0
                header = not in_article and tag != "article" and (tag == "header" or _named(m[4], HEADER))
                # Ids of headings and sections in an article are anchors made of their titles.
                anchor = in_article and tag in {"section", *HEADINGS}
                furniture = tag in FURNITURE or tag not in ("html", "body", "main") and (header or _named(m[4], NAMES, ids=not anchor))
                node = above
                if open_nodes < DEPTH or furniture and not above.furniture or tag in ("article", "main") and not open_tags[tag]:
                    node = Node(tag, furniture)
                    above.children.append(node)
                    open_nodes += 1
                stack.append((tag, node))
                open_tags[tag] += 1
    end_text()
    return root


def _common(x: list, y: list) -> list[tuple[int, int]]:
    """Places of a longest common subsequence: equal ends, and what is found between them by
    halving ``x``."""
    least, start, end = min(len(x), len(y)), 0, 0
    while start < least and x[start] == y[start]:
        start += 1
    while end < least - start and x[-1 - end] == y[-1 - end]:
        end += 1
    between = _halved(x[start : len(x) - end], y[start : len(y) - end])
    return [*((k, k) for k in range(start)), *((start + i, start + j) for i, j in between), *((len(x) - k, len(y) - k) for k in range(end, 0, -1))]


def _halved(x: list, y: list) -> list[tuple[int, int]]:
    if set(x).isdisjoint(y):
        return []
    if len(x) == 1:
        return [(0, y.index(x[0]))]

    def lengths(a: list, b: list) -> np.ndarray:
        """Of the longest common subsequence of ``a`` with each beginning of ``b``."""
        at = defaultdict(bytearray)
        for k, v in enumerate(b):
            at[v].extend(bytes(k // 8 + 1 - len(at[v])))
            at[v][k // 8] |= 1 << k % 8
        masks = {v: int.from_bytes(m, "little") for v, m in at.items()}
        full = row = (1 << len(b)) - 1
        for v in a:
            hit = row & masks.get(v, 0)
            row = (row + hit | row - hit) & full
        bits = np.unpackbits(np.frombuffer((row ^ full).to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
        return np.concatenate([[0], np.cumsum(bits[: len(b)], dtype=np.int64)])

    half = len(x) // 2
    cut = int(np.argmax(lengths(x[:half], y) + lengths(x[:half - 1 : -1], y[::-1])[::-1]))
    return _common(x[:half], y[:cut]) + [(half + i, cut + j) for i, j in _common(x[half:], y[cut:])]


def _kinds(node: Node) -> tuple[int, int, int]:
    """Hashes of all that a node holds, of the elements in it, and of its tag; a text only
    equals itself."""
    if node.kinds is None:
        below = [_kinds(child) for child in node.children]
        whole = hash((node.tag, node.name, *(k[0] for k in below)))
        layout = hash((node.tag, *(k[1] if child.tag else 0 for k, child in zip(below, node.children))))
        node.kinds = (whole, layout, hash(node.tag)) if node.tag else (whole, whole, whole)
    return node.kinds


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Pairs of equal nodes in order, parents with parents, and their number."""
    if a.tag != b.tag or a.name != b.name:
        return 0, []
    pairs = [(a, b), *_match_all(a.children, b.children)]
    return len(pairs), pairs


def _match_all(x: list[Node], y: list[Node], kind: int = 0) -> list[tuple[Node, Node]]:
    """Pairs among two lists of children: those alike in ``kind``, and between them those
    alike in less."""
    if not x or not y or kind == 3:
        return []
    pairs, i, j = [], 0, 0
    for to_i, to_j in [*_common([_kinds(n)[kind] for n in x], [_kinds(n)[kind] for n in y]), (len(x), len(y))]:
        pairs += _match_all(x[i:to_i], y[j:to_j], kind + 1)
        if to_i < len(x):
            pairs += match(x[to_i], y[to_j])[1]
        i, j = to_i + 1, to_j + 1
    return pairs


def texts_of(node: Node, path: int = 0, inside: bool = True) -> Iterator[tuple[int, Node]]:
    """Pieces of text in page order with the place they stand at; without furniture
    if not ``inside``."""
    path = hash((path, *node.tag.encode())) & 0x7FFFFFFFFFFFFFFF
    if not node.tag:
        yield path ^ (node.name & 0x7FFFFFFFFFFFFFFF), node
    elif inside or not node.furniture:
        for child in node.children:
            yield from texts_of(child, path, inside)


def learn(pages: DataFrame, host: Column, text: str, share: float = 0.5, least: int = 4) -> DataFrame:
    """``host`` and the places of its template: texts that ``share`` of its different pages,
    and at least ``least``, have where the page has them that they are aligned with."""
    given = pages.select(host.alias("host"), F.col(text).alias("page")).where("host is not null and page != ''").withColumn("hash", F.xxhash64("page"))
    # Stored tables have a known size, so joins with small ones do not shuffle the pages.
    stored = lambda df, name: publish(df, pages.sparkSession, name)[0]
    first = stored(given.groupBy("host").agg(F.min("hash").alias("hash")), "first-pages")
    model = stored(given.join(first, ["host", "hash"]).dropDuplicates(["host"]).select("host", F.col("page").alias("model")), "model-pages")

    def run(batches):
        @lru_cache(64)
        def places_of(model: str) -> tuple[Node, dict[int, int]]:
            root = parse(model)
            return root, {id(node): place for place, node in texts_of(root)}

        for batch in batches:
            hosts, places, names = [], [], []
            for name, page, model in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                page = parse(page.as_py())
                longest = max((n for _, n in texts_of(page)), key=lambda n: (len(n.text), n.name), default=None)
                if longest is not None:  # pages with the same longest text are copies
                    root, known = places_of(model.as_py())
                    found = {0, *(known[id(mine)] for mine, _ in match(root, page)[1] if id(mine) in known)}
                    hosts += [name] * len(found)
                    places += found
                    names += [longest.name] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(places, pa.int64()), pa.array(names, pa.int64())], names=["host", "place", "page"])

    aligned = given.drop("hash").join(model, "host").mapInArrow(run, "host string, place long, page long")
    sums = stored(aligned.distinct().groupBy("host", "place").agg(F.count("*").alias("n")), "constant-texts")
    total = sums.where("place = 0").select("host", F.col("n").alias("pages"))
    return (sums.where("place != 0").join(total, "host").where((F.col("n") >= least) & (F.col("n") >= F.col("pages") * share))
            .groupBy("host").agg(F.sort_array(F.collect_list("place")).alias("template")))


def main_text(page: str, template: set[int]) -> str:
    """The page's articles, or its varying text if it marks none.

    An element that holds most of that text is no furniture, whatever its name.  Without an
    article, text in links is left out where links make up most of its surroundings."""
    root = parse(page)

    def articles(node: Node, tag: str) -> Iterator[Node]:
        if not node.furniture:
            if node.tag == tag:
                yield node
            else:
                for child in node.children:
                    yield from articles(child, tag)

    varying: dict[int, int] = {}
    #: Per element: its pieces of text, their characters, and those within links.
    links: dict[int, tuple[int, int, int]] = {}

    def weigh(node: Node, path: int, marked: bool) -> int:
        path = hash((path, *node.tag.encode())) & 0x7FFFFFFFFFFFFFFF
        marked = marked or node.tag in ("article", "main")
        plain = not node.tag and (marked or node.linked * 5 < len(node.text) * 4 and (path ^ (node.name & 0x7FFFFFFFFFFFFFFF)) not in template)
        varying[id(node)] = len(node.text) * plain + sum([weigh(child, path, marked) for child in node.children])
        own = [(1, len(node.text), node.linked)] if not node.tag else [links[id(c)] for c in node.children]
        links[id(node)] = tuple(map(sum, zip(*own))) if own else (0, 0, 0)
        return varying[id(node)]

    weigh(root, 0, False)
    find = lambda: list(articles(root, "article")) or list(articles(root, "main"))
    for _ in range(2):  # what is freed may hold an article, and that may hold a part to free
        for node in find() or [root]:
            most = varying[id(node)] / 2
            while node := next((c for c in node.children if varying[id(c)] > most and (not c.furniture or c.tag not in FIXED)), None):
                node.furniture = False
    marked = {id(n) for n in find()}

    def content(node: Node, path: int, inside: bool, dense: bool) -> Iterator[str]:
        inside = inside or id(node) in marked
        path = hash((path, *node.tag.encode())) & 0x7FFFFFFFFFFFFFFF
        pieces, length, linked = links[id(node)]
        if not node.tag:
            if inside and (marked or (path ^ (node.name & 0x7FFFFFFFFFFFFFFF)) not in template and not (dense and linked * 5 >= length * 4)):
                yield node.text
        elif not node.furniture:
            dense = linked * 5 >= length * 4 if pieces > 1 else dense
            for child in node.children:
                yield from content(child, path, inside, dense)

    return " ".join(content(root, 0, not marked, False))


def add_main_text(pages: DataFrame, *, url: str = "url", text: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each.

    Blocks are joined by one space, and white space within them is one space.  Null and
    empty pages have an empty text.  Pages without a host, and hosts of few pages, have
    no template, and repeated pages count once for it, wherever they are stored.
    """
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1)
    templates, _ = publish(learn(pages, F.nullif(host, F.lit("")), text), pages.sparkSession, "templates")
    templates = templates.select(F.col("host").alias("template_host"), F.col("template").alias("template_places"))

    def make():
        def values(texts: pa.Array, places: pa.Array) -> pa.Array:
            return pa.array([main_text(t.as_py() or "", set(p.as_py() or ())) for t, p in zip(texts, places)], pa.string())

        return values

    joined = pages.join(templates, host == F.col("template_host"), "left").drop("template_host")
    return add_from_text(joined, text, into, "string", make, also="template_places")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and length."""
    return add_main_text(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
