"""The main text of web pages, told from their surroundings by what pages of one host share.

Pages of a host mostly fill in one template. Simple tree matching aligns their
DOM trees: two nodes match if they are alike and stand in the same order below
matching parents, and the alignment with the most matching nodes counts. Text
that stands at the same place in nearly all pages belongs to the template;
places whose text varies hold the content. Copies of a page count once here, or
a host full of copies would look like pure template.

Elements that state their role, such as ``nav`` or ``class="comments"``, are
left out whatever they hold, and where a page marks its article, only that counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.llm.frames import bound_batches
from tidemark.operators.ordinal import join_small

# A host's pages are dealt to groups of about this size, so that each group fits a task.
GROUP_BYTES = 16 << 20
# Text in this share of at least so many different pages of a host is part of their template.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 5
COPY_SHARE = 0.8  # of a page's text found in another page
ALIKE_SHARE = 0.5  # of a page's nodes that match a template
MENU_SHARE = 0.7  # of a place's text that is links
MOST_DEPTH = 120  # deeper elements count as parts of the last one

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style head title noscript template svg math iframe object canvas audio video button select textarea datalist".split())
ROLES = set("nav aside footer form dialog menu".split())
ARTICLES = {"article", "main"}
# An element of this kind ends an open one of those kinds, unless one of the last set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Words in a class, id or role that name something other than the article.
SURROUNDINGS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "copyright discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADERS = {"header", "masthead"}


@dataclass(slots=True)
class Node:
    tag: str
    labels: frozenset = frozenset()
    children: list[Node] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)  # places of the texts in the page
    shape: int = 0


class PageParser(HTMLParser):
    """Builds the tree of a page's block elements; their texts are the leaves."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [("html", self.root)]
        self.silent: list[str] = []
        self.run: list[str] = []
        self.link, self.linked = 0, 0
        self.texts: list[tuple[str, int]] = []  # each block's text and how much of it is links

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.open[-1][1].children.append(Node("#text", blocks=[len(self.texts)]))
            self.texts.append((text, min(self.linked, len(text))))
        self.run, self.linked = [], 0

    def leave(self, tags: set[str], barriers: set[str]) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] in tags:
                self.end_block()
                del self.open[place:]
                return
            if self.open[place][0] in barriers:
                return

    def handle_starttag(self, tag, attrs):
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            elif tag == "body" and self.silent[0] in ("head", "title"):
                self.silent = []
            return
        if tag == "br":
            self.run.append(" ")
        elif tag in EMPTY:
            if tag == "hr":
                self.end_block()
        elif tag in SILENT:
            self.silent.append(tag)
        elif tag in INLINE:
            self.link += tag == "a"
        else:
            self.end_block()
            if self.open[-1][0] == "p":
                self.open.pop()  # a paragraph holds no other block
            if tag in ENDS:
                self.leave(*ENDS[tag])
            node = self.open[-1][1]
            if len(self.open) < MOST_DEPTH:
                named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
                named = re.sub("(?<=[a-z])(?=[A-Z])", " ", named)
                node = Node(tag, frozenset(re.findall("[a-z]+", named.lower())))
                self.open[-1][1].children.append(node)
            self.open.append((tag, node))

    def handle_startendtag(self, tag, attrs):
        if tag in EMPTY or tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
        elif tag == "a":
            self.link = max(0, self.link - 1)
        elif tag not in INLINE:
            self.leave({tag}, {"article", "main", "body"} - {tag} if tag in ("p", "li") else set())

    def handle_data(self, data):
        if not self.silent:
            self.run.append(data)
            self.linked += len(data) if self.link else 0


def has_article(node: Node) -> bool:
    return bool(node.tag in ARTICLES or any(map(has_article, node.children)))


def prune(node: Node, inside: bool = False) -> None:
    """Take out elements that state a role other than the article's; what holds an article stays."""
    kept = []
    for child in node.children:
        own = child.labels & SURROUNDINGS or child.tag in ROLES or (not inside and (child.tag == "header" or child.labels & HEADERS))
        if own and child.tag != "body" and (inside or not has_article(child)):
            continue
        prune(child, inside or child.tag in ARTICLES)
        kept.append(child)
    node.children = kept


def blocks_below(node: Node) -> Iterator[int]:
    yield from node.blocks
    for child in node.children:
        yield from blocks_below(child)


def article_blocks(node: Node, inside: bool = False) -> Iterator[int]:
    """Places of the texts inside articles; those of main areas count if they hold no article."""
    inside = inside or node.tag == "article" or (node.tag == "main" and not any(map(has_article, node.children)))
    if inside:
        yield from node.blocks
    for child in node.children:
        yield from article_blocks(child, inside)


@dataclass
class Page:
    root: Node
    texts: list[tuple[str, int]]
    marked: set[int]  # places of the texts inside a marked article


def read_page(html: str, shapes: dict) -> Page:
    """Parse a page, leave out what states another role, and join repeated neighbours such as paragraphs."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    prune(parser.root)
    fold(parser.root, shapes)
    return Page(parser.root, parser.texts, set(article_blocks(parser.root)))


def join_into(first: Node, second: Node) -> None:
    first.blocks += second.blocks
    for a, b in zip(first.children, second.children):
        join_into(a, b)


def fold(node: Node, shapes: dict) -> None:
    """Join neighbours of equal shape, bottom up, and number the shape of every node."""
    kept: list[Node] = []
    for child in node.children:
        fold(child, shapes)
        if kept and kept[-1].shape == child.shape:
            join_into(kept[-1], child)
        else:
            kept.append(child)
    node.children = kept
    node.shape = shapes.setdefault((node.tag, node.labels, tuple(child.shape for child in kept)), len(shapes))


def size(node: Node) -> int:
    return 1 + sum(map(size, node.children))


def match(a: Node, b: Node, known: dict) -> int:
    """How many nodes simple tree matching pairs between two trees."""
    if a.tag != b.tag:
        return 0
    if (a.shape, b.shape) not in known:
        before = [0] * (len(b.children) + 1)
        for left in a.children:
            row = [0]
            for place, right in enumerate(b.children):
                row.append(max(before[place + 1], row[place], before[place] + match(left, right, known)))
            before = row
        known[a.shape, b.shape] = 1 + before[-1]
    return known[a.shape, b.shape]


def pairs(a: Node, b: Node, known: dict) -> Iterator[tuple[Node, Node]]:
    """The matched nodes of two trees whose roots match."""
    yield a, b
    table = [[0] * (len(b.children) + 1)]
    for left in a.children:
        row = [0]
        for place, right in enumerate(b.children):
            row.append(max(table[-1][place + 1], row[place], table[-1][place] + match(left, right, known)))
        table.append(row)
    i, j = len(a.children), len(b.children)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            yield from pairs(a.children[i], b.children[j], known)


class Template:
    """A tree that pages align with, and what their texts at each of its places have in common."""

    def __init__(self, root: Node):
        self.root = root
        self.pages: Counter[int] = Counter()
        self.seen: dict[int, Counter[str]] = defaultdict(Counter)
        self.chars: Counter[int] = Counter()
        self.linked: Counter[int] = Counter()

    def places(self, page: Page, known: dict) -> list[tuple[int, list[int]]]:
        """Each place of the template that the page fills, with the page's texts there."""
        return [(id(slot), node.blocks) for slot, node in pairs(self.root, page.root, known) if node.blocks]

    def learn(self, page: Page, places: list[tuple[int, list[int]]]) -> None:
        for slot, blocks in places:
            self.pages[slot] += 1
            self.seen[slot].update({page.texts[b][0] for b in blocks})
            self.chars[slot] += sum(len(page.texts[b][0]) for b in blocks)
            self.linked[slot] += sum(page.texts[b][1] for b in blocks)

    def is_constant(self, slot: int, text: str) -> bool:
        return self.pages[slot] >= TEMPLATE_PAGES and self.seen[slot][text] >= TEMPLATE_SHARE * self.pages[slot]

    def is_menu(self, slot: int) -> bool:
        return self.linked[slot] > MENU_SHARE * self.chars[slot]


def find_templates(pages: list[Page], known: dict) -> dict[int, Template]:
    """The template of every tree shape; shapes that match one in most of their nodes share it."""
    roots = {page.root.shape: page.root for page in pages}
    templates, found = [], {}
    for shape, _ in Counter(page.root.shape for page in pages).most_common():
        root = roots[shape]
        best = max(templates, key=lambda t: match(t.root, root, known), default=None)
        if best is None or match(best.root, root, known) < ALIKE_SHARE * size(root):
            best = Template(root)
            templates.append(best)
        found[shape] = best
    return found


def different_pages(pages: list[Page]) -> Iterator[int]:
    """Places of the pages whose text isn't mostly that of one earlier page."""
    holder: dict[str, int] = {}
    for number, page in enumerate(pages):
        shared, chars = Counter(), 0
        texts = {page.texts[b][0] for b in blocks_below(page.root)}
        for text in texts:
            chars += len(text)
            if text in holder:
                shared[holder[text]] += len(text)
        if not shared or max(shared.values()) < COPY_SHARE * chars:
            yield number
            for text in texts:
                holder.setdefault(text, number)


def main_texts(htmls: list[str]) -> list[str]:
    """The main text of every page of one host."""
    shapes, known = {}, {}
    pages = [read_page(html, shapes) for html in htmls]
    templates = find_templates(pages, known)
    places = [templates[page.root.shape].places(page, known) for page in pages]
    for number in different_pages(pages):
        templates[pages[number].root.shape].learn(pages[number], places[number])
    out = []
    for page, filled in zip(pages, places):
        template, left_out = templates[page.root.shape], set()
        for slot, blocks in filled:
            menu = not page.marked and template.is_menu(slot)
            left_out.update(b for b in blocks if menu or template.is_constant(slot, page.texts[b][0]))
        content = page.marked or set(blocks_below(page.root))
        out.append(" ".join(page.texts[b][0] for b in sorted(content - left_out)))
    return out


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """``id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Texts of block elements follow in page order, joined by one space, with
    references decoded and white space collapsed. A null or empty page has an
    empty text. Pages of one host, as its URL names it, are read together;
    those without a host count as one. Hosts with over ``group_bytes`` of
    pages are dealt by page id over groups that each find the template anew.
    Rows that share an id stay separate rows.
    """
    bound_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    sizes = rows.groupBy("host").agg(F.sum(F.octet_length("html")).alias("bytes"))
    # At most total bytes / group_bytes hosts can be this large.
    large = sizes.where(F.col("bytes") > group_bytes).select("host", F.ceil(F.col("bytes") / group_bytes).alias("groups"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("groups", F.lit(1)))
    dealt = join_small(rows, large, ["host"], "left").withColumn("part", part).drop("groups")

    def extract(table: pa.Table) -> pa.Table:
        texts = main_texts([html or "" for html in table.column("html").to_pylist()])
        columns = [table.column("id"), table.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        return pa.Table.from_arrays(columns, ["id", "url", "text", "n_chars"])

    schema = StructType([rows.schema["id"], rows.schema["url"], StructField("text", StringType()), StructField("n_chars", LongType())])
    return dealt.groupBy("host", "part").applyInArrow(extract, schema)
