"""Main text of web pages, by the style tree that the pages of one site share.

Elements at the same place in the pages of a host are merged into one node of the host's style
tree. A node matters if it varies: its importance is the entropy of its layout (the elements
inside it) or of its content over the host's distinct pages, whichever is higher. The text of nodes
with a low importance, such as menus and notices that read the same everywhere, is removed from each
page, and with it every branch that holds nothing else. What varies but is no article, such as
adverts, is known by the role that its markup declares.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .batches import text_slices

MIN_IMPORTANCE = 0.2
# Nodes seen on fewer distinct pages are kept: too little is known about them.
MIN_PAGES = 10
# Parts into which the pages of one host are dealt, so that a large site does not fill one task.
HOST_PARTS = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    "script style noscript template head title iframe object svg math canvas audio video".split())
# Elements that do not end the block of text around them.
INLINE = UNSEEN | frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split())
HEAD_ONLY = frozenset("base link meta noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements and names that declare something other than the article.
ASIDE_TAGS = frozenset(
    "nav footer aside button select textarea dialog menu fieldset label legend".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent "
    "notice alert popup modal dialog comment comments responses disqus replies share sharing social "
    "related recommended newsletter subscribe subscription login signup search pagination pager "
    "contentinfo complementary".split())
# Names of a page's top, which an article may have too, and names that say it is the article's.
TOP_NAMES = frozenset("header masthead banner".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
# Elements that hold other blocks. Within an article a longer name, such as "search-term", sets
# only these aside.
HOLDERS = frozenset("div section ul ol dl table figure details center".split())
# A form with one of these, or with several paragraphs, holds the page and not only its own fields.
PAGE_PARTS = frozenset("article main section nav header footer aside".split())
PARAGRAPH_WORDS = 10
# An element of this kind ends when the next one begins.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _hash(*parts: object) -> int:
    """A number of 64 bits that is the same in every process."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"),
                                  digest_size=8).digest(), "big", signed=True)


@dataclass(slots=True)
class Element:
    """An open or closed element; ``path`` names its place in the pages of a site."""

    tag: str
    path: int
    aside: bool = False
    within: str = ""  # "article" or "main", if it lies in one
    code: bool = False
    block: Element | None = None  # the nearest element that is a block of its own
    form: Element | None = None
    paragraphs: int = 0
    holds_page: bool = False
    layout: list[str] = field(default_factory=list)

    def judged(self) -> bool:
        """Whether the site's other pages may show that this element does not matter.

        Articles are never judged, nor are headings in the main part: they may well be the same
        everywhere.
        """
        return self.within != "article" and not (self.within and self.tag in HEADINGS)


def declares_aside(tag: str, names: str, parent: Element) -> bool:
    """Whether an element's tag, or its class, id and role, declare something beside the article."""
    if tag in ASIDE_TAGS or (tag == "header" and not parent.within):
        return True
    if tag in ("html", "body", "main", "article") or parent.code:
        return False
    for name in names.split():
        words = set(re.findall("[a-z]+", name))
        found = words & ASIDE_NAMES
        if parent.within or words & ARTICLE_NAMES:
            found -= TOP_NAMES
        if found and (not parent.within or tag in HOLDERS or words <= ASIDE_NAMES):
            return True
    return False


class PageReader(HTMLParser):
    """Reads a page into ``blocks``: texts that may belong to the article, each with its element."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        page = Element("", 0)
        page.block = page
        self.open = [page]
        self.tags: Counter[str] = Counter()  # of the open elements
        self.text: list[str] = []
        self.blocks: list[tuple[Element, str]] = []
        self.feed(html)
        self.close()
        self._flush()
        self.blocks = [(e, text) for e, text in self.blocks if e.form is None or e.form.holds_page]

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            block = self.open[-1].block
            self.blocks.append((block, text))
            if block.form and block.tag == "p" and text.count(" ") >= PARAGRAPH_WORDS - 1:
                block.form.paragraphs += 1
                block.form.holds_page |= block.form.paragraphs > 1

    def _close(self, depth: int) -> None:
        if any(e.tag not in INLINE for e in self.open[depth:]):
            self._flush()
        self.tags.subtract(e.tag for e in self.open[depth:])
        del self.open[depth:]

    def _end_earlier(self, tag: str) -> None:
        """Close what an element ends by beginning: the head, an open paragraph, a sibling."""
        if self.tags["head"] and (tag == "body" or (
                self.open[-1].tag == "head" and tag not in HEAD_ONLY)):
            self.handle_endtag("head")
        if tag in SIBLINGS or tag in HEADINGS or tag in ("div", "ul", "ol", "table", "section"):
            ends = SIBLINGS.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ends:
                    self._close(depth)
                    break
                if self.open[depth].tag not in INLINE:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._flush()
        self._end_earlier(tag)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        parent = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        name = f"{tag}.{'.'.join(sorted(names.split()))}" if names else tag
        parent.layout.append(name)
        element = Element(
            tag, _hash(parent.path, name),
            aside=parent.aside or tag in UNSEEN or declares_aside(tag, names, parent),
            within="article" if "article" in (tag, parent.within) else
            "main" if tag == "main" else parent.within,
            code=parent.code or tag in ("pre", "code"), block=parent.block, form=parent.form)
        if tag not in INLINE:
            element.block = element
        if tag == "form" and parent.form is None:
            element.form = element
        elif element.form and tag in PAGE_PARTS:
            element.form.holds_page = True
        self.open.append(element)
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag] > 0:
            depth = len(self.open) - 1
            while self.open[depth].tag != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].aside:
            self.text.append(data)


def page_styles(html: str) -> tuple[int, set[tuple[int, str, int]]]:
    """A number for a page's text, and what the page adds to its host's style tree: hashes of the
    layout and the content of each place that may be judged."""
    blocks = PageReader(html).blocks
    content: dict[int, list[str]] = {}
    layout: dict[int, list[str]] = {}
    for element, text in blocks:
        if element.judged():
            content.setdefault(element.path, []).append(text)
            layout.setdefault(element.path, element.layout)
    # Repeats of one element in a row are one style, however many there are.
    return _hash(*[text for _, text in blocks]), {
        (path, "content", _hash(*texts)) for path, texts in content.items()} | {
        (path, "layout", _hash(*[x for x, before in zip(names, [None, *names], strict=False)
                                 if x != before])) for path, names in layout.items()}


def main_text(html: str, unimportant: set[int]) -> str:
    """The page's blocks in order, without those at an unimportant place."""
    return "\n".join(text for element, text in PageReader(html).blocks
                     if element.path not in unimportant or not element.judged())


def path_importance(pages: DataFrame) -> DataFrame:
    """``importance`` (0 to 1) of each ``path`` of each host, and the distinct ``pages`` that have it.

    ``pages`` has ``host`` and ``html``. Pages with the same text count once, so an article that a
    host serves many times, beside changing adverts, stays important.
    """
    def styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "html"):
            rows = []
            for host, html in zip(table["host"].to_pylist(), table["html"].to_pylist(), strict=True):
                page, found = page_styles(html)
                rows += [(host, page, *style) for style in found]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows, strict=True)],
                    names=["host", "page", "path", "kind", "value"])

    seen = pages.select("host", "html").mapInArrow(
        styles, "host string, page long, path long, kind string, value long")
    counts = seen.distinct().groupBy("host", "path", "kind", "value").agg(F.count("*").alias("pages"))
    totals = counts.groupBy("host", "path", "kind").agg(
        F.sum("pages").alias("total"), F.sum(F.col("pages") * F.log("pages")).alias("weighted"))
    # Entropy of the shares c / n as a part of its maximum, log n.
    importance = (F.log("total") - F.col("weighted") / F.col("total")) / F.log("total")
    return totals.groupBy("host", "path").agg(
        F.max("total").alias("pages"),
        F.max(F.when(F.col("total") > 1, importance).otherwise(1.0)).alias("importance"))


def style_tree(pages: DataFrame, min_importance: float = MIN_IMPORTANCE,
               min_pages: int = MIN_PAGES) -> DataFrame:
    """The ``unimportant`` paths of each host that has any."""
    return path_importance(pages).filter(
        (F.col("pages") >= min_pages) & (F.col("importance") < min_importance)).groupBy("host").agg(
        F.collect_list("path").alias("unimportant"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each page, in place of ``html``.

    A null or empty page, and a page without an article, gives an empty text. Character references
    are decoded, white space within a block becomes one space, and blocks are joined by line ends.
    Repeated rows stay. Pages without a readable host are treated as one site.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))
    known = pages.select("page_id", "url", host.alias("host"),
                         F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "html"):
            texts = [main_text(html, set(paths or ())) for html, paths in zip(
                table["html"].to_pylist(), table["unimportant"].to_pylist(), strict=True)]
            yield from table.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())).to_batches()

    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    # A large site's pages go to many tasks, and its few unimportant paths to each of them.
    part = F.pmod(F.xxhash64("url", "page_id"), F.lit(HOST_PARTS))
    paths = style_tree(known).withColumn("part", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))))
    return known.withColumn("part", part).join(paths, ["host", "part"], "left").select(
        "page_id", "url", "html", "unimportant").mapInArrow(
        extract, f"page_id {types['page_id']}, url {types['url']}, text string")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length in characters."""
    return extract_main_text(spark.read.parquet(table_path(root, "pages"))).withColumn(
        "n_chars", F.length("text").cast("long"))
