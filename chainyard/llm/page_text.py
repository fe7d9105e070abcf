"""Main text of web pages, with each site's template removed.

Sites repeat their chrome: the same notice, menu or teaser stands on page after
page. Every element subtree of a page gets a hash of its tags and text, without
attributes. Spark counts in how many pages of a host, differing in content, each
hash occurs; a subtree that most of them share is the site's template and is
deleted wherever it stands. Chrome that varies from page to page cannot recur,
so elements whose tag, class, id or role names them as menu, advert, comments
and the like are deleted too.

What is left of the page's articles is its main text; without any, what is left
of its main element or of its body.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.llm.texts import releasing, text_slices
from chainyard.sources.feeds import read_table
from chainyard.sources.staging import stage

#: A template subtree stands on at least so many pages of a host, and on more than this share of them.
LEAST_PAGES = 8
SHARE = 0.5
#: Tasks among which the pages of one host are dealt when Spark has to shuffle them.
HOST_PARTS = 64

# Elements whose content is not text of the page, up to their end tag whatever stands between.
RAW = ("script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "math")
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never main text.
CHROME_TAGS = frozenset("head nav footer aside form button select dialog menu object video audio canvas".split())
# Elements inside a line of text: they neither end a block nor count as subtrees.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split())
# Words in a class, id or role that name chrome; an element named "has-..." or "no-..." only describes its page.
CHROME_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe".split())
# The same, but only outside an article, whose own header holds its headline.
PAGE_HEADER_WORDS = frozenset("banner header masthead topbar".split())
DESCRIPTIVE = frozenset("has is no not with without".split())
# A start tag on the left ends an open element on the right, back to the nearest element of the third column.
ENDS_OPEN = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
# Start tags that leave an open paragraph open, besides the inline ones.
KEEPS_PARAGRAPH = INLINE | VOID - {"hr"} | {"button", "object", "video", "audio", "canvas", "select", "option"}

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/><]*)((?:[^"'<>]|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[A-Za-z]+")
CAPITALISED = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_chrome(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag or names mark it as something other than main text."""
    if tag in CHROME_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    unwanted = CHROME_WORDS if in_article else CHROME_WORDS | PAGE_HEADER_WORDS
    for _, value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in CAPITALISED.findall(name) + WORDS.findall(name)]
            if words and words[0] not in DESCRIPTIVE and not unwanted.isdisjoint(words):
                return True
    return False


class _Element:
    __slots__ = ("tag", "chrome", "at", "parts", "linked")

    def __init__(self, tag: str, chrome: bool, at: int):
        self.tag, self.chrome, self.at = tag, chrome, at
        self.parts: list[str] = []
        self.linked = True


class Page:
    """One walk over a page: ``text``, its main text, and ``subtrees``, the hashes of its elements with text.

    Subtrees whose hash is in ``template`` are left out of both.
    """

    def __init__(self, html: str, template: frozenset[int] = frozenset()):
        self.template, self.subtrees = template, set()
        self.out: list[str] = []
        self.roots: dict[str, list[str]] = {"article": [], "main": []}
        self.open = [_Element("", False, 0)]
        self.inside: Counter[str] = Counter()
        self._walk(html)
        while len(self.open) > 1:
            self._close()
        body = " ".join("".join(self.out).split())
        self.text = next((t for t in (" ".join("".join(self.roots[r]).split()) for r in ("article", "main")) if t), body)

    def _walk(self, html: str) -> None:
        at = 0
        while True:
            tag = TAG.search(html, at)
            self._text(html[at:tag.start() if tag else len(html)])
            if not tag:
                return
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._end(name)
            elif name in RAW_END:
                end = RAW_END[name].search(html, at)
                at = end.end() if end else len(html)
            else:
                self._start(name, tag[3])

    def _text(self, raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            self.out.append(text)
            if not text.isspace():
                self.open[-1].parts.append(text)
                if not self.inside["a"]:
                    self.open[-1].linked = False

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID:
            if name in ("br", "hr"):
                self.out.append(" ")
            return
        if name not in KEEPS_PARAGRAPH:
            self._end_open(("p",), ("td", "th", "button", "object"))
        if name in ENDS_OPEN:
            self._end_open(*ENDS_OPEN[name])
        if name not in INLINE:
            self.out.append(" ")
        self.open.append(_Element(name, is_chrome(name, attributes, self.inside["article"] > 0), len(self.out)))
        self.inside[name] += 1

    def _end_open(self, ended: tuple[str, ...], within: tuple[str, ...]) -> None:
        """End the outermost open element named in ``ended`` that is not beyond one named in ``within``."""
        found = None
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in within:
                break
            if tag in ended:
                found = depth
            elif tag not in INLINE and ended == ("p",):
                break  # a paragraph holds no blocks, so none is open beyond one
        while found and len(self.open) > found:
            self._close()

    def _end(self, name: str) -> None:
        if not self.inside[name]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == name:
                while len(self.open) > depth:
                    self._close()
                return
            if name in INLINE and self.open[depth].tag not in INLINE:
                return

    def _close(self) -> None:
        element = self.open.pop()
        tag, parent = element.tag, self.open[-1]
        self.inside[tag] -= 1
        if element.chrome:
            del self.out[element.at:]
        elif element.parts and tag in INLINE:
            parent.parts += element.parts
            parent.linked &= element.linked
        elif element.parts:
            subtree = xxhash.xxh64_intdigest("\0".join([tag, *(" ".join(p.split()) for p in element.parts)])) - (1 << 63)
            menu_entry = tag == "li" and element.linked and not self.inside["article"]
            if menu_entry or subtree in self.template:
                del self.out[element.at:]
            else:
                if tag not in ("html", "body", "main", "article"):
                    self.subtrees.add(subtree)
                parent.parts.append(f"\1{subtree}")
                parent.linked &= element.linked
        if tag in self.roots and not self.inside[tag] and not any(e.chrome for e in self.open):
            self.roots[tag] += [*self.out[element.at:], " "]
        if tag not in INLINE:
            self.out.append(" ")


def _host(url: str) -> F.Column:
    """The lower-case host of an address; NULL where there is none."""
    host = F.regexp_extract(F.col(url).cast("string"), r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#\\]+)", 1)
    return F.when(host != "", F.lower(host))


def site_templates(pages: DataFrame, url: str = "url", html: str = "html", least_pages: int = LEAST_PAGES,
                   share: float = SHARE) -> DataFrame:
    """``host, template``: the subtree hashes that more than ``share`` of a host's pages have in common.

    Pages of equal text count once, so an article that a site publishes many
    times is not taken for its template. A host's list is no longer than
    ``1 / share`` times the subtrees of its average page.
    """
    @releasing
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            found = [Page(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("host"), pa.array([xxhash.xxh64_intdigest(p.text) - (1 << 63) for p in found], pa.int64()),
                 pa.array([list(p.subtrees) for p in found], pa.list_(pa.int64()))], names=["host", "content", "subtrees"])

    rows = pages.select(_host(url).alias("host"), F.col(html).cast("string").alias("html")).where("host IS NOT NULL")
    seen = stage(rows.mapInArrow(subtrees, "host string, content bigint, subtrees array<bigint>"), "page-subtrees")
    sizes = seen.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    common = (seen.select("host", "content", F.explode("subtrees").alias("subtree")).distinct()
              .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages))
    return (common.join(sizes, "host").where(F.col("n") > F.lit(share) * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                      least_pages: int = LEAST_PAGES, share: float = SHARE) -> DataFrame:
    """The main text of every page: ``key``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space becomes one space and blocks
    are joined by one space. A NULL or empty page has an empty text. Pages without
    a host in their address belong to no site, so only named chrome is removed
    from them. Repeated rows all stay.
    """
    @releasing
    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            found = [Page(text, frozenset(template or ())).text
                     for text, template in zip(texts, rows.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), rows.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=[key, "url", "text", "n_chars"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.col(html).cast("string").alias("html"), _host(url).alias("host"),
                        F.pmod(F.xxhash64(key, url), F.lit(HOST_PARTS)).cast("int").alias("part"))
    # Stored, the templates have a known size: Spark sends them to every task if they are small, and else shuffles.
    templates = stage(site_templates(pages, url, html, least_pages, share), "site-templates").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part"))
    kind = pages.schema[key].dataType.simpleString()
    return (rows.join(templates, ["host", "part"], "left").select("key", "url", "html", "template")
            .mapInArrow(texts_of, f"`{key}` {kind}, url string, text string, n_chars bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
