"""Main text of web pages, with each site's own template removed.

A page's text is what stands in its <article> or <main>, or in the whole body if
it has neither, without elements whose tag, class, id or role marks them as page
furniture. What is left can still hold a site's template (a share box, a standing
note), so element subtrees are hashed, counted for each host, and deleted where
they recur on several different pages of the host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillage.llm.common import saved, sent_if_small

MIN_PAGES = 5  # different pages of a host that must share a subtree
MAX_SENT = 100_000  # pages whose template is sent to every task; with more, pages are shuffled

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
PROSE = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th br hr".split())
FURNITURE = RAW | frozenset(
    "head nav footer aside form menu dialog button select svg object canvas audio video".split()
)
# Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner"
    " cookie cookies consent gdpr notice notices notification alert popup modal overlay"
    " sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead"
    " comment comments reply replies respond disqus share sharing social newsletter subscribe"
    " subscription signup login search related recommended widget pagination pager toolbar"
    " complementary contentinfo".split()
)
# Words that say where or in what a thing stands, not what it is.
PLACE_NAMES = frozenset(
    "site page global main top bottom left right upper lower box bar block area section wrapper container"
    " list item items links link button panel unit slot inner outer primary secondary fixed sticky".split()
)
# A start tag ends an open element of the listed kinds, up to the next enclosing block.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"),
}
SCOPES = frozenset(
    "html body article main section div ul ol dl table td th blockquote aside nav footer header"
    " form figure".split()
)


class _Element:
    __slots__ = ("content", "name", "parts", "skipped")

    def __init__(self, name: str, skipped: bool):
        self.name, self.skipped = name, skipped
        self.parts: list[str | _Element] = []
        self.content = 0  # hash of the subtree, known once the element is closed

    def end(self) -> None:
        parts = [" ".join(p.split()) if isinstance(p, str) else f"\x01{p.content}" for p in self.parts]
        self.content = xxh3_64_intdigest(f"{self.name}\x02{'\x03'.join(parts)}") >> 1


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    if name == "article" and not in_article:
        return False
    for names in _NAMES.findall(attributes):
        for given in "".join(names).split():
            words = {word.lower() for word in _WORD.findall(given)}
            # A market-share isn't a share box, but a share-bar or site-footer is what it says.
            if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | PLACE_NAMES:
                return True
    return False


def parse(html: str) -> tuple[_Element, list[_Element]]:
    """Tree of the page without furniture, and its outermost article or main elements."""
    root = _Element("", False)
    stack, articles = [root], []
    inside = 0  # open article and main elements
    at = 0

    def close(depth: int) -> None:
        nonlocal inside
        for element in reversed(stack[depth:]):
            inside -= element.name in ("article", "main") and not element.skipped
            element.end()
        del stack[depth:]

    def write(text: str) -> None:
        if text and not stack[-1].skipped:
            stack[-1].parts.append(unescape(text))

    while token := _TOKEN.search(html, at):
        write(html[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    close(depth)
                    break
            continue
        ended = ENDS.get(name, () if name in INLINE else ("p",))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in ended:
                close(depth)
                if name != "tr":
                    break
            elif stack[depth].name in SCOPES:
                break
        skipped = stack[-1].skipped or _is_furniture(name, token[3], inside > 0)
        element = _Element(name, skipped)
        if not skipped:
            stack[-1].parts.append(element)
        if name in VOID or token[3].endswith("/") and name not in RAW | SCOPES:
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in ("article", "main") and not skipped:
            if not inside:
                articles.append(element)
            inside += 1
        stack.append(element)
    write(html[at:])
    close(0)
    return root, articles


def _walk(elements: list[_Element], template: frozenset[int]) -> Iterator[_Element | str]:
    """Elements and texts in page order, without template subtrees; blocks are set apart."""
    waiting: list[_Element | str] = elements[::-1]
    while waiting:
        part = waiting.pop()
        yield part
        if isinstance(part, str) or part.content in template and part.name not in PROSE:
            continue
        gap = [] if part.name in INLINE else [" "]
        waiting += [*gap, *reversed(part.parts), *gap]


def main_elements(html: str | None) -> list[_Element]:
    """The elements that hold the page's text: its articles or, without any, the whole page."""
    root, articles = parse(html or "")
    return articles or [root]


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """Text of a page without furniture and without subtrees whose hash is in ``template``."""
    parts = _walk(main_elements(html), template)
    return " ".join("".join(p for p in parts if isinstance(p, str)).split())


def removable(html: str | None) -> tuple[int, list[int]]:
    """Hash of a page's text, and of each subtree in it that could be site template.

    Paragraphs, headings and other running text are never taken for template, nor
    are the elements that hold the whole text.
    """
    top = main_elements(html)
    inner = [p for p in _walk(top, frozenset()) if isinstance(p, _Element) and p not in top]
    hashes = {p.content for p in inner if p.name not in PROSE and p.name not in ("html", "body")}
    return xxh3_64_intdigest(main_text(html)) >> 1, sorted(hashes)


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*:?//([^/?#]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Rows (page_id, url, text) for each row of ``pages`` (page_id, url, html).

    A subtree is template where at least ``min_pages`` pages of the host hold it,
    however many pages the host has; pages with equal text count once, so copies of
    one article don't make its parts look like template. Null or empty html gives
    an empty text. Pages whose url names no host are taken as one host.
    """

    @F.arrow_udf("struct<page: long, subtrees: array<long>>")
    def subtrees(htmls: pa.Array) -> pa.Array:
        found = [removable(h.as_py()) for h in htmls]
        return pa.StructArray.from_arrays(
            [
                pa.array([page for page, _ in found], pa.int64()),
                pa.array([hashes for _, hashes in found], pa.list_(pa.int64())),
            ],
            names=["page", "subtrees"],
        )

    @F.arrow_udf("string")
    def text(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        pairs = zip(htmls, templates.to_pylist(), strict=True)
        return pa.array([main_text(h.as_py(), frozenset(t or ())) for h, t in pairs], pa.string())

    page = [_host().alias("host"), F.xxhash64("html").alias("html_key")]
    parsed = pages.select(*page, subtrees("html").alias("found"))
    stored = saved(parsed.select("host", "html_key", "found.*"), "page-subtrees")
    held = stored.select("host", "html_key", "page", F.explode("subtrees").alias("subtree"))
    templates = (
        held.select("host", "subtree", "page")
        .distinct()
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= min_pages)
    )
    # Each page gets only the template it holds itself, however much its host has.
    own = (
        held.join(templates, ["host", "subtree"])
        .groupBy("host", "html_key")
        .agg(F.collect_set("subtree").alias("template"))
    )
    return (
        pages.select("page_id", "url", "html", *page)
        .join(sent_if_small(own, "page-templates", MAX_SENT), ["host", "html_key"], "left")
        .select("page_id", "url", text("html", "template").alias("text"))
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
