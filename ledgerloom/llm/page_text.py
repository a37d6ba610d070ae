"""Main text of web pages.

A page is read into blocks of text, and every page is compared with the page of the same
host whose URL path is nearest: lines that stand in both, in the same order, belong to the
site's template, unless the markup says otherwise. Menus, headers, footers, side bars,
notices, adverts, forms and comments are left out even if no other page has them. An article
that the page marks stays whole, since copies of an article share its text, but one that the
near page repeats beside an article with text of its own, such as a standing
recommendation, is part of the template too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_parts, in_small_batches
from ledgerloom.operators.ordering import number_rows
from ledgerloom.session import materialize

# Elements whose content is never article text.
LEFT_OUT = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template"
    " textarea title".split()
)
# Elements that end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Left-out elements that can stand inside a paragraph.
INLINE = frozenset("button iframe noscript object script select style svg template textarea title".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Open elements that a start tag closes, and the elements beyond which it does not reach.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
# Words in a class, id or role that name something other than the article.
COMMENTS = frozenset("comment comments disqus replies reply".split())
PURPOSES = COMMENTS | frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs complementary"
    " consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter"
    " notice notices pagination popup promo promotion related search share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
# First words of names that say what an element has, or whose part it is.
LAYOUT = frozenset("article entry has no not post story with without".split())


def purposes(names: str) -> set[str]:
    """The purposes that the names of an element declare by their first or last word."""
    found = set()
    for name in names.lower().replace("_", "-").split():
        words = name.strip("-").split("-")
        if words[0] in LAYOUT and words[-1] not in COMMENTS or words[0] in ("no", "without"):
            continue
        found |= PURPOSES.intersection((words[0], words[-1]))
    return found


class _Element(NamedTuple):
    name: str
    hidden: bool
    article: bool
    purpose: int | None  # its number among the elements that a name gives a purpose


class _Block(NamedTuple):
    text: str
    article: int  # number of the marked article around it, or 0
    purposes: tuple[int, ...]  # the elements around it whose names declare another purpose


class _Blocks(HTMLParser):
    """Collects blocks of text. Articles inside others count as parts of the outermost."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.comments: set[int] = set()
        self.around_articles: set[int] = set()
        self._parts: list[str] = []
        self._open: list[_Element] = []
        self._purposes: list[int] = []
        self._hidden = self._articles = self._outermost = self._named = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts = []
        if text:
            self.blocks.append(_Block(text, self._outermost if self._articles else 0, tuple(self._purposes)))

    def _close(self, names: tuple[str, ...], limits: frozenset[str] | tuple[str, ...]) -> None:
        """Close the innermost open element of these names, and all inside it, unless one of
        ``limits`` stands between."""
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at].name in names:
                for element in self._open[at:]:
                    self._hidden -= element.hidden
                    self._articles -= element.article
                    if element.purpose is not None:
                        self._purposes.remove(element.purpose)
                del self._open[at:]
                return
            if self._open[at].name in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS or tag in LEFT_OUT
        if block:
            self.end_block()
            if tag not in INLINE:
                self._close(("p",), ("button", "table", "td", "th"))
            if tag in IMPLIED_ENDS:
                self._close(*IMPLIED_ENDS[tag])
        elif tag == "br":
            self._parts.append(" ")
        if tag in EMPTY:
            return
        named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        article = tag in ("article", "main") or "main" in named.lower().split()
        found = purposes(named) if tag not in ("html", "body") and not article else set()
        purpose = None
        if found:
            self._named += 1
            purpose = self._named
            self._purposes.append(purpose)
            if found & COMMENTS:
                self.comments.add(purpose)
        hidden = tag in LEFT_OUT
        if article and not self._hidden:
            self.around_articles.update(self._purposes)
        self._open.append(_Element(tag, hidden, article, purpose))
        self._hidden += hidden
        self._outermost += article and not self._articles
        self._articles += article

    def handle_endtag(self, tag: str) -> None:
        # The end of a word's markup does not close the blocks inside it.
        block = tag in BLOCKS or tag in LEFT_OUT
        if block:
            self.end_block()
        self._close((tag,), () if block else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)


def _main_blocks(parser: _Blocks, blocks: list[_Block]) -> list[_Block]:
    """``blocks`` without those that a name gives another purpose. A name is not believed if
    its element holds an article, or most of the text and no reader comments."""
    sizes: dict[int, int] = {}
    for block in blocks:
        for purpose in block.purposes:
            sizes[purpose] = sizes.get(purpose, 0) + len(block.text)
    half = sum(len(block.text) for block in blocks) / 2
    believed = {p for p, size in sizes.items() if p in parser.comments or size <= half} - parser.around_articles
    return [block for block in blocks if believed.isdisjoint(block.purposes)]


def _parsed(html: str | None) -> _Blocks:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser


def _candidates(html: str | None) -> list[_Block]:
    """The blocks of the marked articles; all blocks where no article is marked."""
    parser = _parsed(html)
    return _main_blocks(parser, [block for block in parser.blocks if block.article]) or _main_blocks(parser, parser.blocks)


def text_blocks(html: str | None) -> tuple[list[str], bool]:
    """Blocks of text outside the parts that are left out, and whether the page marks its
    article; if it does, only the article's blocks."""
    blocks = _candidates(html)
    return [block.text for block in blocks], any(block.article for block in blocks)


def shared_lines(own: Sequence[int], other: Sequence[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence of lines with ``other``.

    One integer per line of ``own`` has a bit for each line of ``other``: clear where the
    subsequence grows by that line."""
    where: dict[int, int] = {}
    for at, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << at
    full = (1 << len(other)) - 1
    row, rows = full, []
    for line in own:
        match = row & where.get(line, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    found, i, j = set(), len(own) - 1, len(other) - 1
    while i >= 0 and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        elif i and not rows[i - 1] >> j & 1:
            i -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def template_lines(own: Sequence[int], others: Sequence[Sequence[int] | None]) -> set[int]:
    """Places of the lines that ``own`` shares with the nearest other page. A page with the
    same lines throughout is a copy and tells nothing about the template."""
    for other in others:
        if other is not None and list(other) != list(own):
            return shared_lines(own, other)
    return set()


def _fingerprints(blocks: list[_Block]) -> list[int]:
    """A number for each line, equal for equal lines: pages are compared by these, so that
    no text has to travel to its neighbours."""
    digests = (hashlib.blake2b(block.text.encode("utf-8", "surrogatepass"), digest_size=8).digest() for block in blocks)
    return [int.from_bytes(digest, "little", signed=True) for digest in digests]


def own_text(html: str | None, others: Sequence[Sequence[int] | None]) -> str:
    """Main text of a page, given the fingerprints of the lines of the pages near it."""
    blocks = _candidates(html)
    template = template_lines(_fingerprints(blocks), others)
    own = [block for at, block in enumerate(blocks) if at not in template]
    if any(block.article for block in blocks):
        articles = {block.article for block in own}
        own = [block for block in blocks if block.article in articles or not articles]
    return "\n".join(block.text for block in own)


def _compared_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in in_parts(frames, "html"):
        parsers = map(_parsed, frame["html"])
        yield frame[["key", "url"]].assign(lines=[_fingerprints(_main_blocks(p, p.blocks)) for p in parsers])


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in in_parts(frames, "html"):
        near = zip(frame["html"], frame["lines_before"], frame["lines_after"])
        yield frame[["page_id", "url"]].assign(text=[own_text(html, others) for html, *others in near])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Blocks stand in page order, one per line, with single spaces inside. A null or empty
    page has the empty text. Rows that repeat are read each; a page without a URL is
    compared with others without one. ``pages`` is read twice: for the lines to compare, and
    for the texts."""
    pages = in_small_batches(pages).select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    pages = pages.withColumn("key", F.xxhash64("page_id", "url", "html"))
    read = materialize(pages.mapInPandas(_compared_lines, "key long, url string, lines array<long>"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^\w+://[^/?#]*([^?#]*)", 1), F.lit(""))
    with_text = read.where(F.size("lines") > 0).dropDuplicates(["key"])
    placed = number_rows(with_text, [host, path, F.col("url"), F.col("key")], "place").select("key", host.alias("host"), "place", "lines")

    def neighbour(step: int, name: str) -> DataFrame:
        return placed.select("host", (F.col("place") + step).alias("place"), F.col("lines").alias(f"lines_{name}"))

    near = placed.select("key", "host", "place")
    for step, name in ((1, "before"), (-1, "after")):
        near = near.join(neighbour(step, name), ["host", "place"], "left")
    compared = pages.join(near.select("key", "lines_before", "lines_after"), "key", "left").select(
        "page_id", "url", "html", "lines_before", "lines_after"
    )
    texts = compared.mapInPandas(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
