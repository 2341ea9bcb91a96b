"""Extract the main text of web pages by rules on their text blocks.

A page is cut into blocks at its block-level tags.  Blocks inside menus, footers, forms,
adverts and other parts that are marked as such are left out.  If the rest has an article or
main element, its blocks are the text.  Otherwise a first pass decides by link density, length
and the share of stop words; short and mixed blocks stay open, and a second pass gives them the
label of the nearest decided block.

An article or main element counts even if a wrapper around it is marked, and a form that
holds most of the page's text is the page's body rather than a part to fill in.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import own_name
from vaultline.sources.tables import read_table

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have in is it not of on or that the this to was were will with you
au aux ce dans de des du elle en est et il je la le les mais ne nous ou par pas pour que qui sur un une
auf aus bei das dem den der die ein eine er es für ich ist mit nicht sich sie sind und von war wie zu
al como con del el ella ha lo los las más no para pero por se sin su te una y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td
textarea tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
OUTSIDE_TAGS = frozenset("""
aside audio button canvas dialog footer head iframe math menu nav noscript object script select style svg template
textarea title video
""".split())
# Words in class, id or role that name such parts of a page.
OUTSIDE_NAMES = frozenset("""
ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer legal
masthead menu modal nav navbar navigation newsletter notice pagination popup promo related reply respond share sidebar
social sponsor sponsored subscribe toolbar widget
""".split())
# Words that only say where such a part is, as in "site-footer"; "has-sidebar" names no sidebar.
PLACE_NAMES = frozenset("""
area block bottom box container global inner item items left list main outer page primary right secondary section site
thread top user users wrap wrapper
""".split())

# Blocks with a greater share of links than the first stay open; beyond the second they are menus.
MIXED_LINK_SHARE, MENU_LINK_SHARE = 0.5, 0.9
MIN_WORDS = 8
MIN_STOP_SHARE = 0.1
# Pages with a smaller share of stop words are in another language; their blocks count by length.
KNOWN_STOP_SHARE = 0.05
MIN_CHARS = 40


@dataclass
class Block:
    text: str
    link_chars: int
    form: int  # the number of the outermost form around it, or 0
    in_article: bool

    def counts(self) -> tuple[int, int]:
        """The block's stop words and all its words."""
        words = self.text.lower().split()
        return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)

    def decided(self, known_language: bool) -> bool | None:
        """Whether this is article text, or None if the block alone does not tell."""
        links = self.link_chars / len(self.text)
        if links > MIXED_LINK_SHARE:
            return False if links > MENU_LINK_SHARE else None
        stops, words = self.counts()
        enough = words >= MIN_WORDS and stops >= MIN_STOP_SHARE * words if known_language else len(self.text) >= MIN_CHARS
        return True if enough else None


def names_outside(value: str) -> bool:
    """Whether one of the names in a class, id or role is that of a part without article text."""
    for name in value.split():
        words = {w.lower() for w in re.findall(r"[A-Z]*[a-z]+|[A-Z]+", name)} - PLACE_NAMES
        if words and words <= OUTSIDE_NAMES:
            return True
    return False


class Element(NamedTuple):
    """An open element, with what holds for the text inside it."""

    tag: str
    outside: str  # whether a "tag" or a "name" leaves it out
    in_article: bool
    form: int


class PageBlocks(HTMLParser):
    """Collects the text blocks outside of elements that are no article text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", "", False, 0)]
        self._times_open: Counter[str] = Counter()
        self._forms = 0
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()
        self._drop_small_forms()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag == "p":
                self._close_last()
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        _, outside, in_article, form = self._open[-1]
        if tag == "form" and not form:
            self._forms += 1
            form = self._forms
        named = tag not in ("html", "body", "main") and names_outside(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        if tag in OUTSIDE_TAGS or tag == "header" and not in_article:
            outside = "tag"
        elif tag in ("article", "main") and not in_article and not named and outside == "name":
            outside = ""
        elif named and tag != "article":
            outside = outside or "name"
        self._open.append(Element(tag, outside, in_article or tag in ("article", "main"), form))
        self._times_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self._in_link = False
        if self._times_open[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].outside:
            self._parts.append(data)
            if self._in_link:
                self._link_chars += len(data)

    def _close_last(self) -> str:
        tag = self._open.pop().tag
        self._times_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(Block(text, self._link_chars, self._open[-1].form, self._open[-1].in_article))
            # A link ends with the first text block, in case its end tag is missing.
            self._in_link = False
        self._parts, self._link_chars = [], 0

    def _drop_small_forms(self) -> None:
        """Leave out forms, except one with more than half of the page's text outside of links."""
        sizes = Counter()
        for b in self.blocks:
            sizes[b.form] += max(0, len(b.text) - b.link_chars)
        self.blocks = [b for b in self.blocks if not b.form or 2 * sizes[b.form] > sizes.total()]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty for a page without any."""
    blocks = PageBlocks(html or "").blocks
    if any(b.in_article for b in blocks):
        return "\n".join(b.text for b in blocks if b.in_article)
    stops, words = map(sum, zip(*[b.counts() for b in blocks], strict=True)) if blocks else (0, 0)
    labels = [b.decided(known_language=stops >= KNOWN_STOP_SHARE * words) for b in blocks]
    before, after = _nearest(labels), _nearest(labels[::-1])[::-1]
    kept = []
    for k, block in enumerate(blocks):
        (near, left), (far, right) = sorted((before[k], after[k]), key=lambda x: x[0])
        # Of two neighbours at the same distance one in the article is enough.
        if left or near == far and right:
            kept.append(block.text)
    return "\n".join(kept)


def _nearest(labels: list[bool | None]) -> list[tuple[float, bool]]:
    """Distance to and label of the last decided block up to each; far away and kept if there is none."""
    out, distance, last = [], float("inf"), True
    for label in labels:
        distance, last = (distance + 1, last) if label is None else (0, label)
        out.append((distance, last))
    return out


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page's whole source in ``into``.

    A null or empty page has an empty text; markup that is never closed ends with the page.
    """
    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return sources.map(main_text)

    result = own_name(pages, "_text")
    return pages.withColumn(result, extract(F.col(html))).select(
        *[F.col(f"`{c}`") for c in pages.columns if c != into], F.col(result).alias(into))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
