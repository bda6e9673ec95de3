"""The main text of web pages, by text-to-tag ratios.

A page is streamed through the standard library's parser into blocks of text,
each with the element that holds it.  Menus, forms, adverts and the like are
known by their elements and class names, but only if they are small: an element
that holds the article or most of the text is a wrapper, whatever its name.

The ratio of characters to tags of each block is smoothed along the page.  The
longest article counts whole; outside of it, blocks whose ratios are above a
threshold do, with the headings before them and all that stands in between.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Elements whose text is never shown as text of the page.
SILENT_TAGS = frozenset("head script style noscript template button select textarea iframe svg object canvas dialog".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Elements that hold something else than the article, if they hold little.
ASIDE_TAGS = frozenset("nav header footer aside form menu".split())
ARTICLE_TAGS = frozenset(("article", "main"))
CONTAINER_TAGS = ASIDE_TAGS | ARTICLE_TAGS | frozenset("html body section div ul ol dl table tbody thead tfoot tr td th details fieldset figure address center".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | frozenset("blockquote caption dd dt figcaption hr li p pre summary title".split())
# Words in class, id or role that mark readers' comments, and those that mark other asides.
COMMENT_WORDS = frozenset("comment comments disqus respond replies".split())
ASIDE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice
    notices alert popup modal overlay newsletter subscribe subscription signup login paywall sidebar aside widget widgets menu menubar nav
    navbar navigation breadcrumb breadcrumbs pagination pager footer masthead topbar toolbar related recommended share sharing social skip
    search contentinfo complementary""".split()
)
NAME_WORD = re.compile(r"[a-z]+")
SMOOTHING = np.exp(-0.5 * (np.arange(-4, 5) / 2.0) ** 2)
# Outside of the article, a block of fewer characters a tag is a list of links or a button.
LEAST_RATIO = 6
PLAIN, ASIDE, COMMENTS = range(3)


class Block(NamedTuple):
    text: str
    tags: int
    element: int
    kind: int
    heading: bool


class PageReader(HTMLParser):
    """Collects the blocks of a page, and its containers as a tree: ``parents``, ``kinds`` and which are ``articles``.

    Inline elements neither end a block nor carry a mark.  Tags, closed or not,
    are counted; stray end tags do nothing else.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parents, self.kinds, self.articles = [0], [PLAIN], [False]
        self.open: list[tuple[str, int]] = []
        self.open_tags: Counter[str] = Counter()
        self.element = self.silent = self.tags = 0
        self.kind, self.heading = PLAIN, False
        self.parts: list[str] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, self.tags, self.element, self.kind, self.heading))
            self.tags = 0
        self.parts, self.kind, self.heading = [], PLAIN, False

    def marked(self, attrs: list[tuple[str, str | None]]) -> int:
        words = {w for k, v in attrs if k in ("class", "id", "role") for w in NAME_WORD.findall((v or "").lower())}
        return COMMENTS if words & COMMENT_WORDS else ASIDE if words & ASIDE_WORDS else PLAIN

    def push(self, tag: str) -> None:
        self.open.append((tag, self.element))
        self.open_tags[tag] += 1
        self.silent += tag in SILENT_TAGS

    def pop(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open inside."""
        while self.open_tags[tag]:
            last, self.element = self.open.pop()
            self.open_tags[last] -= 1
            self.silent -= last in SILENT_TAGS
            if last == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.open_tags["head"] and tag not in HEAD_TAGS and tag != "head":  # its end tag may be left out
            self.pop("head")
        if tag == "br":
            self.parts.append(" ")
        elif tag in SILENT_TAGS:
            self.push(tag)
        elif tag in BLOCK_TAGS:
            self.end_block()
            mark = self.marked(attrs) if tag not in ("html", "body") and tag not in ARTICLE_TAGS else PLAIN
            if tag not in CONTAINER_TAGS:
                self.kind, self.heading = mark, tag in HEADING_TAGS
                return
            in_article = self.open_tags["article"] or self.open_tags["main"]
            if tag in ASIDE_TAGS and not (tag == "header" and in_article):
                mark = max(mark, ASIDE)
            self.push(tag)
            self.parents.append(self.element)
            self.element = len(self.kinds)
            self.kinds.append(mark)
            self.articles.append(tag in ARTICLE_TAGS)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in CONTAINER_TAGS or tag in SILENT_TAGS:
            self.pop(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)


def article_and_asides(page: PageReader) -> tuple[list[bool], list[bool]]:
    """For each element, whether it lies in the longest article, and whether it lies in an aside.

    Elements are numbered as they open, so that sums run from the last to the
    first and inherited marks the other way.
    """
    n, parents, kinds = len(page.kinds), page.parents, page.kinds
    held, own, commented = [0] * n, [0] * n, [kinds[0] == COMMENTS] * n
    for block in page.blocks:
        held[block.element] += len(block.text)
        own[block.element] += len(block.text)
    for e in range(n - 1, 0, -1):
        held[parents[e]] += held[e]
        own[parents[e]] += own[e] if kinds[e] == PLAIN else 0
    for e in range(1, n):
        commented[e] = kinds[e] == COMMENTS or commented[parents[e]]
    article = max((e for e in range(n) if page.articles[e] and not commented[e]), key=own.__getitem__, default=0)
    within = [False] * n
    for e in range(article + 1, n):  # an article inside of it that has most of its text is meant
        within[e] = parents[e] == article or within[parents[e]]
        if within[e] and page.articles[e] and not commented[e] and 2 * own[e] > own[article]:
            article = e
    if 10 * own[article] < held[0]:
        article = 0
    around, e = {0}, article
    while e:
        around.add(e)
        e = parents[e]
    inside, aside = [False] * n, [False] * n
    for e in range(1, n):
        inside[e] = e == article != 0 or inside[parents[e]]
        most = 2 * held[e] > held[article] and (inside[e] or not article)
        wrapper = e in around or kinds[e] == ASIDE and most
        aside[e] = aside[parents[e]] or kinds[e] != PLAIN and not wrapper
    return inside, aside


def main_text(html: str | None) -> str:
    page = PageReader()
    page.feed(html or "")
    page.close()
    page.end_block()
    inside, aside = article_and_asides(page)
    blocks, passed = [], 0
    for block in page.blocks:
        passed += block.tags
        if not aside[block.element] and (block.kind == PLAIN or inside[block.element]):
            blocks.append(block._replace(tags=passed))
            passed = 0
    if not blocks:
        return ""
    ratios = np.array([len(b.text) / max(b.tags, 1) for b in blocks])
    smooth = np.convolve(ratios, SMOOTHING)[4:-4] / np.convolve(np.ones(len(blocks)), SMOOTHING)[4:-4]
    content = np.array([inside[b.element] for b in blocks])
    content |= (smooth >= min(smooth.std(), smooth.max())) & (ratios >= LEAST_RATIO)
    found = np.flatnonzero(content) if content.any() else np.arange(len(blocks))
    first = found[0]
    while first and blocks[first - 1].heading:
        first -= 1
    return "\n".join(b.text for b in blocks[first : found[-1] + 1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``; the text is empty where there is none."""

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(html) for html in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": text, "n_chars": [len(t) for t in text]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
