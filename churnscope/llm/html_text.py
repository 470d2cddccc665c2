"""Main text of web pages.

The standard library's parser streams events; they are gathered into blocks of
text, each with the number of tags it holds.  Parts that are never content
(menus, footers, adverts, forms, comments and the like) are left out by element
name, or by the words of their class, id or role.  Some of these words also name
content (a table of share prices, related work): such a part goes only if it holds
labels and links rather than prose.  Forms and such words can also belong to a
wrapper of the whole page, so what encloses the largest stretch of text stays.

Text per tag, smoothed over neighbouring blocks, then tells dense article text
from lists of links: the blocks between the first and the last dense one are the
content region.  Where the page marks articles, the longest is the region, with
those that are about as dense and not much shorter; teasers of other pages are not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.texts import read_table

SMOOTHING = 1.0  # standard deviation of the Gaussian, in blocks
DENSE_SHARE = 0.5  # of the mean smoothed ratio, or of the longest article's
LENGTH_SHARE = 0.25  # of the longest article, for another one to be content as well
LABEL_CHARS = 40  # text outside links from which a part can be prose
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "aside button canvas datalist dialog footer head header iframe map menu nav noscript object script select style"
    " svg template textarea title".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
HINTS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice notices pagination pager popup promo promoted sidebar signup sponsor sponsored subscribe toolbar"
    " widget".split()
)
WEAK_HINTS = frozenset("promotion recommended related search share sharing social".split())  # also name content
_HINT = re.compile(r"[a-z]+|[A-Z][a-z]*")
_SPACE = re.compile(r"\s+")


class PageBlocks(HTMLParser):
    """Collect (parts, tags, article number) of every block that may be content.

    A part is a piece of text with the innermost doubtful element around it: a form,
    or one whose class, id or role hints at page furniture.  0 stands for none.  It
    also tells whether the text is a link's.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []  # name, hidden, article, doubtful element around it
        self.doubtful = 0
        self.around = [0]  # for each doubtful element, the next one around it
        self.weak = [False]  # whether only a weak hint makes it doubtful
        self.link = False
        self.hidden = self.articles = self.article = 0
        self.parts: list[tuple[str, int, bool]] = []
        self.tags = 0
        self.blocks: list[tuple[list[tuple[str, int, bool]], int, int]] = []

    def end_block(self) -> None:
        if any(not text.isspace() for text, _, _ in self.parts):
            self.blocks.append((self.parts, self.tags, self.article if self.articles else 0))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append((" ", self.doubtful, self.link))
        elif tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == tag and tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd"):
                self.close_last()  # such elements end where the next one begins
        if tag in VOID:
            return
        self.link = self.link or tag == "a"
        hidden, doubtful, weak = tag in HIDDEN, tag == "form", False
        if not hidden and attrs and tag not in ("html", "body"):
            named = {w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in _HINT.findall(v)}
            doubtful = doubtful or not named.isdisjoint(HINTS)
            weak = not doubtful and not named.isdisjoint(WEAK_HINTS)
            hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        article = tag in ("article", "main")
        self.open.append((tag, hidden, article, self.doubtful))
        if doubtful or weak:
            self.around.append(self.doubtful)
            self.weak.append(weak)
            self.doubtful = len(self.around) - 1
        self.hidden += hidden
        if article:
            self.article += not self.articles
            self.articles += 1

    def close_last(self) -> None:
        _, hidden, article, self.doubtful = self.open.pop()
        self.hidden -= hidden
        self.articles -= article

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.link = self.link and tag != "a"
        if tag not in INLINE:
            self.end_block()
        if any(element[0] == tag for element in reversed(self.open)):
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append((data, self.doubtful, self.link))

    def prose(self) -> set[int]:
        """Elements with a weak hint that hold more text outside links than in them, and more than a label."""
        sizes = [[0, 0] for _ in self.around]
        for parts, _, _ in self.blocks:
            for text, element, link in parts:
                sizes[element][link] += len(text.strip())
        for element in range(len(sizes) - 1, 0, -1):  # an element comes after those around it
            for link in (0, 1):
                sizes[self.around[element]][link] += sizes[element][link]
        return {e for e, (plain, linked) in enumerate(sizes) if self.weak[e] and plain >= max(LABEL_CHARS, linked)}

    def content(self) -> list[tuple[str, int, int]]:
        """(text, tags, article number) of the blocks, without doubtful elements unless they hold prose or enclose the largest stretch of text.

        Only text of marked articles is measured, if there is any.
        """
        marked = any(article for _, _, article in self.blocks)
        prose = self.prose()
        inside = [0]  # for each element, the innermost one around its text that prose doesn't clear
        for element in range(1, len(self.around)):
            inside.append(inside[self.around[element]] if element in prose else element)
        sizes: Counter = Counter()
        for parts, _, article in self.blocks:
            if article or not marked:
                for text, element, _ in parts:
                    sizes[article, inside[element]] += len(text.strip())
        element = max(sizes, key=sizes.get)[1] if sizes else 0
        kept = {0}
        while element:
            kept.add(element)
            element = inside[self.around[element]]
        texts = (
            _SPACE.sub(" ", "".join(text for text, element, _ in parts if inside[element] in kept)).strip() for parts, _, _ in self.blocks
        )
        return [(text, tags, article) for text, (_, tags, article) in zip(texts, self.blocks) if text]


def smoothed_ratio(sizes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Text per tag of each block, averaged over its neighbours under a Gaussian bell."""
    ratio = sizes / np.maximum(tags, 1)
    reach = int(np.ceil(3 * SMOOTHING))
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    total, weight = (np.convolve(x, bell, "full")[reach : reach + len(ratio)] for x in (ratio, np.ones(len(ratio))))
    return total / weight


def content_blocks(sizes: np.ndarray, tags: np.ndarray, articles: np.ndarray) -> np.ndarray:
    """Which blocks belong to the content region; ``articles`` numbers the marked article of each block, 0 for none."""
    smooth = smoothed_ratio(sizes, tags)
    if not articles.any():
        dense = np.flatnonzero(smooth >= DENSE_SHARE * smooth.mean())
        return (np.arange(len(sizes)) >= dense[0]) & (np.arange(len(sizes)) <= dense[-1])
    length = np.bincount(articles, sizes)
    length[0] = 0
    density = np.bincount(articles, sizes * smooth) / np.maximum(length, 1)
    longest = length.argmax()
    chosen = (length >= LENGTH_SHARE * length[longest]) & (density >= DENSE_SHARE * density[longest])
    chosen[0] = False
    return chosen[articles]


def main_text(html: str | None) -> str:
    """Main text of a page: its blocks joined by spaces; empty for null, empty or text-free pages."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = page.content()
    if not blocks:
        return ""
    texts, tags, articles = zip(*blocks)
    chosen = content_blocks(np.array([len(t) for t in texts], float), np.array(tags), np.array(articles))
    return " ".join(text for text, keep in zip(texts, chosen) if keep)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text`` and ``n_chars``; columns of these names give way."""
    names = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(html)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*names, "text", "n_chars"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in names]
    return pages.mapInArrow(extract, ", ".join([*fields, "text string", "n_chars long"]))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
