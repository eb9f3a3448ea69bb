"""Extracts the main text of web pages with block rules in two passes.

A page is cut into text blocks. The first pass decides what length, link density and
stop-word density settle; short and unclear blocks then take the label of the nearest
decided block in the same part of the page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A quote opens a value only behind an equals sign; elsewhere it is a character like others.
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
#: Drawings end in their own tag, at their end tag, or at an element that no drawing holds.
_DRAWING = rf"<svg(?![\w-]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</svg\s*>|(?=</?(?:article|body|div|footer|h[1-6]|li|main|nav|ol|p|section|table|ul)\b)|\Z))"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)"
    rf"|{_DRAWING}|<(/?)([a-z][a-z0-9]*)({_ATTRIBUTES})>|<[!?/][^>]*>",
    re.S | re.I,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that run on within a block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks, and those of them that never hold main text.
CONTAINERS = set("address article aside blockquote body dialog div dl fieldset figure footer form header head main menu nav ol section table ul".split())
FRAMES = set("aside button dialog footer label menu nav option select textarea title".split())
#: Elements that hold forms, but on some sites the whole page.
FORMS = {"form", "fieldset"}
ARTICLES = {"article", "main"}
#: Characters from which on a block is long.
LONG_TEXT = 80
#: Parts of class names, ids and roles that mark a page's frame.
FRAME_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent"
    " disqus footer header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo"
    " related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "a an and are as at be by for from in is it of on that the this to was with"
    " auf das dem den der die ein eine für im ist mit nicht sich und von zu"
    " au avec ce dans des du elle en est et la le les ou par pas pour qui que sur un une"
    " al como con de del el las lo los más no para por se su una y".split()
)


@dataclass
class Part:
    """An element that holds blocks. A ``framed`` one never holds main text; one that is
    ``doubtful``, for its class names or as a form, does if it wraps the page's content."""

    name: str
    parent: Part | None = None
    framed: bool = False
    doubtful: bool = False
    section: int = 0
    #: The article around it, whether it is in an article or main element or is one, whether
    #: something doubtful lies between it and that article, and how many undoubted articles
    #: it is in or is.
    article: Part | None = None
    in_article: bool = False
    doubted: bool = False
    clear: int = 0
    #: Characters inside: in long blocks, those of them beside all doubtful parts, in articles.
    long: int = 0
    plain: int = 0
    told: int = 0


@dataclass
class Block:
    part: Part
    section: int = 0
    framed: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order. Blocks of one article, or of the page outside
    all articles, share a ``section``; ``framed`` ones lie in menus, forms and the like."""
    open_parts = [Part("")]
    blocks, parts, links, at = [Block(open_parts[0])], [], 0, 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            blocks[-1].pieces.append(text)
            blocks[-1].linked += len(text.strip()) if links else 0

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if name == "a" else links
            if name == "br":
                add(" ")
            continue
        if name in CONTAINERS or name in FRAMES:
            if token[2] or name == "body":
                name = "head" if name == "body" else name
                depth = next((i for i in range(len(open_parts) - 1, 0, -1) if open_parts[i].name == name), None)
                del open_parts[depth or len(open_parts) :]
            else:
                labels = " ".join("".join(m) for m in _LABELS.findall(token[4])).lower()
                doubtful = name != "main" and (name in FORMS or not FRAME_WORDS.isdisjoint(re.split(r"[^a-z]+", labels)))
                outer = open_parts[-1]
                parts.append(Part(name, outer, outer.framed or name in FRAMES, doubtful))
                open_parts.append(parts[-1])
        links = 0
        blocks.append(Block(open_parts[-1]))
    add(page[at:])
    blocks = [block for block in blocks if block.text]
    if any(part.doubtful for part in parts):
        _clear_wrappers(open_parts[0], parts, blocks)
    sections = 0
    for part in parts:
        outer = part.parent
        part.section, part.framed = outer.section, part.framed or outer.framed or part.doubtful
        if part.name in ARTICLES and not outer.framed:
            sections += 1
            part.section = sections
        part.framed = part.framed or (part.name == "header" and not part.section)
    for block in blocks:
        block.section, block.framed = block.part.section, block.part.framed
    return blocks


def _clear_wrappers(page: Part, parts: list[Part], blocks: list[Block]) -> None:
    """Takes the doubt from parts that wrap the page's content: those with most of the text
    in articles, or most of the long text, while no undoubted article lies beside them.
    Within an article, a wrapper has most of its long text and leaves none undoubted."""
    articles = 0
    for part in parts:
        outer = part.parent
        part.article = outer if outer.name == "article" else outer.article
        part.in_article = outer.in_article or (part.name in ARTICLES and not part.doubtful)
        part.doubted = part.doubtful or (outer.doubted and part.article is not outer)
        clear = part.name in ARTICLES and not part.framed and not part.doubtful and outer.clear >= 0
        articles += clear
        part.clear = -1 if part.doubtful or outer.clear < 0 else outer.clear + clear
    for block in blocks:
        part, size = block.part, len(block.text)
        if part.framed or block.linked > 0.5 * size:
            continue
        part.told += size if part.in_article else 0
        if size >= LONG_TEXT:
            part.long += size
            article = part if part.name == "article" else part.article
            if article and (part is article or not part.doubted):
                article.plain += size
    for part in reversed(parts):
        part.parent.long += part.long
        part.parent.told += part.told
    for part in parts:
        if not part.doubtful or part.framed:
            continue
        if part.article:
            wraps = not part.article.plain and 2 * part.long > part.article.long
        else:
            wraps = articles == max(part.parent.clear, 0) and (2 * part.told > page.told or 2 * part.long > page.long)
        part.doubtful = not wraps


def first_label(block: Block, long_text: int = LONG_TEXT, stop_share: float = 0.1) -> bool | None:
    """True for main text, False for the page's frame, None if unclear."""
    text = block.text
    if block.framed or block.linked > 0.5 * len(text):
        return False
    words = text.lower().split()
    if len(text) >= long_text and (block.section or sum(w in STOP_WORDS for w in words) >= stop_share * len(words)):
        return True
    return None


def main_text(page: str | None) -> str:
    """The main text: one line per block, white space within a block as one space. Blocks
    left unclear take the label of the nearest decided block of their section, the
    earlier one on a tie. A section in which nothing is decided is kept if it is an
    article, or if the page has no article."""
    blocks = page_blocks(page or "")
    labels = [None if b.framed else first_label(b) for b in blocks]
    articles = any(b.section for b in blocks)
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None and not block.framed:
            label = _nearest(blocks, labels, i)
            if label is None:
                label = bool(block.section) or not articles
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _nearest(blocks: list[Block], labels: list[bool | None], i: int) -> bool | None:
    for distance in range(1, len(blocks)):
        for j in (i - distance, i + distance):
            if 0 <= j < len(blocks) and labels[j] is not None and blocks[j].section == blocks[i].section:
                return labels[j]
    return None


def extract_text(page: Column) -> Column:
    """The main text of a column of HTML pages; empty for null, empty and textless ones."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract.asNondeterministic()(page)
