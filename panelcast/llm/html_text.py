"""Main text of web pages, by two passes of rules over their blocks.

The first pass looks at each block alone. Its length, the share of its text in links
and its share of common words decide whether it is text or boilerplate, or leave it
undecided. In the second pass undecided short blocks take the label of the nearest
decided neighbour. A stated article bounds the search, and links in it are text.

Menus, forms and the like are boilerplate by their tag, and comments, adverts and
notices by their class, id or role, whatever they hold. Names of layout parts, such as
sidebar or widget, also stand on wrappers around a whole page. They count only where
there is text outside of them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.stopwords import COMMON_WORDS
from panelcast.sources.tables import read_table

SHORT = 70
MAX_LINK_SHARE = 0.33
MIN_COMMON_SHARE = 0.15

_MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*+)|<[!?/]")
_ATTRIBUTES = re.compile(r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is no text of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr"}
_BOILERPLATE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
_ARTICLE = {"article", "main"}
#: Elements that end when a sibling of their kind begins.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Classes, ids and roles of what is never the article.
_PURPOSE = set("""ad ads adbox advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus newsletter notice notices popup promo promotion related reply replies signup sponsor sponsored subscribe
    comment-list comments-area cookie-banner cookie-notice related-posts""".split())
#: Classes, ids and roles of parts of a layout, which may also hold the article.
_LAYOUT = set("""banner footer masthead menu modal nav navbar navigation share sharing sidebar social toolbar widget
    main-navigation nav-menu post-navigation share-buttons site-footer social-links widget-area""".split())


@dataclass
class Block:
    """One block of text: where it stands and how much of it is links.

    ``layouts`` counts the elements around it that are named like parts of a layout.
    """

    text: str
    link_chars: int
    boilerplate: bool
    article: bool
    layouts: int


def _names(tag: str, attributes: str) -> set[str]:
    if tag in _ARTICLE or tag in ("body", "html") or "=" not in attributes:
        return set()
    return {name for m in _NAMED.finditer(attributes) for name in m[1].strip("\"'").lower().split()}


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, white space collapsed and character references decoded.

    Takes time in proportion to the page, however broken or deeply nested it is.
    """
    found: list[Block] = []
    outside = (False, False, 0)
    # tag, in boilerplate, in an article, names of layout parts around
    stack: list[tuple[str, bool, bool, int]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    link_parts: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, len(" ".join(html.unescape("".join(link_parts)).split())), *(stack[-1][1:] if stack else outside)))
        parts.clear()
        link_parts.clear()

    def add(text: str) -> None:
        parts.append(text)
        if opened["a"]:
            link_parts.append(text)

    last = page.rfind(">")
    while (m := _MARKUP.search(page, at)) and m.start() < last:
        tag = (m[2] or "").lower()
        if tag:
            end = _ATTRIBUTES.match(page, m.end()).end()
            attributes = page[m.end():end]
        else:
            close = "-->" if m[0] == "<!--" else ">"
            end = page.find(close, m.end())
            end = len(page) if end < 0 else end + len(close) - 1
        if tag and end == len(page):
            break  # the page ends within a tag; what follows is no markup
        add(page[at:m.start()])
        at = end + 1
        if tag == "br":
            add(" ")
        elif tag and m[1]:
            if not opened[tag]:
                if tag not in _INLINE:
                    close_block()
                continue
            depth = len(stack) - 1
            while stack[depth][0] != tag:
                depth -= 1
            if tag not in _INLINE or stack[depth][1:] != (stack[depth - 1][1:] if depth else outside):
                close_block()
            opened.subtract(s[0] for s in stack[depth:])
            del stack[depth:]
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, at)
            at = page.find(">", end.end()) + 1 if end else 0
            at = at or len(page)
        elif tag and tag not in _VOID:
            names = _names(tag, attributes)
            if tag not in _INLINE or names & (_PURPOSE | _LAYOUT):
                close_block()
            if tag not in _INLINE:
                ends = _SIBLINGS.get(tag, set()) | {"p"}
                while stack and (stack[-1][0] in ends or stack[-1][0] in _INLINE):
                    opened[stack.pop()[0]] -= 1
            bad, article, layouts = stack[-1][1:] if stack else outside
            bad |= tag in _BOILERPLATE or (tag == "header" and not article) or not names.isdisjoint(_PURPOSE)
            stack.append((tag, bad, article or tag in _ARTICLE, 0 if tag == "main" else layouts + (not names.isdisjoint(_LAYOUT))))
            opened[tag] += 1
        elif tag and tag not in _INLINE:
            close_block()
    add(page[at:])
    close_block()
    return found


def _is_linked(block: Block) -> bool:
    return block.link_chars > MAX_LINK_SHARE * len(block.text)


def _is_running(text: str) -> bool:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return bool(words) and sum(w in COMMON_WORDS for w in words) >= MIN_COMMON_SHARE * len(words)


def _alone(block: Block) -> bool | None:
    """Whether a block is text, judged by itself; null if that can't be told."""
    if block.boilerplate or (_is_linked(block) and not block.article):
        return False
    if len(block.text) < SHORT:
        return None
    return block.article or _is_running(block.text)


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty for a null page or one without text."""
    blocks = blocks_of(page or "")
    # If all text is in layout parts, some of them are wrappers: those around the article, or else around the outermost text.
    texts = [b for b in blocks if _alone(b)]
    wrappers = min((b.layouts for b in texts), default=0)
    if wrappers:
        wrappers = min((b.layouts for b in texts if b.article), default=wrappers)
    for block in blocks:
        block.boilerplate |= block.layouts > wrappers
    if any(b.article and not b.boilerplate for b in blocks):
        blocks = [b for b in blocks if b.article and not b.boilerplate]
    labels = [_alone(b) for b in blocks]
    # Distance to the nearest decided block on either side; text wins a tie.
    known = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        while after < len(known) and known[after] < i:
            after += 1
        near = [(abs(j - i), not labels[j]) for j in known[max(0, after - 1):after + 1]]
        label = labels[i] if labels[i] is not None else (not min(near)[1] if near else block.article)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The rows of ``pages`` with ``html_col`` replaced by ``text``, the main text of the page."""
    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]
    return pages.select(*others, text_of(F.col(html_col)).alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
