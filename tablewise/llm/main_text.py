"""Main text of web pages by tag-path ratios: how much prose the blocks on each tag path hold."""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.DOTALL
)
"""A comment, a declaration, or a tag with its slash, name and attributes. Each attempt ends in
a match or after one character, so a page takes time in proportion to its length."""
RAW = {name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "noscript", "iframe", "template")}
"""Elements whose content is no markup or never shown, and where each one ends."""
BLOCKS = frozenset(
    "html head body main article section nav aside header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead"
    " tbody tfoot tr td th blockquote pre figure figcaption address details summary form fieldset button select option dialog menu".split()
)
"""Elements that start a text block of their own; all others are markup inside a block."""
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
"""Open elements that a start tag ends without an end tag."""
BESIDE = frozenset("head nav aside footer form button select dialog menu".split())
"""Elements that never belong to the main text; a header does inside an article only."""
NAMED_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs"
    " sidebar footer masthead cookie cookies consent notice popup modal newsletter subscribe share sharing social related comment comments"
    " reply replies login search contentinfo complementary".split()
)
"""Words in the class, id or role of elements beside the main text."""
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def words_in(names: str) -> set[str]:
    """The words of class names and the like, also of compounds such as sideBar."""
    return {w.lower() for w in WORD.findall(names)} | set(re.findall("[a-z]+", names.lower()))


SENTENCE_MARKS = re.compile(r"[.,;:!?。，、！？]")
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
LEAST_SHARE = 0.4
"""A path belongs to the main text from this share of the page's average ratio."""


class Block(NamedTuple):
    """A text block, the path of elements it stands in, and the article around it (0: none)."""

    text: str
    path: int
    name: str
    article: int
    linked: int


def text_blocks(page: str) -> tuple[list[Block], list[int]]:
    """The visible text blocks of a page in order, and the parent of every tag path.

    A path is the chain of block elements with their classes from the root, numbered from 1.
    What stands in elements beside the main text is left out.
    """
    paths, parents = {}, [0]
    stack = [("", 0, 0, False)]  # name, path, article path, beside the main text
    opened = defaultdict(int)
    blocks, parts, linked, in_link, at = [], [], 0, False, 0

    def end_block() -> None:
        nonlocal linked
        name, path, article, beside = stack[-1]
        text = " ".join(html.unescape("".join(parts)).split()) if parts and not beside else ""
        if text:
            blocks.append(Block(text, path, name, article, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    while at < len(page):
        tag = MARKUP.search(page, at)
        piece = page[at : tag.start() if tag else len(page)]
        parts.append(piece)
        linked += len(piece) if in_link else 0
        if not tag:
            break
        at, slash, name = tag.end(), tag[1], (tag[2] or "").lower()
        if name == "a":
            in_link = not slash
        elif name in ("br", "img"):
            parts.append(" ")
        elif name in RAW and not slash:
            at = RAW[name].search(page, at).start()
        elif name == "hr":
            end_block()
        elif name in BLOCKS:
            end_block()
            if slash:
                while opened[name] and stack[-1][0] != name:
                    close()
                if opened[name]:
                    close()
                continue
            if stack[-1][0] == "p":
                close()
            while stack[-1][0] in CLOSES.get(name, ()):
                close()
            _, parent, article, beside = stack[-1]
            named = " ".join(filter(None, (g for m in NAMES.finditer(tag[3]) for g in m.groups()))) if tag[3] else ""
            path = paths.setdefault((parent, name, named), len(parents))
            if path == len(parents):
                parents.append(parent)
            beside |= name in BESIDE or (name == "header" and not article)
            beside |= bool(named) and name not in ("html", "body", "main") and not NAMED_BESIDE.isdisjoint(words_in(named))
            stack.append((name, path, article or (path if name in ("article", "main") else 0), beside))
            opened[name] += 1
    end_block()
    return blocks, parents


def ratio(blocks: list[Block]) -> float:
    """Length of unlinked text per block, fused with punctuation marks per block."""
    length = sum(len(b.text) - b.linked for b in blocks) / len(blocks)
    marks = sum(len(SENTENCE_MARKS.findall(b.text)) for b in blocks) / len(blocks)
    return math.sqrt(length * (1 + marks))


def main_text(page: str | None) -> str:
    """The main text of one page, a line per block; empty for null and for pages without text.

    Text and punctuation are summed per tag path. Paths are smoothed: those of one container
    share its ratio, a container has at least half of the ratio of the one around it, and a
    heading counts with the block after it. Blocks on paths from ``LEAST_SHARE`` of the average
    on are kept. An article that the page marks as such is one container, and if there is one
    with text, all else is left out.
    """
    blocks, parents = text_blocks(page or "")
    marked = [b for b in blocks if b.article]
    blocks = marked or blocks
    groups, group = defaultdict(list), 0
    placed = []
    for b in reversed(blocks):
        if not (b.name in HEADINGS and group):
            inner = parents[parents[b.path]] and parents[parents[parents[b.path]]]  # deeper than html/body/block
            group = b.article or (parents[b.path] if inner else b.path)
        groups[group].append(b)
        placed.append((b, group))
    ratios = {g: ratio(of) for g, of in groups.items()}
    smooth = {}
    for g in sorted(ratios):  # a container has a smaller number than what it holds
        around = parents[g]
        while around and around not in smooth:
            around = parents[around]
        mostly_links = 2 * sum(b.linked for b in groups[g]) > sum(len(b.text) for b in groups[g])
        smooth[g] = 0.0 if mostly_links and not groups[g][0].article else max(ratios[g], smooth.get(around, 0.0) / 2)
    size = sum(len(b.text) for b in blocks)
    least = LEAST_SHARE * sum(smooth[g] * len(b.text) for b, g in placed) / max(1, size)
    return "\n".join(b.text for b, g in reversed(placed) if smooth[g] >= least and (marked or least > 0))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main text of every page as column text, and its length as n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments
    are left out. Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined in page order by a line break. Null and empty pages give an
    empty text. All rows are kept, repeated ones too; existing columns text and n_chars are
    replaced; an empty table gives no rows. A page is read as a whole by one task, in time
    proportional to its length.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    found = pages.withColumn("text", extracted(F.coalesce(F.col(html_col), F.lit(""))))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
