"""Main text of web pages by two passes of block rules.

The page is cut into blocks at its block-level tags; menus, headers, footers, side bars,
notices, adverts, forms, scripts, styles and comment sections are left out by their tags
and class names, unless such an element holds most of the page's text. The first pass classifies
each block by length, link density and stop-word density. In the second, undecided short blocks
take the label of the nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.quality_rules import STOP_WORDS

_STOP_WORDS = frozenset(STOP_WORDS)
# Comments, declarations, elements whose content is no text, and single tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NEVER_BY_NAME = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
_LEFT_OUT_TAGS = frozenset("nav header footer aside form button select menu dialog".split())
_STORY_TAGS = frozenset("article main".split())
# Of the tags that are left out, those that often hold more than they should: a form around a page, an open menu.
_HOLDING_TAGS = frozenset("form nav menu".split())
# Often left open; a new one closes the last.
_LOOSE_TAGS = frozenset("p li b i dt dd option tr td th".split())
# A class name counts as a whole: "site-header" is a header, "has-sidebar" is no side bar.
_ASIDES = re.compile(
    r"ads?|advert\w*|promo\w*|sponsor\w*|cookies?|consent|newsletter|subscribe|signup|login|comments?|commentlist|"
    r"replies|disqus|respond"
)
_LAYOUT = re.compile(r"nav(?:bar|igation)?|menu|breadcrumbs?|header|footer|sidebar")
_TOPICS = re.compile(r"banner|side|widgets?|related|share|social|notice|popup|modal|search|discussion")
_COMPANIONS = frozenset(
    "site page main top bottom left right primary secondary list area box bar section wrapper container inner post "
    "posts article articles link links item items form button buttons icon icons text title slot unit block".split()
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_ROLES = frozenset(("navigation", "complementary", "contentinfo", "search", "dialog"))


class Block(NamedTuple):
    """A piece of text, the share of its characters in links, and the left-out elements around it."""

    text: str
    link_density: float
    around: tuple[int, ...] = ()


class BlockRules(NamedTuple):
    """Limits of the first pass."""

    short: int = 70
    long: int = 200
    most_link_density: float = 0.5
    low_stop_words: float = 0.05
    high_stop_words: float = 0.15


@lru_cache(maxsize=4096)
def _named(attributes: str) -> str | None:
    """What the names say of an element: "aside" for adverts, comments and the like, "layout" for the page's frame.

    An id often repeats a heading, such as "discussion" or "search", so words that may be a topic
    count in classes only.
    """
    out = None
    for kind, value in _ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").lower().split():
            if kind.lower() == "role" and name in _ROLES:
                return "aside"
            parts = [part for part in re.split(r"[-_\d]+", name) if part and part not in _COMPANIONS]
            if not parts:
                continue
            asides = [bool(_ASIDES.fullmatch(part)) for part in parts]
            topics = [kind.lower() != "id" and bool(_TOPICS.fullmatch(part)) for part in parts]
            if all(a or t or _LAYOUT.fullmatch(part) for part, a, t in zip(parts, asides, topics, strict=True)):
                if any(asides):
                    return "aside"
                out = "layout"
    return out


def _left_out(tag: str, attributes: str, in_story: bool) -> str | None:
    """"aside", "layout" or None, as in ``_named``; headings and the page's own frame never go by name."""
    if tag in _LEFT_OUT_TAGS and not (tag == "header" and in_story):
        return "layout"
    if tag in _NEVER_BY_NAME or "=" not in attributes:
        return None
    return _named(attributes)


def blocks(page: str) -> tuple[list[Block], set[int]]:
    """The page's blocks, and which left-out elements may hold the main text after all.

    Elements that are left out are numbered in the page's order. Forms, menus and those named like
    layout may hold the main text, as a form around a whole page does. Footers, adverts, comments and the
    like may only if there is a main heading or an article in them. Links in an article are part of it,
    so they don't count.
    """
    found: list[Block] = []
    parts: list[str] = []
    linked = at = links = count = 0
    opened: list[tuple[str, int]] = []  # tags; with the number of a left-out element, -1 for a story, else 0
    holders: set[int] = set()

    def in_story() -> bool:
        return next((n for _, n in reversed(opened) if n), 0) < 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            density = 0.0 if in_story() else min(1.0, linked / len(text))
            found.append(Block(text, density, tuple(n for _, n in opened if n > 0)))
        parts.clear()
        linked = 0

    def take(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece)
            parts.append(piece)
            linked += len(piece.strip()) if links else 0

    for tag in _MARKUP.finditer(page):
        take(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing = bool(tag[2])
        if name == "a":
            links = 0 if closing else 1
        if name not in _INLINE:
            close()
            links = 0
        if closing:
            last = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            if last is not None:
                if any(n for _, n in opened[last:]):
                    close()
                del opened[last:]
        elif name not in _VOID:
            why, number = _left_out(name, tag[4], in_story()), 0
            if why:
                close()
                count += 1
                number = count
                if why == "layout" and (name in _HOLDING_TAGS or name not in _LEFT_OUT_TAGS):
                    holders.add(number)
            elif name in _STORY_TAGS or name == "h1":
                if _named(tag[4]) != "aside":
                    holders.update(n for _, n in opened)
                    number = -(name != "h1")
            if number or name not in _LOOSE_TAGS:
                opened.append((name, number))
    take(page[at:])
    close()
    return found, holders


def _without_left_out(found: list[Block], holders: set[int], rules: BlockRules) -> list[Block]:
    """The blocks outside left-out elements; of those that may hold the main text, one with most of it counts."""
    if any(block.around for block in found):
        held: Counter[int] = Counter()
        total = 0
        for block, sure in zip(found, _decided(found, rules), strict=True):
            if sure is not False:
                total += len(block.text)
            if sure:
                held.update(dict.fromkeys(block.around, len(block.text)))
        found = [block for block in found if all(n in holders and 2 * held[n] > total for n in block.around)]
    return found


def _decided(found: list[Block], rules: BlockRules) -> list[bool | None]:
    """First pass: whether a block is main text, None where its own text does not tell."""
    out: list[bool | None] = []
    for text, link_density, _ in found:
        words = text.lower().split()
        density = sum(w.strip(".,;:!?") in _STOP_WORDS for w in words) / len(words)
        if link_density > rules.most_link_density:
            out.append(False)
        elif len(text) < rules.short:
            out.append(None)
        elif density >= rules.high_stop_words or density >= rules.low_stop_words and len(text) < rules.long:
            out.append(True)
        else:
            out.append(True if density >= rules.low_stop_words else None)
    return out


def label(found: list[Block], rules: BlockRules = BlockRules()) -> list[bool]:
    """Whether each block is main text.

    First pass: mostly links, or long without stop words: no; long enough with stop words:
    yes. Second pass: the rest follows its nearest decided neighbours, and is text where
    they disagree or there are none.
    """
    first = _decided(found, rules)
    before, after = [None] * len(first), [None] * len(first)
    for out, order in ((before, range(len(first))), (after, reversed(range(len(first))))):
        near = None
        for i in order:
            out[i] = near = first[i] if first[i] is not None else near
    return [x if x is not None else b is not False or a is not False for x, b, a in zip(first, before, after, strict=True)]


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The main text of one page, its blocks joined by one space."""
    found = _without_left_out(*blocks(page or ""), rules)
    return " ".join(block.text for block, keep in zip(found, label(found, rules), strict=True) if keep)


def extract_main_text(pages: DataFrame, html_column: str = "html", rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace or add the column ``text``: each page's main text, empty if it has none.

    The html is read whole. NULL html gives an empty text; repeated rows and all other
    columns stay as they are.
    """

    @F.pandas_udf("string")
    def extracted(column):
        return column.map(lambda page: main_text(page, rules))

    return pages.withColumn("text", extracted(F.col(html_column).cast("string")))
