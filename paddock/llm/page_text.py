"""Main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with its path of block elements from
the root. Text length and punctuation are averaged over all blocks of a path, smoothed
along the page and multiplied; blocks well above the rest mark where the article is. If
most of their text stands in ``article`` and ``main`` elements, these are the article, with
the marked blocks outside them; otherwise it is the smallest element that holds all marked
blocks. Everything in it is kept, headings and short paragraphs included, except for elements that their name, role,
class or id declares to be something else, such as menus, adverts and comments. Where such
an element holds much of the text that looks like an article, the ratios decide instead:
it is a layout wrapper, such as a page-wide form.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
PUNCTUATION = re.compile(r"[.,;:!?]")

#: Elements that start a new block of text.
BLOCKS = frozenset((
    "html head title body header footer nav aside main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot "
    "tr td th caption blockquote pre figure figcaption form fieldset address details summary dialog hr center menu").split())
#: Elements that a start tag closes if they are open.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Elements that never belong to an article.
APART = frozenset("head title nav header footer aside menu dialog button select".split())
#: Words in a class, id or role that say the same.
APART_WORDS = frozenset((
    "ad ads adbox advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert comment comments commentlist disqus reply replies respond sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "header footer masthead copyright share sharing social related recommended newsletter subscribe subscription signup login popup modal "
    "overlay toolbar widget complementary contentinfo search").split())
#: Those of them whose text reads like an article.
TALK_WORDS = frozenset("comment comments commentlist disqus reply replies respond".split())
#: A class that starts so describes the page around an element, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
#: Elements that keep their text whatever their class, id or role says.
FRAMES = frozenset("html body article main".split())


@dataclass(eq=False)
class Element:
    """An element of a page: its name, its parent, the number of its tag path, and whether
    it or a parent never belongs to an article. If its attributes say that it is apart, it
    still is not from ``most`` of the article-like text on, nor as a ``topic`` that reads like
    the article, such as a section with the id "related-work". ``frame`` is the outermost
    ``article`` or ``main`` element around or at it."""

    name: str
    parent: "Element | None"
    path: int
    apart: bool
    most: float = 0.0
    topic: bool = False
    frame: "Element | None" = field(default=None, repr=False)

    def __post_init__(self):
        above = self.parent.frame if self.parent else None
        self.frame = above or (self if self.name in ("article", "main") else None)


Block = tuple[Element, str]


def declared(name: str, attributes: str) -> tuple[float, bool]:
    """``most`` and ``topic`` of an element; 0 if nothing says that it is apart."""
    words: dict[str, set[str]] = {"class": set(), "id": set(), "role": set()}
    for kind, value in ATTRIBUTE.findall(attributes) if name not in FRAMES else ():
        for label in value.lower().strip("\"'").split():
            parts = re.findall("[a-z]+", label)
            if parts and (len(parts) == 1 or parts[0] not in LAYOUT_WORDS):
                words[kind.lower()].update(parts)
    styled = words["class"] | words["role"]
    every = styled | words["id"]
    if every & TALK_WORDS:
        return 0.9, False
    if every & APART_WORDS:
        return 0.5, not styled & APART_WORDS and not words["id"] <= APART_WORDS
    return (0.5 if name == "form" else 0.0), False


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, parents first, and its text blocks in order with the element
    that each one stands in. Time and memory grow with the page, however deep it is nested."""
    root = Element("", None, 0, False)
    open_elements, elements, blocks, parts, at = [root], [root], [], [], 0
    depths: dict[str, list[int]] = defaultdict(list)  # where elements of a name are open
    paths: dict[tuple[int, str], int] = {}

    def close_block() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            blocks.append((open_elements[-1], text))
        parts.clear()

    def close_last() -> None:
        depths[open_elements.pop().name].pop()

    for tag in MARKUP.finditer(html):
        parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS and name not in APART:
            continue
        close_block()
        if tag[2]:
            while depths[name]:
                last = len(open_elements) - 1 == depths[name][-1]
                close_last()
                if last:
                    break
        elif name != "hr":
            while open_elements[-1].name in CLOSES.get(name, ("p",)):
                close_last()
            above = open_elements[-1]
            path = paths.setdefault((above.path, name), len(paths) + 1)
            depths[name].append(len(open_elements))
            open_elements.append(Element(name, above, path, above.apart or name in APART, *declared(name, tag[4])))
            elements.append(open_elements[-1])
    parts.append(html[at:])
    close_block()
    return elements, blocks


def held_by(elements: list[Element], amounts: list[tuple[Element, np.ndarray]]) -> dict[Element, np.ndarray]:
    """What stands in each element, those inside it included."""
    held: dict[Element, np.ndarray] = {}
    for element, amount in amounts:
        held[element] = held.get(element, 0) + amount
    for element in reversed(elements):
        if element.parent and element in held:
            held[element.parent] = held.get(element.parent, 0) + held[element]
    return held


def within(elements: list[Element], chosen: Callable[[Element], bool]) -> set[Element]:
    """The chosen elements and all that stand in them."""
    found: set[Element] = set()
    for element in elements:
        if element.parent in found or chosen(element):
            found.add(element)
    return found


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Per block: text length and punctuation per block of its path, each smoothed over
    the neighbouring blocks, multiplied."""
    totals = defaultdict(lambda: np.zeros(3))
    for element, text in blocks:
        totals[element.path] += (len(text), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([totals[element.path][:2] / totals[element.path][2] for element, _ in blocks]).reshape(-1, 2)
    padded = np.pad(ratios, ((1, 1), (0, 0)), "edge") if len(ratios) else np.zeros((2, 2))
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    return smooth[:, 0] * (1 + smooth[:, 1])


def like_article(blocks: list[Block]) -> np.ndarray:
    """Which blocks score well above the rest."""
    scores = path_scores(blocks)
    return (scores >= scores.std() / 2) & (scores >= scores.max(initial=0) / 20) if blocks else np.zeros(0, bool)


def without_apart(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks that stand in no element apart from the article. Text in ``article`` and
    ``main`` elements counts as article-like here: a long advert beside a short article
    is no wrapper."""
    blocks = [(element, text) for element, text in blocks if not element.apart]
    amounts = [(element, len(text) * np.array([alike, bool(element.frame), alike or bool(element.frame), True]))
               for (element, text), alike in zip(blocks, like_article(blocks).tolist())]
    held = held_by(elements, amounts)
    total = held.get(elements[0], np.zeros(4))

    def is_apart(holder: Element) -> bool:
        if not holder.most or holder not in held:
            return False
        alike, framed, either, size = held[holder]
        most = holder.most if framed or not total[1] else 0.9
        return either < most * total[2] and not (holder.topic and alike >= size / 2)

    left_out = within(elements, is_apart)
    return [(element, text) for element, text in blocks if element not in left_out]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    elements, blocks = page_blocks(html or "")
    blocks = without_apart(elements, blocks)
    if not blocks:
        return ""
    alike = like_article(blocks).tolist()
    chosen = [(element, len(text)) for (element, text), good in zip(blocks, alike) if good]
    if 2 * sum(length for element, length in chosen if element.frame) >= sum(length for _, length in chosen):
        articles = {element.frame for element, _ in chosen if element.frame}
        kept = [good or element.frame in articles for (element, _), good in zip(blocks, alike)]
    else:
        held = held_by(elements, [(element, np.int64(1)) for element, _ in chosen])
        article = [element for element in elements if held.get(element) == len(chosen)][-1]
        if article.name in ("p", "li", "td", "h1", "h2", "h3"):
            article = article.parent
        inside = within(elements, lambda element: element is article)
        kept = [element in inside for element, _ in blocks]
    return "\n".join(text for (_, text), keep in zip(blocks, kept) if keep)


def extract_text(html: Column) -> Column:
    """The main text of each whole page; empty for NULL, empty and text-free pages."""
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return F.arrow_udf(extract, "string")(html)
