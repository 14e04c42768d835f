"""The main text of web pages: the contiguous region that scores highest.

A page is a row of texts and tags.  Words score positive, the more so in elements that
are usual around main text, and tags score negative, by how common they are outside of
it.  One scan finds the region with the highest sum.  Words in elements that are usual
around menus, adverts and other page furniture score nothing, and are left out of the
region's text.

Both kinds of weights are learned from pages whose main text is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.llm.labelled_pages import PAGES
from waterledger.llm.wordhash import text_slices
from waterledger.sources.tables import table_path

_TAG = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|$)""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements within a line of text; all others but br begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split())
# Elements whose content is no text of the page.
UNSEEN = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in (
    "script", "style", "title", "textarea", "noscript", "template", "iframe", "noembed", "noframes", "svg", "select", "object")}
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of the same list begins.
_SIBLINGS = [frozenset(names.split()) for names in ("li", "dt dd", "tr", "td th", "option")]
_ENDS = {name: names for names in _SIBLINGS for name in names}

LINKS = "links"  # the name for a block that is mostly links
DECIDES = 1.0  # weight from which on a name tells main text or page furniture
TAG_COST = 0.1  # of a tag that is as common in main text as elsewhere, in words
_SECTIONS = frozenset("article aside main nav section".split())


@dataclass(frozen=True)
class Weights:
    """How much the names of elements speak for main text, and costs of tags."""

    names: dict[str, float]
    tags: dict[str, float]
    other_tag: float

    def word(self, names: frozenset[str]) -> float:
        """Score of a word within elements of these names; 0 in page furniture.

        The name that speaks most against main text decides, then the one that speaks
        most for it.  Links are main text only where a name says so."""
        known = [self.names.get(name, 0.0) for name in names if name != LINKS] + [0.0]
        if min(known) <= -DECIDES or (LINKS in names and max(known) < DECIDES):
            return 0.0
        return 1.0 + max(known)


def _names(tag: str, attributes: str) -> frozenset[str]:
    """What an element is called: its tag, and the words of its class, id and role."""
    found = {tag}
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() == "hidden" or (name.lower() == "style" and re.search(r"display\s*:\s*none", value)):
            found.add(".hidden")
        elif name.lower() != "style":
            words = [word.lower() for word in _NAME.findall(value)]
            found.update("." + (word[:-1] if len(word) > 3 and word.endswith("s") else word) for word in words)
    return frozenset(found)


def blocks(html: str, apart=lambda names: False) -> Iterator[tuple[str, frozenset[str], list[str]]]:
    """The texts of a page in order: each with the names of all elements around it
    and the tags since the text before.

    White space within a text is one space.  Missing end tags are taken as browsers
    do.  ``apart`` tells whether an element within a line is a block of its own, given
    its names."""
    stack: list[tuple[str, frozenset[str]]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    tags: list[str] = []
    seen: dict[str, frozenset[str]] = {}
    link, linked, at = -1, 0, 0  # depth at which a link began, and characters in links

    def flush() -> Iterator[tuple[str, frozenset[str], list[str]]]:
        nonlocal pieces, tags, linked
        text = " ".join("".join(pieces).split())
        if text:
            names = frozenset().union(*[names for _, names in stack])
            yield text, names | {LINKS} if 2 * linked > sum(map(len, pieces)) else names, tags
            tags = []
        pieces, linked = [], 0

    def close(name: str) -> None:
        nonlocal link
        while True:
            top, _ = stack.pop()
            opened[top] -= 1
            if top == name:
                break
        if link > len(stack):
            link = -1

    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            pieces.append(unescape(text) if "&" in text else text)
            linked += len(pieces[-1]) if link >= 0 else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name in INLINE and not opened[name]:
                if name == "a":
                    link = -1
                continue
            yield from flush()
            tags.append(name)
            if opened[name]:
                close(name)
            continue
        if name in UNSEEN:
            end = UNSEEN[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        if name == "br":
            pieces.append(" ")
            continue
        key = tag[0]
        names = seen.get(key)
        if names is None:
            names = seen[key] = _names(name, tag[3])
        if name in ("header", "footer") and any(opened[section] for section in _SECTIONS):
            names = names - {name} | {f"inner {name}"}  # of a section, not of the page
        if name in INLINE:
            if name == "a":
                link = len(stack)
            if name in EMPTY or not (opened[name] or (tag[3] and apart(names))):
                continue
        yield from flush()
        tags.append(name)
        if name in EMPTY:
            continue
        if opened["p"] and name not in INLINE:
            close("p")
        if stack and stack[-1][0] in _ENDS.get(name, ()):
            close(stack[-1][0])
        stack.append((name, names))
        opened[name] += 1
    yield from flush()


def _log_ratio(one: float, other: float) -> float:
    return float(np.log((one + 0.5) / (other + 0.5)))


def learn(pages: Iterable[tuple[str, str]]) -> Weights:
    """Weights from pages (HTML) and their main texts.  A block is main text if its
    text occurs in the page's main text."""
    names, tags, texts = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
    for html, main in pages:
        for text, around, before in blocks(html):
            names[text in main].update(around)
            tags[text in main].update(before)
            texts[text in main] += 1
    scale = texts[1] / max(1, texts[0])  # as if there were as many texts of either kind
    costs = {name: TAG_COST * (1 + max(0.0, _log_ratio(scale * tags[0][name], tags[1][name]))) for name in tags[0] | tags[1]}
    return Weights({name: _log_ratio(names[1][name], names[0][name]) for name in names[0] | names[1]}, costs,
                   float(np.median(list(costs.values()))))


def marked_pages(pages: Iterable[str] = PAGES) -> list[tuple[str, str]]:
    """Pages and main texts, from pages with the main text in double square brackets."""
    return [(re.sub(r"\[\[|\]\]", "", page), "\n".join(re.findall(r"\[\[(.*?)\]\]", page, re.S))) for page in pages]


def main_text(html: str, weights: Weights) -> str:
    """The main text of one page."""
    found = list(blocks(html, lambda names: not weights.word(names)))
    # A form around the whole page is no form to fill in.
    ignored = frozenset.intersection(*[names for _, names, _ in found]) & {"form"} if found else frozenset()
    scores = {names: weights.word(names - ignored) for names in {names for _, names, _ in found}}
    best, region, total, begin = 0.0, (0, 0), 0.0, 0
    for place, (text, names, tags) in enumerate(found):
        total -= sum([weights.tags.get(tag, weights.other_tag) for tag in tags])
        if total <= 0:
            total, begin = 0.0, place
        total += scores[names] * (text.count(" ") + 1)
        if total > best:
            best, region = total, (begin, place + 1)
    return " ".join([text for text, names, _ in found[slice(*region)] if scores[names]])


def _extract(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "html"):
            texts = [main_text(html or "", weights) for html in rows.column("html").to_pylist()]
            yield pa.record_batch([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """One row per row of ``pages(page_id, url, html, ...)``: ``page_id``, ``url``, the
    main ``text`` and ``n_chars``, its code points.

    Character references are decoded, white space within a block is one space, and so
    is the gap between two blocks.  A null or empty page, and one without main text,
    has an empty text.  Repeated rows are pages of their own."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(partial(_extract, weights=weights or learn(marked_pages())),
                           "page_id long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return page_texts(spark.read.parquet(table_path(folder, "pages")))
