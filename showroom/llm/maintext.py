"""Main text of web pages as the maximum-scoring run of words and tags.

Words score positive and tags negative.  How much is learned from labelled pages,
those whose markup names their main part (``article`` or ``main``): a tag that is
as common inside as outside costs next to nothing, one seen around menus and
footers a lot.  One linear scan finds the contiguous run with the best total.
Elements that never hold main text (menus, forms, scripts, …) score no words and are
left out of the result, wherever they stand.  So are plain elements that are named as
such a part (adverts, comments, …), unless they hold most of the text: a long article
outweighs the name of the element around it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from showroom.llm.scratch import drawn

LABELLED_PAGES = 2000

# Elements whose content is never text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
# Elements that hold something other than the page's main text.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "select", "button", "head"} | RAW
# Words in class, id or role that mark such parts in plain elements, with little text.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "cookie", "cookies", "consent", "disqus", "footer", "header", "masthead", "menu", "nav",
               "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Readers can write more than the article has: these need nearly all text, or a labelled part.
READERS = {"comment", "comments", "disqus"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
# Elements that hold one block of text.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "pre", "blockquote", "caption",
          "figcaption", "ul", "ol", "dl", "table", "tbody", "thead", "figure", "header"}
LABELS = {"article", "main"}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _share_to_stay(tag: str, attributes: str) -> float | None:
    """Share of the text around it that an element named as an aside must hold to be
    none; null for other elements."""
    if not attributes or tag in LABELS or tag in {"body", "html"}:
        return None
    words = {w for m in _NAMED.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return None if words.isdisjoint(ASIDE_NAMES) else 0.5 if words.isdisjoint(READERS) else 0.9


class Doubt(NamedTuple):
    """An element that may be an aside, from its name or as a header."""

    number: int
    share: float
    words: int
    headings: int
    part: int  # labelled part around it, 0 for none
    holds_label: bool


class Token(NamedTuple):
    """A tag with an empty text, or a text with an empty tag."""

    tag: str
    text: str
    aside: bool  # in a part that is no main text
    labelled: bool  # in a part that the markup names as the main one
    box: int  # innermost element around it that can hold several blocks


def page_tokens(page: str) -> tuple[list[Token], list[list[int]]]:
    """Tokens in page order, and for each box ``[parent, first token, end]``."""
    tokens, boxes, doubts, words, headings = _scan(page, frozenset())
    main = {d.number for d in doubts if (
        d.headings == headings == 1 and words[0] == sum(words) if d.share == HEADER else
        d.words > (0.5 if d.holds_label else d.share) * (words[d.part] if d.part else sum(words))
        and (d.part or d.holds_label or words[0] == sum(words)))}
    return _scan(page, frozenset(main))[:2] if main else (tokens, boxes)


HEADER = 1.0  # in place of a share: a header stays if it has the only headline of a page without labels


def _scan(page: str, main: frozenset[int]) -> tuple[list[Token], list[list[int]], list[Doubt], list[int], int]:
    """Tokens and boxes where the elements numbered in ``main`` are no asides; the doubtful
    elements; words outside and in each labelled part; and the number of top headings."""
    tokens: list[Token] = []
    boxes = [[-1, 0, -1]]
    doubts, words, total, headings, part, depth = [], [0], 0, 0, 0, Counter()
    at, aside, certain, labelled, box, number = 0, 0, 0, 0, 0, 0
    opened = []  # (tag, is an aside, is so for certain, box outside of it, what is needed for a doubt)

    def add(tag: str, text: str = "") -> None:
        nonlocal total
        tokens.append(Token(tag, text, aside > 0, labelled > 0, box))
        if text and not certain:
            n = len(text.split())
            words[part] += n
            total += n

    def close() -> str:
        nonlocal aside, certain, labelled, box, part
        tag, was_aside, was_certain, outer, doubt = opened.pop()
        depth[tag] -= 1
        aside -= was_aside
        certain -= was_certain
        if doubt:
            doubts.append(Doubt(doubt[0], doubt[1], seen() - doubt[2], headings - doubt[3], part, len(words) > doubt[4]))
        if tag in LABELS:
            labelled -= 1
            part = part if labelled else 0
        if outer != box:
            boxes[box][2], box = len(tokens), outer
        return tag

    def seen() -> int:
        return words[part] if part else total

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            add("", page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            add("/" + tag)
            if depth[tag]:
                while close() != tag:  # elements left open end with the one around them
                    pass
        elif tag in VOID or found[3].endswith("/"):
            add(tag)
        else:
            if tag == "p" and opened and opened[-1][0] == "p":
                close()
            number += 1
            share = HEADER if tag == "header" and not labelled else _share_to_stay(tag, found[3])
            is_certain = tag in ASIDE
            is_aside = is_certain or share is not None and number not in main
            opened.append((tag, is_aside, is_certain, box, share and not is_certain and (number, share, seen(), headings, len(words))))
            depth[tag] += 1
            aside += is_aside
            certain += is_certain
            headings += tag == "h1" and not certain
            if tag in LABELS:
                labelled += 1
                if labelled == 1:
                    words.append(0)
                    part = len(words) - 1
            if tag not in BLOCKS and tag not in INLINE:
                boxes.append([box, len(tokens), -1])
                box = len(boxes) - 1
            add(tag)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.start() if end else len(page)
                continue
    if at < len(page):
        add("", page[at:])
    while opened:
        close()
    boxes[0][2] = len(tokens)
    return tokens, boxes, doubts, words, headings


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Score of a word (key ``""``) and of each tag: the log-ratio of its share
    among the words and tags inside and outside the labelled main part, kept
    between 0.05 and 1 for words and between -3 and -0.01 for tags."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for tag, text, aside, labelled, _ in page_tokens(page)[0]:
            where = inside if labelled and not aside else outside
            where[tag] += 1 if tag else len(text.split())
    n_in, n_out = inside.total(), outside.total()
    scores = {}
    for tag in {"", *inside, *outside}:
        ratio = math.log((inside[tag] + 0.5) / (n_in + 1)) - math.log((outside[tag] + 0.5) / (n_out + 1))
        scores[tag] = min(max(ratio, 0.05), 1.0) if not tag else max(min(ratio, -0.01), -3.0)
    return {**scores, **{e + t: -0.01 for t in LABELS for e in ("", "/")}}


def _within(boxes: list[list[int]], box: int, outer: int) -> bool:
    return boxes[outer][1] <= boxes[box][1] and boxes[box][2] <= boxes[outer][2]


def best_run(tokens: list[Token], weights: dict[str, float]) -> tuple[int, int]:
    """The contiguous tokens with the highest total score."""
    word, best, total, begin, run = weights[""], 0.0, 0.0, 0, (0, 0)
    for i, (tag, text, aside, _, _) in enumerate(tokens):
        if total <= 0:
            total, begin = 0.0, i
        if tag:
            total += max(weights.get(tag, -0.5), -0.1 if tag.lstrip("/") in INLINE else -3.0)
        elif not aside:
            total += word * len(text.split())
        if total > best:
            best, run = total, (begin, i + 1)
    return run


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the part around the best run: blocks in page order, one a line,
    with character references decoded and white space inside a block as one space.

    The part is the smallest element that holds all text of the run, so that a
    short heading or last line at its edge is not cut off."""
    tokens, boxes = page_tokens(page or "")
    begin, end = best_run(tokens, weights)
    part = -1
    for token in tokens[begin:end]:
        if not token.tag and not token.aside and token.text.strip():
            part = token.box if part < 0 else part
            while not _within(boxes, token.box, part):
                part = boxes[part][0]
    if part < 0:
        return ""
    blocks, block = [], []
    for tag, text, aside, _, _ in tokens[boxes[part][1]:boxes[part][2]]:
        if tag:
            if tag.lstrip("/") not in INLINE:
                blocks.append("".join(block))
                block = []
            elif tag == "br":
                block.append(" ")
        elif not aside:
            block.append(text)
    blocks.append("".join(block))
    lines = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def fit_weights(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights from at most ``labelled_pages`` of the pages that have a labelled main
    part, drawn by a hash of address and id.  Without any, words score 0.25 and
    unknown tags -0.5."""
    labelled = drawn(pages.select("page_id", "url", "html"), labelled_pages, "url", "page_id",
                     usable=F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    found = [row.html for row in labelled.toLocalIterator()]
    return learn_weights(found) if found else {"": 0.25}


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    A null or empty page, or one without words in its main part, has an empty
    text.  Repeated rows stay, other columns play no part."""
    weights = weights or fit_weights(pages)

    @arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in column], pa.string())

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of the whole page table."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
