"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive where labelled pages have
content under the same kind of element and negative where they have menus and the like;
tags score negative, by how much more often they stand outside the content. One linear
scan finds the contiguous region with the greatest sum. What the region still holds of
adverts, forms, notices or comments is left out. Names of classes only hint at those: text
under such a name counts for less, and is the main text where the page has no better.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+)>?|<[!?/][^>]*+>?""")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose text is never shown as text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea", "select", "title", "audio", "video", "canvas"}
#: Elements that run within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text, and words in the class, id or role of one that hint at it.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice notices alert "
    "popup modal newsletter subscribe subscription signup login sidebar rail widget widgets menu nav navbar navigation breadcrumb "
    "breadcrumbs pagination pager footer copyright legal comment comments disqus replies respond related recommended share sharing social "
    "toolbar search complementary contentinfo".split()
)
#: Heads are part of the content inside these elements and not elsewhere.
HEADS = {"header", "masthead", "hgroup"}
CONTENT = {"article", "main"}
#: What a word counts for under each further element with such a name, and how many are told apart.
NAMED_SHARE = 0.25
NAMED_LEVELS = 8


@dataclass
class Block:
    """Text between two block-level tags, and the elements that began before it. `named` is
    the number of elements around it whose names hint at something else than main text."""

    text: str
    under: str
    aside: bool
    named: int
    in_content: bool
    tags: list[str] = field(default_factory=list)


def _is_aside(tag: str, in_content: bool) -> bool:
    return tag in ASIDE or (tag in HEADS and not in_content)


def _is_named_aside(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in ("html", "body") or "=" not in attributes:
        return False
    names = {w for m in ATTRIBUTE.finditer(attributes) for w in re.split(r"[\s_-]+", (m[2] or m[3] or m[4] or "").lower())}
    return bool(names & ASIDE_NAMES) or (bool(names & HEADS) and not in_content)


@lru_cache(maxsize=None)
def _end_of(tag: str) -> re.Pattern:
    return re.compile(f"</{tag}", re.I | re.A)


def page_blocks(page: str) -> list[Block]:
    """Blocks of a page in order, with the tags before each. One pass over the page.

    A quote that is never closed ends with its tag, so that it does not swallow the page.
    Elements within a line never divide it. If all text of a block stands in ones whose
    names hint at something else, the block counts as one under such a name.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, bool, int, bool]] = [("body", False, 0, False)]
    parts: list[str] = []
    tags: list[str] = []
    at = 0
    hint, depth = "", 0  # an open inline element with a hinting name, and how many like it are open
    own = False  # whether the block has text outside of those

    def add(text: str) -> None:
        nonlocal own
        parts.append(text)
        own = own or not hint and bool(text) and not text.isspace()

    def close_block() -> None:
        nonlocal own
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            under, aside, named, in_content = stack[-1]
            blocks.append(Block(text, under, aside, min(named + (not own), NAMED_LEVELS), in_content, list(tags)))
            tags.clear()
        own = False

    while found := TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in HIDDEN and not found[1]:
            if not found[3].endswith("/"):
                end = _end_of(tag).search(page, at)
                at = end.start() if end else len(page)
            continue
        if not found[1]:
            tags.append(tag)
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == hint:
                depth += -1 if found[1] else 1
                hint = hint if depth else ""
            elif not hint and not found[1] and tag not in EMPTY and _is_named_aside(tag, found[3], True):
                hint, depth = tag, 1
            continue
        close_block()
        if found[1]:
            hint = ""
        if tag in EMPTY or tag == "p" and not _is_named_aside(tag, found[3], True) and not found[1]:
            continue
        if found[1]:
            for depth_of in range(len(stack) - 1, 0, -1):
                if stack[depth_of][0] == tag:
                    del stack[depth_of:]
                    break
        elif not found[3].endswith("/"):
            _, aside, named, in_content = stack[-1]
            hinted = _is_named_aside(tag, found[3], in_content or tag in CONTENT)
            if tag not in CONTENT:
                named = min(named + hinted, NAMED_LEVELS)
            elif not hinted:  # a comment can be an article too, and says so
                named = 0
            stack.append((tag, aside or _is_aside(tag, in_content), named, in_content or tag in CONTENT))
    add(page[at:])
    close_block()
    return blocks


@dataclass(frozen=True)
class Weights:
    """Score of a word by the element it stands under, and cost of a tag by its name.

    Names that the labelled pages lack get the defaults. A block that is left out anyway
    costs half of what one word brings, so that it does not end the region around it.
    """

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)
    word: float = 0.5
    tag: float = 0.05

    def score(self, block: Block, named: int = 0) -> tuple[float, float]:
        """Cost of the tags before a block, and the sum of its words. Blocks under more than
        `named` hinting names are left out."""
        tags = -sum(self.tags.get(t, self.tag) for t in block.tags)
        if block.aside or block.named > named:
            return tags, -self.word / 2
        return tags, self.words.get(block.under, self.word) * (block.text.count(" ") + 1)


def best_region(blocks: list[Block], weights: Weights, named: int) -> tuple[float, list[Block]]:
    """The greatest sum of a contiguous region, and its blocks that are not left out."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(blocks):
        tags, words = weights.score(block, named)
        if total + tags <= 0:
            total, start = words, i
        else:
            total += tags + words
        if total >= best:
            best, region = total, (start, i + 1)
    return best, [b for b in blocks[slice(*region)] if not b.aside and b.named <= named]


def main_text(page: str | None, weights: Weights = Weights()) -> str:
    """The blocks of the best region, joined by newlines; empty if nothing scores.

    Regions that take in blocks under hinting names compete with the others at a lower
    score, so that a page inside a wrapper with such a name keeps its text.
    """
    blocks = page_blocks(page or "")
    best, chosen = 0.0, []
    for named in sorted({b.named for b in blocks if not b.aside}):
        total, region = best_region(blocks, weights, named)
        if total * NAMED_SHARE**named > best:
            best, chosen = total * NAMED_SHARE**named, region
    return "\n".join(b.text for b in chosen)


def fit_weights(pages: DataFrame, html_col: str = "html", sample: int = 2000) -> Weights:
    """Learn weights from labelled pages: those that mark their content as an article or
    main element. About `sample` of them are read. Tasks count words and tags inside and
    outside the content, leaving out blocks that never count as content; only sums for known element names reach the driver."""

    labelled = pages.select(F.col(html_col).alias("html")).filter(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    share = min(1.0, sample / max(labelled.count(), 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                for b in page_blocks(page):
                    if not b.aside and not b.named:
                        sums["word", b.under, b.in_content] += b.text.count(" ") + 1
                        sums.update(("tag", t, b.in_content) for t in b.tags)
        yield pd.DataFrame([(*k, n) for k, n in sums.items()], columns=["kind", "name", "content", "n"])

    names = sorted(HIDDEN | INLINE | EMPTY | ASIDE | HEADS | CONTENT | set("body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption".split()))
    rows = (
        labelled.filter(F.rand(seed=23) < share)
        .mapInPandas(count, "kind string, name string, content boolean, n long")
        .filter(F.col("name").isin(names))
        .groupBy("kind", "name", "content")
        .agg(F.sum("n"))
        .collect()
    )
    sums = {tuple(r)[:3]: r[3] for r in rows}

    def odds(kind: str, name: str) -> float:
        return math.log((sums.get((kind, name, True), 0) + 1) / (sums.get((kind, name, False), 0) + 1))

    words = {n: min(1.0, max(-1.0, odds("word", n))) for k, n, _ in sums if k == "word"}
    tags = {n: min(3.0, max(0.01, -odds("tag", n))) for k, n, _ in sums if k == "tag"}
    return Weights(words, tags)


def extract_main_text(pages: DataFrame, weights: Weights, html_col: str = "html", out: str = "text") -> DataFrame:
    """`pages` with the main text of the whole page in column `out` (replaced if it exists).

    NULL and empty pages, and pages without main text, give the empty string. Repeated
    rows stay; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in column], dtype=object)

    return pages.withColumn(out, extract(F.col(html_col)))
