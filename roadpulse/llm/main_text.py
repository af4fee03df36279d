"""Main text of web pages: the best-scoring run of words and tags, as the element that fits it.

Each word scores positive and each tag negative, with weights learned from pages whose markup names their
article.  A linear scan finds the run with the greatest sum.  The element whose words agree best with that run
is the article; menus, notices, forms and the like inside it are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.sources import read_table

LABELLED_PAGES = 2000
"""At most this many pages are looked through for a named article, to learn the weights."""
LEARNED_TAGS = 500
"""Weights are learned for so many of the most frequent tags; HTML has about 110, and others count as unknown."""
UNKNOWN_TAG = -2.0

_MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_VALUE = "|".join(rf"{q}[^{q}>]*{q}|{q}[^{q}]*{q}(?=[\s/>]|[\w:-]+=)" for q in "\"'")
# Quotes count only around a whole value; a stray one, or one that pairs up with a later tag's, does not hide the tag's end.
_TAG_END = re.compile(rf"(?:[^>=]|=\s*+(?:{_VALUE}|[^\s>]*))*+>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
           "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "head", "menu", "dialog"}
_NOTICES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
            "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
            "sidebar", "social", "sponsored", "subscribe"}
_STATES = {"has", "no", "not", "with", "without", "is", "open", "closed", "enabled", "disabled", "on", "off"}
"""Beside these a word such as ``sidebar`` in a class tells of the page's layout, not of what the element is."""
_SPACE = re.compile(r"\s+")
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}


_KEPT, _CALLED_OUT, _OUT = range(3)


@dataclass
class Page:
    """A page as a run of tags and texts, with the elements that span them."""

    tags: list[str] = field(default_factory=list)
    """The tag before each text, with a slash if it closes an element."""
    texts: list[str] = field(default_factory=list)
    counted: list[bool] = field(default_factory=list)
    """Whether a text may be part of an article."""
    elements: list[tuple[str, int, int]] = field(default_factory=list)
    """Name, first and last (exclusive) text of each element."""


def _is_notice(names: str) -> bool:
    """Whether a class, id or role says that an element is a menu, an advert, a comment or the like."""
    words = [set(re.split(r"[_-]+", name)) for name in names.lower().split()]
    return any(name & _NOTICES and not name & _STATES for name in words)


def parse(source: str) -> Page:
    """Cut a page into tags and texts; unclosed elements end with their parent, unclosed markup with the page.

    Texts in menus, forms and the like do not count.  Elements that only their class or id calls so do count where
    they hold a headline, or an article or main part of another name.
    """
    page, open_elements, at = Page(), [("", 0, _KEPT)], 0
    article = 0
    outs: list[tuple[int, int]] = []
    heads: list[int] = []

    def close() -> str:
        name, first, out = open_elements.pop()
        page.elements.append((name, first, len(page.texts)))
        if out == _OUT or (out == _CALLED_OUT and not (heads and heads[-1] >= first)):
            outs.append((first, len(page.texts)))
        return name

    page.tags.append("")
    while True:
        found = _MARKUP.search(source, at)
        page.texts.append(source[at : found.start() if found else len(source)])
        if not found:
            break
        closing, name = found[1], (found[2] or "").lower()
        if found[0] == "<!--":
            end = source.find("-->", found.end())
            at = end + 3 if end >= 0 else len(source)
        else:
            end = _TAG_END.match(source, found.end())
            at = end.end() if end else len(source)
        page.tags.append(("/" if closing else "") + name)
        if not name or name in _VOID:
            continue
        if closing:
            if any(name == x[0] for x in open_elements):
                while True:
                    top = close()
                    article -= top in ("article", "main")
                    if top == name:
                        break
            continue
        if name == "svg" and source.endswith("/>", 0, at):
            continue
        if name in _RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(source, at)
            at = end.start() if end else len(source)
            continue
        while open_elements[-1][0] in _CLOSED_BY.get(name, ()):
            close()
        called = name not in ("html", "body", "main") and any(_is_notice("".join(groups)) for groups in _NAMES.findall(source, found.end(), at))
        out = _OUT if name in _LEFT_OUT or (name == "header" and not article) else _CALLED_OUT if called else _KEPT
        if out == _KEPT and name in ("h1", "article", "main"):
            heads.append(len(page.texts))
        open_elements.append((name, len(page.texts), out))
        article += name in ("article", "main")
    while open_elements:
        close()
    page.counted = [True] * len(page.texts)
    for first, last in outs:
        page.counted[first:last] = [False] * (last - first)
    return page


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """The contiguous run with the greatest sum, found in one scan; empty if no score is positive."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    gains = sums - np.minimum.accumulate(sums)
    end = int(np.argmax(gains))
    return (int(np.flatnonzero(sums[: end + 1] == sums[: end + 1].min())[-1]), end) if gains[end] > 0 else (0, 0)


def main_text(source: str, weights: dict[str, float]) -> str:
    """The article of one page; ``weights`` has the score of each tag and, under an empty name, of a word."""
    page = parse(source)
    words = np.array([len(text.split()) if counted else 0 for text, counted in zip(page.texts, page.counted, strict=True)])
    tags = np.array([weights.get(tag, UNKNOWN_TAG) for tag in page.tags])
    first, last = best_run(np.stack([tags, words * weights.get("", 1.0)], 1).ravel())
    if first == last:
        return ""
    total = np.concatenate([[0], np.cumsum(words)])
    first, last = first // 2, (last + 1) // 2

    def agreement(element: tuple[str, int, int]) -> tuple[float, int]:
        _, a, b = element
        shared = total[max(min(last, b), max(first, a))] - total[max(first, a)] if b > first and a < last else 0
        return 2 * shared / max(total[b] - total[a] + total[last] - total[first], 1), a - b

    best = max(page.elements, key=agreement)
    around = [x for x in page.elements if x[0] in ("article", "main") and x[1] <= best[1] and best[2] <= x[2]]
    if around and 2 * agreement(inner := min(around, key=lambda x: x[2] - x[1]))[0] >= agreement(best)[0]:
        best = inner
    _, first, last = best
    parts: list[str] = []
    for i in range(first, last):
        if i > first and page.tags[i] and page.tags[i].strip("/") not in _INLINE:
            parts.append("\n")
        if page.counted[i]:
            parts.append(page.texts[i])
    return _SPACE.sub(" ", html.unescape("".join(parts))).strip()


def tag_counts(source: str) -> list[tuple[str, int, int]]:
    """How often each tag, and under an empty name each word, stands inside and outside the named article."""
    page = parse(source)
    named = [(a, b) for name, a, b in page.elements if name in ("article", "main")]
    if not named:
        return []
    first, last = max(named, key=lambda x: x[1] - x[0])
    found: Counter = Counter()
    for i, (tag, text) in enumerate(zip(page.tags, page.texts, strict=True)):
        inside = first < i < last
        found[tag, inside] += bool(tag)
        found["", first <= i < last] += len(text.split())
    return [(tag, found[tag, True], found[tag, False]) for tag in {tag for tag, _ in found}]


def learn_weights(pages: DataFrame, most: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights from those of at most ``most`` pages, chosen by a hash of their id, whose markup names the article.

    A tag costs more the likelier it stands outside articles; a word scores 1.  Without such pages every tag
    costs the same.
    """
    chosen = pages.where("page_id is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for page in batch.column(0) for row in tag_counts(page.as_py() or "")]
            yield pa.RecordBatch.from_pylist([dict(zip(("tag", "inside", "outside"), r, strict=True)) for r in rows],
                                             pa.schema([("tag", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))

    counts = (pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html")
              .mapInArrow(run, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside"))
              .orderBy(F.desc(F.sum("inside") + F.sum("outside")), "tag").limit(LEARNED_TAGS).collect())
    return {tag: 1.0 if not tag else -0.2 - 4 * (outside + 1) / (inside + outside + 2) for tag, inside, outside in counts}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article text of each page.

    Reads ``page_id``, ``url`` and ``html``, whole; a null page counts as an empty one.  Character references
    are decoded, white space inside a block becomes one space, and blocks are joined by one space.  Returns
    ``page_id``, ``url`` and ``text`` (empty if a page has none), one row per row of ``pages``.
    """
    weights = learn_weights(pages)

    @F.arrow_udf("string")
    def text(pages_html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", weights) for page in pages_html], pa.string())

    return pages.select("page_id", "url", text("html").alias("text"))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
