"""The main text of web pages, as the best-scoring stretch of a page.

A page is a sequence of tags and words.  Each word has a weight that says how much
more often words in such a place belong to the article, and each tag a small
negative weight.  The contiguous stretch with the largest sum is the article.  The
weights come from pages whose own markup names the article (`<article>`, `<main>`).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, tags (attributes may hold `>` in quotes) and what ends with the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[^>\"']*(?:\"[^\"]*\"|'[^']*'))*[^>\"']*|[^>]*)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"\s+")

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "textarea", "svg", "iframe", "title"}
#: Elements without content.
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
    "track", "wbr",
}
#: Elements within a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font",
    "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements around the article or beside it.
ASIDE = {
    "aside", "button", "dialog", "fieldset", "footer", "form", "head", "header", "menu", "nav",
    "select",
}
#: Words in a class, id or role that mark text beside the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo"
    r"|cookies?|disclaimer|footer|header|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*"
    r"|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])",
    re.I,
)
ARTICLE = {"article", "main"}
#: Elements around the whole page, which are never beside the article.
PAGE = {"html", "body"}
#: Elements that a new block of the same kind closes.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: What a tag costs; less than a word of an article gains.
TAG_WEIGHT = -0.5


def blocks(html: str) -> Iterator[tuple[str, str, bool, int]]:
    """The text blocks of a page in order: text, kind of place, whether the page's
    markup puts it inside an article, and the number of tags since the last block.

    The kind is `aside` anywhere below a menu, footer, advert and the like, else
    the innermost block element.  An element around the page's article is no aside,
    whatever its name: that is one with `<main>` inside or, on pages where all articles
    stand in asides and none has `<main>`, one with `<article>` inside.
    """
    html = html or ""
    opened: list[tuple[str, bool]] = []  # name, whether it begins an aside
    asides = [0]  # the open asides, by their place in `around`; 0 is the page
    around: list[tuple[int, set[str]]] = [(0, set())]  # the aside around each, ARTICLE within
    articles = tags = at = 0
    mains = free = False  # whether there is a `<main>`, and an article outside asides
    words: list[str] = []
    out: list[tuple[str, str, bool, int, int]] = []

    def close(name: str) -> None:
        nonlocal articles
        if any(n == name for n, _ in opened):
            while True:
                n, aside = opened.pop()
                if aside:
                    asides.pop()
                articles -= n in ARTICLE
                if n == name:
                    break

    def block() -> bool:
        text = SPACE.sub(" ", unescape("".join(words))).strip()
        words.clear()
        if not text:
            return False
        kind = next((n for n, _ in reversed(opened) if n not in INLINE), "body")
        out.append((text, kind, articles > 0, tags, asides[-1]))
        return True

    while at <= len(html):
        mark = MARKUP.search(html, at)
        words.append(html[at : mark.start() if mark else len(html)])
        if not mark:
            break
        at = max(mark.end(), mark.start() + 1)
        name = (mark[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            if block():
                tags = 0
        elif name == "br":
            words.append(" ")
        tags += 1
        if mark[1]:
            close(name)
        elif name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html) + 1
        elif name not in VOID and not mark[3].endswith("/"):
            if name in CLOSED_BY_NEXT and opened and opened[-1][0] in INLINE | {name}:
                # An unclosed paragraph, with whatever is left open inside it.
                inner = next((n for n, _ in reversed(opened) if n not in INLINE), None)
                if inner == name:
                    close(name)
            names = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(mark[3]))
            aside = name in ASIDE or (
                name not in ARTICLE | PAGE and bool(ASIDE_NAMES.search(names))
            )
            if name in ARTICLE:
                articles += 1
                mains |= name == "main"
                around[asides[-1]][1].add(name)
                free |= len(asides) == 1
            opened.append((name, aside))
            if aside:
                around.append((asides[-1], set()))
                asides.append(len(around) - 1)
    block()
    for outer, holds in reversed(around):
        around[outer][1].update(holds)
    wanted = "main" if mains else None if free else "article"
    beside = [False]
    for outer, holds in around[1:]:
        beside.append(beside[outer] or wanted not in holds)
    for text, kind, inside, tags, aside in out:
        yield text, "aside" if beside[aside] else kind, inside, tags


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for html in batch["html"]:
            found = list(blocks(html.as_py()))
            if any(inside for _, _, inside, _ in found):
                for text, kind, inside, _ in found:
                    seen[kind, inside] += text.count(" ") + 1
    yield pa.RecordBatch.from_pylist(
        [{"kind": k[:40], "inside": i, "words": n} for (k, i), n in seen.items()],
        pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("words", pa.int64())]),
    )


def learn_weights(pages: DataFrame, sample: int = 20_000, kinds: int = 500) -> dict[str, float]:
    """Weight of a word by the kind of its place: the log of how much likelier it
    is inside an article, over pages that mark one.

    About `sample` pages are read, chosen by a hash of their id.  At most the
    `kinds` most frequent kinds of place have a weight of their own; names of
    elements are few, unless pages invent them.
    """
    step = max(1, pages.count() // sample)
    counts = (
        pages.where(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0)
        .select(F.col("html").cast("string"))
        .mapInArrow(_count, "kind string, inside boolean, words long")
        .groupBy("kind")
        .agg(
            F.sum(F.when(F.col("inside"), F.col("words")).otherwise(0)).alias("inner"),
            F.sum("words").alias("words"),
        )
        .orderBy(F.desc("words"), "kind")
        .limit(kinds)
        .collect()
    )
    weights = {r.kind: log((r.inner + 1) / (r.words - r.inner + 1)) for r in counts}
    weights["aside"] = min(-1.0, weights.get("aside", -1.0))
    return weights


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous stretch with the largest sum above 0, in one pass;
    the first and longest of equals."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or (total == best and bounds[1] > bounds[0] and start == bounds[0]):
            best, bounds = total, (start, i + 1)
    return bounds


def main_text(html: str, weights: dict[str, float]) -> str:
    """The article of one page, its blocks joined by line feeds.

    An aside within the article is left out, but costs nothing, so that the text on
    both sides of it stays together.
    """
    found = list(blocks(html))
    scores = [
        0.0 if inside and kind == "aside"
        else weights.get(kind, 1.0) * (text.count(" ") + 1) + TAG_WEIGHT * tags
        for text, kind, inside, tags in found
    ]
    start, end = best_stretch(scores)
    return "\n".join(text for text, kind, _, _ in found[start:end] if kind != "aside")


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """`page_id, url, text, n_chars` of every row of `page_id, url, html`.

    A page without an article, or without html, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), weights) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], texts], ["page_id", "url", "text"]
            )

    return (
        pages.select("page_id", "url", F.col("html").cast("string"))
        .mapInArrow(extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
