"""Main texts of made-up pages, written out by hand."""

from __future__ import annotations

import itertools

from tipwright.llm import main_text as mt

PAGES = [
    (1, """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>One two</a></nav>
        <article><h1>A &amp; B</h1><p>First  <b>bold</b>
        line.<p>Second&nbsp;one<script>var x = "</p>";</script></article>
        <div class="ad">Buy this</div><footer>&copy; us</footer></body></html>""",
     "A & B\nFirst bold line.\nSecond one"),
    (2, "<main><p>Kept text here</p><aside>Not this</aside><form>nor this</form><p>and this</p>"
        "<section class='comments'><p>Reader says</p></section></main>",
     "Kept text here\nand this"),
    (3, None, ""), (4, "", ""), (5, "<nav>Only a menu</nav>", ""),
    (6, "<article><p title='a > b'>cut off &am", "cut off &am"),
    (7, "<article><p>" + "word " * 60_000 + "</p></article>", ("word " * 60_000).strip()),
]


def test_pages(spark):
    df = spark.createDataFrame(
        [(i, f"http://a.example/{i}", h, "x") for i, h, _ in PAGES],
        "page_id long, url string, html string, text string",
    )
    rows = mt.extract_main_text(df, mt.learn_weights(df)).collect()
    assert {r.page_id: r.text for r in rows} == {i: text for i, _, text in PAGES}
    assert all(r.n_chars == len(r.text) for r in rows)
    assert mt.extract_main_text(df.limit(0), mt.learn_weights(df.limit(0))).count() == 0


def test_best_stretch_equals_all_stretches():
    for scores in itertools.product([-2.0, -0.5, 1.0], repeat=6):
        start, end = mt.best_stretch(list(scores))
        best = max(sum(scores[a:b]) for a in range(7) for b in range(a, 7))
        assert sum(scores[start:end]) == best


def test_asides_around_the_article():
    weights = {"p": 2.0, "aside": -5.0}
    text = "<p>Menu words</p>"
    for page in (
        "<body class='has-sidebar'><article><p>The story</p></article></body>",
        f"<form><nav>{text}</nav><article><p>The story</p></article></form>",
        f"<div class='header-share'><main><p>The story</p></main><div class='share'>{text}</div></div>",
        f"<main><p>The story</p></main><div class='related'><article>{text}</article></div>",
        f"<article><p>The story</p><div class='comments'><article>{text}</article></div></article>",
    ):
        assert mt.main_text(page, weights) == "The story"


def test_long_advert_within_the_article():
    page = (
        "<article><p>A short start</p><div class='ad'><p>" + "buy this " * 200 + "</p></div>"
        "<p>and a longer rest of the story</p></article>"
    )
    text = mt.main_text(page, {"p": 2.0, "aside": -10.0})
    assert text == "A short start\nand a longer rest of the story"
