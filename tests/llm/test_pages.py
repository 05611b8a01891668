"""Main text of web pages. All pages here are made up for the test."""

from __future__ import annotations

import pytest

from courtside.llm.html_text import main_text
from courtside.llm.page_blocks import blocks

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/a">A</a></ul></nav><div class="ad">Buy</div>
<article><header><h1>Title &amp; more</h1></header><p>One <b>bo</b>ld<br>line<!-- <p>no --></p><p>a &lt; b
<div class="share-buttons">Share</div><form>Mail<input></form><section class="comments"><div><p>First!</p></div></section>
<p>End&nbsp;</article><aside>More</aside><footer>&copy; 1</footer>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (ARTICLE, "Title & more One bold line a < b End"),
        ("<main><p>m</p></main>rest", "m"),
        ("just text < 3", "just text < 3"),
        ("<div class='sidebar wrap'><article>Kept</article></div>", "Kept"),
        ("<script>never closed <p>x", ""),
        ("<p title='never closed>x</p>", "x"),
        ("<article><p>a<svg/>b</p><svg-icon name='x'></svg-icon><title-card>c</title-card><svg viewBox='0 > 1'/><p>d</p></article>", "ab c d"),
        ("<article>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds<svg><text>no</text></svg></article>", "so x=2 holds"),
        ("<article><p class='share-price'>1</p><ul class='tasting-menu'><li>2</ul><p id='ad-hoc'>3</p><p class='ad-box'>4</p></article>", "1 2 3"),
        ("<main><p>Text</p><ol class='comment-list'><li><article>I disagree</article></li></ol></main>", "Text"),
        ("<p>Text</p><div id='comment-12'><article>I disagree</article></div>", "Text"),
        ("", ""),
        (None, ""),
    ],
)
def test_one_page(spark, html, text):
    row = main_text(spark.createDataFrame([(1, "http://h/1", html, 0)], "page_id long, url string, html string, places int")).first()
    assert (row.page_id, row.url, row.text) == (1, "http://h/1", text)


def test_what_pages_of_a_host_share_is_removed(spark):
    common = "<div>All of our pages begin with this same long line of words</div>"
    rows = [(i, f"http://one/{i}", f"{common}<p>{i} is the only page with {i} {'abcdef'[i] * 9}</p>") for i in range(6)]
    rows += [(10, "http://two/1", common), (11, None, common), (None, "http://one/9", rows[0][2])]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert all(found[i] == f"{i} is the only page with {i} {'abcdef'[i] * 9}" for i in range(6))
    assert found[10] == found[11] == "All of our pages begin with this same long line of words"
    assert found[None].startswith("All of our pages")


def test_few_own_words_stay_without_what_is_shared(spark):
    common = " ".join(f"shared{i}" for i in range(100))
    rows = [(i, f"http://one/{i}", f"<div>{common}</div><p>{' '.join(f'own{i}x{j}' for j in range(15))}</p>") for i in range(4)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: " ".join(f"own{i}x{j}" for j in range(15)) for i in range(4)}


@pytest.mark.parametrize("element", ["main", "div"])
def test_a_teaser_does_not_replace_the_text(spark, element):
    common = " ".join(f"shared{i}" for i in range(60))
    own = {i: " ".join(f"own{i}x{j}" for j in range(40)) for i in range(4)}
    page = "<{0}><p>{1}</p><article>Read this next {2}</article><p>{3}</p></{0}>"
    rows = [(i, f"http://one/{i}", page.format(element, own[i], i, common)) for i in own]
    rows.append((9, "http://one/9", f"<{element}><article>A short article of nine words stands here alone</article>{common}</{element}>"))
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{own[i]} Read this next {i}" for i in own} | {9: "A short article of nine words stands here alone"}


def test_copied_articles_stay(spark):
    rows = [(i, f"http://one/{i}", ARTICLE) for i in range(5)] + [(i, f"http://one/{i}", f"<p>{'same words ' * 20}</p>") for i in range(5, 8)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"Title & more One bold line a < b End", ("same words " * 20).strip()}


def test_very_long_pages_parse_in_time():
    assert len(blocks("<p>x" * 200_000)) == 200_000
    assert blocks("<a '" * 50_000) == []


def test_shared_words_inside_an_own_paragraph_stay(spark):
    rows = [(i, f"http://one/{i}", f"<p>The {c} story begins here with words of its own number {i}</p>") for i, c in enumerate(["red", "blue", "old"])]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "The red story begins here with words of its own number 0"


def test_pages_with_one_id_are_told_apart(spark):
    common, own = " ".join(f"shared{i}" for i in range(31)), " ".join(f"own{i}" for i in range(40))
    rows = [(1, "http://one/1", f"<div>{common}</div><p>first page</p>"), (1, "http://one/2", f"<p>{own}</p>"), (2, "http://one/3", f"<div>{common}</div><p>third page</p>")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "first page"), (1, own), (2, "third page")]


def test_articles_that_other_pages_repeat_go_beside_an_own_one(spark):
    cards = "".join(f"<article><h3>Card {c}</h3><p>Ten words lead from here to story {c} of ours</p></article>" for c in "xy")
    own = {i: " ".join(f"own{i}x{j}" for j in range(40)) for i in range(3)}
    line = "<p>This line stands in the article of every page here</p>"
    rows = [(i, f"http://one/{i}", f"<article><p>{own[i]}</p>{line}</article>{cards}") for i in own]
    copied = " ".join(f"copied{j}" for j in range(60))
    rows += [(i, f"http://one/{i}", f"<article>{copied}</article><article>Only page {i} has this short card</article>") for i in (7, 8)]
    rows.append((9, "http://two/9", rows[0][2]))
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert all(found[i] == f"{own[i]} This line stands in the article of every page here" for i in own)
    assert all(found[i] == f"{copied} Only page {i} has this short card" for i in (7, 8))
    assert found[9].endswith("Card y Ten words lead from here to story y of ours")


def test_a_page_stored_twice_does_not_repeat_itself(spark):
    common = " ".join(f"shared{i}" for i in range(20))
    rows = [(i, f"http://one/{i}", f"<div>{common}</div><p>Page {i} has these nine words of its own</p>") for i in (1, 1, 2)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)).collect()
    assert sorted(r.text for r in found) == [f"Page {i} has these nine words of its own" for i in (1, 1, 2)]
