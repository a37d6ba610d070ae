"""Vector links against all pairs, and page text on small made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerloom.llm import embedding_dedup, page_text


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[i % 12] + rng.normal(scale=0.12, size=16) for i in range(400)]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(500, vectors[0].tolist(), 0), (501, vectors[0].tolist(), None), (502, None, 0), (503, [0.0] * 16, 0)]
    rows += [(504, [None] * 16, 0), (505, [float("nan")] * 16, 0), (506, [1.0], 0), (507, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i <= 500]
    near = {i: [j for j, w, m in usable if j != i and k == m and v @ w >= 0.98] for i, v, k in usable}
    low = {i: i for i, _, _ in rows}
    for _ in range(20):
        low |= {i: min([low[i], *(low[j] for j in linked)]) for i, linked in near.items()}
    assert found == {i: (len(near.get(i, [])), low[i]) for i, _, _ in rows}
    assert sum(map(len, near.values())) > 100


ARTICLE = (
    '<html><head><title>T</title></head><body><nav>Menu</nav><div class="cookie-notice">We use cookies</div>'
    "<article><h1>Head&amp;line</h1><p>One\n  <b>two</b> &eacute;<script>x('</p>')</script></p><form>Send</form>"
    '<aside>Side</aside><p>Last<div id="comments"><p>Nice!</p></div></article><footer>Foot</footer></body></html>'
)


def plain(*lines):
    return "<body>" + "".join(f"<div>{line}</div>" for line in lines) + "</body>"


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ('<div class="content no-sidebar"><p>One</p><p>Two</p></div><div class="sidebar">Side</div>', ["One", "Two"]),
        ('<p class="notice">Old<h2>Head</h2><p>Text of the story</p>', ["Head", "Text of the story"]),
        ('<ul><li>One<li class="share">Tell<li>Two<ul><li>In</ul><li>Three</ul>', ["One", "Two", "In", "Three"]),
        ('<div class="widget"><p>All of the text</p></div><p>Rest</p>', ["All of the text", "Rest"]),
        ('<p>Short</p><div class="post-comments"><p>A very long comment</p></div>', ["Short"]),
        ('<div class="ad">Buy</div><div id="main-menu">Go</div><p>A longer story</p>', ["A longer story"]),
        ('<div class="page-header"><main><p>Story</p></main></div>', ["Story"]),
        ('<table><tr><td>a<td class="ad">b<td>c<tr><td>d</table>', ["a", "c", "d"]),
        ('<div>One <b>two<div>three</b> four</div> five</div> six', ["One two", "three four", "five", "six"]),
        ('<p>One<script>x("</p>")</script> more</p>', ["One", "more"]),
    ],
)
def test_names_and_missing_end_tags_hide_no_article_text(html, lines):
    assert page_text.text_blocks(html)[0] == lines


def test_pages_with_only_a_teaser_are_compared(spark):
    teaser = "<aside><article>Read this</article></aside>"
    pages = [(i, f"http://a.example/{i}", teaser + plain("Site name", story)) for i, story in enumerate(["One", "Two"])]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "One", 1: "Two"}


def test_marked_articles_are_compared_with_the_near_page(spark):
    # Made-up pages: a standing recommendation beside two stories, and one article on two pages.
    def page(story):
        return f"<body><article><h2>Our app</h2><p>Get it</p></article><article><h1>News</h1><p>{story}</p></article></body>"

    pages = [(i, f"http://a.example/{i}", page(story)) for i, story in enumerate(["One", "Two"])]
    pages += [(i, f"http://b.example/{i}", f"<p>{i}</p><article><p>Copied</p></article>") for i in (3, 4)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "News\nOne", 1: "News\nTwo", 3: "Copied", 4: "Copied"}


def test_article_text_without_the_rest(spark):
    pages = [
        (1, "http://a.example/1", ARTICLE),
        (2, "http://b.example/x/1", plain("Site name", "First story", "Contact us")),
        (3, "http://b.example/x/2", plain("Site name", "Second story", "More of it", "Contact us")),
        (4, "http://c.example/", plain("Alone")),
        (5, None, None),
        (6, "http://d.example/", ""),
    ]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "Head&line\nOne two é\nLast", 2: "First story", 3: "Second story\nMore of it", 4: "Alone", 5: "", 6: "",
    }
    assert all(r.n_chars == len(r.text) for r in found)
