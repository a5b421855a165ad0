"""Main text of pages with layouts, tags and markup that the trees did not learn from."""

from __future__ import annotations

import random
import time

import pytest

from voltline.llm import html_text


@pytest.fixture(scope="module")
def trees(spark):
    return html_text.fit_trees(spark, pages=300)


def test_main_text_of_unseen_layouts(trees):
    rng, kept, wanted, right = random.Random(99), 0, 0, 0
    for _ in range(150):
        page = html_text.made_up_page(rng)
        main = {x.text.replace(html_text.MAIN, "") for x in html_text.parse(page) if html_text.MAIN in x.text}
        nodes = html_text.parse(page.replace(html_text.MAIN, ""))
        chosen = html_text.choose(nodes, trees.probability(html_text.node_features(nodes)))
        kept += sum(len(nodes[i].text) for i in chosen)
        right += sum(len(nodes[i].text) for i in chosen if nodes[i].text in main)
        wanted += sum(map(len, main))
    assert right / kept > 0.95 and right / wanted > 0.95


def test_text_is_decoded_and_joined(spark, trees):
    page = (
        '<body><nav><a href="/a">Home</a> <a href="/b">News</a></nav><article><h1>A &amp; B</h1><p>First\n  line of the text goes here, with a '
        "<a href=x>link</a> and more words.<p>Second <b>line</b> of it, also with enough words to read.</article>"
        '<script>var x = "</p>";</script><footer>&copy; someone</footer>'
    )
    rows = [(1, page, "c"), (2, None, "c"), (3, "", "c"), (4, "<<<", "c")]
    found = html_text.extract_text(spark, spark.createDataFrame(rows, "page_id int, html string, main_text string"), trees)
    texts = {r["row"]["page_id"]: r["main_text"] for r in found.collect()}
    assert texts[1] == (
        "A & B First line of the text goes here, with a link and more words. Second line of it, also with enough words to read."
    )
    assert texts[2] == texts[3] == ""


def test_nothing_is_kept_below_a_cut_node():
    nodes = html_text.parse("<div><p>a</p><p>b</p></div><p>c</p>")
    labels = {"#root": 0.9, "div": 0.01, "p": 0.6, "#text": 0.6}
    chosen = html_text.choose(nodes, html_text.np.array([labels[x.tag] for x in nodes]))
    assert [nodes[i].text for i in chosen] == ["c"]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<head><title>t</title><body><p>Main text.", "Main text."),
        ("<head><title>t<body><p>Main text.", "Main text."),
        ("<p>One</p><svg viewBox='0 0 1 1' /><p>Two</p><svg><title>x</title></svg>", "One Two"),
        ("<button><p>Main text.</p><button>OK</button>", "Main text."),
        ("<p class='a' \">One</p><p title=\"a>b\">Two</p><a href=\"x>Three</a>", "One Two Three"),
        ("<ul><li>One<div><p>Two<li>Three</div><li>Four</ul></b></ul>Five", "One Two Three Four Five"),
        ("<p>One</p><svg><svg><text>x</text></svg>y</svg><p>Two<script>var a = '<p>'", "One Two"),
    ],
)
def test_open_elements_do_not_swallow_the_page(page, expected):
    assert " ".join(n.text for n in html_text.parse(page) if n.text) == expected


@pytest.mark.parametrize("piece", ["<a ", "<!", "<script ", "<title>", "<a b=", "<x><p></y>", "<p><td><x></li>", "<svg>", "<div>", "</div>", "<a b='"])
def test_long_broken_markup_takes_linear_time(piece):
    started = time.process_time()
    html_text.parse("<p>text</p>" + piece * 30_000)
    assert time.process_time() - started < 5


def test_lists_of_links_in_an_article_are_main_text(spark, trees):
    # A made-up article that names its sources.
    text = "The bridge was closed for repairs in spring, and it opened again after the summer. Many people came to see it."
    page = (
        '<body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
        f'<article><h1>The bridge</h1><p>{text}</p><ul><li><a href="/1">Report of the city</a></li><li><a href="/2">Plans for the bridge</a></li></ul><p>{text}</p></article>'
        "<footer>Contact us</footer></body>"
    )
    pages = spark.createDataFrame([(1, page)], "page_id int, html string")
    found = html_text.extract_text(spark, pages, trees).first()["main_text"]
    assert found == f"The bridge {text} Report of the city Plans for the bridge {text}"
    assert html_text.extract_text(spark, pages.limit(0), trees).count() == 0
