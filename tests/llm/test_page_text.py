"""Main text of invented pages, and the cut against all labellings."""

import itertools
import random

import pytest

from bibliotheca.llm import jobs
from bibliotheca.llm.page_text import page_blocks, extract_main_text, fit_classifier, main_text, minimum_cut
from tests.helpers import data_dir

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no";</script></head>
<body class="with-sidebar"><header><h2>Site name</h2></header><nav><ul><li><a href="/a">One<li><a href='/b'>Two</a></ul></nav>
<div class="cookie-notice">We use cookies, which you accept.</div>
<main><article><h1>A &amp; B</h1><p>First <b>bold</b>&nbsp;words,<br>and   more.<p>Second, with a <a href="x">link</a>.
<div class="ad">Buy this, it is good.</div><!-- <p>gone --><blockquote>A quoted line.</blockquote>
<p hidden>Not shown.</p></article><section id="comments"><article><p>I liked it, said a reader.</p></article></section></main>
<form>Your name <input name=a></form><aside>Read this too.</aside><footer>&copy; 2024</footer><style>p{}</style></body></html>"""


def test_page_with_marked_elements():
    assert main_text(PAGE, [0.0] * 6) == "A & B\n\nFirst bold words, and more.\n\nSecond, with a link.\n\nA quoted line."


@pytest.mark.parametrize("around", ['div class="with-sidebar"', 'div class="page has-sidebar"', 'div class="comments-open"', "form action=x",
                                    'div class="related-work"', 'section id="search"'])
def test_what_stands_around_an_article_does_not_hide_it(around):
    page = f"<{around}><article><p>The text.</p></article></{around.split()[0]}><form><p>Your name</p></form>"
    assert main_text(page, [0.0] * 6) == "The text."


def test_names_of_articles_count_where_the_page_has_other_text():
    article = '<article class="related-work"><p>The text.</p></article>'
    comments = '<section id="comments"><article><p>I liked it very much, said a reader.</p></article></section>'
    assert main_text(article + comments, [0.0] * 6) == "The text."
    assert main_text(f"{article}<main><p>Another text.</p></main>", [0.0] * 6) == "Another text."
    assert main_text(f"<div><p>A long text without a purpose.</p></div>{article}", [1.0] + [0.0] * 5) == "A long text without a purpose."


def test_cut_decides_against_the_classifier():
    """Weights made up for the test: a block counts as content from about 7 words on."""
    long, short = "<p>one two three four five six seven eight nine ten eleven twelve</p>", "<p>one two three four five six</p>"
    weights = [-2.1, 1.0, 0.0, 0.0, 0.0, 0.0]
    assert main_text(short, weights) == ""
    assert main_text(long + short + long, weights).count("\n\n") == 2
    assert main_text(f"<div><div>{long}</div></div><ul><li><div>{short}</div></li></ul>", weights).count("\n\n") == 0


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randrange(1, 8)
        gains = [draw.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, draw.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if draw.random() < .5]
        cost = lambda kept: (sum(abs(g) for g, k in zip(gains, kept) if (g > 0) != k)
                             + sum(w for a, b, w in ties if kept[a] != kept[b]))
        assert cost(minimum_cut(gains, ties)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=n))))


def test_trained_on_marked_pages_reads_unmarked_ones(spark):
    weights = fit_classifier(spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet"))
    page = "<div><div><a href=a>Home</a></div><div><a href=b>News</a></div></div><div>" + "".join(
        f"<p>This is sentence {i} of the text, and it goes on, with commas, until it ends here.</p>" for i in range(3)) + "</div>"
    assert main_text(page, weights).count("\n\n") == 2 and "Home" not in main_text(page, weights)


def test_every_page_of_the_corpus(spark):
    out = {r.page_id: r for r in jobs.page_text_report(spark, data_dir("sf0.01")).collect()}
    for page in spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").collect():
        assert out[page.page_id].text and "©" not in out[page.page_id].text and "track(" not in out[page.page_id].text


def test_odd_pages(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "plain words"), (4, "<p"), (5, "<div>" * 3000 + "deep"), (6, "<script>never closed")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "1 as text")
    out = extract_main_text(pages, fit_classifier(pages.limit(0))).collect()
    assert len(out) == len(rows) and all(r.text == "" == (r.text or "") and r.n_chars == 0 for r in out if r.page_id in (1, 2, 6))


def test_skipped_elements_without_an_end_hide_nothing_else():
    shown = lambda page: " ".join(b.text for b in page_blocks(page))
    for tag in ("<svg class='icon'/>", "<math/>", "<button>", "<select>", "<object>", "<canvas>", "<svg>"):
        name = tag.strip("<>/").split()[0]
        assert shown(f"<p>one</p>{tag}<p>two</p>") == "one two"
        assert shown(f"<p>one</p>{tag}<p>two</p><{name}>hidden</{name}><p>three</p>") == "one two three"
    assert shown("<p>one</p><svg><svg>a</svg>b</svg><p>two</p>") == "one two"
