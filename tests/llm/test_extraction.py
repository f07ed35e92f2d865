"""Test main-text extraction on synthetic pages and the sample data."""

import html
import random
import re
import time

import pytest

from ackline.llm import jobs
from ackline.llm.extraction import extract_main_text, extract_page_text
from ackline.llm.markup import ParsedPage
from ackline.session import using_settings
from tests.llm.corpora import (
    assert_same_rows,
    generate_text,
    read_sample_rows,
    table,
    collect_tuples,
)

SCHEMA = "page_id long, url string, html string"
UNLABELLED_HTML_TEMPLATE = "<div class=x1><div>Welcome to {0}</div><p>Offers</div><div>{1}</div><div>© {0}</div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain  text", "plain text"),
        ("<p>a &amp; b&#33; &lt;i&gt;<p>c<b>d</b>\n e<br>f", "a & b! <i>\n\ncd e f"),
        (
            "<title>t</title><script>var p='</p>x';</script><style>p{}</style><!-- <p>c -->y",
            "y",
        ),
        ("<p>1 < 2 <a href='a>b' title=\"c>d\">x</a> and so on", "1 < 2 x and so on"),
        ("<p>cut off</p", "cut off"),
        ("<p>cut off<", "cut off"),
        ("<P>up<SCRIPT>x</SCRIPT></P></div></b>stray", "up\n\nstray"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>s</aside><footer>f</footer>",
            "x",
        ),
        (
            "<div id=cookie-notice>c</div><p>x<span class=ad>a</span>y<form><p>f</form>",
            "xy",
        ),
        ("<p hidden>h<p style='display: none'>n<p>x<svg/>y<button>b</button>", "xy"),
        ("<div><a href=/>Home</a> <a href=/a>About</a></div><p>x", "x"),
        (
            "<p>out<article><header><h1>t</h1></header>x<div class=comments>c</article>",
            "t\n\nx",
        ),
        (
            "<main><h2 id=related-work>h</h2><pre>x <span class=comment># y</span>",
            "h\n\nx # y",
        ),
        ("<main><p>x</main><div id=comments><article>c</article></div>", "x"),
        (
            "<form><div class=has-sidebar><article><h1>t</h1></article></div></form>",
            "t",
        ),
        (
            "<div class=cookieBanner>c</div><div ID=userComments>u</div><p class=hasSidebar>x",
            "x",
        ),
        (
            "<article class='post tag-cookies category-social'><h2>t</h2>x</article>",
            "t\n\nx",
        ),
        (
            "<article><p id=7ad3>x<p class=css-ad4f>y<div class=ad2>a</div></article>",
            "x\n\ny",
        ),
        ("<style-guide>x</style-guide><script>'</scripts>'</script>", "x"),
    ],
)
def test_extracts_single_page_text_from_markup(page, text):
    assert extract_page_text(ParsedPage(page)) == (text, 0)


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b></i>", "<a b='", "<!--", "<script>", "<p a=b ", "<"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(ParsedPage(unit * 50_000))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_unlabelled_boilerplate_only_when_repeated_within_host(
    spark, broadcast_limit
):
    rng = random.Random(4)
    bodies = [generate_text(rng, 30) for _ in range(13)]
    urls = [f"https://u@Busy.example:80/{i}" for i in range(11)] + [
        "http://quiet.example/",
        None,
    ]
    rows = [
        (i, url, UNLABELLED_HTML_TEMPLATE.format("us", bodies[i]))
        for i, url in enumerate(urls)
    ]
    with using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = collect_tuples(
            extract_main_text(table(spark, rows, SCHEMA)).drop("url")
        )
    with_boilerplate = [
        (i, f"Welcome to us\n\nOffers\n\n{bodies[i]}\n\n© us", 0) for i in (11, 12)
    ]
    assert_same_rows(actual, [(i, bodies[i], 3) for i in range(11)] + with_boilerplate)


def test_preserves_duplicate_pages_and_article_paragraphs(spark):
    article_template = (
        "<article><p>{}</p><p>Thanks for reading.</p><div>Print this</div></article>"
    )
    rows = [
        (i, "http://a.example/", article_template.format(f"story {i}"))
        for i in range(5)
    ]
    rows += [(9, "http://b.example/", "<div>copied</div>")] * 5
    actual = collect_tuples(
        extract_main_text(table(spark, rows, SCHEMA)), "page_id", "text"
    )
    expected_articles = [(i, f"story {i}\n\nThanks for reading.") for i in range(5)]
    assert_same_rows(actual, expected_articles + [(9, "copied")] * 5)


def test_handles_edge_case_rows(spark):
    rows = [(1, "http://a/", None), (None, None, "<p>x"), (2, "?", "")]
    rows += [(3, "", "<p>y</p>" * 50_000)]
    actual = collect_tuples(
        extract_main_text(table(spark, rows, SCHEMA)), "page_id", "text"
    )
    assert_same_rows(
        actual, [(1, ""), (None, "x"), (2, ""), (3, "\n\n".join("y" * 50_000))]
    )
    assert extract_main_text(table(spark, [], SCHEMA)).count() == 0


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    def extract_article(page):
        body = page.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            re.sub("<[^>]*>?", "", block) for block in re.split("</?(?:p|h1)>", body)
        ]
        return "\n\n".join(
            filter(None, [" ".join(html.unescape(b).split()) for b in blocks])
        )

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    actual = collect_tuples(jobs.page_texts(spark, sample_dir))
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert any(row[4] for row in actual)
