"""Tests for article extraction and boilerplate removal. All pages are synthetic, and some are malformed."""

from __future__ import annotations

import html
import re
import time

import pytest

from tests.llm.support import random_text, read_arrow_table, with_conflicting_columns
from tests.support import collect_as_dict, collect_sorted_rows
from tillwise.llm.html_extraction import extract_main_text, get_article_text
from tillwise.llm.html_outline import Outline
from tillwise.llm.queries import main_texts

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        (
            "<P>a<B>b</B>\n c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;&nbsp;f",
            "ab c d <e> &amp; 😀 f",
        ),
        (
            "<title>no</title><script>x='</p>no'</script><style>p{}</style><!-- <p>no -->yes",
            "yes",
        ),
        ('<p title="a > b">yes</p></div></span><p>too<!-- never closed', "yes too"),
        (
            "<header>no</header><nav>no</nav><p>yes</p><aside>no</aside><form><p>no</form><footer>no",
            "yes",
        ),
        (
            '<div class="cookie-bar">no</div><div id="userComments"><p>no</div><div class="has-sidebar">yes</div>',
            "yes",
        ),
        (
            '<p>a <span class="ad"><span>no</span> no</span>b<i hidden>no</i></p><h2 id="ad-hoc">c</h2>',
            "a b c",
        ),
        (
            "<div><a href=/a>Home</a> | <a href=/b>Contact</a></div><p>see <a href=/c>this page</a></p>",
            "see this page",
        ),
        (
            '<section id="cookie-recipes">yes</section><section id="comments"><article>no, longer</article>',
            "yes",
        ),
        (
            '<form>no<div class="content-sidebar-wrap"><main>yes</main>no</div></form>',
            "yes",
        ),
        (
            "<p>no</p><main><article><header><h1>Title</h1></header><p>the body</article>no</main>",
            "Title the body",
        ),
        (
            "<article>teaser</article><article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>",
            "one two a b",
        ),
    ],
)
def test_extracts_article_text_from_single_page(markup, text):
    assert get_article_text(Outline(markup), {}) == text


def test_decodes_very_long_numeric_character_references():
    assert (
        get_article_text(Outline(f"&#{'0' * 5_000}65;&#{'9' * 5_000};"), {})
        == "A\ufffd"
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<", "<a b='", "</b>", "<!--", "<p a=", "<script "]
)
def test_parses_long_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    get_article_text(Outline(unit * 30_000), {})
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("large", [False, True])
def test_removes_boilerplate_only_from_host_that_repeats_it(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")

    def render_page(body: str) -> str:
        footer = "<div><p>Buy our book</div><p>Thanks for reading"
        return (
            f'<div class="x1">Welcome to our site</div><div><p>{body}</p>{footer}</div>'
        )

    bodies = [
        random_text(i, 30) + "</p><p>A shared line" * (i % 3 > 0) for i in range(90)
    ]
    rows = [
        (i, f"https://Big.example/{i}", render_page(body))
        for i, body in enumerate(bodies)
    ]
    duplicates = [
        (100 + i, f"https://copies.example/{i}", render_page("Copied"))
        for i in range(9)
    ]
    edge_cases = [
        (200, "https://other.example/", render_page("Own")),
        (201, None, render_page("Own")),
        (202, rows[0][1], None),
        rows[0],
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows + duplicates + edge_cases, PAGE_SCHEMA),
        "host",
        "template",
        "text",
    )

    extracted_df = extract_main_text(pages)
    text_with_boilerplate = "Welcome to our site {} Buy our book Thanks for reading"
    assert collect_as_dict(extracted_df, "page_id", "text") == (
        {page_id: body.replace("</p><p>", " ") for page_id, body in enumerate(bodies)}
        | {
            page_id: text_with_boilerplate.format("Copied")
            for page_id, _, _ in duplicates
        }
        | {
            200: text_with_boilerplate.format("Own"),
            201: text_with_boilerplate.format("Own"),
            202: "",
        }
    )
    assert collect_sorted_rows(extracted_df.groupBy("host", "template").count()) == [
        ("mine", "mine", 103)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_main_texts_query_returns_article_for_each_page(spark, small):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert collect_sorted_rows(main_texts(spark, small)) == sorted(
        map(build_expected_row, read_arrow_table(small, "pages").to_pylist())
    )
