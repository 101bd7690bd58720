"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import html
import re

import pytest

from gatekit.llm.html_outline import Outline
from gatekit.llm.html_text import extract_text, main_text, site_templates
from gatekit.llm.queries import page_main_text
from tests.llm.support import documents, random_text
from tests.support import read_dataset_rows, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
NOTICE = "Our shop is closed on Sundays"


def make_non_semantic_page(*paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div><div>Home</div><div>About us</div></div><div>{body}</div><div>{NOTICE}</div>"


def extract_page_texts(spark, pages, templates=None):
    pages_df = documents(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        text
        for _, text in collect_tuples(
            extract_text(pages_df, templates), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F600;\n\t<b>bo</b>ld <p>next<br>line",
            "a &lt; b é😀 bold\nnext\nline",
        ),
        (
            "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->x",
            "x",
        ),
        ("<p title='a>b'>x<img alt=\"c>d\">y</p></div></b>z<a href='", "xy\nz"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<header>h</header><nav>n</nav><p>x</p><aside>s</aside><footer>f", "x"),
        (
            "<div class='cookie-notice'>c</div><p>x<form>Name <input></form><div id=comments>r",
            "x",
        ),
        (
            "<p>x<span class=ad>a<span>b</span>c</span> y<p hidden>h<p style='display: none'>i",
            "x y",
        ),
        (
            "<p>other<article><header><h1>T</h1><p>by</header><p>x<div class=ad>a</div>y</article>",
            "T\nx\ny",
        ),
        (
            "<article><h1>T</h1>x<section class=comments><article>long reply</article></section>",
            "T\nx",
        ),
        (
            "<body class=menu><form><div class=sidebar-layout><main>x</main></div></form>",
            "x",
        ),
        (
            "<div class='has-sidebar tag-cookies'>x</div><p><a href=/>Home</a> | <a href=/>Top</a>",
            "x",
        ),
        (
            "<article><p><a href=/>only a link</a><p>same<p>same</article>",
            "only a link\nsame\nsame",
        ),
        (
            "<div><h1>T</h1><p>a long enough article</div><div>aside</div>",
            "T\na long enough article",
        ),
        (
            "<div id=cookieBanner>c</div><p>other<div itemprop=articleBody>text</div>",
            "text",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert main_text(Outline(page)) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", "</p>", "<span class=ad>", "<p a='"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert main_text(Outline("x" + piece * 100_000)) == "x"


def test_boilerplate_removal_is_scoped_to_host(spark):
    urls = [
        "https://shop.example/a",
        "http://SHOP.example:80/b c",
        "//user@shop.example?x",
    ] * 2
    pages = [
        (url, make_non_semantic_page(random_text(n, 9))) for n, url in enumerate(urls)
    ]
    pages += [
        (url, make_non_semantic_page("Elsewhere"))
        for url in ("https://other.example/", None, "no host")
    ]
    other_host_text = f"Home\nAbout us\nElsewhere\n{NOTICE}"
    assert (
        extract_page_texts(spark, pages)
        == [random_text(n, 9) for n in range(6)] + [other_host_text] * 3
    )


def test_duplicate_pages_and_quotations_are_not_boilerplate(spark):
    def make_article(n):
        quote = "<p>A much quoted line" * (n % 2)
        return f"<article><p>{random_text(n, 9)}{quote}<div>Thanks for reading</div></article>"

    seeds = [*range(10), *[0] * 90]
    texts = extract_page_texts(
        spark, [("https://blog.example/", make_article(n)) for n in seeds]
    )
    assert texts == [
        random_text(n, 9) + "\nA much quoted line" * (n % 2) for n in seeds
    ]


def test_templates_are_reusable_across_crawls(spark):
    crawl = [
        (n, "https://shop.example/", make_non_semantic_page(random_text(n, 9)))
        for n in range(3)
    ]
    templates = site_templates(documents(spark, crawl, PAGE_SCHEMA))
    assert extract_page_texts(
        spark, [("https://shop.example/new", make_non_semantic_page("New"))], templates
    ) == ["New"]


def test_preserves_edge_case_rows(spark):
    long_text = random_text(1, 300_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "http://a.example", f"<p>{long_text}")] * 2,
    ]
    assert collect_tuples(extract_text(documents(spark, rows, PAGE_SCHEMA))) == [
        (None, None, ""),
        (1, "", ""),
        *[(2, "http://a.example", long_text)] * 2,
    ]
    assert extract_text(documents(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_article_text_from_dataset_pages(spark, datasets):
    def extract_article_text(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = read_dataset_rows(datasets["sf0.1"], "pages")
    texts = {page["page_id"]: extract_article_text(page["html"]) for page in pages}
    actual = collect_tuples(
        page_main_text(spark, datasets["sf0.1"]), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in texts.items()
    )
