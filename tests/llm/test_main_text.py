"""Tests for main-text extraction on layouts with and without semantic markup. All pages are synthetic."""

import html
import random
import re

import pytest

from obslake.llm.main_text import extract_main_text, main_text
from obslake.llm.queries import page_texts
from tests.compare import to_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.rows import make_df

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 90)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30)) + "</ul>"
)
ARTICLE_HTML = f"<p>{FIRST}</p><h2>Next</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End."
ARTICLE_TEXT = f"Title\n{FIRST}\nNext\none\ntwo\n{SECOND}\nEnd."

LAYOUTS = {
    "nothing but the ratios to go by": (
        f'<div class="w"><div class="a">Daily News{MENU_HTML}</div><div class="b"><h1>Title</h1><div class="c">{ARTICLE_HTML}</div>'
        f'</div><div class="d"><p>Buy now, pay later.</p>{MENU_HTML}</div><div class="e">All rights reserved.</div></div>'
    ),
    "a table": f"<table><tr><td id=l>{MENU_HTML}<td id=m><h1>Title</h1>{ARTICLE_HTML}<td id=r>Weather: fine.</table>Contact us",
    "long furniture around and inside the article": (
        f'<body class="sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div>'
        f'<div class="has-sidebar"><article><header><h1><a href="/">Title</a></h1></header>{ARTICLE_HTML}'
        f'<div class="ad-slot"><p>{OTHER}</div><div>{MENU_HTML}</div><form><p>{OTHER}<button>Send</button></form>'
        f'<p style="display: none">{OTHER}</p><section id="comments">{f"<article><p>{OTHER}</article>" * 9}</section>'
        f"</article><aside><p>{OTHER}</aside></div><div>{OTHER}</div><footer>{OTHER}</footer>"
    ),
    "a page inside a form": f"<form><nav>{MENU_HTML}</nav><main><h1>Title</h1>{ARTICLE_HTML}</main></form>",
    "a page inside a form, without main": f"<form><div>{MENU_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div>Sign in.</form>",
    "a sidebar on the path of the paragraphs": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div><p>{OTHER}</div>",
    "unlabelled comments longer than the article": (
        f'<div class="a"><div class="b"><div class="c"><h1>Title</h1></div><div class="d">{ARTICLE_HTML}</div></div>'
        f'<div class="e">{f"<div><b>A reader</b><p>{OTHER}</div>" * 2}</div></div>'
    ),
    "comments beside the article in main": (
        f"<main><article><h1>Title</h1>{ARTICLE_HTML}</article><section>{f'<article><p>{OTHER}</article>' * 9}</section>"
    ),
    "comments as articles inside the article": f"<article><h1>Title</h1>{ARTICLE_HTML}{f'<article>{OTHER}</article>' * 3}",
    "a wrapper named after its sidebar": (
        f'<div class="sidebar-right"><div class="post comments-open"><h1>Title</h1>{ARTICLE_HTML}</div>'
        f'<div class="sidebar"><p>{OTHER}</div></div>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p></p><P>d<BR>e", "a b c\nd\ne"),
        ("<p>un<b>break</i>able <a href='x>y'>link</a>", "unbreakable link"),
        ("1 < 2 &amp;lt; &#233;&#x1F600;&copy", "1 < 2 &lt; é😀©"),
        (
            '<title>t</title><script>"</p><p>x"</script ><style>p{}</style><!-- <p>c --><p>kept<script>cut',
            "kept",
        ),
        (
            '<p>a <span class="ad">b <span>c</span> d</span> e<svg><text>f</text></svg><svg/> g',
            "a e g",
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        (f"<nav>Home</nav>{MENU_HTML}<footer>Bye.</footer>", ""),
        ('<div class="x">Same.</div><div class="y">Same.</div>', "Same.\nSame."),
        (
            f"<section><h1>A</h1><p>{FIRST}</section><section><h2>B</h2><p>{SECOND}",
            f"A\n{FIRST}\nB\n{SECOND}",
        ),
        (
            f"<div><h1>A</h1><p>{FIRST}</div><div><h1>B</h1><p>{SECOND}</div>",
            f"A\n{FIRST}\nB\n{SECOND}",
        ),
    ],
    ids=range(10),
)
def test_handles_blocks_entities_and_hidden_elements(markup, text):
    assert main_text(markup) == text


def test_parses_deeply_nested_and_malformed_html_in_subquadratic_time():
    assert main_text("<div>" * 50_000 + FIRST + "</span>" * 50_000) == FIRST
    for unclosed_tag in ("<!--", "<a b='", "<a ", "<![", "<script>"):
        assert main_text(unclosed_tag * 100_000) == ""
    rng = random.Random(11)
    tokens = re.findall(
        r"<[^>]*>|\w+|.",
        LAYOUTS["long furniture around and inside the article"] + "<>&'\"=/",
    )
    for _ in range(500):
        lines = main_text("".join(rng.choices(tokens, k=200))).split("\n")
        assert all(line == " ".join(line.split()) for line in lines)


def test_extracts_text_from_edge_case_rows(spark):
    long_text = generate_text(4, 200_000)
    rows = [
        (None, None, "😀 plain"),
        (1, "u", None),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", f"<p>{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )
    expected = [
        (None, None, "😀 plain", 7),
        (1, "u", "", 0),
        *[(2, "u", "", 0)] * 2,
        (3, "u", long_text, len(long_text)),
    ]
    assert to_sorted_rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_data):
    def extract_article(page_html):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        texts = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
        return "\n".join(" ".join(text.split()) for text in texts if text.strip())

    pages = spark.read.parquet(f"{medium_data}/pages.parquet").collect()
    expected = sorted((row.page_id, extract_article(row.html)) for row in pages)
    assert (
        to_sorted_rows(page_texts(spark, medium_data).select("page_id", "text"))
        == expected
    )
