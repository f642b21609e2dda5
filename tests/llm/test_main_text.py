"""Tests for article text extraction across HTML layouts. All pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_partitioned_df
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.main_text import extract_article_text, with_main_text
from wattlake.llm.queries import page_articles

FIRST_PARAGRAPH = "The river rose in the night, slowly at first, and by morning it had reached the lowest steps of the old mill."
SECOND_PARAGRAPH = "Nobody was hurt, the miller said, although the cellar, the shed and two of the boats are lost for good."
THIRD_PARAGRAPH = "The council, which met at noon, has promised a higher wall, new pumps and a proper warning system."
UNRELATED_PARAGRAPH = "This has nothing to do with it, really, but it is long, wordy, and full of commas, as such things are."
LINKS = "".join(
    f'<li><a href="/{number}">Another story, number {number}</a>' for number in range(6)
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
PATHOLOGICAL_FRAGMENTS = [
    "<div>a",
    "<b>a</p>",
    "<a href='",
    "<!--",
    "<script ",
    "</i>",
    "<p><b>a",
    "&#1",
    "1",
    "<",
]
TAG_SOUP_FRAGMENTS = "<p> </p> <b> </b> <li> <td> </div> <div> <svg> </svg> <main> <h1> <header> <br/> <a < > a &".split()
LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}</article>"
    f'<section id="comments">{f"<article><p>{UNRELATED_PARAGRAPH}</article>" * 9}</section></main><aside><p>{UNRELATED_PARAGRAPH}</aside>'
    f"<footer><p>{UNRELATED_PARAGRAPH}</footer>",
    "named": f'<body class="sidebar"><div class="page has-sidebar"><div id="header">Gazette</div>'
    f'<div class="cookieNotice"><p>{UNRELATED_PARAGRAPH}</div>'
    f'<div class="post tag-social">{BODY}<div class="ad-slot">{UNRELATED_PARAGRAPH}</div></div>'
    f'<div id="sidebar"><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}</div><div class="comment-list">{f"<p>{UNRELATED_PARAGRAPH}" * 9}</div></div>',
    "nameless": f'<div><ul>{LINKS}</ul></div><div class="x1">{BODY}<ul>{LINKS}</ul></div>'
    '<div class="x2"><p>Imprint</div>',
    "nameless comments": f'<div id="content"><div class="x1">{BODY}</div>'
    f'<div class="x2">{f"<div><b>A reader</b><p>{UNRELATED_PARAGRAPH}</div>" * 4}</div></div>',
    "own header": f"<body><header><h1>Gazette</h1></header><div><header><h1>Flood</h1></header>"
    f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</div>",
    "table": f"<table><tr><td colspan=2>Gazette<tr><td><ul>{LINKS}</ul>"
    f"<td>Flood<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>{THIRD_PARAGRAPH}</table>",
    "siblings": f'<div><h1>Flood</h1><div class="t"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>'
    f'<div class="u"><a href="/">{UNRELATED_PARAGRAPH}</a></div><div class="t"><p>{THIRD_PARAGRAPH}</div></div>',
    "sections": f"<article><header><h1>Flood</h1></header><section><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></section>"
    f"<aside>{UNRELATED_PARAGRAPH}</aside><section><p>{THIRD_PARAGRAPH}</section><footer>{UNRELATED_PARAGRAPH}</footer></article>",
    "wrapped": f'<form action="/"><div class="layout-sidebar"><div>{BODY}</div></div></form><form><p>{UNRELATED_PARAGRAPH}</form>',
    "hidden": f'<title>a<b</title><script>x = "<p>{UNRELATED_PARAGRAPH}"</script><!-- <p>{UNRELATED_PARAGRAPH} --><div>{BODY}<p hidden>{UNRELATED_PARAGRAPH}'
    f'<p style="display: none">{UNRELATED_PARAGRAPH}<p><button>Print</button><svg><text>Logo</text></svg><style>p{{}}</style></div>',
    "embedded": f"<noscript><p>Turn on scripts</noscript><a href='/'><p>Home</a><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}"
    f"<p>{SECOND_PARAGRAPH[:7]}<iframe src='/'>Video</iframe><select><option>a<option>b</select>{SECOND_PARAGRAPH[7:]}<p>{THIRD_PARAGRAPH}</div>",
    "boxed paragraphs": f"<div><div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div><p>{THIRD_PARAGRAPH}</div>"
    f'<h3>Comments</h3><div class="comment">{UNRELATED_PARAGRAPH}</div></div><div><p>Imprint</div>',
    "chapters": f'<div id="page"><div class="header"><h1>Gazette</h1></div><div><div class="c"><h2>Flood</h2>'
    f'<div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div><div class="c"><div><p>{THIRD_PARAGRAPH}</div></div></div></div>',
    "nested": f'<header class="main-header"><h1>Gazette</h1><p>{UNRELATED_PARAGRAPH}</header>'
    f"<article>{BODY}<section><article><p>{UNRELATED_PARAGRAPH}</article></section></article>",
    "list": f"<div><h1>Flood</h1><ol><li>{FIRST_PARAGRAPH}<li>{SECOND_PARAGRAPH}<li><p>{THIRD_PARAGRAPH}</ol></div>",
    "cut off": f"<ARTICLE title='a > b'>{BODY}<a href=\"/unfinished",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == "\n".join(
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]
    )


def test_entities_are_decoded_once_and_inline_markup_does_not_split_words():
    page = '<p> un<b>broken</b> \n\t <a href="/">link</a>&nbsp;&amp;lt; &#228;&#x1F600; 1 < 2 &bogus; <p><i>Next</p>'
    assert extract_article_text(page) == "unbroken link &lt; ä😀 1 < 2 &bogus;\nNext"


def test_selects_first_container_on_tie():
    page = '<div class="a"><div><p>One text</div></div><div class="b"><div><p>Two text</div></div>'
    assert extract_article_text(page) == "One text"


@pytest.mark.parametrize("piece", PATHOLOGICAL_FRAGMENTS)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_article_text("&#" + piece * 50_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_tag_soup_yields_trimmed_non_empty_blocks(pieces):
    assert all(
        block == block.strip() != ""
        for block in extract_article_text("".join(pieces)).splitlines()
    )


def test_with_main_text_preserves_rows_and_overwrites_text_column(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (None, "old", None),
        (1, "old", ""),
        (2, None, "<nav>Home</nav>"),
        *2 * [(3, "", "Plain")],
        (4, "", long_page),
    ]
    pages = create_partitioned_df(spark, rows, "page_id long, text string, html string")
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "Plain"),
        (3, "Plain"),
        (4, "\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert_same_rows(collect_rows(with_main_text(pages).drop("html")), expected)
    assert collect_rows(with_main_text(pages.limit(0))) == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article_html = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    articles = page_articles(spark, sample_dir)
    assert (
        articles.schema.simpleString()
        == "struct<page_id:bigint,url:string,text:string,n_chars:bigint>"
    )
    assert_same_rows(collect_rows(articles), expected)
