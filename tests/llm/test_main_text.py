"""Tests for extracting the main text from HTML pages. All pages are synthetic."""

import html
import re

import pytest

from tallyworks.llm import queries
from tallyworks.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import generate_prose, read_corpus_records
from tests.support import assert_same_rows, create_df

FIRST, SECOND, THIRD, OTHER = (
    generate_prose(seed, 60).replace(".", ",") for seed in range(4)
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">{generate_prose(n, 30)}, more, news</a>' for n in range(9)
    )
    + "</ul>"
)
COMMENTS = "".join(
    f"<article><p>{OTHER}</p><p>{OTHER}</p><p>{OTHER}</p></article>" for _ in range(5)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{OTHER}</footer>",
        f"<div>{LINKS}</div><div>{BODY}</div><div><p>All rights reserved.</p></div>",
        f'<div class="a1">{BODY}</div><section id="userComments">{COMMENTS}</section>',
        f'<main>{BODY}<div class="ad-slot">{OTHER}</div><form><p>{OTHER}</form><aside>{OTHER}</aside>{LINKS}</main>',
        f'<div class="cookie-notice"><p>{OTHER}</div><div class="has-sidebar"><div>{BODY}</div></div>',
        f"<table><tr><td>{LINKS}<td>{FIRST}<br><br>{SECOND}<td>Imprint</table>",
        f'<article><p>{FIRST}</p><p hidden>{OTHER}<p style="display: none">{OTHER}<p>{SECOND}</article>',
        f"<title>{OTHER}</title><SCRIPT>s = '<p>{OTHER}</p>'</script ><!-- <p>{OTHER} --><style>p{{}}</style>{BODY}",
        f'<div class="part"><p>{FIRST}</p></div><div>{LINKS}</div><div class="part"><p>{SECOND}</p></div>',
        f"<div><p title='a > b'><b>{FIRST}<br><p></i>{SECOND}",
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{page}")
        == f"{FIRST}\n\n{SECOND}"
    )


def test_keeps_high_scoring_or_prose_like_siblings():
    page = f'<h1>Title</h1><p>{THIRD}</p><div id="a">{BODY * 3}</div><div id="b">{BODY}</div><div id="c">Print</div>'
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        THIRD,
        *[FIRST, SECOND] * 4,
    ]


def test_keeps_heading_only_if_its_section_is_kept():
    page = f"<div><h1>Title</h1></div><div>{BODY * 3}</div><h2>More</h2><div>{BODY}</div><h2>Links</h2>{LINKS}"
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        *[FIRST, SECOND] * 3,
        "More",
        FIRST,
        SECOND,
    ]


def test_keeps_short_blocks_inside_article():
    page = f"""<form><article><header><h1>Title</h1></header><section>{BODY}</section>
        <h2 id="comments-in-code">Sub</h2><ul><li>one<li>two</ul>loose<blockquote>Hi</blockquote></article></form>"""
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        FIRST,
        SECOND,
        "Sub",
        "one",
        "two",
        "loose",
        "Hi",
    ]


def test_decodes_entities_once_and_collapses_whitespace():
    page = '<p> a&amp;lt;b &#233;&#x1F600;\n\t<i>c</i>d<br>e&nbsp; <a href="/">f</a> 1 < 2 &unknown; </p>'
    assert extract_page_text(page) == "a&lt;b é😀 cd e f 1 < 2 &unknown;"


@pytest.mark.parametrize(
    "page", ["", " ", "<html></html>", LINKS, f"<nav>{OTHER}</nav><article></article>"]
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "</p>", "<a ", "<!--", "<script>", '<i x="', "<span><p></span>"],
)
def test_parses_long_malformed_markup_in_linear_time(unit):
    assert (
        extract_page_text(f"<article>{BODY}</article>" + unit * 50_000)
        == f"{FIRST}\n\n{SECOND}"
    )


def test_oversized_character_reference_decodes_to_replacement_character():
    assert extract_page_text("<p>a&#" + "9" * 10_000 + ";b") == "a\ufffdb"


def test_handles_edge_case_rows_and_conflicting_column(spark):
    rows = [
        (1, None, "x"),
        (None, "", "x"),
        (2, "<p>Hi", "x"),
        (2, "<p>Hi", "x"),
        (3, f"<p>{FIRST}" * 5000, "x"),
    ]
    extracted_df = extract_main_text(
        create_df(spark, rows, "page_id bigint, html string, text string")
    ).drop("html")
    assert_same_rows(
        extracted_df,
        [(1, ""), (None, ""), (2, "Hi"), (2, "Hi"), (3, "\n\n".join([FIRST] * 5000))],
    )
    assert extract_main_text(create_df(spark, [], "html string")).collect() == []


def test_report_matches_article_blocks_in_sample_pages(spark, sample_dir):
    expected = []
    for page in read_corpus_records(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)
