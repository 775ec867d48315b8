import html
import random
import re

import pytest

from matchlens.llm.extraction import extract_text, extract_main_text
from matchlens.llm.queries import page_texts, read_corpus_table
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import data_dir, create_df, collect_sorted_rows

PAGES_SCHEMA = {"page_id": "bigint", "html": "string"}

# Synthetic page content for these tests.
FIRST, SECOND, NOISE = (generate_text(random.Random(seed), 70) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1>\n<p>{FIRST}</p>\n<p>Short.</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\nPart\n{SECOND}\nEnd."
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">A rather long link, number {n}</a></li>' for n in range(30)
    )
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header>{NOISE}</header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside><footer>{NOISE}",
        f"<div>Site name</div><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div><div>All rights reserved</div>",
        f"<table><tr><td>{LINK_LIST_HTML}</td><td>{ARTICLE_HTML}</td></tr></table><div>Imprint</div>",
        f'<body class="sidebar"><div id=cookie-bar>{NOISE}</div><div class="has-comments">{ARTICLE_HTML}</div>',
        f"<div>{NOISE}</div><main>{ARTICLE_HTML}<section id='comments'><article><p>{NOISE}</article></section></main>",
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{NOISE}</div><form>{NOISE}</form><h2>')}</article>",
        f"<div class=c1>{NOISE}</div><div class=c2>{ARTICLE_HTML}</div><div class=c3>{NOISE}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>Readers say</h3>{f'<div class=x><b>Ann</b><p>{NOISE}</div>' * 5}</div>",
        f"<main><article>{ARTICLE_HTML}</article><div><p>{NOISE}</div></main>",
        f"<div class=post>{ARTICLE_HTML.replace('</h1>', '</h1><div class=body>')}</div></div><div>{NOISE}</div>",
        "<div>"
        + ARTICLE_HTML.replace("<p>", "<div class=line>").replace("</p>", "</div>")
        + "</div><div>Imprint</div>",
        f"<div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div><div>{NOISE}</div>",
        f"<form><main>{ARTICLE_HTML}</main>{NOISE}</form>",
        f'<title>{NOISE}</title><SCRIPT>a="</p>{NOISE}"</SCRIPT><!-- <p>{NOISE} -->{ARTICLE_HTML}<p hidden>{NOISE}',
        f"<article>{ARTICLE_HTML}</article><article><p>A teaser for another story.</p></article>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b &lt;i&gt; &#233;&#x20AC;</p>", "a &amp; b <i> é€"),
        ("<p> one\n\t two <b>thr</b>ee<br>four", "one two three\nfour"),
        ('<p title="a > b">1 < 2 and 3 > 2</p>', "1 < 2 and 3 > 2"),
        (
            "<article><h1><a href=/>Linked title</a></h1><p>Hi.</article>",
            "Linked title\nHi.",
        ),
        (
            "<p>Before</p><p><a href=/>a link</a></p><p>after</p>",
            "Before\na link\nafter",
        ),
        ("</div></p>stray<p>ends <a href=", "stray\nends"),
        (f"<nav>{LINK_LIST_HTML}</nav><footer>{NOISE}</footer>", ""),
        ("x&#" + "9" * 5000 + ";", "x\ufffd"),
    ],
)
def test_handles_html_edge_cases(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script>", "<div>", "</b>", "<"]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert extract_main_text("<p>kept</p>" + piece * 100_000).startswith("kept")


def test_handles_edge_case_rows_and_empty_input(spark):
    long_html = f"<p>{FIRST}</p>" * 5000
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, None), (2, ""), (3, ARTICLE_HTML), (3, ARTICLE_HTML), (None, long_html)],
    )
    assert collect_sorted_rows(
        extract_text(with_conflicting_columns(pages, "text")), "page_id", "text"
    ) == [
        (1, ""),
        (2, ""),
        *[(3, ARTICLE_TEXT)] * 2,
        (None, "\n".join([FIRST] * 5000)),
    ]
    assert extract_text(create_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_extracted_text_matches_article_element_on_sample_data(spark):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br|b)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_sorted_rows(read_corpus_table(spark, data_dir("sf0.1"), "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, data_dir("sf0.1"))) == expected
