"""Tests that article text is extracted exactly from a range of HTML page layouts. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from registry_mart.llm import queries
from registry_mart.llm.main_text import PageDensity, extract_main_text
from tests.llm.corpus import make_edge_case_documents, prose
from tests.support.results import rows
from tests.support.tables import read_table_rows

ARTICLE_BLOCKS = ["A headline", prose(1, 80), "Short.", prose(2, 40), prose(3, 60)]
HEADLINE, FIRST, SECOND, THIRD, FOURTH = ARTICLE_BLOCKS
BODY_HTML = "".join(f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:])
ARTICLE_HTML = f"<h1>{HEADLINE}</h1>{BODY_HTML}"
LINKS_HTML = "".join(f'<li><a href="/{i}">{prose(i, 3)}</a>' for i in range(8))
ASIDE_TEXT = prose(4, 25)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a> <p>{prose(i, 40)}</p></div>' for i in range(10, 17)
)

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article><header><h1>{HEADLINE}</h1></header>
        {BODY_HTML}<footer>{ASIDE_TEXT}</footer></article><section id="comments">{COMMENTS_HTML * 5}</section></main>
        <aside>{ASIDE_TEXT}</aside><form><label>{ASIDE_TEXT}</label><input></form>""",
    "named": f"""<div class="page has-sidebar"><div id="topMenu">{LINKS_HTML}</div><div class="cookie-bar">{ASIDE_TEXT}</div>
        <div class="post"><h1>{HEADLINE}</h1><div class="entry">{BODY_HTML}</div></div>
        <div class="sidebar"><p>{ASIDE_TEXT}</p></div><div class="comment-list">{COMMENTS_HTML * 5}</div></div>""",
    "nameless": f"<div><ul>{LINKS_HTML}</ul></div><div>{ASIDE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div><p>{ASIDE_TEXT}</p>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>{ASIDE_TEXT}<tr><td>{ASIDE_TEXT}</table>",
    "in a misleading wrapper": f"""<header><h1>Site</h1></header>
        <div class="content-sidebar-wrap"><main><article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div></main></div>""",
    "inside a form": f"<form><div class='nav'>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "split by an advert": f"""<ul>{LINKS_HTML}</ul><div><h1>{HEADLINE}</h1><div class="text"><p>{FIRST}<p>{SECOND}</div>
        <div class="ad">{ASIDE_TEXT}</div><div class="text"><p>{THIRD}<p>{FOURTH}</div></div>""",
    "sections": f"""<ul>{LINKS_HTML}</ul><article><h1>{HEADLINE}</h1><section><p>{FIRST}</p></section><h2>{SECOND}</h2>
        <div class="advert">{ASIDE_TEXT}</div><section><ul><li>{THIRD}<li>{FOURTH}</ul></section></article>""",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{'<br><br>'.join(ARTICLE_BLOCKS)}</div><div>{ASIDE_TEXT}</div>",
    "bare": "\n".join(ARTICLE_BLOCKS),
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Title</title><style>p{}</style><script>if (a<b) write("</p><p>x")</script></head>'
    assert PageDensity(
        f"<!DOCTYPE html><html>{head}<body>{PAGE_LAYOUTS[layout]}</body></html>"
    ).article() == " ".join(ARTICLE_BLOCKS)


@pytest.mark.parametrize(
    "inner, text",
    [
        (
            "<p> un<b>brok</b>en \n\t <a href='a>b'>link</a></p><p>next",
            "unbroken link next",
        ),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&#233;&nbsp;&eacute; 1 < 2",
            "<p> &amp; 😀é é 1 < 2",
        ),
        ("a<!-- <p>no</p> -->b<span hidden>c<span>d</span>e</span>f<svg/>g", "abfg"),
        ("<div>before<p>inside</p>after</div>end", "before inside after end"),
        ("<P CLASS=x>upper</P></div></span>stray", "upper stray"),
        (f"&#{'9' * 5000};", "\ufffd"),
    ],
)
def test_strips_markup_and_decodes_entities(inner, text):
    assert PageDensity(f"<article>{inner}</article>").article() == text


def test_page_without_article_returns_empty_text():
    assert (
        PageDensity(f"<ul>{LINKS_HTML}</ul><footer>{ASIDE_TEXT}</footer>").article()
        == ""
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<div></p>", "<a b='", "<!--", "<li><ul>", "<", "<script>", "<p a=\"'"],
)
def test_pathological_html_parses_in_linear_time(piece):
    start = time.process_time()
    PageDensity(piece * 30_000).article()
    assert time.process_time() - start < 10


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <nav> <article> <li> <td> <h1> </a> <! < > & word".split()
        )
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = PageDensity("".join(fragments)).article()
    assert text == " ".join(text.split())


def test_handles_edge_case_and_empty_input(spark):
    pages = make_edge_case_documents(spark).selectExpr("*", "text AS html")
    result_rows = extract_main_text(pages).collect()
    assert [row.text for row in result_rows] == [
        " ".join((row.html or "").split()) for row in pages.collect()
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_text_density_finds_articles_without_semantic_markup(training_dir):
    pages = [page["html"] for page in read_table_rows(training_dir, "pages")]
    div_only_pages = [
        re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    matches = [
        PageDensity(page).article() == PageDensity(div_only).article()
        for page, div_only in zip(pages, div_only_pages)
    ]
    assert sum(matches) >= 0.9 * len(pages)


def test_page_texts_query_extracts_every_article(spark, training_dir):
    def build_expected_row(page: dict) -> tuple:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert rows(queries.page_texts(spark, training_dir)) == sorted(
        map(build_expected_row, read_table_rows(training_dir, "pages"))
    )
