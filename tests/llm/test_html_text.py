import html
import re

import pytest

from rarecast.llm.html_text import extract_main_text, with_main_text
from rarecast.llm.queries import page_texts
from tests.llm.helpers import (
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# All pages in this module are synthetic.
BLOCKS = [
    "A title",
    random_text(1, 60),
    "Short.",
    random_text(2, 150),
    "The end & more.",
]
ARTICLE = (
    f"<h1>A\n  title</h1><p>{BLOCKS[1]}<p>Sh<b>or</b>t.</p><script>var p = '<p>no</p>';</script>"
    f"<div class='ad-slot'>{random_text(3, 40)}</div><p>{BLOCKS[3]}</p>"
    "<p>The <a href='/end'>end</a> &amp; mor&#101;.</p>"
)
MENU_HTML = "<ul>" + "<li><a href='/x'>Somewhere else</a></li>" * 8 + "</ul>"
BOILERPLATE_HTML = f"<p>{random_text(4, 300)}</p>"
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE}</article>"
    f"<section id='comments'><article>{BOILERPLATE_HTML}</article></section></main><aside>{BOILERPLATE_HTML}</aside>"
    "<form>Sign up<input></form><footer>Small print</footer>",
    "named": f"<div class='page has-sidebar'><div class='cookieNotice'>{BOILERPLATE_HTML}</div>"
    f"<div class='story'>{ARTICLE}</div><div class='sidebar'>{BOILERPLATE_HTML}</div></div>",
    "unnamed": f"<div class='a'>Site{MENU_HTML}</div><div class='b'>{ARTICLE}</div>"
    f"<div class='c'>{MENU_HTML}<p>Buy our things today.</p></div><div>Small print</div>",
    "bare": f"<div>Site{MENU_HTML}</div><div>{ARTICLE}</div><div>{MENU_HTML}</div><div>Small print</div>",
    "table": f"<table><tr><td>Site{MENU_HTML}<td>{ARTICLE}<tr><td>{MENU_HTML}Small print</table>",
    "flat": f"{MENU_HTML}{ARTICLE}{MENU_HTML}<div><small><i>Small print</i></small></div>",
    "in a form": f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE}</main></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "page, text",
    [
        ("just  text", "just text"),
        ("<nav>Menu</nav><footer>Small print</footer>", ""),
        ("</div></p><p>stray<![odd section]> ends", "stray ends"),
        ("<p>seen<span hidden>unseen</span><i style='display: none'>too</i>", "seen"),
        (f"<p>a&#{'9' * 5000};b", "a�b"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["plain", "no content", "broken", "hidden", "endless reference", "deep"],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


def test_handles_nulls_duplicates_and_long_pages(spark):
    paragraphs = [random_text(seed, 1 + seed % 90) for seed in range(5000)]
    long_page = "<div><p>" + "<p>".join(paragraphs)
    rows = [(1, None), (2, ""), (3, long_page), (None, "<p>Hi"), (None, "<p>Hi")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string"), "text"
    )
    assert collect_sorted_tuples(
        with_main_text(pages_df).select("page_id", "text")
    ) == [*((1, ""), (2, ""), (3, "\n".join(paragraphs)), (None, "Hi"), (None, "Hi"))]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_from_each_sample_page(spark, small_dir):
    expected = {}
    for page in spark.read.parquet(f"{small_dir}/pages.parquet").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    rows = page_texts(spark, small_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
