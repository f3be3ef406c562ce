import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from shelfcast.llm.min_cut import find_source_side
from tests.compare import collect_dicts, stored, collect_sorted_tuples
from tests.llm.corpus import generate_text

FIRST, SECOND, OTHER = (generate_text(seed, 40) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><h2>Part two</h2><p>{SECOND}</p><p>End</p>"
ARTICLE_TEXT = f"A title {FIRST} Yes. Part two {SECOND} End"
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"
LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</p></aside>",
    "classes": f"<div class='cookie-bar'>{OTHER}</div><div id=content>{ARTICLE_HTML}</div><div class=siteFooter>{OTHER}</div>",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div>Sale today.</div><div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>© Us",
    "meaningless names": f"<div class=a1><p>{OTHER}</div><div class=b2><div class=c3>{ARTICLE_HTML}</div><div class=d4>"
    + f"<div class=e5><b>Ann</b><p>{OTHER} {OTHER} {OTHER}</p><a href=#>Answer</a></div>"
    * 4
    + f"</div></div><div class=f6><h3>More</h3><p>{OTHER}</p>{NAV_LINKS_HTML}</div>",
    "unnamed comments in main": f"<main><div>{ARTICLE_HTML}</div><div>{f'<div><p>{OTHER}</p></div>' * 3}</div></main>",
    "wrappers": f"<div>{NAV_LINKS_HTML}</div><div>{re.sub('(<(p|h2)>.*?</.*?>)', r'<div class=w>\1</div>', ARTICLE_HTML)}</div>",
    "sections": f"<main><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></main><p>{OTHER}",
    "divs for paragraphs": f"<div>{OTHER}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{NAV_LINKS_HTML}</div>",
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div>{re.sub('<[^>]*>', '<br>', ARTICLE_HTML)}</div><div>{OTHER}</div>",
    "title before the article": f"<h1><a href=/>Our site</a></h1>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}{NAV_LINKS_HTML}",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "comments": f"<article>{ARTICLE_HTML}<section id=comments>{f'<article><p>{OTHER}</p></article>' * 9}</section></article>",
    "form around all": f"<body class=has-sidebar><form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "form and advert inside": "<main>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"<div class=ad>{OTHER}</div><form><label>Mail</label><button>Go</button></form><h2>",
    ),
    "own header": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
    "site name as h1": f"<header><h1>Site</h1><p>Motto</p></header><div>{ARTICLE_HTML}</div>",
    "hidden": f"<title>T</title><div>{ARTICLE_HTML}<p hidden>{OTHER}<p style='display: none'>{OTHER}</div><!-- <p>{OTHER} -->",
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_weights(queries.read_corpus_table(spark, sample_dir, "pages"))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_cost_matches_brute_force(node_scores, edges):
    def cost(labels) -> int:
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels, strict=True)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert cost(find_source_side(node_scores, edges)) == min(
        map(cost, product([False, True], repeat=6))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout, fitted):
    assert fitted != PRIOR_WEIGHTS
    assert (
        main_text(LAYOUTS[layout]) == main_text(LAYOUTS[layout], fitted) == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<p>a &amp;amp; b&nbsp;&#x1F600;\n\tc &lt;i&gt;", "a &amp; b 😀 c <i>"),
        (
            "<p>un<b>broken</b><br>line <a href='x>y'>and link</a>, 1 < 2",
            "unbroken line and link, 1 < 2",
        ),
        (
            "<P>one<SCRIPT>let end = '</p>'</SCRIPT><style>p {}</style></div></b><p>two",
            "one two",
        ),
        ("<p>&#" + "9" * 5000 + "; cut <a href='", "� cut"),
    ],
)
def test_decodes_entities_once_and_tolerates_malformed_html(inside, text):
    assert main_text(f"<article>{inside}") == text


def test_handles_long_and_deeply_nested_pages():
    assert main_text("<article>" + "<p>Some words." * 30_000) == " ".join(
        ["Some words."] * 30_000
    )
    assert main_text("<article>" + "<div>deep " * 5_000) == " ".join(["deep"] * 5_000)
    assert main_text("<a " * 100_000) == main_text("<!--" * 100_000) == ""


def test_handles_null_empty_and_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, f"<nav>{NAV_LINKS_HTML}</nav>", "old"),
        *[(3, "<article>Hi", "old")] * 2,
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    actual = collect_sorted_tuples(
        extract_main_text(pages_df, fit_block_weights(pages_df)), "page_id", "text"
    )
    assert actual == [(1, ""), (2, ""), (3, "Hi"), (3, "Hi"), (None, "")]
    assert (
        fit_block_weights(pages_df.limit(0)) == PRIOR_WEIGHTS
        and collect_dicts(extract_main_text(pages_df.limit(0))) == []
    )


def test_query_returns_full_article_text_for_each_page(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    actual = {
        row["page_id"]: row["text"]
        for row in collect_dicts(queries.page_main_texts(spark, sample_dir))
    }
    assert actual == {
        page["page_id"]: extract_article_text(page["html"])
        for page in stored(sample_dir, "pages")
    }
