"""All HTML pages in this module are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import html_text
from footfall.llm.html_blocks import FEATURES, PageParser
from footfall.llm.html_examples import generate_labelled_pages
from tests.llm.samples import collect_sorted, prose, to_string_array, table

PAGES_SCHEMA = "page_id long, url string, html string"
LINES = ["A title", prose(1, 60), "Short.", prose(2, 25), "Short.", prose(3, 9)]
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
ARTICLE_HTML = f"<h1>A title</h1>{BODY}"
MENU = "<ul>" + "<li><a href='/a'>Some page</a></li>" * 5 + "</ul>"
BOILERPLATE = prose("noise", 45, "east")

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><aside><p>{BOILERPLATE}</aside>
        <main><article>{ARTICLE_HTML}<form><p>{BOILERPLATE}</p></form></article>
        <div class="userComments"><p>{BOILERPLATE * 9}</div></main><footer>{BOILERPLATE}</footer>""",
    "named": f"""<body class="with-sidebar"><div class="cookie-notice">{BOILERPLATE}</div>
        <div id="main"><div class="entry">{ARTICLE_HTML}<div class="ad-slot">{BOILERPLATE}</div></div>
        <div id="sidebar"><h1>More</h1>{BOILERPLATE}</div></div>""",
    "unnamed": f"""<div class="q1">{MENU}</div><div class="q2">{BOILERPLATE}</div>
        <div class="q3">{ARTICLE_HTML}</div><div class="q4"><div><b>Ann</b><p>{BOILERPLATE}</div></div>""",
    "main area": f"""<div id="main"><div id="header"><h1>Site</h1></div><div class="c3ad1">{ARTICLE_HTML}
        </div><div class="b7"><h3>More</h3><p>{BOILERPLATE}</div></div>""",
    "titled header": f"""<div class="post"><div class="post-header"><h1>A title</h1><p>By Ann</div>
        <div class="post-text">{BODY}</div></div><div>{BOILERPLATE}</div>""",
    "titled section": f"<section>{ARTICLE_HTML}</section><section><h2>More</h2><p>{BOILERPLATE}</section>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{BOILERPLATE}<tr><td>Small print</table>",
    "lines": f"<div>{MENU}</div><div>{'<br>'.join(LINES)}</div><div>Small print</div>",
    "one form": f"<form><div class='nav'>{MENU}</div><div>{ARTICLE_HTML}</div></form>",
    "sections": f"""<article><header><h1>A title</h1><p>By Ann</p></header>
        <section><p>{LINES[1]}<p>{LINES[2]}</section><div>{MENU}</div>
        <section><blockquote>{LINES[3]}</blockquote><ul><li>{LINES[4]}<li>{LINES[5]}</ul></section>
        </article><div>{BOILERPLATE}</div>""",
}


def extract_main_text(html):
    return html_text.extract_text_batch(
        to_string_array([html]), html_text.default_tree()
    )[0].as_py()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_default_tree_generalizes_to_unseen_layouts(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == LINES


def test_handles_markup_entities_and_whitespace():
    html = """<title>Tab</title><style>p{}</style><script>let end = "</p>";</script><!-- <p>no -->
        <article><p>Fish &amp;\n\t<b>ch</b>ips&nbsp; &lt;b&gt; &#233;&amp;lt;<p hidden>no</p>
        <![odd[ no ]]><p><a href=/>All of this is a link</a><p><i>Never closed"""
    assert (
        extract_main_text(html)
        == "Fish & chips <b> é&lt;\nAll of this is a link\nNever closed"
    )


@pytest.mark.parametrize("ending", ["<a ", "<!-- >"])
def test_handles_page_truncated_inside_markup(ending):
    assert (
        extract_main_text(f"<article>{ARTICLE_HTML}{ending * 50_000}").split("\n")
        == LINES
    )


def test_block_features_include_adjacent_blocks():
    rows = PageParser(
        "<p><a href=/>ab</a><p>a b <a href=/>cde</a><p>a b c d"
    ).features()
    assert dict(zip(FEATURES[:6], rows[1])) == {
        "words": 3,
        "link_density": 0.5,
        "previous_words": 1,
        "previous_link_density": 1,
        "next_words": 4,
        "next_link_density": 0,
    }


TAGS = "p div a h1 li td tr article nav script svg br".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += [*"<>&![ x", "<a href>", "&#", "<!--"]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_subset_of_parsed_blocks(html):
    assert set(extract_main_text(html).splitlines()) <= {
        block.text for block in PageParser(html).blocks
    }


def test_fitted_tree_generalizes_to_held_out_pages(spark):
    examples = table(
        spark, "html string, text string", [*generate_labelled_pages(1), (None, None)]
    )
    tree = html_text.fit_block_tree(examples, max_pages=200)
    pages, expected = zip(*generate_labelled_pages(2))
    actual = html_text.extract_text_batch(to_string_array(pages), tree).to_pylist()
    assert sum(map(str.__eq__, actual, expected)) >= 0.9 * len(pages)


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<div><b>deep " * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav><footer>{BOILERPLATE}</footer>"),
    ]
    rows += [
        (4, "u", long_page),
        (5, "u", "Plain"),
        (5, "u", "Plain"),
        (None, "u", "<p>No id"),
    ]
    pages = table(spark, PAGES_SCHEMA, rows).withColumn("text", F.lit(1))
    actual = collect_sorted(html_text.extract_main_text(pages), "page_id")
    expected = ["", "", "", "\n".join(["deep"] * 20_000), "Plain", "Plain", "No id"]
    assert [row.text for row in actual] == expected
    assert html_text.extract_main_text(pages.where("page_id < 0")).collect() == []
