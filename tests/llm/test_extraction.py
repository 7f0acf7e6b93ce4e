"""Tests for min-cut labelling (checked by brute force) and main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgauge.llm.extraction import Extractor, extract_main_text, fit_extractor
from castgauge.llm.html_blocks import parse_text_blocks
from castgauge.llm.min_cut import min_cut_labels
from castgauge.llm.queries import main_texts
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

FIRST, SECOND, THIRD, OTHER = (f"{generate_text(seed, 40)}." for seed in range(4))
ARTICLE_HTML = (
    f"<p>{FIRST}</p><h2>More</h2><p>Yes</p><ul><li>one<li>two</ul><p>{SECOND}</p>"
)
ARTICLE_TEXT = ["Title", FIRST, "More", "Yes", "one", "two", SECOND]
WRAPPED_ARTICLE_HTML = ARTICLE_HTML.replace("<p>", "<div><p>").replace("</p>", "</div>")
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><div class="cookie-notice"><p>{OTHER}</p></div><main><article>
        <header><h1>Title</h1></header>{ARTICLE_HTML}<footer><p>{OTHER}</p></footer></article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main><aside><p>{OTHER}</p></aside>""",
    "named": f"""<div id="page" class="has-sidebar"><div id="topNav">{MENU_HTML}</div><div class="post"><h1>Title</h1>
        <div class="post-content">{ARTICLE_HTML}</div></div><div class="commentList"><p>{OTHER * 5}</div></div>""",
    "unmarked": f"<div>{MENU_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div><p>Also read</p>{MENU_HTML}</div><div>© Us</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<td>Buy now!<tr><td>{OTHER[:90]}</table>",
    "interrupted": "<article><h1>Title</h1>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f'<div class="ad-slot">{OTHER}</div><form><p>{OTHER}<button>Go</button></form><h2>',
    )
    + f'{MENU_HTML}<p hidden>{OTHER}</p><div style="display: none">{OTHER}</div></article>',
    "framed": f'<form id="all"><div class="menu">{MENU_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>',
    "framed with a footer": f'<div class="layout sidebar-right"><main><h1>Title</h1>{ARTICLE_HTML}</main></div><p>© Us</p>',
    "framed beside marked content": f"""<div class="content-sidebar-wrap"><main><h1>Title</h1>{ARTICLE_HTML}</main>
        <aside><p>{OTHER}</p></aside></div><div class="entry">Older</div>""",
    "framed before another title": f"""<div class="page sidebar-left"><div><h1>Title</h1>{ARTICLE_HTML}</div></div>
        <footer><h1>Site</h1></footer>""",
    "unclosed menu": f"<nav>{MENU_HTML}<main><h1>Title</h1>{ARTICLE_HTML}</main>",
    "qualified names": f"""<div class="with_sidebar hasAds"><article class="post comments-open"><h2>Title</h2>{ARTICLE_HTML}
        </article><div class="comments-closed"><p>{OTHER * 5}</div></div>""",
    "loose form fields": f"<article><h1>Title</h1>{ARTICLE_HTML}<label>Your email <input></label></article>",
    "untitled in a wrapper": f'<div class="page sidebar-left">{MENU_HTML}<article><h2>Title</h2>{ARTICLE_HTML}</article></div>',
    "untitled in a form": f'<form id="form1">{MENU_HTML}<div id="content"><h2>Title</h2>{ARTICLE_HTML}</div></form>',
    "unmarked comments": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div><h3>3 thoughts</h3>"
    + f"<div><b>Reader</b><p>{OTHER}</p></div>" * 3,
    "long comments": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div>"
    + f"<div><p>{OTHER}</p></div>" * 12,
    "headed comments": f"<article><h1>Title</h1>{ARTICLE_HTML}<section><h3>2 Comments</h3><p>{OTHER}<p>{OTHER}</section>",
    "nested comments": f"<article><h1>Title</h1>{ARTICLE_HTML}<article><p>{OTHER}</article>",
    "flat": f"<div>Welcome to our site</div>{MENU_HTML}<h1>Title</h1>{ARTICLE_HTML}<div>© Us</div><div>Imprint</div>",
    "two parts": '<h1>Title</h1><div class="story-text">'
    + ARTICLE_HTML.replace(
        "<h2>",
        f'</div><div>{OTHER}</div><div class="story-text"><h2 id="related-search">',
    ),
    "inline advert": "<main><h1>Title</h1>"
    + ARTICLE_HTML.replace("Yes", 'Yes <span class="ad">Buy now</span>'),
    "sections": "<div><h1>Title</h1><section>"
    + ARTICLE_HTML.replace("<h2>", "</section><section><h2>")
    + f"</div>{MENU_HTML}",
    "wrapped paragraphs": f"<div><h1>Title</h1>{WRAPPED_ARTICLE_HTML}</div>{MENU_HTML}",
    "content parts": "<article><h1>Title</h1>"
    + WRAPPED_ARTICLE_HTML.replace("<div>", '<div class="content-part">'),
    "teasers": f"""<div class="story"><h1>Title</h1>{ARTICLE_HTML}</div>
        <div><article><a href="/x">Next</a><p>Short.</article></div>""",
}


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
@settings(deadline=None, database=None, max_examples=300)
def test_min_cut_labels_match_brute_force(gains, edges):
    def objective(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_weight, -sum(labels)

    assert tuple(min_cut_labels(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&nbsp;\n c", ["a &amp; <b> é c"]),
        ("&#" + "9" * 5000 + ";&#xD800;", ["\ufffd\ufffd"]),
        (
            "<P><b>un<i>clo</i>sed<br>line<p>next</b></i></span> one",
            ["unclosed line", "next one"],
        ),
        (
            '<script>if (a<b) "</p>"</script ><style>p>a{}</style><!-- <p>no --><title>no</title>x < y',
            ["x < y"],
        ),
        ('<div title="a>b">in<p>side</p>after</div>', ["in", "side", "after"]),
        ("one</p>two</br>three", ["one", "two three"]),
        ("<p>a<!--><p>b<!---><p>c<!-- no --!><p>d", ["a", "b", "c", "d"]),
        ('<svg><text>no</text></svg><p>cut <a href="', ["cut"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_text_blocks(page)] == blocks


@pytest.fixture(scope="module")
def trained(spark, tiny_dir):
    return fit_extractor(spark.read.parquet(f"{tiny_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(trained, layout):
    assert trained != Extractor()
    for extractor in (Extractor(), trained):
        assert extractor.main_text(LAYOUTS[layout]).split("\n") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "name", ["sidebar", "comments-area", "related-posts", "cookie-banner"]
)
def test_ignores_article_tag_inside_boilerplate(name):
    boilerplate = f'<div class="{name}"><article><p>{OTHER * 5}</p></article></div>'
    assert Extractor().main_text(boilerplate) == ""
    assert (
        Extractor().main_text(f"<div><p>{FIRST}</p><p>{SECOND}</p></div>{boilerplate}")
        == f"{FIRST}\n{SECOND}"
    )


def test_ambiguous_block_is_classified_by_adjacent_blocks():
    link = '<div><a href="/x">A line that is all one link, and long enough to be a sentence of the story.</a></div>'
    assert "one link" in Extractor().main_text(
        f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>"
    )
    assert "one link" not in Extractor().main_text(
        f"<article><p>{FIRST}</p><p>{SECOND}</p>{link * 3}</article>"
    )


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w{1,9}", "".join(LAYOUTS.values())) + [*"<>\"'=&"]
        )
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=300)
def test_fuzzed_html_yields_nonempty_normalized_lines(page):
    assert all(
        line and line == " ".join(line.split())
        for line in Extractor().main_text(page).splitlines()
    )


def test_handles_empty_large_and_deeply_nested_pages(spark):
    text_by_page = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "bare text": "bare text",
        "<div>" * 30_000 + THIRD: THIRD,
    }
    text_by_page[f"<p>{THIRD}" * 8000] = "\n".join([THIRD] * 8000)
    rows = [(page_id or None, None, page) for page_id, page in enumerate(text_by_page)]
    df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows * 2)
    )
    expected = [
        (page_id, url, text_by_page[page], len(text_by_page[page]))
        for page_id, url, page in rows * 2
    ]
    assert collect_sorted_tuples(extract_main_text(df, fit_extractor(df))) == sorted(
        expected, key=repr
    )
    assert extract_main_text(df.limit(0), fit_extractor(df.limit(0))).isEmpty()


def test_main_texts_extracts_articles_from_sample_pages(spark, sample_data):
    def reference_article_text(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    data_dir = str(sample_data / "sf0.1")
    pages = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "html"
    )
    assert dict(
        collect_sorted_tuples(main_texts(spark, data_dir), "page_id", "text")
    ) == {page_id: reference_article_text(page) for page_id, page in pages}
