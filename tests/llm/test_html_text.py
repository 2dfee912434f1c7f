import html
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from millspark.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_article_text,
    run_page_texts,
)
from tests.llm.corpora import to_multiset, corpus, generate_text

# The pages in this module are synthetic test data.
FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
COMMENT = generate_text(3, 200)
HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <h1> <article> <form> </form> <main> <![ <!-- & < x".split()
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))


def test_removes_marked_boilerplate_even_when_longer_than_article():
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site name</h1></header><nav><ul>{LINKS}</ul></nav>
        <div class="cookieNotice">We use cookies, and this sentence is quite long.</div>
        <article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}
        <div class="ad-slot">Buy now</div><script>var a = "<p>no</p>";</script>
        <p>Ok.<ul><li>one<li>t<b>w</b>o</ul><p hidden>unseen</p><p> {SECOND} &#233;\n\t x </p>
        <form><label>Your name</label></form><section id="comments"><p>{COMMENT}</p></section>
        </article><aside>{COMMENT}</aside><footer>&copy; Site</footer></body></html>"""
    expected = ["Fish & chips", FIRST, "Ok.", "one", "two", f"{SECOND} é x"]
    assert extract_article_text(page).split("\n") == expected


def test_tag_ratios_find_article_without_semantic_markup():
    ad_blocks = "".join(f"<div><span><i></i>Offer {n}</span></div>" for n in range(6))
    page = f"""<div><ul>{LINKS}</ul></div><div>{ad_blocks}</div>
        <div><h2>Title</h2><p>{FIRST}</p><p>No.</p><p>{SECOND}</p><p>End.</p></div>
        <div>{ad_blocks}</div><div><span>Imprint</span> <a href="/">Home</a></div>"""
    assert extract_article_text(page).split("\n") == [
        "Title",
        FIRST,
        "No.",
        SECOND,
        "End.",
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("just text", "just text"),
        (f"<nav><ul>{LINKS}</ul></nav><footer>Imprint</footer>", ""),
        ('<div class="ad">Buy this now.</div><article><h1></h1></article>', ""),
        (f"<form><h1>Title</h1><p>{FIRST}</p></form>", f"Title\n{FIRST}"),
        (f'<div class="has-sidebar"><p>{FIRST}</p></div>', FIRST),
        (f"<form><article><p>{FIRST}</p></article></form>", FIRST),
        ("<p>a<br>b</p></div></span><![odd]><p>c", "a\nb\nc"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "bare",
        "furniture",
        "no article",
        "wrapped",
        "layout",
        "untitled",
        "broken",
        "deep",
    ],
)
def test_handles_edge_case_pages(page, expected):
    assert extract_article_text(page) == expected


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form>{}</form>",
        '<div class="layout sidebar-left"><main>{}</main></div>',
        '<article class="post comments-open">{}</article>',
        '<form><div class="widget">{}',
    ],
)
def test_extracts_only_article_from_boilerplate_like_wrapper(wrapper):
    inner_html = f"""<h1>Title</h1><p>{FIRST}</p><div class="ad">Buy now</div><p>{SECOND}</p>
        <section id="comments"><article><p>{COMMENT}</p></article></section>"""
    page = f'<div><a href="#top">Skip to content</a></div>{wrapper.format(inner_html)}'
    assert extract_article_text(page).split("\n") == ["Title", FIRST, SECOND]


def test_removes_site_header_and_keeps_header_of_unmarked_article():
    page = f"""<div id="header"><h1>Site name</h1><p>All the news</p></div>
        <header class="entry-header"><h2>Title</h2></header><p>{FIRST}</p>"""
    assert extract_article_text(page).split("\n") == ["Title", FIRST]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip()
        for line in extract_article_text(" ".join(fragments)).split("\n")
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 1.0) == pytest.approx(2.0)
    assert cluster_threshold(np.array([1.0, 9.0, 0.0, 11.0, 2.0])) == 9.0
    assert cluster_threshold(np.array([9.0, 10.0, 11.0])) == 9.0


@pytest.mark.parametrize("n_copies", [0, 2])
def test_returns_text_for_every_row(spark, n_copies):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a</p>"),
        (3, f"<p>{FIRST}</p>" * 3000),
    ] * n_copies
    pages = corpus(spark, rows, "page_id").withColumns(
        {"html": col("text"), "url": lit(None)}
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "\n".join([FIRST] * 3000)),
    ] * n_copies
    assert to_multiset(extract_main_text(pages), "page_id", "text") == Counter(expected)


def test_job_extracts_articles_from_sample_data(spark, sample_plant):
    expected = Counter()
    for page in pq.read_table(f"{sample_plant}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(run_page_texts(spark, sample_plant), "*") == expected
