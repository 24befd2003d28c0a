"""Main texts of made-up pages, alone and in tables."""

from __future__ import annotations

import time

import pytest

from clinicflow.llm import html_text

PROSE = "<p>This is a long enough paragraph of prose, with commas, and with two sentences. Here is the second one.</p>"


@pytest.mark.parametrize("wrapper", ["article", "main"])
@pytest.mark.parametrize(
    "part, text",
    [
        ("<pre><code>x = 1 <span class='hljs-comment'># one</span></code></pre>", "x = 1 # one"),
        ("<h2><span id='Related_work'>Related work</span></h2>", "Related work"),
        ("<dl><dt id='search'>search</dt><dd>finds things</dd></dl>", "search finds things"),
        ("<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.</p>", "So a=1 holds."),
        ("<p>one <b>two <b>three</b> four</b> five</p>", "one two three four five"),
        ("<div class='comments'><p>first!</p></div>", ""),
        ("<div id='comments'><p>first!</p></div>", ""),
        ("<span>kept<span hidden>gone<span>gone</span>gone</span>kept</span>", "keptkept"),
    ],
)
def test_parts_of_articles(wrapper, part, text):
    html = f"<html><body><nav><a href='/'>Home</a></nav><{wrapper}>{PROSE}{part}{PROSE}</{wrapper}></body></html>"
    prose = html_text.main_text(f"<article>{PROSE}</article>")
    assert html_text.main_text(html) == " ".join(filter(None, [prose, text, prose]))


@pytest.mark.parametrize("tag", ["b", "div", "span class='x'", "a href='/'"])
def test_unclosed_tags_take_little_time(tag):
    start = time.process_time()
    text = html_text.main_text(f"<article>{PROSE}" + f"<{tag}>word, word. " * 20_000 + "</article>")
    assert text.count("word") == 40_000 and time.process_time() - start < 10


def test_tables_with_nulls_and_without_rows(spark):
    rows = [(1, "u1", None, "t"), (2, None, "", "t"), (2, "u3", f"<article>{PROSE}</article>", None), (None, "u4", "plain &amp; simple", "t")]
    pages = spark.createDataFrame(rows, "page_id: bigint, url: string, html: string, text: string")
    found = html_text.extract_text(pages).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(i, url, t, len(t)) for i, url, t in ((r[0], r[1], html_text.main_text(r[2] or "")) for r in rows)], key=str
    )
    assert {r.url: r.text for r in found}["u4"] == "plain & simple"
    assert html_text.extract_text(pages.limit(0)).count() == 0
