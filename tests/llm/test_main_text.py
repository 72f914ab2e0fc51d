"""Tests for main-text extraction on layouts unseen in training. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from idpair.llm.decision_tree import Split, fit_tree
from idpair.llm.html_blocks import split_blocks
from idpair.llm.main_text import (
    extract_main_text,
    fit_block_tree,
    extract_page_blocks,
    page_texts,
    load_sample_blocks,
)
from tests.comparison import count_row_occurrences
from tests.llm.corpora import make_df, generate_text, read_rows

FRAGMENTS = "< > </ <p> </p> <a <! <![ <!-- <br> <h1> <svg> <nav> x &# '".split()
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(4))
OTHER_TEXT = generate_text("other", 30)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>@</article>"
    f'<section id="comments"><article><p>{generate_text(1, 400)}</article></section></main>'
    f"<aside><p>{OTHER_TEXT}</aside><form><label>Mail</label><input></form><footer>{OTHER_TEXT}</footer>",
    "classes": f'<div class="cookieBar">{OTHER_TEXT}</div><ul id="top-menu">{LINKS}</ul><div>@</div>'
    f'<div class="comment"><p>{generate_text(1, 400)}</div><p class="copyright">{OTHER_TEXT}',
    "unmarked": f"<div>{OTHER_TEXT}</div><div><ul>{LINKS}</ul></div><div><div>@</div><div><h3>More</h3>"
    f"<ul>{LINKS}</ul></div></div><div><div><b>Ann</b><p>{OTHER_TEXT}</div></div><div>{OTHER_TEXT}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>@<tr><td>{generate_text(2, 9)}</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>@</div><footer>{OTHER_TEXT}</footer></form>",
    "teasers": f'<div>@</div><div><article><a href="/">{generate_text(3, 6)}</a></article></div>',
    "flat": f"<ul>{LINKS}</ul>@<ul>{LINKS}</ul><p>All rights reserved",
    "advert inside": f'<article>@<div class="ad">{OTHER_TEXT}</div><ul>{LINKS}</ul></article>',
}


def extract_block_texts(markup):
    return [block.text for block in split_blocks(markup)]


def test_extracts_articles_from_sample_pages(spark, large_dir):
    def extract_article(markup):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_rows(large_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article(markup), len(text))
        for page_id, url, markup in pages
    ]
    assert sorted(
        count_row_occurrences(page_texts(spark, large_dir)).elements()
    ) == sorted(expected)


def test_extracts_articles_from_unseen_layouts(spark):
    blocks = [
        generate_text(i, num_words) for i, num_words in enumerate([6, 45, 2, 18, 70, 5])
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    rows = [
        (0, name, f"<body>{layout.replace('@', article)}")
        for name, layout in LAYOUTS.items()
    ]
    texts_df = extract_main_text(
        make_df(spark, rows, "pages"), fit_block_tree(load_sample_blocks(spark))
    )
    expected = dict.fromkeys(LAYOUTS, "\n\n".join(blocks))
    assert dict(texts_df.select("url", "text").collect()) == expected


def test_handles_edge_case_pages_and_empty_corpus(spark, odd_corpus, empty_corpus):
    pages = read_rows(odd_corpus, "pages", "page_id", "url", "html")
    texts = page_texts(spark, odd_corpus).collect()
    assert [row[:3] for row in texts] == [
        (*page[:2], (page[2] or "")[3:]) for page in pages
    ]
    assert page_texts(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<b>b</b> &amp;&#233;&lt;p&gt;\n\t c</p>", ["ab &é<p> c"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("a<br>b<br/> <br>c<hr>d", ["a b", "c", "d"]),
        ("<p hidden>a<p>b<svg><path/><text>c</text></svg> d", ["b d"]),
        ("<![odd[x]]></div>1 < 2<p title='>'>c", ["1 < 2", "c"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless entity"),
    ],
)
def test_splits_markup_into_blocks(markup, expected):
    assert extract_block_texts(markup) == expected


def test_large_page_with_unclosed_tags_is_fully_parsed():
    assert extract_block_texts("<div><b>word </i>" * 30_000) == ["word"] * 30_000


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        text and text == text.strip()
        for text in extract_block_texts("".join(fragments))
    )


def test_tree_uses_adjacent_block_features(spark):
    markup = (
        '<p>lead in</p><p><a href="/">link</a></p><p>plain text</p><p>more text</p>'
    )
    pages_df = make_df(spark, [(1, None, markup)], "pages")
    content_label = when(col("position") != 1, col("position") > 0)
    tree = fit_block_tree(
        extract_page_blocks(pages_df).withColumn("content", content_label)
    )
    assert (
        extract_main_text(pages_df, tree).first().text.split("\n\n")[-2:]
        == extract_block_texts(markup)[2:]
    )
    assert tree.feature.startswith(("previous_", "next_"))


def test_tree_keeps_block_on_tied_or_missing_labels():
    features = {"words": np.array([1.0, 3, 3])}
    assert fit_tree(features, np.array([False, True, False]), 3) == Split(
        "words", 2, False, True
    )
    assert fit_tree({"words": np.array([])}, np.array([], bool), 3) is True
