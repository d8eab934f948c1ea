"""Main texts of pages made up for the test."""

from __future__ import annotations

import time

import pytest

from tagspace.llm import extraction


def main_texts(spark, pages):
    rows = [(at, "http://a.b/", f"<html><body>{page}</body></html>", "x", "y") for at, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string")
    return [row["text"] for row in extraction.extract_main_text(table).orderBy("page_id").collect()]


def test_names_of_article_parts_keep_their_text(spark):
    page = ("<article><h2 id='market-share'>Share</h2><p>One</p><h2 id='related-work'>Work</h2><div class='share-prices'>Prices</div>"
            "<figure><img><figcaption class='notice'>Caption</figcaption></figure><div class='share-buttons'>Like</div>"
            "<section class='comments'><p>Reply</p></section><div class='ad top'>Buy</div><p>End</p></article>")
    assert main_texts(spark, [page]) == ["Share\nOne\nWork\nPrices\nCaption\nEnd"]


def test_wrapper_drops_what_all_articles_repeat_around_their_text(spark):
    """The same lines are kept on a page of a host that has no other pages to tell them apart."""
    page = "<article><div>Our daily letter</div><h1>Title {0}</h1><h2>Summary</h2><p>Text {0}</p><address><i>Tell a friend</i></address></article>"
    assert main_texts(spark, [page.format(at) for at in range(4)]) == [f"Title {at}\nSummary\nText {at}" for at in range(4)]
    assert main_texts(spark, [page.format(0)]) == ["Our daily letter\nTitle 0\nSummary\nText 0\nTell a friend"]


@pytest.mark.parametrize("piece", ["<div>x", "<b>x<p>y</p>", "<li><i>x</li>", "<ul><li>x", "</p></div>x", "<p><b>x"])
def test_time_grows_in_line_with_unclosed_tags(piece):
    spent = []
    for size in (100_000, 1_000_000):
        start = time.process_time()
        assert sum(1 for _ in extraction.text_blocks(piece * (size // len(piece)))) >= 1
        spent.append(time.process_time() - start)
    assert spent[1] < 10 and spent[1] < 40 * max(spent[0], 0.05)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.extract_main_text(pages).collect() == []
