"""Corpus operators on small rows made up for the tests, with nulls, repeats and clashing column names."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagspace.llm import (
    decontamination,
    extraction,
    licences,
    mixing,
    near_duplicates,
    ngram_model,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)

DOCS = "doc_id long, text string, source string, key string, id long, n long"


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(at, text, source, "x", 1, 2) for at, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, a null id and a null source."""
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "one", "b"), (5, "word " * 50_000, "b"), (6, "Same text here", "a"),
            (6, "Same text here", "a"), (None, "no id at all", "a")]
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], DOCS)


def operators(spark):
    benchmark = spark.createDataFrame([(1, "same text here"), (2, None), (None, "")], "item_id long, text string")
    schedule = spark.createDataFrame([("a", 1.0, 0.4), ("b", 2.0, -0.4), (None, 1.0, 0.0)], "source string, weight double, tilt double")
    labels = spark.createDataFrame([(4, 1), (6, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    return {
        "tokens": lambda docs: token_counts.token_counts(docs, {"▁": -1.0, "o": -2.0}),
        "language": lambda docs: ngram_model.score_texts(docs, F.col("doc_id") > 3),
        "duplicates": near_duplicates.near_duplicates,
        "licences": licences.scan_licences,
        "mix": lambda docs: mixing.training_mix(docs, schedule, F.length("text")),
        "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)),
        "benchmark": lambda docs: decontamination.find_benchmark_items(docs, benchmark),
    }


@pytest.mark.parametrize("name", ["tokens", "language", "duplicates", "licences", "mix", "toxicity", "benchmark"])
def test_odd_rows_and_empty_tables(spark, odd, name):
    run = operators(spark)[name]
    rows = run(odd).collect()
    assert len(rows) == (2 if name == "benchmark" else 8) or name == "benchmark" and len(rows) == 1
    assert run(odd.limit(0)).collect() == []


def test_token_counts_match_a_search_over_all_segmentations(spark):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.5, "▁a": -3.2, "ba": -3.1, "bab": -4.0}
    chooser = random.Random(1)
    texts = ["".join(chooser.choice("ab ") for _ in range(12)).strip() for _ in range(30)]

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(pieces[word[:n]] + best(word[n:])[0], -1 + best(word[n:])[1]) for n in range(1, 4) if word[:n] in pieces]
        return max(ways, key=lambda way: (round(way[0], 9), way[1]))

    expected = [sum(-best(word.replace(" ", "▁"))[1] for word in token_counts.PRE_TOKEN.findall(" " + text)) if text else 0 for text in texts]
    rows = token_counts.token_counts(documents(spark, texts), pieces).orderBy("doc_id").collect()
    assert [row["n_tokens"] for row in rows] == expected


def test_mix_caps_and_shares_again(spark):
    docs = documents(spark, ["x" * 10] * 40, "a").union(documents(spark, ["x" * 10] * 60, "b"))
    schedule = spark.createDataFrame([("a", 9.0, 0.5), ("b", 1.0, -0.5)], "source string, weight double, tilt double")
    rows = mixing.training_mix(docs, schedule, F.length("text"), max_repeats=2).collect()
    taken = {source: sum(r["mix_size"] * r["mix_repeats"] for r in rows if r["source"] == source) for source in "ab"}
    assert taken == {"a": 800, "b": 200}
    assert all(0 <= moment <= 1 for row in rows for moment in row["mix_moments"])


def test_mix_comes_in_training_order(spark):
    docs = documents(spark, ["x" * 10] * 50, "a").union(documents(spark, ["x" * 10] * 50, "b"))
    schedule = spark.createDataFrame([("a", 9.0, 0.5), ("b", 1.0, -0.5)], "source string, weight double, tilt double")
    rows = mixing.training_mix(docs, schedule, F.length("text")).collect()
    first = [min(row["mix_moments"], default=2.0) for row in rows]
    assert len(rows) == 100 and first == sorted(first) and first[-1] == 2.0
    assert {row["source"] for row in rows[:30]} == {"a", "b"}


def test_pipeline_mix_keeps_rows_without_an_id_of_their_own(spark):
    rows = [(None, f"null {n}", "a") for n in range(3)] + [(7, f"seven {n}", "a") for n in range(4)] + [(8, "eight 0", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "moment"]
    assert sorted(row["text"] for row in mixed.collect()) == sorted(text for _, text, _ in rows)


def test_near_duplicates_match_all_pairs(spark):
    chooser = random.Random(2)
    base = [str(chooser.randrange(60)) for _ in range(40)]
    texts = []
    for _ in range(60):
        words = list(base)
        for _ in range(chooser.randrange(6)):
            words[chooser.randrange(40)] = str(chooser.randrange(10_000))
        texts.append(" ".join(words))
    sets = [set(zip(words, words[1:])) for words in (text.split() for text in texts)]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=2).orderBy("doc_id").collect()
    assert [row["component_id"] for row in rows] == group


def test_benchmark_item_inside_a_long_document(spark):
    item = " ".join(f"w{n}" for n in range(30))
    partly = " ".join(f"w{n}" for n in range(28))
    docs = documents(spark, ["filler " * 500 + item.upper() + " more" * 500, partly, " ".join(f"w{n}" for n in range(15))])
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["shared"]) for r in found.collect()} == {(0, 7, 26), (1, 7, 24)}


def test_toxicity_sees_through_substitutes():
    model = toxicity.ToxicityModel({"idiot": 3.0, "trash": 2.0}, toxicity.EXCEPTIONS)
    weight = lambda text: toxicity.features(text, model.automaton())[1]
    wide = "".join(chr(ord(letter) + 0xFEE0) for letter in "IDIOT")
    assert weight("you 1d10t") == weight("you іdiot") == weight("you idio7") == weight(f"you {wide}") > 0
    assert weight("a trash can") == 0 < weight("what trash")


def test_licence_places_and_notice(spark):
    text = "Licensed under the Apache License, Version 2.0. See apache-license."
    row = licences.scan_licences(documents(spark, [text, "nothing"])).orderBy("doc_id").first()
    assert (row["n_base"], row["first_word"], row["last_word"], row["labels"]) == (2, 3, 9, "apache,apache-2.0")


def test_url_rules_longest_wins(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.example.org/en/12?x"), (2, "http://example.org"), (3, None), (4, "no host"), (4, "https://x.com/")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block"), (None, "/", "block")], "host string, path string, verdict string")
    found = sorted((r["page_id"], r["host"], r["rule"] or "", r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect())
    assert found == [(1, "a.example.org", "example.org/en/1", "block"), (2, "example.org", "", "allow"), (3, "", "", "allow"),
                     (4, "", "", "allow"), (4, "x.com", "", "allow")]
    assert url_filter.judge_urls(pages, rules.limit(0)).count() == 5


def test_main_text_without_menus(spark):
    page = ("<html><body><nav><a>Menu</a></nav><article><h1>T&amp;t</h1><p>One <b>two<br>three<p>Four&nbsp;five</article>"
            "<div class='comments'>Hi</div><footer>End</footer>")
    rows = spark.createDataFrame([(1, "http://a.b/1", page), (2, None, None), (3, "http://a.b/2", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extraction.extract_main_text(rows).collect()}
    assert found == {1: "T&t\nOne two three\nFour five", 2: "", 3: ""}


def main_texts(spark, pages):
    rows = [(at, "http://a.b/", f"<html><body>{page}</body></html>") for at, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [row["text"] for row in extraction.extract_main_text(table).orderBy("page_id").collect()]


def test_main_text_of_pages_without_an_article_beside_others_with_one(spark):
    pages = ["<article><p>One</article>", "<div><p>Two</div>", "<div><p>Three</div>"]
    assert main_texts(spark, pages) == ["One", "Two", "Three"]


def test_main_text_of_copies_and_shared_subheadings(spark):
    assert main_texts(spark, ["<p>Moved"] * 4) == ["Moved"] * 4
    pages = [f"<h1>Site</h1><div>Start {n}</div><h2>Details</h2><p>End {n}" for n in range(4)]
    assert main_texts(spark, pages) == [f"Start {n}\nDetails\nEnd {n}" for n in range(4)]


def test_main_text_inside_named_layout_containers(spark):
    reply = "<div class='comments'><article>Reply</article></div>"
    pages = [f"<div class='with-sidebar'><main><div id='has-header'><article><p>Text</article></div>{reply}</main><p>Side</div>",
             "<aside><article>Teaser</article></aside><div class='no-nav'><main>Other</main></div>"]
    assert main_texts(spark, pages) == ["Text", "Other"]


def test_nearest_vectors_match_all_pairs(spark):
    chooser = np.random.default_rng(5)
    vectors = chooser.normal(size=(120, 8))
    vectors[7] = vectors[3]
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)] + [(500, None), (550, [0.0] * 8), (600, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    scaled = vector_search.unit(vectors)
    cosines = scaled @ scaled.T
    found = vector_search.nearest_vectors(table, "vec_id % 50 = 0", k=5).collect()
    for query in (0, 50, 100):
        order = [at for at in np.lexsort((np.arange(120), -cosines[query].round(12))) if at != query][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == order
    assert {r["query_id"] for r in found} == {0, 50, 100}
    assert vector_search.nearest_vectors(table.limit(0), "vec_id % 50 = 0").collect() == []
