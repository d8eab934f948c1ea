"""Ranked search against a version that scores every text for every query, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tagspace.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def ranked_by_scoring_all(docs, queries, k):
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    held = [count for _, count in counts if count]
    n_docs, n_terms = len(held), sum(map(Counter.total, held))
    frequency = Counter(term for count in held for term in count)
    found = []
    for item_id, text in queries:
        scores = []
        for doc_id, count in counts:
            length = 25 + 75 * count.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
                        * (10**9 * count[term] // (1000 * count[term] + 8 * length)) for term in split(text) if count[term])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("slice_bytes", [300, 8 << 20])
def test_ranks_match_scoring_every_text(spark, slice_bytes):
    chooser = random.Random(4)
    words = [f"w{n}" for n in range(60)] + ["Straße", "ÉTÉ", "naïve"]
    text = lambda: " ,.-\n"[chooser.randrange(5)].join(
        words[min(int(chooser.expovariate(0.12)), 62)] for _ in range(chooser.randrange(1, 40)))
    docs = [(at, text()) for at in range(400)] + [(900 + at, "W1 w7; w50") for at in range(15)] + [(1000, None), (1001, ""), (1002, " .!")]
    queries = [(at, text()) for at in range(12)] + [(50, "w50 w50 W7"), (51, None), (52, "unseen")]
    found = lexical_search.rank_texts(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), 10, slice_bytes).collect()
    assert sorted(map(tuple, found)) == ranked_by_scoring_all(docs, queries, 10)


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "rare word", 1, 1), (3, "rare word", 1, 1), (3, "rare word", 1, 1), (4, "other", 1, 1)],
                                 "doc_id long, text string, rank int, query int")
    queries = spark.createDataFrame([(None, "rare", 2), (None, "rare", 2), (7, None, 2)], "item_id long, text string, score int")
    rows = lexical_search.rank_texts(docs, queries).orderBy("rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in rows] == [(None, 1, None), (None, 2, 3), (None, 3, 3)]
    assert lexical_search.rank_texts(docs.limit(0), queries).collect() == []
    assert lexical_search.rank_texts(docs, queries.limit(0)).collect() == []


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 2)
    words = spark.createDataFrame([(at, f"w{at}") for at in range(5)], "doc_id long, text string")
    rows = lexical_search.rank_texts(words, words.withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r["item_id"], r["doc_id"]) for r in rows) == [(at, at) for at in range(5)]
