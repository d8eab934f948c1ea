"""Search, links, tag menus and display columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import catalogue, requests, scores
from tagspace.functions import colour, score_text, strength
from tagspace.operators import catalog
from tagspace.operators import vectors as vec
from tagspace.operators.requests import valid_requests


@pytest.fixture(scope="module")
def vectors(spark):
    return vec.truncated_unit_vectors(vec.clean_scores(scores(spark)))


@pytest.mark.parametrize("text, expected", [("HARBOR", [1, 2]), ("%", [4]), ("", [1, 2, 3, 4, 5, 7]),
                                            ("zzz", []), ("_", [])])
def test_search_titles_is_literal_and_case_insensitive(spark, text, expected):
    assert [r.item_id for r in catalog.search_titles(catalogue(spark), text).collect()] == expected


def test_search_titles_limit_keeps_smallest_ids(spark):
    assert [r.item_id for r in catalog.search_titles(catalogue(spark), "", 2).collect()] == [1, 2]


def test_item_links(spark):
    got = {r.item_id: r.imdb_url for r in catalog.item_links(catalogue(spark)).collect()}
    assert got[1] == "https://www.imdb.com/title/tt0000042/"
    assert got[3] == "https://www.imdb.com/title/tt12345678/"
    assert got[7] is None


def test_tag_menus(spark, vectors):
    reqs = requests(spark)
    tags = {r.seed_id: r.tags for r in catalog.item_tags(vectors, reqs).collect()}
    assert tags == {1: ["a", "b"], 6: ["b"], 99: []}
    absent = sorted((r.seed_id, r.tag) for r in catalog.absent_tags(vectors, reqs).collect())
    assert absent == [(1, "c"), (6, "a"), (6, "c"), (99, "a"), (99, "b"), (99, "c")]
    assert [(r.tag, r.tag_order) for r in catalog.all_tags(vectors).orderBy("tag").collect()] == \
        [("a", 1), ("b", 2), ("c", 3)]


def test_unknown_critique_tags(spark, vectors):
    # Made-up requests with a case variant, a repeat, an unknown tag and a NULL element.
    rows = [(1, 1, 1, ["A", "c", "c", None], ["zz"], None, None), (2, 1, 1, None, None, None, None),
            (3, 1, None, ["q"], None, None, None)]
    reqs = spark.createDataFrame(rows, requests(spark).schema)
    got = sorted(tuple(r) for r in catalog.unknown_critique_tags(vectors, valid_requests(reqs)).collect())
    assert got == [(1, "boost", "A"), (1, "drop", "zz")]


def test_search_tags_is_case_sensitive(spark):
    tags = spark.createDataFrame([(1, "ghost"), (2, "Ghost"), (3, "rock & roll"), (4, "host")], "tag_id long, tag string")
    assert sorted(r.tag_id for r in catalog.search_tags(tags, "ghost|&").collect()) == [1, 3]


@pytest.mark.parametrize("score, band, shade", [
    (65.01, "Excellent", "rainbow"), (65.0, "Strong", "green"), (60.01, "Strong", "green"),
    (60.0, "Average", "orange"), (50.01, "Average", "orange"), (50.0, "Weak", "grey"), (-72.0, "Weak", "grey")])
def test_strength_bands_are_strict(spark, score, band, shade):
    row = spark.createDataFrame([(score,)], "s double").select(
        strength("s").alias("b"), colour("s").alias("c"), score_text("s").alias("t")).first()
    assert (row.b, row.c) == (band, shade)
    assert row.t == f"{score:.2f}"


def test_valid_requests_defaults_and_quarantine(spark):
    from tagspace.operators.requests import quarantined_requests
    rows = [(1, 1, 5, None, None, None, None), (1, 1, 5, None, None, None, None), (2, 1, None, None, None, 3, None),
            (3, 1, 5, ["x"], None, 0, None), (4, 1, 5, ["b", "a", "b"], [], 20, None)]
    reqs = spark.createDataFrame(rows, requests(spark).schema)
    valid = {r.request_id: r for r in valid_requests(reqs).collect()}
    assert set(valid) == {1, 4}
    assert (valid[1].k, valid[1].boost, valid[1].drop) == (10, [], [])
    assert valid[4].boost == ["b", "a", "b"]
    refused = {r.request_id: r.reason for r in quarantined_requests(reqs).collect()}
    assert refused == {2: "seed_id is NULL", 3: "k is below 1"}
    assert reqs.where(F.col("request_id") == 1).count() == 2
