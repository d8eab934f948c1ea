"""User recommendations, their outcomes and typed tags on hand-sized tables.  Users and texts are made up for the tests."""

from __future__ import annotations

import collections
import datetime

import pandas as pd
import pytest

from fixtures import scores
from tagspace import schemas
from tagspace.operators import tag_texts
from tagspace.operators import vectors as vec

DAY = [datetime.datetime(2024, 1, day, tzinfo=datetime.timezone.utc) for day in range(1, 10)]


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.TAG_EVENTS)


@pytest.fixture(scope="module")
def vectors(spark):
    return vec.truncated_unit_vectors(vec.clean_scores(scores(spark))).checkpoint()


def test_texts_match_by_normal_form(spark):
    dictionary = spark.createDataFrame([(1, "Space Opera"), (2, "space opera"), (3, "café"), (4, "cafe")], schemas.GENOME_TAGS)
    typed = ["space opera", " SPACE \t opera ", "café", "CAFE", "cafe!", "", "　"]
    log = events(spark, [(user, 1, text, DAY[0]) for text in typed for user in (1, 2, 2)] + [(1, 1, None, DAY[0])])
    matches = tag_texts.match_texts(log.select("tag").distinct().where("tag is not null"), dictionary)
    found = {r.tag: (r.applications, r.users, r.match, r.tag_id) for r in tag_texts.text_usage(log.distinct(), matches).collect()}
    assert found == {"space opera": (2, 2, "exact", 2), " SPACE \t opera ": (2, 2, "variant", 1), "café": (2, 2, "variant", 3),
                     "CAFE": (2, 2, "variant", 4), "cafe!": (2, 2, "none", None), "": (2, 2, "none", None), "　": (2, 2, "none", None)}
    stored = tag_texts.with_tag_ids(log, matches).collect()
    assert len(stored) == 15 and sum(r.tag is None and r.tag_id is None for r in stored) == 1


def test_missing_tags_name_the_tag_on_the_same_items(spark):
    dictionary = spark.createDataFrame([(1, "space"), (2, "calm")], schemas.GENOME_TAGS)
    log = events(spark, [(1, item, "Space", DAY[0]) for item in (1, 2, 3)] + [(1, 4, "calm", DAY[0])] +
                 [(user, item, text, DAY[0]) for user, text in ((1, "Rockets"), (2, " rockets")) for item in (1, 2, None)] + [(3, 9, "odd", DAY[0])])
    found = {r.tag_form: (r.applications, r.users, r.items, r.nearest_tag_id, r.overlap) for r in tag_texts.missing_tags(log, dictionary).collect()}
    assert found == {"rockets": (6, 2, 2, 1, pytest.approx(100 * 2 / 6 ** 0.5)), "odd": (1, 1, 1, None, None)}


def test_normal_forms_are_worked_out_per_text_not_per_event(spark):
    log = events(spark, [(1, 1, "Space", DAY[0]), (2, 1, "rockets", DAY[0])])
    found = tag_texts.missing_tags(log, spark.createDataFrame([(1, "space")], schemas.GENOME_TAGS))
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cells", [3, 10 ** 6])
def test_shared_items_match_a_count_over_pairs(monkeypatch, cells):
    monkeypatch.setattr(tag_texts, "CELLS_AT_ONCE", cells)
    forms, tags = [[5, 8], [8], [5, 7, 8], [7]], [[0, 2], [1], [0], [2, 1]]
    blocks = tag_texts._shared_items(3)(iter([pd.DataFrame({"forms": forms, "tags": tags})]))
    pairs = collections.Counter((form, tag) for some, others in zip(forms, tags, strict=True) for form in some for tag in others)
    assert pd.concat(blocks).groupby(["form_id", "idx"])["shared"].sum().to_dict() == pairs
