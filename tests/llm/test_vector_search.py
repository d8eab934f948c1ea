"""Vector search over many lists against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tagspace.llm import vector_search


@pytest.mark.parametrize("spread", [0.3, 0.001])
def test_many_lists_find_five_near_ones_for_every_query(spark, spread):
    chooser = np.random.default_rng(15)
    centres = chooser.normal(size=(300, 16))
    vectors = centres[chooser.integers(0, 300, 3000)] + spread * chooser.normal(size=(3000, 16))
    vectors[:4] = 5 * np.eye(16)[:4]
    table = spark.createDataFrame([(at, vector.tolist(), 1) for at, vector in enumerate(vectors)], "vec_id long, embedding array<double>, list int")
    rows = vector_search.nearest_vectors(table, "vec_id % 50 = 0", list_rows=8).collect()
    scaled = vector_search.unit(vectors)
    found = 0
    for query in range(0, 3000, 50):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        cosines = scaled @ scaled[query]
        assert [rank for rank, *_ in own] == [1, 2, 3, 4, 5]
        assert [score for *_, score in own] == pytest.approx(cosines[[at for _, at, _ in own]].tolist())
        cosines[query] = -2
        found += sum(score >= np.sort(cosines)[-5] - 1e-9 for *_, score in own)
    assert found >= 0.9 * len(rows) == 0.9 * 300


def test_lists_and_queries_dealt_in_parts_find_the_same(spark, monkeypatch):
    chooser = np.random.default_rng(16)
    table = spark.createDataFrame([(at, vector.tolist()) for at, vector in enumerate(chooser.normal(size=(300, 6)))], "vec_id long, embedding array<double>")
    search = lambda: sorted(map(tuple, vector_search.nearest_vectors(table, "vec_id % 5 = 0", list_rows=100).collect()))
    whole = search()
    monkeypatch.setattr(vector_search, "PART_ROWS", 16)
    assert len(whole) == 300
    assert search() == whole
