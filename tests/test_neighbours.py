"""Approximate neighbours against the exact all-items ranking."""

from __future__ import annotations

import numpy as np
import pytest

from fixtures import scores
from tagspace.operators import vectors as vec
from tagspace.plans import inputs, serving


def recall_and_scores(exact_rows, approx_rows):
    exact = {(r.seed_id, r.item_id): r.similarity_score for r in exact_rows}
    approx = {(r.seed_id, r.item_id): r.similarity_score for r in approx_rows}
    hits = sum(1 for pair in exact if pair in approx)
    return hits / max(1, len(exact)), exact, approx


def test_index_recall_and_cost_on_grouped_items(spark, testdata_root):
    """Most true neighbours are found while few items are compared, also when lists are split into small blocks."""
    folder = f"{testdata_root}/sf0.01"
    rows = {r.seed_id: r for r in serving.approx_similar_items_recall(spark, folder, block_items=16).collect()}
    v = vec.build_vectors(inputs.table(spark, folder, "clustered_scores"), inputs.table(spark, folder, "suppressed_tags"))
    table = v.toPandas().pivot(index="item_id", columns="tag", values="unit_score").fillna(0.0)
    assert set(rows) == set(table.index)
    scores = (100 * table.to_numpy() @ table.to_numpy().T).round(9)
    ids = list(table.index)
    for at, seed in enumerate(ids):
        scores[at, at] = -1
        last = np.sort(scores[at])[-10]
        returned = [scores[at, ids.index(item)] for item in rows[seed].returned_items]
        assert (rows[seed].exact_n, rows[seed].found_n) == (10, sum(score >= last - 1e-8 for score in returned))
        assert len(returned) == 10 and returned == pytest.approx(sorted(returned, reverse=True), abs=1e-8)
    assert sum(r.found_n for r in rows.values()) >= 0.9 * sum(r.exact_n for r in rows.values())
    assert sum(r.compared_n for r in rows.values()) <= 0.5 * len(rows) ** 2
