"""Shelves: every item on the most similar one, all of them used."""

from __future__ import annotations

import numpy as np
import pytest

from fixtures import scores
from tagspace.operators import clusters
from tagspace.operators import vectors as vec
from tagspace.operators.shelves import item_shelves
from tagspace.plans import inputs, serving


def check(vectors, rows, shelves):
    """Labels and similarities follow from the items of each shelf; returns the share of items on their best shelf."""
    table = vectors.toPandas().pivot(index="item_id", columns="tag", values="unit_score").fillna(0.0)
    found = {row.item_id: row for row in rows}
    assert set(found) == set(table.index) and len(rows) == len(found)
    shelf = np.array([found[item].shelf for item in table.index])
    used = np.unique(shelf)
    assert len(used) == min(shelves, len(table))
    centres = np.array([table.to_numpy()[shelf == s].sum(axis=0) for s in used])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    likeness = 100 * table.to_numpy() @ centres.T
    own = likeness[np.arange(len(table)), np.searchsorted(used, shelf)]
    assert [found[item].centre_similarity for item in table.index] == pytest.approx(own)
    for at, s in enumerate(used):
        labels = {found[item].label for item in table.index[shelf == s]}
        assert len(labels) == 1 and centres[at, table.columns.get_loc(labels.pop())] == pytest.approx(centres[at].max())
    return (likeness.max(axis=1) <= own + 1e-9).mean()


@pytest.mark.parametrize("scale, name", [("sf0.001", "tag_scores"), ("sf0.01", "tag_scores"), ("sf0.01", "clustered_scores"), ("odd", "tag_scores")])
def test_items_stand_on_their_most_similar_shelf(spark, testdata_root, scale, name):
    folder = f"{testdata_root}/{scale}"
    v = vec.build_vectors(inputs.table(spark, folder, name), inputs.table(spark, folder, "suppressed_tags")).checkpoint()
    assert check(v, item_shelves(v).collect(), 20) >= 0.99


def test_job_places_catalogued_items_only(spark, sf001):
    items = {row.item_id for row in serving.item_shelves(spark, sf001).collect()}
    catalogued = {row.item_id for row in inputs.table(spark, sf001, "catalogue").collect()}
    assert items and items <= catalogued


def test_equal_items_fill_all_shelves(spark):
    rows = [(item, tag, 0.9) for item in range(9) for tag in ("a", "b")] + [(20, "c", 0.8), (21, "c", 0.8)]
    v = vec.truncated_unit_vectors(vec.clean_scores(scores(spark, rows)))
    assert check(v, item_shelves(v, 5).collect(), 5) >= 0.99
    assert item_shelves(v.limit(0)).collect() == []


def test_items_outside_the_fitting_sample_settle_too(spark, testdata_root):
    folder = f"{testdata_root}/sf0.01"
    v = vec.build_vectors(inputs.table(spark, folder, "clustered_scores"), inputs.table(spark, folder, "suppressed_tags")).checkpoint()
    index = clusters.tag_index(v)
    packed = clusters.packed_vectors(v, index).checkpoint()
    centres = clusters.fit_centres(packed, index.count(), 12, 50, sample_items=60)
    settled = clusters.settle(packed, centres, 0.0, 100)
    first, last = (clusters.assigned(packed, c).toPandas().set_index("item_id")["group"] for c in (centres, settled))
    matrix = clusters.dense(packed.toPandas(), index.count(), np.float64)
    own = clusters.scaled(clusters.sums_by_group(matrix, last[packed.toPandas()["item_id"]].to_numpy(), len(centres)))
    assert (matrix @ own.T).argmax(axis=1).tolist() == last[packed.toPandas()["item_id"]].tolist()
    assert (first != last).any()
