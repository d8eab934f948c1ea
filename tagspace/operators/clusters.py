"""Groups of items with similar tag vectors, found by spherical k-means.

Centres are dense rows over the tag vocabulary, which the tag dictionary
bounds, so a table of centres is small however many items there are.  They are
first fitted on a bounded sample of items; :func:`settle` then lets all items
move until the groups are stable.  Items are assigned inside Arrow batches by
one matrix product with the centres.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items on which centres are fitted at most; the other items are only assigned.
SAMPLE_ITEMS = 100_000


def tag_index(vectors: DataFrame) -> DataFrame:
    """Dense 0-based index of the vocabulary (bounded by the tag dictionary)."""
    return vectors.select("tag").distinct().withColumn(
        "idx", (F.row_number().over(Window.orderBy("tag")) - 1).cast("int"))


def packed_vectors(vectors: DataFrame, index: DataFrame) -> DataFrame:
    """One row per item: its tag indices and unit scores as parallel arrays."""
    cells = vectors.join(index, "tag").groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "unit_score"))).alias("cells"))
    return cells.select("item_id", F.transform("cells", lambda c: c["idx"]).alias("idx"),
                        F.transform("cells", lambda c: c["unit_score"]).alias("val"))


def dense(block: pd.DataFrame, width: int, dtype: type = np.float32) -> np.ndarray:
    """The packed vectors of a block as rows of a matrix."""
    matrix = np.zeros((len(block), width), dtype)
    if len(block):
        rows = np.repeat(np.arange(len(block)), block["idx"].map(len).to_numpy())
        matrix[rows, np.concatenate(block["idx"].to_numpy())] = np.concatenate(block["val"].to_numpy())
    return matrix


def scaled(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def sums_by_group(matrix: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
    order = np.argsort(groups, kind="stable")
    present, starts = np.unique(groups[order], return_index=True)
    sums = np.zeros((k, matrix.shape[1]), matrix.dtype)
    if len(present):
        sums[present] = np.add.reduceat(matrix[order], starts, axis=0)
    return sums


def fit_centres(packed: DataFrame, width: int, k: int, rounds: int, sample_items: int = SAMPLE_ITEMS) -> np.ndarray:
    """``k`` centres of the sample items (all items if there are no more than ``sample_items``).

    The sample holds the items with the least hash of their id, so reruns
    agree.  A group that loses all items restarts at the item that fits its
    own group worst.
    """
    sample = packed.orderBy(F.xxhash64("item_id"), "item_id").limit(sample_items).toPandas()
    items = dense(sample, width, np.float64)
    k = min(k, len(items))
    centres = items[:k].copy()
    groups = None
    for _ in range(rounds):
        likeness = items @ centres.T
        moved = likeness.argmax(axis=1)
        own = likeness[np.arange(len(items)), moved]
        sizes = np.bincount(moved, minlength=k)
        for empty in np.flatnonzero(sizes == 0):
            worst = int(np.where(sizes[moved] > 1, own, np.inf).argmin())
            sizes[moved[worst]] -= 1
            moved[worst], own[worst], sizes[empty] = empty, np.inf, 1
        if groups is not None and (moved == groups).all():
            break
        groups = moved
        centres = scaled(sums_by_group(items, groups, k))
    return centres


def assigned(packed: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each item's most similar centre: item_id, group."""

    def assign(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            likeness = dense(block, centres.shape[1], np.float64) @ centres.T
            yield pd.DataFrame({"item_id": block["item_id"], "group": likeness.argmax(axis=1)})

    return packed.mapInPandas(assign, "item_id long, group int")


def settle(packed: DataFrame, centres: np.ndarray, moving_share: float, rounds: int) -> np.ndarray:
    """Centres that all items but ``moving_share`` of them keep when centres become the means of their items.

    Each round is one pass over the items: it sums the vectors of every group
    and counts the items that the round before would have put elsewhere.
    """
    k, width = centres.shape
    before = None
    for _ in range(rounds):
        def gather(blocks: Iterator[pd.DataFrame], now: np.ndarray = centres, last: np.ndarray | None = before) -> Iterator[pd.DataFrame]:
            sums, moved, items = np.zeros((k, width)), 0, 0
            for block in blocks:
                matrix = dense(block, width, np.float64)
                groups = (matrix @ now.T).argmax(axis=1)
                sums += sums_by_group(matrix, groups, k)
                items += len(block)
                moved += len(block) if last is None else int((groups != (matrix @ last.T).argmax(axis=1)).sum())
            rows, columns = np.nonzero(sums)
            yield pd.DataFrame({"group": [-1, -2, *rows], "idx": [0, 0, *columns], "total": [moved, items, *sums[rows, columns]]})

        totals = packed.mapInPandas(gather, "group int, idx int, total double").groupBy("group", "idx").agg(
            F.sum("total").alias("total")).toPandas()
        counts = totals[totals["group"] < 0].set_index("group")["total"]
        if before is not None and counts.get(-1, 0) <= moving_share * counts.get(-2, 0):
            return before
        cells = totals[totals["group"] >= 0]
        sums = np.zeros((k, width))
        sums[cells["group"], cells["idx"]] = cells["total"]
        emptied = ~sums.any(axis=1)
        before, centres = centres, np.where(emptied[:, None], centres, scaled(sums))
    return before if before is not None else centres
