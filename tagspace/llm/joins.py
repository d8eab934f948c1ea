"""Joins of whole rows with the ids that an operator decided on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspace.session import checkpoint_dir

#: Rows of an id table that are sent to every task; a larger one is joined by shuffling.
MAX_BROADCAST_ROWS = 2_000_000


def sized(ids: DataFrame) -> DataFrame:
    """The table, computed once and marked for a broadcast if it is small enough."""
    checkpoint_dir(ids.sparkSession)
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is not among ``ids``; rows without a doc_id stay."""
    return docs.join(sized(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)
