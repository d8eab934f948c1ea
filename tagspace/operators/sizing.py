"""Size checks that read a bounded number of rows.

A side is broadcast explicitly only when its size is proven small: either
structurally (the caller knows the side has a fixed bound, such as one seed
vector) or by a bounded check: counting at most ``max_rows + 1`` rows reads
only that many, whatever the table size.  Everywhere else the planner decides
from size statistics (``spark.sql.autoBroadcastJoinThreshold``) and AQE from
measured shuffle sizes, shuffling any side beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows



#: Rows of a few dozen bytes that every task can hold.
SMALL_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` for a join with a large table: broadcast if it has at most ``max_rows`` rows.

    It is read for the count and again for the join, so it should be stored or cheap.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
