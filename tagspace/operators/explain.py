"""Explain similarity scores tag by tag.

An explanation of a (seed, candidate) pair lists the union of both vectors'
tags with the raw scores of each side (the seed's after its critique, NULL on
the side lacking the tag) and ``tag_percentage = 100 x seed unit x candidate
unit``, which is NULL unless both have the tag.  Contributions are score
points: they sum to the pair's similarity score, not to 100.

The two sides of a single pair are aligned by a union and one aggregation on
the tag.  For many pairs both vectors are joined to the pair as maps and
aligned within its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXPLANATION_COLUMNS = ["tag", "lhs_tag_score", "rhs_tag_score", "tag_percentage"]


def _align(lhs: DataFrame, rhs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lhs``/``rhs``: keys, tag, score, unit_score.  Returns one row per key and tag."""
    keys = list(keys)
    null = F.lit(None).cast("double")
    left = lhs.select(*keys, "tag", F.col("score").alias("lhs_tag_score"), F.col("unit_score").alias("_lu"),
                      null.alias("rhs_tag_score"), null.alias("_ru"))
    right = rhs.select(*keys, "tag", null.alias("lhs_tag_score"), null.alias("_lu"),
                       F.col("score").alias("rhs_tag_score"), F.col("unit_score").alias("_ru"))
    both = left.unionByName(right).groupBy(*keys, "tag").agg(
        F.max("lhs_tag_score").alias("lhs_tag_score"), F.max("_lu").alias("_lu"),
        F.max("rhs_tag_score").alias("rhs_tag_score"), F.max("_ru").alias("_ru"),
    )
    return both.select(
        *keys, "tag", "lhs_tag_score", "rhs_tag_score",
        (F.col("_lu") * F.col("_ru") * 100.0).alias("tag_percentage"),
    )


def explain_order() -> list:
    """Shared tags by contribution (negative ones last), then seed-only tags by
    the seed's score, then candidate-only tags; ties by tag."""
    return [F.col("tag_percentage").desc_nulls_last(), F.col("lhs_tag_score").desc_nulls_last(),
            F.col("tag").asc()]


def explain_pair(lhs_vector: DataFrame, rhs_vector: DataFrame) -> DataFrame:
    """Explanation of one pair, with ``explain_order`` 1..n.

    Both inputs are single vectors (at most a few dozen rows each), so the
    final numbering runs in one small task by construction.
    """
    aligned = _align(lhs_vector.withColumn("_pair", F.lit(0)), rhs_vector.withColumn("_pair", F.lit(0)), ["_pair"])
    numbered = aligned.withColumn("explain_order", F.row_number().over(
        Window.partitionBy("_pair").orderBy(*explain_order())).cast("bigint"))
    return numbered.select(*EXPLANATION_COLUMNS, "explain_order")


def _by_tag(vectors: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row per vector with its raw and unit scores as a map from the tag."""
    cells = vectors.groupBy(*keys, "tag").agg(F.max("score").alias("score"), F.max("unit_score").alias("unit_score"))
    return cells.groupBy(*keys).agg(F.map_from_entries(
        F.collect_list(F.struct("tag", F.struct("score", "unit_score")))).alias(name))


def explain_pairs(seed_vectors: DataFrame, vectors: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explanations of many pairs in one job, one row per pair.

    ``seed_vectors``: ``keys``, tag, score, unit_score (one seed vector per key);
    ``pairs``: ``keys``, ``item_id``; ``vectors``: candidate vectors.  Returns
    the rows of ``pairs`` with ``explanation``, an array of the explanation
    columns.  Both vectors of a pair meet whole, so tags are aligned in place
    and neither they nor the pairs are shuffled tag by tag.
    """
    keys = list(keys)
    met = pairs.join(_by_tag(seed_vectors, keys, "_lhs"), keys, "left").join(
        _by_tag(vectors, ["item_id"], "_rhs"), "item_id", "left")
    none = F.array().cast("array<string>")
    tags = F.array_union(F.coalesce(F.map_keys("_lhs"), none), F.coalesce(F.map_keys("_rhs"), none))
    sides = F.transform(tags, lambda t: F.struct(
        t.alias("tag"), F.try_element_at("_lhs", t).alias("l"), F.try_element_at("_rhs", t).alias("r")))
    return met.withColumn("explanation", F.transform(sides, lambda s: F.struct(
        s["tag"].alias("tag"), s["l"]["score"].alias("lhs_tag_score"), s["r"]["score"].alias("rhs_tag_score"),
        (s["l"]["unit_score"] * s["r"]["unit_score"] * 100.0).alias("tag_percentage")))).drop("_lhs", "_rhs")
