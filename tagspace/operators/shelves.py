"""Browse a catalogue without a seed: shelves of similar items, each named by its strongest tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspace.operators.clusters import assigned, fit_centres, packed_vectors, settle, tag_index
from tagspace.session import checkpoint_dir

#: Share of items that may be closer to another shelf's centre than to their own's.
MOVING_SHARE = 0.005
#: Passes over all items until the shelves are stable; a catalogue below the fitting sample needs two.
MAX_ROUNDS = 200


def fill_empty(groups: DataFrame, placed: DataFrame, shelves: int) -> DataFrame:
    """Let the least typical items of shared shelves fill shelves that nobody is on.

    ``placed`` rates every item's fit (item_id, group, centre_similarity).
    Empty shelves occur when items have equal vectors, and are few.
    """
    used = {row["group"] for row in groups.select("group").distinct().collect()}
    empty = sorted(set(range(shelves)) - used)
    if not empty:
        return groups
    typical = Window.partitionBy("group").orderBy(F.desc("centre_similarity"), "item_id")
    spare = placed.withColumn("n", F.row_number().over(typical)).filter("n > 1") \
        .orderBy("centre_similarity", "item_id").limit(len(empty)).select("item_id").collect()
    moves = placed.sparkSession.createDataFrame(
        [(row["item_id"], shelf) for row, shelf in zip(spare, empty, strict=False)], "item_id long, moved int")
    return groups.join(F.broadcast(moves), "item_id", "left").select("item_id", F.coalesce("moved", "group").alias("group"))


def on_shelves(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """item_id, group, label and centre_similarity under the centres of the given groups."""
    rows = vectors.join(groups, "item_id")
    shelf = Window.partitionBy("group")
    sums = rows.groupBy("group", "tag").agg(F.sum("unit_score").alias("total"))
    centres = sums.select(
        "group", "tag", (F.col("total") / F.sqrt(F.sum(F.col("total") * F.col("total")).over(shelf))).alias("weight"),
        F.first("tag").over(shelf.orderBy(F.desc("total"), "tag")).alias("label"))
    return rows.join(centres, ["group", "tag"]).groupBy("item_id", "group", "label").agg(
        (F.sum(F.col("unit_score") * F.col("weight")) * 100.0).alias("centre_similarity"))


def item_shelves(vectors: DataFrame, shelves: int = 20) -> DataFrame:
    """Every item of ``vectors`` on one of ``shelves`` shelves of similar items.

    A shelf's centre is the sum of its items' vectors, scaled to length 1; all
    but at most ``MOVING_SHARE`` of the items are on the shelf with the most
    similar centre.  Returns item_id, shelf (from 0), label (the strongest tag
    of the centre) and centre_similarity (100 for an item equal to it).  All
    shelves are used; with fewer items than shelves each item has its own.
    """
    checkpoint_dir(vectors.sparkSession)
    index = tag_index(vectors).checkpoint()
    packed = packed_vectors(vectors, index).checkpoint()
    used = min(shelves, packed.limit(shelves).count())
    if used:
        centres = settle(packed, fit_centres(packed, index.count(), used, MAX_ROUNDS), MOVING_SHARE, MAX_ROUNDS)
        groups = assigned(packed, centres).checkpoint()
        groups = fill_empty(groups, on_shelves(vectors, groups), used)
    else:
        groups = packed.select("item_id", F.lit(0).alias("group"))
    return on_shelves(vectors, groups).select("item_id", F.col("group").cast("bigint").alias("shelf"), "label", "centre_similarity")
