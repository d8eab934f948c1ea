"""Connected components of the tag correlation graph, by min-label propagation.

Every tag starts with its own text as label; each round a tag takes the
smallest label among itself and its neighbours, then jumps to the label of
that label (pointer jumping), which shortens long chains geometrically.  When
no label changes, each component carries its smallest tag.  Each round is a
join and an aggregation on the edge table, and its result is checkpointed to
the session's shared checkpoint folder, so the lineage stays one round deep
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspace.session import checkpoint_dir

MAX_ROUNDS = 200


def connected_components(edges: DataFrame, src: str = "lhs_tag", dst: str = "rhs_tag") -> DataFrame:
    """Component label (smallest member) of every node that has an edge.

    Returns ``node``, ``component``.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    links = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    for _ in range(MAX_ROUNDS):
        offered = links.join(labels.withColumnRenamed("node", "a"), "a").select(
            F.col("b").alias("node"), "component", F.lit(None).cast("string").alias("_prev"))
        own = labels.select("node", "component", F.col("component").alias("_prev"))
        lowest = own.unionByName(offered).groupBy("node").agg(
            F.min("component").alias("component"), F.max("_prev").alias("_prev"))
        hop = lowest.select(F.col("node").alias("component"), F.col("component").alias("_hop"))
        jumped = F.least(F.col("component"), F.coalesce(F.col("_hop"), F.col("component")))
        updated = lowest.join(hop, "component", "left").select(
            "node", jumped.alias("component"), (jumped < F.col("_prev")).alias("_changed")).checkpoint()
        labels = updated.select("node", "component")
        if updated.where("_changed").limit(1).count() == 0:
            return labels
    raise RuntimeError("label propagation did not converge")


def redundant_tag_groups(pairs: DataFrame) -> DataFrame:
    """Groups of tags linked by chains of strong correlation, with one tag to keep.

    ``pairs`` are correlated tag pairs.  Each tag in a component of at least two
    tags gets the component's smallest tag as ``keep_tag``, the component size,
    and ``proposed_suppress`` when it is not the kept tag.
    """
    components = connected_components(pairs)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("tag"), F.col("component").alias("keep_tag"),
        F.col("group_size").cast("bigint").alias("group_size"),
        (F.col("node") != F.col("component")).alias("proposed_suppress"))
