"""Build the sparse item tag vectors.

Order of the build: clean, suppress, threshold, rank, cut, normalise.
Suppressed tags never take one of an item's ``max_tags`` slots, and the norm
of a truncated vector covers the surviving tags only.

Partitioning: every step after cleaning is per item, so the cleaned scores are
hash-partitioned on ``item_id`` once and the duplicate removal, the top-n
window and the norm window all reuse that one shuffle.  The blocklist is tiny
and broadcast after a bounded size check, so the anti join keeps the item
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspace.functions.columns import is_valid_score

MIN_SCORE = 0.6
MAX_TAGS = 40


def valid_scores(tag_scores: DataFrame) -> DataFrame:
    """Score rows with item, tag and a usable (not NULL, not NaN) score."""
    return tag_scores.select("item_id", "tag", "score").where(
        F.col("item_id").isNotNull() & F.col("tag").isNotNull() & is_valid_score("score")
    )


def clean_scores(tag_scores: DataFrame) -> DataFrame:
    """Distinct usable score rows (repeated rows are exact copies).

    The de-duplication combines map-side before its shuffle, so however many
    copies a row has, each input partition sends it once.
    """
    return valid_scores(tag_scores).dropDuplicates(["item_id", "tag", "score"])


def blocklist(suppressed_tags: DataFrame) -> DataFrame:
    """Distinct non-NULL blocklist entries; a NULL entry suppresses nothing."""
    return suppressed_tags.select("tag").where(F.col("tag").isNotNull()).distinct()


def suppress_tags(scores: DataFrame, suppressed_tags: DataFrame) -> DataFrame:
    """Remove rows whose tag equals a blocklist entry exactly (case, spaces, Unicode form count).

    Repeated entries need no de-duplication for an anti join; NULL entries
    never match.
    """
    entries = suppressed_tags.select("tag").where(F.col("tag").isNotNull())
    return scores.join(entries, "tag", "left_anti").select("item_id", "tag", "score")


def unit_vectors(scores: DataFrame) -> DataFrame:
    """L2-normalise each item's scores over all of its rows.

    ``unit_score`` is NULL for an item whose squares sum to 0.  The sums of
    squares come from an aggregation per item joined back to the rows.
    """
    norms = scores.groupBy("item_id").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("_norm"))
    return scores.join(norms, "item_id").select(
        "item_id", "tag", "score", F.try_divide(F.col("score"), F.col("_norm")).alias("unit_score"))


def _unit_within_items(scores: DataFrame) -> DataFrame:
    """Normalise rows already limited to a few per item with a window on the item."""
    norm = F.sqrt(F.sum(F.col("score") * F.col("score")).over(Window.partitionBy("item_id")))
    return scores.withColumn("unit_score", F.try_divide(F.col("score"), norm))


def top_tags(scores: DataFrame, min_score: float = MIN_SCORE, max_tags: int = MAX_TAGS) -> DataFrame:
    """Each item's strongest tags: score strictly above ``min_score``, at most
    ``max_tags`` per item, ranked by score descending then tag.

    Rows above the threshold are hash-partitioned by item into exactly
    ``spark.sql.shuffle.partitions`` partitions; the rank and norm windows
    reuse that shuffle, and because the count is explicit the vectors keep
    that parallelism instead of being coalesced into a few partitions when
    they are small, which matters because every vector row fans out into
    many similarity products downstream.
    """
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("tag").asc())
    above = scores.where(F.col("score") > F.lit(min_score))
    partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        above.repartition(partitions, "item_id")
        .withColumn("tag_rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("tag_rank") <= max_tags)
    )


def truncated_unit_vectors(scores: DataFrame, min_score: float = MIN_SCORE,
                           max_tags: int = MAX_TAGS) -> DataFrame:
    """Sparse unit vectors used for similarity: top tags, normalised over the survivors."""
    kept = top_tags(scores, min_score, max_tags).drop("tag_rank")
    return _unit_within_items(kept)


def build_vectors(tag_scores: DataFrame, suppressed_tags: DataFrame, min_score: float = MIN_SCORE,
                  max_tags: int = MAX_TAGS) -> DataFrame:
    """Raw score table and blocklist to the truncated unit vectors ``V``."""
    kept = suppress_tags(clean_scores(tag_scores), suppressed_tags)
    return truncated_unit_vectors(kept, min_score, max_tags)


def build_full_vectors(tag_scores: DataFrame, suppressed_tags: DataFrame) -> DataFrame:
    """Raw score table and blocklist to the full unit vectors (no threshold, no cap)."""
    return unit_vectors(suppress_tags(clean_scores(tag_scores), suppressed_tags))


def vector_build_audit(tag_scores: DataFrame, suppressed_tags: DataFrame, catalogue: DataFrame,
                       min_score: float = MIN_SCORE, max_tags: int = MAX_TAGS) -> DataFrame:
    """Per item of the score table, what each build step kept or removed.

    One pass over the distinct rows: each row is flagged invalid, suppressed
    or above the threshold, and a single aggregation per item (combined
    map-side) counts the flags.  The catalogue flag comes from a left outer join on distinct
    catalogue ids.
    """
    rows = tag_scores.select("item_id", "tag", "score").where(F.col("item_id").isNotNull()) \
        .dropDuplicates(["item_id", "tag", "score"])
    block = blocklist(suppressed_tags).withColumn("blocked", F.lit(True))
    flagged = rows.join(block, "tag", "left").withColumn(
        "valid", F.col("tag").isNotNull() & is_valid_score("score"))
    counts = flagged.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if(F.col("valid") & F.col("blocked").isNotNull()).alias("n_suppressed"),
        F.count_if(F.col("valid") & F.col("blocked").isNull() & (F.col("score") > min_score)).alias("n_above"),
    )
    catalogued = catalogue.select("item_id").where(F.col("item_id").isNotNull()).distinct() \
        .withColumn("in_catalogue", F.lit(True))
    return (
        counts.join(catalogued, "item_id", "left")
        .select(
            "item_id", "n_rows", "n_invalid", "n_suppressed", "n_above",
            F.least(F.col("n_above"), F.lit(max_tags).cast("bigint")).alias("n_kept"),
            (F.col("n_above") > max_tags).alias("capped"),
            F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
        )
    )


def catalogue_coverage(catalogue: DataFrame, tag_scores: DataFrame, vectors: DataFrame) -> DataFrame:
    """Where each item occurs: catalogue, usable scores, vectors.

    Items with a vector but no catalogue entry can be seeds but never results;
    catalogue entries without a vector can never be served as seeds.
    """
    cat = catalogue.select("item_id").where(F.col("item_id").isNotNull()).distinct() \
        .withColumn("in_catalogue", F.lit(True))
    scored_ids = tag_scores.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    scored = valid_scores(tag_scores).select("item_id").distinct().withColumn("has_scores", F.lit(True))
    vec = vectors.select("item_id").distinct().withColumn("has_vector", F.lit(True))
    ids = cat.select("item_id").unionByName(scored_ids).distinct()
    joined = ids.join(cat, "item_id", "left").join(scored, "item_id", "left").join(vec, "item_id", "left")
    return joined.select(
        "item_id",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_catalogue", "has_scores", "has_vector")]
    )
