"""Catalogue and vocabulary lookups behind the search box and critique menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspace.functions.columns import imdb_url

SEARCH_LIMIT = 20


def search_titles(catalogue: DataFrame, text: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Case-insensitive literal substring search of titles; the ``limit`` smallest ids.

    No wildcards, trimming or Unicode normalisation; NULL titles never match
    and the empty text matches every title.  The filter runs before the
    de-duplication, and the final ordered limit keeps at most ``limit`` rows
    per partition before merging.
    """
    needle = text.lower()
    matches = catalogue.select("item_id", "title", "imdb_id").where(
        F.col("item_id").isNotNull() & F.col("title").isNotNull()
        & F.lower(F.col("title")).contains(F.lit(needle))
    )
    return matches.dropDuplicates(["item_id"]).orderBy("item_id").limit(limit)


def item_links(catalogue: DataFrame) -> DataFrame:
    """Each catalogued item with its external title page link."""
    items = catalogue.select("item_id", "title", "imdb_id").where(F.col("item_id").isNotNull()) \
        .dropDuplicates(["item_id"])
    return items.select("item_id", "title", imdb_url("imdb_id").alias("imdb_url"))


def vocabulary(vectors: DataFrame) -> DataFrame:
    """Distinct tags that occur in any vector."""
    return vectors.select("tag").distinct()


def all_tags(vectors: DataFrame) -> DataFrame:
    """The vocabulary in ascending code-point order with its 1-based position.

    The vocabulary is bounded by the tag dictionary (hundreds of tags), so the
    single ordered numbering runs in one small task by construction.
    """
    return vocabulary(vectors).withColumn(
        "tag_order", F.row_number().over(Window.orderBy("tag")).cast("bigint"))


def requested_seeds(requests: DataFrame) -> DataFrame:
    return requests.select("seed_id").where(F.col("seed_id").isNotNull()).distinct()


def _tag_lists(vectors: DataFrame) -> DataFrame:
    """Each vectorised item's tags as a sorted array (at most 40 per item).

    The vectors are partitioned by item, so this needs no shuffle.
    """
    return vectors.groupBy("item_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))


def item_tags(vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Each requested seed's sorted vector tags; empty when it has no vector."""
    lists = _tag_lists(vectors).withColumnRenamed("item_id", "seed_id")
    return requested_seeds(requests).join(lists, "seed_id", "left").select(
        "seed_id", F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"))


def absent_tags(vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Vocabulary tags each requested seed's vector lacks ("more like" options).

    The vocabulary is a bounded scalar (one sorted array), attached to every
    seed as a scalar subquery; each seed then explodes the difference of the
    vocabulary and its own tags.  No pairwise join is formed.
    """
    vocab = vocabulary(vectors).agg(F.array_sort(F.collect_list("tag")).alias("vocab"))
    lists = _tag_lists(vectors).withColumnRenamed("item_id", "seed_id")
    seeds = requested_seeds(requests).join(lists, "seed_id", "left")
    own = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return seeds.select("seed_id", F.explode(F.array_except(vocab.scalar(), own)).alias("tag"))


def unknown_critique_tags(vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Boost and drop tags of valid requests that match no vector tag exactly.

    Such tags silently do nothing (drop) or insert a tag no candidate shares
    (boost).  ``requests`` must already be the valid, de-duplicated requests.
    """
    listed = requests.select(
        "request_id",
        F.explode(F.array(
            F.struct(F.lit("boost").alias("list"), F.col("boost").alias("tags")),
            F.struct(F.lit("drop").alias("list"), F.col("drop").alias("tags")),
        )).alias("entry"),
    ).select("request_id", "entry.list", F.explode(F.array_distinct(F.col("entry.tags"))).alias("tag")) \
        .where(F.col("tag").isNotNull())
    return listed.join(vocabulary(vectors), "tag", "left_anti").select("request_id", "list", "tag")


def search_tags(genome_tags: DataFrame, pattern: str) -> DataFrame:
    """Dictionary tags containing a match of a regular expression (unanchored, case-sensitive)."""
    return genome_tags.select("tag_id", "tag").where(F.col("tag").rlike(pattern)).distinct()
