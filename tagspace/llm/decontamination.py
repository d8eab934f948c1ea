"""Benchmark passages inside documents: a MinHash containment search with exact confirmation.

A test item is far smaller than most documents, so sketches of equal size would
share nothing.  Instead an item's sketch grows with its size, and a document's
with the document: the item keeps its shingles with the smallest hashes, as
many as its size takes for a document that contains ``percent`` % of it to hold
at least one of them, and the document keeps all shingles whose hashes are as
small as those of any item.  The longer the items, the fewer these are.
Documents that share an entry with an item are then compared with it on all of
its shingles.

Everything runs as Spark SQL expressions; documents are read once for the
search, and only candidates are read again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspace.session import checkpoint_dir

#: Sketch entries that are sent to every task; a larger benchmark is joined by shuffling.
MAX_BROADCAST_ROWS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-cased words, which are runs of digits, letters and anything beyond ASCII."""
    words = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` consecutive words of an array column."""
    starts = F.slice(F.col(words), 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda first, at: F.xxhash64(
        F.lit(size), first, *(F.get(F.col(words), at + step) for step in range(1, size))))


def sketched_items(benchmark: DataFrame, shingle_words: int, percent: int, misses: float) -> DataFrame:
    """item, item_id, length (words per shingle), all its shingles and its sketch.

    A copy that keeps ``percent`` % of an item's n shingles lacks at most the
    others, so one more than those can't all be missing.  Items of a size for
    which that is more than needed keep just enough of the smallest hashes for
    all of them to be missing with probability ``misses``.
    """
    words = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             word_hashes(F.col("text").cast("string")).alias("words")).filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(shingle_words))
    by_length = F.coalesce(*(F.when(length == size, shingles("words", size)) for size in range(1, shingle_words + 1)))
    items = words.select("item_id", length.alias("length"), F.array_distinct(by_length).alias("shingles")).distinct()
    lost = F.floor(F.size("shingles") * (100 - percent) / 100)
    enough = math.ceil(math.log(misses) / math.log(1 - percent / 100)) if percent < 100 else 1
    return items.select(
        F.monotonically_increasing_id().alias("item"), "*",
        F.slice(F.array_sort("shingles"), F.lit(1), F.least(lost + 1, F.lit(enough)).cast("int")).alias("sketch"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80,
                         misses: float = 1e-12) -> DataFrame:
    """Documents that hold at least ``percent`` % of a benchmark item's shingles.

    Returns doc_id, item_id, shared (distinct shingles of the item in the
    document), item_shingles and containment (their ratio), one row per
    document and item.  Items of fewer than ``shingle_words`` words are looked
    for as one run of all their words; items and documents without words
    (null, empty) match nothing, nor do rows without a doc_id.  Rows that
    repeat a doc_id or an item count once; extra columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    items = sketched_items(benchmark, shingle_words, percent, misses).checkpoint()
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect())
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))

    def with_shingles(rows: DataFrame, *keys: str) -> DataFrame:
        words = rows.select(*keys, word_hashes(F.col("text")).alias("words"))
        return words.select(*keys, F.concat(F.array().cast("array<bigint>"), *(shingles("words", size) for size in lengths)).alias("found"))

    sketch = items.select("item", F.explode("sketch").alias("shingle"))
    largest = F.lit(sketch.agg(F.max("shingle")).first()[0]).cast("long")
    if sketch.count() <= MAX_BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    # explode() would have the optimiser test each array for being empty below the projection, by computing it again.
    hits = with_shingles(texts, "doc_id").select("doc_id", F.explode_outer("found").alias("shingle")).filter(
        F.col("shingle") <= largest).join(sketch, "shingle")
    candidates = hits.select("doc_id", "item").distinct().checkpoint()

    wanted = candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    held = with_shingles(texts.join(wanted, "doc_id"), "doc_id", "items")
    pairs = held.select("doc_id", "found", F.explode("items").alias("item")).join(items, "item")
    shared = F.size(F.array_intersect("shingles", "found"))
    return pairs.select("doc_id", "item_id", shared.alias("shared"), F.size("shingles").alias("item_shingles")).filter(
        F.col("shared") * 100 >= F.col("item_shingles") * percent).groupBy("doc_id", "item_id").agg(
        F.max("shared").alias("shared"), F.max_by("item_shingles", "shared").alias("item_shingles")).withColumn(
        "containment", F.col("shared") / F.col("item_shingles"))
