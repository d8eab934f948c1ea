"""Declared schemas of the input tables and of the stored tables jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

CATALOGUE = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("imdb_id", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
])

GENOME_TAGS = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

TAG_SCORES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

SUPPRESSED_TAGS = T.StructType([
    T.StructField("tag", T.StringType()),
])

TAG_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("applied_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("seed_id", T.LongType()),
    T.StructField("boost", T.ArrayType(T.StringType())),
    T.StructField("drop", T.ArrayType(T.StringType())),
    T.StructField("k", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

INPUTS = {
    "catalogue": CATALOGUE,
    "genome_tags": GENOME_TAGS,
    "tag_scores": TAG_SCORES,
    "clustered_scores": TAG_SCORES,
    "suppressed_tags": SUPPRESSED_TAGS,
    "tag_events": TAG_EVENTS,
    "requests": REQUESTS,
}
