"""Validate logged recommendation requests and reduce them to distinct queries.

A request is valid when its seed is known (not NULL) and ``k`` is NULL or at
least 1; retries are exact copies and count once.  Invalid requests are kept
with a reason so a job can quarantine them.

Many requests ask the same question: a popular seed may be the seed of a
large share of all requests, and most requests carry no critique.  Two
requests with the same seed, the same set of boost tags and the same set of
effective drop tags get the same ranking, so the ranking is computed once per
distinct *query signature* ``(seed_id, boost_set, drop_set)`` with the largest
``k`` asked for it, and fanned out to the requests afterwards.  This collapses
hot seeds before any expensive join instead of shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspace.functions.columns import clean_tag_list

DEFAULT_K = 10
SIGNATURE = ["seed_id", "boost_set", "drop_set"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (retries are exact copies)."""
    return requests.dropDuplicates(["request_id"])


def invalid_reason() -> F.Column:
    return (
        F.when(F.col("request_id").isNull(), F.lit("request_id is NULL"))
        .when(F.col("seed_id").isNull(), F.lit("seed_id is NULL"))
        .when(F.col("k").isNotNull() & (F.col("k") < 1), F.lit("k is below 1"))
    )


def quarantined_requests(requests: DataFrame) -> DataFrame:
    """Invalid requests, once each, with the reason they were refused."""
    return distinct_requests(requests).withColumn("reason", invalid_reason()) \
        .where(F.col("reason").isNotNull())


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with defaults applied: ``k`` NULL becomes 10, NULL lists become empty.

    Lists are otherwise kept as given (order, repeats, case and spacing).
    """
    empty = F.array().cast("array<string>")
    return (
        distinct_requests(requests)
        .where(invalid_reason().isNull())
        .select(
            "request_id", "user_id", "seed_id",
            F.coalesce("boost", empty).alias("boost"),
            F.coalesce("drop", empty).alias("drop"),
            F.coalesce(F.col("k"), F.lit(DEFAULT_K).cast("bigint")).alias("k"),
            "requested_at",
        )
    )


def with_signature(requests: DataFrame) -> DataFrame:
    """Add the query signature: distinct sorted boost tags, and drop tags that are not boosted.

    A tag in both lists is boosted; repeats collapse; NULL elements are ignored.
    """
    boost_set = clean_tag_list("boost")
    return requests.withColumn("boost_set", boost_set).withColumn(
        "drop_set",
        F.filter(clean_tag_list("drop"), lambda t: ~F.array_contains(F.col("boost_set"), t)),
    )


def is_critiqued() -> F.Column:
    return (F.size("boost_set") > 0) | (F.size("drop_set") > 0)


def query_signatures(requests: DataFrame) -> DataFrame:
    """Distinct signatures of signed requests, each with the largest ``k`` asked for it."""
    return requests.groupBy(*SIGNATURE).agg(F.max("k").alias("k"))
