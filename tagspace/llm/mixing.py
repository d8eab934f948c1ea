"""Curriculum mixing: documents in training order under source weights that change over time.

Every source has a weight at the start and at the end of training; between
them it changes linearly.  The integral of a weight over time is the source's
share of all tokens, and its cumulative value is the source's token demand.
Inverting that demand gives each document the moment at which its tokens are
due, and sorting by this moment mixes the sources as scheduled.

Documents of a source queue in hashed order.  The queue's running totals come
from buckets of it, so no task holds a whole source.  If a source must give
more than it has, its queue repeats up to ``max_repeats`` times; the last,
partial pass skips documents that no longer fit, so that the source ends close
to its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tagspace.session import checkpoint_dir

#: Documents of one source that one task queues.
BUCKET_ROWS = 10_000


def token_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target``: tokens each source gives, in proportion to ``weight`` and summing to all tokens.

    No target exceeds ``max_repeats`` times ``source_size``; what a source
    can't give is shared again by weight among the others.  Sources are
    ordered by how soon they run out, so one pass finds who is capped.  One
    row per source, in one task.
    """
    cap = F.lit(float(max_repeats)) * F.col("source_size")
    order = Window.orderBy((cap / F.col("weight")).asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = sources.withColumn("level", left / F.sum("weight").over(after))
    fits = F.col("level") <= cap / F.col("weight")
    level = level.withColumn("level", F.max(F.when(fits, F.col("level"))).over(everything))
    return level.withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap))).drop("level")


def due_moment(share: Column, tilt: Column) -> Column:
    """Time (0 to 1) by which a source has given ``share`` of its tokens.

    Its weight runs from 1 - tilt to 1 + tilt times the average, so the share
    given by time t is (1 - tilt) t + tilt t^2; this is the inverse.
    """
    start = 1 - tilt
    return F.least(F.lit(1.0), 2 * share / (start + F.sqrt(start * start + 4 * tilt * share)))


def plain_columns(docs: DataFrame) -> list[Column]:
    """Columns that tell rows apart in a hash, so that rows without a doc_id or with the same one spread too."""
    return [F.col(f"`{field.name}`") for field in docs.schema if isinstance(field.dataType, AtomicType)]


def training_mix(docs: DataFrame, schedule: DataFrame, size: Column, max_repeats: int = 3, row_key: str | None = None) -> DataFrame:
    """Every document with its place in the training mix.

    ``schedule`` holds source, weight (above 0) and tilt (-1 to 1: how much
    the weight grows from start to end); a null source is a source of its own,
    and a source without a row there is left out.  ``size`` is a document's
    tokens.  Returns doc_id, source, mix_size, mix_source_size, mix_target,
    mix_repeats (how often the document is taken) and mix_moments
    (when, from 0 to 1, one per repeat), range-sorted by each document's first
    moment; documents that aren't taken come last.

    Documents of size 0 are taken as often as their source is complete and add
    nothing.  Repeated rows are documents of their own; reruns agree.

    ``row_key`` names a column of longs that tells all rows apart, also those
    without a doc_id or with the same one; it is returned too.
    """
    keys = [row_key] if row_key else []
    spark = docs.sparkSession
    checkpoint_dir(spark)
    small = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(size.cast("long"), F.lit(0).cast("long")).alias("mix_size"),
        F.xxhash64(*plain_columns(docs), F.lit("mix")).alias("mix_hash"), *keys).checkpoint()

    sources = small.groupBy("source").agg(F.sum("mix_size").alias("source_size"), F.count("*").alias("rows"))
    schedule = schedule.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"), "tilt")
    sources = token_targets(sources.join(schedule, F.col("source").eqNullSafe(F.col("of"))).drop("of"), max_repeats)
    sources = sources.withColumn("buckets", F.ceil(F.col("rows") / BUCKET_ROWS)).checkpoint()
    bucket = F.pmod(F.col("mix_hash"), F.col("buckets"))
    plan = sources.select(F.col("source").alias("of"), "source_size", "target", "tilt", "buckets")
    queued = small.join(plan, F.col("source").eqNullSafe(F.col("of")), "inner").drop("of").withColumn("bucket", bucket)

    totals = queued.groupBy("source", "bucket").agg(F.sum("mix_size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    totals = totals.select(F.col("source").alias("of"), F.col("bucket").alias("at"), "before").checkpoint()
    queued = queued.join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at"))).drop("of", "at")

    def queue(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mix_hash", "doc_id", "mix_size", *keys])
        size, target = group["source_size"].iloc[0], group["target"].iloc[0]
        passes = min(max_repeats, int(target // size)) if size else 0
        place = group["before"].iloc[0] + group["mix_size"].cumsum() - group["mix_size"]
        # What the last, partial pass still wants when this bucket's turn comes.
        wanted = target - passes * size - group["before"].iloc[0] if passes < max_repeats else 0.0
        repeats = []
        for tokens in group["mix_size"]:
            fits = 0 < tokens <= wanted
            wanted -= tokens * fits
            repeats.append(passes + fits)
        # One document more if the source ends closer to its target with it.
        left = [abs(tokens - wanted) if tokens and taken == passes else wanted
                for tokens, taken in zip(group["mix_size"], repeats, strict=True)]
        if min(left) < wanted:
            repeats[left.index(min(left))] += 1
        return pd.DataFrame({**{key: group[key] for key in keys}, "doc_id": group["doc_id"], "mix_hash": group["mix_hash"], "mix_size": group["mix_size"],
                             "source": group["source"], "mix_source_size": size, "mix_target": target,
                             "tilt": group["tilt"], "place": place, "mix_repeats": repeats})

    placed = queued.groupBy("source", "bucket").applyInPandas(
        queue, "doc_id long, mix_hash long, mix_size long, source string, mix_source_size long, mix_target double, "
               "tilt double, place long, mix_repeats int" + "".join(f", `{key}` long" for key in keys))
    share = lambda turn: F.least(F.lit(1.0), (turn * F.col("mix_source_size") + F.col("place")) / F.col("mix_target"))
    moments = F.when(F.col("mix_repeats") > 0, F.transform(
        F.sequence(F.lit(0), F.col("mix_repeats") - 1),
        lambda turn: F.coalesce(due_moment(share(turn), F.col("tilt")), F.lit(0.0)))).otherwise(F.array().cast("array<double>"))
    first = F.try_element_at("mix_moments", F.lit(1))
    return placed.withColumn("mix_moments", moments).drop("tilt", "place", "mix_hash").orderBy(first.asc_nulls_last(), "doc_id")


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column of a table has it."""
    while name.lower() in (other.lower() for other in taken):
        name += "_"
    return name


def in_training_order(docs: DataFrame, mix: DataFrame, row_key: str) -> DataFrame:
    """The documents taken, repeats included, range-sorted by their moment.

    Columns: those of ``docs`` without ``row_key``, and last the moment, under
    the name ``moment`` or, where ``docs`` has such a column, one with
    underscores added.  Rows are matched by ``row_key``, which must be stored
    with ``docs``, not computed anew.
    """
    moment = free_name(docs.columns, "moment")
    due = mix.select(F.col(row_key), F.col("mix_moments").alias(moment))
    return docs.join(due, row_key).withColumn(moment, F.explode(moment)).drop(row_key).orderBy(moment, "doc_id")
