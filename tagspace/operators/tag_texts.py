"""Match the tag texts that users typed to the tag dictionary.

Texts that differ only in case, white space at the ends, runs of white space
or Unicode composition have the same normal form; accents and punctuation
count.  Normal forms are worked out once per distinct text, not per event.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagspace.operators.sizing import small_side
from tagspace.session import checkpoint_dir

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Numbers of a matrix that a task fills at once.
CELLS_AT_ONCE = 4_000_000
_RUNS = re.compile(f"[{WHITE_SPACE}]+")


def normal_text(text: str) -> str:
    """Lower case, composed (NFC), no white space at the ends and single spaces inside."""
    return _RUNS.sub(" ", unicodedata.normalize("NFC", text.lower())).strip(" ")


@F.pandas_udf(StringType())
def normal_form(texts: pd.Series) -> pd.Series:
    return texts.map(normal_text, na_action="ignore")


def match_texts(texts: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Distinct texts (``tag``) with their match in the dictionary.

    match is "exact" if the dictionary holds the text itself, "variant" if it
    holds one of the same normal form (the smallest tag_id of several), else
    "none" with a NULL tag_id.
    """
    dictionary = genome_tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.min("tag_id").alias("exact_id"))
    forms = dictionary.withColumn("form", normal_form("tag")).groupBy("form").agg(F.min("exact_id").alias("variant_id"))
    matched = texts.withColumn("form", normal_form("tag")).join(dictionary, "tag", "left").join(forms, "form", "left")
    return matched.select(
        "tag", F.when(F.col("exact_id").isNotNull(), "exact").when(F.col("variant_id").isNotNull(), "variant").otherwise("none").alias("match"),
        F.coalesce("exact_id", "variant_id").alias("tag_id"))


def with_tag_ids(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct events with the tag_id of their text; events without a match or a tag stay, without a tag_id."""
    known = matches.where(F.col("tag_id").isNotNull()).select("tag", "tag_id")
    return events.distinct().join(known, "tag", "left").select(*events.columns, "tag_id")


def text_usage(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Applications and users of every text in distinct events, beside its match.

    Events are counted per text and user first, so a text that very many
    events share is summed from one row per user.
    """
    per_user = events.where(F.col("tag").isNotNull()).groupBy("tag", "user_id").agg(F.count("*").alias("n"))
    usage = per_user.groupBy("tag").agg(F.sum("n").alias("applications"), F.count("*").alias("users"))
    return usage.join(matches, "tag").select("tag", "applications", "users", "match", "tag_id")


def _shared_items(width: int):
    """How many items of a block each form shares with each of ``width`` dictionary tags."""

    def count(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, CELLS_AT_ONCE // max(1, width))
        for block in blocks:
            for top in range(0, len(block), step):
                items = block.iloc[top:top + step]
                marked = np.zeros((len(items), width), np.int32)
                np.add.at(marked, (np.repeat(np.arange(len(items)), items["tags"].map(len)), np.concatenate(items["tags"].to_numpy())), 1)
                forms = np.concatenate(items["forms"].to_numpy())
                order = np.argsort(forms, kind="stable")
                forms, place = forms[order], np.repeat(np.arange(len(items)), items["forms"].map(len))[order]
                for start in range(0, len(forms), step):
                    some, first = np.unique(forms[start:start + step], return_index=True)
                    sums = np.add.reduceat(marked[place[start:start + step]], first)
                    at, tag = np.nonzero(sums)
                    yield pd.DataFrame({"form_id": some[at], "idx": tag, "shared": sums[at, tag]})

    return count


def missing_tags(events: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """How widely texts without any dictionary tag are used, and the tag that marks the same items.

    One row per normal form that no dictionary tag has: applications, users
    and items of its texts, and the tag_id whose items overlap most (cosine of
    both sets of items, times 100; ties: smallest tag_id), NULL if no item is
    shared.  Shared items are counted per block of items, as sums of the rows
    that hold each item's dictionary tags.  Repeated events are
    only told apart for texts that the dictionary lacks: the others are needed
    as marks on items alone.
    """
    checkpoint_dir(events.sparkSession)
    # Stored first: else the optimizer filters every event by its normal form.
    texts = events.select("tag").where(F.col("tag").isNotNull()).distinct().withColumn("form", normal_form("tag")).checkpoint()
    texts = texts.where(F.col("form") != "")
    dictionary = genome_tags.where(F.col("tag").isNotNull()).select("tag_id", normal_form("tag").alias("form")).checkpoint()
    forms = texts.join(dictionary, "form", "left_anti").select("form").distinct().withColumn("form_id", F.monotonically_increasing_id()).checkpoint()
    unknown = small_side(texts.join(forms, "form").select("tag", "form_id"))
    rows = events.join(unknown, "tag").distinct().groupBy("form_id", "item_id", "user_id").agg(F.count("*").alias("n")).checkpoint()
    per_user = rows.groupBy("form_id", "user_id").agg(F.sum("n").alias("n"))
    usage = per_user.groupBy("form_id").agg(F.sum("n").alias("applications"), F.count("*").alias("users"))
    missing = rows.where(F.col("item_id").isNotNull()).select("form_id", "item_id").distinct()
    sizes = missing.groupBy("form_id").agg(F.count("*").alias("items"))

    tags = dictionary.select("tag_id").distinct().withColumn("idx", (F.row_number().over(Window.orderBy("tag_id")) - 1).cast("int")).checkpoint()
    numbered = dictionary.join(tags, "tag_id").select("form", "idx")
    in_dictionary = small_side(texts.join(dictionary, "form", "left_semi"))
    known = events.where(F.col("item_id").isNotNull()).join(in_dictionary, "tag").select("form", "item_id").distinct() \
        .join(numbered, "form").groupBy("item_id").agg(F.collect_list("idx").alias("tags")).checkpoint()
    known_sizes = known.select(F.explode("tags").alias("idx")).groupBy("idx").agg(F.count("*").alias("known_items"))
    shared = missing.groupBy("item_id").agg(F.collect_list("form_id").alias("forms")).join(known, "item_id").select("forms", "tags") \
        .mapInPandas(_shared_items(tags.count()), "form_id long, idx int, shared long").groupBy("form_id", "idx").agg(F.sum("shared").alias("shared"))
    overlap = 100.0 * F.col("shared") / F.sqrt(F.col("items") * F.col("known_items"))
    order = Window.partitionBy("form_id").orderBy(F.round("overlap", 9).desc(), "idx")
    nearest = shared.join(known_sizes, "idx").join(sizes, "form_id").withColumn("overlap", overlap) \
        .withColumn("n", F.row_number().over(order)).where("n = 1").join(tags, "idx").select("form_id", F.col("tag_id").alias("nearest_tag_id"), "overlap")
    return usage.join(forms, "form_id").join(sizes, "form_id", "left").join(nearest, "form_id", "left").select(
        F.col("form").alias("tag_form"), "applications", "users", F.coalesce("items", F.lit(0).cast("long")).alias("items"),
        "nearest_tag_id", "overlap")
