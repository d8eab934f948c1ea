"""From raw documents to a training corpus: clean, unique, uncontaminated and mixed.

``STAGES`` names the steps in order.  Each takes the session, the documents
its predecessor kept and the data folder; ``run`` chains them over the table
``documents``, writing what each stage keeps to the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspace.llm import decontamination, mixing, near_duplicates, toxicity
from tagspace.llm.joins import sized, without
from tagspace.llm.queries import count_words, document_fold, source_schedule, table
from tagspace.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").filter(document_fold(5) != 0))
    return without(docs, toxicity.score_toxicity(docs, model).filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return without(docs, near_duplicates.near_duplicates(docs, shingle_words=5).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, decontamination.find_benchmark_items(docs, table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order under the source weights, with repeats and each one's moment.

    Rows get a stored key first, as a doc_id may be missing or stand in several rows.
    """
    keyed = f"{checkpoint_dir(spark)}/keyed-{uuid.uuid4()}"
    row = mixing.free_name(docs.columns, "mix_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(keyed)
    docs = spark.read.parquet(keyed)
    mix = mixing.training_mix(docs, source_schedule(docs), count_words(F.col("text")), row_key=row)
    return mixing.in_training_order(docs, sized(mix.filter("mix_repeats > 0").select(row, "mix_moments")), row)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the table ``documents``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
