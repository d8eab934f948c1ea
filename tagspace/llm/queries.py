"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagspace.llm import (
    decontamination,
    extraction,
    lexical_search,
    licences,
    mixing,
    near_duplicates,
    ngram_model,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)

#: Hosts with path prefixes whose pages are wanted or not.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fold(folds: int) -> Column:
    """A document's fold by the CRC of its doc_id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in the folder TOKENIZER_DIR."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.token_counts(table(spark, data_dir, "documents"), pieces)


def source_schedule(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn over the sources by code point, null last.

    Sources of weight 5 fade over the training, the others grow.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    named = docs.select(F.col("source").cast("string").alias("source")).distinct().withColumn("weight", F.element_at(
        F.array(*map(F.lit, (5.0, 2.0, 1.0))), (order % 3 + 1).cast("int")))
    return named.withColumn("tilt", F.when(F.col("weight") == 5, -0.4).otherwise(0.4))


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = table(spark, data_dir, "documents")
    mix = mixing.training_mix(docs, source_schedule(docs), count_words(F.col("text")))
    return mix.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                      F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_repeats")).alias("taken"),
                      F.col("mix_moments").alias("moments"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").filter(document_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (document_fold(5) == 0).alias("held_out"), "score", "predicted")


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document's text; a tenth of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    return ngram_model.score_texts(docs, document_fold(10) != 0).withColumn("held_out", document_fold(10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licences.scan_licences(table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def extract_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extraction.extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_texts(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
