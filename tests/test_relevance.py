"""Learned tag relevance: held-out accuracy against the per-tag mean."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tagspace.operators import relevance as rel
from tagspace.plans import inputs


def rmse(df, column):
    return math.sqrt(df.select(F.avg((F.col(column) - F.col("score")) ** 2)).first()[0])


def held_out(spark, events, scores, dictionary):
    features = rel.item_features(rel.application_counts(events, dictionary))
    labelled = rel.dictionary_scores(scores, dictionary)
    fold = F.pmod(F.xxhash64("item_id"), F.lit(5)) == 0
    train_scores, test_scores = labelled.where(~fold), labelled.where(fold)
    priors = rel.tag_priors(train_scores)
    model = rel.fit_relevance_model(rel.training_rows(train_scores, features, priors))
    test = rel.training_rows(test_scores, features, priors)
    predicted = rel.predict(model, test.drop("tag_prior").join(priors, "tag_id"))
    return rmse(predicted, "relevance"), rmse(predicted, "tag_prior")


def test_learns_a_planted_signal(spark):
    # Made-up data: items are tagged "hot" by many users exactly when its relevance is high.
    dictionary = spark.createDataFrame([(1, "hot"), (2, "cold")], "tag_id long, tag string")
    scores, events = [], []
    for item in range(400):
        high = item % 2 == 0
        scores += [(item, "hot", 0.9 if high else 0.1), (item, "cold", 0.5)]
        users = 8 if high else 1
        events += [(u, item, " Hot" if u % 3 == 0 else "hot", None) for u in range(users)]
        events += [(99, item, "cold", None)]
    events_df = spark.createDataFrame(events, "user_id long, item_id long, tag string, applied_at timestamp")
    scores_df = spark.createDataFrame(scores, "item_id long, tag string, score double")
    model_error, prior_error = held_out(spark, events_df, scores_df, dictionary)
    assert model_error < 0.5 * prior_error


def test_no_worse_than_tag_means_on_sample_tables(spark, sf001):
    events, scores = inputs.table(spark, sf001, "tag_events"), inputs.table(spark, sf001, "tag_scores")
    model_error, prior_error = held_out(spark, events, scores, inputs.table(spark, sf001, "genome_tags"))
    assert model_error <= prior_error * 1.01


def test_applications_are_counted_once_for_training_and_prediction(spark, tmp_path):
    spark.createDataFrame([(u, i, "hot", None) for u in range(3) for i in range(6)],
                          "user_id long, item_id long, tag string, applied_at timestamp").write.parquet(str(tmp_path / "events"))
    dictionary = spark.createDataFrame([(1, "hot")], "tag_id long, tag string")
    scores = spark.createDataFrame([(i, "hot", i / 10) for i in range(4)], "item_id long, tag string, score double")
    got = rel.learned_tag_relevance(spark.read.parquet(str(tmp_path / "events")), scores, dictionary, spark.range(5).toDF("item_id"))
    assert "applied_at" not in got._jdf.queryExecution().executedPlan().toString()
    assert [row.item_id for row in got.collect()] == [4]


@pytest.mark.parametrize("text", ["Ghost", " ghost", "ghost  ", "GHOST"])
def test_tag_variants_share_a_key(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(rel.tag_key("t").alias("k")).first()
    assert row.k == "ghost"
