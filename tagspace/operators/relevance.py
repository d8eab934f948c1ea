"""Learn tag relevance for items that users tagged but that have no scores.

Scored items teach a regression from how users applied each dictionary tag to
an item (how often, by how many users, what share of the item's applications)
plus the tag's mean relevance over scored items, to the item's relevance
score for that tag.  Items with applications but no scores then get a
predicted relevance for every dictionary tag, clipped to [0, 1].

Event tags match a dictionary tag after case folding, trimming and collapsing
inner white space, so "Ghost", " ghost" and "ghost" all count for "ghost".

Scale: features come from one aggregation of the event log per (item, tag)
with map-side combining, so a hot item or tag is pre-aggregated before the
shuffle.  The model is Spark ML's linear regression, fitted by distributed
tree aggregation.  The dictionary is attached to each target item as a
bounded array (a scalar subquery) and exploded, not cross joined.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspace.operators.sizing import small_side
from tagspace.operators.vectors import clean_scores
from tagspace.session import checkpoint_dir

FEATURES = ["log_apps", "log_users", "share", "log_item_apps", "tag_prior"]


def tag_key(tag: str | Column) -> Column:
    """Matching key of a tag text: lower case, trimmed, inner white space collapsed."""
    t = F.col(tag) if isinstance(tag, str) else tag
    return F.lower(F.trim(F.regexp_replace(t, r"\s+", " ")))


def application_counts(tag_events: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Per (item_id, tag_id): distinct applications and distinct users."""
    checkpoint_dir(tag_events.sparkSession)
    dictionary = genome_tags.select("tag_id", tag_key("tag").alias("_key")).distinct()
    texts = tag_events.select("tag").where(F.col("tag").isNotNull()).distinct().withColumn("_key", tag_key("tag"))
    # Numbers stand for the texts, so that events are told apart by numbers alone.
    texts = texts.join(dictionary, "_key").select("tag", "tag_id", F.monotonically_increasing_id().alias("_text")).checkpoint()
    matched = tag_events.where(F.col("item_id").isNotNull()).join(small_side(texts), "tag") \
        .select("item_id", "tag_id", "_text", "user_id", "applied_at").distinct()
    per_user = matched.groupBy("item_id", "tag_id", "user_id").agg(F.count(F.lit(1)).alias("apps"))
    return per_user.groupBy("item_id", "tag_id").agg(
        F.sum("apps").alias("apps"), F.count("user_id").alias("users"))


def item_features(counts: DataFrame) -> DataFrame:
    """Application features of each (item, tag) that was applied at least once."""
    totals = F.sum("apps").over(Window.partitionBy("item_id"))  # at most the dictionary's rows per item
    return counts.withColumn("item_apps", totals).select(
        "item_id", "tag_id",
        F.log1p("apps").alias("log_apps"), F.log1p("users").alias("log_users"),
        (F.col("apps") / F.col("item_apps")).alias("share"), F.log1p("item_apps").alias("log_item_apps"))


def dictionary_scores(tag_scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Usable raw scores of dictionary tags, keyed by ``tag_id``."""
    return clean_scores(tag_scores).join(genome_tags.select("tag_id", "tag").distinct(), "tag") \
        .select("item_id", "tag_id", "score")


def tag_priors(scores: DataFrame) -> DataFrame:
    """Mean relevance of each tag over the scored items."""
    return scores.groupBy("tag_id").agg(F.avg("score").alias("tag_prior"))


def _full_rows(items: DataFrame, genome_tags: DataFrame, features: DataFrame, priors: DataFrame) -> DataFrame:
    """Every dictionary tag for each item, with its features (0 when never applied)."""
    tag_ids = genome_tags.select("tag_id").distinct().agg(F.array_sort(F.collect_list("tag_id")).alias("ids"))
    rows = items.select("item_id", F.explode(tag_ids.scalar()).alias("tag_id"))
    item_totals = features.groupBy("item_id").agg(F.max("log_item_apps").alias("_total"))
    filled = rows.join(features.drop("log_item_apps"), ["item_id", "tag_id"], "left") \
        .join(item_totals, "item_id", "left").join(priors, "tag_id", "left")
    return filled.select(
        "item_id", "tag_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("log_apps", "log_users", "share")],
        F.coalesce(F.col("_total"), F.lit(0.0)).alias("log_item_apps"),
        F.coalesce(F.col("tag_prior"), F.lit(0.0)).alias("tag_prior"))


def training_rows(scores: DataFrame, features: DataFrame, priors: DataFrame) -> DataFrame:
    """Scored (item, tag) rows of items that were tagged at least once, with features."""
    tagged = features.select("item_id").distinct()
    labelled = scores.join(tagged, "item_id", "left_semi")
    item_totals = features.groupBy("item_id").agg(F.max("log_item_apps").alias("_total"))
    rows = labelled.join(features.drop("log_item_apps"), ["item_id", "tag_id"], "left") \
        .join(item_totals, "item_id").join(priors, "tag_id")
    return rows.select(
        "item_id", "tag_id", "score",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("log_apps", "log_users", "share")],
        F.col("_total").alias("log_item_apps"), "tag_prior")


def fit_relevance_model(training: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Ridge regression solved from the normal equations: one distributed pass
    aggregates the small feature Gram matrix, instead of an iterative solver
    re-reading the training rows many times.  The training rows are
    checkpointed first so that pass and the model summary read written rows."""
    checkpoint_dir(training.sparkSession)
    training = training.checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="score", predictionCol="prediction",
                                  regParam=reg, elasticNetParam=0.0, standardization=True, solver="normal")
    return Pipeline(stages=[assembler, regression]).fit(training)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("relevance", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction"))))


def learned_tag_relevance(tag_events: DataFrame, tag_scores: DataFrame, genome_tags: DataFrame,
                          catalogue: DataFrame) -> DataFrame:
    """Predicted relevance of every dictionary tag for catalogued items that
    have applications but no usable scores.

    Returns ``item_id``, ``tag_id``, ``tag``, ``relevance``.
    """
    # Training and prediction read these several times.
    features = item_features(application_counts(tag_events, genome_tags)).checkpoint()
    scores = dictionary_scores(tag_scores, genome_tags).checkpoint()
    priors = tag_priors(scores)
    model = fit_relevance_model(training_rows(scores, features, priors))
    catalogued = catalogue.select("item_id").where(F.col("item_id").isNotNull())
    targets = tag_events.select("item_id").distinct().join(catalogued, "item_id", "left_semi") \
        .join(scores.select("item_id"), "item_id", "left_anti")
    predicted = predict(model, _full_rows(targets, genome_tags, features, priors))
    names = genome_tags.select("tag_id", "tag").distinct()
    return predicted.join(names, "tag_id").select("item_id", "tag_id", "tag", "relevance")
