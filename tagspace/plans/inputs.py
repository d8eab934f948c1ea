"""Shared inputs of the jobs: declared-schema tables of a data folder and the
vectors derived from them.  Every job reads its tables through here, so the
whole build (clean, suppress, threshold, cut, normalise) is part of each
job's plan and Catalyst prunes what a job does not use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagspace.operators import vectors as vec
from tagspace.session import checkpoint_dir
from tagspace.sources.store import read_stored
from tagspace.sources.tables import read_input


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` read with its declared schema (no footer-reading job)."""
    return read_input(spark, data_dir, name, check=False)


def truncated_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse unit vectors ``V`` served for similarity."""
    return vec.build_vectors(table(spark, data_dir, "tag_scores"), table(spark, data_dir, "suppressed_tags"))


def served_vectors(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """``V`` for a job that reads all of it once (plus pushed-down single-item
    lookups): the stored vectors when ``vectors_path`` is given (a folder, or
    ``catalog:<database>`` for the catalog table, keeping its bucketing),
    else the build as part of the job's plan."""
    if vectors_path is not None and vectors_path.startswith("catalog:"):
        database = vectors_path[len("catalog:"):].strip(".")
        return spark.table(f"{database}.vectors" if database else "vectors")
    if vectors_path is not None:
        return read_stored(spark, vectors_path, "item_id bigint, tag string, score double, unit_score double")
    return truncated_vectors(spark, data_dir)


def shared_vectors(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """``V`` for a job that reads all of it several times (seeds, candidates, explanations).

    With ``vectors_path`` the stored truncated vectors written by
    ``create_unit_vectors`` are read as they are, which is how a serving
    deployment avoids rebuilding them from the raw scores per request batch.
    Otherwise the build is checkpointed to the session's shared checkpoint folder: every
    branch of the job reads the written rows instead of rescanning and
    reshuffling the raw scores, the lineage is cut there, and the rows keep
    their ``item_id`` hash partitioning, so later joins and aggregations on the
    item need no new shuffle of ``V``.
    """
    if vectors_path is not None:
        return served_vectors(spark, data_dir, vectors_path)
    checkpoint_dir(spark)
    return truncated_vectors(spark, data_dir).checkpoint(eager=True)


def full_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.build_full_vectors(table(spark, data_dir, "tag_scores"), table(spark, data_dir, "suppressed_tags"))


# DuckDB SQL of the cleaned scores and the truncated unit vectors ``v`` over the
# input tables registered as views under their names.  Oracle queries of the
# jobs start with it.
SCORES_CTE = """
scores AS (
    SELECT DISTINCT item_id, tag, score FROM tag_scores
    WHERE item_id IS NOT NULL AND tag IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
),
kept AS (
    SELECT * FROM scores
    WHERE tag NOT IN (SELECT tag FROM suppressed_tags WHERE tag IS NOT NULL)
)"""

TRUNCATED_VECTORS_CTE = SCORES_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, tag) AS tag_rank
    FROM kept WHERE score > CAST(0.6 AS DOUBLE)
),
v AS (
    SELECT item_id, tag, score,
           score / sqrt(sum(score * score) OVER (PARTITION BY item_id)) AS unit_score
    FROM ranked WHERE tag_rank <= 40
),
cat AS (
    SELECT item_id, any_value(title) AS title, any_value(imdb_id) AS imdb_id
    FROM catalogue WHERE item_id IS NOT NULL GROUP BY item_id
)"""


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the input tables and the derived score and vector tables as
    temporary views, for users who query them with ``spark.sql``.

    Views: the six inputs under their own names, ``kept_scores`` (usable raw
    scores minus the blocklist), ``full_vectors`` and ``vectors``.  Returns
    the view names.
    """
    names = ["catalogue", "genome_tags", "tag_scores", "suppressed_tags", "tag_events", "requests"]
    for name in names:
        table(spark, data_dir, name).createOrReplaceTempView(name)
    scores, suppressed = table(spark, data_dir, "tag_scores"), table(spark, data_dir, "suppressed_tags")
    vec.suppress_tags(vec.clean_scores(scores), suppressed).createOrReplaceTempView("kept_scores")
    vec.build_full_vectors(scores, suppressed).createOrReplaceTempView("full_vectors")
    vec.build_vectors(scores, suppressed).createOrReplaceTempView("vectors")
    return names + ["kept_scores", "full_vectors", "vectors"]
