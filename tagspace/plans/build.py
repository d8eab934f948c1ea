"""Vector-building jobs: suppression, normalisation, truncation, the stored
vector tables, and audits of the build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagspace.operators import vectors as vec
from tagspace.plans.inputs import SCORES_CTE, TRUNCATED_VECTORS_CTE, served_vectors, table, truncated_vectors
from tagspace.sources.store import replace_table

FULL_VECTORS_TABLE = "full_vectors"
VECTORS_TABLE = "vectors"


def suppress_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable raw scores without blocklisted tags (exact text match)."""
    scores = vec.clean_scores(table(spark, data_dir, "tag_scores"))
    return vec.suppress_tags(scores, table(spark, data_dir, "suppressed_tags"))


SUPPRESS_TAGS_SQL = f"WITH {SCORES_CTE} SELECT item_id, tag, score FROM kept"


def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's scores after suppression, L2-normalised over all its tags."""
    return vec.unit_vectors(suppress_tags(spark, data_dir))


UNIT_VECTORS_SQL = f"""WITH {SCORES_CTE}
SELECT item_id, tag, score,
       CASE WHEN sum(score * score) OVER (PARTITION BY item_id) = 0 THEN NULL
            ELSE score / sqrt(sum(score * score) OVER (PARTITION BY item_id)) END AS unit_score
FROM kept"""


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's strongest tags after suppression (score > 0.6, at most 40) with their rank."""
    return vec.top_tags(suppress_tags(spark, data_dir))


TOP_TAGS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE}
SELECT item_id, tag, score, tag_rank FROM ranked WHERE tag_rank <= 40"""


def truncated_unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse unit vectors used for similarity."""
    return truncated_vectors(spark, data_dir)


TRUNCATED_UNIT_VECTORS_SQL = f"WITH {TRUNCATED_VECTORS_CTE} SELECT item_id, tag, score, unit_score FROM v"


def create_unit_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        buckets: int | None = None) -> DataFrame:
    """Build and store both vector tables, replacing earlier ones; return the truncated vectors.

    The raw scores are cleaned once, into the full vectors (every tag left
    after suppression); the truncated vectors are made from the stored full
    ones.  Both are written sorted by item inside each file, so single-item
    lookups skip row groups by their min/max statistics.  They go to the
    session's table store, or to ``out_dir`` (a folder, or
    ``catalog:<database>`` for catalog tables, which ``buckets`` buckets by
    item so serving jobs reading them through the catalog join on the item
    without shuffling the vectors).
    """
    scores = table(spark, data_dir, "tag_scores")
    suppressed = table(spark, data_dir, "suppressed_tags")
    full = replace_table(vec.build_full_vectors(scores, suppressed), FULL_VECTORS_TABLE, root=out_dir,
                         sort_within=["item_id", "tag"], buckets=buckets)
    return replace_table(vec.truncated_unit_vectors(full.select("item_id", "tag", "score")), VECTORS_TABLE, root=out_dir,
                         sort_within=["item_id", "tag"], buckets=buckets)


CREATE_UNIT_VECTORS_SQL = TRUNCATED_UNIT_VECTORS_SQL


def vector_build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored item, what each build step kept or removed."""
    return vec.vector_build_audit(table(spark, data_dir, "tag_scores"), table(spark, data_dir, "suppressed_tags"),
                                  table(spark, data_dir, "catalogue"))


VECTOR_BUILD_AUDIT_SQL = """
WITH rows AS (SELECT DISTINCT item_id, tag, score FROM tag_scores WHERE item_id IS NOT NULL),
flagged AS (
    SELECT item_id, score,
           tag IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AS valid,
           tag IN (SELECT tag FROM suppressed_tags WHERE tag IS NOT NULL) AS blocked
    FROM rows
),
counts AS (
    SELECT item_id, count(*) AS n_rows,
           count(*) FILTER (WHERE NOT valid) AS n_invalid,
           count(*) FILTER (WHERE valid AND blocked) AS n_suppressed,
           count(*) FILTER (WHERE valid AND NOT blocked AND score > CAST(0.6 AS DOUBLE)) AS n_above
    FROM flagged GROUP BY item_id
)
SELECT item_id, n_rows, n_invalid, n_suppressed, n_above, least(n_above, 40) AS n_kept,
       n_above > 40 AS capped,
       item_id IN (SELECT item_id FROM catalogue WHERE item_id IS NOT NULL) AS in_catalogue
FROM counts"""


def catalogue_coverage(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Items that cannot be served (no vector) or cannot be recommended (not catalogued)."""
    return vec.catalogue_coverage(table(spark, data_dir, "catalogue"), table(spark, data_dir, "tag_scores"),
                                  served_vectors(spark, data_dir, vectors_path))


CATALOGUE_COVERAGE_SQL = f"""WITH {TRUNCATED_VECTORS_CTE},
ids AS (
    SELECT item_id FROM catalogue WHERE item_id IS NOT NULL
    UNION SELECT item_id FROM tag_scores WHERE item_id IS NOT NULL
)
SELECT item_id,
       item_id IN (SELECT item_id FROM catalogue WHERE item_id IS NOT NULL) AS in_catalogue,
       item_id IN (SELECT item_id FROM scores) AS has_scores,
       item_id IN (SELECT item_id FROM v) AS has_vector
FROM ids"""
