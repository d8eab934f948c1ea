"""Batch jobs over the request log: answers, explanations and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagspace.operators import recommend as rec
from tagspace.operators.requests import quarantined_requests, valid_requests
from tagspace.plans.inputs import TRUNCATED_VECTORS_CTE, shared_vectors, table
from tagspace.plans.serving import VALID_REQUESTS_CTE
from tagspace.sources.store import replace_table

RESULTS_TABLE = "recommendations"
QUARANTINE_TABLE = "request_quarantine"


def _inputs(spark: SparkSession, data_dir: str, vectors_path: str | None = None):
    return (shared_vectors(spark, data_dir, vectors_path), table(spark, data_dir, "catalogue"),
            table(spark, data_dir, "requests"))


def recommend_requests(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Answer every logged request with its top-k catalogued items.

    Invalid requests are written with a reason to the quarantine table; the
    answers replace the stored results table, which is returned.
    ``vectors_path`` reads stored vectors instead of building them.
    """
    vectors, catalogue, requests = _inputs(spark, data_dir, vectors_path)
    replace_table(quarantined_requests(requests), QUARANTINE_TABLE)
    results = rec.recommend(vectors, catalogue, valid_requests(requests))
    return replace_table(results, RESULTS_TABLE, sort_within=["request_id", "similarity_rank"])


# Answers of every valid request; critiques edit the seed's raw scores and
# renormalise.  Shared by the oracle queries of the report jobs.
RECOMMENDATIONS_CTE = f"""{TRUNCATED_VECTORS_CTE}, {VALID_REQUESTS_CTE},
signed AS (
    SELECT request_id, seed_id, k,
           list_distinct(list_filter(boost, lambda x: x IS NOT NULL)) AS b,
           list_filter(list_distinct(list_filter("drop", lambda x: x IS NOT NULL)),
                       lambda x: NOT list_contains(list_distinct(list_filter(boost, lambda y: y IS NOT NULL)), x)) AS d
    FROM valid
),
seedvec AS (
    SELECT signed.request_id, v.tag, v.score, v.unit_score
    FROM signed JOIN v ON v.item_id = signed.seed_id WHERE len(b) = 0 AND len(d) = 0
    UNION ALL
    SELECT request_id, tag, score, score / sqrt(sum(score * score) OVER (PARTITION BY request_id)) AS unit_score
    FROM (
        SELECT signed.request_id, v.tag,
               CASE WHEN list_contains(b, v.tag) THEN CAST(1.0 AS DOUBLE)
                    WHEN list_contains(d, v.tag) THEN CAST(-1.0 AS DOUBLE) ELSE v.score END AS score
        FROM signed JOIN v ON v.item_id = signed.seed_id WHERE len(b) > 0 OR len(d) > 0
        UNION
        SELECT request_id, unnest(b) AS tag, CAST(1.0 AS DOUBLE) AS score FROM signed WHERE len(b) > 0
    )
),
sims AS (
    SELECT signed.request_id, signed.seed_id, c.item_id, signed.k,
           100 * sum(seedvec.unit_score * c.unit_score) AS similarity_score
    FROM signed JOIN seedvec USING (request_id) JOIN v c ON c.tag = seedvec.tag
    WHERE c.item_id <> signed.seed_id AND c.item_id IN (SELECT item_id FROM cat)
    GROUP BY 1, 2, 3, 4
),
results AS (
    SELECT sims.request_id, sims.seed_id, sims.item_id, cat.title, cat.imdb_id, sims.similarity_score,
           row_number() OVER (PARTITION BY sims.request_id
                              ORDER BY round(sims.similarity_score, 9) DESC, sims.item_id) AS similarity_rank,
           sims.k
    FROM sims JOIN cat USING (item_id)
    QUALIFY similarity_rank <= sims.k
)"""

RECOMMEND_REQUESTS_SQL = f"""WITH {RECOMMENDATIONS_CTE}
SELECT request_id, seed_id, item_id, title, imdb_id, similarity_score, similarity_rank FROM results"""


def score_strength(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Strength band and display colour of every recommendation's score."""
    vectors, catalogue, requests = _inputs(spark, data_dir, vectors_path)
    return rec.score_strength(rec.recommend(vectors, catalogue, valid_requests(requests)))


SCORE_STRENGTH_SQL = f"""WITH {RECOMMENDATIONS_CTE}
SELECT request_id, item_id, similarity_score,
       CASE WHEN similarity_score > 65 THEN 'Excellent' WHEN similarity_score > 60 THEN 'Strong'
            WHEN similarity_score > 50 THEN 'Average' ELSE 'Weak' END AS strength,
       CASE WHEN similarity_score > 65 THEN 'rainbow' WHEN similarity_score > 60 THEN 'green'
            WHEN similarity_score > 50 THEN 'orange' ELSE 'grey' END AS colour
FROM results"""


def recommendation_report(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Ranked result table per request as the results page shows it."""
    vectors, catalogue, requests = _inputs(spark, data_dir, vectors_path)
    return rec.recommendation_report(rec.recommend(vectors, catalogue, valid_requests(requests)))


RECOMMENDATION_REPORT_SQL = f"""WITH {RECOMMENDATIONS_CTE}
SELECT request_id, similarity_rank, item_id, title, similarity_score,
       printf('%.2f', similarity_score) AS score_text,
       CASE WHEN similarity_score > 65 THEN 'Excellent' WHEN similarity_score > 60 THEN 'Strong'
            WHEN similarity_score > 50 THEN 'Average' ELSE 'Weak' END AS strength,
       CASE WHEN imdb_id IS NULL THEN NULL
            ELSE 'https://www.imdb.com/title/tt' || lpad(CAST(imdb_id AS VARCHAR),
                 CAST(greatest(7, length(CAST(imdb_id AS VARCHAR))) AS INTEGER), '0') || '/' END AS imdb_url
FROM results"""


def explain_recommendations(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Tag-by-tag breakdown for every neighbour returned to every request."""
    vectors, catalogue, requests = _inputs(spark, data_dir, vectors_path)
    return rec.explain_recommendations(vectors, catalogue, valid_requests(requests)).select(
        "request_id", "item_id", "tag", "lhs_tag_score", "rhs_tag_score", "tag_percentage")


EXPLAIN_RECOMMENDATIONS_SQL = f"""WITH {RECOMMENDATIONS_CTE},
lhs AS (SELECT r.request_id, r.item_id, s.tag, s.score, s.unit_score
        FROM results r JOIN seedvec s USING (request_id)),
rhs AS (SELECT r.request_id, r.item_id, v.tag, v.score, v.unit_score
        FROM results r JOIN v USING (item_id))
SELECT coalesce(lhs.request_id, rhs.request_id) AS request_id, coalesce(lhs.item_id, rhs.item_id) AS item_id,
       coalesce(lhs.tag, rhs.tag) AS tag, lhs.score AS lhs_tag_score, rhs.score AS rhs_tag_score,
       lhs.unit_score * rhs.unit_score * 100 AS tag_percentage
FROM lhs FULL OUTER JOIN rhs ON lhs.request_id = rhs.request_id AND lhs.item_id = rhs.item_id
                            AND lhs.tag = rhs.tag"""


def explanation_report(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Explanation rows labelled with the shortened titles of both items."""
    vectors, catalogue, requests = _inputs(spark, data_dir, vectors_path)
    return rec.explanation_report(vectors, catalogue, valid_requests(requests))


EXPLANATION_REPORT_SQL = f"""WITH {RECOMMENDATIONS_CTE},
lhs AS (SELECT r.request_id, r.item_id, s.tag, s.score, s.unit_score
        FROM results r JOIN seedvec s USING (request_id)),
rhs AS (SELECT r.request_id, r.item_id, v.tag, v.score, v.unit_score
        FROM results r JOIN v USING (item_id)),
explained AS (
    SELECT coalesce(lhs.request_id, rhs.request_id) AS request_id, coalesce(lhs.item_id, rhs.item_id) AS item_id,
           coalesce(lhs.tag, rhs.tag) AS tag, lhs.score AS lhs_tag_score, rhs.score AS rhs_tag_score,
           lhs.unit_score * rhs.unit_score * 100 AS tag_percentage
    FROM lhs FULL OUTER JOIN rhs ON lhs.request_id = rhs.request_id AND lhs.item_id = rhs.item_id
                                AND lhs.tag = rhs.tag
)
SELECT e.request_id, e.item_id, e.tag, substr(ls.title, 1, 25) AS lhs_label, substr(rs.title, 1, 25) AS rhs_label,
       e.lhs_tag_score, e.rhs_tag_score, e.tag_percentage
FROM explained e
JOIN valid ON valid.request_id = e.request_id
LEFT JOIN cat ls ON ls.item_id = valid.seed_id
LEFT JOIN cat rs ON rs.item_id = e.item_id"""


def critique_overlap(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """How much each critique changed its request's results versus the plain seed."""
    vectors, catalogue, requests = _inputs(spark, data_dir, vectors_path)
    return rec.critique_overlap(vectors, catalogue, valid_requests(requests))


CRITIQUE_OVERLAP_SQL = f"""WITH {RECOMMENDATIONS_CTE},
critiqued AS (SELECT request_id, seed_id, k FROM signed WHERE len(b) > 0 OR len(d) > 0),
plain_sims AS (
    SELECT q.request_id, c.item_id, 100 * sum(s.unit_score * c.unit_score) AS similarity_score
    FROM critiqued q JOIN v s ON s.item_id = q.seed_id JOIN v c ON c.tag = s.tag
    WHERE c.item_id <> q.seed_id AND c.item_id IN (SELECT item_id FROM cat)
    GROUP BY 1, 2
),
plain AS (
    SELECT p.request_id, p.item_id FROM plain_sims p JOIN critiqued q USING (request_id)
    QUALIFY row_number() OVER (PARTITION BY p.request_id
                               ORDER BY round(p.similarity_score, 9) DESC, p.item_id) <= any_value(q.k)
                                                                                          OVER (PARTITION BY p.request_id)
),
got AS (SELECT request_id, item_id FROM results WHERE request_id IN (SELECT request_id FROM critiqued))
SELECT q.request_id, q.seed_id, q.k,
       (SELECT count(*) FROM got WHERE got.request_id = q.request_id) AS critiqued_n,
       (SELECT count(*) FROM plain WHERE plain.request_id = q.request_id) AS plain_n,
       (SELECT count(*) FROM got JOIN plain USING (request_id, item_id) WHERE got.request_id = q.request_id)
           AS shared_n
FROM critiqued q"""


def item_exposure(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """How often each catalogued item is recommended across all logged requests."""
    vectors, catalogue, requests = _inputs(spark, data_dir, vectors_path)
    valid = valid_requests(requests)
    return rec.item_exposure(rec.recommend(vectors, catalogue, valid), catalogue, valid)


ITEM_EXPOSURE_SQL = f"""WITH {RECOMMENDATIONS_CTE},
counts AS (
    SELECT item_id, count(*) AS times_recommended, count(*) FILTER (WHERE similarity_rank = 1) AS times_ranked_first
    FROM results GROUP BY item_id
)
SELECT cat.item_id, cat.title, coalesce(times_recommended, 0) AS times_recommended,
       coalesce(times_ranked_first, 0) AS times_ranked_first,
       coalesce(times_recommended, 0) / (SELECT count(*) FROM valid) AS share_of_requests
FROM cat LEFT JOIN counts USING (item_id)"""
