"""Serving jobs: search, tag menus, similar items (plain, critiqued, by tags,
for every item) and explanations of a single pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspace.operators import catalog, neighbours
from tagspace.operators import explain as ex
from tagspace.operators import similarity as sim
from tagspace.operators import shelves as sh
from tagspace.operators import users
from tagspace.operators.requests import valid_requests
from tagspace.operators.vectors import build_vectors
from tagspace.plans.inputs import TRUNCATED_VECTORS_CTE, served_vectors, shared_vectors, table
from tagspace.session import checkpoint_dir

DEFAULT_SEARCH_TEXT = "harbor"
DEFAULT_TAG_PATTERN = "ghost|&"
# Boost of the example critique: "like this item, but more hunter's moon".
DEFAULT_BOOST = ("hunter's moon",)


def search_titles(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH_TEXT,
                  limit: int = catalog.SEARCH_LIMIT) -> DataFrame:
    """Catalogue items whose title contains ``text``, case-insensitively."""
    return catalog.search_titles(table(spark, data_dir, "catalogue"), text, limit)


SEARCH_TITLES_SQL = f"""
SELECT item_id, any_value(title) AS title, any_value(imdb_id) AS imdb_id FROM catalogue
WHERE item_id IS NOT NULL AND title IS NOT NULL AND contains(lower(title), lower('{DEFAULT_SEARCH_TEXT}'))
GROUP BY item_id ORDER BY item_id LIMIT 20"""


def item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued item with its external title page link."""
    return catalog.item_links(table(spark, data_dir, "catalogue"))


ITEM_LINKS_SQL = """
SELECT item_id, any_value(title) AS title,
       CASE WHEN any_value(imdb_id) IS NULL THEN NULL
            ELSE 'https://www.imdb.com/title/tt' || lpad(CAST(any_value(imdb_id) AS VARCHAR),
                 CAST(greatest(7, length(CAST(any_value(imdb_id) AS VARCHAR))) AS INTEGER), '0') || '/' END AS imdb_url
FROM catalogue WHERE item_id IS NOT NULL GROUP BY item_id"""


def item_tags(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Each requested seed's sorted vector tags: its "less like" options."""
    return catalog.item_tags(served_vectors(spark, data_dir, vectors_path), table(spark, data_dir, "requests"))


ITEM_TAGS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE},
seeds AS (SELECT DISTINCT seed_id FROM requests WHERE seed_id IS NOT NULL)
SELECT seeds.seed_id,
       coalesce(list_sort(list(v.tag) FILTER (WHERE v.tag IS NOT NULL)), []::VARCHAR[]) AS tags
FROM seeds LEFT JOIN v ON v.item_id = seeds.seed_id GROUP BY seeds.seed_id"""


def all_tags(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """The sorted vocabulary of tags in any truncated vector."""
    return catalog.all_tags(served_vectors(spark, data_dir, vectors_path))


ALL_TAGS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE}
SELECT tag, row_number() OVER (ORDER BY tag) AS tag_order FROM (SELECT DISTINCT tag FROM v)"""


def absent_tags(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Vocabulary tags each requested seed lacks: its "more like" options."""
    return catalog.absent_tags(served_vectors(spark, data_dir, vectors_path), table(spark, data_dir, "requests"))


ABSENT_TAGS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE},
seeds AS (SELECT DISTINCT seed_id FROM requests WHERE seed_id IS NOT NULL),
vocab AS (SELECT DISTINCT tag FROM v)
SELECT seeds.seed_id, vocab.tag FROM seeds, vocab
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.item_id = seeds.seed_id AND v.tag = vocab.tag)"""


def unknown_critique_tags(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Critique tags of valid requests that match no vector tag."""
    requests = valid_requests(table(spark, data_dir, "requests"))
    return catalog.unknown_critique_tags(served_vectors(spark, data_dir, vectors_path), requests)


VALID_REQUESTS_CTE = """
valid AS (
    SELECT request_id, any_value(seed_id) AS seed_id, coalesce(any_value(k), 10) AS k,
           coalesce(any_value(boost), []::VARCHAR[]) AS boost, coalesce(any_value("drop"), []::VARCHAR[]) AS "drop"
    FROM requests GROUP BY request_id
    HAVING any_value(seed_id) IS NOT NULL AND (any_value(k) IS NULL OR any_value(k) >= 1)
)"""

UNKNOWN_CRITIQUE_TAGS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE}, {VALID_REQUESTS_CTE},
listed AS (
    SELECT request_id, 'boost' AS list, unnest(boost) AS tag FROM valid
    UNION SELECT request_id, 'drop' AS list, unnest("drop") AS tag FROM valid
)
SELECT DISTINCT request_id, list, tag FROM listed
WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM v)"""


def search_tags(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_TAG_PATTERN) -> DataFrame:
    """Dictionary tags matching a regular expression anywhere (case-sensitive)."""
    return catalog.search_tags(table(spark, data_dir, "genome_tags"), pattern)


SEARCH_TAGS_SQL = f"""
SELECT DISTINCT tag_id, tag FROM genome_tags WHERE regexp_matches(tag, '{DEFAULT_TAG_PATTERN}')"""


def most_requested_seed(requests: DataFrame) -> int | None:
    """The seed of the most requests, retries of a request counting once (ties: smaller id)."""
    top = requests.where(F.col("seed_id").isNotNull()).select("request_id", "seed_id").distinct().groupBy("seed_id").count() \
        .orderBy(F.desc("count"), "seed_id").select("seed_id").first()
    return None if top is None else int(top["seed_id"])


def first_vectorised_item(vectors: DataFrame, catalogue: DataFrame) -> int | None:
    """The smallest catalogued item id that has a vector."""
    row = sim.candidate_vectors(vectors, catalogue).agg(F.min("item_id").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def similar_items(spark: SparkSession, data_dir: str, seed_id: int | None = None, k: int = 10,
                  vectors_path: str | None = None) -> DataFrame:
    """Top-k catalogued items most similar to one seed (default: the most requested seed).

    ``vectors_path`` reads stored vectors instead of building them.
    """
    vectors = served_vectors(spark, data_dir, vectors_path)
    if seed_id is None:
        seed_id = most_requested_seed(table(spark, data_dir, "requests"))
    return sim.similar_items(vectors, table(spark, data_dir, "catalogue"), seed_id, k)


SIMILAR_ITEMS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE},
seed AS (
    SELECT seed_id FROM requests WHERE seed_id IS NOT NULL
    GROUP BY seed_id ORDER BY count(DISTINCT request_id) DESC, seed_id LIMIT 1
),
sims AS (
    SELECT s.item_id AS seed_id, c.item_id, 100 * sum(s.unit_score * c.unit_score) AS similarity_score
    FROM v s JOIN v c ON s.tag = c.tag
    WHERE s.item_id = (SELECT seed_id FROM seed) AND c.item_id <> s.item_id
      AND c.item_id IN (SELECT item_id FROM cat)
    GROUP BY 1, 2
)
SELECT sims.seed_id, sims.item_id, cat.title, cat.imdb_id, similarity_score,
       row_number() OVER (ORDER BY round(similarity_score, 9) DESC, sims.item_id) AS similarity_rank
FROM sims JOIN cat USING (item_id)
QUALIFY similarity_rank <= 10"""


def strongest_tags(vectors: DataFrame, item_id: int | None) -> list[str]:
    """An item's highest-scoring vector tag (ties: smaller tag); none without a vector."""
    own = vectors.where(F.col("item_id") == F.lit(item_id).cast("bigint"))
    return [row["tag"] for row in own.orderBy(F.desc("score"), "tag").select("tag").take(1)]


def similar_items_critiqued(spark: SparkSession, data_dir: str, seed_id: int | None = None,
                            boost: Sequence[str] = DEFAULT_BOOST, drop: Sequence[str] | None = None,
                            k: int = 10, vectors_path: str | None = None) -> DataFrame:
    """"Like this item, with more of some tags and less of others".

    Defaults: the smallest catalogued item with a vector, boosted by
    "hunter's moon" and with its own strongest tag dropped.  ``vectors_path``
    reads stored vectors instead of building them.
    """
    vectors = shared_vectors(spark, data_dir, vectors_path)
    catalogue = table(spark, data_dir, "catalogue")
    if seed_id is None:
        seed_id = first_vectorised_item(vectors, catalogue)
    if drop is None:
        drop = strongest_tags(vectors, seed_id)
    result = sim.similar_items(vectors, catalogue, seed_id, k, boost, drop)
    return result.select("item_id", "title", "imdb_id", "similarity_score", "similarity_rank")


# The example critique: its edited seed vector and that vector's similarity to every item.
CRITIQUED_CTE = f"""{TRUNCATED_VECTORS_CTE},
seed AS (SELECT min(item_id) AS seed_id FROM v WHERE item_id IN (SELECT item_id FROM cat)),
dropped AS (
    SELECT tag FROM v WHERE item_id = (SELECT seed_id FROM seed) ORDER BY score DESC, tag LIMIT 1
),
edited AS (
    SELECT tag, CASE WHEN tag = 'hunter''s moon' THEN CAST(1.0 AS DOUBLE)
                     WHEN tag IN (SELECT tag FROM dropped) THEN CAST(-1.0 AS DOUBLE)
                     ELSE score END AS score
    FROM v WHERE item_id = (SELECT seed_id FROM seed)
    UNION
    SELECT 'hunter''s moon' AS tag, CAST(1.0 AS DOUBLE) AS score
),
lhs AS (SELECT tag, score, score / sqrt(sum(score * score) OVER ()) AS unit_score FROM edited),
sims AS (
    SELECT c.item_id, 100 * sum(lhs.unit_score * c.unit_score) AS similarity_score
    FROM lhs JOIN v c ON lhs.tag = c.tag
    WHERE c.item_id <> (SELECT seed_id FROM seed) AND c.item_id IN (SELECT item_id FROM cat)
    GROUP BY 1
)"""

SIMILAR_ITEMS_CRITIQUED_SQL = f"""WITH {CRITIQUED_CTE}
SELECT sims.item_id, cat.title, cat.imdb_id, similarity_score,
       row_number() OVER (ORDER BY round(similarity_score, 9) DESC, sims.item_id) AS similarity_rank
FROM sims JOIN cat USING (item_id)
QUALIFY similarity_rank <= 10"""


def frequent_dictionary_tags(tag_events: DataFrame, genome_tags: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` dictionary tags applied most often (distinct events; ties: smaller tag)."""
    dictionary = genome_tags.select("tag").distinct()
    rows = tag_events.join(dictionary, "tag", "left_semi").distinct().groupBy("tag").count() \
        .orderBy(F.desc("count"), "tag").limit(n).collect()
    return [r["tag"] for r in rows]


def search_items_by_tags(spark: SparkSession, data_dir: str, tags: Sequence[str] | None = None,
                         k: int = 10, vectors_path: str | None = None) -> DataFrame:
    """Rank catalogued items for wanted tags alone (default: the three most applied dictionary tags)."""
    if tags is None:
        tags = frequent_dictionary_tags(table(spark, data_dir, "tag_events"), table(spark, data_dir, "genome_tags"))
    return sim.search_by_tags(served_vectors(spark, data_dir, vectors_path), table(spark, data_dir, "catalogue"), tags, k)


SEARCH_ITEMS_BY_TAGS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE},
wanted AS (
    SELECT e.tag FROM (SELECT DISTINCT * FROM tag_events) e
    WHERE e.tag IN (SELECT tag FROM genome_tags)
    GROUP BY e.tag ORDER BY count(*) DESC, e.tag LIMIT 3
),
q AS (SELECT tag, 1.0 / sqrt((SELECT count(*) FROM wanted)) AS unit_score FROM wanted),
sims AS (
    SELECT v.item_id, 100 * sum(q.unit_score * v.unit_score) AS similarity_score
    FROM q JOIN v ON q.tag = v.tag WHERE v.item_id IN (SELECT item_id FROM cat) GROUP BY 1
)
SELECT sims.item_id, cat.title, similarity_score,
       row_number() OVER (ORDER BY round(similarity_score, 9) DESC, sims.item_id) AS similarity_rank
FROM sims JOIN cat USING (item_id)
QUALIFY similarity_rank <= 10"""


def all_items_top_k(spark: SparkSession, data_dir: str, k: int = 10, vectors_path: str | None = None) -> DataFrame:
    """The ten nearest catalogued neighbours of every item that has a vector."""
    return sim.all_items_top_k(shared_vectors(spark, data_dir, vectors_path), table(spark, data_dir, "catalogue"), k)


def approx_similar_items(spark: SparkSession, data_dir: str, k: int = 10, vectors_path: str | None = None,
                         **index: float | None) -> DataFrame:
    """Approximately the ten nearest catalogued neighbours of every vectorised
    item, found in a cluster index and scored exactly (see
    :mod:`tagspace.operators.neighbours` for the parameters in ``index``)."""
    return neighbours.approx_all_items_top_k(shared_vectors(spark, data_dir, vectors_path), table(spark, data_dir, "catalogue"), k, **index)


def approx_similar_items_recall(spark: SparkSession, data_dir: str, scores: str = "clustered_scores", k: int = 10,
                                **index: float | None) -> DataFrame:
    """Recall and cost of the cluster index for every item of a score table, to choose its parameters."""
    checkpoint_dir(spark)
    vectors = build_vectors(table(spark, data_dir, scores), table(spark, data_dir, "suppressed_tags")).checkpoint()
    return neighbours.index_recall(vectors, k, **index)


ALL_ITEMS_TOP_K_SQL = f"""WITH {TRUNCATED_VECTORS_CTE},
sims AS (
    SELECT s.item_id AS seed_id, c.item_id, 100 * sum(s.unit_score * c.unit_score) AS similarity_score
    FROM v s JOIN v c ON s.tag = c.tag
    WHERE c.item_id <> s.item_id AND c.item_id IN (SELECT item_id FROM cat)
    GROUP BY 1, 2
)
SELECT seed_id, item_id, similarity_score,
       row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity_score, 9) DESC, item_id)
           AS similarity_rank
FROM sims QUALIFY similarity_rank <= 10"""


def explain_similarity(spark: SparkSession, data_dir: str, lhs_id: int | None = None, rhs_id: int | None = None,
                       vectors_path: str | None = None, boost: Sequence[str] = (),
                       drop: Sequence[str] = ()) -> DataFrame:
    """Per-tag breakdown of one pair's similarity score, after boosts and drops of the seed's tags.

    Defaults: the smallest catalogued item with a vector, against its most
    similar item.  With both ids given, only those two items are read.
    """
    known = lhs_id is not None and rhs_id is not None
    vectors = (served_vectors if known else shared_vectors)(spark, data_dir, vectors_path)
    return _explained(vectors, table(spark, data_dir, "catalogue"), lhs_id, rhs_id, boost, drop)


def _explained(vectors: DataFrame, catalogue: DataFrame, lhs_id: int | None, rhs_id: int | None,
               boost: Sequence[str], drop: Sequence[str]) -> DataFrame:
    if lhs_id is None:
        lhs_id = first_vectorised_item(vectors, catalogue)
    if rhs_id is None:
        best = sim.similar_items(vectors, catalogue, lhs_id, 1, boost, drop).select("item_id").first()
        rhs_id = None if best is None else int(best["item_id"])
    rhs = vectors.where(F.col("item_id") == F.lit(rhs_id).cast("bigint"))
    return ex.explain_pair(sim.seed_vector(vectors, lhs_id, boost, drop), rhs)


def explain_similarity_critiqued(spark: SparkSession, data_dir: str, lhs_id: int | None = None,
                                 boost: Sequence[str] = DEFAULT_BOOST, drop: Sequence[str] | None = None,
                                 rhs_id: int | None = None, vectors_path: str | None = None) -> DataFrame:
    """Why a critiqued seed resembles an item: the example critique of
    :func:`similar_items_critiqued` against its best result, tag by tag."""
    vectors = shared_vectors(spark, data_dir, vectors_path)
    catalogue = table(spark, data_dir, "catalogue")
    if lhs_id is None:
        lhs_id = first_vectorised_item(vectors, catalogue)
    if drop is None:
        drop = strongest_tags(vectors, lhs_id)
    return _explained(vectors, catalogue, lhs_id, rhs_id, boost, drop)


EXPLAIN_SIMILARITY_SQL = f"""WITH {TRUNCATED_VECTORS_CTE},
lhs_id AS (SELECT min(item_id) AS id FROM v WHERE item_id IN (SELECT item_id FROM cat)),
sims AS (
    SELECT c.item_id, 100 * sum(s.unit_score * c.unit_score) AS similarity_score
    FROM v s JOIN v c ON s.tag = c.tag
    WHERE s.item_id = (SELECT id FROM lhs_id) AND c.item_id <> s.item_id
      AND c.item_id IN (SELECT item_id FROM cat)
    GROUP BY 1
),
rhs_id AS (SELECT item_id AS id FROM sims ORDER BY round(similarity_score, 9) DESC, item_id LIMIT 1),
lhs AS (SELECT * FROM v WHERE item_id = (SELECT id FROM lhs_id)),
rhs AS (SELECT * FROM v WHERE item_id = (SELECT id FROM rhs_id)),
explained AS (
    SELECT coalesce(lhs.tag, rhs.tag) AS tag, lhs.score AS lhs_tag_score, rhs.score AS rhs_tag_score,
           lhs.unit_score * rhs.unit_score * 100 AS tag_percentage
    FROM lhs FULL OUTER JOIN rhs ON lhs.tag = rhs.tag
)
SELECT *, row_number() OVER (ORDER BY tag_percentage DESC NULLS LAST, lhs_tag_score DESC NULLS LAST, tag)
          AS explain_order
FROM explained"""


EXPLAIN_SIMILARITY_CRITIQUED_SQL = f"""WITH {CRITIQUED_CTE},
rhs AS (
    SELECT tag, score, unit_score FROM v
    WHERE item_id = (SELECT item_id FROM sims ORDER BY round(similarity_score, 9) DESC, item_id LIMIT 1)
),
explained AS (
    SELECT coalesce(lhs.tag, rhs.tag) AS tag, lhs.score AS lhs_tag_score, rhs.score AS rhs_tag_score,
           lhs.unit_score * rhs.unit_score * 100 AS tag_percentage
    FROM lhs FULL OUTER JOIN rhs ON lhs.tag = rhs.tag
)
SELECT *, row_number() OVER (ORDER BY tag_percentage DESC NULLS LAST, lhs_tag_score DESC NULLS LAST, tag)
          AS explain_order
FROM explained"""


def critique_vectors(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Each critiqued request's seed vector after boosts and drops, renormalised."""
    from tagspace.operators.recommend import request_vectors
    requests = valid_requests(table(spark, data_dir, "requests"))
    return request_vectors(served_vectors(spark, data_dir, vectors_path), requests)


CRITIQUE_VECTORS_SQL = f"""WITH {TRUNCATED_VECTORS_CTE}, {VALID_REQUESTS_CTE},
crit AS (
    SELECT request_id, seed_id,
           list_distinct(list_filter(boost, lambda x: x IS NOT NULL)) AS b,
           list_distinct(list_filter("drop", lambda x: x IS NOT NULL)) AS d
    FROM valid WHERE len(boost) > 0 OR len("drop") > 0
),
edited AS (
    SELECT crit.request_id, crit.seed_id, v.tag,
           CASE WHEN list_contains(b, v.tag) THEN CAST(1.0 AS DOUBLE)
                WHEN list_contains(d, v.tag) THEN CAST(-1.0 AS DOUBLE) ELSE v.score END AS score
    FROM crit JOIN v ON v.item_id = crit.seed_id
    UNION
    SELECT request_id, seed_id, unnest(b) AS tag, CAST(1.0 AS DOUBLE) AS score FROM crit
)
SELECT request_id, seed_id, tag, score,
       score / sqrt(sum(score * score) OVER (PARTITION BY request_id)) AS unit_score
FROM edited"""


def item_shelves(spark: SparkSession, data_dir: str, shelves: int = 20, vectors_path: str | None = None) -> DataFrame:
    """The whole catalogue on labelled shelves of similar items, to browse without a seed."""
    vectors = shared_vectors(spark, data_dir, vectors_path)
    return sh.item_shelves(sim.candidate_vectors(vectors, table(spark, data_dir, "catalogue")), shelves)


def suggest_critiques(spark: SparkSession, data_dir: str, k: int = 10, vectors_path: str | None = None) -> DataFrame:
    """The "more like" tags to offer first for every item: those its ten nearest neighbours have and it lacks."""
    vectors = shared_vectors(spark, data_dir, vectors_path)
    return users.suggest_critiques(vectors, sim.all_items_top_k(vectors, table(spark, data_dir, "catalogue")), k)


SUGGEST_CRITIQUES_SQL = f"""WITH near AS ({ALL_ITEMS_TOP_K_SQL}),
{TRUNCATED_VECTORS_CTE},
support AS (
    SELECT near.seed_id, v.tag, sum(v.unit_score) AS support FROM near JOIN v USING (item_id)
    WHERE NOT EXISTS (SELECT 1 FROM v own WHERE own.item_id = near.seed_id AND own.tag = v.tag)
    GROUP BY 1, 2
)
SELECT seed_id, tag, support,
       row_number() OVER (PARTITION BY seed_id ORDER BY round(support, 9) DESC, tag) AS suggestion_rank
FROM support QUALIFY suggestion_rank <= 10"""
