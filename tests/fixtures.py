"""Hand-sized inputs with expected results computed by hand.

Titles, ids and tags are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagspace import schemas

CATALOGUE_ROWS = [
    (1, "Harbor Lights", 42),
    (2, "Harbor Lights II", 1234567),
    (3, "Desert Run", 12345678),
    (4, "100% Quiet", 4),
    (5, "Deep Orbit", 5),
    (7, "Untagged", None),
]

# Raw scores; item 6 is scored but not catalogued.
SCORE_ROWS = [
    (1, "a", 0.72), (1, "b", 0.96),
    (2, "a", 0.63), (2, "b", 0.84),
    (3, "b", 0.72), (3, "c", 0.96),
    (4, "c", 0.70),
    (5, "a", 0.90),
    (6, "b", 0.90),
]

# (seed, boost, drop, expected [(item, score)] in rank order)
CRITIQUE_CASES = [
    (1, [], [], [(2, 100.0), (5, 60.0), (3, 48.0)]),
    (1, ["c"], [], [(3, 88.0894), (2, 76.8221), (4, 64.0184), (5, 46.0933)]),
    (1, ["c", "c"], [], [(3, 88.0894), (2, 76.8221), (4, 64.0184), (5, 46.0933)]),
    (1, [], ["a"], [(3, 41.5519), (2, 12.1193), (5, -72.1387)]),
    (1, [], ["c"], [(2, 100.0), (5, 60.0), (3, 48.0)]),
    (1, ["a"], ["a"], [(2, 98.6858), (5, 72.1387), (3, 41.5519)]),
    (1, ["c"], ["a"], [(3, 80.5023), (4, 58.5045), (2, 9.8288), (5, -58.5045)]),
    (6, [], [], [(1, 80.0), (2, 80.0), (3, 60.0)]),
    (99, [], [], []),
    (99, ["c"], [], [(4, 100.0), (3, 80.0)]),
]


def catalogue(spark: SparkSession) -> DataFrame:
    rows = [(i, t, m, None) for i, t, m in CATALOGUE_ROWS]
    return spark.createDataFrame(rows, schemas.CATALOGUE)


def scores(spark: SparkSession, rows=SCORE_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TAG_SCORES)


def blocklist(spark: SparkSession, tags) -> DataFrame:
    return spark.createDataFrame([(t,) for t in tags], schemas.SUPPRESSED_TAGS)


def requests(spark: SparkSession, cases=CRITIQUE_CASES) -> DataFrame:
    rows = [(n, 1, seed, boost, drop, None, None) for n, (seed, boost, drop, _) in enumerate(cases)]
    return spark.createDataFrame(rows, schemas.REQUESTS)
