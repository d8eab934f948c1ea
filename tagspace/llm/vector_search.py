"""Nearest neighbours by cosine through balanced posting lists.

A bounded sample of the vectors is halved again and again into clusters of
equal size; their centroids are linked to near ones in a small graph that every
task holds and searches.  A vector joins the list of its nearest centroid and
of others about as near, so that neighbours across a border meet.  A query
reads the lists whose centroids are not much farther than its nearest one.

Vectors that repeat are indexed once, with as many of their smallest ids as an
answer can hold.  Long lists are dealt in parts to several tasks, and so are the
queries of a list that many read: each part of the one meets each of the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspace.session import checkpoint_dir

DEGREE = 16
#: Vectors of one list, and queries that read it, that one task compares at once.
PART_ROWS = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of clusters made by halving along the axis of two trial centres, then settled by moving twice."""
    chooser = np.random.default_rng(7)
    parts = [sample]
    while len(parts) < lists and min(map(len, parts)) >= 2:
        halves = []
        for part in parts:
            centres = part[chooser.choice(len(part), 2, replace=False)]
            for _ in range(6):
                side = part @ (centres[0] - centres[1])
                order = np.argsort(-side, kind="stable")
                first, second = part[order[:len(part) // 2]], part[order[len(part) // 2:]]
                centres = np.stack([first.mean(axis=0), second.mean(axis=0)])
            halves += [first, second]
        parts = halves
    centroids = unit(np.stack([part.mean(axis=0) + 1e-9 for part in parts]))
    for _ in range(2):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        held = np.linalg.norm(sums, axis=1) > 1e-9
        centroids[held] = unit(sums[held])
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones, searched from node to node."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        near = min(DEGREE, len(centroids))
        links = np.concatenate([np.argpartition(-(block @ centroids.T), near - 1, axis=1)[:, :near]
                                for block in np.array_split(centroids, max(1, len(centroids) // 1024))])
        far = np.random.default_rng(3).integers(0, len(centroids), (len(centroids), DEGREE // 2))
        self.links = np.concatenate([links, far], axis=1)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first, with cosines."""
        rows, total = np.arange(len(vectors)), len(self.centroids)
        width = min(width, total)
        cosines = np.full((len(vectors), total), -np.inf, np.float32)
        opened = np.zeros((len(vectors), total), bool)
        entries = np.linspace(0, total - 1, min(total, DEGREE)).astype(int)
        cosines[:, entries] = vectors @ self.centroids[entries].T
        for _ in range(width + DEGREE):
            open_cosines = np.where(opened, -np.inf, cosines)
            node = open_cosines.argmax(axis=1)
            going = open_cosines[rows, node] > -np.inf
            if not going.any():
                break
            opened[rows, node] = True
            near = self.links[node]
            cosines[rows[:, None], near] = np.einsum("qd,qnd->qn", vectors, self.centroids[near])
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :width]
        return order, cosines[rows[:, None], order]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """id and vector of the rows that have a direction: finite, not all zero, and as long as most vectors."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(F.coalesce(x, F.lit(0.0))) < float("inf")) & ~F.isnan(x))
    rows = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def rows_by_list(rows: DataFrame) -> dict[int, int]:
    return {row["list"]: row["count"] for row in rows.groupBy("list").count().collect()}


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5, list_rows: int = 200, max_sample: int = 20_000,
                    replicas: int = 4, border: float = 1.6, reach: float = 1.5, max_share: float = 0.3) -> DataFrame:
    """The ``k`` nearest vectors found for every row that ``is_query`` (SQL on vec_id) selects.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id, and a query never finds its own
    row.  Vectors that are null, zero, of another length or not finite take no
    part; extra columns are ignored.

    The index is fitted on at most ``max_sample`` vectors with about
    ``list_rows`` vectors per list.  A vector joins up to ``replicas`` lists
    whose centroids are at most ``border`` times as far as its nearest; a query
    reads lists up to ``reach`` times as far, and at most ``max_share`` of all,
    but as many as hold ``k`` other vectors.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = usable_vectors(vectors)
    first = Window.partitionBy("vector").orderBy("id")
    classes = rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1).groupBy("vector").agg(
        F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    total = classes.count()
    lists = 2 ** max(0, round(math.log2(max(1, min(total, max_sample * 10) / list_rows))))
    share = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 0.95 * max_sample / max(1, total)))
    sample = classes.filter(share).select("vector").limit(max_sample).toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = unit(np.stack([np.asarray(vector, float) for vector in sample]))
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(sample, min(lists, len(sample)))))

    def near_lists(width: int, ratio: float, sizes: np.ndarray | None = None, least: int = 0):
        """Lists up to ``ratio`` times as far as the nearest, and further ones until they hold ``least`` rows."""
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found, cosines = graph.value.search(unit(np.stack(batch["vector"].to_list())), width)
                    within = 1 - cosines <= ratio * (1 - cosines[:, :1]) + 1e-9
                    if sizes is not None:
                        before = np.cumsum(sizes[found], axis=1) - sizes[found]
                        within |= before < least
                        if (before[:, -1] + sizes[found[:, -1]] < least).any():
                            found, within = np.tile(np.arange(len(sizes)), (len(found), 1)), np.ones((len(found), len(sizes)), bool)
                    yield batch.assign(lists=[row[keep] for row, keep in zip(found, within, strict=True)])
        return choose

    schema = "vector array<double>, ids array<long>, lists array<int>"
    postings = classes.mapInPandas(near_lists(replicas, border), schema).select(
        F.explode("lists").alias("list"), "vector", "ids").checkpoint()
    held = rows_by_list(postings)
    sizes = np.zeros(len(graph.value.centroids), np.int64)
    sizes[list(held)] = list(held.values())

    queries = rows.filter(F.expr(is_query.replace("vec_id", "id")))
    named = queries.groupBy("vector").agg(F.min("id").alias("query")).checkpoint()
    width = max(8, math.ceil(max_share * len(graph.value.centroids)))
    # A vector stands in up to ``replicas`` lists, so that many rows hold the query and k others.
    asked = named.select("vector", F.array("query").alias("ids")).mapInPandas(
        near_lists(width, reach, sizes, replicas * (k + 1)), schema).select(
        F.explode("lists").alias("list"), "vector", F.col("ids")[0].alias("query")).checkpoint()
    readers = rows_by_list(asked)
    parts = F.broadcast(spark.createDataFrame(
        [(at, -(-held[at] // PART_ROWS), -(-n // PART_ROWS)) for at, n in readers.items() if at in held], "list int, parts int, blocks int"))
    dealt = lambda among: F.pmod(F.xxhash64("vector"), F.col(among)).cast("int")
    every = lambda among: F.explode(F.sequence(F.lit(0), F.col(among) - 1))
    postings = postings.join(parts, "list").withColumn("part", dealt("parts")).withColumn("block", every("blocks"))
    asked = asked.join(parts, "list").withColumn("block", dealt("blocks")).withColumn("part", every("parts"))
    meeting = ["list", "part", "block"]

    def compare(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(held):
            there = np.stack(held["vector"].to_list())
            lengths = np.sqrt((there * there).sum(axis=1))
            scaled, ids = there / lengths[:, None], held["ids"].tolist()
            for query, vector in zip(wanted["query"].tolist(), wanted["vector"], strict=True):
                about = scaled @ vector
                near = np.argpartition(-about, min(2 * k, len(about) - 1))[:2 * k + 1]
                score = (there[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
                best = sorted(zip((-score).tolist(), near.tolist(), strict=True), key=lambda x: (x[0], ids[x[1]][0]))
                found += [(query, -far, ids[at]) for far, at in best[:k + 1]]
        return pd.DataFrame(found, columns=["query", "score", "ids"])

    pairs = asked.select(*meeting, "vector", "query").groupBy(*meeting).cogroup(
        postings.select(*meeting, "vector", "ids").groupBy(*meeting)).applyInPandas(
        compare, "query long, score double, ids array<long>")
    pairs = pairs.withColumn("first", F.col("ids")[0]).dropDuplicates(["query", "first"])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    answers = pairs.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).groupBy("query").agg(F.array_sort(
        F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("id")))))).alias("near")).join(named, "query").drop("query")
    chosen = F.slice(F.filter("near", lambda found: found["id"] != F.col("query_id")), 1, k)
    return queries.withColumnRenamed("id", "query_id").join(answers, "vector").select(
        "query_id", F.posexplode(chosen)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("vec_id"), (-F.col("col.far")).alias("score"))
