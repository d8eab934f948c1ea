"""Cosine similarity over sparse tag vectors, for one seed or a table of queries.

Similarity of a seed and a candidate is ``100 x sum of seed unit_score x
candidate unit_score`` over their shared tags: vectors are stored unit-length,
so the dot product is the cosine.  Candidates are catalogued items other than
the seed that share at least one tag; the rest are absent, not zero.  Ranks
order by the score rounded to 9 places descending, then ``item_id``.

Physical plan.  The tag vocabulary is small (hundreds of tags), so a join keyed
on tag alone has few, very skewed keys.  Two plans avoid that:

* **Broadcast** for a single query, whose vector has a few dozen rows.
  Candidates stay in their ``item_id`` partitioning, every pair's partial
  products meet in one task, and the sum needs no shuffle.
* **Grid** for every table of queries: queries are hashed into ``R`` blocks and
  candidates into ``C`` blocks of packed vectors, and each of the ``R x C``
  cells joins one block of both.  A matrix product scores all pairs of a cell,
  so the cost per pair does not depend on how many items share a tag, and only
  the best of each query (at most ``C x k`` rows) travel to the final rank.

Top-k: a literal bound lets Spark insert a partial per-partition group limit
before the rank shuffle; per-query ``k`` values are combined with that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagspace.functions.columns import rank_key
from tagspace.operators.clusters import tag_index
from tagspace.operators.requests import SIGNATURE, is_critiqued
from tagspace.session import checkpoint_dir, shuffle_partitions, similarity_blocks, topk_salt

# Spark inserts a partial group limit only for row-number bounds up to this.
GROUP_LIMIT_THRESHOLD = 1000
# Vectors that one block of the grid holds on average: at most, and at least where more cells keep more tasks busy.
BLOCK_VECTORS = 16_384
LEAST_VECTORS = 256
# Pairs that a cell scores at once, and pairs it scores again in double precision at once.
PAIRS_AT_ONCE = 4_000_000
EXACT_AT_ONCE = 50_000


def candidate_vectors(vectors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Vector rows of catalogued items: only they can be returned as results.

    Catalogue ids are de-duplicated map-side first (repeated lines are
    copies, and one item's copies may be a large share of the file), then
    joined as a left semi join, which keeps the vectors' ``item_id``
    partitioning.
    """
    ids = catalogue.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return vectors.join(ids, "item_id", "left_semi")


def critique_vectors(vectors: DataFrame, queries: DataFrame, keys: Sequence[str] = SIGNATURE) -> DataFrame:
    """Seed vectors of critiqued queries after boosts and drops, renormalised.

    ``queries`` carry ``seed_id``, ``boost_set`` and ``drop_set`` (see
    :func:`tagspace.operators.requests.with_signature`).  A boosted tag's raw
    score becomes 1.0 and is inserted when the seed lacks it; a dropped tag's
    becomes -1.0 (it still counts in the norm and penalises candidates); a
    drop of a tag the seed lacks does nothing; boost wins over drop.  The
    result is normalised over the edited rows.  An unknown seed with boosts
    becomes a query of the boosted tags alone.
    """
    keys = list(keys)
    q = queries.select(*dict.fromkeys(keys + ["seed_id", "boost_set", "drop_set"]))
    seed_rows = q.join(
        vectors.select(F.col("item_id").alias("seed_id"), "tag", "score"), "seed_id"
    )
    edited = seed_rows.withColumn(
        "score",
        F.when(F.array_contains("boost_set", F.col("tag")), F.lit(1.0))
        .when(F.array_contains("drop_set", F.col("tag")), F.lit(-1.0))
        .otherwise(F.col("score")),
    )
    inserted = q.select("*", F.explode("boost_set").alias("tag")).withColumn("score", F.lit(1.0))
    cols = list(dict.fromkeys(keys + ["seed_id", "tag", "score"]))
    rows = edited.select(*cols).unionByName(inserted.select(*cols)).repartition(*keys) \
        .dropDuplicates(keys + ["tag"])
    norm = F.sqrt(F.sum(F.col("score") * F.col("score")).over(Window.partitionBy(*keys)))
    return rows.withColumn("unit_score", F.try_divide(F.col("score"), norm))


def signature_vectors(vectors: DataFrame, signatures: DataFrame, carry: Sequence[str] = (),
                      critiques: str = "some") -> DataFrame:
    """Seed vector of every query signature: stored unit scores without a
    critique, edited and renormalised ones with one.  ``carry`` names columns
    of ``signatures`` (such as ``k``) copied onto every vector row.
    ``critiques`` is "none" or "only" when the caller knows that no or every
    signature is critiqued, which leaves the other branch out of the plan."""
    keys = SIGNATURE + list(carry)
    plain = signatures.where(~is_critiqued()).select(*keys).join(
        vectors.select(F.col("item_id").alias("seed_id"), "tag", "score", "unit_score"), "seed_id"
    ).select(*keys, "tag", "score", "unit_score")
    if critiques == "none":
        return plain
    critiqued = critique_vectors(vectors, signatures.where(is_critiqued()), keys).select(
        *keys, "tag", "score", "unit_score")
    return critiqued if critiques == "only" else plain.unionByName(critiqued)


def _grid_shape(spark, queries: int, candidates: int) -> tuple[int, int]:
    """Rows and columns of the grid: blocks of at most about ``BLOCK_VECTORS``,
    and smaller blocks of queries where that gives every shuffle partition
    (times the block setting) a cell."""
    cols = max(1, -(-candidates // BLOCK_VECTORS))
    cells = shuffle_partitions(spark) * similarity_blocks(spark)
    rows = max(-(-queries // BLOCK_VECTORS), min(-(-queries // LEAST_VECTORS), -(-cells // cols)))
    return max(1, rows), cols


def _packed(rows: DataFrame, index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with its vector as two arrays, tag indices and unit scores.

    Arrays of plain numbers take a third of the room of an array of structs,
    and every vector is copied to all cells of its row or column.
    """
    return rows.where(F.col("unit_score").isNotNull()).join(index, "tag").groupBy(*keys).agg(
        F.collect_list(F.struct("idx", "unit_score")).alias("_cells")).select(
        *keys, F.struct(F.col("_cells.idx").alias("idx"), F.col("_cells.unit_score").alias("unit_score")).alias("_vector"))


def _matrix(vectors: pa.StructArray, width: int) -> np.ndarray:
    """Packed vectors as rows of a matrix."""
    matrix = np.zeros((len(vectors), width))
    tags, scores = vectors.field("idx"), vectors.field("unit_score")
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(tags).to_numpy(zero_copy_only=False))
    matrix[rows, tags.flatten().to_numpy(zero_copy_only=False)] = scores.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _best(scores: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Which scores may be among the ``k`` highest of their row if each is up to ``slack`` off, and the bound used."""
    n = scores.shape[1]
    last = np.partition(scores, n - k, axis=1)[:, n - k] - slack if k < n else np.full(len(scores), -np.inf)
    return (scores >= last[:, None]) & (scores > -np.inf), last


def _cell_pairs(queries: pa.StructArray, items: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, item places and scores of a cell's pairs that share a tag, the best ``_best`` of each query.

    Single precision finds the pairs that may be among the best; these are
    scored again in double precision.  Pairs within rounding of the last one
    are kept, so that ties are settled over all cells.
    """
    ids, seeds = items.field("item_id").to_numpy(zero_copy_only=False), queries.field("seed_id")
    order = np.argsort(ids, kind="stable")
    known = np.flatnonzero(seeds.is_valid().to_numpy(zero_copy_only=False))
    sought = seeds.drop_null().to_numpy(zero_copy_only=False)
    place = order[np.minimum(np.searchsorted(ids, sought, sorter=order), len(ids) - 1)]
    itself = np.full(len(seeds), -1)
    itself[known] = np.where(ids[place] == sought, place, -1)
    wanted = queries.field("_best").to_numpy(zero_copy_only=False)
    left, right = _matrix(queries.field("_vector"), width), _matrix(items.field("_vector"), width)
    norms = [np.sqrt(np.einsum("ij,ij->i", m, m).max()) for m in (left, right)]
    slack = 2 * (width + 4) * 2.0 ** -24 * norms[0] * norms[1] + 1e-10
    small, small_items = left.astype(np.float32), right.astype(np.float32).T
    rows, columns = [], []
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for start in range(0, len(left), step):
        some = np.arange(start, min(start + step, len(left)))
        for k in np.unique(wanted[some]):
            at = some[wanted[some] == k]
            scores = small[at] @ small_items
            own = np.flatnonzero(itself[at] >= 0)
            scores[own, itself[at][own]] = -np.inf
            keep, last = _best(scores, int(k), slack)
            # Only where the last score kept is near zero or below can a kept pair lack a common tag.
            low = np.flatnonzero(~(last > slack))
            if len(low):
                shared = (small[at[low]] != 0).astype(np.float32) @ (small_items != 0).astype(np.float32) > 0
                keep[low] = _best(np.where(shared, scores[low], -np.inf), int(k), slack)[0]
            found = np.nonzero(keep)
            rows.append(at[found[0]])
            columns.append(found[1])
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    exact = [np.einsum("ij,ij->i", left[rows[n:n + EXACT_AT_ONCE]], right[columns[n:n + EXACT_AT_ONCE]])
             for n in range(0, len(rows), EXACT_AT_ONCE)]
    return rows, columns, 100 * np.concatenate([np.zeros(0), *exact])


def pair_scores(seeds: DataFrame, candidates: DataFrame, keys: Sequence[str], broadcast_seeds: bool = False,
                grid: tuple[int, int] | None = None, carry: Sequence[str] = (), best: int | str | None = None) -> DataFrame:
    """Similarity of every query with every candidate sharing a tag.

    ``seeds``: ``keys``, ``seed_id``, ``tag``, ``unit_score``;
    ``candidates``: ``item_id``, ``tag``, ``unit_score``.  Returns ``keys``,
    ``seed_id``, ``item_id`` and ``similarity_score``.
    ``carry`` columns of ``seeds`` are constant per query and kept.
    ``best`` (a number or one of these columns) lets the grid plan leave out
    pairs that are not among so many highest of their query.
    """
    group = list(dict.fromkeys([*keys, "seed_id", *carry]))
    if broadcast_seeds:
        s = seeds.select(*group, "tag", F.col("unit_score").alias("_lhs"))
        c = candidates.select("item_id", "tag", F.col("unit_score").alias("_rhs"))
        joined = c.join(F.broadcast(s), "tag").where(~F.col("item_id").eqNullSafe(F.col("seed_id")))
        return joined.groupBy(*group, "item_id").agg((F.sum(F.col("_lhs") * F.col("_rhs")) * 100.0).alias("similarity_score"))
    spark = seeds.sparkSession
    checkpoint_dir(spark)
    index = tag_index(candidates).checkpoint()
    width = index.count()
    queries = _packed(seeds, index, group).checkpoint()
    items = _packed(candidates, index, ["item_id"]).checkpoint()
    rows, cols = grid or _grid_shape(spark, queries.count(), items.count())
    wanted = F.lit(2 ** 62) if best is None else F.col(best) if isinstance(best, str) else F.lit(best)
    blocks = queries.groupBy(F.pmod(F.xxhash64(*keys), F.lit(rows)).cast("int").alias("_row")).agg(
        F.collect_list(F.struct(*group, wanted.cast("long").alias("_best"), "_vector")).alias("_queries"))
    item_blocks = items.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(cols)).cast("int").alias("_col")).agg(
        F.collect_list(F.struct("item_id", "_vector")).alias("_items"))
    # Cells are numbered row by row: a block of queries meets one row of them, a block of candidates one column.
    row, col = F.col("_row"), F.col("_col")
    blocks = blocks.select("_queries", F.explode(F.sequence(row * cols, row * cols + (cols - 1))).alias("_cell"))
    item_blocks = item_blocks.select("_items", F.explode(F.sequence(col, col + (rows - 1) * cols, F.lit(cols))).alias("_cell"))
    cells = blocks.repartitionById(rows * cols, F.col("_cell")).join(item_blocks.repartitionById(rows * cols, F.col("_cell")), "_cell")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, others in zip(batch.column("_queries"), batch.column("_items"), strict=True):
                places, found, scores = _cell_pairs(some.values, others.values, width)
                columns = {name: some.values.field(name).take(pa.array(places)) for name in group}
                yield pa.RecordBatch.from_pydict(columns | {"item_id": others.values.field("item_id").take(pa.array(found)), "similarity_score": pa.array(scores)})

    schema = T.StructType([queries.schema[name] for name in group] + [T.StructField("item_id", T.LongType()), T.StructField("similarity_score", T.DoubleType())])
    return cells.select("_queries", "_items").mapInArrow(score, schema)


def top_k(pairs: DataFrame, keys: Sequence[str], k: int | str | Column, max_k: int | None = None) -> DataFrame:
    """Keep each query's ``k`` best candidates with ``similarity_rank`` 1..k.

    ``k`` is a literal or a per-query column; ``max_k`` is a literal upper
    bound of it, which lets Spark cut each group before the rank shuffle.
    """
    keys = list(keys)
    order = rank_key("similarity_score")
    if isinstance(k, int):
        kcol, max_k = F.lit(k), k if max_k is None else min(k, max_k)
    else:
        kcol = F.col(k) if isinstance(k, str) else k
    if max_k is None or max_k > GROUP_LIMIT_THRESHOLD:
        salt = F.pmod(F.xxhash64("item_id"), F.lit(topk_salt(pairs.sparkSession)))
        local = Window.partitionBy(*keys, salt).orderBy(*order)
        pairs = pairs.withColumn("_local_rank", F.row_number().over(local)) \
            .where(F.col("_local_rank") <= kcol).drop("_local_rank")
    ranked = pairs.withColumn("similarity_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if max_k is not None and max_k <= GROUP_LIMIT_THRESHOLD:
        ranked = ranked.where(F.col("similarity_rank") <= F.lit(max_k))
    return ranked.where(F.col("similarity_rank") <= kcol).withColumn(
        "similarity_rank", F.col("similarity_rank").cast("bigint"))


def rank_signatures(vectors: DataFrame, catalogue: DataFrame, signatures: DataFrame,
                    grid: tuple[int, int] | None = None) -> DataFrame:
    """Top-k catalogued neighbours of each query signature (``k`` per signature).

    Returns the signature columns, ``item_id``, ``similarity_score`` and
    ``similarity_rank``.
    """
    max_k = signatures.agg(F.max("k")).first()[0]
    seeds = signature_vectors(vectors, signatures, carry=["k"])
    pairs = pair_scores(seeds, candidate_vectors(vectors, catalogue), SIGNATURE, grid=grid, carry=["k"], best="k")
    return top_k(pairs, SIGNATURE, "k", max_k).drop("k")


def catalogue_items(catalogue: DataFrame) -> DataFrame:
    """One row per catalogued item (repeated lines are exact copies)."""
    return catalogue.select("item_id", "title", "imdb_id").where(F.col("item_id").isNotNull()) \
        .dropDuplicates(["item_id"])


def with_item_details(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    return results.join(catalogue_items(catalogue), "item_id")


def single_query(spark, seed_id: int | None, boost: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """A one-row signature table for a single seed and critique."""
    from tagspace.operators.requests import with_signature
    row = [(seed_id, list(boost), list(drop))]
    df = spark.createDataFrame(row, "seed_id bigint, boost array<string>, drop array<string>")
    return with_signature(df).select(*SIGNATURE)


def seed_vector(vectors: DataFrame, seed_id: int | None, boost: Sequence[str] = (),
                drop: Sequence[str] = ()) -> DataFrame:
    """One seed's vector, edited and renormalised when critiqued.

    The id is a literal filter, so a scan of stored vectors skips all other items.
    """
    own = vectors.where(F.col("item_id") == F.lit(seed_id).cast("bigint"))
    critiques = "only" if any(t is not None for t in [*boost, *drop]) else "none"
    return signature_vectors(own, single_query(vectors.sparkSession, seed_id, boost, drop), critiques=critiques)


def similar_items(vectors: DataFrame, catalogue: DataFrame, seed_id: int, k: int = 10,
                  boost: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Top-k catalogued items most similar to one seed, optionally critiqued.

    The seed side is one vector (at most 40 tags plus the boosts), so it is
    broadcast and the candidates are never shuffled for the join.
    """
    pairs = pair_scores(seed_vector(vectors, seed_id, boost, drop), candidate_vectors(vectors, catalogue),
                        ["seed_id"], broadcast_seeds=True)
    return with_item_details(top_k(pairs, ["seed_id"], k), catalogue).select(
        "seed_id", "item_id", "title", "imdb_id", "similarity_score", "similarity_rank")


def all_items_top_k(vectors: DataFrame, catalogue: DataFrame, k: int = 10,
                    grid: tuple[int, int] | None = None) -> DataFrame:
    """The ``k`` nearest catalogued neighbours of every item that has a vector.

    Every vectorised item is a seed (catalogued or not), without critique.
    """
    seeds = vectors.select(F.col("item_id").alias("seed_id"), "tag", "unit_score")
    pairs = pair_scores(seeds, candidate_vectors(vectors, catalogue), ["seed_id"], grid=grid, best=k)
    return top_k(pairs, ["seed_id"], k).select("seed_id", "item_id", "similarity_score", "similarity_rank")


def search_by_tags(vectors: DataFrame, catalogue: DataFrame, tags: Sequence[str], k: int = 10) -> DataFrame:
    """Rank catalogued items for a list of wanted tags alone, with no seed item.

    The query vector gives each distinct tag the value ``1/sqrt(n)``.
    """
    spark = vectors.sparkSession
    wanted = sorted({t for t in tags if t is not None})
    n = len(wanted)
    query = spark.createDataFrame([(0, t) for t in wanted], "query_id bigint, tag string") \
        .withColumn("seed_id", F.lit(None).cast("bigint")) \
        .withColumn("unit_score", F.lit(1.0 / math.sqrt(n)) if n else F.lit(None).cast("double"))
    pairs = pair_scores(query, candidate_vectors(vectors, catalogue), ["query_id"], broadcast_seeds=True)
    ranked = top_k(pairs, ["query_id"], k)
    return with_item_details(ranked, catalogue).select("item_id", "title", "similarity_score", "similarity_rank")

