"""Answer a table of recommendation requests, explain and report the answers.

Requests are reduced to distinct query signatures (seed, boost set, drop set)
before anything expensive runs; each signature is ranked once with the largest
``k`` asked for it, and its ranking is fanned out to the requests that share
it (see :mod:`tagspace.operators.requests`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspace.functions.columns import colour, imdb_url, score_text, strength, title_label
from tagspace.operators import explain as ex
from tagspace.operators import similarity as sim
from tagspace.operators.requests import SIGNATURE, is_critiqued, query_signatures, with_signature
from tagspace.operators.sizing import has_at_most
from tagspace.session import checkpoint_dir, hot_requests

RESULT_COLUMNS = ["request_id", "seed_id", "item_id", "title", "imdb_id", "similarity_score", "similarity_rank"]


def stored_signatures(signed: DataFrame) -> DataFrame:
    """The distinct signatures of signed requests, stored: ranking reads them several times."""
    checkpoint_dir(signed.sparkSession)
    return query_signatures(signed).checkpoint()


def signature_rankings(vectors: DataFrame, catalogue: DataFrame, signed: DataFrame) -> DataFrame:
    """Rankings of the distinct signatures of signed requests."""
    return sim.rank_signatures(vectors, catalogue, stored_signatures(signed))


MAX_SALTS = 4096
HOT_SIGNATURES = 100_000


def _hot_signatures(signed: DataFrame) -> DataFrame | None:
    """Signatures asked by more than ``spark.tagspace.hot.requests`` requests,
    with how many salts their fan-out is spread over; ``None`` when there are
    none.  There are at most requests / threshold of them, and the list is
    broadcast only after a bounded count proves it small."""
    threshold = hot_requests(signed.sparkSession)
    counts = signed.groupBy(*SIGNATURE).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
    hot = counts.select(*SIGNATURE, F.least(F.ceil(F.col("_n") / threshold), F.lit(MAX_SALTS))
                        .cast("int").alias("_salts"))
    if hot.limit(1).count() == 0:
        return None
    return F.broadcast(hot) if has_at_most(hot, HOT_SIGNATURES) else hot


def per_request(signed: DataFrame, rows: DataFrame, *carry: str) -> DataFrame:
    """The rows of each request's signature, with the request's id and its ``carry`` columns.

    A signature asked by very many requests is a hot key of this join.  Its
    requests are spread over several salts (a hash of the request id) and its
    rows, which no number of requests makes more, are copied once per salt, so
    no task receives all of its requests; other signatures keep one salt.
    Adaptive execution's skew-join split still covers moderate skew below the
    threshold.  All that depends on the signature alone is joined to ``rows``
    beforehand, so that requests meet a signature's rows in this one join.
    """
    requests = signed.select("request_id", *SIGNATURE, *carry)
    hot = _hot_signatures(signed)
    if hot is None:
        return requests.join(rows, SIGNATURE)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    requests = requests.join(hot, SIGNATURE, "left").withColumn(
        "_salt", F.pmod(F.xxhash64("request_id"), salts).cast("int")).drop("_salts")
    copies = rows.join(hot, SIGNATURE, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return requests.join(copies, SIGNATURE + ["_salt"]).drop("_salt")


def fan_out(signed: DataFrame, rankings: DataFrame) -> DataFrame:
    """Each request's share of its signature's ranking (ranks up to its own ``k``)."""
    return per_request(signed, rankings, "k").where(F.col("similarity_rank") <= F.col("k")).drop("k")


def recommend(vectors: DataFrame, catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Top-k catalogued items for every valid request, steered by its critique.

    ``requests`` are valid, de-duplicated requests with defaults applied.
    Titles are attached to each signature's ranking before the fan-out, so
    the catalogue lookup joins signatures x k rows, not requests x k.
    """
    signed = with_signature(requests)
    ranked = sim.with_item_details(signature_rankings(vectors, catalogue, signed), catalogue)
    return fan_out(signed, ranked).select(*RESULT_COLUMNS)


def request_vectors(vectors: DataFrame, requests: DataFrame, critiqued_only: bool = True) -> DataFrame:
    """Seed vector of each request (edited and renormalised when critiqued)."""
    signed = with_signature(requests)
    if critiqued_only:
        signed = signed.where(is_critiqued())
    vecs = sim.signature_vectors(vectors, signed.select(*SIGNATURE).distinct())
    return per_request(signed, vecs).select(
        "request_id", "seed_id", "tag", "score", "unit_score")


def _signature_explanations(vectors: DataFrame, catalogue: DataFrame, signed: DataFrame) -> DataFrame:
    """The signatures' rankings, each returned item with its explanation as an array."""
    sigs = stored_signatures(signed)
    rankings = sim.rank_signatures(vectors, catalogue, sigs).select(
        *SIGNATURE, "item_id", "similarity_rank").checkpoint(eager=True)
    seeds = sim.signature_vectors(vectors, sigs.select(*SIGNATURE))
    return ex.explain_pairs(seeds, vectors, rankings, SIGNATURE)


def explain_recommendations(vectors: DataFrame, catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Tag-by-tag breakdown of every neighbour returned to every request, in one job.

    Explanations are computed once per (signature, neighbour) and fanned out
    to the requests sharing the signature.  Until then an explanation is one
    array, so joins move a row per neighbour and not one per tag.
    """
    signed = with_signature(requests)
    explained = _signature_explanations(vectors, catalogue, signed)
    return fan_out(signed, explained).select("request_id", "seed_id", "item_id", F.inline("explanation"))


def score_strength(results: DataFrame) -> DataFrame:
    return results.select("request_id", "item_id", "similarity_score",
                          strength("similarity_score").alias("strength"),
                          colour("similarity_score").alias("colour"))


def recommendation_report(results: DataFrame) -> DataFrame:
    """Results page rows: rank, title, score text, strength band and link."""
    return results.select(
        "request_id", "similarity_rank", "item_id", "title", "similarity_score",
        score_text("similarity_score").alias("score_text"),
        strength("similarity_score").alias("strength"),
        imdb_url("imdb_id").alias("imdb_url"),
    )


def explanation_report(vectors: DataFrame, catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Explanation rows labelled with the shortened titles of both items.

    Labels depend only on the seed and the returned item, so they are attached
    to the signature-level explanations before the fan-out to requests: the
    title lookups join far fewer rows than the per-request output.
    """
    signed = with_signature(requests)
    explained = _signature_explanations(vectors, catalogue, signed)
    titles = sim.catalogue_items(catalogue).select("item_id", title_label("title").alias("label"))
    lhs = titles.select(F.col("item_id").alias("seed_id"), F.col("label").alias("lhs_label"))
    rhs = titles.select("item_id", F.col("label").alias("rhs_label"))
    labelled = explained.join(lhs, "seed_id", "left").join(rhs, "item_id", "left")
    return fan_out(signed, labelled).select(
        "request_id", "item_id", "lhs_label", "rhs_label", F.inline("explanation")).select(
        "request_id", "item_id", "tag", "lhs_label", "rhs_label",
        "lhs_tag_score", "rhs_tag_score", "tag_percentage")


def critique_overlap(vectors: DataFrame, catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """How much each critique changed its request's results.

    For every valid critiqued request: how many results it got, how many the
    same seed and ``k`` get without a critique, and how many items both share.
    Critiqued and plain signatures are ranked together and fanned out to both
    sides in one join (salted for hot signatures).
    """
    signed = with_signature(requests)
    critiqued = signed.where(is_critiqued()).select("request_id", *SIGNATURE, "k")
    empty = F.array().cast("array<string>")
    plain = critiqued.select("request_id", "seed_id", empty.alias("boost_set"), empty.alias("drop_set"), "k")
    both = critiqued.withColumn("_c", F.lit(True)).unionByName(plain.withColumn("_c", F.lit(False)))
    rankings = signature_rankings(vectors, catalogue, both)
    got = per_request(both, rankings, "k", "_c").where(F.col("similarity_rank") <= F.col("k"))
    per_item = got.groupBy("request_id", "item_id").agg(F.max("_c").alias("_c"), F.max(~F.col("_c")).alias("_p"))
    counts = per_item.groupBy("request_id").agg(
        F.count_if("_c").alias("critiqued_n"), F.count_if("_p").alias("plain_n"),
        F.count_if(F.col("_c") & F.col("_p")).alias("shared_n"))
    zero = F.lit(0).cast("bigint")
    return critiqued.select("request_id", "seed_id", "k").join(counts, "request_id", "left").select(
        "request_id", "seed_id", "k",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("critiqued_n", "plain_n", "shared_n")])


def item_exposure(results: DataFrame, catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """How often each catalogued item is recommended across the answered requests.

    ``results`` are request answers (see :func:`recommend`) and ``requests``
    the valid requests.  Every catalogued item gets a row, with zeros when it
    was never recommended: long-tail coverage and popularity bias at a
    glance.  ``share_of_requests`` is the fraction of valid requests whose
    answer holds the item.  Counting is one aggregation per item (combined
    map-side, so a hugely popular item is pre-aggregated before the shuffle).
    """
    counts = results.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("times_recommended"),
        F.count_if(F.col("similarity_rank") == 1).alias("times_ranked_first"))
    total = requests.agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("bigint")
    items = sim.catalogue_items(catalogue).select("item_id", "title")
    joined = items.join(counts, "item_id", "left")
    return joined.select(
        "item_id", "title",
        F.coalesce("times_recommended", zero).alias("times_recommended"),
        F.coalesce("times_ranked_first", zero).alias("times_ranked_first"),
        F.try_divide(F.coalesce("times_recommended", zero).cast("double"), total.scalar().cast("double"))
        .alias("share_of_requests"))
