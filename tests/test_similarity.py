"""Similarity, critiques, batches and explanations on hand-computed fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import CRITIQUE_CASES, catalogue, requests, scores
from tagspace.operators import explain as ex
from tagspace.operators import recommend as rec
from tagspace.operators import similarity as sim
from tagspace.operators import vectors as vec
from tagspace.operators.requests import valid_requests


@pytest.fixture(scope="module")
def vectors(spark):
    return vec.truncated_unit_vectors(vec.clean_scores(scores(spark)))


def ranked(rows):
    return [(r.item_id, round(r.similarity_score, 4)) for r in sorted(rows, key=lambda r: r.similarity_rank)]


@pytest.mark.parametrize("seed, boost, drop, expected", CRITIQUE_CASES)
def test_single_seed_critiques(spark, vectors, seed, boost, drop, expected):
    got = sim.similar_items(vectors, catalogue(spark), seed, 10, boost, drop).collect()
    assert ranked(got) == [(i, pytest.approx(s, abs=1e-4)) for i, s in expected]


@pytest.mark.parametrize("grid", [None, (1, 1), (2, 3)])
def test_batch_equals_single_requests(spark, vectors, grid):
    signed = valid_requests(requests(spark))
    from tagspace.operators.requests import query_signatures, with_signature
    sig = query_signatures(with_signature(signed))
    rankings = sim.rank_signatures(vectors, catalogue(spark), sig, grid)
    got = rec.fan_out(with_signature(signed), rankings).collect()
    for n, (_, _, _, expected) in enumerate(CRITIQUE_CASES):
        rows = [r for r in got if r.request_id == n]
        assert ranked(rows) == [(i, pytest.approx(s, abs=1e-4)) for i, s in expected]


def test_recommend_uses_each_requests_k(spark, vectors):
    reqs = requests(spark).withColumn("k", F.when(F.col("request_id") == 0, 2).otherwise(F.lit(None)))
    got = rec.recommend(vectors, catalogue(spark), valid_requests(reqs)).collect()
    assert sorted(r.item_id for r in got if r.request_id == 0) == [2, 5]
    assert all(r.title is not None for r in got)


def test_few_passes_over_the_requests_answer_them(spark, vectors):
    """Every pass reads and de-duplicates the whole request log."""
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    log = requests(spark)
    got = rec.recommend(vectors, catalogue(spark), valid_requests(log.mapInArrow(counted, log.schema))).collect()
    assert got and passed.value <= 3 * log.count()


def test_all_items_top_k_is_symmetric_and_excludes_uncatalogued(spark, vectors):
    got = sim.all_items_top_k(vectors, catalogue(spark), 10).collect()
    scores_by_pair = {(r.seed_id, r.item_id): r.similarity_score for r in got}
    assert all(item != 6 for _, item in scores_by_pair)
    assert {s for s, _ in scores_by_pair} == {1, 2, 3, 4, 5, 6}
    for (a, b), s in scores_by_pair.items():
        if (b, a) in scores_by_pair:
            assert scores_by_pair[(b, a)] == pytest.approx(s)


def test_grid_plan_matches_broadcast_plan(spark, vectors):
    seeds = vectors.selectExpr("item_id AS seed_id", "tag", "unit_score")
    plans = [sim.pair_scores(seeds, vectors, ["seed_id"], broadcast_seeds=True),
             sim.pair_scores(seeds, vectors, ["seed_id"], grid=(3, 2))]
    a, b = [sorted((r.seed_id, r.item_id, round(r.similarity_score, 9)) for r in plan.collect()) for plan in plans]
    assert a == b


def test_pairs_stay_in_their_cell_until_ranked(spark, vectors):
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in limits}
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        result = sim.all_items_top_k(vectors, catalogue(spark), 3, grid=(3, 2))
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    lines = plan.splitlines()
    join = next(n for n, line in enumerate(lines) if "Join" in line and "_cell" in line)
    above = [line for line in lines[:join] if "Exchange" in line]
    assert len(above) == 1 and "hashpartitioning(seed_id" in above[0]  # the final ranking alone
    assert sum("direct_shuffle_partition_id(_cell" in line for line in lines[join:]) == 2


def test_cells_do_not_join_by_tag(spark, vectors):
    """Items that share a popular tag would meet once per tag, which grows with the square of their number."""
    plan = sim.all_items_top_k(vectors, catalogue(spark), 3, grid=(3, 2))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("tag#" in line for line in joins)


def test_a_single_seed_is_looked_up_by_a_pushed_filter(spark, vectors, tmp_path):
    vectors.write.parquet(str(tmp_path / "vectors"))
    stored = spark.read.parquet(str(tmp_path / "vectors"))
    plan = sim.similar_items(stored, catalogue(spark), 3)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(item_id,3)" in plan


def test_explanation_of_a_critiqued_pair(spark, vectors):
    seed = sim.seed_vector(vectors, 1, boost=["c"], drop=["a"])
    got = ex.explain_pair(seed, vectors.where("item_id = 3")).orderBy("explain_order").collect()
    assert [(r.tag, r.lhs_tag_score, r.rhs_tag_score) for r in got] == [
        ("c", 1.0, 0.96), ("b", 0.96, 0.72), ("a", -1.0, None)]
    assert [r.tag_percentage for r in got[:2]] == [pytest.approx(46.8037, abs=1e-4), pytest.approx(33.6986, abs=1e-4)]


def test_search_by_tags(spark, vectors):
    got = sim.search_by_tags(vectors, catalogue(spark), ["c", "c"], 10).collect()
    assert ranked(got) == [(4, pytest.approx(100.0)), (3, pytest.approx(80.0))]


def test_explanation_of_a_pair(spark, vectors):
    lhs = vectors.where("item_id = 1")
    rhs = vectors.where("item_id = 3")
    got = [(r.tag, r.lhs_tag_score, r.rhs_tag_score, r.tag_percentage, r.explain_order)
           for r in ex.explain_pair(lhs, rhs).orderBy("explain_order").collect()]
    assert got == [("b", 0.96, 0.72, pytest.approx(48.0), 1), ("a", 0.72, None, None, 2),
                   ("c", None, 0.96, None, 3)]


def test_explanations_sum_to_scores(spark, vectors):
    reqs = valid_requests(requests(spark))
    explained = rec.explain_recommendations(vectors, catalogue(spark), reqs)
    sums = {(r.request_id, r.item_id): r.total for r in
            explained.groupBy("request_id", "item_id").agg(F.sum("tag_percentage").alias("total")).collect()}
    answers = rec.recommend(vectors, catalogue(spark), reqs).collect()
    assert len(sums) == len(answers)
    for r in answers:
        assert sums[(r.request_id, r.item_id)] == pytest.approx(r.similarity_score)


def test_explanations_are_not_shuffled_tag_by_tag(spark, vectors):
    """A pair has dozens of tags; only the rows of single vectors may be told apart by tag."""
    reqs = valid_requests(requests(spark))
    plan = rec.explain_recommendations(vectors, catalogue(spark), reqs)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("item_id#" in line and "seed_id#" in line for line in moved)


def test_critiqued_explanation_shows_edited_raw_scores(spark, vectors):
    reqs = valid_requests(requests(spark)).where("request_id = 6")
    rows = rec.explain_recommendations(vectors, catalogue(spark), reqs).where("item_id = 3").collect()
    got = {r.tag: (r.lhs_tag_score, r.rhs_tag_score) for r in rows}
    assert got == {"a": (-1.0, None), "b": (0.96, 0.72), "c": (1.0, 0.96)}


def test_critique_overlap(spark, vectors):
    got = {r.request_id: r for r in rec.critique_overlap(vectors, catalogue(spark),
                                                         valid_requests(requests(spark))).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 9}
    assert (got[1].critiqued_n, got[1].plain_n, got[1].shared_n) == (4, 3, 3)
    assert (got[4].critiqued_n, got[4].plain_n, got[4].shared_n) == (3, 3, 3)
    assert (got[9].critiqued_n, got[9].plain_n, got[9].shared_n) == (2, 0, 0)


def test_critique_overlap_reads_the_requests_few_times(spark, vectors):
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    log = requests(spark)
    got = rec.critique_overlap(vectors, catalogue(spark), valid_requests(log.mapInArrow(counted, log.schema))).collect()
    assert got and passed.value <= 4 * log.count()


def test_salted_fan_out_gives_the_same_answers(spark, vectors):
    from tagspace.session import HOT_CONF
    reqs = valid_requests(requests(spark))
    plain = sorted(map(tuple, rec.recommend(vectors, catalogue(spark), reqs).collect()))
    spark.conf.set(HOT_CONF, "1")
    try:
        salted = sorted(map(tuple, rec.recommend(vectors, catalogue(spark), reqs).collect()))
        explained = rec.explain_recommendations(vectors, catalogue(spark), reqs).count()
    finally:
        spark.conf.unset(HOT_CONF)
    assert salted == plain
    assert explained == rec.explain_recommendations(vectors, catalogue(spark), reqs).count()


def test_item_exposure_counts_and_zeros(spark, vectors):
    reqs = valid_requests(requests(spark))
    answers = rec.recommend(vectors, catalogue(spark), reqs)
    got = {r.item_id: r for r in rec.item_exposure(answers, catalogue(spark), reqs).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 7}
    assert (got[7].times_recommended, got[7].times_ranked_first, got[7].share_of_requests) == (0, 0, 0.0)
    firsts = {}
    for r in answers.collect():
        if r.similarity_rank == 1:
            firsts[r.item_id] = firsts.get(r.item_id, 0) + 1
    for item, row in got.items():
        assert row.times_ranked_first == firsts.get(item, 0)
        assert row.share_of_requests == pytest.approx(row.times_recommended / 10)


def test_a_dominant_signature_is_spread_with_all_its_rows(spark, vectors):
    """Nine tenths of the requests ask the same critiqued question; explanations, labels and vectors stay whole."""
    from tagspace.session import HOT_CONF
    cases = [(1, ["c"], ["a"], [])] * 90 + [case for case in CRITIQUE_CASES if case[0] != 99]
    asked = valid_requests(requests(spark, cases)).checkpoint()
    jobs = [
        lambda: rec.explain_recommendations(vectors, catalogue(spark), asked),
        lambda: rec.explanation_report(vectors, catalogue(spark), asked),
        lambda: rec.request_vectors(vectors, asked),
    ]
    plain = [sorted(map(repr, job().collect())) for job in jobs]
    spark.conf.set(HOT_CONF, "20")
    try:
        spread = [job() for job in jobs]
        assert all("_salt" in df._jdf.queryExecution().optimizedPlan().toString() for df in spread)
        assert [sorted(map(repr, df.collect())) for df in spread] == plain
    finally:
        spark.conf.unset(HOT_CONF)
    assert len(plain[2]) >= 90 * 3
