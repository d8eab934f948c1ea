"""Plan shape: pushed filters, pruned columns, no Python row UDFs, no
Cartesian products, and results that do not depend on input partitioning."""

from __future__ import annotations

import pytest

from tagspace.operators import vectors as vec
from tagspace.plans import inputs, serving


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_scan_reads_only_used_columns_and_pushes_filters(spark, sf0001):
    scores = inputs.table(spark, sf0001, "tag_scores")
    plan = physical(vec.build_vectors(scores, inputs.table(spark, sf0001, "suppressed_tags")))
    assert "ReadSchema: struct<item_id:bigint,tag:string,score:double>" in plan
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(tag), IsNotNull(score)" in plan


def test_vector_build_combines_copies_before_shuffling(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(inputs.truncated_vectors(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    dedup, per_item = exchanges[1], exchanges[0]
    assert "item_id" in lines[per_item] and "tag" not in lines[per_item].split("hashpartitioning")[1].split(")")[0]
    assert any("HashAggregate" in line for line in lines[dedup + 1:])
    assert any("Filter" in line and "score" in line and "0.6" in line for line in lines[dedup:])


def test_seed_lookup_pushes_item_filter_to_scan(spark, sf0001):
    v = inputs.truncated_vectors(spark, sf0001).where("item_id = 1")
    assert "EqualTo(item_id,1)" in v._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    scores = inputs.table(spark, sf0001, "tag_scores")
    blocked = inputs.table(spark, sf0001, "suppressed_tags")
    a = sorted(map(tuple, vec.build_vectors(scores, blocked).collect()))
    b = sorted(map(tuple, vec.build_vectors(scores.repartition(7), blocked).collect()))
    assert [r[:3] for r in a] == [r[:3] for r in b]
    assert all(x[3] == pytest.approx(y[3]) for x, y in zip(a, b))


def test_views_answer_sql(spark, sf0001):
    names = inputs.register_views(spark, sf0001)
    assert "vectors" in names
    per_item = spark.sql("SELECT item_id, sum(unit_score * unit_score) AS s FROM vectors GROUP BY item_id").collect()
    assert per_item and all(r.s == pytest.approx(1.0) for r in per_item)
    assert spark.sql("SELECT count(*) AS n FROM kept_scores k JOIN suppressed_tags s ON k.tag = s.tag").first().n == 0


def test_jobs_read_catalog_tables(spark, sf0001):
    for name in ("catalogue", "genome_tags", "tag_scores", "suppressed_tags", "tag_events", "requests"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").createOrReplaceTempView(name)
    from_catalog = sorted(map(tuple, serving.similar_items(spark, "catalog:").collect()))
    from_files = sorted(map(tuple, serving.similar_items(spark, sf0001).collect()))
    assert from_catalog == from_files and from_files


def test_bucketed_vectors_join_items_without_shuffling_them(spark, sf0001):
    from tagspace.operators import similarity as sim
    from tagspace.plans import build
    spark.sql("CREATE DATABASE IF NOT EXISTS served")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    build.create_unit_vectors(spark, sf0001, out_dir="catalog:served", buckets=buckets)
    stored = inputs.served_vectors(spark, sf0001, "catalog:served")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = sim.candidate_vectors(stored, inputs.table(spark, sf0001, "catalogue"))
        plan = physical(joined)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(item_id") == 1
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, inputs.truncated_vectors(spark, sf0001).collect()))
    served = sorted(serving.similar_items(spark, sf0001, vectors_path="catalog:served").collect(),
                    key=lambda r: r.similarity_rank)
    built = sorted(serving.similar_items(spark, sf0001).collect(), key=lambda r: r.similarity_rank)
    assert [(r.item_id, r.similarity_rank) for r in served] == [(r.item_id, r.similarity_rank) for r in built]
    assert [r.similarity_score for r in served] == pytest.approx([r.similarity_score for r in built])


def test_command_line_writes_a_job_result(spark, sf0001, capsys):
    import os
    import tempfile

    from tagspace.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="tagspace-cli-"), "neighbours")
    assert main(["similar_items", sf0001, "--out", out]) == 0
    written = sorted((r.item_id, r.similarity_rank) for r in spark.read.parquet(out).collect())
    direct = sorted((r.item_id, r.similarity_rank) for r in serving.similar_items(spark, sf0001).collect())
    assert written == direct and written
    assert main(["list"]) == 0
    assert "recommend_requests" in capsys.readouterr().out


def test_default_seed_counts_a_retried_request_once(spark):
    rows = [(1, 7)] * 5 + [(2, 9), (3, 9), (4, None), (5, None), (6, None)]
    assert serving.most_requested_seed(spark.createDataFrame(rows, "request_id long, seed_id long")) == 9


def test_both_vector_tables_come_from_one_scan_of_the_scores(spark, sf0001, tmp_path):
    from tagspace.plans import build
    from tagspace.sources.store import read_stored
    stored = build.create_unit_vectors(spark, sf0001, out_dir=str(tmp_path))
    assert "tag_scores" not in physical(stored)
    full = read_stored(spark, f"{tmp_path}/{build.FULL_VECTORS_TABLE}")
    assert sorted(map(repr, full.collect())) == sorted(map(repr, inputs.full_vectors(spark, sf0001).collect()))
