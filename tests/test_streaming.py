"""Streaming jobs equal their batch versions and survive a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from tagspace.plans import recommendations
from tagspace.streaming import jobs


def rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def inputs(sf0001):
    folder = tempfile.mkdtemp(prefix="tagspace-stream-")
    for name in ("catalogue", "genome_tags", "tag_scores", "suppressed_tags", "tag_events", "requests"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stream_answers_equal_batch_and_restart_adds_nothing(spark, inputs):
    cols = jobs.STREAM_RESULT_COLUMNS
    batch = rows(recommendations.recommend_requests(spark, inputs), cols)
    first = rows(jobs.stream_recommend_requests(spark, inputs), cols)
    again = rows(jobs.stream_recommend_requests(spark, inputs), cols)
    assert first == batch and again == batch


def test_stored_vectors_serve_the_same_answers(spark, inputs):
    from tagspace.plans import build, serving
    from tagspace.sources.store import read_stored, table_path
    build.create_unit_vectors(spark, inputs)
    stored = table_path(spark, build.VECTORS_TABLE)
    cols = ["item_id", "similarity_score", "similarity_rank"]
    assert rows(serving.similar_items(spark, inputs, vectors_path=stored), cols) == \
        rows(serving.similar_items(spark, inputs), cols)


def test_stream_over_arriving_files_with_retries_and_a_restart(spark, inputs):
    requests = spark.read.parquet(os.path.join(inputs, "requests.parquet")).orderBy("request_id").collect()
    schema = spark.read.parquet(os.path.join(inputs, "requests.parquet")).schema
    arriving = tempfile.mkdtemp(prefix="tagspace-arriving-")
    third = max(1, len(requests) // 3)
    parts = [requests[:third], requests[third:2 * third] + requests[:1], requests[2 * third:] + requests[:third]]
    batch_folder = tempfile.mkdtemp(prefix="tagspace-all-requests-")
    for name in ("catalogue", "genome_tags", "tag_scores", "suppressed_tags", "tag_events"):
        shutil.copy(os.path.join(inputs, f"{name}.parquet"), os.path.join(batch_folder, f"{name}.parquet"))
    spark.createDataFrame([r for p in parts for r in p], schema).write.parquet(
        os.path.join(batch_folder, "requests.parquet"))

    def arrive(n):
        spark.createDataFrame(parts[n], schema).coalesce(1).write.parquet(os.path.join(arriving, f"part{n}"))

    arrive(0)
    arrive(1)
    source = os.path.join(arriving, "part*")
    cols = jobs.STREAM_RESULT_COLUMNS
    jobs.stream_recommend_requests(spark, inputs, source=source)
    arrive(2)
    after_restart = rows(jobs.stream_recommend_requests(spark, inputs, source=source), cols)
    expected = rows(recommendations.recommend_requests(spark, batch_folder), cols)
    assert after_restart == expected
    assert len(after_restart) == len(set((r[0], r[2]) for r in after_restart))
