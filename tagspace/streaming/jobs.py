"""Streaming jobs: serve requests as they arrive, keep tag counts current.

Both read their input as a file stream in arrival order and keep their
progress in a checkpoint beside their outputs, so a stopped job restarts
where it left off:

* **Requests.**  Retries are dropped by a streaming de-duplication on
  ``request_id`` (its state lives in the checkpoint, so a retry arriving after
  a restart is still recognised).  Each micro-batch quarantines invalid
  requests and answers the valid ones against the fixed vectors and
  catalogue; the rows of batch ``n`` are written to partition ``batch_id=n``
  with a dynamic partition overwrite, so replaying a batch after a failure
  rewrites the same rows instead of adding copies.
* **Tag popularity.**  Events matching a dictionary tag are de-duplicated on
  the whole row and counted per tag by stateful streaming aggregation; each
  micro-batch replaces the stored counts table with the complete counts.

The de-duplication state grows with the number of distinct keys: exactness
for repeats that may arrive at any later time needs every key.  It is kept in
a RocksDB state store (on local disk, snapshotted to the checkpoint),
partitioned by key across the cluster, unless the session already chose a
provider.  ``repeat_horizon`` (for example ``"30 days"``) bounds the state
instead: repeats are then recognised only within that event-time distance,
and rows older than the watermark are dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspace import __version__
from tagspace.operators.recommend import recommend
from tagspace.operators.requests import invalid_reason, valid_requests
from tagspace.plans.inputs import served_vectors, table, truncated_vectors
from tagspace.plans.recommendations import RECOMMENDATIONS_CTE
from tagspace.sources.store import current_version, path_exists, replace_table, table_path
from tagspace.streaming.sources import progress_location, read_stream, stream_glob, stream_id

STREAM_RESULT_COLUMNS = ["request_id", "seed_id", "item_id", "similarity_score", "similarity_rank"]

# Final stored answers equal the batch answers over the whole request log.
STREAM_RECOMMEND_REQUESTS_SQL = (
    f"WITH {RECOMMENDATIONS_CTE} SELECT {', '.join(STREAM_RESULT_COLUMNS)} FROM results")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing that partition only."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session picked a provider.

    A restarted query keeps the provider recorded in its checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _dedup(stream: DataFrame, keys: list[str], event_time: str, horizon: str | None) -> DataFrame:
    if horizon is None:
        return stream.dropDuplicates(keys)
    return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(keys)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_recommend_requests(spark: SparkSession, data_dir: str, source: str | None = None,
                              repeat_horizon: str | None = None) -> DataFrame:
    """Answer requests as they arrive; returns every answer stored so far.

    Processes all requests available now and stops (run it on a schedule, or
    call it again after a restart); the answers equal a batch run over all
    requests seen.  The vectors and catalogue are fixed for the stream: the
    vectors are built once, stored beside its outputs and reused on restart.
    """
    source = source or stream_glob(data_dir, "requests")
    ident = stream_id(spark, f"recommend_requests-{__version__}", source, data_dir)
    vectors_path = table_path(spark, f"{ident}/vectors")
    if current_version(spark, vectors_path):
        vectors = served_vectors(spark, data_dir, vectors_path)
    else:
        vectors = replace_table(truncated_vectors(spark, data_dir), f"{ident}/vectors", sort_within=["item_id"])
    catalogue = table(spark, data_dir, "catalogue")
    results_path = table_path(spark, f"{ident}/results")
    quarantine_path = table_path(spark, f"{ident}/quarantine")

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        refused = batch.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
        _write_batch(refused, quarantine_path, batch_id)
        answers = recommend(vectors, catalogue, valid_requests(batch)).select(*STREAM_RESULT_COLUMNS)
        _write_batch(answers, results_path, batch_id)
        batch.unpersist()

    _use_disk_state(spark)
    requests = _dedup(read_stream(spark, source, "requests"), ["request_id"], "requested_at", repeat_horizon)
    query = (requests.writeStream.foreachBatch(answer)
             .option("checkpointLocation", progress_location(spark, ident))
             .trigger(availableNow=True).start())
    _run(query)
    if not path_exists(spark, results_path):
        return spark.createDataFrame([], "request_id bigint, seed_id bigint, item_id bigint, "
                                         "similarity_score double, similarity_rank bigint")
    return spark.read.parquet(results_path).select(*STREAM_RESULT_COLUMNS)


def stream_tag_popularity(spark: SparkSession, data_dir: str, source: str | None = None,
                          repeat_horizon: str | None = None) -> DataFrame:
    """Keep dictionary tag application counts current from the event stream.

    Returns the stored counts with ``log_popularity``; after the whole stream
    they equal the batch tag popularity over all events.
    """
    source = source or stream_glob(data_dir, "tag_events")
    ident = stream_id(spark, f"tag_popularity-{__version__}", source, data_dir)
    counts_path = table_path(spark, f"{ident}/counts")
    dictionary = table(spark, data_dir, "genome_tags").select("tag_id", "tag").distinct()

    def store(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(counts_path)

    _use_disk_state(spark)
    events = read_stream(spark, source, "tag_events").join(dictionary, "tag")
    counts = _dedup(events, ["user_id", "item_id", "tag", "applied_at"], "applied_at", repeat_horizon) \
        .groupBy("tag_id").agg(F.count(F.lit(1)).alias("applications"))
    query = (counts.writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", progress_location(spark, ident))
             .trigger(availableNow=True).start())
    _run(query)
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "tag_id bigint, applications bigint, log_popularity double")
    stored = spark.read.parquet(counts_path)
    return stored.select("tag_id", "applications", F.log(F.col("applications")).alias("log_popularity"))
