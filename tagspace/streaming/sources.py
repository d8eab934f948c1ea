"""Streaming readers of the input tables.

A stream reads new files of a table as they arrive, oldest first.  A table
stored as one file is read through a glob that matches just that file, so the
file source can track it like a folder of arriving files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tagspace import schemas
from tagspace.session import store_dir


def stream_glob(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Glob matching the files of input table ``name`` (a single file or a folder's files)."""
    return f"{data_dir.rstrip('/')}/{name}[.]{fmt}"


#: Bytes of waiting files that one micro-batch takes: each batch has a fixed cost, whatever it holds.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, source: str, name: str, batch_bytes: int = BATCH_BYTES,
                fmt: str = "parquet") -> DataFrame:
    """Stream of input table ``name`` with its declared schema, in arrival order."""
    return (spark.readStream.schema(schemas.INPUTS[name]).option("maxBytesPerTrigger", batch_bytes)
            .option("latestFirst", False).format(fmt).load(source))


def stream_id(spark: SparkSession, job: str, source: str, data_dir: str = "") -> str:
    """Stable identity of a stream: the job, its source, its fixed inputs and
    the store it writes.

    Progress and outputs are kept per identity, so a restart resumes where it
    stopped, and the same source feeding another store starts afresh instead
    of finding progress that belongs to other outputs.
    """
    key = f"{source}|{data_dir}|{store_dir(spark)}"
    return f"{job}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def progress_location(spark: SparkSession, ident: str) -> str:
    """Checkpoint folder of a stream: beside the stream's own output tables in
    the table store (shared storage on a cluster), so progress and outputs
    are kept, moved or removed together and a restart never finds progress
    whose outputs are gone."""
    return f"{store_dir(spark)}/{ident}/_progress"
