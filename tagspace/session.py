"""Session helpers: a tuned local session and the folders jobs write to.

On a cluster the session is created by the platform; jobs only read two
settings from it:

* ``spark.checkpoint.dir`` - shared folder used to cut long lineages
  (iterative graph work, streaming state).
* ``spark.tagspace.store.dir`` - where jobs keep the tables they replace
  (item table, vectors, request results).  Defaults to a ``tagspace`` folder
  under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.tagspace.store.dir"
BLOCKS_CONF = "spark.tagspace.similarity.blocks"
SALT_CONF = "spark.tagspace.topk.salt"
HOT_CONF = "spark.tagspace.hot.requests"


def local_session(app: str = "tagspace", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without one gets a fresh private folder, so that tests and
    laptop runs work; a cluster session without the setting is an error,
    because a machine-local folder would not survive losing that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagspace-checkpoint-"))
    return sc.getCheckpointDir()


def store_dir(spark: SparkSession) -> str:
    """Root folder of the tables that jobs replace or append to."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/tagspace"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def similarity_blocks(spark: SparkSession) -> int:
    """Multiplier of the number of cells of the grid similarity join.

    The grid has about ``spark.sql.shuffle.partitions x blocks`` cells, and
    more where a block would hold too many vectors.  The default of 1 gives
    one cell per shuffle partition; raise it when a cell's share of seeds and
    candidates does not fit a task.
    """
    configured = spark.conf.get(BLOCKS_CONF, None)
    return max(1, int(configured)) if configured else 1


def topk_salt(spark: SparkSession) -> int:
    """Number of sub-groups a request's candidates are ranked in before the final top-k."""
    configured = spark.conf.get(SALT_CONF, None)
    if configured:
        return max(1, int(configured))
    return 16


def hot_requests(spark: SparkSession) -> int:
    """Requests per signature above which the fan-out to requests is salted."""
    configured = spark.conf.get(HOT_CONF, None)
    return max(1, int(configured)) if configured else 1_000_000
