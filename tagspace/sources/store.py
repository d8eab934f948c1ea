"""Sinks: stored tables that jobs replace whole.

A stored table is a folder under the store root of the session (see
:func:`tagspace.session.store_dir`), or under another root given by the
caller.  Each replace writes its rows to a new version folder inside it and
then creates an empty marker file there.  Readers take the newest version that
has its marker, so the table switches in one step: a job that is stopped at
any moment leaves the rows of the version before, and jobs that are reading
these go on undisturbed.  Older versions stay until the owner of the store
removes them; :func:`old_versions` lists them.

A root of ``catalog:<database>`` (or ``catalog:``) stores each version as a
managed table of the session catalog instead, behind a view that is switched
to the new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagspace.session import store_dir

CATALOG_PREFIX = "catalog:"
VERSIONS_FOLDER = "_versions"
COMPLETE = "_COMPLETE"


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or store_dir(spark)).rstrip('/')}/{name}"


def catalog_name(root: str, name: str) -> str:
    database = root[len(CATALOG_PREFIX):].strip(".")
    return f"{database}.{name}" if database else name


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders of the table at ``path``, oldest first."""
    fs, folder = _hadoop_path(spark, f"{path}/{VERSIONS_FOLDER}")
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``; None without one."""
    for version in reversed(_versions(spark, path)):
        folder = f"{path}/{VERSIONS_FOLDER}/{version}"
        if path_exists(spark, f"{folder}/{COMPLETE}"):
            return folder
    return None


def old_versions(spark: SparkSession, name: str, root: str | None = None) -> list[str]:
    """Folders of a stored table that no new reader opens: replaced versions and unfinished ones."""
    path = table_path(spark, name, root)
    current = current_version(spark, path)
    return [folder for folder in (f"{path}/{VERSIONS_FOLDER}/{version}" for version in _versions(spark, path)) if folder != current]


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of the stored table at ``path``, or of a plain Parquet folder."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(current_version(spark, path) or path)


def _mark_complete(spark: SparkSession, folder: str) -> None:
    fs, marker = _hadoop_path(spark, f"{folder}/{COMPLETE}")
    fs.create(marker).close()


def replace_table(df: DataFrame, name: str, root: str | None = None,
                  sort_within: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Replace stored table ``name`` with ``df`` and return a reader of the stored rows.

    ``sort_within`` orders rows inside each file so Parquet min/max statistics
    let lookups by those columns skip row groups.  ``buckets`` (catalog
    tables only) buckets the table by the first ``sort_within`` column, so
    jobs that read it through the catalog join on that column without
    shuffling it.
    """
    spark = df.sparkSession
    if root is not None and root.startswith(CATALOG_PREFIX):
        return _replace_in_catalog(df, catalog_name(root, name), sort_within, buckets)
    path = table_path(spark, name, root)
    number = max((int(version.split("-")[0]) for version in _versions(spark, path)), default=0) + 1
    folder = f"{path}/{VERSIONS_FOLDER}/{number:012d}-{uuid.uuid4().hex}"
    rows = df.sortWithinPartitions(*sort_within) if sort_within else df
    try:
        rows.write.mode("errorifexists").parquet(folder)
        _mark_complete(spark, folder)
    except BaseException:
        # The folder was made by this call and no reader has seen it.
        fs, unfinished = _hadoop_path(spark, folder)
        fs.delete(unfinished, True)
        raise
    return spark.read.schema(df.schema).parquet(folder)


def _replace_in_catalog(df: DataFrame, target: str, sort_within: list[str] | None, buckets: int | None) -> DataFrame:
    spark = df.sparkSession
    version = f"{target}_{uuid.uuid4().hex}"
    rows = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = rows.write.mode("errorifexists").format("parquet")
    if buckets and sort_within:
        writer = writer.bucketBy(buckets, sort_within[0]).sortBy(*sort_within)
    writer.saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {version}")
    return spark.table(target)


#: Quotes are doubled and white space at the edges of a value is kept, as common CSV readers expect.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing an earlier export at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export of :func:`write_csv`; values may hold line breaks."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
