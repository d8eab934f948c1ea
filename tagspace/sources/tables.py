"""Read input tables with their declared schema.

Every input is read against a declared ``StructType`` instead of trusting
inference: columns are selected by name and cast to the declared type, and an
input whose columns cannot be read as those types raises
:class:`SchemaMismatchError` before anything is written.  Widening casts that
cannot change a value (int to bigint, float to double, timestamp without zone
to timestamp) are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagspace import schemas


class SchemaMismatchError(ValueError):
    """An input's columns cannot be read as the declared types."""


_WIDENS_TO = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType),
    T.DoubleType: (T.FloatType, T.ByteType, T.ShortType, T.IntegerType),
    T.TimestampType: (T.TimestampNTZType, T.DateType),
}

TEXT_FORMATS = ("csv", "json", "csv.gz", "json.gz")


def input_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of input table ``name`` stored as ``<data_dir>/<name>.<fmt>``.

    ``fmt`` is ``parquet``, ``csv``, ``json`` or a gzipped ``csv.gz`` /
    ``json.gz`` (Spark decompresses by file extension).
    """
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _reader_format(fmt: str) -> str:
    return fmt.split(".")[0]


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _compatible(actual.elementType, declared.elementType)
    return isinstance(actual, _WIDENS_TO.get(type(declared), ()))


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns of ``df`` with the declared types, or raise."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _compatible(fields[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet", check: bool = True) -> DataFrame:
    """Read ``path`` as ``schema``.

    With ``check``, Parquet is checked against the declared types from its
    footer, so a mismatch fails before any data is read or written (loaders
    use this).  Without it the declared schema is handed to the reader, which
    skips the footer-reading job and fails at read time on a mismatch (query
    jobs use this).  CSV and JSON are parsed with the declared schema in
    FAILFAST mode, so a value that does not parse fails the job that reads it.
    """
    kind = _reader_format(fmt)
    if kind == "parquet":
        if not check:
            return spark.read.schema(schema).parquet(path)
        return conform(spark.read.parquet(path), schema, path)
    if kind == "csv":
        return (spark.read.schema(schema).option("header", True)
                .option("mode", "FAILFAST").csv(path))
    if kind == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported input format {fmt!r}")


CATALOG_PREFIX = "catalog:"


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               check: bool = True) -> DataFrame:
    """Read input table ``name`` of ``data_dir`` with its declared schema.

    ``data_dir`` is a folder of files, or ``catalog:<database>`` (or just
    ``catalog:``) to read the tables of that name from the session catalog.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir[len(CATALOG_PREFIX):].strip(".")
        qualified = f"{database}.{name}" if database else name
        return conform(spark.table(qualified), schemas.INPUTS[name], qualified)
    if name == "suppressed_tags" and check:
        return read_suppressed_tags(spark, input_path(data_dir, name, fmt), fmt)
    return read_declared(spark, input_path(data_dir, name, fmt), schemas.INPUTS[name], fmt, check)


def read_suppressed_tags(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the tag blocklist as one STRING column named ``tag``.

    The CSV form has no header and is never type-inferred, so the first line
    is data and an all-digit entry such as ``0099`` keeps its leading zeros.
    Entries are kept as read: repeats and NULLs stay, nothing is trimmed.
    """
    if _reader_format(fmt) == "csv":
        return (spark.read.schema(schemas.SUPPRESSED_TAGS).option("header", False)
                .option("inferSchema", False).option("mode", "FAILFAST").csv(path))
    df = spark.read.parquet(path)
    if "tag" not in df.columns:
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if len(df.columns) != 1 or len(strings) != 1:
            raise SchemaMismatchError(f"{path}: expected one string column named tag")
        df = df.withColumnRenamed(strings[0], "tag")
    return conform(df, schemas.SUPPRESSED_TAGS, path)
