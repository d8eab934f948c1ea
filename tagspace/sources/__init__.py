"""Readers with declared schemas, and sinks that replace or append stored tables."""

from tagspace.sources.tables import (
    SchemaMismatchError,
    input_path,
    read_declared,
    read_input,
    read_suppressed_tags,
)
from tagspace.sources.store import read_stored, replace_table, table_path, write_csv

__all__ = [
    "SchemaMismatchError",
    "input_path",
    "read_declared",
    "read_input",
    "read_suppressed_tags",
    "read_stored",
    "replace_table",
    "table_path",
    "write_csv",
]
