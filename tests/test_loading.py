"""Loaders: declared schemas, replaced tables, rejects and quarantine."""

from __future__ import annotations

import os
import tempfile

import pytest
from tagspace.sources.tables import read_suppressed_tags


@pytest.fixture()
def data_dir():
    return tempfile.mkdtemp(prefix="tagspace-inputs-")


def write(spark, data_dir, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_blocklist_csv_is_headerless_text(spark):
    folder = tempfile.mkdtemp(prefix="tagspace-csv-")
    path = os.path.join(folder, "suppressed_tags.csv")
    with open(path, "w") as out:
        out.write("0099\nsci.fi\nrock & roll\n0099\ncomedy (dark)/noir")
    got = [r.tag for r in read_suppressed_tags(spark, path, "csv").collect()]
    assert got == ["0099", "sci.fi", "rock & roll", "0099", "comedy (dark)/noir"]


def test_vectors_can_be_stored_as_catalog_tables_or_in_a_folder(spark, sf0001):
    from tagspace.plans import build
    folder = tempfile.mkdtemp(prefix="tagspace-vectors-")
    in_folder = sorted(map(tuple, build.create_unit_vectors(spark, sf0001, out_dir=folder).collect()))
    in_catalog = sorted(map(tuple, build.create_unit_vectors(spark, sf0001, out_dir="catalog:").collect()))
    assert in_folder == in_catalog and in_folder
    assert spark.table(build.FULL_VECTORS_TABLE).count() > spark.table(build.VECTORS_TABLE).count()
    again = sorted(map(tuple, build.create_unit_vectors(spark, sf0001, out_dir="catalog:").collect()))
    assert again == in_catalog
