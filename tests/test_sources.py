"""Typed reads, replace-on-rerun writes and partition overwrites."""

from __future__ import annotations

import tempfile

import pytest

from cartwheel.sources import load, read_written, write_partitions, write_table
from cartwheel.sources.schemas import SCHEMAS, schema_of


def test_every_table_reads_under_its_declared_schema(spark, small):
    for name in SCHEMAS:
        df = load(spark, small, name)
        assert df.schema == schema_of(name)
        assert df.count() > 0


def test_a_file_with_another_type_fails_instead_of_converting(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-src-")
    # made-up rows whose price column is text, not a whole number
    spark.createDataFrame([(1, "tea", "cheap")], "product_id int, product_name string, price string") \
         .write.parquet(f"{folder}/menu.parquet")
    with pytest.raises(Exception):
        load(spark, folder, "menu").collect()


def test_write_table_replaces_and_partition_write_keeps_others(spark):
    path = tempfile.mkdtemp(prefix="cartwheel-src-") + "/t"
    schema = "k int, year int"
    write_table(spark.createDataFrame([(1, 2019), (2, 2020)], schema), path, partition_by=["year"])
    write_table(spark.createDataFrame([(3, 2020)], schema), path, partition_by=["year"])
    assert sorted(tuple(r) for r in read_written(spark, path, spark.createDataFrame([], schema).schema).collect()) \
        == [(3, 2020)]
    write_partitions(spark.createDataFrame([(4, 2021)], schema), path, ["year"])
    write_partitions(spark.createDataFrame([(5, 2020)], schema), path, ["year"])
    got = sorted(tuple(r) for r in read_written(spark, path, spark.createDataFrame([], schema).schema).collect())
    assert got == [(4, 2021), (5, 2020)]
