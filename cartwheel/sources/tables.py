"""Typed reads and replace-on-rerun writes of Parquet tables.

A table named ``t`` inside a tables folder is the Parquet data at
``<folder>/t.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.session import is_directory
from cartwheel.sources.schemas import schema_of


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def load_all(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, tables_dir, name) for name in names]


def stream(spark: SparkSession, tables_dir: str, name: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of newly arriving files.

    The source watches the tables folder and picks up the files of this table
    (``<name>.parquet`` itself, or part files in a folder of that name), so
    new deliveries are read as they land.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(str(tables_dir))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of the table at ``path``, replacing any earlier run."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that occur in ``df``; others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a table written by a job, columns in the declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
