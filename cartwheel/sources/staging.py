"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import shared_root


def work_folder(spark: SparkSession) -> str:
    """A new folder name under the shared root, used by one run of one job."""
    return f"{shared_root(spark)}/work/{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then read a finished table: nothing before it is computed again
    when they use it twice or when an executor is lost.
    """
    path = work_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
