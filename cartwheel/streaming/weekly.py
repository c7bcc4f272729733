"""Incremental merge of weekly sales deliveries into the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.retail import CLEAN_SCHEMA, CLEAN_WEEKLY_SALES_SQL, clean_weekly_sales
from cartwheel.session import checkpoint_location, output_location
from cartwheel.sources import read_written, stream, write_partitions
from cartwheel.streaming.runner import run_until_caught_up

PARTITIONS = ["calendar_year", "week_date"]

# With every week delivered whole, the merged table equals the full cleaning.
MERGED_WEEKLY_SALES_SQL = CLEAN_WEEKLY_SALES_SQL


def merge_weekly_batch(raw_batch: DataFrame, table_path: str) -> None:
    """Clean one delivery and replace exactly the weeks it contains.

    The table is partitioned by calendar year and, below it, by week date, so
    dynamic partition overwrite swaps the delivered weeks and leaves every
    other week untouched.  Rerunning a delivery rewrites the same partitions
    with the same rows.
    """
    write_partitions(clean_weekly_sales(raw_batch), table_path, PARTITIONS)


def read_weekly_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_written(spark, table_path, CLEAN_SCHEMA)


def run_weekly_sales_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every weekly delivery available now into the cleaned table."""
    table = output_location(spark, tables_dir, "retail_weekly_sales_merged")
    run_until_caught_up(stream(spark, tables_dir, "weekly_sales"),
                        checkpoint_location(spark, tables_dir, "retail_weekly_sales_merge"),
                        lambda df, _: merge_weekly_batch(df, table))
    return read_weekly_table(spark, table)
