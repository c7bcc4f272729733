"""Rows whose references lead nowhere.

Reports join facts to their dimensions, so a row with an unknown product or page silently
drops out or stays without a name.  The audit counts such orphan rows for every reference
and sets them aside, unchanged, where they can be looked into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import broadcast_if_small
from cartwheel.session import output_location
from cartwheel.sources import load, write_table
from cartwheel.sources.staging import staged

# Table, column, and the table whose column of the same name it refers to.
REFERENCES = [("meal_sales", "product_id", "menu"), ("subscriptions", "plan_id", "plans"),
              ("customer_nodes", "region_id", "regions"), ("web_events", "page_id", "page_hierarchy"),
              ("web_events", "cookie_id", "users")]


def value_counts(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """How often each value of ``column`` occurs (``n``), and whether ``known`` has it too (``found``)."""
    listed = known.select(column).where(F.col(column).isNotNull()).distinct().withColumn("found", F.lit(True))
    return (rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).join(listed, column, "left")
                .select(F.col(column), "n", F.coalesce("found", F.lit(False)).alias("found")))


def reference_report(counts: DataFrame, table: str, column: str) -> DataFrame:
    """One row on a reference, from its :func:`value_counts`."""
    missing = F.col(column).isNull()
    orphan = ~missing & ~F.col("found")

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return counts.agg(rows(F.lit(True)).alias("total_rows"), rows(missing).alias("null_rows"),
                      rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def orphan_rows(rows: DataFrame, column: str, counts: DataFrame) -> DataFrame:
    """The rows whose value of ``column`` is not NULL and leads nowhere, unchanged and with repeats."""
    values = counts.where(F.col(column).isNotNull() & ~F.col("found")).select(column)
    return rows.join(broadcast_if_small(values), column, "left_semi").select(rows.columns)


def quarantine_location(spark: SparkSession, tables_dir: str, table: str, column: str) -> str:
    """Where the audit writes the orphan rows of one reference."""
    return output_location(spark, tables_dir, f"quarantine/{table}.{column}")


def run_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit job: report on every reference and write its orphan rows, replacing earlier runs.

    Each reference is first reduced to its distinct values.  Only the few values that lead
    nowhere go back to the table, so a busy cookie or page is never joined row by row.
    """
    reports = []
    for table, column, target in REFERENCES:
        rows = load(spark, tables_dir, table)
        counts = staged(value_counts(rows, column, load(spark, tables_dir, target)))
        write_table(orphan_rows(rows, column, counts), quarantine_location(spark, tables_dir, table, column))
        reports.append(reference_report(counts, table, column))
    return reduce(DataFrame.unionAll, reports)
