"""Keyed account tables kept current from streams: bank balances and current plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from cartwheel.plans.bank import signed_amount
from cartwheel.session import checkpoint_location, output_location
from cartwheel.sources import stream
from cartwheel.sources.schemas import make_schema
from cartwheel.streaming.keyed import maintain_keyed, read_keyed

BALANCE_SCHEMA = make_schema(("customer_id", LongType()), ("balance", LongType()),
                             ("txn_count", LongType()), ("last_txn_date", DateType()))
CURRENT_PLAN_SCHEMA = make_schema(("customer_id", LongType()), ("plan_id", IntegerType()),
                                  ("start_date", DateType()))

BALANCES_SQL = """
SELECT customer_id,
       CAST(COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END), 0) AS BIGINT)
         AS balance,
       COUNT(*) AS txn_count, MAX(txn_date) AS last_txn_date
FROM customer_transactions GROUP BY customer_id
"""
CURRENT_PLAN_SQL = """
SELECT customer_id, plan_id, start_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                   ORDER BY start_date DESC, plan_id DESC NULLS FIRST) AS rn
      FROM subscriptions)
WHERE rn = 1
"""


def running_balances(txns: DataFrame) -> DataFrame:
    """Per customer: signed balance of all rows so far, row count, latest date.

    Streaming aggregation keeps these totals in the checkpointed state store,
    so each batch adds only its own rows and a replayed batch is applied once.
    """
    return (txns.groupBy("customer_id")
                .agg(F.sum(signed_amount()).alias("_balance"), F.count(F.lit(1)).alias("txn_count"),
                     F.max("txn_date").alias("last_txn_date"))
                .select("customer_id", F.coalesce("_balance", F.lit(0).cast("long")).alias("balance"),
                        "txn_count", "last_txn_date"))


def current_plans(subs: DataFrame) -> DataFrame:
    """Per customer, the last plan row so far (by start date, then plan id with NULL last).

    Kept as the maximum of an ordered struct, so a row arriving out of date
    order can never replace a later one.
    """
    latest = F.max(F.struct(F.col("start_date"), F.col("plan_id").isNull().alias("_missing"),
                            F.col("plan_id")))
    return (subs.groupBy("customer_id").agg(latest.alias("_row"))
                .select("customer_id", F.col("_row.plan_id").alias("plan_id"),
                        F.col("_row.start_date").alias("start_date")))


def run_balance_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the transaction stream into the per-customer balance table."""
    table = output_location(spark, tables_dir, "bank_balances")
    maintain_keyed(spark, running_balances(stream(spark, tables_dir, "customer_transactions")),
                   ["customer_id"], table, checkpoint_location(spark, tables_dir, "bank_balances"))
    return read_keyed(spark, table, BALANCE_SCHEMA)


def run_current_plan_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the subscription stream into the current-plan table."""
    table = output_location(spark, tables_dir, "subscriptions_current_plan")
    maintain_keyed(spark, current_plans(stream(spark, tables_dir, "subscriptions")),
                   ["customer_id"], table, checkpoint_location(spark, tables_dir, "subscriptions_current_plan"))
    return read_keyed(spark, table, CURRENT_PLAN_SCHEMA)
