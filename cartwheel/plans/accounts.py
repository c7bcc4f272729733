"""Bank jobs on whole histories: interest, unusual transactions and the load of data nodes.

The tables are those of :mod:`cartwheel.plans.bank`.  Every job first reduces a customer's
or a node's rows to days or to distinct amounts, and only then puts them in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from cartwheel.functions import rounded_units
from cartwheel.operators import broadcast_if_small, continuous_percentiles
from cartwheel.plans.bank import daily_balance
from cartwheel.session import output_location
from cartwheel.sources import load, load_all, read_written, write_table
from cartwheel.sources.schemas import make_schema, schema_of
from cartwheel.sources.staging import staged

NO_END = dt.date(9999, 12, 31)
INTEREST_SCHEMA = make_schema(("customer_id", LongType()), ("month_start", DateType()), ("interest_cents", LongType()))
UNUSUAL_SCHEMA = make_schema(*[(f.name, f.dataType) for f in schema_of("customer_transactions")],
                             ("usual_amount", DoubleType()))


def monthly_interest(txns: DataFrame, percent_a_year: int = 6) -> DataFrame:
    """Interest in cents that each customer earns per month, on the balance of every day.

    A balance above zero earns a 365th of the yearly rate each day; other days earn and cost
    nothing.  Interest is not added to the balance.  Months run from the customer's first
    transaction to the last month of the whole ledger, and are rounded once each.

    A balance is held from one active day to the next; such a stretch becomes one row per
    month that it touches, not one per day.
    """
    close = F.date_add(F.last_day(F.lit(txns.select(F.max("txn_date")).scalar())), 1)
    until = F.coalesce(F.lead("txn_date").over(Window.partitionBy("customer_id").orderBy("txn_date")), close)
    months = F.sequence(F.trunc("txn_date", "month"), F.trunc(F.date_sub("_until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.datediff(F.least("_until", F.add_months("month_start", 1)), F.greatest("txn_date", "month_start"))
    held = F.greatest(F.col("balance"), F.lit(0)).cast("decimal(38,0)") * days
    return (daily_balance(txns).withColumn("_until", until)
            .withColumn("month_start", F.explode(months))
            .groupBy("customer_id", "month_start").agg(F.sum(held.cast("decimal(28,0)")).alias("_held"))
            .select("customer_id", "month_start",
                    rounded_units(F.col("_held"), F.lit(365), 0, percent_a_year).cast("long").alias("interest_cents")))


def unusual_transactions(txns: DataFrame, factor: int = 20) -> DataFrame:
    """Transactions of more than ``factor`` times the customer's median amount.

    Only amounts above zero count, of whatever type.  Repeated rows count, and are
    returned, each time.  ``usual_amount`` is the median.

    Medians come from counts per distinct amount.  Only customers whose largest amount is
    unusual are looked up among the transactions, so as a rule the ledger is not shuffled.
    """
    counted = txns.where(F.col("txn_amount") > 0)
    usual = continuous_percentiles(counted, "txn_amount", {"usual_amount": 0.5, "_largest": 1.0}, ["customer_id"])
    suspects = staged(usual.where(F.col("_largest") > F.col("usual_amount") * factor).drop("_largest"))
    return (counted.join(broadcast_if_small(suspects), "customer_id")
                   .where(F.col("txn_amount") > F.col("usual_amount") * factor)
                   .select(*UNUSUAL_SCHEMA.fieldNames()))


def node_peak_load(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """The most customers each data node held on one day, and the first such day.

    A stay covers both of its dates; one without an end, or ending on 9999-12-31, is still
    open.  Overlapping and repeated stays of a customer on a node count once a day.

    Each stay adds one on the first day that no earlier stay of the customer covers and takes
    it off after its end; a running total over the days with changes gives the load.
    """
    node = ["region_id", "node_id"]
    stays = (nodes.withColumn("_end", F.coalesce("end_date", F.lit(NO_END))).where(F.col("start_date") <= F.col("_end"))
                  .groupBy(*node, "customer_id", "start_date").agg(F.max("_end").alias("_end")))
    earlier = (Window.partitionBy(*node, "customer_id").orderBy("start_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = (stays.withColumn("_begin", F.greatest("start_date", F.date_add(F.max("_end").over(earlier), 1)))
                  .where(F.col("_begin") <= F.col("_end")))
    changes = F.array(F.struct(F.col("_begin").alias("day"), F.lit(1).alias("by")),
                      F.struct(F.date_add("_end", 1).alias("day"), F.lit(-1).alias("by")))
    daily = fresh.select(*node, F.inline(changes)).groupBy(*node, "day").agg(F.sum("by").alias("by"))
    load = daily.withColumn("load", F.sum("by").over(Window.partitionBy(*node).orderBy("day")))
    peak = F.max(F.struct("load", (-F.unix_date("day")).alias("earliest")))
    return (load.groupBy(*node).agg(peak.alias("_peak"))
                .join(regions.select("region_id", "region_name"), "region_id", "left")
                .select("region_id", "region_name", "node_id", F.col("_peak.load").alias("peak_customers"),
                        F.date_from_unix_date(-F.col("_peak.earliest")).alias("peak_date")))


NODE_PEAK_LOAD_SQL = """
WITH held AS (
  SELECT DISTINCT region_id, node_id, customer_id, start_date AS s,
         COALESCE(end_date, DATE '9999-12-31') AS e
  FROM customer_nodes WHERE start_date <= COALESCE(end_date, DATE '9999-12-31')),
days AS (SELECT DISTINCT region_id, node_id, s AS day FROM held),
loads AS (
  SELECT d.region_id, d.node_id, d.day, COUNT(DISTINCT h.customer_id) AS load
  FROM days d JOIN held h ON h.region_id = d.region_id AND h.node_id = d.node_id AND d.day BETWEEN h.s AND h.e
  GROUP BY ALL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region_id, node_id ORDER BY load DESC, day) AS place FROM loads)
SELECT region_id, region_name, node_id, load AS peak_customers, day AS peak_date
FROM ranked LEFT JOIN regions USING (region_id) WHERE place = 1
"""

UNUSUAL_TRANSACTIONS_SQL = """
SELECT t.*, u.usual_amount
FROM customer_transactions t
JOIN (SELECT customer_id, quantile_cont(txn_amount, 0.5) AS usual_amount
      FROM customer_transactions WHERE txn_amount > 0 GROUP BY customer_id) u USING (customer_id)
WHERE t.txn_amount > 20 * u.usual_amount
"""

MONTHLY_INTEREST_SQL = """
WITH last AS (SELECT last_day(MAX(txn_date)) AS day FROM customer_transactions),
firsts AS (SELECT customer_id, MIN(txn_date) AS first FROM customer_transactions GROUP BY customer_id),
days AS (
  SELECT customer_id, CAST(UNNEST(generate_series(first, (SELECT day FROM last), INTERVAL 1 DAY)) AS DATE) AS day
  FROM firsts),
nets AS (
  SELECT customer_id, txn_date AS day,
         SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS net
  FROM customer_transactions GROUP BY ALL),
balances AS (
  SELECT customer_id, day,
         SUM(COALESCE(net, 0)) OVER (PARTITION BY customer_id ORDER BY day) AS balance
  FROM days LEFT JOIN nets USING (customer_id, day)),
months AS (
  SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
         CAST(SUM(GREATEST(balance, 0)) AS HUGEINT) AS held
  FROM balances GROUP BY ALL)
SELECT customer_id, month_start, CAST((12 * held + 365) // 730 AS BIGINT) AS interest_cents FROM months
"""


def run_monthly_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month-end job: write the interest of every customer and month, replacing earlier runs."""
    path = output_location(spark, tables_dir, "bank_monthly_interest")
    write_table(monthly_interest(load(spark, tables_dir, "customer_transactions")), path)
    return read_written(spark, path, INTEREST_SCHEMA)


def run_unusual_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening job: write unusual transactions to a review table, replacing earlier runs."""
    path = output_location(spark, tables_dir, "bank_unusual_transactions")
    write_table(unusual_transactions(load(spark, tables_dir, "customer_transactions")), path)
    return read_written(spark, path, UNUSUAL_SCHEMA)


def run_node_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most customers each data node held at once, and when."""
    return node_peak_load(*load_all(spark, tables_dir, "customer_nodes", "regions"))
