"""Bank: data-node allocations and the transaction ledger.

``customer_nodes`` holds validity intervals of the node that stores a
customer's data (both dates inclusive; 9999-12-31 marks the current stay).
``customer_transactions`` is the ledger: a ``deposit`` adds its amount and
every other type, NULL included, subtracts it; NULL amounts add nothing.

Ledger questions aggregate to one row per customer and month before any
window runs, so a customer with very many transactions costs one row per
active month in the ordered steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from cartwheel.functions import percent_rounded, ratio_sql
from cartwheel.operators import continuous_percentiles, islands
from cartwheel.session import output_location
from cartwheel.sources import load, read_written, write_table
from cartwheel.sources.schemas import make_schema, schema_of

OPEN_END_CUTOFF = "2022-01-01"
PERCENTILES = {"median": 0.5, "p80": 0.8, "p95": 0.95}
DEPOSIT, PURCHASE, WITHDRAWAL = "deposit", "purchase", "withdrawal"


def _date(value) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def _regions(regions: DataFrame) -> DataFrame:
    return regions.select("region_id", "region_name")


# ---------------------------------------------------------------- nodes

def node_count(nodes: DataFrame) -> DataFrame:
    """Distinct node ids, ignoring region."""
    return nodes.agg(F.count_distinct("node_id").alias("number_of_nodes"))


NODE_COUNT_SQL = "SELECT COUNT(DISTINCT node_id) AS number_of_nodes FROM customer_nodes"


def _distinct_per_region(nodes: DataFrame, regions: DataFrame, column: str, name: str) -> DataFrame:
    pairs = nodes.select("region_id", column).distinct()
    return (pairs.join(_regions(regions), "region_id")
                 .groupBy("region_name").agg(F.count_distinct(column).alias(name)))


def nodes_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct nodes per region name; regions unknown to ``regions`` drop."""
    return _distinct_per_region(nodes, regions, "node_id", "number_of_nodes")


def customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers per region name; a customer who moved counts in each."""
    return _distinct_per_region(nodes, regions, "customer_id", "number_of_customers")


_PER_REGION_TEMPLATE = """
SELECT r.region_name, COUNT(DISTINCT n.{col}) AS {name}
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
GROUP BY r.region_name
"""
NODES_PER_REGION_SQL = _PER_REGION_TEMPLATE.format(col="node_id", name="number_of_nodes")
CUSTOMERS_PER_REGION_SQL = _PER_REGION_TEMPLATE.format(col="customer_id", name="number_of_customers")


def closed_allocations(nodes: DataFrame, cutoff=OPEN_END_CUTOFF) -> DataFrame:
    """Allocations without the open-ended ones: rows ending after ``cutoff`` go,
    rows with a NULL end date stay.  The input is not changed."""
    return nodes.where(F.col("end_date").isNull() | (F.col("end_date") <= _date(cutoff)))


CLOSED_ALLOCATIONS_SQL = """
SELECT * FROM customer_nodes WHERE end_date IS NULL OR end_date <= DATE '2022-01-01'
"""


def _durations(nodes: DataFrame, cutoff) -> DataFrame:
    return closed_allocations(nodes, cutoff).withColumn(
        "days", F.datediff("end_date", "start_date"))


def avg_reallocation_days(nodes: DataFrame, cutoff=OPEN_END_CUTOFF) -> DataFrame:
    """Mean whole days of an allocation; consecutive stays on one node are not merged."""
    return _durations(nodes, cutoff).agg(F.avg("days").alias("avg_days"))


AVG_REALLOCATION_DAYS_SQL = """
SELECT AVG(end_date - start_date) AS avg_days FROM customer_nodes
WHERE end_date IS NULL OR end_date <= DATE '2022-01-01'
"""


def reallocation_percentiles(nodes: DataFrame, cutoff=OPEN_END_CUTOFF,
                             regions: DataFrame | None = None) -> DataFrame:
    """Exact continuous median, 80th and 95th percentile of allocation days,
    over all allocations or, given ``regions``, per region name."""
    days = _durations(nodes, cutoff)
    if regions is None:
        return continuous_percentiles(days, "days", PERCENTILES)
    named = days.join(_regions(regions), "region_id")
    return continuous_percentiles(named, "days", PERCENTILES, ["region_name"])


_DAYS = """
WITH d AS (SELECT region_id, CAST(end_date - start_date AS DOUBLE) AS days FROM customer_nodes
           WHERE end_date IS NULL OR end_date <= DATE '2022-01-01')
"""
REALLOCATION_PERCENTILES_SQL = _DAYS + """
SELECT quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.8) AS p80,
       quantile_cont(days, 0.95) AS p95 FROM d
"""
REALLOCATION_PERCENTILES_BY_REGION_SQL = _DAYS + """
SELECT r.region_name, quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.8) AS p80,
       quantile_cont(days, 0.95) AS p95
FROM d JOIN regions r ON d.region_id = r.region_id
WHERE days IS NOT NULL GROUP BY r.region_name
"""


def node_days_by_region_approx(nodes: DataFrame, regions: DataFrame, cutoff=OPEN_END_CUTOFF,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate duration percentiles per region for dashboards.

    Uses Spark's mergeable quantile sketch: the rank of each returned value is
    within ``n / accuracy`` of the exact rank, in one pass and fixed memory
    per group.
    """
    named = _durations(nodes, cutoff).join(_regions(regions), "region_id")
    sketch = F.percentile_approx("days", list(PERCENTILES.values()), accuracy)
    return (named.where(F.col("days").isNotNull())
                 .groupBy("region_name").agg(sketch.alias("_q"))
                 .select("region_name", *[F.col("_q")[i].cast("double").alias(name)
                                          for i, name in enumerate(PERCENTILES)]))


def nodes_as_of(nodes: DataFrame, regions: DataFrame, as_of="2021-01-01") -> DataFrame:
    """Which node and region holds each customer's data on ``as_of``.

    A NULL end date counts as still open, as does the 9999-12-31 sentinel.
    """
    day = _date(as_of)
    live = nodes.where((F.col("start_date") <= day)
                       & (F.col("end_date").isNull() | (F.col("end_date") >= day)))
    return (live.join(_regions(regions), "region_id", "left")
                .select("customer_id", "region_id", "region_name", "node_id", "start_date"))


NODES_AS_OF_SQL = """
SELECT n.customer_id, n.region_id, r.region_name, n.node_id, n.start_date
FROM customer_nodes n LEFT JOIN regions r ON n.region_id = r.region_id
WHERE n.start_date <= DATE '2021-01-01' AND (n.end_date IS NULL OR n.end_date >= DATE '2021-01-01')
"""


MERGED_STAYS_SCHEMA = make_schema(
    ("customer_id", LongType()), ("region_id", IntegerType()), ("node_id", IntegerType()),
    ("start_date", DateType()), ("end_date", DateType()), ("allocations", LongType()),
    ("days", IntegerType()))


def _allocation_order() -> list[Column]:
    """A customer's allocations in time order: start, then end (NULL last), region, node."""
    return [F.col("start_date"), F.col("end_date").isNull(), F.col("end_date"),
            F.col("region_id"), F.col("node_id")]


def merged_stays(nodes: DataFrame, cutoff=OPEN_END_CUTOFF) -> DataFrame:
    """Consecutive allocations of a customer on the same node merged into one stay.

    A stay starts at a customer's first allocation and wherever the region or
    node differs from the previous allocation (in start-date order).  Each
    stay keeps its first start date and the end date of its last allocation;
    ``allocations`` counts the merged rows and ``days`` is end minus start,
    NULL for a stay still open (NULL end, or an end after ``cutoff`` such as
    the 9999-12-31 sentinel).  The stays are :func:`islands` over month
    buckets, so a customer with a very long history is spread across tasks.
    """
    same_node = lambda prev, cur: ((prev["node_id"] == cur["node_id"])
                                   & (prev["region_id"] == cur["region_id"]))
    grouped = islands(nodes, key=["customer_id"], bucket=F.trunc("start_date", "month"),
                      order=_allocation_order(), fields=["region_id", "node_id"],
                      continues=same_node, out="_stay")
    last = F.max(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(_allocation_order())],
                          F.col("end_date").alias("_end")))
    stays = grouped.groupBy("customer_id", "_stay").agg(
        F.first("region_id").alias("region_id"), F.first("node_id").alias("node_id"),
        F.min("start_date").alias("start_date"), last.alias("_last"),
        F.count(F.lit(1)).alias("allocations"))
    end = F.col("_last._end")
    closed = end.isNotNull() & (end <= _date(cutoff))
    return stays.select("customer_id", "region_id", "node_id", "start_date", end.alias("end_date"),
                        "allocations",
                        F.when(closed, F.datediff(end, F.col("start_date"))).alias("days"))


MERGED_STAYS_SQL = """
WITH o AS (
  SELECT *, LAG(node_id) OVER w AS pn, LAG(region_id) OVER w AS pr, ROW_NUMBER() OVER w AS rn
  FROM customer_nodes
  WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST, region_id, node_id)),
g AS (
  SELECT *, SUM(CASE WHEN pn IS NULL OR pn <> node_id OR pr <> region_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY rn) AS stay
  FROM o),
s AS (
  SELECT customer_id, stay, MIN(region_id) AS region_id, MIN(node_id) AS node_id,
         MIN(start_date) AS start_date, first(end_date ORDER BY rn DESC) AS end_date,
         COUNT(*) AS allocations
  FROM g GROUP BY customer_id, stay)
SELECT customer_id, region_id, node_id, start_date, end_date, allocations,
       CASE WHEN end_date <= DATE '2022-01-01' THEN CAST(end_date - start_date AS INTEGER) END AS days
FROM s
"""


# ---------------------------------------------------------------- ledger

def signed_amount() -> Column:
    """The ledger effect of a row: deposits add, every other type subtracts."""
    return F.when(F.col("txn_type") == DEPOSIT, F.col("txn_amount")).otherwise(-F.col("txn_amount"))


def txn_summary(txns: DataFrame) -> DataFrame:
    """Count and total amount per transaction type (the NULL type counts 0)."""
    return txns.groupBy("txn_type").agg(F.count("txn_type").alias("number_of_transactions"),
                                        F.sum("txn_amount").alias("total_amount"))


TXN_SUMMARY_SQL = """
SELECT txn_type, COUNT(txn_type) AS number_of_transactions, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY txn_type
"""


def deposit_totals(txns: DataFrame) -> DataFrame:
    """Overall number and amount of deposits."""
    return (txns.where(F.col("txn_type") == DEPOSIT)
                .agg(F.count(F.lit(1)).alias("number_of_deposits"),
                     F.sum("txn_amount").alias("total_deposit_amount")))


DEPOSIT_TOTALS_SQL = """
SELECT COUNT(*) AS number_of_deposits, CAST(SUM(txn_amount) AS BIGINT) AS total_deposit_amount
FROM customer_transactions WHERE txn_type = 'deposit'
"""


def deposit_per_customer(txns: DataFrame) -> DataFrame:
    """Mean deposit count and mean deposited amount per depositing customer."""
    per_customer = (txns.where(F.col("txn_type") == DEPOSIT).groupBy("customer_id")
                        .agg(F.count(F.lit(1)).alias("_n"),
                             F.coalesce(F.sum("txn_amount"), F.lit(0)).alias("_amount")))
    return per_customer.agg(F.avg("_n").alias("avg_deposit_count"),
                            F.avg("_amount").alias("avg_deposit_amount"))


DEPOSIT_PER_CUSTOMER_SQL = """
SELECT AVG(n) AS avg_deposit_count, AVG(amount) AS avg_deposit_amount
FROM (SELECT customer_id, COUNT(*) AS n, COALESCE(SUM(txn_amount), 0) AS amount
      FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY customer_id)
"""


def active_customers(txns: DataFrame, calendar: bool = False) -> DataFrame:
    """Per month, customers with more than one deposit and exactly one purchase
    or exactly one withdrawal.

    By default months are month numbers 1-12 and the same month of different
    years is one group; ``calendar=True`` keeps years apart and reports the
    month's first day.
    """
    month = (F.trunc("txn_date", "month") if calendar else F.month("txn_date")).alias("txn_month")
    kind = F.col("txn_type")
    per_group = txns.groupBy("customer_id", month).agg(
        F.count_if(kind == DEPOSIT).alias("_d"), F.count_if(kind == PURCHASE).alias("_p"),
        F.count_if(kind == WITHDRAWAL).alias("_w"))
    active = per_group.where((F.col("_d") > 1) & ((F.col("_p") == 1) | (F.col("_w") == 1)))
    return active.groupBy("txn_month").agg(F.count(F.lit(1)).alias("customers"))


_ACTIVE_TEMPLATE = """
WITH g AS (
  SELECT customer_id, {month} AS txn_month,
         COUNT(*) FILTER (WHERE txn_type = 'deposit') AS d,
         COUNT(*) FILTER (WHERE txn_type = 'purchase') AS p,
         COUNT(*) FILTER (WHERE txn_type = 'withdrawal') AS w
  FROM customer_transactions GROUP BY 1, 2)
SELECT txn_month, COUNT(DISTINCT customer_id) AS customers
FROM g WHERE d > 1 AND (p = 1 OR w = 1) GROUP BY txn_month
"""
ACTIVE_CUSTOMERS_SQL = _ACTIVE_TEMPLATE.format(month="CAST(month(txn_date) AS INTEGER)")
ACTIVE_CUSTOMERS_CALENDAR_SQL = _ACTIVE_TEMPLATE.format(
    month="CAST(date_trunc('month', txn_date) AS DATE)")


CLOSING_BALANCE_SCHEMA = make_schema(("customer_id", LongType()), ("txn_month", IntegerType()),
                                     ("net_transactions", LongType()), ("balance", LongType()))


def closing_balance(txns: DataFrame) -> DataFrame:
    """Monthly net movement and running closing balance per customer.

    Months are month numbers 1-12, so the same month of different years is
    one group (use :func:`closing_balance_filled` for calendar months).  A
    net of only NULL amounts is NULL and adds nothing to the balance.
    """
    monthly = txns.groupBy("customer_id", F.month("txn_date").alias("txn_month")).agg(
        F.sum(signed_amount()).alias("net_transactions"))
    running = (Window.partitionBy("customer_id").orderBy("txn_month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("balance", F.sum("net_transactions").over(running))


CLOSING_BALANCE_SQL = """
WITH m AS (
  SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS txn_month,
         CAST(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS BIGINT)
           AS net_transactions
  FROM customer_transactions GROUP BY 1, 2)
SELECT customer_id, txn_month, net_transactions,
       CAST(SUM(net_transactions) OVER (PARTITION BY customer_id ORDER BY txn_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM m
"""


def _active_months(txns: DataFrame) -> DataFrame:
    """One row per customer and active calendar month: net, running balance,
    and the next active month (NULL for the last)."""
    monthly = txns.groupBy("customer_id", F.trunc("txn_date", "month").alias("txn_month")).agg(
        F.coalesce(F.sum(signed_amount()), F.lit(0)).alias("net_transactions"))
    order = Window.partitionBy("customer_id").orderBy("txn_month")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.withColumn("balance", F.sum("net_transactions").over(running))
                   .withColumn("_next", F.lead("txn_month").over(order)))


def _ledger_last_month(txns: DataFrame) -> Column:
    return txns.select(F.max(F.trunc("txn_date", "month"))).scalar()


def closing_balance_filled(txns: DataFrame) -> DataFrame:
    """Closing balance for every calendar month from the customer's first
    active month through the ledger's last month; idle months carry the
    balance with a net of 0.

    Each active month is expanded into the idle months that follow it, so no
    calendar table is joined and no second window is needed.
    """
    active = _active_months(txns)
    last = _ledger_last_month(txns)
    until = F.coalesce(F.add_months("_next", -1), last)
    filled = active.select("customer_id", "net_transactions", "balance",
                           F.col("txn_month").alias("_active"),
                           F.explode(F.sequence("txn_month", until, F.expr("INTERVAL 1 MONTH")))
                            .alias("txn_month"))
    return filled.select("customer_id", "txn_month",
                         F.when(F.col("txn_month") == F.col("_active"), F.col("net_transactions"))
                          .otherwise(F.lit(0).cast("bigint")).alias("net_transactions"),
                         "balance")


_FILLED = """
WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month,
         COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END), 0) AS net
  FROM customer_transactions GROUP BY 1, 2),
bounds AS (SELECT customer_id, MIN(txn_month) AS first_month FROM m GROUP BY customer_id),
cal AS (
  SELECT b.customer_id, CAST(g.month AS DATE) AS txn_month
  FROM bounds b, LATERAL (SELECT unnest(generate_series(b.first_month,
        (SELECT MAX(txn_month) FROM m), INTERVAL 1 MONTH)) AS month) g),
filled AS (
  SELECT c.customer_id, c.txn_month, CAST(COALESCE(m.net, 0) AS BIGINT) AS net_transactions,
         CAST(SUM(COALESCE(m.net, 0)) OVER (PARTITION BY c.customer_id ORDER BY c.txn_month
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
  FROM cal c LEFT JOIN m ON c.customer_id = m.customer_id AND c.txn_month = m.txn_month)
"""
CLOSING_BALANCE_FILLED_SQL = _FILLED + "SELECT * FROM filled"


def balance_range(txns: DataFrame) -> DataFrame:
    """Lowest, mean and highest month-end balance of each customer, over the
    filled calendar months.  The mean weights each active month's balance by
    the number of months it holds, so the months are never materialised."""
    active = _active_months(txns)
    last = _ledger_last_month(txns)
    held = F.months_between(F.coalesce("_next", F.add_months(last, 1)), "txn_month").cast("long")
    return (active.groupBy("customer_id")
                  .agg(F.min("balance").alias("min_balance"),
                       (F.sum(F.col("balance") * held).cast("double")
                        / F.sum(held).cast("double")).alias("avg_balance"),
                       F.max("balance").alias("max_balance")))


BALANCE_RANGE_SQL = _FILLED + """
SELECT customer_id, MIN(balance) AS min_balance, AVG(balance) AS avg_balance, MAX(balance) AS max_balance
FROM filled GROUP BY customer_id
"""


def daily_balance(txns: DataFrame) -> DataFrame:
    """Closing balance of each customer at the end of every day with activity.

    Rows are first summed per (customer, day), so the running total walks
    one row per active day of a customer, whatever the number of transactions.
    """
    daily = txns.groupBy("customer_id", "txn_date").agg(
        F.coalesce(F.sum(signed_amount()), F.lit(0)).alias("net_transactions"))
    running = (Window.partitionBy("customer_id").orderBy("txn_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance", F.sum("net_transactions").over(running))


DAILY_BALANCE_SQL = """
SELECT customer_id, txn_date, CAST(net AS BIGINT) AS net_transactions,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM (SELECT customer_id, txn_date,
             COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END), 0) AS net
      FROM customer_transactions GROUP BY customer_id, txn_date)
"""


def overdraft_periods(txns: DataFrame) -> DataFrame:
    """Every unbroken run of days on which a customer's balance was below 0.

    ``end_date`` is the run's last day, NULL while the account is still overdrawn after the
    customer's last transaction; ``lowest_balance`` is the deepest the balance got at the
    end of a day.  Days without transactions keep the balance, and the order within a
    day does not matter.

    All steps work on one row per active day of a customer and on the same partitioning.
    """
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    below = F.col("balance") < 0
    starts = below & ~F.coalesce(F.lag(below).over(by_day), F.lit(False))
    days = (daily_balance(txns).withColumn("_starts", starts)
            .withColumn("_run", F.count_if("_starts").over(
                by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_next", F.lead("txn_date").over(by_day)).where(below))
    last = F.max(F.struct("txn_date", "_next"))["_next"]
    return (days.groupBy("customer_id", "_run")
                .agg(F.min("txn_date").alias("start_date"), F.date_sub(last, 1).alias("end_date"),
                     F.min("balance").alias("lowest_balance")).drop("_run"))


def data_allocation(txns: DataFrame) -> DataFrame:
    """Storage to provision per calendar month under two allocation rules.

    ``prev_month_end`` gives each customer the positive part of their balance
    at the end of the previous month; ``peak_daily`` gives each customer the
    positive part of the highest balance they reach in the month (the
    opening balance or any day's closing balance).  Months run from the
    ledger's first to its last; a customer counts from their first active
    month.  Everything is per (customer, month) before the monthly sums.
    """
    filled = closing_balance_filled(txns)
    by_month = Window.partitionBy("customer_id").orderBy("txn_month")
    opening = filled.withColumn("_opening", F.lag("balance").over(by_month))
    peaks = (daily_balance(txns)
             .groupBy("customer_id", F.trunc("txn_date", "month").alias("txn_month"))
             .agg(F.max("balance").alias("_day_peak")))
    months = opening.join(peaks, ["customer_id", "txn_month"], "left")
    zero = F.lit(0).cast("long")
    return months.groupBy("txn_month").agg(
        F.sum(F.greatest(F.coalesce("_opening", zero), zero)).alias("prev_month_end"),
        F.sum(F.greatest(F.greatest("_opening", "_day_peak"), zero)).alias("peak_daily"))


DATA_ALLOCATION_SQL = _FILLED + f"""
, daily AS ({DAILY_BALANCE_SQL}),
peaks AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month, MAX(balance) AS p
          FROM daily GROUP BY 1, 2),
o AS (SELECT customer_id, txn_month,
             LAG(balance) OVER (PARTITION BY customer_id ORDER BY txn_month) AS opening FROM filled)
SELECT o.txn_month,
       CAST(SUM(CASE WHEN COALESCE(o.opening, 0) > 0 THEN o.opening ELSE 0 END) AS BIGINT) AS prev_month_end,
       CAST(SUM(CASE WHEN COALESCE(CASE WHEN o.opening IS NULL THEN peaks.p
                                        WHEN peaks.p IS NULL THEN o.opening
                                        ELSE GREATEST(o.opening, peaks.p) END, 0) > 0
                     THEN CASE WHEN o.opening IS NULL THEN peaks.p
                               WHEN peaks.p IS NULL THEN o.opening
                               ELSE GREATEST(o.opening, peaks.p) END
                     ELSE 0 END) AS BIGINT) AS peak_daily
FROM o LEFT JOIN peaks ON o.customer_id = peaks.customer_id AND o.txn_month = peaks.txn_month
GROUP BY o.txn_month
"""


def _growth_flags(txns: DataFrame, threshold: float) -> DataFrame:
    """Per customer: whether the second month-number group closes more than
    ``threshold`` above a positive first one (compared exactly)."""
    monthly = closing_balance(txns)
    first_two = (monthly.withColumn("_rn", F.row_number().over(
        Window.partitionBy("customer_id").orderBy("txn_month"))).where("_rn <= 2"))
    pivot = first_two.groupBy("customer_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("balance"))).alias("_b1"),
        F.max(F.when(F.col("_rn") == 2, F.col("balance"))).alias("_b2"),
        F.max("_rn").alias("_groups"))
    scale = 10 ** 6
    factor = round((1 + threshold) * scale)
    whole = "decimal(38,0)"
    grew = ((F.col("_groups") == 2) & (F.col("_b1") > 0)
            & (F.col("_b2").cast(whole) * scale > F.col("_b1").cast(whole) * factor))
    return pivot.select("customer_id", F.coalesce(grew, F.lit(False)).alias("_grew"))


def balance_growth(txns: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Customers whose second active month (by month number) closes more than
    ``threshold`` above a positive first month."""
    return _growth_flags(txns, threshold).agg(F.count_if("_grew").alias("increase_cb"))


def balance_growth_pct(txns: DataFrame, threshold: float = 0.05) -> DataFrame:
    """The same customers as a percentage of all customers in the ledger, 2 places."""
    customers = txns.select(F.count_distinct("customer_id")).scalar()
    return (_growth_flags(txns, threshold)
            .agg(percent_rounded(F.count_if("_grew"), customers, 2).alias("pct_increase")))


_GROWTH_COUNT = f"""
WITH c AS ({CLOSING_BALANCE_SQL}),
b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY txn_month) AS rn FROM c),
g AS (SELECT f.customer_id FROM b f JOIN b s ON f.customer_id = s.customer_id
      WHERE f.rn = 1 AND s.rn = 2 AND f.balance > 0
        AND CAST(s.balance AS HUGEINT) * 100 > CAST(f.balance AS HUGEINT) * 105)
"""
BALANCE_GROWTH_SQL = _GROWTH_COUNT + "SELECT COUNT(*) AS increase_cb FROM g"
BALANCE_GROWTH_PCT_SQL = _GROWTH_COUNT + f"""
SELECT {ratio_sql('(SELECT COUNT(*) FROM g)',
                  '(SELECT COUNT(DISTINCT customer_id) FROM customer_transactions)', 2, 100)}
  AS pct_increase
"""


# ---------------------------------------------------------------- runners

def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, tables_dir, n) for n in names]


def run_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`node_count` over the raw tables of ``tables_dir``.

    Distinct node ids, ignoring region.
    """
    return node_count(*_load(spark, tables_dir, "customer_nodes"))


def run_nodes_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`nodes_per_region` over the raw tables of ``tables_dir``.

    Distinct nodes per region name; regions unknown to ``regions`` drop.
    """
    return nodes_per_region(*_load(spark, tables_dir, "customer_nodes", "regions"))


def run_customers_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`customers_per_region` over the raw tables of ``tables_dir``.

    Distinct customers per region name; a customer who moved counts in each.
    """
    return customers_per_region(*_load(spark, tables_dir, "customer_nodes", "regions"))


def run_closed_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocation cleaning: write the closed allocations as their own table,
    replaced on rerun; the source table is left as it is."""
    (nodes,) = _load(spark, tables_dir, "customer_nodes")
    path = output_location(spark, tables_dir, "bank_closed_allocations")
    write_table(closed_allocations(nodes), path)
    return read_written(spark, path, schema_of("customer_nodes"))


def run_avg_reallocation_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`avg_reallocation_days` over the raw tables of ``tables_dir``.

    Mean whole days of an allocation; consecutive stays on one node are not merged.
    """
    return avg_reallocation_days(*_load(spark, tables_dir, "customer_nodes"))


def run_reallocation_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`reallocation_percentiles` over the raw tables of ``tables_dir``.

    Exact continuous median, 80th and 95th percentile of allocation days, over all allocations
    or, given ``regions``, per region name.
    """
    return reallocation_percentiles(*_load(spark, tables_dir, "customer_nodes"))


def run_reallocation_percentiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`reallocation_percentiles` (regions=regions) over the raw tables of ``tables_dir``.

    Exact continuous median, 80th and 95th percentile of allocation days, over all allocations
    or, given ``regions``, per region name.
    """
    nodes, regions = _load(spark, tables_dir, "customer_nodes", "regions")
    return reallocation_percentiles(nodes, regions=regions)


def run_node_days_by_region_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`node_days_by_region_approx` over the raw tables of ``tables_dir``.

    Approximate duration percentiles per region for dashboards.
    """
    return node_days_by_region_approx(*_load(spark, tables_dir, "customer_nodes", "regions"))


def run_nodes_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`nodes_as_of` over the raw tables of ``tables_dir``.

    Which node and region holds each customer's data on ``as_of``.
    """
    return nodes_as_of(*_load(spark, tables_dir, "customer_nodes", "regions"))


def run_merged_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`merged_stays` over the raw tables of ``tables_dir``.

    Consecutive allocations of a customer on the same node merged into one stay.
    """
    return merged_stays(*_load(spark, tables_dir, "customer_nodes"))


def run_txn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`txn_summary` over the raw tables of ``tables_dir``.

    Count and total amount per transaction type (the NULL type counts 0).
    """
    return txn_summary(*_load(spark, tables_dir, "customer_transactions"))


def run_deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`deposit_totals` over the raw tables of ``tables_dir``.

    Overall number and amount of deposits.
    """
    return deposit_totals(*_load(spark, tables_dir, "customer_transactions"))


def run_deposit_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`deposit_per_customer` over the raw tables of ``tables_dir``.

    Mean deposit count and mean deposited amount per depositing customer.
    """
    return deposit_per_customer(*_load(spark, tables_dir, "customer_transactions"))


def run_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`active_customers` over the raw tables of ``tables_dir``.

    Per month, customers with more than one deposit and exactly one purchase or exactly one
    withdrawal.
    """
    return active_customers(*_load(spark, tables_dir, "customer_transactions"))


def run_active_customers_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`active_customers` (calendar=True) over the raw tables of ``tables_dir``.

    Per month, customers with more than one deposit and exactly one purchase or exactly one
    withdrawal.
    """
    return active_customers(*_load(spark, tables_dir, "customer_transactions"), calendar=True)


def run_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger job: write the monthly closing-balance table, replacing earlier runs."""
    (txns,) = _load(spark, tables_dir, "customer_transactions")
    path = output_location(spark, tables_dir, "bank_closing_balance")
    write_table(closing_balance(txns), path)
    return read_written(spark, path, CLOSING_BALANCE_SCHEMA)


def run_closing_balance_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`closing_balance_filled` over the raw tables of ``tables_dir``.

    Closing balance for every calendar month from the customer's first active month through the
    ledger's last month; idle months carry the balance with a net of 0.
    """
    return closing_balance_filled(*_load(spark, tables_dir, "customer_transactions"))


def run_balance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`balance_range` over the raw tables of ``tables_dir``.

    Lowest, mean and highest month-end balance of each customer, over the filled calendar
    months.
    """
    return balance_range(*_load(spark, tables_dir, "customer_transactions"))


def run_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`daily_balance` over the raw tables of ``tables_dir``.

    Closing balance of each customer at the end of every day with activity.
    """
    return daily_balance(*_load(spark, tables_dir, "customer_transactions"))


def run_data_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`data_allocation` over the raw tables of ``tables_dir``.

    Storage to provision per calendar month under two allocation rules.
    """
    return data_allocation(*_load(spark, tables_dir, "customer_transactions"))


def run_balance_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`balance_growth` over the raw tables of ``tables_dir``.

    Customers whose second active month (by month number) closes more than ``threshold`` above
    a positive first month.
    """
    return balance_growth(*_load(spark, tables_dir, "customer_transactions"))


def run_balance_growth_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`balance_growth_pct` over the raw tables of ``tables_dir``.

    The same customers as a percentage of all customers in the ledger, 2 places.
    """
    return balance_growth_pct(*_load(spark, tables_dir, "customer_transactions"))


def run_overdraft_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each customer's account was overdrawn, and how deep."""
    return overdraft_periods(load(spark, tables_dir, "customer_transactions"))
