"""Subscription lifecycle: customers, churn, conversions and plan mix.

``subscriptions`` is a state log: each row (customer, plan, start date) holds
until the customer's next row.  A customer's rows are ordered by start date,
then plan id ascending with NULL last; exactly repeated rows are
interchangeable.  "All customers" always means the distinct customer ids of
the whole, unfiltered table.

Per-customer "latest row" questions are answered with an aggregate
(``max`` of an ordered struct), which combines partially before the shuffle.
The "next row" of every row uses the two-level neighbour window in
``cartwheel.operators.ordered``, so one very long customer history is split
across month buckets instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from cartwheel.functions import percent, percent_rounded, ratio_sql
from cartwheel.operators import expand_counts, neighbour, running_sum
from cartwheel.session import output_location
from cartwheel.sources import load, read_written, write_table
from cartwheel.sources.schemas import make_schema

TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4

# The fixed plan code list: plan id and its name.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}

SNAPSHOT_DATE = "2020-12-31"


def _date(value) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def _order() -> list[Column]:
    """Ascending sort keys of a customer's rows: start date, then plan id with NULL last."""
    return [F.col("start_date"), F.col("plan_id").isNull(), F.col("plan_id")]


def _latest_row() -> Column:
    """Aggregate giving the last row of a group in customer-row order."""
    return F.max(F.struct(F.col("start_date").alias("start_date"),
                          F.col("plan_id").isNull().alias("_plan_missing"),
                          F.col("plan_id").alias("plan_id")))


def all_customers(subs: DataFrame) -> Column:
    """Scalar subquery: the distinct customer count of the whole table."""
    return subs.select(F.count_distinct("customer_id")).scalar()


# ---------------------------------------------------------------- counts

def customer_count(subs: DataFrame) -> DataFrame:
    """Distinct subscription customers ever."""
    return subs.agg(F.count_distinct("customer_id").alias("number_of_customers"))


CUSTOMER_COUNT_SQL = """
SELECT COUNT(DISTINCT customer_id) AS number_of_customers FROM subscriptions
"""


def monthly_starts(subs: DataFrame, plan: int = TRIAL) -> DataFrame:
    """Rows starting ``plan`` per calendar month (years kept apart)."""
    return (subs.where(F.col("plan_id") == plan)
                .groupBy(F.trunc("start_date", "month").alias("month_start"))
                .agg(F.count(F.lit(1)).alias("num_of_subs")))


MONTHLY_STARTS_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, COUNT(*) AS num_of_subs
FROM subscriptions WHERE plan_id = 0 GROUP BY 1
"""


def plan_name(plan_id: Column) -> Column:
    """Name of a plan code from the fixed list; NULL for other codes."""
    names = F.create_map(*[F.lit(x) for kv in PLAN_NAMES.items() for x in kv])
    return names[plan_id]


def starts_after(subs: DataFrame, after=SNAPSHOT_DATE) -> DataFrame:
    """Plan starts strictly after ``after``, counted by plan name (known codes only)."""
    return (subs.where((F.col("start_date") > _date(after))
                       & F.col("plan_id").isin(*PLAN_NAMES))
                .groupBy("plan_id").agg(F.count(F.lit(1)).alias("num_of_subs"))
                .select(plan_name(F.col("plan_id")).alias("plan_name"), "num_of_subs"))


STARTS_AFTER_SQL = """
SELECT CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
                    WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
       COUNT(*) AS num_of_subs
FROM subscriptions
WHERE start_date > DATE '2020-12-31' AND plan_id IN (0, 1, 2, 3, 4)
GROUP BY plan_id
"""


def _per_customer_then_total(flagged: DataFrame, flag: Column, name: str) -> DataFrame:
    """Count rows matching ``flag`` and the number of customers in one pass:
    first per customer (skew-safe partial aggregation), then globally."""
    per_customer = flagged.groupBy("customer_id").agg(F.count_if(flag).alias("_hits"))
    return per_customer.agg(F.coalesce(F.sum("_hits"), F.lit(0)).alias(name),
                            F.count(F.lit(1)).alias("_customers"))


def churn_rate(subs: DataFrame, digits: int | None = None) -> DataFrame:
    """Churn rows and their percentage of all customers (unrounded, or rounded
    half away from zero to ``digits`` places)."""
    totals = _per_customer_then_total(subs, F.col("plan_id") == CHURN, "churned")
    pct = (percent(F.col("churned"), F.col("_customers")) if digits is None
           else percent_rounded(F.col("churned"), F.col("_customers"), digits))
    return totals.select("churned", pct.alias("churn_percentage"))


CHURN_RATE_SQL = """
SELECT COUNT(*) FILTER (WHERE plan_id = 4) AS churned,
       CAST(COUNT(*) FILTER (WHERE plan_id = 4) * 100 AS DOUBLE) / COUNT(DISTINCT customer_id) AS churn_percentage
FROM subscriptions
"""
CHURN_RATE_ROUNDED_SQL = f"""
SELECT churned, {ratio_sql('churned', 'customers', 1, 100)} AS churn_percentage
FROM (SELECT COUNT(*) FILTER (WHERE plan_id = 4) AS churned,
             COUNT(DISTINCT customer_id) AS customers FROM subscriptions)
"""


# ---------------------------------------------------------------- next plan

def with_next_plan(subs: DataFrame) -> DataFrame:
    """Every row with ``next_plan``: the plan of the customer's following row."""
    nxt = neighbour(subs, key=["customer_id"], bucket=F.trunc("start_date", "month"),
                    order=_order(), fields=["plan_id"], direction="next", out="_next")
    return nxt.withColumn("next_plan", F.col("_next.plan_id")).drop("_next")


NEXT_PLAN_SCHEMA = make_schema(("customer_id", LongType()), ("plan_id", IntegerType()),
                               ("start_date", DateType()), ("next_plan", IntegerType()))

NEXT_PLAN_SQL = """
SELECT customer_id, plan_id, start_date,
       LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS LAST) AS next_plan
FROM subscriptions
"""


def trial_churn(subs: DataFrame, digits: int | None = None) -> DataFrame:
    """Trial rows followed directly by churn, and their share of all customers."""
    nxt = with_next_plan(subs)
    totals = _per_customer_then_total(
        nxt, (F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN), "churned")
    pct = (percent(F.col("churned"), F.col("_customers")) if digits is None
           else percent_rounded(F.col("churned"), F.col("_customers"), digits))
    return totals.select("churned", pct.alias("percentage_churn"))


_TRIAL_CHURN_BASE = f"""
WITH n AS ({NEXT_PLAN_SQL}),
t AS (SELECT COUNT(*) FILTER (WHERE plan_id = 0 AND next_plan = 4) AS churned,
             COUNT(DISTINCT customer_id) AS customers FROM n)
"""
TRIAL_CHURN_SQL = _TRIAL_CHURN_BASE + """
SELECT churned, CAST(churned * 100 AS DOUBLE) / customers AS percentage_churn FROM t
"""
TRIAL_CHURN_ROUNDED_SQL = _TRIAL_CHURN_BASE + f"""
SELECT churned, {ratio_sql('churned', 'customers', 0, 100)} AS percentage_churn FROM t
"""


def trial_conversion(subs: DataFrame) -> DataFrame:
    """Plans taken after the trial, with counts and shares of all customers.

    ``conversions`` counts non-NULL next plans, so the NULL group (customers
    still in the trial) shows 0, while its percentage counts its rows.
    """
    trials = with_next_plan(subs).where(F.col("plan_id") == TRIAL)
    return (trials.groupBy("next_plan")
                  .agg(F.count("next_plan").alias("conversions"), F.count(F.lit(1)).alias("_rows"))
                  .select("next_plan", "conversions",
                          percent(F.col("_rows"), all_customers(subs)).alias("conversion_percentage")))


TRIAL_CONVERSION_SQL = f"""
WITH n AS ({NEXT_PLAN_SQL})
SELECT next_plan, COUNT(next_plan) AS conversions,
       CAST(COUNT(*) * 100 AS DOUBLE) / (SELECT COUNT(DISTINCT customer_id) FROM subscriptions)
         AS conversion_percentage
FROM n WHERE plan_id = 0 GROUP BY next_plan
"""


# ---------------------------------------------------------------- snapshots

def plan_snapshot(subs: DataFrame, as_of=SNAPSHOT_DATE, inclusive: bool = False) -> DataFrame:
    """Plan mix at ``as_of``: each customer's last row starting on or before it.

    By default a customer whose last change falls exactly on ``as_of`` counts
    in no plan (but still in the denominator); ``inclusive=True`` counts it.
    Percentages of all customers, rounded half away from zero to 1 place.
    """
    day = _date(as_of)
    current = (subs.where(F.col("start_date") <= day)
                   .groupBy("customer_id").agg(_latest_row().alias("_row")))
    if not inclusive:
        current = current.where(F.col("_row.start_date") < day)
    return (current.groupBy(F.col("_row.plan_id").alias("plan_id"))
                   .agg(F.count(F.lit(1)).alias("customers"))
                   .withColumn("percentage", percent_rounded(F.col("customers"), all_customers(subs), 1)))


_SNAPSHOT_TEMPLATE = f"""
WITH kept AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                               ORDER BY start_date DESC, plan_id DESC NULLS FIRST) AS rn
  FROM subscriptions WHERE start_date <= DATE '2020-12-31'),
cur AS (SELECT plan_id, COUNT(DISTINCT customer_id) AS customers
        FROM kept WHERE rn = 1 {{extra}} GROUP BY plan_id)
SELECT plan_id, customers,
       {ratio_sql('customers', '(SELECT COUNT(DISTINCT customer_id) FROM subscriptions)', 1, 100)}
         AS percentage
FROM cur
"""
PLAN_SNAPSHOT_SQL = _SNAPSHOT_TEMPLATE.format(extra="AND start_date < DATE '2020-12-31'")
PLAN_SNAPSHOT_INCLUSIVE_SQL = _SNAPSHOT_TEMPLATE.format(extra="")


def month_end_plan_mix(subs: DataFrame) -> DataFrame:
    """The plan snapshot at every month end from the earliest to the latest start month.

    Instead of one snapshot per month end, each row is expanded into the month
    ends it is current for: after its own start date (strictly) and before
    the customer's next row.  The work grows with customers x months, the size
    of the answer, and needs a single aggregation.
    """
    nxt = neighbour(subs, key=["customer_id"], bucket=F.trunc("start_date", "month"),
                    order=_order(), fields=["start_date"], direction="next", out="_next")
    last_end = F.last_day(subs.select(F.max("start_date")).scalar())
    first = F.last_day(F.date_add("start_date", 1))
    before_next = F.date_sub(F.trunc(F.col("_next.start_date"), "month"), 1)
    last = F.least(F.coalesce(before_next, last_end), last_end)
    months = F.when(first <= last, F.sequence(F.trunc(first, "month"), F.trunc(last, "month"),
                                              F.expr("INTERVAL 1 MONTH")))
    covered = nxt.select("customer_id", "plan_id", F.explode(months).alias("_month"))
    return (covered.groupBy(F.last_day("_month").alias("month_end"), "plan_id")
                   .agg(F.count(F.lit(1)).alias("customers"))
                   .withColumn("percentage", percent_rounded(F.col("customers"), all_customers(subs), 1)))


MONTH_END_PLAN_MIX_SQL = f"""
WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(start_date)) AS DATE),
                                      CAST(date_trunc('month', max(start_date)) AS DATE),
                                      INTERVAL 1 MONTH)) AS m FROM subscriptions)),
ranked AS (
  SELECT e.month_end, s.customer_id, s.plan_id, s.start_date,
         ROW_NUMBER() OVER (PARTITION BY e.month_end, s.customer_id
                            ORDER BY s.start_date DESC, s.plan_id DESC NULLS FIRST) AS rn
  FROM ends e JOIN subscriptions s ON s.start_date <= e.month_end),
mix AS (SELECT month_end, plan_id, COUNT(DISTINCT customer_id) AS customers
        FROM ranked WHERE rn = 1 AND start_date < month_end GROUP BY month_end, plan_id)
SELECT month_end, plan_id, customers,
       {ratio_sql('customers', '(SELECT COUNT(DISTINCT customer_id) FROM subscriptions)', 1, 100)}
         AS percentage
FROM mix
"""


def plan_durations(subs: DataFrame) -> DataFrame:
    """How long customers stay on each plan before their next change.

    Per plan id (NULL included): ``rows`` counts its rows, ``finished`` those
    followed by another row of the customer, and ``avg_days`` is the mean
    whole days from a finished row's start to the next row's start.  The next
    row comes from the two-level neighbour window.
    """
    nxt = neighbour(subs, key=["customer_id"], bucket=F.trunc("start_date", "month"),
                    order=_order(), fields=["start_date"], direction="next", out="_next")
    days = F.datediff(F.col("_next.start_date"), F.col("start_date"))
    return (nxt.groupBy("plan_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.count(days).alias("finished"),
                    F.avg(days).alias("avg_days"))
               .select("plan_id", plan_name(F.col("plan_id")).alias("plan_name"),
                       "rows", "finished", "avg_days"))


PLAN_DURATIONS_SQL = """
WITH n AS (
  SELECT plan_id, LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS LAST)
                  - start_date AS days
  FROM subscriptions)
SELECT plan_id,
       CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
                    WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
       COUNT(*) AS rows, COUNT(days) AS finished, AVG(days) AS avg_days
FROM n GROUP BY plan_id
"""


def events_through(subs: DataFrame, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Rows (not customers) starting on or before ``as_of``."""
    return subs.where(F.col("start_date") <= _date(as_of)).agg(F.count(F.lit(1)).alias("num_events"))


EVENTS_THROUGH_SQL = """
SELECT COUNT(*) AS num_events FROM subscriptions WHERE start_date <= DATE '2020-12-31'
"""


def annual_upgrades(subs: DataFrame, through=SNAPSHOT_DATE) -> DataFrame:
    """Annual-plan rows starting on or before ``through``, with no lower bound."""
    return (subs.where((F.col("plan_id") == PRO_ANNUAL) & (F.col("start_date") <= _date(through)))
                .agg(F.count(F.lit(1)).alias("upgrades")))


ANNUAL_UPGRADES_SQL = """
SELECT COUNT(*) AS upgrades FROM subscriptions
WHERE plan_id = 3 AND start_date <= DATE '2020-12-31'
"""


def annual_customers_in_year(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct customers with an annual-plan row starting within ``year``."""
    return (subs.where((F.col("plan_id") == PRO_ANNUAL)
                       & F.col("start_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
                .agg(F.count_distinct("customer_id").alias("upgrades")))


ANNUAL_CUSTOMERS_IN_YEAR_SQL = """
SELECT COUNT(DISTINCT customer_id) AS upgrades FROM subscriptions
WHERE plan_id = 3 AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""


# ---------------------------------------------------------------- pairs of plans

def _dated_counts(subs: DataFrame, plan: int, prefix: str) -> DataFrame:
    return (subs.where(F.col("plan_id") == plan)
                .groupBy("customer_id", F.col("start_date").alias(f"{prefix}_start_date"))
                .agg(F.count(F.lit(1)).alias(f"_{prefix}_n")))


def _plan_pairs(subs: DataFrame, first: int, second: int) -> DataFrame:
    """Every (first-plan row, second-plan row) pair of a customer, as distinct
    date pairs with multiplicity ``_w``.

    Used where the answer is itself per pair (the pair list, the histogram of
    pair gaps); repeated rows collapse into the weights first, so a customer
    contributes (distinct first dates) x (distinct second dates) rows.
    """
    a = _dated_counts(subs, first, "first")
    b = _dated_counts(subs, second, "second")
    return (a.join(b, "customer_id")
             .withColumn("_w", F.col("_first_n") * F.col("_second_n"))
             .withColumn("_days", F.datediff("second_start_date", "first_start_date")))


def days_to_annual(subs: DataFrame, from_plan: int = TRIAL, to_plan: int = PRO_ANNUAL) -> DataFrame:
    """Mean days over every (trial row, annual row) pair of a customer, in either order.

    The pairs are never built: for a customer with ``n_t`` trial rows and
    ``n_a`` annual rows, the differences over all pairs sum to
    ``n_t * sum(annual days) - n_a * sum(trial days)`` and number
    ``n_t * n_a``.  One aggregation per customer and one global sum give the
    exact mean, however many rows a customer has.
    """
    day = F.datediff(F.col("start_date"), F.lit("1970-01-01").cast("date")).cast("long")
    is_from, is_to = F.col("plan_id") == from_plan, F.col("plan_id") == to_plan
    per_customer = (subs.where(is_from | is_to).groupBy("customer_id").agg(
        F.count_if(is_from).alias("_nt"), F.sum(F.when(is_from, day)).alias("_st"),
        F.count_if(is_to).alias("_na"), F.sum(F.when(is_to, day)).alias("_sa")))
    both = per_customer.where((F.col("_nt") > 0) & (F.col("_na") > 0))
    total = F.sum(F.col("_nt") * F.col("_sa") - F.col("_na") * F.col("_st"))
    pairs = F.sum(F.col("_nt") * F.col("_na"))
    return both.agg((total.cast("double") / pairs.cast("double")).alias("days_till_annual"))


_ANNUAL_PAIRS = """
WITH pairs AS (
  SELECT a.start_date - t.start_date AS days
  FROM subscriptions t JOIN subscriptions a ON t.customer_id = a.customer_id
  WHERE t.plan_id = 0 AND a.plan_id = 3)
"""
DAYS_TO_ANNUAL_SQL = _ANNUAL_PAIRS + "SELECT AVG(days) AS days_till_annual FROM pairs"


def days_to_annual_histogram(subs: DataFrame, width: int = 30, buckets: int = 12,
                             from_plan: int = TRIAL, to_plan: int = PRO_ANNUAL) -> DataFrame:
    """The same pairs in half-open ``width``-day buckets, labelled like ``0 - 30 days``.

    Negative gaps fall in the bucket below zero and everything from
    ``width * buckets`` days up in the one above the last; empty buckets are
    absent.

    No pair is built.  For an annual date ``a``, the trial rows at least ``o``
    days earlier number ``C(a - o)``, where ``C`` counts a customer's trial
    rows up to a date; each bucket is a difference of two such counts.  The
    lookup dates ``a - o`` (one per bucket edge, plus one after every date
    for the customer's total) are merged into the customer's trial dates and
    ``C`` is a running count over that merged, date-ordered stream.
    """
    day = F.col("start_date")
    trials = (subs.where(F.col("plan_id") == from_plan).groupBy("customer_id", day.alias("_at"))
                  .agg(F.count(F.lit(1)).alias("_w")))
    annual = (subs.where(F.col("plan_id") == to_plan).groupBy("customer_id", day.alias("_annual"))
                  .agg(F.count(F.lit(1)).alias("_m")))
    edges = [F.struct(F.lit(k).alias("k"), F.date_sub("_annual", width * k).alias("at"))
             for k in range(buckets + 1)]
    edges.append(F.struct(F.lit(buckets + 1).alias("k"), F.lit("9999-12-31").cast("date").alias("at")))
    lookups = (annual.select("customer_id", "_annual", "_m", F.explode(F.array(*edges)).alias("_e"))
                     .select("customer_id", F.col("_e.at").alias("_at"), F.lit(1).alias("_kind"),
                             F.lit(0).cast("long").alias("_w"), "_annual", "_m", F.col("_e.k").alias("_k")))
    points = trials.select("customer_id", "_at", F.lit(0).alias("_kind"), "_w",
                           F.lit(None).cast("date").alias("_annual"), F.lit(None).cast("long").alias("_m"),
                           F.lit(None).cast("int").alias("_k"))
    counted = running_sum(points.unionByName(lookups), ["customer_id"], F.trunc("_at", "month"),
                          [F.col("_at"), F.col("_kind")], F.col("_w"), "_c")
    at_edges = (counted.where(F.col("_kind") == 1)
                       .groupBy("customer_id", "_annual", "_m")
                       .agg(*[F.max(F.when(F.col("_k") == k, F.col("_c"))).alias(f"_g{k}")
                              for k in range(buckets + 2)]))
    total = F.col(f"_g{buckets + 1}")
    per_bucket = [total - F.col("_g0")]
    per_bucket += [F.col(f"_g{k - 1}") - F.col(f"_g{k}") for k in range(1, buckets + 1)]
    per_bucket += [F.col(f"_g{buckets}")]
    spread = at_edges.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("b"), (n * F.col("_m")).alias("n")) for b, n in enumerate(per_bucket)]))
        .alias("_x"))
    counted_buckets = (spread.groupBy(F.col("_x.b").alias("_bucket"))
                             .agg(F.sum("_x.n").alias("customers"))
                             .where(F.col("customers") > 0))
    label = F.concat(((F.col("_bucket") - 1) * width).cast("string"), F.lit(" - "),
                     (F.col("_bucket") * width).cast("string"), F.lit(" days"))
    return counted_buckets.orderBy("_bucket").select(label.alias("breakdown"), "customers")


DAYS_TO_ANNUAL_HISTOGRAM_SQL = _ANNUAL_PAIRS + """
, b AS (SELECT CASE WHEN days < 0 THEN 0 WHEN days >= 360 THEN 13 ELSE days // 30 + 1 END AS bucket
        FROM pairs)
SELECT CAST((bucket - 1) * 30 AS VARCHAR) || ' - ' || CAST(bucket * 30 AS VARCHAR) || ' days' AS breakdown,
       COUNT(*) AS customers
FROM b GROUP BY bucket
"""


def plan_moves(subs: DataFrame, earlier: int = BASIC_MONTHLY, later: int = PRO_MONTHLY) -> DataFrame:
    """Every pair of an ``earlier``-plan row and a strictly later ``later``-plan
    row of one customer, adjacent or not; repeated rows multiply pairs."""
    pairs = (_plan_pairs(subs, earlier, later)
             .where(F.col("first_start_date") < F.col("second_start_date")))
    out = pairs.select("customer_id", F.lit(earlier).alias("earlier_plan_id"),
                       F.col("first_start_date").alias("earlier_start_date"),
                       F.lit(later).alias("later_plan_id"),
                       F.col("second_start_date").alias("later_start_date"), "_w")
    return expand_counts(out, "_w")


PLAN_MOVES_SQL = """
SELECT e.customer_id, e.plan_id AS earlier_plan_id, e.start_date AS earlier_start_date,
       l.plan_id AS later_plan_id, l.start_date AS later_start_date
FROM subscriptions e JOIN subscriptions l ON e.customer_id = l.customer_id
WHERE e.plan_id = 1 AND l.plan_id = 2 AND e.start_date < l.start_date
"""


def downgrades_in_year(subs: DataFrame, earlier: int = PRO_MONTHLY, later: int = BASIC_MONTHLY,
                       year: int = 2020) -> DataFrame:
    """Customers with an ``earlier``-plan row and a strictly later ``later``-plan
    row starting within ``year``.

    Such a pair exists exactly when the customer's earliest ``earlier`` start is
    before its latest in-year ``later`` start, so one per-customer aggregate
    answers it without a self-join.
    """
    in_year = F.col("start_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))
    per_customer = subs.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == earlier, F.col("start_date"))).alias("_first"),
        F.max(F.when((F.col("plan_id") == later) & in_year, F.col("start_date"))).alias("_last"))
    return per_customer.agg(F.count_if(F.col("_first") < F.col("_last")).alias("downgrades"))


DOWNGRADES_IN_YEAR_SQL = """
SELECT COUNT(DISTINCT e.customer_id) AS downgrades
FROM subscriptions e JOIN subscriptions l ON e.customer_id = l.customer_id
WHERE e.plan_id = 2 AND l.plan_id = 1 AND e.start_date < l.start_date
  AND l.start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""


# ---------------------------------------------------------------- runners

def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "subscriptions")


def run_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`customer_count` over the raw tables of ``tables_dir``.

    Distinct subscription customers ever.
    """
    return customer_count(_subs(spark, tables_dir))


def run_monthly_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`monthly_starts` over the raw tables of ``tables_dir``.

    Rows starting ``plan`` per calendar month (years kept apart).
    """
    return monthly_starts(_subs(spark, tables_dir))


def run_starts_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`starts_after` over the raw tables of ``tables_dir``.

    Plan starts strictly after ``after``, counted by plan name (known codes only).
    """
    return starts_after(_subs(spark, tables_dir))


def run_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`churn_rate` over the raw tables of ``tables_dir``.

    Churn rows and their percentage of all customers (unrounded, or rounded half away from zero
    to ``digits`` places).
    """
    return churn_rate(_subs(spark, tables_dir))


def run_churn_rate_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`churn_rate` (digits=1) over the raw tables of ``tables_dir``.

    Churn rows and their percentage of all customers (unrounded, or rounded half away from zero
    to ``digits`` places).
    """
    return churn_rate(_subs(spark, tables_dir), digits=1)


def run_next_plan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the next-plan table from the raw log; every run replaces it."""
    path = output_location(spark, tables_dir, "subscriptions_next_plan")
    write_table(with_next_plan(_subs(spark, tables_dir)), path)
    return read_written(spark, path, NEXT_PLAN_SCHEMA)


def run_trial_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`trial_churn` over the raw tables of ``tables_dir``.

    Trial rows followed directly by churn, and their share of all customers.
    """
    return trial_churn(_subs(spark, tables_dir))


def run_trial_churn_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`trial_churn` (digits=0) over the raw tables of ``tables_dir``.

    Trial rows followed directly by churn, and their share of all customers.
    """
    return trial_churn(_subs(spark, tables_dir), digits=0)


def run_trial_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`trial_conversion` over the raw tables of ``tables_dir``.

    Plans taken after the trial, with counts and shares of all customers.
    """
    return trial_conversion(_subs(spark, tables_dir))


def run_plan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plan_snapshot` over the raw tables of ``tables_dir``.

    Plan mix at ``as_of``: each customer's last row starting on or before it.
    """
    return plan_snapshot(_subs(spark, tables_dir))


def run_plan_snapshot_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plan_snapshot` (inclusive=True) over the raw tables of ``tables_dir``.

    Plan mix at ``as_of``: each customer's last row starting on or before it.
    """
    return plan_snapshot(_subs(spark, tables_dir), inclusive=True)


def run_month_end_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`month_end_plan_mix` over the raw tables of ``tables_dir``.

    The plan snapshot at every month end from the earliest to the latest start month.
    """
    return month_end_plan_mix(_subs(spark, tables_dir))


def run_plan_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plan_durations` over the raw tables of ``tables_dir``.

    How long customers stay on each plan before their next change.
    """
    return plan_durations(_subs(spark, tables_dir))


def run_events_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`events_through` over the raw tables of ``tables_dir``.

    Rows (not customers) starting on or before ``as_of``.
    """
    return events_through(_subs(spark, tables_dir))


def run_annual_upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`annual_upgrades` over the raw tables of ``tables_dir``.

    Annual-plan rows starting on or before ``through``, with no lower bound.
    """
    return annual_upgrades(_subs(spark, tables_dir))


def run_annual_customers_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`annual_customers_in_year` over the raw tables of ``tables_dir``.

    Distinct customers with an annual-plan row starting within ``year``.
    """
    return annual_customers_in_year(_subs(spark, tables_dir))


def run_days_to_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`days_to_annual` over the raw tables of ``tables_dir``.

    Mean days over every (trial row, annual row) pair of a customer, in either order.
    """
    return days_to_annual(_subs(spark, tables_dir))


def run_days_to_annual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`days_to_annual_histogram` over the raw tables of ``tables_dir``.

    The same pairs in half-open ``width``-day buckets, labelled like ``0 - 30 days``.
    """
    return days_to_annual_histogram(_subs(spark, tables_dir))


def run_plan_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plan_moves` over the raw tables of ``tables_dir``.

    Every pair of an ``earlier``-plan row and a strictly later ``later``-plan row of one
    customer, adjacent or not; repeated rows multiply pairs.
    """
    return plan_moves(_subs(spark, tables_dir))


def run_downgrades_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`downgrades_in_year` over the raw tables of ``tables_dir``.

    Customers with an ``earlier``-plan row and a strictly later ``later``-plan row starting
    within ``year``.
    """
    return downgrades_in_year(_subs(spark, tables_dir))
