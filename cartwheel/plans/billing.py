"""What subscriptions earn: payments, recurring revenue and how long customers stay.

``subscriptions`` is the state log described in :mod:`cartwheel.plans.subscriptions`;
``plans`` gives each plan's list price in cents, per month or per year.

Of a customer's rows on one day only the last counts.  All jobs reduce the log to one row
per customer and day (or month) first, so even a customer with a very large share of
all rows has no more rows than there are days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from cartwheel.functions import percent_rounded, rounded_units
from cartwheel.plans.subscriptions import BASIC_MONTHLY, CHURN, PRO_ANNUAL, PRO_MONTHLY, TRIAL
from cartwheel.session import output_location
from cartwheel.sources import load_all, read_written, write_table
from cartwheel.sources.schemas import make_schema

# Months between two payments of each plan that is paid for.
PAYMENT_MONTHS = {BASIC_MONTHLY: 1, PRO_MONTHLY: 1, PRO_ANNUAL: 12}

PAYMENTS_SCHEMA = make_schema(("customer_id", LongType()), ("payment_date", DateType()),
                              ("plan_id", IntegerType()), ("amount_cents", LongType()))

CHURN_RISK_SCHEMA = make_schema(("customer_id", LongType()), ("plan_id", IntegerType()),
                                ("churn_probability", DoubleType()))


def _last_plan() -> Column:
    """Aggregate: start date and plan of the last row; of equal dates the largest plan, NULL above all."""
    return F.max(F.struct("start_date", F.col("plan_id").isNull().alias("unknown"), "plan_id"))


def _payment_months(plan_id: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in PAYMENT_MONTHS.items() for x in pair])[plan_id.cast("int")]


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _whole_months(start: Column, day: Column) -> Column:
    """The most months that can be added to ``start`` without reaching ``day``."""
    months = _month_number(day) - _month_number(start)
    return F.when(F.add_months(start, months) < day, months).otherwise(months - 1)


def payments(subs: DataFrame, plans: DataFrame, year: int) -> DataFrame:
    """Every payment that falls due in ``year``.

    A plan is paid for on the day it starts and on the same day of every later month or
    year (the month's last day if it is shorter), until the customer's next change.
    Customers who move to a dearer plan get back the unused part of the last payment for
    the old one: its first payment is lower by the old price times the days left,
    divided by the days that payment was for, rounded half away from zero.  Plans without
    a price above 0 are never paid for.  Repeated rows change nothing.
    """
    daily = (subs.groupBy("customer_id", "start_date").agg(_last_plan().alias("_row"))
                 .select("customer_id", "start_date", "_row.plan_id"))
    prices = plans.select("plan_id", F.when(F.col("price_cents") > 0, F.col("price_cents")).alias("_price"))
    every = F.when(F.col("_price").isNotNull(), _payment_months(F.col("plan_id")))
    by_day = Window.partitionBy("customer_id").orderBy("start_date")
    plan = F.struct(F.col("start_date").alias("start"), F.col("_price").alias("price"), F.col("_every").alias("every"))
    changes = (daily.join(prices, "plan_id", "left").withColumn("_every", every)
                    .withColumn("_old", F.lag(plan).over(by_day)).withColumn("_until", F.lead("start_date").over(by_day))
                    .where(F.col("_every").isNotNull()))

    start, months = F.col("start_date"), F.col("_every")
    old, old_months = F.col("_old.start"), F.col("_old.every")
    paid = F.floor(_whole_months(old, start) / old_months).cast("int")
    paid_from, paid_to = F.add_months(old, paid * old_months), F.add_months(old, (paid + 1) * old_months)
    refund = rounded_units(F.col("_old.price") * F.datediff(paid_to, start), F.datediff(paid_to, paid_from), 0).cast("long")
    is_upgrade = old_months.isNotNull() & (F.col("_old.price") < F.col("_price"))

    january = year * 12 + 1
    first = F.greatest(F.lit(0), F.ceil((january - _month_number(start)) / months)).cast("int")
    last = F.floor((january + 11 - _month_number(start)) / months).cast("int")
    due = (changes.withColumn("_refund", F.when(is_upgrade, refund).otherwise(0)).where(first <= last)
                  .withColumn("_turn", F.explode(F.sequence(first, last)))
                  .withColumn("payment_date", F.add_months("start_date", F.col("_turn") * F.col("_every")))
                  .where(F.col("_until").isNull() | (F.col("payment_date") < F.col("_until"))))
    amount = F.col("_price") - F.when(F.col("_turn") == 0, F.col("_refund")).otherwise(0)
    return due.select("customer_id", "payment_date", F.col("plan_id").cast("int"), amount.alias("amount_cents"))


def recurring_revenue(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Annual recurring revenue at every month end, and what changed it.

    A customer is worth a year's price of the plan they are on, or nothing on a plan
    without a price.  Rises from nothing are new revenue and falls to nothing are
    churned; other rises and falls are expansion and contraction.

    A customer's worth only changes in months with a row of theirs, so the movements are
    booked there and summed up over the months; no table of all customers in all months
    is built.  Months in which nothing happened repeat the closing value.
    """
    months = (subs.groupBy("customer_id", F.trunc("start_date", "month").alias("_month"))
                  .agg(_last_plan().alias("_row")).select("customer_id", "_month", "_row.plan_id"))
    yearly = F.col("price_cents") * (12 / _payment_months(F.col("plan_id"))).cast("long")
    worth = plans.select("plan_id", F.greatest(F.coalesce(yearly, F.lit(0)), F.lit(0)).cast("long").alias("_worth"))
    by_month = Window.partitionBy("customer_id").orderBy("_month")
    now, old = F.col("_now"), F.col("_old")
    moves = (months.join(worth, "plan_id", "left").withColumn("_now", F.coalesce("_worth", F.lit(0)))
                   .withColumn("_old", F.lag("_now", 1, 0).over(by_month))
                   .groupBy("_month").agg(
                       F.sum(F.when(old == 0, now).otherwise(0)).alias("new_cents"),
                       F.sum(F.when((old > 0) & (now > old), now - old).otherwise(0)).alias("expansion_cents"),
                       F.sum(F.when((now > 0) & (now < old), old - now).otherwise(0)).alias("contraction_cents"),
                       F.sum(F.when(now == 0, old).otherwise(0)).alias("churned_cents"),
                       F.sum((now > 0).cast("long") - (old > 0).cast("long")).alias("_customers")))

    # One row per month from here on.
    in_order = Window.orderBy("_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ["new_cents", "expansion_cents", "contraction_cents", "churned_cents"]
    net = F.col("new_cents") + F.col("expansion_cents") - F.col("contraction_cents") - F.col("churned_cents")
    until = F.coalesce(F.add_months(F.lead("_month").over(in_order), -1), F.col("_month"))
    filled = (moves.withColumn("closing_cents", F.sum(net).over(so_far))
                   .withColumn("paying_customers", F.sum("_customers").over(so_far))
                   .withColumn("_until", until)
                   .withColumn("_at", F.explode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH")))))
    booked = [F.when(F.col("_at") == F.col("_month"), F.col(p)).otherwise(0).alias(p) for p in parts]
    table = filled.select(F.last_day("_at").alias("month_end"), *booked, "closing_cents", "paying_customers")
    return table.select("month_end", (F.col("closing_cents") - net).alias("opening_cents"), "new_cents", "expansion_cents",
                        "contraction_cents", "churned_cents", "closing_cents", "paying_customers")


def trial_retention(subs: DataFrame) -> DataFrame:
    """Of the customers whose trial began in a month, the share not churned 1, 2, 3 and more months later.

    Each customer is looked up on the day of their own first trial plus whole months.
    Who churned and came back counts as retained, and so does a customer on an unknown plan.
    A month is followed for as long as the table covers it: until its last day, plus the
    months, would lie after the latest start date.

    Only months in which a customer was churned become rows, one stretch between churn
    and return at a time; everybody else was retained.
    """
    latest = subs.select(F.max("start_date")).scalar()
    daily = (subs.groupBy("customer_id", "start_date")
                 .agg(_last_plan().alias("_row"), F.max(F.col("plan_id") == TRIAL).alias("_tried")))
    everything = Window.partitionBy("customer_id")
    states = (daily.withColumn("_trial", F.min(F.when(F.col("_tried"), F.col("start_date"))).over(everything))
                   .withColumn("_until", F.lead("start_date").over(everything.orderBy("start_date")))
                   .where(F.col("_trial").isNotNull()))
    covered = _whole_months(F.last_day("_trial"), F.date_add(latest, 1))
    first = F.greatest(F.lit(1), _whole_months(F.col("_trial"), F.col("start_date")) + 1)
    last = F.least(covered, F.coalesce(_whole_months(F.col("_trial"), F.col("_until")), covered))
    churned = F.when((F.col("_row.plan_id") == CHURN) & (first <= last), F.sequence(first, last))
    begins = F.when(F.col("start_date") == F.col("_trial"), F.array(F.lit(0)))
    counts = (states.withColumn("_after", F.explode(F.concat(F.coalesce(begins, F.array().cast("array<int>")),
                                                             F.coalesce(churned, F.array().cast("array<int>")))))
                    .groupBy(F.trunc("_trial", "month").alias("month_start"), "_after")
                    .agg(F.count(F.lit(1)).alias("_n")))
    cohorts = (counts.groupBy("month_start")
                     .agg(F.map_from_entries(F.collect_list(F.struct("_after", "_n"))).alias("_churned"))
                     .withColumn("_covered", _whole_months(F.last_day("month_start"), F.date_add(latest, 1)))
                     .where(F.col("_covered") >= 1)
                     .withColumn("months_after", F.explode(F.sequence(F.lit(1), F.col("_covered")))))
    lost = F.coalesce(F.col("_churned")[F.col("months_after")], F.lit(0))
    return (cohorts.withColumn("trial_customers", F.col("_churned")[0])
                   .withColumn("retained", F.col("trial_customers") - lost)
                   .select("month_start", "months_after", "trial_customers", "retained",
                           percent_rounded(F.col("retained"), F.col("trial_customers"), 1).alias("retention_pct")))


def churn_risk(subs: DataFrame, as_of: dt.date = dt.date(2020, 12, 31), horizon: int = 90) -> DataFrame:
    """The chance that each current customer churns within ``horizon`` days after ``as_of``.

    Past customers are looked at on one day in 30 over two years, the last one ``horizon`` days
    before ``as_of``.  The share that churned afterwards is learned per plan and per week since
    the plan began, up to half a year; weeks with few cases lean on their plan, and plans with
    few on all customers.  Rows after ``as_of`` are not read.
    """
    step, steps, weeks, lean = 30, 24, 26, 50.0
    by_day = Window.partitionBy("customer_id").orderBy("start_date")
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    last_look = F.lit(as_of - dt.timedelta(days=horizon))
    daily = (subs.where(F.col("start_date") <= F.lit(as_of)).groupBy("customer_id", "start_date")
                 .agg(_last_plan()["plan_id"].alias("plan_id"), F.max(F.col("plan_id") == CHURN).alias("_churns")))
    states = (daily.withColumn("_until", F.lead("start_date").over(by_day))
                   .withColumn("_churn", F.min(F.when(F.col("_churns"), F.col("start_date"))).over(later))
                   .where(F.col("plan_id").isin(TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)))

    def week(day: Column) -> Column:
        return F.least(F.floor(F.datediff(day, "start_date") / 7), F.lit(weeks)).cast("int").alias("_week")

    # Looks are numbered backwards from the last one; a state is seen from its start to the day before its end.
    newest = F.greatest(F.lit(0), F.coalesce(F.floor(F.datediff(last_look, "_until") / step) + 1, F.lit(0))).cast("int")
    oldest = F.least(F.floor(F.datediff(last_look, "start_date") / step), F.lit(steps)).cast("int")
    looks = (states.where(newest <= oldest).withColumn("_look", F.explode(F.sequence(newest, oldest)))
                   .withColumn("_day", F.date_sub(last_look, F.col("_look") * step)))
    churned = F.coalesce(F.datediff("_churn", "_day") <= horizon, F.lit(False)).cast("int")
    current = states.where(F.col("_until").isNull()).select("customer_id", "plan_id", week(F.lit(as_of)))
    # Current customers add no cases, only the weeks that need an answer.
    cases = (looks.select("plan_id", week(F.col("_day")), F.lit(1).alias("_n"), churned.alias("_lost"))
                  .unionAll(current.select("plan_id", "_week", F.lit(0), F.lit(0))))
    counts = cases.groupBy("plan_id", "_week").agg(F.sum("_n").alias("_n"), F.sum("_lost").alias("_lost"))

    def share(over, prior: Column, weight: float) -> Column:
        return (F.sum("_lost").over(over) + prior * weight) / (F.sum("_n").over(over) + weight)

    overall = share(Window.partitionBy(), F.lit(0.5), 2.0)
    of_plan = share(Window.partitionBy("plan_id"), overall, lean)
    rates = counts.select("plan_id", "_week", share(Window.partitionBy("plan_id", "_week"), of_plan, lean)
                          .alias("churn_probability"))
    return (current.join(F.broadcast(rates), ["plan_id", "_week"])     # four plans of at most 27 weeks
                   .select(*CHURN_RISK_SCHEMA.fieldNames()))


def run_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring job: write every current customer's risk of churning, replacing earlier runs."""
    path = output_location(spark, tables_dir, "subs_churn_risk")
    write_table(churn_risk(*load_all(spark, tables_dir, "subscriptions")), path)
    return read_written(spark, path, CHURN_RISK_SCHEMA)


def run_payments(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """The billing job: write all payments of a year, replacing earlier runs."""
    path = output_location(spark, tables_dir, f"subs_payments_{dt.date(year, 1, 1):%Y}")
    write_table(payments(*load_all(spark, tables_dir, "subscriptions", "plans"), year), path)
    return read_written(spark, path, PAYMENTS_SCHEMA)


def run_recurring_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual recurring revenue per month end, split into what changed it."""
    return recurring_revenue(*load_all(spark, tables_dir, "subscriptions", "plans"))


def run_trial_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each trial month's customers still there one and more months later."""
    return trial_retention(*load_all(spark, tables_dir, "subscriptions"))
