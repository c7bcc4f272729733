"""Retail weekly sales: cleaning the raw feed and before/after impact analysis.

``weekly_sales`` is a pre-aggregated feed with the week's Monday as ``d/M/yy``
text.  :func:`clean_weekly_sales` parses it once and derives calendar and
customer-segment columns; every other analysis here starts from its output.
The cleaning job writes the cleaned table partitioned by ``calendar_year`` so
year-restricted reports read only their year.

Percentages are computed exactly and rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from cartwheel.functions import (
    exact_ratio, parse_day_month_year, percent_rounded, ratio_sql, rounded_units, weekday_name,
)
from cartwheel.session import output_location
from cartwheel.sources import load, read_written, write_table
from cartwheel.sources.schemas import make_schema

CHANGE_DATE = "2020-06-15"

# Segment labels written by the cleaning job: ending digit to age band, first
# letter to demographic (the feed's own spelling, "Retires" included).
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged"}
AGE_BAND_OTHER = "Retires"
DEMOGRAPHICS = {"C": "Couples", "F": "Family"}
DEMOGRAPHIC_OTHER = "error"

# Labels of the written specification: digit to age band, letter to demographic.
SPEC_AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
SPEC_DEMOGRAPHICS = {"C": "Couples", "F": "Families"}

UNKNOWN = "unknown"
NULL_TEXT = "null"

CLEAN_SCHEMA = make_schema(
    ("week_date", DateType()), ("week_number", IntegerType()), ("month_number", IntegerType()),
    ("calendar_year", IntegerType()), ("age_band", StringType()), ("region", StringType()),
    ("platform", StringType()), ("customer_type", StringType()), ("demographic", StringType()),
    ("transactions", LongType()), ("sales", LongType()), ("avg_transactions", DoubleType()))


def _calendar(day: Column) -> list[Column]:
    return [F.weekofyear(day).alias("week_number"), F.month(day).alias("month_number"),
            F.year(day).alias("calendar_year")]


def clean_weekly_sales(raw: DataFrame) -> DataFrame:
    """Parse and enrich the weekly feed; one output row per input row.

    ``week_number`` is the ISO week and ``calendar_year`` the calendar (not
    ISO) year, so early-January dates can carry week 53 of the year before.
    ``avg_transactions`` is sales / transactions at 2 places, NULL when there
    are no transactions.  A ``week_date`` that does not parse fails the job.
    """
    day = parse_day_month_year(F.col("week_date"), "week_date")
    seg = F.col("segment")
    age = (F.when(seg.endswith("1"), AGE_BANDS["1"]).when(seg.endswith("2"), AGE_BANDS["2"])
            .when(seg == NULL_TEXT, UNKNOWN).otherwise(AGE_BAND_OTHER))
    demo = (F.when(seg.startswith("C"), DEMOGRAPHICS["C"]).when(seg.startswith("F"), DEMOGRAPHICS["F"])
             .when(seg == NULL_TEXT, UNKNOWN).otherwise(DEMOGRAPHIC_OTHER))
    parsed = raw.withColumn("_day", day)
    return parsed.select(
        F.col("_day").alias("week_date"), *_calendar(F.col("_day")), age.alias("age_band"),
        "region", "platform", "customer_type", demo.alias("demographic"), "transactions", "sales",
        exact_ratio(F.col("sales"), F.col("transactions"), 2).alias("avg_transactions"))


CLEAN_WEEKLY_SALES_SQL = f"""
WITH p AS (
  SELECT *, make_date(
      CAST(split_part(week_date, '/', 3) AS INTEGER)
        + CASE WHEN CAST(split_part(week_date, '/', 3) AS INTEGER) < 70 THEN 2000 ELSE 1900 END,
      CAST(split_part(week_date, '/', 2) AS INTEGER),
      CAST(split_part(week_date, '/', 1) AS INTEGER)) AS d
  FROM weekly_sales)
SELECT d AS week_date, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CAST(month(d) AS INTEGER) AS month_number, CAST(year(d) AS INTEGER) AS calendar_year,
       CASE WHEN segment LIKE '%1' THEN 'Young Adults' WHEN segment LIKE '%2' THEN 'Middle Aged'
            WHEN segment = 'null' THEN 'unknown' ELSE 'Retires' END AS age_band,
       region, platform, customer_type,
       CASE WHEN segment LIKE 'C%' THEN 'Couples' WHEN segment LIKE 'F%' THEN 'Family'
            WHEN segment = 'null' THEN 'unknown' ELSE 'error' END AS demographic,
       transactions, sales, {ratio_sql('sales', 'transactions', 2)} AS avg_transactions
FROM p
"""
_CLEAN = f"WITH clean AS ({CLEAN_WEEKLY_SALES_SQL})\n"


def clean_as_specified(raw: DataFrame) -> DataFrame:
    """Cleaning as the written specification states it.

    Weeks are 7-day blocks counted from 1 January; the segment is kept (its
    ``'null'`` text and real NULLs become ``unknown``); age band and
    demographic use the specification's labels.
    """
    day = parse_day_month_year(F.col("week_date"), "week_date")
    seg = F.col("segment")
    missing = seg.isNull() | (seg == NULL_TEXT)
    digit, letter = F.substring(seg, -1, 1), F.substring(seg, 1, 1)
    age = F.lit(UNKNOWN)
    for key, label in SPEC_AGE_BANDS.items():
        age = F.when(digit == key, label).otherwise(age)
    demo = F.lit(UNKNOWN)
    for key, label in SPEC_DEMOGRAPHICS.items():
        demo = F.when(letter == key, label).otherwise(demo)
    parsed = raw.withColumn("_day", day)
    return parsed.select(
        F.col("_day").alias("week_date"),
        (F.floor((F.dayofyear("_day") - 1) / 7) + 1).cast("int").alias("week_number"),
        F.month("_day").alias("month_number"), F.year("_day").alias("calendar_year"),
        "region", "platform", F.when(missing, UNKNOWN).otherwise(seg).alias("segment"),
        F.when(missing, UNKNOWN).otherwise(age).alias("age_band"), "customer_type",
        F.when(missing, UNKNOWN).otherwise(demo).alias("demographic"),
        "transactions", "sales",
        exact_ratio(F.col("sales"), F.col("transactions"), 2).alias("avg_transactions"))


CLEAN_AS_SPECIFIED_SQL = f"""
WITH p AS (
  SELECT *, make_date(
      CAST(split_part(week_date, '/', 3) AS INTEGER)
        + CASE WHEN CAST(split_part(week_date, '/', 3) AS INTEGER) < 70 THEN 2000 ELSE 1900 END,
      CAST(split_part(week_date, '/', 2) AS INTEGER),
      CAST(split_part(week_date, '/', 1) AS INTEGER)) AS d
  FROM weekly_sales)
SELECT d AS week_date, CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week_number,
       CAST(month(d) AS INTEGER) AS month_number, CAST(year(d) AS INTEGER) AS calendar_year,
       region, platform,
       CASE WHEN segment IS NULL OR segment = 'null' THEN 'unknown' ELSE segment END AS segment,
       CASE WHEN segment IS NULL OR segment = 'null' THEN 'unknown'
            WHEN right(segment, 1) = '1' THEN 'Young Adults' WHEN right(segment, 1) = '2' THEN 'Middle Aged'
            WHEN right(segment, 1) IN ('3', '4') THEN 'Retirees' ELSE 'unknown' END AS age_band,
       customer_type,
       CASE WHEN segment IS NULL OR segment = 'null' THEN 'unknown'
            WHEN left(segment, 1) = 'C' THEN 'Couples' WHEN left(segment, 1) = 'F' THEN 'Families'
            ELSE 'unknown' END AS demographic,
       transactions, sales, {ratio_sql('sales', 'transactions', 2)} AS avg_transactions
FROM p
"""


# ---------------------------------------------------------------- simple reports

def weekday_names(clean: DataFrame) -> DataFrame:
    """Weekday name of every cleaned row's week date (not deduplicated)."""
    return clean.select("week_date", weekday_name(F.col("week_date")).alias("day_name"))


WEEKDAY_NAMES_SQL = _CLEAN + "SELECT week_date, dayname(week_date) AS day_name FROM clean"


def missing_weeks(clean: DataFrame, first: int = 1, last: int = 52) -> DataFrame:
    """Week numbers ``first..last`` that occur in no year of the data.

    This is a NOT IN: a single NULL week number empties the answer.  The
    distinct week numbers are at most 53, so the anti join is against a tiny
    table.
    """
    seen = clean.select(F.col("week_number").cast("long").alias("_w")).distinct()
    has_null = clean.select(F.max(F.col("week_number").isNull())).scalar()
    weeks = clean.sparkSession.range(first, last + 1).withColumnRenamed("id", "week_number")
    return (weeks.join(seen, weeks["week_number"] == seen["_w"], "left_anti")
                 .where(~F.coalesce(has_null, F.lit(False))))


MISSING_WEEKS_SQL = _CLEAN + """
SELECT CAST(w AS BIGINT) AS week_number FROM range(1, 53) t(w)
WHERE w NOT IN (SELECT week_number FROM clean)
"""


def yearly_transactions(clean: DataFrame) -> DataFrame:
    """Total transactions per calendar year."""
    return clean.groupBy("calendar_year").agg(F.sum("transactions").alias("total_transaction"))


YEARLY_TRANSACTIONS_SQL = _CLEAN + """
SELECT calendar_year, CAST(SUM(transactions) AS BIGINT) AS total_transaction FROM clean GROUP BY 1
"""


def regional_monthly_sales(clean: DataFrame) -> DataFrame:
    """Total sales per region and calendar month."""
    return (clean.groupBy("region", "calendar_year", "month_number")
                 .agg(F.sum("sales").alias("total_sales")))


REGIONAL_MONTHLY_SALES_SQL = _CLEAN + """
SELECT region, calendar_year, month_number, CAST(SUM(sales) AS BIGINT) AS total_sales
FROM clean GROUP BY 1, 2, 3
"""


def platform_counts(clean: DataFrame, weighted: bool = False) -> DataFrame:
    """Feed rows per platform, or with ``weighted=True`` the sum of transactions."""
    measure = F.sum("transactions") if weighted else F.count(F.lit(1))
    return clean.groupBy("platform").agg(measure.alias("number_transactions"))


PLATFORM_COUNTS_SQL = _CLEAN + "SELECT platform, COUNT(*) AS number_transactions FROM clean GROUP BY 1"
PLATFORM_TRANSACTIONS_SQL = _CLEAN + """
SELECT platform, CAST(SUM(transactions) AS BIGINT) AS number_transactions FROM clean GROUP BY 1
"""


def platform_share(clean: DataFrame, platforms: tuple[str, str] = ("Retail", "Shopify")) -> DataFrame:
    """Each platform's percentage of the month's sales, in one aggregation."""
    sums = [F.sum(F.when(F.col("platform") == p, F.col("sales")).otherwise(0)).alias(f"_s{i}")
            for i, p in enumerate(platforms)]
    monthly = clean.groupBy("month_number", "calendar_year").agg(*sums, F.sum("sales").alias("_total"))
    return monthly.select("month_number", "calendar_year",
                          *[percent_rounded(F.col(f"_s{i}"), F.col("_total")).alias(f"pct_{p.lower()}")
                            for i, p in enumerate(platforms)])


PLATFORM_SHARE_SQL = _CLEAN + f"""
SELECT month_number, calendar_year,
       {ratio_sql('r', 't', 2, 100)} AS pct_retail, {ratio_sql('s', 't', 2, 100)} AS pct_shopify
FROM (SELECT month_number, calendar_year,
             SUM(CASE WHEN platform = 'Retail' THEN sales ELSE 0 END) AS r,
             SUM(CASE WHEN platform = 'Shopify' THEN sales ELSE 0 END) AS s,
             SUM(sales) AS t
      FROM clean GROUP BY 1, 2)
"""


def demographic_share(clean: DataFrame, within: str = "demographic") -> DataFrame:
    """Yearly sales per demographic and their percentage.

    With ``within="demographic"`` a year's sales are a share of that
    demographic's sales over all years; with ``within="calendar_year"`` a
    share of the year's sales.  The window runs over the aggregated rows.
    """
    if within not in ("demographic", "calendar_year"):
        raise ValueError("within must be 'demographic' or 'calendar_year'")
    annual = clean.groupBy("calendar_year", "demographic").agg(F.sum("sales").alias("annual_sales"))
    total = F.sum("annual_sales").over(Window.partitionBy(within))
    return annual.withColumn("pct", percent_rounded(F.col("annual_sales"), total))


_SHARE_TEMPLATE = _CLEAN + f"""
SELECT calendar_year, demographic, CAST(annual_sales AS BIGINT) AS annual_sales,
       {ratio_sql('annual_sales', 'total', 2, 100)} AS pct
FROM (SELECT *, SUM(annual_sales) OVER (PARTITION BY {{within}}) AS total
      FROM (SELECT calendar_year, demographic, SUM(sales) AS annual_sales FROM clean GROUP BY 1, 2))
"""
DEMOGRAPHIC_SHARE_SQL = _SHARE_TEMPLATE.format(within="demographic")
DEMOGRAPHIC_SHARE_WITHIN_YEAR_SQL = _SHARE_TEMPLATE.format(within="calendar_year")


def segment_contribution(clean: DataFrame, platform: str = "Retail") -> DataFrame:
    """Sales per (age band, demographic) of one platform and their share, largest first.

    The grand total is a window over the few aggregated rows (at most one per
    age band and demographic), not over the feed.
    """
    rows = (clean.where(F.col("platform") == platform)
                 .groupBy("age_band", "demographic").agg(F.sum("sales").alias("total_sales")))
    total = F.sum("total_sales").over(Window.partitionBy())
    return (rows.withColumn("pct", percent_rounded(F.col("total_sales"), total))
                .orderBy(F.desc("total_sales"), "age_band", "demographic"))


SEGMENT_CONTRIBUTION_SQL = _CLEAN + f"""
SELECT age_band, demographic, CAST(total_sales AS BIGINT) AS total_sales,
       {ratio_sql('total_sales', 'SUM(total_sales) OVER ()', 2, 100)} AS pct
FROM (SELECT age_band, demographic, SUM(sales) AS total_sales FROM clean
      WHERE platform = 'Retail' GROUP BY 1, 2)
ORDER BY total_sales DESC
"""


def avg_transaction_size(clean: DataFrame, truncate: bool = True) -> DataFrame:
    """Average transaction size per platform and year, two ways.

    ``average_fr_average`` is the mean of the rows' rounded averages (taken
    exactly in cents, then rounded to 2 places).  ``average_real`` is total
    sales over total transactions: truncated to a whole number by default, or
    exact at 2 places with ``truncate=False``.
    """
    cents = rounded_units(F.col("sales"), F.col("transactions"), 2)
    grouped = clean.groupBy("platform", "calendar_year").agg(
        F.sum(cents).alias("_cents"), F.count(cents).alias("_rows"),
        F.sum("sales").alias("_sales"), F.sum("transactions").alias("_tx"))
    fr_average = exact_ratio(F.col("_cents"), F.col("_rows") * 100, 2)
    if truncate:
        real = F.when(F.col("_tx") != 0, F.expr("_sales div _tx"))
    else:
        real = exact_ratio(F.col("_sales"), F.col("_tx"), 2)
    return grouped.select("platform", "calendar_year", fr_average.alias("average_fr_average"),
                          real.alias("average_real"))


_AVG_SIZE = _CLEAN + f"""
SELECT platform, calendar_year,
       {ratio_sql('c', 'n * 100', 2)} AS average_fr_average, {{real}} AS average_real
FROM (SELECT platform, calendar_year,
             SUM(CAST(round(avg_transactions * 100) AS HUGEINT)) AS c, COUNT(avg_transactions) AS n,
             SUM(sales) AS s, SUM(transactions) AS t
      FROM clean GROUP BY 1, 2)
"""
AVG_TRANSACTION_SIZE_SQL = _AVG_SIZE.format(
    real="CASE WHEN t = 0 THEN NULL ELSE CAST(s // t AS BIGINT) END")
AVG_TRANSACTION_SIZE_EXACT_SQL = _AVG_SIZE.format(real=ratio_sql("s", "t", 2))


def weekly_trend(clean: DataFrame) -> DataFrame:
    """Week-over-week sales change per region and segment (age band and demographic).

    Sales are summed per (region, age band, demographic, week date) first,
    so the ordered window runs over one row per delivered week of a segment.
    ``previous_sales`` is the segment's previous delivered week (NULL on its
    first), ``change`` the difference and ``pct_change`` its percentage of
    the previous week, exact at 2 places.
    """
    keys = ["region", "age_band", "demographic"]
    weekly = clean.groupBy(*keys, "week_date").agg(F.sum("sales").alias("sales"))
    prev = F.lag("sales").over(Window.partitionBy(*keys).orderBy("week_date"))
    return (weekly.withColumn("previous_sales", prev)
                  .withColumn("change", F.col("sales") - F.col("previous_sales"))
                  .withColumn("pct_change", percent_rounded(F.col("change"), F.col("previous_sales"))))


WEEKLY_TREND_SQL = _CLEAN + f"""
, w AS (SELECT region, age_band, demographic, week_date, SUM(sales) AS sales FROM clean GROUP BY 1, 2, 3, 4),
l AS (SELECT *, LAG(sales) OVER (PARTITION BY region, age_band, demographic ORDER BY week_date) AS previous_sales
      FROM w)
SELECT region, age_band, demographic, week_date, CAST(sales AS BIGINT) AS sales,
       CAST(previous_sales AS BIGINT) AS previous_sales, CAST(sales - previous_sales AS BIGINT) AS change,
       {ratio_sql('sales - previous_sales', 'previous_sales', 2, 100)} AS pct_change
FROM l
"""


# ---------------------------------------------------------------- before / after

def change_week(date=CHANGE_DATE) -> int:
    """ISO week number of the change date (2020-06-15 is week 25)."""
    day = dt.date.fromisoformat(date) if isinstance(date, str) else date
    return day.isocalendar()[1]


def _windows(date, weeks: int) -> tuple[int, int, int]:
    w = change_week(date)
    if weeks < 1 or w - weeks < 1 or w + weeks - 1 > 52:
        raise ValueError(f"a {weeks}-week window around week {w} leaves weeks 1-52")
    return w - weeks, w, w + weeks - 1


def _before_after(week: Column, sales: Column, lo: int, w: int, hi: int) -> list[Column]:
    before = F.coalesce(F.sum(F.when(week.between(lo, w - 1), sales)), F.lit(0).cast("long"))
    after = F.coalesce(F.sum(F.when(week.between(w, hi), sales)), F.lit(0).cast("long"))
    return [before.alias("total_before"), after.alias("total_after")]


def _with_change(df: DataFrame) -> DataFrame:
    diff = F.col("total_after") - F.col("total_before")
    return (df.withColumn("difference", diff)
              .withColumn("pct_change", percent_rounded(diff, F.col("total_before"))))


def impact(clean: DataFrame, date=CHANGE_DATE, weeks: int = 4, by_year: bool = False,
           year: int = 2020) -> DataFrame:
    """Sales in the ``weeks`` weeks before the change week against the change
    week and the ``weeks - 1`` after it.

    By default only ``year`` is compared and one row is returned; with
    ``by_year=True`` the same week numbers are compared in every year present.
    """
    lo, w, hi = _windows(date, weeks)
    week, sales = F.col("week_number"), F.col("sales")
    if by_year:
        return _with_change(clean.groupBy("calendar_year").agg(*_before_after(week, sales, lo, w, hi)))
    rows = clean.where((F.col("calendar_year") == year) & week.between(lo, hi))
    return _with_change(rows.agg(*_before_after(week, sales, lo, w, hi)))


def _impact_sql(weeks: int, by_year: bool) -> str:
    lo, w, hi = _windows(CHANGE_DATE, weeks)
    sums = (f"COALESCE(SUM(CASE WHEN week_number BETWEEN {lo} AND {w - 1} THEN sales END), 0) AS b, "
            f"COALESCE(SUM(CASE WHEN week_number BETWEEN {w} AND {hi} THEN sales END), 0) AS a")
    inner = (f"SELECT calendar_year, {sums} FROM clean GROUP BY calendar_year" if by_year
             else f"SELECT {sums} FROM clean WHERE calendar_year = 2020")
    lead = "calendar_year, " if by_year else ""
    return _CLEAN + f"""
SELECT {lead}CAST(b AS BIGINT) AS total_before, CAST(a AS BIGINT) AS total_after,
       CAST(a - b AS BIGINT) AS difference, {ratio_sql('a - b', 'b', 2, 100)} AS pct_change
FROM ({inner})
"""


IMPACT_4W_SQL = _impact_sql(4, False)
IMPACT_12W_SQL = _impact_sql(12, False)
IMPACT_4W_BY_YEAR_SQL = _impact_sql(4, True)
IMPACT_12W_BY_YEAR_SQL = _impact_sql(12, True)

DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")


def impact_by_dimension(clean: DataFrame, date=CHANGE_DATE, weeks: int = 12, year: int = 2020,
                        dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The before/after comparison of ``year`` broken down by each dimension value.

    Rows are unpivoted into (dimension, value) pairs and aggregated once, so
    every dimension is answered in a single pass over the year's rows.
    """
    lo, w, hi = _windows(date, weeks)
    rows = clean.where((F.col("calendar_year") == year) & F.col("week_number").between(lo, hi))
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dimensions]))
    long = rows.select("week_number", "sales", pairs.alias("_dv")).select(
        "_dv.dimension", "_dv.value", "week_number", "sales")
    grouped = long.groupBy("dimension", "value").agg(
        *_before_after(F.col("week_number"), F.col("sales"), lo, w, hi))
    return _with_change(grouped)


IMPACT_BY_DIMENSION_SQL = _CLEAN + f"""
, rows AS (SELECT * FROM clean WHERE calendar_year = 2020 AND week_number BETWEEN 13 AND 36),
long AS (
  SELECT 'region' AS dimension, region AS value, week_number, sales FROM rows
  UNION ALL SELECT 'platform', platform, week_number, sales FROM rows
  UNION ALL SELECT 'age_band', age_band, week_number, sales FROM rows
  UNION ALL SELECT 'demographic', demographic, week_number, sales FROM rows
  UNION ALL SELECT 'customer_type', customer_type, week_number, sales FROM rows)
SELECT dimension, value, CAST(b AS BIGINT) AS total_before, CAST(a AS BIGINT) AS total_after,
       CAST(a - b AS BIGINT) AS difference, {ratio_sql('a - b', 'b', 2, 100)} AS pct_change
FROM (SELECT dimension, value,
             COALESCE(SUM(CASE WHEN week_number < 25 THEN sales END), 0) AS b,
             COALESCE(SUM(CASE WHEN week_number >= 25 THEN sales END), 0) AS a
      FROM long GROUP BY 1, 2)
"""


# ---------------------------------------------------------------- runners

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_weekly_sales(load(spark, tables_dir, "weekly_sales"))


def run_clean_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job: write the cleaned feed partitioned by calendar year,
    replacing earlier runs, and return the written table."""
    path = output_location(spark, tables_dir, "retail_clean_weekly_sales")
    write_table(_clean(spark, tables_dir), path, partition_by=["calendar_year"])
    return read_written(spark, path, CLEAN_SCHEMA)


def run_clean_as_specified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`clean_as_specified` over the raw tables of ``tables_dir``.

    Cleaning as the written specification states it.
    """
    return clean_as_specified(load(spark, tables_dir, "weekly_sales"))


def run_weekday_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekday_names` over the raw tables of ``tables_dir``.

    Weekday name of every cleaned row's week date (not deduplicated).
    """
    return weekday_names(_clean(spark, tables_dir))


def run_missing_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`missing_weeks` over the raw tables of ``tables_dir``.

    Week numbers ``first..last`` that occur in no year of the data.
    """
    return missing_weeks(_clean(spark, tables_dir))


def run_yearly_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`yearly_transactions` over the raw tables of ``tables_dir``.

    Total transactions per calendar year.
    """
    return yearly_transactions(_clean(spark, tables_dir))


def run_regional_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`regional_monthly_sales` over the raw tables of ``tables_dir``.

    Total sales per region and calendar month.
    """
    return regional_monthly_sales(_clean(spark, tables_dir))


def run_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`platform_counts` over the raw tables of ``tables_dir``.

    Feed rows per platform, or with ``weighted=True`` the sum of transactions.
    """
    return platform_counts(_clean(spark, tables_dir))


def run_platform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`platform_counts` (weighted=True) over the raw tables of ``tables_dir``.

    Feed rows per platform, or with ``weighted=True`` the sum of transactions.
    """
    return platform_counts(_clean(spark, tables_dir), weighted=True)


def run_platform_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`platform_share` over the raw tables of ``tables_dir``.

    Each platform's percentage of the month's sales, in one aggregation.
    """
    return platform_share(_clean(spark, tables_dir))


def run_demographic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`demographic_share` over the raw tables of ``tables_dir``.

    Yearly sales per demographic and their percentage.
    """
    return demographic_share(_clean(spark, tables_dir))


def run_demographic_share_within_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`demographic_share` (within='calendar_year') over the raw tables of ``tables_dir``.

    Yearly sales per demographic and their percentage.
    """
    return demographic_share(_clean(spark, tables_dir), within="calendar_year")


def run_segment_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`segment_contribution` over the raw tables of ``tables_dir``.

    Sales per (age band, demographic) of one platform and their share, largest first.
    """
    return segment_contribution(_clean(spark, tables_dir))


def run_avg_transaction_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`avg_transaction_size` over the raw tables of ``tables_dir``.

    Average transaction size per platform and year, two ways.
    """
    return avg_transaction_size(_clean(spark, tables_dir))


def run_avg_transaction_size_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`avg_transaction_size` (truncate=False) over the raw tables of ``tables_dir``.

    Average transaction size per platform and year, two ways.
    """
    return avg_transaction_size(_clean(spark, tables_dir), truncate=False)


def run_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekly_trend` over the raw tables of ``tables_dir``.

    Week-over-week sales change per region and segment (age band and demographic).
    """
    return weekly_trend(_clean(spark, tables_dir))


def run_impact_4w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`impact` (weeks=4) over the raw tables of ``tables_dir``.

    Sales in the ``weeks`` weeks before the change week against the change week and the ``weeks
    - 1`` after it.
    """
    return impact(_clean(spark, tables_dir), weeks=4)


def run_impact_12w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`impact` (weeks=12) over the raw tables of ``tables_dir``.

    Sales in the ``weeks`` weeks before the change week against the change week and the ``weeks
    - 1`` after it.
    """
    return impact(_clean(spark, tables_dir), weeks=12)


def run_impact_4w_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`impact` (weeks=4, by_year=True) over the raw tables of ``tables_dir``.

    Sales in the ``weeks`` weeks before the change week against the change week and the ``weeks
    - 1`` after it.
    """
    return impact(_clean(spark, tables_dir), weeks=4, by_year=True)


def run_impact_12w_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`impact` (weeks=12, by_year=True) over the raw tables of ``tables_dir``.

    Sales in the ``weeks`` weeks before the change week against the change week and the ``weeks
    - 1`` after it.
    """
    return impact(_clean(spark, tables_dir), weeks=12, by_year=True)


def run_impact_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`impact_by_dimension` over the raw tables of ``tables_dir``.

    The before/after comparison of ``year`` broken down by each dimension value.
    """
    return impact_by_dimension(_clean(spark, tables_dir))
