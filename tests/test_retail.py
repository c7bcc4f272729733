"""Retail cleaning and reports: edge cases and SQL cross-checks."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import retail as R
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import assert_matches_sql, sorted_rows

D = dt.date


def feed(spark, rows):
    """rows: (week_date, segment, platform, transactions, sales)"""
    return spark.createDataFrame(
        [(w, "ASIA", p, seg, "New", t, s) for w, seg, p, t, s in rows], schema_of("weekly_sales"))


def test_segment_labels_and_two_digit_years(spark):
    raw = feed(spark, [("9/3/20", "C1", "Retail", 1, 1), ("6/3/95", "F4", "Retail", 1, 1),
                       ("9/3/20", "null", "Retail", 1, 1), ("9/3/20", None, "Retail", 1, 1)])
    got = [(r.week_date, r.age_band, r.demographic) for r in R.clean_weekly_sales(raw).collect()]
    assert got == [(D(2020, 3, 9), "Young Adults", "Couples"), (D(1995, 3, 6), "Retires", "Family"),
                   (D(2020, 3, 9), "unknown", "unknown"), (D(2020, 3, 9), "Retires", "error")]
    spec = [(r.segment, r.age_band, r.demographic) for r in R.clean_as_specified(raw).collect()]
    assert spec == [("C1", "Young Adults", "Couples"), ("F4", "Retirees", "Families"),
                    ("unknown", "unknown", "unknown"), ("unknown", "unknown", "unknown")]


def test_unparseable_week_date_fails(spark):
    raw = feed(spark, [("31/02/20", "C1", "Retail", 1, 1)])
    with pytest.raises(Exception, match="unparseable week_date"):
        R.clean_weekly_sales(raw).collect()


def test_avg_transaction_size_truncates(spark):
    clean = R.clean_weekly_sales(feed(spark, [("6/4/20", "C1", "Retail", 1, 10),
                                              ("6/4/20", "C1", "Retail", 2, 10)]))
    assert sorted_rows(R.avg_transaction_size(clean)) == [("Retail", 2020, 7.5, 6)]
    assert sorted_rows(R.avg_transaction_size(clean, truncate=False)) == [("Retail", 2020, 7.5, 6.67)]


def test_zero_transactions_give_null_average(spark):
    clean = R.clean_weekly_sales(feed(spark, [("6/4/20", "C1", "Retail", 0, 0)]))
    assert clean.first().avg_transactions is None


def test_impact_counts_change_week_as_after(spark):
    clean = R.clean_weekly_sales(feed(spark, [("8/6/20", "C1", "Retail", 1, 100),
                                              ("15/6/20", "C1", "Retail", 1, 90)]))
    assert sorted_rows(R.impact(clean)) == [(100, 90, -10, -10.0)]
    assert sorted_rows(R.impact(clean, by_year=True)) == [(2020, 100, 90, -10, -10.0)]
    assert R.change_week() == 25


def test_missing_weeks_empty_with_null_week(spark):
    clean = R.clean_weekly_sales(feed(spark, [("8/6/20", "C1", "Retail", 1, 100)]))
    assert R.missing_weeks(clean).count() == 51
    with_null = clean.unionByName(clean.withColumn("week_number", clean.week_number * None))
    assert R.missing_weeks(with_null).count() == 0


def test_rounding_half_away_from_zero(spark):
    clean = R.clean_weekly_sales(feed(spark, [("6/4/20", "C1", "Retail", 160, 23 * 160 // 160 * 1)]))
    # 23/160 = 0.14375 -> 0.14 at two places; 100 * 23 / 160 = 14.375 -> 14.38
    from pyspark.sql import functions as F
    from cartwheel.functions import percent_rounded
    row = clean.select(percent_rounded(F.lit(23), F.lit(160)).alias("p"),
                       percent_rounded(F.lit(-23), F.lit(160)).alias("n")).first()
    assert (row.p, row.n) == (14.38, -14.38)


CASES = [
    ("clean_weekly_sales", R.run_clean_weekly_sales, R.CLEAN_WEEKLY_SALES_SQL),
    ("clean_as_specified", R.run_clean_as_specified, R.CLEAN_AS_SPECIFIED_SQL),
    ("weekday_names", R.run_weekday_names, R.WEEKDAY_NAMES_SQL),
    ("missing_weeks", R.run_missing_weeks, R.MISSING_WEEKS_SQL),
    ("yearly_transactions", R.run_yearly_transactions, R.YEARLY_TRANSACTIONS_SQL),
    ("regional_monthly_sales", R.run_regional_monthly_sales, R.REGIONAL_MONTHLY_SALES_SQL),
    ("platform_counts", R.run_platform_counts, R.PLATFORM_COUNTS_SQL),
    ("platform_transactions", R.run_platform_transactions, R.PLATFORM_TRANSACTIONS_SQL),
    ("platform_share", R.run_platform_share, R.PLATFORM_SHARE_SQL),
    ("demographic_share", R.run_demographic_share, R.DEMOGRAPHIC_SHARE_SQL),
    ("demographic_share_within_year", R.run_demographic_share_within_year,
     R.DEMOGRAPHIC_SHARE_WITHIN_YEAR_SQL),
    ("segment_contribution", R.run_segment_contribution, R.SEGMENT_CONTRIBUTION_SQL),
    ("avg_transaction_size", R.run_avg_transaction_size, R.AVG_TRANSACTION_SIZE_SQL),
    ("avg_transaction_size_exact", R.run_avg_transaction_size_exact, R.AVG_TRANSACTION_SIZE_EXACT_SQL),
    ("impact_4w", R.run_impact_4w, R.IMPACT_4W_SQL),
    ("impact_12w", R.run_impact_12w, R.IMPACT_12W_SQL),
    ("impact_4w_by_year", R.run_impact_4w_by_year, R.IMPACT_4W_BY_YEAR_SQL),
    ("impact_12w_by_year", R.run_impact_12w_by_year, R.IMPACT_12W_BY_YEAR_SQL),
    ("impact_by_dimension", R.run_impact_by_dimension, R.IMPACT_BY_DIMENSION_SQL),
    ("weekly_trend", R.run_weekly_trend, R.WEEKLY_TREND_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    tables = request.getfixturevalue(folder)
    df = run(spark, tables)
    ordered = name == "segment_contribution"
    rows = assert_matches_sql(df, sql, tables, ordered=ordered)
    assert rows > 0 or name == "missing_weeks"


def test_clean_table_is_partitioned_by_year(spark, small):
    df = R.run_clean_weekly_sales(spark, small)
    plan = df.where("calendar_year = 2019")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "calendar_year" in plan


@pytest.mark.parametrize("weeks", [4, 12])
def test_single_year_impact_equals_its_by_year_row(spark, odd, weeks):
    from cartwheel.sources import load
    clean = R.clean_weekly_sales(load(spark, odd, "weekly_sales"))
    single = tuple(R.impact(clean, weeks=weeks).first())
    by_year = {r.calendar_year: tuple(r)[1:] for r in R.impact(clean, weeks=weeks, by_year=True).collect()}
    assert by_year[2020] == single
