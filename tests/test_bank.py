"""Bank analyses: edge cases and SQL cross-checks."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import bank as B
from cartwheel.sources import load
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import assert_matches_sql, duckdb_rows, sorted_rows

D = dt.date


def nodes(spark, rows):
    return spark.createDataFrame(rows, schema_of("customer_nodes"))


def txns(spark, rows):
    return spark.createDataFrame(rows, schema_of("customer_transactions"))


def test_closed_allocations_keep_null_end(spark):
    df = nodes(spark, [(1, 1, 1, D(2021, 1, 1), D(2022, 1, 1)), (2, 1, 1, D(2021, 1, 1), D(9999, 12, 31)),
                       (3, 1, 1, D(2021, 1, 1), None)])
    assert sorted(r.customer_id for r in B.closed_allocations(df).collect()) == [1, 3]


def test_percentiles_interpolate(spark):
    df = nodes(spark, [(i, 1, 1, D(2021, 1, 1), D(2021, 1, 1 + i)) for i in (1, 2, 3, 4)]
               + [(9, 1, 1, D(2021, 1, 1), None)])
    assert sorted_rows(B.reallocation_percentiles(df)) == [pytest.approx((2.5, 3.4, 3.85))]


def test_active_needs_exactly_one(spark):
    rows = [(1, D(2020, 1, d), t, 10) for d, t in [(1, "deposit"), (2, "deposit"),
                                                   (3, "purchase"), (4, "purchase")]]
    rows += [(2, D(2020, 1, d), t, 10) for d, t in [(1, "deposit"), (2, "deposit"), (3, "withdrawal")]]
    assert sorted_rows(B.active_customers(txns(spark, rows))) == [(1, 1)]


def test_closing_balance_skips_idle_months(spark):
    df = txns(spark, [(1, D(2020, 1, 5), "deposit", 100), (1, D(2020, 3, 5), "purchase", 30)])
    assert sorted_rows(B.closing_balance(df)) == [(1, 1, 100, 100), (1, 3, -30, 70)]
    filled = sorted_rows(B.closing_balance_filled(df))
    assert filled == [(1, D(2020, 1, 1), 100, 100), (1, D(2020, 2, 1), 0, 100), (1, D(2020, 3, 1), -30, 70)]
    assert sorted_rows(B.balance_range(df)) == [(1, 70, 90.0, 100)]


def test_growth_is_strict_and_needs_positive_start(spark):
    rows = []
    for cust, (a, b) in enumerate([(100, 5), (100, 6), (-10, 60)], start=1):
        rows += [(cust, D(2020, 1, 1), "deposit", a), (cust, D(2020, 2, 1), "deposit", b)]
    df = txns(spark, rows)
    assert B.balance_growth(df).first()[0] == 1
    assert B.balance_growth_pct(df).first()[0] == 33.33


def test_approx_percentiles_rank_within_one_percent(spark, odd):
    n, r = B.run_node_days_by_region_approx(spark, odd), B.run_reallocation_percentiles_by_region(spark, odd)
    _, days = duckdb_rows("""
        SELECT rg.region_name, CAST(n.end_date - n.start_date AS DOUBLE) FROM customer_nodes n
        JOIN regions rg ON n.region_id = rg.region_id
        WHERE (n.end_date IS NULL OR n.end_date <= DATE '2022-01-01') AND n.end_date IS NOT NULL""", odd)
    by_region = {}
    for name, d in days:
        by_region.setdefault(name, []).append(d)
    got = {row.region_name: row for row in n.collect()}
    assert set(got) == {row.region_name for row in r.collect()}
    for name, values in by_region.items():
        for col, p in B.PERCENTILES.items():
            v = getattr(got[name], col)
            below = sum(x <= v for x in values) / len(values)
            above = sum(x >= v for x in values) / len(values)
            assert below >= p - 0.01 and above >= 1 - p - 0.01


CASES = [
    ("node_count", B.run_node_count, B.NODE_COUNT_SQL),
    ("nodes_per_region", B.run_nodes_per_region, B.NODES_PER_REGION_SQL),
    ("customers_per_region", B.run_customers_per_region, B.CUSTOMERS_PER_REGION_SQL),
    ("closed_allocations", B.run_closed_allocations, B.CLOSED_ALLOCATIONS_SQL),
    ("avg_reallocation_days", B.run_avg_reallocation_days, B.AVG_REALLOCATION_DAYS_SQL),
    ("percentiles", B.run_reallocation_percentiles, B.REALLOCATION_PERCENTILES_SQL),
    ("percentiles_by_region", B.run_reallocation_percentiles_by_region,
     B.REALLOCATION_PERCENTILES_BY_REGION_SQL),
    ("nodes_as_of", B.run_nodes_as_of, B.NODES_AS_OF_SQL),
    ("txn_summary", B.run_txn_summary, B.TXN_SUMMARY_SQL),
    ("deposit_totals", B.run_deposit_totals, B.DEPOSIT_TOTALS_SQL),
    ("deposit_per_customer", B.run_deposit_per_customer, B.DEPOSIT_PER_CUSTOMER_SQL),
    ("active_customers", B.run_active_customers, B.ACTIVE_CUSTOMERS_SQL),
    ("active_customers_calendar", B.run_active_customers_calendar, B.ACTIVE_CUSTOMERS_CALENDAR_SQL),
    ("closing_balance", B.run_closing_balance, B.CLOSING_BALANCE_SQL),
    ("closing_balance_filled", B.run_closing_balance_filled, B.CLOSING_BALANCE_FILLED_SQL),
    ("balance_range", B.run_balance_range, B.BALANCE_RANGE_SQL),
    ("balance_growth", B.run_balance_growth, B.BALANCE_GROWTH_SQL),
    ("balance_growth_pct", B.run_balance_growth_pct, B.BALANCE_GROWTH_PCT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    tables = request.getfixturevalue(folder)
    assert assert_matches_sql(run(spark, tables), sql, tables) > 0


def test_closed_allocations_leave_source_unchanged(spark, small):
    before = load(spark, small, "customer_nodes").count()
    B.run_closed_allocations(spark, small)
    assert load(spark, small, "customer_nodes").count() == before


def test_merged_stays_join_consecutive_same_node(spark):
    df = nodes(spark, [(1, 1, 2, D(2020, 1, 1), D(2020, 1, 10)), (1, 1, 2, D(2020, 1, 11), D(2020, 3, 5)),
                       (1, 1, 3, D(2020, 3, 6), D(2020, 3, 9)), (1, 1, 2, D(2020, 3, 10), D(9999, 12, 31)),
                       (2, 4, 1, D(2020, 5, 1), None), (2, 4, 1, D(2020, 5, 1), None)])
    assert sorted_rows(B.merged_stays(df)) == [
        (1, 1, 2, D(2020, 1, 1), D(2020, 3, 5), 2, 64), (1, 1, 2, D(2020, 3, 10), D(9999, 12, 31), 1, None),
        (1, 1, 3, D(2020, 3, 6), D(2020, 3, 9), 1, 3), (2, 4, 1, D(2020, 5, 1), None, 2, None)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_merged_stays_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert assert_matches_sql(B.run_merged_stays(spark, tables), B.MERGED_STAYS_SQL, tables) > 0


def test_daily_balance_and_allocation(spark):
    df = txns(spark, [(1, D(2020, 1, 5), "deposit", 100), (1, D(2020, 1, 9), "purchase", 150),
                      (1, D(2020, 1, 9), "deposit", 20), (1, D(2020, 3, 2), "deposit", 300),
                      (2, D(2020, 2, 1), "deposit", 10), (2, D(2020, 2, 1), "withdrawal", None)])
    assert sorted_rows(B.daily_balance(df)) == [
        (1, D(2020, 1, 5), 100, 100), (1, D(2020, 1, 9), -130, -30), (1, D(2020, 3, 2), 300, 270),
        (2, D(2020, 2, 1), 10, 10)]
    # Jan: c1 opens with nothing and peaks at 100; Feb: c1 carries -30, c2 peaks at 10;
    # Mar: c1 opens at -30 and peaks at 270, c2 opens at 10
    assert sorted_rows(B.data_allocation(df)) == [
        (D(2020, 1, 1), 0, 100), (D(2020, 2, 1), 0, 10), (D(2020, 3, 1), 10, 280)]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("run,sql", [(B.run_daily_balance, B.DAILY_BALANCE_SQL),
                                     (B.run_data_allocation, B.DATA_ALLOCATION_SQL)],
                         ids=["daily_balance", "data_allocation"])
def test_balance_extensions_match_sql(spark, request, folder, run, sql):
    tables = request.getfixturevalue(folder)
    assert assert_matches_sql(run(spark, tables), sql, tables) > 0


def test_last_balance_equals_signed_total(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    txns_df = load(spark, odd, "customer_transactions")
    totals = {r.customer_id: r.total for r in txns_df.groupBy("customer_id")
              .agg(F.sum(B.signed_amount()).alias("total")).collect()}
    last = (B.closing_balance(txns_df)
            .withColumn("_rn", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("txn_month"))))
            .where("_rn = 1").collect())
    assert len(last) == len(totals)
    assert all(r.balance == totals[r.customer_id] for r in last)
    filled_last = (B.closing_balance_filled(txns_df)
                   .withColumn("_rn", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("txn_month"))))
                   .where("_rn = 1").collect())
    assert all(r.balance == (totals[r.customer_id] or 0) for r in filled_last)


def overdrafts(rows) -> list[tuple]:
    """Walk over every single day of every customer."""
    moves = {}
    for customer, day, kind, amount in rows:
        days = moves.setdefault(customer, {})
        days[day] = days.get(day, 0) + (amount or 0) * (1 if kind == "deposit" else -1)
    out = []
    for customer, days in moves.items():
        balance, start, low, day = 0, None, 0, min(days)
        while day <= max(days):
            balance += days.get(day, 0)
            if balance < 0:
                start, low = start or day, min(low, balance)
            elif start:
                out.append((customer, start, day - dt.timedelta(days=1), low))
                start, low = None, 0
            day += dt.timedelta(days=1)
        if start:
            out.append((customer, start, None, low))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_overdrafts_of_the_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in load(spark, tables, "customer_transactions").collect()]
    assert sorted_rows(B.run_overdraft_periods(spark, tables)) == overdrafts(rows) != []


def test_overdrafts_close_reopen_and_stay_open(spark):
    rows = [(1, D(2020, 1, 1), "purchase", 50), (1, D(2020, 1, 1), "purchase", 50), (1, D(2020, 1, 5), "withdrawal", 1),
            (1, D(2020, 1, 9), "deposit", 101), (1, D(2020, 1, 10), None, 3), (1, D(2020, 1, 10), "deposit", None),
            (2, D(2020, 1, 1), "purchase", 5), (2, D(2020, 1, 1), "deposit", 5), (3, D(2020, 12, 31), "purchase", 1),
            (3, D(2021, 1, 1), "deposit", 1)]
    assert sorted_rows(B.overdraft_periods(txns(spark, rows))) == [
        (1, D(2020, 1, 1), D(2020, 1, 8), -101), (1, D(2020, 1, 10), None, -3), (3, D(2020, 12, 31), D(2020, 12, 31), -1)]
