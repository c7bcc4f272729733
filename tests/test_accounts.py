"""Interest, unusual transactions and node load: the tables against SQL, and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import accounts
from cartwheel.sources import load
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import assert_matches_sql, sorted_rows

D = dt.date


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("run, sql", [
    (accounts.run_monthly_interest, accounts.MONTHLY_INTEREST_SQL),
    (accounts.run_unusual_transactions, accounts.UNUSUAL_TRANSACTIONS_SQL),
    (accounts.run_node_peak_load, accounts.NODE_PEAK_LOAD_SQL)], ids=["interest", "unusual", "load"])
def test_tables_match_sql(spark, request, tables, run, sql):
    folder = request.getfixturevalue(tables)
    before = load(spark, folder, "customer_transactions").count()
    assert assert_matches_sql(run(spark, folder), sql, folder) > 0
    assert load(spark, folder, "customer_transactions").count() == before


def ledger(spark, rows):
    return spark.createDataFrame(rows, schema_of("customer_transactions"))


def test_interest_of_idle_overdrawn_and_leap_months(spark):
    rows = [(1, D(2020, 1, 31), "deposit", 36500), (1, D(2020, 4, 2), None, 40000),
            (2, D(2020, 3, 30), "deposit", 73), (2, D(2020, 3, 30), "deposit", 73), (2, D(2020, 4, 1), "deposit", None)]
    assert sorted_rows(accounts.monthly_interest(ledger(spark, rows))) == [
        (1, D(2020, 1, 1), 600), (1, D(2020, 2, 1), 29 * 600), (1, D(2020, 3, 1), 31 * 600), (1, D(2020, 4, 1), 600),
        (2, D(2020, 3, 1), 5), (2, D(2020, 4, 1), 72)]


def test_unusual_amounts_of_few_and_repeated_rows(spark):
    day = D(2020, 5, 1)
    rows = ([(1, day, "deposit", 10)] * 3 + [(1, day, None, 201)] * 2 + [(1, day, "purchase", 0), (1, day, "purchase", None)]
            + [(2, day, "deposit", 1), (2, day, "deposit", 10**11)]
            + [(3, day, "deposit", 10)] * 2 + [(3, day, "deposit", 200)])
    assert sorted_rows(accounts.unusual_transactions(ledger(spark, rows))) == [(1, day, None, 201, 10.0)] * 2
    assert accounts.unusual_transactions(ledger(spark, rows[:0])).collect() == []


def test_load_counts_a_customer_once_a_day(spark):
    stays = [(1, 1, 1, D(2020, 1, 1), D(2020, 1, 10)), (1, 1, 1, D(2020, 1, 5), D(2020, 1, 7)),
             (1, 1, 1, D(2020, 1, 9), D(2020, 1, 20)), (2, 1, 1, D(2020, 1, 20), None),
             (3, 1, 1, D(2020, 1, 21), D(9999, 12, 31)), (2, 1, 1, D(2020, 1, 20), None),
             (4, 9, 2, D(2020, 1, 2), D(2020, 1, 1)), (4, 9, 3, D(2020, 1, 2), D(2020, 1, 2))]
    found = accounts.node_peak_load(spark.createDataFrame(stays, schema_of("customer_nodes")),
                                    spark.createDataFrame([(1, "North")], schema_of("regions")))
    assert sorted_rows(found) == [(1, "North", 1, 2, D(2020, 1, 20)), (9, None, 3, 1, D(2020, 1, 2))]
