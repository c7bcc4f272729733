"""Loyalty analyses: a hand-worked example, edge cases, and SQL cross-checks."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import loyalty as L
from cartwheel.sources import load
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import assert_matches_sql

D = dt.date


@pytest.fixture(scope="module")
def example(spark):
    """The classic three-customer restaurant example (all dates in 2021)."""
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)],
                                 schema_of("menu"))
    members = spark.createDataFrame([("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))],
                                    schema_of("members"))
    rows = [("A", "01-01", 1), ("A", "01-01", 2), ("A", "01-07", 2), ("A", "01-10", 3),
            ("A", "01-11", 3), ("A", "01-11", 3), ("B", "01-01", 2), ("B", "01-02", 2),
            ("B", "01-04", 1), ("B", "01-11", 1), ("B", "01-16", 3), ("B", "02-01", 3),
            ("C", "01-01", 3), ("C", "01-01", 3), ("C", "01-07", 3)]
    sales = spark.createDataFrame(
        [(c, D(2021, int(d[:2]), int(d[3:])), p) for c, d, p in rows], schema_of("meal_sales"))
    return sales, members, menu


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def test_example_spend_days_and_firsts(example):
    sales, members, menu = example
    assert rows(L.total_spend(sales, menu)) == [("A", 76), ("B", 74), ("C", 36)]
    assert rows(L.visit_days(sales)) == [("A", 4), ("B", 6), ("C", 2)]
    assert rows(L.first_items(sales, menu)) == [("A", "curry"), ("A", "sushi"), ("B", "curry"),
                                                ("C", "ramen")]
    assert rows(L.top_items(sales, menu)) == [(3, "ramen", 8)]


def test_example_preferences(example):
    sales, members, menu = example
    assert rows(L.item_preference(sales, menu)) == [
        ("A", "sushi", 1), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)]
    assert rows(L.item_preference(sales, menu, most=True)) == [
        ("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)]


def test_example_joining(example):
    sales, members, menu = example
    assert rows(L.first_after_joining(sales, members, menu)) == [("A", "curry"), ("B", "sushi")]
    assert rows(L.last_before_joining(sales, members, menu)) == [("A", "curry"), ("A", "sushi"),
                                                                 ("B", "sushi")]
    assert rows(L.spend_before_joining(sales, members, menu)) == [("A", 2, 25), ("B", 2, 40)]


def test_example_points_and_ledger(example):
    sales, members, menu = example
    assert rows(L.points(sales, menu)) == [("A", 860), ("B", 940), ("C", 360)]
    assert rows(L.promo_points(sales, members, menu)) == [("A", 1370), ("B", 820)]
    ledger = L.membership_ledger(sales, members, menu)
    flags = [r.membership for r in ledger.collect()]
    assert len(flags) == 15 and flags.count("Y") == 7


def test_example_member_ranking(example):
    sales, members, menu = example
    got = sorted_rows_by_key(L.member_ranking(sales, members, menu))
    ranks = [(r[0], r[1].day, r[1].month, r[5]) for r in got if r[0] in ("A", "B")]
    assert ranks == [("A", 1, 1, None), ("A", 1, 1, None), ("A", 7, 1, 1), ("A", 10, 1, 2),
                     ("A", 11, 1, 3), ("A", 11, 1, 3), ("B", 1, 1, None), ("B", 2, 1, None),
                     ("B", 4, 1, None), ("B", 11, 1, 1), ("B", 16, 1, 2), ("B", 1, 2, 3)]


def sorted_rows_by_key(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1], r[2] or ""))


def test_unsold_item_collects_in_null_customer(spark, example):
    sales, _, menu = example
    menu2 = menu.unionByName(spark.createDataFrame([(4, "tea", 7)], schema_of("menu")))
    assert (None, 70) in rows(L.points(sales, menu2))


def test_repeated_item_on_join_day_gives_two_rows(spark, example):
    _, members, menu = example
    sales = spark.createDataFrame([("A", D(2021, 1, 7), 2), ("A", D(2021, 1, 7), 2)],
                                  schema_of("meal_sales"))
    assert rows(L.first_after_joining(sales, members, menu)) == [("A", "curry"), ("A", "curry")]
    # a repeated members row doubles the pairs again
    twice = members.unionByName(members)
    assert len(L.first_after_joining(sales, twice, menu).collect()) == 4


def test_promo_week_then_normal_rate_then_month_end(spark):
    menu = spark.createDataFrame([(2, "curry", 10)], schema_of("menu"))
    members = spark.createDataFrame([("A", D(2021, 1, 7))], schema_of("members"))
    sales = spark.createDataFrame([("A", D(2021, 1, 13), 2), ("A", D(2021, 1, 14), 2),
                                   ("A", D(2021, 1, 31), 2)], schema_of("meal_sales"))
    assert rows(L.promo_points(sales, members, menu)) == [("A", 300)]


def test_null_date_ranks_first_for_first_items(spark):
    menu = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], schema_of("menu"))
    sales = spark.createDataFrame([("X", None, 1), ("X", D(2021, 1, 1), 2)], schema_of("meal_sales"))
    assert rows(L.first_items(sales, menu)) == [("X", "a")]


CASES = [
    ("total_spend", L.run_total_spend, L.TOTAL_SPEND_SQL),
    ("visit_days", L.run_visit_days, L.VISIT_DAYS_SQL),
    ("first_items", L.run_first_items, L.FIRST_ITEMS_SQL),
    ("top_items", L.run_top_items, L.TOP_ITEMS_SQL),
    ("least_bought", L.run_least_bought, L.LEAST_BOUGHT_SQL),
    ("most_bought", L.run_most_bought, L.MOST_BOUGHT_SQL),
    ("first_after", L.run_first_after_joining, L.FIRST_AFTER_JOINING_SQL),
    ("last_before", L.run_last_before_joining, L.LAST_BEFORE_JOINING_SQL),
    ("spend_before", L.run_spend_before_joining, L.SPEND_BEFORE_JOINING_SQL),
    ("points", L.run_points, L.POINTS_SQL),
    ("promo_points", L.run_promo_points, L.PROMO_POINTS_SQL),
    ("ledger", L.run_membership_ledger_load, L.MEMBERSHIP_LEDGER_SQL),
    ("member_ranking", L.run_member_ranking, L.MEMBER_RANKING_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    tables = request.getfixturevalue(folder)
    assert assert_matches_sql(run(spark, tables), sql, tables) > 0


def test_ledger_rerun_replaces(spark, small):
    first = L.run_membership_ledger_load(spark, small).count()
    second = L.run_membership_ledger_load(spark, small).count()
    assert first == second == load(spark, small, "meal_sales").join(
        load(spark, small, "members"), "customer_id", "left").count()


def scored(sales, menu) -> list[tuple]:
    prices, customers = {p: price or 0 for p, _, price in menu}, {}
    for customer, day, product in sales:
        days, spend = customers.setdefault(customer, [set(), 0])
        days.add(day)
        customers[customer][1] = spend + prices.get(product, 0)
    rows = [(c, max(d - {None}, default=None), len(d - {None}), spend) for c, (d, spend) in customers.items()]

    def score(i, row):
        smaller = sum((r[i] or D.min) < (row[i] or D.min) if i == 1 else r[i] < row[i] for r in rows)
        return 1 + 5 * smaller // len(rows)

    return sorted((*row, *(score(i, row) for i in (1, 2, 3))) for row in rows)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_scores_of_the_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sales, menu = ([tuple(r) for r in load(spark, tables, name).collect()] for name in ("meal_sales", "menu"))
    found = sorted(tuple(r) for r in L.run_customer_scores(spark, tables).collect())
    assert found == scored(sales, menu)
    assert {r[-1] for r in found} == {1, 2, 3, 4, 5}


def test_scores_of_ties_and_missing_dates(spark, example):
    _, _, menu = example
    sales = [("a", None, 9), ("b", D(2021, 1, 1), 1), ("c", D(2021, 1, 1), 1), ("d", D(2021, 1, 2), 2), ("D", D(2021, 1, 2), 2)]
    found = sorted(tuple(r) for r in L.customer_scores(spark.createDataFrame(sales, schema_of("meal_sales")), menu).collect())
    assert found == [("D", D(2021, 1, 2), 1, 15, 4, 2, 4), ("a", None, 0, 0, 1, 1, 1), ("b", D(2021, 1, 1), 1, 10, 2, 2, 2),
                     ("c", D(2021, 1, 1), 1, 10, 2, 2, 2), ("d", D(2021, 1, 2), 1, 15, 4, 2, 4)]
    assert L.customer_scores(spark.createDataFrame([], schema_of("meal_sales")), menu).count() == 0
