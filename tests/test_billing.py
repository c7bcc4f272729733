"""Payments, recurring revenue and retention against day-by-day simulations."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from cartwheel.plans import billing
from cartwheel.sources import load
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import sorted_rows

D = dt.date


def rows_of(spark, tables, name):
    return [tuple(r) for r in load(spark, tables, name).collect()]


def plus_months(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return D(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def rounded(x: Fraction, places: str = "1") -> Decimal:
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal(places), ROUND_HALF_UP)


def histories(subs) -> dict:
    """Per customer, the plan that counts on each day with rows, in order."""
    days = defaultdict(dict)
    for customer, plan, day in subs:
        known = days[customer].get(day, -1)
        days[customer][day] = None if plan is None or known is None else max(plan, known)
    return {c: sorted(d.items(), key=lambda x: x[0]) for c, d in days.items()}


def schedule(start, months, until):
    turn = 0
    while (due := plus_months(start, turn * months)) < until:
        yield due
        turn += 1


def all_payments(subs, plans, year) -> list[tuple]:
    price = {p: cents for p, _, cents in plans if cents is not None and cents > 0}
    every, out = {1: 1, 2: 1, 3: 12}, []
    for customer, states in histories(subs).items():
        for i, (start, plan) in enumerate(states):
            if plan not in every or plan not in price:
                continue
            until = states[i + 1][0] if i + 1 < len(states) else D(year + 1, 1, 1)
            old_start, old = states[i - 1] if i else (None, None)
            refund = 0
            if old in every and old in price and price[old] < price[plan]:
                last = list(schedule(old_start, every[old], start))
                following = plus_months(old_start, len(last) * every[old])
                refund = int(rounded(Fraction(price[old] * (following - start).days, (following - last[-1]).days)))
            out += [(customer, due, plan, price[plan] - (refund if due == start else 0))
                    for due in schedule(start, every[plan], until) if due.year == year]
    return sorted(out)


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def frames(spark, subs, plans=((0, "trial", 0), (1, "basic", 990), (2, "pro", 1990), (3, "annual", 19900), (4, "churn", None))):
    return (spark.createDataFrame(subs, schema_of("subscriptions")), spark.createDataFrame(list(plans), schema_of("plans")))


def test_payments_of_the_tables(spark, tables):
    found = sorted_rows(billing.run_payments(spark, tables))
    assert found == all_payments(rows_of(spark, tables, "subscriptions"), rows_of(spark, tables, "plans"), 2020) and found


def test_payments_at_month_ends_and_upgrades(spark):
    subs = [(1, 1, D(2020, 10, 31)), (1, 3, D(2020, 12, 15)), (1, 3, D(2020, 12, 15)), (1, 4, D(2022, 3, 1)),
            (2, 3, D(2019, 2, 28)), (2, 2, D(2020, 2, 28)), (2, 1, D(2020, 4, 1)), (2, None, D(2020, 4, 1)), (3, 0, D(2020, 1, 1))]
    found = sorted_rows(billing.payments(*frames(spark, subs), 2020))
    # Basic is paid for from 30 November to 31 December; 16 of its 31 days are left: 19900 - 511.
    assert found == [(1, D(2020, 10, 31), 1, 990), (1, D(2020, 11, 30), 1, 990), (1, D(2020, 12, 15), 3, 19389),
                     (2, D(2020, 2, 28), 2, 1990), (2, D(2020, 3, 28), 2, 1990)]
    assert sorted_rows(billing.payments(*frames(spark, subs), 2021)) == [(1, D(2021, 12, 15), 3, 19900)]


def test_revenue_of_the_tables(spark, tables):
    subs, plans = rows_of(spark, tables, "subscriptions"), rows_of(spark, tables, "plans")
    yearly = {p: max(0, cents or 0) * {1: 12, 2: 12, 3: 1}.get(p, 0) for p, _, cents in plans}
    states, days = histories(subs), [s[2] for s in subs]
    month, opening, expected = min(days).replace(day=1), {}, []
    while month <= max(days):
        end = plus_months(month, 1) - dt.timedelta(days=1)
        now = {c: yearly.get(([(None, None)] + [s for s in h if s[0] <= end])[-1][1], 0) for c, h in states.items()}
        moves = [(opening.get(c, 0), v) for c, v in now.items()]
        expected.append((end, sum(a for a, _ in moves), sum(b for a, b in moves if a == 0), sum(b - a for a, b in moves if b > a > 0),
                         sum(a - b for a, b in moves if a > b > 0), sum(a for a, b in moves if b == 0), sum(now.values()),
                         sum(v > 0 for v in now.values())))
        month, opening = plus_months(month, 1), now
    assert sorted_rows(billing.run_recurring_revenue(spark, tables)) == expected


def test_revenue_repeats_over_quiet_months(spark):
    subs = [(1, 1, D(2020, 1, 5)), (1, 3, D(2020, 4, 1)), (2, 2, D(2020, 1, 31)), (2, 2, D(2020, 1, 31)), (2, 4, D(2020, 4, 30))]
    found = [tuple(r)[1:] for r in billing.recurring_revenue(*frames(spark, subs)).orderBy("month_end").collect()]
    assert found == [(0, 35760, 0, 0, 0, 35760, 2), (35760, 0, 0, 0, 0, 35760, 2), (35760, 0, 0, 0, 0, 35760, 2),
                     (35760, 0, 8020, 0, 23880, 19900, 1)]


def retention(subs) -> list[tuple]:
    latest, states, trials = max(s[2] for s in subs), histories(subs), {}
    for customer, plan, day in subs:
        if plan == 0:
            trials[customer] = min(day, trials.get(customer, day))
    out = []
    for month in sorted({d.replace(day=1) for d in trials.values()}):
        cohort = [c for c, d in trials.items() if d.replace(day=1) == month]
        after = 1
        while plus_months(plus_months(month, 1) - dt.timedelta(days=1), after) <= latest:
            kept = sum([s for s in states[c] if s[0] <= plus_months(trials[c], after)][-1][1] != 4 for c in cohort)
            out.append((month, after, len(cohort), kept, float(rounded(Fraction(100 * kept, len(cohort)), "0.1"))))
            after += 1
    return out


def test_retention_of_the_tables(spark, tables):
    found = sorted_rows(billing.run_trial_retention(spark, tables))
    assert found == retention(rows_of(spark, tables, "subscriptions")) and found


def test_retention_of_returning_and_early_churners(spark):
    subs = [(1, 0, D(2020, 1, 31)), (1, 4, D(2020, 2, 29)), (1, 1, D(2020, 3, 31)), (2, 4, D(2019, 12, 1)), (2, 0, D(2020, 1, 2)),
            (3, 0, D(2020, 1, 9)), (3, 4, D(2020, 1, 9)), (3, 4, D(2020, 1, 9)), (4, 1, D(2020, 1, 1)), (4, None, D(2020, 5, 31)),
            (5, 0, D(2020, 5, 30))]
    table = frames(spark, subs)[0]
    found = sorted_rows(billing.trial_retention(table))
    assert found == retention(subs)
    assert found[:2] == [(D(2020, 1, 1), 1, 3, 1, 33.3), (D(2020, 1, 1), 2, 3, 2, 66.7)]


def test_churn_risk_ranks_and_counts_those_who_churn(spark, data_root):
    tables, as_of = f"{data_root}/sf0.1", D(2020, 12, 31)
    scores = {c: p for c, _, p in rows_of_df(billing.run_churn_risk(spark, tables))}
    churned = {c for c, plan, day in rows_of(spark, tables, "subscriptions") if plan == 4 and 0 < (day - as_of).days <= 90}
    gone, stayed = [p for c, p in scores.items() if c in churned], [p for c, p in scores.items() if c not in churned]
    assert abs(sum(scores.values()) - len(gone)) < 0.015 * len(scores)
    assert sum((g > s) + (g == s) / 2 for g in gone for s in stayed) > 0.6 * len(gone) * len(stayed)


def test_churn_risk_of_odd_customers_and_later_rows(spark, odd):
    subs = load(spark, odd, "subscriptions")
    current = {}
    for customer, days in histories([r for r in rows_of(spark, odd, "subscriptions") if r[2] <= D(2020, 12, 31)]).items():
        if days[-1][1] in (0, 1, 2, 3):
            current[customer] = days[-1][1]
    found = rows_of_df(billing.churn_risk(subs))
    assert {c: plan for c, plan, _ in found} == current and len(found) == len(current)
    assert all(0 <= p <= 1 for _, _, p in found)
    # neither later nor repeated rows change a score
    early = subs.where("start_date <= '2020-12-31'")
    assert sorted(rows_of_df(billing.churn_risk(early.unionAll(early)))) == sorted(found)
    alone = spark.createDataFrame([(1, 0, D(2020, 12, 31)), (2, 4, D(2020, 5, 1)), (3, None, D(2020, 5, 1))], subs.schema)
    assert rows_of_df(billing.churn_risk(alone)) == [(1, 0, 0.5)]


def rows_of_df(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
