"""Subscription analyses: edge cases and SQL cross-checks."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import subscriptions as S
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import assert_matches_sql, sorted_rows

D = dt.date


def subs(spark, rows):
    return spark.createDataFrame(rows, schema_of("subscriptions"))


def test_trial_only_customer_shows_null_conversion(spark):
    df = subs(spark, [(1, 0, D(2020, 1, 1)), (2, 0, D(2020, 1, 1)), (2, 1, D(2020, 1, 8))])
    assert sorted_rows(S.trial_conversion(df)) == [(None, 0, 50.0), (1, 1, 50.0)]


def test_change_on_snapshot_date_counts_nowhere(spark):
    df = subs(spark, [(1, 0, D(2020, 12, 24)), (1, 1, D(2020, 12, 31)), (2, 2, D(2020, 6, 1))])
    assert sorted_rows(S.plan_snapshot(df)) == [(2, 1, 50.0)]
    assert sorted_rows(S.plan_snapshot(df, inclusive=True)) == [(1, 1, 50.0), (2, 1, 50.0)]


def test_histogram_bucket_edges(spark):
    rows = []
    for cust, gap in [(1, 29), (2, 30), (3, 900), (4, -5)]:
        rows += [(cust, 0, D(2020, 1, 1)), (cust, 3, D(2020, 1, 1) + dt.timedelta(days=gap))]
    got = [tuple(r) for r in S.days_to_annual_histogram(subs(spark, rows)).collect()]
    assert got == [("-30 - 0 days", 1), ("0 - 30 days", 1), ("30 - 60 days", 1), ("360 - 390 days", 1)]
    assert S.days_to_annual(subs(spark, rows)).first()[0] == pytest.approx((29 + 30 + 900 - 5) / 4)


def test_upgrades_not_downgrades(spark):
    df = subs(spark, [(1, 1, D(2020, 1, 1)), (1, 2, D(2020, 2, 1)),
                      (2, 2, D(2020, 1, 1)), (2, 1, D(2020, 2, 1))])
    assert sorted_rows(S.plan_moves(df)) == [(1, 1, D(2020, 1, 1), 2, D(2020, 2, 1))]
    assert S.downgrades_in_year(df).first()[0] == 1


def test_next_plan_crosses_month_buckets_and_breaks_ties(spark):
    df = subs(spark, [(1, 0, D(2020, 1, 30)), (1, None, D(2020, 2, 6)), (1, 2, D(2020, 2, 6)),
                      (1, 4, D(2020, 5, 1)), (2, 0, D(2020, 3, 3))])
    got = sorted_rows(S.with_next_plan(df).select("customer_id", "start_date", "plan_id", "next_plan"))
    assert got == [(1, D(2020, 1, 30), 0, 2), (1, D(2020, 2, 6), None, 4), (1, D(2020, 2, 6), 2, None),
                   (1, D(2020, 5, 1), 4, None), (2, D(2020, 3, 3), 0, None)]


def test_churn_and_trial_churn(spark):
    df = subs(spark, [(1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)), (2, 0, D(2020, 1, 1)),
                      (2, 1, D(2020, 1, 8)), (3, 0, D(2020, 1, 1))])
    assert sorted_rows(S.churn_rate(df)) == [(1, 100 / 3)]
    assert sorted_rows(S.churn_rate(df, digits=1)) == [(1, 33.3)]
    assert sorted_rows(S.trial_churn(df, digits=0)) == [(1, 33.0)]


def test_month_end_mix_matches_snapshots(spark):
    df = subs(spark, [(1, 0, D(2020, 1, 10)), (1, 1, D(2020, 1, 17)), (1, 4, D(2020, 3, 31)),
                      (2, 0, D(2020, 2, 29)), (2, 2, D(2020, 3, 7))])
    mix = sorted_rows(S.month_end_plan_mix(df).select("month_end", "plan_id", "customers"))
    for end in [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31)]:
        snap = sorted_rows(S.plan_snapshot(df, as_of=end).select("plan_id", "customers"))
        assert [(p, c) for e, p, c in mix if e == end] == snap


CASES = [
    ("customer_count", S.run_customer_count, S.CUSTOMER_COUNT_SQL),
    ("monthly_starts", S.run_monthly_starts, S.MONTHLY_STARTS_SQL),
    ("starts_after", S.run_starts_after, S.STARTS_AFTER_SQL),
    ("churn_rate", S.run_churn_rate, S.CHURN_RATE_SQL),
    ("churn_rate_rounded", S.run_churn_rate_rounded, S.CHURN_RATE_ROUNDED_SQL),
    ("next_plan_table", S.run_next_plan_table, S.NEXT_PLAN_SQL),
    ("trial_churn", S.run_trial_churn, S.TRIAL_CHURN_SQL),
    ("trial_churn_rounded", S.run_trial_churn_rounded, S.TRIAL_CHURN_ROUNDED_SQL),
    ("trial_conversion", S.run_trial_conversion, S.TRIAL_CONVERSION_SQL),
    ("plan_snapshot", S.run_plan_snapshot, S.PLAN_SNAPSHOT_SQL),
    ("plan_snapshot_inclusive", S.run_plan_snapshot_inclusive, S.PLAN_SNAPSHOT_INCLUSIVE_SQL),
    ("month_end_plan_mix", S.run_month_end_plan_mix, S.MONTH_END_PLAN_MIX_SQL),
    ("events_through", S.run_events_through, S.EVENTS_THROUGH_SQL),
    ("annual_upgrades", S.run_annual_upgrades, S.ANNUAL_UPGRADES_SQL),
    ("annual_customers_in_year", S.run_annual_customers_in_year, S.ANNUAL_CUSTOMERS_IN_YEAR_SQL),
    ("days_to_annual", S.run_days_to_annual, S.DAYS_TO_ANNUAL_SQL),
    ("days_to_annual_histogram", S.run_days_to_annual_histogram, S.DAYS_TO_ANNUAL_HISTOGRAM_SQL),
    ("plan_moves", S.run_plan_moves, S.PLAN_MOVES_SQL),
    ("downgrades_in_year", S.run_downgrades_in_year, S.DOWNGRADES_IN_YEAR_SQL),
    ("plan_durations", S.run_plan_durations, S.PLAN_DURATIONS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    tables = request.getfixturevalue(folder)
    assert assert_matches_sql(run(spark, tables), sql, tables) > 0


def test_plan_durations(spark):
    df = subs(spark, [(1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (1, 4, D(2020, 3, 8)),
                      (2, 0, D(2020, 2, 1)), (2, 3, D(2020, 2, 8))])
    assert sorted_rows(S.plan_durations(df)) == [(0, "trial", 2, 2, 7.0), (1, "basic monthly", 1, 1, 60.0),
                                                 (3, "pro annual", 1, 0, None), (4, "churn", 1, 0, None)]


def test_histogram_and_mean_match_brute_force_pairs(spark):
    import random
    rng = random.Random(9)
    rows = []
    for cust in range(1, 30):
        for _ in range(rng.randint(0, 25 if cust == 1 else 3)):
            plan = rng.choice([0, 3, 1])
            rows.append((cust, plan, D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 500))))
    df = subs(spark, rows)
    gaps = [(a[2] - t[2]).days for t in rows if t[1] == 0 for a in rows if a[1] == 3 and a[0] == t[0]]
    buckets = {}
    for g in gaps:
        b = 0 if g < 0 else 13 if g >= 360 else g // 30 + 1
        buckets[f"{(b - 1) * 30} - {b * 30} days"] = buckets.get(f"{(b - 1) * 30} - {b * 30} days", 0) + 1
    assert dict(tuple(r) for r in S.days_to_annual_histogram(df).collect()) == buckets
    assert S.days_to_annual(df).first()[0] == pytest.approx(sum(gaps) / len(gaps))
