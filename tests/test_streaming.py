"""Streaming jobs: several deliveries, late and repeated rows, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cartwheel.session import checkpoint_location, output_location
from cartwheel.sources.schemas import schema_of
from cartwheel.streaming import accounts as SA
from cartwheel.streaming import carts
from cartwheel.streaming import clickstream as SC
from cartwheel.streaming import keyed
from cartwheel.streaming import weekly as SW
from cartwheel.streaming.keyed import read_keyed, upsert_by_key
from tests.crosscheck import assert_matches_sql, sorted_rows
from tests.test_plans import plan_text

T, D = dt.datetime, dt.date


def deliver(spark, folder, table, rows):
    """Write one delivery (a new file) into the table's folder."""
    (spark.createDataFrame(rows, schema_of(table)).coalesce(1)
          .write.mode("append").parquet(f"{folder}/{table}.parquet"))


def fresh_folder():
    return tempfile.mkdtemp(prefix="cartwheel-stream-")


def test_ingest_dedups_quarantines_and_keeps_late_rows(spark):
    folder = fresh_folder()
    a = [("v1", "c1", 1, 1, 1, T(2023, 1, 2, 10)), ("v1", "c1", 1, 1, 1, T(2023, 1, 2, 10)),
         ("v1", "c1", 3, 2, 2, T(2023, 1, 2, 11)), (None, "c1", 3, 1, 3, T(2023, 1, 2, 12)),
         ("v2", "c2", 2, 9, 1, T(2023, 1, 3, 9))]
    deliver(spark, folder, "web_events", a)
    first = sorted_rows(SC.run_events_ingest(spark, folder))
    assert len(first) == 2
    b = [("v1", "c1", 1, 1, 1, T(2023, 1, 2, 10)),          # re-delivered
         ("v0", "c9", 5, 1, 1, T(2022, 11, 1, 8)),          # very late
         ("v3", None, 1, 1, 1, T(2023, 1, 4))]              # invalid
    deliver(spark, folder, "web_events", b)
    second = sorted_rows(SC.run_events_ingest(spark, folder))
    assert second == sorted_rows(spark.createDataFrame(a[:3] + b[1:2], schema_of("web_events")).distinct())
    quarantine = spark.read.parquet(output_location(spark, folder, "click_quarantined_events"))
    assert quarantine.count() == 3
    # a restart with nothing new changes nothing
    assert sorted_rows(SC.run_events_ingest(spark, folder)) == second


def test_ingest_batch_replay_is_idempotent(spark):
    folder = fresh_folder()
    clean, quarantine = f"{folder}/clean", f"{folder}/quarantine"
    batch = spark.createDataFrame([("v1", "c1", 1, 1, 1, T(2023, 1, 2)), ("v1", None, 1, 1, 2, T(2023, 1, 2))],
                                  schema_of("web_events"))
    for _ in range(2):
        SC.ingest_batch(batch, 7, clean, quarantine)
    assert SC.read_clean_events(spark, clean).count() == 1
    assert spark.read.parquet(quarantine).count() == 1


def test_new_events_are_shuffled_once(spark):
    row = ("v1", "c1", 1, 1, 1, T(2023, 1, 2, 10), D(2023, 1, 2), 3)
    other = ("v2", *row[1:])
    schema = "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, " \
             "event_time timestamp_ntz, event_date date, visit_bucket int"
    for stored, expected in ((None, [row, other]), (spark.createDataFrame([row], schema), [other])):
        fresh = SC.unseen_events(spark.createDataFrame([row, row, other], schema), stored, slices=3, tasks=5)
        assert plan_text(fresh).split("\n\n")[0].count("Exchange") == 1
        assert sorted_rows(fresh) == expected


def test_balances_across_deliveries_and_replay(spark):
    folder = fresh_folder()
    deliver(spark, folder, "customer_transactions",
            [(1, D(2020, 1, 1), "deposit", 100), (2, D(2020, 1, 1), "purchase", 5)])
    SA.run_balance_upsert(spark, folder)
    deliver(spark, folder, "customer_transactions",
            [(1, D(2020, 1, 5), "withdrawal", 30), (1, D(2019, 12, 1), None, None), (3, D(2020, 2, 1), "deposit", None)])
    got = sorted_rows(SA.run_balance_upsert(spark, folder))
    assert got == [(1, 70, 3, D(2020, 1, 5)), (2, -5, 1, D(2020, 1, 1)), (3, 0, 1, D(2020, 2, 1))]
    assert sorted_rows(SA.run_balance_upsert(spark, folder)) == got


def test_upsert_replaces_only_batch_keys(spark):
    path = f"{fresh_folder()}/keyed"
    schema = "k bigint, v string"
    upsert_by_key(spark.createDataFrame([(i, "a") for i in range(200)], schema), path, ["k"])
    update = spark.createDataFrame([(5, "b"), (500, "c")], schema)
    for _ in range(2):
        upsert_by_key(update, path, ["k"])
    table = dict(tuple(r) for r in read_keyed(spark, path, update.schema).collect())
    assert len(table) == 201 and table[5] == "b" and table[500] == "c" and table[6] == "a"


def test_current_plan_ignores_older_rows(spark):
    folder = fresh_folder()
    deliver(spark, folder, "subscriptions", [(1, 0, D(2020, 1, 1)), (1, 2, D(2020, 3, 1))])
    SA.run_current_plan_merge(spark, folder)
    deliver(spark, folder, "subscriptions", [(1, 1, D(2020, 2, 1)), (2, None, D(2020, 1, 1)),
                                             (2, 4, D(2020, 1, 1))])
    assert sorted_rows(SA.run_current_plan_merge(spark, folder)) == [(1, 2, D(2020, 3, 1)),
                                                                    (2, None, D(2020, 1, 1))]


def test_weekly_merge_replaces_redelivered_weeks_only(spark):
    folder = fresh_folder()
    week = lambda d, sales: (d, "ASIA", "Retail", "C1", "New", 1, sales)
    deliver(spark, folder, "weekly_sales", [week("6/4/20", 10), week("6/4/20", 10), week("13/4/20", 20)])
    SW.run_weekly_sales_merge(spark, folder)
    deliver(spark, folder, "weekly_sales", [week("13/4/20", 25), week("6/4/19", 7)])
    got = sorted_rows(SW.run_weekly_sales_merge(spark, folder).select("week_date", "sales"))
    assert got == [(D(2019, 4, 6), 7), (D(2020, 4, 6), 10), (D(2020, 4, 6), 10), (D(2020, 4, 13), 25)]
    table = output_location(spark, folder, "retail_weekly_sales_merged")
    redelivery = spark.createDataFrame([week("13/4/20", 25)], schema_of("weekly_sales"))
    SW.merge_weekly_batch(redelivery, table)
    assert sorted_rows(SW.read_weekly_table(spark, table).select("week_date", "sales")) == got


def test_hourly_counts_and_visit_stats_take_late_rows(spark):
    folder = fresh_folder()
    deliver(spark, folder, "web_events", [("v1", "c1", 1, 1, 1, T(2023, 1, 1, 10, 5)),
                                          ("v1", "c1", 1, 2, 2, T(2023, 1, 1, 10, 50))])
    SC.run_hourly_event_counts(spark, folder)
    SC.run_visit_stats(spark, folder)
    deliver(spark, folder, "web_events", [("v1", "c1", 1, 1, 3, T(2023, 1, 1, 9, 59)),
                                          ("v1", "c1", 1, 1, 4, T(2023, 1, 1, 10, 10))])
    hourly = sorted_rows(SC.run_hourly_event_counts(spark, folder))
    assert hourly == [(T(2023, 1, 1, 9), T(2023, 1, 1, 10), 1, 1), (T(2023, 1, 1, 10), T(2023, 1, 1, 11), 1, 2),
                      (T(2023, 1, 1, 10), T(2023, 1, 1, 11), 2, 1)]
    stats = sorted_rows(SC.run_visit_stats(spark, folder))
    assert stats == [("v1", T(2023, 1, 1, 9, 59), T(2023, 1, 1, 10, 50), 4, 3, 1, 0)]


STREAM_CASES = [
    ("events_ingest", SC.run_events_ingest, SC.CLEAN_EVENTS_SQL),
    ("hourly_counts", SC.run_hourly_event_counts, SC.HOURLY_EVENT_COUNTS_SQL),
    ("visit_stats", SC.run_visit_stats, SC.VISIT_STATS_SQL),
    ("balances", SA.run_balance_upsert, SA.BALANCES_SQL),
    ("current_plan", SA.run_current_plan_merge, SA.CURRENT_PLAN_SQL),
    ("weekly_merge", SW.run_weekly_sales_merge, SW.MERGED_WEEKLY_SALES_SQL),
]


@pytest.mark.parametrize("name,run,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_streams_over_odd_tables_match_batch_sql(spark, odd, name, run, sql):
    from tests.crosscheck import assert_matches_sql
    first = assert_matches_sql(run(spark, odd), sql, odd)
    # a restart with no new files leaves the table as it is
    assert assert_matches_sql(run(spark, odd), sql, odd) == first > 0


def test_visit_moves_to_an_earlier_day_without_leaving_a_copy(spark):
    folder = fresh_folder()
    deliver(spark, folder, "web_events", [("v1", "c1", 1, 1, 2, T(2023, 1, 2, 0, 10)),
                                          ("v2", "c2", 1, 1, 1, T(2023, 1, 2, 5))])
    SC.run_visit_stats(spark, folder)
    # a late event puts v1's first event on the previous day
    deliver(spark, folder, "web_events", [("v1", "c1", 1, 2, 1, T(2023, 1, 1, 23, 55))])
    stats = sorted_rows(SC.run_visit_stats(spark, folder))
    assert stats == [("v1", T(2023, 1, 1, 23, 55), T(2023, 1, 2, 0, 10), 2, 1, 1, 0),
                     ("v2", T(2023, 1, 2, 5), T(2023, 1, 2, 5), 1, 1, 0, 0)]


def test_visit_leaves_its_day_empty(spark):
    folder = fresh_folder()
    deliver(spark, folder, "web_events", [("v1", "c1", 1, 1, 2, T(2023, 1, 2, 0, 10))])
    SC.run_visit_stats(spark, folder)
    deliver(spark, folder, "web_events", [("v1", "c1", 1, 2, 1, T(2023, 1, 1, 23, 55))])
    assert sorted_rows(SC.run_visit_stats(spark, folder)) == [
        ("v1", T(2023, 1, 1, 23, 55), T(2023, 1, 2, 0, 10), 2, 1, 1, 0)]


def test_stop_before_the_manifest_changes_nothing(spark, monkeypatch):
    path, schema = f"{fresh_folder()}/keyed", "k bigint, v string"
    upsert_by_key(spark.createDataFrame([(i, "a") for i in range(50)], schema), path, ["k"], buckets=2)
    update = spark.createDataFrame([(5, "b")], schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_publish", stop)
        with pytest.raises(RuntimeError):
            upsert_by_key(update, path, ["k"], buckets=2)
    assert {r["v"] for r in read_keyed(spark, path, update.schema).collect()} == {"a"}
    upsert_by_key(update, path, ["k"], buckets=2)
    table = dict(tuple(r) for r in read_keyed(spark, path, update.schema).collect())
    assert table == {i: "b" if i == 5 else "a" for i in range(50)}


@pytest.mark.parametrize("run,table", [(SC.run_hourly_event_counts, "web_events"), (SC.run_visit_stats, "web_events"),
                                       (SA.run_balance_upsert, "customer_transactions"),
                                       (SA.run_current_plan_merge, "subscriptions"), (SC.run_events_ingest, "web_events")])
def test_empty_input_gives_an_empty_table(spark, run, table):
    folder = fresh_folder()
    deliver(spark, folder, table, [])
    assert run(spark, folder).count() == 0


def test_ingest_of_invalid_rows_only(spark):
    folder = fresh_folder()
    deliver(spark, folder, "web_events", [(None, "c1", 3, 1, 3, T(2023, 1, 2, 12))])
    assert SC.run_events_ingest(spark, folder).count() == 0


def test_abandoned_carts_match_sql(spark, odd):
    assert assert_matches_sql(carts.run_abandoned_carts(spark, odd), carts.ABANDONED_CARTS_SQL, odd) > 100


def test_carts_are_kept_in_their_table_only(spark, small):
    """The stream itself remembers no visits: its progress folder holds no state."""
    carts.run_abandoned_carts(spark, small)
    progress = os.path.dirname(checkpoint_location(spark, small, "any"))
    kept = [name for name in os.listdir(progress) if name.startswith("click_cart")]
    assert kept and not any(os.path.exists(f"{progress}/{name}/state") for name in kept)


def test_late_events_take_carts_out_again(spark):
    folder = fresh_folder()
    noon = T(2023, 1, 2, 12)
    later = lambda minutes: noon + dt.timedelta(minutes=minutes)
    spark.createDataFrame([(1, "c1", None), (2, "c1", None), (2, "c2", None), (1, "c1", noon)], schema_of("users")) \
         .write.parquet(f"{folder}/users.parquet")
    spark.createDataFrame([(3, "Tea", "Tea", 1), (4, "Bun", "Bakery", 2), (12, "Checkout", None, None)],
                          schema_of("page_hierarchy")).write.parquet(f"{folder}/page_hierarchy.parquet")
    deliver(spark, folder, "web_events",
            [("v1", "c1", 4, 2, 2, later(1)), ("v1", None, 3, 2, 3, later(2)), ("v1", "c1", 4, 2, 9, later(2)),
             ("v2", "c2", 3, 2, 1, noon), ("v3", "c2", 12, 2, 1, noon), ("v4", "unknown", 3, 2, 1, noon),
             ("v5", "c2", 3, 2, 1, later(3)), (None, "c9", 1, 1, 1, later(62))])
    v1 = [(1, "v1", later(2), "Bun, Tea"), (2, "v1", later(2), "Bun, Tea")]
    v2 = [(2, "v2", noon, "Tea")]
    assert sorted_rows(carts.run_abandoned_carts(spark, folder)) == v1 + v2
    # v2 was bought after all; v1 had added tea first; time has gone on for v5
    deliver(spark, folder, "web_events", [("v2", None, None, 3, 2, noon), ("v1", "c1", 3, 2, 1, noon), (None, None, 1, 1, 1, later(63))])
    swapped = [(user, visit, at, "Tea, Bun") for user, visit, at, _ in v1]
    for _ in range(2):
        assert sorted_rows(carts.run_abandoned_carts(spark, folder)) == swapped[:1] + swapped[1:] + [(2, "v5", later(3), "Tea")]
