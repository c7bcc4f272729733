"""Active users and robots: the tables against SQL, and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import audience
from cartwheel.session import output_location
from cartwheel.sources import load
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import assert_matches_sql, sorted_rows

T = dt.datetime(2023, 1, 1)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_active_users_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_matches_sql(audience.run_active_users(spark, folder), audience.ACTIVE_USERS_SQL, folder) > 100


def test_active_users_across_gaps(spark):
    def seen(day, cookie):
        return ("v", cookie, 1, 1, 1, T + dt.timedelta(days=day, hours=23))

    events = [seen(0, None), seen(1, "a"), seen(1, "b"), seen(4, "a"), seen(4, "x"), seen(40, "x")]
    users = [(1, "a", None), (1, "b", None), (1, "a", T), (2, "a", None)]
    found = audience.active_users(spark.createDataFrame(events, schema_of("web_events")),
                                  spark.createDataFrame(users, schema_of("users")))
    expected = [(T.date() + dt.timedelta(days=d), 2 * (d in (1, 4)), 2 * (1 <= d <= 10), 2 * (1 <= d <= 33)) for d in range(41)]
    assert sorted_rows(found) == expected


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_robots_match_sql_and_their_events_are_left_out(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = audience.run_robot_traffic(spark, folder)
    assert_matches_sql(found, audience.ROBOTS_SQL, folder)
    names = [r.cookie_id for r in found.collect()]
    events = load(spark, folder, "web_events")
    people = spark.read.parquet(output_location(spark, folder, "click_people_events"))
    expected = events.where(events.cookie_id.isNull() | ~events.cookie_id.isin(names))
    assert people.columns == events.columns and people.count() == expected.count()
    assert people.exceptAll(expected).isEmpty()


def test_a_day_may_begin_at_any_moment_and_ends_before_the_same_one(spark):
    def burst(cookie, start, count, number=0):
        return [("v", cookie, 1, 1, number + i, start) for i in range(count)]

    noon, day = T.replace(hour=12), dt.timedelta(days=1)
    events = (burst("over midnight", noon, 2) + burst("over midnight", noon + day - dt.timedelta(microseconds=1), 2)
              + burst("a day apart", noon, 2) + burst("a day apart", noon + day, 2)
              + burst("repeated", noon, 2) * 3 + burst(None, noon, 9) + burst("steady", noon, 4) + burst("steady", T, 1, 9)
              + burst("steady", noon + 9 * day, 3))
    found = audience.robots(spark.createDataFrame(events, schema_of("web_events")), limit=3)
    assert sorted_rows(found) == [("over midnight", 4, 4), ("steady", 5, 8)]
