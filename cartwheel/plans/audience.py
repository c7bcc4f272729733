"""The shop's audience: active users day by day, and robots to leave out of reports.

The same tables as in :mod:`cartwheel.plans.clickstream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cartwheel.operators import broadcast_if_small
from cartwheel.session import output_location
from cartwheel.sources import load, load_all, read_written, write_table
from cartwheel.sources.schemas import make_schema

ROBOTS_SCHEMA = make_schema(("cookie_id", StringType()), ("peak_events", LongType()), ("events", LongType()))
ACTIVITY_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def active_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Users seen on each day, in the 7 days and in the 30 days up to it.

    A user is seen when any of their cookies has an event.  Every day between the first and the
    last event has a row.

    An active day makes a user count until the span ends or the next active day takes over.
    So each one adds a user on its day and takes it off again later, and running totals
    over the calendar give the numbers without looking at any day 7 or 30 times.
    """
    day = F.to_date("event_time")
    cookies = users.where(F.col("user_id").isNotNull()).select("user_id", "cookie_id").distinct()
    active = (events.select("cookie_id", day.alias("_day")).distinct()
                    .join(cookies, "cookie_id").select("user_id", "_day").distinct())
    following = F.lead("_day").over(Window.partitionBy("user_id").orderBy("_day"))

    def change(day, by: dict[str, int]):
        return F.struct(day.alias("activity_date"), *[F.lit(by.get(name, 0)).alias(name) for name in ACTIVITY_DAYS])

    ends = [change(F.least(F.date_add("_day", days), "_next"), {name: -1}) for name, days in ACTIVITY_DAYS.items()]
    changes = (active.withColumn("_next", following)
                     .select(F.inline(F.array(change(F.col("_day"), dict.fromkeys(ACTIVITY_DAYS, 1)), *ends))))
    calendar = (events.agg(F.min(day).alias("_first"), F.max(day).alias("_last")).where("_first is not null")
                      .select(F.explode(F.sequence("_first", "_last")).alias("activity_date")))
    per_day = changes.groupBy("activity_date").agg(*[F.sum(name).alias(name) for name in ACTIVITY_DAYS])
    so_far = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day, "activity_date", "left")
                    .select("activity_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name)
                                               for name in ACTIVITY_DAYS]))


ACTIVE_USERS_SQL = """
WITH active AS (
  SELECT DISTINCT CAST(e.event_time AS DATE) AS day, u.user_id
  FROM web_events e JOIN users u ON e.cookie_id = u.cookie_id),
calendar AS (
  SELECT CAST(UNNEST(generate_series(MIN(CAST(event_time AS DATE)), MAX(CAST(event_time AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS activity_date FROM web_events)
SELECT activity_date, COUNT(DISTINCT user_id) FILTER (WHERE day = activity_date) AS daily_users,
       COUNT(DISTINCT user_id) FILTER (WHERE day > activity_date - 7) AS weekly_users,
       COUNT(DISTINCT user_id) AS monthly_users
FROM calendar LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
"""


def robots(events: DataFrame, limit: int = 300) -> DataFrame:
    """Cookies with more than ``limit`` events within some 24 hours, wherever these begin.

    ``peak_events`` is the largest number of events in any 24 hours, ``events`` the number of
    all.  Repeated deliveries count once.

    Cookies with few rows are set aside by a plain count.  The others are split by day, so no
    task sees more than two days of a cookie.  Within a day a running total goes up at each
    event and down again 24 hours after those of the day before; all of these are in it
    when the day begins.  Its highest value is the fullest span that ends on that day.
    """
    known = events.where(F.col("cookie_id").isNotNull())
    busy = known.groupBy("cookie_id").count().where(F.col("count") > limit).select("cookie_id")
    times = (known.join(broadcast_if_small(busy), "cookie_id", "left_semi").distinct()
                  .groupBy("cookie_id", "event_time").agg(F.count("*").alias("_n")))
    day, none = F.to_date("event_time"), F.lit(0).cast("long")

    def change(day, at, by, carried):
        return F.struct(day.alias("_day"), at.alias("_at"), by.alias("_change"), carried.alias("_carried"))

    begins = change(day, F.col("event_time"), F.col("_n"), none)
    ends = change(F.date_add(day, 1), F.col("event_time") + F.expr("INTERVAL 24 HOURS"), -F.col("_n"), F.col("_n"))
    so_far = F.sum("_change").over(Window.partitionBy("cookie_id", "_day").orderBy("_at"))
    own = F.col("_change") > 0
    return (times.select("cookie_id", F.inline(F.array(begins, ends))).withColumn("_so_far", so_far)
                 .groupBy("cookie_id", "_day")
                 .agg((F.max(F.when(own, F.col("_so_far"))) + F.sum("_carried")).alias("_peak"),
                      F.sum(F.when(own, F.col("_change"))).alias("_n"))
                 .groupBy("cookie_id").agg(F.max("_peak").alias("peak_events"), F.sum("_n").alias("events"))
                 .where(F.col("peak_events") > limit))


ROBOTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events WHERE cookie_id IS NOT NULL),
spans AS (
  SELECT cookie_id, COUNT(*) OVER (PARTITION BY cookie_id ORDER BY event_time
         RANGE BETWEEN CURRENT ROW AND INTERVAL '86399999999 microseconds' FOLLOWING) AS n
  FROM e)
SELECT cookie_id, MAX(n) AS peak_events, COUNT(*) AS events FROM spans GROUP BY cookie_id HAVING MAX(n) > 300
"""


def run_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day."""
    return active_users(*load_all(spark, tables_dir, "web_events", "users"))


def run_robot_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic-cleaning job: write the robots, and all events that are not theirs.

    The remaining traffic keeps its columns, events without a cookie and repeated
    rows.  Both tables replace those of earlier runs.
    """
    events = load(spark, tables_dir, "web_events")
    path = output_location(spark, tables_dir, "click_robots")
    write_table(robots(events), path)
    found = read_written(spark, path, ROBOTS_SCHEMA)
    people = events.join(broadcast_if_small(found.select("cookie_id")), "cookie_id", "left_anti").select(*events.columns)
    write_table(people, output_location(spark, tables_dir, "click_people_events"))
    return found
