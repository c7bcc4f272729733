"""Clickstream streams: raw event ingest, hourly counts and per-visit summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from cartwheel.session import checkpoint_location, output_location, path_exists
from cartwheel.sources import stream
from cartwheel.sources.schemas import make_schema, schema_of
from cartwheel.streaming.keyed import maintain_keyed, read_keyed
from cartwheel.streaming.runner import run_until_caught_up

EVENT_COLUMNS = schema_of("web_events").fieldNames()
EVENT_DATE = "event_date"
VISIT_BUCKET = "visit_bucket"
VISIT_BUCKETS = 8
BATCH = "batch_id"
FILES_PER_BATCH = 256
ROWS_PER_FILE = 1_000_000
ROWS_PER_TASK = 250_000


def valid_event() -> Column:
    """A raw event is usable when it names a visit, cookie and page and has a known type."""
    return (F.col("visit_id").isNotNull() & F.col("cookie_id").isNotNull()
            & F.col("page_id").isNotNull() & F.col("event_type").between(1, 5))


def ingest_batch(batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str,
                 visit_buckets: int = VISIT_BUCKETS) -> None:
    """Append one delivery of raw events to the clean table, exactly once.

    * Invalid rows go unchanged to the quarantine table, in a partition named
      by the batch id that a replay overwrites.
    * Valid rows are grouped together with the clean rows already stored in the
      same (event date, visit bucket) partitions, and those seen for the first
      time are appended.  Equal rows share a visit id and so a bucket, and a batch
      of a few late rows reads only their buckets of the old days.  So a
      replayed batch, or one whose earlier write was cut short, appends only
      what is missing.  Late rows are never dropped.

    Rows are shuffled once, by the partition they are stored in; a large partition
    is cut into slices of about ``ROWS_PER_FILE`` rows, one file each.

    ``visit_buckets`` trades the share of a day a late row makes the batch
    read (one bucket) against the number of files per day; keep it fixed for
    the life of a table.
    """
    spark = batch.sparkSession
    ok = F.coalesce(valid_event(), F.lit(False))
    (batch.where(~ok).withColumn(BATCH, F.lit(batch_id))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(BATCH).parquet(quarantine_path))
    place = [EVENT_DATE, VISIT_BUCKET]
    rows = (batch.where(ok).withColumn(EVENT_DATE, F.to_date("event_time"))
                 .withColumn(VISIT_BUCKET, F.pmod(F.xxhash64("visit_id"), F.lit(visit_buckets)).cast("int")))
    touched = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("rows")).collect()
    if not touched:
        return
    counts = [r["rows"] for r in touched]
    stored = None
    if path_exists(spark, clean_path):
        dates = sorted({r[0] for r in touched if r[0] is not None})
        buckets = sorted({r[1] for r in touched})
        stored = (spark.read.schema(rows.schema).parquet(clean_path)
                       .where((F.col(EVENT_DATE).isin(dates) | F.col(EVENT_DATE).isNull())
                              & F.col(VISIT_BUCKET).isin(buckets)))
        counts += [r["count"] for r in stored.groupBy(*place).count().collect()]
    fresh = unseen_events(rows, stored, slices=math.ceil(max(counts) / ROWS_PER_FILE),
                          tasks=math.ceil(sum(counts) / ROWS_PER_TASK))
    fresh.write.mode("append").partitionBy(*place).parquet(clean_path)


def unseen_events(rows: DataFrame, stored: DataFrame | None, slices: int, tasks: int) -> DataFrame:
    """Each different row of ``rows`` that is not in ``stored``, once.

    Both are shuffled once, by date, visit bucket and slice, which is also how the result is
    written: no date and bucket gets more than ``slices`` files.
    """
    known = rows.withColumn("_stored", F.lit(False))
    if stored is not None:
        known = known.unionByName(stored.withColumn("_stored", F.lit(True)))
    place = [EVENT_DATE, VISIT_BUCKET, "_slice"]
    return (known.withColumn("_slice", F.pmod(F.xxhash64("cookie_id", "visit_id"), F.lit(slices)))
                 .repartition(tasks, *place)
                 .groupBy(*EVENT_COLUMNS, *place).agg(F.max("_stored").alias("_stored"))
                 .where(~F.col("_stored")).drop("_slice", "_stored"))


def ingest_events(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  visit_buckets: int = VISIT_BUCKETS) -> None:
    """Run the ingest stream over every raw event file available now."""
    raw = stream(spark, tables_dir, "web_events", max_files_per_trigger)
    run_until_caught_up(raw, checkpoint,
                        lambda df, bid: ingest_batch(df, bid, clean_path, quarantine_path, visit_buckets))


CLEAN_EVENTS_SQL = """
SELECT DISTINCT * FROM web_events
WHERE visit_id IS NOT NULL AND cookie_id IS NOT NULL AND page_id IS NOT NULL AND event_type BETWEEN 1 AND 5
"""


def read_clean_events(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean events; no rows while no valid event has arrived."""
    schema = StructType(list(schema_of("web_events").fields)
                        + [StructField(EVENT_DATE, DateType(), True),
                           StructField(VISIT_BUCKET, IntegerType(), True)])
    if not path_exists(spark, clean_path):
        return spark.createDataFrame([], schema).select(*EVENT_COLUMNS)
    return spark.read.schema(schema).parquet(clean_path).select(*EVENT_COLUMNS)


def run_events_ingest(spark: SparkSession, tables_dir: str,
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Ingest the raw event files and return the clean events table.

    A backlog is worked off in batches of ``max_files_per_trigger`` files.
    """
    clean = output_location(spark, tables_dir, "click_clean_events")
    quarantine = output_location(spark, tables_dir, "click_quarantined_events")
    ingest_events(spark, tables_dir, clean, quarantine,
                  checkpoint_location(spark, tables_dir, "click_events_ingest"), max_files_per_trigger)
    return read_clean_events(spark, clean)


# ---------------------------------------------------------------- running aggregates

HOURLY_SCHEMA = make_schema(("window_start", TimestampNTZType()), ("window_end", TimestampNTZType()),
                            ("event_type", IntegerType()), ("events", LongType()))
HOURLY_KEYS = ["window_start", "event_type"]

HOURLY_EVENT_COUNTS_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, event_time) AS TIMESTAMP) AS window_start,
       CAST(time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       event_type, COUNT(*) AS events
FROM web_events GROUP BY 1, 2, 3
"""


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per type in hourly tumbling windows of event time (start inclusive).

    No watermark is set: late rows still count in their own hour.  The state
    holds one row per (hour, type), so it stays small without expiry.
    """
    return (events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "event_type", "events"))


VISIT_STATS_SCHEMA = make_schema(
    ("visit_id", StringType()), ("first_event_time", TimestampNTZType()),
    ("last_event_time", TimestampNTZType()), ("events", LongType()), ("page_views", LongType()),
    ("cart_adds", LongType()), ("purchases", LongType()))


VISIT_STATS_SQL = """
SELECT visit_id, MIN(event_time) AS first_event_time, MAX(event_time) AS last_event_time,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 1) AS page_views,
       COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds, COUNT(*) FILTER (WHERE event_type = 3) AS purchases
FROM web_events WHERE visit_id IS NOT NULL GROUP BY visit_id
"""


def visit_stats(events: DataFrame) -> DataFrame:
    """Running per-visit summary: first and last event time and counts by type.

    Late rows update their visit.  The state holds one row per visit (in
    RocksDB with the session defaults); a deployment that can bound lateness
    adds a watermark to expire old visits.
    """
    kind = F.col("event_type")
    return (events.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"), F.count_if(kind == 1).alias("page_views"),
        F.count_if(kind == 2).alias("cart_adds"), F.count_if(kind == 3).alias("purchases")))


def run_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the hourly counts table current.  It is partitioned by the date of
    the hour, so a batch rewrites only the days it has events for."""
    table = output_location(spark, tables_dir, "click_hourly_event_counts")
    maintain_keyed(spark, hourly_event_counts(stream(spark, tables_dir, "web_events")), HOURLY_KEYS,
                   table, checkpoint_location(spark, tables_dir, "click_hourly_event_counts"),
                   partition=F.to_date("window_start"))
    return read_keyed(spark, table, HOURLY_SCHEMA, partition_type=DateType())


def run_visit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the per-visit summary table current from the event stream.

    Visits are stored by the day of their first event.  A late row can only
    move that day earlier, so an older version of a visit lies on a day from
    its new first day to its last day; a batch reads and rewrites only those
    days, not the whole table.
    """
    table = output_location(spark, tables_dir, "click_visit_stats")
    first_day = F.to_date("first_event_time")
    maintain_keyed(spark, visit_stats(stream(spark, tables_dir, "web_events")), ["visit_id"],
                   table, checkpoint_location(spark, tables_dir, "click_visit_stats"),
                   partition=first_day,
                   reach=F.sequence(first_day, F.to_date("last_event_time")))
    return read_keyed(spark, table, VISIT_STATS_SCHEMA, partition_type=DateType())
