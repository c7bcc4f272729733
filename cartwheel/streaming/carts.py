"""Reminders: carts that known users filled and left without buying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, TimestampNTZType

from cartwheel.plans.clickstream import CART_ADD, PURCHASE
from cartwheel.session import checkpoint_location, output_location
from cartwheel.sources import load_all, read_written, stream, write_table
from cartwheel.sources.schemas import make_schema
from cartwheel.streaming.keyed import maintain_keyed, read_keyed

WAIT = "1 HOUR"

CART_PARTS_SCHEMA = make_schema(
    ("visit_id", StringType()), ("cookie_id", StringType()), ("page_id", IntegerType()), ("day", DateType()),
    ("first_add", IntegerType()), ("bought", BooleanType()), ("last_event_time", TimestampNTZType()))
CART_PARTS_KEY = ["visit_id", "cookie_id", "page_id", "day"]

ABANDONED_CARTS_SCHEMA = make_schema(("user_id", LongType()), ("visit_id", StringType()),
                                     ("last_event_time", TimestampNTZType()), ("cart_products", StringType()))


def cart_parts(events: DataFrame) -> DataFrame:
    """What has to be known of each visit, in one row per day, cookie and page added to the cart.

    All values are minima and maxima, so repeated and late rows are welcome.  Events
    without a visit are kept as one row a day; they only tell how far the event log has come.
    """
    named = F.col("visit_id").isNotNull()
    add = named & (F.col("event_type") == CART_ADD)
    return (events.select("visit_id", F.when(named, F.col("cookie_id")).alias("cookie_id"),
                          F.when(add, F.col("page_id")).alias("page_id"), F.to_date("event_time").alias("day"),
                          F.when(add, F.col("sequence_number")).alias("first_add"),
                          (F.col("event_type") == PURCHASE).alias("bought"), F.col("event_time").alias("last_event_time"))
                  .groupBy(*CART_PARTS_KEY).agg(*_merged_parts()))


def _merged_parts() -> list[Column]:
    return [F.min("first_add").alias("first_add"), F.max("bought").alias("bought"),
            F.max("last_event_time").alias("last_event_time")]


def abandoned_carts(parts: DataFrame, users: DataFrame, pages: DataFrame, wait: str = WAIT) -> DataFrame:
    """Carts with products whose visit has no purchase and has been quiet for ``wait``.

    One row per visit and user that any of its cookies belongs to.  The end of the event log
    stands for the present.  ``cart_products`` lists the products in the order in which they
    were first added.
    """
    now = F.lit(parts.select(F.max("last_event_time")).scalar()).cast("timestamp_ntz")
    visits = parts.where(F.col("visit_id").isNotNull())
    products = pages.where(F.col("product_id").isNotNull()).select("page_id", "page_name")
    added = visits.join(products, "page_id", "left").withColumn("_product", F.col("page_name").isNotNull())
    item = F.struct(F.col("first_add").alias("first_add"), "page_id", "page_name")
    # One row per visit and product, whatever the number of cookies.
    items = (added.groupBy("visit_id", F.when(F.col("_product"), F.col("page_id")).alias("page_id"))
                  .agg(F.min(F.when(F.col("_product"), item)).alias("_item"), F.max("bought").alias("_bought"),
                       F.max("last_event_time").alias("last_event_time")))
    carts = (items.groupBy("visit_id")
                  .agg(F.max("last_event_time").alias("last_event_time"), F.max("_bought").alias("_bought"),
                       F.array_sort(F.collect_list("_item")).alias("_items"))
                  .where(~F.col("_bought") & (F.size("_items") > 0)
                         & (F.col("last_event_time") <= now - F.expr(f"INTERVAL {wait}")))
                  .select("visit_id", "last_event_time", F.array_join("_items.page_name", ", ").alias("cart_products")))
    owners = visits.select("visit_id", "cookie_id").distinct()
    return (carts.join(owners, "visit_id").join(users.select("user_id", "cookie_id").distinct(), "cookie_id")
                 .where(F.col("user_id").isNotNull()).select(*ABANDONED_CARTS_SCHEMA.fieldNames()).distinct())


ABANDONED_CARTS_SQL = """
WITH visits AS (
  SELECT visit_id, MAX(event_time) AS last_event_time FROM web_events WHERE visit_id IS NOT NULL
  GROUP BY visit_id HAVING COUNT(*) FILTER (WHERE event_type = 3) = 0),
items AS (
  SELECT visit_id, page_id, page_name, MIN(sequence_number) AS first_add
  FROM web_events JOIN page_hierarchy USING (page_id)
  WHERE event_type = 2 AND product_id IS NOT NULL GROUP BY ALL),
carts AS (
  SELECT visit_id, string_agg(page_name, ', ' ORDER BY first_add, page_id) AS cart_products FROM items GROUP BY visit_id),
owners AS (
  SELECT DISTINCT user_id, visit_id FROM web_events JOIN users USING (cookie_id) WHERE user_id IS NOT NULL)
SELECT user_id, visit_id, last_event_time, cart_products
FROM visits JOIN carts USING (visit_id) JOIN owners USING (visit_id)
WHERE last_event_time <= (SELECT MAX(event_time) FROM web_events) - INTERVAL 1 HOUR
"""


def run_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reminder job: follow the event stream, then write the carts abandoned by now.

    What is known of each visit is kept current by the stream, by the day of its events, so a
    batch rewrites the days it has events for and a restart goes on where the last run
    stopped.  A late purchase or event takes its cart out of the next table.
    """
    parts = output_location(spark, tables_dir, "click_cart_days")
    maintain_keyed(spark, stream(spark, tables_dir, "web_events"), CART_PARTS_KEY, parts,
                   checkpoint_location(spark, tables_dir, "click_cart_days"), partition=F.col("day"),
                   summary=cart_parts, combine=_merged_parts())
    path = output_location(spark, tables_dir, "click_abandoned_carts")
    write_table(abandoned_carts(read_keyed(spark, parts, CART_PARTS_SCHEMA, partition_type=DateType()),
                                *load_all(spark, tables_dir, "users", "page_hierarchy")), path)
    return read_written(spark, path, ABANDONED_CARTS_SCHEMA)
