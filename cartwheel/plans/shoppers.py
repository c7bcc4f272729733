"""The people behind the clicks: persons, the ads that led to sales, products bought together.

The same tables and event codes as in :mod:`cartwheel.plans.clickstream`.  A crawler
cookie, a cookie shared by very many accounts or a visit with thousands of events is
reduced, or split by time, before its rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartwheel.operators.components import components
from cartwheel.plans.clickstream import CART_ADD, CLICK, PURCHASE
from cartwheel.session import output_location
from cartwheel.sources import load_all, read_written, write_table
from cartwheel.sources.schemas import make_schema

USER_IDENTITIES_SCHEMA = make_schema(("user_id", LongType()), ("person_id", LongType()),
                                     ("accounts", LongType()), ("cookies", LongType()))


def user_identities(users: DataFrame) -> DataFrame:
    """Which person each user account belongs to.

    Accounts that were seen with the same cookie are one person, also through other
    accounts, however long the chain.  A person is named by its smallest ``user_id``;
    ``accounts`` and ``cookies`` count what belongs to it.  An account that shares no
    cookie is a person of its own.  Repeated rows change nothing.

    Every account is linked to the smallest account of each of its cookies, not to all
    others, so a cookie shared by very many accounts adds one link for each.
    """
    pairs = users.select("user_id", "cookie_id").where(F.col("user_id").isNotNull()).distinct()
    smallest = pairs.where(F.col("cookie_id").isNotNull()).groupBy("cookie_id").agg(F.min("user_id").alias("b"))
    links = pairs.join(smallest, "cookie_id").select(F.col("user_id").alias("a"), "b").where("a != b")
    roots = components(links).withColumnsRenamed({"node": "user_id", "root": "_root"})
    owned = (pairs.join(roots, "user_id", "left")
                  .select("user_id", F.coalesce("_root", "user_id").alias("person_id"), "cookie_id"))
    people = owned.groupBy("person_id").agg(F.count_distinct("user_id").alias("accounts"),
                                            F.count_distinct("cookie_id").alias("cookies"))
    return (owned.select("user_id", "person_id").distinct().join(people, "person_id")
                 .select(*USER_IDENTITIES_SCHEMA.fieldNames()))


def ad_attribution(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Clicks of each ad, and the purchases credited to it.

    A purchase is credited to the last ad that its cookie clicked strictly before it, in
    whatever visit.  Of clicks at the same time the larger sequence number wins, then
    the larger page.  An ad is named by the page of its clicks.  Purchases without an
    earlier click are counted in a row without a page.  Events without a cookie are left
    out and repeated deliveries count once.

    Each cookie's events are matched hour by hour.  A purchase without a click in its own
    hour takes the last click of the hours before, which are reduced to one row for
    each hour and ad, so a crawler's history is never sorted in one task.
    """
    is_click = F.col("event_type") == CLICK
    wanted = events.where(F.col("cookie_id").isNotNull()
                          & ((F.col("event_type") == PURCHASE) | (is_click & F.col("page_id").isNotNull()))).distinct()
    click = F.when(is_click, F.struct("event_time", "sequence_number", "page_id"))
    hour = F.datediff("event_time", F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour("event_time")
    # At equal times purchases come first, so the clicks seen so far are strictly earlier.
    so_far = (Window.partitionBy("cookie_id", "_hour").orderBy("event_time", is_click)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (wanted.withColumn("_hour", hour).withColumn("_last", F.max(click).over(so_far))
                  .groupBy("cookie_id", "_hour", F.when(is_click, F.col("page_id")).otherwise(F.col("_last.page_id")).alias("_ad"))
                  .agg(F.count_if(is_click).alias("clicks"), F.count_if(~is_click).alias("purchases"),
                       F.max(click).alias("_latest")))
    before = Window.partitionBy("cookie_id").orderBy("_hour").rangeBetween(Window.unboundedPreceding, -1)
    credited = (seen.withColumn("page_id", F.coalesce("_ad", F.max("_latest").over(before)["page_id"]))
                    .groupBy("page_id").agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases")))
    return (credited.join(pages.select("page_id", "page_name"), "page_id", "left")
                    .select("page_id", "page_name", "clicks", "purchases"))


def bought_together(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Pairs of products bought in the same visit, and how much more often than by chance.

    A visit buys the products that it adds to the cart if it has any purchase; each
    counts once.  ``lift`` is the number of visits that buy both, divided by the number to
    expect if the two were bought independently, among visits that buy anything.

    Visits are reduced to their baskets and equal baskets are counted before any pair is
    formed, so the work on pairs depends on the variety of baskets, not on the visits.
    """
    products = pages.where(F.col("product_id").isNotNull())
    kind = F.col("event_type")
    baskets = (events.where(F.col("visit_id").isNotNull() & kind.isin(CART_ADD, PURCHASE))
                     .join(products.select("page_id", F.lit(True).alias("_product")), "page_id", "left")
                     .groupBy("visit_id")
                     .agg(F.max(kind == PURCHASE).alias("_bought"),
                          F.collect_set(F.when((kind == CART_ADD) & F.col("_product"), F.col("page_id"))).alias("_items"))
                     .where(F.col("_bought") & (F.size("_items") > 0))
                     .groupBy(F.array_sort("_items").alias("_items")).agg(F.count(F.lit(1)).alias("_n")))
    # The pair of a product with itself counts the visits that buy it.
    pairs = (baskets.select("_items", "_n", F.explode("_items").alias("page_id_a"))
                    .select("_n", "page_id_a", F.explode("_items").alias("page_id_b"))
                    .where(F.col("page_id_a") <= F.col("page_id_b"))
                    .groupBy("page_id_a", "page_id_b").agg(F.sum("_n").alias("visits_both")))
    own = F.max(F.when(F.col("page_id_a") == F.col("page_id_b"), F.col("visits_both")))
    both = (pairs.withColumn("visits_a", own.over(Window.partitionBy("page_id_a")))
                 .withColumn("visits_b", own.over(Window.partitionBy("page_id_b")))
                 .where(F.col("page_id_a") < F.col("page_id_b")))
    names = products.select("page_id", "page_name")
    total = baskets.select(F.sum("_n")).scalar().cast("double")
    lift = F.col("visits_both") * total / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return (both.join(names.withColumnsRenamed({"page_id": "page_id_a", "page_name": "product_a"}), "page_id_a")
                .join(names.withColumnsRenamed({"page_id": "page_id_b", "page_name": "product_b"}), "page_id_b")
                .select("page_id_a", "page_id_b", "product_a", "product_b", "visits_a", "visits_b", "visits_both",
                        lift.alias("lift")))


def run_user_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity job: write which person each user account belongs to, replacing earlier runs."""
    path = output_location(spark, tables_dir, "click_user_identities")
    write_table(user_identities(*load_all(spark, tables_dir, "users")), path)
    return read_written(spark, path, USER_IDENTITIES_SCHEMA)


def run_ad_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases credited to the last ad clicked before them, per ad."""
    return ad_attribution(*load_all(spark, tables_dir, "web_events", "page_hierarchy"))


def run_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in the same visit, with their lift."""
    return bought_together(*load_all(spark, tables_dir, "web_events", "page_hierarchy"))
