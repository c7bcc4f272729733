"""Declared schemas of the thirteen raw tables.

Tables are always read under these schemas, never inferred, so a file written
with a wider or narrower type fails loudly instead of silently changing the
arithmetic.  Every column is nullable: the raw feeds declare no keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def make_schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # loyalty
    "menu": make_schema(("product_id", IntegerType()), ("product_name", StringType()),
                    ("price", IntegerType())),
    "meal_sales": make_schema(("customer_id", StringType()), ("order_date", DateType()),
                          ("product_id", IntegerType())),
    "members": make_schema(("customer_id", StringType()), ("join_date", DateType())),
    # subscriptions
    "subscriptions": make_schema(("customer_id", LongType()), ("plan_id", IntegerType()),
                             ("start_date", DateType())),
    "plans": make_schema(("plan_id", LongType()), ("plan_name", StringType()), ("price_cents", LongType())),
    # bank
    "regions": make_schema(("region_id", IntegerType()), ("region_name", StringType())),
    "customer_nodes": make_schema(("customer_id", LongType()), ("region_id", IntegerType()),
                              ("node_id", IntegerType()), ("start_date", DateType()),
                              ("end_date", DateType())),
    "customer_transactions": make_schema(("customer_id", LongType()), ("txn_date", DateType()),
                                     ("txn_type", StringType()), ("txn_amount", LongType())),
    # retail
    "weekly_sales": make_schema(("week_date", StringType()), ("region", StringType()),
                            ("platform", StringType()), ("segment", StringType()),
                            ("customer_type", StringType()), ("transactions", LongType()),
                            ("sales", LongType())),
    # clickstream
    "page_hierarchy": make_schema(("page_id", IntegerType()), ("page_name", StringType()),
                              ("product_category", StringType()), ("product_id", IntegerType())),
    "campaign_identifier": make_schema(("campaign_id", IntegerType()), ("products", StringType()),
                                   ("campaign_name", StringType()),
                                   ("start_date", TimestampNTZType()),
                                   ("end_date", TimestampNTZType())),
    "users": make_schema(("user_id", LongType()), ("cookie_id", StringType()),
                     ("start_date", TimestampNTZType())),
    "web_events": make_schema(("visit_id", StringType()), ("cookie_id", StringType()),
                          ("page_id", IntegerType()), ("event_type", IntegerType()),
                          ("sequence_number", IntegerType()),
                          ("event_time", TimestampNTZType())),
}


def schema_of(name: str) -> StructType:
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
