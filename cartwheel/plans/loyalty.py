"""Restaurant loyalty: spend, favourite items, purchases around joining, points.

Tables: ``meal_sales`` (one row per item bought; repeated rows are real repeat
purchases), ``menu`` (a small fixed dimension keyed by ``product_id``) and
``members`` (loyalty sign-ups; a customer may appear more than once).

The menu is joined as a plain dimension: Spark broadcasts it when its file
statistics put it under the broadcast threshold and falls back to a shuffled
join (revised at run time by adaptive execution) when they do not.

Joins between sales and members are done on pre-aggregated rows: sales are
first counted per (customer, day, product) and members per (customer, join
day), so a customer who buys very often sends one row per distinct day and
product through the shuffle, not one per item.  Multiplicities are restored
at the end where the output is row-level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from cartwheel.operators import asof_edge, expand_counts, running_sum, top_k
from cartwheel.session import output_location
from cartwheel.sources import load, read_written, write_table
from cartwheel.sources.schemas import make_schema

BONUS_PRODUCTS = (1,)


def _menu(menu: DataFrame, *cols: str) -> DataFrame:
    return menu.select("product_id", *cols)


def _member_pairs(sales: DataFrame, members: DataFrame) -> DataFrame:
    """(customer, order_date, product_id, join_date) with multiplicity ``_pairs``:
    every sales row paired with every members row of the same customer."""
    s = sales.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    m = members.groupBy("customer_id", "join_date").agg(F.count(F.lit(1)).alias("_m"))
    return (s.join(m, "customer_id")
             .withColumn("_pairs", F.col("_n") * F.col("_m")).drop("_n", "_m"))


# ---------------------------------------------------------------- total spend

def total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu price over each customer's purchases; NULL when nothing is priced."""
    return (sales.join(_menu(menu, "price"), "product_id", "left")
                 .groupBy("customer_id").agg(F.sum("price").alias("total_spend")))


TOTAL_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spend
FROM meal_sales s LEFT JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


# ---------------------------------------------------------------- visit days

def visit_days(sales: DataFrame) -> DataFrame:
    """Number of distinct days with a purchase, per customer (0 if every date is NULL)."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("days_visited"))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM meal_sales GROUP BY customer_id
"""


# ---------------------------------------------------------------- first items

def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct product names each customer bought on their first day.

    A NULL order date ranks before every date.  The ranking window runs over
    distinct (customer, day, product) rows, which are few per customer.
    """
    distinct_days = sales.select("customer_id", "order_date", "product_id").distinct()
    first_day = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_first())
    firsts = distinct_days.withColumn("_rank", F.rank().over(first_day)).where("_rank = 1")
    return (firsts.join(_menu(menu, "product_name"), "product_id", "left")
                  .select("customer_id", "product_name").distinct())


FIRST_ITEMS_SQL = """
WITH ranked AS (
  SELECT customer_id, product_id,
         RANK() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST) AS r
  FROM meal_sales)
SELECT DISTINCT ranked.customer_id, menu.product_name
FROM ranked LEFT JOIN menu ON ranked.product_id = menu.product_id
WHERE ranked.r = 1
"""


# ---------------------------------------------------------------- top items

def top_items(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased products; ties go to the smaller id, NULL last."""
    counts = sales.groupBy("product_id").agg(F.count("product_id").alias("most_purchased"))
    best = top_k(counts, [F.desc("most_purchased"), F.asc_nulls_last("product_id")], k)
    return (best.join(_menu(menu, "product_name"), "product_id", "left")
                .select("product_id", "product_name", "most_purchased"))


TOP_ITEMS_SQL = """
WITH best AS (
  SELECT product_id, COUNT(product_id) AS most_purchased
  FROM meal_sales GROUP BY product_id
  ORDER BY most_purchased DESC, product_id ASC NULLS LAST LIMIT 1)
SELECT best.product_id, menu.product_name, best.most_purchased
FROM best LEFT JOIN menu ON best.product_id = menu.product_id
"""


# ---------------------------------------------------------------- item preference

def item_preference(sales: DataFrame, menu: DataFrame, most: bool = False) -> DataFrame:
    """Each customer's least (or, with ``most=True``, most) bought product names, ties kept.

    Products sharing an exact name are one group; unknown products form the
    NULL-name group.  Counts are taken per product id first, so only a
    handful of rows per customer reach the ranking window.
    """
    per_product = sales.groupBy("customer_id", "product_id").agg(F.count("product_id").alias("_c"))
    per_name = (per_product.join(_menu(menu, "product_name"), "product_id", "left")
                           .groupBy("customer_id", "product_name")
                           .agg(F.sum("_c").alias("times_bought")))
    customer = Window.partitionBy("customer_id")
    best = (F.max if most else F.min)("times_bought").over(customer)
    return (per_name.withColumn("_best", best)
                    .where(F.col("times_bought") == F.col("_best"))
                    .select("customer_id", "product_name", "times_bought"))


_ITEM_PREFERENCE_TEMPLATE = """
WITH g AS (
  SELECT s.customer_id, m.product_name, COUNT(s.product_id) AS times_bought
  FROM meal_sales s LEFT JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_name),
r AS (SELECT *, {agg}(times_bought) OVER (PARTITION BY customer_id) AS best FROM g)
SELECT customer_id, product_name, times_bought FROM r WHERE times_bought = best
"""
LEAST_BOUGHT_SQL = _ITEM_PREFERENCE_TEMPLATE.format(agg="MIN")
MOST_BOUGHT_SQL = _ITEM_PREFERENCE_TEMPLATE.format(agg="MAX")


# ---------------------------------------------------------------- around joining

def _purchase_day_around_joining(sales: DataFrame, members: DataFrame, menu: DataFrame,
                                 after: bool) -> DataFrame:
    kept = asof_edge(_member_pairs(sales, members), ["customer_id"], "order_date", "join_date",
                     "forward" if after else "backward")
    named = kept.join(_menu(menu, "product_name"), "product_id", "left")
    return expand_counts(named.select("customer_id", "product_name", "_pairs"), "_pairs")


def first_after_joining(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """What each member bought on the first purchase day on or after joining.

    One row per (sales row, members row) pair of that day: repeated purchases
    and repeated member rows each give their own row.
    """
    return _purchase_day_around_joining(sales, members, menu, after=True)


def last_before_joining(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """What each member bought on the last purchase day before joining (pairs as above)."""
    return _purchase_day_around_joining(sales, members, menu, after=False)


_AROUND_JOINING_TEMPLATE = """
WITH p AS (
  SELECT s.customer_id, s.order_date, s.product_id
  FROM meal_sales s JOIN members mb ON s.customer_id = mb.customer_id
  WHERE s.order_date {cmp} mb.join_date),
r AS (SELECT *, {agg}(order_date) OVER (PARTITION BY customer_id) AS edge FROM p)
SELECT r.customer_id, m.product_name
FROM r LEFT JOIN menu m ON r.product_id = m.product_id
WHERE r.order_date = r.edge
"""
FIRST_AFTER_JOINING_SQL = _AROUND_JOINING_TEMPLATE.format(cmp=">=", agg="MIN")
LAST_BEFORE_JOINING_SQL = _AROUND_JOINING_TEMPLATE.format(cmp="<", agg="MAX")


def spend_before_joining(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct products and total spend of each member before joining.

    Every (sales row, members row) pair counts, so a repeated members row
    doubles the spend.  Members without an earlier purchase are absent.
    """
    pairs = (_member_pairs(sales, members).where(F.col("order_date") < F.col("join_date"))
             .join(_menu(menu, "price"), "product_id", "left"))
    return pairs.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("distinct_items"),
        F.sum(F.col("price") * F.col("_pairs")).alias("total_spend"))


SPEND_BEFORE_JOINING_SQL = """
SELECT s.customer_id, COUNT(DISTINCT s.product_id) AS distinct_items,
       CAST(SUM(m.price) AS BIGINT) AS total_spend
FROM meal_sales s JOIN members mb ON s.customer_id = mb.customer_id
LEFT JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < mb.join_date
GROUP BY s.customer_id
"""


# ---------------------------------------------------------------- points

def _worth(price: Column, bonus: Column, rate: int, bonus_rate: int) -> Column:
    return F.when(bonus, price * bonus_rate).otherwise(price * rate)


def points(sales: DataFrame, menu: DataFrame, rate: int = 10, bonus_rate: int = 20,
           bonus_products: tuple[int, ...] = BONUS_PRODUCTS) -> DataFrame:
    """Points per customer: price x ``bonus_rate`` for bonus products, else x ``rate``.

    The menu is the preserved side: a menu item that was never sold adds its
    worth once to a row with a NULL customer.  Sales of products missing from
    the menu are ignored.  Sales are counted per (customer, product) first, so
    the join sees one row per customer and product.
    """
    worth = menu.select("product_id", _worth(F.col("price"), F.col("product_id").isin(*bonus_products),
                                             rate, bonus_rate).alias("_worth"))
    bought = sales.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    sold = (bought.join(worth, "product_id")
                  .select("customer_id", (F.col("_worth") * F.col("_n")).alias("_points")))
    unsold = (worth.join(bought.select("product_id").distinct(), "product_id", "left_anti")
                   .select(F.lit(None).cast("string").alias("customer_id"), F.col("_worth").alias("_points")))
    return (sold.unionByName(unsold)
                .groupBy("customer_id").agg(F.sum("_points").alias("points")))


POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM menu m LEFT JOIN meal_sales s ON m.product_id = s.product_id
GROUP BY s.customer_id
"""


def promo_points(sales: DataFrame, members: DataFrame, menu: DataFrame, promo_days: int = 7,
                 rate: int = 10, bonus_rate: int = 20,
                 bonus_products: tuple[int, ...] = BONUS_PRODUCTS) -> DataFrame:
    """Members' points on orders strictly before the last day of the join month.

    The bonus rate applies to bonus products and to any order in the first
    ``promo_days`` days from joining (inclusive); bonuses do not stack.
    Orders before joining count at the normal rate.
    """
    pairs = (_member_pairs(sales, members)
             .where(F.col("order_date") < F.last_day("join_date"))
             .join(_menu(menu, "price"), "product_id", "left"))
    in_promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    bonus = F.col("product_id").isin(*bonus_products) | in_promo
    return pairs.groupBy("customer_id").agg(
        F.sum(_worth(F.col("price"), bonus, rate, bonus_rate) * F.col("_pairs")).alias("points"))


PROMO_POINTS_SQL = """
SELECT mb.customer_id,
       CAST(SUM(CASE WHEN s.product_id = 1
                       OR s.order_date BETWEEN mb.join_date AND mb.join_date + 6
                     THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM members mb JOIN meal_sales s ON s.customer_id = mb.customer_id
LEFT JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < last_day(mb.join_date)
GROUP BY mb.customer_id
"""


# ---------------------------------------------------------------- membership ledger

LEDGER_SCHEMA = make_schema(("customer_id", StringType()), ("order_date", DateType()),
                        ("product_name", StringType()), ("price", IntegerType()),
                        ("membership", StringType()))


def membership_ledger(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per sale (per matching members row), flagged ``Y`` from the join date on.

    Non-members, NULL order dates and NULL join dates are ``N``.  This is a
    row-level result, so the sales-members join is a shuffled left join;
    adaptive execution splits the partition of a very busy customer.
    """
    flagged = sales.join(members, "customer_id", "left")
    return (flagged.join(_menu(menu, "product_name", "price"), "product_id", "left")
                   .select("customer_id", "order_date", "product_name", "price",
                           F.when(F.col("order_date") >= F.col("join_date"), "Y")
                            .otherwise("N").alias("membership")))


MEMBERSHIP_LEDGER_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN s.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS membership
FROM meal_sales s LEFT JOIN members mb ON s.customer_id = mb.customer_id
LEFT JOIN menu m ON s.product_id = m.product_id
"""


def member_ranking(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """The membership ledger with ``ranking``: the dense rank of the order date
    among the customer's member purchases (``Y`` rows), NULL on ``N`` rows.

    Dates are ranked over the distinct (customer, day) pairs of member
    purchases, a handful of rows per customer, and joined back to the ledger
    on (customer, day).
    """
    ledger = membership_ledger(sales, members, menu)
    days = (ledger.where(F.col("membership") == "Y").select("customer_id", "order_date").distinct()
                  .withColumn("_rank", F.dense_rank().over(
                      Window.partitionBy("customer_id").orderBy("order_date"))))
    ranked = ledger.join(days, ["customer_id", "order_date"], "left")
    return ranked.select("customer_id", "order_date", "product_name", "price", "membership",
                         F.when(F.col("membership") == "Y", F.col("_rank")).cast("long").alias("ranking"))


MEMBER_RANKING_SQL = f"""
WITH ledger AS ({MEMBERSHIP_LEDGER_SQL})
SELECT customer_id, order_date, product_name, price, membership,
       CAST(CASE WHEN membership = 'Y'
                 THEN DENSE_RANK() OVER (PARTITION BY customer_id, membership ORDER BY order_date) END
            AS BIGINT) AS ranking
FROM ledger
"""


# ---------------------------------------------------------------- customer scores

SCORES = 5


def _score_limits(customers: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row with, per measure, the values from which the scores 2 to 5 are given.

    Customers are counted per distinct value first.  The counts are summed up in value
    order in two steps, within narrow ranges of values and over the ranges, so neither
    customers nor values are ever sorted in one task.
    """
    value = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), m.cast("long").alias("value"))
                                for name, m in measures.items()])).alias("_m")
    counted = (customers.select(value).groupBy("_m.measure", "_m.value").agg(F.count(F.lit(1)).alias("_n"))
                        .withColumn("_range", F.signum("value") * F.floor(F.log2(F.abs("value") + 1) * 64)))
    ranked = running_sum(counted, ["measure"], F.col("_range"), [F.col("value")], F.col("_n"), "_up_to")
    total = customers.select(F.count(F.lit(1))).scalar()
    smaller = (F.col("_up_to") - F.col("_n")) * SCORES
    return ranked.agg(*[F.min(F.when((F.col("measure") == name) & (smaller >= total * k), F.col("value")))
                        .alias(f"{name}_{k}") for name in measures for k in range(1, SCORES)])


def customer_scores(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every customer's last order, visit days and spend, each scored from 1 to 5.

    The score is 1 plus the number of whole fifths of all customers with a strictly
    smaller value, so the best fifth gets 5 and equal values get equal scores.  A customer
    without any order date counts as the least recent.  Rows of unknown or unpriced
    products add nothing to the spend; repeated rows add up.
    """
    days = (sales.join(_menu(menu, "price"), "product_id", "left")
                 .groupBy("customer_id", "order_date").agg(F.sum("price").alias("_spend")))
    customers = days.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("order_date").alias("visit_days"),
        F.coalesce(F.sum("_spend"), F.lit(0)).alias("total_spend"))
    since = F.datediff("last_order_date", F.lit("0001-01-01").cast("date"))
    measures = {"recency": F.coalesce(since, F.lit(-1)), "frequency": F.col("visit_days"), "spend": F.col("total_spend")}
    limits = _score_limits(customers, measures).select(F.struct("*")).scalar()
    scores = []
    for name, measure in measures.items():
        reached = [(measure >= limits[f"{name}_{k}"]).cast("int") for k in range(1, SCORES)]
        scores.append(sum((F.coalesce(r, F.lit(0)) for r in reached), F.lit(1)).alias(f"{name}_score"))
    return customers.select("customer_id", "last_order_date", "visit_days", "total_spend", *scores)


# ---------------------------------------------------------------- runners

def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, tables_dir, n) for n in names]


def run_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`total_spend` over the raw tables of ``tables_dir``.

    Sum of menu price over each customer's purchases; NULL when nothing is priced.
    """
    return total_spend(*_tables(spark, tables_dir, "meal_sales", "menu"))


def run_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`visit_days` over the raw tables of ``tables_dir``.

    Number of distinct days with a purchase, per customer (0 if every date is NULL).
    """
    return visit_days(*_tables(spark, tables_dir, "meal_sales"))


def run_first_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`first_items` over the raw tables of ``tables_dir``.

    Distinct product names each customer bought on their first day.
    """
    return first_items(*_tables(spark, tables_dir, "meal_sales", "menu"))


def run_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`top_items` over the raw tables of ``tables_dir``.

    The ``k`` most purchased products; ties go to the smaller id, NULL last.
    """
    return top_items(*_tables(spark, tables_dir, "meal_sales", "menu"))


def run_least_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`item_preference` over the raw tables of ``tables_dir``.

    Each customer's least (or, with ``most=True``, most) bought product names, ties kept.
    """
    return item_preference(*_tables(spark, tables_dir, "meal_sales", "menu"))


def run_most_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`item_preference` (most=True) over the raw tables of ``tables_dir``.

    Each customer's least (or, with ``most=True``, most) bought product names, ties kept.
    """
    return item_preference(*_tables(spark, tables_dir, "meal_sales", "menu"), most=True)


def run_first_after_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`first_after_joining` over the raw tables of ``tables_dir``.

    What each member bought on the first purchase day on or after joining.
    """
    return first_after_joining(*_tables(spark, tables_dir, "meal_sales", "members", "menu"))


def run_last_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`last_before_joining` over the raw tables of ``tables_dir``.

    What each member bought on the last purchase day before joining (pairs as above).
    """
    return last_before_joining(*_tables(spark, tables_dir, "meal_sales", "members", "menu"))


def run_spend_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`spend_before_joining` over the raw tables of ``tables_dir``.

    Distinct products and total spend of each member before joining.
    """
    return spend_before_joining(*_tables(spark, tables_dir, "meal_sales", "members", "menu"))


def run_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`points` over the raw tables of ``tables_dir``.

    Points per customer: price x ``bonus_rate`` for bonus products, else x ``rate``.
    """
    return points(*_tables(spark, tables_dir, "meal_sales", "menu"))


def run_promo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`promo_points` over the raw tables of ``tables_dir``.

    Members' points on orders strictly before the last day of the join month.
    """
    return promo_points(*_tables(spark, tables_dir, "meal_sales", "members", "menu"))


def run_member_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`member_ranking` over the raw tables of ``tables_dir``.

    The membership ledger with each member purchase's date rank.
    """
    return member_ranking(*_tables(spark, tables_dir, "meal_sales", "members", "menu"))


def run_membership_ledger_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole loyalty load: read the three raw tables under their declared
    schemas, build the membership ledger, and write it as a table that a rerun
    replaces.  Returns the written table."""
    sales, members, menu = _tables(spark, tables_dir, "meal_sales", "members", "menu")
    path = output_location(spark, tables_dir, "loyalty_membership_ledger")
    write_table(membership_ledger(sales, members, menu), path)
    return read_written(spark, path, LEDGER_SCHEMA)


def run_customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from 1 to 5 for every customer's recency, frequency and spend."""
    return customer_scores(*[load(spark, tables_dir, name) for name in ("meal_sales", "menu")])
