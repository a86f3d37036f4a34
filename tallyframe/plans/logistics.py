"""Marketplace orders on the way: where they went, what else was under way, and who is near.

* the customer address that was valid when an order was bought;
* how many other orders of a seller were under way at the same time;
* a seller's revenue over the last 30 days;
* the nearest seller of each customer zip prefix.

Sellers and customers of any size are spread over all tasks (see ``operators.timelines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import calendar_date, wallclock_from_text
from tallyframe.operators import timelines
from tallyframe.operators.nearest import nearest_places
from tallyframe.plans import market, purchases
from tallyframe.session import read_table

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def order_addresses(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each current order with the customer address that was valid when it was bought."""
    bought = market.current_orders(orders, ["customer_id", "order_purchase_timestamp"]).select(
        "order_id", "customer_id", wallclock_from_text("order_purchase_timestamp").alias("purchased_at")
    )
    addresses = customers.select("customer_id", "updated_at", *ADDRESS)
    joined = timelines.as_of_join(bought, addresses, "customer_id", "purchased_at", "updated_at", "address")
    return joined.select(
        "order_id", "customer_id", "purchased_at", F.col("address.updated_at").alias("valid_from"), *[f"address.{c}" for c in ADDRESS]
    )


def seller_overlap(items: DataFrame, orders: DataFrame) -> DataFrame:
    """How many of the seller's other orders were under way while each of its orders was."""
    times = ["order_purchase_timestamp", "order_delivered_customer_date"]
    under_way = market.current_orders(orders, times).select(
        "order_id", *[wallclock_from_text(c).alias(name) for c, name in zip(times, ("purchased_at", "delivered_at"))]
    )
    sold = items.select("seller_id", "order_id").distinct()
    spans = sold.join(under_way.where("delivered_at > purchased_at"), "order_id").select("seller_id", "order_id", "purchased_at", "delivered_at")
    return timelines.overlap_counts(spans, "seller_id", "purchased_at", "delivered_at", "overlapping_orders")


def seller_rolling(items: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Revenue of each seller on each day with sales, and over the ``days`` that end with it.

    Lines are added up per day first, on every partition before the shuffle.  The window then sees
    one row for each day at most, however many lines a seller has.
    """
    bought = market.current_orders(orders, ["order_purchase_timestamp"]).select(
        "order_id", calendar_date("order_purchase_timestamp").alias("day")
    )
    daily = (
        market.kept_lines(items)
        .select("order_id", "seller_id", "price")
        .join(bought.where("day is not null"), "order_id")
        .groupBy("seller_id", "day")
        .agg(F.count("*").alias("lines"), F.sum(F.col("price").cast(market.EXACT_SUM)).alias("sold"))
    )
    last = Window.partitionBy("seller_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select(
        "seller_id",
        "day",
        F.col("sold").cast("double").alias("revenue"),
        F.sum("lines").over(last).alias(f"lines_{days}d"),
        F.sum("sold").over(last).cast("double").alias(f"revenue_{days}d"),
    )


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """The nearest seller of every customer zip prefix; prefixes without a place have none."""
    places = purchases.zip_places(geo)
    wanted = customers.select(F.col("customer_zip_code_prefix").alias("zip")).where("zip is not null").distinct()
    shops = sellers.select(F.col("seller_zip_code_prefix").alias("zip"), F.col("seller_id").alias("name")).join(places, "zip")
    found = nearest_places(wanted.join(places, "zip").withColumnRenamed("zip", "id"), shops.drop("zip"))
    return wanted.join(found.withColumnRenamed("id", "zip"), "zip", "left").toDF("customer_zip_code_prefix", "seller_id", "km")


# --- jobs over a folder of tables --------------------------------------------------------


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def order_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the customer address that was valid when it was bought."""
    return order_addresses(*_tables(spark, folder, "mp_orders", "mp_customers"))


def seller_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the seller's other orders were under way while each of its orders was."""
    return seller_overlap(*_tables(spark, folder, "mp_order_items", "mp_orders"))


def seller_rolling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each seller on each day with sales, and over the last 30 days."""
    return seller_rolling(*_tables(spark, folder, "mp_order_items", "mp_orders"))


def nearest_sellers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest seller of every customer zip prefix."""
    return nearest_sellers(*_tables(spark, folder, "mp_customers", "mp_sellers", "mp_geo"))


# --- reference SQL (DuckDB), over views named after the input tables ----------------------

_BOUGHT_SQL = f"""
SELECT order_id, customer_id, order_purchase_timestamp AS purchased_at, order_delivered_customer_date AS delivered_at
FROM ({market.ORDER_TIMESTAMPS_SQL}) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""

ORDER_ADDRESSES_SQL = f"""
SELECT o.order_id, o.customer_id, o.purchased_at, c.updated_at AS valid_from,
       c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM ({_BOUGHT_SQL}) o ASOF LEFT JOIN (SELECT DISTINCT * FROM mp_customers) c
ON o.customer_id = c.customer_id AND o.purchased_at >= c.updated_at
"""

SELLER_OVERLAP_SQL = f"""
WITH span AS (
  SELECT DISTINCT seller_id, order_id, purchased_at, delivered_at
  FROM mp_order_items JOIN ({_BOUGHT_SQL}) USING (order_id) WHERE delivered_at > purchased_at)
SELECT a.seller_id, a.order_id, a.purchased_at, a.delivered_at, count(*) - 1 AS overlapping_orders
FROM span a JOIN span b ON a.seller_id = b.seller_id AND b.purchased_at < a.delivered_at AND b.delivered_at > a.purchased_at
GROUP BY ALL
"""

SELLER_ROLLING_SQL = f"""
WITH daily AS (
  SELECT seller_id, CAST(purchased_at AS DATE) AS day, count(*) AS lines, sum(CAST(price AS DECIMAL(38,10))) AS sold
  FROM ({market.ITEM_DEDUP_SQL}) JOIN ({_BOUGHT_SQL}) USING (order_id) WHERE purchased_at IS NOT NULL GROUP BY ALL)
SELECT seller_id, day, CAST(sold AS DOUBLE) AS revenue, CAST(sum(lines) OVER w AS BIGINT) AS lines_30d,
       CAST(sum(sold) OVER w AS DOUBLE) AS revenue_30d
FROM daily WINDOW w AS (PARTITION BY seller_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

NEAREST_SELLERS_SQL = """
WITH place AS (
  SELECT zip, avg(lat) AS lat, avg(lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM mp_geo)
  GROUP BY zip),
pair AS (
  SELECT a.zip, seller_id, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km
  FROM place a, mp_sellers JOIN place b ON b.zip = seller_zip_code_prefix)
SELECT customer_zip_code_prefix, seller_id, km
FROM (SELECT DISTINCT customer_zip_code_prefix FROM mp_customers WHERE customer_zip_code_prefix IS NOT NULL)
LEFT JOIN (SELECT * FROM pair QUALIFY row_number() OVER (PARTITION BY zip ORDER BY km, seller_id) = 1)
ON zip = customer_zip_code_prefix
"""
