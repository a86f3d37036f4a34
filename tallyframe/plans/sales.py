"""Marketplace sales at every level of detail, and how many people two months share.

Both jobs reduce the orders to a small table first and answer from that: subtotals from the sums of
the finest groups, shared customers from one stored summary per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import wallclock_from_text, year_month
from tallyframe.plans import market
from tallyframe.session import read_table, shared_root
from tallyframe.tables.catalog import store_table

LEVELS = {"customer_state": "all_states", "product_category_name": "all_categories", "year_month": "all_months"}
#: Up to 2 to the power of this many people are counted exactly; the error beyond is below 1%.
SKETCH_BITS = 14


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and revenue by state, category and month, with all subtotals and the grand total.

    An order has one state and one month, so it counts once for each of its categories where these are
    kept apart, and once in all where they are pooled.  One row of each order is marked for that, and
    every level is then a sum over the finest groups, without counting distinct orders eight times.
    """
    states = market.current_customers(customers, ["customer_state"]).select("customer_id", "customer_state")
    bought = market.current_orders(orders, ["customer_id", "order_purchase_timestamp"]).select(
        "order_id", "customer_id", year_month(wallclock_from_text("order_purchase_timestamp")).alias("year_month")
    )
    by_order = (
        market.kept_lines(items)
        .select("order_id", "product_id", "price")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_id", "product_category_name")
        .agg(F.count("*").alias("lines"), F.sum(F.col("price").cast(market.EXACT_SUM)).alias("sold"))
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category_name")) == 1
    finest = (
        by_order.withColumn("first", first.cast("int"))
        .join(bought, "order_id", "left")
        .join(states, "customer_id", "left")
        .groupBy(*LEVELS)
        .agg(F.sum("lines").alias("lines"), F.sum("sold").alias("sold"), F.count("*").alias("apart"), F.sum("first").alias("pooled"))
    )
    pooled = {flag: (F.grouping(level) == 1).alias(flag) for level, flag in LEVELS.items()}
    orders_ = F.when(F.grouping("product_category_name") == 1, F.sum("pooled")).otherwise(F.sum("apart"))
    return finest.cube(*LEVELS).agg(
        *pooled.values(), F.sum("lines").alias("line_count"), orders_.alias("orders"), F.sum("sold").cast("double").alias("revenue")
    )


def monthly_summaries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One theta sketch per purchase month of the people who ordered in it."""
    people = market.customer_months(orders, customers).dropna()
    return people.groupBy("year_month").agg(F.theta_sketch_agg("customer_unique_id", SKETCH_BITS).alias("people"))


def month_overlap(summaries: DataFrame) -> DataFrame:
    """About how many people ordered in both of any two months, from the summaries alone."""
    month = F.to_date("year_month", "yyyy-MM")
    latest = summaries.agg(F.max(month)).scalar()
    later = F.sequence(F.add_months(month, 1), latest, F.expr("interval 1 month"))
    first = summaries.where(month < latest).select(
        F.col("year_month").alias("first_month"), F.col("people").alias("before"), F.explode(later).alias("month")
    )
    second = summaries.select(F.col("year_month").alias("second_month"), F.col("people").alias("after"), month.alias("month"))
    shared = F.theta_sketch_estimate(F.theta_intersection("before", "after"))
    return first.join(second, "month").select("first_month", "second_month", shared.alias("shared_customers"))


def sales_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by customer state, product category and purchase month, with all subtotals."""
    names = ("mp_order_items", "mp_orders", "mp_customers", "mp_products")
    return sales_cube(*(read_table(spark, folder, name) for name in names))


def month_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each month's customers, and estimate from these how many any two months share."""
    summaries = monthly_summaries(read_table(spark, folder, "mp_orders"), read_table(spark, folder, "mp_customers"))
    return month_overlap(store_table(spark, summaries, "mp_monthly_customers", shared_root(spark)))


SALES_CUBE_SQL = f"""
SELECT customer_state, product_category_name, year_month, grouping(customer_state) = 1 AS all_states,
       grouping(product_category_name) = 1 AS all_categories, grouping(year_month) = 1 AS all_months,
       count(*) AS line_count, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM ({market.ITEM_DEDUP_SQL}) LEFT JOIN (SELECT order_id, customer_state, year_month FROM ({market.ORDER_CUSTOMERS_SQL})) USING (order_id)
LEFT JOIN (SELECT product_id, product_category_name FROM mp_products) USING (product_id)
GROUP BY CUBE (customer_state, product_category_name, year_month)
"""
