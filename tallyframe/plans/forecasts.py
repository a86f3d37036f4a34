"""Forecasts of what each product category will sell in the coming months.

A category's usual month is the median of its last months, each freed of the season that all categories
share; the forecast is that usual month in the season of the month to come.  A median is not moved by
single months with unusual sales, which most categories have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import wallclock_from_text
from tallyframe.plans import market
from tallyframe.session import checkpointed, read_table

#: Months that are forecast, and the months before them from which the forecast is learned.
AHEAD, LEARNED = 6, 24


def monthly_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each category (null is one too) in each month in which it sold; lines without a month drop out."""
    bought = market.current_orders(orders, ["order_purchase_timestamp"]).select(
        "order_id", F.trunc(wallclock_from_text("order_purchase_timestamp"), "month").alias("month")
    )
    return (
        market.kept_lines(items)
        .select("order_id", "product_id", "price")
        .join(bought.where("month is not null"), "order_id")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("product_category_name", "month")
        .agg(F.coalesce(F.sum(F.col("price").cast(market.EXACT_SUM)).cast("double"), F.lit(0.0)).alias("revenue"))
    )


def sales_forecast(monthly: DataFrame) -> DataFrame:
    """Revenue and forecast of each category in the last ``AHEAD`` months, learned from earlier months only.

    Months without sales count as 0, and so do forecasts without any earlier month.
    """
    monthly = checkpointed(monthly)
    last = F.max("month")
    first, held_out, last = monthly.agg(
        F.greatest(F.min("month"), F.add_months(last, 1 - AHEAD - LEARNED)), F.add_months(last, 1 - AHEAD), last
    ).first()
    months = F.sequence(
        F.least(F.lit(first).cast("date"), F.lit(held_out).cast("date")), F.lit(last).cast("date"), F.expr("interval 1 month")
    )
    sold = F.map_from_entries(F.collect_list(F.struct("month", "revenue")))  # one entry a month
    every = (
        monthly.groupBy("product_category_name")
        .agg(sold.alias("sold"))
        .select("product_category_name", "sold", F.explode(months).alias("month"))
        .withColumn("revenue", F.coalesce(F.try_element_at("sold", "month"), F.lit(0.0)))
        .select("product_category_name", "month", F.month("month").alias("season"), "revenue")
    )
    past = every.where(F.col("month") < F.lit(held_out).cast("date"))
    average = past.agg(F.avg("revenue")).scalar()
    seasons = past.groupBy("season").agg(F.avg("revenue").alias("usual")).select(
        "season", F.try_divide("usual", average).alias("factor")
    )
    factor = F.when(F.col("factor") > 0, F.col("factor")).otherwise(1.0)
    learned = F.when(F.col("month") < F.lit(held_out).cast("date"), F.col("revenue") / factor)
    usual = F.median(learned).over(Window.partitionBy("product_category_name"))  # at most AHEAD + LEARNED rows
    return (
        every.join(seasons, "season", "left")
        .withColumn("forecast", F.coalesce(usual * factor, F.lit(0.0)))
        .where(F.col("month") >= F.lit(held_out).cast("date"))
        .select("product_category_name", F.date_format("month", "yyyy-MM").alias("year_month"), "revenue", "forecast")
    )


def sales_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's revenue in the last six months from the months before, beside what was sold."""
    names = ("mp_order_items", "mp_orders", "mp_products")
    return sales_forecast(monthly_revenue(*(read_table(spark, folder, name) for name in names)))


MONTHLY_REVENUE_SQL = f"""
SELECT product_category_name, year_month, coalesce(CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue
FROM ({market.ITEM_DEDUP_SQL}) JOIN (SELECT order_id, year_month FROM ({market.ORDER_TIMESTAMPS_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1) USING (order_id)
LEFT JOIN (SELECT product_id, product_category_name FROM mp_products) USING (product_id)
WHERE year_month IS NOT NULL GROUP BY ALL
"""
