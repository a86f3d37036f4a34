"""Online marketplace: ingesting the raw exports, cleaning, enriching, and the KPIs.

Raw exports are not clean: an order appears once per exported state, a customer once per
address change, order lines are resent with another quantity, and times are text.  The
building blocks below turn them into current, typed tables:

* current orders: the state with the greatest ``updated_at`` per ``order_id``;
* current customers: the record with the greatest ``updated_at`` per ``customer_id``;
* kept lines: one line per order, product, seller and shipping limit, the survivor having
  the largest quantity, then price, then freight (NULL smallest).

All of it is aggregation and equi-joins; the seller that holds a tenth of all lines is
handled by map-side partial aggregation, and joins are left to adaptive execution, which
broadcasts only sides it has measured as small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import calendar_date, wallclock_from_text, year_month
from tallyframe.operators import windows
from tallyframe.operators.dedup import keep_preferred, latest_per_key
from tallyframe.session import read_table, shared_root
from tallyframe.tables.catalog import row_counts, store_table

ORDER_TIMES = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
LINE_KEYS = ["order_id", "product_id", "seller_id", "shipping_limit_date"]
LINE_PREFERENCE = ["quantity", "price", "freight_value"]
EXPORTS = [
    "mp_customers", "mp_orders", "mp_order_items", "mp_payments", "mp_products", "mp_sellers",
    "mp_geo",
]

# Exact decimal type used to add up double prices independently of the summation order.
EXACT_SUM = "decimal(38,10)"


# --- building blocks ---------------------------------------------------------------------


def _narrowed(df: DataFrame, keys: list[str], columns) -> DataFrame:
    # Rows equal in key and updated_at are copies, so projecting before picking the latest
    # state gives the same values while shuffling only the needed columns.
    if columns is None:
        return df
    wanted = keys + ["updated_at"] + [c for c in columns if c not in keys and c != "updated_at"]
    return df.select(*wanted)


def current_orders(orders: DataFrame, columns=None) -> DataFrame:
    """The latest exported state of each order (optionally only some columns)."""
    return latest_per_key(_narrowed(orders, ["order_id"], columns), ["order_id"])


def current_customers(customers: DataFrame, columns=None) -> DataFrame:
    """The latest record of each customer id (optionally only some columns)."""
    return latest_per_key(_narrowed(customers, ["customer_id"], columns), ["customer_id"])


def typed_orders(orders: DataFrame) -> DataFrame:
    """The five order time texts as ``timestamp_ntz`` plus the purchase ``year_month``."""
    return orders.withColumns({c: wallclock_from_text(c) for c in ORDER_TIMES}).withColumn(
        "year_month", year_month("order_purchase_timestamp")
    )


def kept_lines(items: DataFrame) -> DataFrame:
    """One order line per order, product, seller and shipping limit."""
    return keep_preferred(items, LINE_KEYS, LINE_PREFERENCE)


def line_costs(items: DataFrame) -> DataFrame:
    """Kept lines with ``tot_cost = quantity * price + freight_value``."""
    lines = kept_lines(items)
    return lines.withColumn(
        "tot_cost", F.col("quantity") * F.col("price") + F.col("freight_value")
    )


def item_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each kept line with its current, typed order (left join on ``order_id``)."""
    order_cols = typed_orders(current_orders(orders)).drop("updated_at")
    return line_costs(items).join(order_cols, "order_id", "left")


def order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each current, typed order with its customer's current record (left join)."""
    typed = typed_orders(current_orders(orders)).drop("updated_at")
    cust = current_customers(customers).drop("updated_at")
    return typed.join(cust, "customer_id", "left")


def customer_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Person and purchase month of each current order (not deduplicated further)."""
    person = current_customers(customers, ["customer_unique_id"]).select(
        "customer_id", "customer_unique_id"
    )
    months = current_orders(orders, ["customer_id", "order_purchase_timestamp"]).select(
        "customer_id", year_month(wallclock_from_text("order_purchase_timestamp")).alias("year_month")
    )
    return months.join(person, "customer_id", "left").select("customer_unique_id", "year_month")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-order cohort that orders again in each later month."""
    active = (
        customer_months(orders, customers)
        .dropna(subset=["customer_unique_id", "year_month"])
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("year_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "customer_unique_id")
        .groupBy("cohort_month", F.col("year_month").alias("active_month"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    offset = F.months_between(
        F.to_date("active_month", "yyyy-MM"), F.to_date("cohort_month", "yyyy-MM")
    ).cast("int")
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "active_month",
        offset.alias("month_offset"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def _delivered(orders: DataFrame) -> DataFrame:
    needed = [
        "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ]
    return current_orders(orders, needed).filter(
        F.lower(F.trim("order_status")) == F.lit("delivered")
    )


def delivery_delays(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, mean delivery days and late deliveries."""
    times = _delivered(orders).select(
        wallclock_from_text("order_purchase_timestamp").alias("bought"),
        wallclock_from_text("order_delivered_customer_date").alias("delivered"),
        wallclock_from_text("order_estimated_delivery_date").alias("promised"),
    ).dropna()
    days = F.datediff(F.to_date("delivered"), F.to_date("bought"))
    late = F.to_date("delivered") > F.to_date("promised")
    return times.groupBy(year_month("bought").alias("year_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(days).alias("avg_delivery_days"),
        F.count(F.when(late, 1)).alias("late_orders"),
    )


def seller_revenue(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lines, revenue and freight per seller, with the seller's city and state.

    Lines are aggregated per seller before the join, so the join sees one row per seller
    whatever the skew of the lines.
    """
    totals = kept_lines(items).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    return totals.join(
        sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left"
    )


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, distinct products and revenue per product category (NULL: unknown)."""
    lines = kept_lines(items).select("product_id", "price")
    cats = products.select("product_id", "product_category_name")
    return (
        lines.join(cats, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("product_id").alias("products"),
            F.sum("price").alias("revenue"),
        )
    )


def kpis(
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geo: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Eight headline totals in one row.

    Each table is aggregated on its own (distinct counts exactly, in two shuffle phases);
    the one-row results are unioned and folded into a single row, so no join is needed.
    """
    names = [
        "total_revenue", "total_quantity", "total_products", "total_customers",
        "total_sellers", "total_locations", "total_product_categories", "total_payment_methods",
    ]

    def one_row(df: DataFrame, **metrics) -> DataFrame:
        return df.agg(
            *[metrics[n].alias(n) if n in metrics else F.lit(None).alias(n) for n in names]
        ).select(*[F.col(n).cast("double" if n == "total_revenue" else "bigint") for n in names])

    lines = kept_lines(items)
    parts = [
        one_row(
            lines,
            total_revenue=F.round(F.sum(F.col("price").cast(EXACT_SUM)), 2),
            total_quantity=F.sum("quantity"),
        ),
        one_row(
            products,
            total_products=F.count_distinct("product_id"),
            total_product_categories=F.count_distinct("product_category_name"),
        ),
        one_row(customers, total_customers=F.count_distinct("customer_unique_id")),
        one_row(sellers, total_sellers=F.count_distinct("seller_id")),
        one_row(geo, total_locations=F.count_distinct("geolocation_zip_code_prefix")),
        one_row(payments, total_payment_methods=F.count_distinct("payment_type")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(n).alias(n) for n in names])


def order_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id`` → ``customer_unique_id`` for current orders of known customers."""
    person = current_customers(customers, ["customer_unique_id"]).select(
        "customer_id", "customer_unique_id"
    )
    return (
        current_orders(orders, ["customer_id"])
        .select("order_id", "customer_id")
        .join(person, "customer_id")
        .select("order_id", "customer_unique_id")
    )


def estimated_people() -> Column:
    """Estimated distinct people of a group: exact while they are few, within about 2% beyond."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", 14))


def approx_monthly_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct people ordering per purchase month."""
    return (
        customer_months(orders, customers)
        .dropna()
        .groupBy("year_month")
        .agg(estimated_people().alias("customers"))
    )


def approx_delivery_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per purchase month."""
    full = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    strict = {
        c: F.when(F.col(c).rlike(full), wallclock_from_text(c))
        for c in ["order_purchase_timestamp", "order_delivered_customer_date"]
    }
    times = _delivered(orders).select(
        strict["order_purchase_timestamp"].alias("bought"),
        strict["order_delivered_customer_date"].alias("delivered"),
    ).dropna()
    days = F.timestamp_diff("MICROSECOND", "bought", "delivered") / F.lit(86_400_000_000.0)
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (
        times.groupBy(year_month("bought").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("year_month", "orders", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_seller_buyers(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines (exact) and estimated distinct buying people per seller."""
    lines = items.select("order_id", "seller_id").join(order_person(orders, customers), "order_id")
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        estimated_people().alias("buyers"),
    )


def purchase_week_after(orders: DataFrame, days: int = 7) -> DataFrame:
    """Purchase date and the date ``days`` later, per exported order row."""
    bought = calendar_date("order_purchase_timestamp")
    return orders.select(
        "order_id", "updated_at", bought.alias("purchase_date"),
        F.date_add(bought, days).alias("week_after"),
    )


def days_early(orders: DataFrame) -> DataFrame:
    """Estimated minus delivered date in days (negative when late), per exported row."""
    return orders.select(
        "order_id",
        "updated_at",
        F.datediff(
            calendar_date("order_estimated_delivery_date"),
            calendar_date("order_delivered_customer_date"),
        ).alias("days_early"),
    )


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Exported order rows whose order has no line at all.

    The line side is reduced to its distinct order ids (map-side) before the anti join.
    """
    return orders.join(items.select("order_id").distinct(), "order_id", "left_anti")


def lines_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its catalogue id and category, unmatched lines kept."""
    cats = products.select(
        F.col("product_id").alias("catalog_product_id"), "product_category_name"
    )
    return items.select("order_id", "product_id", "seller_id", "price").join(
        cats, F.col("product_id") == F.col("catalog_product_id"), "left"
    )


def sellers_with_lines(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Right join of lines to listed sellers: every pair, plus sellers without lines.

    Written as an inner join plus the sellers that have no line, so the large, skewed line
    side is never the preserved side of an outer join: the inner join can broadcast the
    sellers or split a hot seller, and the anti join only sees distinct seller ids.
    """
    line_cols = items.select(
        "order_id", "product_id", F.col("seller_id").alias("line_seller_id"), "price"
    )
    listed = sellers.select("seller_id", "seller_city")
    pairs = line_cols.join(listed, F.col("line_seller_id") == F.col("seller_id"), "inner")
    lonely = listed.join(
        items.select("seller_id").distinct(), "seller_id", "left_anti"
    ).select(
        F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("line_seller_id"),
        F.lit(None).cast("double").alias("price"),
        "seller_id",
        "seller_city",
    )
    return pairs.unionByName(lonely)


def distinct_points(geo: DataFrame) -> DataFrame:
    """Geolocation points without whole-row duplicates."""
    return geo.distinct()


PAYMENT_ORDER = [("order_id", True), ("payment_sequential", True)]


def payment_numbers(payments: DataFrame) -> DataFrame:
    """Every payment numbered 1..n by order id and sequence over the whole table."""
    cols = payments.select("order_id", "payment_sequential", "payment_value")
    return windows.global_row_number(cols, PAYMENT_ORDER, name="rn")


def payment_running_total(payments: DataFrame) -> DataFrame:
    """Running total of payment value by order id and sequence over the whole table."""
    cols = payments.select("order_id", "payment_sequential", "payment_value")
    return windows.global_running_sum(cols, PAYMENT_ORDER, "payment_value", name="running_value")


# --- jobs over a folder of tables --------------------------------------------------------


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each raw export as a named table (replacing earlier loads) and report counts."""
    root = shared_root(spark)
    stored = {name: store_table(spark, _t(spark, folder, name), name, root) for name in EXPORTS}
    return row_counts(stored)


def ingest_csv_exports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Store CSV exports (header line, types inferred from the values) as named tables."""
    root = shared_root(spark)
    stored = {
        name: store_table(
            spark, spark.read.options(header=True, inferSchema=True).csv(path), name, root
        )
        for name, path in paths.items()
    }
    return row_counts(stored)


def order_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five order time texts as ``timestamp_ntz`` plus the purchase ``year_month``."""
    typed = typed_orders(_t(spark, folder, "mp_orders")).select(
        "order_id", "customer_id", "order_status", *ORDER_TIMES, "updated_at", "year_month"
    )
    return store_table(spark, typed, "mp_orders", shared_root(spark))


def item_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """One order line per order, product, seller and shipping limit."""
    return store_table(
        spark, kept_lines(_t(spark, folder, "mp_order_items")), "mp_order_items", shared_root(spark)
    )


def item_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with ``tot_cost = quantity * price + freight_value``."""
    return store_table(
        spark, line_costs(_t(spark, folder, "mp_order_items")), "mp_order_items", shared_root(spark)
    )


def item_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept line with its current, typed order (left join on ``order_id``)."""
    wide = item_orders(_t(spark, folder, "mp_order_items"), _t(spark, folder, "mp_orders"))
    return store_table(spark, wide, "mp_item_orders", shared_root(spark))


def order_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each current, typed order with its customer's current record (left join)."""
    wide = order_customers(_t(spark, folder, "mp_orders"), _t(spark, folder, "mp_customers"))
    return store_table(spark, wide, "mp_order_customers", shared_root(spark))


def customer_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Person and purchase month of each current order (not deduplicated further)."""
    rows = customer_months(_t(spark, folder, "mp_orders"), _t(spark, folder, "mp_customers"))
    return store_table(spark, rows, "mp_customer_months", shared_root(spark))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order cohort that orders again in each later month."""
    return cohort_retention(_t(spark, folder, "mp_orders"), _t(spark, folder, "mp_customers"))


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, their value and its share of the month's value, per purchase month and type."""
    months = current_orders(orders, ["order_purchase_timestamp"]).select(
        "order_id", year_month(wallclock_from_text("order_purchase_timestamp")).alias("year_month")
    )
    mix = (
        payments.join(months, "order_id")
        .groupBy("year_month", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(F.col("payment_value").cast(EXACT_SUM)).alias("value"))
        .withColumn("payment_value", F.col("value").cast("double"))
    )
    # one row per month and type by now
    whole = F.sum("value").over(Window.partitionBy("year_month")).cast("double")
    share = F.when(whole != 0, F.col("payment_value") / whole)
    return mix.withColumn("share", share).drop("value")


def payment_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, their value and its share of the month's value, per purchase month and type."""
    return payment_mix(_t(spark, folder, "mp_payments"), _t(spark, folder, "mp_orders"))


def delivery_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: delivered orders, mean delivery days and late deliveries."""
    return delivery_delays(_t(spark, folder, "mp_orders"))


def seller_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue and freight per seller, with the seller's city and state."""
    return seller_revenue(_t(spark, folder, "mp_order_items"), _t(spark, folder, "mp_sellers"))


def category_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct products and revenue per product category (NULL: unknown)."""
    return category_revenue(_t(spark, folder, "mp_order_items"), _t(spark, folder, "mp_products"))


def kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight headline totals in one row."""
    return kpis(
        *[_t(spark, folder, n) for n in
          ["mp_order_items", "mp_products", "mp_customers", "mp_sellers", "mp_geo", "mp_payments"]]
    )


def approx_monthly_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people ordering per purchase month (HyperLogLog++ sketches)."""
    return approx_monthly_customers(_t(spark, folder, "mp_orders"), _t(spark, folder, "mp_customers"))


def approx_delivery_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per purchase month."""
    return approx_delivery_quantiles(_t(spark, folder, "mp_orders"))


def approx_seller_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines (exact) and estimated distinct buying people per seller."""
    return approx_seller_buyers(
        _t(spark, folder, "mp_order_items"), _t(spark, folder, "mp_orders"),
        _t(spark, folder, "mp_customers"),
    )


def purchase_week_after_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase date and the date ``days`` later, per exported order row."""
    return purchase_week_after(_t(spark, folder, "mp_orders"))


def days_early_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated minus delivered date in days (negative when late), per exported row."""
    return days_early(_t(spark, folder, "mp_orders"))


def orders_without_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exported order rows whose order has no line at all."""
    return orders_without_lines(_t(spark, folder, "mp_orders"), _t(spark, folder, "mp_order_items"))


def lines_with_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its catalogue id and category, unmatched lines kept."""
    return lines_with_category(_t(spark, folder, "mp_order_items"), _t(spark, folder, "mp_products"))


def sellers_with_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Right join of lines to listed sellers: every pair, plus sellers without lines."""
    return sellers_with_lines(_t(spark, folder, "mp_order_items"), _t(spark, folder, "mp_sellers"))


def distinct_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation points without whole-row duplicates."""
    return distinct_points(_t(spark, folder, "mp_geo"))


def payment_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment numbered 1..n by order id and sequence over the whole table."""
    return payment_numbers(_t(spark, folder, "mp_payments"))


def payment_running_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of payment value by order id and sequence over the whole table."""
    return payment_running_total(_t(spark, folder, "mp_payments"))


# --- reference SQL (DuckDB), over views named after the input tables ----------------------


def _ts_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        f"( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') THEN TRY_CAST({c} AS TIMESTAMP) END"
    )


CURRENT_ORDERS_SQL = (
    "SELECT * FROM mp_orders "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"
)
CURRENT_CUSTOMERS_SQL = (
    "SELECT * FROM mp_customers "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1"
)
_TYPED_TIMES_SQL = ", ".join(f"{_ts_sql(c)} AS {c}" for c in ORDER_TIMES)
_KEPT_LINES_SQL = (
    "SELECT * FROM mp_order_items QUALIFY row_number() OVER (PARTITION BY order_id, "
    "product_id, seller_id, shipping_limit_date ORDER BY quantity DESC NULLS LAST, "
    "price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1"
)

ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id, customer_id, order_status, {_TYPED_TIMES_SQL}, updated_at,
       strftime({_ts_sql('order_purchase_timestamp')}, '%Y-%m') AS year_month
FROM mp_orders
"""

ITEM_DEDUP_SQL = _KEPT_LINES_SQL

ITEM_COSTS_SQL = (
    f"SELECT *, quantity * price + freight_value AS tot_cost FROM ({_KEPT_LINES_SQL})"
)

_TYPED_CURRENT_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, {_TYPED_TIMES_SQL},
       strftime({_ts_sql('order_purchase_timestamp')}, '%Y-%m') AS year_month
FROM ({CURRENT_ORDERS_SQL})
"""

ITEM_ORDERS_SQL = f"""
SELECT l.*, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, o.year_month
FROM ({ITEM_COSTS_SQL}) l LEFT JOIN ({_TYPED_CURRENT_ORDERS_SQL}) o USING (order_id)
"""

ORDER_CUSTOMERS_SQL = f"""
SELECT o.customer_id, o.order_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, o.year_month, c.customer_unique_id,
       c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM ({_TYPED_CURRENT_ORDERS_SQL}) o LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c USING (customer_id)
"""

CUSTOMER_MONTHS_SQL = f"""
SELECT customer_unique_id, year_month FROM ({ORDER_CUSTOMERS_SQL})
"""

PAYMENT_MIX_SQL = f"""
WITH mix AS (
  SELECT year_month, payment_type, count(*) AS payments,
         sum(CAST(payment_value AS DECIMAL(38,10))) AS value
  FROM mp_payments JOIN (
    SELECT order_id, year_month FROM ({ORDER_TIMESTAMPS_SQL})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1) USING (order_id)
  GROUP BY ALL)
SELECT year_month, payment_type, payments, CAST(value AS DOUBLE) AS payment_value,
       CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS share
FROM mix
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_unique_id, year_month FROM ({CUSTOMER_MONTHS_SQL})
  WHERE customer_unique_id IS NOT NULL AND year_month IS NOT NULL),
first AS (SELECT customer_unique_id, min(year_month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month, a.year_month AS active_month,
       CAST(date_diff('month', strptime(f.cohort_month, '%Y-%m'),
                      strptime(a.year_month, '%Y-%m')) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN first f USING (customer_unique_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, a.year_month, s.cohort_size
"""

DELIVERY_DELAYS_SQL = f"""
WITH t AS (
  SELECT {_ts_sql('order_purchase_timestamp')} AS bought,
         {_ts_sql('order_delivered_customer_date')} AS delivered,
         {_ts_sql('order_estimated_delivery_date')} AS promised
  FROM ({CURRENT_ORDERS_SQL}) WHERE lower(trim(order_status)) = 'delivered')
SELECT strftime(bought, '%Y-%m') AS year_month, count(*) AS delivered_orders,
       avg(date_diff('day', CAST(bought AS DATE), CAST(delivered AS DATE))) AS avg_delivery_days,
       count(*) FILTER (WHERE CAST(delivered AS DATE) > CAST(promised AS DATE)) AS late_orders
FROM t WHERE bought IS NOT NULL AND delivered IS NOT NULL AND promised IS NOT NULL
GROUP BY 1
"""

SELLER_REVENUE_SQL = f"""
SELECT l.seller_id, count(*) AS line_count, sum(price) AS revenue,
       sum(freight_value) AS freight, any_value(s.seller_city) AS seller_city,
       any_value(s.seller_state) AS seller_state
FROM ({_KEPT_LINES_SQL}) l LEFT JOIN mp_sellers s USING (seller_id) GROUP BY l.seller_id
"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.product_category_name, count(*) AS line_count,
       count(DISTINCT l.product_id) AS products, sum(l.price) AS revenue
FROM ({_KEPT_LINES_SQL}) l LEFT JOIN mp_products p USING (product_id) GROUP BY 1
"""

KPIS_SQL = f"""
SELECT CAST(round(sum(CAST(price AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       (SELECT count(DISTINCT product_id) FROM mp_products) AS total_products,
       (SELECT count(DISTINCT customer_unique_id) FROM mp_customers) AS total_customers,
       (SELECT count(DISTINCT seller_id) FROM mp_sellers) AS total_sellers,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM mp_geo) AS total_locations,
       (SELECT count(DISTINCT product_category_name) FROM mp_products)
           AS total_product_categories,
       (SELECT count(DISTINCT payment_type) FROM mp_payments) AS total_payment_methods
FROM ({_KEPT_LINES_SQL})
"""

_DATE_SQL = "CAST({} AS DATE)"

PURCHASE_WEEK_AFTER_SQL = f"""
SELECT order_id, updated_at, CAST({_ts_sql('order_purchase_timestamp')} AS DATE) AS purchase_date,
       CAST(CAST({_ts_sql('order_purchase_timestamp')} AS DATE) + INTERVAL 7 DAY AS DATE) AS week_after
FROM mp_orders
"""

DAYS_EARLY_SQL = f"""
SELECT order_id, updated_at,
       CAST(date_diff('day', CAST({_ts_sql('order_delivered_customer_date')} AS DATE),
                      CAST({_ts_sql('order_estimated_delivery_date')} AS DATE)) AS INTEGER) AS days_early
FROM mp_orders
"""

ORDERS_WITHOUT_LINES_SQL = (
    "SELECT * FROM mp_orders o WHERE NOT EXISTS "
    "(SELECT 1 FROM mp_order_items i WHERE i.order_id = o.order_id)"
)

LINES_WITH_CATEGORY_SQL = """
SELECT i.order_id, i.product_id, i.seller_id, i.price, p.product_id AS catalog_product_id,
       p.product_category_name
FROM mp_order_items i LEFT JOIN mp_products p ON i.product_id = p.product_id
"""

SELLERS_WITH_LINES_SQL = """
SELECT i.order_id, i.product_id, i.seller_id AS line_seller_id, i.price, s.seller_id,
       s.seller_city
FROM mp_order_items i RIGHT JOIN mp_sellers s ON i.seller_id = s.seller_id
"""

DISTINCT_POINTS_SQL = "SELECT DISTINCT * FROM mp_geo"

PAYMENT_NUMBERS_SQL = """
SELECT order_id, payment_sequential, payment_value,
       CAST(row_number() OVER (ORDER BY order_id, payment_sequential) AS INTEGER) AS rn
FROM mp_payments
"""

PAYMENT_RUNNING_TOTAL_SQL = """
SELECT order_id, payment_sequential, payment_value,
       sum(payment_value) OVER (ORDER BY order_id, payment_sequential
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_value
FROM mp_payments
"""

INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in EXPORTS
)
