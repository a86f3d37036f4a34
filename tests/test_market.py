"""Marketplace ETL and KPIs against DuckDB; approximate queries against exact answers."""

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import market
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (market.order_timestamps_job, market.ORDER_TIMESTAMPS_SQL),
    (market.item_dedup_job, market.ITEM_DEDUP_SQL),
    (market.payment_mix_job, market.PAYMENT_MIX_SQL),
    (market.item_costs_job, market.ITEM_COSTS_SQL),
    (market.item_orders_job, market.ITEM_ORDERS_SQL),
    (market.order_customers_job, market.ORDER_CUSTOMERS_SQL),
    (market.customer_months_job, market.CUSTOMER_MONTHS_SQL),
    (market.cohort_retention_job, market.COHORT_RETENTION_SQL),
    (market.delivery_delays_job, market.DELIVERY_DELAYS_SQL),
    (market.seller_revenue_job, market.SELLER_REVENUE_SQL),
    (market.category_revenue_job, market.CATEGORY_REVENUE_SQL),
    (market.kpis_job, market.KPIS_SQL),
    (market.purchase_week_after_job, market.PURCHASE_WEEK_AFTER_SQL),
    (market.days_early_job, market.DAYS_EARLY_SQL),
    (market.orders_without_lines_job, market.ORDERS_WITHOUT_LINES_SQL),
    (market.lines_with_category_job, market.LINES_WITH_CATEGORY_SQL),
    (market.sellers_with_lines_job, market.SELLERS_WITH_LINES_SQL),
    (market.distinct_points_job, market.DISTINCT_POINTS_SQL),
    (market.payment_numbers_job, market.PAYMENT_NUMBERS_SQL),
    (market.payment_running_total_job, market.PAYMENT_RUNNING_TOTAL_SQL),
    (market.ingest_job, market.INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb(request, spark, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_survivor_prefers_quantity_then_price_then_freight(spark):
    rows = [
        ("o", "p", "s", None, 1, 5.0, 1.0),
        ("o", "p", "s", None, 2, None, 0.0),
        ("o", "p", "s", None, 2, 1.0, None),
        ("o", "p", "s", None, None, 99.0, 99.0),
    ]
    items = spark.createDataFrame(
        rows,
        "order_id string, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "quantity int, price double, freight_value double",
    )
    got = market.kept_lines(items).collect()
    assert len(got) == 1 and (got[0].quantity, got[0].price, got[0].freight_value) == (2, 1.0, None)


def test_approx_monthly_customers_within_bound(spark, sf001):
    orders, customers = (market._t(spark, sf001, n) for n in ["mp_orders", "mp_customers"])
    exact = {
        r.year_month: r.n
        for r in market.customer_months(orders, customers).dropna()
        .groupBy("year_month").agg(F.count_distinct("customer_unique_id").alias("n")).collect()
    }
    got = {r.year_month: r.customers for r in market.approx_monthly_customers_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_seller_buyers_within_bound(spark, sf001):
    items, orders, customers = (
        market._t(spark, sf001, n) for n in ["mp_order_items", "mp_orders", "mp_customers"]
    )
    lines = items.join(market.order_person(orders, customers), "order_id")
    exact = {
        r.seller_id: (r.lines, r.n)
        for r in lines.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_unique_id").alias("n")
        ).collect()
    }
    got = {r.seller_id: (r.lines, r.buyers) for r in market.approx_seller_buyers_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (lines_exact, n) in exact.items():
        assert got[k][0] == lines_exact and abs(got[k][1] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = market.approx_delivery_quantiles_job(spark, sf001).collect()
    orders = market._t(spark, sf001, "mp_orders")
    full = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    times = market._delivered(orders).select(
        F.when(F.col("order_purchase_timestamp").rlike(full), market.wallclock_from_text("order_purchase_timestamp")).alias("b"),
        F.when(F.col("order_delivered_customer_date").rlike(full), market.wallclock_from_text("order_delivered_customer_date")).alias("d"),
    ).dropna()
    per_month: dict[str, list[float]] = {}
    for r in times.collect():
        per_month.setdefault(r.b.strftime("%Y-%m"), []).append((r.d - r.b).total_seconds() / 86400)
    assert {r.year_month for r in got} == set(per_month)
    for r in got:
        values = sorted(per_month[r.year_month])
        n = len(values)
        assert r.orders == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_ingest_rerun_replaces_tables(spark, sf001):
    first = {r.table_name: r.row_count for r in market.ingest_job(spark, sf001).collect()}
    second = {r.table_name: r.row_count for r in market.ingest_job(spark, sf001).collect()}
    assert first == second
    assert spark.table(f"{spark.catalog.currentDatabase()}.mp_geo").count() == first["mp_geo"]


def test_ingest_from_csv_exports(spark, sf001, tmp_path):
    geo = market._t(spark, sf001, "mp_geo")
    path = str(tmp_path / "geo_csv")
    geo.write.option("header", True).csv(path)
    got = market.ingest_csv_exports(spark, {"mp_geo_csv": path}).collect()
    assert [(r.table_name, r.row_count, r.column_count) for r in got] == [("mp_geo_csv", geo.count(), 5)]


def test_estimates_of_small_groups_stay_within_five_percent(spark):
    people = spark.range(45_000).selectExpr("id % 3000 AS shop", "md5(cast(id AS string)) AS customer_unique_id")
    worst = people.groupBy("shop").agg(market.estimated_people().alias("n")).selectExpr("max(abs(n - 15))").first()[0]
    assert worst < 0.05 * 15
