"""Jobs on versioned tables: row changes, schema changes, history and time travel.

The lifecycle scenario runs a one-column table ``t(id int)`` through every kind of change,
with ``S`` the set of restaurant menu product ids:

    0 create empty            4 merge S on id (matched replaced, unmatched inserted)
    1 insert S                5 restore version 2
    2 delete id % 3 = 1       6 merge S again
    3 update id = id + 1000000 where id % 3 = 2

A supplied clock can pin commit times (version ``v`` at a base time plus ``v`` hours), so
time travel and expiry are reproducible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.dedup import latest_per_key
from tallyframe.plans import market
from tallyframe.session import fresh_location, read_table
from tallyframe.tables.versioned import VersionedTable

LIFECYCLE_OPERATIONS = [
    "CREATE TABLE", "WRITE", "DELETE", "UPDATE", "MERGE", "RESTORE", "MERGE",
]
CLOCK_BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def hourly_clock(base: dt.datetime = CLOCK_BASE) -> Callable[[], dt.datetime]:
    """A clock whose n-th reading is ``base`` plus n hours (n = 0, 1, ...)."""
    state = {"n": 0}

    def tick() -> dt.datetime:
        t = base + dt.timedelta(hours=state["n"])
        state["n"] += 1
        return t

    return tick


def menu_ids(menu: DataFrame) -> DataFrame:
    """The set ``S`` of menu product ids as ``id int``."""
    return menu.select(F.col("product_id").cast("int").alias("id")).distinct()


def run_lifecycle(
    spark: SparkSession,
    location: str,
    ids: DataFrame,
    last_step: int = 6,
    clock: Callable[[], dt.datetime] | None = None,
) -> VersionedTable:
    """Run the scenario up to ``last_step`` and return the table."""
    t = VersionedTable.create(spark, location, "id int", clock=clock)
    steps = [
        lambda: t.append(ids),
        lambda: t.delete(F.col("id") % 3 == 1),
        lambda: t.update(F.col("id") % 3 == 2, {"id": F.col("id") + 1_000_000}),
        lambda: t.merge(ids, ["id"]),
        lambda: t.restore(2),
        lambda: t.merge(ids, ["id"]),
    ]
    for step in steps[:last_step]:
        step()
    return t


def version_summary(table: VersionedTable) -> DataFrame:
    """Per version: operation, row count and the sum of ids (NULL when empty)."""
    history = table.history().select("version", "operation").collect()
    parts = [
        table.read(version=h.version).agg(
            F.lit(h.version).cast("bigint").alias("version"),
            F.lit(h.operation).alias("operation"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.col("id").cast("bigint")).alias("id_sum"),
        )
        for h in history
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("version")


def _scenario(spark: SparkSession, folder: str, last_step: int = 6, clock=None) -> VersionedTable:
    ids = menu_ids(read_table(spark, folder, "dine_menu"))
    return run_lifecycle(spark, fresh_location(spark, "versioned", "lifecycle"), ids, last_step, clock)


def lifecycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per version: operation, row count and the sum of ids (NULL when empty)."""
    return version_summary(_scenario(spark, folder))


def history_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scenario(spark, folder).history().select(
        "version", "operation", "row_count", "committed_at"
    )


def as_of_version_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scenario(spark, folder).read(version=3)


def as_of_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """The scenario with hourly commits, read as of 03:30: the rows of version 3."""
    table = _scenario(spark, folder, clock=hourly_clock())
    return table.read(timestamp=CLOCK_BASE + dt.timedelta(hours=3, minutes=30))


def restore_job(spark: SparkSession, folder: str) -> DataFrame:
    table = _scenario(spark, folder, last_step=4)
    table.restore(2)
    return table.read()


def _expiring(spark: SparkSession, folder: str) -> tuple[VersionedTable, dt.datetime]:
    table = _scenario(spark, folder, clock=hourly_clock())
    return table, CLOCK_BASE + dt.timedelta(hours=6, days=8)


def expire_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data folders past a seven-day retention that expiry would remove (none deleted)."""
    table, now = _expiring(spark, folder)
    return table.expired_folders(now=now)


def expire_job(spark: SparkSession, folder: str) -> DataFrame:
    table, now = _expiring(spark, folder)
    table.expire(now=now)
    return table.read()


# --- row and schema changes on stored marketplace tables --------------------------------


def _stored(spark: SparkSession, folder: str, name: str, **kw) -> VersionedTable:
    return VersionedTable.from_rows(
        spark, fresh_location(spark, "versioned", name), read_table(spark, folder, name), **kw
    )


def delete_cheap_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete order lines priced under 5 (twice; the second removes nothing)."""
    table = _stored(spark, folder, "mp_order_items")
    table.delete(F.col("price") < 5)
    table.delete(F.col("price") < 5)
    return table.read()


def fix_payment_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the spelling 'Credit Card' to 'credit_card' (twice; idempotent)."""
    table = _stored(spark, folder, "mp_payments")
    for _ in range(2):
        table.update(
            F.col("payment_type") == "Credit Card", {"payment_type": F.lit("credit_card")}
        )
    return table.read()


def insert_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append two literal menu rows."""
    table = _stored(spark, folder, "dine_menu")
    table.insert_values([(900001, "House Special", "10.00"), (900002, "Chef Platter", None)])
    return table.read()


def rename_quantity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the stored line column ``quantity`` to ``order_item_id``."""
    table = _stored(spark, folder, "mp_order_items")
    table.rename_column("quantity", "order_item_id")
    return table.read()


def replace_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the sellers table to two declared columns with no rows, then fill it."""
    table = _stored(spark, folder, "mp_sellers")
    table.replace("seller_id string, seller_city string")
    table.append(read_table(spark, folder, "mp_sellers").select("seller_id", "seller_city"))
    return table.read()


def set_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Set owner and quality properties, then change quality; list the properties."""
    table = _stored(spark, folder, "mp_sellers")
    table.set_properties({"owner": "market", "quality": "raw"})
    table.set_properties({"quality": "clean"})
    return (
        table.describe()
        .filter(F.col("section") == "property")
        .select(F.col("name").alias("key"), "value")
    )


def describe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and properties of the sellers table owned by the market team."""
    return _stored(spark, folder, "mp_sellers", properties={"owner": "market"}).describe()


def order_year_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored orders with a new ``order_year`` column (schema merge)."""
    table = _stored(spark, folder, "orders")
    rows = read_table(spark, folder, "orders")
    table.overwrite(rows.withColumn("order_year", F.year("o_orderdate")), merge_schema=True)
    return table.read()


def type_stored_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored orders with typed times and a purchase month, replacing the
    schema (version 1); version 0 keeps the text columns."""
    table = _stored(spark, folder, "mp_orders")
    typed = market.typed_orders(table.read())
    table.overwrite(typed, overwrite_schema=True)
    return table.read()


def replace_lines_with_kept_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create-or-replace the stored order lines from a query over the same table: one
    line per order, product, seller and shipping limit."""
    table = _stored(spark, folder, "mp_order_items")
    table.replace(market.kept_lines(table.read()))
    return table.read()


def order_status_upsert(table: VersionedTable, exported: DataFrame) -> int:
    """Upsert exported order states: the latest export per order wins, and a state older
    than the stored one never replaces it."""
    latest = latest_per_key(exported, ["order_id"])
    return table.merge(
        latest, ["order_id"], matched_if=lambda t, s: s("updated_at") > t("updated_at")
    )


def order_status_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all exported order states into a new current-order table."""
    orders = read_table(spark, folder, "mp_orders")
    table = VersionedTable.create(
        spark, fresh_location(spark, "versioned", "current_orders"), orders.schema
    )
    order_status_upsert(table, orders)
    order_status_upsert(table, orders)
    return table.read()


def monthly_changes(exported: DataFrame) -> DataFrame:
    """Orders that each month's exports inserted or updated, with old and new status.

    An order has one row a month by the time that months are compared.
    """
    month = F.date_format("updated_at", "yyyy-MM").alias("version_month")
    states = latest_per_key(
        exported.select(month, "order_id", "order_status", "updated_at"), ["version_month", "order_id"]
    )
    earlier = Window.partitionBy("order_id").orderBy("version_month")
    return states.select(
        "version_month",
        "order_id",
        F.when(F.lag("version_month").over(earlier).isNull(), "insert").otherwise("update").alias("change"),
        F.lag("order_status").over(earlier).alias("old_status"),
        F.col("order_status").alias("new_status"),
    )


def store_monthly(spark: SparkSession, location: str, exported: DataFrame) -> VersionedTable:
    """A table of current orders that has one version for each month with exports."""
    month = F.date_format("updated_at", "yyyy-MM")
    months = [row[0] for row in exported.select(month).distinct().orderBy(1).collect()]
    number = F.array_position(F.lit(months).cast("array<string>"), month) - 1
    states = latest_per_key(exported.withColumn("_added", number), ["_added", "order_id"])
    removed = F.lead("_added").over(Window.partitionBy("order_id").orderBy("_added"))
    return VersionedTable.from_spans(
        spark, location, states.withColumn("_removed", removed), "_added", "_removed", len(months)
    )


def order_change_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store current orders with a version for each month, and list what each version changed."""
    exported = read_table(spark, folder, "mp_orders")
    store_monthly(spark, fresh_location(spark, "versioned", "monthly_orders"), exported)
    return monthly_changes(exported)


ORDER_CHANGE_FEED_SQL = """
WITH states AS (
  SELECT strftime(updated_at, '%Y-%m') AS version_month, * FROM mp_orders
  QUALIFY row_number() OVER (PARTITION BY order_id, date_trunc('month', updated_at) ORDER BY updated_at DESC) = 1)
SELECT version_month, order_id,
       CASE WHEN lag(version_month) OVER earlier IS NULL THEN 'insert' ELSE 'update' END AS change,
       lag(order_status) OVER earlier AS old_status, order_status AS new_status
FROM states WINDOW earlier AS (PARTITION BY order_id ORDER BY version_month)
"""


def drop_month_and_state(table: VersionedTable) -> DataFrame:
    """Drop ``year_month`` and ``customer_state`` from the order-customer table."""
    table.drop_columns("year_month", "customer_state")
    return table.read()
