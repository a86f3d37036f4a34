"""Erasing people who stopped buying from all stored marketplace tables.

Their rows leave the current version of each table first.  Older versions would still show them, so
their data files are removed once all tables are rewritten.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.parsing import wallclock_from_text
from tallyframe.plans import market
from tallyframe.session import fresh_location, read_table
from tallyframe.tables.versioned import VersionedTable

#: The tables that tell of people, and the column by which their rows are found.
TABLES = {
    "mp_customers": "customer_id",
    "mp_orders": "order_id",
    "mp_order_items": "order_id",
    "mp_payments": "order_id",
}

FEW_IDS = 100_000


def inactive_customers(customers: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """All customer ids of people whose latest purchase is over ``days`` days before the latest of all.

    People without a known purchase time are not among them.
    """
    people = market.current_customers(customers, ["customer_unique_id"]).select("customer_id", "customer_unique_id")
    seconds = F.unix_seconds(wallclock_from_text("order_purchase_timestamp").cast("timestamp"))
    bought = (
        market.current_orders(orders, ["customer_id", "order_purchase_timestamp"])
        .groupBy("customer_id")
        .agg(F.max(seconds).alias("bought"))
    )
    latest = bought.agg(F.max("bought")).scalar()
    inactive = (
        bought.join(people, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max("bought").alias("bought"))
        .where(latest - F.col("bought") > days * 86_400)
    )
    return people.join(inactive, "customer_unique_id", "left_semi").select("customer_id")


def to_look_up(ids: DataFrame) -> DataFrame:
    """Ids for a join: few go to every task, and many are hashed, so that the stored rows needn't be sorted."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids.hint("shuffle_hash")


def erase_inactive(tables: dict[str, VersionedTable], days: int = 730) -> DataFrame:
    """Erase inactive people's rows from the stored ``TABLES`` and report each table's rows before and after.

    Repeats and older states of erased customers and orders go too; rows of unknown customers or orders stay.
    Data files of older versions are removed where the same run wrote them.  A warning names all others: they
    still hold erased rows until the storage's own rules remove them.
    """
    spark = tables["mp_orders"].spark
    orders = tables["mp_orders"].read()
    customer_ids = inactive_customers(tables["mp_customers"].read(), orders, days).persist()
    order_ids = market.current_orders(orders, ["customer_id"]).join(customer_ids, "customer_id", "left_semi")
    erased = {"customer_id": customer_ids, "order_id": order_ids.select("order_id").persist()}

    report = []
    for name, key in TABLES.items():
        table, gone = tables[name], to_look_up(erased[key])
        before = table.read().count()
        table.rework(
            "DELETE",
            # an order's lines and payments mostly stand together, so few rows are left to compare
            lambda rows, key=key, gone=gone: rows.select(key, "_folder").distinct().join(gone, key, "left_semi"),
            lambda rows, key=key, gone=gone: rows.join(gone, key, "left_anti"),
            {"inactive_days": str(days)},
        )
        left = table.read().count()
        report.append((name, before, before - left, left))
    # only now, since a lost copy of the ids is computed again from these files
    for ids in erased.values():
        ids.unpersist()
    for name in TABLES:
        old = {row.path for row in tables[name].expired_folders(dt.timedelta(0)).collect()}
        kept = old - set(tables[name].expire(dt.timedelta(0)))
        if kept:
            warnings.warn(f"{name}: {sorted(kept)} may hold erased rows and were written by earlier runs", stacklevel=2)
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_left long")


def erase_inactive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the marketplace tables, erase people who haven't bought for two years, and report what was removed."""
    stored = {
        name: VersionedTable.from_rows(spark, fresh_location(spark, "versioned", name), read_table(spark, folder, name))
        for name in TABLES
    }
    return erase_inactive(stored)


_ERASED_SQL = f"""
WITH bought AS (SELECT order_id, customer_id, order_purchase_timestamp AS t FROM ({market.ORDER_TIMESTAMPS_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
people AS (SELECT customer_id, customer_unique_id FROM ({market.CURRENT_CUSTOMERS_SQL})),
inactive AS (SELECT customer_unique_id FROM bought JOIN people USING (customer_id) GROUP BY ALL
  HAVING max(t) < (SELECT max(t) FROM bought) - INTERVAL 730 DAY),
customer_ids AS (SELECT customer_id FROM people SEMI JOIN inactive USING (customer_unique_id)),
order_ids AS (SELECT order_id FROM bought SEMI JOIN customer_ids USING (customer_id))
"""
ERASED_ROWS_SQL = _ERASED_SQL + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_removed, "
    f"count(*) FILTER (NOT gone) AS rows_left FROM (SELECT coalesce({key} IN (FROM {key}s), false) AS gone FROM {name})"
    for name, key in TABLES.items()
)
