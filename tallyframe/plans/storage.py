"""Storage jobs: CSV and Parquet folders in each save mode, namespaces, dropping and
re-creating tables, and the schema report of the stored domain tables.

Every job writes into a folder of its own under the shared root, so runs never collide.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_location, read_table, shared_root
from tallyframe.sources.sinks import read_csv, write_csv, write_parquet
from tallyframe.tables import catalog

DOMAIN_TABLES = [
    "dine_menu", "dine_orders", "mp_customers", "mp_orders", "mp_order_items", "mp_payments",
    "mp_products", "mp_sellers", "mp_geo", "outlet_stock", "telco_churn", "api_responses",
]


class FolderExists(RuntimeError):
    """A write in ``errorifexists`` mode found the target folder."""


def csv_error_mode(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once, check that a second write to the same folder is refused, and
    read the folder back."""
    write_csv(df, path)
    try:
        write_csv(df, path)
    except AnalysisException:
        pass
    else:
        raise FolderExists(f"a second write into {path} was not refused")
    return read_csv(spark, path, df.schema)


def csv_append_mode(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and append it again: every row comes back twice."""
    write_csv(df, path)
    write_csv(df, path, mode="append")
    return read_csv(spark, path, df.schema)


def csv_overwrite_mode(
    spark: SparkSession, first: DataFrame, second: DataFrame, path: str
) -> DataFrame:
    """Write ``first``, then replace the folder with ``second``."""
    write_csv(first, path)
    write_csv(second, path, mode="overwrite")
    return read_csv(spark, path, first.schema)


def csv_ignore_mode(
    spark: SparkSession, first: DataFrame, second: DataFrame, path: str
) -> DataFrame:
    """Write ``first``; writing ``second`` in ignore mode silently does nothing."""
    write_csv(first, path)
    write_csv(second, path, mode="ignore")
    return read_csv(spark, path, first.schema)


def parquet_overwrite(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet over whatever the folder holds, and read it back."""
    write_parquet(df, path, mode="overwrite")
    return spark.read.parquet(path)


def _dairy(stock: DataFrame) -> DataFrame:
    return stock.filter(F.col("item_type") == "Dairy")


def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outlet_stock")


def csv_error_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock as headerless CSV; a second write to the folder is refused."""
    return csv_error_mode(spark, _stock(spark, folder), fresh_location(spark, "sinks", "csv"))


def csv_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock as headerless CSV and append it again: every row comes back twice."""
    return csv_append_mode(spark, _stock(spark, folder), fresh_location(spark, "sinks", "csv"))


def csv_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock as CSV, then overwrite the folder with its Dairy rows only."""
    stock = _stock(spark, folder)
    return csv_overwrite_mode(spark, stock, _dairy(stock), fresh_location(spark, "sinks", "csv"))


def csv_ignore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Dairy rows as CSV; writing all stock there in ignore mode does nothing."""
    stock = _stock(spark, folder)
    return csv_ignore_mode(spark, _dairy(stock), stock, fresh_location(spark, "sinks", "csv"))


def parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock as Parquet into a folder that already holds CSV files."""
    stock = _stock(spark, folder)
    path = fresh_location(spark, "sinks", "parquet")
    write_csv(_dairy(stock), path)
    return parquet_overwrite(spark, stock, path)


def namespaces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the menu in two namespaces (all rows, and priced rows only) and count each
    through its qualified name; the session's current namespace is restored."""
    menu = read_table(spark, folder, "dine_menu")
    root = shared_root(spark)
    with catalog.current_namespace_kept(spark):
        stored = {}
        for ns, rows in [("shop_a", menu), ("shop_b", menu.filter(F.col("price").isNotNull()))]:
            catalog.create_namespace(spark, ns)
            spark.catalog.setCurrentDatabase(ns)
            stored[f"{ns}.menu"] = catalog.store_table(spark, rows, f"{ns}.menu", root)
    counts = catalog.row_counts({name: spark.table(name) for name in stored})
    parts = F.split("table_name", r"\.")
    return counts.select(
        F.get(parts, 0).alias("namespace"), F.get(parts, 1).alias("table_name"), "row_count"
    )


def drop_and_recreate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop ``menu_copy`` if it exists and re-create it from the menu."""
    menu = read_table(spark, folder, "dine_menu")
    root = shared_root(spark)
    catalog.store_table(
        spark, menu.withColumn("product_id", F.col("product_id") + 500_000), "menu_copy", root
    )
    catalog.drop_table(spark, "menu_copy")
    catalog.drop_table(spark, "menu_copy")
    return catalog.store_table(spark, menu, "menu_copy", root)


def schema_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the twelve stored domain tables; no row values are read."""
    return catalog.schema_report(spark, {t: read_table(spark, folder, t) for t in DOMAIN_TABLES})


STOCK_SQL = "SELECT * FROM outlet_stock"
STOCK_TWICE_SQL = "SELECT * FROM outlet_stock UNION ALL SELECT * FROM outlet_stock"
DAIRY_SQL = "SELECT * FROM outlet_stock WHERE item_type = 'Dairy'"
MENU_SQL = "SELECT * FROM dine_menu"
NAMESPACES_SQL = """
SELECT 'shop_a' AS namespace, 'menu' AS table_name, count(*) AS row_count FROM dine_menu
UNION ALL
SELECT 'shop_b', 'menu', count(*) FROM dine_menu WHERE price IS NOT NULL
"""
