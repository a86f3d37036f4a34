"""Customer dimensions and profiles.

* Type 1 dimension: customer export rows are merged in time order into a versioned table;
  matched customers take the listed columns from the source (NULLs included), new ones are
  inserted.  Of each batch the latest row per customer counts, and an older row never
  overwrites a newer one.
* Type 2 dimension: one row per address version with start, end and active status.
* Spend profile: total purchases per customer with one customer attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import windows
from tallyframe.operators.changes import MergeConflict
from tallyframe.operators.dedup import latest_per_key
from tallyframe.session import fresh_location, read_table
from tallyframe.tables.versioned import VersionedTable

DIMENSION_COLUMNS = [
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "updated_at",
]

# Declared columns of the type 2 customer dimension.
SCD2_SCHEMA = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
    "customer_city string, customer_state string, start_date timestamp_ntz, "
    "end_date timestamp_ntz, active_status string"
)


def merge_customer_batch(dimension: VersionedTable, batch: DataFrame) -> int:
    """Merge one batch of export rows into the type 1 dimension (one new version).

    The latest row of each customer counts; two different ones of the same time are an error.
    """
    newest = batch.groupBy("customer_id").agg(F.max("updated_at").alias("updated_at"))
    latest = batch.join(newest, ["customer_id", "updated_at"], "left_semi").distinct().persist()
    try:
        if not latest.groupBy("customer_id").count().filter("count > 1").isEmpty():
            raise MergeConflict("a customer has several different rows of the same time")
        return dimension.merge(
            latest,
            ["customer_id"],
            update=DIMENSION_COLUMNS,
            insert="all",
            matched_if=lambda t, s: s("updated_at") > t("updated_at"),
        )
    finally:
        latest.unpersist()


def upsert_dimension(
    spark: SparkSession, location: str, exports: DataFrame, batch_by: str = "year"
) -> VersionedTable:
    """Build the type 1 dimension by merging export batches in time order.

    Batches are calendar periods (``year`` or ``month``) of ``updated_at``; only the list
    of periods reaches the driver.
    """
    dimension = VersionedTable.create(spark, location, exports.schema)
    period = F.date_trunc(batch_by, "updated_at")
    periods = [r[0] for r in exports.select(period).distinct().orderBy(1).collect()]
    for start, end in zip(periods, [*periods[1:], None]):
        # a range, unlike the truncated time, reaches the scan as a filter
        later = F.col("updated_at") >= F.lit(start)
        merge_customer_batch(dimension, exports.filter(later if end is None else later & (F.col("updated_at") < F.lit(end))))
    return dimension


def dimension_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the type 1 dimension by merging export batches in time order."""
    exports = read_table(spark, folder, "mp_customers")
    table = upsert_dimension(spark, fresh_location(spark, "versioned", "customer_dim"), exports)
    return table.read()


def address_history(exports: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, updated_at) version with its validity range.

    Exact repeats collapse in a map-side aggregation first.  Each version's end is the next
    version's start, found by ``next_in_group`` (a global numbering and a join on the
    number), so a customer with very many versions is not handled by one task.
    """
    versions = latest_per_key(exports, ["customer_id", "updated_at"])
    ended = windows.next_in_group(
        versions, ["customer_id"], [("updated_at", True)], "updated_at", name="end_date"
    )
    return ended.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", F.col("updated_at").alias("start_date"), "end_date",
    ).withColumn("active_status", F.when(F.col("end_date").isNull(), "Y").otherwise("N"))


def scd2_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (customer_id, updated_at) version with its validity range."""
    table = VersionedTable.create(
        spark, fresh_location(spark, "versioned", "customer_scd2"), SCD2_SCHEMA
    )
    table.append(address_history(read_table(spark, folder, "mp_customers")))
    return table.read()


def spend_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Total order value per customer with the market segment; non-buyers left out.

    Orders are summed per customer before the join (customer keys are unique), so the
    join sees one row per buying customer.
    """
    totals = orders.groupBy(F.col("o_custkey").alias("customer_id")).agg(
        F.sum("o_totalprice").alias("total")
    )
    segment = customers.select(
        F.col("c_custkey").alias("customer_id"), F.col("c_mktsegment").alias("segment")
    )
    return totals.join(segment, "customer_id").select("customer_id", "segment", "total").orderBy(
        "customer_id"
    )


def spend_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total order value per customer with the market segment; non-buyers left out."""
    return spend_profile(read_table(spark, folder, "customer"), read_table(spark, folder, "orders"))


SPEND_PROFILE_SQL = """
SELECT c_custkey AS customer_id, c_mktsegment AS segment, SUM(o_totalprice) AS total
FROM customer JOIN orders ON c_custkey = o_custkey
GROUP BY c_custkey, c_mktsegment ORDER BY c_custkey
"""

DIMENSION_UPSERT_SQL = (
    "SELECT * FROM mp_customers "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1"
)

SCD2_SQL = """
WITH v AS (SELECT DISTINCT * FROM mp_customers)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       updated_at AS start_date,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS end_date,
       CASE WHEN lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL
            THEN 'Y' ELSE 'N' END AS active_status
FROM v
"""
