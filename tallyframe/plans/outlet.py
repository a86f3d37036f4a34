"""Grocery outlet stock: column, filter, NULL, text, date, aggregate, sort and window work.

Each function takes the ``outlet_stock`` DataFrame and returns a new one; nothing is
mutated.  All expressions are native Spark functions (whole-stage code generation, filter
pushdown to the Parquet scan) except ``price_squared``, which runs a user-written function.
Whole-table windows use the parallel forms in ``tallyframe.operators.windows``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.udfs import square
from tallyframe.operators import windows
from tallyframe.session import read_table
from tallyframe.tables.catalog import register_view

FILL_TEXT = "NotAvailable"


def weight_and_id(stock: DataFrame) -> DataFrame:
    """Two columns, the weight under a new name: ``item_wt``, ``item_identifier``."""
    return stock.select(F.col("item_weight").alias("item_wt"), "item_identifier")


def rename_weight(stock: DataFrame, old: str = "item_weight", new: str = "item_wt") -> DataFrame:
    """Rename one column in place; renaming an absent column changes nothing."""
    return stock.withColumnRenamed(old, new)


def with_flag(stock: DataFrame, value: str = "new column") -> DataFrame:
    """Add a constant text column ``flag``."""
    return stock.withColumn("flag", F.lit(value))


def weight_as_text(stock: DataFrame) -> DataFrame:
    """Turn ``item_weight`` into text in place (shortest round-trip decimal form)."""
    return stock.withColumn("item_weight", F.col("item_weight").cast("string"))


def light_soft_drinks(stock: DataFrame, limit: float = 10.0) -> DataFrame:
    """Soft drinks lighter than ``limit``; an unknown weight fails the test."""
    return stock.filter((F.col("item_type") == "Soft Drinks") & (F.col("item_weight") < limit))


def sized_tier_outlets(stock: DataFrame, tiers=("Tier 1", "Tier 2")) -> DataFrame:
    """Rows in the listed location tiers whose outlet size is known."""
    return stock.filter(F.col("outlet_location_type").isin(*tiers) & F.col("outlet_size").isNotNull())


def _veg_flag():
    return F.when(F.col("item_type") == "Meat", "Non-Veg").otherwise("Veg")


def with_veg_flag(stock: DataFrame) -> DataFrame:
    """``veg_flag``: Non-Veg for Meat, else Veg (a NULL type is Veg)."""
    return stock.withColumn("veg_flag", _veg_flag())


def with_veg_price_band(stock: DataFrame, bound: float = 100.0) -> DataFrame:
    """``veg_flag`` plus ``veg_exp_flag``: the first matching rule wins, both bounds strict."""
    veg = F.col("veg_flag") == "Veg"
    band = (
        F.when(veg & (F.col("item_mrp") < bound), "Veg_InExpensive")
        .when(veg & (F.col("item_mrp") > bound), "Veg_Expensive")
        .otherwise("Non_Veg")
    )
    return with_veg_flag(stock).withColumn("veg_exp_flag", band)


def complete_rows(stock: DataFrame) -> DataFrame:
    """Rows with no NULL (or NaN) in any column."""
    return stock.na.drop(how="any")


def sized_rows(stock: DataFrame) -> DataFrame:
    """Rows whose outlet size is known; other columns are not looked at."""
    return stock.na.drop(subset=["outlet_size"])


def fill_text(stock: DataFrame, value: str = FILL_TEXT) -> DataFrame:
    """NULL text becomes ``value``; number columns keep their NULLs."""
    return stock.na.fill(value)


def fill_outlet_size(stock: DataFrame, value: str = FILL_TEXT) -> DataFrame:
    """Only NULL outlet sizes become ``value``."""
    return stock.na.fill(value, subset=["outlet_size"])


def shorten_regular(stock: DataFrame) -> DataFrame:
    """Replace every occurrence of ``Regular`` in the fat content with ``Reg``."""
    return stock.withColumn(
        "item_fat_content", F.regexp_replace("item_fat_content", "Regular", "Reg")
    )


def item_type_initcap(stock: DataFrame) -> DataFrame:
    """The item type with each space-separated word capitalised."""
    return stock.select(F.initcap("item_type").alias("item_type"))


def item_type_upper(stock: DataFrame) -> DataFrame:
    """The item type upper-cased."""
    return stock.select(F.upper("item_type").alias("item_type"))


def first_word_of_outlet_type(stock: DataFrame) -> DataFrame:
    """``outlet_type`` cut to its first space-separated piece (NULL past the end)."""
    return stock.withColumn("outlet_type", F.get(F.split("outlet_type", " "), 0))


def with_type1_flag(stock: DataFrame, word: str = "Type1") -> DataFrame:
    """``type1_flag``: whether a space-separated piece of ``outlet_type`` equals ``word``."""
    return stock.withColumn("type1_flag", F.array_contains(F.split("outlet_type", " "), word))


def outlet_type_words(stock: DataFrame) -> DataFrame:
    """One row per space-separated word of each row's outlet type, with its position;
    a NULL outlet type gives no rows."""
    return stock.select(
        "item_identifier",
        "outlet_identifier",
        F.posexplode(F.split("outlet_type", " ")).alias("position", "word"),
    )


def with_run_date(stock: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``curr_date``: the run date in the session time zone, or a supplied as-of date."""
    stamp = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return stock.withColumn("curr_date", stamp)


def price_by_type_and_size(stock: DataFrame) -> DataFrame:
    """Sum and mean of ``item_mrp`` per item type and outlet size (NULL size is a group)."""
    return stock.groupBy("item_type", "outlet_size").agg(
        F.sum("item_mrp").alias("sum_mrp"), F.avg("item_mrp").alias("avg_mrp")
    )


def mean_price_pivot(
    stock: DataFrame, sizes=(None, "High", "Medium", "Small"), value: str = "item_mrp"
) -> DataFrame:
    """Mean price per item type (rows) and outlet size (columns).

    The size values are given, so no extra job is needed to discover them; a NULL size
    becomes the column named ``null``.  Each cell is a conditional mean computed in one
    aggregation pass.
    """
    cells = [
        F.avg(F.when(F.col("outlet_size").eqNullSafe(F.lit(size)), F.col(value))).alias(
            "null" if size is None else size
        )
        for size in sizes
    ]
    return stock.groupBy("item_type").agg(*cells)


def heaviest_first(stock: DataFrame) -> DataFrame:
    """Sorted by weight, then visibility, both descending with NULLs last."""
    return stock.orderBy(
        F.col("item_weight").desc_nulls_last(), F.col("item_visibility").desc_nulls_last()
    )


def any_rows(stock: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows."""
    return stock.limit(n)


def price_squared(stock: DataFrame) -> DataFrame:
    """``mrp_squared`` from the user-written square function."""
    return stock.select(
        "item_identifier", "outlet_identifier", "item_mrp", square("item_mrp").alias("mrp_squared")
    )


def rank_by_identifier(stock: DataFrame) -> DataFrame:
    """``rank`` by item identifier descending, over the whole table."""
    return windows.global_rank(stock, [("item_identifier", False)], name="rank")


def dense_rank_by_identifier(stock: DataFrame) -> DataFrame:
    """``dense_rank`` by item identifier descending, over the whole table."""
    return windows.global_dense_rank(stock, [("item_identifier", False)], name="dense_rank")


def running_price_by_type(stock: DataFrame) -> DataFrame:
    """``cum_mrp``: price total up to and including the row's item type (ties share it)."""
    return windows.global_running_range_sum(
        stock, [("item_type", True)], "item_mrp", name="cum_mrp"
    )


def with_total_price(stock: DataFrame) -> DataFrame:
    """``total_mrp``: the grand total of item price on every row."""
    return windows.grand_total(stock, "item_mrp", name="total_mrp")


LOW_FAT_SQL_TEMPLATE = "SELECT * FROM {view} WHERE item_fat_content = 'Low Fat'"


def low_fat_via_sql(
    spark: SparkSession, stock: DataFrame, view: str = "outlet_stock_low_fat_source"
) -> DataFrame:
    """Register the stock under a session name and select its low-fat rows in SQL."""
    register_view(stock, view, replace=True)
    return spark.sql(LOW_FAT_SQL_TEMPLATE.format(view=view))


# --- jobs over a folder of tables --------------------------------------------------------


def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outlet_stock")


def _job(transform):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return transform(_stock(spark, folder))

    job.__name__ = f"{transform.__name__}_job"
    job.__doc__ = transform.__doc__
    return job


weight_and_id_job = _job(weight_and_id)
rename_weight_job = _job(rename_weight)
with_flag_job = _job(with_flag)
weight_as_text_job = _job(weight_as_text)
light_soft_drinks_job = _job(light_soft_drinks)
sized_tier_outlets_job = _job(sized_tier_outlets)
with_veg_flag_job = _job(with_veg_flag)
with_veg_price_band_job = _job(with_veg_price_band)
complete_rows_job = _job(complete_rows)
sized_rows_job = _job(sized_rows)
fill_text_job = _job(fill_text)
fill_outlet_size_job = _job(fill_outlet_size)
shorten_regular_job = _job(shorten_regular)
item_type_initcap_job = _job(item_type_initcap)
item_type_upper_job = _job(item_type_upper)
first_word_of_outlet_type_job = _job(first_word_of_outlet_type)
with_type1_flag_job = _job(with_type1_flag)
with_run_date_job = _job(with_run_date)
outlet_type_words_job = _job(outlet_type_words)
price_by_type_and_size_job = _job(price_by_type_and_size)
mean_price_pivot_job = _job(mean_price_pivot)
heaviest_first_job = _job(heaviest_first)
any_rows_job = _job(any_rows)
price_squared_job = _job(price_squared)
rank_by_identifier_job = _job(rank_by_identifier)
dense_rank_by_identifier_job = _job(dense_rank_by_identifier)
running_price_by_type_job = _job(running_price_by_type)
with_total_price_job = _job(with_total_price)


def low_fat_via_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return low_fat_via_sql(spark, _stock(spark, folder))


# --- reference SQL (DuckDB) --------------------------------------------------------------

STOCK_COLUMNS = (
    "item_identifier, item_weight, item_fat_content, item_visibility, item_type, item_mrp, "
    "outlet_identifier, outlet_establishment_year, outlet_size, outlet_location_type, "
    "outlet_type, item_outlet_sales"
)

WEIGHT_AND_ID_SQL = "SELECT item_weight AS item_wt, item_identifier FROM outlet_stock"
RENAME_WEIGHT_SQL = (
    "SELECT item_identifier, item_weight AS item_wt, item_fat_content, item_visibility, "
    "item_type, item_mrp, outlet_identifier, outlet_establishment_year, outlet_size, "
    "outlet_location_type, outlet_type, item_outlet_sales FROM outlet_stock"
)
WITH_FLAG_SQL = "SELECT *, 'new column' AS flag FROM outlet_stock"
LIGHT_SOFT_DRINKS_SQL = (
    "SELECT * FROM outlet_stock WHERE item_type = 'Soft Drinks' AND item_weight < 10"
)
SIZED_TIER_OUTLETS_SQL = (
    "SELECT * FROM outlet_stock WHERE outlet_location_type IN ('Tier 1', 'Tier 2') "
    "AND outlet_size IS NOT NULL"
)
WITH_VEG_FLAG_SQL = (
    "SELECT *, CASE WHEN item_type = 'Meat' THEN 'Non-Veg' ELSE 'Veg' END AS veg_flag "
    "FROM outlet_stock"
)
WITH_VEG_PRICE_BAND_SQL = f"""
SELECT *, CASE WHEN veg_flag = 'Veg' AND item_mrp < 100 THEN 'Veg_InExpensive'
               WHEN veg_flag = 'Veg' AND item_mrp > 100 THEN 'Veg_Expensive'
               ELSE 'Non_Veg' END AS veg_exp_flag
FROM ({WITH_VEG_FLAG_SQL})
"""
COMPLETE_ROWS_SQL = (
    "SELECT * FROM outlet_stock WHERE "
    + " AND ".join(f"{c.strip()} IS NOT NULL" for c in STOCK_COLUMNS.split(","))
    + " AND NOT isnan(item_weight) AND NOT isnan(item_visibility) AND NOT isnan(item_mrp)"
    " AND NOT isnan(item_outlet_sales)"
)
SIZED_ROWS_SQL = "SELECT * FROM outlet_stock WHERE outlet_size IS NOT NULL"
FILL_TEXT_SQL = """
SELECT coalesce(item_identifier, 'NotAvailable') AS item_identifier, item_weight,
       coalesce(item_fat_content, 'NotAvailable') AS item_fat_content, item_visibility,
       coalesce(item_type, 'NotAvailable') AS item_type, item_mrp,
       coalesce(outlet_identifier, 'NotAvailable') AS outlet_identifier,
       outlet_establishment_year, coalesce(outlet_size, 'NotAvailable') AS outlet_size,
       coalesce(outlet_location_type, 'NotAvailable') AS outlet_location_type,
       coalesce(outlet_type, 'NotAvailable') AS outlet_type, item_outlet_sales
FROM outlet_stock
"""
FILL_OUTLET_SIZE_SQL = """
SELECT item_identifier, item_weight, item_fat_content, item_visibility, item_type, item_mrp,
       outlet_identifier, outlet_establishment_year,
       coalesce(outlet_size, 'NotAvailable') AS outlet_size, outlet_location_type,
       outlet_type, item_outlet_sales
FROM outlet_stock
"""
SHORTEN_REGULAR_SQL = """
SELECT item_identifier, item_weight, replace(item_fat_content, 'Regular', 'Reg') AS item_fat_content,
       item_visibility, item_type, item_mrp, outlet_identifier, outlet_establishment_year,
       outlet_size, outlet_location_type, outlet_type, item_outlet_sales
FROM outlet_stock
"""
ITEM_TYPE_UPPER_SQL = "SELECT upper(item_type) AS item_type FROM outlet_stock"
FIRST_WORD_SQL = """
SELECT item_identifier, item_weight, item_fat_content, item_visibility, item_type, item_mrp,
       outlet_identifier, outlet_establishment_year, outlet_size, outlet_location_type,
       string_split(outlet_type, ' ')[1] AS outlet_type, item_outlet_sales
FROM outlet_stock
"""
TYPE1_FLAG_SQL = (
    "SELECT *, list_contains(string_split(outlet_type, ' '), 'Type1') AS type1_flag "
    "FROM outlet_stock"
)
PRICE_BY_TYPE_AND_SIZE_SQL = """
SELECT item_type, outlet_size, SUM(item_mrp) AS sum_mrp, AVG(item_mrp) AS avg_mrp
FROM outlet_stock GROUP BY item_type, outlet_size
"""
MEAN_PRICE_PIVOT_SQL = """
SELECT item_type,
       AVG(CASE WHEN outlet_size IS NULL THEN item_mrp END) AS "null",
       AVG(CASE WHEN outlet_size = 'High' THEN item_mrp END) AS "High",
       AVG(CASE WHEN outlet_size = 'Medium' THEN item_mrp END) AS "Medium",
       AVG(CASE WHEN outlet_size = 'Small' THEN item_mrp END) AS "Small"
FROM outlet_stock GROUP BY item_type
"""
HEAVIEST_FIRST_SQL = (
    "SELECT * FROM outlet_stock ORDER BY item_weight DESC NULLS LAST, "
    "item_visibility DESC NULLS LAST"
)
PRICE_SQUARED_SQL = (
    "SELECT item_identifier, outlet_identifier, item_mrp, item_mrp * item_mrp AS mrp_squared "
    "FROM outlet_stock"
)
RANK_BY_IDENTIFIER_SQL = (
    "SELECT *, CAST(rank() OVER (ORDER BY item_identifier DESC) AS INTEGER) AS rank "
    "FROM outlet_stock"
)
DENSE_RANK_BY_IDENTIFIER_SQL = (
    "SELECT *, CAST(dense_rank() OVER (ORDER BY item_identifier DESC) AS INTEGER) AS dense_rank "
    "FROM outlet_stock"
)
RUNNING_PRICE_BY_TYPE_SQL = (
    "SELECT *, SUM(item_mrp) OVER (ORDER BY item_type NULLS FIRST) AS cum_mrp FROM outlet_stock"
)
WITH_TOTAL_PRICE_SQL = "SELECT *, SUM(item_mrp) OVER () AS total_mrp FROM outlet_stock"
OUTLET_TYPE_WORDS_SQL = """
SELECT item_identifier, outlet_identifier, CAST(w.pos - 1 AS INTEGER) AS position, w.word
FROM outlet_stock,
     LATERAL (SELECT unnest(string_split(outlet_type, ' ')) AS word,
                     generate_subscripts(string_split(outlet_type, ' '), 1) AS pos) AS w
WHERE outlet_type IS NOT NULL
"""
LOW_FAT_SQL = "SELECT * FROM outlet_stock WHERE item_fat_content = 'Low Fat'"
