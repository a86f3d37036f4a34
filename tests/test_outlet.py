"""Outlet stock wrangling against DuckDB, on the regular and the odd tables."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tallyframe.plans import outlet
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (outlet.weight_and_id_job, outlet.WEIGHT_AND_ID_SQL, False),
    (outlet.rename_weight_job, outlet.RENAME_WEIGHT_SQL, False),
    (outlet.with_flag_job, outlet.WITH_FLAG_SQL, False),
    (outlet.light_soft_drinks_job, outlet.LIGHT_SOFT_DRINKS_SQL, False),
    (outlet.sized_tier_outlets_job, outlet.SIZED_TIER_OUTLETS_SQL, False),
    (outlet.with_veg_flag_job, outlet.WITH_VEG_FLAG_SQL, False),
    (outlet.with_veg_price_band_job, outlet.WITH_VEG_PRICE_BAND_SQL, False),
    (outlet.complete_rows_job, outlet.COMPLETE_ROWS_SQL, False),
    (outlet.sized_rows_job, outlet.SIZED_ROWS_SQL, False),
    (outlet.fill_text_job, outlet.FILL_TEXT_SQL, False),
    (outlet.fill_outlet_size_job, outlet.FILL_OUTLET_SIZE_SQL, False),
    (outlet.shorten_regular_job, outlet.SHORTEN_REGULAR_SQL, False),
    (outlet.item_type_upper_job, outlet.ITEM_TYPE_UPPER_SQL, False),
    (outlet.first_word_of_outlet_type_job, outlet.FIRST_WORD_SQL, False),
    (outlet.with_type1_flag_job, outlet.TYPE1_FLAG_SQL, False),
    (outlet.price_by_type_and_size_job, outlet.PRICE_BY_TYPE_AND_SIZE_SQL, False),
    (outlet.mean_price_pivot_job, outlet.MEAN_PRICE_PIVOT_SQL, False),
    (outlet.price_squared_job, outlet.PRICE_SQUARED_SQL, False),
    (outlet.rank_by_identifier_job, outlet.RANK_BY_IDENTIFIER_SQL, False),
    (outlet.dense_rank_by_identifier_job, outlet.DENSE_RANK_BY_IDENTIFIER_SQL, False),
    (outlet.running_price_by_type_job, outlet.RUNNING_PRICE_BY_TYPE_SQL, False),
    (outlet.with_total_price_job, outlet.WITH_TOTAL_PRICE_SQL, False),
    (outlet.low_fat_via_sql_job, outlet.LOW_FAT_SQL, False),
    (outlet.outlet_type_words_job, outlet.OUTLET_TYPE_WORDS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb(request, spark, folder_name, job, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), ordered=ordered)


def test_sort_order_is_descending_with_nulls_last(spark, odd):
    rows = outlet.heaviest_first_job(spark, odd).collect()
    keys = [(r.item_weight, r.item_visibility) for r in rows]
    weights = [w for w, _ in keys]
    nulls_from = weights.index(None) if None in weights else len(weights)
    assert all(w is None for w in weights[nulls_from:])
    present = [k for k in keys if k[0] is not None]
    for a, b in zip(present, present[1:]):
        assert a[0] > b[0] or (a[0] == b[0] and (b[1] is None or (a[1] is not None and a[1] >= b[1])))
    assert len(rows) == outlet._stock(spark, odd).count()


def test_limit_takes_ten_input_rows(spark, sf001):
    got = outlet.any_rows_job(spark, sf001).collect()
    assert len(got) == 10
    everything = set(map(tuple, outlet._stock(spark, sf001).collect()))
    assert all(tuple(r) in everything for r in got)


def test_initcap_words(spark):
    df = spark.createDataFrame([("fruits and vegetables",), ("HARD drinks",), (None,)], "item_type string")
    got = [r.item_type for r in outlet.item_type_initcap(df).collect()]
    assert got == ["Fruits And Vegetables", "Hard Drinks", None]


def test_weight_as_text_forms(spark):
    df = spark.createDataFrame([(12.0,), (9.35,), (None,)], "item_weight double")
    assert [r.item_weight for r in outlet.weight_as_text(df).collect()] == ["12.0", "9.35", None]


def test_rename_of_absent_column_changes_nothing(spark, sf001):
    stock = outlet._stock(spark, sf001)
    assert outlet.rename_weight(stock, "no_such_column", "x").columns == stock.columns


def test_price_band_bounds_are_strict(spark):
    df = spark.createDataFrame(
        [("Dairy", 99.0), ("Dairy", 100.0), ("Dairy", 101.0), ("Meat", 50.0), ("Dairy", None), (None, 1.0)],
        "item_type string, item_mrp double",
    )
    got = [(r.veg_flag, r.veg_exp_flag) for r in outlet.with_veg_price_band(df).collect()]
    assert got == [
        ("Veg", "Veg_InExpensive"), ("Veg", "Non_Veg"), ("Veg", "Veg_Expensive"),
        ("Non-Veg", "Non_Veg"), ("Veg", "Non_Veg"), ("Veg", "Veg_InExpensive"),
    ]


def test_run_date_can_be_supplied(spark, sf001):
    day = dt.date(2025, 3, 1)
    got = {r.curr_date for r in outlet.with_run_date(outlet._stock(spark, sf001), day).collect()}
    assert got == {day}
    today = {r.curr_date for r in outlet.with_run_date_job(spark, sf001).collect()}
    assert len(today) == 1


def test_plain_view_registration_fails_when_taken(spark, sf001):
    stock = outlet._stock(spark, sf001)
    outlet.low_fat_via_sql(spark, stock, view="stock_taken")
    with pytest.raises(AnalysisException):
        outlet.register_view(stock, "stock_taken", replace=False)


def test_square_passes_null_through(spark):
    df = spark.createDataFrame(
        [("a", "o", 3.0), ("b", "o", None)], "item_identifier string, outlet_identifier string, item_mrp double"
    )
    assert [r.mrp_squared for r in outlet.price_squared(df).collect()] == [9.0, None]
