"""Erasing inactive people from stored tables, against SQL and on a few made-up rows."""

import os

import pytest

from tallyframe.plans import erasure
from tallyframe.session import fresh_location
from tallyframe.tables.versioned import VersionedTable
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_report_matches_duckdb(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    expected = duck_rows(folder, erasure.ERASED_ROWS_SQL)
    assert all(removed > 0 for _, _, removed, _ in expected)
    assert_same_rows(erasure.erase_inactive_job(spark, folder), expected)


@pytest.fixture
def rows():
    # made up: person A bought long ago under two ids, B also lately, C never, D is no known customer
    customers = [("a1", "A", 1), ("a2", "A", 1), ("a2", "B", 0), ("b1", "B", 1), ("b2", "B", 1), ("c", "C", 1), (None, "A", 1)]
    orders = [
        ("o1", "a1", "2020-01-01", 1), ("o1", "a1", "2019-01-01", 0), ("o2", "a2", "N/A", 1), ("o3", "b1", "2020-01-01", 1),
        ("o4", "b2", "2022-01-01 00:00:00", 1), ("o5", "d", "2018-01-01", 1), ("o6", "c", None, 1),
    ]
    lines = [("o1", 1.0), ("o1", 1.0), ("o2", 2.0), ("o3", None), ("o9", 1.0), (None, 1.0)]
    return {
        "mp_customers": (customers, "customer_id string, customer_unique_id string, updated_at int"),
        "mp_orders": (orders, "order_id string, customer_id string, order_purchase_timestamp string, updated_at int"),
        "mp_order_items": (lines, "order_id string, price double"),
        "mp_payments": (lines[:0], "order_id string, payment_value double"),
    }


def test_no_erased_row_is_left_anywhere(spark, rows):
    tables = {
        name: VersionedTable.from_rows(spark, fresh_location(spark, name), spark.createDataFrame(*values))
        for name, values in rows.items()
    }
    expected = [("mp_customers", 7, 3, 4), ("mp_orders", 7, 3, 4), ("mp_order_items", 6, 3, 3), ("mp_payments", 0, 0, 0)]
    assert_same_rows(erasure.erase_inactive(tables), expected)
    assert_same_rows(tables["mp_order_items"].read(), [("o3", None), ("o9", 1.0), (None, 1.0)])
    files = spark.read.option("recursiveFileLookup", "true").parquet(f"{tables['mp_order_items'].location}/data")
    assert files.count() == 3
    again = [(name, left, 0, left) for name, _, _, left in expected]
    assert_same_rows(erasure.erase_inactive(tables), again)


def test_two_years_to_the_second_and_files_of_earlier_runs(spark, rows):
    rows["mp_orders"][0][4] = ("o4", "b2", "2021-12-31 00:00:00", 1)  # 730 days after the other orders
    tables = {
        name: VersionedTable.from_rows(spark, fresh_location(spark, name), spark.createDataFrame(*values))
        for name, values in rows.items()
    }
    assert {row.rows_removed for row in erasure.erase_inactive(tables).collect()} == {0}
    reopened = {name: VersionedTable.for_path(spark, table.location) for name, table in tables.items()}
    with pytest.warns(UserWarning, match="written by earlier runs"):
        removed = erasure.erase_inactive(reopened, days=700).collect()
    assert [row.rows_removed for row in removed] == [3, 3, 3, 0]
    assert all(os.path.isdir(f"{table.location}/data") for table in reopened.values())


def test_many_ids_are_looked_up_without_sorting_the_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(erasure, "FEW_IDS", 1)
    lines = spark.createDataFrame(*rows["mp_order_items"])
    left = lines.join(erasure.to_look_up(spark.createDataFrame([("o1",), ("o2",)], "order_id string")), "order_id", "left_anti")
    assert "Sort" not in left._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(left, [("o3", None), ("o9", 1.0), (None, 1.0)])
