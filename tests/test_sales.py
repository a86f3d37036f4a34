"""Sales at all levels of detail, and customers that months share, against exact counts."""

import pytest

from tallyframe.operators.changes import copies_changed
from tallyframe.plans import market, sales
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_cube_matches_duckdb(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(sales.sales_cube_job(spark, folder), duck_rows(folder, sales.SALES_CUBE_SQL))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_shared_customers_within_five_percent_of_both_months(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    people = {}
    for person, month in duck_rows(folder, market.CUSTOMER_MONTHS_SQL):
        if person and month:
            people.setdefault(month, set()).add(person)
    got = {(a, b): n for a, b, n in sales.month_overlap_job(spark, folder).collect()}
    assert got.keys() == {(a, b) for a in people for b in people if a < b}
    assert all(0 <= n and abs(n - len(people[a] & people[b])) <= 0.05 * len(people[a] | people[b]) for (a, b), n in got.items())


def test_sketches_of_many_people(spark):
    # made up: two months of 60,000 people each, 20,000 of them the same
    ids = spark.range(100_000).selectExpr("id", "CAST(id AS string) AS customer_unique_id")
    months = ids.where("id < 60000").selectExpr("'2024-01' AS year_month", "customer_unique_id").unionByName(
        ids.where("id >= 40000").selectExpr("'2024-03' AS year_month", "customer_unique_id")
    )
    people = months.groupBy("year_month").agg(sales.F.theta_sketch_agg("customer_unique_id", sales.SKETCH_BITS).alias("people"))
    [row] = sales.month_overlap(people).collect()
    assert (row.first_month, row.second_month) == ("2024-01", "2024-03") and abs(row.shared_customers - 20_000) < 3000


def test_copies_changed(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "x int, y string")
    after = spark.createDataFrame([(1, None), (2, "a"), (3, "B"), (3, "b"), (3, "b")], "x int, y string")
    assert_same_rows(copies_changed(before, after), [(1, None, 2, 1), (3, "B", 0, 1), (3, "b", 1, 2)])
    assert copies_changed(before, before).count() == 0
