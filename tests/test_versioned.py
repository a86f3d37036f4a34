"""Versioned tables, row changes and the lifecycle scenario.

Row changes are checked against a plain Python list model; the scenario against the
expected rows derived from the menu ids.
"""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.operators.changes import MergeConflict, delete_where, merge_rows, update_where
from tallyframe.plans import customers, lifecycle, market
from tallyframe.session import fresh_location, read_table
from tallyframe.tables.versioned import VersionedTable, VersionError
from tests.conftest import assert_same_rows, duck_rows


def _ids(spark, folder):
    return sorted(r.product_id for r in read_table(spark, folder, "dine_menu").collect())


def test_lifecycle_versions(spark, sf001):
    s = _ids(spark, sf001)
    v2 = [i for i in s if i % 3 != 1]
    v3 = [i for i in s if i % 3 == 0] + [i + 1_000_000 for i in s if i % 3 == 2]
    v4 = s + [i + 1_000_000 for i in s if i % 3 == 2]
    expected = [
        (0, "CREATE TABLE", 0, None), (1, "WRITE", len(s), sum(s)), (2, "DELETE", len(v2), sum(v2)),
        (3, "UPDATE", len(v3), sum(v3)), (4, "MERGE", len(v4), sum(v4)),
        (5, "RESTORE", len(v2), sum(v2)), (6, "MERGE", len(s), sum(s)),
    ]
    assert_same_rows(lifecycle.lifecycle_job(spark, sf001), expected, ordered=True)


def test_history_time_travel_restore_expire(spark, sf001):
    s = _ids(spark, sf001)
    v3 = sorted([i for i in s if i % 3 == 0] + [i + 1_000_000 for i in s if i % 3 == 2])
    hist = lifecycle.history_job(spark, sf001).collect()
    assert [r.version for r in hist] == list(range(6, -1, -1))
    assert [r.operation for r in reversed(hist)] == lifecycle.LIFECYCLE_OPERATIONS
    times = [r.committed_at for r in reversed(hist)]
    assert times == sorted(times) and len(set(times)) == len(times)
    assert sorted(r.id for r in lifecycle.as_of_version_job(spark, sf001).collect()) == v3
    assert sorted(r.id for r in lifecycle.as_of_timestamp_job(spark, sf001).collect()) == v3
    assert sorted(r.id for r in lifecycle.restore_job(spark, sf001).collect()) == sorted(
        i for i in s if i % 3 != 1
    )
    assert sorted(r.id for r in lifecycle.expire_job(spark, sf001).collect()) == s
    assert lifecycle.expire_preview_job(spark, sf001).count() > 0


def test_time_travel_edges_and_expiry(spark, sf0001):
    table = lifecycle._scenario(spark, sf0001, clock=lifecycle.hourly_clock())
    base = lifecycle.CLOCK_BASE
    assert table.version_at(base + dt.timedelta(hours=2)) == 2
    with pytest.raises(VersionError):
        table.version_at(base - dt.timedelta(seconds=1))
    with pytest.raises(VersionError):
        table.read(version=99)
    before = {v: sorted(r.id for r in table.read(version=v).collect()) for v in range(7)}
    removed = table.expire(now=base + dt.timedelta(hours=6, days=8))
    assert removed
    assert sorted(r.id for r in table.read().collect()) == before[6]
    assert table.version == 6
    # versions superseded less than seven days before the clock stay readable
    table2 = lifecycle._scenario(spark, sf0001, clock=lifecycle.hourly_clock())
    table2.expire(now=base + dt.timedelta(hours=6, days=6))
    for v in range(7):
        assert sorted(r.id for r in table2.read(version=v).collect()) == before[v]


def test_failed_change_keeps_previous_version(spark, sf0001):
    menu = read_table(spark, sf0001, "dine_menu")
    table = VersionedTable.from_rows(spark, fresh_location(spark, "test"), menu)
    with pytest.raises(VersionError):
        table.drop_columns("no_such_column")
    with pytest.raises(VersionError):
        table.rename_column("no_such_column", "x")
    with pytest.raises(VersionError):
        table.append(menu.withColumn("extra", F.lit(1)))
    assert table.version == 0
    table.append(menu.select(*reversed(menu.columns)))
    assert table.read().count() == 2 * menu.count()
    with pytest.raises(VersionError):
        table.append(menu.select("product_id"), by_name=False)
    with pytest.raises(VersionError):
        table.overwrite(menu.withColumn("product_id", F.col("product_id").cast("string")), merge_schema=True)


def test_merge_conflict_is_an_error(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "id int, v string")
    with pytest.raises(MergeConflict):
        merge_rows(target, source, ["id"]).collect()


def test_merge_overwrites_with_null_and_inserts_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id int, v string")
    source = spark.createDataFrame([(1, None), (3, "c"), (None, "m")], "id int, v string")
    got = sorted(merge_rows(target, source, ["id"]).collect(), key=lambda r: (r.id is None, r.id or 0, r.v or ""))
    assert [(r.id, r.v) for r in got] == [(1, None), (2, "b"), (3, "c"), (None, "m"), (None, "n")]


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-5, 5))), max_size=12),
    cut=st.integers(-5, 5),
)
def test_changes_match_list_model(spark, rows, cut):
    df = spark.createDataFrame(rows, "k int, b int")

    def order(row):
        return (row[0], row[1] is None, row[1] or 0)

    kept = sorted(((k, b) for k, b in rows if not (b is not None and b < cut)), key=order)
    got = sorted(((r.k, r.b) for r in delete_where(df, F.col("b") < cut).collect()), key=order)
    assert got == kept
    updated = sorted(((k, 0 if (b is not None and b < cut) else b) for k, b in rows), key=order)
    got = sorted(
        ((r.k, r.b) for r in update_where(df, F.col("b") < cut, {"b": F.lit(0)}).collect()), key=order
    )
    assert got == updated


def test_row_change_jobs(spark, sf001):
    lines = read_table(spark, sf001, "mp_order_items")
    kept = lines.filter(~F.coalesce(F.col("price") < 5, F.lit(False)))
    assert_same_rows(lifecycle.delete_cheap_lines_job(spark, sf001), kept.collect())
    fixed = duck_rows(
        sf001,
        "SELECT order_id, payment_sequential, CASE WHEN payment_type = 'Credit Card' "
        "THEN 'credit_card' ELSE payment_type END, payment_installments, payment_value FROM mp_payments",
    )
    assert_same_rows(lifecycle.fix_payment_type_job(spark, sf001), fixed)


def test_catalog_like_jobs(spark, sf001):
    menu = read_table(spark, sf001, "dine_menu")
    got = lifecycle.insert_values_job(spark, sf001)
    assert_same_rows(got, menu.collect() + [(900001, "House Special", "10.00"), (900002, "Chef Platter", None)])
    renamed = lifecycle.rename_quantity_job(spark, sf001)
    lines = read_table(spark, sf001, "mp_order_items")
    assert renamed.columns == [*lines.columns[:-1], "order_item_id"]
    assert_same_rows(renamed, lines.collect())
    sellers = read_table(spark, sf001, "mp_sellers")
    assert_same_rows(lifecycle.replace_empty_job(spark, sf001), sellers.select("seller_id", "seller_city").collect())
    props = {r.key: r.value for r in lifecycle.set_properties_job(spark, sf001).collect()}
    assert props == {"owner": "market", "quality": "clean"}
    desc = {(r.section, r.name): r.value for r in lifecycle.describe_job(spark, sf001).collect()}
    assert desc[("column", "seller_zip_code_prefix")] == "int"
    assert desc[("property", "owner")] == "market"
    merged = lifecycle.order_year_merge_job(spark, sf001)
    orders = read_table(spark, sf001, "orders")
    assert merged.columns == [*orders.columns, "order_year"]
    assert_same_rows(merged, [(*r, r.o_orderdate and r.o_orderdate.year) for r in orders.collect()])


def test_order_status_upsert_takes_latest_state(spark, sf001):
    assert_same_rows(
        lifecycle.order_status_upsert_job(spark, sf001),
        duck_rows(sf001, "SELECT * FROM mp_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"),
    )


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_customer_dimensions(request, spark, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(customers.dimension_upsert_job(spark, folder), duck_rows(folder, customers.DIMENSION_UPSERT_SQL))
    assert_same_rows(customers.scd2_job(spark, folder), duck_rows(folder, customers.SCD2_SQL))
    assert_same_rows(customers.spend_profile_job(spark, folder), duck_rows(folder, customers.SPEND_PROFILE_SQL), ordered=True)


def test_schema_replacing_rewrites(spark, sf001):
    assert_same_rows(lifecycle.type_stored_orders_job(spark, sf001), duck_rows(sf001, market.ORDER_TIMESTAMPS_SQL))
    assert_same_rows(lifecycle.replace_lines_with_kept_job(spark, sf001), duck_rows(sf001, market.ITEM_DEDUP_SQL))


def test_changes_rewrite_only_touched_folders(spark):
    table = VersionedTable.create(spark, fresh_location(spark, "test", "files"), "id int, v string")
    for start in (0, 100, 200, 300):
        table.append(spark.createDataFrame([(i, "x") for i in range(start, start + 10)], "id int, v string").coalesce(1))
    before = set(table._latest().folders)
    assert len(before) == 4
    table.delete(F.col("id") == 105)
    after_delete = set(table._latest().folders)
    assert len(before & after_delete) == 3
    assert table.read().count() == 39
    table.merge(spark.createDataFrame([(203, "y"), (999, "new")], "id int, v string"), ["id"])
    after_merge = set(table._latest().folders)
    assert len(after_delete & after_merge) == len(after_delete) - 1
    got = {r.id: r.v for r in table.read().collect()}
    assert got[203] == "y" and got[999] == "new" and 105 not in got and len(got) == 40
    assert table._latest().row_count == 40
    table.update(F.col("id") == 12345, {"v": F.lit("z")})
    assert set(table._latest().folders) == after_merge


def test_half_written_history_does_not_block_commits(spark, sf0001):
    menu = read_table(spark, sf0001, "dine_menu")
    table = VersionedTable.from_rows(spark, fresh_location(spark, "test", "orphan"), menu)
    # an interrupted commit of version 1: its file was written but never moved into place
    menu.limit(0).write.parquet(f"{table.location}/_history/interrupted/_temporary/0")
    assert table.version == 0
    table.delete(F.col("product_id") < 0)
    assert table.version == 1
    assert [r.version for r in table.history().collect()] == [1, 0]


def test_two_different_customer_rows_of_one_time_are_an_error(spark):
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string, updated_at timestamp_ntz"
    at = dt.datetime(2024, 5, 1)
    rows = [("c1", "u1", 1, "a", "x", at), ("c1", "u1", 1, "b", "x", at)]
    location = fresh_location(spark, "test", "conflict")
    with pytest.raises(MergeConflict):
        customers.upsert_dimension(spark, location, spark.createDataFrame(rows, schema))
    same = customers.upsert_dimension(spark, location + "2", spark.createDataFrame([rows[0]] * 2, schema))
    assert same.read().count() == 1


def test_expiry_leaves_folders_of_other_runs(spark, sf0001):
    table = lifecycle._scenario(spark, sf0001, clock=lifecycle.hourly_clock())
    now = lifecycle.CLOCK_BASE + dt.timedelta(hours=6, days=8)
    assert VersionedTable.for_path(spark, table.location).expire(now=now) == []
    assert table.expire(now=now)


def test_monthly_versions_agree_with_the_change_feed(spark, tmp_path):
    # made-up order states over three months, one of them repeated
    rows = [
        ("a", "created", "2024-01-03 00:00:00"), ("a", "shipped", "2024-01-09 00:00:00"), ("b", "created", "2024-01-31 23:59:59"),
        ("b", "created", "2024-01-31 23:59:59"), ("a", "delivered", "2024-03-01 00:00:00"), ("c", None, "2024-03-02 00:00:00"),
    ]
    states = spark.createDataFrame(rows, "order_id string, order_status string, at string").selectExpr(
        "order_id", "order_status", "CAST(at AS timestamp_ntz) AS updated_at"
    )
    table = lifecycle.store_monthly(spark, str(tmp_path / "orders"), states)
    assert table.version == 1
    held = [{r.order_id: r.order_status for r in table.read(version=v).collect()} for v in (0, 1)]
    assert held == [{"a": "shipped", "b": "created"}, {"a": "delivered", "b": "created", "c": None}]
    assert {tuple(r) for r in lifecycle.monthly_changes(states).collect()} == {
        ("2024-01", "a", "insert", None, "shipped"), ("2024-01", "b", "insert", None, "created"),
        ("2024-03", "a", "update", "shipped", "delivered"), ("2024-03", "c", "insert", None, None),
    }


def test_changes_after_a_whole_history(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0, 1), (2, 0, None), (3, 1, None)], "id int, added int, removed int")
    table = VersionedTable.from_spans(spark, str(tmp_path / "t"), rows, "added", "removed", 2)
    table.delete(F.col("id") == 3)
    assert [sorted(r.id for r in table.read(version=v).collect()) for v in range(3)] == [[1, 2], [2, 3], [2]]
    assert [r.row_count for r in table.history().collect()] == [1, 2, 2]


def test_change_feed_matches_duckdb(spark, odd):
    assert_same_rows(lifecycle.order_change_feed_job(spark, odd), duck_rows(odd, lifecycle.ORDER_CHANGE_FEED_SQL))
