"""Sinks in every save mode, namespaces, drop and re-create, and the schema report."""

import pytest

from tallyframe.plans import storage
from tallyframe.session import fresh_location, read_table
from tallyframe.sources.sinks import write_csv
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (storage.csv_error_job, storage.STOCK_SQL),
    (storage.csv_append_job, storage.STOCK_TWICE_SQL),
    (storage.csv_overwrite_job, storage.DAIRY_SQL),
    (storage.csv_ignore_job, storage.DAIRY_SQL),
    (storage.parquet_job, storage.STOCK_SQL),
    (storage.namespaces_job, storage.NAMESPACES_SQL),
    (storage.drop_and_recreate_job, storage.MENU_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb(request, spark, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_error_mode_refuses_second_write(spark, sf0001):
    stock = read_table(spark, sf0001, "outlet_stock")
    path = fresh_location(spark, "test", "csv")
    write_csv(stock, path)
    with pytest.raises(Exception):
        write_csv(stock, path)


def test_namespace_is_restored(spark, sf0001):
    before = spark.catalog.currentDatabase()
    storage.namespaces_job(spark, sf0001).collect()
    assert spark.catalog.currentDatabase() == before


def test_schema_report(spark, sf001):
    rows = storage.schema_report_job(spark, sf001).collect()
    expected = []
    for t in storage.DOMAIN_TABLES:
        for pos, (name, dtype, *_rest) in enumerate(
            duck_rows(sf001, f"DESCRIBE SELECT * FROM {t}"), start=1
        ):
            expected.append((t, pos, name))
    assert sorted((r.table_name, r.position, r.column_name) for r in rows) == sorted(expected)
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("mp_orders", "updated_at")] == "timestamp_ntz"
    assert types[("dine_orders", "order_date")] == "date"
    assert types[("dine_menu", "product_id")] == "bigint"
    assert types[("mp_sellers", "seller_zip_code_prefix")] == "int"


def test_csv_folders_keep_text_in_every_save_mode(spark):
    """Made-up text with everything that CSV gives a meaning."""
    texts = [" outer ", "", None, 'a "quote"', '"', "line\nbreak\r\n", "a,b", "back\\slash", "\\\"", "plain"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, a string, b string")

    def path():
        return fresh_location(spark, "test", "csv")

    assert_same_rows(storage.csv_error_mode(spark, df, path()), df.collect())
    assert_same_rows(storage.csv_append_mode(spark, df, path()), df.collect() * 2)
    assert_same_rows(storage.csv_overwrite_mode(spark, df.limit(1), df, path()), df.collect())
    assert_same_rows(storage.csv_ignore_mode(spark, df, df.limit(1), path()), df.collect())
