"""Catalog helpers: replacing stored tables, and staging rows for shuffle-free reuse."""

from pyspark.sql import functions as F

from tallyframe.session import shared_root
from tallyframe.tables import catalog


def test_store_table_replaces_contents(spark):
    first = spark.range(5).withColumn("v", F.lit("a"))
    second = spark.range(3).withColumn("v", F.lit("b"))
    catalog.store_table(spark, first, "replace_me", shared_root(spark))
    got = catalog.store_table(spark, second, "replace_me", shared_root(spark))
    assert sorted((r.id, r.v) for r in got.collect()) == [(0, "b"), (1, "b"), (2, "b")]
    assert spark.table(catalog.qualified(spark, "replace_me")).count() == 3


def test_stored_name_is_not_shadowed_by_a_temp_view(spark):
    spark.range(100).createOrReplaceTempView("shadowed_name")
    got = catalog.store_table(spark, spark.range(2), "shadowed_name", shared_root(spark))
    assert got.count() == 2
    assert spark.table("shadowed_name").count() == 100


def test_stage_reads_back_the_same_rows(spark):
    rows = spark.range(50).withColumn("sq", F.col("id") * F.col("id"))
    staged = catalog.stage(spark, rows, shared_root(spark))
    assert sorted(tuple(r) for r in staged.collect()) == sorted(tuple(r) for r in rows.collect())
