"""Catalog tables that jobs replace as a whole.

A stored table is an external Parquet table in the session catalog.  Replacing it writes
the new rows to a new folder first and only then points the table name at that folder, so
a job that fails half-way leaves the previous contents in place, and a job may read the
table it is replacing.  Where the columns stay the same, the name exists throughout; a table with
other columns is dropped and created again.  Earlier folders are left untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def qualified(spark: SparkSession, name: str) -> str:
    """``name`` with the current namespace when it has none, so statements on it can never
    reach a session temp view of the same name."""
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def store_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace catalog table ``name`` (``table`` or ``namespace.table``) with ``df``'s rows.

    Returns the table as read back through its name.
    """
    name = qualified(spark, name)
    folder = f"{root.rstrip('/')}/tables/{name.replace('.', '/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(folder).schema:
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)


def stage(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under ``root`` and read it back, so
    several later passes read the written rows instead of recomputing them (and the
    lineage is cut)."""
    folder = f"{root.rstrip('/')}/staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; no error when it does not."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(qualified(spark, name))}")


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a namespace (database) unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")


class current_namespace_kept:
    """Context manager that restores the session's current namespace on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.saved = None

    def __enter__(self):
        self.saved = self.spark.catalog.currentDatabase()
        return self

    def __exit__(self, *exc):
        self.spark.catalog.setCurrentDatabase(self.saved)
        return False


def register_view(df: DataFrame, name: str, replace: bool = True) -> None:
    """Expose ``df`` to SQL under a session name.

    The plain form (``replace=False``) fails when the name is taken; the replacing form
    swaps the view.
    """
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)


SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, name, SQL type name and nullability.

    Only schemas are consulted; no row values are read.
    """
    rows = [
        (table, pos, field.name, field.dataType.simpleString(), field.nullable)
        for table, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count and column count, computed lazily by Spark."""
    parts = [
        df.groupBy()
        .count()
        .select(
            F.lit(name).alias("table_name"),
            F.col("count").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
