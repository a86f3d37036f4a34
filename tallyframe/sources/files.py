"""Readers of raw files into typed DataFrames.

* Declared-schema loads read fields by position and never infer; a field that does not fit
  its declared type becomes NULL and the row is kept.
* Inferred loads read a header and take types from the values (CSV) or from the file
  (Parquet).
* Multi-line CSV reads quoted fields that contain line breaks and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.typing import safe_names
from tallyframe.tables.catalog import store_table


def _as_struct(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet", **options
) -> DataFrame:
    """Read ``path`` with a declared schema, matching fields by position.

    CSV is parsed permissively, so a field that does not fit its type loads as NULL.  For
    typed formats (Parquet) each stored column is re-typed by position with ``try_cast``,
    which gives the same NULL-instead-of-error behaviour.
    """
    declared = _as_struct(schema)
    if fmt == "csv":
        return (
            spark.read.schema(declared)
            .option("mode", "PERMISSIVE")
            .options(**options)
            .csv(path)
        )
    raw = spark.read.format(fmt).options(**options).load(path)
    if len(raw.columns) != len(declared.fields):
        raise ValueError(
            f"{path} has {len(raw.columns)} columns but the declared schema has "
            f"{len(declared.fields)}"
        )
    return raw.select(
        [
            F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
            for src, field in zip(raw.columns, declared.fields)
        ]
    )


def read_inferred(spark: SparkSession, path: str, fmt: str = "csv", **options) -> DataFrame:
    """Read files whose column types come from the data: CSV with a header and inference,
    or a self-describing format such as Parquet."""
    if fmt == "csv":
        return spark.read.options(header=True, inferSchema=True, **options).csv(path)
    return spark.read.format(fmt).options(**options).load(path)


# Options shared by the writer and the reader of quoted, multi-line CSV.
MULTILINE_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    # An unquoted empty field is NULL and a quoted one the empty string: the parser gives
    # NULL for any field equal to nullValue, so nullValue is a character text never holds.
    "nullValue": "\u0000",
}


def read_csv_multiline(
    spark: SparkSession, path: str, schema: T.StructType | str, **options
) -> DataFrame:
    """Read quoted CSV whose fields may hold line breaks and doubled quotes.

    An empty unquoted field is NULL, a quoted empty field is the empty string.  Multi-line
    files cannot be split inside a file, so parallelism comes from having many files.
    """
    opts = {**MULTILINE_CSV_OPTIONS, **options}
    return spark.read.schema(_as_struct(schema)).options(**opts).csv(path)


def load_csv_exports(spark: SparkSession, path: str, name: str, root: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Load CSV exports whose headers contain spaces into table ``name``, with underscores instead.

    Types are inferred unless a ``schema`` for the cleaned names is given.  The header is checked before
    anything is written: names that clash once cleaned, or that the schema doesn't have, are an error.
    """
    raw = spark.read.options(**MULTILINE_CSV_OPTIONS | {"header": "false"}).csv(path).first()
    if raw is None:
        raise ValueError(f"{path} has no header")
    names = safe_names([cell or "" for cell in raw])
    if schema is None:
        rows = spark.read.options(**MULTILINE_CSV_OPTIONS, inferSchema=True).csv(path).toDF(*names)
    elif names != _as_struct(schema).names:
        raise ValueError(f"{path} has the columns {names}, not {_as_struct(schema).names}")
    else:
        rows = read_csv_multiline(spark, path, schema)
    return store_table(spark, rows, name, root)
