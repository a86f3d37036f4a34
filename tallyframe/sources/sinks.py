"""Writing tables as CSV or Parquet folders, with the four save modes.

* ``errorifexists`` (the default) refuses to write into an existing folder;
* ``append`` adds files and keeps what is there (a union that keeps duplicates);
* ``overwrite`` replaces the folder's contents;
* ``ignore`` does nothing when the folder exists.

CSV is written without a header, so reading it back needs the schema.  Text survives as it is:
outer spaces, quotes and line breaks, and NULL (an unquoted empty field) apart from empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: For writing and reading alike.
TEXT_KEPT = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: An unquoted empty field is NULL and a quoted one is empty text: the parser gives NULL for a
#: field equal to nullValue, so nullValue is a character that text never holds.
READING = {"multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}
SAVE_MODES = ("errorifexists", "append", "overwrite", "ignore")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> None:
    """Write ``df`` as headerless CSV files under ``path``."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode}")
    df.write.mode(mode).options(**TEXT_KEPT | options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, **options) -> DataFrame:
    """Read headerless CSV files with a known schema."""
    return spark.read.schema(schema).options(**TEXT_KEPT | READING | options).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=()) -> None:
    """Write ``df`` as Parquet under ``path``, optionally partitioned by columns."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
