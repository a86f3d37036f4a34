"""CSV members of zip archives, read in parallel across archives.

Spark's file sources cannot look inside a zip archive.  Archives are listed and loaded with
the ``binaryFile`` source, and each task unpacks its archives with ``zipfile`` and parses the
CSV members with the ``csv`` module, emitting one record (an array of text cells) per line
in bounded batches.  Every member has its own header line.  Types are then inferred with a
Spark aggregate (``sources.typing``).  An archive must fit in a task's memory, and
``binaryFile`` reads files up to 2 GB; parallelism comes from having many archives.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import shared_root
from tallyframe.sources.typing import infer_types, typed_columns
from tallyframe.tables.catalog import stage

# Functions of this module run inside Python workers; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = "path string, member string, line long, cells array<string>"
BATCH_ROWS = 10_000


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.namelist():
                    if not member.lower().endswith(".csv"):
                        continue
                    text = io.TextIOWrapper(archive.open(member), encoding="utf-8", newline="")
                    rows = []
                    for line, cells in enumerate(csv.reader(text)):
                        rows.append((path, member, line, cells))
                        if len(rows) >= BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=["path", "member", "line", "cells"])
                            rows = []
                    if rows:
                        yield pd.DataFrame(rows, columns=["path", "member", "line", "cells"])


def zip_csv_records(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Every CSV line of every archive in ``folder`` as ``(path, member, line, cells)``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_records, RECORD_SCHEMA)


def read_zip_csv(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """One typed row per CSV record of every member of every archive in ``folder``."""
    # decoded once; the header, type-inference and final passes read the staged rows
    records = stage(spark, zip_csv_records(spark, folder, pattern), shared_root(spark))
    headers = [r.cells for r in records.filter(F.col("line") == 0).select("cells").distinct().collect()]
    if len(headers) != 1:
        raise ValueError(f"archive members disagree on their header: {headers}")
    header = headers[0]
    body = records.filter(F.col("line") > 0)
    types = infer_types(body, len(header))
    return body.select(*typed_columns(header, types))
