"""Versioned tables on plain Parquet: history, time travel, restore and expiry.

Layout under a table's location:

* ``data/<id>/`` - the Parquet files of one write; never modified afterwards.  A table created
  with its history has a folder ``span=<first>-<end>`` in it for rows that the same versions hold.
* ``_history/<id>/`` - one history row per version: when it was committed, the operation,
  the data folders that make up the version, its schema, its properties and its row count.

A change first writes its data folder and then its history row, so a version becomes
visible only once its data is complete: a failed or interrupted step leaves the previous
version current, and a job may read the table it is replacing.  One writer at a time is
assumed.

Versions list the folders of whole writes, so the list is as long as the number of appends
since the last rewrite, however large the data.  An append adds a folder; delete, update and
merge rewrite the folders that hold rows they change and keep the others; restore reuses the
old version's folders.  Schema changes and overwrites write a new snapshot.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.changes import delete_where, merge_rows, same_keys, update_where

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("committed_us", T.LongType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("row_count", T.LongType()),
    ]
)

Clock = Callable[[], dt.datetime]


class VersionError(ValueError):
    """A version or instant that the table cannot serve."""


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def _system_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class VersionedTable:
    """A table at ``location`` whose every change adds a readable version."""

    def __init__(self, spark: SparkSession, location: str, clock: Clock | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.clock = clock or _system_clock
        # data folders written through this handle, the only ones that it ever deletes
        self._written: set[str] = set()

    # --- creation and lookup ----------------------------------------------------------

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: T.StructType | str,
        properties: Mapping[str, str] | None = None,
        clock: Clock | None = None,
    ) -> VersionedTable:
        """Create an empty table (version 0)."""
        table = cls(spark, location, clock)
        if table.exists():
            raise VersionError(f"a table already exists at {location}")
        struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        table._commit("CREATE TABLE", [], struct, 0, properties=dict(properties or {}))
        return table

    @classmethod
    def from_rows(
        cls, spark: SparkSession, location: str, df: DataFrame, clock: Clock | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> VersionedTable:
        """Create a table holding ``df``'s rows as version 0."""
        table = cls(spark, location, clock)
        if table.exists():
            raise VersionError(f"a table already exists at {location}")
        folder, count = table._write(df)
        table._commit("CREATE TABLE AS SELECT", [folder], df.schema, count,
                      properties=dict(properties or {}))
        return table

    @classmethod
    def from_spans(
        cls, spark: SparkSession, location: str, df: DataFrame, added: str, removed: str, versions: int,
        clock: Clock | None = None,
    ) -> VersionedTable:
        """Create a table with a history of ``versions`` versions at once.

        Column ``added`` has the version that brings a row, ``removed`` the first one without it
        (NULL: none); the table gets neither.  Each row is written once, in a folder for each such span, and a version lists the
        folders whose span it lies in.
        """
        table = cls(spark, location, clock)
        if table.exists():
            raise VersionError(f"a table already exists at {location}")
        folder = f"data/{uuid.uuid4().hex}"
        schema = df.drop(added, removed).schema
        span = F.concat_ws("-", added, F.coalesce(removed, F.lit(versions)))
        df.select(*schema.names, span.alias("span")).write.partitionBy("span").parquet(f"{table.location}/{folder}")
        written = spark.read.schema("span string").parquet(f"{table.location}/{folder}")
        spans = []
        for name, count in sorted(written.groupBy("span").count().collect()):
            first, end = map(int, name.split("-"))
            spans.append((first, end, f"{folder}/span={name}", count))
        table._written.update(path for _, _, path, _ in spans)
        rows, now = [], 0
        for version in range(versions):
            held = [(path, count) for first, end, path, count in spans if first <= version < end]
            now = max(_micros(table.clock()), now + 1)
            rows.append(
                (version, now, "WRITE", {}, [path for path, _ in held], schema.json(), {}, sum(n for _, n in held))
            )
        entries = spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1)
        entries.write.mode("errorifexists").parquet(f"{table._history_dir()}/{uuid.uuid4().hex}")
        return table

    @classmethod
    def for_path(cls, spark: SparkSession, location: str, clock: Clock | None = None):
        """Open an existing table; later commits are seen by later reads of this handle."""
        table = cls(spark, location, clock)
        if not table.exists():
            raise VersionError(f"no table at {location}")
        return table

    def _history_dir(self) -> str:
        return f"{self.location}/_history"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        p, fs = self._fs_path(self._history_dir())
        return fs.exists(p) and not self._entries().isEmpty()

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self._history_dir()}/*")

    def _latest(self) -> Row:
        """The newest history row."""
        row = self._entries().orderBy(F.desc("version")).first() if self.exists() else None
        if row is None:
            raise VersionError(f"no table at {self.location}")
        return row

    def _entry(self, version: int) -> Row:
        row = self._entries().filter(F.col("version") == version).first()
        if row is None:
            raise VersionError(f"version {version} does not exist")
        return row

    @property
    def version(self) -> int:
        return self._latest().version

    # --- reading ------------------------------------------------------------------------

    def schema(self, version: int | None = None) -> T.StructType:
        entry = self._latest() if version is None else self._entry(version)
        return T.StructType.fromJson(json.loads(entry.schema_json))

    def _read_entry(self, entry: Row) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(entry.schema_json))
        return self._read_folders(entry.folders, schema)

    def _read_folders(self, folders: Sequence[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.location}/{f}" for f in folders))

    def read(self, version: int | None = None, timestamp: dt.datetime | None = None) -> DataFrame:
        """The rows of the current version, of ``version``, or of the last version committed
        at or before ``timestamp``."""
        if version is not None:
            return self._read_entry(self._entry(version))
        if timestamp is not None:
            return self._read_entry(self._entry(self.version_at(timestamp)))
        return self._read_entry(self._latest())

    def version_at(self, timestamp: dt.datetime) -> int:
        """The last version committed at or before ``timestamp``."""
        us = _micros(timestamp)
        row = self._entries().filter(F.col("committed_us") <= us).agg(F.max("version")).first()
        if row is None or row[0] is None:
            raise VersionError(f"{timestamp} is before the first version")
        return row[0]

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        return self._entries().select(
            "version",
            F.timestamp_micros("committed_us").alias("committed_at"),
            "operation",
            "parameters",
            "row_count",
            "properties",
        ).orderBy(F.col("version").desc())

    def properties(self) -> dict[str, str]:
        return dict(self._latest().properties or {})

    def describe(self) -> DataFrame:
        """Columns (name and SQL type) and properties of the current version."""
        entry = self._latest()
        schema = T.StructType.fromJson(json.loads(entry.schema_json))
        rows = [("column", f.name, f.dataType.simpleString()) for f in schema.fields]
        rows += [("property", k, v) for k, v in sorted((entry.properties or {}).items())]
        return self.spark.createDataFrame(rows, "section string, name string, value string")

    # --- committing ---------------------------------------------------------------------

    def _write(self, df: DataFrame) -> tuple[str, int]:
        """Write rows to a new data folder; return its name and row count."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.location}/{folder}")
        self._written.add(folder)
        # a count over Parquet files reads only their footers
        return folder, self._read_folders([folder], df.schema).count()

    def _commit(
        self,
        operation: str,
        folders: Sequence[str],
        schema: T.StructType,
        row_count: int,
        parameters: Mapping[str, str] | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> int:
        previous = self._latest() if self.exists() else None
        version = 0 if previous is None else previous.version + 1
        now = _micros(self.clock())
        if previous is not None:
            now = max(now, previous.committed_us + 1)
            if properties is None:
                properties = previous.properties or {}
        row = (
            version, now, operation, dict(parameters or {}), list(folders), schema.json(),
            dict(properties or {}), row_count,
        )
        entry = self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1)
        entry.write.mode("errorifexists").parquet(f"{self._history_dir()}/{uuid.uuid4().hex}")
        return version

    def _publish(self, operation: str, df: DataFrame, parameters=None) -> int:
        folder, count = self._write(df)
        return self._commit(operation, [folder], df.schema, count, parameters)

    def _rewrite(self, operation: str, hits, change, parameters, adds_rows: bool = False) -> int:
        """Commit a version in which the folders that hold rows of ``hits(rows)`` are replaced
        by ``change(rows of those folders)`` and all others are kept.  When there are none and
        the change cannot add rows, the version keeps all folders."""
        entry = self._latest()
        schema = T.StructType.fromJson(json.loads(entry.schema_json))
        rows = self._read_folders(entry.folders, schema)
        touched = set()
        if entry.folders:
            folder = F.regexp_extract("_metadata.file_path", r"(data/[^/]+(/span=[^/]+)?)/[^/]+$", 1)
            found = hits(rows.withColumn("_folder", folder)).select("_folder").distinct()
            touched = {row[0] for row in found.collect()}
        if not touched and not adds_rows:
            return self._commit(operation, entry.folders, schema, entry.row_count, parameters)
        kept = [f for f in entry.folders if f not in touched]
        old = self._read_folders(sorted(touched), schema)
        new, added = self._write(change(old))
        count = entry.row_count - old.count() + added
        return self._commit(operation, [*kept, new], schema, count, parameters)

    # --- changes ------------------------------------------------------------------------

    def _aligned(self, df: DataFrame, by_name: bool) -> DataFrame:
        fields = self.schema().fields
        if by_name:
            names = {f.name for f in fields}
            unknown = [c for c in df.columns if c not in names]
            if unknown:
                raise VersionError(f"columns {unknown} are not in the table")
            return df.select(
                *[
                    (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None))
                    .cast(f.dataType).alias(f.name)
                    for f in fields
                ]
            )
        if len(df.columns) != len(fields):
            raise VersionError(
                f"the table has {len(fields)} columns but the rows have {len(df.columns)}"
            )
        return df.select(
            *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)]
        )

    def append(
        self, df: DataFrame, by_name: bool = True, parameters: Mapping[str, str] | None = None
    ) -> int:
        """Add rows, matching columns by name (absent ones NULL, unknown ones an error) or
        by position (the column count must match).  ``parameters`` are recorded in the
        history row."""
        rows = self._aligned(df, by_name)
        current = self._latest()
        folder, count = self._write(rows)
        schema = T.StructType.fromJson(json.loads(current.schema_json))
        return self._commit(
            "WRITE", [*current.folders, folder], schema, current.row_count + count,
            {"mode": "Append", **(parameters or {})},
        )

    def last_parameters(self) -> dict[str, str]:
        """Parameters recorded by the latest commit."""
        return dict(self._latest().parameters or {})

    def insert_values(self, rows: Sequence[tuple]) -> int:
        """Append literal rows given in column order."""
        return self.append(self.spark.createDataFrame(list(rows), self.schema()), by_name=True)

    def overwrite(
        self, df: DataFrame, merge_schema: bool = False, overwrite_schema: bool = False
    ) -> int:
        """Replace all rows.  Unknown columns are an error unless ``merge_schema`` adds them
        (stored columns stay, filled with NULL when absent) or ``overwrite_schema`` replaces
        the schema."""
        if overwrite_schema:
            return self._publish("WRITE", df, {"mode": "Overwrite", "overwriteSchema": "true"})
        if not merge_schema:
            return self._publish("WRITE", self._aligned(df, by_name=True), {"mode": "Overwrite"})
        stored = self.schema()
        incoming = {f.name: f.dataType for f in df.schema.fields}
        for f in stored.fields:
            if f.name in incoming and incoming[f.name] != f.dataType:
                raise VersionError(
                    f"column {f.name} is {f.dataType.simpleString()} in the table but "
                    f"{incoming[f.name].simpleString()} in the new rows"
                )
        cols = [
            (F.col(f"`{f.name}`") if f.name in incoming else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in stored.fields
        ]
        cols += [F.col(f"`{c}`") for c in df.columns if c not in stored.fieldNames()]
        return self._publish(
            "WRITE", df.select(*cols), {"mode": "Overwrite", "mergeSchema": "true"}
        )

    def replace(self, schema_or_rows: T.StructType | str | DataFrame) -> int:
        """Create-or-replace: a new schema with no rows, or the rows of a query (which may
        read this table)."""
        if isinstance(schema_or_rows, DataFrame):
            return self._publish("CREATE OR REPLACE TABLE AS SELECT", schema_or_rows)
        struct = (
            schema_or_rows if isinstance(schema_or_rows, T.StructType)
            else T._parse_datatype_string(schema_or_rows)
        )
        return self._commit("CREATE OR REPLACE TABLE", [], struct, 0)

    def delete(self, condition: Column) -> int:
        """Delete rows where ``condition`` is true (NULL keeps the row)."""
        return self._rewrite(
            "DELETE", lambda rows: rows.filter(condition), lambda old: delete_where(old, condition),
            {"predicate": str(condition)},
        )

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> int:
        """``SET column = expression`` on rows where ``condition`` is true."""
        return self._rewrite(
            "UPDATE", lambda rows: rows.filter(condition),
            lambda old: update_where(old, condition, assignments), {"predicate": str(condition)},
        )

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        update: str | Sequence[str] | None = "all",
        insert: str | Sequence[str] | None = "all",
        matched_if=None,
        null_safe: bool = False,
    ) -> int:
        """Upsert ``source`` on ``keys`` (see ``operators.changes.merge_rows``).

        The source is computed once, however often the merge looks at it.
        """
        keys = list(keys)
        source = source.persist()

        def hits(rows: DataFrame) -> DataFrame:
            wanted = source.select(*keys).distinct()
            return rows.join(wanted, same_keys(rows, wanted, keys, null_safe), "left_semi")

        def change(old: DataFrame) -> DataFrame:
            return merge_rows(old, source, keys, update, insert, matched_if, null_safe)

        try:
            return self._rewrite("MERGE", hits, change, {"keys": ",".join(keys)}, adds_rows=True)
        finally:
            source.unpersist()

    def rework(
        self, operation: str, hits: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame],
        parameters: Mapping[str, str],
    ) -> int:
        """Replace the data folders that hold any of ``hits(rows)`` by ``change(their rows)``, which may
        add rows; all other folders stay."""
        return self._rewrite(operation, hits, change, parameters, adds_rows=True)

    def restore(self, version: int) -> int:
        """Make ``version`` current again, as a new version that reuses its data."""
        old = self._entry(version)
        for folder in old.folders:
            p, fs = self._fs_path(f"{self.location}/{folder}")
            if not fs.exists(p):
                raise VersionError(f"version {version} has expired")
        schema = T.StructType.fromJson(json.loads(old.schema_json))
        return self._commit(
            "RESTORE", old.folders, schema, old.row_count, {"version": str(version)},
            properties=old.properties,
        )

    def rename_column(self, old: str, new: str) -> int:
        """Rename a stored column; older versions keep the old name."""
        if old not in self.schema().fieldNames():
            raise VersionError(f"no column {old}")
        return self._publish(
            "RENAME COLUMN", self.read().withColumnRenamed(old, new), {"old": old, "new": new}
        )

    def drop_columns(self, *names: str) -> int:
        """Drop stored columns; an unknown name is an error and adds no version."""
        unknown = [n for n in names if n not in self.schema().fieldNames()]
        if unknown:
            raise VersionError(f"no columns {unknown}")
        return self._publish(
            "DROP COLUMNS", self.read().drop(*names), {"columns": ",".join(names)}
        )

    def set_properties(self, props: Mapping[str, str]) -> int:
        """Set key-value properties (replacing values of existing keys)."""
        current = self._latest()
        merged = {**(current.properties or {}), **props}
        schema = T.StructType.fromJson(json.loads(current.schema_json))
        return self._commit(
            "SET TBLPROPERTIES", current.folders, schema, current.row_count,
            {k: str(v) for k, v in props.items()}, properties=merged,
        )

    # --- expiry -------------------------------------------------------------------------

    def expired_folders(
        self, retention: dt.timedelta = dt.timedelta(days=7), now: dt.datetime | None = None
    ) -> DataFrame:
        """Data folders (``path``, below the location) that no retained version needs.

        A version is retained while it is current or was superseded less than ``retention``
        before ``now``; a folder is expired when only non-retained versions name it.
        """
        cutoff = _micros(now or self.clock()) - int(retention.total_seconds() * 1_000_000)
        entries = self._entries()
        later = entries.select((F.col("version") - 1).alias("version"), F.col("committed_us").alias("superseded_us"))
        kept = F.col("superseded_us").isNull() | (F.col("superseded_us") > cutoff)
        named = entries.join(later, "version", "left").select(F.explode("folders").alias("path"), kept.alias("kept"))
        return named.groupBy("path").agg(F.max("kept").alias("kept")).filter("not kept").select("path")

    def expire(
        self,
        retention: dt.timedelta = dt.timedelta(days=7),
        now: dt.datetime | None = None,
        dry_run: bool = False,
    ) -> list[str]:
        """Delete expired data folders (or only list them with ``dry_run``).

        Only folders that this handle wrote are deleted; those of earlier runs are left to
        the storage's own retention rules.  Current rows are unchanged and no version is added.
        """
        folders = [r.path for r in self.expired_folders(retention, now).collect() if r.path in self._written]
        if not dry_run:
            for folder in folders:
                p, fs = self._fs_path(f"{self.location}/{folder}")
                fs.delete(p, True)
        return folders
