"""Where jobs read their inputs and keep what they write.

Inputs are folders of Parquet tables, one ``<name>.parquet`` per table.  Everything a job
stores (catalog tables, versioned tables, staged intermediate rows, stream progress) lives
under one shared root: the folder the cluster names in ``spark.checkpoint.dir``.  When a session has
no such setting (a laptop, a test), the root falls back to a folder inside the SQL
warehouse directory.  Where executors run on other machines, that must be shared storage too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, staged rows and stream progress."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_tallyframe"


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the shared root, for one run of a job."""
    return "/".join([shared_root(spark), *parts, uuid.uuid4().hex])


def checkpointed(df: DataFrame) -> DataFrame:
    """Write rows once and go on from the written copy.

    Later steps then see the same rows in the same partitions however often a lost executor
    makes them start again.  The folder is the cluster's ``spark.checkpoint.dir``; only where
    that is unset does the session get one of its own.  Spark removes the copy when nothing
    refers to it any more if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()
