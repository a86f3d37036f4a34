"""How texts travel between Spark and Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES, USUAL_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def small_batches(df: DataFrame, size: str = "4m") -> None:
    """Have Spark send texts to Python a few megabytes at a time.

    Python needs several times the size of a batch, and so do the buffers on the way.  This holds
    for the whole session, unless it has a limit of its own.
    """
    session = df.sparkSession
    if session.conf.get(BATCH_BYTES) == USUAL_BYTES:
        session.conf.set(BATCH_BYTES, size)
