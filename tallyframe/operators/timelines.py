"""Questions about what happened before, after or at the same time, for keys of any size.

Each operator sorts all rows once by key and time over the whole cluster (``windows.in_order``) and
then needs only running sums or the last known value.  The rows of a key are never brought
together, so one that holds a third of the table is spread over as many tasks as its rows need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators import windows
from tallyframe.session import checkpointed


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, name: str) -> DataFrame:
    """Each ``left`` row with the ``right`` row of its key that was valid at its time.

    A right row is valid from its time, inclusive, until that of the next one.  It comes as the
    struct ``name``, NULL if there is none.  Rows with a NULL key or time match nothing.
    """
    asked = left.select(F.col(key).alias("key"), F.col(left_time).alias("time"), F.lit(1).alias("kind"), F.struct("*").alias("asked"))
    known = right.where(F.col(right_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(right_time).alias("time"), F.lit(0).alias("kind"), F.struct("*").alias("valid")
    )
    rows = windows.in_order(asked.unionByName(known, allowMissingColumns=True), [("key", True), ("time", True), ("kind", True)])
    last = windows.carried(rows, F.when(F.col("kind") == 0, F.struct("key", "valid")), "last").where("kind = 1")
    return last.select("asked.*", F.when(F.col("last.key") == F.col("key"), F.col("last.valid")).alias(name))


def overlap_counts(df: DataFrame, key: str, start: str, end: str, name: str) -> DataFrame:
    """Each row with the number of other rows of its key whose time overlaps its own.

    Times run from ``start``, inclusive, to ``end``, exclusive, and ``end`` is later.  A row overlaps
    all that start before it ends, but for those that end before it starts.  Both are running counts
    over the sorted starts and ends; other keys add the same to both, so no pair is ever formed.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    rows = checkpointed(rows)
    ends = rows.select(F.col(key).alias("key"), F.col(end).alias("time"), F.lit(0).alias("starts"), F.lit(1).alias("ends"), "_row")
    starts = rows.select(F.col(key).alias("key"), F.col(start).alias("time"), F.lit(1).alias("starts"), F.lit(0).alias("ends"), "_row")
    # at equal times ends come first, so they neither overlap a start nor are overlapped by it
    running = windows.ordered_running(
        ends.unionByName(starts), [("key", True), ("time", True), ("starts", True)], sums=["starts", "ends"]
    )
    counted = F.when(F.col("ends") == 1, F.col("starts_running")).otherwise(-F.col("ends_running"))
    counts = running.groupBy("_row").agg((F.sum(counted) - 1).alias(name))
    return rows.join(counts, "_row").drop("_row")


def step_starts(df: DataFrame, key: str, time: str, event: str, steps: Sequence[str]) -> DataFrame:
    """``key``, ``time``, ``step`` (from 0) and ``started`` of every row that ends a passage through the steps so far.

    A passage is one row of each step in turn, each at a later time than the one before; anything
    may lie between.  ``started`` is the latest time at which a passage that ends here can have begun.
    It is that of the last row of the step before, which is carried along the sorted rows.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col(event)).cast("int") - 1
    rows = df.select(F.col(key).alias("key"), F.col(time).alias("time"), step.alias("step"))
    rows = rows.where("key is not null and time is not null and step >= 0")
    # at equal times later steps come first, so that a row only sees earlier times
    rows = windows.in_order(rows, [("key", True), ("time", True), ("step", False)])
    rows = rows.withColumn("started", F.when(F.col("step") == 0, F.col("time")))
    for number in range(1, len(steps)):
        begun = (F.col("step") == number - 1) & F.col("started").isNotNull()
        rows = windows.carried(rows, F.when(begun, F.struct("key", "started")), "last")
        reached = (F.col("step") == number) & (F.col("last.key") == F.col("key"))
        rows = rows.withColumn("started", F.when(reached, F.col("last.started")).otherwise(F.col("started"))).drop("last")
        if number < len(steps) - 1:
            rows = checkpointed(rows)  # each further step reads the rows twice
    rows = windows.without_order(rows).where("started is not null")
    return rows.select(F.col("key").alias(key), F.col("time").alias(time), "step", "started")


def sessions(df: DataFrame, key: str, start: str, end: str, gap_seconds: int, sums: Sequence[str]) -> DataFrame:
    """Join the spans of each key that follow each other within the gap into one, adding up ``sums``.

    Single events are spans that start and end at the same time.
    """
    rows = df.select(F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"), *sums)
    rows = windows.in_order(rows, [("key", True), ("start", True), ("end", True)])
    # the latest end so far, within the key: rows are sorted by key, so the greatest pair is of this one
    spans = windows.greatest_before(rows, F.struct("key", "end"), "before")
    gap = F.expr(f"before.end + interval {gap_seconds} seconds")
    new = F.when((F.col("before.key") == F.col("key")) & (F.col("start") <= gap), F.lit(None)).otherwise(F.col("start"))
    spans = windows.carried(spans, new, "session")
    return windows.without_order(spans).groupBy(F.col("key").alias(key), F.col("session").alias(start)).agg(
        F.max("end").alias(end), *[F.sum(c).alias(c) for c in sums]
    )
