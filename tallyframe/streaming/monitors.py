"""Streams that watch events and orders: visits, purchases after a click, and overdue orders.

Rows may arrive in any order and late.  Each stream keeps its progress in its checkpoint folder and
notes in every commit which batch it holds, so a batch that is repeated after a restart is skipped.

* visits: a batch's events are joined into visits, and these with the stored visits that they touch.
  Stored visits lie in folders by the batch that last changed them, so events that arrive about in order
  rewrite only the newest ones.  An event as late as you like still closes a gap.
* purchases after a click: a join of two streams.  Either side is remembered until no partner can
  come any more, which the lateness allowed for decides.
* overdue orders: per order, Spark's state store keeps the first due time and the first closing row.
  An order is overdue by comparison with the latest row of all, so none of its own has to arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.parsing import calendar_date
from tallyframe.plans import activity
from tallyframe.session import checkpointed, fresh_location
from tallyframe.streaming.jobs import landed_table
from tallyframe.tables.versioned import VersionedTable

VISITS = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, purchases bigint"
PAIRS = (
    "user_id bigint, click_id bigint, clicked_at timestamp_ntz, purchase_id bigint, purchased_at timestamp_ntz, value double"
)
WATCHED = "order_id string, due_at timestamp_ntz, closed_at timestamp_ntz, seen_at timestamp_ntz"


def start(
    rows: DataFrame, location: str, checkpoint: str, schema: str, mode: str,
    apply: Callable[[VersionedTable, DataFrame, dict[str, str]], None],
) -> StreamingQuery:
    """Consume what has landed, applying each batch to the table at ``location`` once.

    ``apply`` gets the table, the batch, and the parameters to commit it with.
    """
    spark = rows.sparkSession
    table = VersionedTable(spark, location)
    if not table.exists():
        VersionedTable.create(spark, location, schema)

    def once(batch: DataFrame, batch_id: int) -> None:
        marker = {"stream": checkpoint, "batch": str(batch_id)}
        if not table.last_parameters().items() >= marker.items():
            apply(table, batch, marker)

    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).foreachBatch(once).start()


def add_visits(table: VersionedTable, events: DataFrame, marker: dict[str, str]) -> None:
    """Join a batch of events with the stored visits."""
    new = activity.user_visits(events).persist()
    gap = F.expr(f"interval {activity.VISIT_GAP_SECONDS} seconds")
    first, last = new.agg(F.min("visit_start") - gap, F.max("visit_end") + gap).first()

    def touched(stored: DataFrame) -> DataFrame:
        near = stored.where((F.col("visit_end") >= F.lit(first)) & (F.col("visit_start") <= F.lit(last)))
        same = (near.user_id == new.user_id) & (near.visit_end >= new.visit_start - gap) & (near.visit_start <= new.visit_end + gap)
        return near.join(new, same, "left_semi")

    try:
        if first is not None:
            table.rework("ADD VISITS", touched, lambda old: activity.joined_visits(old.unionByName(new)), marker)
    finally:
        new.unpersist()


def start_visits(events: DataFrame, location: str, checkpoint: str) -> StreamingQuery:
    """Keep the visits of every user current in the table at ``location``."""
    return start(events, location, checkpoint, VISITS, "append", add_visits)


def instant(ts: str) -> Column:
    """A wall-clock time as if it were UTC: watermarks need instants, and must not depend on the session's time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts)))


def purchases_after_clicks(events: DataFrame, others: DataFrame, late: str = "7 days") -> DataFrame:
    """Every click with each purchase of the same user within the next hour.

    ``events`` and ``others`` are two streams of the same events.  Rows may be ``late`` by so much.
    """
    clicks = events.where("event_type = 'click'").select(
        "user_id", F.col("event_id").alias("click_id"), F.col("ts").alias("clicked_at"), instant("ts").alias("click_time")
    )
    purchases = others.where("event_type = 'purchase'").select(
        F.col("user_id").alias("buyer_id"), F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchased_at"),
        instant("ts").alias("purchase_time"), "value",
    )
    within = "user_id = buyer_id and purchase_time >= click_time and purchase_time <= click_time + interval 1 hour"
    pairs = clicks.withWatermark("click_time", late).join(purchases.withWatermark("purchase_time", late), F.expr(within))
    return pairs.select("user_id", "click_id", "clicked_at", "purchase_id", "purchased_at", "value")


def start_click_purchases(pairs: DataFrame, location: str, checkpoint: str) -> StreamingQuery:
    """Add the pairs that ``purchases_after_clicks`` finds to the table at ``location``."""
    return start(pairs, location, checkpoint, PAIRS, "append", lambda table, new, marker: table.append(new, parameters=marker))


def order_watch(orders: DataFrame) -> DataFrame:
    """When each order is due and was closed, and when it was last seen."""
    due = F.date_add(calendar_date("order_estimated_delivery_date"), 1).cast("timestamp_ntz")
    closing = F.lower(F.trim("order_status")).isin("delivered", "canceled")
    return orders.groupBy("order_id").agg(
        F.min_by(due, "updated_at").alias("due_at"),
        F.min(F.when(closing, F.col("updated_at"))).alias("closed_at"),
        F.max("updated_at").alias("seen_at"),
    )


def start_order_watch(orders: DataFrame, location: str, checkpoint: str) -> StreamingQuery:
    """Keep what ``order_watch`` tells about every order current in the table at ``location``."""
    return start(
        order_watch(orders), location, checkpoint, WATCHED, "update",
        lambda table, changed, marker: table.merge(checkpointed(changed), ["order_id"]),
    )


def overdue_orders(watched: DataFrame) -> DataFrame:
    """Orders that were not closed before they were due, as of the latest row of all orders."""
    now = watched.agg(F.max("seen_at")).scalar()
    late = F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("due_at"))
    return watched.where((F.col("due_at") <= now) & late).select("order_id", "due_at", "closed_at")


# --- jobs over a folder of tables: consume the whole table as a stream, then read ---------


def user_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visits of every user, from events as they arrive."""
    base = fresh_location(spark, "streams", "visits")
    start_visits(landed_table(spark, folder, "events"), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return VersionedTable(spark, f"{base}/table").read()


def click_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with each purchase of the same user within the next hour, as both arrive."""
    base = fresh_location(spark, "streams", "click_purchases")
    pairs = purchases_after_clicks(landed_table(spark, folder, "events"), landed_table(spark, folder, "events"))
    start_click_purchases(pairs, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return VersionedTable(spark, f"{base}/table").read()


def overdue_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that were not delivered or canceled before they were due, as order rows arrive."""
    base = fresh_location(spark, "streams", "overdue_orders")
    start_order_watch(landed_table(spark, folder, "mp_orders"), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return overdue_orders(VersionedTable(spark, f"{base}/table").read())


CLICK_PURCHASES_SQL = """
SELECT c.user_id, c.event_id AS click_id, c.ts AS clicked_at, p.event_id AS purchase_id, p.ts AS purchased_at, p.value
FROM events c JOIN events p ON c.user_id = p.user_id AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 1 HOUR
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""

OVERDUE_ORDERS_SQL = """
WITH watched AS (
  SELECT order_id, arg_min(order_estimated_delivery_date, updated_at) AS estimate,
         min(updated_at) FILTER (lower(trim(order_status)) IN ('delivered', 'canceled')) AS closed_at
  FROM mp_orders GROUP BY order_id),
due AS (
  SELECT order_id, closed_at,
         CASE WHEN regexp_full_match(estimate, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN date_trunc('day', TRY_CAST(estimate AS TIMESTAMP)) + INTERVAL 1 DAY END AS due_at
  FROM watched)
SELECT order_id, due_at, closed_at FROM due
WHERE due_at <= (SELECT max(updated_at) FROM mp_orders) AND (closed_at IS NULL OR closed_at >= due_at)
"""
