"""What users do: visits and the way from viewing to buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import timelines
from tallyframe.session import read_table

VISIT_GAP_SECONDS = 30 * 60
PURCHASE_STEPS = ["view", "click", "purchase"]


def single_visits(events: DataFrame) -> DataFrame:
    """Every event of a known user and time as a visit of its own."""
    return events.where("user_id is not null and ts is not null").select(
        "user_id",
        F.col("ts").alias("visit_start"),
        F.col("ts").alias("visit_end"),
        F.lit(1).cast("long").alias("events"),
        F.col("event_type").eqNullSafe("purchase").cast("long").alias("purchases"),
    )


def joined_visits(visits: DataFrame) -> DataFrame:
    """Visits of a user that follow each other within half an hour, as one."""
    return timelines.sessions(visits, "user_id", "visit_start", "visit_end", VISIT_GAP_SECONDS, ["events", "purchases"])


def user_visits(events: DataFrame) -> DataFrame:
    """The visits of every user: events that follow each other within half an hour."""
    return joined_visits(single_visits(events))


def purchase_funnel(events: DataFrame, hours: int = 24) -> DataFrame:
    """How far each user with a view got towards a purchase within so many hours."""
    begun = timelines.step_starts(events, "user_id", "ts", "event_type", PURCHASE_STEPS)
    in_time = begun.where(F.col("ts") <= F.col("started") + F.expr(f"interval {hours} hours"))
    bought = F.when(F.col("step") == len(PURCHASE_STEPS) - 1, F.col("ts"))
    return in_time.groupBy("user_id").agg(
        F.element_at(F.array(*map(F.lit, PURCHASE_STEPS)), F.max("step") + 1).alias("furthest_step"),
        F.min(bought).alias("first_completed_at"),
        F.count(bought).alias("completed_purchases"),
    )


def user_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visits of every user."""
    return user_visits(read_table(spark, folder, "events"))


def purchase_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user gets from viewing through clicking to buying within a day."""
    return purchase_funnel(read_table(spark, folder, "events"))


USER_VISITS_SQL = """
WITH step AS (
  SELECT user_id, ts, event_type,
         coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTES, true) AS new
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM step)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""

PURCHASE_FUNNEL_SQL = """
WITH known AS (SELECT user_id, ts, event_type, row_number() OVER () AS n FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
clicked AS (
  SELECT DISTINCT v.user_id, v.ts AS viewed_at, c.ts AS clicked_at
  FROM known v JOIN known c ON v.user_id = c.user_id AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOURS
  WHERE v.event_type = 'view' AND c.event_type = 'click'),
bought AS (
  SELECT DISTINCT p.user_id, p.n, p.ts
  FROM clicked c JOIN known p ON p.user_id = c.user_id AND p.ts > clicked_at AND p.ts <= viewed_at + INTERVAL 24 HOURS
  WHERE p.event_type = 'purchase')
SELECT user_id,
       CASE WHEN any_value(b.n) IS NOT NULL THEN 'purchase'
            WHEN user_id IN (SELECT user_id FROM clicked) THEN 'click' ELSE 'view' END AS furthest_step,
       min(b.ts) AS first_completed_at, count(b.n) AS completed_purchases
FROM (SELECT DISTINCT user_id FROM known WHERE event_type = 'view') LEFT JOIN bought b USING (user_id)
GROUP BY user_id
"""
