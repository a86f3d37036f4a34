"""Replies of a statistics web service, as landed: ``(response_id, requested_at, endpoint,
status_code, body)``.

A reply is accepted when its status is 200 and its body is a valid JSON object; repeated
landings of one reply (same ``response_id``) count once.  Accepted bodies hold
``summaryStats`` (an object of per-region objects) and ``rawData`` (an array of per-country
objects).  The jobs split replies by status, flatten both structures into rows, and store
summary rows, country rows and a quarantine of rejected replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators import payloads
from tallyframe.session import read_table, shared_root
from tallyframe.tables.catalog import stage, store_table

MEASURES = [("orders", "bigint"), ("revenue", "double"), ("returns", "bigint")]
# Labels and summaryStats keys of the two regions every reply reports on.
PICKED_REGIONS = [("Global", "global"), ("China", "china")]


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per ``response_id`` (repeated landings are copies)."""
    return replies.dropDuplicates(["response_id"])


def has_status_200() -> Column:
    """Whether the status is 200; an unknown status is not."""
    return F.col("status_code").eqNullSafe(200)


def with_outcome(replies: DataFrame) -> DataFrame:
    """Each distinct reply with its parsed body ``v`` and ``outcome``: accepted,
    bad_status or bad_body.  The body is parsed once, here."""
    v = F.col("v")
    ok_body = v.isNotNull() & payloads.is_json_object("body")
    outcome = (
        F.when(~has_status_200(), "bad_status")
        .when(~ok_body, "bad_body")
        .otherwise("accepted")
    )
    # JSON allows an object to repeat a key (the last value counts); by default Spark does not
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = distinct_replies(replies).withColumn("v", payloads.parsed("body"))
    return parsed.withColumn("outcome", outcome)


def accepted(replies: DataFrame) -> DataFrame:
    """Accepted replies as ``(response_id, v)`` with the parsed body."""
    return with_outcome(replies).filter(F.col("outcome") == "accepted").select("response_id", "v")


def status_split(replies: DataFrame) -> DataFrame:
    """Every distinct reply with its status and whether it was accepted (status 200)."""
    return distinct_replies(replies).select(
        "response_id", "status_code", has_status_200().alias("accepted")
    )


def rejected(replies: DataFrame) -> DataFrame:
    """Distinct replies whose status is not 200, with their status."""
    return status_split(replies).filter(~F.col("accepted")).select("response_id", "status_code")


def summary_rows(replies: DataFrame) -> DataFrame:
    """One row per entry of each accepted reply's ``summaryStats`` object."""
    entries = payloads.explode_entries(accepted(replies), "v", "$.summaryStats", "region", "e")
    return entries.select(
        "response_id",
        "region",
        *[payloads.number(F.col("e"), f"$.{m}", t).alias(m) for m, t in MEASURES],
    )


def region_pick(replies: DataFrame, regions=PICKED_REGIONS) -> DataFrame:
    """Exactly one labelled row per accepted reply and chosen region, NULL when missing."""
    v = F.col("v")
    picks = F.array(
        *[
            F.struct(
                F.lit(label).alias("location"),
                *[payloads.number(v, f"$.summaryStats.{key}.{m}", t).alias(m) for m, t in MEASURES],
            )
            for label, key in regions
        ]
    )
    return accepted(replies).select("response_id", F.inline(picks))


def _country_columns(e):
    return [
        F.try_variant_get(e, "$.country", "string").alias("country"),
        payloads.number(e, "$.orders", "bigint").alias("orders"),
        payloads.number_or_numeric_text(e, "$.revenue", "double").alias("revenue"),
        payloads.number(e, "$.returns", "bigint").alias("returns"),
    ]


def raw_rows(replies: DataFrame) -> DataFrame:
    """One row per element of each accepted reply's ``rawData`` array, with its position."""
    elements = payloads.explode_elements(accepted(replies), "v", "$.rawData", "position", "e")
    return elements.select("response_id", "position", *_country_columns(F.col("e")))


def array_body_rows(replies: DataFrame) -> DataFrame:
    """Replies whose whole body is a JSON array of objects: one row per element."""
    parsed = replies.select("response_id", payloads.parsed("body").alias("v"))
    elements = payloads.explode_elements(parsed, "v", "$", "position", "e")
    return elements.select("response_id", "position", *_country_columns(F.col("e")))


def region_daily(replies: DataFrame) -> DataFrame:
    """Orders and revenue per region and day, and the change since the region's last reported day.

    The latest reply of a day that reports the region counts.  A region has one row a day by the
    time that days are compared, however many replies there are.
    """
    replies = with_outcome(replies).filter(F.col("outcome") == "accepted")
    entries = payloads.explode_entries(replies, "v", "$.summaryStats", "region", "e")
    figures = [payloads.number(F.col("e"), f"$.{m}", t).alias(m) for m, t in MEASURES[:2]]
    latest = F.max(F.struct("requested_at", "response_id", *figures)).alias("latest")
    daily = entries.groupBy("region", F.to_date("requested_at").alias("day")).agg(latest)
    before = F.lag("orders").over(Window.partitionBy("region").orderBy("day"))
    return daily.select("region", "day", "latest.orders", "latest.revenue").withColumn(
        "orders_change", F.col("orders") - before
    )


def ingest_report(replies: DataFrame) -> DataFrame:
    """Per distinct reply: status, outcome and how many summary and country rows it gave."""
    v = F.col("v")
    ok = F.col("outcome") == "accepted"
    return with_outcome(replies).select(
        "response_id",
        "status_code",
        "outcome",
        F.when(ok, payloads.count_or_zero(payloads.object_entries(v, "$.summaryStats")))
        .otherwise(0).cast("int").alias("summary_rows"),
        F.when(ok, payloads.count_or_zero(payloads.array_elements(v, "$.rawData")))
        .otherwise(0).cast("int").alias("raw_rows"),
    )


def ingest(spark: SparkSession, replies: DataFrame, root: str) -> DataFrame:
    """Store summary rows, country rows and the quarantine of rejected replies, each
    replacing its earlier contents (a rerun adds no rows); return the per-reply report.

    Repeated landings are sorted out once, and all tables are made from what is left.
    """
    distinct = stage(spark, distinct_replies(replies), root)
    store_table(spark, summary_rows(distinct), "api_summary_rows", root)
    store_table(spark, raw_rows(distinct), "api_country_rows", root)
    quarantine = with_outcome(distinct).filter(F.col("outcome") != "accepted").drop("v")
    store_table(spark, quarantine, "api_quarantine", root)
    return ingest_report(distinct)


def deliver_by_status(spark: SparkSession, replies: DataFrame, root: str) -> DataFrame:
    """Store the replies whose status is not 200 with that status in a table of their own, and
    return every distinct reply with its status and whether it was accepted."""
    store_table(spark, rejected(replies), "api_rejected", root)
    return status_split(replies)


# --- jobs over a folder of tables --------------------------------------------------------


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def status_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reply with its status and whether it was accepted (status 200)."""
    return deliver_by_status(spark, _replies(spark, folder), shared_root(spark))


def summary_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry of each accepted reply's ``summaryStats`` object."""
    return summary_rows(_replies(spark, folder))


def region_pick_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one labelled row per accepted reply and chosen region, NULL when missing."""
    return region_pick(_replies(spark, folder))


def raw_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each accepted reply's ``rawData`` array, with its position."""
    return raw_rows(_replies(spark, folder))


def region_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per region and day, and the change since the region's last reported day."""
    return region_daily(_replies(spark, folder))


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store summary, country and quarantine tables; report each reply's outcome."""
    return ingest(spark, _replies(spark, folder), shared_root(spark))


STATUS_SPLIT_SQL = """
SELECT DISTINCT response_id, status_code, coalesce(status_code = 200, false) AS accepted FROM api_responses
"""
