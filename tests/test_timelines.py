"""Jobs over times and places against DuckDB, and their operators where groups span partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import nearest
from tallyframe.plans import activity, logistics
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (logistics.order_addresses_job, logistics.ORDER_ADDRESSES_SQL),
    (logistics.seller_overlap_job, logistics.SELLER_OVERLAP_SQL),
    (logistics.seller_rolling_job, logistics.SELLER_ROLLING_SQL),
    (logistics.nearest_sellers_job, logistics.NEAREST_SELLERS_SQL),
    (activity.user_visits_job, activity.USER_VISITS_SQL),
    (activity.purchase_funnel_job, activity.PURCHASE_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb(request, spark, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def moment(minutes):
    return None if minutes is None else datetime(2024, 1, 1) + timedelta(minutes=minutes)


def test_nearest_across_the_globe(spark):
    rng = random.Random(4)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(25)] + [(10.0, 179.99), (90.0, 0.0)]
    places = [(f"p{i:02}", *spot) for i, spot in enumerate(spots)] + [("p99", *spots[0])]
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)] + [(60, 10.0, -179.99), (61, *spots[0])]
    points = spark.createDataFrame(points, "id int, lat double, lng double")
    frame = spark.createDataFrame(places, "name string, to_lat double, to_lng double")
    km = nearest.great_circle_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))
    expected = points.crossJoin(frame).groupBy("id").agg(F.min(F.struct(km.alias("km"), "name")).alias("b")).select("id", "b.name", "b.km")
    frame = frame.toDF("name", "lat", "lng")
    assert_same_rows(nearest.nearest_places(points, frame), expected.collect())
    assert nearest.nearest_places(points, frame.limit(0)).count() == 0
    assert nearest.nearest_places(points.limit(0), frame).count() == 0
