"""The nearest of many places on the globe, found without comparing all pairs.

Places are put on the unit sphere, in a grid of cubes.  A point looks for places in its own cube and
the 26 around it.  What it finds there is certainly the nearest if it is no farther away than a cube is
wide.  Points that are not certain yet look again with cubes twice as wide, until these cover the globe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpointed

EARTH_KM = 6371.0
#: Width of the first cubes, as a part of the earth's radius: some 25 km.
FIRST_WIDTH = 1 / 256


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere (haversine formula)."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def cube(width: float, *shifts: Column) -> list[Column]:
    """Numbers of the cube that ``lat`` and ``lng`` lie in, moved by ``shifts``."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    return [F.floor(axis / width) + shift for axis, shift in zip(axes, shifts or [F.lit(0)] * 3)]


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``id``, ``name`` and ``km`` of the nearest place for every point.

    Points are ``id``, ``lat`` and ``lng``, places ``name``, ``lat`` and ``lng``; all are known.  Of equally
    near places the one with the smallest name counts.  Without places there are no rows.
    """
    places = checkpointed(places.groupBy("lat", "lng").agg(F.min("name").alias("name")))
    if places.isEmpty():
        return points.select("id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("km")).limit(0)
    axes, around = ["x", "y", "z"], F.array(*map(F.lit, (-1, 0, 1)))
    open_, found, width = checkpointed(points.select("id", "lat", "lng")), None, FIRST_WIDTH
    while not open_.isEmpty():
        shifted = open_
        for axis in axes:
            shifted = shifted.withColumn(f"by_{axis}", F.explode(around))
        asked = shifted.select("id", "lat", "lng", *[c.alias(a) for a, c in zip(axes, cube(width, *[F.col(f"by_{a}") for a in axes]))])
        there = places.select("name", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"), *[c.alias(a) for a, c in zip(axes, cube(width))])
        km = great_circle_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))
        best = asked.join(there, axes).groupBy("id").agg(F.min(F.struct(km.alias("km"), "name")).alias("best"))
        # an arc is a little longer than its chord, so this bound is on the safe side
        certain = F.lit(width > 2) | (F.col("best.km") < width * EARTH_KM)
        best = checkpointed(best.where(certain).select("id", "best.name", "best.km"))
        found = best if found is None else found.unionByName(best)
        open_ = checkpointed(open_.join(best, "id", "left_anti"))
        width *= 2
    return points.select("id").limit(0).selectExpr("id", "string(null) name", "double(null) km") if found is None else found
