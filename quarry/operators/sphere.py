"""Joins by distance on the Earth's surface."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cells are cubes around points of the unit sphere, each cut into 8 x 8 x 8 on the next level; the last are 3 km wide.
_LEVELS, _CUT_BITS = 4, 3
_AXES = ("x", "y", "z")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two points given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _on_unit_sphere(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """Number of the cell of a level that holds a point; level 0 has a single one."""
    side = 1 << _CUT_BITS * level
    steps = [F.least(F.floor((F.col(a) + 1) / 2 * side), F.lit(side - 1)) for a in _AXES]
    return (steps[0] * side + steps[1]) * side + steps[2]


def nearest_on_sphere(points: DataFrame, places: DataFrame, point_key: str, place_key: str) -> DataFrame:
    """For each point the nearest place: ``point_key``, ``place_key`` and ``distance_km``.

    Both tables have ``latitude`` and ``longitude`` in valid degrees; keys are unique.
    Places as near as a millimetre to each other tie, and the smallest key wins.  Points
    are missing from the result only if there is no place at all.

    The search descends through cells in space, where neither the poles nor the 180-degree
    meridian are special.  On each level a point keeps only cells that may hold its
    nearest place, judged by the box around the places of every cell, so it meets
    the places of a few small cells and never all of them.
    """
    # Of places at one spot only the smallest key can win.
    spots = _on_unit_sphere(places.groupBy("latitude", "longitude").agg(F.min(place_key).alias(place_key)))
    open_cells = _on_unit_sphere(points.select(point_key, "latitude", "longitude")).withColumn("_cell", _cell(0))
    for level in range(1, _LEVELS + 1):
        boxes = spots.groupBy(_cell(level - 1).alias("_cell"), _cell(level).alias("_inner")).agg(
            *[f(a).alias(f"_{f.__name__}_{a}") for a in _AXES for f in (F.min, F.max)])
        least, most = F.lit(0.0), F.lit(0.0)
        for a in _AXES:
            below, above = F.col(f"_min_{a}") - F.col(a), F.col(a) - F.col(f"_max_{a}")
            least += F.pow(F.greatest(below, above, F.lit(0.0)), 2)
            most += F.pow(F.greatest(F.abs(below), F.abs(above)), 2)
        proven = F.min("_most").over(Window.partitionBy(point_key))
        open_cells = (open_cells.join(boxes, "_cell")
                      .select(point_key, "latitude", "longitude", *_AXES, F.col("_inner").alias("_cell"), F.sqrt(least).alias("_least"),
                              F.sqrt(most).alias("_most"))
                      .withColumn("_proven", proven).where(F.col("_least") <= F.col("_proven") + 1e-9)  # room for rounding and ties
                      .drop("_least", "_most", "_proven"))
    there = spots.select(_cell(_LEVELS).alias("_cell"), place_key, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return (open_cells.join(there, "_cell").select(point_key, place_key, km.alias("distance_km"))
            .groupBy(point_key).agg(F.min(F.struct(F.round("distance_km", 6).alias("_rounded"), place_key, "distance_km")).alias("_best"))
            .select(point_key, f"_best.{place_key}", "_best.distance_km"))
