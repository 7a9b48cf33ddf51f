"""Point geometry columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spatial reference id of WGS 84 longitude/latitude.
WGS84 = 4326


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geojson_point(lon: Column | str, lat: Column | str) -> Column:
    """GeoJSON ``{type: Point, coordinates: [lon, lat]}``; NULL unless both coordinates exist."""
    lon, lat = _c(lon), _c(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(F.lit("Point").alias("type"),
                           F.array(lon.cast("double"), lat.cast("double")).alias("coordinates")))


def srid_point(lon: Column | str, lat: Column | str, srid: int = WGS84) -> Column:
    """Point with a spatial reference id: ``{srid, lon, lat}``."""
    return F.struct(F.lit(srid).cast("int").alias("srid"), _c(lon).cast("double").alias("lon"),
                    _c(lat).cast("double").alias("lat"))


def ewkt(point: Column | str) -> Column:
    """Extended well-known text of an srid point, e.g. ``SRID=4326;POINT(lon lat)``."""
    p = _c(point)
    return F.format_string("SRID=%d;POINT(%s %s)", p["srid"], p["lon"].cast("string"), p["lat"].cast("string"))
