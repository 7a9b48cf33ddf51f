"""Nearest places on the sphere against all distances."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.weather import is_successful, with_payload
from quarry.operators.sphere import nearest_on_sphere
from quarry.plans import weather
from quarry.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.conftest import duck, sf_dir


def km(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("spread", [90, 2])
def test_nearest_place_matches_all_distances(spark, spread):
    """Made-up points everywhere, at both poles and on both sides of the 180-degree meridian."""
    draw = random.Random(spread)
    points = {i: (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(200)}
    points |= {200: (90.0, 0.0), 201: (-90.0, 33.0), 202: (10.0, 180.0), 203: (10.0, -180.0), 204: (0.0, 0.0), 205: (89.9, 170.0)}
    places = {f"p{i}": (draw.uniform(-spread, spread), draw.uniform(-180, 180) if spread > 2 else draw.uniform(40, 41)) for i in range(150)}
    places |= {"east": (10.0, 179.0), "west": (10.0, -179.0), "copy": places["p3"], "top": (89.9, -10.0)}
    frame = lambda rows, key: spark.createDataFrame([(k, *v) for k, v in rows.items()], f"{key}, latitude double, longitude double")
    found = {r.id: r for r in nearest_on_sphere(frame(points, "id long"), frame(places, "name string"), "id", "name").collect()}
    assert len(found) == len(points)
    for i, point in points.items():
        distance, name = min((round(km(point, place), 6), name) for name, place in places.items())
        assert found[i].name == name and found[i].distance_km == pytest.approx(distance, abs=1e-5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_reporting_city(spark, folder):
    root = sf_dir(folder)
    assert_matches_sql(weather.nearest_reporting_city_job(spark, root), duck(root), weather.NEAREST_REPORTING_CITY_SQL, rel=1e-6)
    nowhere = weather.nearest_reporting_city(weather.load_locations_job(spark, root), read_table(spark, root, "weather_payloads").limit(0))
    assert nowhere.where("nearest_city is null and distance_km is null").count() == nowhere.count() > 0


def test_payloads_are_parsed_once_and_to_their_end(spark, small_dir):
    """Made-up bodies: only the first is one whole object."""
    bodies = ['{"id":1,"dt":5}', '{"id":1,"dt":5}] x', '{"id":1,"dt":5} x', '{"id":1,"dt":5},{"id":2,"dt":6}', '{"id":1,"dt":5}]', "", None, "[]", "null"]
    rows = with_payload(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string"))
    assert [r.i for r in rows.where(is_successful(F.lit(200), "p")).collect()] == [0]
    for job in (weather.latest_weather_per_city_job, weather.load_daily_weather_job, weather.ingest_weather_observations_job):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
