"""Weather jobs over the log of current-weather API calls.

The log holds one row per request (``weather_payloads``): the requested city
name, fetch time, HTTP status and raw JSON body.  A *successful* payload has
status 200 and a body that parses as a JSON object with numeric ``id`` (city)
and ``dt`` (observation time, epoch seconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import geojson_point, srid_point
from quarry.functions.numeric import exact_avg
from quarry.functions.weather import (city_key, first_condition, flat_daily_row, kelvin_to_celsius,
                                      is_successful, observation_struct, with_defaults, with_payload)
from quarry.functions.time import utc_date
from quarry.operators.aggregate import load_audit
from quarry.operators.clean import cast_all_or_nothing, dedupe_keep_first, drop_null_rows
from quarry.operators.rank import latest_per_key
from quarry.operators.sphere import nearest_on_sphere
from quarry.session import materialize
from quarry.sources.tables import ORDER_FILE, ORDER_ROW, read_table

OBSERVATION_COLUMNS = ["city", "obs_time", "ingest_time", "main", "wind", "clouds_pct", "visibility_m", "weather"]
FETCH_ORDER = ["fetched_at", "fetch_id"]


def parsed(payloads: DataFrame) -> DataFrame:
    """Payloads with the parsed body ``p`` and the ``ok`` success flag.

    A table already holding ``p`` and ``ok`` (see ``write_parsed_payloads``) is
    used as it is, so the JSON text is parsed once, not by every job.
    """
    if "p" in payloads.columns and "ok" in payloads.columns:
        return payloads
    return (with_payload(payloads)
            .withColumn("ok", is_successful("http_status", "p")))


def write_parsed_payloads(payloads: DataFrame, path: str) -> None:
    """Store the payload log with its parsed body as typed, nested Parquet for the weather jobs."""
    parsed(payloads).write.mode("overwrite").parquet(path)


def successful(payloads: DataFrame) -> DataFrame:
    """Successful payloads, with the parsed body in ``p``."""
    return parsed(payloads).where(F.col("ok"))


# ---------------------------------------------------------------------------
# Observations (nested, Celsius, one per city and observation time)


def observations_of(ok: DataFrame) -> DataFrame:
    """Every successful payload as a nested observation with key columns ``_cid``/``_dt``."""
    obs = observation_struct("p")
    return ok.select(F.col("p.id").alias("_cid"), F.col("p.dt").alias("_dt"), *FETCH_ORDER,
                     obs["city"].alias("city"), obs["obs_time"].alias("obs_time"),
                     F.col("fetched_at").alias("ingest_time"), obs["main"].alias("main"),
                     obs["wind"].alias("wind"), obs["clouds_pct"].alias("clouds_pct"),
                     obs["visibility_m"].alias("visibility_m"), obs["weather"].alias("weather"))


def ingest_weather_observations(payloads: DataFrame) -> DataFrame:
    """One observation per (city id, observation time): the earliest fetch wins.

    The earliest is the smallest (fetched_at, fetch_id); it is picked with a
    map-side ``min_by``, so a city holding most of the calls is reduced
    before the shuffle.
    """
    obs = observations_of(successful(payloads))
    first = dedupe_keep_first(obs, ["_cid", "_dt"], FETCH_ORDER)
    return first.select(*OBSERVATION_COLUMNS)


def observation_key(obs: DataFrame) -> list[Column]:
    return [F.col("city.id"), F.col("obs_time")]


def add_observation_keys(obs: DataFrame) -> DataFrame:
    return obs.withColumn("_cid", F.col("city.id")).withColumn("_obs", F.col("obs_time"))


def store_new_observations(store: DataFrame | None, payloads: DataFrame) -> DataFrame:
    """Observations to insert: keys not yet in ``store`` (first write wins, also within the batch)."""
    obs = observations_of(successful(payloads)).withColumn("_obs", F.col("obs_time"))
    first = dedupe_keep_first(obs, ["_cid", "_obs"], FETCH_ORDER).select(*OBSERVATION_COLUMNS, "_cid", "_obs")
    if store is None:
        return first.select(*OBSERVATION_COLUMNS)
    existing = add_observation_keys(store).select("_cid", "_obs")
    return first.join(existing, ["_cid", "_obs"], "left_anti").select(*OBSERVATION_COLUMNS)


def daily_weather_stats(obs: DataFrame) -> DataFrame:
    """Min, max and mean Celsius and observation count per city and UTC day; city ascending, day descending."""
    t = F.col("main.temp_c")
    return (obs.groupBy(F.col("city.id").alias("city_id"), F.col("city.name").alias("city_name"),
                        F.date_format(utc_date("obs_time"), "yyyy-MM-dd").alias("day"))
            .agg(F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), exact_avg(t).alias("avg_temp"),
                 F.count("*").alias("samples"))
            .orderBy(F.col("city_id").asc(), F.col("day").desc()))


# ---------------------------------------------------------------------------
# Flat daily rows


def daily_rows(payloads: DataFrame) -> DataFrame:
    """Flat daily row per successful payload, with fetch order columns."""
    flat = flat_daily_row("p")
    return successful(payloads).select("fetch_id", *[flat[c].alias(c) for c in flat], "fetched_at")


DAILY_COLUMNS = ["weather_date", "city", "temp_c", "humidity", "description", "fetched_at"]


def newest_daily_rows(payloads: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Daily rows and their ``fetch_id`` after upserting payloads on (weather_date, city): the newest fetch wins.

    Newest means greatest (fetched_at, fetch_id), whether the row is already in
    ``target`` or arrives now, so a late, older fetch never replaces a newer
    row.  Payloads without a city name are skipped.  Applying the same
    payloads again changes nothing.
    """
    rows = daily_rows(payloads).where(F.col("city").isNotNull()).select(*DAILY_COLUMNS, "fetch_id")
    if target is not None:
        kept = target.select(*DAILY_COLUMNS, *(["fetch_id"] if "fetch_id" in target.columns
                                               else [F.lit(None).cast("long").alias("fetch_id")]))
        rows = kept.unionByName(rows)
    return dedupe_keep_first(rows, ["weather_date", "city"], FETCH_ORDER, last=True)


def load_daily_weather(payloads: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The daily table that :func:`newest_daily_rows` gives, without ``fetch_id``."""
    return newest_daily_rows(payloads, target).select(*DAILY_COLUMNS)


def daily_weather_append(payloads: DataFrame) -> DataFrame:
    """One flat daily row per successful payload, repeats kept."""
    return daily_rows(payloads).select("fetch_id", "weather_date", "city", "temp_c", "humidity", "description")


# ---------------------------------------------------------------------------
# Audit, dashboard and history


def weather_fetch_audit(payloads: DataFrame) -> DataFrame:
    """Attempted, succeeded, failed (non-200) and malformed (200 but unusable) fetch counts."""
    p = parsed(payloads)
    status_ok = F.col("http_status") == 200
    audit = load_audit(p, {"succeeded": F.col("ok"), "failed": ~status_ok, "malformed": status_ok & ~F.col("ok")})
    return audit.select("attempted", "succeeded", "failed", "malformed")


def latest_weather_per_city(payloads: DataFrame) -> DataFrame:
    """Newest successful report per requested city key, with dashboard defaults."""
    ok = successful(payloads).withColumn("city_key", city_key("requested_key"))
    d = with_defaults("p")
    rows = ok.select("city_key", "fetch_id", "fetched_at", d["temp_c"].alias("temperature"),
                     d["condition"].alias("condition"), d["lat"].alias("lat"), d["lon"].alias("lon"))
    latest = latest_per_key(rows, ["city_key"], FETCH_ORDER)
    return latest.select("city_key", "temperature", "condition", "lat", "lon", "fetched_at")


def busiest_city_key(payloads: DataFrame) -> str | None:
    """The city key with most successful payloads (ties to the smallest key)."""
    counts = successful(payloads).groupBy(city_key("requested_key").alias("k")).agg(F.count("*").alias("n"))
    row = counts.orderBy(F.col("n").desc(), F.col("k").asc()).limit(1).first()
    return None if row is None else row["k"]


def city_weather_history(payloads: DataFrame, key: str | None = None) -> DataFrame:
    """Every successful report of one city key, oldest first (default key: the busiest city)."""
    if key is None:
        key = busiest_city_key(payloads)
    ok = successful(payloads).where(city_key("requested_key") == F.lit(key))
    return (ok.select("fetch_id", "fetched_at", kelvin_to_celsius(F.col("p.main.temp"), None).alias("temperature"))
            .orderBy("fetched_at", "fetch_id"))


def tracked_cities(payloads: DataFrame) -> DataFrame:
    """Sorted distinct city keys with at least one successful report."""
    return (successful(payloads).select(city_key("requested_key").alias("city_key"))
            .where(F.col("city_key").isNotNull()).distinct().orderBy("city_key"))


def stale_weather_cities(payloads: DataFrame, max_age_hours: float = 6.0) -> DataFrame:
    """Cities whose newest successful report is more than ``max_age_hours`` behind the log's latest fetch.

    The reference point is the newest fetch of any kind in the log, not the
    wall clock, so the report is reproducible for a given log.
    """
    latest_us = payloads.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    per_city = (successful(payloads).groupBy(city_key("requested_key").alias("city_key"))
                .agg(F.max("fetched_at").alias("last_fetched_at")))
    if latest_us is None:
        return per_city.withColumn("hours_behind", F.lit(None).cast("double")).limit(0)
    behind = (F.lit(latest_us) - F.unix_micros("last_fetched_at")).cast("double") / F.lit(3.6e9)
    return (per_city.withColumn("hours_behind", behind).where(F.col("hours_behind") > max_age_hours)
            .orderBy(F.col("hours_behind").desc(), F.col("city_key").asc_nulls_last()))


# ---------------------------------------------------------------------------
# Locations and reports


def load_locations(gazetteer_ordered: DataFrame) -> DataFrame:
    """One point location per city name from a gazetteer read as text.

    Rows missing (or with empty) name or coordinates are dropped; if any
    remaining coordinate does not parse, the whole result is empty; the first
    row per exact name in input order (file, row) is kept.
    """
    picked = gazetteer_ordered.select(F.col("accent_city").alias("city_name"), "latitude", "longitude",
                                      ORDER_FILE, ORDER_ROW)
    present = drop_null_rows(picked, ["city_name", "latitude", "longitude"], empty_is_null=True)
    typed = cast_all_or_nothing(present, {"latitude": "double", "longitude": "double"})
    first = dedupe_keep_first(typed, ["city_name"], [ORDER_FILE, ORDER_ROW])
    return first.select("city_name", "latitude", "longitude", srid_point("longitude", "latitude").alias("geom"))


def location_keys(locations: DataFrame) -> DataFrame:
    """Per location key (trimmed, lower-cased name): the smallest trimmed name holding it."""
    return (locations.select(F.lower(F.trim("city_name")).alias("_key"), F.trim("city_name").alias("_clean"))
            .groupBy("_key").agg(F.min("_clean").alias("city_name_clean")))


def collect_weather_reports(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Report documents for successful payloads of known locations, with a GeoJSON point."""
    ok = successful(payloads).withColumn("_key", city_key("requested_key"))
    joined = ok.join(location_keys(locations), "_key", "inner")
    return joined.select(
        "fetch_id", "city_name_clean", F.col("fetched_at").alias("fetch_timestamp"),
        F.col("p.id").alias("city_id"), F.timestamp_seconds("p.dt").alias("obs_time"),
        F.col("p.main.temp").alias("temp"), F.col("p.main.humidity").alias("humidity"),
        first_condition("p").alias("description"),
        geojson_point(F.col("p.coord.lon"), F.col("p.coord.lat")).alias("geojson_location"))


def report_run_counts(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Outcome counts of a collection run over payloads of known locations."""
    p = parsed(payloads).withColumn("_key", city_key("requested_key"))
    known = p.join(location_keys(locations).select("_key"), "_key", "left_semi")
    return load_audit(known, {"succeeded": F.col("ok"), "failed": ~F.col("ok")})


def locations_without_reports(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Locations whose trimmed, lower-cased name matches no successful payload's key."""
    keys = successful(payloads).select(city_key("requested_key").alias("_key")).where(F.col("_key").isNotNull())
    loc = locations.withColumn("_key", F.lower(F.trim("city_name")))
    return loc.join(keys.distinct(), "_key", "left_anti").select("city_name", "latitude", "longitude")


def nearest_reporting_city(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """For each location without reports the nearest city that has them, its distance in km and its temperature.

    Locations and cities with impossible coordinates take no part.  Without any valid
    city the three are NULL.
    """
    valid = lambda lat, lon: (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    latest = materialize(latest_weather_per_city(payloads).where(F.col("city_key").isNotNull()))
    missing = (locations.withColumn("_key", F.lower(F.trim("city_name")))
               .join(latest.select(F.col("city_key").alias("_key")), "_key", "left_anti")
               .where(valid("latitude", "longitude")).select("city_name", "latitude", "longitude"))
    cities = latest.where(valid("lat", "lon"))
    nearest = nearest_on_sphere(missing, cities.select("city_key", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")),
                                "city_name", "city_key")
    found = nearest.join(cities.select("city_key", "temperature"), "city_key")
    return (missing.select("city_name").join(found, "city_name", "left")
            .select("city_name", F.col("city_key").alias("nearest_city"), "distance_km", "temperature"))


# ---------------------------------------------------------------------------
# Jobs


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_payloads")


def _locations(spark: SparkSession, root: str) -> DataFrame:
    return load_locations(read_table(spark, root, "gazetteer", with_order=True))


def ingest_weather_observations_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_weather_observations(_payloads(spark, root))


def daily_weather_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_weather_stats(ingest_weather_observations(_payloads(spark, root)))


def load_daily_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return load_daily_weather(_payloads(spark, root))


def daily_weather_append_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_weather_append(_payloads(spark, root))


def weather_fetch_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_fetch_audit(_payloads(spark, root))


def latest_weather_per_city_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_weather_per_city(_payloads(spark, root))


def city_weather_history_job(spark: SparkSession, root: str) -> DataFrame:
    return city_weather_history(_payloads(spark, root))


def tracked_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return tracked_cities(_payloads(spark, root))


def load_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return _locations(spark, root)


def collect_weather_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_weather_reports(_payloads(spark, root), _locations(spark, root))


def stale_weather_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_weather_cities(_payloads(spark, root))


def nearest_reporting_city_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_reporting_city(_locations(spark, root), _payloads(spark, root))


def locations_without_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return locations_without_reports(_locations(spark, root), _payloads(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

SUCCESSFUL_PAYLOADS_CTE = r"""
ok AS (
  SELECT fetch_id, requested_key, fetched_at, body, lower(trim(requested_key)) AS city_key,
         CAST(body->>'$.id' AS BIGINT) AS cid, CAST(body->>'$.dt' AS BIGINT) AS dt
  FROM weather_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT'))
"""

_NUM = "TRY_CAST(body->>'{path}' AS {t})"


def _num(path: str, t: str = "DOUBLE") -> str:
    return _NUM.format(path=path, t=t)


_OBSERVATION_SELECT = f"""
  {{'id': cid, 'name': body->>'$.name', 'country': body->>'$.sys.country',
    'coord': CASE WHEN json_type(body, '$.coord') = 'OBJECT'
                  THEN {{'lon': {_num('$.coord.lon')}, 'lat': {_num('$.coord.lat')}}} END}} AS city,
  to_timestamp(dt) AS obs_time, fetched_at AS ingest_time,
  CASE WHEN json_type(body, '$.main') = 'OBJECT' THEN
    {{'temp_c': round({_num('$.main.temp')} - 273.15, 2), 'feels_like_c': round({_num('$.main.feels_like')} - 273.15, 2),
      'pressure_hpa': {_num('$.main.pressure', 'INTEGER')}, 'humidity_pct': {_num('$.main.humidity', 'INTEGER')}}} END AS main,
  CASE WHEN json_type(body, '$.wind') = 'OBJECT' THEN
    {{'speed': {_num('$.wind.speed')}, 'deg': {_num('$.wind.deg', 'INTEGER')}}} END AS wind,
  {_num('$.clouds.all', 'INTEGER')} AS clouds_pct, {_num('$.visibility', 'INTEGER')} AS visibility_m,
  CAST(json_extract(body, '$.weather') AS STRUCT(id INTEGER, main VARCHAR, description VARCHAR, icon VARCHAR)[])
    AS weather
"""

INGEST_WEATHER_OBSERVATIONS_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + """,
first AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY cid, dt ORDER BY fetched_at, fetch_id) = 1)
SELECT """ + _OBSERVATION_SELECT + " FROM first"

DAILY_WEATHER_STATS_SQL = "WITH obs AS (" + INGEST_WEATHER_OBSERVATIONS_SQL + """)
SELECT city.id AS city_id, city.name AS city_name, strftime(obs_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
       min(main.temp_c) AS min_temp, max(main.temp_c) AS max_temp,
       CAST(SUM(CAST(main.temp_c AS DECIMAL(38,6))) AS DOUBLE) / COUNT(main.temp_c) AS avg_temp,
       COUNT(*) AS samples
FROM obs GROUP BY 1, 2, 3 ORDER BY city_id ASC, day DESC"""

_DAILY_SELECT = f"""fetch_id, CAST(to_timestamp(dt) AT TIME ZONE 'UTC' AS DATE) AS weather_date,
  body->>'$.name' AS city, round({_num('$.main.temp')} - 273.15, 2) AS temp_c,
  {_num('$.main.humidity', 'INTEGER')} AS humidity, json_extract_string(body, '$.weather[0].description') AS description,
  fetched_at"""

LOAD_DAILY_WEATHER_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + f""",
rows AS (SELECT {_DAILY_SELECT} FROM ok WHERE body->>'$.name' IS NOT NULL)
SELECT weather_date, city, temp_c, humidity, description, fetched_at FROM rows
QUALIFY row_number() OVER (PARTITION BY weather_date, city ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

DAILY_WEATHER_APPEND_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + f""",
rows AS (SELECT {_DAILY_SELECT} FROM ok)
SELECT fetch_id, weather_date, city, temp_c, humidity, description FROM rows"""

WEATHER_FETCH_AUDIT_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + """
SELECT (SELECT COUNT(*) FROM weather_payloads) AS attempted, (SELECT COUNT(*) FROM ok) AS succeeded,
       (SELECT COUNT(*) FROM weather_payloads WHERE http_status <> 200) AS failed,
       (SELECT COUNT(*) FROM weather_payloads WHERE http_status = 200) - (SELECT COUNT(*) FROM ok) AS malformed"""

LATEST_WEATHER_PER_CITY_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + f""",
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT city_key, {_num('$.main.temp')} - 273.15 AS temperature,
       coalesce(json_extract_string(body, '$.weather[0].description'), 'N/A') AS condition,
       {_num('$.coord.lat')} AS lat, {_num('$.coord.lon')} AS lon, fetched_at
FROM latest"""

CITY_WEATHER_HISTORY_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + f""",
busiest AS (SELECT city_key FROM ok GROUP BY 1 ORDER BY COUNT(*) DESC, city_key LIMIT 1)
SELECT fetch_id, fetched_at, {_num('$.main.temp')} - 273.15 AS temperature
FROM ok WHERE city_key = (SELECT city_key FROM busiest) ORDER BY fetched_at, fetch_id"""

TRACKED_CITIES_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + """
SELECT DISTINCT city_key FROM ok WHERE city_key IS NOT NULL ORDER BY city_key"""

LOCATIONS_CTE = r"""
g AS (SELECT accent_city AS city_name, latitude, longitude, row_number() OVER () AS pos FROM gazetteer),
present AS (SELECT * FROM g WHERE city_name IS NOT NULL AND city_name <> '' AND latitude IS NOT NULL
            AND latitude <> '' AND longitude IS NOT NULL AND longitude <> ''),
bad AS (SELECT COUNT(*) AS n FROM present
        WHERE TRY_CAST(latitude AS DOUBLE) IS NULL OR TRY_CAST(longitude AS DOUBLE) IS NULL),
locations AS (
  SELECT city_name, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude
  FROM present WHERE (SELECT n FROM bad) = 0
  QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY pos) = 1)
"""

LOAD_LOCATIONS_SQL = "WITH " + LOCATIONS_CTE + """
SELECT city_name, latitude, longitude, {'srid': 4326, 'lon': longitude, 'lat': latitude} AS geom FROM locations"""

COLLECT_WEATHER_REPORTS_SQL = "WITH " + LOCATIONS_CTE + ", " + SUCCESSFUL_PAYLOADS_CTE + f""",
keys AS (SELECT lower(trim(city_name)) AS k, min(trim(city_name)) AS city_name_clean FROM locations GROUP BY 1)
SELECT ok.fetch_id, keys.city_name_clean, ok.fetched_at AS fetch_timestamp, ok.cid AS city_id,
       to_timestamp(ok.dt) AS obs_time, {_num('$.main.temp')} AS temp, {_num('$.main.humidity', 'INTEGER')} AS humidity,
       json_extract_string(body, '$.weather[0].description') AS description,
       CASE WHEN {_num('$.coord.lon')} IS NOT NULL AND {_num('$.coord.lat')} IS NOT NULL
            THEN {{'type': 'Point', 'coordinates': [{_num('$.coord.lon')}, {_num('$.coord.lat')}]}} END
         AS geojson_location
FROM ok JOIN keys ON ok.city_key = keys.k"""

LOCATIONS_WITHOUT_REPORTS_SQL = "WITH " + LOCATIONS_CTE + ", " + SUCCESSFUL_PAYLOADS_CTE + """
SELECT city_name, latitude, longitude FROM locations
WHERE lower(trim(city_name)) NOT IN (SELECT city_key FROM ok WHERE city_key IS NOT NULL)"""

NEAREST_REPORTING_CITY_SQL = ("WITH missing AS (" + LOCATIONS_WITHOUT_REPORTS_SQL + "), latest AS (" + LATEST_WEATHER_PER_CITY_SQL + """),
pairs AS (
  SELECT m.city_name, l.city_key, l.temperature,
         2 * 6371 * asin(least(1, sqrt(sin(radians(l.lat - m.latitude) / 2) ** 2 + cos(radians(m.latitude)) * cos(radians(l.lat))
                                       * sin(radians(l.lon - m.longitude) / 2) ** 2))) AS km
  FROM (SELECT * FROM missing WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) m
  LEFT JOIN (SELECT * FROM latest WHERE abs(lat) <= 90 AND abs(lon) <= 180) l ON true)
SELECT city_name, city_key AS nearest_city, km AS distance_km, temperature FROM pairs
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY round(km, 6), city_key) = 1""")

STALE_WEATHER_CITIES_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + """,
per_city AS (SELECT city_key, max(fetched_at) AS last_fetched_at FROM ok GROUP BY 1),
behind AS (SELECT city_key, last_fetched_at,
                  CAST(epoch_us((SELECT max(fetched_at) FROM weather_payloads)) - epoch_us(last_fetched_at) AS DOUBLE)
                    / CAST(3600000000 AS DOUBLE) AS hours_behind
           FROM per_city)
SELECT * FROM behind WHERE hours_behind > 6.0 ORDER BY hours_behind DESC, city_key ASC NULLS LAST"""
