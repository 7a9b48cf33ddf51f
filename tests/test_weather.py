"""Weather jobs checked against reference SQL and on hand-built payloads."""

from __future__ import annotations

import os

import pytest

from quarry.plans import weather
from tests.compare import assert_matches_sql
from tests.conftest import DATA_DIR, duck

CASES = [
    (weather.ingest_weather_observations_job, weather.INGEST_WEATHER_OBSERVATIONS_SQL, False),
    (weather.daily_weather_stats_job, weather.DAILY_WEATHER_STATS_SQL, True),
    (weather.load_daily_weather_job, weather.LOAD_DAILY_WEATHER_SQL, False),
    (weather.daily_weather_append_job, weather.DAILY_WEATHER_APPEND_SQL, False),
    (weather.weather_fetch_audit_job, weather.WEATHER_FETCH_AUDIT_SQL, False),
    (weather.latest_weather_per_city_job, weather.LATEST_WEATHER_PER_CITY_SQL, False),
    (weather.city_weather_history_job, weather.CITY_WEATHER_HISTORY_SQL, True),
    (weather.tracked_cities_job, weather.TRACKED_CITIES_SQL, True),
    (weather.load_locations_job, weather.LOAD_LOCATIONS_SQL, False),
    (weather.collect_weather_reports_job, weather.COLLECT_WEATHER_REPORTS_SQL, False),
    (weather.locations_without_reports_job, weather.LOCATIONS_WITHOUT_REPORTS_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, job, sql, ordered):
    odd = os.path.join(DATA_DIR, "odd")
    assert_matches_sql(job(spark, odd), duck(odd), sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", [
    (weather.daily_weather_stats_job, weather.DAILY_WEATHER_STATS_SQL, True),
    (weather.load_daily_weather_job, weather.LOAD_DAILY_WEATHER_SQL, False),
    (weather.daily_weather_append_job, weather.DAILY_WEATHER_APPEND_SQL, False),
], ids=["stats", "upsert", "append"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, job, sql, ordered):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, small_dir)
        assert_matches_sql(df, duck(small_dir), sql, ordered=ordered)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_till_month_keys_do_not_depend_on_session_time_zone(spark, small_dir):
    from quarry.plans import sales

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_matches_sql(sales.monthly_revenue_job(spark, small_dir), duck(small_dir), sales.MONTHLY_REVENUE_SQL,
                           ordered=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_jobs_accept_a_parsed_payload_table(spark, small_dir, scratch_dir):
    from quarry.sources.tables import read_table

    raw = read_table(spark, small_dir, "weather_payloads")
    path = scratch_dir + "/parsed"
    weather.write_parsed_payloads(raw, path)
    stored = spark.read.parquet(path)
    from tests.compare import assert_same_rows, spark_rows

    for fn in (weather.ingest_weather_observations, weather.latest_weather_per_city, weather.weather_fetch_audit,
               weather.daily_weather_append):
        assert_same_rows(spark_rows(fn(stored)), spark_rows(fn(raw)))


@pytest.mark.parametrize("job,sql", [(weather.stale_weather_cities_job, weather.STALE_WEATHER_CITIES_SQL)],
                         ids=["stale"])
def test_stale_cities_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql, ordered=True)
    odd = os.path.join(DATA_DIR, "odd")
    assert_matches_sql(job(spark, odd), duck(odd), sql, ordered=True)
