"""Table loads: reruns add nothing, upserts are idempotent, splits account for every input row."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.plans import loads, weather
from quarry.sources.csv import read_csv_typed, write_csv
from quarry.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def test_enriched_sales_insert_is_idempotent(spark, tiny_dir, scratch_dir):
    stores = spark.createDataFrame([(s, "kasalu") for s in range(1, 41)], "store_id int, city string")
    table = os.path.join(scratch_dir, "sales")
    first = loads.insert_enriched_sales(spark, tiny_dir, table, stores, "kasalu")
    again = loads.insert_enriched_sales(spark, tiny_dir, table, stores, "kasalu")
    stored = spark.read.parquet(table)
    assert first > 0 and again == 0
    assert stored.count() == first == stored.select("sale_id").distinct().count()


def test_observation_store_and_daily_upsert_reruns(spark, tiny_dir, scratch_dir):
    payloads = read_table(spark, tiny_dir, "weather_payloads")
    store = os.path.join(scratch_dir, "obs")
    one = loads.store_observations(spark, payloads, store)
    two = loads.store_observations(spark, payloads, store)
    assert one["inserted"] > 0 and two["inserted"] == 0
    assert_same_rows(spark_rows(spark.read.parquet(store)), spark_rows(weather.ingest_weather_observations(payloads)))
    table = os.path.join(scratch_dir, "daily")
    v0 = loads.upsert_daily_table(spark, payloads, table)
    v1 = loads.upsert_daily_table(spark, payloads, table)
    read = spark.read.parquet(table)
    assert (v0, v1) == (0, 1)
    assert_same_rows(spark_rows(read.where("version = 0").drop("version")),
                     spark_rows(read.where("version = 1").drop("version")))


def test_equal_fetch_times_keep_the_greater_fetch_id_across_runs(spark, tiny_dir, scratch_dir):
    payloads = read_table(spark, tiny_dir, "weather_payloads")
    stored = weather.newest_daily_rows(payloads).select("fetch_id").limit(1).first()
    one = payloads.where(F.col("fetch_id") == stored["fetch_id"]).limit(1)
    table = os.path.join(scratch_dir, "daily-ties")
    for fetch_id in (20, 10, 30):
        version = loads.upsert_daily_table(spark, one.withColumn("fetch_id", F.lit(fetch_id).cast("long")), table)
        kept = spark.read.parquet(table).where(F.col("version") == version).select("fetch_id").collect()
        assert [r["fetch_id"] for r in kept] == [max(20, fetch_id)]


def test_splits_account_for_every_row(spark, tiny_dir, scratch_dir):
    counts = loads.load_sale_lines(spark, tiny_dir, os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "q1"))
    assert counts["accepted"] + counts["rejected"] == read_table(spark, tiny_dir, "pos_sales").count()
    counts = loads.load_catalog(spark, tiny_dir, os.path.join(scratch_dir, "cat"), os.path.join(scratch_dir, "q2"))
    assert counts["accepted"] + counts["rejected"] == read_table(spark, tiny_dir, "products").count()
    counts = loads.load_employees(spark, tiny_dir, os.path.join(scratch_dir, "emp"), os.path.join(scratch_dir, "q3"))
    assert counts["accepted"] + counts["rejected"] == read_table(spark, tiny_dir, "staff_records").count()
    batch = loads.load_employees(spark, tiny_dir, os.path.join(scratch_dir, "emp2"), os.path.join(scratch_dir, "q4"),
                                 mode="batch")
    assert batch["accepted"] == 0 or batch["rejected"] == 0


def test_locations_reports_and_documents(spark, tiny_dir, scratch_dir):
    gaz = read_table(spark, tiny_dir, "gazetteer", with_order=True)
    n = loads.write_locations(spark, gaz, os.path.join(scratch_dir, "loc"))
    assert n == weather.load_locations(gaz).count()
    locations = spark.read.parquet(os.path.join(scratch_dir, "loc"))
    payloads = read_table(spark, tiny_dir, "weather_payloads")
    loads.collect_reports(spark, payloads, locations, os.path.join(scratch_dir, "reports"),
                          os.path.join(scratch_dir, "counts"))
    assert spark.read.parquet(os.path.join(scratch_dir, "counts")).count() == 1
    docs = read_table(spark, tiny_dir, "hospital_docs")
    mid = docs.where(F.col("manual_id").isNotNull()).agg(F.min("manual_id")).first()[0]
    assert loads.delete_first_document(docs, mid, os.path.join(scratch_dir, "docs")) == 1


def test_retail_forecast_pipeline_writes_everything(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "retail")
    metrics = loads.run_retail_forecast(spark, tiny_dir, out, n_trees=5)
    assert metrics["n_test"] > 0 and metrics["rmse"] >= 0
    for part in ["bronze/sales", "silver/sales", "gold/daily", "forecast", "skipped_series"]:
        assert spark.read.parquet(os.path.join(out, part)).count() >= 0
    from quarry.plans.forecast import load_model

    assert load_model(os.path.join(out, "model")) is not None


class _OfflineWeather:
    """Made-up weather API for the test: a fixed 200 response for every city except 'Nowhere'."""

    def __call__(self, key):
        if key == "Nowhere":
            return 404, '{"cod":"404","message":"city not found"}'
        body = ('{"coord":{"lon":1.5,"lat":2.5},"weather":[{"id":800,"main":"Clear","description":"clear sky",'
                '"icon":"01d"}],"main":{"temp":280.15,"humidity":50},"dt":1704067200,"id":7,"name":"%s"}' % key)
        return 200, body


def test_weather_collection_lands_then_reports(spark, scratch_dir):
    locations = spark.createDataFrame([("Alpha", 2.5, 1.5), ("Beta", 3.0, 4.0), ("Nowhere", 0.0, 0.0)],
                                      "city_name string, latitude double, longitude double")
    log, store, counts = (os.path.join(scratch_dir, x) for x in ("log", "reports", "counts"))
    loads.run_weather_collection(spark, locations, _OfflineWeather(), log, store, counts, partitions=2)
    loads.run_weather_collection(spark, locations, _OfflineWeather(), log, store, counts, partitions=2)
    landed = spark.read.parquet(log)
    assert landed.count() == 6 and landed.select("fetch_id").distinct().count() == 6
    reports = spark.read.json(store)
    assert reports.count() == 4
    run_counts = spark.read.parquet(counts).orderBy("run_at").collect()
    assert [(r["succeeded"], r["failed"]) for r in run_counts] == [(2, 1), (2, 1)]


def test_daily_upsert_keeps_newest_fetch_when_older_arrives_late(spark):
    def payload(fetch_id, fetched_at, temp):
        # Made-up payload of one city and day.
        body = ('{"main":{"temp":%s,"humidity":40},"weather":[],"dt":1704067200,"id":9,"name":"Zed"}' % temp)
        return (fetch_id, "zed", fetched_at, 200, body)

    schema = "fetch_id long, requested_key string, fetched_at timestamp, http_status int, body string"
    newer = spark.createDataFrame([payload(2, dt.datetime(2024, 1, 1, 12), 300.15)], schema)
    older = spark.createDataFrame([payload(1, dt.datetime(2024, 1, 1, 6), 280.15)], schema)
    table = weather.load_daily_weather(newer)
    after_late = weather.load_daily_weather(older, table).collect()
    assert len(after_late) == 1 and after_late[0]["temp_c"] == 27.0
    replay = weather.load_daily_weather(newer, weather.load_daily_weather(newer)).collect()
    assert len(replay) == 1 and replay[0]["temp_c"] == 27.0


def test_texts_with_line_breaks_stay_whole(spark, scratch_dir):
    """Made-up texts that a line-by-line reader would tear apart."""
    rows = [(1, "a\nb"), (2, 'say "x",\r\n y '), (3, None), (4, "NaN")]
    table = spark.createDataFrame(rows, "id int, text string")
    write_csv(table, f"{scratch_dir}/csv")
    found = read_csv_typed(spark, f"{scratch_dir}/csv", table.schema, line_breaks=True)
    assert sorted(map(tuple, found.collect())) == [*rows[:3], (4, None)]
