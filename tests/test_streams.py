"""Streams equal their batch jobs after landing files in two runs (stop, then restart)."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans import weather
from quarry.sources.tables import read_table
from quarry.streaming import polling, sales_streams, weather_streams, weather_watch
from quarry.streaming.batch_log import read_log
from tests.compare import assert_same_rows, spark_rows


def land(df, order_cols, n_files, landing_dir, first=0, last=None):
    """Write ``df`` as ordered files ``part-00000.parquet`` ... in ``order_cols`` order (files first..last-1)."""
    ranked = df.withColumn("_part", F.ntile(n_files).over(Window.orderBy(*order_cols)))
    os.makedirs(landing_dir, exist_ok=True)
    for i in range(first, last if last is not None else n_files):
        staging = f"{landing_dir}-staging/{i:05d}"
        (ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).sortWithinPartitions(*order_cols)
         .write.mode("overwrite").parquet(staging))
        for j, name in enumerate(sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))):
            os.rename(os.path.join(staging, name), os.path.join(landing_dir, f"part-{i:05d}-{j:03d}.parquet"))


def run_twice(start_fn, df, order_cols, scratch, n_files=6):
    landing = os.path.join(scratch, "landing")
    ckpt = os.path.join(scratch, "ckpt")
    land(df, order_cols, n_files, landing, 0, n_files // 2)
    start_fn(landing, ckpt).awaitTermination()
    land(df, order_cols, n_files, landing, n_files // 2, n_files)
    start_fn(landing, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    start_fn(landing, ckpt).awaitTermination()


def test_observation_stream_equals_batch(spark, small_dir, scratch_dir):
    payloads = read_table(spark, small_dir, "weather_payloads")
    store, stats = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "stats")
    run_twice(lambda land_dir, ck: weather_streams.observation_stream(
        spark, land_dir, store, ck, {"availableNow": True}, 1, stats_dir=stats), payloads, ["fetched_at", "fetch_id"],
        scratch_dir)
    got = weather_streams.read_observation_store(spark, store)
    want = weather.ingest_weather_observations(payloads)
    assert_same_rows(spark_rows(got), spark_rows(want))
    got_stats = weather_streams.read_daily_stats(spark, stats)
    want_stats = weather.daily_weather_stats(want)
    assert got_stats.columns == want_stats.columns
    assert_same_rows(spark_rows(got_stats), spark_rows(want_stats), ordered=True)


def test_latest_weather_stream(spark, small_dir, scratch_dir):
    payloads = read_table(spark, small_dir, "weather_payloads")
    sink = os.path.join(scratch_dir, "latest")
    run_twice(lambda land_dir, ck: weather_streams.latest_weather_stream(
        spark, land_dir, sink, ck, {"availableNow": True}, 1), payloads, ["fetched_at", "fetch_id"], scratch_dir)
    got = weather_streams.read_latest_weather(spark, sink)
    assert got.count() == got.select("city_id").distinct().count()
    ok = weather.successful(payloads)
    want = (ok.groupBy(F.col("p.id").alias("city_id"))
            .agg(F.max_by(F.col("fetch_id"), F.struct("p.dt", "fetched_at", "fetch_id")).alias("fetch_id")))
    got_ids = {(r["city_id"], r["fetched_at"]) for r in got.collect()}
    want_ids = {(r["city_id"], r["fetched_at"]) for r in
                want.join(payloads.select("fetch_id", "fetched_at"), "fetch_id").collect()}
    assert got_ids == want_ids


def test_daily_upsert_stream_equals_batch(spark, small_dir, scratch_dir):
    payloads = read_table(spark, small_dir, "weather_payloads")
    log = os.path.join(scratch_dir, "daily")
    run_twice(lambda land_dir, ck: weather_streams.daily_upsert_stream(
        spark, land_dir, log, ck, {"availableNow": True}, 1), payloads, ["fetched_at", "fetch_id"], scratch_dir)
    got = weather_streams.read_daily_weather(spark, log)
    assert_same_rows(spark_rows(got), spark_rows(weather.load_daily_weather(payloads)))


def test_sales_dedupe_stream_equals_batch(spark, small_dir, scratch_dir):
    pos = read_table(spark, small_dir, "pos_sales", with_order=True)
    ordered = pos.drop("_src_file", "_src_row")
    landing = os.path.join(scratch_dir, "landing")
    sink = os.path.join(scratch_dir, "sink")
    ckpt = os.path.join(scratch_dir, "ckpt")
    # Land the export in file order: each file a run of consecutive rows.
    with_pos = ordered.withColumn("_pos", F.monotonically_increasing_id())
    land(with_pos, ["_pos"], 4, landing, 0, 2)
    sales_streams.sales_dedupe_stream(spark, landing, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    land(with_pos, ["_pos"], 4, landing, 2, 4)
    sales_streams.sales_dedupe_stream(spark, landing, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    got = sales_streams.read_deduped_sales(spark, sink)
    assert got.count() == got.select("sale_id").distinct().count()
    want = sales_streams.first_line_per_sale(
        with_pos.withColumn("_src_file", F.lit("f")).withColumnRenamed("_pos", "_src_row"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def made_up_payloads(spark, days):
    """One city's reports every hour, each fetched twice, and another city's that stop after five hours."""
    body = '{{"id":{},"dt":{},"name":"x","main":{{"temp":280.0}}}}'
    rows = []
    for hour in range(24 * days):
        for again in (0, 600):
            time = 1_700_006_400 + 3600 * hour
            rows += [(len(rows) + k, city, time + again, 200, body.format(k, time)) for k, city in enumerate(["A", " b"]) if k == 0 or hour < 5]
    frame = spark.createDataFrame(rows, "fetch_id long, requested_key string, fetched_at long, http_status int, body string")
    return frame.withColumn("fetched_at", F.timestamp_seconds("fetched_at"))


def test_expiring_store_keeps_little_state(spark, scratch_dir):
    payloads, landing = made_up_payloads(spark, 12), f"{scratch_dir}/landing"
    land(payloads, ["fetched_at", "fetch_id"], 6, landing)
    query = weather_streams.expiring_observation_stream(spark, landing, f"{scratch_dir}/store", f"{scratch_dir}/ckpt", "1 day", {"availableNow": True}, 1)
    query.awaitTermination()
    waiting = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(waiting) < 24 * 6 and waiting[-1] <= 25  # of 293 observations
    latest = F.timestamp_seconds(F.lit(1_700_006_400 + 3600 * (24 * 11 - 2)))
    got = weather_streams.read_observation_store(spark, f"{scratch_dir}/store").where(F.col("obs_time") < latest)
    want = weather.ingest_weather_observations(payloads).where(F.col("obs_time") < latest)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_a_silence_is_reported_once_while_it_lasts(spark, scratch_dir):
    payloads = made_up_payloads(spark, 2)
    sinks = [f"{scratch_dir}/{name}" for name in ("silences", "cities", "ckpt")]
    run_twice(lambda landing, _: weather_watch.outage_stream(spark, landing, *sinks, {"availableNow": True}, 1), payloads,
              ["fetched_at", "fetch_id"], scratch_dir)
    logged = read_log(spark, sinks[0]).collect()
    assert [(r.city_key, r.resumed_at) for r in logged] == [("b", None)] and logged[0].batch_id < 5


def test_restarted_polling_repeats_no_request(spark, scratch_dir):
    """A made-up service that answers every request with its times and notes it in a file."""
    asked = f"{scratch_dir}/asked"
    os.makedirs(asked)

    def answer(start, end):
        open(f"{asked}/{start}-{end}", "x").close()  # fails if the request was made before
        yield pa.RecordBatch.from_pydict({"start": [start], "end": [end]})

    source = polling.polling_source("made_up_service", T.StructType().add("start", "long").add("end", "long"), answer, 60, 600, requests=3)
    for until in (1000, 1000, 1490):
        (polling.poll(spark, source, until).writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/ckpt")
         .trigger(availableNow=True).start(f"{scratch_dir}/out").awaitTermination())
    found = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/out").collect()))
    assert found[0][0] == 600 and found[-1][1] == 1440 and all(a[1] == b[0] for a, b in zip(found, found[1:]))
    assert len(os.listdir(asked)) == len(found)
