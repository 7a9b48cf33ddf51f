"""Streaming weather jobs: the keep-first observation store, newest report per
city, daily statistics and the upserted daily weather table.

Only the expiring observation store uses a watermark.  In all others a late payload
still inserts its new observation or updates its day, as the batch jobs would, so results
equal the batch jobs over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import EXACT
from quarry.functions.time import utc_date
from quarry.functions.weather import is_successful, with_defaults, with_payload
from quarry.plans.weather import (DAILY_COLUMNS, FETCH_ORDER, OBSERVATION_COLUMNS, daily_rows, observations_of,
                                  store_new_observations, successful)
from quarry.operators.clean import dedupe_keep_first
from quarry.operators.rank import latest_per_key
from quarry.sources.schemas import WEATHER_PAYLOADS
from quarry.streaming.batch_log import BATCH, file_stream, init_log, read_log, start, write_batch

# Production polling intervals: payloads every 30 minutes, the live map every 5.
PAYLOAD_INTERVAL = {"processingTime": "30 minutes"}
MAP_INTERVAL = {"processingTime": "5 minutes"}


def _payloads(df: DataFrame) -> DataFrame:
    return df.select(*WEATHER_PAYLOADS.fieldNames())


# ---------------------------------------------------------------------------
# Observation store (insert new keys only)


def observation_stream(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       stats_dir: str | None = None):
    """Keep the observation store current: each batch inserts keys not stored by earlier batches.

    With ``stats_dir``, each batch also logs per-day partial temperature
    aggregates of the observations it inserted (see ``read_daily_stats``).
    """
    empty = init_store(spark, store_dir)
    if stats_dir:
        init_log(spark, stats_dir, _partials(empty).schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        insert_observations(spark, store_dir, _payloads(batch), batch_id)
        if stats_dir:
            inserted = read_log(spark, store_dir).where(F.col(BATCH) == batch_id)
            write_batch(_partials(inserted), stats_dir, batch_id)

    stream = file_stream(spark, landing_dir, WEATHER_PAYLOADS, max_files_per_trigger)
    return start(stream, per_batch, checkpoint_dir, trigger or PAYLOAD_INTERVAL)


def init_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Create the observation store if absent; returns an empty table of observations."""
    empty = spark.createDataFrame([], _observation_schema(spark))
    init_log(spark, store_dir, empty.schema)
    return empty


def insert_observations(spark: SparkSession, store_dir: str, payloads: DataFrame, batch_id: int) -> None:
    """Store a batch's observations whose keys no earlier batch stored."""
    payloads = payloads.persist()
    # Only stored observations inside this batch's time range can clash; the range filter
    # reaches the Parquet scan, whose statistics skip files of other periods.
    lo, hi = payload_time_range(payloads)
    stored = read_log(spark, store_dir, before=batch_id).select(*OBSERVATION_COLUMNS)
    if lo is not None:
        stored = stored.where(F.col("obs_time").between(F.timestamp_seconds(F.lit(lo)), F.timestamp_seconds(F.lit(hi))))
    write_batch(store_new_observations(stored, payloads).sortWithinPartitions("obs_time"), store_dir, batch_id)
    payloads.unpersist()


def expiring_observation_stream(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, lateness: str,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """The observation store for a feed whose repeats come within ``lateness`` (such as ``2 days``) of the newest observation.

    Open observations wait in streaming state and are stored, each once and from its earliest
    fetch, when the newest observation is ``lateness`` ahead of them; then their state
    expires.  No batch looks into the store, whatever its size, but payloads that come
    later than that are dropped.
    """
    init_store(spark, store_dir)
    stream = observations_of(successful(file_stream(spark, landing_dir, WEATHER_PAYLOADS, max_files_per_trigger)))
    kept = F.struct(*[c for c in OBSERVATION_COLUMNS if c != "obs_time"])
    first = (stream.withWatermark("obs_time", lateness).groupBy("_cid", "obs_time")
             .agg(F.min_by(kept, F.struct(*FETCH_ORDER)).alias("_first")).select("obs_time", "_first.*").select(*OBSERVATION_COLUMNS))
    writer = (first.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: write_batch(batch, store_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or PAYLOAD_INTERVAL)))
    return writer.start()


def payload_time_range(payloads: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest observation time (epoch seconds) among successful payloads."""
    ok = with_payload(payloads).where(is_successful("http_status", "p"))
    row = ok.agg(F.min("p.dt"), F.max("p.dt")).first()
    return row[0], row[1]


def _observation_schema(spark: SparkSession):
    probe = spark.createDataFrame([], WEATHER_PAYLOADS)
    return store_new_observations(None, probe).schema


def read_observation_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_log(spark, store_dir).select(*OBSERVATION_COLUMNS)


# ---------------------------------------------------------------------------
# Daily statistics from per-batch partial aggregates


def _partials(obs: DataFrame) -> DataFrame:
    """Per city and UTC day (an event-time day window): min, max, exact sum and counts of Celsius."""
    t = F.col("main.temp_c")
    return (obs.groupBy(F.col("city.id").alias("city_id"), F.col("city.name").alias("city_name"),
                        F.window("obs_time", "1 day").alias("w"))
            .agg(F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), F.sum(t.cast(EXACT)).alias("sum_temp"),
                 F.count(t).alias("n_temp"), F.count("*").alias("samples"))
            .select("city_id", "city_name", F.date_format(utc_date("w.start"), "yyyy-MM-dd").alias("day"),
                    "min_temp", "max_temp", "sum_temp", "n_temp", "samples"))


def read_daily_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Combine logged partials into daily statistics (same result as the batch job)."""
    parts = read_log(spark, stats_dir)
    return (parts.groupBy("city_id", "city_name", "day")
            .agg(F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
                 F.try_divide(F.sum("sum_temp").cast("double"), F.sum("n_temp").cast("double")).alias("avg_temp"),
                 F.sum("samples").cast("long").alias("samples"))
            .orderBy(F.col("city_id").asc(), F.col("day").desc()))


# ---------------------------------------------------------------------------
# Newest report per city (stateful aggregation)


LATEST_COLUMNS = ["city_id", "city_name", "obs_time", "temp_c", "condition", "lat", "lon", "fetched_at"]


def latest_weather_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Newest successful report per city id, kept in streaming state and emitted as it changes.

    Newest: greatest dt, then fetched_at, then fetch_id.  Update mode emits
    the cities a batch changed; the sink logs them per batch.
    """
    stream = file_stream(spark, landing_dir, WEATHER_PAYLOADS, max_files_per_trigger)
    p = with_payload(stream)
    ok = p.where(is_successful("http_status", "p"))
    d = with_defaults("p")
    row = F.struct(d["city_name"].alias("city_name"), F.timestamp_seconds("p.dt").alias("obs_time"),
                   d["temp_c"].alias("temp_c"), d["condition"].alias("condition"), d["lat"].alias("lat"),
                   d["lon"].alias("lon"), F.col("fetched_at").alias("fetched_at"))
    order = F.struct(F.col("p.dt"), F.col("fetched_at"), F.col("fetch_id"))
    latest = (ok.groupBy(F.col("p.id").alias("city_id"))
              .agg(F.max_by(F.struct(row.alias("r"), order.alias("o")), order).alias("v"))
              .select("city_id", "v.r.*", F.col("v.o").alias("_order")))
    empty = spark.createDataFrame([], latest.schema)
    init_log(spark, sink_dir, empty.schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or MAP_INTERVAL)))
    return writer.start()


def read_latest_weather(spark: SparkSession, sink_dir: str) -> DataFrame:
    log = read_log(spark, sink_dir)
    return latest_per_key(log, ["city_id"], ["_order"]).select(*LATEST_COLUMNS)


# ---------------------------------------------------------------------------
# Upserted daily weather table (merge on read)


def daily_upsert_stream(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Upsert each batch's flat daily rows on (weather_date, city).

    Each batch logs its newest row per key; the table is the newest logged
    row per key by (fetched_at, fetch_id), so a late, older fetch never
    overwrites a newer one and a replayed batch changes nothing.
    """
    probe = daily_rows(spark.createDataFrame([], WEATHER_PAYLOADS))
    init_log(spark, log_dir, probe.schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = daily_rows(_payloads(batch)).where(F.col("city").isNotNull())
        write_batch(dedupe_keep_first(rows, ["weather_date", "city"], FETCH_ORDER, last=True), log_dir, batch_id)

    stream = file_stream(spark, landing_dir, WEATHER_PAYLOADS, max_files_per_trigger)
    return start(stream, per_batch, checkpoint_dir, trigger or PAYLOAD_INTERVAL)


def read_daily_weather(spark: SparkSession, log_dir: str) -> DataFrame:
    log = read_log(spark, log_dir).drop(BATCH)
    return dedupe_keep_first(log, ["weather_date", "city"], FETCH_ORDER, last=True).select(*DAILY_COLUMNS)
