"""Watching the weather feed: what each polling cycle brought, and which cities fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.weather import city_key
from quarry.plans.weather import SUCCESSFUL_PAYLOADS_CTE, parsed, successful
from quarry.sources.schemas import WEATHER_PAYLOADS
from quarry.streaming.batch_log import BATCH, batch_path, file_stream, init_log, read_log, start, write_batch
from quarry.streaming.weather_streams import PAYLOAD_INTERVAL, init_store, insert_observations

CYCLE_SECONDS = 1800
_CYCLES = "cycle_start timestamp, fetched long, failed long, inserted long, repeated long"
_SILENCES = "city_key string, silent_from timestamp, resumed_at timestamp"
_CITIES = "city_key string, last_report timestamp, reported boolean, clock timestamp"


def _cycle(time: str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / CYCLE_SECONDS) * CYCLE_SECONDS)


def poll_cycles_stream(spark: SparkSession, answers: DataFrame, store_dir: str, cycles_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None):
    """Insert new observations from a stream of polled payloads, and log for each half hour what it brought."""
    init_store(spark, store_dir)
    init_log(spark, cycles_dir, spark.createDataFrame([], _CYCLES).schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # What was fetched is kept, so that counting it asks the source for nothing twice.
        batch = batch.persist()
        insert_observations(spark, store_dir, batch, batch_id)
        # An observation is inserted by its earliest fetch, whose time it keeps.
        inserted = (read_log(spark, store_dir).where(F.col(BATCH) == batch_id)
                    .groupBy(_cycle("ingest_time").alias("cycle_start")).agg(F.count(F.lit(1)).alias("inserted")))
        fetched = parsed(batch).groupBy(_cycle("fetched_at").alias("cycle_start")).agg(
            F.count(F.lit(1)).alias("fetched"), F.count_if(~F.col("ok")).alias("failed"))
        counts = (fetched.join(inserted, "cycle_start", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)))
                  .select("cycle_start", "fetched", "failed", "inserted", (F.col("fetched") - F.col("failed") - F.col("inserted")).alias("repeated")))
        write_batch(counts, cycles_dir, batch_id)
        batch.unpersist()

    return start(answers, per_batch, checkpoint_dir, trigger or PAYLOAD_INTERVAL)


def read_cycles(spark: SparkSession, cycles_dir: str) -> DataFrame:
    return read_log(spark, cycles_dir).drop(BATCH)


def outage_stream(spark: SparkSession, landing_dir: str, silences_dir: str, cities_dir: str, checkpoint_dir: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None, silent_hours: float = 6.0):
    """Report once when a city has sent no successful payload for more than ``silent_hours``, and when it is back.

    Payloads must land in the order of ``fetched_at``; the newest of any city is the
    present.  Each batch stores one row a city for the next, which reads nothing older.
    """
    init_log(spark, silences_dir, spark.createDataFrame([], _SILENCES).schema)
    init_log(spark, cities_dir, spark.createDataFrame([], _CITIES).schema)
    limit = int(silent_hours * 3_600_000_000)
    apart = lambda a, b: F.unix_micros(b) - F.unix_micros(a) > limit

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(_CITIES).parquet(batch_path(cities_dir, batch_id - 1))
        clock = before.agg(F.max("clock").alias("t")).union(batch.agg(F.max("fetched_at"))).agg(F.max("t").alias("clock"))
        # Reports of one stretch as long as the limit can't be further apart than it, so only its first and last matter.
        reports = (successful(batch).select(city_key("requested_key").alias("city_key"), "fetched_at").where(F.col("city_key").isNotNull())
                   .groupBy("city_key", F.floor(F.unix_micros("fetched_at") / limit)).agg(F.min("fetched_at").alias("low"), F.max("fetched_at").alias("high"))
                   .select("city_key", "low", "high", F.lit(False).alias("reported")))
        known = before.select("city_key", F.col("last_report").alias("low"), F.col("last_report").alias("high"), "reported")
        in_time = Window.partitionBy("city_key").orderBy("low", "high")
        stretches = known.union(reports).withColumn("_last", F.lag("high").over(in_time)).persist()
        back = stretches.where(apart("_last", "low")).select("city_key", F.col("_last").alias("silent_from"), F.col("low").alias("resumed_at"))
        cities = (stretches.groupBy("city_key").agg(F.max(F.struct("high", "reported")).alias("_r"))
                  .select("city_key", F.col("_r.high").alias("last_report"), "_r.reported").join(F.broadcast(clock))
                  .withColumn("_silent", apart("last_report", "clock")))
        new = cities.where("_silent and not reported").select("city_key", F.col("last_report").alias("silent_from"), F.lit(None).cast("timestamp").alias("resumed_at"))
        write_batch(back.union(new), silences_dir, batch_id)
        write_batch(cities.select("city_key", "last_report", F.col("_silent").alias("reported"), "clock"), cities_dir, batch_id)
        stretches.unpersist()

    stream = file_stream(spark, landing_dir, WEATHER_PAYLOADS, max_files_per_trigger)
    return start(stream, per_batch, checkpoint_dir, trigger or PAYLOAD_INTERVAL)


def read_outages(spark: SparkSession, silences_dir: str) -> DataFrame:
    """One row for each silence; ``resumed_at`` is NULL while it lasts."""
    return read_log(spark, silences_dir).groupBy("city_key", "silent_from").agg(F.max("resumed_at").alias("resumed_at"))


WEATHER_POLL_CYCLES_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + """,
first AS (SELECT min(fetched_at) AS fetched_at FROM ok GROUP BY cid, dt),
inserted AS (SELECT time_bucket(INTERVAL 30 MINUTE, fetched_at) AS cycle_start, count(*) AS inserted FROM first GROUP BY 1),
fetched AS (SELECT time_bucket(INTERVAL 30 MINUTE, p.fetched_at) AS cycle_start, count(*) AS fetched, count(*) FILTER (ok.fetch_id IS NULL) AS failed
            FROM weather_payloads p LEFT JOIN ok USING (fetch_id) GROUP BY 1)
SELECT cycle_start, fetched, failed, coalesce(inserted, 0) AS inserted, fetched - failed - coalesce(inserted, 0) AS repeated
FROM fetched LEFT JOIN inserted USING (cycle_start)"""

WEATHER_FEED_OUTAGES_SQL = "WITH " + SUCCESSFUL_PAYLOADS_CTE + """,
reports AS (SELECT city_key, fetched_at AS silent_from, lead(fetched_at) OVER (PARTITION BY city_key ORDER BY fetched_at) AS resumed_at
            FROM ok WHERE city_key IS NOT NULL)
SELECT * FROM reports
WHERE epoch_us(coalesce(resumed_at, (SELECT max(fetched_at) FROM weather_payloads))) - epoch_us(silent_from) > 21600000000"""
