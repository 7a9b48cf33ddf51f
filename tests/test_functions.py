"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import format as fmt
from quarry.functions import geo, numeric, parse, text, time, weather


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_email_validation(spark):
    # Made-up addresses.
    values = ["a@b.co", "a@b.c", "a@b.", "@b.co", "ab.co", "a@@b.co", "", None, "x@y.z trailing", "A@B.CO"]
    got = [r[0] for r in one_col(spark, values).select(text.valid_email("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, True, True]


def test_title_case_and_canonical_labels(spark):
    values = ["r&d", "customer support", " HR ", "\tit\n", "information technology", "o'neil-smith", "", None,
              "ÉQUIPE ventes", "3d design"]
    df = one_col(spark, values).select(text.title_case(text.strip_whitespace("v")).alias("t"),
                                       text.canonicalize("v").alias("c"))
    rows = df.collect()
    assert [r["t"] for r in rows] == ["R&D", "Customer Support", "Hr", "It", "Information Technology",
                                      "O'Neil-Smith", "", None, "Équipe Ventes", "3D Design"]
    assert [r["c"] for r in rows] == ["R&D", "Customer Support", "Human Resources", "Information Technology",
                                      "Information Technology", "O'Neil-Smith", "", None, "Équipe Ventes",
                                      "3D Design"]


def test_counts_prices_and_strict_times(spark):
    got = [r[0] for r in one_col(spark, ["10,000+", "0", "Free", None, "1,000,000,000+", "5+"]).select(
        parse.parse_count("v")).collect()]
    assert got == [10000, 0, None, None, 1000000000, 5]
    got = [r[0] for r in one_col(spark, ["$4.99", "0", "Everyone", "$$1", None]).select(
        parse.parse_price("v")).collect()]
    assert got == [4.99, 0.0, None, None, None]
    values = ["2024-01-01 00:07:42", "2024/01/01 00:07", "N/A", None, "2024-02-30 00:00:00", "2024-1-1 0:7:42",
              "2024-02-29 23:59:59", " 2024-01-01 00:07:42"]
    got = [r[0] for r in one_col(spark, values).select(parse.parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 7, 42), None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59), None]


def test_calendar_and_durations(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29), dt.datetime(2024, 1, 1, 10, 0, 0),
                                 dt.datetime(2024, 1, 1, 9, 59, 30))],
                               "d date, a timestamp_ntz, b timestamp_ntz")
    feats = time.calendar_features("d", holidays=["12-25", "12-29"])
    row = df.select(*[c.alias(k) for k, c in feats.items()], time.duration_minutes("a", "b").alias("m")).first()
    assert (row["dayofweek"], row["month"], row["is_weekend"], row["is_holiday"]) == (6, 12, 1, 1)
    assert row["m"] == -0.5


def test_utc_days_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        row = spark.range(1).select(time.utc_date(F.timestamp_seconds(F.lit(1704067199))).alias("a"),
                                    time.utc_date_of_epoch(F.lit(1704067200)).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["a"], row["b"]) == (dt.date(2023, 12, 31), dt.date(2024, 1, 1))


def test_weather_payload_parsing(spark):
    # Made-up payload bodies: complete, truncated, text id, missing sections, error body.
    bodies = ['{"id":1,"dt":5,"name":"A","main":{"temp":274.35,"humidity":3},"weather":[{"description":"haze"}],'
              '"coord":{"lon":1.0,"lat":2.0}}',
              '{"id":1,"dt":5,"main":{"temp":2',
              '{"id":"x","dt":5}',
              '{"id":2,"dt":6}',
              '{"cod":429,"message":"too many requests"}']
    df = spark.createDataFrame([(b, 200) for b in bodies], "body string, status int").withColumn(
        "p", weather.parse_payload("body"))
    ok = [r[0] for r in df.select(weather.is_successful("status", "p")).collect()]
    assert ok == [True, False, False, True, False]
    d = weather.with_defaults("p")
    rows = df.select(d["city_name"].alias("c"), d["condition"].alias("w"), weather.kelvin_to_celsius(
        F.col("p.main.temp")).alias("t")).collect()
    assert (rows[0]["c"], rows[0]["w"], rows[0]["t"]) == ("A", "haze", 1.2)
    assert (rows[3]["c"], rows[3]["w"], rows[3]["t"]) == ("Unknown", "N/A", None)


def test_points_kpis_and_rounding(spark):
    df = spark.createDataFrame([(1.5, 2.5), (None, 2.0)], "lon double, lat double")
    rows = df.select(geo.geojson_point("lon", "lat").alias("g"), geo.ewkt(geo.srid_point("lon", "lat")).alias("e")
                     ).collect()
    assert rows[0]["g"]["coordinates"] == [1.5, 2.5] and rows[0]["g"]["type"] == "Point" and rows[1]["g"] is None
    assert rows[0]["e"] == "SRID=4326;POINT(1.5 2.5)"
    vals = one_col(spark, [2.5, 3.5, -0.4, None], "double").select(numeric.round_clamp("v")).collect()
    assert [r[0] for r in vals] == [2.0, 4.0, 0.0, None]
    kpi = spark.createDataFrame([(0.0, 0.0)], "a double, b double").select(
        fmt.format_kpi("a", "percent"), fmt.format_kpi("b", "count")).first()
    assert tuple(kpi) == ("0.0%", "0")
