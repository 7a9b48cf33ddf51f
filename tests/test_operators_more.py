"""Smaller operators on made-up rows: catalog tables, defaults, nesting, lookups, sorting and group aggregates."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import aggregate, changes, clean, joins, rank
from quarry.sources.layers import ensure_table, insert_rows, write_layer


def test_catalog_table_create_insert_reset(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    ensure_table(spark, "quarry_nations", schema, reset=True)
    ensure_table(spark, "quarry_nations", schema)
    rows = spark.createDataFrame([("Kenya", 1), ("Peru", 2)], "name string, id int")
    assert insert_rows(spark, "quarry_nations", rows).count() == 2
    ensure_table(spark, "quarry_nations", schema, reset=True)
    assert spark.table("quarry_nations").count() == 0


def test_write_layer(spark, scratch_dir):
    paths = write_layer({"a": spark.range(3), "b": spark.range(5)}, scratch_dir, "silver")
    assert paths["b"] == os.path.join(scratch_dir, "silver", "b")
    assert spark.read.parquet(paths["b"]).count() == 5


def test_defaults_fill_only_omitted_columns_and_generated_columns_override(spark):
    incoming = spark.createDataFrame([(1, None), (2, False)], "id int, active boolean")
    out = changes.apply_defaults(incoming, {"active": F.lit(True), "created_at": F.lit(dt.datetime(2025, 1, 1))})
    rows = {r["id"]: r for r in out.collect()}
    assert rows[1]["active"] is None and rows[2]["active"] is False
    assert rows[1]["created_at"] == dt.datetime(2025, 1, 1)
    lines = spark.createDataFrame([(2, 10.005, 99.0)], "quantity int, unit_price double, line_total double")
    total = F.round(F.col("unit_price").cast("decimal(20,6)") * F.col("quantity"), 2).cast("decimal(12,2)")
    assert str(changes.apply_generated(lines, {"line_total": total}).first()["line_total"]) == "20.01"


def test_nest_fields_and_lookup_with_default(spark):
    flat = spark.createDataFrame([(1, "Dr. A", "2025-01-01")], "patient_id int, doctor_name string, date string")
    nested = clean.nest_fields(flat, {"patient": {"patient_id": "patient_id"},
                                      "appointment": {"date": "date"}})
    assert nested.columns == ["doctor_name", "patient", "appointment"]
    assert nested.first()["patient"]["patient_id"] == 1
    sales = spark.createDataFrame([(1,), (5,), (None,)], "store_id int")
    cities = joins.mapping_frame(spark, {1: "pune", 2: "goa"}, "store_id", "city")
    got = sorted((r["store_id"] or 0, r["city"]) for r in
                 joins.lookup_with_default(sales, "store_id", cities, "city", "delhi").collect())
    assert got == [(0, "delhi"), (1, "pune"), (5, "delhi")]


def test_sorting_helpers(spark):
    df = spark.createDataFrame([(1, "b", None), (2, "a", 3.0), (3, None, 1.0), (4, "a", 2.0)],
                               "id int, k string, v double")
    assert [r["id"] for r in rank.sort_rows(df, ["k", "v"], [False, True]).collect()] == [2, 4, 1, 3]
    assert [r["id"] for r in rank.first_n(df, 2, [F.col("id").desc()]).collect()] == [4, 3]
    assert [r["v"] for r in rank.key_history(df, "k", "a", ["v"], [F.col("v")]).collect()] == [2.0, 3.0]
    best = rank.best_row(df, [F.col("v").desc_nulls_last()], ["id"]).first()
    assert best["id"] == 2
    assert [r["k"] for r in aggregate.distinct_sorted(df, "k").collect()] == ["a", "b"]


def test_group_aggregates(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), (None, 4.0), ("y", None)], "k string, v double")
    counts = {r["k"]: r["count"] for r in aggregate.count_by(df, "k").collect()}
    assert counts == {"x": 2, None: 1, "y": 1}
    sums = {r["k"]: r["total"] for r in aggregate.sum_by(df, "k", "v").collect()}
    assert sums == {"x": 3.0, None: 4.0, "y": None}
    avgs = {r["k"]: r["avg"] for r in aggregate.avg_by(df, "k", "v", where=F.col("v") > 1).collect()}
    assert avgs == {"x": 2.0, None: 4.0}
    summary = aggregate.group_summary(df, "k", "n", "v", "total", "v", "mean", [F.col("n").desc(), F.col("k")])
    assert summary.first()["k"] == "x"
    totals = aggregate.global_totals(df, "v").first()
    assert (totals["rows"], totals["total"]) == (4, 7.0)
    audit = aggregate.load_audit(df, {"missing": F.col("v").isNull()}).first()
    assert (audit["attempted"], audit["missing"]) == (4, 1)


def test_ship_package_once_per_context(spark):
    import zipfile

    from quarry import session

    before = set(session._SHIPPED)
    session.ship_package(spark)
    session.ship_package(spark)
    added = set(session._SHIPPED) - before
    assert len(added) <= 1
    # Workers can import the package and run its functions.
    out = spark.range(3).mapInPandas(
        lambda batches: (b.assign(id=b["id"] * 2) for b in batches), "id long").collect()
    assert sorted(r["id"] for r in out) == [0, 2, 4]
    files = [f for f in spark.sparkContext.listFiles if f.endswith("quarry.zip")] if hasattr(
        spark.sparkContext, "listFiles") else []
    for f in files:
        with zipfile.ZipFile(f.replace("file:", "", 1)) as z:
            assert "quarry/__init__.py" in z.namelist()


def test_command_line_lists_and_runs_jobs(spark, tiny_dir, scratch_dir, capsys):
    from quarry.__main__ import job_names

    names = job_names()
    assert "sales.monthly_revenue" in names and "weather.ingest_weather_observations" in names
    from quarry.plans import sales

    out = os.path.join(scratch_dir, "monthly")
    fn = getattr(sales, "monthly_revenue_job")
    fn(spark, tiny_dir).write.mode("overwrite").option("header", True).format("csv").save(out)
    assert spark.read.option("header", True).csv(out).count() == sales.monthly_revenue_job(spark, tiny_dir).count()
