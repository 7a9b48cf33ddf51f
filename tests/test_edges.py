"""Hand-made cases of parsing, ids, repeated loads and streams that earlier went wrong or easily could."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parse import parse_price
from quarry.functions.weather import is_successful, parse_payload
from quarry.operators.aggregate import guarded_corr
from quarry.operators.changes import assign_ids
from quarry.operators.clean import cast_all_or_nothing
from quarry.operators.components import connected_components
from quarry.plans import loads
from quarry.sources.csv import read_csv_inferred
from quarry.sources.documents import read_documents
from quarry.sources.schemas import POS_SALES
from quarry.streaming.sales_streams import read_deduped_sales, sales_dedupe_stream


def test_ids_of_many_wide_rows_are_gapless(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("t"))
    ids = assign_ids(rows.repartition(7), ["k"], 0)
    found = ids.agg(F.count("*"), F.countDistinct("new_id"), F.min("new_id"), F.max("new_id")).first()
    assert tuple(found) == (400_000, 400_000, 1, 400_000)


@pytest.mark.parametrize("text, value", [("$4.99", 4.99), ("0", 0.0), ("1e2", 100.0), ("NaN", None), ("Infinity", None),
                                         ("1f", None), ("$4.99d", None), ("Everyone", None), ("", None), (None, None)])
def test_prices(spark, text, value):
    assert spark.createDataFrame([(text,)], "p string").select(parse_price("p")).first()[0] == value


def test_one_bad_coordinate_empties_the_load(spark):
    for bad in ("NaN", "1f", "n/a"):
        rows = spark.createDataFrame([("1.5",), (None,), (bad,)], "x string")
        assert cast_all_or_nothing(rows, {"x": "double"}).count() == 0
    assert cast_all_or_nothing(rows.where("x = '1.5'"), {"x": "double"}).first().x == 1.5


@pytest.mark.parametrize("body, good", [
    ('{"id":1,"dt":5}', True), ('  {"id":1,"dt":5} \n', True), ('{"id":1,"dt":5} trailing', False), ('{"id":1,"dt":5}{"id":1}', False),
    ('{"id":1,"dt":5', False), ('{"id":1,"dt":5},{"id":2,"dt":5}', False), ("", False), (None, False), ('{"id":1}', False)])
def test_bodies_must_be_one_object(spark, body, good):
    row = spark.createDataFrame([(200, body)], "s int, b string").select("s", parse_payload("b").alias("p"))
    assert row.select(is_successful("s", "p")).first()[0] is good


def test_correlation_leaves_out_pairs_that_are_not_finite(spark):
    pairs = [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (float("nan"), 1.0), (9.0, float("nan")), (float("inf"), 3.0), (None, 1.0)]
    assert spark.createDataFrame(pairs, "x double, y double").agg(guarded_corr("x", "y")).first()[0] == pytest.approx(1.0)


def test_missing_value_text_leaves_a_number_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n , v,w,d\n1,2.5,x,2024-01-02\nNone,NaN,None,\n3,4,7,2024-02-03\n")
    df = read_csv_inferred(spark, str(tmp_path), date_cols=["d"])
    assert df.dtypes == [("n", "bigint"), ("v", "double"), ("w", "string"), ("d", "date")]
    assert sorted(df.select("n", "v").collect(), key=str) == sorted([(1, 2.5), (None, None), (3, 4.0)], key=str)


def test_export_in_one_indented_array(spark, tmp_path):
    rows = [{"_id": {"$oid": "a" * 24}, "at": {"$date": t}} for t in ("2025-01-02T03:04:05Z", "2025-01-02T03:04:05.250+00:00", "soon")]
    (tmp_path / "x.json").write_text(json.dumps(rows, indent=2))
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("at", T.TimestampType())])
    found = read_documents(spark, str(tmp_path), schema, date_cols=["at"], one_array=True).select("_id", F.unix_millis("at").alias("at")).collect()
    assert [r.at for r in found] == [1735787045000, 1735787045250, None] and {r._id for r in found} == {"a" * 24}


def test_a_second_load_adds_no_employee(spark, tiny_dir, scratch_dir):
    first, second = (loads.load_employees(spark, tiny_dir, f"{scratch_dir}/t", f"{scratch_dir}/q") for _ in range(2))
    assert first["accepted"] == spark.read.parquet(f"{scratch_dir}/t").count() > 0 and second["accepted"] == 0


def test_each_location_is_requested_once(spark, scratch_dir):
    calls = spark.sparkContext.accumulator(0)

    def fetch(key):
        calls.add(1)
        return 200, json.dumps({"id": len(key), "dt": 5, "name": key})

    places = spark.range(200).select(F.concat(F.lit("city "), "id").alias("city_name"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"))
    from quarry.sources.fetch import fetch_payloads
    log = loads.land_fetches(spark, fetch_payloads(places, "city_name", fetch, 4), f"{scratch_dir}/log")
    assert calls.value == 200 and sorted(r.fetch_id for r in log.collect()) == list(range(1, 201))


def test_first_file_wins_and_one_run_takes_all_files(spark, scratch_dir):
    """Five made-up exports hold the same sales in different order; a restart adds nothing."""
    for n in range(5):
        rows = [(i, n) for i in (range(20) if n % 2 else reversed(range(20)))]
        lines = spark.createDataFrame(rows, "sale_id long, customer_id long").coalesce(1)
        lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in POS_SALES]
                     ).write.mode("append").parquet(f"{scratch_dir}/staged/{n}")
    import os
    os.makedirs(f"{scratch_dir}/in")
    for n in range(5):
        name = next(f for f in os.listdir(f"{scratch_dir}/staged/{n}") if f.endswith(".parquet"))
        os.link(f"{scratch_dir}/staged/{n}/{name}", f"{scratch_dir}/in/export-{n}.parquet")
    for _ in range(2):
        query = sales_dedupe_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
        query.awaitTermination()
        found = read_deduped_sales(spark, f"{scratch_dir}/out").collect()
        assert Counter(r.customer_id for r in found) == {0: 20}
    assert len([d for d in os.listdir(f"{scratch_dir}/out") if d.startswith("batch_id=") and d != "batch_id=-1"]) == 1


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 1), (1, 2), (2, 3), (5, 5), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(200, 260)}, 7: 7, 1: 1, 2: 1, 3: 1}
