"""Operators on small hand-built rows: medians, keyed changes, rules, sources and sinks."""

from __future__ import annotations

import io
import os
import statistics
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import changes, constraints
from quarry.sources import csv as csv_io
from quarry.sources.documents import flatten_dotted, read_documents, write_documents
from quarry.sources.fetch import fetch_payloads
from quarry.sources.workbooks import first_sheet_rows, read_workbooks


def test_insert_if_absent_and_upsert_are_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, t int")
    incoming = spark.createDataFrame([(2, "x", 1), (3, "y", 2), (3, "z", 3)], "k int, v string, t int")
    once = changes.insert_if_absent(target, incoming, ["k"], ["t"])
    twice = changes.insert_if_absent(once, incoming, ["k"], ["t"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["k"]: r["v"] for r in once.collect()} == {1: "a", 2: "b", 3: "y"}
    up = changes.upsert(target, incoming.select("k", "v", "t"), ["k"], ["t"])
    up2 = changes.upsert(up, incoming.select("k", "v", "t"), ["k"], ["t"])
    assert {r["k"]: r["v"] for r in up.collect()} == {1: "a", 2: "x", 3: "z"}
    assert sorted(up.collect()) == sorted(up2.collect())


def test_upsert_keeps_unsupplied_columns_and_writes_nulls(spark):
    target = spark.createDataFrame([(1, "a", "keep")], "k int, v string, other string")
    incoming = spark.createDataFrame([(1, None, 5)], "k int, v string, t int")
    row = changes.upsert(target, incoming.select("k", "v", "t"), ["k"], ["t"]).first()
    assert row["v"] is None and row["other"] == "keep"


def test_rules_unique_and_foreign_keys(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, None, None), (None, 6, "c"), (None, 7, "d")],
                               "id int, ref int, name string")
    bad = constraints.check_rows(df, [constraints.Rule("name_present", F.col("name").isNotNull()),
                                      constraints.Rule("ref_small", F.col("ref") < 6)], keep=["id"])
    assert sorted((r["id"] or 0, tuple(r["failed_rules"])) for r in bad.collect()) == [
        (0, ("ref_small",)), (0, ("ref_small",)), (1, ("name_present",))]
    assert constraints.check_unique(df, ["id"]).count() == 1
    assert constraints.check_unique(df, ["id"], primary=True).count() == 2
    parent = spark.createDataFrame([(5,)], "ref int")
    assert sorted(r["ref"] for r in constraints.check_foreign_key(df, parent, "ref").collect()) == [6, 7]


def test_csv_round_trip_and_missing_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as fh:
        # Made-up customer rows with the usual missing-value spellings.
        fh.write("id,name,age ,joined\n1,Ann,30,2024-01-02\n2,NaN,,2024-02-03\n3,None,NaN,\n")
    df = csv_io.read_csv_inferred(spark, path, date_cols=["joined"])
    rows = {r["id"]: r for r in df.collect()}
    assert df.columns == ["id", "name", "age", "joined"]
    assert rows[2]["name"] is None and rows[3]["name"] is None and rows[2]["age"] is None
    assert str(rows[1]["joined"]) == "2024-01-02"
    out = os.path.join(scratch_dir, "out")
    csv_io.write_csv(df, out)
    back = csv_io.read_csv_strings(spark, out)
    assert back.count() == 3 and back.columns == df.columns


def test_documents_round_trip(spark, scratch_dir):
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("ts", T.TimestampType()),
                           T.StructField("doc", T.StructType([T.StructField("a", T.IntegerType())]))])
    df = spark.createDataFrame([("65a000000000000000000001", None, (1,))], schema).withColumn(
        "ts", F.to_timestamp(F.lit("2024-05-06 07:08:09")))
    path = os.path.join(scratch_dir, "docs")
    write_documents(df, path, date_cols=["ts"])
    text = spark.read.text(path).first()[0]
    assert '"$oid":"65a000000000000000000001"' in text and '"$date":"2024-05-06T07:08:09.000000Z"' in text
    back = read_documents(spark, path, schema, date_cols=["ts"])
    assert back.collect() == df.collect()
    assert flatten_dotted(back).columns == ["_id", "ts", "doc.a"]


def _tiny_xlsx(rows: list[list[str]]) -> bytes:
    cells = "".join(f'<row r="{i + 1}">' + "".join(
        f'<c r="{chr(65 + j)}{i + 1}" t="inlineStr"><is><t>{v}</t></is></c>' for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   f'2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{rel}"><Relationship Id="rId1" '
                   f'Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{cells}</sheetData></worksheet>")
    return buf.getvalue()


def test_read_workbooks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    for i, rows in enumerate([[["App", "Rating", "Reviews"], ["a", "4.5", "12.0"], ["b", "oops", "7.5"]],
                              [["Rating", "App", "Reviews"], ["3", "c", "40"]]]):
        with open(os.path.join(folder, f"b{i}.xlsx"), "wb") as fh:
            fh.write(_tiny_xlsx(rows))
    schema = T.StructType([T.StructField("App", T.StringType()), T.StructField("Rating", T.DoubleType()),
                           T.StructField("Reviews", T.LongType())])
    got = sorted(tuple(r) for r in read_workbooks(spark, folder, schema).collect())
    assert got == [("a", 4.5, 12), ("b", None, None), ("c", 3.0, 40)]


def test_sheets_are_read_row_by_row():
    data = _tiny_xlsx([["App", "Rating", "Reviews"]] + [[f"app {i}", "4.5", str(i)] for i in range(20_000)])
    tracemalloc.start()
    try:
        assert sum(len(row) for row in first_sheet_rows(data)) == 60_003
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()


class _FakeApi:
    """Made-up API for the test: known cities answer 200, one raises, others 404."""

    def __call__(self, key):
        if key == "boom":
            raise OSError("connection reset")
        if key.startswith("ok"):
            return 200, '{"id": 1, "dt": 2}'
        return 404, '{"cod":"404"}'


def test_fetch_payloads_one_call_per_distinct_key(spark):
    keys = spark.createDataFrame([("ok1",), ("ok1",), ("nope",), ("boom",), (None,)], "city string")
    got = {r["key"]: r["http_status"] for r in fetch_payloads(keys, "city", _FakeApi(), partitions=2).collect()}
    assert got == {"ok1": 200, "nope": 404, "boom": None}
