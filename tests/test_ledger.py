"""The sales ledger: corrections, untouched partitions and readers during a load."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import ledger
from quarry.sources.tables import ORDER_FILE, ORDER_ROW, read_table
from tests.compare import assert_matches_sql
from tests.conftest import duck, sf_dir

SCHEMA = ("sale_id long, customer_id long, product_id long, store_id int, quantity double, price double, sold_at string, "
          f"channel_id int, payment_method_id int, {ORDER_FILE} string, {ORDER_ROW} long")


def delivery(spark, name, *lines):
    """Made-up till lines: sale id, quantity and time."""
    return spark.createDataFrame([(i, 1, 2, 3, q, 10.0, at, 1, None, name, n) for n, (i, q, at) in enumerate(lines)], SCHEMA)


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_later_lines_correct_earlier_ones(spark, scratch_dir):
    path = f"{scratch_dir}/ledger"
    day = lambda d: f"2024-03-{d:02d} 10:00:00"
    ledger.load_delivery(spark, path, delivery(spark, "a", (1, 1.0, day(1)), (2, 1.0, day(2)), (3, 5.0, day(3)), (3, 6.0, day(3)), (4, 1.0, "N/A")))
    old = ledger.read_snapshot(spark, path, ledger.STORED_BY)
    before = files(f"{path}/data")
    second = delivery(spark, "b", (2, 4.0, day(1)), (5, 1.0, day(4)), (1, 1.0, day(1)))
    for _ in range(2):
        ledger.load_delivery(spark, path, second)
    entries = ledger.read_snapshot(spark, path, ledger.STORED_BY)
    assert sorted(map(tuple, ledger.restated_revenue(entries).select(F.day("sale_date"), "first_revenue", "current_revenue", "corrected_sales").collect())) == [
        (1, 10.0, 50.0, 1), (2, 10.0, 0.0, 0), (3, 50.0, 60.0, 1), (4, 10.0, 10.0, 0)]
    assert old.count() == 4 and entries.count() == 5  # a reader from before the load still sees the old ledger
    after = files(f"{path}/data")
    assert before.items() <= after.items()
    written = {f.split(f"{ledger.STORED_BY}=")[1].split("/")[0] for f in set(after) - set(before)}
    assert written == {"2024-03-01", "2024-03-04"}  # the second day lost its only sale, the third wasn't touched


def test_one_delivery_matches_sql(spark, scratch_dir):
    for folder in ("sf0.001", "odd"):
        root, path = sf_dir(folder), f"{scratch_dir}/{folder}"
        ledger.load_delivery(spark, path, read_table(spark, root, "pos_sales", with_order=True))
        assert_matches_sql(ledger.restated_revenue(ledger.read_snapshot(spark, path, ledger.STORED_BY)), duck(root), ledger.SALES_RESTATEMENT_SQL)
