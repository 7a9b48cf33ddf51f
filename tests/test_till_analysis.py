"""Baskets, implausible prices, trips in progress, series accuracy and CSV profiles."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.plans import forecast, till_analysis
from quarry.sources.csv_profile import profile_csv, read_csv_profiled
from quarry.sources.schemas import POS_SALES


def _lines(spark, rows):
    """Till lines of (sale, customer, product, price, time)."""
    return spark.createDataFrame([(s, c, p, 1, 1.0, price, at, None, None) for s, c, p, price, at in rows], POS_SALES)


def test_large_baskets_are_cut_into_blocks_without_losing_pairs(spark):
    day = "2024-03-01 10:00:00"
    rows = [(i, 1, i, 2.0, day) for i in range(12)] + [(20, 2, 3, 2.0, day), (21, 2, 7, 2.0, day), (22, 3, 7, 2.0, day)]
    found = {(r.product_a, r.product_b): r for r in till_analysis.frequently_bought_together(_lines(spark, rows), block=3).collect()}
    assert set(found) == {(a, b) for a in range(12) for b in range(a + 1, 12)}
    pair = found[3, 7]
    assert (pair.baskets_together, pair.baskets_a, pair.baskets_b) == (2, 2, 3) and pair.lift == 2 * 3 / (2 * 3)


def test_implausible_lines_are_kept_apart_from_the_others(spark, scratch_dir):
    at = "2024-03-01 10:00:00"
    rows = [(1, 1, 5, 10.0, at), (2, 1, 5, 12.0, at), (3, 1, 5, 11.0, at), (4, 1, 5, 1100.0, at), (4, 1, 5, 1100.0, at),
            (5, 1, 5, 1.0, at), (6, 1, 6, 9999.0, at), (7, 1, None, 5000.0, at), (8, 1, 5, None, at), (9, 1, 5, float("nan"), at)]
    quarantined = till_analysis.write_by_price(_lines(spark, rows), scratch_dir)
    assert sorted((r.sale_id, r.usual_price) for r in quarantined.collect()) == [(4, 11.0), (5, 11.0)]
    assert sorted(r.sale_id for r in spark.read.parquet(f"{scratch_dir}/plausible").collect()) == [1, 2, 3, 6, 7, 8, 9]


def test_accuracy_names_the_way_with_the_smallest_error(spark):
    rows = [("S1", "A", 4, 4.5, 3, 4), ("S1", "A", 6, 6.0, 4, 6), ("S1", "B", 2, 2.0, 5, 2), ("S1", "C", 0, 1.0, 0, 0), ("S2", "A", 2, 2.0, 1, 3)]
    scored = spark.createDataFrame(rows, "store_id string, sku string, qty long, prediction double, lag_1 long, lag_7 long")
    found = {(r.store_id, r.sku): tuple(r)[2:] for r in forecast.accuracy_by_series(scored).collect()}
    assert found["S1", "A"] == (2, 10, 0.05, 0.3, 0.0, "lag_7") and found["S1", "B"][-1] == "lag_7"
    assert found["S1", "C"] == (1, 0, None, None, None, None) and found["S2", "A"][-1] == "model"


def test_profile_finds_the_first_type_that_fits_all_fields(spark, scratch_dir):
    """Made-up exports with awkward fields."""
    columns = {"whole": ["1", "-20", "NaN"], "big": ["9223372036854775808", "1", "2"], "zeros": ["01", "2", "3"],
               "number": ["1.5", "2", "-1e-3"], "day": ["2024-02-29", "None", "2023-01-01"], "no_day": ["2023-02-29", "2024-01-01", ""],
               "padded": [" 1", "1", "1"], "empty": ["", "None", "NaN"], "text": ['"a\nb, ""c"""', "a", "A"]}
    for k in range(3):
        with open(f"{scratch_dir}/{k}.csv", "w") as out:
            out.write(",".join(columns) + "\n" + ",".join(v[k] for v in columns.values()) + "\n")
    profile = profile_csv(spark, scratch_dir)
    found = {r.column_name: tuple(r)[1:] for r in profile.collect()}
    assert found == {"whole": ("bigint", 2, 1, 2), "big": ("double", 3, 0, 3), "zeros": ("string", 3, 0, 3), "number": ("double", 3, 0, 3),
                     "day": ("date", 2, 1, 2), "no_day": ("string", 2, 1, 2), "padded": ("string", 3, 0, 2),
                     "empty": ("string", 0, 3, 0), "text": ("string", 3, 0, 3)}
    typed = read_csv_profiled(spark, scratch_dir, profile)
    assert dict(typed.dtypes)["day"] == "date" and {r.text for r in typed.collect()} == {'a\nb, "c"', "a", "A"}
