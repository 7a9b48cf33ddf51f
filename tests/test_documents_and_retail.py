"""Hospital document and retail layer jobs checked against reference SQL and brute force."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import hospital, retail
from tests.compare import assert_matches_sql
from tests.conftest import DATA_DIR, duck

CASES = [
    (hospital.patient_records_lookup_job, hospital.PATIENT_RECORDS_LOOKUP_SQL, False),
    (hospital.normalize_hospital_docs_job, hospital.NORMALIZE_HOSPITAL_DOCS_SQL, False),
    (hospital.appointment_status_update_job, hospital.APPOINTMENT_STATUS_UPDATE_SQL, False),
    (hospital.delete_first_record_job, hospital.DELETE_FIRST_RECORD_SQL, False),
    (retail.retail_gold_job, retail.RETAIL_GOLD_SQL, False),
    (retail.retail_lag_features_job, retail.RETAIL_LAG_FEATURES_SQL, False),
    (retail.demand_holdout_split_job, retail.DEMAND_HOLDOUT_SPLIT_SQL, False),
    (retail.forecast_grid_job, retail.FORECAST_GRID_SQL, False),
    (retail.forecast_skipped_series_job, retail.FORECAST_SKIPPED_SERIES_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, job, sql, ordered):
    odd = os.path.join(DATA_DIR, "odd")
    assert_matches_sql(job(spark, odd), duck(odd), sql, ordered=ordered)


def brute_force_recursion(gold: pd.DataFrame, coef: dict, horizon: int = 7) -> pd.DataFrame:
    """Plain-Python forecast recursion, one series at a time."""
    last = gold["sale_date"].max()
    out = []
    for (store, sku), g in gold.sort_values("sale_date").groupby(["store_id", "sku"]):
        if len(g) < 7:
            continue
        lags = list(g["qty"].iloc[::-1].iloc[:7].astype(float))
        stock = float(g["on_hand"].iloc[-1])
        for k in range(1, horizon + 1):
            day = last + pd.Timedelta(days=k)
            c = {k: Decimal(str(v)) for k, v in coef.items()}
            pred = c["intercept"] + sum(c[f"lag_{i + 1}"] * Decimal(str(lags[i])) for i in range(7))
            pred += c["dayofweek"] * day.weekday() + c["month"] * day.month + c["on_hand"] * Decimal(str(stock))
            qty = max(0.0, float(pred.quantize(Decimal(1), rounding=ROUND_HALF_EVEN)))
            stock = max(0.0, stock - qty)
            lags = [qty] + lags[:6]
            out.append((store, sku, day.date(), int(qty), stock))
    return pd.DataFrame(out, columns=["store_id", "sku", "sale_date", "forecast_qty", "on_hand_after"])


def test_recursive_forecast_matches_brute_force(spark, small_dir):
    gold = retail.gold_job(spark, small_dir)
    pdf = gold.toPandas()
    pdf["sale_date"] = pd.to_datetime(pdf["sale_date"])
    want = brute_force_recursion(pdf, retail.LINEAR_TEST_MODEL)
    got = retail.recursive_forecast_fixed_model(gold).toPandas()
    key = ["store_id", "sku", "sale_date"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want) and len(got) > 0
    assert (got["forecast_qty"].values == want["forecast_qty"].values).all()
    assert ((got["on_hand_after"] - want["on_hand_after"]).abs() < 1e-9).all()
    assert (got.groupby(["store_id", "sku"]).size() == 7).all()


def test_history_with_forecast_shape(spark, small_dir):
    out = retail.history_with_forecast_job(spark, small_dir)
    counts = out.groupBy("store_id", "sku", "kind").count().toPandas()
    assert (counts[counts["kind"] == "forecast"]["count"] == 7).all()
    assert (counts[counts["kind"] == "history"]["count"] <= 60).all()
    assert out.groupBy("store_id", "sku", "sale_date").count().where("count > 1").count() == 0


def test_status_update_counts_and_missing_parent(spark):
    docs = spark.createDataFrame(
        # Made-up documents: two appointments share manual id 7; the first has no appointment record.
        [("a1", "appointment", None, 7), ("a2", "appointment", ("2024-01-01", "Booked", "x"), 7),
         ("b1", "patient", None, 8)],
        "_id string, entity_type string, appointment struct<date:string,status:string,reason:string>, "
        "manual_id int")
    out = {r["_id"]: r for r in hospital.appointment_status_update(docs, 7, "Completed").collect()}
    assert out["a1"]["appointment"]["status"] == "Completed" and out["a1"]["appointment"]["date"] is None
    assert out["a2"]["appointment"]["status"] == "Booked"
    assert hospital.status_update_counts(docs, 7) == {"matched": 2, "modified": 1}
    remaining = hospital.delete_first_record(docs, 7)
    assert sorted(r["_id"] for r in remaining.collect()) == ["a2", "b1"]


def test_append_appointments_keeps_everything(spark, small_dir):
    from quarry.sources.tables import read_table

    docs = read_table(spark, small_dir, "hospital_docs")
    incoming = spark.createDataFrame([(1, "Dr. A", "2025-01-15", "Check"), (1, "Dr. A", "2025-01-15", "Check")],
                                     "patient_id int, doctor_name string, date string, reason string")
    out = hospital.append_appointments(docs, incoming)
    assert out.count() == docs.count() + 2
    assert out.select("_id").distinct().count() == docs.count() + 2
    new = out.where(F.col("manual_id") == 999).where(F.col("status") == "Scheduled")
    assert new.where(F.col("patient").isNull() & (F.col("entity_type") == "appointment")).count() >= 2


@pytest.mark.parametrize("job,sql", [
    (retail.recursive_forecast_fixed_model_job, retail.RECURSIVE_FORECAST_FIXED_MODEL_SQL),
    (retail.history_with_forecast_job, retail.HISTORY_WITH_FORECAST_SQL)], ids=["recursion", "history"])
def test_forecast_recursion_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", [(retail.promo_uplift_job, retail.PROMO_UPLIFT_SQL),
                                     (retail.stock_cover_job, retail.STOCK_COVER_SQL)], ids=["uplift", "cover"])
def test_retail_reports_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql)
    odd = os.path.join(DATA_DIR, "odd")
    assert_matches_sql(job(spark, odd), duck(odd), sql)
