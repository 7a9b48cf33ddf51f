"""Demand model laws with the specified settings (200 trees, rate 0.1, depth 3, seed 42)."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from quarry.plans import forecast, retail


def test_model_laws_and_reload(spark, small_dir, scratch_dir):
    gold = retail.gold_job(spark, small_dir).persist()
    split = forecast.split_features(gold).persist()
    model = forecast.fit_on_train(split)
    preds = forecast.demand_holdout_predictions(split, model).persist()
    rows = preds.collect()
    assert rows and all(math.isfinite(r["prediction"]) for r in rows)
    test = split.where(F.col("split") == "test")
    base = test.agg(F.sqrt(F.avg((F.col("qty") - F.col("lag_1")) ** 2))).first()[0]
    metrics = forecast.demand_model_evaluation(split, model).first()
    assert metrics["n_test"] == len(rows) and metrics["rmse"] <= base
    path = os.path.join(scratch_dir, "model")
    forecast.persist_model(model, path)
    again = forecast.demand_holdout_predictions(split, forecast.load_model(path))
    assert sorted(r["prediction"] for r in again.collect()) == sorted(r["prediction"] for r in rows)
    ahead = forecast.recursive_forecast(model, gold)
    per_series = ahead.groupBy("store_id", "sku").count()
    assert per_series.where("count <> 7").count() == 0
    assert per_series.count() == retail.forecast_start(gold).count()
    assert ahead.where(F.col("forecast_qty") < 0).count() == 0
