"""Demand model: one global gradient-boosted tree regression over all series,
its holdout predictions and accuracy, and the recursive 7-day forecast.

The model follows the retail notebook's settings: 200 trees, learning rate
0.1, depth 3, seed 42, on lags 1..7, weekday, month, stock and promo count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_sum
from quarry.functions.time import weekday
from quarry.operators.boosting import BoostedTrees, fit_boosted_trees
from quarry.plans.retail import (FEATURES, GOLD_KEYS, HORIZON, LAGS, N_LAGS, SERIES, forecast_start, gold_job,
                                 last_gold_date, retail_lag_features, time_split)
from quarry.session import fresh_subdir, store

# Floor of the denominator of the absolute percentage error (machine epsilon).
EPSILON = 2.220446049250313e-16


def train_demand_model(train: DataFrame, n_trees: int = 200, learning_rate: float = 0.1, depth: int = 3, seed: int = 42,
                       features=FEATURES) -> BoostedTrees:
    """Fit the global model on training rows (target ``qty``)."""
    return fit_boosted_trees(store(train.select(*features, "qty"), "demand-train"), features, "qty", n_trees, learning_rate, depth, seed)


def score(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """Predictions for feature rows, one step ahead from their true lags."""
    return model.transform(df)


def regression_metrics(df: DataFrame, label: str = "qty", prediction: str = "prediction") -> DataFrame:
    """One row: row count, MAPE (a fraction, denominator floored at epsilon) and RMSE."""
    err = F.col(label).cast("double") - F.col(prediction)
    ape = F.abs(err) / F.greatest(F.abs(F.col(label).cast("double")), F.lit(EPSILON))
    return df.agg(F.count("*").alias("n_test"), F.avg(ape).alias("mape"), F.sqrt(F.avg(err * err)).alias("rmse"))


def split_features(gold: DataFrame) -> DataFrame:
    return time_split(retail_lag_features(gold))


def fit_on_train(split: DataFrame, **params) -> BoostedTrees:
    return train_demand_model(split.where(F.col("split") == "train"), **params)


def demand_holdout_predictions(split: DataFrame, model: BoostedTrees) -> DataFrame:
    test = split.where(F.col("split") == "test")
    return score(model, test).select(*GOLD_KEYS, "qty", "prediction")


def accuracy_by_series(scored: DataFrame) -> DataFrame:
    """Summed absolute error over summed demand of each series, for the model and for repeating recent sales.

    ``scored`` holds ``qty``, ``prediction``, ``lag_1`` and ``lag_7``.  ``best`` names the
    smallest error, ties going to the simpler way.  A series without demand has NULLs.
    """
    ways = {"lag_1": "lag_1", "lag_7": "lag_7", "model": "prediction"}
    total = F.col("total_qty")
    error = lambda c: exact_sum(F.abs(F.col("qty") - F.col(c).cast("double")))
    sums = scored.groupBy(*SERIES).agg(F.count("*").alias("test_rows"), F.sum("qty").cast("long").alias("total_qty"),
                                       *[error(c).alias(f"{way}_error") for way, c in ways.items()])
    rates = sums.withColumns({f"{way}_error": F.when(total != 0, F.col(f"{way}_error") / total) for way in ways})
    least = F.least(*[F.col(f"{way}_error") for way in ways])
    best = F.coalesce(*[F.when(F.col(f"{way}_error") == least, F.lit(way)) for way in ways])
    return rates.select(*SERIES, "test_rows", "total_qty", "model_error", "lag_1_error", "lag_7_error", best.alias("best"))


def demand_model_evaluation(split: DataFrame, model: BoostedTrees) -> DataFrame:
    metrics = regression_metrics(demand_holdout_predictions(split, model))
    n_train = split.where(F.col("split") == "train").agg(F.count("*").alias("n_train"))
    return (n_train.withColumn("_k", F.lit(1)).join(metrics.withColumn("_k", F.lit(1)), "_k")
            .select("n_train", "n_test", "mape", "rmse"))


def recursive_forecast(model: BoostedTrees, gold: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each series with enough history ``horizon`` days past the last gold date.

    Each day predicts from the current lags with promo count 0, rounds half to
    even and clamps at 0, shifts the forecast in as lag_1 and reduces stock.
    The loop runs over days, never over series: every round is one
    ``transform`` over one state row per series, and forecasts accumulate in
    an array column so the state stays a single narrow chain.
    """
    last = last_gold_date(gold)
    state = forecast_start(gold).withColumn("on_hand", F.col("on_hand").cast("double")).withColumn(
        "_out", F.array().cast("array<struct<sale_date:date,forecast_qty:bigint>>"))
    for k in range(1, horizon + 1):
        day = F.date_add(F.lit(last), k)
        feats = state.withColumns({"dayofweek": weekday(day), "month": F.month(day), "promo_count": F.lit(0.0)})
        pred = model.transform(feats)
        qty = F.greatest(F.lit(0.0), F.bround(F.col("prediction"), 0))
        shifted = {"lag_1": qty}
        shifted.update({f"lag_{i}": F.col(f"lag_{i - 1}") for i in range(2, N_LAGS + 1)})
        state = pred.select(
            *SERIES, *[shifted[l].alias(l) for l in LAGS],
            F.greatest(F.lit(0.0), F.col("on_hand") - qty).alias("on_hand"),
            F.concat(F.col("_out"), F.array(F.struct(day.alias("sale_date"),
                                                     qty.cast("long").alias("forecast_qty")))).alias("_out"))
    return state.select(*SERIES, F.explode("_out").alias("f")).select(*SERIES, "f.sale_date", "f.forecast_qty")


def persist_model(model: BoostedTrees, path: str) -> None:
    model.save(path)


def load_model(path: str) -> BoostedTrees:
    return BoostedTrees.load(path)


# ---------------------------------------------------------------------------
# Jobs.  Each fits its model and saves it in the shared folder.


def _fitted(spark: SparkSession, split: DataFrame) -> BoostedTrees:
    path = fresh_subdir(spark, "demand-model")
    persist_model(fit_on_train(split), path)
    return load_model(path)


def demand_holdout_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    split = split_features(gold_job(spark, root))
    return demand_holdout_predictions(split, _fitted(spark, split))


def demand_model_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    split = split_features(gold_job(spark, root))
    return demand_model_evaluation(split, _fitted(spark, split))


def forecast_accuracy_by_series_job(spark: SparkSession, root: str) -> DataFrame:
    split = split_features(gold_job(spark, root))
    return accuracy_by_series(score(_fitted(spark, split), split.where(F.col("split") == "test")))


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    gold = gold_job(spark, root)
    split = split_features(gold)
    return recursive_forecast(_fitted(spark, split), gold)
