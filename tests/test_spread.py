"""Large tables are grouped and joined in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import spread
from quarry.plans import retail


def most_rows_in_a_task(df):
    return df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).max()


def days(spark, n):
    return spark.range(n).select(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 100).cast("int")).alias("sale_date"),
                                 F.concat(F.lit("s"), F.floor(F.col("id") / 100).cast("string")).alias("store_id"), F.concat(F.lit("k"), (F.col("id") % 7).cast("string")).alias("sku"),
                                 F.lit(2).alias("qty"), F.lit(3).alias("revenue"), F.lit(0).alias("promo"))


def test_a_task_gets_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_A_TASK", 500)
    for n in (5_000, 20_000):
        sales = days(spark, n)
        stock = sales.select(F.col("sale_date").alias("snapshot_date"), "store_id", "sku", F.lit(7).alias("on_hand"))
        gold = retail.attach_inventory(retail.daily_rollup(sales), stock)
        assert most_rows_in_a_task(gold) < 1_000
        assert gold.agg(F.count("*"), F.sum("qty"), F.sum("on_hand")).first() == (n, 2 * n, 7 * n)


def test_series_are_dealt_over_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_A_TASK", 500)
    gold = days(spark, 20_000).select("sale_date", "store_id", F.concat("store_id", F.lit("k")).alias("sku"), "qty", F.lit(0).alias("promo_count"), F.lit(7.0).alias("on_hand"))
    features = retail.retail_lag_features(gold)
    assert most_rows_in_a_task(features) < 1_500 and features.count() == 200 * 93
    ahead = retail.recursive_forecast_fixed_model(gold)
    both = retail.history_with_forecast(gold, ahead)
    assert most_rows_in_a_task(both.where("kind = 'history'")) < 1_500 and both.count() == 200 * 67


def test_small_tables_stay_as_they_are(spark):
    sales = days(spark, 1_000)
    assert spread.spread(sales, "store_id") is sales


def test_a_large_table_gets_tasks_of_a_quarter_million_rows_at_most(spark):
    parts = spread.spread(spark.range(1_200_000), "id").groupBy(F.spark_partition_id()).count()
    assert parts.agg(F.sum("count"), F.max("count") <= 250_000).first() == (1_200_000, True)
