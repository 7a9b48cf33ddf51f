"""Retail lifecycle: bronze/silver/gold layers of daily store-SKU sales, model
features, the holdout split, the forecast grid and the recursive 7-day forecast.

A *series* is one (store_id, sku).  Gold has one row per (sale_date, store_id,
sku).  Lags are by row position within a series, so calendar gaps are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import weekday
from quarry.session import materialize
from quarry.operators.median import exact_median
from quarry.operators.rank import lag_features, last_n_per_key
from quarry.operators.spread import spread
from quarry.sources.tables import read_table

SERIES = ["store_id", "sku"]
GOLD_KEYS = ["sale_date", "store_id", "sku"]
N_LAGS = 7
HORIZON = 7
HOLDOUT_DAYS = 28
HISTORY_DAYS = 60
LAGS = [f"lag_{i}" for i in range(1, N_LAGS + 1)]
FEATURES = LAGS + ["dayofweek", "month", "on_hand", "promo_count"]

# Coefficients of the fixed linear predictor used to check the forecast recursion.
LINEAR_TEST_MODEL = {
    "intercept": 2.0,
    "lag_1": 0.4, "lag_2": 0.2, "lag_3": 0.05, "lag_4": 0.05, "lag_5": 0.05, "lag_6": 0.05, "lag_7": 0.05,
    "dayofweek": 0.5, "month": 0.1, "on_hand": 0.01, "promo_count": 0.0,
}


# ---------------------------------------------------------------------------
# Layers


def bronze_sales(raw: DataFrame) -> DataFrame:
    """Raw daily sales with a typed date column."""
    return raw.withColumn("sale_date", F.to_date("sale_date"))


def bronze_stock(raw: DataFrame) -> DataFrame:
    return raw.withColumn("snapshot_date", F.to_date("snapshot_date"))


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Rows with a known, non-negative quantity, plus revenue = qty x unit_price."""
    return (bronze.where(F.col("qty").isNotNull() & (F.col("qty") >= 0))
            .withColumn("revenue", F.col("qty").cast("long") * F.col("unit_price").cast("long")))


def daily_rollup(silver: DataFrame) -> DataFrame:
    """Quantity, revenue and promo count per (sale_date, store_id, sku); rows missing a key are dropped."""
    keyed = silver.where(F.col("sale_date").isNotNull() & F.col("store_id").isNotNull() & F.col("sku").isNotNull())
    return spread(keyed, *GOLD_KEYS).groupBy(*GOLD_KEYS).agg(F.sum("qty").cast("long").alias("qty"),
                                                            F.sum("revenue").cast("long").alias("revenue"),
                                                            F.sum("promo").cast("long").alias("promo_count"))


def daily_stock(stock: DataFrame) -> DataFrame:
    """Stock per (date, store, sku): the largest non-NULL count among restated snapshots."""
    dated = stock.withColumnRenamed("snapshot_date", "sale_date")
    return spread(dated, *GOLD_KEYS).groupBy(*GOLD_KEYS).agg(F.max("on_hand").alias("on_hand"))


def attach_inventory(gold: DataFrame, stock: DataFrame) -> DataFrame:
    """Left join daily stock onto the rollup by date, store and SKU."""
    return gold.join(daily_stock(stock), GOLD_KEYS, "left")


def retail_gold(daily: DataFrame, stock: DataFrame) -> DataFrame:
    """Gold table: rollup with stock joined, missing stock filled with the exact median stock.

    The median is over the joined rows' non-NULL stock counts, so it is
    computed after the join.
    """
    joined = materialize(attach_inventory(daily_rollup(silver_sales(bronze_sales(daily))), bronze_stock(stock)))
    m = exact_median(joined, "on_hand")
    on_hand = F.col("on_hand").cast("double")
    filled = on_hand if m is None else F.coalesce(on_hand, F.lit(m))
    return joined.select(*GOLD_KEYS, "qty", "revenue", "promo_count", filled.alias("on_hand"))


def write_layers(daily: DataFrame, stock: DataFrame, root: str) -> DataFrame:
    """Write bronze, silver and gold Parquet layers below ``root``; return gold read back."""
    b_sales, b_stock = bronze_sales(daily), bronze_stock(stock)
    b_sales.write.mode("overwrite").parquet(f"{root}/bronze/sales")
    b_stock.write.mode("overwrite").parquet(f"{root}/bronze/stock")
    spark = daily.sparkSession
    silver = silver_sales(spark.read.parquet(f"{root}/bronze/sales"))
    silver.write.mode("overwrite").parquet(f"{root}/silver/sales")
    joined = attach_inventory(daily_rollup(spark.read.parquet(f"{root}/silver/sales")),
                              spark.read.parquet(f"{root}/bronze/stock"))
    joined.write.mode("overwrite").parquet(f"{root}/gold/_joined")
    joined = spark.read.parquet(f"{root}/gold/_joined")
    m = exact_median(joined, "on_hand")
    on_hand = F.col("on_hand").cast("double")
    gold = joined.select(*GOLD_KEYS, "qty", "revenue", "promo_count",
                         (on_hand if m is None else F.coalesce(on_hand, F.lit(m))).alias("on_hand"))
    gold.write.mode("overwrite").parquet(f"{root}/gold/daily")
    return spark.read.parquet(f"{root}/gold/daily")


# ---------------------------------------------------------------------------
# Features and split


def retail_lag_features(gold: DataFrame) -> DataFrame:
    """Gold rows with lag_1..lag_7 of qty (by position in the series), weekday (Monday = 0) and month.

    The first seven rows of each series lack a lag and are dropped.
    """
    lagged = lag_features(spread(gold, *SERIES), SERIES, "sale_date", "qty", N_LAGS)
    return (lagged.where(F.col(f"lag_{N_LAGS}").isNotNull())
            .select(*GOLD_KEYS, "qty", "promo_count", "on_hand", *LAGS,
                    weekday("sale_date").alias("dayofweek"), F.month("sale_date").alias("month")))


def holdout_cutoff(features: DataFrame, holdout_days: int = HOLDOUT_DAYS):
    """Latest sale_date over all rows minus ``holdout_days`` (a date, or None for no rows)."""
    return features.agg(F.date_sub(F.max("sale_date"), holdout_days)).first()[0]


def time_split(features: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``split``: train up to the global cutoff date, test after it."""
    cutoff = holdout_cutoff(features, holdout_days)
    return features.withColumn("split", F.when(F.col("sale_date") <= F.lit(cutoff), "train").otherwise("test"))


def demand_holdout_split(features: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    return time_split(features, holdout_days).select(*GOLD_KEYS, "split")


# ---------------------------------------------------------------------------
# Forecast support


def series_sizes(gold: DataFrame) -> DataFrame:
    return gold.groupBy(*SERIES).agg(F.count("*").alias("gold_rows"))


def forecast_skipped_series(gold: DataFrame, min_rows: int = N_LAGS) -> DataFrame:
    """Series with fewer than ``min_rows`` gold rows: too short to seed the lags."""
    return series_sizes(gold).where(F.col("gold_rows") < min_rows)


def last_gold_date(gold: DataFrame):
    return gold.agg(F.max("sale_date")).first()[0]


def forecast_grid(gold: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every observed series crossed with the ``horizon`` days after the global last gold date."""
    last = last_gold_date(gold)
    days = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))
    return gold.select(*SERIES).distinct().select(*SERIES, F.explode(days).alias("sale_date"))


def forecast_start(gold: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Start state per series with at least ``n_lags`` rows: its last lags (lag_1 newest) and last on_hand."""
    recent = last_n_per_key(gold, SERIES, [F.col("sale_date").desc()], n_lags)
    state = (recent.groupBy(*SERIES)
             .agg(F.sort_array(F.collect_list(F.struct("sale_date", "qty", "on_hand")), asc=False).alias("_r"),
                  F.count("*").alias("_n"))
             .where(F.col("_n") >= n_lags))
    # get() rather than [i]: the optimizer may evaluate this projection before the size filter.
    return state.select(*SERIES, *[F.get("_r", i)["qty"].cast("double").alias(f"lag_{i + 1}") for i in range(n_lags)],
                        F.get("_r", 0)["on_hand"].alias("on_hand"))


# Exact decimal type of the linear prediction, so that ties round half to even exactly.
_EXACT_PRED = "decimal(30,10)"


def linear_prediction(coefficients: Mapping[str, float], values: Mapping[str, Column]) -> Column:
    """intercept + sum of coefficient x feature, in exact decimal arithmetic."""
    def dec(v) -> Column:
        return F.lit(str(v)).cast(_EXACT_PRED)

    pred = dec(coefficients.get("intercept", 0.0))
    for name, w in coefficients.items():
        if name != "intercept":
            pred = (pred + (dec(w) * values[name].cast(_EXACT_PRED)).cast(_EXACT_PRED)).cast(_EXACT_PRED)
    return pred


def recursive_forecast_fixed_model(gold: DataFrame, coefficients: Mapping[str, float] = LINEAR_TEST_MODEL,
                                   horizon: int = HORIZON) -> DataFrame:
    """Recursive forecast with a linear predictor, computed as one fold per series.

    Each series carries its lags and stock through ``horizon`` steps of a
    higher-order ``aggregate``: predict, round half to even and clamp at 0,
    shift the prediction in as lag_1, and reduce stock by it.  The whole
    recursion runs inside one projection, with no per-day jobs.
    """
    last = last_gold_date(gold)
    start = forecast_start(gold)
    init = F.struct(F.array(*[F.col(l) for l in LAGS]).alias("lags"), F.col("on_hand").cast("double").alias("stock"),
                    F.array().cast("array<struct<sale_date:date,forecast_qty:bigint,on_hand_after:double>>")
                    .alias("out"))

    def step(acc: Column, k: Column) -> Column:
        day = F.date_add(F.lit(last), k)
        values = {f"lag_{i + 1}": F.get(acc["lags"], i) for i in range(N_LAGS)}
        values.update({"dayofweek": weekday(day).cast("double"), "month": F.month(day).cast("double"),
                       "on_hand": acc["stock"], "promo_count": F.lit(0.0)})
        qty = F.greatest(F.lit(0.0), F.bround(linear_prediction(coefficients, values), 0).cast("double"))
        stock = F.greatest(F.lit(0.0), acc["stock"] - qty)
        lags = F.concat(F.array(qty), F.slice(acc["lags"], 1, N_LAGS - 1))
        row = F.struct(day.alias("sale_date"), qty.cast("long").alias("forecast_qty"), stock.alias("on_hand_after"))
        return F.struct(lags.alias("lags"), stock.alias("stock"), F.concat(acc["out"], F.array(row)).alias("out"))

    folded = start.select(*SERIES, F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"].alias("out"))
    return folded.select(*SERIES, F.explode("out").alias("f")).select(
        *SERIES, "f.sale_date", "f.forecast_qty", "f.on_hand_after")


def history_with_forecast(gold: DataFrame, forecast: DataFrame, n: int = HISTORY_DAYS) -> DataFrame:
    """Last ``n`` gold rows of each forecast series (kind history) beside its forecast rows (kind forecast)."""
    forecast_series = forecast.select(*SERIES).distinct()
    history = (last_n_per_key(spread(gold, *SERIES).join(forecast_series, SERIES, "left_semi"), SERIES, [F.col("sale_date").desc()], n)
               .select(*SERIES, "sale_date", "qty", F.lit("history").alias("kind")))
    ahead = forecast.select(*SERIES, "sale_date", F.col("forecast_qty").alias("qty"), F.lit("forecast").alias("kind"))
    return history.unionByName(ahead)


# ---------------------------------------------------------------------------
# Promotion and stock reports


def promo_uplift(gold: DataFrame) -> DataFrame:
    """Per SKU: days with and without a promotion, mean daily quantity of each, and their ratio.

    A gold row is a promotion day when its promo count is positive.  The
    uplift is NULL when either side has no days or the base mean is zero.
    """
    promo = F.col("promo_count") > 0
    stats = gold.groupBy("sku").agg(
        F.count_if(promo).alias("promo_days"), F.count_if(~promo).alias("base_days"),
        F.sum(F.when(promo, F.col("qty"))).alias("_pq"), F.sum(F.when(~promo, F.col("qty"))).alias("_bq"))
    avg_p = F.try_divide(F.col("_pq").cast("double"), F.col("promo_days").cast("double"))
    avg_b = F.try_divide(F.col("_bq").cast("double"), F.col("base_days").cast("double"))
    return stats.select("sku", "promo_days", "base_days", avg_p.alias("avg_qty_promo"), avg_b.alias("avg_qty_base"),
                        F.try_divide(avg_p, F.when(avg_b != 0, avg_b)).alias("uplift"))


def stock_cover(stocked: DataFrame, window: int = HOLDOUT_DAYS) -> DataFrame:
    """Per series: last known stock count and mean daily quantity over its last ``window`` rows, and days of cover.

    ``stocked`` is the daily rollup with stock attached and gaps left NULL, so cover rests on real counts.
    """
    recent = last_n_per_key(stocked, SERIES, [F.col("sale_date").desc()], window)
    stats = recent.groupBy(*SERIES).agg(
        F.max("sale_date").alias("last_date"), F.max(F.when(F.col("on_hand").isNotNull(), F.struct("sale_date", "on_hand")))["on_hand"].cast("double").alias("on_hand"),
        (F.sum("qty").cast("double") / F.count("*")).alias("avg_daily_qty"))
    return stats.withColumn("cover_days", F.try_divide(F.col("on_hand"), F.when(F.col("avg_daily_qty") != 0,
                                                                                 F.col("avg_daily_qty"))))


def promo_calendar_uplift(promotions: DataFrame, rollup: DataFrame) -> DataFrame:
    """Uplift of every promotion period: mean quantity of the rows it covers over that of its SKU's uncovered rows.

    A promotion covers its SKU in all stores on its days, both ends included; without
    an end it never ends.  Sales are summed per SKU and day first, and equal periods
    are joined once, so a popular SKU costs days x different periods, not rows x promotions.
    """
    end = F.coalesce("end_date", F.lit("9999-12-31").cast("date"))
    days = rollup.groupBy("sku", "sale_date").agg(F.sum("qty").alias("_qty"), F.count(F.lit(1)).alias("_rows"))
    periods = (promotions.select(F.col("sku").alias("_sku"), F.col("start_date").alias("_start"), end.alias("_end"))
               .where((F.col("_start") <= F.col("_end")) & F.col("_sku").isNotNull()).distinct())
    covers = (F.col("sku") == F.col("_sku")) & F.col("sale_date").between(F.col("_start"), F.col("_end"))
    mean = F.sum("_qty").cast("double") / F.sum("_rows")
    covered = days.join(periods, covers).groupBy("_sku", "_start", "_end").agg(
        F.sum("_rows").alias("_covered"), mean.alias("promo_qty"))
    base = days.join(periods, covers, "left_anti").groupBy(F.col("sku").alias("_base_sku")).agg(mean.alias("base_qty"))
    same = (F.col("sku") == F.col("_sku")) & (F.col("start_date") == F.col("_start")) & (end == F.col("_end"))
    scored = materialize(
        promotions.join(covered, same, "left").join(base, F.col("sku") == F.col("_base_sku"), "left")
        .select("promo_id", "sku", "start_date", "end_date", "discount_pct",
                F.coalesce("_covered", F.lit(0)).cast("long").alias("promo_rows"), "promo_qty", "base_qty",
                F.try_divide("promo_qty", F.when(F.col("base_qty") != 0, F.col("base_qty"))).alias("uplift")))
    levels = scored.groupBy(F.col("discount_pct").alias("_level")).agg(F.avg("uplift").alias("level_uplift"))
    return scored.join(levels, F.col("discount_pct").eqNullSafe(F.col("_level"))).drop("_level")


# ---------------------------------------------------------------------------
# Jobs


def rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """The gold rows without stock, for jobs that don't need it."""
    return daily_rollup(silver_sales(bronze_sales(read_table(spark, root, "retail_daily"))))


def promo_calendar_uplift_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_calendar_uplift(read_table(spark, root, "promotions"), rollup_job(spark, root))


def gold_job(spark: SparkSession, root: str) -> DataFrame:
    return retail_gold(read_table(spark, root, "retail_daily"), read_table(spark, root, "stock_snapshots"))


def retail_gold_job(spark: SparkSession, root: str) -> DataFrame:
    return gold_job(spark, root)


def retail_lag_features_job(spark: SparkSession, root: str) -> DataFrame:
    return retail_lag_features(gold_job(spark, root))


def demand_holdout_split_job(spark: SparkSession, root: str) -> DataFrame:
    return demand_holdout_split(retail_lag_features(materialize(rollup_job(spark, root)).withColumn("on_hand", F.lit(None).cast("double"))))


def forecast_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_grid(rollup_job(spark, root))


def forecast_skipped_series_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_skipped_series(rollup_job(spark, root))


def recursive_forecast_fixed_model_job(spark: SparkSession, root: str) -> DataFrame:
    return recursive_forecast_fixed_model(gold_job(spark, root))


def promo_uplift_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_uplift(rollup_job(spark, root))


def stock_cover_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_cover(attach_inventory(rollup_job(spark, root), bronze_stock(read_table(spark, root, "stock_snapshots"))))


def history_with_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    gold = gold_job(spark, root)
    # Stored, as the forecast is read twice.
    return history_with_forecast(gold, materialize(recursive_forecast_fixed_model(gold)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

RETAIL_GOLD_CTE = """
silver AS (SELECT *, CAST(qty AS BIGINT) * CAST(unit_price AS BIGINT) AS revenue FROM retail_daily
           WHERE qty IS NOT NULL AND qty >= 0),
rollup AS (SELECT sale_date, store_id, sku, CAST(SUM(qty) AS BIGINT) AS qty, CAST(SUM(revenue) AS BIGINT) AS revenue,
                  CAST(SUM(promo) AS BIGINT) AS promo_count
           FROM silver WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL GROUP BY 1, 2, 3),
stock AS (SELECT snapshot_date, store_id, sku, max(on_hand) AS on_hand FROM stock_snapshots GROUP BY 1, 2, 3),
joined AS (SELECT r.*, s.on_hand FROM rollup r LEFT JOIN stock s
           ON r.sale_date = s.snapshot_date AND r.store_id = s.store_id AND r.sku = s.sku),
gold AS (SELECT sale_date, store_id, sku, qty, revenue, promo_count,
                coalesce(CAST(on_hand AS DOUBLE), (SELECT quantile_cont(on_hand, 0.5) FROM joined)) AS on_hand
         FROM joined)
"""

RETAIL_GOLD_SQL = "WITH " + RETAIL_GOLD_CTE + "SELECT * FROM gold"

_LAG_COLS = ", ".join(f"lag(qty, {i}) OVER w AS lag_{i}" for i in range(1, N_LAGS + 1))

RETAIL_FEATURES_CTE = RETAIL_GOLD_CTE + f""",
lagged AS (SELECT sale_date, store_id, sku, qty, promo_count, on_hand, {_LAG_COLS},
                  CAST(isodow(sale_date) - 1 AS INTEGER) AS dayofweek, CAST(month(sale_date) AS INTEGER) AS month
           FROM gold WINDOW w AS (PARTITION BY store_id, sku ORDER BY sale_date)),
features AS (SELECT * FROM lagged WHERE lag_{N_LAGS} IS NOT NULL)
"""

RETAIL_LAG_FEATURES_SQL = "WITH " + RETAIL_FEATURES_CTE + "SELECT * FROM features"

DEMAND_HOLDOUT_SPLIT_SQL = "WITH " + RETAIL_FEATURES_CTE + f"""
SELECT sale_date, store_id, sku,
       CASE WHEN sale_date <= (SELECT max(sale_date) FROM features) - INTERVAL {HOLDOUT_DAYS} DAY
            THEN 'train' ELSE 'test' END AS split
FROM features"""

FORECAST_GRID_SQL = "WITH " + RETAIL_GOLD_CTE + f"""
SELECT s.store_id, s.sku, CAST((SELECT max(sale_date) FROM gold) + CAST(d.k AS INTEGER) AS DATE) AS sale_date
FROM (SELECT DISTINCT store_id, sku FROM gold) s, (SELECT unnest(range(1, {HORIZON + 1})) AS k) d"""

FORECAST_SKIPPED_SERIES_SQL = "WITH " + RETAIL_GOLD_CTE + f"""
SELECT store_id, sku, COUNT(*) AS gold_rows FROM gold GROUP BY 1, 2 HAVING COUNT(*) < {N_LAGS}"""

# Half-to-even rounding of a DECIMAL prediction ``p`` to a whole number.
_HALF_EVEN = ("CASE WHEN p - floor(p) > 0.5 THEN floor(p) + 1 WHEN p - floor(p) < 0.5 THEN floor(p) "
              "WHEN floor(p) % 2 = 0 THEN floor(p) ELSE floor(p) + 1 END")

_D = "DECIMAL(30,10)"


def _linear_sql(coefficients: Mapping[str, float]) -> str:
    terms = {f"lag_{i}": f"l{i}" for i in range(1, N_LAGS + 1)}
    terms.update({"dayofweek": "CAST(isodow(d) - 1 AS DOUBLE)", "month": "CAST(month(d) AS DOUBLE)",
                  "on_hand": "stock", "promo_count": "0.0"})
    parts = [f"CAST('{coefficients.get('intercept', 0.0)}' AS {_D})"]
    for name, w in coefficients.items():
        if name != "intercept":
            parts.append(f"CAST(CAST('{w}' AS {_D}) * CAST({terms[name]} AS {_D}) AS {_D})")
    return " + ".join(parts)


RECURSIVE_FORECAST_FIXED_MODEL_SQL = "WITH RECURSIVE " + RETAIL_GOLD_CTE + f""",
last AS (SELECT max(sale_date) AS l FROM gold),
ranked AS (SELECT store_id, sku, qty, on_hand,
                  row_number() OVER (PARTITION BY store_id, sku ORDER BY sale_date DESC) AS rn FROM gold),
start AS (SELECT store_id, sku, {", ".join(f"CAST(max(qty) FILTER (WHERE rn = {i}) AS DOUBLE) AS l{i}" for i in range(1, N_LAGS + 1))},
                 CAST(max(on_hand) FILTER (WHERE rn = 1) AS DOUBLE) AS stock
          FROM ranked WHERE rn <= {N_LAGS} GROUP BY 1, 2 HAVING COUNT(*) >= {N_LAGS}),
rec AS (
  SELECT store_id, sku, 0 AS k, {", ".join(f"l{i}" for i in range(1, N_LAGS + 1))}, stock, CAST(NULL AS DOUBLE) AS q
  FROM start
  UNION ALL
  SELECT store_id, sku, k, q2 AS l1, {", ".join(f"l{i - 1} AS l{i}" for i in range(2, N_LAGS + 1))},
         greatest(0.0, stock - q2) AS stock, q2 AS q
  FROM (SELECT *, greatest(0.0, CAST({_HALF_EVEN} AS DOUBLE)) AS q2
        FROM (SELECT *, {_linear_sql(LINEAR_TEST_MODEL)} AS p
              FROM (SELECT store_id, sku, k + 1 AS k, {", ".join(f"l{i}" for i in range(1, N_LAGS + 1))}, stock,
                           CAST((SELECT l FROM last) + CAST(k + 1 AS INTEGER) AS DATE) AS d
                    FROM rec WHERE k < {HORIZON}))))
SELECT store_id, sku, CAST((SELECT l FROM last) + CAST(k AS INTEGER) AS DATE) AS sale_date,
       CAST(q AS BIGINT) AS forecast_qty, stock AS on_hand_after
FROM rec WHERE k >= 1"""

_RECURSION_CTES = RECURSIVE_FORECAST_FIXED_MODEL_SQL[:RECURSIVE_FORECAST_FIXED_MODEL_SQL.rindex("\nSELECT ")]

HISTORY_WITH_FORECAST_SQL = _RECURSION_CTES + """,
fc AS (SELECT store_id, sku, CAST((SELECT l FROM last) + CAST(k AS INTEGER) AS DATE) AS sale_date,
              CAST(q AS BIGINT) AS qty FROM rec WHERE k >= 1),
hist AS (SELECT g.store_id, g.sku, g.sale_date, g.qty,
                row_number() OVER (PARTITION BY g.store_id, g.sku ORDER BY g.sale_date DESC) AS rn
         FROM gold g JOIN start s ON g.store_id = s.store_id AND g.sku = s.sku)
SELECT store_id, sku, sale_date, qty, 'history' AS kind FROM hist WHERE rn <= 60
UNION ALL
SELECT store_id, sku, sale_date, qty, 'forecast' AS kind FROM fc"""


PROMO_UPLIFT_SQL = "WITH " + RETAIL_GOLD_CTE + """,
s AS (SELECT sku, COUNT(*) FILTER (WHERE promo_count > 0) AS promo_days,
             COUNT(*) FILTER (WHERE promo_count <= 0) AS base_days,
             SUM(qty) FILTER (WHERE promo_count > 0) AS pq, SUM(qty) FILTER (WHERE promo_count <= 0) AS bq
      FROM gold GROUP BY sku)
SELECT sku, promo_days, base_days,
       CASE WHEN promo_days > 0 THEN CAST(pq AS DOUBLE) / promo_days END AS avg_qty_promo,
       CASE WHEN base_days > 0 THEN CAST(bq AS DOUBLE) / base_days END AS avg_qty_base,
       CASE WHEN promo_days > 0 AND base_days > 0 AND bq <> 0
            THEN (CAST(pq AS DOUBLE) / promo_days) / (CAST(bq AS DOUBLE) / base_days) END AS uplift
FROM s"""

STOCK_COVER_SQL = "WITH " + RETAIL_GOLD_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, sku ORDER BY sale_date DESC) AS rn FROM joined),
s AS (SELECT store_id, sku, max(sale_date) AS last_date, CAST(arg_max(on_hand, sale_date) AS DOUBLE) AS on_hand,
             CAST(SUM(qty) AS DOUBLE) / COUNT(*) AS avg_daily_qty
      FROM r WHERE rn <= 28 GROUP BY store_id, sku)
SELECT store_id, sku, last_date, on_hand, avg_daily_qty,
       CASE WHEN avg_daily_qty <> 0 THEN on_hand / avg_daily_qty END AS cover_days
FROM s"""


PROMO_CALENDAR_UPLIFT_SQL = "WITH " + RETAIL_GOLD_CTE + """,
covered AS (SELECT p.promo_id, COUNT(r.sku) AS n, AVG(r.qty) AS q FROM promotions p
            LEFT JOIN rollup r ON r.sku = p.sku AND r.sale_date >= p.start_date
                              AND (p.end_date IS NULL OR r.sale_date <= p.end_date) GROUP BY 1),
base AS (SELECT sku, AVG(qty) AS q FROM rollup r WHERE NOT EXISTS (
           SELECT 1 FROM promotions p WHERE p.sku = r.sku AND r.sale_date >= p.start_date
                                        AND (p.end_date IS NULL OR r.sale_date <= p.end_date)) GROUP BY 1),
u AS (SELECT p.*, c.n AS promo_rows, c.q AS promo_qty, b.q AS base_qty,
             CASE WHEN b.q <> 0 THEN c.q / b.q END AS uplift
      FROM promotions p JOIN covered c ON p.promo_id = c.promo_id LEFT JOIN base b ON p.sku = b.sku)
SELECT promo_id, sku, start_date, end_date, discount_pct, promo_rows, promo_qty, base_qty, uplift,
       AVG(uplift) OVER (PARTITION BY discount_pct) AS level_uplift
FROM u"""
