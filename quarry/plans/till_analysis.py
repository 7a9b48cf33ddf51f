"""Analyses of till lines beyond revenue: products bought together, implausible prices, and how
sales of a category follow the temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_sum
from quarry.functions.text import key_text
from quarry.operators.clean import dedupe_rows
from quarry.plans.sales import (SALE_COLUMNS, VALID_TILL_LINES_CTE, assign_city, daily_weather_by_city, line_amount,
                                valid_lines)
from quarry.session import fresh_subdir, materialize
from quarry.sources.tables import read_table

BASKET = ["customer_id", "day"]


def frequently_bought_together(pos: DataFrame, block: int = 1000) -> DataFrame:
    """How often two products share a basket: all that one customer buys on one day.

    ``lift`` compares that with what chance would give.  Every pair and basket
    counts.  A basket of more than ``block`` products is cut into that many
    blocks of products, whose pairs are formed by different tasks.
    """
    lines = valid_lines(pos).where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    items = materialize(lines.select("customer_id", F.to_date("sold_ts").alias("day"), "product_id").distinct())
    sizes = materialize(items.groupBy(*BASKET).count())
    blocks = F.ceil(F.col("count") / block).cast("int")
    large = sizes.where(F.col("count") > block).select(*BASKET, blocks.alias("_blocks"))
    parted = (items.join(large, BASKET, "left").fillna(1, ["_blocks"])
              .withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks").cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = parted.select(*BASKET, F.col("product_id").alias("product_a"), F.col("_own").alias("_a"), others.alias("_b"))
    right = parted.select(*BASKET, F.col("product_id").alias("product_b"), F.col("_own").alias("_b"), others.alias("_a"))
    pairs = (left.join(right, [*BASKET, "_a", "_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")))
    for side in ("a", "b"):
        held = items.groupBy(F.col("product_id").alias(f"product_{side}")).agg(F.count("*").alias(f"baskets_{side}"))
        pairs = pairs.join(held, f"product_{side}")
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                        (F.col("baskets_together") * F.lit(float(sizes.count())) / chance).alias("lift"))


def _without_nan(pos: DataFrame) -> DataFrame:
    return pos.select(*SALE_COLUMNS).withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("quantity", "price")})


def usual_prices(pos: DataFrame) -> DataFrame:
    """Exact median price of each product over its distinct lines with a positive price.

    Equal prices are counted before the shuffle by product, so a task sorts a
    product's different prices, not its lines.
    """
    lines = dedupe_rows(_without_nan(pos).where("product_id IS NOT NULL AND price > 0"))
    prices = lines.groupBy("product_id", "price").agg(F.count("*").alias("_lines"))
    product = Window.partitionBy("product_id")
    ranked = (prices.withColumn("_upto", F.sum("_lines").over(product.orderBy("price")))
              .withColumn("_all", F.sum("_lines").over(product)))
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("price")))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col("price")))
    return ranked.groupBy("product_id").agg(((lower + upper) / 2).alias("usual_price"))


def split_by_price(pos: DataFrame, factor: float = 10.0) -> tuple[DataFrame, DataFrame]:
    """Plausible till lines, repeats included, and the distinct implausible ones.

    A line is implausible when its price is above ``factor`` times its product's
    usual price, or below the usual price divided by ``factor``.  NaN becomes NULL.
    """
    priced = _without_nan(pos).join(usual_prices(pos), "product_id", "left")
    price, usual = F.col("price"), F.col("usual_price")
    odd = F.coalesce((price > 0) & ((price > usual * factor) | (price * factor < usual)), F.lit(False))
    implausible = dedupe_rows(priced.where(odd)).select(
        "sale_id", "product_id", "store_id", "quantity", "price", "sold_at", "usual_price")
    return priced.where(~odd).select(*SALE_COLUMNS), implausible


def weather_sales_effect(pos: DataFrame, products: DataFrame, payloads: DataFrame, store_cities: DataFrame,
                         default_city: str) -> DataFrame:
    """How a category's daily revenue in a city follows the day's mean temperature.

    Both are taken relative to their means in that city, over all city-days with
    sales and weather; days on which a category sells nothing count as 0.  Those
    days are never made into rows: they enter through the number of days.
    """
    lines = assign_city(valid_lines(pos), store_cities, default_city)
    catalog = products.select("product_id", key_text("category").alias("category_key"), F.lit(True).alias("_known"))
    daily = materialize(lines.join(catalog, "product_id", "left")
                        .groupBy(F.to_date("sold_ts").alias("day"), "city", "_known", "category_key")
                        .agg(exact_sum(line_amount()).alias("y")))
    weather = daily_weather_by_city(payloads).select(F.col("weather_date").alias("day"), "city", F.col("avg_temp_c").alias("x"))
    days = materialize(daily.select("day", "city").distinct().join(weather.where("x IS NOT NULL"), ["day", "city"]))
    cities = days.groupBy("city").agg(F.count("*").alias("_days"), F.avg("x").alias("_mean"), (F.min("x") < F.max("x")).alias("_varies"))
    dx = F.col("x") - F.col("_mean")
    # One row: all categories share the city-days.
    total = days.join(cities, "city").agg(F.count("*").alias("n"), F.sum(dx * dx).alias("xx"), F.max("_varies").alias("varies")).first()

    in_city = (daily.where("_known").join(days, ["day", "city"]).join(cities, "city").groupBy("category_key", "city", "_days")
               .agg(exact_sum("y").alias("_sum"), F.sum(F.col("y") * F.col("y")).alias("_squares"), F.sum(dx * F.col("y")).alias("_xy"),
                    (F.min("y") < F.max("y")).alias("_differ"), F.count("*").alias("_sold")))
    sums = in_city.groupBy("category_key").agg(
        exact_sum("_sum").alias("revenue"), F.sum("_xy").alias("xy"),
        F.sum(F.col("_squares") - F.col("_sum") * F.col("_sum") / F.col("_days")).alias("yy"),
        F.max(F.col("_differ") | (F.col("_sold") < F.col("_days"))).alias("_y_varies"))
    keys = daily.where("_known").select(F.col("category_key").alias("_key")).distinct()
    xx, xy = F.lit(total["xx"]).cast("double"), F.coalesce("xy", F.lit(0.0))
    slope = F.when(F.lit(bool(total["varies"])), xy / xx)
    return keys.join(sums, F.col("_key").eqNullSafe(F.col("category_key")), "left").select(
        F.col("_key").alias("category_key"), F.lit(total["n"]).cast("long").alias("city_days"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), slope.alias("revenue_per_degree"),
        F.when(F.col("_y_varies") & F.lit(bool(total["varies"])), xy / F.sqrt(xx * F.col("yy"))).alias("correlation"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables


def frequently_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return frequently_bought_together(read_table(spark, root, "pos_sales"))


def implausible_till_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Write plausible till lines, which revenue reports read, and quarantine the others; returns these."""
    return write_by_price(read_table(spark, root, "pos_sales"), fresh_subdir(spark, "till-prices"))


def write_by_price(pos: DataFrame, folder: str, factor: float = 10.0) -> DataFrame:
    """Write till lines to ``folder``/plausible and ``folder``/quarantine; returns the quarantined ones."""
    plausible, implausible = split_by_price(pos, factor)
    plausible.write.parquet(f"{folder}/plausible")
    implausible.write.parquet(f"{folder}/quarantine")
    return pos.sparkSession.read.schema(implausible.schema).parquet(f"{folder}/quarantine")


# ---------------------------------------------------------------------------
# Reference SQL

FREQUENTLY_BOUGHT_TOGETHER_SQL = "WITH " + VALID_TILL_LINES_CTE + """,
items AS (SELECT DISTINCT customer_id, CAST(sold_ts AS DATE) AS day, product_id FROM timed
          WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
held AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS together
          FROM items a JOIN items b USING (customer_id, day) WHERE a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, together AS baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       CAST(together AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, day FROM items)) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b"""

IMPLAUSIBLE_TILL_PRICES_SQL = """
WITH lines AS (SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price,
                                          CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity) FROM pos_sales),
usual AS (SELECT product_id, median(price) AS usual_price FROM lines WHERE price > 0 AND product_id IS NOT NULL GROUP BY 1)
SELECT sale_id, product_id, store_id, quantity, price, sold_at, usual_price FROM lines JOIN usual USING (product_id)
WHERE price > 0 AND (price > 10 * usual_price OR 10 * price < usual_price)"""
