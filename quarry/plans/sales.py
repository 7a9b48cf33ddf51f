"""Till (point-of-sale) jobs: cleaning, validity, monthly and dimensional revenue,
data-quality reports, the constrained sale-line load and the weather-enriched load.

A *valid line* is a till line that survives removal of exact repeats and has a
positive quantity, a positive price and (where a date is needed) a ``sold_at``
that parses strictly as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import EXACT, exact_sum
from quarry.functions.parse import is_whole, parse_timestamp
from quarry.functions.time import period_key, utc_date_of_epoch
from quarry.functions.text import key_text
from quarry.functions.weather import city_key, is_successful, kelvin_to_celsius, with_payload
from quarry.operators.clean import dedupe_keep_first, dedupe_rows, fill_constants
from quarry.operators.constraints import Rule, failed_rules
from quarry.operators.median import approx_median, exact_median
from quarry.operators.rank import top_k
from quarry.session import store
from quarry.sources.schemas import POS_SALES
from quarry.sources.tables import ORDER_FILE, ORDER_ROW, read_table

SALE_COLUMNS = POS_SALES.fieldNames()

# ---------------------------------------------------------------------------
# Valid lines


def valid_lines(pos: DataFrame, require_time: bool = True) -> DataFrame:
    """Distinct till rows with quantity > 0 and price > 0 (and a strictly parsed ``sold_at``).

    Adds ``sold_ts`` (timestamp_ntz) when ``require_time``.  The cheap filters
    run before de-duplicating, which shrinks the shuffle; the time parse runs
    after it, on fewer rows and in the shuffle's parallel tasks.  All steps act
    on whole rows, so the order does not change the result.
    """
    out = dedupe_rows(pos.select(*SALE_COLUMNS).where((F.col("quantity") > 0) & (F.col("price") > 0)))
    if require_time:
        out = out.withColumn("sold_ts", parse_timestamp("sold_at")).where(F.col("sold_ts").isNotNull())
    return out


def line_amount() -> F.Column:
    return F.col("quantity") * F.col("price")


# ---------------------------------------------------------------------------
# Revenue reports


def monthly_revenue(pos: DataFrame) -> DataFrame:
    """Revenue (sum of quantity x price) of valid lines per calendar month, oldest first."""
    lines = valid_lines(pos)
    return (lines.groupBy(period_key("sold_ts", "month").alias("month"))
            .agg(exact_sum(line_amount()).alias("revenue"))
            .orderBy("month"))


def monthly_avg_order_value(pos: DataFrame) -> DataFrame:
    """Orders (distinct sale ids), revenue and revenue per order of valid lines per month."""
    lines = valid_lines(pos).withColumn("month", period_key("sold_ts", "month"))
    # Per (month, sale) first, so the distinct count is a plain count afterwards.
    per_order = lines.groupBy("month", "sale_id").agg(F.sum(line_amount().cast(EXACT)).alias("_dec"))
    out = per_order.groupBy("month").agg(F.count("*").alias("orders"),
                                         F.sum("_dec").cast("double").alias("revenue"))
    return (out.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
            .orderBy("month"))


def sales_by_product(pos: DataFrame) -> DataFrame:
    """Sum of quantity x price per product over every line as recorded; NULL product is a group."""
    return pos.groupBy("product_id").agg(exact_sum(line_amount()).alias("total_sales"))


def top_spenders(pos: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest total spend over every line as recorded."""
    spend = (pos.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(exact_sum(line_amount()).alias("total_spent"))
             .where(F.col("total_spent").isNotNull()))
    return top_k(spend, [F.col("total_spent").desc(), F.col("customer_id").asc()], k)


def price_deviation(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Price charged minus catalog base price, for every line of a known product."""
    cat = products.select("product_id", "base_price")
    joined = pos.select("sale_id", "product_id", "price").join(cat, "product_id", "inner")
    return joined.select("sale_id", "product_id", "price", "base_price",
                         (F.col("price") - F.col("base_price").cast("double")).alias("deviation"))


def revenue_by_dimension(pos: DataFrame, key: str) -> DataFrame:
    """Lines and revenue of valid lines per non-NULL value of ``key`` (channel, payment method)."""
    lines = valid_lines(pos, require_time=False).where(F.col(key).isNotNull())
    return lines.groupBy(key).agg(F.count("*").alias("lines"), exact_sum(line_amount()).alias("revenue"))


def revenue_by_channel(pos: DataFrame) -> DataFrame:
    return revenue_by_dimension(pos, "channel_id")


def revenue_by_payment_method(pos: DataFrame) -> DataFrame:
    return revenue_by_dimension(pos, "payment_method_id")


def category_monthly_sales(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue of valid lines per month and catalog category (trimmed, lower-cased)."""
    lines = valid_lines(pos)
    cat = products.select("product_id", key_text("category").alias("category_key"))
    joined = lines.join(cat, "product_id", "inner")
    return (joined.groupBy(period_key("sold_ts", "month").alias("month"), "category_key")
            .agg(exact_sum("quantity").alias("units"), exact_sum(line_amount()).alias("revenue"))
            .orderBy(F.col("month"), F.col("category_key").asc_nulls_last()))


def customer_city_revenue(pos: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue of valid lines per customer city key.

    ``customers`` are cleaned customer rows; a customer id present on several
    identical rows counts once.
    """
    cities = customers.select("customer_id", key_text("city").alias("city_key")).dropDuplicates()
    lines = valid_lines(pos, require_time=False)
    joined = lines.join(cities, "customer_id", "inner")
    return joined.groupBy("city_key").agg(F.count("*").alias("lines"),
                                          F.count_distinct("customer_id").alias("customers"),
                                          exact_sum(line_amount()).alias("revenue"))


def hourly_sales_profile(pos: DataFrame) -> DataFrame:
    """Lines and revenue of valid lines per weekday (Monday = 0) and hour of the till's local time."""
    lines = valid_lines(pos)
    return (lines.groupBy(F.weekday(F.to_date("sold_ts")).alias("weekday"), F.hour("sold_ts").alias("hour"))
            .agg(F.count("*").alias("lines"), exact_sum(line_amount()).alias("revenue"))
            .orderBy("weekday", "hour"))


# ---------------------------------------------------------------------------
# Data-quality reports


def duplicate_sale_ids(pos: DataFrame) -> DataFrame:
    """Sale ids on two or more lines: total lines and number of different full rows."""
    per_row = pos.groupBy(*SALE_COLUMNS).agg(F.count("*").alias("_n"))
    per_sale = per_row.groupBy("sale_id").agg(F.sum("_n").alias("row_count"), F.count("*").alias("distinct_rows"))
    return per_sale.where(F.col("row_count") > 1)


def orphan_sale_products(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Non-NULL product ids on till lines that the catalog lacks, with their line counts."""
    counts = pos.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("line_count"))
    return counts.join(products.select("product_id"), "product_id", "left_anti")


def _known_products(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with ``_known``: product id present in the catalog (ids there are unique)."""
    cat = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    return pos.join(cat, "product_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def sale_line_rules(customer_known: bool = False) -> list[Rule]:
    """Row rules of the sale-line table, in reporting order."""
    q, p = F.col("quantity"), F.col("price")
    rules = [
        Rule("quantity_positive", q.isNotNull() & ~F.isnan(q) & is_whole(q) & (q > 0)),
        Rule("price_non_negative", p.isNotNull() & ~F.isnan(p) & (p >= 0)),
        Rule("sold_at_valid", parse_timestamp("sold_at").isNotNull()),
        Rule("product_known", F.col("product_id").isNotNull() & F.col("_known")),
    ]
    if customer_known:
        rules.append(Rule("customer_known", F.col("customer_id").isNull() | F.col("_customer_known")))
    return rules


def sales_rule_violations(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Every line breaking a row rule, with the names of all rules it breaks."""
    checked = _known_products(pos, products).withColumn("failed_rules", failed_rules(sale_line_rules()))
    return checked.where(F.size("failed_rules") > 0).select("sale_id", "failed_rules")


def sales_mart_load(pos_ordered: DataFrame, products: DataFrame, shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split till lines into (accepted sale-line rows, rejected rows with reasons).

    ``pos_ordered`` carries input order (file, row).  A line is rejected when
    it breaks a row rule, references an unknown product or customer, or
    repeats a sale id already accepted earlier in input order.  Accepted
    rows get quantity as int, ``sold_at`` as timestamp and a recomputed
    ``line_total`` (decimal(12,2), half up).
    """
    lines = _known_products(pos_ordered, products)
    cust = shoppers.select("customer_id").distinct().withColumn("_customer_known", F.lit(True))
    lines = (lines.join(cust, "customer_id", "left")
             .withColumn("_customer_known", F.coalesce("_customer_known", F.lit(False))))
    # Stored, as the joined lines serve both results.
    tagged = store(lines.select(*SALE_COLUMNS, ORDER_FILE, ORDER_ROW, failed_rules(sale_line_rules(customer_known=True)).alias("failed_rules")),
                   "checked-sale-lines")
    valid = tagged.where(F.size("failed_rules") == 0)
    first = dedupe_keep_first(valid.select(*SALE_COLUMNS, ORDER_FILE, ORDER_ROW), ["sale_id"], [ORDER_FILE, ORDER_ROW])
    accepted = first.select(
        "sale_id", "customer_id", "product_id", "store_id",
        F.col("quantity").cast("int").alias("quantity"), "price",
        parse_timestamp("sold_at").alias("sold_at"), "channel_id", "payment_method_id",
        F.round(F.col("price").cast("decimal(20,6)") * F.col("quantity").cast("decimal(20,0)"), 2)
        .try_cast("decimal(12,2)").alias("line_total"))
    place = F.struct(ORDER_FILE, ORDER_ROW)
    repeated = (valid.groupBy(F.col("sale_id").alias("_sale")).agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
                .where("_n > 1"))
    repeats = (valid.join(repeated, F.col("sale_id").eqNullSafe(F.col("_sale"))).where(place != F.col("_first"))
               .select(*SALE_COLUMNS, ORDER_FILE, ORDER_ROW, F.array(F.lit("sale_id_unique")).alias("failed_rules")))
    rejected = (tagged.where(F.size("failed_rules") > 0).select(*SALE_COLUMNS, ORDER_FILE, ORDER_ROW, "failed_rules")
                .unionByName(repeats))
    return accepted, rejected


def product_catalog_load(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into (accepted products, rejected with reason).

    Rejected: base price NULL or <= 0, or a SKU already held by a product with
    a smaller id.  ``active`` NULL becomes true.
    """
    owner = products.groupBy("sku").agg(F.min("product_id").alias("_owner"))
    tagged = products.join(owner, "sku", "left")
    rules = [Rule("base_price_positive", F.col("base_price").isNotNull() & (F.col("base_price") > 0)),
             Rule("sku_unique", F.col("product_id") == F.col("_owner"))]
    tagged = tagged.withColumn("failed_rules", failed_rules(rules))
    cols = products.columns
    accepted = (tagged.where(F.size("failed_rules") == 0)
                .withColumn("active", F.coalesce("active", F.lit(True))).select(*cols))
    rejected = tagged.where(F.size("failed_rules") > 0).select(*cols, "failed_rules")
    return accepted, rejected


# ---------------------------------------------------------------------------
# Cleaning


def clean_sales(pos: DataFrame, keep_order: bool = False) -> DataFrame:
    """Fill NULL price with the exact median price, NULL quantity with 1, keep positive lines, drop repeats.

    The median is over every non-NULL price of the input (repeats and
    non-positive prices included).  With ``keep_order`` the input order
    columns are kept: repeats collapse to their earliest copy.
    """
    m = exact_median(pos, "price")
    filled = pos.withColumns({
        "price": F.when(F.col("price").isNull(), F.lit(m)).otherwise(F.col("price")),
        "quantity": F.coalesce(F.col("quantity"), F.lit(1.0)),
    }).where((F.col("price") > 0) & (F.col("quantity") > 0))
    if not keep_order:
        return dedupe_rows(filled.select(*SALE_COLUMNS))
    return (filled.groupBy(*SALE_COLUMNS).agg(F.min(F.struct(ORDER_FILE, ORDER_ROW)).alias("_o"))
            .select(*SALE_COLUMNS, F.col(f"_o.{ORDER_FILE}").alias(ORDER_FILE),
                    F.col(f"_o.{ORDER_ROW}").alias(ORDER_ROW)))


def approx_median_price_fill(pos: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Fill NULL prices with an approximate median (rank within ``relative_error`` of the middle)."""
    v = approx_median(pos, "price", relative_error)
    if v is None:
        return pos.select(*SALE_COLUMNS)
    return pos.select(*SALE_COLUMNS).withColumn("price", F.coalesce(F.col("price"), F.lit(v)))


# ---------------------------------------------------------------------------
# Store cities and weather


def assign_city(df: DataFrame, store_cities: DataFrame, default_city: str, out: str = "city") -> DataFrame:
    """Add the city of each line's store; stores missing from the map (and NULL) get ``default_city``.

    The map has one row per store and goes to every task, so lines aren't dealt by their few stores.
    """
    m = store_cities.select(F.col("store_id").alias("_store"), F.col("city").alias("_city"))
    joined = df.join(F.broadcast(m), df["store_id"] == m["_store"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_city"), F.lit(default_city))).drop("_store", "_city")


def current_weather_by_city(payloads: DataFrame) -> DataFrame:
    """Newest usable reading per city key: temperature (Celsius) and humidity.

    Usable: HTTP 200 and a body with a numeric ``main.temp``.  Newest: greatest
    fetched_at, then fetch_id.
    """
    p = with_payload(payloads, "_p")
    ok = p.where((F.col("http_status") == 200) & F.col("_p.main.temp").isNotNull())
    rows = ok.select(city_key("requested_key").alias("city"),
                     F.struct("fetched_at", "fetch_id").alias("_o"),
                     (F.col("_p.main.temp") - F.lit(273.15)).alias("temperature"),
                     F.col("_p.main.humidity").cast("double").alias("humidity"))
    return (rows.groupBy("city")
            .agg(F.max_by(F.struct("temperature", "humidity"), F.col("_o")).alias("_w"))
            .select("city", "_w.temperature", "_w.humidity"))


def enrich_with_weather(sales: DataFrame, store_cities: DataFrame, default_city: str,
                        weather: DataFrame) -> DataFrame:
    """Add temperature and humidity of each line's store city (NULL when the city has no reading).

    Only readings of the stores' cities are joined: at most one row per store and one for the default.
    """
    with_city = assign_city(sales, store_cities, default_city, out="_city_key")
    places = store_cities.select("city").unionByName(sales.sparkSession.createDataFrame([(default_city,)], "city string"))
    w = weather.join(F.broadcast(places), "city", "left_semi").select(F.col("city").alias("_wcity"), "temperature", "humidity")
    return with_city.join(F.broadcast(w), with_city["_city_key"] == w["_wcity"], "left").drop("_wcity", "_city_key")


ENRICHED_SALES_TYPES = {"quantity": "int", "sold_at": "timestamp_ntz"}


def enriched_sales_rows(pos_ordered: DataFrame, store_cities: DataFrame, default_city: str,
                        payloads: DataFrame) -> DataFrame:
    """The first cleaned line of each sale id in input order, weather-enriched and in table shape."""
    cleaned = dedupe_keep_first(clean_sales(pos_ordered, keep_order=True), ["sale_id"], [ORDER_FILE, ORDER_ROW])
    enriched = enrich_with_weather(cleaned, store_cities, default_city, current_weather_by_city(payloads))
    return enriched.select(
        "sale_id", "customer_id", "product_id", "store_id",
        F.col("quantity").cast("int").alias("quantity"), "price",
        parse_timestamp("sold_at").alias("sold_at"), "temperature", "humidity")


def load_enriched_sales(target: DataFrame, pos_ordered: DataFrame, store_cities: DataFrame,
                        default_city: str, payloads: DataFrame) -> DataFrame:
    """The sales table after inserting new sale ids (first line in input order wins)."""
    rows = enriched_sales_rows(pos_ordered, store_cities, default_city, payloads)
    return target.unionByName(rows.join(target.select("sale_id"), "sale_id", "left_anti").select(*target.columns))


def sales_with_weather_at_sale(pos: DataFrame, payloads: DataFrame, store_cities: DataFrame,
                               default_city: str) -> DataFrame:
    """Each valid line with the last weather reading of its store's city at or before the sale, however old.

    Readings are gathered per city and UTC day, each day also carrying the last reading
    before it; a line then looks only at its own day.  So lines join once, on city and
    day, and no city's sales are gathered or sorted.  ``sold_at`` is read as UTC.
    """
    sold = parse_timestamp("sold_at")
    seconds = (F.unix_date(F.to_date(sold)).cast("long") * 86400 + F.hour(sold) * 3600 + F.minute(sold) * 60
               + F.second(sold))
    day = lambda at: F.floor(F.col(at) / 86400)
    p = with_payload(payloads, "_p").where(is_successful("http_status", "_p"))
    readings = (p.groupBy(city_key("requested_key").alias("city"), F.col("_p.dt").alias("_dt"))
                .agg(F.min_by(F.struct(kelvin_to_celsius("_p.main.temp", None).alias("temp_c"), F.col("_p.main.humidity").alias("humidity")),
                              F.struct("fetched_at", "fetch_id")).alias("_w"))
                .select("city", day("_dt").alias("_day"), F.struct("_dt", "_w.temp_c", "_w.humidity").alias("_reading")))
    sale_days = assign_city(pos.select("store_id", seconds.alias("_at")).where("_at is not null")
                            .select("store_id", day("_at").alias("_day")).distinct(), store_cities, default_city)
    days = (readings.unionByName(sale_days.select("city", "_day"), allowMissingColumns=True).groupBy("city", "_day")
            .agg(F.sort_array(F.collect_list("_reading"), asc=False).alias("_today")))
    before = Window.partitionBy("city").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.last(F.get("_today", F.lit(0)), ignorenulls=True).over(before))
    lines = assign_city(valid_lines(pos).withColumn("_at", seconds), store_cities, default_city).withColumn("_day", day("_at"))
    found = F.coalesce(F.get(F.filter("_today", lambda r: r["_dt"] <= F.col("_at")), F.lit(0)), F.col("_before"))
    return (lines.join(days, ["city", "_day"], "left").withColumn("_found", found)
            .select("sale_id", "store_id", F.col("sold_ts").alias("sold_at"), line_amount().alias("revenue"), "city",
                    F.timestamp_seconds("_found._dt").alias("obs_time"), "_found.temp_c", "_found.humidity"))


def daily_weather_by_city(payloads: DataFrame) -> DataFrame:
    """Mean Celsius per UTC day and city key, each (city id, dt) observation counted once.

    Usable payloads: HTTP 200 with numeric ``dt`` and ``main.temp``.  A repeated
    observation counts from its earliest fetch (fetched_at, then fetch_id).
    """
    p = with_payload(payloads, "_p")
    ok = p.where((F.col("http_status") == 200) & F.col("_p.dt").isNotNull() & F.col("_p.main.temp").isNotNull())
    obs = ok.select(F.col("_p.id").alias("_city_id"), F.col("_p.dt").alias("_dt"),
                    F.struct("fetched_at", "fetch_id").alias("_o"),
                    F.struct(city_key("requested_key").alias("city"),
                             (F.col("_p.main.temp") - F.lit(273.15)).alias("t")).alias("_v"))
    first = obs.groupBy("_city_id", "_dt").agg(F.min_by("_v", "_o").alias("_v"))
    return (first.groupBy(utc_date_of_epoch("_dt").alias("weather_date"), F.col("_v.city").alias("city"))
            .agg(F.try_divide(exact_sum("_v.t"), F.count("_v.t").cast("double")).alias("avg_temp_c")))


def daily_city_sales_weather(pos: DataFrame, payloads: DataFrame, store_cities: DataFrame,
                             default_city: str) -> DataFrame:
    """Daily revenue per store city beside that city's mean temperature for the day."""
    lines = assign_city(valid_lines(pos), store_cities, default_city)
    sales = lines.groupBy(F.to_date("sold_ts").alias("sale_date"), "city").agg(
        exact_sum(line_amount()).alias("revenue"))
    weather = daily_weather_by_city(payloads)
    return (sales.join(weather, (sales["sale_date"] == weather["weather_date"]) & (sales["city"] == weather["city"]),
                       "left")
            .select(sales["sale_date"], sales["city"], "revenue", "avg_temp_c"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(read_table(spark, root, "pos_sales"))


def monthly_avg_order_value_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_avg_order_value(read_table(spark, root, "pos_sales"))


def sales_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_product(read_table(spark, root, "pos_sales"))


def top_spenders_job(spark: SparkSession, root: str) -> DataFrame:
    return top_spenders(read_table(spark, root, "pos_sales"))


def price_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    return price_deviation(read_table(spark, root, "pos_sales"), read_table(spark, root, "products"))


def revenue_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_channel(read_table(spark, root, "pos_sales"))


def revenue_by_payment_method_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_payment_method(read_table(spark, root, "pos_sales"))


def category_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return category_monthly_sales(read_table(spark, root, "pos_sales"), read_table(spark, root, "products"))


def hourly_sales_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sales_profile(read_table(spark, root, "pos_sales"))


def duplicate_sale_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_sale_ids(read_table(spark, root, "pos_sales"))


def orphan_sale_products_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_sale_products(read_table(spark, root, "pos_sales"), read_table(spark, root, "products"))


def sales_rule_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_rule_violations(read_table(spark, root, "pos_sales"), read_table(spark, root, "products"))


def sales_mart_load_job(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = sales_mart_load(read_table(spark, root, "pos_sales", with_order=True),
                                  read_table(spark, root, "products"), read_table(spark, root, "shoppers"))
    return accepted


def product_catalog_load_job(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = product_catalog_load(read_table(spark, root, "products"))
    return accepted


def clean_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_sales(read_table(spark, root, "pos_sales"))


def approx_median_price_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_price_fill(read_table(spark, root, "pos_sales"))


def customer_city_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.plans.customers import DEFAULT_CITY

    return customer_city_revenue(read_table(spark, root, "pos_sales"),
                                 fill_constants(read_table(spark, root, "shoppers"), {"city": DEFAULT_CITY}))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  Money is
# summed as DECIMAL(38,6) and returned as DOUBLE, as the Spark jobs do.

VALID_TILL_LINES_CTE = r"""
valid AS (
  SELECT DISTINCT sale_id, customer_id, product_id, store_id, quantity, price, sold_at, channel_id,
         payment_method_id
  FROM pos_sales WHERE quantity > 0 AND price > 0),
timed AS (
  SELECT *, try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_ts FROM valid
  WHERE regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

MONTHLY_REVENUE_SQL = "WITH " + VALID_TILL_LINES_CTE + r"""
SELECT strftime(sold_ts, '%Y-%m') AS month,
       CAST(SUM(CAST(quantity * price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM timed GROUP BY 1 ORDER BY 1
"""

MONTHLY_AVG_ORDER_VALUE_SQL = "WITH " + VALID_TILL_LINES_CTE + r""",
per_order AS (
  SELECT strftime(sold_ts, '%Y-%m') AS month, sale_id, SUM(CAST(quantity * price AS DECIMAL(38,6))) AS amt
  FROM timed GROUP BY 1, 2)
SELECT month, COUNT(*) AS orders, CAST(SUM(amt) AS DOUBLE) AS revenue,
       CAST(SUM(amt) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM per_order GROUP BY 1 ORDER BY 1
"""

SALES_BY_PRODUCT_SQL = r"""
SELECT product_id, CAST(SUM(CAST(quantity * price AS DECIMAL(38,6))) AS DOUBLE) AS total_sales
FROM pos_sales GROUP BY 1
"""

TOP_SPENDERS_SQL = r"""
WITH s AS (
  SELECT customer_id, CAST(SUM(CAST(quantity * price AS DECIMAL(38,6))) AS DOUBLE) AS total_spent
  FROM pos_sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, total_spent FROM s WHERE total_spent IS NOT NULL
ORDER BY total_spent DESC, customer_id LIMIT 5
"""

PRICE_DEVIATION_SQL = r"""
SELECT s.sale_id, s.product_id, s.price, p.base_price, s.price - CAST(p.base_price AS DOUBLE) AS deviation
FROM pos_sales s JOIN products p ON s.product_id = p.product_id
"""

REVENUE_BY_CHANNEL_SQL = "WITH " + VALID_TILL_LINES_CTE + r"""
SELECT channel_id, COUNT(*) AS lines, CAST(SUM(CAST(quantity * price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM valid WHERE channel_id IS NOT NULL GROUP BY 1
"""

REVENUE_BY_PAYMENT_METHOD_SQL = "WITH " + VALID_TILL_LINES_CTE + r"""
SELECT payment_method_id, COUNT(*) AS lines,
       CAST(SUM(CAST(quantity * price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM valid WHERE payment_method_id IS NOT NULL GROUP BY 1
"""

CATEGORY_MONTHLY_SALES_SQL = "WITH " + VALID_TILL_LINES_CTE + r"""
SELECT strftime(t.sold_ts, '%Y-%m') AS month, lower(trim(p.category)) AS category_key,
       CAST(SUM(CAST(t.quantity AS DECIMAL(38,6))) AS DOUBLE) AS units,
       CAST(SUM(CAST(t.quantity * t.price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM timed t JOIN products p ON t.product_id = p.product_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""

DUPLICATE_SALE_IDS_SQL = r"""
WITH r AS (
  SELECT sale_id, customer_id, product_id, store_id, quantity, price, sold_at, channel_id, payment_method_id,
         COUNT(*) AS n
  FROM pos_sales GROUP BY ALL)
SELECT sale_id, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows
FROM r GROUP BY sale_id HAVING SUM(n) > 1
"""

ORPHAN_SALE_PRODUCTS_SQL = r"""
SELECT s.product_id, COUNT(*) AS line_count
FROM pos_sales s LEFT JOIN products p ON s.product_id = p.product_id
WHERE s.product_id IS NOT NULL AND p.product_id IS NULL
GROUP BY 1
"""

SALES_RULE_VIOLATIONS_SQL = r"""
WITH t AS (
  SELECT s.sale_id, list_filter([
    CASE WHEN NOT coalesce(s.quantity IS NOT NULL AND NOT isnan(s.quantity) AND s.quantity % 1 = 0
                           AND s.quantity > 0, false) THEN 'quantity_positive' END,
    CASE WHEN NOT coalesce(s.price IS NOT NULL AND NOT isnan(s.price) AND s.price >= 0, false)
         THEN 'price_non_negative' END,
    CASE WHEN NOT coalesce(regexp_full_match(s.sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                           AND try_strptime(s.sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
         THEN 'sold_at_valid' END,
    CASE WHEN s.product_id IS NULL OR p.product_id IS NULL THEN 'product_known' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM pos_sales s LEFT JOIN products p ON s.product_id = p.product_id)
SELECT sale_id, failed_rules FROM t WHERE len(failed_rules) > 0
"""

SALES_MART_LOAD_SQL = r"""
WITH ordered AS (SELECT *, row_number() OVER () AS pos FROM pos_sales),
ok AS (
  SELECT o.* FROM ordered o
  LEFT JOIN products p ON o.product_id = p.product_id
  WHERE o.quantity IS NOT NULL AND NOT isnan(o.quantity) AND o.quantity % 1 = 0 AND o.quantity > 0
    AND o.price IS NOT NULL AND NOT isnan(o.price) AND o.price >= 0
    AND regexp_full_match(o.sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(o.sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND o.product_id IS NOT NULL AND p.product_id IS NOT NULL
    AND (o.customer_id IS NULL OR o.customer_id IN (SELECT customer_id FROM shoppers))),
first AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY pos) = 1)
SELECT sale_id, customer_id, product_id, store_id, CAST(quantity AS INTEGER) AS quantity, price,
       CAST(strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS sold_at, channel_id, payment_method_id,
       CAST(round(CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0)), 2) AS DECIMAL(12,2)) AS line_total
FROM first
"""

PRODUCT_CATALOG_LOAD_SQL = r"""
WITH o AS (SELECT sku, min(product_id) AS owner FROM products GROUP BY sku)
SELECT p.product_id, p.sku, p.name, p.category, p.base_price, coalesce(p.active, true) AS active
FROM products p JOIN o ON p.sku = o.sku
WHERE p.base_price IS NOT NULL AND p.base_price > 0 AND p.product_id = o.owner
"""

CLEAN_SALES_SQL = r"""
WITH m AS (SELECT quantile_cont(price, 0.5) AS med FROM pos_sales WHERE NOT isnan(price)),
f AS (
  SELECT sale_id, customer_id, product_id, store_id, coalesce(quantity, 1.0) AS quantity,
         coalesce(price, (SELECT med FROM m)) AS price, sold_at, channel_id, payment_method_id
  FROM pos_sales)
SELECT DISTINCT * FROM f WHERE price > 0 AND quantity > 0
"""

HOURLY_SALES_PROFILE_SQL = "WITH " + VALID_TILL_LINES_CTE + r"""
SELECT CAST(isodow(sold_ts) - 1 AS INTEGER) AS weekday, CAST(hour(sold_ts) AS INTEGER) AS hour, COUNT(*) AS lines,
       CAST(SUM(CAST(quantity * price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM timed GROUP BY 1, 2 ORDER BY 1, 2
"""
