"""Sales ledger: one entry per sale, corrected by later till lines, and what corrections did to daily revenue.

An entry keeps the first line reported for its sale for good, and the newest line as its
current version.  The ledger is stored by the current version's sale date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_sum
from quarry.functions.parse import parse_timestamp
from quarry.operators.changes import upsert
from quarry.plans.sales import SALE_COLUMNS
from quarry.session import materialize
from quarry.sources.snapshots import read_snapshot, replace_partitions
from quarry.sources.tables import ORDER_FILE, ORDER_ROW

STORED_BY = "ledger_date"
UNDATED = "undated"


def _line(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in SALE_COLUMNS])


def load_delivery(spark: SparkSession, ledger: str, lines: DataFrame) -> None:
    """Load a delivery of till lines, with their input order, into the ledger at ``ledger``.

    The ledger is created if absent.  Sales it knows get the delivery's last line as their
    current version, in every till column, and keep their first report; new sales
    are added.  Only dates that hold a changed or new entry, before or after, are written.
    Loading a delivery again changes nothing.
    """
    order = F.struct(ORDER_FILE, ORDER_ROW)
    news = materialize(lines.groupBy("sale_id").agg(F.max_by(_line(), order).alias("_last"), F.min_by(_line(), order).alias("_reported"))
                       .select("_last.*", "_reported", F.lit(0).alias("_order"))
                       .withColumn(STORED_BY, F.coalesce(F.date_format(parse_timestamp("sold_at"), "yyyy-MM-dd"), F.lit(UNDATED))))
    held = read_snapshot(spark, ledger, STORED_BY)
    if held is None:
        held = news.withColumn("first_report", F.col("_reported")).drop("_reported", "_order").limit(0)
    # A delivery touches at most as many dates as there are; sales stay where they are.
    dates = news.select(STORED_BY).union(held.join(news.select("sale_id"), "sale_id", "left_semi").select(STORED_BY)).distinct()
    touched = [r[0] for r in dates.collect()]
    entries = upsert(held.where(F.col(STORED_BY).isin(touched)), news, ["sale_id"], ["_order"])
    merged = entries.withColumn("first_report", F.coalesce("first_report", "_reported")).drop("_reported", "_order")
    replace_partitions(merged, ledger, STORED_BY, touched, "sale_id")


def restated_revenue(entries: DataFrame) -> DataFrame:
    """Per sale date the revenue of first reports and of current versions, and the number of corrected sales.

    A version counts on the date it was sold if its quantity and price are positive.
    """
    now = _line()
    changed = F.lit(False)
    for c in SALE_COLUMNS:
        changed = changed | ~now[c].eqNullSafe(F.col("first_report")[c])

    def counted(version: Column, corrected: Column) -> DataFrame:
        return (entries.select(version.alias("v"), corrected.cast("long").alias("corrected"))
                .withColumn("sale_date", parse_timestamp("v.sold_at").cast("date"))
                .where((F.col("v.quantity") > 0) & (F.col("v.price") > 0) & F.col("sale_date").isNotNull())
                .select("sale_date", (F.col("v.quantity") * F.col("v.price")).alias("amount"), "corrected"))

    first = counted(F.col("first_report"), F.lit(0)).select("sale_date", F.col("amount").alias("first"), F.lit(None).cast("double").alias("current"), "corrected")
    current = counted(now, changed).select("sale_date", F.lit(None).cast("double").alias("first"), F.col("amount").alias("current"), "corrected")
    zero = F.lit(0.0)
    return (first.union(current).groupBy("sale_date")
            .agg(F.coalesce(exact_sum("first"), zero).alias("first_revenue"), F.coalesce(exact_sum("current"), zero).alias("current_revenue"),
                 F.sum("corrected").alias("corrected_sales")))


SALES_RESTATEMENT_SQL = """
WITH lines AS (SELECT *, row_number() OVER () AS pos FROM pos_sales),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY pos) AS up, row_number() OVER (PARTITION BY sale_id ORDER BY pos DESC) AS down
  FROM lines),
dated AS (
  SELECT v.sale_id, up = 1 AS is_first, down = 1 AS is_current, quantity * price AS amount,
         CAST(try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date, quantity, price,
         {'a': customer_id, 'b': product_id, 'c': store_id, 'd': quantity, 'e': price, 'f': sold_at, 'g': channel_id, 'h': payment_method_id} AS line
  FROM versions v WHERE up = 1 OR down = 1),
firsts AS (SELECT sale_id, line FROM dated WHERE is_first),
valid AS (SELECT d.*, d.is_current AND d.line IS DISTINCT FROM f.line AS corrected FROM dated d JOIN firsts f USING (sale_id)
          WHERE quantity > 0 AND price > 0 AND sale_date IS NOT NULL)
SELECT sale_date, CAST(coalesce(sum(CAST(amount AS DECIMAL(38,6))) FILTER (is_first), 0) AS DOUBLE) AS first_revenue,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,6))) FILTER (is_current), 0) AS DOUBLE) AS current_revenue,
       CAST(count(*) FILTER (corrected) AS BIGINT) AS corrected_sales
FROM valid GROUP BY sale_date"""
