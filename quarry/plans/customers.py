"""Customer-master jobs: cleaning and duplicate e-mail detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import EXACT
from quarry.functions.text import key_text, valid_email
from quarry.functions.time import period_key
from quarry.operators.clean import dedupe_rows, fill_constants, replace_invalid_with_median
from quarry.operators.components import connected_components
from quarry.plans.sales import line_amount, valid_lines
from quarry.session import fresh_subdir, materialize
from quarry.sources.csv import write_csv
from quarry.sources.tables import read_table

# Defaults for missing customer fields.
DEFAULT_NAME = "Unknown"
DEFAULT_CITY = "Unknown"
DEFAULT_EMAIL = "unknown@example.com"


def clean_customers(shoppers: DataFrame, name: str = DEFAULT_NAME, city: str = DEFAULT_CITY,
                    email: str = DEFAULT_EMAIL) -> DataFrame:
    """Drop repeated rows, replace invalid e-mails, repair ages with the median, fill names and cities.

    Order matters: the median age is taken over ages > 0 after de-duplication,
    so repeated rows do not weigh it.  Padding and case are kept.
    """
    distinct = materialize(dedupe_rows(shoppers))
    emails = distinct.withColumn("email", F.when(valid_email("email"), F.col("email")).otherwise(F.lit(email)))
    aged = replace_invalid_with_median(emails, "age")
    return fill_constants(aged, {"name": name, "city": city}).select(*shoppers.columns)


def duplicate_customer_emails(shoppers: DataFrame) -> DataFrame:
    """E-mail keys (trimmed, lower-cased, non-empty) held by two or more customer ids."""
    keyed = shoppers.select(key_text("email").alias("email_key"), "customer_id")
    keyed = keyed.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    pairs = keyed.dropDuplicates(["email_key", "customer_id"])
    counts = pairs.groupBy("email_key").agg(F.count("*").alias("customer_count"))
    return counts.where(F.col("customer_count") > 1)


def customer_cohort_retention(pos: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: active customers, their share of the cohort, and revenue.

    Lines are reduced to one row per customer and month before anything is dealt by customer.
    """
    monthly = (valid_lines(pos).where("customer_id is not null")
               .groupBy("customer_id", period_key("sold_ts", "month").alias("month"))
               .agg(F.sum(line_amount().cast(EXACT)).alias("_revenue")))
    first = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = first.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"),
                                                 F.sum("_revenue").cast("double").alias("revenue"))
    size = F.max(F.when(F.col("cohort") == F.col("month"), F.col("active_customers"))).over(Window.partitionBy("cohort"))
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    return (cells.withColumn("cohort_size", size)
            .select("cohort", "month", (number("month") - number("cohort")).alias("months_since"), "cohort_size",
                    "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")
            .orderBy("cohort", "month"))


def resolve_customer_identities(shoppers: DataFrame) -> DataFrame:
    """Give customer ids that share an e-mail or phone, directly or through others, one person id.

    The person id is the smallest of their ids.  Each id links to the smallest id of
    each of its keys, so a key held by very many ids gives one link an id.
    """
    email, phone = key_text("email"), F.trim("phone")
    keys = (shoppers.where("customer_id is not null").select("customer_id", F.explode(F.array_compact(F.array(
        F.when(valid_email(email), F.concat(F.lit("email "), email)),
        F.when(phone != "", F.concat(F.lit("phone "), phone))))).alias("_key")).distinct())
    smallest = keys.groupBy("_key").agg(F.min("customer_id").alias("b"))
    people = connected_components(keys.join(smallest, "_key").select(F.col("customer_id").alias("a"), "b"))
    ids = shoppers.select("customer_id").where("customer_id is not null").distinct()
    named = materialize(ids.join(people, F.col("customer_id") == F.col("node"), "left")
                        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    return named.join(named.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count")), "person_id").select(
        "customer_id", "person_id", "id_count")


def clean_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers, also written as CSV to the shared folder."""
    cleaned = materialize(clean_customers(read_table(spark, root, "shoppers")))
    write_csv(cleaned, fresh_subdir(spark, "clean-customers"))
    return cleaned


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(read_table(spark, root, "pos_sales"))


def resolve_customer_identities_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_customer_identities(read_table(spark, root, "shoppers"))


def duplicate_customer_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_customer_emails(read_table(spark, root, "shoppers"))


CLEAN_CUSTOMERS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM shoppers),
m AS (SELECT quantile_cont(age, 0.5) AS med FROM d WHERE age > 0 AND NOT isnan(age))
SELECT customer_id, coalesce(name, 'Unknown') AS name,
       CASE WHEN regexp_matches(email, '^[^@]+@[^@]+\.[^@]') THEN email ELSE 'unknown@example.com' END AS email,
       phone,
       CASE WHEN age IS NULL OR isnan(age) OR age <= 0 THEN (SELECT med FROM m) ELSE age END AS age,
       coalesce(city, 'Unknown') AS city, created_at
FROM d
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = r"""
WITH k AS (SELECT DISTINCT lower(trim(email)) AS email_key, customer_id FROM shoppers
           WHERE email IS NOT NULL AND lower(trim(email)) <> '')
SELECT email_key, COUNT(*) AS customer_count FROM k GROUP BY 1 HAVING COUNT(*) > 1
"""

CUSTOMER_CITY_REVENUE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM shoppers),
c AS (SELECT DISTINCT customer_id, lower(trim(coalesce(city, 'Unknown'))) AS city_key FROM d),
v AS (SELECT DISTINCT sale_id, customer_id, product_id, store_id, quantity, price, sold_at, channel_id,
             payment_method_id
      FROM pos_sales WHERE quantity > 0 AND price > 0)
SELECT c.city_key, COUNT(*) AS lines, COUNT(DISTINCT v.customer_id) AS customers,
       CAST(SUM(CAST(v.quantity * v.price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM v JOIN c ON v.customer_id = c.customer_id
GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = r"""
WITH v AS (SELECT DISTINCT sale_id, customer_id, product_id, store_id, quantity, price, sold_at, channel_id, payment_method_id
           FROM pos_sales WHERE quantity > 0 AND price > 0 AND customer_id IS NOT NULL
             AND regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
m AS (SELECT customer_id, sold_at[1:7] AS month, CAST(quantity * price AS DECIMAL(38,6)) AS amount FROM v),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, month, CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / any_value(cohort_size) AS retention, CAST(SUM(amount) AS DOUBLE) AS revenue
FROM m JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY 1, 2 ORDER BY 1, 2
"""
