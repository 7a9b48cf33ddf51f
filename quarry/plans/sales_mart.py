"""The sales mart: customers, products, channels, payment methods, sale headers and sale lines with valid references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import parse_timestamp
from quarry.functions.text import key_text
from quarry.operators.clean import dedupe_keep_first
from quarry.operators.constraints import Rule, failed_rules
from quarry.plans.loads import read_if_exists
from quarry.plans.sales import SALE_COLUMNS, product_catalog_load, sale_line_rules
from quarry.session import fresh_subdir, materialize
from quarry.sources.tables import ORDER_FILE, ORDER_ROW, read_table

# Names by id, from 1.
CHANNELS = ["Online Store", "Retail Outlet", "Mobile App", "Wholesale", "Partner Store"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "UPI", "Cash", "Net Banking"]


def mart_customers(shoppers: DataFrame) -> DataFrame:
    """Named customers, one row an id; of ids sharing an e-mail only the smallest. A missing creation time is now."""
    named = shoppers.where("customer_id is not null and name is not null").withColumn("_email", key_text("email"))
    owners = named.where("_email != ''").groupBy("_email").agg(F.min("customer_id").alias("_owner"))
    taken = named.join(owners, "_email").where("customer_id > _owner").select("customer_id").distinct()
    return (dedupe_keep_first(named.drop("_email"), ["customer_id"], shoppers.columns).join(taken, "customer_id", "left_anti")
            .withColumn("created_at", F.coalesce("created_at", F.localtimestamp())).withColumn("active", F.lit(True)))


def split_sales(pos_ordered: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first valid row of each sale id with its ``line_total``, rejected rows with the rules they break)."""
    known = lambda df, key, flag: df.select(F.col(key)).distinct().withColumn(flag, F.lit(True))
    listed = lambda key, names: F.coalesce(F.col(key).between(1, len(names)), F.lit(False))
    rules = [*[r for r in sale_line_rules() if r.name != "product_known"],
             Rule("customer_known", F.col("_customer").isNotNull()), Rule("product_known", F.col("_product").isNotNull()),
             Rule("channel_known", listed("channel_id", CHANNELS)),
             Rule("payment_method_known", listed("payment_method_id", PAYMENT_METHODS))]
    tagged = (pos_ordered.join(known(customers, "customer_id", "_customer"), "customer_id", "left")
              .join(known(products, "product_id", "_product"), "product_id", "left")
              .select(*SALE_COLUMNS, ORDER_FILE, ORDER_ROW, failed_rules(rules).alias("failed_rules")))
    valid = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    first = materialize(dedupe_keep_first(valid, ["sale_id"], [ORDER_FILE, ORDER_ROW]))
    repeats = (valid.join(first.select(ORDER_FILE, ORDER_ROW), [ORDER_FILE, ORDER_ROW], "left_anti")
               .withColumn("failed_rules", F.array(F.lit("sale_id_unique"))))
    total = F.round(F.col("price").cast("decimal(20,6)") * F.col("quantity").cast("decimal(20,0)"), 2)
    return (first.withColumn("line_total", total.try_cast("decimal(12,2)")),
            tagged.where(F.size("failed_rules") > 0).unionByName(repeats))


def build_sales_mart(spark: SparkSession, root: str, out: str) -> None:
    """Create or extend the six mart tables below ``out``; rows whose key is there already are left alone.

    Rejected sale rows of this run replace those in ``quarantine``.
    """

    def add(rows: DataFrame, table: str, key: str) -> DataFrame:
        path = f"{out}/{table}"
        existing = read_if_exists(spark, path)
        new = rows if existing is None else rows.join(existing.select(key), key, "left_anti").select(*rows.columns)
        new.write.mode("append").parquet(path)
        return spark.read.parquet(path)

    def names(values: list[str], key: str) -> DataFrame:
        return spark.createDataFrame(list(enumerate(values, 1)), f"{key} int, name string").withColumn("active", F.lit(True))

    customers = add(mart_customers(read_table(spark, root, "shoppers")), "customers", "customer_id")
    products = add(product_catalog_load(read_table(spark, root, "products"))[0], "products", "product_id")
    add(names(CHANNELS, "channel_id"), "channels", "channel_id")
    add(names(PAYMENT_METHODS, "payment_method_id"), "payment_methods", "payment_method_id")
    accepted, rejected = split_sales(read_table(spark, root, "pos_sales", with_order=True), customers, products)
    add(accepted.select("sale_id", "customer_id", parse_timestamp("sold_at").alias("sale_date"), "payment_method_id",
                        F.col("channel_id").alias("sales_channel_id"), F.col("line_total").alias("total_amount")),
        "sales", "sale_id")
    add(accepted.select("sale_id", "product_id", F.col("quantity").cast("int").alias("quantity"), "price", "line_total"),
        "sale_lines", "sale_id")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")


def sales_mart_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart in a new folder below the shared one; returns the sale headers."""
    out = fresh_subdir(spark, "sales-mart")
    build_sales_mart(spark, root, out)
    return spark.read.parquet(f"{out}/sales")


SALES_MART_BUILD_SQL = r"""
WITH named AS (SELECT DISTINCT customer_id, nullif(lower(trim(email)), '') AS e FROM shoppers WHERE name IS NOT NULL),
taken AS (SELECT a.customer_id FROM named a JOIN (SELECT e, min(customer_id) AS o FROM named GROUP BY 1) b
          ON a.e = b.e AND a.customer_id > b.o),
sku AS (SELECT sku, min(product_id) AS o FROM products GROUP BY 1),
cat AS (SELECT product_id FROM products p JOIN sku s ON p.sku = s.sku WHERE p.base_price > 0 AND product_id = s.o),
ok AS (SELECT *, row_number() OVER () AS pos FROM pos_sales)
SELECT sale_id, customer_id, CAST(strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS sale_date, payment_method_id,
       channel_id AS sales_channel_id,
       CAST(round(CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0)), 2) AS DECIMAL(12,2)) AS total_amount
FROM ok WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND quantity % 1 = 0 AND quantity > 0
  AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
  AND regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM named) AND customer_id NOT IN (SELECT customer_id FROM taken)
  AND product_id IN (SELECT product_id FROM cat) AND channel_id BETWEEN 1 AND 5 AND payment_method_id BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY pos) = 1
"""
