"""Till-line jobs checked against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import sales
from quarry.sources.schemas import POS_SALES
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (sales.monthly_revenue_job, sales.MONTHLY_REVENUE_SQL, True),
    (sales.monthly_avg_order_value_job, sales.MONTHLY_AVG_ORDER_VALUE_SQL, True),
    (sales.sales_by_product_job, sales.SALES_BY_PRODUCT_SQL, False),
    (sales.top_spenders_job, sales.TOP_SPENDERS_SQL, True),
    (sales.price_deviation_job, sales.PRICE_DEVIATION_SQL, False),
    (sales.revenue_by_channel_job, sales.REVENUE_BY_CHANNEL_SQL, False),
    (sales.revenue_by_payment_method_job, sales.REVENUE_BY_PAYMENT_METHOD_SQL, False),
    (sales.category_monthly_sales_job, sales.CATEGORY_MONTHLY_SALES_SQL, True),
    (sales.duplicate_sale_ids_job, sales.DUPLICATE_SALE_IDS_SQL, False),
    (sales.orphan_sale_products_job, sales.ORPHAN_SALE_PRODUCTS_SQL, False),
    (sales.sales_rule_violations_job, sales.SALES_RULE_VIOLATIONS_SQL, False),
    (sales.sales_mart_load_job, sales.SALES_MART_LOAD_SQL, False),
    (sales.product_catalog_load_job, sales.PRODUCT_CATALOG_LOAD_SQL, False),
    (sales.clean_sales_job, sales.CLEAN_SALES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql, ordered):
    from tests.conftest import DATA_DIR
    import os

    odd = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_matches_sql(job(spark, odd), duck(odd), sql, ordered=ordered)


def test_approx_median_fill_is_within_one_percent_of_rank(spark, small_dir):
    from pyspark.sql import functions as F

    from quarry.sources.tables import read_table

    pos = read_table(spark, small_dir, "pos_sales")
    filled = sales.approx_median_price_fill(pos)
    assert filled.count() == pos.count() and filled.where(F.col("price").isNull()).count() == 0
    nulls = pos.where(F.col("price").isNull()).select("sale_id").limit(1).collect()
    fill = filled.join(spark.createDataFrame(nulls, "sale_id long"), "sale_id").first()["price"]
    n = pos.where(F.col("price").isNotNull()).count()
    below = pos.where(F.col("price") < fill).count()
    above = pos.where(F.col("price") > fill).count()
    assert below <= 0.51 * n and above <= 0.51 * n
    # Every other value is unchanged: the filled table equals the input with NULL prices replaced by the fill.
    expected = pos.withColumn("price", F.coalesce("price", F.lit(fill)))
    assert expected.exceptAll(filled).count() == 0 and filled.exceptAll(expected).count() == 0


def test_hourly_profile_matches_sql(spark, small_dir):
    from tests.conftest import DATA_DIR
    import os

    assert_matches_sql(sales.hourly_sales_profile_job(spark, small_dir), duck(small_dir),
                       sales.HOURLY_SALES_PROFILE_SQL, ordered=True)
    odd = os.path.join(DATA_DIR, "odd")
    assert_matches_sql(sales.hourly_sales_profile_job(spark, odd), duck(odd), sales.HOURLY_SALES_PROFILE_SQL,
                       ordered=True)


def test_sale_lines_are_checked_once(spark):
    # Made-up till lines: repeated, unknown product, without a sale id.
    line = lambda row, sale, product=1: (sale, 5, product, 1, 2.0, 3.0, "2024-03-01 10:00:00", 1, 1, "a", row)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POS_SALES.fields) + ", _src_file string, _src_row long"
    lines = spark.createDataFrame([line(0, 1), line(1, 1), line(2, 2, product=9), line(3, None), line(4, None), line(5, 1)], schema)
    known = spark.createDataFrame([(1, 5)], "product_id long, customer_id long")
    accepted, rejected = sales.sales_mart_load(lines, known, known)
    assert "Join" not in accepted._jdf.queryExecution().optimizedPlan().toString()
    assert accepted.count() == 2
    assert sorted(map(tuple, rejected.select("_src_row", F.concat_ws(",", "failed_rules")).collect())) == [
        (1, "sale_id_unique"), (2, "product_known"), (4, "sale_id_unique"), (5, "sale_id_unique")]
