"""App-store analytics: cleaning scraped listings, top lists, per-type and
per-category summaries, the one-row headline report and its display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.format import format_kpi
from quarry.functions.numeric import exact_avg
from quarry.functions.parse import parse_count, parse_price
from quarry.functions.text import normalize_label
from quarry.operators.aggregate import guarded_corr, share_of, share_of_total
from quarry.operators.rank import top_k
from quarry.plans.reference_sql import pearson_sql
from quarry.sources.tables import read_table

CLEAN_COLUMNS = ["app", "category_norm", "rating_num", "reviews_num", "installs_num", "type_norm", "price_num"]
# Paid apps need at least this many reviews to be ranked by rating.
MIN_REVIEWS = 1000


def clean_app_listings(raw: DataFrame) -> DataFrame:
    """Typed listings: installs and price parsed from text, type and category normalised.

    Keeps rows with an app name and a parsable install count whose rating is
    NULL or within 0..5 (NaN fails).  Repeated listings are kept.
    """
    typed = raw.select(
        "app",
        F.trim("category").alias("category_norm"),
        F.col("rating").alias("rating_num"),
        F.col("reviews").alias("reviews_num"),
        parse_count("installs").alias("installs_num"),
        normalize_label("app_type").alias("type_norm"),
        parse_price("price").alias("price_num"),
    )
    r = F.col("rating_num")
    return typed.where(F.col("app").isNotNull() & F.col("installs_num").isNotNull()
                       & (r.isNull() | (~F.isnan(r) & r.between(0, 5))))


def top_apps_by_reviews(apps: DataFrame, k: int = 10) -> DataFrame:
    return top_k(apps, [F.col("reviews_num").desc_nulls_last(), F.col("app").asc(),
                        F.col("installs_num").desc()], k)


def top_apps_by_installs(apps: DataFrame, k: int = 10) -> DataFrame:
    return top_k(apps, [F.col("installs_num").desc(), F.col("app").asc(),
                        F.col("reviews_num").desc_nulls_last()], k)


def top_paid_apps_by_installs(apps: DataFrame, k: int = 10) -> DataFrame:
    return top_apps_by_installs(apps.where(F.col("type_norm") == "Paid"), k)


def top_paid_apps_by_rating(apps: DataFrame, k: int = 10, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    paid = apps.where((F.col("type_norm") == "Paid") & (F.col("reviews_num") >= min_reviews))
    return top_k(paid, [F.col("rating_num").desc_nulls_last(), F.col("reviews_num").desc(), F.col("app").asc()], k)


def app_type_distribution(apps: DataFrame) -> DataFrame:
    """Listings and installs per app type; NULL type is a group."""
    return apps.groupBy("type_norm").agg(F.count("*").alias("app_count"),
                                         F.sum("installs_num").cast("double").alias("total_installs"))


def category_installs(apps: DataFrame) -> DataFrame:
    """Listings, installs and mean rating per category, most installed first."""
    return (apps.groupBy("category_norm")
            .agg(F.count("*").alias("num_apps"), F.sum("installs_num").cast("double").alias("total_installs"),
                 exact_avg("rating_num").alias("avg_rating"))
            .orderBy(F.col("total_installs").desc(), F.col("category_norm").asc_nulls_last()))


def app_store_report(apps: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """One row of headline figures over cleaned listings.

    Row-level figures come from one aggregate over the listings; the top
    category from one aggregate over per-category totals.  Both are single
    rows, joined on a constant key.
    """
    t = F.col("type_norm")
    free, paid = t == "Free", t == "Paid"
    inst = F.col("installs_num")
    best_ok = paid & (F.col("reviews_num") >= min_reviews)
    best_row = F.struct(F.col("app").alias("app"), F.col("rating_num").alias("rating"),
                        F.col("reviews_num").alias("reviews"), F.col("price_num").alias("price"))
    # Greatest rating with NULL last, then most reviews, then the smallest name.
    best_order = F.struct(F.col("rating_num").isNull(), -F.col("rating_num"), -F.col("reviews_num"), F.col("app"))
    totals = apps.agg(
        F.count("*").alias("total_apps"),
        F.sum(inst).alias("_installs"),
        F.count_if(free).alias("_free_apps"),
        F.sum(F.when(free, inst)).alias("_free_installs"),
        exact_avg(F.when(free, F.col("rating_num"))).alias("avg_rating_free"),
        exact_avg(F.when(paid, F.col("rating_num"))).alias("avg_rating_paid"),
        F.min_by(F.when(best_ok, best_row), F.when(best_ok, best_order)).alias("_best"),
        guarded_corr(F.when(paid, F.col("price_num")), F.when(paid, F.col("rating_num"))).alias("corr_price_rating_paid"),
    )
    per_cat = apps.groupBy("category_norm").agg(F.sum(inst).alias("_ci"))
    top_cat = per_cat.agg(F.min_by(F.struct("category_norm", "_ci"),
                                   F.struct(-F.col("_ci"), F.col("category_norm"))).alias("_top"))
    both = totals.withColumn("_k", F.lit(1)).join(top_cat.withColumn("_k", F.lit(1)), "_k")
    return both.select(
        "total_apps",
        F.coalesce(F.col("_installs"), F.lit(0)).cast("double").alias("total_installs"),
        share_of(F.col("_free_apps"), F.col("total_apps")).alias("free_share_apps"),
        share_of(F.coalesce(F.col("_free_installs"), F.lit(0)), F.coalesce(F.col("_installs"), F.lit(0)))
        .alias("free_share_installs"),
        F.coalesce(F.col("_top.category_norm"), F.lit("Unknown")).alias("top_category"),
        F.col("_top._ci").cast("double").alias("top_category_installs"),
        "avg_rating_free", "avg_rating_paid",
        F.col("_best.app").alias("best_paid_app"),
        F.col("_best.rating").alias("best_paid_rating"),
        F.col("_best.reviews").alias("best_paid_reviews"),
        F.col("_best.price").alias("best_paid_price"),
        "corr_price_rating_paid",
    )


def app_kpi_display(report: DataFrame) -> DataFrame:
    """Headline figures as display text (percent, thousands separators, fixed decimals, n/a)."""
    return report.select(
        format_kpi("free_share_apps", "percent").alias("free_share_apps_text"),
        format_kpi("total_installs", "count").alias("total_installs_text"),
        format_kpi("avg_rating_free", "fixed2").alias("avg_rating_free_text"),
        format_kpi("avg_rating_paid", "fixed2").alias("avg_rating_paid_text"),
        format_kpi("corr_price_rating_paid", "fixed3").alias("corr_text"),
    )


def write_app_store_report(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Clean once (cached for the run), then write the seven result tables and the headline row."""
    apps = clean_app_listings(raw).cache()
    tables = {
        "top_apps_by_reviews": top_apps_by_reviews(apps),
        "top_apps_by_installs": top_apps_by_installs(apps),
        "app_type_distribution": app_type_distribution(apps),
        "category_installs": category_installs(apps),
        "top_paid_apps_by_installs": top_paid_apps_by_installs(apps),
        "top_paid_apps_by_rating": top_paid_apps_by_rating(apps),
        "share_by_type": share_of_total(apps, "type_norm", out="app_share"),
        "app_store_report": app_store_report(apps),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    apps.unpersist()
    return tables


# ---------------------------------------------------------------------------
# Jobs


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return clean_app_listings(read_table(spark, root, "app_listings"))


def clean_app_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return _apps(spark, root)


def top_apps_by_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return top_apps_by_reviews(_apps(spark, root))


def top_apps_by_installs_job(spark: SparkSession, root: str) -> DataFrame:
    return top_apps_by_installs(_apps(spark, root))


def top_paid_apps_by_installs_job(spark: SparkSession, root: str) -> DataFrame:
    return top_paid_apps_by_installs(_apps(spark, root))


def top_paid_apps_by_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return top_paid_apps_by_rating(_apps(spark, root))


def app_type_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return app_type_distribution(_apps(spark, root))


def category_installs_job(spark: SparkSession, root: str) -> DataFrame:
    return category_installs(_apps(spark, root))


def app_store_report_job(spark: SparkSession, root: str) -> DataFrame:
    return app_store_report(_apps(spark, root))


def app_kpi_display_job(spark: SparkSession, root: str) -> DataFrame:
    return app_kpi_display(app_store_report(_apps(spark, root)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

# Spark's initcap: first letter of each space-separated word upper-cased, the rest lower-cased.
_INITCAP_TYPE = ("array_to_string(list_transform(string_split(trim(app_type), ' '), "
                 "lambda w: upper(w[1]) || lower(w[2:])), ' ')")

CLEAN_APP_LISTINGS_SQL = r"""
SELECT * FROM (
  SELECT app, trim(category) AS category_norm, rating AS rating_num, reviews AS reviews_num,
         TRY_CAST(regexp_replace(installs, '[+,]', '', 'g') AS BIGINT) AS installs_num,
         """ + _INITCAP_TYPE + r""" AS type_norm,
         TRY_CAST(regexp_replace(price, '^\$', '') AS DOUBLE) AS price_num
  FROM app_listings)
WHERE app IS NOT NULL AND installs_num IS NOT NULL
  AND (rating_num IS NULL OR (NOT isnan(rating_num) AND rating_num BETWEEN 0 AND 5))
"""

_CLEAN = "WITH apps AS (" + CLEAN_APP_LISTINGS_SQL + ")\n"

TOP_APPS_BY_REVIEWS_SQL = _CLEAN + """SELECT * FROM apps
ORDER BY reviews_num DESC NULLS LAST, app ASC, installs_num DESC LIMIT 10"""

TOP_APPS_BY_INSTALLS_SQL = _CLEAN + """SELECT * FROM apps
ORDER BY installs_num DESC, app ASC, reviews_num DESC NULLS LAST LIMIT 10"""

TOP_PAID_APPS_BY_INSTALLS_SQL = _CLEAN + """SELECT * FROM apps WHERE type_norm = 'Paid'
ORDER BY installs_num DESC, app ASC, reviews_num DESC NULLS LAST LIMIT 10"""

TOP_PAID_APPS_BY_RATING_SQL = _CLEAN + """SELECT * FROM apps WHERE type_norm = 'Paid' AND reviews_num >= 1000
ORDER BY rating_num DESC NULLS LAST, reviews_num DESC, app ASC LIMIT 10"""

APP_TYPE_DISTRIBUTION_SQL = _CLEAN + """SELECT type_norm, COUNT(*) AS app_count,
  CAST(SUM(installs_num) AS DOUBLE) AS total_installs FROM apps GROUP BY 1"""

CATEGORY_INSTALLS_SQL = _CLEAN + """SELECT category_norm, COUNT(*) AS num_apps,
  CAST(SUM(installs_num) AS DOUBLE) AS total_installs,
  CAST(SUM(CAST(rating_num AS DECIMAL(38,6))) AS DOUBLE) / COUNT(rating_num) AS avg_rating
FROM apps GROUP BY 1 ORDER BY total_installs DESC, category_norm ASC NULLS LAST"""

APP_STORE_REPORT_SQL = _CLEAN + """, t AS (
  SELECT COUNT(*) AS total_apps, coalesce(SUM(installs_num), 0) AS inst,
         COUNT(*) FILTER (WHERE type_norm = 'Free') AS free_apps,
         coalesce(SUM(installs_num) FILTER (WHERE type_norm = 'Free'), 0) AS free_inst,
         CAST(SUM(CAST(rating_num AS DECIMAL(38,6))) FILTER (WHERE type_norm = 'Free') AS DOUBLE)
           / COUNT(rating_num) FILTER (WHERE type_norm = 'Free') AS avg_rating_free,
         CAST(SUM(CAST(rating_num AS DECIMAL(38,6))) FILTER (WHERE type_norm = 'Paid') AS DOUBLE)
           / COUNT(rating_num) FILTER (WHERE type_norm = 'Paid') AS avg_rating_paid,
         """ + pearson_sql("price_num", "rating_num",
                           "type_norm = 'Paid' AND price_num IS NOT NULL AND rating_num IS NOT NULL") + """
           AS corr_price_rating_paid
  FROM apps),
c AS (SELECT category_norm, SUM(installs_num) AS ci FROM apps GROUP BY 1
      ORDER BY ci DESC, category_norm ASC NULLS FIRST LIMIT 1),
b AS (SELECT app, rating_num, reviews_num, price_num FROM apps
      WHERE type_norm = 'Paid' AND reviews_num >= 1000
      ORDER BY rating_num DESC NULLS LAST, reviews_num DESC, app ASC LIMIT 1)
SELECT t.total_apps, CAST(t.inst AS DOUBLE) AS total_installs,
       CAST(t.free_apps AS DOUBLE) / CASE WHEN t.total_apps = 0 THEN 1 ELSE t.total_apps END AS free_share_apps,
       CAST(t.free_inst AS DOUBLE) / CASE WHEN t.inst = 0 THEN 1 ELSE t.inst END AS free_share_installs,
       coalesce(c.category_norm, 'Unknown') AS top_category, CAST(c.ci AS DOUBLE) AS top_category_installs,
       t.avg_rating_free, t.avg_rating_paid,
       b.app AS best_paid_app, b.rating_num AS best_paid_rating, b.reviews_num AS best_paid_reviews,
       b.price_num AS best_paid_price,
       t.corr_price_rating_paid
FROM t LEFT JOIN c ON true LEFT JOIN b ON true"""
