"""Table loads: the jobs' results written as Parquet tables with their load rules.

Each load writes in one Spark job, so readers see the old or the new files,
never a half-written table.  Versioned tables keep each state under
``<table>/version=<n>``; readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.plans import apps, forecast, hospital, retail, sales, staff, trips, weather
from quarry.session import fresh_subdir, materialize
from quarry.sources.tables import read_table


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest version of a versioned table and its number (-1 when there is none)."""
    df = read_if_exists(spark, path)
    if df is None:
        return None, -1
    n = df.agg(F.max("version")).first()[0]
    return df.where(F.col("version") == n).drop("version"), n


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/version={version}")


# ---------------------------------------------------------------------------
# Sales


def write_clean_sales(spark: SparkSession, root: str, out: str) -> None:
    sales.clean_sales(read_table(spark, root, "pos_sales")).write.mode("overwrite").parquet(out)


def insert_enriched_sales(spark: SparkSession, root: str, table: str, store_cities: DataFrame,
                          default_city: str) -> int:
    """Create the sales table if absent and append only sale ids not yet present; returns rows added."""
    rows = sales.enriched_sales_rows(read_table(spark, root, "pos_sales", with_order=True), store_cities,
                                     default_city, read_table(spark, root, "weather_payloads"))
    existing = read_if_exists(spark, table)
    new = rows if existing is None else rows.join(existing.select("sale_id"), "sale_id", "left_anti")
    new = new.persist()
    added = new.count()
    new.write.mode("append").parquet(table)
    new.unpersist()
    return added


def load_sale_lines(spark: SparkSession, root: str, table: str, quarantine: str) -> dict[str, int]:
    accepted, rejected = sales.sales_mart_load(read_table(spark, root, "pos_sales", with_order=True),
                                               read_table(spark, root, "products"),
                                               read_table(spark, root, "shoppers"))
    accepted.write.mode("overwrite").parquet(table)
    rejected.write.mode("overwrite").parquet(quarantine)
    return {"accepted": spark.read.parquet(table).count(), "rejected": spark.read.parquet(quarantine).count()}


def load_catalog(spark: SparkSession, root: str, table: str, quarantine: str) -> dict[str, int]:
    accepted, rejected = sales.product_catalog_load(read_table(spark, root, "products"))
    accepted.write.mode("overwrite").parquet(table)
    rejected.write.mode("overwrite").parquet(quarantine)
    return {"accepted": spark.read.parquet(table).count(), "rejected": spark.read.parquet(quarantine).count()}


# ---------------------------------------------------------------------------
# Staff


def load_employees(spark: SparkSession, root: str, table: str, quarantine: str, mode: str = "row") -> dict[str, int]:
    """Append valid employees to the table and quarantine the rest; ``batch`` mode loads nothing on any rejection.

    Employees already in the table are left out, so a repeated load adds nobody.
    """
    accepted, rejected = staff.employee_batch_load(read_table(spark, root, "staff_records"),
                                                   read_table(spark, root, "job_roles"))
    rejected.write.mode("overwrite").parquet(quarantine)
    n_rejected = spark.read.parquet(quarantine).count()
    if mode == "batch" and n_rejected:
        return {"accepted": 0, "rejected": n_rejected}
    existing = read_if_exists(spark, table)
    if existing is not None:
        accepted = accepted.join(existing.select("emp_id"), "emp_id", "left_anti").select(*accepted.columns)
    accepted = materialize(accepted)
    accepted.write.mode("append").parquet(table)
    return {"accepted": accepted.count(), "rejected": n_rejected}


def delete_unreferenced_roles(spark: SparkSession, root: str, out: str, requested: DataFrame | None = None) -> int:
    """Write job_roles without the requested roles nobody holds; returns the number of blocking roles."""
    roles = read_table(spark, root, "job_roles")
    blockers, remaining = staff.role_delete_blockers(roles, read_table(spark, root, "staff_records"),
                                                     requested if requested is not None else roles.select("role_id"))
    remaining.write.mode("overwrite").parquet(out)
    return blockers.count()


# ---------------------------------------------------------------------------
# Weather


def store_observations(spark: SparkSession, payloads: DataFrame, store: str) -> dict[str, int]:
    """Insert observations with new (city, time) keys into the store; count skipped payloads."""
    existing = read_if_exists(spark, store)
    new = weather.store_new_observations(existing, payloads).persist()
    inserted = new.count()
    new.write.mode("append").parquet(store)
    new.unpersist()
    audit = weather.weather_fetch_audit(payloads).first()
    return {"inserted": inserted, "skipped": audit["failed"] + audit["malformed"]}


def upsert_daily_table(spark: SparkSession, payloads: DataFrame, table: str) -> int:
    """Create the daily weather table if absent and upsert on (date, city); returns the new version.

    The table keeps each row's ``fetch_id``, which settles equal fetch times between runs.
    """
    current, n = latest_version(spark, table)
    write_version(weather.newest_daily_rows(payloads, current), table, n + 1)
    return n + 1


def append_daily_table(spark: SparkSession, payloads: DataFrame, table: str) -> None:
    weather.daily_weather_append(payloads).write.mode("append").parquet(table)


def write_locations(spark: SparkSession, gazetteer_ordered: DataFrame, table: str) -> int:
    """All-or-nothing load: the cleaned locations (empty if any coordinate is bad) in one write."""
    weather.load_locations(gazetteer_ordered).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).count()


def collect_reports(spark: SparkSession, payloads: DataFrame, locations: DataFrame, store: str,
                    counts: str) -> None:
    """Append report documents to the store and this run's outcome counts to the counts table."""
    weather.collect_weather_reports(payloads, locations).write.mode("append").json(store)
    (weather.report_run_counts(payloads, locations).withColumn("run_at", F.current_timestamp())
     .write.mode("append").parquet(counts))


# ---------------------------------------------------------------------------
# Hospital documents


def update_appointment_status(docs: DataFrame, manual_id: int, status: str, out: str) -> dict[str, int]:
    counts = hospital.status_update_counts(docs, manual_id, status)
    hospital.appointment_status_update(docs, manual_id, status).write.mode("overwrite").parquet(out)
    return counts


def delete_first_document(docs: DataFrame, manual_id: int, out: str) -> int:
    remaining = hospital.delete_first_record(docs, manual_id)
    remaining.write.mode("overwrite").parquet(out)
    return docs.count() - docs.sparkSession.read.parquet(out).count()


def upsert_patient_registry(spark: SparkSession, docs: DataFrame, table: str) -> int:
    """Create the registry if absent and merge newer documents into it; returns the new version."""
    current, n = latest_version(spark, table)
    newer = hospital.patient_registry(docs)
    write_version(newer if current is None else hospital.merge_registry(current, newer), table, n + 1)
    return n + 1


def append_documents(docs: DataFrame, incoming: DataFrame, out: str) -> None:
    hospital.appointment_documents(incoming).write.mode("append").parquet(out)


# ---------------------------------------------------------------------------
# Retail forecast


def run_retail_forecast(spark: SparkSession, root: str, out: str, **model_params) -> dict:
    """Layers, model fit on the training split, holdout metrics, saved model, forecast and skipped series."""
    gold = retail.write_layers(read_table(spark, root, "retail_daily"), read_table(spark, root, "stock_snapshots"),
                               out)
    split = forecast.split_features(gold)
    model = forecast.fit_on_train(split, **model_params)
    forecast.persist_model(model, f"{out}/model")
    metrics = forecast.demand_model_evaluation(split, model).first().asDict()
    forecast.recursive_forecast(model, gold).write.mode("overwrite").parquet(f"{out}/forecast")
    retail.forecast_skipped_series(gold).write.mode("overwrite").parquet(f"{out}/skipped_series")
    return metrics


def land_fetches(spark: SparkSession, fetched: DataFrame, log: str) -> DataFrame:
    """Append fetch results ``(key, http_status, body, fetched_at)`` to the payload log with new fetch ids.

    Ids continue above the log's current maximum, assigned without a
    single-partition window.  The batch is written once, so later reads never
    repeat the requests.
    """
    from quarry.operators.changes import assign_ids

    existing = read_if_exists(spark, log)
    current = existing.agg(F.max("fetch_id")).first()[0] if existing is not None else None
    rows = materialize(fetched.select(F.col("key").alias("requested_key"), "fetched_at", "http_status", "body"))
    with_ids = assign_ids(rows, ["fetched_at", "requested_key"], current or 0, out="fetch_id")
    with_ids.select("fetch_id", "requested_key", "fetched_at", "http_status", "body").write.mode("append").parquet(log)
    return spark.read.parquet(log)


def run_weather_collection(spark: SparkSession, locations: DataFrame, fetcher, log: str, report_store: str,
                           counts: str, partitions: int = 8) -> None:
    """Fetch current weather for every location, land the responses, then append reports and run counts."""
    from quarry.sources.fetch import fetch_payloads

    before = read_if_exists(spark, log)
    last_id = before.agg(F.max("fetch_id")).first()[0] if before is not None else None
    fetched = fetch_payloads(locations, "city_name", fetcher, partitions)
    payloads = land_fetches(spark, fetched, log)
    this_run = payloads.where(F.col("fetch_id") > F.lit(last_id or 0))
    collect_reports(spark, this_run, locations, report_store, counts)


# ---------------------------------------------------------------------------
# Jobs that load into a new folder below the shared one and return the table they wrote


def clean_sales_table_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_subdir(spark, "clean-sales")
    write_clean_sales(spark, root, out)
    return spark.read.parquet(out)


def sale_line_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sale lines; rejected ones are in ``quarantine`` beside them."""
    out = fresh_subdir(spark, "sale-lines")
    load_sale_lines(spark, root, f"{out}/lines", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/lines")


def catalog_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted products; rejected ones are in ``quarantine`` beside them."""
    out = fresh_subdir(spark, "catalog")
    load_catalog(spark, root, f"{out}/products", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/products")


def employee_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted employees; rejected rows are in ``quarantine`` beside them."""
    out = fresh_subdir(spark, "employees")
    load_employees(spark, root, f"{out}/employees", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/employees")


def observation_store_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_subdir(spark, "observations")
    store_observations(spark, read_table(spark, root, "weather_payloads"), out)
    return spark.read.parquet(out)


def retail_layers_job(spark: SparkSession, root: str) -> DataFrame:
    """The gold table, written with its bronze and silver layers."""
    return retail.write_layers(read_table(spark, root, "retail_daily"), read_table(spark, root, "stock_snapshots"),
                               fresh_subdir(spark, "retail"))


def locations_table_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_subdir(spark, "locations")
    write_locations(spark, read_table(spark, root, "gazetteer", with_order=True), out)
    return spark.read.parquet(out)


def patient_registry_job(spark: SparkSession, root: str) -> DataFrame:
    table = fresh_subdir(spark, "patient-registry")
    upsert_patient_registry(spark, read_table(spark, root, "hospital_docs"), table)
    return latest_version(spark, table)[0]


def app_report_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """The headline row, written with the tables of the app-store report."""
    out = fresh_subdir(spark, "app-report")
    apps.write_app_store_report(read_table(spark, root, "app_listings"), out)
    return spark.read.parquet(f"{out}/app_store_report")


def trip_report_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """The headline row, written with the tables of the ride report."""
    out = fresh_subdir(spark, "trip-report")
    trips.write_trip_report(read_table(spark, root, "ride_trips"), out)
    return spark.read.parquet(f"{out}/trip_report")


def raw_trip_report_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Cities of uncleaned trips, written with their busiest locations, payment counts and top fares."""
    out = fresh_subdir(spark, "raw-trip-report")
    trips.write_raw_trip_report(read_table(spark, root, "ride_trips"), out)
    return spark.read.parquet(f"{out}/trip_report_raw")


def daily_weather_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily weather table after a load that appends a row for every fetch."""
    out = fresh_subdir(spark, "daily-weather-rows")
    append_daily_table(spark, read_table(spark, root, "weather_payloads"), out)
    return spark.read.parquet(out)


def daily_weather_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily weather table after an upsert on date and city."""
    table = fresh_subdir(spark, "daily-weather")
    upsert_daily_table(spark, read_table(spark, root, "weather_payloads"), table)
    return latest_version(spark, table)[0].select(*weather.DAILY_COLUMNS)


def role_blockers_job(spark: SparkSession, root: str) -> DataFrame:
    """Roles that employees still hold; ``job_roles`` without the others is written."""
    delete_unreferenced_roles(spark, root, fresh_subdir(spark, "job-roles"))
    return staff.role_delete_blockers_job(spark, root)
