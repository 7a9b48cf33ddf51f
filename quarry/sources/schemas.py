"""Explicit schemas of the raw tables the jobs read.

Reading with a fixed schema skips inference, pins column types across files
and lets unparsable CSV fields become NULL instead of changing a column's type.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POS_SALES = _schema(
    ("sale_id", L), ("customer_id", L), ("product_id", L), ("store_id", I),
    ("quantity", D), ("price", D), ("sold_at", S), ("channel_id", I), ("payment_method_id", I))

PRODUCTS = _schema(
    ("product_id", L), ("sku", S), ("name", S), ("category", S),
    ("base_price", T.DecimalType(10, 2)), ("active", B))

SHOPPERS = _schema(
    ("customer_id", L), ("name", S), ("email", S), ("phone", S), ("age", D), ("city", S),
    ("created_at", T.TimestampNTZType()))

RETAIL_DAILY = _schema(
    ("sale_date", T.DateType()), ("store_id", S), ("sku", S), ("qty", I), ("unit_price", I), ("promo", I))

STOCK_SNAPSHOTS = _schema(
    ("snapshot_date", T.DateType()), ("store_id", S), ("sku", S), ("on_hand", I))

WEATHER_PAYLOADS = _schema(
    ("fetch_id", L), ("requested_key", S), ("fetched_at", T.TimestampType()), ("http_status", I), ("body", S))

# The gazetteer is read with every column as text; coordinates are typed later.
GAZETTEER = _schema(
    ("country", S), ("city", S), ("accent_city", S), ("region", S), ("population", S),
    ("latitude", S), ("longitude", S))

PATIENT = _schema(("patient_id", I), ("name", S), ("dob", S), ("contact", S), ("condition", S))
DOCTOR = _schema(("doctor_name", S), ("role", S), ("department", S))
APPOINTMENT = _schema(("date", S), ("status", S), ("reason", S))
MEDICAL_RECORD = _schema(("type", S), ("content", S))

HOSPITAL_DOCS = _schema(
    ("_id", S), ("record_id", I), ("entity_type", S), ("patient", PATIENT), ("doctor", DOCTOR),
    ("appointment", APPOINTMENT), ("medical_record", MEDICAL_RECORD), ("patient_id", I),
    ("doctor_name", S), ("date", S), ("reason", S), ("status", S), ("manual_id", I))

APP_LISTINGS = _schema(
    ("app", S), ("category", S), ("rating", D), ("reviews", L), ("size", S), ("installs", S),
    ("app_type", S), ("price", S), ("content_rating", S), ("genres", S), ("last_updated", S),
    ("current_ver", S), ("android_ver", S))

RIDE_TRIPS = _schema(
    ("trip_id", S), ("pickup_at", T.TimestampNTZType()), ("drop_at", T.TimestampNTZType()),
    ("pickup_location", S), ("drop_location", S), ("city", S), ("fare_amount", D), ("payment_type", S))

STAFF_RECORDS = _schema(
    ("emp_id", L), ("first_name", S), ("last_name", S), ("email", S), ("joining_date", S),
    ("department", S), ("department_id", I), ("role_id", I), ("salary", D))

PROMOTIONS = _schema(
    ("promo_id", L), ("sku", S), ("start_date", T.DateType()), ("end_date", T.DateType()), ("discount_pct", I))

JOB_ROLES = _schema(("role_id", I), ("title", S), ("salary", T.DecimalType(10, 2)))

TABLES = {
    "pos_sales": POS_SALES,
    "products": PRODUCTS,
    "shoppers": SHOPPERS,
    "retail_daily": RETAIL_DAILY,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "weather_payloads": WEATHER_PAYLOADS,
    "gazetteer": GAZETTEER,
    "hospital_docs": HOSPITAL_DOCS,
    "app_listings": APP_LISTINGS,
    "ride_trips": RIDE_TRIPS,
    "staff_records": STAFF_RECORDS,
    "job_roles": JOB_ROLES,
    "promotions": PROMOTIONS,
}
