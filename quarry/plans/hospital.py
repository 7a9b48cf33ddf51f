"""Hospital document collection jobs: lookup by patient across both document
shapes, reshaping flat appointments to the nested shape, appending new
appointments, updating and deleting the first of several matches.

The collection mixes two shapes: nested documents (patient, doctor,
appointment and medical_record records) and flat appointment documents
(top-level patient_id, doctor_name, date, reason, status).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.changes import append_rows, delete_first_match, first_match_key, update_first_nested
from quarry.operators.clean import match_any_path
from quarry.sources.schemas import APPOINTMENT, DOCTOR, HOSPITAL_DOCS, PATIENT
from quarry.sources.tables import read_table

DOC_COLUMNS = HOSPITAL_DOCS.fieldNames()
NESTED = ["patient", "doctor", "appointment", "medical_record"]
PATIENT_PATHS = ["patient.patient_id", "patient_id"]
# Values of a newly booked appointment.
NEW_APPOINTMENT_STATUS = "Scheduled"
NEW_APPOINTMENT_MANUAL_ID = 999


def _null_struct_of(fields: dict, stype) -> F.Column:
    """Struct of ``stype`` from given field columns (others NULL); NULL when every given field is NULL."""
    parts = [fields.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in stype.fields]
    any_set = F.lit(False)
    for c in fields.values():
        any_set = any_set | c.isNotNull()
    return F.when(any_set, F.struct(*parts))


def patient_document_counts(docs: DataFrame) -> DataFrame:
    """Documents per patient id, counting a document once even if both id fields hold it."""
    ids = F.array_distinct(F.array(*[F.col(p) for p in PATIENT_PATHS]))
    per_doc = docs.select(F.explode(ids).alias("patient_id")).where(F.col("patient_id").isNotNull())
    return per_doc.groupBy("patient_id").agg(F.count("*").alias("documents"))


def busiest_patient(docs: DataFrame) -> int | None:
    """The patient id on most documents (ties to the smallest id)."""
    row = (patient_document_counts(docs).orderBy(F.col("documents").desc(), F.col("patient_id").asc())
           .limit(1).first())
    return None if row is None else row["patient_id"]


def patient_records_lookup(docs: DataFrame, patient_id: int | None = None) -> DataFrame:
    """All documents of one patient, nested or flat (default: the patient with most documents)."""
    if patient_id is None:
        patient_id = busiest_patient(docs)
    return match_any_path(docs, PATIENT_PATHS, patient_id).select(*DOC_COLUMNS)


def patient_registry(docs: DataFrame) -> DataFrame:
    """One record per patient: each field from the newest document (by ``_id``) that supplies it."""
    fields = {c: F.col(f"patient.{c}") for c in ("name", "dob", "contact", "condition")}
    fields["doctor_name"] = F.coalesce("doctor.doctor_name", "doctor_name")
    newest = lambda c: F.max(F.when(c.isNotNull(), F.struct(F.col("_id"), c.alias("value"))))["value"]
    return (docs.withColumn("_patient", F.coalesce("patient.patient_id", "patient_id")).where("_patient is not null")
            .groupBy(F.col("_patient").alias("patient_id"))
            .agg(*[newest(c).alias(name) for name, c in fields.items()], F.max("_id").alias("last_document")))


def merge_registry(current: DataFrame, newer: DataFrame) -> DataFrame:
    """``current`` records with every field that ``newer`` records supply."""
    old, new = current.alias("old"), newer.alias("new")
    return old.join(new, "patient_id", "full_outer").select(
        "patient_id", *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in current.columns if c != "patient_id"])


def normalize_hospital_docs(docs: DataFrame) -> DataFrame:
    """Every document in the nested shape; flat appointment fields move into records."""
    flat = F.lit(True)
    for c in NESTED:
        flat = flat & F.col(c).isNull()
    patient = _null_struct_of({"patient_id": F.col("patient_id")}, PATIENT)
    doctor = _null_struct_of({"doctor_name": F.col("doctor_name")}, DOCTOR)
    appointment = _null_struct_of({"date": F.col("date"), "status": F.col("status"), "reason": F.col("reason")},
                                  APPOINTMENT)
    return docs.select(
        "_id", "record_id", "entity_type",
        F.when(flat, patient).otherwise(F.col("patient")).alias("patient"),
        F.when(flat, doctor).otherwise(F.col("doctor")).alias("doctor"),
        F.when(flat, appointment).otherwise(F.col("appointment")).alias("appointment"),
        "medical_record", "manual_id")


def new_object_ids(seed_cols: list[str]) -> F.Column:
    """24-hex document ids hashed from the row's fields and its position in the batch.

    The same batch always gets the same ids, so a recomputed or retried task
    reproduces them.
    """
    basis = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in seed_cols],
                        F.monotonically_increasing_id().cast("string"))
    return F.substring(F.sha2(basis, 256), 1, 24)


def appointment_documents(incoming: DataFrame, manual_id: int = NEW_APPOINTMENT_MANUAL_ID,
                          status: str = NEW_APPOINTMENT_STATUS) -> DataFrame:
    """Flat appointment documents for (patient_id, doctor_name, date, reason) rows, with fresh ids."""
    rows = incoming.select(F.col("patient_id").cast("int"), "doctor_name", "date", "reason")
    return rows.select(
        new_object_ids(["patient_id", "doctor_name", "date", "reason"]).alias("_id"),
        F.lit("appointment").alias("entity_type"), "patient_id", "doctor_name", "date", "reason",
        F.lit(status).alias("status"), F.lit(manual_id).cast("int").alias("manual_id"))


def append_appointments(docs: DataFrame, incoming: DataFrame, manual_id: int = NEW_APPOINTMENT_MANUAL_ID) -> DataFrame:
    """The collection plus one new flat appointment document per incoming row (absent fields NULL).

    New ids are checked against the collection; a clash (a 64-bit hash
    collision) fails the job rather than produce a duplicate id.
    """
    new_docs = appointment_documents(incoming, manual_id)
    clash = new_docs.join(docs.select("_id"), "_id", "left_semi").limit(1).count()
    if clash:
        raise RuntimeError("generated document id already present; rerun to draw new ids")
    return append_rows(docs, new_docs).select(*DOC_COLUMNS)


def common_appointment_manual_id(docs: DataFrame) -> int | None:
    """The manual id on most appointment documents (ties to the smallest)."""
    row = (docs.where((F.col("entity_type") == "appointment") & F.col("manual_id").isNotNull())
           .groupBy("manual_id").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("manual_id").asc()).limit(1).first())
    return None if row is None else row["manual_id"]


def appointment_match(manual_id: int) -> F.Column:
    return (F.col("manual_id") == F.lit(manual_id)) & (F.col("entity_type") == "appointment")


def appointment_status_update(docs: DataFrame, manual_id: int | None = None, status: str = "Completed") -> DataFrame:
    """Set appointment.status on the first appointment document (smallest _id) with ``manual_id``."""
    if manual_id is None:
        manual_id = common_appointment_manual_id(docs)
    return update_first_nested(docs, appointment_match(manual_id), "_id", "appointment", "status", status)


def status_update_counts(docs: DataFrame, manual_id: int, status: str = "Completed") -> dict[str, int]:
    """Matched documents and modified documents (0 or 1) of a status update."""
    matched = docs.where(appointment_match(manual_id))
    first = first_match_key(docs, appointment_match(manual_id), "_id")
    changed = (docs.join(first, docs["_id"] == first["_first"], "left_semi")
               .where(~F.coalesce(F.col("appointment.status") == F.lit(status), F.lit(False))))
    return {"matched": matched.count(), "modified": changed.count()}


def delete_first_record(docs: DataFrame, manual_id: int | None = None) -> DataFrame:
    """Remove the document with the smallest _id among those with ``manual_id`` (any entity type)."""
    if manual_id is None:
        manual_id = common_appointment_manual_id(docs)
    return delete_first_match(docs, F.col("manual_id") == F.lit(manual_id), "_id")


# ---------------------------------------------------------------------------
# Jobs


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hospital_docs")


def patient_records_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_records_lookup(_docs(spark, root))


def normalize_hospital_docs_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_hospital_docs(_docs(spark, root))


def appointment_status_update_job(spark: SparkSession, root: str) -> DataFrame:
    return appointment_status_update(_docs(spark, root))


def delete_first_record_job(spark: SparkSession, root: str) -> DataFrame:
    return delete_first_record(_docs(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_BUSIEST_PATIENT = """(SELECT pid FROM (
    SELECT pid, COUNT(*) AS n FROM (
      SELECT DISTINCT _id, unnest([patient.patient_id, patient_id]) AS pid FROM hospital_docs) WHERE pid IS NOT NULL
    GROUP BY pid ORDER BY n DESC, pid LIMIT 1))"""

PATIENT_RECORDS_LOOKUP_SQL = f"""SELECT * FROM hospital_docs
WHERE coalesce(patient.patient_id = {_BUSIEST_PATIENT}, false) OR coalesce(patient_id = {_BUSIEST_PATIENT}, false)"""

NORMALIZE_HOSPITAL_DOCS_SQL = """
WITH d AS (SELECT *, patient IS NULL AND doctor IS NULL AND appointment IS NULL AND medical_record IS NULL AS flat
           FROM hospital_docs)
SELECT _id, record_id, entity_type,
  CASE WHEN NOT flat THEN patient WHEN patient_id IS NULL THEN NULL
       ELSE {'patient_id': patient_id, 'name': NULL::VARCHAR, 'dob': NULL::VARCHAR, 'contact': NULL::VARCHAR,
             'condition': NULL::VARCHAR} END AS patient,
  CASE WHEN NOT flat THEN doctor WHEN doctor_name IS NULL THEN NULL
       ELSE {'doctor_name': doctor_name, 'role': NULL::VARCHAR, 'department': NULL::VARCHAR} END AS doctor,
  CASE WHEN NOT flat THEN appointment WHEN date IS NULL AND status IS NULL AND reason IS NULL THEN NULL
       ELSE {'date': date, 'status': status, 'reason': reason} END AS appointment,
  medical_record, manual_id
FROM d"""

_COMMON_MANUAL_ID = """(SELECT manual_id FROM hospital_docs WHERE entity_type = 'appointment' AND manual_id IS NOT NULL
   GROUP BY manual_id ORDER BY COUNT(*) DESC, manual_id LIMIT 1)"""

APPOINTMENT_STATUS_UPDATE_SQL = f"""
WITH first AS (SELECT min(_id) AS fid FROM hospital_docs
               WHERE manual_id = {_COMMON_MANUAL_ID} AND entity_type = 'appointment')
SELECT _id, record_id, entity_type, patient, doctor,
  CASE WHEN _id = (SELECT fid FROM first) THEN
         {{'date': appointment.date, 'status': 'Completed', 'reason': appointment.reason}}
       ELSE appointment END AS appointment,
  medical_record, patient_id, doctor_name, date, reason, status, manual_id
FROM hospital_docs"""

DELETE_FIRST_RECORD_SQL = f"""
SELECT * FROM hospital_docs
WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM hospital_docs WHERE manual_id = {_COMMON_MANUAL_ID})"""

PATIENT_REGISTRY_SQL = r"""
WITH d AS (SELECT _id, coalesce(patient.patient_id, patient_id) AS pid, patient AS p,
                  coalesce(doctor.doctor_name, doctor_name) AS doc FROM hospital_docs)
SELECT pid AS patient_id, arg_max(p.name, _id) AS name, arg_max(p.dob, _id) AS dob, arg_max(p.contact, _id) AS contact,
       arg_max(p.condition, _id) AS condition, arg_max(doc, _id) AS doctor_name, max(_id) AS last_document
FROM d WHERE pid IS NOT NULL GROUP BY 1
"""
