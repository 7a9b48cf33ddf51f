"""Hand-made rows for customer identities, the patient registry, promotion periods and weather at the time of sale."""

from __future__ import annotations

import datetime as dt

from quarry.plans import customers, hospital, retail
from quarry.sources import csv, schemas


def test_identities_follow_chains_of_shared_keys(spark):
    # Made-up people: 5-4-3 are linked by phone, then e-mail in other case; invalid and empty values link nobody.
    rows = [(5, None, "111"), (4, " A@x.org", "111 "), (3, "a@X.org ", None), (3, "a@X.org ", None), (9, "none", ""), (8, "none", "")]
    people = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    found = {tuple(r) for r in customers.resolve_customer_identities(people).collect()}
    assert found == {(5, 3, 3), (4, 3, 3), (3, 3, 3), (9, 9, 1), (8, 8, 1)}


def test_registry_keeps_fields_that_later_documents_lack(spark):
    # Made-up patients.
    def doc(id_, name, contact, flat=None):
        return (id_, None, None, None if flat else (1, name, None, contact, None), None, None, None, flat, None, None, None, None, None)

    first, second = (spark.createDataFrame(x, schemas.HOSPITAL_DOCS) for x in (
        [doc("a", "Ann", "1"), doc("b", None, "")], [doc("c", "Anna", None), doc("d", None, None, flat=1)]))
    want = [(1, "Anna", None, "", None, None, "d")]
    assert [tuple(r) for r in hospital.patient_registry(first.union(second)).collect()] == want
    merged = hospital.merge_registry(hospital.patient_registry(first), hospital.patient_registry(second))
    assert [tuple(r) for r in merged.collect()] == want


def test_promotion_periods(spark):
    day = lambda n: dt.date(2024, 1, n)
    daily = spark.createDataFrame([(day(1), "s", "a", 2), (day(2), "s", "a", 6), (day(3), "s", "a", 4), (day(1), "s", "b", 1)],
                                  "sale_date date, store_id string, sku string, qty long")
    promotions = spark.createDataFrame([(1, "a", day(2), day(2), 10), (2, "b", day(1), None, 10), (3, "a", day(3), day(1), None)],
                                       schemas.PROMOTIONS)
    found = {r["promo_id"]: tuple(r)[5:] for r in retail.promo_calendar_uplift(promotions, daily).collect()}
    assert found == {1: (1, 6.0, 3.0, 2.0, 2.0), 2: (1, 1.0, None, None, 2.0), 3: (0, None, 3.0, None, None)}


def test_typed_csv_keeps_texts(spark, scratch_dir):
    rows = [(1, 2.5, ' a, "b" '), (None, None, None), (3, 0.1, "é")]
    frame = spark.createDataFrame(rows, "n long, x double, t string")
    csv.write_csv(frame.fillna({"t": "None"}), f"{scratch_dir}/csv")
    assert {tuple(r) for r in csv.read_csv_typed(spark, f"{scratch_dir}/csv", frame.schema).collect()} == set(rows)
