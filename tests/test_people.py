"""Customer and staff jobs checked against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import customers, staff
from quarry.plans import sales
from tests.compare import assert_matches_sql
from tests.conftest import DATA_DIR, duck

CASES = [
    (customers.clean_customers_job, customers.CLEAN_CUSTOMERS_SQL, False),
    (customers.duplicate_customer_emails_job, customers.DUPLICATE_CUSTOMER_EMAILS_SQL, False),
    (sales.customer_city_revenue_job, customers.CUSTOMER_CITY_REVENUE_SQL, False),
    (staff.clean_employees_job, staff.CLEAN_EMPLOYEES_SQL, False),
    (staff.employee_directory_job, staff.EMPLOYEE_DIRECTORY_SQL, True),
    (staff.role_salary_stats_job, staff.ROLE_SALARY_STATS_SQL, True),
    (staff.top_paid_employees_job, staff.TOP_PAID_EMPLOYEES_SQL, True),
    (staff.role_delete_blockers_job, staff.ROLE_DELETE_BLOCKERS_SQL, False),
    (staff.assign_employee_ids_job, staff.ASSIGN_EMPLOYEE_IDS_SQL, False),
    (staff.employee_batch_load_job, staff.EMPLOYEE_BATCH_LOAD_SQL, False),
    (staff.orphan_employee_refs_job, staff.ORPHAN_EMPLOYEE_REFS_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, job, sql, ordered):
    odd = os.path.join(DATA_DIR, "odd")
    assert_matches_sql(job(spark, odd), duck(odd), sql, ordered=ordered)


def test_clean_customers_golden(spark):
    # Made-up customers covering each repair: duplicate rows, bad e-mails, bad ages, missing fields.
    rows = [
        (1, "Ann", "ann@x.com", "1", 30.0, "Pune", None),
        (1, "Ann", "ann@x.com", "1", 30.0, "Pune", None),
        (2, "Bob", "bob-at-x.com", "2", 0.0, None, None),
        (3, None, "c@x", "3", float("nan"), "Goa", None),
        (4, "Dee", "", "4", None, "Goa", None),
        (5, "Eve", None, "5", 26.0, " goa ", None),
        (6, "Fay", "fay@y.org", "6", -3.0, "Goa", None),
        (7, "Gus", "gus@z.co.uk", "7", 28.0, "Goa", None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, name string, email string, phone string, age double, "
                                     "city string, created_at timestamp_ntz")
    out = {r["customer_id"]: r for r in customers.clean_customers(df).collect()}
    assert len(out) == 7
    assert out[1]["email"] == "ann@x.com"
    for i in (2, 3, 4, 5):
        assert out[i]["email"] == "unknown@example.com"
    # Median of the positive ages after de-duplication: 26, 28, 30 -> 28.
    for i in (2, 3, 4, 6):
        assert out[i]["age"] == 28.0
    assert out[3]["name"] == "Unknown" and out[2]["city"] == "Unknown" and out[5]["city"] == " goa "


def test_clean_employees_golden(spark):
    # Made-up HR rows: a duplicate, bad salaries and department label variants.
    rows = [
        (101, "A", "L", "a@x.com", "2020-01-01", "HR", 1, 1, 50000.0),
        (101, "A", "L", "a@x.com", "2020-01-01", "HR", 1, 1, 50000.0),
        (102, "B", "L", "b@x.com", "2020-01-01", " human resources ", 1, 1, 70000.0),
        (103, "C", "L", "c@x.com", "2020-01-01", "it ", 2, 1, 0.0),
        (104, None, "L", "bad", "2020-01-01", "r&d", 5, 1, 75000.0),
        (105, "E", "L", "e@x.com", None, "customer support", 6, 1, 60000.0),
        (106, "F", "L", "f@x.com", "2020-01-01", None, 4, 1, float("nan")),
    ]
    df = spark.createDataFrame(rows, "emp_id long, first_name string, last_name string, email string, "
                                     "joining_date string, department string, department_id int, role_id int, "
                                     "salary double")
    out = {r["emp_id"]: r for r in staff.clean_employees(df).collect()}
    assert len(out) == 6
    # After de-duplication the positive salaries are 50000, 70000, 75000, 60000 -> 65000.
    assert out[103]["salary"] == 65000.0 and out[106]["salary"] == 65000.0
    assert out[101]["department"] == "Human Resources" and out[102]["department"] == "Human Resources"
    assert out[103]["department"] == "Information Technology"
    assert out[104]["department"] == "R&D" and out[105]["department"] == "Customer Support"
    assert out[106]["department"] is None
    assert out[104]["first_name"] == "Unknown" and out[105]["joining_date"] == "Unknown"
    assert out[104]["email"] == "unknown@example.com"


def test_employee_update_and_delete(spark, small_dir):
    from quarry.sources.tables import read_table

    emp = read_table(spark, small_dir, "staff_records")
    ids = [r[0] for r in emp.select("emp_id").distinct().orderBy("emp_id").limit(3).collect()]
    changes = spark.createDataFrame([(ids[0], 1, None), (-1, 2, 2)],
                                    "emp_id long, new_role_id int, new_department_id int")
    updated = {r["emp_id"]: r for r in staff.employee_update(emp, changes).collect()}
    before = {r["emp_id"]: r for r in staff.distinct_employees(emp).collect()}
    assert set(updated) == set(before)
    assert updated[ids[0]]["role_id"] == 1
    assert updated[ids[0]]["department_id"] == before[ids[0]]["department_id"]
    assert updated[ids[1]] == before[ids[1]]
    keys = spark.createDataFrame([(ids[0],), (-1,)], "emp_id long")
    remaining = staff.employee_delete(emp, keys)
    assert remaining.count() == len(before) - 1
    assert staff.employee_delete_count(emp, keys) == 1
    assert staff.employee_update_count(emp, changes) == (0 if before[ids[0]]["role_id"] == 1 else 1)
    assert remaining.where(F.col("emp_id") == ids[0]).count() == 0


def test_assign_ids_are_consecutive(spark, small_dir):
    from quarry.operators.changes import assign_ids

    df = spark.range(0, 5000, 3).withColumnRenamed("id", "k")
    out = assign_ids(df, ["k"], 41, partitions=7).orderBy("k").collect()
    assert [r["new_id"] for r in out] == list(range(42, 42 + len(out)))


def test_batch_mode_loads_nothing_when_a_row_is_bad(spark, small_dir):
    from quarry.operators.constraints import Rule, validated_load

    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    loaded, rejected = validated_load(None, df, [Rule("name_present", F.col("name").isNotNull())], mode="batch")
    assert loaded.count() == 0 and rejected.count() == 1
    loaded, rejected = validated_load(None, df, [Rule("name_present", F.col("name").isNotNull())], mode="row")
    assert loaded.count() == 1


def test_department_pay_summary_matches_sql(spark, small_dir):
    assert_matches_sql(staff.department_pay_summary_job(spark, small_dir), duck(small_dir),
                       staff.DEPARTMENT_PAY_SUMMARY_SQL, ordered=True)
    odd = os.path.join(DATA_DIR, "odd")
    assert_matches_sql(staff.department_pay_summary_job(spark, odd), duck(odd), staff.DEPARTMENT_PAY_SUMMARY_SQL,
                       ordered=True)
