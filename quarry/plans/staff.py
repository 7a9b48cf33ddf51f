"""HR jobs: cleaning the employee export, the directory and pay reports, keyed
changes, guarded role deletion, surrogate ids and validated batch loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_avg, exact_sum
from quarry.functions.text import DEPARTMENT_SYNONYMS, canonicalize, valid_email
from quarry.operators.changes import assign_ids, changed_rows, delete_by_key, update_by_key
from quarry.operators.clean import dedupe_rows, replace_invalid_with_median
from quarry.operators.constraints import Rule, restrict_delete, split_valid
from quarry.operators.rank import top_k
from quarry.session import fresh_subdir, materialize
from quarry.sources.csv import write_csv
from quarry.sources.tables import read_table

DEFAULT_EMAIL = "unknown@example.com"
UNKNOWN = "Unknown"

# Known departments: id and name.
DEPARTMENTS = [
    (1, "Human Resources"),
    (2, "Information Technology"),
    (3, "Finance"),
    (4, "Sales"),
    (5, "R&D"),
    (6, "Customer Support"),
    (7, "Logistics"),
]


def departments_frame(spark: SparkSession, departments: Sequence[tuple[int, str]] = DEPARTMENTS) -> DataFrame:
    return spark.createDataFrame(list(departments), "department_id int, department_name string")


def clean_employees(staff: DataFrame, email: str = DEFAULT_EMAIL, synonyms=DEPARTMENT_SYNONYMS) -> DataFrame:
    """Drop repeats, fix e-mails, repair salaries with the median, canonicalise departments, fill gaps.

    The median salary is taken after de-duplication over salaries > 0.
    """
    distinct = materialize(dedupe_rows(staff))
    fixed = distinct.withColumn("email", F.when(valid_email("email"), F.col("email")).otherwise(F.lit(email)))
    paid = replace_invalid_with_median(fixed, "salary")
    out = paid.withColumns({
        "department": canonicalize("department", synonyms),
        "first_name": F.coalesce("first_name", F.lit(UNKNOWN)),
        "joining_date": F.coalesce("joining_date", F.lit(UNKNOWN)),
    })
    return out.select(*staff.columns)


def department_pay_summary(cleaned: DataFrame) -> DataFrame:
    """Per canonical department label of cleaned employees: headcount, total, mean, min and max salary.

    NULL department is a group; sorted by headcount descending, then label.
    """
    return (cleaned.groupBy("department")
            .agg(F.count_distinct("emp_id").alias("headcount"), exact_sum("salary").alias("total_salary"),
                 exact_avg("salary").alias("avg_salary"), F.min("salary").alias("min_salary"),
                 F.max("salary").alias("max_salary"))
            .orderBy(F.col("headcount").desc(), F.col("department").asc_nulls_last()))


def distinct_employees(staff: DataFrame) -> DataFrame:
    """Employees once each (repeated export rows are identical copies)."""
    return dedupe_rows(staff)


def employee_directory(staff: DataFrame, roles: DataFrame, departments: DataFrame,
                       emp_id: int | None = None) -> DataFrame:
    """Employees with role title, role salary and department name, by employee id.

    NULL or unknown role and department ids drop the employee.  ``emp_id``
    restricts the result to one employee (0 is a valid id).
    """
    emps = distinct_employees(staff)
    if emp_id is not None:
        emps = emps.where(F.col("emp_id") == F.lit(emp_id))
    r = roles.select("role_id", "title", F.col("salary").alias("role_salary"))
    joined = emps.join(r, "role_id", "inner").join(departments, "department_id", "inner")
    return (joined.select("emp_id", "first_name", "last_name", "email", "title", "role_salary",
                          F.col("department_name").alias("department"))
            .orderBy("emp_id"))


def role_salary_stats(staff: DataFrame, roles: DataFrame) -> DataFrame:
    """Mean role salary and headcount per title, highest paid first; unheld roles absent."""
    emps = distinct_employees(staff).select("emp_id", "role_id")
    joined = emps.join(roles.select("role_id", "title", "salary"), "role_id", "inner")
    return (joined.groupBy("title")
            .agg((F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary"),
                 F.count_distinct("emp_id").alias("headcount"))
            .orderBy(F.col("avg_salary").desc(), F.col("title").asc()))


def top_paid_employees(staff: DataFrame, roles: DataFrame, departments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employees whose roles pay most, ties by smaller id."""
    d = employee_directory(staff, roles, departments)
    return top_k(d.select("emp_id", "first_name", "last_name", "title", "role_salary", "department"),
                 [F.col("role_salary").desc(), F.col("emp_id").asc()], k)


ROLE_DEPARTMENT_CHANGES = {"role_id": "new_role_id", "department_id": "new_department_id"}


def employee_update(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply (emp_id, new_role_id, new_department_id) changes; NULL keeps the old value."""
    return update_by_key(distinct_employees(staff), changes, "emp_id", ROLE_DEPARTMENT_CHANGES)


def employee_update_count(staff: DataFrame, changes: DataFrame) -> int:
    """Number of employees whose row the change batch actually changes."""
    return changed_rows(distinct_employees(staff), changes, "emp_id", ROLE_DEPARTMENT_CHANGES).count()


def employee_delete(staff: DataFrame, keys: DataFrame) -> DataFrame:
    """Employees whose id is not in ``keys`` (a frame with ``emp_id``)."""
    return delete_by_key(distinct_employees(staff), keys, "emp_id")


def employee_delete_count(staff: DataFrame, keys: DataFrame) -> int:
    """Number of employees a deletion batch removes."""
    return distinct_employees(staff).join(keys.select("emp_id").distinct(), "emp_id", "left_semi").count()


def role_delete_blockers(roles: DataFrame, staff: DataFrame, requested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(blocking roles with their employee counts, job_roles without the deletable requested roles)."""
    blockers, remaining = restrict_delete(roles, "role_id", requested, [(staff, "role_id")])
    counts = (staff.where(F.col("role_id").isNotNull()).select("role_id", "emp_id").dropDuplicates()
              .groupBy("role_id").agg(F.count("emp_id").alias("employee_count")))
    return blockers.join(counts, "role_id", "inner").select("role_id", "employee_count"), remaining


def assign_employee_ids(staff: DataFrame, current_max: int = 1000) -> DataFrame:
    """Consecutive new ids above ``current_max`` for the distinct incoming employee ids, by id."""
    incoming = staff.select("emp_id").where(F.col("emp_id").isNotNull()).distinct()
    return assign_ids(incoming, ["emp_id"], current_max).select("emp_id", "new_id")


def employee_rules(roles: DataFrame) -> tuple[list[Rule], DataFrame]:
    """Row rules of the employee table; rules need ``_role_known`` joined in."""
    def nonempty(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    rules = [
        Rule("first_name_present", nonempty("first_name")),
        Rule("last_name_present", nonempty("last_name")),
        Rule("email_valid", valid_email("email")),
        Rule("role_known", F.col("role_id").isNotNull() & F.col("_role_known")),
        Rule("department_known", F.col("department_id").isNotNull() & F.col("department_id").between(1, 7)),
    ]
    return rules, roles.select("role_id").distinct().withColumn("_role_known", F.lit(True))


def employee_batch_load(staff: DataFrame, roles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted employees, rejected rows with the rules they break).

    Repeats of an accepted emp_id are rejected; since such repeats are
    identical rows, one copy of a valid employee is accepted.
    """
    rules, known = employee_rules(roles)
    tagged = (staff.join(known, "role_id", "left")
              .withColumn("_role_known", F.coalesce("_role_known", F.lit(False))))
    valid, rejected = split_valid(tagged, rules)
    copies = valid.select(*staff.columns).groupBy(*staff.columns).agg(F.count("*").alias("_n"))
    accepted = copies.select(*staff.columns)
    # Every copy after the first repeats an accepted emp_id.
    repeats = (copies.where(F.col("_n") > 1)
               .select(*staff.columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))
               .select(*staff.columns, F.array(F.lit("emp_id_unique")).alias("failed_rules")))
    return accepted, rejected.select(*staff.columns, "failed_rules").unionByName(repeats)


def orphan_employee_refs(staff: DataFrame, roles: DataFrame, known_departments: Sequence[int] = range(1, 8)) -> DataFrame:
    """Employees whose non-NULL role or department id points at nothing."""
    emps = distinct_employees(staff).select("emp_id", "role_id", "department_id")
    known = roles.select("role_id").distinct().withColumn("_known", F.lit(True))
    tagged = emps.join(known, "role_id", "left")
    bad_role = F.col("role_id").isNotNull() & F.col("_known").isNull()
    bad_dept = F.col("department_id").isNotNull() & ~F.col("department_id").isin(list(known_departments))
    return (tagged.select("emp_id", "role_id", "department_id", bad_role.alias("bad_role"),
                          bad_dept.alias("bad_department"))
            .where(F.col("bad_role") | F.col("bad_department")))


# ---------------------------------------------------------------------------
# Jobs


def clean_employees_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned employees, also written as CSV to the shared folder."""
    cleaned = materialize(clean_employees(read_table(spark, root, "staff_records")))
    write_csv(cleaned, fresh_subdir(spark, "clean-employees"))
    return cleaned


def department_pay_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return department_pay_summary(clean_employees(read_table(spark, root, "staff_records")))


def employee_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_directory(read_table(spark, root, "staff_records"), read_table(spark, root, "job_roles"),
                              departments_frame(spark))


def role_salary_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return role_salary_stats(read_table(spark, root, "staff_records"), read_table(spark, root, "job_roles"))


def top_paid_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return top_paid_employees(read_table(spark, root, "staff_records"), read_table(spark, root, "job_roles"),
                              departments_frame(spark))


def role_delete_blockers_job(spark: SparkSession, root: str) -> DataFrame:
    roles = read_table(spark, root, "job_roles")
    blockers, _ = role_delete_blockers(roles, read_table(spark, root, "staff_records"), roles.select("role_id"))
    return blockers


def assign_employee_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_employee_ids(read_table(spark, root, "staff_records"), 1000)


def employee_batch_load_job(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = employee_batch_load(read_table(spark, root, "staff_records"), read_table(spark, root, "job_roles"))
    return accepted


def orphan_employee_refs_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_employee_refs(read_table(spark, root, "staff_records"), read_table(spark, root, "job_roles"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

# Title case as the jobs define it: a character is upper-cased when it starts the
# text or follows a non-letter, and lower-cased otherwise.
_TITLE_CASE = (r"array_to_string(list_transform(range(1, length(s) + 1), lambda i: CASE WHEN i = 1 OR NOT "
               r"regexp_matches(substr(s, i - 1, 1), '\p{L}') THEN upper(substr(s, i, 1)) "
               r"ELSE lower(substr(s, i, 1)) END), '')")

CLEAN_EMPLOYEES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM staff_records),
m AS (SELECT quantile_cont(salary, 0.5) AS med FROM d WHERE salary > 0 AND NOT isnan(salary)),
s AS (SELECT *, regexp_replace(department, '^\s+|\s+$', '', 'g') AS s FROM d)
SELECT emp_id, coalesce(first_name, 'Unknown') AS first_name, last_name,
       CASE WHEN regexp_matches(email, '^[^@]+@[^@]+\.[^@]') THEN email ELSE 'unknown@example.com' END AS email,
       coalesce(joining_date, 'Unknown') AS joining_date,
       CASE WHEN s IS NULL THEN NULL
            WHEN lower(s) IN ('hr', 'human resources') THEN 'Human Resources'
            WHEN lower(s) IN ('it', 'information technology') THEN 'Information Technology'
            WHEN lower(s) = 'finance' THEN 'Finance'
            ELSE """ + _TITLE_CASE + r""" END AS department,
       department_id, role_id,
       CASE WHEN salary IS NULL OR isnan(salary) OR salary <= 0 THEN (SELECT med FROM m) ELSE salary END AS salary
FROM s
"""

_DEPARTMENTS_SQL = "(VALUES " + ", ".join(f"({i}, '{n}')" for i, n in DEPARTMENTS) + ") AS dep(department_id, department_name)"

EMPLOYEE_DIRECTORY_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM staff_records)
SELECT e.emp_id, e.first_name, e.last_name, e.email, r.title, r.salary AS role_salary, dep.department_name AS department
FROM e JOIN job_roles r ON e.role_id = r.role_id
JOIN """ + _DEPARTMENTS_SQL + r""" ON e.department_id = dep.department_id
ORDER BY e.emp_id
"""

ROLE_SALARY_STATS_SQL = r"""
WITH e AS (SELECT DISTINCT emp_id, role_id FROM staff_records)
SELECT r.title, CAST(SUM(r.salary) AS DOUBLE) / COUNT(*) AS avg_salary, COUNT(DISTINCT e.emp_id) AS headcount
FROM e JOIN job_roles r ON e.role_id = r.role_id
GROUP BY r.title ORDER BY avg_salary DESC, r.title
"""

TOP_PAID_EMPLOYEES_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM staff_records)
SELECT e.emp_id, e.first_name, e.last_name, r.title, r.salary AS role_salary, dep.department_name AS department
FROM e JOIN job_roles r ON e.role_id = r.role_id
JOIN """ + _DEPARTMENTS_SQL + r""" ON e.department_id = dep.department_id
ORDER BY role_salary DESC, e.emp_id LIMIT 10
"""

ROLE_DELETE_BLOCKERS_SQL = r"""
SELECT r.role_id, COUNT(DISTINCT s.emp_id) AS employee_count
FROM job_roles r JOIN staff_records s ON s.role_id = r.role_id
GROUP BY r.role_id
"""

ASSIGN_EMPLOYEE_IDS_SQL = r"""
SELECT emp_id, 1000 + row_number() OVER (ORDER BY emp_id) AS new_id
FROM (SELECT DISTINCT emp_id FROM staff_records WHERE emp_id IS NOT NULL)
"""

EMPLOYEE_BATCH_LOAD_SQL = r"""
SELECT DISTINCT s.* FROM staff_records s
WHERE s.first_name IS NOT NULL AND s.first_name <> '' AND s.last_name IS NOT NULL AND s.last_name <> ''
  AND coalesce(regexp_matches(s.email, '^[^@]+@[^@]+\.[^@]'), false)
  AND s.role_id IN (SELECT role_id FROM job_roles)
  AND s.department_id BETWEEN 1 AND 7
"""

ORPHAN_EMPLOYEE_REFS_SQL = r"""
WITH e AS (SELECT DISTINCT emp_id, role_id, department_id FROM staff_records),
t AS (
  SELECT e.emp_id, e.role_id, e.department_id,
         e.role_id IS NOT NULL AND r.role_id IS NULL AS bad_role,
         e.department_id IS NOT NULL AND e.department_id NOT IN (1, 2, 3, 4, 5, 6, 7) AS bad_department
  FROM e LEFT JOIN job_roles r ON e.role_id = r.role_id)
SELECT * FROM t WHERE bad_role OR bad_department
"""

DEPARTMENT_PAY_SUMMARY_SQL = "WITH cleaned AS (" + CLEAN_EMPLOYEES_SQL + """)
SELECT department, COUNT(DISTINCT emp_id) AS headcount,
       CAST(SUM(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) AS total_salary,
       CAST(SUM(CAST(salary AS DECIMAL(38,6))) AS DOUBLE) / COUNT(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM cleaned GROUP BY department ORDER BY headcount DESC, department ASC NULLS LAST"""
