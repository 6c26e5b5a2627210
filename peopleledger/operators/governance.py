"""Role-based masking, row filters, audit searches and retention.

These shape role-specific datasets; they are not access control (anyone who
can read the underlying files bypasses them).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_months, lit_date, to_date_value

# Roles that see every department's rows.
PRIVILEGED_ROLES = ["DBA_ROLE", "DATA_ENGINEER_ROLE", "EXECUTIVE_ROLE"]
# Roles that see each masked field in the clear.
EMAIL_CLEAR_ROLES = ["HR_ROLE", "ADMIN_ROLE"]
SALARY_CLEAR_ROLES = ["HR_ROLE", "FINANCE_ROLE", "ADMIN_ROLE"]
SSN_CLEAR_ROLES = ["DBA_ROLE", "HR_ROLE"]
PHONE_CLEAR_ROLES = ["HR_ROLE"]
CANDIDATE_EMAIL_CLEAR_ROLES = ["ADMIN_ROLE"]
OFFER_CLEAR_ROLES = ["TA_ROLE"]
REPORT_ROLES = ["HR_ROLE", "FINANCE_ROLE", "ADMIN_ROLE", "TA_ROLE", "DBA_ROLE", "ANALYST_ROLE", "EXECUTIVE_ROLE"]

# Table and column names whose appearance in query text is audited.
SENSITIVE_PATTERNS = ["%DIM_EMPLOYEE%", "%BASE_SALARY%", "%SSN%", "%FACT_INVOICE%"]

# Retention per domain: (months).
RETENTION_MONTHS = {"finance": 7 * 12, "hr": 5 * 12, "recruitment": 36}


def _in(role: Column, roles: Iterable[str]) -> Column:
    return F.coalesce(role.isin(list(roles)), F.lit(False))


def mask_email(email: Column, role: Column, clear_roles: Iterable[str] = EMAIL_CLEAR_ROLES) -> Column:
    """Clear for ``clear_roles``; otherwise the part before the first '@' becomes '***'."""
    return F.when(_in(role, clear_roles), email).otherwise(F.regexp_replace(email, "^[^@]*", "***"))


def mask_salary(salary: Column, role: Column) -> Column:
    """Clear for HR, FINANCE and ADMIN; NULL (of the same type) otherwise."""
    return F.when(_in(role, SALARY_CLEAR_ROLES), salary)


def mask_ssn(ssn: Column, role: Column) -> Column:
    """Clear for DBA and HR; otherwise 'XXX-XX-' and the last four characters."""
    return F.when(_in(role, SSN_CLEAR_ROLES), ssn).otherwise(F.concat(F.lit("XXX-XX-"), F.right(ssn, F.lit(4))))


def mask_phone(phone: Column, role: Column) -> Column:
    return F.when(_in(role, PHONE_CLEAR_ROLES), phone)


def role_views(employees: DataFrame, roles: Iterable[str] = REPORT_ROLES) -> DataFrame:
    """Each employee row once per role, with that role's masks applied.

    Rows grow by the fixed number of roles; the role column lets a writer
    partition the result into one dataset per role.
    """
    c = F.col
    roles = list(roles)
    per_role = employees.withColumn("role", F.explode(F.array(*[F.lit(r) for r in roles])))
    return per_role.select(
        "role", "employee_id",
        mask_email(c("email"), c("role")).alias("email"),
        mask_salary(c("salary"), c("role")).alias("salary"),
        mask_ssn(c("ssn"), c("role")).alias("ssn"),
        mask_phone(c("phone"), c("role")).alias("phone"),
        "department",
    )


def candidate_role_views(candidates: DataFrame, roles: Iterable[str] = REPORT_ROLES) -> DataFrame:
    """Each candidate once per role: email, phone and offer amount masked for roles that may not see them."""
    c = F.col
    per_role = candidates.withColumn("role", F.explode(F.array(*[F.lit(r) for r in roles])))
    return per_role.select(
        "role", "candidate_id", "requisition_id",
        mask_email(c("email"), c("role"), CANDIDATE_EMAIL_CLEAR_ROLES).alias("email"),
        mask_phone(c("phone"), c("role")).alias("phone"),
        F.when(_in(c("role"), OFFER_CLEAR_ROLES), c("offer_amount")).alias("offer_amount"),
    )


def is_granted() -> Column:
    """Whether a row of the access table opens its department."""
    return F.coalesce(F.col("access_level") != "NONE", F.lit(False))


def department_grants(access: DataFrame) -> DataFrame:
    """(user_name, department_id) pairs a non-privileged user may see; repeated grants collapse."""
    return access.where(is_granted()).select("user_name", "department_id").distinct()


def privileged_users(access: DataFrame) -> DataFrame:
    return access.where(F.col("role_name").isin(PRIVILEGED_ROLES)).select("user_name").distinct()


def visible_rows_per_user(rows: DataFrame, access: DataFrame) -> DataFrame:
    """Rows each user may see per department_id, from per-department counts.

    Rows are first counted per department (a partial aggregate), so the
    fact rows are read once whatever the number of users; the grants table
    is small and fixed in size.
    """
    c = F.col
    per_dept = rows.groupBy("department_id").agg(F.count(F.lit(1)).alias("visible_rows"))
    users = access.select("user_name").distinct()
    priv = privileged_users(access).withColumn("_priv", F.lit(True))
    grants = department_grants(access).join(priv, "user_name", "left_anti")
    everyone = priv.select("user_name", F.lit(1).alias("_all"))
    all_depts = per_dept.withColumn("_all", F.lit(1))
    priv_rows = everyone.join(all_depts, "_all").select("user_name", "department_id", "visible_rows")
    granted_rows = grants.join(per_dept, "department_id").select("user_name", "department_id", "visible_rows")
    return priv_rows.unionByName(granted_rows).join(users, "user_name", "left_semi").where(c("visible_rows") > 0)


def is_sensitive(query_text: Column, patterns: Iterable[str] = SENSITIVE_PATTERNS) -> Column:
    """Whether the upper-cased text matches one of the LIKE patterns."""
    return reduce(Column.__or__, (F.upper(query_text).like(p) for p in patterns))


def sensitive_queries(history: DataFrame, as_of, days: int = 90, patterns: Iterable[str] = SENSITIVE_PATTERNS) -> DataFrame:
    """Queries since as_of - ``days`` whose upper-cased text matches a sensitive LIKE pattern."""
    c = F.col
    since = F.date_sub(lit_date(as_of), days)
    hit = is_sensitive(c("query_text"), patterns)
    return history.where((c("start_time") >= since.cast("timestamp_ntz")) & hit).orderBy(c("start_time").desc(), c("query_id").asc())


def retention_cutoff(as_of, months: int):
    return add_months(as_of, -months)


def split_retention(df: DataFrame, date_col: str, as_of, months: int) -> tuple[DataFrame, DataFrame]:
    """(kept rows, removed rows): removed when the date is before as_of - months; NULL dates are kept."""
    cutoff = lit_date(retention_cutoff(as_of, months))
    old = F.coalesce(F.col(date_col) < cutoff, F.lit(False))
    return df.where(~old), df.where(old)
