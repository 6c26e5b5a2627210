"""Staging: typed, cleaned, latest-version rows of each raw extract.

Every function filters before it picks versions, exactly as the staging rules
say; moving a filter after the dedup would change which version survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date_or_null, lit_date
from ..functions.text import title_case, trim_spaces
from ..operators.dedup import desc_last, latest_by_columns, latest_per_key
from ..operators.merge import current_rows, latest_changes

# The employment statuses the HR model accepts.
EMPLOYMENT_STATUSES = ["Active", "Inactive", "On Leave", "Terminated"]

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

EMPLOYEE_COLUMNS = [
    "employee_id", "first_name", "last_name", "email", "department", "job_title", "employment_type",
    "hire_date", "termination_date", "employment_status", "manager_id", "location", "salary",
    "source_system", "etl_load_timestamp",
]
# Raw attributes carried beside the cleaned ones for reports that need them.
EMPLOYEE_EXTRAS = [
    "last_modified_date", "phone", "ssn", "position_id", "gender", "ethnicity", "grade_band",
    "is_minority", "is_leader", "personal_email",
]


def plain_decimal(col, decimal_type: str):
    """Trimmed text that is a plain decimal number (no separators), else NULL."""
    t = trim_spaces(col)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(decimal_type))


def clean_employee_rows(raw: DataFrame) -> DataFrame:
    """Standardized employee rows that have an id and a name (no dedup)."""
    c = F.col
    return standardize_employee_rows(raw.where(c("employee_id").isNotNull() & c("first_name").isNotNull() & c("last_name").isNotNull()))


def standardize_employee_rows(raw: DataFrame) -> DataFrame:
    """Typed and standardized employee rows, one for every raw row."""
    c = F.col
    return raw.select(
        F.upper(trim_spaces(c("employee_id"))).alias("employee_id"),
        title_case(trim_spaces(c("first_name"))).alias("first_name"),
        title_case(trim_spaces(c("last_name"))).alias("last_name"),
        F.lower(trim_spaces(c("email"))).alias("email"),
        title_case(trim_spaces(c("department"))).alias("department"),
        title_case(trim_spaces(c("job_title"))).alias("job_title"),
        title_case(trim_spaces(c("employment_type"))).alias("employment_type"),
        iso_date_or_null(c("hire_date")).alias("hire_date"),
        iso_date_or_null(c("termination_date")).alias("termination_date"),
        title_case(trim_spaces(c("employment_status"))).alias("employment_status"),
        F.upper(trim_spaces(c("manager_id"))).alias("manager_id"),
        trim_spaces(c("location")).alias("location"),
        plain_decimal(c("salary"), "decimal(12,2)").alias("salary"),
        c("source_system"),
        c("etl_load_date").try_cast("timestamp_ntz").alias("etl_load_timestamp"),
        *[c(x) for x in EMPLOYEE_EXTRAS],
    )


def employee_version_order():
    """Order that picks the winning employee row: newest load, newest change, then values."""
    first = ["etl_load_timestamp", "last_modified_date", "salary"]
    rest = [x for x in EMPLOYEE_COLUMNS if x not in first] + EMPLOYEE_EXTRAS
    rest = [x for x in rest if x != "last_modified_date"]
    return [desc_last(x) for x in first + rest]


def latest_employee_rows(raw: DataFrame) -> DataFrame:
    """The winning cleaned row per employee, with the raw extras kept."""
    return latest_per_key(clean_employee_rows(raw), ["employee_id"], employee_version_order())


def stg_employees(raw: DataFrame) -> DataFrame:
    """One typed, standardized row per cleaned employee id."""
    return latest_employee_rows(raw).select(*EMPLOYEE_COLUMNS)


INVOICE_COLUMNS = [
    "invoice_id", "client_id", "project_id", "consultant_id", "invoice_number", "invoice_date", "due_date",
    "invoice_status", "invoice_amount", "paid_amount", "outstanding_amount", "payment_date", "payment_method",
    "payment_reference", "aging_bucket", "payment_terms_days", "actual_days_to_pay", "updated_at",
]


def due_date_aging(amount, paid, due, as_of) -> F.Column:
    """'PAID' when fully paid, else buckets of days past the due date."""
    d = F.datediff(lit_date(as_of), due)
    return (
        F.when(amount == paid, "PAID")
        .when(d <= 0, "CURRENT")
        .when(d.between(1, 30), "1-30 Days")
        .when(d.between(31, 60), "31-60 Days")
        .when(d.between(61, 90), "61-90 Days")
        .otherwise("90+ Days")
    )


def stg_invoices(raw: DataFrame, as_of) -> DataFrame:
    """Latest typed row per invoice with balance, due-date aging and payment timing."""
    c = F.col
    typed = raw.where(c("invoice_id").isNotNull() & c("invoice_amount").isNotNull() & c("invoice_date").isNotNull()).select(
        "invoice_id", "client_id", "project_id", "consultant_id",
        F.upper(trim_spaces(c("invoice_number"))).alias("invoice_number"),
        "invoice_date", "due_date",
        F.upper(trim_spaces(c("invoice_status"))).alias("invoice_status"),
        "invoice_amount", "paid_amount",
        (c("invoice_amount") - c("paid_amount")).cast("decimal(14,2)").alias("outstanding_amount"),
        "payment_date",
        F.upper(trim_spaces(c("payment_method"))).alias("payment_method"),
        trim_spaces(c("payment_reference")).alias("payment_reference"),
        due_date_aging(c("invoice_amount"), c("paid_amount"), c("due_date"), as_of).alias("aging_bucket"),
        F.datediff(c("due_date"), c("invoice_date")).alias("payment_terms_days"),
        F.datediff(c("payment_date"), c("invoice_date")).alias("actual_days_to_pay"),
        "updated_at", "_loaded_at",
    )
    order = ["updated_at", "_loaded_at"] + [x for x in INVOICE_COLUMNS if x != "updated_at"]
    return latest_by_columns(typed, ["invoice_id"], order).select(*INVOICE_COLUMNS)


TIMESHEET_COLUMNS = [
    "timesheet_id", "employee_id", "project_id", "client_id", "week_start_date", "fiscal_year", "fiscal_month",
    "billable_hours", "non_billable_hours", "total_hours", "utilization_rate", "billable_revenue", "total_cost",
    "approval_status", "updated_at",
]
HOUR_COLUMNS = ["billable_hours", "non_billable_hours", "overtime_hours", "pto_hours", "holiday_hours"]


def total_hours() -> Column:
    """All hours of a timesheet; unknown ones count as none."""
    return sum((F.coalesce(F.col(h), F.lit(0)) for h in HOUR_COLUMNS[1:]), F.coalesce(F.col(HOUR_COLUMNS[0]), F.lit(0))).cast("decimal(8,2)")


def stg_timesheets(raw: DataFrame, extra_columns=()) -> DataFrame:
    """Latest approved-or-pending version per timesheet with hours, utilization, revenue and cost.

    The rejection test sees the raw status and runs before versions are
    chosen, so a rejected correction leaves the older version standing.
    """
    c = F.col
    kept = raw.where(
        c("timesheet_id").isNotNull() & c("employee_id").isNotNull() & c("week_start_date").isNotNull()
        & (c("approval_status") != "REJECTED")
    )
    order = ["updated_at", "_loaded_at", "billable_hours", "non_billable_hours", "project_id",
             "employee_id", "client_id", "week_start_date", "overtime_hours", "pto_hours", "holiday_hours",
             "bill_rate", "cost_rate", "approval_status", "submitted_at"]
    latest = latest_by_columns(kept, ["timesheet_id"], order)
    worked = F.coalesce(c("billable_hours"), F.lit(0)) + F.coalesce(c("non_billable_hours"), F.lit(0))
    total = total_hours()
    return latest.select(
        "timesheet_id", "employee_id", "project_id", "client_id", "week_start_date",
        F.year("week_start_date").alias("fiscal_year"),
        F.month("week_start_date").alias("fiscal_month"),
        "billable_hours", "non_billable_hours",
        total.alias("total_hours"),
        F.when(worked > 0, F.round(c("billable_hours") / worked, 4))
        .otherwise(F.lit(0))
        .cast("decimal(10,4)")
        .alias("utilization_rate"),
        F.round(c("billable_hours") * c("bill_rate"), 2).cast("decimal(14,2)").alias("billable_revenue"),
        F.round(total * c("cost_rate"), 2).cast("decimal(14,2)").alias("total_cost"),
        F.upper(trim_spaces(c("approval_status"))).alias("approval_status"),
        "updated_at",
        *extra_columns,
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """One typed row per payment id (the latest update); orphan invoices stay."""
    c = F.col
    typed = raw.where(c("payment_id").isNotNull() & c("invoice_id").isNotNull() & c("payment_amount").isNotNull()).select(
        "payment_id", "invoice_id", "payment_date", "payment_amount",
        F.upper(trim_spaces(c("payment_method"))).alias("payment_method"),
        "updated_at",
    )
    order = ["updated_at", "invoice_id", "payment_date", "payment_amount", "payment_method"]
    return latest_by_columns(typed, ["payment_id"], order)


REQUISITION_COLUMNS = [
    "position_id", "requisition_id", "job_title", "department", "job_level", "open_date", "close_date", "status",
    "hiring_manager_id", "recruiter_id", "target_fill_days", "required_skills", "preferred_skills",
    "experience_required", "education",
]
DEFAULT_FILL_DAYS = 45


def normalize_skills(col) -> F.Column:
    """Trimmed, lower-cased, distinct skills in ascending order."""
    return F.array_sort(F.array_distinct(F.transform(col, lambda s: F.lower(trim_spaces(s)))))


def stg_requisitions(raw: DataFrame) -> DataFrame:
    """Latest row per position with cleaned names, skills and the default fill target."""
    c = F.col
    latest = latest_per_key(raw, ["position_id"], [desc_last("updated_at"), desc_last("requisition_id")])
    return latest.select(
        "position_id", "requisition_id",
        title_case(trim_spaces(c("job_title"))).alias("job_title"),
        title_case(trim_spaces(c("department"))).alias("department"),
        title_case(trim_spaces(c("job_level"))).alias("job_level"),
        "open_date", "close_date",
        title_case(trim_spaces(c("status"))).alias("status"),
        "hiring_manager_id", "recruiter_id",
        F.coalesce(c("target_fill_days"), F.lit(DEFAULT_FILL_DAYS)).cast("int").alias("target_fill_days"),
        normalize_skills(c("required_skills")).alias("required_skills"),
        normalize_skills(c("preferred_skills")).alias("preferred_skills"),
        "experience_required", "education",
    )


def profile_key(email, candidate_id) -> F.Column:
    """Normalized email, or 'id:' + candidate id when there is no usable email."""
    e = F.lower(trim_spaces(email))
    return F.when(e.isNull() | (e == ""), F.concat(F.lit("id:"), candidate_id)).otherwise(e)


def stg_candidates(raw: DataFrame) -> DataFrame:
    """One candidate profile per normalized email, from its latest application."""
    c = F.col
    apps = raw.dropDuplicates(["candidate_id"]).withColumn("profile_key", profile_key(c("email"), c("candidate_id")))
    from pyspark.sql import Window

    w = Window.partitionBy("profile_key")
    ranked = apps.withColumn("application_count", F.count(F.lit(1)).over(w))
    latest = latest_per_key(
        ranked, ["profile_key"], [desc_last("applied_date"), desc_last("updated_at"), desc_last("candidate_id")]
    )
    return latest.select(
        "profile_key", "candidate_id",
        title_case(trim_spaces(c("first_name"))).alias("first_name"),
        title_case(trim_spaces(c("last_name"))).alias("last_name"),
        title_case(trim_spaces(c("source"))).alias("source"),
        "applied_date", "requisition_id", "current_stage", "disposition",
        c("application_count").cast("bigint").alias("application_count"),
    )


CLIENT_COLUMNS = [
    "client_id", "client_name", "industry", "contract_type", "billing_terms", "account_manager_id",
    "client_status", "onboard_date", "client_region", "client_tier", "updated_at",
]


def clean_client_changes(raw_clients: DataFrame) -> DataFrame:
    """Typed client changes with their sequence and operation."""
    c = F.col
    return raw_clients.select(
        "client_id", trim_spaces(c("client_name")).alias("client_name"), "industry", "contract_type",
        "billing_terms", "account_manager_id", title_case(trim_spaces(c("client_status"))).alias("client_status"),
        "onboard_date", "client_region", "client_tier", "updated_at", "change_seq", "change_op",
    )


def client_cdc_apply(raw_clients: DataFrame) -> DataFrame:
    """Current clients: the highest change sequence per client wins; a delete removes it."""
    last = latest_changes(None, clean_client_changes(raw_clients), "client_id", "change_seq")
    return current_rows(last, "change_op").select(*CLIENT_COLUMNS)
