"""The check suites run on raw extracts and on the modelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date_or_null, lit_date
from ..functions.text import strip_whitespace, title_case, trim_spaces
from ..models.staging import EMPLOYMENT_STATUSES, PLAIN_DECIMAL
from ..operators.quality import (
    accepted_values_rule, future_date_rule, not_null_rule, range_rule, split_by_rules, table_checks,
)

# Weekly timesheets: 0 to 168 billable hours.
WEEKLY_HOURS_MAX = 168


def raw_check_suite(employees: DataFrame, candidates: DataFrame, invoices: DataFrame, timesheets: DataFrame, as_of) -> DataFrame:
    """The named checks over raw employees, candidates, invoices and timesheets (one pass per table)."""
    c = F.col
    emp = table_checks(
        employees,
        {
            "employee_null_check": not_null_rule("employee_id", "first_name", "last_name", "hire_date", "employment_status"),
            "employee_status_values_check": accepted_values_rule("employment_status", EMPLOYMENT_STATUSES),
            "hire_date_future_check": future_date_rule(iso_date_or_null(c("hire_date")), as_of),
        },
        {"employee_duplicate_check": "employee_id"},
    )
    cand = table_checks(
        candidates,
        {
            "candidate_applied_date_null_check": c("applied_date").isNull(),
            "candidate_applied_date_future_check": future_date_rule(c("applied_date"), as_of),
        },
        {"candidate_duplicate_email_check": "email"},
    )
    inv = table_checks(
        invoices,
        {
            "invoice_amount_positive_check": F.coalesce(c("invoice_amount") <= 0, F.lit(False)),
            "invoice_client_id_null_check": c("client_id").isNull(),
        },
        {"invoice_duplicate_id_check": "invoice_id"},
    )
    ts = table_checks(timesheets, {"timesheet_hours_range_check": range_rule("billable_hours", 0, WEEKLY_HOURS_MAX)})
    return emp.unionByName(cand).unionByName(inv).unionByName(ts)


def employee_cleaning_rules(as_of) -> dict:
    """Rules a raw employee row must meet to be loaded."""
    c = F.col
    hire = iso_date_or_null(trim_spaces(c("hire_date")))
    status = title_case(strip_whitespace(c("employment_status")))
    salary = trim_spaces(c("salary"))
    return {
        "null_required": not_null_rule("employee_id", "first_name", "last_name"),
        "bad_status": ~F.coalesce(status.isin(EMPLOYMENT_STATUSES), F.lit(False)),
        "bad_hire_date": hire.isNull(),
        "future_hire_date": F.coalesce(hire > lit_date(as_of), F.lit(False)),
        "bad_salary": c("salary").isNotNull() & ~F.coalesce(salary.rlike(PLAIN_DECIMAL), F.lit(False)),
    }


QUARANTINE_COLUMNS = ["employee_id", "first_name", "last_name", "hire_date", "employment_status", "salary", "last_modified_date", "etl_load_date"]


def quarantine_employees(raw_employees: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(rows breaking cleaning rules, tagged; every other row)."""
    return split_by_rules(raw_employees, employee_cleaning_rules(as_of))


def load_health(tables: dict, as_of) -> DataFrame:
    """Per fact source: latest date, whether yesterday is present, and row count."""
    parts = []
    for name, (df, col) in tables.items():
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.max(col).alias("latest_date"),
            F.count(F.lit(1)).alias("row_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    yesterday = F.date_sub(lit_date(as_of), 1)
    return out.select("table_name", "latest_date", F.coalesce(F.col("latest_date") >= yesterday, F.lit(False)).alias("has_yesterday"), "row_count")
