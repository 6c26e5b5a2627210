"""Consultant operations reports: utilization, capacity, revenue and assignments."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import lit_date, to_date_value
from ..functions.numbers import pct
from ..functions.text import trim_spaces
from ..operators.joins import bounded_broadcast

MONEY = "decimal(24,2)"
UTILIZATION_TARGET = 75
WEEKLY_CAPACITY_HOURS = 40


def employee_departments(stg_employees: DataFrame) -> DataFrame:
    return stg_employees.select("employee_id", "department")


def with_department(df: DataFrame, stg_employees: DataFrame) -> DataFrame:
    """Attach the employee's department, matching on the cleaned id."""
    emp = employee_departments(stg_employees).withColumnRenamed("employee_id", "_emp")
    return df.withColumn("_emp", F.upper(trim_spaces(F.col("employee_id")))).join(emp, "_emp", "left").drop("_emp")


def utilization_summary(hours: DataFrame, stg_employees: DataFrame, target: float = UTILIZATION_TARGET) -> DataFrame:
    """Billable over total hours per department, and whether it meets ``target`` percent.

    ``hours`` has employee_id, billable_hours and total_hours: the daily
    utilization fact, or the staged weekly sheets via ``weekly_hours`` —
    the daily spread preserves each week's totals, so per-department sums
    are the same and the five-fold daily expansion can be skipped.
    """
    c = F.col
    per_emp = hours.groupBy("employee_id").agg(F.sum("billable_hours").alias("_b"), F.sum("total_hours").alias("_t"))
    agg = with_department(per_emp, stg_employees).groupBy("department").agg(
        F.sum("_b").cast(MONEY).alias("billable_hours"), F.sum("_t").cast(MONEY).alias("total_hours"))
    u = pct(c("billable_hours"), c("total_hours"), 2, "decimal(7,2)")
    return agg.withColumn("utilization_pct", u).withColumn("meets_target", F.coalesce(c("utilization_pct") >= target, F.lit(False)))


def weekly_hours(stg_timesheets: DataFrame) -> DataFrame:
    """Per staged sheet: billable and billable + non-billable hours, NULLs as 0."""
    c = F.col
    b = F.coalesce(c("billable_hours"), F.lit(0))
    return stg_timesheets.select("employee_id", b.alias("billable_hours"),
                                 (b + F.coalesce(c("non_billable_hours"), F.lit(0))).alias("total_hours"))


def capacity_utilization(stg_timesheets: DataFrame, stg_employees: DataFrame, weekly_hours: int = WEEKLY_CAPACITY_HOURS) -> DataFrame:
    """Hours worked over consultant-weeks x weekly capacity, per department.

    ``stg_timesheets`` must carry ``overtime_hours``.
    """
    c = F.col
    worked = F.coalesce(c("billable_hours"), F.lit(0)) + F.coalesce(c("non_billable_hours"), F.lit(0)) + F.coalesce(c("overtime_hours"), F.lit(0))
    per_week = stg_timesheets.groupBy("employee_id", "week_start_date").agg(F.sum(worked).alias("_h"))
    agg = with_department(per_week, stg_employees).groupBy("department").agg(
        F.sum("_h").cast(MONEY).alias("hours_worked"), F.count(F.lit(1)).alias("consultant_weeks"))
    return agg.withColumn("capacity_pct", (c("hours_worked").cast("double") / (c("consultant_weeks") * weekly_hours) * 100))


def revenue_per_consultant(stg_timesheets: DataFrame) -> DataFrame:
    c = F.col
    agg = stg_timesheets.groupBy("fiscal_year").agg(
        F.coalesce(F.sum("billable_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.countDistinct("employee_id").alias("consultants"),
    )
    return agg.withColumn("revenue_per_consultant", c("revenue").cast("double") / c("consultants"))


def active_assignments(fact_util: DataFrame, dim_project: DataFrame, clients: DataFrame, as_of, days: int = 30) -> DataFrame:
    c = F.col
    d = to_date_value(as_of)
    rows = fact_util.where(c("work_date").between(lit_date(d - _dt.timedelta(days=days)), lit_date(d)) & (c("total_hours") > 0))
    active = dim_project.where(c("project_status") == "Active").select("project_id", c("client_id").alias("_pclient"))
    agg = rows.join(active, "project_id").groupBy(c("_pclient").alias("client_id"), "project_id").agg(
        F.countDistinct("employee_id").alias("consultants"))
    names = bounded_broadcast(clients.select("client_id", "client_name"))
    return agg.join(names, "client_id", "left").select("client_id", "client_name", "project_id", "consultants")
