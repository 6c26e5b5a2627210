"""Jobs that return one modelled table: staged tables, dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..models import dimensions as dims
from ..models import facts
from ..models.warehouse import Warehouse
from ..functions.text import trim_spaces
from ..sources.storage import read_back, write_table
from ..workspace import new_run_dir


def stg_employees(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_employees


def stg_invoices(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return Warehouse(spark, root, as_of).stg_invoices


def stg_timesheets(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_timesheets


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_payments


def stg_requisitions(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_requisitions


def stg_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_candidates


def dim_project(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_project


def dim_position(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_position


def dim_candidate(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_candidate


def dim_department(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_department


def dim_recruitment_stage(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return dims.dim_recruitment_stage(spark, w.raw("stage_events"))


def fact_invoice_collections(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return Warehouse(spark, root, as_of).fact_invoice_collections


def fact_payment_collection(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_payment_collection


def fact_consultant_utilization(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_consultant_utilization


def fact_recruitment_stages(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return Warehouse(spark, root, as_of).fact_recruitment_stages.select(*facts.RECRUITMENT_COLUMNS)


def fact_employee_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_employee_snapshot


def timesheet_employee_version(spark: SparkSession, root: str) -> DataFrame:
    """Each staged timesheet with the employee history version valid on its week start.

    An equi-join on the employee id with the validity interval as a residual
    condition: only one employee's few versions meet each timesheet.
    """
    w = Warehouse(spark, root)
    c = F.col
    ts = w.stg_timesheets.select("timesheet_id", "employee_id", "week_start_date").withColumn(
        "_emp", F.upper(trim_spaces(c("employee_id"))))
    hist = w.dim_employee_history.select(
        c("employee_id").alias("_hid"), c("scd_start_date").alias("version_start"), "scd_end_date", "department", "job_title")
    cond = (ts["_emp"] == hist["_hid"]) & (hist["version_start"] <= ts["week_start_date"]) & (ts["week_start_date"] < hist["scd_end_date"])
    return ts.join(hist, cond, "left").select("timesheet_id", "employee_id", "week_start_date", "version_start", "department", "job_title")


def dim_date(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Write and return the calendar over all dates of the facts; each fact is reduced to its first and last date before they meet."""
    w = Warehouse(spark, root, as_of)
    sheets = w.stg_timesheets.select("week_start_date", F.date_add("week_start_date", 4).alias("week_end_date"))  # hours are spread from Monday to Friday
    dates = None
    for df, column in (
        (w.fact_invoice_collections, "invoice_date"), (w.fact_payment_collection, "payment_date"), (sheets, "week_start_date"),
        (sheets, "week_end_date"), (w.fact_recruitment_stages, "stage_entry_date"),
    ):
        span = df.agg(F.array(F.min(column), F.max(column)).alias("ends")).select(F.explode("ends").alias("date"))
        dates = span if dates is None else dates.union(span)
    path = f"{new_run_dir(spark, 'dim_date')}/dim_date"
    write_table(dims.dim_date(dates), path)
    return read_back(spark, path)
