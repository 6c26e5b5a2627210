"""The daily load as one Spark application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..models import dimensions, marts, staging
from ..models.warehouse import Warehouse
from ..operators.quality import enforce_gate
from ..sources.storage import read_back, write_table
from ..workspace import new_run_dir
from .loading import load_employee_extract
from .quality import checked_extracts, labelled_counts, orphan_counts

PIPELINE_DATE = "2026-06-26"  # the day whose pipeline rows the load counts

# Tables in the order they are written, and the warehouse attribute that each one fills.
LOAD_ORDER = {
    "stg_invoices": "stg_invoices",
    "stg_timesheets": "stg_timesheets",
    "stg_payments": "stg_payments",
    "stg_requisitions": "stg_requisitions",
    "stg_candidates": "stg_candidates",
    "client_cdc_apply": "clients",
    "dim_employee_history": "dim_employee_history",
    "dim_project": "dim_project",
    "dim_position": "dim_position",
    "dim_candidate": "dim_candidate",
    "dim_department": "dim_department",
    "fact_invoice_collections": "fact_invoice_collections",
    "fact_payment_collection": "fact_payment_collection",
    "fact_consultant_utilization": "fact_consultant_utilization",
    "fact_recruitment_stages": "fact_recruitment_stages",
    "fact_employee_snapshot": "fact_employee_snapshot",
}


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily load over extracts that are known to fail checks: it reports them and goes on."""
    return run_daily_load(spark, root, enforce_gate_checks=False)


def run_daily_load(spark: SparkSession, root: str, as_of=REPORT_DATE, enforce_gate_checks: bool = True) -> DataFrame:
    """Check, merge, stage, model and verify in a fixed order; return what was found and written.

    The data checks run before any write, and a failing one raises with the
    names of the failed checks. Without ``enforce_gate_checks`` they are only
    reported. Each table is written once, and everything after it, the
    constraint checks included, reads the written table.

    Returns ``part``, ``name`` and ``value``: violations per data check
    ('check') and per foreign key ('constraint'), labelled counts ('count')
    and the rows of each written table ('table').
    """
    w = Warehouse(spark, root, as_of)
    checks = checked_extracts(w)
    if enforce_gate_checks:
        enforce_gate(checks)
    run = new_run_dir(spark, "daily_refresh")
    written = []

    def land(name: str, df: DataFrame, partition_by=()) -> DataFrame:
        written.append(("table", name, write_table(df, f"{run}/{name}", partition_by)))
        return read_back(spark, f"{run}/{name}")

    merged = load_employee_extract(spark, w.raw("raw_employees"), None, f"{run}/hris", as_of)
    written.append(("table", "hris_employee_extract_merge", merged.count()))
    w.latest_employee_rows = land("stg_employees", w.latest_employee_rows.select(*staging.EMPLOYEE_COLUMNS, "position_id"))
    w.stg_employees = w.latest_employee_rows.select(*staging.EMPLOYEE_COLUMNS)
    for name, attribute in LOAD_ORDER.items():
        setattr(w, attribute, land(name, getattr(w, attribute)))
    land("dim_recruitment_stage", dimensions.dim_recruitment_stage(spark, w.raw("stage_events")))
    finance = marts.mart_finance(w.fact_invoice_collections, w.clients, w.dim_project, as_of)
    land("mart_finance", finance.withColumn("invoice_year", F.year("invoice_date")), ["invoice_year"])
    land("mart_recruitment", marts.mart_recruitment(w.fact_recruitment_stages, w.dim_candidate, w.dim_position, as_of))
    positions = w.latest_employee_rows.select("employee_id", "position_id")
    land("mart_workforce", marts.mart_workforce(w.fact_employee_snapshot, w.departments, w.dim_position, positions))

    def part(label: str, df: DataFrame, name: str, value: str) -> DataFrame:
        return df.select(F.lit(label).alias("part"), F.col(name).alias("name"), F.col(value).alias("value"))

    report = spark.createDataFrame(written, "part string, name string, value bigint")
    return (
        report.unionByName(part("check", checks, "check_name", "violations"))
        .unionByName(part("constraint", orphan_counts(w), "check_name", "violations"))
        .unionByName(part("count", labelled_counts(w, PIPELINE_DATE), "label", "row_count"))
    )
