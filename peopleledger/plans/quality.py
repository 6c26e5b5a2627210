"""Data-quality jobs: check suites, the load gate, quarantine, references, load health and counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..models import dimensions as dims
from ..models import staging
from ..models.warehouse import Warehouse
from ..operators.constraints import ColumnConstraints, count_violations
from ..operators.quality import orphan_rows, quality_gate as gate_row
from ..reports import quality as rq
from ..sources.storage import read_back, write_table
from ..workspace import new_run_dir

logger = logging.getLogger(__name__)


def data_quality_suite(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return checked_extracts(Warehouse(spark, root, as_of))


def checked_extracts(w: Warehouse) -> DataFrame:
    """Run the data checks once, log how many passed and failed, and keep their results (one row per check)."""
    results = rq.raw_check_suite(w.raw("raw_employees"), w.raw("raw_candidates"), w.raw("raw_invoices"), w.raw("raw_timesheets"), w.as_of)
    rows = results.collect()
    failed = sum(r["status"] == "FAIL" for r in rows)
    logger.info("data checks: %d in total, %d passed, %d failed", len(rows), len(rows) - failed, failed)
    return w.spark.createDataFrame(rows, results.schema)


def quality_gate(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """The gate's decision row; ``daily_refresh`` raises on it before writing when enforced."""
    return gate_row(data_quality_suite(spark, root, as_of))


def failing_rows_quarantine(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Write rule-breaking raw employee rows apart from clean ones; return the quarantine."""
    raw = Warehouse(spark, root, as_of).raw("raw_employees")
    bad, good = rq.quarantine_employees(raw, as_of)
    run = new_run_dir(spark, "employee_quarantine")
    write_table(bad, f"{run}/quarantine")
    write_table(good, f"{run}/clean")
    return read_back(spark, f"{run}/quarantine").select(*rq.QUARANTINE_COLUMNS, "violations")


def constraint_checks(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Foreign keys with no parent, per declared relationship."""
    return orphan_counts(Warehouse(spark, root, as_of))


def orphan_counts(w: Warehouse) -> DataFrame:
    pairs = [
        ("stg_timesheets.employee_id", w.stg_timesheets, "employee_id", w.stg_employees, "employee_id"),
        ("stg_timesheets.project_id", w.stg_timesheets, "project_id", w.dim_project, "project_id"),
        ("stg_invoices.client_id", w.stg_invoices, "client_id", w.clients, "client_id"),
        ("stg_invoices.project_id", w.stg_invoices, "project_id", w.dim_project, "project_id"),
        ("stg_payments.invoice_id", w.stg_payments, "invoice_id", w.stg_invoices, "invoice_id"),
        ("dim_candidate.requisition_id", w.dim_candidate, "requisition_id", w.stg_requisitions, "requisition_id"),
        ("stage_events.candidate_id", w.raw("stage_events"), "candidate_id", w.dim_candidate, "candidate_id"),
    ]
    out = None
    for name, child, ccol, parent, pcol in pairs:
        part = orphan_rows(child, ccol, parent, pcol).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


def load_health(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rq.load_health({
        "raw_timesheets": (w.raw("raw_timesheets"), "week_start_date"),
        "raw_invoices": (w.raw("raw_invoices"), "invoice_date"),
        "raw_payments": (w.raw("raw_payments"), "payment_date"),
        "stage_events": (w.raw("stage_events"), "stage_entry_date"),
    }, as_of)


def row_count_report(spark: SparkSession, root: str, run_date="2026-06-26", as_of=REPORT_DATE) -> DataFrame:
    """Labelled post-load counts; asserts nothing."""
    return labelled_counts(Warehouse(spark, root, as_of), run_date)


def labelled_counts(w: Warehouse, run_date) -> DataFrame:
    current = w.dim_employee_history.where(F.col("is_current")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("current_employees").alias("label"), "row_count")
    today = w.fact_recruitment_stages.where(F.col("stage_entry_date") == F.lit(run_date).cast("date")).agg(
        F.count(F.lit(1)).alias("row_count")).select(F.lit("pipeline_rows_today").alias("label"), "row_count")
    return current.unionByName(today)


def column_constraint_checks(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Incoming rows that break the declared constraints of the employee and recruitment tables.

    Stage events are counted per candidate and requisition before they meet
    the parent tables, so a busy requisition is one row in the join.
    """
    c = F.col
    w = Warehouse(spark, root, as_of)
    employees = staging.standardize_employee_rows(w.raw("raw_employees")).withColumnRenamed("last_modified_date", "scd_start_date")
    repeated = w.dim_employee_history.groupBy("employee_key").count().where("count > 1")
    unique = repeated.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations")).select(
        F.lit("employee_key").alias("column_name"), F.lit("unique").alias("rule"), "violations")
    employee_rules = count_violations(employees, dims.EMPLOYEE_CONSTRAINTS).unionByName(unique)

    events = w.raw("stage_events")
    known_stage = F.lower(F.trim("stage_name")).isin([s.lower() for s in dims.HIRING_STAGES])
    event_rules = count_violations(
        events.select(F.when(known_stage, c("stage_name")).alias("stage_key"), "rejection_reason"),
        ColumnConstraints(not_null=["stage_key"], max_length={"rejection_reason": 200}))
    for key, column, parent in [("candidate_key", "candidate_id", w.raw("raw_candidates")), ("position_key", "requisition_id", w.stg_requisitions)]:
        orphans = events.groupBy(column).count().join(parent.select(column), column, "left_anti")
        event_rules = event_rules.unionByName(orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations")).select(
            F.lit(key).alias("column_name"), F.lit("not_null").alias("rule"), "violations"))
    return employee_rules.select(F.lit("dim_employee").alias("table_name"), "*").unionByName(
        event_rules.select(F.lit("fact_recruitment_pipeline").alias("table_name"), "*"))
