"""Workforce jobs on the month-end snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..models import dimensions, facts
from ..models.warehouse import Warehouse
from ..operators.hierarchy import rollup_hierarchy
from ..operators.slicers import measures_by_slicer
from ..reports import workforce as rw
from ..workspace import new_run_dir

SNAPSHOT_DATE = "2026-06-30"


def workforce_kpis(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.workforce_kpis(Warehouse(spark, root).snapshot_staff(snapshot_date), snapshot_date)


def attrition_ytd(spark: SparkSession, root: str, month_end=SNAPSHOT_DATE) -> DataFrame:
    return rw.attrition_ytd(Warehouse(spark, root).fact_employee_snapshot, month_end)


def attrition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return rw.attrition_matrix(Warehouse(spark, root).fact_employee_snapshot)


def headcount_trend(spark: SparkSession, root: str, first_end="2025-07-31", last_end=SNAPSHOT_DATE) -> DataFrame:
    return rw.headcount_trend(Warehouse(spark, root).fact_employee_snapshot, first_end, last_end)


def gender_pay_gap(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.gender_pay_gap(Warehouse(spark, root).snapshot_staff(snapshot_date, with_attributes=True))


def salary_distribution(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.salary_distribution(Warehouse(spark, root).snapshot_staff(snapshot_date, with_attributes=True))


def salary_quartiles_approx(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.salary_quartiles_approx(Warehouse(spark, root).snapshot_staff(snapshot_date))


def salary_vs_tenure(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.salary_vs_tenure(Warehouse(spark, root).snapshot_staff(snapshot_date, with_attributes=True), snapshot_date)


def top_paid_roles(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.top_paid_roles(Warehouse(spark, root).snapshot_staff(snapshot_date))


def representation_by_department(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.representation_by_department(Warehouse(spark, root).snapshot_staff(snapshot_date, with_attributes=True))


def demographic_breakdown(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.demographic_breakdown(Warehouse(spark, root).snapshot_staff(snapshot_date, with_attributes=True))


def diversity_trend(spark: SparkSession, root: str, first_end="2023-07-31", last_end=SNAPSHOT_DATE) -> DataFrame:
    w = Warehouse(spark, root)
    active = w.fact_employee_snapshot.where(F.col("is_active")).join(w.staff_attributes, "employee_id", "left")
    return rw.diversity_trend(active, first_end, last_end)


def salary_to_revenue(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE, as_of=REPORT_DATE,
                      start="2025-07-01", end="2026-06-30") -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rw.salary_to_revenue(w.snapshot_staff(snapshot_date), w.fact_invoice_collections, start, end)


def executive_salary_view(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    return rw.executive_salary_view(Warehouse(spark, root).snapshot_staff(snapshot_date))


REPRESENTATION_TARGETS = {"female_share": 0.50, "minority_share": 0.40, "diverse_leader_share": 0.40}


def representation_target_gap(spark: SparkSession, root: str, targets=REPRESENTATION_TARGETS) -> DataFrame:
    return rw.representation_target_gap(representation_by_department(spark, root), targets)


def workforce_measures_by_slicer(spark: SparkSession, root: str) -> DataFrame:
    """Month-end headcount, hires, exits and payroll for every choice of department, employment type and location."""
    history = dimensions.dim_employee_history(Warehouse(spark, root).raw("raw_employees"), with_extras=True)
    snapshot = facts.fact_employee_snapshot(history, extra_columns=["location"])
    payroll = F.coalesce(F.sum(F.when(F.col("is_active"), F.col("salary"))), F.lit(0)).cast("decimal(24,2)")
    measures = [
        F.count_if("is_active").alias("headcount"), F.count_if("is_new_hire").alias("new_hires"), F.count_if("is_exit").alias("exits"),
        payroll.alias("total_payroll"),
    ]
    return measures_by_slicer(snapshot, "snapshot_date", ["department", "employment_type", "location"], measures)


def org_chart_rollup(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Level, direct and total reports and the payroll beneath every current member of staff."""
    staff = Warehouse(spark, root).stg_employees.where(F.col("termination_date").isNull() | (F.col("termination_date") > F.lit(as_of).cast("date")))
    known = staff.select(F.col("employee_id").alias("manager_id"), F.col("manager_id").isNotNull().alias("_known"))
    lines = staff.select("employee_id", "manager_id", "salary").join(known, "manager_id", "left")
    lines = lines.select(F.col("employee_id").alias("id"), F.when(F.col("_known").isNotNull(), F.col("manager_id")).alias("above"), F.lit(1).alias("people"), "salary")
    found = rollup_hierarchy(lines, ["people", "salary"], new_run_dir(spark, "org_chart"))
    direct = found.where("above <> id").groupBy(F.col("above").alias("id")).agg(F.count("*").alias("direct_reports"))
    return found.join(direct, "id", "left").select(
        F.col("id").alias("employee_id"), F.col("above").alias("manager_id"), "level", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        F.col("below_people").cast("bigint").alias("total_reports"), F.col("below_salary").cast("decimal(24,2)").alias("line_payroll"),
    )
