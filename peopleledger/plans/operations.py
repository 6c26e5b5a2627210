"""Consultant operations jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import REPORT_DATE
from ..models import staging
from ..models.warehouse import Warehouse
from ..reports import operations as ro


def utilization_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return ro.utilization_summary(ro.weekly_hours(w.stg_timesheets), w.stg_employees)


def capacity_utilization(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    ts = staging.stg_timesheets(w.raw("raw_timesheets"), extra_columns=("overtime_hours",))
    return ro.capacity_utilization(ts, w.stg_employees)


def revenue_per_consultant(spark: SparkSession, root: str) -> DataFrame:
    return ro.revenue_per_consultant(Warehouse(spark, root).stg_timesheets)


def active_assignments(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return ro.active_assignments(w.fact_consultant_utilization, w.dim_project, w.clients, as_of)
