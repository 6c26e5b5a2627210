"""Readers for the raw extract tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "departments",
    "dept_access",
    "raw_clients",
    "raw_employees",
    "raw_employee_changes",
    "raw_projects",
    "raw_invoices",
    "raw_payments",
    "raw_timesheets",
    "raw_requisitions",
    "raw_candidates",
    "stage_events",
    "query_history",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, root: str, names=RAW_TABLES) -> None:
    """Expose raw tables to ad-hoc SQL under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
