"""Jobs that watch the warehouse: query times, use of access, and load volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..models.warehouse import Warehouse
from ..reports import monitoring
from ..sources.storage import write_table
from ..workspace import new_run_dir

PERFORMANCE_SCHEMA = (
    "month date, report string, runs bigint, failed bigint, avg_seconds double, p95_seconds double, over_target bigint, over_alert bigint"
)


def append_performance(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Append the months that the log at ``path`` lacks; returns the number of rows added."""
    log = spark.read.schema(PERFORMANCE_SCHEMA).parquet(path)
    fresh = rows.join(log.select("month").distinct(), "month", "left_anti")
    return write_table(fresh.select(*log.columns), path, mode="append")


def query_performance_log(spark: SparkSession, root: str) -> DataFrame:
    """Log each month's query times once; appending them again adds nothing."""
    path = new_run_dir(spark, "query_performance")
    write_table(spark.createDataFrame([], PERFORMANCE_SCHEMA), path)
    rows = monitoring.query_performance(Warehouse(spark, root).raw("query_history"))
    append_performance(spark, path, rows)
    append_performance(spark, path, rows)
    return spark.read.schema(PERFORMANCE_SCHEMA).parquet(path)


def access_review(spark: SparkSession, root: str, start="2025-07-01", end="2026-07-01") -> DataFrame:
    """Grants and their use over one year."""
    w = Warehouse(spark, root)
    return monitoring.access_review(w.raw("dept_access"), w.raw("query_history"), start, end)


def load_volume_check(spark: SparkSession, root: str, first_day="2023-01-01", last_day="2026-06-30") -> DataFrame:
    """Days on which a table received far fewer or more rows than usual."""
    times = {"raw_timesheets": "_loaded_at", "raw_invoices": "_loaded_at", "raw_payments": "updated_at", "stage_events": "recorded_at"}
    w = Warehouse(spark, root)
    return monitoring.load_volumes({name: (w.raw(name), column) for name, column in times.items()}, first_day, last_day).select(
        "table_name", "load_day", "row_count", "expected", "status")
