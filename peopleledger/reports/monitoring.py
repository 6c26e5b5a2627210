"""Reports on the warehouse itself: how fast its queries run, who uses their access, and what its loads bring."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.governance import PRIVILEGED_ROLES, is_granted, is_sensitive

# Reports by the text that marks their queries: name, target and alert time in seconds; the first match counts.
REPORT_TIMES = {
    "fact_invoice": ("Invoice Aging Dashboard", 3, 10),
    "utilization": ("Utilization Summary", 4, 12),
    "recruit": ("Recruiter Performance Report", 5, 15),
}


def _by_report(text: Column, field: int) -> Column:
    """A field of the first report that the query text names; 'Other' or NULL without one."""
    found = F.lit("Other" if field == 0 else None)
    for mark, report in reversed(REPORT_TIMES.items()):
        found = F.when(F.contains(F.lower(text), F.lit(mark)), F.lit(report[field])).otherwise(found)
    return found


def query_performance(history: DataFrame) -> DataFrame:
    """Runs, failures and run times per month and report, against the report's target and alert times.

    Runs are counted per run time first and the 95th percentile is read off
    the running totals, so it needs no memory for a month's runs.
    """
    c = F.col
    group = ["month", "report"]
    runs = history.dropDuplicates(["query_id"]).select(
        F.trunc("start_time", "month").alias("month"), _by_report(c("query_text"), 0).alias("report"),
        _by_report(c("query_text"), 1).alias("target"), _by_report(c("query_text"), 2).alias("alert"),
        (c("execution_status") == "FAILED_WITH_ERROR").alias("is_failed"),
        F.expr("cast(cast(end_time - start_time as interval second) as decimal(18,6))").alias("seconds"),
    )
    counts = runs.groupBy(*group, "target", "alert", "seconds").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_failed").alias("failed"))
    timed = F.when(c("seconds").isNotNull(), c("n")).otherwise(0)
    all_runs = Window.partitionBy(*group)
    placed = counts.select(
        "*", timed.alias("timed"), F.sum(timed).over(all_runs.orderBy(c("seconds").asc_nulls_first())).alias("upto"), F.sum(timed).over(all_runs).alias("total"))

    def longer_than(limit: str) -> Column:
        return F.when(F.max(limit).isNotNull(), F.sum(F.when(c("seconds") > c(limit), c("n")).otherwise(0)))

    return placed.groupBy(*group).agg(
        F.sum("n").alias("runs"), F.sum("failed").alias("failed"),
        (F.sum(c("seconds") * c("n")).cast("double") / F.nullif(F.sum("timed"), F.lit(0))).alias("avg_seconds"),
        F.min(F.when(c("upto") * 100 >= c("total") * 95, c("seconds"))).cast("double").alias("p95_seconds"),
        longer_than("target").alias("over_target"), longer_than("alert").alias("over_alert"),
    )


def access_review(access: DataFrame, history: DataFrame, start: str, end: str) -> DataFrame:
    """Each user and role with the departments granted and the queries run from ``start`` until before ``end``.

    Grants and queries are stacked and grouped together, so sessions found on
    one side only need no outer join.
    """
    c = F.col
    moment = c("start_time")
    queries = history.where((moment >= F.lit(start).cast("timestamp_ntz")) & (moment < F.lit(end).cast("timestamp_ntz"))).dropDuplicates(["user_name", "role_name", "query_id"])
    grants = access.select("user_name", "role_name", F.when(is_granted(), c("department_id")).alias("department_id"))
    used = queries.select("user_name", "role_name", "query_id", is_sensitive(c("query_text")).alias("hit"), "start_time")
    both = grants.unionByName(used, allowMissingColumns=True).groupBy("user_name", "role_name").agg(
        F.count_distinct("department_id").alias("departments"), F.count("query_id").alias("queries"),
        F.count_if("hit").alias("sensitive_queries"), F.max("start_time").alias("last_query"))
    needs_grant = ~F.coalesce(c("role_name").isin(PRIVILEGED_ROLES), F.lit(False))
    return both.withColumn(
        "finding", F.when(c("queries") == 0, "UNUSED").when((c("departments") == 0) & needs_grant, "NO_GRANT").otherwise("OK"))


def load_volumes(tables: Mapping[str, tuple[DataFrame, str]], first_day: str, last_day: str, weeks: Iterable[int] = range(1, 5)) -> DataFrame:
    """Rows that each table received per day beside the mean of the same weekday in the weeks before.

    ``tables`` names each table's load time. Rows are counted per day before
    anything else, so only days meet the calendar.
    """
    c = F.col
    counted = reduce(DataFrame.union, (
        df.groupBy(F.lit(name).alias("table_name"), c(column).cast("date").alias("load_day")).agg(F.count(F.lit(1)).alias("row_count"))
        for name, (df, column) in tables.items()
    ))
    spark = counted.sparkSession
    days = spark.createDataFrame([(name,) for name in tables], "table_name string").withColumn(
        "load_day", F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))))
    daily = days.join(counted, ["table_name", "load_day"], "left").fillna(0, ["row_count"])
    by_day = Window.partitionBy("table_name").orderBy("load_day")
    earlier = [F.lag("row_count", 7 * week).over(by_day) for week in weeks]
    expected = reduce(Column.__add__, earlier) / F.lit(float(len(earlier)))  # NULL until all weeks exist
    return daily.withColumn("expected", expected).withColumn(
        "status", F.when(c("row_count") < c("expected") / 2, "LOW").when(c("row_count") > c("expected") * 2, "HIGH").otherwise("OK"))
