"""Facts: invoices, payments, daily utilization, recruitment stages, employee snapshots."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import lit_date, to_date_value
from ..functions.text import title_case, trim_spaces
from ..operators.dedup import desc_last, latest_per_key
from ..operators.joins import fits_broadcast, hot_keys, skew_split_join
from .dimensions import HIRING_STAGES, stage_order

FACT_INVOICE_COLUMNS = [
    "invoice_id", "client_id", "project_id", "invoice_date", "due_date", "invoice_amount", "paid_amount",
    "outstanding_amount", "days_outstanding", "aging_bucket", "due_aging_bucket", "source_status",
    "invoice_status", "actual_days_to_pay", "updated_at",
]


def invoice_date_aging(days) -> F.Column:
    """Buckets of days since invoicing."""
    return F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("90+")


def reporting_status(source_status, outstanding, due, paid, as_of) -> F.Column:
    """Cancelled, Paid, Overdue, Partial or Open: the first rule that holds."""
    return (
        F.when(source_status == "CANCELLED", "Cancelled")
        .when(outstanding <= 0, "Paid")
        .when(due < lit_date(as_of), "Overdue")
        .when(paid > 0, "Partial")
        .otherwise("Open")
    )


def fact_invoice_collections(stg_invoices: DataFrame, as_of, extra_columns=()) -> DataFrame:
    """Invoice fact with balance, days outstanding, both aging schemes and reporting status."""
    c = F.col
    days = F.datediff(lit_date(as_of), c("invoice_date"))
    return stg_invoices.select(
        "invoice_id", "client_id", "project_id", "invoice_date", "due_date", "invoice_amount", "paid_amount",
        "outstanding_amount",
        days.alias("days_outstanding"),
        invoice_date_aging(days).alias("aging_bucket"),
        c("aging_bucket").alias("due_aging_bucket"),
        c("invoice_status").alias("source_status"),
        reporting_status(c("invoice_status"), c("outstanding_amount"), c("due_date"), c("paid_amount"), as_of).alias("invoice_status"),
        "actual_days_to_pay", "updated_at", *extra_columns,
    )


def fact_payment_collection(stg_payments: DataFrame, stg_invoices: DataFrame) -> DataFrame:
    """Each payment with its invoice's client, days to pay and share of the invoice collected."""
    c = F.col
    inv = stg_invoices.select("invoice_id", "client_id", "invoice_date", "invoice_amount")
    return stg_payments.join(inv, "invoice_id").select(
        "payment_id", "invoice_id", "client_id", "invoice_date", "payment_date", "payment_amount", "payment_method",
        F.datediff(c("payment_date"), c("invoice_date")).alias("days_to_pay"),
        F.when(c("invoice_amount") != 0, F.round(c("payment_amount") * 100 / c("invoice_amount"), 2))
        .cast("decimal(12,2)")
        .alias("collection_rate"),
    )


def spread_week(hours) -> tuple[F.Column, F.Column]:
    """Per-day share in cents of a week's hours over five weekdays: (first four days, fifth day).

    Each of the first four days gets a fifth of the week's cents, rounded
    down, and the fifth the rest, so the days add up to the week exactly.
    """
    cents = (F.coalesce(hours, F.lit(0)) * 100).cast("decimal(12,0)").cast("bigint")
    rest = F.pmod(cents, F.lit(5))
    day = F.call_function("div", cents - rest, F.lit(5))
    return day, day + rest


def daily_hours(stg_timesheets: DataFrame) -> DataFrame:
    """Weekly sheets spread over the five days from their start and summed per consultant, project and day.

    Hours are summed per calendar week, with a column for each weekday, and
    only then split into days, so a week is shuffled as one row. A sheet that
    runs into the next calendar week counts in both.
    """
    c = F.col
    monday = F.trunc(c("week_start_date"), "week")
    weeks = F.when(F.weekday("week_start_date") > 2, F.array(monday, F.date_add(monday, 7))).otherwise(F.array(monday))
    shares = {"billable_hours": spread_week(c("billable_hours")), "non_billable_hours": spread_week(c("non_billable_hours"))}
    sheets = stg_timesheets.select(
        "employee_id", "project_id", "week_start_date", F.explode(weeks).alias("_monday"),
        *[share.alias(f"_{name}_{part}") for name, pair in shares.items() for part, share in zip(("day", "last"), pair)],
    ).withColumn("_first", F.datediff("week_start_date", "_monday"))

    def total(name: str, weekday: int) -> F.Column:
        """The week's cents on a weekday, NULL if no sheet covers it."""
        day = F.lit(weekday) - c("_first")
        return F.sum(F.when(day.between(0, 3), c(f"_{name}_day")).when(day == 4, c(f"_{name}_last"))).alias(f"_{name}_{weekday}")

    by_week = sheets.groupBy("employee_id", "project_id", "_monday").agg(*[total(name, weekday) for name in shares for weekday in range(7)])
    days = F.array(*[
        F.struct(F.date_add("_monday", weekday).alias("work_date"), *[c(f"_{name}_{weekday}").alias(f"_{name}") for name in shares])
        for weekday in range(7)
    ])

    def hours(cents: F.Column) -> F.Column:
        return (cents.cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)")

    return by_week.select("employee_id", "project_id", F.inline(days)).where(c("_billable_hours").isNotNull()).select(
        "employee_id", "project_id", "work_date",
        *[hours(c(f"_{name}")).alias(name) for name in shares],
        hours(c("_billable_hours") + c("_non_billable_hours")).alias("total_hours"),
    )


def fact_consultant_utilization(stg_timesheets: DataFrame, dim_project: DataFrame, raw_timesheets: DataFrame | None = None) -> DataFrame:
    """Daily utilization per consultant, project and day, with client and revenue from the project.

    Projects are broadcast if they are few enough. Otherwise, given
    ``raw_timesheets``, the join splits hot projects off (one project may carry
    a large share of all hours) so no task receives all of a hot project's rows.
    """
    c = F.col
    daily = daily_hours(stg_timesheets)
    proj = dim_project.select("project_id", "client_id", "billing_rate")
    if fits_broadcast(proj):
        joined = daily.join(F.broadcast(proj), "project_id", "left")
    elif raw_timesheets is None:
        joined = daily.join(proj, "project_id", "left")
    else:
        joined = skew_split_join(daily, proj, "project_id", "left", hot=hot_timesheet_projects(raw_timesheets))
    return joined.select(
        "employee_id", "project_id", "work_date", "client_id", "billable_hours", "non_billable_hours", "total_hours",
        F.when(c("total_hours") != 0, F.round(c("billable_hours") * 100 / c("total_hours"), 2)).cast("decimal(7,2)").alias("utilization_pct"),
        F.round(c("billable_hours") * c("billing_rate"), 2).cast("decimal(16,2)").alias("revenue_generated"),
    )


def hot_timesheet_projects(raw_timesheets: DataFrame, share: float = 0.02) -> DataFrame:
    """Projects holding at least ``share`` of all timesheet rows (at most 1/share of them)."""
    total = raw_timesheets.count()
    return hot_keys(raw_timesheets.select("project_id"), "project_id", max(1, int(total * share)))


RECRUITMENT_COLUMNS = [
    "candidate_id", "stage_name", "stage_order", "requisition_id", "stage_entry_date", "stage_exit_date",
    "days_in_stage", "is_converted", "is_hired", "time_to_fill", "offer_amount",
]


def fact_recruitment_stages(stage_events: DataFrame, stg_requisitions: DataFrame, as_of, extra_columns=()) -> DataFrame:
    """One row per candidate and stage with exit date, days in stage, conversion, hire flag and time to fill.

    Events are shuffled once by candidate; both windows (first entry per
    stage, then next stage) reuse that partitioning.
    """
    c = F.col
    stage = title_case(trim_spaces(c("stage_name")))
    ev = (
        stage_events.withColumn("stage_name", stage)
        .withColumn("stage_order", stage_order(c("stage_name")))
        .where(c("stage_order").isNotNull() & (c("stage_entry_date") <= lit_date(as_of)))
        .repartition("candidate_id")
    )
    first = latest_per_key(
        ev, ["candidate_id", "stage_name"],
        [c("stage_entry_date").asc(), desc_last("offer_amount"), desc_last("requisition_id"), desc_last("recorded_at")],
    )
    w = Window.partitionBy("candidate_id").orderBy("stage_order")
    wall = Window.partitionBy("candidate_id")
    exit_date = F.lead("stage_entry_date").over(w)
    staged = (
        first.withColumn("stage_exit_date", exit_date)
        .withColumn("is_converted", c("stage_exit_date").isNotNull())
        .withColumn("days_in_stage", F.datediff(F.coalesce(c("stage_exit_date"), lit_date(as_of)), c("stage_entry_date")))
        .withColumn("is_hired", F.max((c("stage_name") == "Hired").cast("int")).over(wall) == 1)
    )
    req = latest_per_key(stg_requisitions, ["requisition_id"], [desc_last("position_id")]).select(
        "requisition_id", F.datediff("close_date", "open_date").alias("_fill")
    )
    return staged.join(req, "requisition_id", "left").select(
        "candidate_id", "stage_name", "stage_order", "requisition_id", "stage_entry_date", "stage_exit_date",
        "days_in_stage", "is_converted", "is_hired",
        F.when(c("is_hired"), c("_fill")).alias("time_to_fill"),
        "offer_amount", *extra_columns,
    )


SNAPSHOT_COLUMNS = [
    "snapshot_date", "employee_id", "department", "job_title", "employment_type", "salary", "hire_date",
    "termination_date", "is_active", "is_new_hire", "is_exit",
]
SNAPSHOT_START = "2023-01-31"
SNAPSHOT_END = "2026-06-30"


def fact_employee_snapshot(history: DataFrame, first_month_end=SNAPSHOT_START, last_month_end=SNAPSHOT_END, extra_columns=()) -> DataFrame:
    """Month-end snapshot rows from the employee history.

    Each version is expanded to the month ends inside its validity interval
    (clipped to the requested range) with ``explode(sequence)``, so there is
    no join and no shuffle; rows grow only by the months a version covers.
    """
    c = F.col
    lo, hi = lit_date(to_date_value(first_month_end)), lit_date(to_date_value(last_month_end))
    first_m = F.trunc(F.greatest(c("scd_start_date"), lo), "month")
    last_m = F.trunc(F.least(F.date_sub(c("scd_end_date"), 1), hi), "month")
    months = F.when(first_m <= last_m, F.sequence(first_m, last_m, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    d = c("snapshot_date")
    snap = history.withColumn("_month", F.explode(months)).withColumn("snapshot_date", F.last_day("_month")).drop("_month")
    snap = snap.where((d >= c("scd_start_date")) & (d < c("scd_end_date")) & (d >= lo) & (d <= hi) & c("hire_date").isNotNull() & (c("hire_date") <= d))

    def same_month(x):
        return (F.year(x) == F.year(d)) & (F.month(x) == F.month(d))

    return snap.select(
        "snapshot_date", "employee_id", "department", "job_title", "employment_type", "salary", "hire_date",
        "termination_date",
        (c("termination_date").isNull() | (d < c("termination_date"))).alias("is_active"),
        F.coalesce(same_month(c("hire_date")), F.lit(False)).alias("is_new_hire"),
        F.coalesce(same_month(c("termination_date")), F.lit(False)).alias("is_exit"),
        *extra_columns,
    )
