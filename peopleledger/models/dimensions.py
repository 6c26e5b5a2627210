"""Dimensions: employees with history, projects, positions, candidates, departments, stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import title_case, trim_spaces
from ..operators.constraints import ColumnConstraints
from ..operators.dedup import desc_last, latest_per_key
from ..operators.history import OPEN_END, build_versions
from ..operators.joins import bounded_broadcast
from ..operators.keys import assign_keys
from .staging import EMPLOYMENT_STATUSES, clean_employee_rows, employee_version_order

# The hiring stages in pipeline order.
HIRING_STAGES = ["Applied", "Screened", "Interview", "Offer", "Hired"]

EMPLOYEE_HISTORY_COLUMNS = [
    "employee_key", "employee_id", "department", "job_title", "employment_type", "employment_status", "salary",
    "hire_date", "termination_date", "scd_start_date", "scd_end_date", "is_current",
]


EMPLOYEE_CONSTRAINTS = ColumnConstraints(
    not_null=["employee_id", "first_name", "last_name", "scd_start_date"],
    max_length={
        "employee_id": 20, "employment_status": 20, "manager_id": 20, "employment_type": 50, "first_name": 100,
        "last_name": 100, "department": 100, "job_title": 100, "location": 100, "email": 200,
    },
    values={"employment_type": ["Full-Time", "Part-Time", "Contract", "Intern"], "employment_status": EMPLOYMENT_STATUSES},
)
EMPLOYEE_TABLE_COLUMNS = [
    "employee_key", "employee_id", "first_name", "last_name", "full_name", "email", "department", "job_title",
    "employment_type", "hire_date", "termination_date", "employment_status", "manager_id", "location", "salary",
    "scd_start_date", "scd_end_date", "is_current", "source_system", "created_at", "updated_at",
]


def employee_defaults(loaded_at) -> dict[str, F.Column]:
    """What the employee table holds in columns that a load at ``loaded_at`` omits."""
    now = F.lit(loaded_at).cast("timestamp_ntz")
    return {
        "scd_start_date": now.cast("date"), "scd_end_date": F.lit(OPEN_END), "is_current": F.lit(True),
        "source_system": F.lit("HRIS"), "created_at": now, "updated_at": now,
    }


def stage_order(stage_col) -> F.Column:
    """1..5 for the known stages, NULL for anything else."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(HIRING_STAGES, start=1))):
        expr = F.when(stage_col == name, F.lit(i)).otherwise(expr)
    return expr


def stage_table(spark: SparkSession) -> DataFrame:
    """The five stages with their order."""
    return spark.createDataFrame(list(zip(HIRING_STAGES, range(1, 6))), "stage_name string, stage_order int")


def dated_employee_rows(raw_employees: DataFrame) -> DataFrame:
    """Cleaned employee rows with a change day."""
    return clean_employee_rows(raw_employees).where(F.col("last_modified_date").isNotNull())


def employee_day_versions(raw_employees: DataFrame) -> DataFrame:
    """Cleaned employee rows, one per employee and change day (the day's last change wins)."""
    return latest_per_key(dated_employee_rows(raw_employees), ["employee_id", "last_modified_date"], employee_version_order())


def employee_history_changes(raw_employees: DataFrame) -> DataFrame:
    """Day versions with the columns that a merge into the stored history takes."""
    derived = ("employee_key", "scd_end_date", "is_current")
    versions = employee_day_versions(raw_employees).withColumnRenamed("last_modified_date", "scd_start_date")
    return versions.select(*[c for c in EMPLOYEE_HISTORY_COLUMNS if c not in derived])


def dim_employee_history(raw_employees: DataFrame, with_extras: bool = False) -> DataFrame:
    """Type-2 employee dimension: half-open validity per version, one current row per employee."""
    versions = build_versions(
        employee_day_versions(raw_employees).withColumnRenamed("last_modified_date", "scd_start_date"),
        "employee_id",
        "scd_start_date",
    )
    # Every employee and day has a version, so the keys need not wait for the choice of versions.
    days = dated_employee_rows(raw_employees).select("employee_id", F.col("last_modified_date").alias("scd_start_date"))
    keyed = assign_keys(days, ["employee_id", "scd_start_date"], "employee_key")
    out = versions.join(keyed, ["employee_id", "scd_start_date"])
    if with_extras:
        return out
    return out.select(*EMPLOYEE_HISTORY_COLUMNS)


def dim_project(raw_projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Current project per id with its billing terms and whether its client is known."""
    c = F.col
    latest = latest_per_key(raw_projects, ["project_id"], [desc_last("updated_at")])
    known = bounded_broadcast(clients.select("client_id").distinct().withColumn("_known", F.lit(True)))
    return latest.join(known, "client_id", "left").select(
        "project_id", "project_name", "client_id", "start_date", "end_date",
        title_case(trim_spaces(c("project_status"))).alias("project_status"),
        "billing_rate", "project_type", "contract_type",
        F.coalesce(c("_known"), F.lit(False)).alias("client_known"),
    )


def department_lookup(departments: DataFrame) -> DataFrame:
    """department_id per lower-cased department name (broadcast; the table is fixed and small)."""
    one = departments.groupBy(F.lower("department_name").alias("_dept_lc")).agg(F.max("department_id").alias("department_id"))
    return bounded_broadcast(one)


def with_department_id(df: DataFrame, departments: DataFrame, name_col: str = "department") -> DataFrame:
    return df.withColumn("_dept_lc", F.lower(F.col(name_col))).join(department_lookup(departments), "_dept_lc", "left").drop("_dept_lc")


POSITION_COLUMNS = [
    "position_id", "requisition_id", "job_title", "department", "department_id", "job_level", "open_date",
    "close_date", "status", "hiring_manager_id", "recruiter_id", "target_fill_days",
]


def dim_position(stg_requisitions: DataFrame, departments: DataFrame) -> DataFrame:
    """Cleaned requisitions with their department id."""
    return with_department_id(stg_requisitions, departments).select(*POSITION_COLUMNS)


CANDIDATE_COLUMNS = [
    "candidate_id", "first_name", "last_name", "email", "source", "applied_date", "requisition_id",
    "recruiter_id", "disposition", "is_diverse_candidate", "latest_stage",
]


def dim_candidate(raw_candidates: DataFrame, stage_events: DataFrame, extra_columns=()) -> DataFrame:
    """One row per application with its cleaned source and the latest stage reached.

    The latest stage is an aggregate (``max_by`` over entry date, then stage
    order), so it combines map-side and never collects a candidate's events.
    """
    c = F.col
    stage = title_case(trim_spaces(c("stage_name")))
    latest = (
        stage_events.select("candidate_id", stage.alias("_stage"), "stage_entry_date")
        .withColumn("_order", stage_order(c("_stage")))
        .groupBy("candidate_id")
        .agg(F.max_by("_stage", F.struct("stage_entry_date", "_order")).alias("latest_stage"))
    )
    apps = raw_candidates.dropDuplicates(["candidate_id"]).withColumn("source", title_case(trim_spaces(c("source"))))
    return apps.join(latest, "candidate_id", "left").select(*CANDIDATE_COLUMNS, *extra_columns)


def dim_department(stg_employees: DataFrame, stg_requisitions: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per department name seen in employees or requisitions."""
    emp = stg_employees.where(F.col("department").isNotNull()).select(F.col("department").alias("department_name")).distinct().withColumn("in_employees", F.lit(True))
    req = stg_requisitions.where(F.col("department").isNotNull()).select(F.col("department").alias("department_name")).distinct().withColumn("in_requisitions", F.lit(True))
    names = emp.join(req, "department_name", "full")
    return with_department_id(names, departments, "department_name").select(
        "department_name", "department_id",
        F.coalesce("in_employees", F.lit(False)).alias("in_employees"),
        F.coalesce("in_requisitions", F.lit(False)).alias("in_requisitions"),
    )


def dim_recruitment_stage(spark: SparkSession, stage_events: DataFrame) -> DataFrame:
    """The five ordered stages with how many raw events name each (case and padding ignored)."""
    counts = stage_events.groupBy(F.lower(trim_spaces(F.col("stage_name"))).alias("_lc")).agg(F.count(F.lit(1)).alias("event_rows"))
    stages = stage_table(spark).withColumn("_lc", F.lower("stage_name"))
    return stages.join(F.broadcast(counts.join(F.broadcast(stages.select("_lc")), "_lc", "left_semi")), "_lc", "left").select(
        "stage_name", "stage_order", F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows")
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """One row per day of all calendar years that ``dates`` (its first column) touches; the fiscal year is the calendar's."""
    day = F.col(dates.columns[0])
    years = dates.agg(F.trunc(F.min(day), "year").alias("first"), F.last_day(F.add_months(F.trunc(F.max(day), "year"), 11)).alias("last"))
    date = F.col("date")
    year, quarter, month = F.year(date), F.quarter(date), F.month(date)
    return years.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date")).select(
        (year * 10000 + month * 100 + F.dayofmonth(date)).alias("date_key"), "date", year.alias("year"), quarter.alias("quarter"), month.alias("month"),
        F.date_format(date, "MMMM").alias("month_name"), F.weekofyear(date).alias("week_of_year"),
        year.alias("fiscal_year"), quarter.alias("fiscal_quarter"), month.alias("fiscal_month"),
    )
