"""Governance jobs: masked role views, row filters, audit, access log and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..models.dimensions import dim_candidate
from ..models.marts import mart_workforce
from ..models.warehouse import Warehouse
from ..operators import governance as gov
from ..operators.access_policy import WORKFORCE_POLICY, apply_policy
from ..operators.keys import assign_keys
from ..functions.text import first_word_upper
from ..sources.storage import read_back, write_table
from ..workspace import new_run_dir

SNAPSHOT_DATE = "2026-06-30"


def role_masked_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee rows as each role sees them, written as one dataset per role."""
    w = Warehouse(spark, root)
    emp = w.latest_employee_rows.select("employee_id", "email", "salary", "ssn", "phone", "department")
    views = gov.role_views(emp)
    run = new_run_dir(spark, "role_views")
    write_table(views, run, ["role"])
    return read_back(spark, run).select("role", "employee_id", "email", "salary", "ssn", "phone", "department")


def _workforce_rows(w: Warehouse, snapshot_date) -> DataFrame:
    positions = w.latest_employee_rows.select("employee_id", "position_id")
    rows = mart_workforce(w.fact_employee_snapshot, w.departments, w.dim_position, positions)
    return rows.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))


def department_row_filter(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    w = Warehouse(spark, root)
    return gov.visible_rows_per_user(_workforce_rows(w, snapshot_date), w.raw("dept_access"))


def governed_snapshot_extract(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """The employee snapshot as each user and role may read it: granted departments only, sensitive columns masked."""
    w = Warehouse(spark, root)
    private = w.latest_employee_rows.select("employee_id", "ssn", "personal_email")
    staff = _workforce_rows(w, snapshot_date).join(private, "employee_id", "left").select(
        "employee_id", "department_id", F.col("salary").cast("decimal(12,2)").alias("base_salary"), "ssn", "personal_email")
    return apply_policy(staff, w.raw("dept_access"), WORKFORCE_POLICY)


def owner_row_filter(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """Rows visible to department heads (their staff) and to recruiters and hiring managers (their positions)."""
    w = Warehouse(spark, root)
    c = F.col
    per_dept = _workforce_rows(w, snapshot_date).groupBy("department_id").agg(F.count(F.lit(1)).alias("_n"))
    heads = w.departments.select(c("head_employee_id").alias("principal_id"), "department_id").join(
        per_dept, "department_id", "left").groupBy("principal_id").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("visible_rows")).withColumn("scope", F.lit("head"))
    req = w.stg_requisitions
    rec = req.where(c("recruiter_id").isNotNull()).groupBy(c("recruiter_id").alias("principal_id")).agg(
        F.count(F.lit(1)).alias("visible_rows")).withColumn("scope", F.lit("recruiter"))
    mgr = req.where(c("hiring_manager_id").isNotNull()).groupBy(c("hiring_manager_id").alias("principal_id")).agg(
        F.count(F.lit(1)).alias("visible_rows")).withColumn("scope", F.lit("hiring_manager"))
    cols = ["principal_id", "scope", "visible_rows"]
    return heads.select(*cols).unionByName(rec.select(*cols)).unionByName(mgr.select(*cols))


def sensitive_access_audit(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return gov.sensitive_queries(Warehouse(spark, root).raw("query_history"), as_of)


def access_events(history: DataFrame) -> DataFrame:
    """One access event per query id from the warehouse query log."""
    c = F.col
    return history.dropDuplicates(["query_id"]).select(
        "query_id", c("start_time").alias("accessed_at"), "user_name", "role_name",
        c("schema_name").alias("table_name"), first_word_upper(c("query_text")).alias("action_type"),
        c("rows_produced").alias("row_count"),
    )


ACCESS_LOG_SCHEMA = (
    "log_id bigint, query_id bigint, accessed_at timestamp_ntz, user_name string, role_name string, "
    "table_name string, action_type string, row_count bigint"
)


def append_access_log(spark: SparkSession, path: str, events: DataFrame) -> int:
    """Append the events whose query id the log at ``path`` lacks, with new log ids; returns how many."""
    log = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(path)
    fresh = events.join(log.select("query_id"), "query_id", "left_anti")
    last = log.agg(F.max("log_id")).first()[0]
    rows = fresh.join(assign_keys(fresh, ["query_id"], "log_id", start_after=last), "query_id")
    return write_table(rows.select(*log.columns), path, mode="append")


def access_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the query log's events twice; the second append adds nothing."""
    events = access_events(Warehouse(spark, root).raw("query_history"))
    path = new_run_dir(spark, "access_log")
    write_table(spark.createDataFrame([], ACCESS_LOG_SCHEMA), path)
    append_access_log(spark, path, events)
    append_access_log(spark, path, events)
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(path)


def role_masked_candidates(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Candidate contacts and offers as each role sees them, written as one dataset per role."""
    w = Warehouse(spark, root, as_of)
    people = dim_candidate(w.raw("raw_candidates"), w.raw("stage_events"), extra_columns=["phone"])
    offers = w.fact_recruitment_stages.where(F.col("stage_name") == "Offer").select("candidate_id", "offer_amount")
    run = new_run_dir(spark, "candidate_views")
    write_table(gov.candidate_role_views(people.join(offers, "candidate_id", "left")), run, ["role"])
    return read_back(spark, run).select("role", "candidate_id", "requisition_id", "email", "phone", "offer_amount")


def retention_purge(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Rewrite each table without rows past its domain's retention; report kept and removed counts."""
    w = Warehouse(spark, root)
    months = gov.RETENTION_MONTHS
    plan = [
        ("raw_invoices", "invoice_date", months["finance"]),
        ("raw_payments", "payment_date", months["finance"]),
        ("raw_employees", "last_modified_date", months["hr"]),
        ("raw_candidates", "applied_date", months["recruitment"]),
        ("stage_events", "stage_entry_date", months["recruitment"]),
    ]
    run = new_run_dir(spark, "retention")
    rows = []
    for name, col, m in plan:
        df = w.raw(name)
        kept, _ = gov.split_retention(df, col, as_of, m)
        n_kept = write_table(kept, f"{run}/{name}")
        total = df.count()
        rows.append((name, n_kept, total - n_kept))
    return spark.createDataFrame(rows, "table_name string, kept bigint, removed bigint")
