"""Loading jobs: change feeds, extracts and upserts, landing files, keys, partition reloads, layouts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..functions.text import strip_whitespace, title_case
from ..models import dimensions as dims
from ..models import facts, staging
from ..models.warehouse import Warehouse
from ..operators.dedup import desc_last, latest_per_key
from ..operators.constraints import apply_defaults
from ..operators.history import scd2_merge
from ..operators.keys import assign_keys, extend_key_map
from ..operators.merge import current_rows, incremental_merge, latest_changes, merge_upsert, refresh_groups, sync_schema
from ..operators.quality import split_by_rules
from ..sources import landing
from ..sources.storage import read_back, write_clustered, write_table
from ..workspace import new_run_dir

logger = logging.getLogger(__name__)

MONEY = "decimal(24,2)"


def client_cdc_apply(spark: SparkSession, root: str, split_at="2025-01-01") -> DataFrame:
    """Apply the client change feed in two batches, keeping the applied sequence for restart.

    Batch one is the changes stamped before ``split_at``; batch two the rest,
    applied on top of the stored table. Deleted clients stay stored as marked
    rows, so replaying any batch in any order changes nothing.
    """
    changes = staging.clean_client_changes(Warehouse(spark, root).raw("raw_clients"))
    run = new_run_dir(spark, "clients")
    early = F.col("updated_at") < F.lit(split_at).cast("timestamp_ntz")
    write_table(latest_changes(None, changes.where(early), "client_id", "change_seq"), f"{run}/v1")
    write_table(latest_changes(read_back(spark, f"{run}/v1"), changes.where(~early), "client_id", "change_seq"), f"{run}/v2")
    return current_rows(read_back(spark, f"{run}/v2"), "change_op").select(*staging.CLIENT_COLUMNS)


def merge_employee_history(spark: SparkSession, stored: DataFrame | None, raw_employees: DataFrame, path: str) -> DataFrame:
    """Merge employee rows into the stored history (None starts one), write it to ``path`` and read it back.

    Stored versions keep their keys; a change dated between two versions
    becomes a version of its own, and new keys go above all earlier ones.
    """
    if stored is None:
        write_table(dims.dim_employee_history(raw_employees), f"{path}/history")
    else:
        write_table(dims.employee_history_changes(raw_employees), f"{path}/changes")
        merged = scd2_merge(stored, read_back(spark, f"{path}/changes"), "employee_id", "scd_start_date", "employee_key")
        write_table(merged, f"{path}/history")
    return read_back(spark, f"{path}/history")


def dim_employee_history(spark: SparkSession, root: str, split_at="2025-07-01") -> DataFrame:
    """The employee dimension written in two loads: changes before ``split_at``, then the later ones merged in."""
    raw = Warehouse(spark, root).raw("raw_employees")
    run = new_run_dir(spark, "employee_history")
    early = F.col("last_modified_date") < F.lit(split_at).cast("date")
    first = merge_employee_history(spark, None, raw.where(early), f"{run}/load_1")
    return merge_employee_history(spark, first, raw.where(~early), f"{run}/load_2")


def scd2_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later employee extract into the stored history; ``first_load`` tells which load gave each version its key."""
    w = Warehouse(spark, root)
    run = new_run_dir(spark, "employee_history")
    first = merge_employee_history(spark, None, w.raw("raw_employees"), f"{run}/load_1")
    merged = merge_employee_history(spark, first, w.raw("raw_employee_changes"), f"{run}/load_2")
    highest = first.agg(F.max("employee_key")).first()[0] or 0
    return merged.withColumn("first_load", F.when(F.col("employee_key") <= highest, 1).otherwise(2))


def employee_table_insert(spark: SparkSession, root: str, loaded_at="2026-07-01 00:00:00") -> DataFrame:
    """Insert a feed without history and audit columns into the employee table.

    Rows that break a declared constraint are written apart with the rules
    they break. Columns that the feed omits take the table's defaults.
    """
    feed = Warehouse(spark, root).stg_employees.drop("source_system", "etl_load_timestamp")
    rules = {f"{column}: {rule}": broken for (column, rule), broken in dims.EMPLOYEE_CONSTRAINTS.rules(feed.columns).items()}
    rejected, accepted = split_by_rules(feed, rules)
    run = new_run_dir(spark, "employee_table")
    write_table(rejected, f"{run}/rejected")
    write_table(accepted, f"{run}/accepted")
    accepted = read_back(spark, f"{run}/accepted")
    keyed = accepted.join(assign_keys(accepted, ["employee_id"], "employee_key"), "employee_id")
    named = keyed.withColumn("full_name", F.concat_ws(" ", "first_name", "last_name"))
    write_table(apply_defaults(named, dims.employee_defaults(loaded_at)).select(*dims.EMPLOYEE_TABLE_COLUMNS), f"{run}/employees")
    return read_back(spark, f"{run}/employees")


HRIS_COLUMNS = [
    "employee_id", "first_name", "last_name", "email", "department", "job_title", "employment_type", "hire_date",
    "termination_date", "employment_status", "manager_id", "salary", "etl_load_date",
]
HRIS_UPDATE_COLUMNS = ["employment_status", "department", "job_title", "etl_load_date"]


def extract_employees(raw: DataFrame, run_date, since=None) -> DataFrame:
    """Employee rows changed on or before ``run_date`` (and after ``since``); NULL dates drop."""
    c = F.col
    cond = c("last_modified_date") <= F.lit(run_date).cast("date")
    if since is not None:
        cond = cond & (c("last_modified_date") > F.lit(since).cast("date"))
    return raw.where(cond)


def validate_employees(df: DataFrame, source_system: str, load_ts) -> DataFrame:
    """Drop NULL ids, standardize status and type, keep the four statuses, stamp source and load time."""
    c = F.col
    out = df.where(c("employee_id").isNotNull()).withColumns({
        "employment_status": title_case(strip_whitespace(c("employment_status"))),
        "employment_type": title_case(strip_whitespace(c("employment_type"))),
    })
    out = out.where(c("employment_status").isin(staging.EMPLOYMENT_STATUSES))
    return out.withColumns({"loaded_by": F.lit(source_system), "loaded_at": F.lit(load_ts).cast("timestamp_ntz")})


def load_employee_extract(spark: SparkSession, raw: DataFrame, target: DataFrame | None, path: str, run_date, since=None) -> DataFrame:
    """One run of the HR extract: validate it, replace the work table, upsert it into ``target`` (None if empty).

    The merged table is written under ``path`` and read back.
    """
    order = [desc_last("last_modified_date"), desc_last("etl_load_date"), desc_last("salary")] + [desc_last(x) for x in HRIS_COLUMNS]
    batch = validate_employees(extract_employees(raw, run_date, since), "HRIS", f"{run_date} 02:00:00")
    batch = latest_per_key(batch, ["employee_id"], order).select(*HRIS_COLUMNS, "loaded_by", "loaded_at")
    loaded = write_table(batch, f"{path}/work")
    work = read_back(spark, f"{path}/work")
    merged = work if target is None else merge_upsert(target, work, ["employee_id"], HRIS_UPDATE_COLUMNS + ["loaded_at"])
    total = write_table(merged, f"{path}/raw")
    logger.info("HR extract of %s: %d rows loaded, %d rows in the table", run_date, loaded, total)
    return read_back(spark, f"{path}/raw")


def hris_employee_extract_merge(spark: SparkSession, root: str, first_run="2025-07-01", second_run="2026-07-01") -> DataFrame:
    """Two daily extracts, each upserted into the raw employee table by employee id."""
    raw = Warehouse(spark, root).raw("raw_employees")
    run = new_run_dir(spark, "hris")
    first = load_employee_extract(spark, raw, None, f"{run}/1", first_run)
    return load_employee_extract(spark, raw, first, f"{run}/2", second_run, since=first_run).select(*HRIS_COLUMNS)


LANDED_TABLES = ["raw_timesheets", "raw_invoices", "raw_payments"]


def landing_ingest_audit(spark: SparkSession, root: str, run_date=REPORT_DATE, runs: int = 2) -> DataFrame:
    """Land tables as CSV, read them back with declared schemas, append by run date, audit each load.

    The load runs ``runs`` times for the same date: dynamic partition
    overwrite replaces the run date's partition and the audit is upserted by
    (table, run date), so a rerun never duplicates.
    """
    w = Warehouse(spark, root)
    run = new_run_dir(spark, "landing")
    audit_path = None
    for attempt in range(runs):
        rows = []
        for name in LANDED_TABLES:
            src = w.raw(name)
            landing.write_csv(src, f"{run}/csv/{name}")
            read = landing.read_csv(spark, f"{run}/csv/{name}", src.schema)
            n = write_table(read.withColumn("run_date", F.lit(run_date).cast("date")), f"{run}/raw/{name}", ["run_date"],
                            dynamic_partitions=True)
            rows.append((name, run_date, "SUCCESS", n))
        batch = spark.createDataFrame(rows, "table_name string, run_date string, status string, row_count bigint").withColumn(
            "run_date", F.col("run_date").cast("date"))
        merged = batch if audit_path is None else merge_upsert(read_back(spark, audit_path), batch, ["table_name", "run_date"])
        audit_path = f"{run}/audit_{attempt}"
        write_table(merged, audit_path)
    return read_back(spark, audit_path)


def json_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land job postings as JSON objects and candidates as per-requisition JSON arrays; read back and compare."""
    w = Warehouse(spark, root)
    run = new_run_dir(spark, "json_landing")
    jobs, cands = w.raw("raw_requisitions"), w.raw("raw_candidates")
    landing.write_json_lines(jobs, f"{run}/jobs")
    jobs_back = landing.read_json(spark, f"{run}/jobs", jobs.schema)
    landing.write_json_arrays(cands, "requisition_id", "candidate_id", f"{run}/candidates")
    cands_back = landing.read_json_arrays(spark, f"{run}/candidates", cands.schema)
    out = None
    for name, src, back in [("raw_requisitions", jobs, jobs_back), ("raw_candidates", cands, cands_back)]:
        diff = back.exceptAll(src).unionByName(src.exceptAll(back))
        n_read = back.count()
        n_bad = diff.count()
        row = spark.createDataFrame([(name, n_read, n_bad)], "table_name string, rows_read bigint, mismatches bigint")
        out = row if out is None else out.unionByName(row)
    return out


def surrogate_key_assignment(spark: SparkSession, root: str, first_cutoff="2025-01-01") -> DataFrame:
    """Project keys over two loads: stored after load one, extended above the maximum in load two."""
    raw = Warehouse(spark, root).raw("raw_projects")
    run = new_run_dir(spark, "project_keys")
    load1 = raw.where(F.col("updated_at") < F.lit(first_cutoff).cast("timestamp_ntz")).select("project_id").distinct()
    write_table(extend_key_map(None, load1, ["project_id"], "project_key"), f"{run}/v1")
    stored = read_back(spark, f"{run}/v1")
    write_table(extend_key_map(stored, raw.select("project_id"), ["project_id"], "project_key"), f"{run}/v2")
    final = read_back(spark, f"{run}/v2")
    return final.join(stored.select("project_id", F.lit(1).alias("_l1")), "project_id", "left").select(
        "project_id", "project_key", F.when(F.col("_l1") == 1, 1).otherwise(2).cast("int").alias("first_load"))


def _utilization_from(w: Warehouse, raw_timesheets: DataFrame) -> DataFrame:
    return facts.fact_consultant_utilization(staging.stg_timesheets(raw_timesheets), w.dim_project)


def load_date_range_replace(spark: SparkSession, root: str, first_cutoff="2026-04-01", start="2026-01-01", end="2026-03-31") -> DataFrame:
    """Reload one date range of the daily utilization fact, overwriting only that range's partitions.

    The target (this run's own table, partitioned by work_date) is written
    from the rows loaded before ``first_cutoff``. The reload writes the
    fresh fact's rows inside [start, end] with dynamic partition overwrite;
    dates inside the range that the fresh data no longer has are removed
    from this run's target folder, so no stale partition survives.
    """
    w = Warehouse(spark, root)
    raw = w.raw("raw_timesheets")
    run = new_run_dir(spark, "utilization_reload")
    target_path = f"{run}/fact"
    cols = ["employee_id", "project_id", "work_date", "billable_hours", "non_billable_hours", "total_hours"]
    first = _utilization_from(w, raw.where(F.col("_loaded_at") < F.lit(first_cutoff).cast("timestamp_ntz"))).select(*cols)
    write_table(first, target_path, ["work_date"])
    fresh = _utilization_from(w, raw).select(*cols)
    inside = fresh.where(F.col("work_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    old_dates = {r[0] for r in read_back(spark, target_path).where(
        F.col("work_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select("work_date").distinct().collect()}
    write_table(inside, target_path, ["work_date"], dynamic_partitions=True)
    new_dates = {r[0] for r in inside.select("work_date").distinct().collect()}
    _clear_partitions(spark, target_path, "work_date", old_dates - new_dates)
    return read_back(spark, target_path).select(*cols)


def _clear_partitions(spark: SparkSession, table_path: str, col: str, values) -> None:
    """Delete partition folders of a table this run wrote itself."""
    if not values:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for v in values:
        p = jvm.org.apache.hadoop.fs.Path(f"{table_path}/{col}={v}")
        p.getFileSystem(conf).delete(p, True)


SUMMARY_COLUMNS = ["client_id", "invoice_month", "invoice_count", "invoiced", "paid", "outstanding"]


def invoice_month_summary(fact: DataFrame) -> DataFrame:
    """Client-by-month invoice summary."""
    return fact.groupBy("client_id", F.trunc("invoice_date", "month").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount").cast(MONEY).alias("invoiced"),
        F.sum("paid_amount").cast(MONEY).alias("paid"),
        F.sum("outstanding_amount").cast(MONEY).alias("outstanding"),
    )


def refresh_summary_incremental(spark: SparkSession, root: str, as_of=REPORT_DATE, cutoff="2026-01-01") -> DataFrame:
    """Store the summary from early loads, then recompute only the groups the later changes touched."""
    w = Warehouse(spark, root, as_of)
    raw = w.raw("raw_invoices")
    run = new_run_dir(spark, "invoice_summary")
    early = raw.where(F.col("_loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    before = facts.fact_invoice_collections(staging.stg_invoices(early, as_of), as_of)
    write_table(invoice_month_summary(before), f"{run}/v1")
    stored = read_back(spark, f"{run}/v1")
    after = facts.fact_invoice_collections(staging.stg_invoices(raw, as_of), as_of)
    changed_ids = raw.where(F.col("_loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")).select("invoice_id").distinct()

    def groups(fact):
        return fact.join(changed_ids, "invoice_id", "left_semi").select("client_id", F.trunc("invoice_date", "month").alias("invoice_month"))

    touched = groups(before).unionByName(groups(after)).distinct()
    with_month = after.withColumn("invoice_month", F.trunc("invoice_date", "month"))
    refreshed = refresh_groups(stored, with_month, touched, ["client_id", "invoice_month"], invoice_month_summary)
    write_table(refreshed.select(*SUMMARY_COLUMNS), f"{run}/v2")
    return read_back(spark, f"{run}/v2")


def schema_evolution_merge(spark: SparkSession, root: str, as_of=REPORT_DATE, cutoff="2026-01-01") -> DataFrame:
    """An incremental invoice load whose source schema changed: one column added, one removed, one widened.

    The stored table (loads before ``cutoff``) has ``payment_reference`` and
    ``invoice_amount`` as decimal(14,2); the new load drops the reference,
    adds ``outstanding_amount`` and widens the amount to decimal(18,2). The
    target is reshaped to the new schema, then merged on the update cursor.
    """
    w = Warehouse(spark, root, as_of)
    raw = w.raw("raw_invoices")
    run = new_run_dir(spark, "schema_evolution")
    old = staging.stg_invoices(raw.where(F.col("_loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), as_of).select(
        "invoice_id", "client_id", "invoice_date", "invoice_amount", "payment_reference", "updated_at")
    write_table(old, f"{run}/v1")
    new = staging.stg_invoices(raw, as_of).select(
        "invoice_id", "client_id", "invoice_date", F.col("invoice_amount").cast("decimal(18,2)").alias("invoice_amount"),
        "outstanding_amount", "updated_at")
    reshaped = sync_schema(read_back(spark, f"{run}/v1"), new)
    merged = incremental_merge(reshaped, new, ["invoice_id"], "updated_at")
    write_table(merged, f"{run}/v2")
    return read_back(spark, f"{run}/v2")


def clustered_fact_write(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Write the invoice fact partitioned by invoice year and month, sorted by client within partitions."""
    fact = Warehouse(spark, root, as_of).fact_invoice_collections
    laid = fact.withColumn("invoice_year", F.year("invoice_date")).withColumn("invoice_month", F.month("invoice_date"))
    run = new_run_dir(spark, "invoice_fact")
    write_clustered(laid, run, ["invoice_year", "invoice_month"], ["client_id"])
    cols = ["invoice_id", "client_id", "invoice_date", "invoice_amount", "outstanding_amount", "invoice_status", "invoice_year", "invoice_month"]
    return read_back(spark, run).select(*cols)


def approx_distinct_applicants(spark: SparkSession, root: str, relative_error: float = 0.004) -> DataFrame:
    """Approximate distinct persons per source and month with mergeable HyperLogLog++ sketches."""
    c = F.col
    raw = Warehouse(spark, root).raw("raw_candidates")
    rows = raw.where(c("applied_date").isNotNull()).select(
        title_case(F.trim(c("source"))).alias("source"),
        F.trunc("applied_date", "month").alias("month"),
        staging.profile_key(c("email"), c("candidate_id")).alias("_person"),
    )
    return rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("applications"),
        F.approx_count_distinct("_person", relative_error).cast("double").alias("distinct_people_est"),
    )
