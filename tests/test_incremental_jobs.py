"""Incremental jobs equal their full recomputation, and key laws hold, on the sample tables."""

from pyspark.sql import functions as F

from peopleledger.models import facts, staging
from peopleledger.models.warehouse import Warehouse
from peopleledger.plans import loading


def test_surrogate_key_laws(spark, data_root):
    rows = loading.surrogate_key_assignment(spark, data_root).collect()
    keys = [r["project_key"] for r in rows]
    assert all(k > 0 for k in keys) and len(set(keys)) == len(keys)
    first = [r["project_key"] for r in rows if r["first_load"] == 1]
    second = [r["project_key"] for r in rows if r["first_load"] == 2]
    assert first and (not second or min(second) > max(first))
    raw = Warehouse(spark, data_root).raw("raw_projects")
    assert len(rows) == raw.select("project_id").distinct().count()


def test_refreshed_summary_equals_full_recompute(spark, data_root):
    got = loading.refresh_summary_incremental(spark, data_root).collect()
    w = Warehouse(spark, data_root)
    full = loading.invoice_month_summary(w.fact_invoice_collections).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, full), key=str)


def test_range_reload_equals_brute_force(spark, data_root):
    got = loading.load_date_range_replace(spark, data_root).collect()
    w = Warehouse(spark, data_root)
    raw = w.raw("raw_timesheets")
    cols = ["employee_id", "project_id", "work_date", "billable_hours", "non_billable_hours", "total_hours"]

    def util(r):
        return facts.fact_consultant_utilization(staging.stg_timesheets(r), w.dim_project).select(*cols)

    inside = F.col("work_date").between(F.lit("2026-01-01").cast("date"), F.lit("2026-03-31").cast("date"))
    old = util(raw.where(F.col("_loaded_at") < F.lit("2026-04-01").cast("timestamp_ntz")))
    want = old.where(~inside).unionByName(util(raw).where(inside)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
