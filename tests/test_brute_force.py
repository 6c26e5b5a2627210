"""Jobs without reference SQL, checked against brute-force versions on the same tables."""

import bisect

from pyspark.sql import functions as F

from peopleledger.models import staging
from peopleledger.models.warehouse import Warehouse
from peopleledger.plans import loading, operations, streaming, workforce
from peopleledger.reports import operations as ro
from peopleledger.streaming.utilization import weekly_utilization


def test_utilization_from_weekly_sheets_equals_daily_fact(spark, data_root):
    w = Warehouse(spark, data_root)
    daily = ro.utilization_summary(w.fact_consultant_utilization, w.stg_employees).collect()
    weekly = operations.utilization_summary(spark, data_root).collect()
    assert sorted(map(tuple, daily), key=str) == sorted(map(tuple, weekly), key=str)


def test_approx_distinct_within_five_percent(spark, data_root):
    got = {(r["source"], r["month"]): r for r in loading.approx_distinct_applicants(spark, data_root).collect()}
    raw = Warehouse(spark, data_root).raw("raw_candidates").where(F.col("applied_date").isNotNull())
    from peopleledger.functions.text import title_case

    exact = raw.groupBy(title_case(F.trim("source")).alias("source"), F.trunc("applied_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(staging.profile_key(F.col("email"), F.col("candidate_id"))).alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r["source"], r["month"])]
        assert g["applications"] == r["n"]
        assert abs(g["distinct_people_est"] - r["d"]) <= 0.05 * r["d"]


def test_approx_quartiles_within_rank_error(spark, data_root):
    got = {r["department"]: r for r in workforce.salary_quartiles_approx(spark, data_root).collect()}
    staff = Warehouse(spark, data_root).snapshot_staff("2026-06-30").where(F.col("salary").isNotNull())
    groups = {}
    for r in staff.select("department", F.col("salary").cast("double").alias("s")).collect():
        groups.setdefault(r["department"], []).append(r["s"])
    assert set(groups) == set(got)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        assert got[dept]["headcount"] == n
        for p, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            q = got[dept][col]
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            assert lo < hi, "quantile must be a value of the group"
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in range(lo, hi + 1))


def test_stream_equals_batch(spark, data_root):
    streamed = streaming.stream_utilization(spark, data_root).collect()
    batch = weekly_utilization(Warehouse(spark, data_root).raw("raw_timesheets")).collect()
    assert sorted(map(tuple, streamed), key=str) == sorted(map(tuple, batch), key=str)


def test_landing_round_trips_are_exact(spark, data_root):
    audit = {r["table_name"]: r for r in loading.landing_ingest_audit(spark, data_root).collect()}
    w = Warehouse(spark, data_root)
    assert len(audit) == 3
    for name, r in audit.items():
        assert r["status"] == "SUCCESS" and r["row_count"] == w.raw(name).count()
    json_rows = {r["table_name"]: r for r in loading.json_landing_ingest(spark, data_root).collect()}
    assert json_rows["raw_candidates"]["mismatches"] == 0 and json_rows["raw_requisitions"]["mismatches"] == 0
    assert json_rows["raw_candidates"]["rows_read"] == w.raw("raw_candidates").count()
