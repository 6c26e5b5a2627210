"""The stored employee history and table: stable keys, constraints, defaults and role views."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peopleledger.models import dimensions as dims
from peopleledger.models.warehouse import Warehouse
from peopleledger.operators.constraints import ColumnConstraints, apply_defaults, count_violations
from peopleledger.operators.governance import candidate_role_views
from peopleledger.operators.history import scd2_merge
from peopleledger.plans import governance, loading, quality
from peopleledger.reports.workforce import representation_target_gap

KEY = ["employee_id", "scd_start_date"]


def day(n):
    return dt.date(2026, 1, n)


def test_late_change_splits_a_version_and_keeps_its_key(spark):
    schema = "employee_key bigint, employee_id string, department string, scd_start_date date, scd_end_date date, is_current boolean"
    stored = spark.createDataFrame([
        (1, "E1", "Sales", day(1), day(20), False), (2, "E1", "Legal", day(20), dt.date(9999, 12, 31), True),
        (3, "E2", "Sales", day(5), dt.date(9999, 12, 31), True)], schema)
    changes = spark.createDataFrame([("E1", "Audit", day(10)), ("E1", None, day(20)), ("E3", "Sales", day(2))],
                                    "employee_id string, department string, scd_start_date date")
    merged = scd2_merge(stored, changes, *KEY, "employee_key")
    got = {(r["employee_id"], r["scd_start_date"].day): (r["employee_key"], r["department"], r["scd_end_date"], r["is_current"]) for r in merged.collect()}
    assert got[("E1", 1)] == (1, "Sales", day(10), False)
    assert got[("E1", 10)][1:] == ("Audit", day(20), False)
    assert got[("E1", 20)] == (2, None, dt.date(9999, 12, 31), True)
    assert got[("E2", 5)][0] == 3 and len(got) == 5
    assert {got[("E1", 10)][0], got[("E3", 2)][0]} == {4, 5}
    again = scd2_merge(merged, changes, *KEY, "employee_key")
    assert sorted(again.collect(), key=str) == sorted(merged.collect(), key=str)


@pytest.mark.parametrize("root_fixture", ["data_root", "odd_root"])
def test_history_in_two_loads_equals_one_load(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    got = loading.dim_employee_history(spark, root)
    want = dims.dim_employee_history(Warehouse(spark, root).raw("raw_employees"))
    assert sorted(got.drop("employee_key").collect(), key=str) == sorted(want.drop("employee_key").collect(), key=str)
    assert got.select("employee_key").distinct().count() == got.count()


@pytest.mark.parametrize("root_fixture", ["data_root", "odd_root"])
def test_later_extract_renumbers_nothing(spark, request, root_fixture):
    w = Warehouse(spark, request.getfixturevalue(root_fixture))
    before = {(r[1], r["scd_start_date"]): r["employee_key"] for r in dims.dim_employee_history(w.raw("raw_employees")).collect()}
    rows = loading.scd2_incremental_merge(spark, w.root).collect()
    keys = {(r["employee_id"], r["scd_start_date"]): r["employee_key"] for r in rows}
    assert len(set(keys.values())) == len(rows) == len(keys)
    assert all(keys[version] == key for version, key in before.items())
    assert all((r["first_load"] == 1) == ((r["employee_id"], r["scd_start_date"]) in before) for r in rows)
    extract = w.raw("raw_employee_changes").where("last_modified_date is not null and first_name is not null and last_name is not null")
    changed = {(r[0], r[1]) for r in extract.select(F.upper(F.trim("employee_id")), "last_modified_date").where("employee_id is not null").collect()}
    assert set(keys) == set(before) | changed


def test_constraints_count_each_rule_and_null_breaks_only_required(spark):
    rows = spark.createDataFrame([("a", "Contract"), ("abcd", "Other"), (None, None)], "id string, type string")
    rules = ColumnConstraints(not_null=["id", "absent"], max_length={"id": 3}, values={"type": ["Contract"]})
    got = {(r["column_name"], r["rule"]): r["violations"] for r in count_violations(rows, rules).collect()}
    assert got == {("id", "not_null"): 1, ("id", "max_length"): 1, ("type", "values"): 1}


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None)], "id int, source string")
    got = apply_defaults(rows, {"source": F.lit("HRIS"), "current": F.lit(True)}).first()
    assert got["source"] is None and got["current"] is True


def test_inserted_and_rejected_rows_make_up_the_feed(spark, odd_root):
    feed = Warehouse(spark, odd_root).stg_employees.collect()
    got = loading.employee_table_insert(spark, odd_root).collect()
    types, statuses = dims.EMPLOYEE_CONSTRAINTS.values["employment_type"], dims.EMPLOYEE_CONSTRAINTS.values["employment_status"]
    limits = dims.EMPLOYEE_CONSTRAINTS.max_length
    want = {
        r["employee_id"] for r in feed
        if r["employment_type"] in [None, *types] and r["employment_status"] in [None, *statuses]
        and all(r[c] is None or len(r[c]) <= n for c, n in limits.items())
    }
    assert {r["employee_id"] for r in got} == want and len(got) == len(want)
    assert len({r["employee_key"] for r in got}) == len(got)
    assert all(r["is_current"] and r["source_system"] == "HRIS" and r["full_name"] == f"{r['first_name']} {r['last_name']}" for r in got)


def test_orphan_stage_events_are_counted_with_repeats(spark, odd_root):
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in quality.column_constraint_checks(spark, odd_root).collect()}
    w = Warehouse(spark, odd_root)
    known = {r[0] for r in w.raw("raw_candidates").select("candidate_id").collect()}
    orphans = sum(r[0] not in known for r in w.raw("stage_events").select("candidate_id").collect())
    assert got[("fact_recruitment_pipeline", "candidate_key", "not_null")] == orphans
    assert got[("dim_employee", "employee_key", "unique")] == 0
    assert len(got) == 21


def test_candidate_masks(spark):
    # made-up contact data for the test
    people = spark.createDataFrame([("C1", "R1", "jo@x.com", "555", 9.0), ("C2", None, None, None, None)],
                                   "candidate_id string, requisition_id string, email string, phone string, offer_amount double")
    got = {(r["role"], r["candidate_id"]): tuple(r)[3:] for r in candidate_role_views(people).collect()}
    assert got[("ADMIN_ROLE", "C1")] == ("jo@x.com", None, None)
    assert got[("HR_ROLE", "C1")] == ("***@x.com", "555", None)
    assert got[("TA_ROLE", "C1")] == ("***@x.com", None, 9.0)
    assert got[("TA_ROLE", "C2")] == (None, None, None) and len(got) == 14


def test_access_log_appends_each_event_once(spark, odd_root):
    rows = governance.access_log_append(spark, odd_root).collect()
    ids = {r[0] for r in Warehouse(spark, odd_root).raw("query_history").select("query_id").collect()}
    assert len(rows) == len(ids) == len({r["log_id"] for r in rows}) and {r["query_id"] for r in rows} == ids


def test_gap_to_targets(spark):
    shares = spark.createDataFrame([("ALL", None, 0.5, 0.25)], "scope string, department string, female_share double, minority_share double")
    got = {r["measure"]: (r["gap"], r["target_met"]) for r in representation_target_gap(shares, {"female_share": 0.5, "minority_share": 0.5}).collect()}
    assert got == {"female_share": (0.0, True), "minority_share": (-0.25, False)}
