"""Merges, keys, quality checks, masks and screening on small rows built here."""

import pytest
from pyspark.sql import functions as F

from peopleledger.operators.governance import role_views
from peopleledger.operators.keys import assign_keys, extend_key_map
from peopleledger.operators.merge import current_rows, incremental_merge, latest_changes, merge_upsert, sync_schema
from peopleledger.operators.quality import QualityGateError, enforce_gate, table_checks
from peopleledger.operators import screening as sc


def test_merge_upsert_keeps_null_updates_and_other_rows(spark):
    target = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y")], "id string, status string, name string")
    source = spark.createDataFrame([("1", None, "changed"), ("3", "c", "z")], "id string, status string, name string")
    got = {r["id"]: r for r in merge_upsert(target, source, ["id"], ["status"]).collect()}
    assert got["1"]["status"] is None and got["1"]["name"] == "x"
    assert got["2"]["status"] == "b" and got["3"]["name"] == "z"


def test_incremental_merge_cursor_and_empty_target(spark):
    target = spark.createDataFrame([("1", 5), ("2", 7)], "id string, v int")
    source = spark.createDataFrame([("1", 6), ("2", 8), ("3", 9)], "id string, v int")
    got = sorted(tuple(r) for r in incremental_merge(target, source, ["id"], "v").collect())
    assert got == [("1", 5), ("2", 8), ("3", 9)]
    assert incremental_merge(None, source, ["id"], "v").count() == 3


def test_last_change_wins_and_replays_in_any_order_change_nothing(spark):
    changes = spark.createDataFrame([("a", 1, "I", "x"), ("a", 2, "D", "x"), ("b", 1, "I", "y"), ("b", 3, "U", "z")],
                                    "id string, seq long, op string, v string")

    def current(stored):
        return sorted(tuple(r) for r in current_rows(stored, "op").select("id", "seq", "v").collect())

    stored = latest_changes(None, changes, "id", "seq")
    assert current(stored) == [("b", 3, "z")]
    assert current(latest_changes(stored, changes, "id", "seq")) == [("b", 3, "z")]
    older = changes.where("seq = 1")
    assert current(latest_changes(stored, older, "id", "seq")) == [("b", 3, "z")]
    assert current(latest_changes(latest_changes(None, changes.where("seq > 1"), "id", "seq"), older, "id", "seq")) == [("b", 3, "z")]


def test_keys_are_dense_stable_and_new_keys_go_above(spark):
    ids = spark.createDataFrame([(f"P{i}",) for i in range(50)], "project_id string")
    first = {r["project_id"]: r["project_key"] for r in assign_keys(ids, ["project_id"], "project_key").collect()}
    assert sorted(first.values()) == list(range(1, 51))
    again = {r["project_id"]: r["project_key"] for r in assign_keys(ids.repartition(7), ["project_id"], "project_key").collect()}
    assert again == first
    more = spark.createDataFrame([(f"P{i}",) for i in range(45, 60)], "project_id string")
    existing = spark.createDataFrame(list(first.items()), "project_id string, project_key long")
    ext = {r["project_id"]: r["project_key"] for r in extend_key_map(existing, more, ["project_id"], "project_key").collect()}
    assert all(ext[k] == v for k, v in first.items())
    assert min(ext[f"P{i}"] for i in range(50, 60)) > 50 and len(set(ext.values())) == 60


def test_sync_schema_adds_drops_and_casts(spark):
    target = spark.createDataFrame([("1", 5, "old")], "id string, v int, gone string")
    source = spark.createDataFrame([("2", 6, 1.5)], "id string, v long, added double")
    out = sync_schema(target, source)
    assert out.schema == source.schema and out.collect()[0]["added"] is None


def test_checks_count_every_duplicate_row_and_gate_raises(spark):
    df = spark.createDataFrame([("1", 5), ("1", -1), (None, 3), (None, None), ("2", 1)], "id string, amount int")
    res = {r["check_name"]: (r["status"], r["violations"]) for r in table_checks(
        df, {"positive": F.coalesce(F.col("amount") <= 0, F.lit(False))}, {"dup": "id"}).collect()}
    assert res == {"positive": ("FAIL", 1), "dup": ("FAIL", 4)}
    with pytest.raises(QualityGateError, match="dup"):
        enforce_gate(table_checks(df, {}, {"dup": "id"}))


def test_role_masks(spark):
    # made-up personal data for the test
    emp = spark.createDataFrame([("E1", "jo.doe@x.com", 1000.0, "123-45-6789", "555", "Sales"), ("E2", "nodomain", None, None, None, None)],
                                "employee_id string, email string, salary double, ssn string, phone string, department string")
    got = {(r["role"], r["employee_id"]): r for r in role_views(emp).collect()}
    assert got[("HR_ROLE", "E1")]["email"] == "jo.doe@x.com" and got[("HR_ROLE", "E1")]["phone"] == "555"
    assert got[("TA_ROLE", "E1")]["email"] == "***@x.com" and got[("TA_ROLE", "E1")]["salary"] is None
    assert got[("TA_ROLE", "E2")]["email"] == "***" and got[("TA_ROLE", "E2")]["ssn"] is None
    assert got[("FINANCE_ROLE", "E1")]["ssn"] == "XXX-XX-6789" and got[("FINANCE_ROLE", "E1")]["salary"] == 1000.0
    assert got[("DBA_ROLE", "E1")]["ssn"] == "123-45-6789"


def test_screening_scores_by_hand(spark):
    # made-up resumes and jobs for the test
    cands = spark.createDataFrame([
        ("A", "R1", "Bachelor of science, 5 years with python and SQL; mysql too", "Ann", "Lee"),
        ("B", "R1", "mysql expert, 12 years", "Bo", "Kim"),
        ("C", "R1", None, "Cy", "Ng"),
        ("D", "R2", "anything", "Di", "Ho"),
    ], "candidate_id string, requisition_id string, resume_text string, first_name string, last_name string")
    jobs = spark.createDataFrame([("P1", "R1", ["python", "sql"], ["aws"], 5.0), ("P2", "R2", [], [], None)],
                                 "position_id string, requisition_id string, required_skills array<string>, preferred_skills array<string>, experience_required double")
    apps = sc.applications_with_jobs(cands, jobs)
    scored = {r["candidate_id"]: r for r in sc.recommend(sc.rank_candidates(sc.score(apps))).collect()}
    # A: skills 2/2, experience 1, bachelor: 0.6 + 0.3 + 0.08 = 0.98
    assert str(scored["A"]["match_score"]) == "0.98" and scored["A"]["rank"] == 1
    # B: 'mysql' does not give 'sql'; 12 years vs 5 -> max(0, 1 - 7/5) = 0; 0.05
    assert str(scored["B"]["match_score"]) == "0.05" and scored["B"]["skills_matched"] == 0
    # C: empty resume: 0 + 0 + 0.05
    assert str(scored["C"]["match_score"]) == "0.05" and scored["C"]["rank"] == 3 and scored["B"]["rank"] == 2
    # D: no required skills and no requirement: 0 + 0.3 + 0.05 = 0.35
    assert str(scored["D"]["match_score"]) == "0.35" and scored["D"]["recommendation"] == "Rejected"
    assert scored["A"]["recommendation"] == "Phone Screen"
    gaps = {r["candidate_id"]: (list(r["matched"]), list(r["missing"])) for r in sc.skill_gaps(apps).collect()}
    assert gaps["A"] == (["python", "sql"], []) and gaps["B"] == ([], ["python", "sql"])
