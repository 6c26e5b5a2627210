"""The daily load reports what the single jobs give, and text models that answer badly are flagged."""

from peopleledger.operators.enrichment import RESUME_FALLBACK, RESUME_SCHEMA, enrich_text, parse_resumes
from peopleledger.plans import loading, quality, tables
from peopleledger.plans.pipeline import daily_refresh


def test_daily_load_reports_the_values_of_each_job(spark, odd_root):
    got = {(r["part"], r["name"]): r["value"] for r in daily_refresh(spark, odd_root).collect()}
    for job in (loading.hris_employee_extract_merge, loading.client_cdc_apply, tables.stg_employees, tables.dim_position, tables.fact_employee_snapshot,
                tables.dim_department, tables.fact_recruitment_stages):
        assert got[("table", job.__name__)] == job(spark, odd_root).count(), job.__name__
    assert {k[1]: v for k, v in got.items() if k[0] == "check"} == {r["check_name"]: r["violations"] for r in quality.data_quality_suite(spark, odd_root).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "constraint"} == {r["check_name"]: r["violations"] for r in quality.constraint_checks(spark, odd_root).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "count"} == {r["label"]: r["row_count"] for r in quality.row_count_report(spark, odd_root).collect()}
    assert got[("table", "mart_finance")] == got[("table", "fact_invoice_collections")]
    assert sum(part == "table" for part, _ in got) == 22


def test_model_output_of_another_type_is_flagged(spark):
    # made-up model answers for the test
    answers = {"wrong type": '{"skills": 3}', "no object": "[]", "good": '{"skills": ["sql"], "years_experience": 2, "education": ""}'}
    rows = spark.createDataFrame([(t, t) for t in answers], "id string, text string")
    got = {r["id"]: tuple(r)[1:] for r in enrich_text(rows, "id", "text", answers.get, RESUME_SCHEMA, RESUME_FALLBACK).collect()}
    assert got["wrong type"] == got["no object"] == ([], 0, "", True)
    assert got["good"] == (["sql"], 2, "", False)


def test_resume_parser_finds_whole_skills_and_degrees(spark):
    # made-up resumes for the test
    resumes = {
        "Scrum master, 3 years of mysql": ([], 3, ""),
        "Master's degree; Master of Science; SQL": (["sql"], 0, "master"),
        "Bachelor of Arts. Machine  learning": ([], 0, "bachelor"),
        "machine learning, C++ and sql/C": (["c", "c++", "machine learning", "sql"], 0, ""),
        "": ([], 0, ""), None: ([], 0, ""),
    }
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(resumes)], "id int, text string")
    skills = spark.createDataFrame([("SQL",), ("sql",), ("C++",), ("C",), ("Machine learning",), ("",), (None,)], "name string")
    got = {r["id"]: tuple(r)[1:] for r in parse_resumes(rows, "id", "text", skills).collect()}
    assert got == {i: (*expected, False) for i, expected in enumerate(resumes.values())}
