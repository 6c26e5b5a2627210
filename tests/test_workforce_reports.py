"""Workforce reports over a few made-up people, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from peopleledger.reports import workforce

JAN, FEB, MAR, APR = (dt.date(2024, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30)))


@pytest.fixture(scope="module")
def staff(spark):
    rows = [
        ("IT", "Dev", "B", "Male", "X", False, True, 100, 2020, False), ("IT", "Dev", "B", "Female", "Y", True, True, 80, 2022, True),
        ("IT", "Lead", "A", "Male", "X", None, None, 200, 2020, False), ("IT", None, "B", None, None, None, False, None, 2024, True),
        ("HR", "Clerk", "B", "Female", "X", False, False, 60, 2022, None),
    ]
    columns = "department string, job_title string, grade_band string, gender string, ethnicity string, is_minority boolean, is_leader boolean, salary decimal(12,2), hired int, is_new_hire boolean"
    made = [(*r[:7], None if r[7] is None else Decimal(r[7]), *r[8:]) for r in rows]
    return spark.createDataFrame(made, columns).selectExpr("*", "make_date(hired, 6, 1) hire_date", "date'2024-03-31' snapshot_date")


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = [(1, "IT", d, True, False) for d in (JAN, FEB, MAR, APR)] + [(2, "IT", JAN, True, False), (2, "IT", FEB, False, True), (3, "HR", MAR, True, False)]
    return spark.createDataFrame(rows, "employee_id int, department string, snapshot_date date, is_active boolean, is_exit boolean")


def rows(df):
    return [tuple(r) for r in df.collect()]


def by_key(df, n=1):
    return {r[0] if n == 1 else r[:n]: r[n:] for r in rows(df)}


def test_headline_figures(staff):
    got = by_key(workforce.workforce_kpis(staff, MAR))
    assert got == {"IT": (4, 2, 2.5, pytest.approx(380 / 3), Decimal(380)), "HR": (1, 0, 2.0, 60.0, Decimal(60))}
    # 126.67 and 60 round to whole thousands
    assert by_key(workforce.executive_salary_view(staff)) == {"IT": (4, Decimal(0), Decimal(380)), "HR": (1, Decimal(0), Decimal(60))}


def test_attrition(snapshot):
    got = by_key(workforce.attrition_ytd(snapshot, MAR))
    assert got == {"IT": (1, pytest.approx(4 / 3), pytest.approx(0.75)), "HR": (0, pytest.approx(1 / 3), 0.0)}
    got = by_key(workforce.attrition_matrix(snapshot), 3)
    assert got[("IT", 2024, 1)] == (1, pytest.approx(4 / 3), pytest.approx(0.75))
    assert got[("IT", 2024, 2)] == (0, pytest.approx(1 / 3), 0.0)
    assert len(got) == 3


def test_headcount_trend_is_in_order_and_shows_empty_months(snapshot):
    got = rows(workforce.headcount_trend(snapshot, dt.date(2023, 12, 31), APR))
    assert got == [(dt.date(2023, 12, 31), 0), (JAN, 2), (FEB, 1), (MAR, 2), (APR, 1)]


def test_salaries(staff):
    got = by_key(workforce.gender_pay_gap(staff))
    assert got == {"IT": (150.0, 80.0, pytest.approx(70 / 150)), "HR": (None, 60.0, None)}
    got = by_key(workforce.salary_distribution(staff))
    assert got == {"B": (3, 60.0, 70.0, 80.0, 90.0, 100.0), "A": (1, 200.0, 200.0, 200.0, 200.0, 200.0)}
    got = by_key(workforce.salary_vs_tenure(staff, MAR), 2)
    assert got == {("B", 4): (1, 100.0), ("B", 2): (2, 70.0), ("A", 4): (1, 200.0), ("B", 0): (1, None)}
    assert rows(workforce.top_paid_roles(staff, 2)) == [(1, "Lead", 200.0, 1), (2, "Dev", 90.0, 2)]


def test_quartiles_count_repeated_salaries(spark):
    salaries = spark.createDataFrame([("C", s) for s in (10.0, 10.0, 10.0, 20.0, 40.0, 40.0)], "grade_band string, salary double")
    assert rows(workforce.salary_distribution(salaries)) == [("C", 6, 10.0, 10.0, 15.0, 35.0, 40.0)]


def test_representation(staff):
    got = by_key(workforce.representation_by_department(staff), 2)
    assert got == {("DEPARTMENT", "IT"): (4, 0.25, 0.25, 2, 0.5), ("DEPARTMENT", "HR"): (1, 1.0, 0.0, 0, 0.0), ("ALL", None): (5, 0.4, 0.2, 2, 0.5)}
    assert rows(workforce.diversity_trend(staff, JAN, APR)) == [(MAR, 5, 0.4, 0.2, 0.5)]
    assert rows(workforce.diversity_trend(staff, JAN, FEB)) == []
    got = by_key(workforce.demographic_breakdown(staff), 3)
    assert got[("gender", "IT", "Male")] == (2, 0.5) and got[("gender", "IT", None)] == (1, 0.25)
    assert got[("ethnicity", None, "X")] == (3, 0.6) and len(got) == 7


def test_payroll_over_revenue(spark, staff):
    invoices = spark.createDataFrame([(JAN, Decimal(800)), (MAR, Decimal(80)), (APR, Decimal(5))], "invoice_date date, invoice_amount decimal(12,2)")
    assert rows(workforce.salary_to_revenue(staff, invoices, JAN, MAR)) == [(Decimal(440), Decimal(880), 0.5)]
    assert rows(workforce.salary_to_revenue(staff, invoices.limit(0), JAN, MAR)) == [(Decimal(440), Decimal(0), None)]
