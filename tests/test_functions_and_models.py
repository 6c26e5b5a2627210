"""Edge cases of the column functions and models, on small rows built here."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from peopleledger.functions.text import title_case
from peopleledger.functions.dates import iso_date_or_null
from peopleledger.models import facts, staging
from peopleledger.models.dimensions import HIRING_STAGES


def test_title_case_capitalizes_every_letter_run(spark):
    df = spark.createDataFrame([("full-time",), ("o'NEIL",), ("on leave",), ("VP",), (None,), ("\tactive",)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Full-Time", "O'Neil", "On Leave", "Vp", None, "\tActive"]


def test_iso_date_rejects_impossible_and_other_formats(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("03/15/2024",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(iso_date_or_null(F.col("s"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None]


def _raw_invoice(**kw):
    base = dict(invoice_id="I1", client_id="C1", project_id="P1", consultant_id="E1", invoice_number=" n1 ",
                invoice_date=dt.date(2026, 1, 1), due_date=dt.date(2026, 1, 31), invoice_status=" paid ",
                invoice_amount=D("100.00"), paid_amount=D("100.00"), payment_date=dt.date(2026, 1, 20),
                payment_method="ach", payment_reference=" r ", created_at=dt.datetime(2026, 1, 1),
                updated_at=dt.datetime(2026, 1, 2), _loaded_at=dt.datetime(2026, 1, 3))
    base.update(kw)
    return base


INVOICE_SCHEMA = ("invoice_id string, client_id string, project_id string, consultant_id string, invoice_number string, "
                  "invoice_date date, due_date date, invoice_status string, invoice_amount decimal(14,2), "
                  "paid_amount decimal(14,2), payment_date date, payment_method string, payment_reference string, "
                  "created_at timestamp_ntz, updated_at timestamp_ntz, _loaded_at timestamp_ntz")


def _invoices(spark, rows):
    cols = [f.split()[0] for f in INVOICE_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], INVOICE_SCHEMA)


def test_invoice_aging_and_status_rules(spark):
    rows = [
        _raw_invoice(invoice_id="paid"),
        # unpaid with no due date falls to the last bucket
        _raw_invoice(invoice_id="nodue", due_date=None, paid_amount=None, payment_date=None, invoice_status="PENDING"),
        # overpaid is not PAID by the due-date rule, but its balance makes it Paid
        _raw_invoice(invoice_id="over", paid_amount=D("120.00"), invoice_status="PAID"),
        _raw_invoice(invoice_id="partial", paid_amount=D("40.00"), due_date=dt.date(2026, 8, 1), invoice_status="PENDING"),
        _raw_invoice(invoice_id="cancel", invoice_status="cancelled", paid_amount=D("0.00")),
        # an older version loaded later loses to the newer update
        _raw_invoice(invoice_id="partial", paid_amount=D("0.00"), updated_at=dt.datetime(2025, 12, 1), _loaded_at=dt.datetime(2026, 6, 1)),
    ]
    stg = staging.stg_invoices(_invoices(spark, rows), "2026-07-01")
    fact = {r["invoice_id"]: r for r in facts.fact_invoice_collections(stg, "2026-07-01").collect()}
    assert fact["paid"]["due_aging_bucket"] == "PAID" and fact["paid"]["invoice_status"] == "Paid"
    assert fact["nodue"]["due_aging_bucket"] == "90+ Days" and fact["nodue"]["outstanding_amount"] is None
    assert fact["nodue"]["invoice_status"] == "Open"
    assert fact["over"]["due_aging_bucket"] == "90+ Days" and fact["over"]["invoice_status"] == "Paid"
    assert fact["partial"]["invoice_status"] == "Partial" and fact["partial"]["paid_amount"] == D("40.00")
    assert fact["cancel"]["invoice_status"] == "Cancelled"
    assert fact["paid"]["aging_bucket"] == "90+" and fact["paid"]["days_outstanding"] == 181


def test_week_spread_sums_to_the_week(spark):
    df = spark.createDataFrame(
        [("T1", "E1", "P1", dt.date(2026, 1, 5), D("10.03"), D("0.01")), ("T2", "E1", "P1", dt.date(2026, 1, 5), None, D("-1.01"))],
        "timesheet_id string, employee_id string, project_id string, week_start_date date, billable_hours decimal(6,2), non_billable_hours decimal(6,2)",
    )
    daily = facts.daily_hours(df).orderBy("work_date").collect()
    assert [r["work_date"] for r in daily] == [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(5)]
    assert [r["billable_hours"] for r in daily] == [D("2.00")] * 4 + [D("2.03")]
    assert sum(r["non_billable_hours"] for r in daily) == D("-1.00")


def test_sheets_that_overlap_add_up_by_day_and_are_shuffled_by_week(spark):
    starts = [dt.date(2026, 1, 1), dt.date(2026, 1, 5), dt.date(2026, 1, 7), dt.date(2026, 1, 11)]  # Thursday, Monday, Wednesday, Sunday
    sheets = spark.createDataFrame(
        [(employee, "P1", start, D("10.03"), D("-0.01")) for employee in ("E1", None) for start in starts],
        "employee_id string, project_id string, week_start_date date, billable_hours decimal(6,2), non_billable_hours decimal(6,2)",
    )
    expected = {}
    for start in starts:
        for i in range(5):
            day = start + dt.timedelta(days=i)
            bill, non = expected.get(day, (0, 0))
            expected[day] = bill + (D("2.00") if i < 4 else D("2.03")), non + (D("-0.01") if i < 4 else D("0.03"))
    daily = facts.daily_hours(sheets)
    rows = daily.collect()
    assert len(rows) == 2 * len(expected)
    for r in rows:
        assert (r.billable_hours, r.non_billable_hours) == expected[r.work_date] and r.total_hours == r.billable_hours + r.non_billable_hours
    plan = daily._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate inline") < plan.index("HashAggregate")  # days come after the sums


def test_recruitment_fact_exit_conversion_and_hire(spark):
    ev = spark.createDataFrame(
        [
            ("C1", "R1", " applied ", dt.date(2026, 1, 1), None, None, None),
            ("C1", "R1", "Screened", dt.date(2026, 1, 5), None, None, None),
            ("C1", "R1", "HIRED", dt.date(2026, 2, 1), None, None, None),
            ("C1", "R1", "Hired", dt.date(2026, 2, 3), None, None, None),
            ("C2", "R1", "Applied", dt.date(2026, 1, 2), None, None, None),
            ("C2", "R1", "Offer", dt.date(2026, 8, 1), None, None, None),
            ("C2", "R1", "Phone", dt.date(2026, 1, 3), None, None, None),
        ],
        "candidate_id string, requisition_id string, stage_name string, stage_entry_date date, offer_amount decimal(12,2), recorded_at timestamp_ntz, is_offer_accepted boolean",
    )
    req = spark.createDataFrame([("P1", "R1", dt.date(2026, 1, 1), dt.date(2026, 2, 10))],
                                "position_id string, requisition_id string, open_date date, close_date date")
    rows = {(r["candidate_id"], r["stage_name"]): r for r in facts.fact_recruitment_stages(ev, req, "2026-07-01").collect()}
    assert set(rows) == {("C1", "Applied"), ("C1", "Screened"), ("C1", "Hired"), ("C2", "Applied")}
    assert rows[("C1", "Applied")]["stage_exit_date"] == dt.date(2026, 1, 5)
    assert rows[("C1", "Hired")]["stage_entry_date"] == dt.date(2026, 2, 1)
    assert rows[("C1", "Hired")]["is_converted"] is False
    assert rows[("C1", "Screened")]["time_to_fill"] == 40 and rows[("C2", "Applied")]["time_to_fill"] is None
    assert rows[("C2", "Applied")]["days_in_stage"] == (dt.date(2026, 7, 1) - dt.date(2026, 1, 2)).days
    assert len(HIRING_STAGES) == 5


def test_employee_history_versions_and_snapshot(spark):
    cols = ["employee_id", "first_name", "last_name", "email", "phone", "department", "job_title", "location",
            "employment_type", "hire_date", "termination_date", "employment_status", "manager_id", "salary",
            "last_modified_date", "is_minority", "is_leader", "gender", "ethnicity", "grade_band", "position_id",
            "ssn", "personal_email", "source_system", "etl_load_date"]
    schema = ", ".join(f"{c} {'date' if c == 'last_modified_date' else 'boolean' if c.startswith('is_') else 'string'}" for c in cols)

    def row(eid, dept, modified, load, salary="100.00", term=None):
        vals = dict(employee_id=eid, first_name="a", last_name="b", department=dept, hire_date="2023-01-15",
                    termination_date=term, employment_status="active", salary=salary, last_modified_date=modified,
                    source_system="HR", etl_load_date=load)
        return tuple(vals.get(c) for c in cols)

    raw = spark.createDataFrame([
        row(" emp1", "sales", dt.date(2023, 1, 15), "2023-01-15T00:00:00"),
        row("EMP1", "ops", dt.date(2023, 6, 1), "2023-06-01T00:00:00"),
        row("EMP1", "finance", dt.date(2023, 6, 1), "2023-06-01T05:00:00", term="2023-08-10"),
        row("EMP1", "ops", None, "2023-09-01T00:00:00"),
    ], schema)
    from peopleledger.models.dimensions import dim_employee_history

    hist = sorted(dim_employee_history(raw).collect(), key=lambda r: r["scd_start_date"])
    assert [(r["department"], r["scd_start_date"], r["scd_end_date"], r["is_current"]) for r in hist] == [
        ("Sales", dt.date(2023, 1, 15), dt.date(2023, 6, 1), False),
        ("Finance", dt.date(2023, 6, 1), dt.date(9999, 12, 31), True),
    ]
    assert len({r["employee_key"] for r in hist}) == 2
    snap = {r["snapshot_date"]: r for r in facts.fact_employee_snapshot(dim_employee_history(raw), "2023-01-31", "2023-09-30").collect()}
    assert snap[dt.date(2023, 1, 31)]["department"] == "Sales" and snap[dt.date(2023, 1, 31)]["is_new_hire"]
    assert snap[dt.date(2023, 7, 31)]["is_active"] and not snap[dt.date(2023, 9, 30)]["is_active"]
    assert snap[dt.date(2023, 8, 31)]["is_exit"]
