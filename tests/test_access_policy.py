"""Row access and masks of the governed extract against plain rules, row by row."""

from decimal import ROUND_HALF_UP, Decimal

from peopleledger.operators.access_policy import WORKFORCE_POLICY, apply_policy
from peopleledger.plans.governance import governed_snapshot_extract

# People, numbers and addresses are made up for the test.
STAFF = [
    ("E1", "D1", Decimal("1500.00"), "111-22-3333", "ada@example.org"),
    ("E2", "D2", Decimal("2499.99"), None, "b@example.org"),
    ("E3", None, None, "12", None),
]
ACCESS = [
    ("ann", "HR_ROLE", "D1", "READ"), ("ann", "HR_ROLE", "D1", "READ"), ("ann", "TA_ROLE", "D2", "NONE"),
    ("bob", "DBA_ROLE", "D9", None), ("cy", "NEW_ROLE", "D2", "FULL"), ("di", "HR_ROLE", "D1", None), (None, "HR_ROLE", "D2", "READ"),
]


def expected_rows(staff, access):
    out = []
    for user, role in {(a[0], a[1]) for a in access}:
        granted = {a[2] for a in access if a[0] == user and a[3] not in (None, "NONE")}
        for employee, department, salary, ssn, email in staff:
            if role not in ("DBA_ROLE", "DATA_ENGINEER_ROLE", "EXECUTIVE_ROLE") and (department is None or department not in granted):
                continue
            if role == "HR_ROLE" and salary is not None:
                salary = (salary / 1000).quantize(Decimal(1), ROUND_HALF_UP) * 1000
            elif role != "DBA_ROLE":
                salary = None
            if role not in ("DBA_ROLE", "HR_ROLE") and ssn is not None:
                ssn = "XXX-XX-" + ssn[-4:]
            if role not in ("DBA_ROLE", "HR_ROLE", "TA_ROLE") and email is not None:
                email = email[:2] + "***@***.com"
            out.append((user, role, employee, department, salary, ssn, email))
    return sorted(out, key=repr)


def found_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def as_numbers(rows):
    return sorted(((*r[:4], None if r[4] is None else float(r[4]), *r[5:]) for r in rows), key=repr)


def test_policy_on_built_rows(spark):
    staff = spark.createDataFrame(STAFF, "employee_id string, department_id string, base_salary decimal(12,2), ssn string, personal_email string")
    access = spark.createDataFrame(ACCESS, "user_name string, role_name string, department_id string, access_level string")
    got = apply_policy(staff, access, WORKFORCE_POLICY)
    assert got.schema["base_salary"].dataType.simpleString() == "decimal(12,2)"
    assert as_numbers(found_rows(got)) == as_numbers(expected_rows(STAFF, ACCESS))
    assert apply_policy(staff.limit(0), access, WORKFORCE_POLICY).count() == 0
    assert apply_policy(staff, access.limit(0), WORKFORCE_POLICY).count() == 0


def test_extract_equals_the_rules_on_odd_tables(spark, odd_root):
    from peopleledger.models.warehouse import Warehouse
    from peopleledger.plans.governance import SNAPSHOT_DATE, _workforce_rows

    w = Warehouse(spark, odd_root)
    private = {r[0]: (r[1], r[2]) for r in w.latest_employee_rows.select("employee_id", "ssn", "personal_email").collect()}
    staff = [(r.employee_id, r.department_id, r.salary, *private[r.employee_id]) for r in _workforce_rows(w, SNAPSHOT_DATE).collect()]
    access = [tuple(r) for r in w.raw("dept_access").select("user_name", "role_name", "department_id", "access_level").collect()]
    got = found_rows(governed_snapshot_extract(spark, odd_root))
    assert got and as_numbers(got) == as_numbers(expected_rows(staff, access))
