"""Reporting lines and measures by slicer, against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from peopleledger.operators.hierarchy import rollup_hierarchy
from peopleledger.operators.slicers import measures_by_slicer
from peopleledger.models.dimensions import dim_date
from peopleledger.plans import recruitment, workforce
from peopleledger.workspace import new_run_dir


def _below(above):
    """Everyone below each member, by walking up from each one; and levels."""
    below, level = defaultdict(set), {}
    for member in above:
        seen, at = set(), member
        while above[at] is not None and above[at] not in seen:
            at = above[at]
            seen.add(at)
        for leader in seen - {member}:
            below[leader].add(member)
        level[member] = len(seen) + 1 if above[at] is None else None
    return below, level


def test_hierarchy_with_circles_and_a_long_line(spark):
    pick = random.Random(4)
    above = {i: None if i == 0 else i - 1 for i in range(40)}  # one long line
    above |= {i: pick.choice([None, *range(40, i)]) for i in range(40, 150)}
    above |= {200: 201, 201: 202, 202: 200, 203: 201, 204: 203, 210: 210, 211: 210, 220: 221, 221: 220}
    pay = {i: pick.choice([None, Decimal(i)]) for i in above}
    rows = spark.createDataFrame([(i, a, 1, pay[i]) for i, a in above.items()], "id int, above int, people int, pay decimal(12,2)")
    below, level = _below(above)
    found = {r.id: r for r in rollup_hierarchy(rows, ["people", "pay"], new_run_dir(spark, "lines")).collect()}
    assert len(found) == len(above)
    for i in above:
        assert (found[i].level, found[i].below_people, found[i].below_pay) == (level[i], len(below[i]), sum(pay[b] or 0 for b in below[i])), i
    assert rollup_hierarchy(rows.where("false"), ["people"], new_run_dir(spark, "lines")).count() == 0


def test_org_chart_of_staff(spark, odd_root):
    rows = workforce.org_chart_rollup(spark, odd_root).collect()
    below, level = _below({r.employee_id: r.manager_id for r in rows})
    assert all((r.level, r.total_reports) == (level[r.employee_id], len(below[r.employee_id])) for r in rows)
    assert len({r.employee_id for r in rows}) == len(rows) > 100


def test_slicers_tell_null_from_all(spark):
    rows = spark.createDataFrame([(1, "a", None, 5), (1, "a", "x", 7), (1, None, "x", 1), (2, None, None, 2)], "day int, s string, t string, n int")
    found = {tuple(r) for r in measures_by_slicer(rows, "day", ["s", "t"], [F.sum("n").alias("n")]).collect()}
    assert found == {
        (1, "all", None, None, 13), (2, "all", None, None, 2), (1, "s", "a", None, 12), (1, "s", None, None, 1), (2, "s", None, None, 2),
        (1, "t", None, None, 5), (1, "t", None, "x", 8), (2, "t", None, None, 2),
        (1, "s+t", "a", None, 5), (1, "s+t", "a", "x", 7), (1, "s+t", None, "x", 1), (2, "s+t", None, None, 2),
    }


def test_measures_of_each_subset_add_up(spark, odd_root):
    for df, by, counts in (
        (workforce.workforce_measures_by_slicer(spark, odd_root), "snapshot_date", ["headcount", "new_hires", "exits", "total_payroll"]),
        (recruitment.recruitment_measures_by_slicer(spark, odd_root), "month", ["applications", "interviews", "offers", "hires", "diverse_hires"]),
    ):
        totals = defaultdict(dict)
        for r in df.groupBy(by, "slicers").agg(*(F.sum(c).alias(c) for c in counts)).collect():
            totals[r[by]][r.slicers] = tuple(r[c] for c in counts)
        assert totals and all(len(t) == 8 and len(set(t.values())) == 1 for t in totals.values())


def test_calendar_covers_whole_years(spark):
    dates = spark.createDataFrame([(dt.date(2024, 12, 30),), (None,), (dt.date(2026, 1, 2),)], "d date")
    found = {r.date: r for r in dim_date(dates).collect()}
    assert len(found) == 366 + 365 + 365 and min(found) == dt.date(2024, 1, 1) and max(found) == dt.date(2026, 12, 31)
    assert all(r.week_of_year == day.isocalendar().week and r.date_key == int(f"{day:%Y%m%d}") and r.month_name == f"{day:%B}" for day, r in found.items())
    assert dim_date(dates.where("false")).count() == 0
