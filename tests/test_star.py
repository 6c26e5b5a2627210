"""The written star schema: every fact row is kept, points to the right member, and keys last."""

import pytest
from pyspark.sql import functions as F
from peopleledger.operators.star import Validity, link, with_stable_keys
from peopleledger.plans.tables import timesheet_employee_version


def test_new_members_and_odd_rows(spark):
    old = with_stable_keys(spark.createDataFrame([("b",), ("c",), (None,)], "id string"), ["id"], "k")
    new = {r.id: r.k for r in with_stable_keys(spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "id string"), ["id"], "k", old).collect()}
    assert {r.id: r.k for r in old.collect()} == {i: new[i] for i in ("b", "c", None)}
    assert new["a"] > max(new["b"], new["c"]) and new[None] is None
    versions = spark.createDataFrame([("b", 1, 0, 5), ("b", 2, 5, 9)], "id string, v bigint, f int, t int")
    facts = spark.createDataFrame([("b", 4), ("b", 5), ("b", 9), ("x", 1), (None, 1), ("b", None)], "id string, day int")
    found = link(facts, versions, "v", "id", F.col("id"), Validity("f", "t", "day")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("b", 4, 1), ("b", 5, 2), ("b", 9, None), ("x", 1, None), (None, 1, None), ("b", None, None)], key=str)


def test_facts_are_not_sorted_to_find_members(spark, monkeypatch):
    members = spark.createDataFrame([("a", 1), ("b", 2)], "id string, k bigint")
    facts = spark.createDataFrame([("a",), ("x",), (None,), ("b",)], "id string")
    monkeypatch.setattr("peopleledger.operators.star.fits_broadcast", lambda rows: False)
    linked = link(facts, members, "k", "id", F.col("id"))
    assert sorted(map(tuple, linked.collect()), key=str) == sorted([("a", 1), ("x", None), (None, None), ("b", 2)], key=str)
    assert "Sort" not in linked._jdf.queryExecution().executedPlan().toString()
