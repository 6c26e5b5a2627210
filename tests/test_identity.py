"""Persons behind applications against a plain union-find, and their erasure."""

import re
from collections import Counter, defaultdict

import pytest

from peopleledger.operators.components import connected_components
from peopleledger.plans.identity import candidate_identity_resolution, persons_of, subject_erasure
from peopleledger.tables import read_table


def _persons(rows):
    """Join applications that share evidence, one link at a time."""
    above = {r.candidate_id: r.candidate_id for r in rows}

    def top(node):
        while above[node] != node:
            node = above[node]
        return node

    holder = {}
    for r in rows:
        email, page, first, last = ((v or "").strip(" \t").lower() for v in (r.email, r.linkedin, r.first_name, r.last_name))
        phone = re.sub("[^0-9]", "", r.phone or "")
        for value in ("email", email), ("page", page), ("phone", phone, first, last):
            if all(value):
                low, high = sorted((top(r.candidate_id), top(holder.setdefault(value, r.candidate_id))))
                above[high] = low
    return {node: top(node) for node in above}


@pytest.fixture(scope="module")
def applications(spark, odd_root):
    return read_table(spark, odd_root, "raw_candidates").collect()


def test_persons_equal_a_union_find(spark, odd_root, applications):
    expected = _persons(applications)
    sizes = Counter(expected.values())
    found = candidate_identity_resolution(spark, odd_root).collect()
    assert sorted(map(tuple, found)) == sorted((c, p, sizes[p]) for c, p in expected.items())
    assert len(sizes) < len(expected)


def test_a_phone_that_very_many_share_links_only_equal_names(spark):
    # Made-up applicants who all give the number of one agency.
    rows = [(f"C{i:05}", None, None, "+1 555 0100", "Ann" if i % 2 else " ann\t", f"Last{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "candidate_id string, email string, linkedin string, phone string, first_name string, last_name string")
    assert {r.person_id for r in persons_of(df).collect()} == {f"C{i:05}" for i in range(7)}
    assert persons_of(df.where("false")).count() == 0


def test_erased_persons_leave_no_rows(spark, odd_root, applications):
    persons = _persons(applications)
    stays = {persons[r.candidate_id] for r in applications if r.disposition != "Withdrawn"}
    events = Counter(r.candidate_id for r in read_table(spark, odd_root, "stage_events").collect())
    expected = defaultdict(lambda: [set(), 0])
    for r in applications:
        if persons[r.candidate_id] not in stays:
            expected[persons[r.candidate_id]][0].add(r.candidate_id)
            expected[persons[r.candidate_id]][1] += 1
    rows = [(person, len(ids), n, sum(events[i] for i in ids)) for person, (ids, n) in expected.items()]
    assert rows and sorted(map(tuple, subject_erasure(spark, odd_root).collect())) == sorted(rows)


def test_components_of_text_nodes(spark, tmp_path):
    links = spark.createDataFrame([("c", "b"), ("b", "a"), ("y", "x"), ("z", "z")], "a string, b string")
    assert dict(connected_components(links, f"file://{tmp_path}").collect()) == {"b": "a", "c": "a", "y": "x"}
