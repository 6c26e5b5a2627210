"""The hash tree of a table, against one built step by step in memory."""

import random
from hashlib import sha256

import pytest

from peopleledger.llm import merkle_manifest
from peopleledger.llm.merkle_manifest import build_manifest, check_rows, proof_digest

SCHEMA = "id bigint, name string, size int, leaf string"
COLUMNS = ["id", "name", "size"]


def _hash(texts):
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])


def _tree(nodes):
    """The root over some digests, and each one's neighbours from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            proofs[i] += nodes[k ^ 1 : (k ^ 1) + 1]
        at = [k // 2 for k in at]
        nodes = [_hash(nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("rounds", [2, 10])
def test_roots_and_proofs_equal_those_built_in_memory(spark, monkeypatch, rounds):
    monkeypatch.setattr(merkle_manifest, "ROUNDS", rounds)
    pick = random.Random(8)
    ids = pick.sample(range(-200_000, 200_000), 120) + list(range(1000, 1070)) + [2**62, -(2**62)]
    rows = [(i, pick.choice([None, "", "a", "é", "b"]), pick.choice([None, 3, 44]), "clash") for i in ids] + [(5_000_000, "alone", 1, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.id: r for r in check_rows(df, build_manifest(df, COLUMNS, "id", "name"), COLUMNS, "id", "name").withColumn("digest", proof_digest("proof")).collect()}

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _tree([_leaf(row) for row in groups[n]]) for n in names}
    root, upper = _tree([trees[n][0] for n in names])
    for name, above in zip(names, upper):
        for row, proof in zip(groups[name], trees[name][1]):
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root, r.folded_root, r.verified) == (_leaf(row), trees[name][0], root, root, True)
            assert r.digest == _hash(proof + above)


def test_changed_repeated_and_unknown_rows(spark):
    rows = [(1, "a", 1, None), (2, "a", 2, None), (2, "a", 2, None), (None, "a", 3, None), (4, None, 4, None), (5, "b", 5, None), (5, "b", 6, None)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, "id", "name")
    now = spark.createDataFrame([(1, "a", 9, None), *rows[1:], (7, "a", 7, None)], SCHEMA)
    found = sorted((str(r.id), r.verified) for r in check_rows(now, manifest, COLUMNS, "id", "name").collect())
    assert found == [("1", False), ("2", True), ("2", True), ("4", True), ("5", False), ("5", True), ("7", False), ("None", False)]


def test_an_empty_table_has_an_empty_manifest(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA), COLUMNS, "id", "name").count() == 0
