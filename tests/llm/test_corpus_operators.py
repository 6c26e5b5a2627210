"""Operators that compare or arrange the rows of a corpus, against brute force."""

import itertools
import os
import random
from collections import Counter
from math import comb

import numpy as np
import pytest
from tokenizers import Tokenizer

from peopleledger.llm import length_buckets, near_duplicates, queries, repeated_passages, vector_search
from peopleledger.operators.components import connected_components


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies():
    """Texts, exact copies, copies with a few changed words, and odd ones; all made up."""
    pick = random.Random(5)
    texts = [None, "", " \t", "One", "one", "a b c d", "a b  c D"]
    for _ in range(12):
        words = [f"w{pick.randrange(500)}" for _ in range(pick.randrange(20, 150))]
        texts.append(" ".join(words))
        for _ in range(6):
            changed = [w if pick.random() > 0.02 else "new" for w in words]
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("block_rows", [near_duplicates.BLOCK_ROWS, 3])
def test_groups_equal_those_of_all_pairs(spark, copies, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    sets = [_shingles(t) for t in copies]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(copies)], "doc_id bigint, text string, kept boolean")
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(rows).collect()}
    assert [found[i].component_id for i in range(len(sets))] == group
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicates.group_near_duplicates(rows.where("false")).count() == 0


def test_texts_without_partners_are_dropped_before_the_shuffle(spark, copies, monkeypatch):
    plans, full_sets = [], near_duplicates._full_sets

    def watched(*args):
        sets = full_sets(*args)
        plans.append(sets._jdf.queryExecution().executedPlan().toString())
        return sets

    monkeypatch.setattr(near_duplicates, "_full_sets", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were too many for Spark's own guess
    try:
        near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(copies)), "doc_id bigint, text string"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_pairs_below_the_limit_are_not_verified_again_at_the_end(spark, monkeypatch):
    rows, linked = [], near_duplicates._linked_in_blocks
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(words[:300]), " ".join(words[:254] + words[400:446])]  # made up; 73 % of their shingles are shared

    def watched(partners, sets):
        rows.append(partners.count())
        return linked(partners, sets)

    monkeypatch.setattr(near_duplicates, "_linked_in_blocks", watched)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.component_id for r in found.collect()} == {0, 1}
    assert rows[0] and rows[1] and not rows[2]


def test_groups_do_not_depend_on_how_many_partners_come_first(spark, copies, monkeypatch):
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id bigint, text string")
    expected = sorted(near_duplicates.group_near_duplicates(rows).collect())
    monkeypatch.setattr(near_duplicates, "PARTNERS", 1)
    assert sorted(near_duplicates.group_near_duplicates(rows).collect()) == expected


def test_full_sets_are_shuffled_by_block_only(spark):
    partners = spark.createDataFrame([(1, 5, 5, [6]), (1, 6, 6, [])], "block bigint, id bigint, root bigint, partners array<bigint>")
    sets = spark.createDataFrame([(5, [1, 2, 3, 4]), (6, [1, 2, 3, 4]), (7, [1])], "id bigint, shingles array<bigint>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the members were too many for Spark's own guess
    try:
        links = near_duplicates._linked_in_blocks(partners, sets)
        assert "SortMergeJoin" not in links._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in links.collect()] == [(5, 6)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pairs_at_the_limit_are_hardly_ever_dropped():
    chances, dropped = np.ones(1), 0.0  # of each number of equal hashes, with independent ones
    batch = [comb(near_duplicates.BATCH, k) * 0.75**k * 0.25 ** (near_duplicates.BATCH - k) for k in range(near_duplicates.BATCH + 1)]
    for needed in near_duplicates._NEEDED:
        chances = np.convolve(chances, batch)
        dropped += chances[:needed].sum()
        chances[:needed] = 0
    assert dropped < 1e-5


def test_components_of_chains_and_loops(spark, tmp_path):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), f"file://{tmp_path}")
    assert dict(found.collect()) == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


def test_repeated_passages_equal_brute_force(spark):
    pick = random.Random(3)
    base = "".join(pick.choice("abcdé ") for _ in range(2000))
    texts = [None, "", "x" * 199, "x" * 200, "x" * 900, "ab" * 400, base, base[100:299], base[100:301], f"Q{base[500:1200]}Z{base[500:900]}"]
    texts += [base[i : i + pick.randrange(150, 420)] for i in pick.sample(range(1500), 20)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(rows).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - 199):
            if seen[d[at : at + 200]] > 1:
                gone[at : at + 200] = True
        assert bytes(found[i].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert (found[i].n_removed, found[i].n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_top_matches_with_ties_and_unsound_vectors(spark):
    pick = random.Random(7)
    vectors = {i: [pick.uniform(-1, 1) for _ in range(4)] for i in range(80)}
    vectors |= {i: [0.5, 0.5, 0.5, 0.5] for i in range(80, 120)}
    rows = [*vectors.items(), (200, None), (201, [1.0, None, 1.0, 1.0]), (202, [float("nan")] * 4), (203, [float("inf")] * 4), (5, vectors[5])]
    table = vector_search.scaled_integers(spark.createDataFrame(rows, "id bigint, v array<double>"), "id", "v", 64)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 120, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.top_matches(table.where("id % 20 = 0"), table, 5).collect())) == expected
    assert vector_search.top_matches(table.where("false"), table, 5).count() == 0


def test_bucket_limits_waste_least():
    longest, rows = np.array([1, 2, 3, 7, 8, 20, 21, 50]), np.array([5, 1, 4, 4, 1, 2, 2, 1])
    padded = lambda limits: sum(n * min(x for x in limits if x >= size) for size, n in zip(longest, rows))
    assert padded(length_buckets.bucket_limits(longest, rows, 3)) == min(padded((*c, 50)) for c in itertools.combinations(longest[:-1], 2))


def test_lengths_that_differ_little_get_their_own_buckets(spark):
    rows = spark.createDataFrame([(i, 1000 + 7 * (i % 2)) for i in range(20)], "doc_id int, n int")
    assert {(r.n, r.padded_length) for r in length_buckets.pack_batches(rows, "n", buckets=2).collect()} == {(1000, 1000), (1007, 1007)}


def test_batches_follow_token_counts(spark, tmp_path):
    texts = [None, "", "One word", "unbelievably long words, " * 9]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"file://{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r.n_tokens for r in queries.padded_batches(spark, f"file://{tmp_path}").collect()}
    assert found == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_every_row_has_a_place_in_a_batch(spark):
    sizes = [None, 0, 1, 1, 5, 900, 7_000, *range(10, 300, 3)]
    rows = spark.createDataFrame([(i, n, 0) for i, n in enumerate(sizes)], "doc_id int, n int, batch int")
    found = length_buckets.pack_batches(rows, "n", batch_tokens=1000).collect()
    assert len({(r.bucket, r.batch, r.place) for r in found}) == len(sizes)
    filled = Counter((r.bucket, r.padded_length, r.batch) for r in found)
    assert all(n == 1 or n * padded <= 1000 for (_, padded, _), n in filled.items())
    assert length_buckets.pack_batches(rows.where("false"), "n").count() == 0
