"""Repeating stretches of words, against a search of all stretches and periods."""

import random
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from peopleledger.llm.word_runs import collapse_runs, find_runs


def _all_runs(words):
    """Every stretch with a least period that cannot be made longer, found by trying all lags at all places."""
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                runs.add((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9)), max_size=8))
def test_runs_equal_those_of_all_lags(parts):
    words = [word for part, times in parts for word in part * times]
    assert sorted(map(tuple, find_runs(np.array(words, np.int64), np.arange(len(words))).tolist()), key=lambda r: (r[0], r[2])) == _all_runs(words)


def test_texts_keep_one_period_of_each_run(spark):
    pick = random.Random(2)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a\ta A a a a a a", "x é y é y é y é y é y é y é y z"]
    texts += [" ".join(pick.choice(["on", "off", "up"]) for _ in range(pick.randrange(60))) for _ in range(40)]
    texts += [" ".join([*"abcdefg"] * 5 + ["end"]), "b b b b b b", "b b b b b b"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string").coalesce(1)
    found = {r.doc_id: r for r in collapse_runs(rows).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _all_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
    assert collapse_runs(rows.where("false")).count() == 0


def test_long_texts_of_few_words_take_seconds():
    pick = np.random.default_rng(4)
    words = np.concatenate((pick.integers(0, 9, 200_000), np.tile(pick.integers(0, 9, 30_000), 5), np.zeros(100_000, np.int64)))
    begun = time.monotonic()
    found = find_runs(words, np.arange(len(words)))
    assert time.monotonic() - begun < 20
    assert {30_000, 1} <= set(found[:, 2].tolist())
