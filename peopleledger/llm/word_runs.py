"""Find stretches of words that repeat themselves, such as menus or stuck generators print.

A run is a stretch in which words a period apart are equal, with at least four
periods and six words, that cannot be made longer. Every word of a run occurs
at least four times in it, so rarer words cut a text into segments. Words
become rarer inside a segment, which is therefore cut again until nothing
changes. What survives is scanned for lags at which its words repeat.

Lags are scanned by size: for lags up to m, windows of m words are compared.
Inside a run with a period from m / 2 to m, the next equal window stands
exactly one period ahead, from the run's first word on, and nowhere nearer. So
time grows little faster than a text, however many of its words are common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from peopleledger.llm.arrow_text import text_blocks

LEAST_PERIODS = 4
LEAST_WORDS = 6

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _segments(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that may lie in a run, their places, and the number of the segment of each."""
    while True:
        segment = np.cumsum(np.diff(places, prepend=places[:1]) != 1)
        _, kind, count = np.unique(segment * (words.max(initial=0) + 1) + words, return_inverse=True, return_counts=True)
        kept = (count[kind] >= LEAST_PERIODS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if kept.all():
            return words, places, segment
        words, places = words[kept], places[kept]


def find_runs(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period.

    `words` holds a number per word and `places` the ascending place of each;
    a gap between places, as between two texts, is never part of a run.
    """
    words, places, segment = _segments(words.astype(np.int64), places.astype(np.int64))
    if not len(words):
        return np.zeros((0, 3), np.int64)
    sizes = np.bincount(segment)
    end = np.cumsum(sizes)[segment]
    names = segment * (words.max() + 1) + words  # equal for equal windows of one segment
    at = np.arange(len(words))
    found, m = [], 1
    while True:
        order = np.argsort(names[at], kind="stable")
        ranked = at[order]
        same = np.diff(names[ranked], prepend=-1) == 0
        ahead = np.zeros(len(words), np.int64)
        ahead[ranked[:-1][same[1:]]] = np.diff(ranked)[same[1:]]
        names[ranked] = np.cumsum(~same)

        here = np.flatnonzero((ahead > m // 2) & (ahead <= m))
        turn = (np.diff(here, prepend=-2) != 1) | (np.diff(ahead[here], prepend=0) != 0)
        first = here[turn]
        windows = np.diff(np.append(np.flatnonzero(turn), len(here)))
        period = ahead[first]
        length = windows + period + m - 1
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack((places[first], length, period), 1)[long])

        # The next windows are twice as long, for periods above m.
        at = at[(at + 2 * m <= end[at]) & (sizes[segment[at]] >= LEAST_PERIODS * (m + 1))]
        if not len(at):
            return np.concatenate(found)
        names[at] = names[at] * (len(words) + 1) + names[at + m]
        m *= 2


def _collapse(block: pa.RecordBatch, text_col: str) -> tuple[pa.Array, pa.Array]:
    texts = [text.split() for text in block.column(text_col).cast(pa.binary()).fill_null(b"").to_pylist()]
    counts = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(counts + 1)  # a gap after each text keeps runs inside it
    begins = ends - counts - 1
    numbers = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(numbers, np.arange(len(numbers)) + np.repeat(np.arange(len(texts)), counts))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    row = np.searchsorted(ends, runs[:, 0], side="right")

    again = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    fresh = np.cumsum(again) == 0
    for i in np.unique(row).tolist():
        texts[i] = [word for word, kept in zip(texts[i], fresh[begins[i] : ends[i]].tolist()) if kept]

    values = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begins[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=_RUN.names)
    offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(map(b" ".join, texts), pa.binary()).cast(pa.string())


def collapse_runs(df: DataFrame, text_col: str = "text", runs_col: str = "runs", out_col: str = "collapsed") -> DataFrame:
    """Add the runs of every text, and the text with one period left of each.

    Words are what ASCII white space separates, numbered from 0. `runs_col`
    lists each run's `start`, `length` and `period` in words, by start and
    period. `out_col` has the words that no run repeats, joined by one space. A
    null text counts as empty: no runs and an empty text. Columns that already
    have one of these names are replaced; rows may repeat.
    """
    df = df.drop(runs_col, out_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, text_col):
                runs, collapsed = _collapse(block, text_col)
                yield block.append_column(runs_col, runs).append_column(out_col, collapsed)

    return df.mapInArrow(add, StructType([*df.schema.fields, StructField(runs_col, ArrayType(_RUN)), StructField(out_col, StringType())]))
