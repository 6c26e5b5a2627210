"""Measures under every combination of a dashboard's slicers, from one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measures_by_slicer(rows: DataFrame, by: str, slicers: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Aggregate ``measures`` per ``by`` for each subset of ``slicers``.

    ``slicers`` of the result names the subset, joined by '+', or 'all' for the
    empty one, which tells a NULL value from a slicer that is not applied.
    """
    subsets = [[by, *some] for n in range(len(slicers) + 1) for some in combinations(slicers, n)]
    applied = F.concat_ws("+", *(F.when(F.grouping(s) == 0, s) for s in slicers))
    name = F.when(F.grouping_id() == 2 ** len(slicers) - 1, "all").otherwise(applied)
    grouped = rows.groupingSets([[F.col(c) for c in subset] for subset in subsets], by, *slicers)
    found = grouped.agg(name.alias("slicers"), *measures)
    return found.select(by, "slicers", *slicers, *found.columns[len(slicers) + 2 :])
