"""Join helpers that keep broadcast sizes proven and hot keys split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# The same for dimensions of which there may be several in one plan.
LOOKUP_ROW_LIMIT = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; the count runs once and stops beyond them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    The count runs once; beyond the limit the plain DataFrame is returned and
    the join falls back to a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys holding at least ``min_rows`` rows.

    The count is a partial aggregate, so only one row per key and map task
    crosses the shuffle. The result has at most rows / ``min_rows`` keys.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= min_rows).select(key)


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    hot_share: float = 0.02,
    min_hot_rows: int = 100_000,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``fact`` to ``dim`` (unique on ``key``) with hot keys split off.

    Keys holding more than ``hot_share`` of the fact rows (and at least
    ``min_hot_rows``) are joined against a broadcast of just their dimension
    rows; there are at most 1 / ``hot_share`` such keys, so that broadcast is
    bounded. All other keys take an ordinary shuffle join, so no task gets a
    hot key's rows. ``hot`` may be given when the caller found the hot keys
    more cheaply (for instance from a narrow scan of the source table).
    """
    if hot is None:
        total = fact.count()
        hot = hot_keys(fact, key, max(int(total * hot_share), min_hot_rows))
    hot_list = hot
    hot_b = F.broadcast(hot_list)
    fact_hot = fact.join(hot_b, key, "left_semi")
    fact_cold = fact.join(hot_b, key, "left_anti")
    dim_hot = F.broadcast(dim.join(hot_b, key, "left_semi"))
    return fact_hot.join(dim_hot, key, how).unionByName(fact_cold.join(dim, key, how))
