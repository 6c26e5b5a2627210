"""Latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_last(name: str) -> Column:
    """Descending with NULLs after every value."""
    return F.col(name).desc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by``.

    ``order_by`` should end in enough columns to make the choice
    deterministic. The plan is a shuffle by ``keys`` and a sort within each
    key; Spark inserts a partial group limit before the shuffle, so each map
    task forwards at most one row per key it saw.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_by_columns(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """``latest_per_key`` with every order column descending, NULLs last."""
    return latest_per_key(df, keys, [desc_last(c) for c in order_cols])
