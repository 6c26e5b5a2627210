"""Stable integer surrogate keys without a single-partition row_number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 256


def assign_keys(df: DataFrame, natural_key: Sequence[str], key_col: str, start_after=None, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Number the distinct ``natural_key`` values of ``df`` as start_after+1, +2, ...

    Rows are hashed into ``buckets``; each bucket numbers its keys in key
    order, and bucket offsets (a ``buckets``-row table, broadcast) make the
    numbers dense and unique. The result depends only on the set of keys, so a
    rerun gives the same numbers. ``start_after`` is the previous maximum key.
    """
    keys = df.select(*natural_key).distinct()
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets))
    keyed = keys.withColumn("_bucket", bucket).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    )
    sizes = keyed.groupBy("_bucket").agg(F.max("_rn").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_offset")
    base = F.lit(int(start_after or 0)).cast("bigint")
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_col, (base + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def extend_key_map(existing: DataFrame | None, df: DataFrame, natural_key: Sequence[str], key_col: str) -> DataFrame:
    """Key map after a load: existing keys kept, new keys numbered above them all."""
    if existing is None:
        return assign_keys(df, natural_key, key_col)
    new = df.select(*natural_key).distinct().join(existing.select(*natural_key), list(natural_key), "left_anti")
    prev_max = existing.agg(F.max(key_col)).first()[0] or 0
    numbered = assign_keys(new, natural_key, key_col, start_after=prev_max)
    return existing.select(*natural_key, key_col).unionByName(numbered)
