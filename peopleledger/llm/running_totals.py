"""Running totals over a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peopleledger.sources.storage import write_table


def with_total_before(df: DataFrame, order: Sequence[str], size_col: str, path: str) -> DataFrame:
    """Add `before`: the sum of `size_col` over all rows that come earlier in `order`, whose values must not repeat.

    Rows are dealt out by ranges of `order` and written under `path`. Each range
    is summed on its own, and starts from the total of the ranges before it.
    """
    write_table(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), path)
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = rows.groupBy("__range").agg(F.sum(size_col).alias("__size")).select("__range", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("__offset") + F.coalesce(F.sum(size_col).over(inside), F.lit(0))
    return rows.join(ranges, "__range").select(*df.columns, before.cast("bigint").alias("before"))
