"""Give each row columns of the row that follows it in the order of an integer id."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1000
MOST_RANGES = 10_000


def even_ranges(df: DataFrame, id_col: str, rows: int) -> Column:
    """The number of each id's range, ascending with the ids; ranges hold about `BUCKET_ROWS` of the `rows` rows, however ids are spread."""
    ranges = min(MOST_RANGES, rows // BUCKET_ROWS + 1)
    shares = [i / ranges for i in range(1, ranges)]
    limits = sorted(set(df.agg(F.percentile_approx(id_col, shares, 4 * ranges)).first()[0] or [])) if shares else []
    # An id is looked up among the first limits of blocks, and then in its block.
    size = isqrt(len(limits)) + 1
    blocks = [limits[at : at + size] for at in range(0, len(limits), size)] or [[]]

    def passed(table: Column) -> Column:
        return F.size(F.filter(table, lambda limit: limit <= F.col(id_col)))

    block = passed(F.from_json(F.lit(json.dumps([b[0] for b in blocks if b])), "array<bigint>"))
    inside = passed(F.get(F.from_json(F.lit(json.dumps(blocks)), "array<array<bigint>>"), F.greatest(block - 1, F.lit(0))))
    return F.when(F.col(id_col).isNotNull(), F.greatest(block - 1, F.lit(0)) * size + inside)


def with_next(df: DataFrame, id_col: str, columns: Sequence[str], derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add `next_<column>` from the row with the next smaller id; the smallest id is followed by the greatest.

    `derive` adds costly columns to rows, and `columns` may name them. Rows are
    ordered inside ranges of ids; only the last row of a range looks beyond it,
    through a table with one row per range. Rows with a null id have no next
    row; rows that share an id follow each other in the order of `columns`.
    """
    span = df.agg(F.max(id_col).alias("high"), F.count(id_col).alias("rows")).first()
    bucket = even_ranges(df, id_col, span["rows"])

    ranges = df.where(F.col(id_col).isNotNull()).groupBy(bucket.alias("__range")).agg(F.max(id_col).alias(id_col))
    follower = F.coalesce(F.lag(id_col).over(Window.orderBy("__range")), F.lit(span["high"]))
    firsts = derive(ranges.select("__range", follower.alias(id_col)).join(df, id_col))
    firsts = firsts.groupBy("__range").agg(F.max(F.struct(*columns)).alias("__beyond"))

    order = Window.partitionBy("__range").orderBy(F.desc(id_col), *(F.desc(c) for c in columns))
    rows = derive(df).withColumn("__range", bucket)
    names = rows.columns[:-1]
    rows = rows.select("*", F.lead(id_col).over(order).isNull().alias("__last"), *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    rows = rows.join(firsts, "__range", "left")
    return rows.select(*names, *(F.when(F.col("__last"), F.col("__beyond")[c]).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in columns))
