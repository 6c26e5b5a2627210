"""Batch texts of like length, so that padding them to one length wastes least.

Dynamic programming over the histogram of all lengths finds the bucket limits
with the least padding. Within its bucket, each row gets a place in a batch of as
many rows as fit the token budget.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peopleledger.sources.storage import write_table
from peopleledger.workspace import new_run_dir

BUCKETS = 12
BATCH_TOKENS = 1 << 16
PART_ROWS = 5_000  # rows of a bucket that are numbered together


def bucket_limits(lengths: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """The limits of at most `buckets` buckets with the least total padding.

    `lengths` has the distinct lengths, ascending, and `rows` how many rows have
    each. A bucket from `start` on costs a linear function of its limit, and
    limits ascend, so the functions that can still be least form a queue: the
    time is linear in the number of lengths.
    """
    sizes, before = lengths.tolist(), [0, *np.cumsum(rows).tolist()]
    cost = [0, *(size * n for size, n in zip(sizes, before[1:]))]  # tokens with padding, of the first lengths
    cuts = [[0] * len(cost)]
    for _ in range(1, min(buckets, len(sizes))):
        queue, best, starts = deque(), [0], [0]
        for start, size in enumerate(sizes):
            while len(queue) > 1 and _never_least(queue[-2], queue[-1], (before[start], cost[start])):
                queue.pop()
            queue.append((before[start], cost[start], start))
            while len(queue) > 1 and queue[0][1] - queue[0][0] * size > queue[1][1] - queue[1][0] * size:
                queue.popleft()
            best.append(queue[0][1] + size * (before[start + 1] - queue[0][0]))
            starts.append(queue[0][2])
        cost = best
        cuts.append(starts)
    limits, end = [], len(sizes)
    for starts in reversed(cuts):
        if end:
            limits.append(sizes[end - 1])
            end = starts[end]
    return limits[::-1]


def _never_least(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether the line b is nowhere below both a and c; lines have a fall, ascending from a to c, and a height."""
    return (b[1] - a[1]) * (c[0] - a[0]) >= (c[1] - a[1]) * (b[0] - a[0])


def pack_batches(df: DataFrame, length_col: str, id_col: str = "doc_id", buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Place every row in a batch of its length bucket.

    Adds `bucket`, `padded_length` (the bucket's limit), `batch` (from 0 in each
    bucket) and `place` (from 0 in each batch); columns with these names are
    replaced. A batch holds as many rows as fit `batch_tokens` when padded, and
    a longer row is a batch by itself. A null length counts as 0.
    """
    path = new_run_dir(df.sparkSession, "length_buckets")
    rows = df.drop("bucket", "padded_length", "batch", "place").withColumn(length_col, F.coalesce(F.col(length_col).cast("bigint"), F.lit(0)))
    write_table(rows, path)
    rows = df.sparkSession.read.parquet(path)

    # Few rows for the driver: n distinct lengths take a corpus of n * n / 2 tokens at least.
    counts = rows.groupBy(F.col(length_col).alias("length")).agg(F.count("*").alias("rows")).orderBy("length").toArrow()
    limits = bucket_limits(counts["length"].to_numpy(), counts["rows"].to_numpy(), buckets) or [0]

    table = F.array(*map(F.lit, limits))
    parts = max(1, -(-int(sum(counts["rows"].to_pylist())) // PART_ROWS))
    rows = rows.withColumn("bucket", F.size(F.filter(table, lambda limit: limit < F.col(length_col))))
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
    sizes = rows.groupBy("bucket", "__part").agg(F.count("*").alias("__rows"))
    earlier = Window.partitionBy("bucket").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("bucket", "__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))

    number = F.row_number().over(Window.partitionBy("bucket", "__part").orderBy(length_col, id_col)) - 1
    placed = rows.withColumn("__number", number).join(sizes, ["bucket", "__part"]).withColumn("__number", F.col("__number") + F.col("__before"))
    padded = F.get(table, F.col("bucket")).cast("bigint")
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(padded, F.lit(1))))
    return placed.select(
        *(c for c in df.columns if c not in ("bucket", "padded_length", "batch", "place")), "bucket", padded.alias("padded_length"),
        F.floor(F.col("__number") / fit).alias("batch"), F.pmod(F.col("__number"), fit).alias("place"),
    )
