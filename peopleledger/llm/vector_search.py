"""Exact top-k search by inner product, in tiles of queries and candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE, SHARD_ROWS = 4096, 1 << 14  # rows of a tile's two sides
_SCORES_AT_ONCE = 1 << 22
_MERGED_AT_ONCE = 16  # top lists of a query that one merge step joins


def scaled_integers(df: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Ids with floor(scale * x) of every component; vectors that are null or hold nulls or non-finite values go.

    Of rows with the same id the greatest vector stays, so repeated rows count once.
    """
    sound = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return df.where(sound & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(whole).alias("vector"))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def _tile_top(k: int):
    def top(key, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [[], [], []]
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("id")
            left, right = _matrix(queries), _matrix(candidates)
            # Floating point products are exact as long as no sum can pass the mantissa.
            bound = max(1, left.shape[1]) * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
            kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
            left, right = left.astype(kind), right.astype(kind).T
            ids, query_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
            own = np.searchsorted(ids, query_ids)
            own_there = ids[np.minimum(own, len(ids) - 1)] == query_ids
            step = max(1, _SCORES_AT_ONCE // len(ids))
            for at in range(0, len(left), step):
                scores = left[at : at + step] @ right
                for row, query, mine, there in zip(scores, query_ids[at:], own[at:], own_there[at:]):
                    others = np.delete(np.arange(len(ids)), mine) if there and len(ids) <= k else None
                    if others is None:
                        if there:
                            row[mine] = row.min() - 1 if kind is np.int64 else -np.inf
                        least = np.partition(row, -k)[-k] if len(row) > k else row.min()
                        above = np.flatnonzero(row > least)
                        others = np.concatenate((above, np.flatnonzero(row == least)[: k - len(above)]))
                    found[0].append(np.full(len(others), query))
                    found[1].append(ids[others])
                    found[2].append(row[others].astype(np.int64))
        arrays = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in found]
        shard = np.full(len(arrays[0]), key[0].as_py(), np.int64)
        return pa.table([arrays[0], shard, arrays[1], arrays[2]], names=["query_id", "part", "id", "score"])

    return top


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both inputs have `id` (bigint, once each) and `vector` (integers). A
    query's own id is no match for it, vectors of other lengths neither, and
    ties go to the smaller id. Returns `query_id`, `rank` from 1, `id` and
    `score`; an empty side gives no rows.
    """
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_TILE))
    tile = ["shard", "block", "size"]

    def tiles(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.select(
            F.col("id").alias("id"), F.col("vector").alias("vector"), F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_count - 1).cast("bigint"))).alias(other),
        ).groupBy(tile)

    found = tiles(queries, "block", blocks, "shard", shards).cogroup(tiles(candidates, "shard", shards, "block", blocks))
    best = found.applyInArrow(_tile_top(k), "query_id bigint, part bigint, id bigint, score bigint")
    while True:
        shards = -(-shards // _MERGED_AT_ONCE)
        best = best.withColumn("part", F.floor(F.col("part") / _MERGED_AT_ONCE))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", "id", "score")
