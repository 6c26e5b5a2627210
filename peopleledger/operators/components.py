"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import write_table


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours above it (`upward`), or else below it, to the least of node and neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = links.join(least, "a")
    if upward:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b")


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """The least node that each linked node reaches.

    `links` has columns `a` and `b` of one orderable type; direction, repeats and loops do not
    matter. Returns `node` and `root` for every node that is not its own root.
    Rounds of linking neighbours to their least member turn every component
    into a star; each round is written under `path`, which cuts its lineage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for step in range(1_000):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_least(_to_least(both, upward=True), upward=False).distinct()
        write_table(stars, f"{path}/{step}")
        links = links.sparkSession.read.parquet(f"{path}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError("links did not settle into components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
