"""Sums over everyone below each member of a hierarchy that may hold circles.

Lines are followed by doubling: from each member's leader to the leader's
leader, then four steps up, and so on. A line of n steps takes log2(n) passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import read_back, write_table
from .components import connected_components


def circle_members(lines: DataFrame, path: str) -> DataFrame:
    """Members (``id``) whose line leads back to them; ``lines`` has ``id`` and ``above``, unique by id."""
    spark, members = lines.sparkSession, lines.count()
    live, steps = lines.where("above is not null").select("id", "above"), 1
    while True:
        # Lines that end within the steps taken drop out of the join.
        further = live.join(live.select(F.col("id").alias("above"), F.col("above").alias("_next")), "above").select("id", F.col("_next").alias("above"))
        left = write_table(further, f"{path}/{steps}")
        live, steps = read_back(spark, f"{path}/{steps}"), 2 * steps
        if not left or steps > members:
            return live.select(F.col("above").alias("id")).distinct()


def rollup_hierarchy(lines: DataFrame, values: Sequence[str], path: str) -> DataFrame:
    """Add level and sums over all distinct members below, for ``lines`` with ``id``, ``above`` and ``values``.

    ``above`` must be NULL or another row's ``id``. Adds ``level`` (1 at the top,
    NULL where the line runs into a circle) and ``below_<value>``. Every member
    of a circle has all others of it, and everyone under those, below. NULL
    values count as 0. Passes are written below ``path``.
    """
    spark = lines.sparkSession
    circle = circle_members(lines, f"{path}/circles").withColumn("in_circle", F.lit(True))
    rows = lines.select("id", "above", *(F.coalesce(v, F.lit(0)).alias(v) for v in values)).join(circle, "id", "left").withColumn("in_circle", F.col("in_circle").isNotNull())
    write_table(rows, f"{path}/members")
    members = read_back(spark, f"{path}/members")

    # Circles are cut open here: each of their members is the top of what hangs from it.
    up = F.when(~F.col("in_circle"), F.col("above"))
    totals = [F.col(v).cast("decimal(38,2)").alias(f"_{v}") for v in values]
    tree = members.select("id", up.alias("jump"), F.when(up.isNotNull(), 1).otherwise(0).alias("steps"), F.coalesce(up, "id").alias("top"), *totals)
    step = 0
    while True:
        write_table(tree, f"{path}/tree_{step}")
        tree = read_back(spark, f"{path}/tree_{step}")
        step += 1
        rising = tree.where("jump is not null")
        if rising.isEmpty():
            break
        gained = rising.groupBy(F.col("jump").alias("id")).agg(*(F.sum(f"_{v}").alias(f"more_{v}") for v in values))
        ahead = tree.select(F.col("id").alias("jump"), F.col("jump").alias("next_jump"), F.col("steps").alias("more_steps"), F.col("top").alias("next_top"))
        sums = (((F.col(f"_{v}") + F.coalesce(f"more_{v}", F.lit(0))).cast("decimal(38,2)")).alias(f"_{v}") for v in values)
        tree = tree.join(gained, "id", "left").join(ahead, "jump", "left").select(
            "id", F.col("next_jump").alias("jump"), (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps"), F.coalesce("next_top", "top").alias("top"), *sums)

    rings = members.where("in_circle")
    roots = connected_components(rings.select(F.col("id").alias("a"), F.col("above").alias("b")), f"{path}/rings")
    rings = rings.select("id").join(roots.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("root", "id").alias("ring")).join(tree, "id")
    whole = rings.groupBy("ring").agg(*(F.sum(f"_{v}").alias(f"ring_{v}") for v in values))
    rings = rings.select("id", "ring").join(whole, "ring").drop("ring")
    tops = circle.select(F.col("id").alias("top"), F.lit(True).alias("endless"))
    found = members.join(tree, "id").join(rings, "id", "left").join(tops, "top", "left")
    below = ((F.coalesce(f"ring_{v}", f"_{v}") - F.col(v)).alias(f"below_{v}") for v in values)
    return found.select("id", "above", F.when(F.col("endless").isNull(), F.col("steps") + 1).cast("int").alias("level"), *below)
