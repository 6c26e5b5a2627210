"""Tables that a stream keeps as state, split by key so that a batch rewrites only the parts it touches.

Each table has a fixed number of parts, and each part two places to live. A
batch writes the new content of a part beside the current one, and a small
index, written last, says which place is current. So a replayed batch reads
what it read the first time and writes the same again, a stopped one leaves
the state as it was, and never more than two copies of a part are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INDEX_SCHEMA = "batch_id bigint, table_name string, part int, place int"


class KeyedState:
    """State tables under ``root``; ``tables`` gives each one's schema and the columns that choose a row's part.

    ``parts`` must stay the same for the life of a stream. A part should fit
    into a few files, so give more of them for more keys.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[StructType | str, Sequence[str]]], parts: int = 64):
        self.spark, self.root, self.tables, self.parts = spark, root, tables, parts

    def part_of(self, table: str) -> F.Column:
        return F.pmod(F.xxhash64(*self.tables[table][1]), F.lit(self.parts)).cast("int")

    def places(self, batch_id: int | None = None) -> dict[tuple[str, int], int]:
        """Where each part lives after ``batch_id``, or after the last finished batch; empty before the first."""
        if batch_id is not None and batch_id < 0:
            return {}
        # At most one row per part in each of two turns.
        rows = self.spark.read.schema(f"{INDEX_SCHEMA}, turn int").parquet(f"{self.root}/index").collect()
        last = max((r.batch_id for r in rows), default=None) if batch_id is None else batch_id
        if not any(r.batch_id == last for r in rows):
            raise RuntimeError(f"the state under {self.root} has no record of batch {last}")
        return {(r.table_name, r.part): r.place for r in rows if r.batch_id == last and r.table_name}

    def touched(self, table: str, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``: at most ``parts`` numbers."""
        return [r[0] for r in rows.select(self.part_of(table)).distinct().collect()]

    def read(self, table: str, places: dict[tuple[str, int], int], parts: Sequence[int] | None = None) -> DataFrame:
        """The rows of the given parts, or of all, as ``places`` finds them."""
        schema = self.tables[table][0]
        paths = [
            f"{self.root}/{table}/place={place}/part={part}"
            for (name, part), place in sorted(places.items()) if name == table and (parts is None or part in parts)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, table: str, rows: DataFrame, parts: Sequence[int], places: dict[tuple[str, int], int],
                merge: Callable[[DataFrame, list[str]], DataFrame]) -> dict[tuple[str, int], int]:
        """Write what ``merge`` makes of ``rows`` as the new content of ``parts``, each beside its current place; returns the new places.

        ``rows`` are shuffled once, by part. ``merge`` also gets the names of two
        columns that tell parts apart. If it groups by these and then by the
        table's own, Spark neither shuffles nor sorts the rows again, and it must
        return them too. Every given part must keep at least one row.
        """
        moved = {(table, part): 1 - places.get((table, part), 1) for part in parts}
        if moved:
            part = self.part_of(table)
            second = F.coalesce(part.isin([p for (_, p), place in moved.items() if place == 1]), F.lit(False))
            dealt = rows.withColumn("part", part).withColumn("place", second.cast("int")).repartition("part")
            (
                merge(dealt, ["place", "part"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("place", "part").parquet(f"{self.root}/{table}")
            )
        return moved

    def finish(self, batch_id: int, places: dict[tuple[str, int], int]) -> None:
        """Make ``places`` current. Readers that began before keep their parts until the batch after next."""
        rows = [(batch_id, table, part, place) for (table, part), place in places.items()] or [(batch_id, None, None, None)]
        index = self.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1)
        index.write.mode("overwrite").parquet(f"{self.root}/index/turn={batch_id % 2}")
