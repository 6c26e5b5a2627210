"""Writing tables under the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                dynamic_partitions: bool = False) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count comes from an ``observe`` metric on the write itself, so the
    data is not scanned twice. With ``dynamic_partitions`` an overwrite
    replaces only the partitions present in ``df``.
    """
    from pyspark.sql import Observation

    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str], mode: str = "overwrite") -> int:
    """Lay a table out by its reporting keys: directory partitions, then sorted files.

    Range partitioning on the partition and sort keys together spreads a hot
    partition value over several tasks (each writes its own sorted file)
    instead of sending it to one task.
    """
    laid = df.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
    return write_table(laid, path, partition_by, mode)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
