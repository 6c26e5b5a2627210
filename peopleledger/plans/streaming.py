"""The hourly utilization stream run over the raw timesheet extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.warehouse import Warehouse
from ..streaming.utilization import latest_summary, run_stream
from ..workspace import new_run_dir


def stream_utilization(spark: SparkSession, root: str, arrival_batches: int = 6) -> DataFrame:
    """Replay raw timesheets as a stream in ``_loaded_at`` order and return the maintained summary.

    The extract lands in ``arrival_batches`` portions cut at quantiles of the
    load time, oldest first. After each one the stream restarts from its
    checkpoint, takes the portion in one trigger, and stops. A last restart
    finds nothing new and must leave the summary unchanged.
    """
    raw = Warehouse(spark, root).raw("raw_timesheets")
    run = new_run_dir(spark, "utilization_stream")
    cuts = raw.select(F.unix_micros(F.col("_loaded_at").cast("timestamp")).cast("double").alias("t")).approxQuantile("t", [i / arrival_batches for i in range(1, arrival_batches)], 0.001)
    bounds = [None] + cuts + [None]
    for i in range(arrival_batches):
        cond = F.lit(True)
        t = F.unix_micros(F.col("_loaded_at").cast("timestamp")).cast("double")
        if bounds[i] is not None:
            cond = cond & (t > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (t <= bounds[i + 1])
        raw.where(cond).write.mode("append").parquet(f"{run}/landing")
        run_stream(spark, f"{run}/landing", raw.schema, f"{run}/state", f"{run}/checkpoint")
    run_stream(spark, f"{run}/landing", raw.schema, f"{run}/state", f"{run}/checkpoint")
    return latest_summary(spark, f"{run}/state")
