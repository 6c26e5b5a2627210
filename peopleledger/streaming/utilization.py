"""Hourly timesheet stream that keeps weekly utilization equal to the batch result.

The newest version of each timesheet must win whatever the arrival order,
and a rejected newest version must leave the older one standing. Spark's
streaming dedup keeps the first row, not the newest, so the job keeps the
best version of each timesheet as keyed state (a max, so replaying a batch
changes nothing). What a batch changes in those versions is added to the
weekly sums, so a batch reads and writes only the parts of both tables that
hold its timesheets and their consultants. As that can be all parts, a trigger
takes everything that has landed, and each row is shuffled once per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..models.staging import stg_timesheets, total_hours
from ..operators.dedup import desc_last
from .keyed_state import KeyedState

SUMMARY_COLUMNS = ["employee_id", "week_start_date", "billable_hours", "non_billable_hours", "total_hours", "utilization_pct"]
# The staging rules' order up to the last column that the summary depends on.
VERSION_ORDER = ["updated_at", "_loaded_at", "billable_hours", "non_billable_hours", "project_id",
                 "employee_id", "client_id", "week_start_date", "overtime_hours", "pto_hours", "holiday_hours"]


def eligible_versions(rows: DataFrame) -> DataFrame:
    """The rows the staging rules may pick from (the rejection test sees the raw status)."""
    c = F.col
    return rows.where(
        c("timesheet_id").isNotNull() & c("employee_id").isNotNull() & c("week_start_date").isNotNull()
        & (c("approval_status") != "REJECTED")
    )


def weekly_utilization(best_versions: DataFrame) -> DataFrame:
    """Weekly sums per consultant from the chosen timesheet versions."""
    staged = stg_timesheets(best_versions)
    agg = staged.groupBy("employee_id", "week_start_date").agg(
        F.sum("billable_hours").cast("decimal(12,2)").alias("billable_hours"),
        F.sum("non_billable_hours").cast("decimal(12,2)").alias("non_billable_hours"),
        F.sum("total_hours").cast("decimal(12,2)").alias("total_hours"),
    )
    return with_utilization(agg)


def with_utilization(sums: DataFrame) -> DataFrame:
    """Billable hours as a percentage of hours worked; NULL when nothing was worked."""
    c = F.col
    worked = c("billable_hours") + c("non_billable_hours")
    return sums.withColumn(
        "utilization_pct", F.when(worked != 0, F.round(c("billable_hours") * 100 / worked, 2)).cast("decimal(7,2)"))


SUMS_SCHEMA = (
    "employee_id string, week_start_date date, sheets bigint, billable_hours decimal(28,2), billable_known bigint, "
    "non_billable_hours decimal(28,2), non_billable_known bigint, total_hours decimal(28,2)"
)


def _add_up(sums: DataFrame, within: list[str]) -> DataFrame:
    """One row per consultant and week from rows shaped like the stored sums."""
    names = [field.split()[0] for field in SUMS_SCHEMA.split(", ")]
    types = dict(field.split() for field in SUMS_SCHEMA.split(", "))
    return sums.groupBy(*within, *names[:2]).agg(*[F.sum(n).cast(types[n]).alias(n) for n in names[2:]])


# What the weekly sums take from a timesheet version.
SHEET_SCHEMA = "employee_id string, week_start_date date, billable_hours decimal(28,2), non_billable_hours decimal(28,2), total_hours decimal(28,2)"


def _sheet() -> Column:
    hours = {"total_hours": total_hours()}
    fields = [field.split() for field in SHEET_SCHEMA.split(", ")]
    return F.struct(*[hours.get(name, F.col(name)).cast(kind).alias(name) for name, kind in fields])


def _newest(rows: DataFrame, within: list[str]) -> DataFrame:
    """The best version of each timesheet; ``arrived`` ones also tell what they replace."""
    order = Window.partitionBy(*within, "timesheet_id").orderBy(*map(desc_last, VERSION_ORDER))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.withColumns({
        "_pick": F.row_number().over(order),
        "replaces": F.first(F.when(~F.col("arrived"), _sheet()), ignorenulls=True).over(everything),
    })
    return ranked.where("_pick = 1").drop("_pick").withColumn("replaces", F.when(F.col("arrived"), F.col("replaces")))


def _hours(sheets: DataFrame, sign: int) -> DataFrame:
    """What timesheets add to the weekly sums, or take from them when they are replaced."""

    def hours(name: str) -> Column:
        return (F.coalesce(F.col(name), F.lit(0)) * sign).cast("decimal(28,2)").alias(name)

    def known(name: str, count: str) -> Column:
        return (F.col(name).isNotNull().cast("bigint") * sign).alias(count)

    return sheets.select(
        "employee_id", "week_start_date", F.lit(sign).cast("bigint").alias("sheets"),
        hours("billable_hours"), known("billable_hours", "billable_known"),
        hours("non_billable_hours"), known("non_billable_hours", "non_billable_known"), hours("total_hours"),
    )


def _state(spark: SparkSession, root: str, versions_schema: StructType | str = "", parts: int = 64) -> KeyedState:
    return KeyedState(spark, root, {"versions": (versions_schema, ["timesheet_id"]), "sums": (SUMS_SCHEMA, ["employee_id"])}, parts)


def make_batch_writer(spark: SparkSession, state_root: str, parts: int = 64):
    """foreachBatch handler: merge the batch into the best versions and carry the changes over to the weekly sums."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = eligible_versions(batch).select("timesheet_id", *VERSION_ORDER).withColumn("arrived", F.lit(True))
        state = _state(spark, state_root, rows.withColumn("replaces", _sheet()).schema, parts)
        places = state.places(batch_id - 1)  # without them the stream stops
        touched = state.touched("versions", rows)
        before = state.read("versions", places, touched).drop("replaces").withColumn("arrived", F.lit(False))
        moved = state.replace("versions", before.unionByName(rows), touched, places, _newest)
        new = state.read("versions", moved).where("arrived")
        changes = _hours(new.select(_sheet().alias("s")).select("s.*"), 1).unionByName(
            _hours(new.where("replaces is not null").select("replaces.*"), -1))
        weeks = state.touched("sums", changes)
        moved |= state.replace("sums", state.read("sums", places, weeks).unionByName(changes), weeks, places, _add_up)
        state.finish(batch_id, places | moved)

    return handle


def run_stream(spark: SparkSession, source_dir: str, schema, state_root: str, checkpoint: str) -> None:
    """Take all that has landed in one ``availableNow`` trigger; a later call goes on from the checkpoint."""
    stream = spark.readStream.schema(schema).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(make_batch_writer(spark, state_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_summary(spark: SparkSession, state_root: str) -> DataFrame:
    """Weekly utilization after the last finished batch."""
    c = F.col
    state = _state(spark, state_root)
    sums = state.read("sums", state.places()).where("sheets > 0").select(
        "employee_id", "week_start_date",
        F.when(c("billable_known") > 0, c("billable_hours")).cast("decimal(12,2)").alias("billable_hours"),
        F.when(c("non_billable_known") > 0, c("non_billable_hours")).cast("decimal(12,2)").alias("non_billable_hours"),
        c("total_hours").cast("decimal(12,2)").alias("total_hours"),
    )
    return with_utilization(sums).select(*SUMMARY_COLUMNS)
