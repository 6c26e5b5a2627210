"""Persons behind applications, and the erasure of their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.identity import digits_only, erase_persons, plain_text, resolve_identities
from ..sources.table_store import TableStore
from ..tables import read_table
from ..workspace import new_run_dir


def persons_of(applications: DataFrame) -> DataFrame:
    """Applications linked by email, by profile page, or by phone together with both names."""
    evidence = [[plain_text("email")], [plain_text("linkedin")], [digits_only("phone"), plain_text("first_name"), plain_text("last_name")]]
    return resolve_identities(applications, "candidate_id", evidence, new_run_dir(applications.sparkSession, "identities"))


def candidate_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every application."""
    return persons_of(read_table(spark, root, "raw_candidates")).withColumnRenamed("record_count", "application_count")


def subject_erasure(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Erase everyone who withdrew all their applications, as if each had asked for it; later runs find nothing left."""
    store = TableStore(spark, new_run_dir(spark, "applications"))
    tables = {"raw_candidates": "candidate_rows", "stage_events": "event_rows"}

    def first_copy(load):
        for name in tables:
            load.write(name, lambda: read_table(spark, root, name))

    store.run("extracts", first_copy)
    applications = store.tables()["raw_candidates"]
    stays = F.max(F.coalesce(F.col("disposition") != "Withdrawn", F.lit(True)))
    persons = persons_of(applications).join(applications.groupBy("candidate_id").agg(stays.alias("stays")), "candidate_id")
    leavers = persons.groupBy("person_id").agg(F.max("stays").alias("stays")).where("not stays")
    requested = persons.join(leavers.select("person_id"), "person_id").select("person_id", "candidate_id")
    for run in range(1, runs + 1):
        erase_persons(store, f"request {run}", requested, "candidate_id", tables)
    return store.tables()["erasures"].select("person_id", F.col("ids").alias("applications"), *tables.values())
