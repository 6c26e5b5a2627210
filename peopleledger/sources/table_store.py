"""Named tables that loads keep up to date, published one whole load at a time.

A load writes every table to a folder of its own and notes it in a log. Readers
take a table's place from the last load that the log calls finished, so one
appended row switches all tables at once, and a load that failed or was stopped
is never seen. Started again, such a load keeps the tables it had finished.

One load runs at a time; readers need no lock.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_back, write_table

LOG_SCHEMA = "number bigint, load string, status string, table_name string, location string, row_count bigint, message string, logged_at timestamp"


class TableStore:
    """Tables below ``path``, which may hold an earlier run's store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{path}/log")
        self._number = self.log.agg(F.max("number")).first()[0] or 0

    @property
    def log(self) -> DataFrame:
        """Every load's attempts and tables: ``status`` is started, table, failed or finished."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")

    def note(self, load: str, status: str, table: str | None = None, location: str | None = None, rows: int | None = None, message: str | None = None) -> None:
        self._number += 1
        row = self.spark.createDataFrame([(self._number, load, status, table, location, rows, message)], LOG_SCHEMA.rpartition(",")[0])
        row.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def finished_loads(self) -> list[str]:
        return [r["load"] for r in self.log.where("status = 'finished'").orderBy("number").collect()]

    def locations(self, load: str) -> dict[str, str]:
        """Where the tables are that a load has written so far."""
        rows = self.log.where((F.col("load") == load) & (F.col("status") == "table")).orderBy("number")
        return {r["table_name"]: r["location"] for r in rows.collect()}

    def tables(self, load: str | None = None) -> dict[str, DataFrame]:
        """All tables as a finished load left them, by default the last one; none before the first."""
        finished = self.finished_loads()
        if load is None:
            load = finished[-1] if finished else None
        elif load not in finished:
            raise ValueError(f"load {load} is not finished")
        return {} if load is None else {name: read_back(self.spark, at) for name, at in self.locations(load).items()}

    def run(self, load: str, steps: Callable[[Load], None]) -> bool:
        """Run a load's ``steps`` and publish its tables; return False if it was finished before.

        ``load`` names it, for instance by its run date. An error is logged and
        raised again.
        """
        if load in self.finished_loads():
            return False
        self.note(load, "started")
        try:
            steps(Load(self, load))
        except Exception as error:
            self.note(load, "failed", message=str(error)[:1000])
            raise
        self.note(load, "finished")
        return True


class Load:
    """One attempt at a load: writes tables, unless an earlier attempt has."""

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.before = store.tables()
        self._done = store.locations(name)
        self._name = name

    def write(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write what ``build`` returns as the new state of ``table``, and read it back."""
        if table not in self._done:
            location = f"{self.store.path}/tables/{table}/{uuid.uuid4().hex}"
            rows = write_table(build(), location)
            self.store.note(self._name, "table", table, location, rows)
            self._done[table] = location
        return read_back(self.store.spark, self._done[table])
