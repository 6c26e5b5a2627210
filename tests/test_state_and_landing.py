"""Jobs must not lose state or values, and a failed gate must leave nothing written."""

import datetime as dt
import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from peopleledger.operators.governance import sensitive_queries
from peopleledger.operators.merge import incremental_merge
from peopleledger.plans.pipeline import run_daily_load
from peopleledger.sources.landing import read_csv, read_json_arrays, write_csv, write_json_arrays
from peopleledger.streaming.utilization import eligible_versions, latest_summary, make_batch_writer, run_stream, weekly_utilization
from peopleledger.workspace import checkpoint_root


def test_stream_stops_when_earlier_state_is_missing(spark, odd_root, tmp_path):
    handle = make_batch_writer(spark, str(tmp_path))
    sheets = spark.read.parquet(f"{odd_root}/raw_timesheets.parquet").limit(50)
    handle(sheets, 0)
    handle(sheets, 1)
    before = latest_summary(spark, str(tmp_path)).collect()
    with pytest.raises(RuntimeError, match="no record of batch 4"):
        handle(sheets, 5)
    assert latest_summary(spark, str(tmp_path)).collect() == before


def test_stream_batch_rewrites_only_its_parts(spark, odd_root, tmp_path):
    handle = make_batch_writer(spark, str(tmp_path))
    sheets = spark.read.parquet(f"{odd_root}/raw_timesheets.parquet")
    handle(sheets, 0)
    found = sorted(map(tuple, latest_summary(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted(map(tuple, weekly_utilization(sheets).collect()), key=str)

    known = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{tmp_path}/*/place=*/part=*/*.parquet")}
    # A later version moves three sheets to a made-up consultant, and an older one must change nothing.
    ids = [r[0] for r in eligible_versions(sheets).select("timesheet_id").distinct().orderBy("timesheet_id").limit(4).collect()]
    row = eligible_versions(sheets).where(F.col("timesheet_id").isin(ids)).dropDuplicates(["timesheet_id"])
    late = row.where(F.col("timesheet_id") != ids[3]).withColumns({"employee_id": F.lit("EMP-NEW"), "updated_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    early = row.where(F.col("timesheet_id") == ids[3]).withColumns({"employee_id": F.lit("EMP-OLD"), "updated_at": F.lit("1990-01-01").cast("timestamp_ntz")})
    changed = late.unionByName(early).select(*sheets.columns)
    expected = sorted(map(tuple, weekly_utilization(sheets.unionByName(changed)).collect()), key=str)
    for _ in range(2):  # the second time as a replay after a stop
        handle(changed, 1)
        assert sorted(map(tuple, latest_summary(spark, str(tmp_path)).collect()), key=str) == expected
    assert all(os.stat(path).st_mtime_ns == at for path, at in known.items())
    assert len(glob.glob(f"{tmp_path}/versions/place=1/part=*")) <= 4


def test_stream_merges_a_backlog_once_however_many_files_it_has(spark, tmp_path):
    # Made-up timesheets in two versions each; every fifth row is rejected.
    sheets = spark.range(60).selectExpr(
        "concat('T', id % 30) timesheet_id", "concat('E', id % 4) employee_id", "'P' project_id", "'C' client_id",
        "date_add(date '2024-01-01', cast(id % 3 * 7 as int)) week_start_date",
        *[f"cast(id % {n} as decimal(6,2)) {name}_hours" for n, name in enumerate(["billable", "non_billable", "overtime", "pto", "holiday"], 5)],
        "cast(90 as decimal(10,2)) bill_rate", "cast(40 as decimal(10,2)) cost_rate", "if(id % 5 = 0, 'REJECTED', 'APPROVED') approval_status",
        *[f"timestamp_ntz '2024-02-01 00:00:00' + make_interval(0, 0, 0, cast(id as int)) {name}" for name in ("submitted_at", "updated_at", "_loaded_at")])
    sheets.repartition(6).write.parquet(f"{tmp_path}/landing")
    run_stream(spark, f"{tmp_path}/landing", sheets.schema, f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    assert {r.batch_id for r in spark.read.parquet(f"{tmp_path}/state/index").select("batch_id").collect()} == {0}
    found = sorted(map(tuple, latest_summary(spark, f"{tmp_path}/state").collect()), key=str)
    assert found == sorted(map(tuple, weekly_utilization(sheets).collect()), key=str)


def test_csv_keeps_every_value(spark, odd_root, tmp_path):
    # Made-up values with padding, quotes, separators and line breaks.
    rows = [("  padded\t", 1, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), ('say "hi", twice', None, None), ("two\nlines", 3, None), (None, 4, None)]
    built = spark.createDataFrame(rows, "a string, b int, c timestamp_ntz")
    tables = [built, *(spark.read.parquet(f"{odd_root}/{name}.parquet") for name in ("raw_employees", "raw_invoices"))]
    for i, table in enumerate(tables):
        write_csv(table, f"{tmp_path}/{i}")
        back = read_csv(spark, f"{tmp_path}/{i}", table.schema)
        text = [name for name, kind in table.dtypes if kind == "string"]
        expected = table.replace("", None, subset=text)
        assert expected.exceptAll(back).count() == back.exceptAll(expected).count() == 0


def test_each_group_is_one_json_array_of_any_length(spark, tmp_path):
    # Made-up values with brackets, commas, line breaks and repeats.
    rows = [("long", i, "x],[\n\u2028,") for i in range(6000)] + [("one", 1, "]")] + [("twice", 7, None)] * 2
    table = spark.createDataFrame(rows, "g string, i int, t string")
    write_json_arrays(table, "g", "i", str(tmp_path / "arrays"))
    back = read_json_arrays(spark, str(tmp_path / "arrays"), table.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    found = {}
    for file in glob.glob(f"{tmp_path}/arrays/*.txt"):
        with open(file, encoding="utf-8") as sequence:
            start, *documents = sequence.read().split("\x1e")
        assert start == ""
        for items in map(json.loads, documents):
            assert items[0]["g"] not in found
            found[items[0]["g"]] = len(items)
    assert found == {"long": 6000, "one": 1, "twice": 2}


def test_many_json_arrays_share_few_files(spark, tmp_path):
    # Made-up values, one of them the character that separates documents.
    rows = [(f"g{i % 500}", i, "\x1e[\n") for i in range(1500)] + [(None, 1, None)]
    table = spark.createDataFrame(rows, "g string, i int, t string")
    write_json_arrays(table, "g", "i", str(tmp_path / "arrays"))
    assert len(glob.glob(f"{tmp_path}/arrays/**/*.txt", recursive=True)) <= 8
    back = read_json_arrays(spark, str(tmp_path / "arrays"), table.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_indented_json_arrays_are_read(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps([{"i": 1, "t": "a"}, {"i": 2, "t": None}], indent=4))
    schema = spark.createDataFrame([], "t string, i int").schema
    assert sorted(map(tuple, read_json_arrays(spark, f"file://{tmp_path}", schema).collect()), key=str) == [("a", 1), (None, 2)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_cursors_and_audits_ignore_the_clock_of_the_machine(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        def at(*hours):
            return spark.createDataFrame([(i, f"2026-04-02 {hour}") for i, hour in enumerate(hours)], "id int, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))

        merged = incremental_merge(at("12:00:00.000001"), at("12:00:00", "12:00:00.000002", "11:00:00"), ["id"], "t")
        assert sorted((r.id, r.s) for r in merged.select("id", F.col("t").cast("string").alias("s")).collect()) == [(0, "2026-04-02 12:00:00.000001"), (1, "2026-04-02 12:00:00.000002")]
        history = at("00:00:00", "00:30:00").union(at("00:00:00").withColumn("t", F.expr("timestamp_ntz '2026-04-01 23:59:59'")))
        history = history.select(F.col("id").alias("query_id"), F.lit("select ssn from t").alias("query_text"), F.col("t").alias("start_time"))
        assert sensitive_queries(history, "2026-07-01", 90, ["%SSN%"]).count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_failed_gate_leaves_nothing_written(spark, odd_root):
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/daily_refresh"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    with pytest.raises(Exception, match="(?i)check"):
        run_daily_load(spark, odd_root)
    assert (set(os.listdir(folder)) if os.path.isdir(folder) else set()) == before
