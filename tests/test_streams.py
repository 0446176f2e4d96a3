"""Streams against the same tables at rest: results come out once, also over many files and restarts."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.sources.tables import read_table
from lendscope.streaming import windows

# Small tables have no account that burns its balance within ten hours, so the alert looks further ahead here.
EARLY_ALERT = replace(windows.BURN, result=lambda rows: windows.burning_balances(rows, 1000))
JOBS = [windows.BALANCE, EARLY_ALERT, windows.MESSAGES, windows.DELIVERY, windows.LOGINS, windows.SESSIONS, windows.UNREPORTED]


def land(spark, source_dir, folder, job, order, parts, wanted):
    """Adds the ``wanted`` ones of ``parts`` slices of each of the job's tables, one file each, cut in the given order."""
    for source in job.inputs:
        table = read_table(spark, source_dir, source.table)
        key = F.col(source.arrival) if order == "time" else F.xxhash64(source.arrival, table.columns[0])
        sliced = table.withColumn("slice", F.ntile(parts).over(Window.orderBy(key, table.columns[0])))
        for k in wanted:
            sliced.where(F.col("slice") == k).drop("slice").coalesce(1).write.mode("append").parquet(
                os.path.join(folder, f"{source.table}.parquet"))


def same(got, want):
    return got.count() == want.count() and got.exceptAll(want.select(*got.columns)).isEmpty()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.name)
def test_results_come_out_once_and_before_the_end(spark, sf, scratch, job):
    base = os.path.join(scratch, "run")
    want = job.at_rest(spark, sf).cache()
    land(spark, sf, scratch, job, "time", 6, [1, 2, 3, 4])
    early = windows.stream_job(spark, scratch, job, base, input_complete=False, max_files_per_trigger=1)
    early.write.parquet(os.path.join(scratch, "early"))
    early = spark.read.parquet(os.path.join(scratch, "early"))
    assert 0 < early.count() < want.count()
    assert early.exceptAll(want.select(*early.columns)).isEmpty()
    land(spark, sf, scratch, job, "time", 6, [5, 6])
    whole = windows.stream_job(spark, scratch, job, base, max_files_per_trigger=1)
    assert same(whole, want)
    assert same(windows.stream_job(spark, scratch, job, base), want)


@pytest.mark.parametrize("job", [windows.BALANCE, windows.LOGINS, windows.DELIVERY], ids=lambda job: job.name)
def test_stream_over_many_files_equals_table_at_rest(spark, sf, scratch, job):
    # the table lands in no order of time, one file per slice, over two runs
    base = os.path.join(scratch, "run")
    land(spark, sf, scratch, job, "hash", 12, range(1, 7))
    windows.stream_job(spark, scratch, job, base, input_complete=False, max_files_per_trigger=2, disorder="400 days")
    land(spark, sf, scratch, job, "hash", 12, range(7, 13))
    got = windows.stream_job(spark, scratch, job, base, max_files_per_trigger=2, disorder="400 days")
    assert same(got, job.at_rest(spark, sf))


def test_rows_that_arrive_too_late_are_logged(spark, sf, scratch, caplog):
    job, base = windows.MESSAGES, os.path.join(scratch, "run")
    land(spark, sf, scratch, job, "time", 3, [2])
    windows.stream_job(spark, scratch, job, base, input_complete=False)
    land(spark, sf, scratch, job, "time", 3, [1])
    windows.stream_job(spark, scratch, job, base, input_complete=False)
    assert "arrived after their result was final" in caplog.text


def test_session_ends_after_more_than_thirty_minutes(spark):
    # made-up logins: the second comes exactly 30 minutes after the first, the last one second too late
    times = ["10:00:00", "10:30:00", "10:30:00", "11:00:01"]
    rows = spark.createDataFrame([(f"2024-01-01 {t}", k, 7, f"10.0.0.{k % 2}") for t, k in zip(times, [1, 2, 2, 3])],
                                 "updated_at string, id long, user_id long, ip string")
    found = windows.login_sessions(rows.withColumn("updated_at", F.to_timestamp("updated_at"))).orderBy("session_start")
    assert [(r.session_end.strftime("%H:%M:%S"), r.logins, r.addresses) for r in found.collect()] == [
        ("10:30:00", 2, 2), ("11:00:01", 1, 1)]
