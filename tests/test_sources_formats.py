"""Landed-file reading and edge formats."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lendscope.functions.formats import (
    as_json_records, camel_case_columns, compact_stamp, day_axis_label, iso_to_plain, parse_user_time,
    snake_case_columns,
)
from lendscope.plans.landed import recipients_prepared, recipients_rejected


def test_user_times_and_iso(spark):
    df = spark.createDataFrame([("2024-1-5 3:04:05", "2024-01-05T10:00:00+07:00"), ("2024-06-30", "bad"),
                                ("nonsense", None)], "u string, iso string")
    rows = df.select(parse_user_time("u").alias("t"), iso_to_plain("iso").alias("p")).collect()
    assert rows[0].t == dt.datetime(2024, 1, 5, 3, 4, 5) and rows[0].p == "2024-01-05 10:00:00"
    assert rows[1].t == dt.datetime(2024, 6, 30) and rows[1].p is None
    assert rows[2].t is None and rows[2].p is None


def test_json_records_and_names(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 6, 1, 22, 0), dt.date(2024, 6, 1))],
                               "batchSeq int, reportTime timestamp, day date")
    snake = snake_case_columns(df)
    assert snake.columns == ["batch_seq", "report_time", "day"]
    assert camel_case_columns(snake).columns == df.columns
    rec = json.loads(as_json_records(snake).first().json)
    assert rec == {"batch_seq": 1, "report_time": "2024-06-01 22:00:00", "day": "2024-06-01"}
    labels = (snake.withColumn("first", F.col("day")).select(
        day_axis_label("day", "first").alias("a"), compact_stamp("report_time").alias("s")).first())
    assert labels.a == "2024-06-01" and labels.s == "20240601220000"


def test_command_line_lists_and_runs(spark, sf, scratch, capsys):
    from lendscope.__main__ import jobs, main
    assert "dpd_ratios" in jobs() and "login_hourly_stream" in jobs()
    out = os.path.join(scratch, "cohort")
    assert main(["run", "due_cohort", sf, "--param", "month=2024-05-01", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 62
