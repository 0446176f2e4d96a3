"""Nightly close: runs the end-of-day stores together for one as-of date.

1. cumulative totals of every completed day (resumes after the last stored day),
2. yesterday's DPD ratios appended to the DPD history,
3. each supplier account's day balance stored once per day,
4. yesterday's runway alerts stored in a day partition.

Every step is idempotent, so a close that stopped half-way is simply run
again.  The result lists each store with its newest day and row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.core import as_date, midnight
from lendscope.operators.stores import read_stored, replace_value
from lendscope.plans.balance import balance_runway_alert, supplier_daily_snapshot
from lendscope.plans.cashflow import cumulative_totals_incremental
from lendscope.plans.dpd import dpd_daily_append
from lendscope.session import store_dir
from lendscope.sources.tables import Tables


def daily_close(spark: SparkSession, tables: Tables, store_root: str, as_of="2024-07-01") -> DataFrame:
    day = as_date(as_of) - dt.timedelta(days=1)
    paths = {name: f"{store_root}/{name}" for name in
             ("cumulative_totals", "dpd_history", "supplier_day_balance", "runway_alert")}
    cumulative_totals_incremental(spark, tables.remittance, tables.repayment_history, tables.bill_sub,
                                  paths["cumulative_totals"], as_of)
    dpd_daily_append(spark, tables.bill_sub, paths["dpd_history"], as_of)
    supplier_daily_snapshot(spark, tables.balance_reading, paths["supplier_day_balance"], as_of)
    # An alert compares a day with the one before it, so two days of readings are enough.
    two_days = ((F.col("themoment") >= midnight(day - dt.timedelta(days=1)))
                & (F.col("themoment") < midnight(day + dt.timedelta(days=1))))
    alerts = balance_runway_alert(tables.balance_reading.where(two_days)).where(F.col("day") == F.lit(day))
    replace_value(alerts, paths["runway_alert"], "alert_day", day)
    day_cols = {"cumulative_totals": "day", "dpd_history": "created_at",
                "supplier_day_balance": "day", "runway_alert": "day"}
    parts = []
    for name, path in paths.items():
        stored = read_stored(spark, path)
        if stored is None:
            continue
        parts.append(stored.agg(F.lit(name).alias("store"),
                                F.max(F.col(day_cols[name]).cast("date")).alias("latest_day"),
                                F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col(day_cols[name]).cast("date") == F.lit(day)).alias("rows_for_day")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("close_day", F.lit(day))


def run_daily_close(spark: SparkSession, source_dir: str, as_of="2024-07-01") -> DataFrame:
    """Run the close on the stores that the single jobs keep."""
    return daily_close(spark, Tables(spark, source_dir), store_dir(spark, source_dir, "").rstrip("/"), as_of)
