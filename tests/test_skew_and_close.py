"""Hot keys and the nightly close."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from lendscope.operators.core import current_state
from lendscope.operators.stores import read_stored
from lendscope.plans import close, instalments
from lendscope.sources.tables import Tables

BILL_SUB_DDL = ("id bigint, bill_id bigint, user_id bigint, stage_num int, principal decimal(18,2), "
                "interest decimal(18,2), late_fee decimal(18,2), principal_paid decimal(18,2), "
                "interest_paid decimal(18,2), late_fee_paid decimal(18,2), overdue_days int, created_at timestamp, "
                "due_at timestamp, origin_due_at timestamp, finished_at timestamp, updated_at timestamp")


def _row(i, version, paid="0.00"):
    # made-up instalment record for the test
    d = decimal.Decimal
    t0 = dt.datetime(2024, 1, 1)
    return (i, 10, 7, 1, d("100.00"), d("5.00"), d("0.00"), d(paid), d("0.00"), d("0.00"), 0,
            t0, t0 + dt.timedelta(days=30), t0 + dt.timedelta(days=30), None, t0 + dt.timedelta(hours=version))


def test_hot_copy_group_is_split_and_exact(spark):
    rows = [_row(1, 1)] * 3000 + [_row(1, 2, "100.00")] * 5 + [_row(2, 1)] * 3
    bill_sub = spark.createDataFrame(rows, BILL_SUB_DDL).repartition(8)
    bill = spark.createDataFrame([(10,)], "id bigint")
    checked = instalments.quarantine_rules(bill_sub, bill)
    assert checked.count() == len(rows)
    reasons = {(r.id, str(r.updated_at), r.reason): r["count"]
               for r in checked.groupBy("id", "updated_at", "reason").count().collect()}
    assert reasons[(1, "2024-01-01 01:00:00", None)] == 1
    assert reasons[(1, "2024-01-01 01:00:00", "duplicate_record")] == 2999
    assert reasons[(1, "2024-01-01 02:00:00", None)] == 1
    assert reasons[(2, "2024-01-01 01:00:00", "duplicate_record")] == 2
    state = {r.id: r.principal_paid for r in current_state(bill_sub).collect()}
    assert state == {1: decimal.Decimal("100.00"), 2: decimal.Decimal("0.00")}


def test_daily_close_is_idempotent(spark, sf, scratch):
    tables = Tables(spark, sf)
    root = os.path.join(scratch, "close")
    first = {r.store: (r.latest_day, r.rows, r.rows_for_day) for r in
             close.daily_close(spark, tables, root, "2024-07-01").collect()}
    again = {r.store: (r.latest_day, r.rows, r.rows_for_day) for r in
             close.daily_close(spark, tables, root, "2024-07-01").collect()}
    assert first == again
    assert first["dpd_history"][2] == 2
    cumulative = read_stored(spark, os.path.join(root, "cumulative_totals"))
    assert cumulative.groupBy("day").count().where("count > 1").count() == 0
    assert cumulative.agg(F.max("day")).first()[0] == dt.date(2024, 6, 30)
