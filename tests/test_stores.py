"""Stored tables: idempotent re-runs, resumes and keyed merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendscope.operators.graph import connected_components
from lendscope.operators.stores import (
    insert_new_keys, read_stored, replace_partitions, replace_value, upsert_latest,
)
from lendscope.session import store_dir
from lendscope.plans import cashflow, dpd, instalments
from lendscope.sources.tables import Tables


def test_insert_new_keys_skips_stored(spark, scratch):
    path = os.path.join(scratch, "t")
    insert_new_keys(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, ["k"])
    insert_new_keys(spark, spark.createDataFrame([(2, "x"), (3, "c"), (3, "c")], "k int, v string"), path, ["k"])
    assert sorted(tuple(r) for r in read_stored(spark, path).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_replace_partitions_replaces_only_present(spark, scratch):
    path = os.path.join(scratch, "p")
    replace_partitions(spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, day string"), path, ["day"])
    replace_partitions(spark.createDataFrame([(9, "d2")], "v int, day string"), path, ["day"])
    assert sorted((r.v, r.day) for r in read_stored(spark, path).collect()) == [(1, "d1"), (9, "d2")]


def test_upsert_latest_ignores_replays_and_order(spark, scratch):
    path = os.path.join(scratch, "u")
    schema = "id int, updated_at int, v string"
    upsert_latest(spark, spark.createDataFrame([(1, 2, "new"), (2, 1, "b")], schema), path, ["id"], ["updated_at"])
    upsert_latest(spark, spark.createDataFrame([(1, 1, "old"), (3, 1, "c")], schema), path, ["id"], ["updated_at"])
    out = upsert_latest(spark, spark.createDataFrame([(1, 2, "new")], schema), path, ["id"], ["updated_at"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, "new"), (2, 1, "b"), (3, 1, "c")]


def test_current_state_table_one_row_per_id(spark, sf, scratch):
    t = Tables(spark, sf)
    path = os.path.join(scratch, "cur")
    first = sorted(tuple(r) for r in instalments.merge_current_state(spark, t.bill_sub, path).collect())
    again = sorted(tuple(r) for r in instalments.merge_current_state(spark, t.bill_sub, path).collect())
    assert len(first) == t.bill_sub.select("id").distinct().count()
    assert first == again


def test_cumulative_incremental_equals_one_run(spark, sf, scratch):
    t = Tables(spark, sf)
    args = (t.remittance, t.repayment_history, t.bill_sub)
    stepwise = os.path.join(scratch, "steps")
    for as_of in ("2024-01-01", "2024-01-01", "2024-03-15", "2024-07-01"):
        cashflow.cumulative_totals_incremental(spark, *args, stepwise, as_of)
    once = cashflow.cumulative_totals_incremental(spark, *args, os.path.join(scratch, "once"), "2024-07-01")
    steps = read_stored(spark, stepwise)
    assert steps.count() == once.count() == steps.select("day").distinct().count()
    assert steps.exceptAll(once).count() == 0
    last = once.orderBy(F.col("day").desc()).first()
    total_remit = t.remittance.agg(F.sum("amount")).first()[0]
    assert last.sum_remit_amount == total_remit


def test_totals_are_corrected_from_new_records_only(spark, sf, scratch):
    t = Tables(spark, sf)
    def known(day):
        before = [t.remittance.where(F.col("created_at") < day), t.repayment_history.where(F.col("created_at") < day),
                  t.bill_sub.where(F.col("updated_at") < day)]
        return before
    def news(start, end):
        return [df.where(F.col(c) >= start) for df, c in zip(known(end), ("created_at", "created_at", "updated_at"))]
    path = os.path.join(scratch, "totals")
    cashflow.cumulative_totals_incremental(spark, *known("2023-12-01"), path, "2023-12-01")
    # The second run is given nothing from before, but for the days that are read again.
    got = cashflow.cumulative_totals_incremental(spark, *news("2023-11-20", "2024-03-01"), path, "2024-03-01")
    want = cashflow.cumulative_totals(*known("2024-03-01"), spark, got.agg(F.min("day")).first()[0], "2024-03-01")
    assert got.count() == want.count() > 200
    assert got.exceptAll(want).isEmpty()


def test_dpd_append_rerun_keeps_one_row_per_product(spark, sf, scratch):
    path = os.path.join(scratch, "dpd")
    bill_sub = Tables(spark, sf).bill_sub
    dpd.dpd_daily_append(spark, bill_sub, path, "2024-06-20")
    dpd.dpd_daily_append(spark, bill_sub, path, "2024-06-20")
    dpd.dpd_daily_append(spark, bill_sub, path, "2024-06-21")
    stored = read_stored(spark, path)
    assert stored.count() == 4
    expected = dpd.dpd_ratios(bill_sub).where(F.col("day") == "2024-06-19").drop("day")
    got = stored.where(F.col("created_at") == "2024-06-19").drop("created_at")
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_current_state_merge_rewrites_only_touched_months(spark, sf, scratch):
    t = Tables(spark, sf)
    path = os.path.join(scratch, "cur_parts")
    instalments.merge_current_state(spark, t.bill_sub, path)
    months = sorted(n for n in os.listdir(path) if n.startswith("id_month="))
    stamps = {m: os.path.getmtime(os.path.join(path, m)) for m in months}
    newest = t.bill_sub.orderBy(F.col("id").desc()).limit(1)
    later = newest.withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY"))
    merged = instalments.merge_current_state(spark, later, path)
    changed = [m for m in months if os.path.getmtime(os.path.join(path, m)) != stamps[m]]
    assert len(changed) == 1
    assert merged.count() == t.bill_sub.select("id").distinct().count()
    row = merged.where(F.col("id") == newest.first().id).first()
    assert row.updated_at == later.first().updated_at


def test_stores_are_found_again_by_later_sessions(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    folder = store_dir(spark, "s3a://bucket/tables", "history")
    assert folder.startswith(f"{root}/lendscope-store/")
    assert folder == store_dir(spark, "s3a://bucket/tables", "history") != store_dir(spark, "/tables", "history")


def test_an_empty_rerun_clears_its_partition(spark, scratch):
    path = os.path.join(scratch, "alerts")
    rows = spark.createDataFrame([(1,)], "v int")
    replace_value(rows, path, "day", "2024-06-29")
    replace_value(rows, path, "day", "2024-06-30")
    replace_value(rows.limit(0), path, "day", "2024-06-30")
    assert [str(r.day) for r in read_stored(spark, path).collect()] == ["2024-06-29"]


def test_components_of_a_chain_and_of_a_star(spark):
    chain = [(k, k + 1) for k in range(1, 60)]
    star = [(100, k) for k in range(101, 160)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (None, 8)], "src long, dst long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in range(100, 160)}}
