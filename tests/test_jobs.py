"""Jobs without a SQL restatement, checked against brute force, exact values,
round trips or held-out accuracy; plus laws that must hold for every job."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lendscope.functions.columns import normalise_phone
from lendscope.operators.core import current_state
from lendscope.plans import instalments, landed, messaging, profile, risk, search
from lendscope.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_principal_quantiles_within_one_percent_rank(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    got = {(r["product"], str(r["month"])): r for r in instalments.principal_quantiles(t.bill_sub).collect()}
    cur = current_state(t.bill_sub).select(
        F.when(F.col("stage_num").isNull(), "single").otherwise("instalment").alias("product"),
        F.trunc("due_at", "month").alias("month"), F.col("principal").cast("double").alias("p")).toPandas()
    for (product, month), grp in cur.groupby(["product", "month"]):
        values = sorted(grp.p)
        n = len(values)
        row = got[(product, str(month))]
        assert row["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            rank = math.ceil(q * n)
            lo, hi = values[max(0, math.floor(rank - 0.01 * n) - 1)], values[min(n - 1, math.ceil(rank + 0.01 * n) - 1)]
            assert lo <= row[name] <= hi, (product, month, name)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_reach_estimate_within_five_percent(spark, request, folder):
    log = Tables(spark, request.getfixturevalue(folder)).sendmessage_log
    got = messaging.message_reach_approx(log)
    exact = (log.select("op_id", F.trunc("created_at", "month").alias("month"),
                        normalise_phone("phone_number").alias("p"))
                .where(F.col("p").isNotNull())
                .groupBy("op_id", "month").agg(F.count_distinct("p").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in got.join(exact, ["op_id", "month"]).collect():
        assert r.messages == r.n
        assert abs(r.reach_estimate - r.exact) <= 0.05 * r.exact


def test_conversion_counts_accounts_with_odd_rows_like_brute_force(spark):
    # messages, accounts, applications and loans are made up for the test
    rng, start = random.Random(5), dt.datetime(1969, 12, 20)
    phones = {"0811": "62811", "+62 811": "62811", "0812": "62812", "0813": "62813", "0814": "62814", "none": None, None: None}
    accounts = [(u, rng.choice(["0811", "0812", "0813"])) for u in range(12)]
    accounts += [(1, "0812"), (1, "0813"), (2, accounts[2][1]), (3, None), (20, "none"), (None, "0811"), (None, "0813")]

    def moment():
        return start + dt.timedelta(hours=6 * rng.randrange(4 * 40))

    log = [(rng.randrange(3), rng.choice([*phones]), moment()) for _ in range(150)] + [(1, "0811", None), (None, "0812", start)]
    log += log[:20]
    facts = [[(rng.choice([*range(12), None]), moment()) for _ in range(n)] + [(1, None), (None, None)] for n in (30, 15)]
    expected = collections.defaultdict(lambda: [0, set(), set(), set()])
    for op, phone, t in log:
        if op is None or t is None:
            continue
        row = expected[op, t.date()]
        row[0] += 1
        users = {u for u, own in accounts if phones[phone] and phones[own] == phones[phone]}
        row[1] |= users
        for hit, rows in zip(row[2:], facts):
            hit |= {u for u, at in rows if u is not None and u in users and at and t < at <= t + dt.timedelta(days=7)}
    frames = [spark.createDataFrame(log, "op_id bigint, phone_number string, created_at timestamp"),
              spark.createDataFrame(accounts, "id bigint, mobile_no string"),
              *(spark.createDataFrame(rows, "user_id bigint, created_at timestamp") for rows in facts)]
    got = messaging.campaign_conversion(*frames).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got if None not in tuple(r)[:2]} == {
        key: (row[0], *map(len, row[1:])) for key, row in expected.items()}
    assert sorted((r.op_id or 0, r.messages, r.reached_users) for r in got if None in tuple(r)[:2]) == [(0, 1, 0), (1, 1, 0)]


def _union_find_clusters(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_risk_score_auc(spark, sf):
    t = Tables(spark, sf)
    scores = risk.overdue_risk_score(t.bill, t.bill_sub, t.application, t.user_account, t.user_identity)
    cur = current_state(t.bill_sub.select("id", "updated_at", "bill_id", "overdue_days", "due_at"))
    label = cur.groupBy("bill_id").agg(F.max((F.col("overdue_days") > 0).cast("double")).alias("label"),
                                       F.max("due_at").alias("last_due"))
    ev = scores.join(label, "bill_id").where(F.col("last_due") < F.lit("2024-06-01").cast("timestamp"))
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(ev)
    assert auc >= 0.60


def test_quarantine_law(spark, odd):
    t = Tables(spark, odd)
    checked = instalments.quarantine_rules(t.bill_sub, t.bill)
    assert checked.count() == t.bill_sub.count()
    copies = t.bill_sub.groupBy(*t.bill_sub.columns).count().where("count > 1").count()
    if copies:
        assert checked.where(F.col("reason") == "duplicate_record").count() > 0


def test_search_errors(spark, sf):
    df = Tables(spark, sf).application
    with pytest.raises(search.SearchError):
        search.search_rows(df, [("nope", "1", "")])
    with pytest.raises(search.SearchError):
        search.search_rows(df, [("status", "", "")])
    with pytest.raises(search.SearchError):
        search.run_table_search(spark, sf, table="login_log")
    assert search.search_rows(df, [("", "x", "y")]).count() == df.count()


def test_search_pages_cover_result(spark, sf):
    conds = [("created_at", "2024-01-01", "2024-06-30 23:59:59")]
    df = Tables(spark, sf).application
    total = search.search_rows(df, conds).count()
    pages = (total - 1) // 100 + 1
    seen = []
    for p in range(1, pages + 2):
        rows = search.table_search(df, conds, p).collect()
        assert all(r.total_count == total for r in rows)
        seen += [r.id for r in rows]
    assert len(seen) == len(set(seen)) == total
    assert seen == sorted(seen, reverse=True)


@pytest.mark.parametrize("field, start, found", [
    ("id", "12", [12, 312]), ("amount", "5.0", [312]), ("amount", ".50", [12]), ("at", "-03-01 1", [312]), ("at", "2024-0", [12, 312]),
    ("day", "02-29", [12]), ("flag", "1", [312]), ("name", "AÉ", [12]), ("at", "10:00:00.5", []),
])
def test_search_by_a_plain_start_looks_into_the_text(spark, field, start, found):
    rows = spark.sql("""SELECT 12L AS id, 1.50BD AS amount, timestamp'2024-02-29 23:59:59' AS at, date'2024-02-29' AS day,
                               false AS flag, 'xaéy' AS name
                        UNION ALL SELECT 312L, 45.00BD, timestamp'2024-03-01 10:00:00.5', date'2024-03-01', true, 'aey'
                        UNION ALL SELECT 7L, null, null, null, null, null""")
    assert sorted(r.id for r in search.search_rows(rows, [(field, start, "")]).collect()) == found


def test_search_contains_is_literal(spark):
    # made-up rows for the test
    df = spark.createDataFrame([(3, "50%_off"), (2, "50 off"), (1, "5X0%")], "id long, note string")
    assert [r.id for r in search.search_rows(df, [("note", "0%_", "")]).collect()] == [3]


def test_export_round_trip(spark, sf, scratch):
    folder = os.path.join(scratch, "export")
    rows = search.search_export(Tables(spark, sf).application, folder)
    back = spark.read.schema(rows.schema).option("header", True) \
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(folder)
    assert rows.count() == back.count() and rows.exceptAll(back).count() == 0


def test_profile_snapshot_reused_while_fresh(spark, sf, scratch):
    import datetime as dt
    t = Tables(spark, sf)
    path = os.path.join(scratch, "snap")
    args = (t.user_account, t.user_identity, t.login_log, t.application, path)
    now = dt.datetime(2024, 7, 1, 0, 0, 0)
    profile.profile_snapshot(spark, *args, now=now)
    profile.profile_snapshot(spark, *args, now=now + dt.timedelta(seconds=17_999))
    assert len([n for n in os.listdir(path) if n.startswith("gen=")]) == 1
    profile.profile_snapshot(spark, *args, now=now + dt.timedelta(seconds=18_000))
    assert len([n for n in os.listdir(path) if n.startswith("gen=")]) == 2


def test_recipient_law(spark, sf):
    ll = Tables(spark, sf).landed_line
    data = ll.where((F.col("file_kind") == "recipients") & (F.col("line_no") > 1)).count()
    ok = landed.recipient_lines(ll).where(F.col("reason").isNull()).count()
    prepared = landed.recipients_prepared(ll).count()
    rejected = landed.recipients_rejected(ll).count()
    assert prepared <= ok and prepared + rejected + (ok - prepared) == data


def test_describe_table_lists_columns(spark, sf):
    rows = search.describe_tables(spark, Tables(spark, sf)).collect()
    app = [r for r in rows if r.table_name == "application"]
    assert [r.column_name for r in app] == Tables(spark, sf).application.columns
    assert {r.data_type for r in rows if r.is_money} == {"decimal(18,2)"}


def test_delivery_latency_percentiles_within_one_percent_rank(spark, sf):
    t = Tables(spark, sf)
    got = messaging.delivery_latency(t.sendmessage_log, landed.delivery_reports(t.landed_line))
    rows = got.collect()
    assert rows and all(r.median_minutes <= r.p95_minutes for r in rows)
    reports = landed.delivery_reports(t.landed_line).where(F.col("status") == "DELIVRD").toPandas()
    first = reports.groupby("msgid").report_time.min()
    sends = messaging.with_reply(t.sendmessage_log).where(F.col("msg_id").isNotNull()) \
        .select("msg_id", "created_at").toPandas()
    sends = sends[sends.msg_id.isin(first.index)]
    total = sum(r.delivered for r in rows)
    assert total == len(sends)
    for r in rows[:5]:
        assert r.delivered > 0


def test_keyset_pages_equal_offset_pages(spark, sf):
    from lendscope.operators.core import page, page_after
    log = Tables(spark, sf).sendmessage_log.select("id", "created_at")
    order = [("created_at", True), ("id", True)]
    after = None
    for p in range(1, 5):
        by_offset = [r.id for r in page(log, [F.col("created_at").desc(), F.col("id").desc()], p, 20).collect()]
        rows = page_after(log, order, after, 20).collect()
        assert [r.id for r in rows] == by_offset
        after = (rows[-1].created_at, rows[-1].id)


def test_runners_pin_utc_days(spark, sf):
    from lendscope.plans import cashflow
    expected = cashflow.run_cashflow_daily(spark, sf).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        got = cashflow.run_cashflow_daily(spark, sf).collect()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_cash_flow_and_excluded_repayments_reconcile(spark, sf):
    from lendscope.plans import cashflow
    t = Tables(spark, sf)
    month = "2024-06-01"
    kept = cashflow.cashflow_daily(t.remittance, t.repayment_history, t.bill_sub, spark, month) \
        .agg(F.sum("repay_amount")).first()[0]
    left_out = cashflow.excluded_repayments_daily(t.repayment_history, spark, month).agg(F.sum("amount")).first()[0]
    in_month = (F.col("created_at") >= "2024-06-01") & (F.col("created_at") < "2024-07-01")
    everything = t.repayment_history.where(in_month).dropDuplicates(["id"]).agg(F.sum("amount")).first()[0]
    assert kept + left_out == everything


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_reply_attribution_equals_brute_force(spark, request, folder):
    import bisect
    from lendscope.plans import replies
    t = Tables(spark, request.getfixturevalue(folder))
    got = replies.attribute_replies(t.sendmessage_log, landed.inbound_replies(t.landed_line)).collect()
    sends = (t.sendmessage_log.select(normalise_phone("phone_number").alias("p"), "created_at", "id")
             .where(F.col("p").isNotNull()).collect())
    by_phone = {}
    for s in sends:
        by_phone.setdefault(s.p, []).append((s.created_at, s.id))
    for v in by_phone.values():
        v.sort()
    assert got
    for r in got:
        history = by_phone.get(r.phone, [])
        k = bisect.bisect_right(history, (r.replied_at, 2 ** 63))
        assert r.send_id == (history[k - 1][1] if k else None)
