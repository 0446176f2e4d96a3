"""Debt collectors: what each has to collect, and what each has recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import amount_due, paid_total, trunc_scaled, utc_day
from lendscope.operators.core import as_date, current_state, latest_per_key, next_month, order_key, snapshot_changes
from lendscope.plans.cashflow import MONEY, REVERSAL_TYPES, _in_range
from lendscope.sources.tables import Tables


def collector_worklist(bill_sub: DataFrame, assignments: DataFrame, accounts: DataFrame,
                       repayments: DataFrame) -> DataFrame:
    """Per collector and borrower: the open overdue instalments, what is owed and the last payment.

    An instalment is with the collector it was last given to; those without
    one come under a null collector.
    """
    state = current_state(bill_sub.select("id", "updated_at", "user_id", "principal", "late_fee", "principal_paid",
                                          "interest_paid", "late_fee_paid", "overdue_days", "finished_at"))
    overdue = state.where(F.col("finished_at").isNull() & (F.col("overdue_days") > 0))
    current = latest_per_key(assignments, ["bill_sub_id"], ["assigned_at", "assignment_id"])
    work = (overdue.join(current.select(F.col("bill_sub_id").alias("id"), "collector_id"), "id", "left")
                   .groupBy("collector_id", "user_id")
                   .agg(F.count(F.lit(1)).alias("instalments"), F.max("overdue_days").alias("days_past_due"),
                        F.sum(amount_due()).cast(MONEY).alias("amount_due")))
    paid = (repayments.where(~F.col("history_type").isin(*REVERSAL_TYPES))
                      .groupBy("user_id").agg(F.max("created_at").alias("last_paid_at")))
    return (work.join(accounts.select(F.col("id").alias("user_id"), "mobile_no"), "user_id", "left")
                .join(paid, "user_id", "left")
                .select("collector_id", "user_id", "mobile_no", "instalments", "days_past_due", "amount_due",
                        "last_paid_at"))


def collector_recovery(bill_sub: DataFrame, assignments: DataFrame, month="2024-06-01") -> DataFrame:
    """Per settlement day and collector: overdue instalments settled and the money they brought.

    The credit goes to the collector who had the instalment when it was settled.
    """
    start = as_date(month)
    state = current_state(bill_sub.select("id", "updated_at", "principal_paid", "interest_paid", "late_fee_paid",
                                          "overdue_days", "finished_at"))
    recovered = (state.where((F.col("overdue_days") > 0) & _in_range("finished_at", start, next_month(start)))
                      .select("id", "finished_at", trunc_scaled(paid_total()).alias("amount")))
    before = ((F.col("bill_sub_id") == F.col("id")) & (F.col("assigned_at") <= F.col("finished_at")))
    credited = (recovered.join(assignments, before, "left").groupBy("id", "finished_at", "amount")
                         .agg(F.max_by("collector_id", order_key("assigned_at", "assignment_id")).alias("collector_id")))
    return (credited.groupBy(utc_day("finished_at").alias("day"), "collector_id")
                    .agg(F.count(F.lit(1)).alias("bomber_num"), F.sum("amount").alias("bomber_repay_amount")))


def collector_daily_load(bill_sub: DataFrame, assignments: DataFrame, start="2023-07-01", end="2024-07-01") -> DataFrame:
    """Per day in [start, end) and collector: overdue instalments and their principal at the end of the day.

    Only the last hand-over of a day counts, so an instalment's collectors are
    spans of days, which are cut to the days it was overdue.  Each span adds to its
    collector's load on its first day and takes it off on the day after its last;
    running sums over these few changes give every day's load.
    """
    first, stop = F.lit(as_date(start)), F.lit(as_date(end))
    state = current_state(bill_sub.select("id", "updated_at", "principal", "due_at", "finished_at"))
    overdue = state.select("id", "principal", F.greatest(utc_day("due_at"), first).alias("since"),
                           F.least(utc_day("finished_at"), stop).alias("until")).where("since < until")
    by_day = (assignments.groupBy(F.col("bill_sub_id").alias("id"), utc_day("assigned_at").alias("held_from"))
                         .agg(F.max_by("collector_id", order_key("assigned_at", "assignment_id")).alias("collector_id")))
    held = by_day.withColumn("held_until", F.lead("held_from").over(Window.partitionBy("id").orderBy("held_from")))
    nobody = by_day.groupBy("id").agg(F.min("held_from").alias("held_until")).withColumns(
        {"held_from": first, "collector_id": F.lit(None).cast("bigint")})
    spans = (overdue.join(held.unionByName(nobody), "id", "left")
                    .withColumns({"since": F.greatest("since", "held_from"), "until": F.least("until", "held_until")})
                    .where("since < until"))
    changes = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("n"), F.col("principal").alias("p")),
                      F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"), (-F.col("principal")).alias("p")))
    daily = (spans.select("collector_id", F.explode(changes).alias("c")).groupBy("collector_id", "c.day")
                  .agg(F.sum("c.n").alias("n"), F.sum("c.p").alias("p")))
    in_order = Window.partitionBy("collector_id").orderBy("day")
    load = daily.select("collector_id", F.col("day").alias("since"), F.lead("day").over(in_order).alias("until"),
                        F.sum("n").over(in_order).alias("instalments"), F.sum("p").over(in_order).cast(MONEY).alias("principal"))
    return (load.where("instalments > 0")
                .select(F.explode(F.sequence("since", F.date_sub("until", 1))).alias("day"), "collector_id", "instalments", "principal"))


def collector_handover(bill_sub: DataFrame, assignments: DataFrame, start="2024-06-24", end="2024-07-01") -> DataFrame:
    """Instalments that another collector, or none, holds at ``end`` than at ``start``, and why."""
    moments = [F.lit(str(t)).cast("timestamp") for t in (start, end)]
    order = order_key("assigned_at", "assignment_id")
    holders = assignments.groupBy(F.col("bill_sub_id").alias("id")).agg(*[
        F.max_by("collector_id", F.when(F.col("assigned_at") < t, order)).alias(f"holder_{k}") for k, t in enumerate(moments)])
    state = current_state(bill_sub.select("id", "updated_at", "due_at", "finished_at")).join(holders, "id")

    def held(k: int) -> DataFrame:
        t = moments[k]
        overdue = (F.col("due_at") < t) & (F.col("finished_at").isNull() | (F.col("finished_at") >= t))
        return (state.where(overdue & F.col(f"holder_{k}").isNotNull())
                     .select(F.col("id").alias("bill_sub_id"), F.col(f"holder_{k}").alias("collector_id"), "finished_at"))

    settled = F.col("old.finished_at") < moments[1]
    change = (F.when(F.col("change") == "inserted", "added").when(F.col("change") == "changed", "moved")
               .when(settled, "settled").otherwise("withdrawn"))
    return snapshot_changes(held(0), held(1), ["bill_sub_id"]).select(
        "bill_sub_id", change.alias("change"), F.col("old.collector_id").alias("old_collector_id"),
        F.col("new.collector_id").alias("new_collector_id"))


# ------------------------------------------------------------------ runners

def run_collector_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return collector_worklist(t.bill_sub, t.collector_assignment, t.user_account, t.repayment_history)


def run_collector_recovery(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return collector_recovery(t.bill_sub, t.collector_assignment, month)


def run_collector_daily_load(spark: SparkSession, source_dir: str, start="2023-07-01", end="2024-07-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return collector_daily_load(t.bill_sub, t.collector_assignment, start, end)


def run_collector_handover(spark: SparkSession, source_dir: str, start="2024-06-24", end="2024-07-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return collector_handover(t.bill_sub, t.collector_assignment, start, end)
