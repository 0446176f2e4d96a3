"""Daily cash flow and running totals of money paid out, repaid and outstanding.

Facts are reduced to one row per day first; gap filling and running sums
then work on those daily rows only, so the single ordered window over all
days handles one row per calendar day whatever the fact volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import amount_due, utc_day
from lendscope.operators.core import as_date, current_state, day_range, midnight, next_month
from lendscope.plans.running_totals import RunningTotals
from lendscope.session import store_dir
from lendscope.sources.tables import Tables

MONEY = "decimal(38,2)"
REVERSAL_TYPES = (1, 4)
PAID_OUT = 2


def _in_range(c: str, start, end):
    cond = F.col(c) < midnight(end)
    if start is not None:
        cond = cond & (F.col(c) >= midnight(start))
    return cond


def cashflow_daily(remittance: DataFrame, repayment_history: DataFrame, bill_sub: DataFrame,
                   spark: SparkSession, month="2024-06-01") -> DataFrame:
    """Per day of one month: payouts, repayments (reversals excluded) and overdue amounts due."""
    start = as_date(month)
    end = next_month(start)
    remit = (remittance.where(_in_range("created_at", start, end) & (F.col("status") == PAID_OUT))
                       .groupBy(utc_day("created_at").alias("day"))
                       .agg(F.count(F.lit(1)).alias("remit_num"), F.sum("amount").alias("remit_amount")))
    repay = (repayment_history.where(_in_range("created_at", start, end)
                                     & ~F.col("history_type").isin(*REVERSAL_TYPES))
                              .select("id", "created_at", "amount")
                              .dropDuplicates(["id"])
                              .groupBy(utc_day("created_at").alias("day"))
                              .agg(F.count(F.lit(1)).alias("repay_num"), F.sum("amount").alias("repay_amount")))
    cur = current_state(bill_sub.select("id", "updated_at", "overdue_days", "due_at", "principal",
                                        "interest_paid", "late_fee", "principal_paid", "late_fee_paid"))
    due = (cur.where((F.col("overdue_days") > 0) & _in_range("due_at", start, end))
              .groupBy(utc_day("due_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("due_num"), F.sum(amount_due()).alias("due_amount")))
    days = day_range(spark, start, end)
    out = days.join(remit, "day", "left").join(repay, "day", "left").join(due, "day", "left")
    return out.select(
        "day",
        F.coalesce("remit_num", F.lit(0)).cast("bigint").alias("remit_num"),
        F.coalesce("remit_amount", F.lit(0)).cast(MONEY).alias("remit_amount"),
        F.coalesce("repay_num", F.lit(0)).cast("bigint").alias("repay_num"),
        F.coalesce("repay_amount", F.lit(0)).cast(MONEY).alias("repay_amount"),
        F.coalesce("due_num", F.lit(0)).cast("bigint").alias("due_num"),
        F.coalesce("due_amount", F.lit(0)).cast(MONEY).alias("due_amount"),
    ).orderBy("day")


def daily_increments(remittance: DataFrame, repayment_history: DataFrame, bill_sub: DataFrame,
                     end) -> DataFrame:
    """Per creation day before ``end``: money paid out (any status), repaid (each id once)
    and still owed on instalments in current state."""
    remit = (remittance.where(_in_range("created_at", None, end))
                       .select(utc_day("created_at").alias("day"), F.col("amount").alias("remit"),
                               F.lit(None).cast(MONEY).alias("repay"), F.lit(None).cast(MONEY).alias("due")))
    repay = (repayment_history.where(_in_range("created_at", None, end))
                              .select("id", "created_at", "amount").dropDuplicates(["id"])
                              .select(utc_day("created_at").alias("day"), F.lit(None).cast(MONEY).alias("remit"),
                                      F.col("amount").alias("repay"), F.lit(None).cast(MONEY).alias("due")))
    cur = current_state(bill_sub.select("id", "updated_at", "created_at", "principal", "interest_paid",
                                        "late_fee", "principal_paid", "late_fee_paid"))
    due = (cur.where(_in_range("created_at", None, end))
              .select(utc_day("created_at").alias("day"), F.lit(None).cast(MONEY).alias("remit"),
                      F.lit(None).cast(MONEY).alias("repay"), amount_due().alias("due")))
    facts = remit.unionByName(repay).unionByName(due)
    return facts.groupBy("day").agg(
        F.coalesce(F.sum("remit"), F.lit(0)).alias("remit"),
        F.coalesce(F.sum("repay"), F.lit(0)).alias("repay"),
        F.coalesce(F.sum("due"), F.lit(0)).alias("due"),
    )


def cumulative_totals(remittance: DataFrame, repayment_history: DataFrame, bill_sub: DataFrame,
                      spark: SparkSession, start="2023-07-01", end="2024-07-01") -> DataFrame:
    """Running totals from the beginning of the data up to the end of each day in [start, end)."""
    s, e = as_date(start), as_date(end)
    daily = daily_increments(remittance, repayment_history, bill_sub, e)
    spine = day_range(spark, s, e).select("day", F.lit(True).alias("_wanted"))
    rows = (daily.join(spine, "day", "full")
                 .select("day", F.coalesce("_wanted", F.lit(False)).alias("_wanted"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("remit", "repay", "due")]))
    # One row per calendar day: the running window sees days, never fact rows.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = rows.select("day", "_wanted",
                      F.sum("remit").over(w).cast(MONEY).alias("sum_remit_amount"),
                      F.sum("repay").over(w).cast(MONEY).alias("sum_repay_amount"),
                      F.sum("due").over(w).cast(MONEY).alias("sum_due_amount"))
    return run.where("_wanted").drop("_wanted").orderBy("day")


def cumulative_totals_incremental(spark: SparkSession, remittance: DataFrame, repayment_history: DataFrame,
                                  bill_sub: DataFrame, table_path: str, as_of="2024-07-01") -> DataFrame:
    """Bring the stored totals up to the day before ``as_of`` from new records only; one row per day."""
    return RunningTotals(spark, table_path).update(remittance, repayment_history, bill_sub, as_of)


def excluded_repayments_daily(repayment_history: DataFrame, spark: SparkSession, month="2024-06-01") -> DataFrame:
    """Per day of one month and excluded history type (1, 4): the repayment rows the daily cash
    flow leaves out, counted once per id, so cash flow plus these equals all money received."""
    start = as_date(month)
    end = next_month(start)
    rows = (repayment_history.where(_in_range("created_at", start, end)
                                    & F.col("history_type").isin(*REVERSAL_TYPES))
                             .select("id", "created_at", "amount", "history_type")
                             .dropDuplicates(["id"]))
    agg = rows.groupBy(utc_day("created_at").alias("day"), "history_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    spine = day_range(spark, start, end).withColumn(
        "history_type", F.explode(F.array(*[F.lit(t) for t in REVERSAL_TYPES])))
    out = spine.join(agg, ["day", "history_type"], "left")
    return out.select("day", F.col("history_type").cast("int"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")).orderBy("day", "history_type")


# ------------------------------------------------------------------ runners

def run_cashflow_daily(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return cashflow_daily(t.remittance, t.repayment_history, t.bill_sub, spark, month)


def run_cumulative_totals(spark: SparkSession, source_dir: str, start="2023-07-01", end="2024-07-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return cumulative_totals(t.remittance, t.repayment_history, t.bill_sub, spark, start, end)


def run_cumulative_totals_incremental(spark: SparkSession, source_dir: str, as_of="2024-07-01") -> DataFrame:
    t = Tables(spark, source_dir)
    path = store_dir(spark, source_dir, "cumulative_totals")
    return cumulative_totals_incremental(spark, t.remittance, t.repayment_history, t.bill_sub, path, as_of)


def run_excluded_repayments_daily(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    return excluded_repayments_daily(Tables(spark, source_dir).repayment_history, spark, month)
