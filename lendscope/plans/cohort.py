"""Due-date cohorts of first and returning borrowers, and collections recovery.

Amounts are reported in units of 14,000 rupiah, truncated toward zero; the
cohort truncates group sums, recovery truncates each instalment before
summing — both orders are kept as the reports define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import app_label, paid_total, ratio_half_up, total_due, trunc_scaled, utc_day
from lendscope.operators.core import as_date, current_state, day_range, earliest_per_key, next_month, with_segments
from lendscope.plans.cashflow import _in_range
from lendscope.sources.tables import Tables

APPS = ("app_alpha", "app_beta")
FLAGS = (False, True)
# Columns of the current-state instalments shared by cohort and recovery, so
# both branches of one plan reuse a single shuffle of bill_sub.
_COHORT_COLUMNS = ["id", "updated_at", "bill_id", "user_id", "principal", "interest_paid", "late_fee",
                   "principal_paid", "late_fee_paid", "overdue_days", "due_at", "finished_at"]


def _with_flag(instalments: DataFrame, bill: DataFrame) -> DataFrame:
    flags = bill.select(F.col("id").alias("bill_id"), "is_first_success_loan")
    return (instalments.join(flags, "bill_id", "inner")
                       .where(F.col("is_first_success_loan").isNotNull()))


def _cohort_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    on_time = F.coalesce(F.col("finished_at") <= F.col("due_at"), F.lit(False))
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bills_due"),
        F.count_if(on_time).alias("on_time_count"),
        F.sum(total_due()).alias("_s1"),
        F.sum(F.when(on_time, paid_total()).otherwise(F.lit(0))).alias("_s2"),
    )
    return agg.select(*keys, "bills_due", "on_time_count",
                      trunc_scaled("_s1").alias("all_amount"), trunc_scaled("_s2").alias("repay_amount"))


def _finish(spine: DataFrame, agg: DataFrame, keys: list[str]) -> DataFrame:
    out = spine.join(agg, keys, "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ("bills_due", "on_time_count", "all_amount", "repay_amount")}
    return out.select(*keys, z["bills_due"].alias("bills_due"), z["on_time_count"].alias("on_time_count"),
                      z["all_amount"].alias("all_amount"), z["repay_amount"].alias("repay_amount"),
                      (z["bills_due"] - z["on_time_count"]).alias("overdue_count"),
                      (z["all_amount"] - z["repay_amount"]).alias("due_amount"))


def due_cohort(bill_sub: DataFrame, bill: DataFrame, spark: SparkSession, month="2024-06-01") -> DataFrame:
    """Per due day of a month and first-loan flag: instalments due, paid on time, amounts."""
    start = as_date(month)
    end = next_month(start)
    cur = current_state(bill_sub.select(*_COHORT_COLUMNS))
    rows = _with_flag(cur.where(_in_range("due_at", start, end)), bill).withColumn("day", utc_day("due_at"))
    keys = ["day", "is_first_success_loan"]
    spine = with_segments(day_range(spark, start, end), "is_first_success_loan", FLAGS)
    return _finish(spine, _cohort_measures(rows, keys), keys).orderBy(*keys)


def identity_app(user_identity: DataFrame) -> DataFrame:
    """Each user's app from their earliest identity record (created_at, then id)."""
    first = earliest_per_key(user_identity.select("user_id", "created_at", "id", "app_name"),
                             ["user_id"], ["created_at", "id"])
    return first.select("user_id", app_label("app_name").alias("app_name")).where(F.col("app_name").isin(*APPS))


def due_cohort_by_app(bill_sub: DataFrame, bill: DataFrame, user_identity: DataFrame,
                      spark: SparkSession, month="2024-06-01") -> DataFrame:
    """Due-date cohort per app (from the borrower's first identity record) and flag."""
    start = as_date(month)
    end = next_month(start)
    cur = current_state(bill_sub.select(*_COHORT_COLUMNS))
    rows = (_with_flag(cur.where(_in_range("due_at", start, end)), bill)
            .join(identity_app(user_identity), "user_id", "inner")
            .withColumn("day", utc_day("due_at")))
    keys = ["day", "is_first_success_loan", "app_name"]
    spine = with_segments(with_segments(day_range(spark, start, end), "is_first_success_loan", FLAGS),
                          "app_name", APPS)
    return _finish(spine, _cohort_measures(rows, keys), keys).orderBy(*keys)


def collections_recovery(bill_sub: DataFrame, bill: DataFrame, spark: SparkSession,
                         month="2024-06-01", borrower_app: DataFrame | None = None) -> DataFrame:
    """Money recovered per settlement day from overdue instalments, against the cohort's unpaid amount.

    With ``borrower_app`` (user_id, app_name) the rows are split by app, and
    instalments of borrowers that it lacks are left out.

    One scan and one join feed both sides: every flagged instalment becomes
    up to two events, one on its due day (cohort) and one on its settlement
    day (recovery), and a single aggregation per (day, flag) computes both.
    """
    start = as_date(month)
    end = next_month(start)
    cur = current_state(bill_sub.select(*_COHORT_COLUMNS))
    due_in = _in_range("due_at", start, end)
    recovered = (F.col("overdue_days") > 0) & _in_range("finished_at", start, end)
    rows = _with_flag(cur.where(due_in | recovered), bill)
    keys = ["day", "is_first_success_loan"]
    spine = with_segments(day_range(spark, start, end), "is_first_success_loan", FLAGS)
    if borrower_app is not None:
        rows = rows.join(borrower_app, "user_id", "inner")
        keys = [*keys, "app_name"]
        spine = with_segments(spine, "app_name", APPS)
    events = rows.select("*", F.explode(F.array(
        F.struct(F.lit("due").alias("kind"), utc_day("due_at").alias("day"), due_in.alias("keep")),
        F.struct(F.lit("recovered").alias("kind"), utc_day("finished_at").alias("day"), recovered.alias("keep"))
    )).alias("_e")).where("_e.keep").select("*", F.col("_e.kind").alias("kind"), F.col("_e.day").alias("day"))
    is_due, is_rec = F.col("kind") == "due", F.col("kind") == "recovered"
    on_time = F.coalesce(F.col("finished_at") <= F.col("due_at"), F.lit(False))
    agg = events.groupBy(*keys).agg(
        F.count_if(is_due).alias("bills_due"),
        F.count_if(is_due & on_time).alias("on_time_count"),
        F.sum(F.when(is_due, total_due()).otherwise(F.lit(0))).alias("_s1"),
        F.sum(F.when(is_due & on_time, paid_total()).otherwise(F.lit(0))).alias("_s2"),
        F.count_if(is_rec).alias("bomber_num"),
        F.sum(F.when(is_rec, trunc_scaled(paid_total())).otherwise(F.lit(0))).alias("bomber_repay_amount"))
    out = spine.join(agg, keys, "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ("bills_due", "on_time_count", "bomber_num", "bomber_repay_amount")}
    all_amount = F.coalesce(trunc_scaled("_s1"), F.lit(0))
    repay_amount = F.coalesce(trunc_scaled("_s2"), F.lit(0))
    due_amount = (all_amount - repay_amount).cast("bigint")
    return out.select(
        *keys, (z["bills_due"] - z["on_time_count"]).alias("overdue_count"), due_amount.alias("due_amount"),
        z["bomber_num"].alias("bomber_num"), z["bomber_repay_amount"].alias("bomber_repay_amount"),
    ).withColumn("comeback_money_rate", ratio_half_up("bomber_repay_amount", "due_amount", 1, 3).cast("double")
    ).orderBy(*keys)


# ------------------------------------------------------------------ runners

def run_due_cohort(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return due_cohort(t.bill_sub, t.bill, spark, month)


def run_due_cohort_by_app(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return due_cohort_by_app(t.bill_sub, t.bill, t.user_identity, spark, month)


def run_collections_recovery(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return collections_recovery(t.bill_sub, t.bill, spark, month)


def run_collections_recovery_by_app(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    """Collections recovery split by the app of the borrower's first identity record."""
    t = Tables(spark, source_dir)
    return collections_recovery(t.bill_sub, t.bill, spark, month, identity_app(t.user_identity))
