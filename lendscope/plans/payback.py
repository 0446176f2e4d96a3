"""Money lent and returned: payback by acquisition channel, and what the next days should bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import clean_label, month_start, utc_day
from lendscope.operators.core import as_date, current_state, day_range, midnight
from lendscope.plans.cashflow import MONEY, PAID_OUT, REVERSAL_TYPES
from lendscope.sources.tables import Tables

#: Payments are learned and forecast from this many days before to this many days after the due day.
EARLIEST, LATEST = -60, 120
FORECAST_DAYS = 30


def _received(repayments: DataFrame) -> DataFrame:
    """Money that came in, each repayment once; its copies are equal in all columns."""
    return repayments.where(~F.col("history_type").isin(*REVERSAL_TYPES)).distinct()


def _months_between(later: str, earlier: str) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def channel_payback_curve(accounts: DataFrame, remittance: DataFrame, repayments: DataFrame,
                          end="2024-07-01") -> DataFrame:
    """Per registration month, channel and months since: money lent and returned up to then.

    Money is added up per account and month before it meets the accounts, and
    the running totals are taken over one row per month of a group.
    """
    last = as_date(end)
    members = accounts.select(F.col("id").alias("user_id"), month_start("created_at").alias("month"),
                              clean_label("channel").alias("channel"))
    paid = remittance.where(F.col("status") == PAID_OUT).select(
        "user_id", "created_at", F.col("amount").alias("paid_out"), F.lit(0).cast("decimal(18,2)").alias("received"))
    back = _received(repayments).select(
        "user_id", "created_at", F.lit(0).cast("decimal(18,2)").alias("paid_out"), F.col("amount").alias("received"))
    monthly = (paid.unionByName(back).where(F.col("created_at") < midnight(last))
                   .groupBy("user_id", month_start("created_at").alias("moved"))
                   .agg(F.sum("paid_out").alias("paid_out"), F.sum("received").alias("received")))
    since = F.greatest(_months_between("moved", "month"), F.lit(0)).alias("months_since")
    moved = (monthly.join(members, "user_id").groupBy("month", "channel", since)
                    .agg(F.sum("paid_out").alias("_out"), F.sum("received").alias("_in")))
    groups = (members.where(F.col("month") < F.lit(last)).groupBy("month", "channel")
                     .agg(F.count(F.lit(1)).alias("accounts")).withColumn("_end", F.lit(last)))
    spine = groups.select("month", "channel", "accounts",
                          F.explode(F.sequence(F.lit(0), _months_between("_end", "month") - 1)).alias("months_since"))
    upto = Window.partitionBy("month", "channel").orderBy("months_since")
    rows = spine.join(moved, ["month", "channel", "months_since"], "left").select(
        "month", "channel", "months_since", "accounts",
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast(MONEY).alias(name) for c, name in (("_out", "paid_out"),
                                                                                           ("_in", "received"))])
    payback = F.when(F.col("paid_out") == 0, F.lit(0.0)).otherwise(
        F.col("received").cast("double") / F.col("paid_out").cast("double"))
    return rows.withColumn("payback", payback)


def repayment_forecast(bill_sub: DataFrame, repayments: DataFrame, spark: SparkSession,
                       start="2024-06-01") -> DataFrame:
    """Money expected on each of the next 30 days from the instalments made before ``start``.

    For each kind of instalment (its stage) and each day around the due day,
    past payments give the share of the amount that comes in on that day.
    These shares are applied to all instalments on the books.  Only facts
    known before ``start`` are used.
    """
    start = as_date(start)
    known = (current_state(bill_sub.select("id", "updated_at", "stage_num", "principal", "interest", "created_at", "due_at"))
             .where(F.col("created_at") < midnight(start))
             .select("id", F.coalesce("stage_num", F.lit(0)).alias("stage"), utc_day("due_at").alias("due"),
                     utc_day("created_at").alias("made"), (F.col("principal") + F.col("interest")).alias("amount")))
    payments = _received(repayments).where(F.col("created_at") < midnight(start)).select(
        F.col("bill_sub_id").alias("id"), utc_day("created_at").alias("paid"), F.col("amount").alias("money"))
    # Term and due day decide on which days an instalment could be paid, so both are kept.
    books = known.groupBy("stage", "due", F.date_diff("due", "made").alias("term")).agg(F.sum("amount").alias("amount"))
    offsets = F.explode(F.sequence(F.greatest(F.lit(EARLIEST), -F.col("term")), F.lit(LATEST))).alias("offset")
    days = (books.where(F.col("term") >= -LATEST).select("stage", "due", "amount", offsets)
                 .withColumn("day", F.date_add("due", F.col("offset"))))
    exposed = days.where(F.col("day") < F.lit(start)).groupBy("stage", "offset").agg(F.sum("amount").alias("amount"))
    came = (payments.join(known, "id").groupBy("stage", F.date_diff("paid", "due").alias("offset"))
                    .agg(F.sum("money").alias("money")))
    shares = exposed.join(came, ["stage", "offset"]).where(F.col("amount") > 0).select(
        "stage", "offset", (F.col("money").cast("double") / F.col("amount").cast("double")).alias("share"))
    end = start + dt.timedelta(days=FORECAST_DAYS)
    expected = (days.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).join(shares, ["stage", "offset"])
                    .groupBy("day").agg(F.sum(F.col("amount").cast("double") * F.col("share")).alias("expected")))
    return day_range(spark, start, end).join(expected, "day", "left").select(
        "day", F.greatest(F.coalesce("expected", F.lit(0.0)), F.lit(0.0)).alias("expected_amount"))


# ------------------------------------------------------------------ runners

def run_channel_payback_curve(spark: SparkSession, source_dir: str, end="2024-07-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return channel_payback_curve(t.user_account, t.remittance, t.repayment_history, end)


def run_repayment_forecast(spark: SparkSession, source_dir: str, start="2024-06-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return repayment_forecast(t.bill_sub, t.repayment_history, spark, start)
