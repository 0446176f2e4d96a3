"""Portfolio at risk over every mix of segments, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import clean_label
from lendscope.operators.core import current_state
from lendscope.plans.dpd import product_of
from lendscope.sources.tables import Tables

MONEY = "decimal(38,2)"
LATE_DAYS = 30
SEGMENTS = ("app_name", "channel", "borrower", "product")


def portfolio_at_risk(bill_sub: DataFrame, bill: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open principal, and the part on loans with an instalment over 30 days late, per mix of segments.

    Segments that a row sums over are null; a value that is missing in the data is 'none'.
    """
    state = current_state(bill_sub.select("id", "updated_at", "bill_id", "user_id", "stage_num", "principal", "principal_paid",
                                          "overdue_days", "finished_at"))
    # One row per loan, account and product before anything is joined.
    parts = (state.where("finished_at is null").groupBy("bill_id", "user_id", product_of().alias("product"))
                  .agg(F.sum(F.col("principal") - F.col("principal_paid")).alias("outstanding"),
                       F.max("overdue_days").alias("late")))
    late = parts.groupBy("bill_id").agg((F.max("late") > LATE_DAYS).alias("is_late"))
    first = F.col("is_first_success_loan")
    borrower = F.when(first, "first").when(~first, "returning").otherwise("none")
    loans = bill.select(F.col("id").alias("bill_id"), clean_label("app_name").alias("app_name"), borrower.alias("borrower"))
    channels = accounts.select(F.col("id").alias("user_id"), clean_label("channel").alias("channel"))
    rows = (parts.join(late, "bill_id").join(loans, "bill_id", "left").join(channels, "user_id", "left")
                 .fillna("none", ["app_name", "borrower", "channel"]))
    at_risk = F.sum(F.when(F.col("is_late"), F.col("outstanding")).otherwise(0)).cast(MONEY)
    mixes = rows.cube(*SEGMENTS).agg(F.count_distinct("bill_id").alias("loans"),
                                     F.sum("outstanding").cast(MONEY).alias("outstanding"), at_risk.alias("at_risk"))
    par = F.when(F.col("outstanding") == 0, 0.0).otherwise(F.col("at_risk").cast("double") / F.col("outstanding").cast("double"))
    return mixes.withColumn("par", par)


def run_portfolio_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return portfolio_at_risk(t.bill_sub, t.bill, t.user_account)
