"""Whether campaigns bring loan applications that would not have come anyway.

Messaged accounts apply more often partly because they are newer or have
borrowed before.  So each is compared with accounts of the same age and number
of earlier applications that got no message in that month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import month_start, normalise_phone
from lendscope.operators.core import as_date
from lendscope.sources.tables import Tables

#: Accounts with this many earlier applications or more are one class.
MANY_APPLICATIONS = 2


def _months(start: dt.date, end: dt.date) -> list[dt.date]:
    first, last = start.year * 12 + start.month - 1, end.year * 12 + end.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(first, last)]


def campaign_lift(log: DataFrame, user_account: DataFrame, application: DataFrame,
                  start="2023-08-01", end="2024-06-01") -> DataFrame:
    """Per month in [start, end) and operator: messaged accounts, how many applied in the next month, and how many
    would have at the rate of comparable accounts without a message.

    Accounts whose class has no member without a message are left out.
    """
    start, end = as_date(start), as_date(end)
    months = F.lit(_months(start, end)).cast("array<date>")
    # A phone counts once per month and operator, however many messages it gets.
    phones = (log.where((F.col("created_at") >= F.lit(start).cast("timestamp"))
                        & (F.col("created_at") < F.lit(end).cast("timestamp")))
                 .select("op_id", month_start("created_at").alias("month"), normalise_phone("phone_number").alias("phone"))
                 .distinct())
    owners = user_account.select(F.col("id").alias("user_id"), normalise_phone("mobile_no").alias("phone"))
    reached = phones.join(owners, "phone").groupBy("user_id", "month").agg(F.collect_set("op_id").alias("operators"))

    # At most one entry per month for each account.
    applied = (application.groupBy("user_id", month_start("created_at").alias("applied_month"))
                          .agg(F.count(F.lit(1)).alias("n"))
                          .groupBy("user_id").agg(F.collect_list(F.struct("applied_month", "n")).alias("applied")))
    accounts = user_account.select(F.col("id").alias("user_id"), month_start("created_at").alias("registered"))
    before = F.aggregate(F.filter("applied", lambda a: a["applied_month"] < F.col("month")), F.lit(0).cast("long"),
                         lambda total, a: total + a["n"])
    responds = F.exists("applied", lambda a: a["applied_month"] == F.add_months("month", 1))
    panel = (accounts.join(applied, "user_id", "left")
                     .withColumn("month", F.explode(F.filter(months, lambda m: m > F.col("registered"))))
                     .select("user_id", "month", F.months_between("month", "registered").cast("int").alias("age"),
                             F.least(F.coalesce(before, F.lit(0)), F.lit(MANY_APPLICATIONS)).alias("earlier"),
                             F.coalesce(responds, F.lit(False)).alias("responds")))

    # Accounts without a message have no operator; from here on there are only counts.
    cells = (panel.join(reached, ["user_id", "month"], "left").withColumn("op_id", F.explode_outer("operators"))
                  .groupBy("month", "age", "earlier", "op_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("responds").alias("responding")))
    unmessaged = F.when(F.col("op_id").isNull(), F.col("responding") / F.col("n"))
    rated = (cells.withColumn("rate", F.max(unmessaged).over(Window.partitionBy("month", "age", "earlier")))
                  .where(F.col("op_id").isNotNull() & F.col("rate").isNotNull()))
    return (rated.groupBy("month", "op_id")
                 .agg(F.sum("n").alias("messaged"), F.sum("responding").alias("responded"),
                      F.sum(F.col("n") * F.col("rate")).alias("expected"))
                 .withColumn("lift", F.when(F.col("expected") > 0, F.col("responded") / F.col("expected"))))


def run_campaign_lift(spark: SparkSession, source_dir: str, start="2023-08-01", end="2024-06-01") -> DataFrame:
    t = Tables(spark, source_dir)
    return campaign_lift(t.sendmessage_log, t.user_account, t.application, start, end)
