"""Payment reminders: one message per phone about the instalments that soon fall due.

Accounts that share a phone get one message between them, and phones that asked
for no more messages get none.  The messages are written as a recipients file,
the form in which bulk messages are uploaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import normalise_phone
from lendscope.operators.core import as_date, current_state
from lendscope.plans.instalments import accrued_due
from lendscope.plans.landed import inbound_replies
from lendscope.plans.profile import export_csv
from lendscope.plans.replies import stop_replies
from lendscope.session import checkpoint_root, store_dir
from lendscope.sources.tables import Tables

#: Filled with the amount and the first due day.
WORDING = "Tagihan Anda sebesar Rp %s jatuh tempo mulai %s. Abaikan jika sudah dibayar. Balas STOP untuk berhenti."


def reminder_recipients(bill_sub: DataFrame, user_account: DataFrame, replies: DataFrame,
                        day="2024-07-01", days: int = 3) -> DataFrame:
    """Per phone: open instalments due in the ``days`` days from ``day``, the first due time, what is owed, the message.

    Phones of fewer than 10 or more than 15 digits, and those that owe nothing, get no row.
    """
    day = as_date(day)
    start, end = (F.lit(d).cast("timestamp") for d in (day, day + dt.timedelta(days)))
    soon = current_state(bill_sub).where(F.col("finished_at").isNull() & (F.col("due_at") >= start) & (F.col("due_at") < end))
    owed = soon.select("user_id", "due_at", accrued_due(day)[1].alias("amount_due"))
    phones = (user_account.select(F.col("id").alias("user_id"), normalise_phone("mobile_no").alias("phone"))
                          .where(F.length("phone").between(10, 15)))
    stopped = stop_replies(replies).where(F.col("mo_time").isNull() | (F.col("mo_time") < start))
    content = F.format_string(WORDING, F.format_number("amount_due", 2), F.date_format("first_due_at", "yyyy-MM-dd"))
    return (owed.join(phones, "user_id")
                .join(stopped.select(F.col("mobile").alias("phone")).distinct(), "phone", "left_anti")
                .groupBy("phone").agg(F.count(F.lit(1)).alias("instalments"), F.min("due_at").alias("first_due_at"),
                                      F.sum("amount_due").cast("decimal(38,2)").alias("amount_due"))
                .where(F.col("amount_due") > 0).withColumn("content", content))


def write_recipients(reminders: DataFrame, folder: str) -> DataFrame:
    """Write phone and content as CSV with a header; returns the reminders written."""
    checkpoint_root(reminders.sparkSession)
    reminders = reminders.checkpoint()
    export_csv(reminders.select("phone", "content"), folder)
    return reminders


def run_reminder_recipients(spark: SparkSession, source_dir: str, day="2024-07-01", days: int = 3) -> DataFrame:
    t = Tables(spark, source_dir)
    reminders = reminder_recipients(t.bill_sub, t.user_account, inbound_replies(t.landed_line), day, days)
    return write_recipients(reminders, store_dir(spark, source_dir, "reminder_recipients"))
