"""Reply attribution: each inbound SMS reply is credited to the last message
sent to the same phone before it (an as-of join), per operator and day.

The as-of join runs in two levels so that no group is unbounded: per
(phone, hour) the last send is kept, and a window over each phone's hour
rows carries the last send of earlier hours; within an hour, a window over
that hour's sends and replies picks the last send at or before each reply.
A number messaged very often (the seed number) therefore spreads over one
partition per active hour instead of one partition for all its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import month_start, normalise_phone, utc_day
from lendscope.operators.core import order_key
from lendscope.plans.landed import inbound_replies
from lendscope.sources.tables import Tables

# Reply texts (trimmed, any case) that ask to stop receiving messages.
STOP_WORDS = ("stop", "berhenti", "unreg")


def attribute_replies(log: DataFrame, replies: DataFrame) -> DataFrame:
    """Every reply with a phone and time, with the operator, id and time of the last send before it."""
    sends = (log.select(normalise_phone("phone_number").alias("phone"), F.col("created_at").alias("t"),
                        "op_id", F.col("id").alias("send_id"))
                .where(F.col("phone").isNotNull()))
    asks = (replies.where(F.col("mobile").isNotNull() & F.col("mo_time").isNotNull())
                   .select(F.col("mobile").alias("phone"), F.col("mo_time").alias("t"), "file_name", "line_no",
                           "element_no", "msg"))
    # Few phones reply, so most messages are left out before anything is sorted.
    sends = sends.join(asks.select("phone").distinct(), "phone", "left_semi")
    send_struct = F.struct(F.col("t").alias("sent_at"), "op_id", "send_id")
    send_type = sends.select(send_struct.alias("s")).schema["s"].dataType
    # level 1: the last send of each (phone, hour), carried forward over the phone's hour rows
    hourly = (sends.groupBy("phone", F.date_trunc("hour", "t").alias("hour"))
                   .agg(F.max_by(send_struct, order_key("t", "send_id")).alias("last_send")))
    reply_hours = asks.select("phone", F.date_trunc("hour", "t").alias("hour")).distinct()
    hours = (hourly.unionByName(reply_hours.withColumn("last_send", F.lit(None).cast(send_type)))
                   .groupBy("phone", "hour").agg(F.max("last_send").alias("last_send")))
    before = Window.partitionBy("phone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carry = hours.select("phone", "hour", F.last("last_send", ignorenulls=True).over(before).alias("carry"))
    # level 2: within each (phone, hour), the last send at or before each reply
    events = (sends.select("phone", "t", F.lit(0).alias("kind"), send_struct.alias("send"),
                           F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
                           F.lit(None).cast("int").alias("element_no"), F.lit(None).cast("string").alias("msg"))
              .unionByName(asks.select("phone", "t", F.lit(1).alias("kind"),
                                       F.lit(None).cast(send_type).alias("send"),
                                       "file_name", "line_no", "element_no", "msg"))
              .withColumn("hour", F.date_trunc("hour", "t")))
    # sends before replies at the same second, and the greatest send id last among equal times
    upto = (Window.partitionBy("phone", "hour").orderBy("t", "kind", F.col("send.send_id"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (events.withColumn("same_hour", F.last("send", ignorenulls=True).over(upto))
                    .where(F.col("kind") == 1))
    joined = within.join(carry, ["phone", "hour"], "left")
    last = F.coalesce("same_hour", "carry")
    return joined.select("file_name", "line_no", "element_no", "phone", F.col("t").alias("replied_at"), "msg",
                         last["op_id"].alias("op_id"), last["send_id"].alias("send_id"),
                         last["sent_at"].alias("sent_at"))


def reply_attribution(log: DataFrame, replies: DataFrame) -> DataFrame:
    """Per operator and reply day: replies credited to the operator's messages, stop requests, and
    the median minutes from the message to the reply."""
    attributed = attribute_replies(log, replies).where(F.col("op_id").isNotNull())
    minutes = (F.unix_seconds("replied_at") - F.unix_seconds("sent_at")) / F.lit(60.0)
    stop = F.lower(F.trim("msg")).isin(*STOP_WORDS)
    return (attributed.groupBy("op_id", utc_day("replied_at").alias("day"))
                      .agg(F.count(F.lit(1)).alias("replies"), F.count_if(stop).alias("stop_replies"),
                           F.percentile_approx(minutes, 0.5, 10000).alias("median_minutes"))
                      .orderBy("op_id", "day"))


def run_reply_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reply_attribution(t.sendmessage_log, inbound_replies(t.landed_line))


def stop_replies(replies: DataFrame) -> DataFrame:
    """Replies by which a phone asks for no more messages."""
    # A phone of zeros only has no digits left before its prefix, so it names nobody.
    return replies.where(F.col("msg").rlike(r"(?i)^\s*(stop|berhenti)\s*$") & (F.col("mobile") != "62"))


def inbound_optout(log: DataFrame, replies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per operator, month and account: the phone that asked to stop after a message, and when it first did."""
    stops = (attribute_replies(log, stop_replies(replies)).where(F.col("op_id").isNotNull())
             .groupBy("op_id", month_start("replied_at").alias("month"), "phone")
             .agg(F.min("replied_at").alias("first_stop_at")))
    owners = accounts.select(F.col("id").alias("user_id"), normalise_phone("mobile_no").alias("phone"))
    return stops.join(owners, "phone").select("op_id", "month", "user_id", "phone", "first_stop_at")


def run_inbound_optout(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return inbound_optout(t.sendmessage_log, inbound_replies(t.landed_line), t.user_account)
