"""SMS send-log jobs: log search and paging, supplier reply status, id time
decoding, reach estimates, delivery funnel and campaign conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import id_time, month_start, normalise_phone, utc_day
from lendscope.operators.core import page, page_after, total_pages, total_rows
from lendscope.plans.landed import DELIVERED, delivery_reports, report_rows
from lendscope.sources.tables import Tables

LOG_PAGE_SIZE = 20
CONVERSION_DAYS = 7


def _ts(v) -> F.Column:
    """A time given as text or datetime, read in the session's time zone unless it names its own."""
    return F.lit(str(v)).cast("timestamp")


def log_filter(log: DataFrame, phone=None, start=None, end=None, text=None) -> DataFrame:
    """Send-log rows matching the given filters; empty filters are ignored.

    Content matching is a case-insensitive substring test with wildcard
    characters taken literally.
    """
    cond = F.lit(True)
    if phone:
        cond = cond & (F.col("phone_number") == F.lit(phone))
    if start:
        cond = cond & (F.col("created_at") >= _ts(start))
    if end:
        cond = cond & (F.col("created_at") < _ts(end))
    if text:
        cond = cond & F.lower("content").contains(F.lit(text.lower()))
    return log.where(cond)


SEARCH_DEFAULTS = dict(phone=None, start="2024-06-01", end="2024-07-01", text="jatuh tempo")


def message_search(log: DataFrame, phone=None, start="2024-06-01", end="2024-07-01", text="jatuh tempo",
                   page_no: int = 1, size: int = LOG_PAGE_SIZE, after: tuple | None = None) -> DataFrame:
    """One page of matching messages, newest first, with the total count and page count.

    ``after`` = (created_at, id) of the last row already shown pages by key
    instead of by number, which stays cheap however deep the page is.
    """
    matches = log_filter(log, phone, start, end, text).select(
        "id", "phone_number", "content", "statu", "op_id", "created_at")
    if after is not None:
        rows = page_after(matches, [("created_at", True), ("id", True)], after, size)
    else:
        rows = page(matches, [F.col("created_at").desc(), F.col("id").desc()], page_no, size)
    counted = rows.withColumn("total_count", total_rows(matches))
    return counted.withColumn("total_page", total_pages(F.col("total_count"), size))


def message_page_info(log: DataFrame, phone=None, start="2024-06-01", end="2024-07-01", text="jatuh tempo",
                      page_no: int = 1, size: int = LOG_PAGE_SIZE) -> DataFrame:
    """Paging figures of a send-log search, as one row."""
    matches = log_filter(log, phone, start, end, text)
    counted = matches.agg(F.count(F.lit(1)).alias("total_count"))
    on_page = F.least(F.greatest(F.col("total_count") - F.lit((page_no - 1) * size), F.lit(0)), F.lit(size))
    return counted.select("total_count", total_pages(F.col("total_count"), size).alias("total_page"),
                          F.lit(page_no).cast("int").alias("page"), F.lit(size).cast("int").alias("page_size"),
                          on_page.cast("bigint").alias("rows_on_page"))


REPLY_SCHEMA = "code string, msgId string"


def with_reply(log: DataFrame) -> DataFrame:
    """Adds accepted / failed flags and the supplier message id of accepted sends.

    The reply is parsed with ``from_json``: text that is not a complete JSON
    object (empty, plain text, cut off) parses to nulls, so its code is null.
    A numeric code 0 reads as the text '0'.
    """
    is_object = F.coalesce(F.col("statu").rlike(r"^\s*\{"), F.lit(False))
    reply = F.when(is_object, F.from_json("statu", REPLY_SCHEMA))
    return (log.withColumn("_reply", reply)
               .withColumn("accepted", F.coalesce(F.col("_reply.code") == "0", F.lit(False)))
               .withColumn("failed", F.col("_reply.code").isNotNull() & (F.col("_reply.code") != "0"))
               .withColumn("msg_id", F.when(F.col("accepted") & (F.col("_reply.msgId") != ""),
                                            F.col("_reply.msgId")))
               .drop("_reply"))


def send_status_daily(log: DataFrame) -> DataFrame:
    rows = with_reply(log.select("op_id", "created_at", "statu"))
    agg = rows.groupBy(utc_day("created_at").alias("day"), "op_id").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if("accepted").alias("accepted"),
        F.count_if("failed").alias("failed"))
    return (agg.withColumn("unknown", F.col("sent") - F.col("accepted") - F.col("failed"))
               .orderBy("day", "op_id"))


def id_event_time(log: DataFrame) -> DataFrame:
    """Creation time decoded from each message id, and its drift from the stored time."""
    t = id_time("id")
    drift = F.call_function("div", F.unix_micros(t) - F.unix_micros("created_at"), F.lit(1000))
    return log.select("id", t.alias("id_time"), "created_at", drift.cast("bigint").alias("drift_ms"))


def message_reach_approx(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct phones reached per operator and month (HyperLogLog++)."""
    rows = (log.select("op_id", month_start("created_at").alias("month"),
                       normalise_phone("phone_number").alias("phone"))
               .where(F.col("phone").isNotNull()))
    return (rows.groupBy("op_id", "month")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.approx_count_distinct("phone", relative_error).cast("double").alias("reach_estimate"))
                .orderBy("op_id", "month"))


def message_delivery_funnel(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Per operator and send day: sent, accepted, reported back and delivered messages.

    ``reports`` may hold repeats: they are reduced to one row per msgid.
    Messages without an id get a key of their own that meets no report, so they
    never share a join key.
    """
    per_msg = reports.groupBy("msgid").agg(F.max(F.col("status") == DELIVERED).alias("_delivered"))
    sends = (with_reply(log.select("id", "op_id", "created_at", "statu")).withColumn("day", utc_day("created_at"))
             .withColumn("_key", F.coalesce("msg_id", F.concat(F.lit("no report for "), F.col("id").cast("string")))))
    agg = sends.join(per_msg, F.col("_key") == F.col("msgid"), "left").groupBy("op_id", "day").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if("accepted").alias("accepted"),
        F.count("msgid").alias("reported"), F.count_if("_delivered").alias("delivered"))
    rate = F.when(F.col("accepted") == 0, F.lit(0.0)).otherwise(
        F.col("delivered").cast("double") / F.col("accepted").cast("double"))
    return agg.withColumn("delivery_rate", rate).orderBy("op_id", "day")


def _period(day) -> F.Column:
    """Number of the ``CONVERSION_DAYS`` days that a day falls into."""
    return F.floor(F.unix_date(day) / F.lit(CONVERSION_DAYS))


def campaign_conversion(log: DataFrame, user_account: DataFrame, application: DataFrame,
                        bill: DataFrame) -> DataFrame:
    """Messaged account holders who applied for or received a loan within 7 days of a message.

    Messages are first reduced to (operator, day, phone) with their count and
    first and last send time, so a number messaged very often (the seed
    number) is one row per operator and day before any join.  For one such
    group the union of the windows (t, t + 7 days] is (first, last + 7 days].
    Time is cut into periods as long as a window, so a window ends in the
    period after its messages.  It reaches to the end of their own period and
    back to the start of the next, so the last application in the one and the
    first in the other tell whether there is any inside; likewise for loans.
    Only an account stored under several phones can be reached twice by one
    operator on one day, so only those are grouped by account to count once.
    """
    counts = log.groupBy("op_id", utc_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    per_phone = (log.select("op_id", utc_day("created_at").alias("day"), "created_at",
                            normalise_phone("phone_number").alias("phone"))
                    .where(F.col("phone").isNotNull())
                    .groupBy("op_id", "day", "phone")
                    .agg(F.min("created_at").alias("t_first"), F.max("created_at").alias("t_last")))
    same_user = Window.partitionBy("user_id")
    accounts = (user_account.select(F.col("id").alias("user_id"), normalise_phone("mobile_no").alias("phone"))
                            .where(F.col("phone").isNotNull())
                            .withColumn("several", F.min("phone").over(same_user) != F.max("phone").over(same_user))
                            .distinct())
    reached = per_phone.join(accounts, "phone", "inner").drop("phone")
    facts = (application.select("user_id", "created_at", F.lit("applied").alias("kind"))
             .unionByName(bill.select("user_id", "created_at", F.lit("funded").alias("kind")))
             .withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1))))
             .withColumn("period", _period(utc_day("created_at")) - F.col("_later")))

    def times(kind: str) -> list:
        of_kind = F.col("kind") == kind
        return [F.max(F.when(of_kind & (F.col("_later") == 0), F.col("created_at"))).alias(f"{kind}_last"),
                F.min(F.when(of_kind & (F.col("_later") == 1), F.col("created_at"))).alias(f"{kind}_next")]

    def hit(kind: str) -> F.Column:
        window_end = F.col("t_last") + F.expr(f"INTERVAL {CONVERSION_DAYS} DAYS")
        return (F.coalesce(F.col(f"{kind}_last") > F.col("t_first"), F.lit(False))
                | F.coalesce(F.col(f"{kind}_next") <= window_end, F.lit(False)))

    def users(c: str) -> F.Column:
        return F.sum(F.when(F.col("several"), F.least(F.col(c), F.lit(1))).otherwise(F.col(c))).alias(c)

    per_period = facts.groupBy(F.col("user_id").alias("borrower"), "period").agg(*times("applied"), *times("funded"))
    in_period = (F.col("user_id") == F.col("borrower")) & (_period("day") == F.col("period"))
    converted = (reached.join(per_period, in_period, "left")
                        .groupBy("op_id", "day", "several", F.when(F.col("several"), F.col("user_id")).alias("_user"))
                        .agg(F.count(F.lit(1)).alias("reached_users"), F.count_if(hit("applied")).alias("applied_users"),
                             F.count_if(hit("funded")).alias("funded_users"))
                        .groupBy("op_id", "day").agg(users("reached_users"), users("applied_users"), users("funded_users")))
    out = counts.join(converted, ["op_id", "day"], "left")
    return out.select("op_id", "day", F.col("messages").cast("bigint"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("reached_users", "applied_users", "funded_users")]).orderBy("op_id", "day")


# ------------------------------------------------------------------ runners

def _log(spark, source_dir):
    return Tables(spark, source_dir).sendmessage_log


def run_message_search(spark: SparkSession, source_dir: str, page_no: int = 1, **filters) -> DataFrame:
    args = {**SEARCH_DEFAULTS, **filters}
    return message_search(_log(spark, source_dir), page_no=page_no, **args)


def run_message_page_info(spark: SparkSession, source_dir: str, page_no: int = 1, **filters) -> DataFrame:
    args = {**SEARCH_DEFAULTS, **filters}
    return message_page_info(_log(spark, source_dir), page_no=page_no, **args)


def run_send_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return send_status_daily(_log(spark, source_dir))


def run_id_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return id_event_time(_log(spark, source_dir))


def run_message_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return message_reach_approx(_log(spark, source_dir))


def run_message_delivery_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return message_delivery_funnel(t.sendmessage_log, report_rows(t.landed_line))


def run_campaign_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return campaign_conversion(t.sendmessage_log, t.user_account, t.application, t.bill)


# ------------------------------------------------------------------ delivery latency

def delivery_latency(log: DataFrame, reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Minutes from send to delivery per carrier and send day: delivered count, median and 95th percentile.

    Each accepted message joins its earliest 'DELIVRD' report (reports are
    reduced to one row per msgid first); the percentiles are
    ``percentile_approx`` sketches, so a carrier-day with very many messages
    is never sorted in one task.
    """
    delivered = (reports.where((F.col("status") == DELIVERED) & F.col("report_time").isNotNull())
                        .groupBy("msgid")
                        .agg(F.min(F.struct("report_time", "operator")).alias("_first"))
                        .select("msgid", F.col("_first.report_time").alias("delivered_at"), "_first.operator"))
    sends = with_reply(log.select("created_at", "statu")).where(F.col("msg_id").isNotNull())
    joined = sends.join(delivered, sends["msg_id"] == delivered["msgid"], "inner")
    minutes = (F.unix_seconds("delivered_at") - F.unix_seconds("created_at")) / F.lit(60.0)
    q = F.percentile_approx(minutes, [0.5, 0.95], accuracy)
    agg = joined.groupBy("operator", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("delivered"), q.alias("_q"))
    return agg.select("operator", "day", "delivered", F.col("_q")[0].alias("median_minutes"),
                      F.col("_q")[1].alias("p95_minutes")).orderBy("operator", "day")


def run_delivery_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return delivery_latency(t.sendmessage_log, report_rows(t.landed_line))
