"""Structured Streaming jobs that append each result to a sink once, as soon as it is final.

A stream arrives in the order of one column of its table, the time a row was
stored.  That column carries the watermark, so the watermark says how far the
table has arrived.  A window, session or wait is over when the watermark has
passed the moment from which no row can change it any more.  Spark then appends
the result to a Parquet sink and drops its state.  With the checkpoint and the
sink's own log, a restart goes on where the last run stopped.

The last results stay open until the input is declared complete.  This adds one
row to a second stream beside each table, dated after all others, which moves
the watermark past everything.

Lateness is a rule on single rows (a reading stored more than 10 minutes after
its window ends, a report landed more than 24 hours after it), so a row's fate
does not depend on the batch it arrives in.  Each job is a function of
DataFrames: given tables at rest it returns the same rows in one go.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from lendscope.functions.columns import SEED_NUMBER
from lendscope.operators.stores import path_exists
from lendscope.plans.landed import report_rows
from lendscope.plans.messaging import with_reply
from lendscope.session import store_dir
from lendscope.sources.tables import read_stream, read_table

LOG = logging.getLogger(__name__)
#: Later than any row; the row that ends a stream carries it.
END = "9999-01-01"
#: How far rows may arrive out of order.  Rows of one second may be parted by a batch's end.
DISORDER = "1 second"


@dataclass(frozen=True)
class Input:
    """A table, the column it arrives in order of, and the rows a job takes from it."""

    table: str
    arrival: str
    rows: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    name: str
    inputs: tuple[Input, ...]
    result: Callable[..., DataFrame]

    def at_rest(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """The result of tables that have arrived whole."""
        return self.result(*[i.rows(read_table(spark, source_dir, i.table)) for i in self.inputs])


def _start(c: str, width: str) -> Column:
    return F.window(c, width).getField("start")


def _final_at(moment: str) -> Column:
    """A grouping column: its groups are final once the stream has arrived past ``moment``.

    Spark closes groups by their event-time column, the one with this property.  Here it
    holds the moment itself, while the watermark follows the arrival column.
    """
    return F.col(moment).alias("final_at", metadata={"spark.watermarkDelayMs": 0})


# ------------------------------------------------------------ balances

def _windowed_readings(readings: DataFrame, *window: str) -> DataFrame:
    """Readings with each window they lie in, without those stored over 10 minutes after the window's end."""
    rows = readings.where("balance is not null").withColumn("w", F.window("themoment", *window))
    return (rows.withColumn("closes_at", F.col("w.end") + F.expr("INTERVAL 10 MINUTES"))
                .where("created_at <= closes_at")
                .select("created_at", "account_id", "supplier", "balance", "themoment", "reading_id",
                        F.col("w.start").alias("window_start"), "closes_at"))


_READING_ORDER = ("themoment", "stored_at", "reading_id")


def _per_window(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregates of the readings per account and window, in order of (themoment, stored_at, reading_id)."""
    return (rows.select("account_id", "supplier", "balance", "themoment", "reading_id", "window_start",
                        F.unix_micros("created_at").alias("stored_at"), _final_at("closes_at"))
                .groupBy("account_id", "window_start", "final_at").agg(*aggregates))


def ten_minute_balances(rows: DataFrame) -> DataFrame:
    """The latest reading per account and window, and how many there were."""
    latest = F.max_by(F.struct("supplier", "balance"), F.struct(*_READING_ORDER))
    windows = _per_window(rows, latest.alias("latest"), F.count(F.lit(1)).alias("readings"))
    return windows.select("account_id", "latest.supplier", "window_start", "latest.balance", "readings")


def burning_balances(rows: DataFrame, windows_left: int = 10) -> DataFrame:
    """Accounts and windows whose burn from first to last reading would empty the account within so many more windows."""
    order = F.struct(*_READING_ORDER)
    windows = _per_window(rows, F.max_by(F.struct("supplier", "balance"), order).alias("last"),
                          F.min_by("balance", order).alias("first"))
    burn = (F.col("first") - F.col("last.balance")).cast("decimal(18,6)")
    return (windows.select("account_id", "last.supplier", "window_start", "last.balance", burn.alias("burn"))
                   .where((F.col("burn") > 0) & (F.col("burn") * windows_left > F.col("balance"))))


# ------------------------------------------------------------ messages and reports

def messages_sent(log: DataFrame) -> DataFrame:
    """Messages per operator and ten minutes, and how many went to the seed number."""
    windows = log.groupBy("op_id", F.window("created_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("phone_number") == SEED_NUMBER).alias("seed_messages"))
    return windows.select("op_id", F.col("w.start").alias("window_start"), "messages", "seed_messages")


def _timely_reports(landed: DataFrame) -> DataFrame:
    """Delivery reports with the hour they belong to, without those landed over 24 hours after it."""
    rows = report_rows(landed).where("report_time is not null").withColumn("window_start", _start("report_time", "1 hour"))
    return (rows.withColumn("closes_at", F.col("window_start") + F.expr("INTERVAL 25 HOURS"))
                .where("landed_at <= closes_at")
                .select("landed_at", "msgid", "status", "report_time_raw", "window_start", "closes_at"))


def reports_by_hour(reports: DataFrame) -> DataFrame:
    """Distinct reports per hour and status; a repeat is dropped wherever it lands."""
    distinct = (reports.select("window_start", "msgid", "status", "report_time_raw", _final_at("closes_at"))
                       .groupBy("window_start", "final_at", "msgid", "status", "report_time_raw").agg(F.count(F.lit(1))))
    return (distinct.groupBy("window_start", "final_at", "status").agg(F.count(F.lit(1)).alias("reports"))
                    .select("window_start", "status", "reports"))


def unreported_messages(sends: DataFrame, reports: DataFrame) -> DataFrame:
    """Accepted messages for which no report landed within 24 hours."""
    in_time = F.expr("msgid = msg_id and landed_at >= created_at and landed_at <= created_at + INTERVAL 24 HOURS")
    return (sends.join(reports, in_time, "left_outer").where("msgid is null")
                 .select("id", "op_id", "phone_number", "msg_id", "created_at"))


# ------------------------------------------------------------ logins

def hourly_logins(logins: DataFrame) -> DataFrame:
    """Logins, distinct users and logins without an account per hour, counted per user first."""
    per_user = (logins.dropDuplicates(["id", "updated_at"])
                      .groupBy(F.window("updated_at", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("n")))
    unknown = F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0))
    hours = per_user.groupBy("w").agg(F.sum("n").alias("logins"), F.count("user_id").alias("users"),
                                      unknown.alias("unknown_logins"))
    return hours.select(F.col("w.start").alias("window_start"), "logins", "users", "unknown_logins")


def login_sessions(logins: DataFrame) -> DataFrame:
    """Logins of a user that follow each other within 30 minutes, and the addresses they came from."""
    sessions = (logins.dropDuplicates(["id", "updated_at"])
                      .groupBy("user_id", F.session_window("updated_at", "30 minutes").alias("w"))
                      .agg(F.max("updated_at").alias("session_end"), F.count(F.lit(1)).alias("logins"),
                           F.size(F.collect_set("ip")).cast("long").alias("addresses")))
    return sessions.select("user_id", F.col("w.start").alias("session_start"), "session_end", "logins", "addresses")


BALANCE = StreamJob("balance_ten_minute_stream", (Input(
    "balance_reading", "created_at", lambda t: _windowed_readings(t, "10 minutes")),), ten_minute_balances)
BURN = StreamJob("balance_burn_stream", (Input(
    "balance_reading", "created_at", lambda t: _windowed_readings(t, "1 hour", "10 minutes")),), burning_balances)
MESSAGES = StreamJob("message_send_stream", (Input(
    "sendmessage_log", "created_at", lambda t: t.select("created_at", "op_id", "phone_number")),), messages_sent)
DELIVERY = StreamJob("delivery_status_stream", (Input("landed_line", "landed_at", _timely_reports),), reports_by_hour)
LOGINS = StreamJob("login_hourly_stream", (Input(
    "login_log", "updated_at", lambda t: t.select("updated_at", "id", "user_id")),), hourly_logins)
SESSIONS = StreamJob("login_sessions_stream", (Input(
    "login_log", "updated_at", lambda t: t.where("user_id is not null").select("updated_at", "id", "user_id", "ip")),),
    login_sessions)
UNREPORTED = StreamJob("unreported_messages_stream", (
    Input("sendmessage_log", "created_at", lambda t: with_reply(t).where("msg_id is not null").select(
        "created_at", "id", "op_id", "phone_number", "msg_id")),
    Input("landed_line", "landed_at", lambda t: report_rows(t).select("landed_at", "msgid")),
), unreported_messages)


# ------------------------------------------------------------ runner

def _ending_row(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row dated after all others.  It has no nulls, so no condition of a job drops it before the watermark sees it."""
    def value(kind) -> str:
        return END if isinstance(kind, TimestampType) else "" if isinstance(kind, StringType) else "0"
    return spark.range(1).select(*[F.lit(value(f.dataType)).cast(f.dataType).alias(f.name) for f in schema])


def _arriving(spark: SparkSession, source_dir: str, source: Input, end: str, files: int | None, disorder: str) -> DataFrame:
    """The job's rows of one table as a stream, followed by what is stored under ``end``."""
    rows = source.rows(read_stream(spark, source_dir, source.table, files))
    if not path_exists(spark, end):
        _ending_row(spark, rows.schema).limit(0).write.parquet(end)
    last = spark.readStream.schema(rows.schema).parquet(end)
    # The condition names the watermark's column, so Spark tests it after the watermark.
    return rows.unionByName(last).withWatermark(source.arrival, disorder).where(F.col(source.arrival) < END)


def append_finished(spark: SparkSession, source_dir: str, job: StreamJob, base: str, max_files_per_trigger: int | None = None,
                    disorder: str = DISORDER) -> None:
    """Read what is new in the job's tables and append the results it makes final to the sink under ``base``.

    Rows that arrive more than ``disorder`` behind the latest one may belong to
    results that are already out; these rows are left out and logged.
    """
    streams = [_arriving(spark, source_dir, i, f"{base}/end/{i.table}", max_files_per_trigger, disorder) for i in job.inputs]
    query = (job.result(*streams).writeStream.outputMode("append").format("parquet").option("path", f"{base}/sink")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    late = sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
    if late:
        LOG.warning("%s: %d rows arrived after their result was final", job.name, late)


def stream_job(spark: SparkSession, source_dir: str, job: StreamJob, base: str, input_complete: bool = True,
               max_files_per_trigger: int | None = None, disorder: str = DISORDER) -> DataFrame:
    """Take in what is new and return all results that are final so far.

    ``input_complete`` says that nothing will follow, which makes the last
    results final too.  ``max_files_per_trigger`` caps the files read per
    micro-batch.
    """
    append_finished(spark, source_dir, job, base, max_files_per_trigger, disorder)
    if input_complete and not path_exists(spark, f"{base}/ended"):
        for source in job.inputs:
            folder = f"{base}/end/{source.table}"
            _ending_row(spark, spark.read.parquet(folder).schema).write.mode("append").parquet(folder)
        append_finished(spark, source_dir, job, base, disorder=disorder)
        spark.range(1).write.parquet(f"{base}/ended")
    return spark.read.schema(job.at_rest(spark, source_dir).schema).parquet(f"{base}/sink")


def _run(spark: SparkSession, source_dir: str, job: StreamJob) -> DataFrame:
    return stream_job(spark, source_dir, job, store_dir(spark, source_dir, job.name))


def run_balance_ten_minute_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, BALANCE)


def run_balance_burn_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, BURN)


def run_message_send_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, MESSAGES)


def run_delivery_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, DELIVERY)


def run_unreported_messages_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, UNREPORTED)


def run_login_hourly_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, LOGINS)


def run_login_sessions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, SESSIONS)
