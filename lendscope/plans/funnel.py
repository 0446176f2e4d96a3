"""Acquisition funnels: registration cohorts, independent daily activity,
the stored all-history daily funnel and its monthly rate report, and the
funnel per registration month and channel.

Per-account flags are computed with left joins against distinct key sets,
so an account counts at most once per column however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import app_label, clean_label, month_start, permille, utc_day
from lendscope.operators.core import as_date, day_range, earliest_per_key, next_month, with_segments
from lendscope.operators.stores import read_stored, replace_partitions
from lendscope.plans.cashflow import _in_range
from lendscope.session import store_dir
from lendscope.sources.tables import Tables

APPS = ("app_alpha", "app_beta")
ABANDONED = 20


def _accounts(user_account: DataFrame, start, end) -> DataFrame:
    acc = user_account.select(F.col("id").alias("user_id"), app_label("app_name").alias("app_name"),
                              utc_day("created_at").alias("day"), "created_at")
    return acc.where(F.col("app_name").isin(*APPS) & _in_range("created_at", start, end)).drop("created_at")


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


def _rates(pairs) -> list:
    return [permille(num, den).alias(name) for name, num, den in pairs]


def _fill_counts(spine: DataFrame, counts: DataFrame, keys, measures) -> DataFrame:
    out = spine.join(counts, list(keys), "left")
    return out.select(*keys, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def funnel_cohort(user_account: DataFrame, user_identity: DataFrame, application: DataFrame, bill: DataFrame,
                  spark: SparkSession, start="2023-07-01", end="2024-07-01") -> DataFrame:
    """Accounts registered per day and app; of them, identified (ever), applying and paid out the same day."""
    s, e = as_date(start), as_date(end)
    acc = _accounts(user_account, s, e)
    auth = _flag(user_identity.select("user_id"), "_auth")
    applied = _flag(application.where(_in_range("created_at", s, e))
                    .select("user_id", utc_day("created_at").alias("day")), "_applied")
    paid = _flag(bill.where(_in_range("created_at", s, e))
                 .select("user_id", utc_day("created_at").alias("day")), "_paid")
    flagged = (acc.join(auth, "user_id", "left")
                  .join(applied, ["user_id", "day"], "left")
                  .join(paid, ["user_id", "day"], "left"))
    counts = flagged.groupBy("day", "app_name").agg(
        F.count(F.lit(1)).alias("register_num"),
        F.count("_auth").alias("auth_num"),
        F.count("_applied").alias("application_pepolenum"),
        F.count("_paid").alias("remit_num"),
    )
    keys = ["day", "app_name"]
    measures = ["register_num", "auth_num", "application_pepolenum", "remit_num"]
    spine = with_segments(day_range(spark, s, e), "app_name", APPS)
    out = _fill_counts(spine, counts, keys, measures)
    return out.select(*keys, *measures, *_rates([
        ("auth_rate", "auth_num", "register_num"),
        ("app_rate", "application_pepolenum", "register_num"),
        ("remit_rate", "remit_num", "register_num")])).orderBy(*keys)


def funnel_activity(user_account: DataFrame, user_identity: DataFrame, application: DataFrame, bill: DataFrame,
                    spark: SparkSession, start="2023-07-01", end="2024-07-01") -> DataFrame:
    """Four independent daily counts per app: registrations, identity records,
    users' first applications in the range, and loans.

    The four fact streams are unioned and counted in one aggregation instead
    of three full outer joins.
    """
    s, e = as_date(start), as_date(end)

    def tagged(df: DataFrame, metric: str) -> DataFrame:
        return (df.where(_in_range("created_at", s, e))
                  .select(utc_day("created_at").alias("day"), app_label("app_name").alias("app_name"),
                          F.lit(metric).alias("metric")))

    first_apps = earliest_per_key(application.where(_in_range("created_at", s, e))
                                  .select("user_id", "created_at", "id", "app_name"),
                                  ["user_id"], ["created_at", "id"])
    facts = (tagged(user_account, "register_num")
             .unionByName(tagged(user_identity, "auth_num"))
             .unionByName(tagged(first_apps, "application_pepolenum"))
             .unionByName(tagged(bill, "remit_num")))
    measures = ["register_num", "auth_num", "application_pepolenum", "remit_num"]
    counts = (facts.where(F.col("app_name").isin(*APPS))
                   .groupBy("day", "app_name")
                   .agg(*[F.count_if(F.col("metric") == m).alias(m) for m in measures]))
    keys = ["day", "app_name"]
    spine = with_segments(day_range(spark, s, e), "app_name", APPS)
    out = _fill_counts(spine, counts, keys, measures)
    return out.select(*keys, *measures, *_rates([
        ("auth_rate", "auth_num", "register_num"),
        ("app_rate", "application_pepolenum", "register_num"),
        ("remit_rate", "remit_num", "register_num")])).orderBy(*keys)


HISTORY_MEASURES = ["register_num", "auth_num", "application_pepolenum", "application_num", "remit_num"]


def funnel_daily_counts(user_account: DataFrame, user_identity: DataFrame, application: DataFrame,
                        bill: DataFrame, spark: SparkSession, end="2024-07-01", start=None) -> DataFrame:
    """All-history daily funnel per registration day and app.

    Days run from ``start`` (default: the earliest registration day) to the
    day before ``end``.  application_num counts application rows created
    that day for the app, abandoned ones excluded; the other counts are per
    account of the day's registration cohort.
    """
    e = as_date(end)
    acc = _accounts(user_account, None, e)
    first_day = as_date(start) if start is not None else acc.agg(F.min("day")).first()[0]
    if first_day is None:
        first_day = e
    acc = acc.where(F.col("day") >= F.lit(first_day))
    auth = _flag(user_identity.select("user_id"), "_auth")
    applied = _flag(application.select("user_id"), "_applied")
    paid = _flag(bill.where(_in_range("created_at", first_day, e))
                 .select("user_id", utc_day("created_at").alias("day")), "_paid")
    cohort = (acc.join(auth, "user_id", "left").join(applied, "user_id", "left")
                 .join(paid, ["user_id", "day"], "left")
                 .groupBy("day", "app_name")
                 .agg(F.count(F.lit(1)).alias("register_num"), F.count("_auth").alias("auth_num"),
                      F.count("_applied").alias("application_pepolenum"), F.count("_paid").alias("remit_num")))
    apps = (application.where(_in_range("created_at", first_day, e) & (F.col("status") != ABANDONED))
                       .select(utc_day("created_at").alias("day"), app_label("app_name").alias("app_name"))
                       .where(F.col("app_name").isin(*APPS))
                       .groupBy("day", "app_name").agg(F.count(F.lit(1)).alias("application_num")))
    keys = ["day", "app_name"]
    spine = with_segments(day_range(spark, first_day, e), "app_name", APPS)
    out = spine.join(cohort, keys, "left").join(apps, keys, "left")
    return out.select(*keys, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in HISTORY_MEASURES])


def funnel_history_build(user_account: DataFrame, user_identity: DataFrame, application: DataFrame,
                         bill: DataFrame, spark: SparkSession, table_path: str, end="2024-07-01",
                         start=None) -> DataFrame:
    """Write the daily funnel table, one partition per day; a re-run replaces the days it covers."""
    counts = funnel_daily_counts(user_account, user_identity, application, bill, spark, end, start)
    replace_partitions(counts, table_path, ["day"])
    stored = read_stored(spark, table_path)
    return stored.select(F.col("day").cast("date").alias("day"), "app_name", *HISTORY_MEASURES)


def funnel_rates(daily: DataFrame, month="2024-06-01") -> DataFrame:
    """Rates of one month from stored daily counts; the payout rate divides by applications."""
    s = as_date(month)
    e = next_month(s)
    rows = daily.where((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
    return rows.select("day", "app_name", *HISTORY_MEASURES, *_rates([
        ("auth_rate", "auth_num", "register_num"),
        ("app_rate", "application_pepolenum", "register_num"),
        ("remit_rate", "remit_num", "application_num")])).orderBy("day", "app_name")


def funnel_all_apps(cohort: DataFrame, app: str = "all") -> DataFrame:
    """Registration funnel per day over all apps or one of them; ``cohort`` has the counts per day and app.

    The payout rate divides by applicants.
    """
    if app != "all" and app not in APPS:
        raise ValueError(f"app must be 'all' or one of {APPS}, not {app!r}")
    rows = cohort if app == "all" else cohort.where(F.col("app_name") == app)
    measures = ["register_num", "auth_num", "application_pepolenum", "remit_num"]
    counts = rows.groupBy("day").agg(*[F.sum(m).alias(m) for m in measures])
    return counts.select("day", *measures, *_rates([
        ("auth_rate", "auth_num", "register_num"),
        ("app_rate", "application_pepolenum", "register_num"),
        ("remit_rate", "remit_num", "application_pepolenum")])).orderBy("day")


def channel_funnel(user_account: DataFrame, user_identity: DataFrame, application: DataFrame,
                   bill: DataFrame) -> DataFrame:
    """Accounts per registration month and channel; identified, applied and funded among them."""
    acc = user_account.select(F.col("id").alias("user_id"), month_start("created_at").alias("month"),
                              clean_label("channel").alias("channel"))
    flagged = (acc.join(_flag(user_identity.select("user_id"), "_id"), "user_id", "left")
                  .join(_flag(application.select("user_id"), "_ap"), "user_id", "left")
                  .join(_flag(bill.select("user_id"), "_fu"), "user_id", "left"))
    counts = flagged.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("_id").alias("identified"),
        F.count("_ap").alias("applied"), F.count("_fu").alias("funded"))
    return counts.select("month", "channel", "accounts", "identified", "applied", "funded", *_rates([
        ("identified_rate", "identified", "accounts"),
        ("applied_rate", "applied", "accounts"),
        ("funded_rate", "funded", "accounts")])).orderBy("month", "channel")


# ------------------------------------------------------------------ runners

def _t(spark, source_dir):
    t = Tables(spark, source_dir)
    return t.user_account, t.user_identity, t.application, t.bill


def run_funnel_cohort(spark: SparkSession, source_dir: str, start="2023-07-01", end="2024-07-01") -> DataFrame:
    return funnel_cohort(*_t(spark, source_dir), spark, start, end)


def run_funnel_activity(spark: SparkSession, source_dir: str, start="2023-07-01", end="2024-07-01") -> DataFrame:
    return funnel_activity(*_t(spark, source_dir), spark, start, end)


def run_funnel_history_build(spark: SparkSession, source_dir: str, end="2024-07-01") -> DataFrame:
    path = store_dir(spark, source_dir, "funnel_daily")
    return funnel_history_build(*_t(spark, source_dir), spark, path, end)


def run_funnel_rates(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    """Refresh the month's partitions of the stored daily funnel, then report its rates."""
    path = store_dir(spark, source_dir, "funnel_daily")
    m = as_date(month)
    daily = funnel_history_build(*_t(spark, source_dir), spark, path, next_month(m), start=m)
    return funnel_rates(daily, m)


def run_funnel_all_apps(spark: SparkSession, source_dir: str, month="2024-06-01", app: str = "all") -> DataFrame:
    start = as_date(month)
    return funnel_all_apps(funnel_cohort(*_t(spark, source_dir), spark, start, next_month(start)), app)


def run_channel_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return channel_funnel(*_t(spark, source_dir))
