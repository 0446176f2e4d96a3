"""Prepaid balances of SMS supplier accounts: latest values, day and
ten-minute charts, stored day snapshots, runway alerts, currency
normalisation and depletion forecasts.

Readings are first reduced to one row per (account, bucket) with a grouped
``max_by``; charts and alerts then work on those bucket rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import floor_time, ratio_half_up, utc_day
from lendscope.operators.core import latest_per_key, midnight
from lendscope.operators.stores import insert_new_keys, max_value, read_stored
from lendscope.session import store_dir
from lendscope.sources.tables import Tables

# The six SMS suppliers, one chart column each.
SUPPLIERS = ("sup_andalas", "sup_borneo", "sup_celebes", "sup_dempo", "sup_merapi", "sup_rinjani")
READING_ORDER = ["themoment", "created_at", "reading_id"]
TEN_MINUTES = 600
CHART_DEPTH = 100
LATE_DAYS = 7
# Factor that turns a balance into the reporting unit: (operation, factor) per currency.
CURRENCY_FACTORS = {"IDR": ("divide", 2041), "MYR": ("multiply", "7.7"), "SGD": ("divide", 2), "USD": ("multiply", 1)}


def valid_readings(balance_reading: DataFrame) -> DataFrame:
    return balance_reading.where(F.col("balance").isNotNull())


def latest_in_bucket(readings: DataFrame, bucket: F.Column, name: str) -> DataFrame:
    """Per (account, bucket): the latest reading, plus how many readings fell in it."""
    rows = readings.select("account_id", "supplier", "currency", "reading_id", "themoment",
                           "created_at", "balance", bucket.alias(name))
    order = F.struct(*[F.col(c) for c in READING_ORDER])
    return rows.groupBy("account_id", name).agg(
        F.max_by(F.struct("supplier", "currency", "themoment", "balance"), order).alias("_r"),
        F.count(F.lit(1)).alias("readings"),
    ).select("account_id", name, "_r.*", "readings")


def supplier_latest_balance(balance_reading: DataFrame) -> DataFrame:
    latest = latest_per_key(valid_readings(balance_reading).select(
        "account_id", "supplier", "currency", "themoment", "balance", "created_at", "reading_id"),
        ["account_id"], READING_ORDER)
    return latest.select("account_id", "supplier", "currency", "themoment", "balance")


def _supplier_chart(per_account: DataFrame, bucket: str) -> DataFrame:
    """One column per supplier (sum over its accounts, 0 when absent), latest 100 buckets."""
    sums = per_account.groupBy(bucket).agg(*[
        F.coalesce(F.sum(F.when(F.col("supplier") == s, F.col("balance"))), F.lit(0)).cast("decimal(38,6)").alias(s)
        for s in SUPPLIERS])
    latest = sums.orderBy(F.col(bucket).desc()).limit(CHART_DEPTH)
    return latest.orderBy(bucket)


def supplier_balance_daily(balance_reading: DataFrame) -> DataFrame:
    per_account = latest_in_bucket(valid_readings(balance_reading), utc_day("themoment"), "day")
    return _supplier_chart(per_account, "day")


def supplier_balance_moment(balance_reading: DataFrame) -> DataFrame:
    per_account = latest_in_bucket(valid_readings(balance_reading), floor_time("themoment", TEN_MINUTES), "moment")
    return _supplier_chart(per_account, "moment")


def balance_ten_minute(balance_reading: DataFrame) -> DataFrame:
    snap = latest_in_bucket(valid_readings(balance_reading), floor_time("themoment", TEN_MINUTES), "window_start")
    return snap.select("account_id", "supplier", "window_start", "balance", "readings")


def day_balances(balance_reading: DataFrame) -> DataFrame:
    """Per (account, UTC day): its latest non-null reading of that day."""
    return latest_in_bucket(valid_readings(balance_reading), utc_day("themoment"), "day")


def balance_runway_alert(balance_reading: DataFrame) -> DataFrame:
    """Accounts whose day-over-day burn would exhaust the balance within ten days.

    ``lag`` runs over one row per (account, day), and a pair counts only when
    the previous row is the previous calendar day, so gaps never alert.
    """
    days = day_balances(balance_reading).select("account_id", "supplier", "day", "balance")
    w = Window.partitionBy("account_id").orderBy("day")
    pairs = (days.withColumn("_prev_day", F.lag("day").over(w))
                 .withColumn("prev_balance", F.lag("balance").over(w))
                 .where(F.col("_prev_day") == F.date_sub("day", 1)))
    burn = (F.col("prev_balance") - F.col("balance")).cast("decimal(18,6)")
    return (pairs.withColumn("burn", burn)
                 .where(F.col("burn") * 10 > F.col("balance"))
                 .select("account_id", "supplier", "day", "balance", "prev_balance", "burn"))


def normalise_balance(balance="balance", currency="currency") -> F.Column:
    """Balance in the reporting unit, rounded to 6 decimals halves away from zero; null for other currencies."""
    b = F.col(balance)
    micros = b * F.lit(1_000_000)
    out = F.lit(None).cast("decimal(24,6)")
    for code, (op, factor) in CURRENCY_FACTORS.items():
        if op == "divide":
            value = ratio_half_up(micros, F.lit(factor), 1, 0).cast("decimal(38,0)") / F.lit(1_000_000)
        else:
            value = F.round(b * F.lit(factor).cast("decimal(10,1)"), 6)
        out = F.when(F.col(currency) == code, value.cast("decimal(24,6)")).otherwise(out)
    return out


def balance_normalised(balance_reading: DataFrame) -> DataFrame:
    return valid_readings(balance_reading).select(
        "reading_id", "account_id", "supplier", "themoment", normalise_balance().alias("balance_norm"))


def balance_depletion_forecast(balance_reading: DataFrame) -> DataFrame:
    """Least-squares trend of each account's last 24 hours of readings and the time it reaches zero."""
    per_moment = latest_per_key(valid_readings(balance_reading).select(
        "account_id", "supplier", "themoment", "created_at", "reading_id", "balance"),
        ["account_id", "themoment"], ["created_at", "reading_id"])
    last = per_moment.groupBy("account_id").agg(F.max("themoment").alias("last_moment"))
    recent = (per_moment.join(last, "account_id")
                        .where(F.col("themoment") >= F.col("last_moment") - F.expr("INTERVAL 24 HOURS")))
    t = F.unix_micros("themoment").cast("double") / F.lit(86_400_000_000.0)
    fit = recent.withColumn("t", t).withColumn("b", F.col("balance").cast("double")).groupBy("account_id").agg(
        F.max_by("supplier", "themoment").alias("supplier"),
        F.max("last_moment").alias("last_moment"),
        F.max_by("b", "themoment").alias("last_balance"),
        F.count(F.lit(1)).alias("points"),
        F.covar_pop("t", "b").alias("_cov"),
        F.var_pop("t").alias("_var"),
        F.avg("t").alias("_mt"), F.avg("b").alias("_mb"),
        F.max("t").alias("_tl"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    usable = (F.col("points") >= 2) & (F.col("_var") > 0) & (F.col("slope_per_day") < 0)
    level_now = F.col("_mb") + F.col("slope_per_day") * (F.col("_tl") - F.col("_mt"))
    days_to_zero = F.when(usable, -level_now / F.col("slope_per_day"))
    out = fit.withColumn("slope_per_day", slope).withColumn("days_to_zero", days_to_zero)
    zero_at = F.timestamp_micros(F.unix_micros("last_moment")
                                 + (F.col("days_to_zero") * F.lit(86_400_000_000.0)).cast("bigint"))
    return out.select("account_id", "supplier", "last_moment", "last_balance", "slope_per_day", "points",
                      "days_to_zero", F.when(F.col("days_to_zero").isNotNull(), zero_at).alias("zero_at"))


def supplier_daily_snapshot(spark: SparkSession, balance_reading: DataFrame, table_path: str,
                            as_of="2024-07-01") -> DataFrame:
    """Store each account's balance of each completed day once; stored days are never rewritten.

    Readings may be stored ``LATE_DAYS`` late: only so many days before the last stored one are read again.
    """
    stored = read_stored(spark, table_path)
    last = max_value(stored, "day") if stored is not None else None
    if last is not None:
        balance_reading = balance_reading.where(F.col("themoment") >= midnight(last - dt.timedelta(days=LATE_DAYS)))
    days = (day_balances(balance_reading.where(F.col("themoment") < midnight(as_of)))
            .select("account_id", "supplier", "day",
                    F.concat_ws(",", "supplier", F.col("account_id").cast("string"),
                                F.date_format("day", "yyyy-MM-dd")).alias("supplier_day"),
                    "balance"))
    insert_new_keys(spark, days, table_path, ["account_id", "day"])
    return read_stored(spark, table_path).select("account_id", "supplier", "day", "supplier_day", "balance")


# ------------------------------------------------------------------ runners

def _br(spark, source_dir):
    return Tables(spark, source_dir).balance_reading


def run_supplier_latest_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_latest_balance(_br(spark, source_dir))


def run_supplier_balance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_balance_daily(_br(spark, source_dir))


def run_supplier_balance_moment(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_balance_moment(_br(spark, source_dir))


def run_balance_ten_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return balance_ten_minute(_br(spark, source_dir))


def run_balance_runway_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return balance_runway_alert(_br(spark, source_dir))


def run_balance_normalised(spark: SparkSession, source_dir: str) -> DataFrame:
    return balance_normalised(_br(spark, source_dir))


def run_balance_depletion_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return balance_depletion_forecast(_br(spark, source_dir))


def run_supplier_daily_snapshot(spark: SparkSession, source_dir: str, as_of="2024-07-01") -> DataFrame:
    path = store_dir(spark, source_dir, "supplier_day_balance")
    return supplier_daily_snapshot(spark, _br(spark, source_dir), path, as_of)
