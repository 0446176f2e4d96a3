"""Borrower profile snapshot, its search and export, and the credit filter facet.

The snapshot is a stored table with its build time (``snapshot_at``);
requests within the freshness window reuse it instead of recomputing the
joins of accounts, identities, logins and applications.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import normalise_phone
from lendscope.functions.labels import ABANDONED_STATUS, STATUS_GROUPS, STATUS_LABELS, label_of
from lendscope.operators.core import order_key, page, total_rows
from lendscope.operators.stores import _generations, read_latest_generation
from lendscope.session import store_dir
from lendscope.sources.tables import Tables

SNAPSHOT_TTL_SECONDS = 18_000
PROFILE_PAGE_SIZE = 200
SNAPSHOT_COLUMNS = ["userid", "mobile_no", "created_at", "is_frozen", "authentication_at",
                    "authentication_money", "active_at", "application_times", "created", "status"]
SEARCH_DEFAULTS = dict(created_at=("2024-01-01 00:00:00", "2024-06-30 23:59:59"), status_group="overdue")


def build_profile(user_account: DataFrame, user_identity: DataFrame, login_log: DataFrame,
                  application: DataFrame) -> DataFrame:
    """One row per account with at least one non-abandoned application.

    Logins are matched by normalised phone; they are reduced to one row per
    phone before the join, so a number with very many logins is one row.
    """
    acc = user_account.select(F.col("id").alias("userid"), "mobile_no", "created_at",
                              F.col("is_app_frozen").alias("is_frozen"), "credit_max",
                              normalise_phone("mobile_no").alias("_phone"))
    ident = (user_identity.groupBy(F.col("user_id").alias("userid"))
             .agg(F.min("created_at").alias("authentication_at")))
    active = (login_log.select(normalise_phone("mobile_no").alias("_phone"), "updated_at")
              .where(F.col("_phone").isNotNull())
              .groupBy("_phone").agg(F.max("updated_at").alias("active_at")))
    apps = (application.where(F.col("status") != ABANDONED_STATUS)
            .groupBy(F.col("user_id").alias("userid"))
            .agg(F.count(F.lit(1)).alias("application_times"), F.max("created_at").alias("created"),
                 F.max_by("status", order_key("created_at", "id")).alias("status")))
    out = (acc.join(apps, "userid", "inner").join(ident, "userid", "left").join(active, "_phone", "left"))
    return out.select("userid", "mobile_no", "created_at", "is_frozen", "authentication_at",
                      F.coalesce("credit_max", F.lit(0)).cast("decimal(18,2)").alias("authentication_money"),
                      "active_at", "application_times", "created", "status")


def profile_snapshot(spark: SparkSession, user_account: DataFrame, user_identity: DataFrame,
                     login_log: DataFrame, application: DataFrame, table_path: str,
                     now: dt.datetime | None = None, ttl_seconds: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """The stored profile snapshot, rebuilt when absent or older than ``ttl_seconds``."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    now_epoch = calendar.timegm(now.timetuple()) if now.tzinfo is None else now.timestamp()
    current = read_latest_generation(spark, table_path)
    if current is not None:
        built = current.agg(F.max(F.unix_seconds("snapshot_at"))).first()[0]
        if built is not None and 0 <= now_epoch - built < ttl_seconds:
            return current.select(*SNAPSHOT_COLUMNS)
    gens = _generations(spark, table_path)
    target = f"{table_path}/gen={(gens[-1] + 1) if gens else 0}"
    snap = build_profile(user_account, user_identity, login_log, application)
    built_at = F.timestamp_seconds(F.lit(int(now_epoch)))
    snap.withColumn("snapshot_at", built_at).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*SNAPSHOT_COLUMNS)


def _range(c: str, bounds) -> F.Column:
    lo, hi = bounds
    cond = F.col(c).isNotNull()
    if lo:
        cond = cond & (F.col(c) >= F.lit(lo).cast("timestamp"))
    if hi:
        cond = cond & (F.col(c) <= F.lit(hi).cast("timestamp"))
    return cond


def profile_filter(snapshot: DataFrame, created_at=None, authentication_at=None, active_at=None,
                   authentication_money=None, is_frozen=None, application_times=None,
                   status_group=None) -> DataFrame:
    """Snapshot rows matching the profile filters; empty filters are ignored."""
    cond = F.lit(True)
    for name, bounds in (("created_at", created_at), ("authentication_at", authentication_at),
                         ("active_at", active_at)):
        if bounds and any(bounds):
            cond = cond & _range(name, bounds)
    if authentication_money not in (None, ""):
        cond = cond & (F.col("authentication_money") == F.lit(str(authentication_money)).cast("decimal(18,2)"))
    if is_frozen not in (None, ""):
        cond = cond & (F.col("is_frozen") == F.lit(bool(int(is_frozen)) if isinstance(is_frozen, str) else is_frozen))
    if application_times not in (None, ""):
        if str(application_times) == ">3":
            cond = cond & (F.col("application_times") > 3)
        else:
            cond = cond & (F.col("application_times") == int(application_times))
    if status_group:
        cond = cond & F.col("status").isin(*STATUS_GROUPS[status_group])
    return snapshot.where(cond).withColumn("status_label", label_of("status", STATUS_LABELS))


def profile_search(snapshot: DataFrame, page_no: int = 1, size: int = PROFILE_PAGE_SIZE, **filters) -> DataFrame:
    """One page of matching profiles, newest registration first, with the total."""
    matches = profile_filter(snapshot, **filters)
    total = total_rows(matches)
    rows = page(matches, [F.col("created_at").desc(), F.col("userid").desc()], page_no, size)
    return rows.select("*", total.alias("total"))


def export_csv(df: DataFrame, folder: str) -> None:
    """Write rows as CSV part files with a header; timestamps as yyyy-MM-dd HH:mm:ss (UTC), edge spaces kept."""
    (df.write.mode("overwrite").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(folder))


def profile_export(snapshot: DataFrame, folder: str, **filters) -> DataFrame:
    """Write every matching profile to ``folder`` as CSV and return the exported rows."""
    rows = profile_filter(snapshot, **filters)
    export_csv(rows, folder)
    return rows


def facet_credit(user_account: DataFrame) -> DataFrame:
    return (user_account.where(F.col("credit_max").isNotNull()).select("credit_max").distinct()
            .orderBy("credit_max"))


# ------------------------------------------------------------------ runners

def _snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return profile_snapshot(spark, t.user_account, t.user_identity, t.login_log, t.application,
                            store_dir(spark, source_dir, "profile_snapshot"))


def run_profile_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _snapshot(spark, source_dir)


def run_profile_search(spark: SparkSession, source_dir: str, page_no: int = 1, **filters) -> DataFrame:
    return profile_search(_snapshot(spark, source_dir), page_no, **{**SEARCH_DEFAULTS, **filters})


def run_profile_export(spark: SparkSession, source_dir: str, folder: str | None = None, **filters) -> DataFrame:
    folder = folder or store_dir(spark, source_dir, "profile_export")
    return profile_export(_snapshot(spark, source_dir), folder, **{**SEARCH_DEFAULTS, **filters})


def run_facet_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return facet_credit(Tables(spark, source_dir).user_account)
