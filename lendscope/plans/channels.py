"""Acquisition-channel views: the channel list, lifetime and time-range
scorecards, and instalment counts per channel, product type and stage.

Every fact is aggregated per user first and only then joined to the
account's channel, so the joins carry one row per user per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import clean_label, percent_2dp_double
from lendscope.functions.labels import APPROVED_STATUSES, BAD_LOAN_STATUS
from lendscope.operators.core import current_state, page
from lendscope.sources.tables import Tables

STAGES = (1, 2, 3, 4)
SCORE_MEASURES = ["is_auth", "ap_num", "ap_success", "human_check", "computer_check", "badloan",
                  "stage_num1", "stage_num2", "stage_num3", "stage_num4"]
CHANNEL_PAGE_SIZE = 20
RANGE_DEFAULTS = dict(start="2024-04-01 00:00:00", end="2024-06-30 23:59:59")


def channel_list(user_account: DataFrame) -> DataFrame:
    return user_account.select(clean_label("channel").alias("channel")).distinct().orderBy("channel")


def _between(c: str, start, end) -> F.Column:
    cond = F.lit(True)
    if start:
        cond = cond & (F.col(c) >= F.lit(start).cast("timestamp"))
    if end:
        cond = cond & (F.col(c) <= F.lit(end).cast("timestamp"))
    return cond


def _on_time() -> F.Column:
    return F.coalesce(F.col("finished_at") <= F.col("due_at"), F.lit(False))


def scorecard(user_account: DataFrame, user_identity: DataFrame, applications: DataFrame,
              instalments: DataFrame, counted: F.Column | None = None) -> DataFrame:
    """Scorecard measures per channel from one per-user fact table and one join.

    Identity records, applications and on-time instalments are tagged,
    unioned and summed per user (partial aggregation, so a user with very
    many rows is one row before the join); the per-user sums are joined once
    to the accounts and summed per channel.  ``counted`` marks the accounts
    that count as registrations (all when None); facts are pre-filtered by
    the caller.
    """
    zero = F.lit(0)
    stage = F.coalesce(F.col("stage_num"), F.lit(1))
    cols = ["has_identity", "ap_num", "ap_success", "human_check", "badloan"] + [f"stage_num{s}" for s in STAGES]

    def tagged(df: DataFrame, values: dict) -> DataFrame:
        return df.select("user_id", *[values.get(c, zero).cast("long").alias(c) for c in cols])

    facts = (tagged(user_identity, {"has_identity": F.lit(1)})
             .unionByName(tagged(applications, {
                 "ap_num": F.lit(1),
                 "ap_success": F.col("status").isin(*APPROVED_STATUSES).cast("int"),
                 "human_check": F.coalesce(F.col("is_human"), F.lit(False)).cast("int"),
                 "badloan": (F.col("status") == BAD_LOAN_STATUS).cast("int")}))
             .unionByName(tagged(instalments.where(_on_time()),
                                 {f"stage_num{s}": (stage == s).cast("int") for s in STAGES})))
    per_user = facts.groupBy("user_id").agg(
        F.max("has_identity").alias("has_identity"), *[F.sum(c).alias(c) for c in cols[1:]])
    accounts = user_account.select(F.col("id").alias("user_id"), clean_label("channel").alias("channel"),
                                   (counted if counted is not None else F.lit(True)).alias("_counted"))
    joined = accounts.join(per_user, "user_id", "left")
    out = joined.groupBy("channel").agg(
        F.count_if("_counted").alias("regesit"),
        F.count_if(F.col("_counted") & (F.col("has_identity") == 1)).alias("is_auth"),
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in cols[1:]])
    out = (out.where(F.col("regesit") > 0)
              .withColumn("computer_check", F.col("ap_success") - F.col("human_check")))
    return out.select("channel", "regesit", *SCORE_MEASURES,
                      *[percent_2dp_double(m, "regesit").alias(f"{m}_pct") for m in SCORE_MEASURES])


def _user_channel(user_account: DataFrame) -> DataFrame:
    return user_account.select(F.col("id").alias("user_id"), clean_label("channel").alias("channel"))


def _instalments(bill_sub: DataFrame) -> DataFrame:
    return current_state(bill_sub.select("id", "updated_at", "user_id", "stage_num", "finished_at",
                                         "due_at", "created_at"))


def channel_scorecard(user_account: DataFrame, user_identity: DataFrame, application: DataFrame,
                      bill_sub: DataFrame) -> DataFrame:
    apps = application.select("user_id", "status", "is_human")
    return scorecard(user_account, user_identity.select("user_id"), apps, _instalments(bill_sub)).orderBy("channel")


def channel_scorecard_range(user_account: DataFrame, user_identity: DataFrame, application: DataFrame,
                            bill_sub: DataFrame, start="2024-04-01 00:00:00", end="2024-06-30 23:59:59",
                            channel: str | None = None, page_no: int = 1) -> DataFrame:
    """Scorecard with each fact filtered by its own creation time in [start, end] before counting."""
    apps = application.where(_between("created_at", start, end)).select("user_id", "status", "is_human")
    inst = _instalments(bill_sub).where(_between("created_at", start, end))
    out = scorecard(user_account, user_identity.select("user_id"), apps, inst,
                    counted=_between("created_at", start, end))
    if channel:
        out = out.where(F.col("channel") == F.lower(F.trim(F.lit(channel))))
    return page(out, [F.col("channel").asc()], page_no, CHANNEL_PAGE_SIZE)


def channel_stage_counts(bill_sub: DataFrame, user_account: DataFrame,
                         start="2024-04-01 00:00:00", end="2024-06-30 23:59:59") -> DataFrame:
    inst = _instalments(bill_sub).where(_between("created_at", start, end))
    rows = inst.join(_user_channel(user_account), "user_id", "inner")
    is_inst = F.when(F.col("stage_num").isNull(), F.lit(0)).otherwise(F.lit(1))
    stage = F.coalesce(F.col("stage_num"), F.lit(1))
    return (rows.groupBy("channel", is_inst.alias("is_installment"), stage.alias("stage"))
                .agg(F.count(F.lit(1)).alias("bill_count"), F.count_if(_on_time()).alias("on_time_repay"))
                .orderBy("channel", "is_installment", "stage"))


# ------------------------------------------------------------------ runners

def run_channel_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return channel_list(Tables(spark, source_dir).user_account)


def run_channel_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return channel_scorecard(t.user_account, t.user_identity, t.application, t.bill_sub)


def run_channel_scorecard_range(spark: SparkSession, source_dir: str, channel=None, page_no: int = 1,
                                **bounds) -> DataFrame:
    t = Tables(spark, source_dir)
    b = {**RANGE_DEFAULTS, **bounds}
    return channel_scorecard_range(t.user_account, t.user_identity, t.application, t.bill_sub,
                                   b["start"], b["end"], channel, page_no)


def run_channel_stage_counts(spark: SparkSession, source_dir: str, **bounds) -> DataFrame:
    t = Tables(spark, source_dir)
    b = {**RANGE_DEFAULTS, **bounds}
    return channel_stage_counts(t.bill_sub, t.user_account, b["start"], b["end"])
