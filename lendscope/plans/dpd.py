"""Days-past-due (DPD) ratios: the share of instalments due in the trailing 1, 3
and 15 due days that are overdue, by principal and by count.

Plan: one scan of the instalments in current state, a pre-aggregate per
due day, then range windows over those daily rows — the windows never see
raw fact rows, so their partitions hold one row per calendar day at any data
size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import due_day, percent_1dp
from lendscope.operators.core import as_date, current_state
from lendscope.operators.stores import read_stored, replace_partitions
from lendscope.session import store_dir
from lendscope.sources.tables import Tables

PRODUCTS = ("single", "instalment")
WINDOWS = ((1, "dpd1"), (3, "dpd1_3"), (15, "dpd1_15"))
RATIO_COLUMNS = [f"{name}_{kind}" for kind in ("rate", "num") for _, name in WINDOWS]

_NEEDED = ["id", "updated_at", "stage_num", "principal", "overdue_days", "due_at", "finished_at"]


def product_of(stage_num="stage_num"):
    return F.when(F.col(stage_num).isNull(), F.lit("single")).otherwise(F.lit("instalment"))


def overdue_by_days() -> F.Column:
    return F.col("overdue_days") > 0


def overdue_by_settlement() -> F.Column:
    """Overdue when never settled, or settled after the due time."""
    return F.col("finished_at").isNull() | (F.col("finished_at") > F.col("due_at"))


def due_rows(bill_sub: DataFrame, overdue=overdue_by_days) -> DataFrame:
    """Current-state instalments reduced to (product, due day, principal, overdue flag)."""
    cur = current_state(bill_sub.select(*_NEEDED))
    return cur.select(
        product_of().alias("app_name"),
        due_day("due_at").alias("day"),
        F.col("principal"),
        overdue().alias("is_overdue"),
    )


def _ratios() -> list:
    """The six ratio columns, in output order, from trailing-sum columns named <measure>_<n>."""
    out = []
    for kind, (over, total) in (("rate", ("p_over", "p_all")), ("num", ("n_over", "n_all"))):
        for n, name in WINDOWS:
            out.append(percent_1dp(f"{over}_{n}", f"{total}_{n}").alias(f"{name}_{kind}"))
    return out


def ratios_by_day(rows: DataFrame) -> DataFrame:
    """Six trailing-window ratios per product and every day of the due-day span.

    One pass over the facts: the instalments are reduced to one row per due
    day with both products' measures side by side; calendar gaps are filled
    by exploding each day up to the next day with data (``lead`` over the day
    rows); the products are then unstacked and the trailing sums are range
    windows over those day rows.
    """
    measures = ("p_all", "p_over", "n_all", "n_over")
    values = {"p_all": F.col("principal"), "p_over": F.when(F.col("is_overdue"), F.col("principal")),
              "n_all": F.lit(1), "n_over": F.when(F.col("is_overdue"), F.lit(1))}
    per_day = rows.groupBy("day").agg(*[
        F.coalesce(F.sum(F.when(F.col("app_name") == p, values[m])), F.lit(0)).alias(f"{p}_{m}")
        for p in PRODUCTS for m in measures])
    following = F.lead("day").over(Window.orderBy("day"))
    gap_end = F.coalesce(F.date_sub(following, 1), F.col("day"))
    filled = (per_day.withColumn("_to", gap_end)
                     .withColumn("_d", F.explode(F.sequence("day", "_to")))
                     .select(F.col("_d").alias("day"), *[
                         F.when(F.col("_d") == F.col("day"), F.col(f"{p}_{m}")).otherwise(F.lit(0)).alias(f"{p}_{m}")
                         for p in PRODUCTS for m in measures]))
    stacked = filled.select("day", F.explode(F.array(*[
        F.struct(F.lit(p).alias("app_name"), *[F.col(f"{p}_{m}").alias(m) for m in measures]) for p in PRODUCTS
    ])).alias("_p")).select("_p.app_name", "day", *[F.col(f"_p.{m}").alias(m) for m in measures])
    ordinal = F.unix_date("day")
    sums = []
    for n, _ in WINDOWS:
        w = Window.partitionBy("app_name").orderBy(ordinal).rangeBetween(-(n - 1), 0)
        sums += [F.sum(m).over(w).alias(f"{m}_{n}") for m in measures]
    return stacked.select("app_name", "day", *sums).select("app_name", "day", *_ratios())


def dpd_ratios(bill_sub: DataFrame) -> DataFrame:
    """DPD ratios per product and due day, judged by overdue_days as extracted."""
    return ratios_by_day(due_rows(bill_sub))


def dpd_asof_reconstructed(bill_sub: DataFrame) -> DataFrame:
    """DPD ratios where overdue means unsettled or settled after the due time,
    so a past day's value does not depend on when the data was extracted."""
    return ratios_by_day(due_rows(bill_sub, overdue_by_settlement))


def dpd_history(ratios: DataFrame, start="2024-06-01", end="2024-07-01") -> DataFrame:
    s, e = as_date(start), as_date(end)
    return (ratios.where((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
                  .orderBy("app_name", "day"))


def ratios_for_day(rows: DataFrame, segment: str, day) -> DataFrame:
    """The six ratios of one day per segment, reading only the 15 days that matter."""
    d = as_date(day)
    recent = rows.where((F.col("day") >= F.lit(d - dt.timedelta(days=14))) & (F.col("day") <= F.lit(d)))
    age = F.datediff(F.lit(d), F.col("day"))
    aggs = []
    for n, _ in WINDOWS:
        inside = age < n
        aggs += [
            F.sum(F.when(inside, F.col("principal")).otherwise(F.lit(0))).alias(f"p_all_{n}"),
            F.sum(F.when(inside & F.col("is_overdue"), F.col("principal")).otherwise(F.lit(0))).alias(f"p_over_{n}"),
            F.count_if(inside).alias(f"n_all_{n}"),
            F.count_if(inside & F.col("is_overdue")).alias(f"n_over_{n}"),
        ]
    agg = recent.groupBy(segment).agg(*aggs)
    return agg.select(segment, *_ratios())


def dpd_by_channel(bill_sub: DataFrame, user_account: DataFrame, day="2024-06-30") -> DataFrame:
    """DPD ratios of one day per acquisition channel of the borrower."""
    from lendscope.functions.columns import clean_label
    cur = current_state(bill_sub.select("id", "updated_at", "user_id", "principal", "overdue_days", "due_at"))
    accounts = user_account.select(F.col("id").alias("user_id"), clean_label("channel").alias("channel"))
    rows = (cur.join(accounts, "user_id", "inner")
               .select("channel", due_day("due_at").alias("day"), "principal",
                       overdue_by_days().alias("is_overdue")))
    return ratios_for_day(rows, "channel", day)


def dpd_daily_append(spark: SparkSession, bill_sub: DataFrame, history_path: str,
                     as_of="2024-07-01") -> DataFrame:
    """Compute yesterday's ratios per product and store them once in the DPD history.

    The history is partitioned by created_at; a re-run for the same day
    replaces that day's partition instead of adding rows.
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    one_day = ratios_for_day(due_rows(bill_sub), "app_name", day)
    products = spark.createDataFrame([(p,) for p in PRODUCTS], "app_name string")
    rows = (products.join(one_day, "app_name", "left")
                    .na.fill(0)
                    .select("app_name", F.lit(day).alias("created_at"), *RATIO_COLUMNS))
    rows = rows.select("app_name", *[F.col(c).cast("decimal(5,1)") for c in RATIO_COLUMNS], "created_at")
    replace_partitions(rows, history_path, ["created_at"])
    stored = read_stored(spark, history_path)
    return (stored.where(F.col("created_at") == F.lit(day))
                  .select("app_name", F.col("created_at").cast("date"), *RATIO_COLUMNS))


# ------------------------------------------------------------------ runners

def run_dpd_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return dpd_ratios(Tables(spark, source_dir).bill_sub)


def run_dpd_history(spark: SparkSession, source_dir: str, start="2024-06-01", end="2024-07-01") -> DataFrame:
    return dpd_history(dpd_ratios(Tables(spark, source_dir).bill_sub), start, end)


def run_dpd_by_channel(spark: SparkSession, source_dir: str, day="2024-06-30") -> DataFrame:
    t = Tables(spark, source_dir)
    return dpd_by_channel(t.bill_sub, t.user_account, day)


def run_dpd_asof_reconstructed(spark: SparkSession, source_dir: str) -> DataFrame:
    return dpd_asof_reconstructed(Tables(spark, source_dir).bill_sub)


def run_dpd_daily_append(spark: SparkSession, source_dir: str, as_of="2024-07-01") -> DataFrame:
    path = store_dir(spark, source_dir, "dpd_history")
    return dpd_daily_append(spark, Tables(spark, source_dir).bill_sub, path, as_of)
