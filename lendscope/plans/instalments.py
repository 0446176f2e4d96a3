"""Instalment-level jobs: current-state merge, validation, amounts owed,
vintage curves, principal quantiles and the first-loan flag audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import amount_due, id_time, late_charge, month_start, total_due
from lendscope.operators.core import as_date, current_state, order_key
from lendscope.operators.stores import upsert_partitions
from lendscope.session import checkpoint_root, store_dir
from lendscope.sources.tables import Tables

BILL_SUB_COLUMNS = [
    "id", "bill_id", "user_id", "stage_num", "principal", "interest", "late_fee",
    "principal_paid", "interest_paid", "late_fee_paid", "overdue_days", "created_at",
    "due_at", "origin_due_at", "finished_at", "updated_at",
]
AMOUNT_COLUMNS = ["principal", "interest", "late_fee", "principal_paid", "interest_paid", "late_fee_paid"]


# ------------------------------------------------------------ current state

def merge_current_state(spark: SparkSession, changes: DataFrame, table_path: str) -> DataFrame:
    """Upsert instalment change records into the current-state table keyed by id.

    A stored row is replaced only by a strictly newer updated_at; replayed or
    older records leave the table as it is.  The table is partitioned by the
    month carried in each instalment's time-ordered id, so a merge rewrites
    only the months its change records belong to (mostly recent ones).
    """
    checkpoint_root(spark)
    rows = changes.select(*BILL_SUB_COLUMNS).withColumn("id_month", month_start(id_time("id")))
    merged = upsert_partitions(spark, rows, table_path, ["id"], "updated_at", "id_month")
    return merged.select(*BILL_SUB_COLUMNS)


def run_bill_sub_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    path = store_dir(spark, source_dir, "bill_sub_current")
    return merge_current_state(spark, Tables(spark, source_dir).bill_sub, path)


# ------------------------------------------------------------ quarantine

def quarantine_rules(bill_sub: DataFrame, bill: DataFrame) -> DataFrame:
    """Every instalment record with ``reason``: the first rule it breaks, or null when clean.

    Rules in order: orphan_bill, negative_amount, overpaid,
    finished_before_created, due_before_created, duplicate_record (one copy
    of each set of exact copies passes).

    Copies are counted per input partition first, so a set of copies holding
    a large share of all rows is split across tasks; only one row per
    (record, partition) reaches the window that picks the passing copy.
    """
    bills = bill.select(F.col("id").alias("bill_id")).distinct().withColumn("_has_bill", F.lit(True))
    counted = (bill_sub.select(*BILL_SUB_COLUMNS)
                       .withColumn("_part", F.spark_partition_id())
                       .groupBy(*BILL_SUB_COLUMNS, "_part").agg(F.count(F.lit(1)).alias("_n")))
    first_part = F.min("_part").over(Window.partitionBy(*BILL_SUB_COLUMNS))
    rows = (counted.withColumn("_first_part", first_part)
                   .join(bills, "bill_id", "left")
                   .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))))
    is_extra_copy = (F.col("_part") != F.col("_first_part")) | (F.col("_copy") > 1)
    negative = None
    for c in AMOUNT_COLUMNS:
        cond = F.col(c) < 0
        negative = cond if negative is None else (negative | cond)
    overpaid = ((F.col("principal_paid") > F.col("principal"))
                | (F.col("interest_paid") > F.col("interest"))
                | (F.col("late_fee_paid") > F.col("late_fee")))
    reason = (F.when(F.col("_has_bill").isNull(), F.lit("orphan_bill"))
               .when(negative, F.lit("negative_amount"))
               .when(overpaid, F.lit("overpaid"))
               .when(F.col("finished_at") < F.col("created_at"), F.lit("finished_before_created"))
               .when(F.col("due_at") < F.col("created_at"), F.lit("due_before_created"))
               .when(is_extra_copy, F.lit("duplicate_record")))
    return rows.select(*BILL_SUB_COLUMNS, reason.alias("reason"))


def split_quarantine(spark: SparkSession, bill_sub: DataFrame, bill: DataFrame,
                     clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean records and failing records (with reason) to two tables; return the failures."""
    checked = quarantine_rules(bill_sub, bill)
    checked = checked.checkpoint() if _has_checkpoint_dir(spark) else checked
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def _has_checkpoint_dir(spark: SparkSession) -> bool:
    return spark.sparkContext.getCheckpointDir() is not None


def run_bill_sub_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    checkpoint_root(spark)
    return split_quarantine(spark, t.bill_sub, t.bill,
                            store_dir(spark, source_dir, "bill_sub_clean"),
                            store_dir(spark, source_dir, "bill_sub_quarantine"))


# ------------------------------------------------------------ amounts owed

def amount_due_as_written(bill_sub: DataFrame) -> DataFrame:
    """Amount still owed and total owed per instalment, as the reports compute them."""
    cur = current_state(bill_sub.select("id", "bill_id", "user_id", "updated_at", "principal",
                                        "interest_paid", "late_fee", "principal_paid", "late_fee_paid"))
    return cur.select("id", "bill_id", "user_id",
                      amount_due().cast("decimal(38,2)").alias("amount_due"),
                      total_due().cast("decimal(38,2)").alias("total_due"))


def accrued_due(as_of) -> tuple[Column, Column]:
    """Interest charged and amount owed at ``as_of`` of an instalment in current state.

    Interest is charged once the instalment's period started.  Period start =
    origin_due_at minus (whole days from created_at to origin_due_at) / stage
    count, fractional days counted exactly.
    """
    at = F.unix_micros(F.lit(as_of).cast("timestamp"))
    day_micros = F.lit(86_400_000_000)
    origin = F.unix_micros("origin_due_at")
    whole_days = F.call_function("div", origin - F.unix_micros("created_at"), day_micros)
    stages = F.coalesce(F.col("stage_num"), F.lit(1)).cast("bigint")
    # as_of > origin - D/s days  <=>  s * (as_of - origin) + D * day > 0  (exact, s > 0)
    started = stages * (at - origin) + whole_days * day_micros > 0
    accrued = (F.when(F.col("finished_at").isNotNull(), F.col("interest_paid"))
                .when(started, F.col("interest"))
                .otherwise(F.lit(0)))
    due = (F.col("principal") + accrued + late_charge()
           - F.col("principal_paid") - F.col("late_fee_paid") - F.col("interest_paid"))
    return accrued.cast("decimal(18,2)"), due.cast("decimal(38,2)")


def amount_due_accrued(bill_sub: DataFrame, as_of="2024-07-01 00:00:00") -> DataFrame:
    """Amount owed at ``as_of`` with interest charged once the instalment's period started."""
    accrued, due = accrued_due(as_of)
    return current_state(bill_sub.select(*BILL_SUB_COLUMNS)).select(
        "id", "bill_id", "user_id", accrued.alias("accrued_interest"), due.alias("amount_due"))


def run_amount_due(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_due_as_written(Tables(spark, source_dir).bill_sub)


def run_amount_due_accrued(spark: SparkSession, source_dir: str, as_of="2024-07-01 00:00:00") -> DataFrame:
    return amount_due_accrued(Tables(spark, source_dir).bill_sub, as_of)


# ------------------------------------------------------------ vintages and quantiles

def vintage_repayment_curve(bill_sub: DataFrame, last_month="2024-06-01") -> DataFrame:
    """Share of each payout month's principal settled by the end of each later month.

    One aggregation per (vintage, settlement month) gives the principal and
    the paid principal; a second per vintage gathers its few month rows (at
    most one per calendar month), from which every point of the curve is a
    running sum.  No step ever holds instalments of one vintage together.
    """
    last = as_date(last_month)
    cur = current_state(bill_sub.select("id", "updated_at", "created_at", "principal",
                                        "principal_paid", "finished_at"))
    vintage = month_start("created_at")
    # months from the vintage to the settlement month (0 if settled earlier); null while unsettled
    settled_k = F.when(F.col("finished_at").isNotNull(),
                       F.greatest(F.months_between(month_start("finished_at"), vintage).cast("int"), F.lit(0)))
    per_month = (cur.select(vintage.alias("vintage"), "principal", "principal_paid", settled_k.alias("k"))
                    .groupBy("vintage", "k")
                    .agg(F.sum("principal").alias("principal"),
                         F.sum(F.when(F.col("k").isNotNull(), F.col("principal_paid"))).alias("paid")))
    per_vintage = per_month.groupBy("vintage").agg(
        F.sum("principal").alias("principal_total"),
        F.collect_list(F.struct("k", "paid")).alias("_paid"))
    horizon = F.months_between(F.lit(last), F.col("vintage")).cast("int")
    points = (per_vintage.where(horizon >= 0)
              .select("vintage", "principal_total", "_paid",
                      F.explode(F.sequence(F.lit(0), horizon)).alias("months_since")))
    repaid = F.aggregate(
        F.filter("_paid", lambda e: e["k"].isNotNull() & (e["k"] <= F.col("months_since"))),
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, e: acc + F.coalesce(e["paid"], F.lit(0)))
    share = F.when(F.col("principal_total") == 0, F.lit(0.0)).otherwise(
        F.col("principal_repaid").cast("double") / F.col("principal_total").cast("double"))
    return (points.withColumn("principal_repaid", repaid.cast("decimal(38,2)"))
                  .select("vintage", F.col("months_since").cast("int"),
                          F.col("principal_total").cast("decimal(38,2)"), "principal_repaid",
                          share.alias("repaid_share")))


def principal_quantiles(bill_sub: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of principal per product and due month.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), so a hot group never has to be sorted in one task.
    """
    cur = current_state(bill_sub.select("id", "updated_at", "stage_num", "principal", "due_at"))
    product = F.when(F.col("stage_num").isNull(), F.lit("single")).otherwise(F.lit("instalment"))
    rows = cur.select(product.alias("product"), month_start("due_at").alias("month"),
                      F.col("principal").cast("double").alias("p"))
    q = F.percentile_approx("p", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("product", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("product", "month", "n", *[F.col("q")[i].alias(name)
                                                 for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def run_vintage_repayment_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return vintage_repayment_curve(Tables(spark, source_dir).bill_sub)


def run_principal_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return principal_quantiles(Tables(spark, source_dir).bill_sub)


# ------------------------------------------------------------ first-loan audit

def first_loan_flag_audit(bill: DataFrame) -> DataFrame:
    """Loans whose stored first-loan flag is null or disagrees with the user's history.

    The derived flag is true for the user's earliest loan (created_at, then id).
    The earliest loan per user is found with a grouped min (partial
    aggregation), not a per-user sort, so a user with very many loans does
    not weigh on one task.
    """
    firsts = (bill.groupBy("user_id")
                  .agg(F.min_by("id", order_key("created_at", "id")).alias("_first_id")))
    loans = bill.select(F.col("id").alias("bill_id"), "user_id", "created_at",
                        F.col("is_first_success_loan").alias("stored_flag"))
    audited = loans.join(firsts, "user_id", "left").withColumn(
        "derived_flag", F.col("bill_id") == F.col("_first_id"))
    return (audited.where(F.col("stored_flag").isNull() | (F.col("stored_flag") != F.col("derived_flag")))
                   .select("bill_id", "user_id", "created_at", "stored_flag", "derived_flag"))


def run_first_loan_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_loan_flag_audit(Tables(spark, source_dir).bill)



# ------------------------------------------------------------ overdue aging

# Days-past-due buckets of the aging report: (label, lowest overdue_days, highest or None).
AGING_BUCKETS = (("1-3", 1, 3), ("4-15", 4, 15), ("16-30", 16, 30), ("31-90", 31, 90), ("90+", 91, None))


def overdue_aging(bill_sub: DataFrame) -> DataFrame:
    """Unsettled overdue instalments in current state per product and days-past-due bucket:
    count, principal still outstanding and amount due."""
    cur = current_state(bill_sub.select("id", "updated_at", "stage_num", "principal", "interest_paid", "late_fee",
                                        "principal_paid", "late_fee_paid", "overdue_days", "finished_at"))
    bucket = None
    for label, lo, hi in AGING_BUCKETS:
        cond = (F.col("overdue_days") >= lo) & (F.col("overdue_days") <= hi if hi is not None else F.lit(True))
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    product = F.when(F.col("stage_num").isNull(), F.lit("single")).otherwise(F.lit("instalment"))
    rows = cur.where(F.col("finished_at").isNull() & (F.col("overdue_days") > 0))
    outstanding = F.sum(F.col("principal") - F.col("principal_paid")).cast("decimal(38,2)")
    return (rows.groupBy(product.alias("product"), bucket.alias("dpd_bucket"))
                .agg(F.count(F.lit(1)).alias("instalments"),
                     outstanding.alias("principal_outstanding"),
                     F.sum(amount_due()).cast("decimal(38,2)").alias("amount_due"))
                .orderBy("product", "dpd_bucket"))


def run_overdue_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return overdue_aging(Tables(spark, source_dir).bill_sub)
