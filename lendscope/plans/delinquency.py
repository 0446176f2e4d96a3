"""How overdue principal is recovered, and how it moves between days-past-due buckets.

Every instalment gives one row per month that it matters to, so the rows grow
with the months asked for, and one aggregation brings them down to the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import month_start
from lendscope.operators.core import as_date, current_state
from lendscope.plans.cashflow import MONEY
from lendscope.sources.tables import Tables

#: Bucket, first and last day past due; the last bucket has no end.
BUCKETS = [("1-3", 1, 3), ("4-15", 4, 15), ("16-30", 16, 30), ("31+", 31, None)]
_MOMENT = "INTERVAL 1 MICROSECOND"


def _months(first: Column, last: Column, start: dt.date, end: dt.date) -> Column:
    """First days of the months from ``first`` to ``last`` that lie in [start, end)."""
    low = F.greatest(first, F.lit(start))
    high = F.least(last, F.lit((end - dt.timedelta(days=1)).replace(day=1)))  # a null has no end
    return F.explode(F.when(low <= high, F.sequence(low, high, F.expr("INTERVAL 1 MONTH"))))


def _share(part: str, whole: Column) -> Column:
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.col(part).cast("double") / whole.cast("double"))


def collections_curve_by_dpd(bill_sub: DataFrame, start="2023-07-01", end="2024-07-01") -> DataFrame:
    """Per month and bucket: principal that was overdue in the bucket, and what was recovered while in it."""
    start, end = as_date(start), as_date(end)
    state = current_state(bill_sub.select("id", "updated_at", "principal", "principal_paid", "due_at", "finished_at"))

    def after_due(days: int | None) -> Column:
        return F.lit(None).cast("timestamp") if days is None else F.col("due_at") + F.expr(f"INTERVAL {days * 24} HOURS")

    spans = F.array(*[F.struct(F.lit(name).alias("bucket"), after_due(a - 1).alias("after"), after_due(b).alias("upto"))
                      for name, a, b in BUCKETS])
    stays = (state.select("*", F.inline(spans)).withColumn("left_at", F.least("upto", "finished_at"))
                  .where(F.col("left_at").isNull() | (F.col("after") < F.col("left_at"))))
    rows = stays.select("*", _months(month_start(F.col("after") + F.expr(_MOMENT)), month_start("left_at"), start, end)
                        .alias("month"))
    recovered = (F.col("finished_at") == F.col("left_at")) & (month_start("finished_at") == F.col("month"))
    sums = rows.groupBy("month", "bucket").agg(
        F.sum("principal").cast(MONEY).alias("overdue_principal"),
        F.sum(F.when(recovered, F.col("principal_paid")).otherwise(F.lit(0))).cast(MONEY).alias("recovered_principal"))
    return sums.withColumn("recovered_share", _share("recovered_principal", F.col("overdue_principal")))


def _state_at(moment: Column) -> Column:
    """Where an instalment stands at a moment: settled, not due, or its bucket."""
    found = F.lit(BUCKETS[-1][0])
    for name, _, last in reversed(BUCKETS[:-1]):
        found = F.when(moment <= F.col("due_at") + F.expr(f"INTERVAL {last * 24} HOURS"), name).otherwise(found)
    return (F.when(F.col("finished_at") <= moment, "settled").when(moment <= F.col("due_at"), "not_due")
             .otherwise(found))


def delinquency_roll_rates(bill_sub: DataFrame, start="2023-07-01", end="2024-07-01") -> DataFrame:
    """Per month, the principal that went from each state at its start to each state at the next month's start."""
    start, end = as_date(start), as_date(end)
    state = current_state(bill_sub.select("id", "updated_at", "principal", "created_at", "due_at", "finished_at"))
    opened = F.add_months(month_start("created_at"), 1)
    rows = state.select("*", _months(opened, month_start(F.col("finished_at") - F.expr(_MOMENT)), start, end).alias("month"))
    moves = rows.select("month", "principal", _state_at(F.col("month").cast("timestamp")).alias("from_state"),
                        _state_at(F.add_months("month", 1).cast("timestamp")).alias("to_state"))
    sums = moves.groupBy("month", "from_state", "to_state").agg(F.count(F.lit(1)).alias("instalments"),
                                                                F.sum("principal").cast(MONEY).alias("principal"))
    whole = F.sum("principal").over(Window.partitionBy("month", "from_state"))
    return sums.withColumn("share", _share("principal", whole))


# ------------------------------------------------------------------ runners

def run_collections_curve_by_dpd(spark: SparkSession, source_dir: str, start="2023-07-01", end="2024-07-01") -> DataFrame:
    return collections_curve_by_dpd(Tables(spark, source_dir).bill_sub, start, end)


def run_delinquency_roll_rates(spark: SparkSession, source_dir: str, start="2023-07-01", end="2024-07-01") -> DataFrame:
    return delinquency_roll_rates(Tables(spark, source_dir).bill_sub, start, end)
