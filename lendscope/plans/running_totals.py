"""Totals of money paid out, repaid and still owed, kept up to date from new records only.

The totals of a day add up what was created on every day so far.  So it is
enough to keep, per creation day, what was paid out, repaid and is owed.  Payouts
and repayments never change: a run sums the days since the last one.  What is
owed on an instalment does change, also long after it was created.  A newer
version of it is therefore booked as a correction: its old amount is taken back
and its new one added.  The old amount comes from the run that booked it, not from the change
records.

Everything a run stores carries its number, and it reads only what earlier runs
have stored.  A run that stopped half-way is thus repeated as if it had never begun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import amount_due, id_time, month_start, utc_day
from lendscope.operators.core import as_date, day_range, latest_version, midnight
from lendscope.operators.stores import committed, read_stored

MONEY = "decimal(38,2)"
#: Records may be stored this many days late; so many days before the last run are read again.
OVERLAP_DAYS = 7
SUMS = ("sum_remit_amount", "sum_repay_amount", "sum_due_amount")


class RunningTotals:
    """The totals stored at ``path``, one row per day, and beside them what each run adds to their parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.table = spark, path.rstrip("/")
        self.path = f"{self.table}_runs"
        self.runs = 0
        while committed(spark, f"{self.path}/totals/run={self.runs}"):
            self.runs += 1

    def _stored(self, name: str, runs: int) -> DataFrame:
        """What the first ``runs`` runs have stored of a part."""
        return read_stored(self.spark, f"{self.path}/{name}").where(F.col("run") < runs)

    def _store(self, df: DataFrame, name: str, *partition: str) -> None:
        target = f"{self.path}/{name}/run={self.runs}"
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition).parquet(target)

    # -------------------------------------------------------- what is owed

    def correct_owed(self, bill_sub: DataFrame) -> None:
        """Book the instalment versions that are newer than the booked ones."""
        booked = self._stored("owed", self.runs) if self.runs else None
        if booked is not None:
            newest = booked.agg(F.max("updated_at")).first()[0]
            if newest is not None:
                bill_sub = bill_sub.where(F.col("updated_at") > F.lit(newest - dt.timedelta(days=OVERLAP_DAYS)))
        fresh = latest_version(bill_sub.select("id", "updated_at", "created_at", "principal", "interest_paid", "late_fee",
                                               "principal_paid", "late_fee_paid"), "id", "updated_at")
        fresh = fresh.select("id", "updated_at", utc_day("created_at").alias("day"), amount_due().cast(MONEY).alias("owed"),
                             month_start(id_time("id")).alias("id_month"))
        if booked is None:
            changes = fresh.withColumns({"old_day": F.lit(None).cast("date"), "old_owed": F.lit(None).cast(MONEY)})
        else:
            # An instalment stays in the month of its id, so only the months with changes are read.
            months = [r.id_month for r in fresh.select("id_month").distinct().collect()]
            before = latest_version(booked.where(F.col("id_month").isin(months)).select("id", "updated_at", "day", "owed"),
                                    "id", "updated_at")
            before = before.select("id", F.col("updated_at").alias("old_time"), F.col("day").alias("old_day"),
                                   F.col("owed").alias("old_owed"))
            newer = F.col("old_time").isNull() | (F.col("updated_at") > F.col("old_time"))
            changes = fresh.join(before, "id", "left").where(newer).drop("old_time")
        self._store(changes, "owed", "id_month")
        booked_now = self.spark.read.schema(changes.schema).parquet(f"{self.path}/owed/run={self.runs}")
        added = booked_now.select("day", "owed")
        taken_back = booked_now.where("old_day is not null").select(F.col("old_day").alias("day"), (-F.col("old_owed")).alias("owed"))
        self._store(added.unionByName(taken_back).groupBy("day").agg(F.sum("owed").cast(MONEY).alias("owed")), "corrections")

    # -------------------------------------------------------- payouts and repayments

    def add_flows(self, remittance: DataFrame, repayment_history: DataFrame, last_day: dt.date | None) -> None:
        """Sum the money that moved since ``last_day``; each repayment id counts once."""
        if last_day is not None:
            recent = F.col("created_at") >= midnight(last_day - dt.timedelta(days=OVERLAP_DAYS))
            remittance, repayment_history = remittance.where(recent), repayment_history.where(recent)
        none = F.lit(0).cast(MONEY)
        paid_out = remittance.select(utc_day("created_at").alias("day"), F.col("amount").cast(MONEY).alias("remit"), none.alias("repay"))
        repaid = (repayment_history.select("id", "created_at", "amount").dropDuplicates(["id"])
                                   .select(utc_day("created_at").alias("day"), none.alias("remit"), F.col("amount").cast(MONEY).alias("repay")))
        flows = paid_out.unionByName(repaid).groupBy("day").agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("remit", "repay")])
        self._store(flows, "flows")

    # -------------------------------------------------------- totals

    def update(self, remittance: DataFrame, repayment_history: DataFrame, bill_sub: DataFrame, as_of) -> DataFrame:
        """Take in new records and return the totals of every day from the first activity to the one before ``as_of``."""
        last_day = None
        if self.runs:
            last_day = self.spark.read.parquet(f"{self.path}/totals/run={self.runs - 1}").agg(F.max("day")).first()[0]
        self.correct_owed(bill_sub)
        self.add_flows(remittance, repayment_history, last_day)
        # The last run that summed a day saw all of it.
        flows = self._stored("flows", self.runs + 1).groupBy("day").agg(F.max_by(F.struct("remit", "repay"), "run").alias("f"))
        owed = self._stored("corrections", self.runs + 1).groupBy("day").agg(F.sum("owed").alias("due"))
        days = flows.join(owed, "day", "full").select("day", "f.remit", "f.repay", "due")
        first = days.agg(F.min("day")).first()[0]
        stop = max(as_date(as_of), last_day + dt.timedelta(days=1)) if last_day else as_date(as_of)
        # One row per calendar day: the running window sees days, never records.
        to_date = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        sums = [F.coalesce(F.sum(c).over(to_date), F.lit(0)).cast(MONEY).alias(name)
                for c, name in zip(("remit", "repay", "due"), SUMS)]
        self._store(day_range(self.spark, first or stop, stop).join(days, "day", "left").select("day", *sums), "totals")
        self.spark.read.parquet(f"{self.path}/totals/run={self.runs}").write.mode("overwrite").parquet(self.table)
        self.runs += 1
        return self.spark.read.parquet(self.table).orderBy("day")
