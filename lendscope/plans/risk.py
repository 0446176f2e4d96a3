"""Overdue risk score for recent loans, learned from settled loans.

Features use only facts known when the loan was paid out: the account's
channel, app, credit limit and frozen flag, whether an identity record
existed, the user's applications, loans and late instalments on earlier
days, and the loan's principal, product and number of instalments.  Counts of earlier activity come from per-(user, day)
pre-aggregates and a running sum over those day rows, so a user with very
many applications never forms one large group of raw rows.  The model is
Spark ML logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import app_label, clean_label, utc_day
from lendscope.operators.core import current_state
from lendscope.session import checkpoint_root
from lendscope.sources.tables import Tables

TRAIN_BEFORE = "2024-03-01"
SCORE_FROM, SCORE_TO = "2024-03-01", "2024-07-01"
CATEGORICAL = ["channel", "app", "product"]
NUMERIC = ["credit", "frozen", "has_identity", "prior_apps", "prior_loans", "prior_late", "log_principal",
           "instalments", "no_credit"]


def _prior_counts(facts: DataFrame, loan_days: DataFrame, name: str) -> DataFrame:
    """Per (user, loan day): number of the user's facts on days before that day.

    Facts are counted per (user, day), loan days are added as empty rows, and
    a running sum over each user's day rows (excluding the current day) gives
    the count; the window sees at most one row per user and calendar day.
    """
    per_day = facts.groupBy("user_id", utc_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    marks = loan_days.select("user_id", "day", F.lit(0).cast("long").alias("_n"))
    days = per_day.unionByName(marks).groupBy("user_id", "day").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("user_id", "day", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(name))


def loan_features(bill: DataFrame, bill_sub: DataFrame, application: DataFrame, user_account: DataFrame,
                  user_identity: DataFrame) -> DataFrame:
    """One row per loan: features known at payout and the overdue label (null without instalments)."""
    inst = current_state(bill_sub.select("id", "updated_at", "bill_id", "stage_num", "principal", "interest",
                                         "overdue_days"))
    per_loan = inst.groupBy("bill_id").agg(
        F.sum("principal").alias("principal"), F.sum("interest").alias("interest"),
        F.count(F.lit(1)).alias("instalments"),
        F.max(F.col("stage_num").isNull().cast("int")).alias("_single"),
        F.max((F.col("overdue_days") > 0).cast("int")).alias("label"))
    loans = bill.select(F.col("id").alias("bill_id"), "user_id", "created_at", utc_day("created_at").alias("day"))
    acc = user_account.select(F.col("id").alias("user_id"), clean_label("channel").alias("channel"),
                              app_label("app_name").alias("app"), "credit_max", "is_app_frozen")
    first_identity = user_identity.groupBy("user_id").agg(F.min("created_at").alias("_ident_at"))
    # Earlier activity: facts on days before the loan's day (a strict, leak-free cut).
    loan_days = loans.select("user_id", "day").distinct()
    apps_before = _prior_counts(application.select("user_id", "created_at"), loan_days, "prior_apps")
    loans_before = _prior_counts(bill.select("user_id", "created_at"), loan_days, "prior_loans")
    # Instalments due on earlier days that were settled late or not at all: known at payout,
    # since an instalment due before the loan was either settled by then or already overdue.
    late = current_state(bill_sub.select("id", "updated_at", "user_id", "due_at", "finished_at"))
    late = late.where(F.col("finished_at").isNull() | (F.col("finished_at") > F.col("due_at")))
    late_before = _prior_counts(late.select("user_id", F.col("due_at").alias("created_at")), loan_days, "prior_late")
    rows = (loans.join(per_loan, "bill_id", "left")
                 .join(acc, "user_id", "left")
                 .join(first_identity, "user_id", "left")
                 .join(loans_before, ["user_id", "day"], "left")
                 .join(apps_before, ["user_id", "day"], "left")
                 .join(late_before, ["user_id", "day"], "left"))
    return rows.select(
        "bill_id", "created_at", "label",
        F.coalesce("channel", F.lit("none")).alias("channel"),
        F.coalesce("app", F.lit("none")).alias("app"),
        F.when(F.col("_single") == 1, F.lit("single")).otherwise(F.lit("instalment")).alias("product"),
        F.coalesce(F.col("credit_max").cast("double") / 1e6, F.lit(0.0)).alias("credit"),
        F.col("credit_max").isNull().cast("double").alias("no_credit"),
        F.coalesce(F.col("is_app_frozen").cast("double"), F.lit(0.0)).alias("frozen"),
        F.coalesce(F.col("_ident_at") < F.col("created_at"), F.lit(False)).cast("double").alias("has_identity"),
        F.coalesce("prior_apps", F.lit(0)).cast("double").alias("prior_apps"),
        F.coalesce("prior_loans", F.lit(0)).cast("double").alias("prior_loans"),
        F.coalesce("prior_late", F.lit(0)).cast("double").alias("prior_late"),
        F.log1p(F.coalesce(F.col("principal").cast("double"), F.lit(0.0))).alias("log_principal"),
        F.coalesce(F.col("instalments"), F.lit(0)).cast("double").alias("instalments"))


def overdue_risk_score(bill: DataFrame, bill_sub: DataFrame, application: DataFrame, user_account: DataFrame,
                       user_identity: DataFrame, train_before=TRAIN_BEFORE, score_from=SCORE_FROM,
                       score_to=SCORE_TO) -> DataFrame:
    """Probability of going overdue for loans created in [score_from, score_to)."""
    checkpoint_root(bill.sparkSession)
    # Every stage of the fit reads the features, so their joins run once.
    feats = loan_features(bill, bill_sub, application, user_account, user_identity).checkpoint()
    train = feats.where((F.col("created_at") < F.lit(train_before).cast("timestamp")) & F.col("label").isNotNull())
    score = feats.where((F.col("created_at") >= F.lit(score_from).cast("timestamp"))
                        & (F.col("created_at") < F.lit(score_to).cast("timestamp")))
    stages = []
    for c in CATEGORICAL:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep")]
    stages += [VectorAssembler(inputCols=NUMERIC, outputCol="_num"),
               StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
               VectorAssembler(inputCols=["_num_s"] + [f"{c}_oh" for c in CATEGORICAL], outputCol="features"),
               LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    model = Pipeline(stages=stages).fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(score)
    return scored.select("bill_id", vector_to_array("probability")[1].alias("score"))


def run_overdue_risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return overdue_risk_score(t.bill, t.bill_sub, t.application, t.user_account, t.user_identity)
