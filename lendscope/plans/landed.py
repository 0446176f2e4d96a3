"""Lines of files landed from outside: uploaded recipient lists, supplier
delivery-report pulls and inbound replies.

JSON is parsed with ``try_parse_json`` (invalid or cut-off text gives null)
and ``from_json`` with explicit schemas; nested results are flattened with
``posexplode``.  Recipient CSV lines are split with one regular expression.
Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lendscope.functions.columns import normalise_phone, split_first_field, strip_bom, unquote, utc_day
from lendscope.operators.core import as_date, day_range, earliest_per_key
from lendscope.session import store_dir
from lendscope.sources.tables import Tables

DELIVERED = "DELIVRD"
MAX_RAW_PHONE = 50
MAX_CONTENT = 512
PHONE_DIGITS = (10, 15)
PREVIEW_ROWS = 10
DETAIL_PAGE_SIZE = 50

REPORT_SCHEMA = StructType([
    StructField("code", StringType()), StructField("error", StringType()),
    StructField("account", StringType()), StructField("operator", StringType()),
    StructField("result", ArrayType(StructType([
        StructField("batchSeq", StringType()), StructField("mobile", StringType()),
        StructField("msgid", StringType()), StructField("reportTime", StringType()),
        StructField("status", StringType())]))),
])
INBOUND_SCHEMA = StructType([
    StructField("code", StringType()), StructField("error", StringType()),
    StructField("result", ArrayType(StructType([
        StructField("destcode", StringType()), StructField("moTime", StringType()),
        StructField("mobile", StringType()), StructField("msg", StringType())]))),
])


def _looks_like_object(line) -> F.Column:
    """True for an object with nothing after it: as the only element of an array it still parses."""
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.coalesce(line.rlike(r"^\s*\{") & line.rlike(r"\}\s*$") & alone, F.lit(False))


def _json_object(line) -> F.Column:
    """True when the text is a valid JSON object."""
    return _looks_like_object(line) & F.try_parse_json(line).isNotNull()


def _parsed(lines: DataFrame, schema: StructType) -> DataFrame:
    """JSON-object lines with code 0, parsed with ``schema``.

    ``from_json`` turns invalid or cut-off text into nulls, so such lines
    have no code and drop out.
    """
    parsed = lines.where(_looks_like_object(F.col("line"))).withColumn("_j", F.from_json("line", schema))
    return parsed.where(F.col("_j.code") == "0")


# ------------------------------------------------------------ delivery reports

def report_rows(landed_line: DataFrame) -> DataFrame:
    """One row per element of every usable delivery-report pull, repeats included."""
    lines = landed_line.where(F.col("file_kind") == "delivery_report")
    parsed = _parsed(lines, REPORT_SCHEMA)
    rows = parsed.select("file_name", "line_no", "line_id", "landed_at",
                         F.col("_j.account").alias("account"), F.col("_j.operator").alias("operator"),
                         F.explode("_j.result").alias("r"))
    return rows.select(
        "file_name", "line_no", "line_id", "landed_at", "account", "operator",
        F.col("r.batchSeq").alias("batch_seq"), F.col("r.mobile").alias("mobile"),
        F.col("r.msgid").alias("msgid"), F.col("r.reportTime").alias("report_time_raw"),
        F.try_to_timestamp(F.col("r.reportTime"), F.lit("yyMMddHHmm")).alias("report_time"),
        F.col("r.status").alias("status"))


def delivery_reports(landed_line: DataFrame) -> DataFrame:
    """Distinct reports (msgid, status, reportTime), each from its earliest landed line."""
    first = earliest_per_key(report_rows(landed_line), ["msgid", "status", "report_time_raw"],
                             ["landed_at", "line_id"])
    return first.select("file_name", "line_no", "account", "operator", "batch_seq", "mobile", "msgid",
                        "report_time", "status")


def delivery_status_counts(reports: DataFrame) -> DataFrame:
    return (reports.where(F.col("report_time").isNotNull())
                   .groupBy(utc_day("report_time").alias("day"), "status")
                   .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("msgid").alias("messages"))
                   .orderBy("day", "status"))


def carrier_daily_counts(reports: DataFrame, start="2024-06-01", end="2024-07-01") -> DataFrame:
    s, e = as_date(start), as_date(end)
    day = utc_day("report_time")
    rows = reports.where((day >= F.lit(s)) & (day < F.lit(e)))
    agg = rows.groupBy("account", "operator", day.alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("status") == DELIVERED).alias("delivered"))
    return agg.withColumn("failed", F.col("reports") - F.col("delivered")).orderBy("account", "operator", "day")


def traffic_flag(reports: DataFrame, spark: SparkSession, start="2024-06-01", end="2024-07-01") -> DataFrame:
    s, e = as_date(start), as_date(end)
    day = utc_day("report_time")
    counts = (reports.where((day >= F.lit(s)) & (day < F.lit(e)))
                     .groupBy(day.alias("day"))
                     .agg(F.count_if(F.col("account") == "verify").alias("verify_reports"),
                          F.count_if(F.col("account") == "marketing").alias("marketing_reports")))
    out = day_range(spark, s, e).join(counts, "day", "left")
    v = F.coalesce("verify_reports", F.lit(0)).cast("bigint")
    m = F.coalesce("marketing_reports", F.lit(0)).cast("bigint")
    return out.select("day", v.alias("verify_reports"), m.alias("marketing_reports"),
                      ((v > 0) | (m > 0)).alias("has_traffic")).orderBy("day")


def delivery_detail(reports: DataFrame, account: str = "", day="", page_no: int | str = "") -> DataFrame:
    """Reports of each account and day, newest first, in pages of 50; empty parameters choose everything.

    Places are counted in two steps, so that a busy day is never sorted in
    one task: reports are numbered within their report minute, and minutes
    are placed by the running total of the minutes after them.
    """
    rows = reports.where(F.col("report_time").isNotNull()).withColumn("day", utc_day("report_time"))
    if account:
        rows = rows.where(F.col("account") == account)
    if day:
        rows = rows.where(F.col("day") == F.lit(as_date(day)))
    whole_day = Window.partitionBy("account", "day")
    earlier_pages = whole_day.orderBy(F.desc("report_time")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("account", "day", "report_time").agg(F.count(F.lit(1)).alias("_n"))
                   .select(F.col("account").alias("_account"), F.col("report_time").alias("_minute"),
                           F.sum("_n").over(whole_day).alias("total_count"),
                           F.coalesce(F.sum("_n").over(earlier_pages), F.lit(0)).alias("_before")))
    within = Window.partitionBy("account", "report_time").orderBy(F.asc_nulls_last("msgid"), F.asc_nulls_last("status"))
    placed = rows.withColumn("_place", F.row_number().over(within)).join(
        minutes, F.col("account").eqNullSafe(F.col("_account")) & (F.col("report_time") == F.col("_minute")))
    number = F.floor((F.col("_before") + F.col("_place") - 1) / DETAIL_PAGE_SIZE).cast("int") + 1
    out = placed.select("account", "day", number.alias("page"), "total_count", "msgid", "mobile", "operator",
                        "status", "report_time")
    return out.where(F.col("page") == int(page_no)) if page_no else out


# ------------------------------------------------------------ inbound replies

def inbound_replies(landed_line: DataFrame) -> DataFrame:
    lines = landed_line.where(F.col("file_kind") == "inbound")
    parsed = _parsed(lines, INBOUND_SCHEMA)
    rows = parsed.select("file_name", "line_no", F.posexplode("_j.result").alias("pos", "r"))
    millis = F.col("r.moTime").try_cast("bigint")
    return rows.select("file_name", "line_no", (F.col("pos") + 1).cast("int").alias("element_no"),
                       F.col("r.destcode").alias("destcode"),
                       F.timestamp_millis(millis).alias("mo_time"),
                       normalise_phone(F.col("r.mobile")).alias("mobile"),
                       F.col("r.msg").alias("msg"))


# ------------------------------------------------------------ recipient uploads

def with_recipient_checks(lines: DataFrame) -> DataFrame:
    """Adds phone_raw, content, normalised phone and ``reason`` (first broken rule, or null)
    to lines read as recipient-file data lines."""
    text = strip_bom("line")
    has, first, rest = split_first_field(text)
    rows = lines.select("*", has.alias("_has"),
                        F.when(has, unquote(first)).otherwise(text).alias("phone_raw"),
                        F.when(has, unquote(rest)).alias("content"))
    rows = rows.withColumn("phone", normalise_phone("phone_raw"))
    digits = F.length("phone")
    reason = (F.when(~F.col("_has"), F.lit("no_separator"))
               .when(F.char_length("phone_raw") > MAX_RAW_PHONE, F.lit("phone_too_long"))
               .when(F.char_length("content") > MAX_CONTENT, F.lit("content_too_long"))
               .when(F.col("content") == "", F.lit("empty_content"))
               .when(F.col("phone").isNull() | (digits < PHONE_DIGITS[0]) | (digits > PHONE_DIGITS[1]),
                     F.lit("bad_phone")))
    return rows.withColumn("reason", reason).drop("_has")


def recipient_lines(landed_line: DataFrame) -> DataFrame:
    """Data lines of uploaded recipient files, parsed into phone and content, with ``reason``."""
    data = landed_line.where((F.col("file_kind") == "recipients") & (F.col("line_no") > 1))
    return with_recipient_checks(data.select("line_id", "file_name", "line_no", "line")).select(
        "line_id", "file_name", "line_no", "line", "phone_raw", "content", "phone", "reason")


def upload_preview(landed_line: DataFrame) -> DataFrame:
    """The first ten data lines (line_no 2 to 11) of every recipient file."""
    rows = recipient_lines(landed_line.where(F.col("line_no") <= PREVIEW_ROWS + 1))
    return rows.select("file_name", "line_no", F.col("phone_raw").alias("phone"), "content") \
               .orderBy("file_name", "line_no")


def accepted_recipients(lines: DataFrame) -> DataFrame:
    """Valid recipients of parsed ``lines``; repeats of (phone, content) in a file keep the first line."""
    ok = lines.where(F.col("reason").isNull())
    first = earliest_per_key(ok.select("file_name", "phone", "content", "line_no"),
                             ["file_name", "phone", "content"], ["line_no"])
    return first.select("file_name", "line_no", "phone", "content")


def rejected_recipients(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def recipients_prepared(landed_line: DataFrame) -> DataFrame:
    """Valid recipients with normalised phones."""
    return accepted_recipients(recipient_lines(landed_line))


def recipients_rejected(landed_line: DataFrame) -> DataFrame:
    """Lines that break a rule, with the first one they break."""
    return rejected_recipients(recipient_lines(landed_line))


def prepare_recipients(landed_line: DataFrame, prepared_path: str, rejected_path: str) -> DataFrame:
    """Write prepared recipients and rejected lines to two outputs from one parse; return the prepared rows."""
    lines = recipient_lines(landed_line).persist(StorageLevel.DISK_ONLY)
    accepted_recipients(lines).write.mode("overwrite").parquet(prepared_path)
    rejected_recipients(lines).write.mode("overwrite").parquet(rejected_path)
    lines.unpersist()
    return landed_line.sparkSession.read.parquet(prepared_path)


# ------------------------------------------------------------ validation

def landed_line_validation(landed_line: DataFrame) -> DataFrame:
    """Every landed line that cannot be used, with the reason (by file kind), in one scan."""
    kind = F.col("file_kind")
    is_obj = _json_object(F.col("_raw"))
    code = F.from_json("_raw", StructType([StructField("code", StringType())])).getField("code")
    result_size = F.size(F.from_json("_raw", StructType([
        StructField("result", ArrayType(StringType()))])).getField("result"))
    json_reason = (F.when(~is_obj, F.lit("bad_json"))
                    .when(code.isNull() | (code != "0"), F.lit("error_code"))
                    .when(result_size.isNull() | (result_size <= 0), F.lit("empty_result")))
    # recipient parsing runs on recipient lines only; other kinds pass a null line through it
    rows = with_recipient_checks(landed_line.select(
        "line_id", "file_name", "file_kind", "line_no",
        F.when(kind == "recipients", F.col("line")).alias("line"), F.col("line").alias("_raw")))
    reason = (F.when(kind.isin("delivery_report", "inbound"), json_reason)
               .when(kind == "recipients",
                     F.when(F.col("line_no") == 1, F.lit(None).cast("string")).otherwise(F.col("reason")))
               .otherwise(F.lit("unknown_kind")))
    return (rows.select("line_id", "file_name", "file_kind", "line_no", reason.cast("string").alias("reason"))
                .where(F.col("reason").isNotNull()))


# ------------------------------------------------------------------ runners

def _ll(spark, source_dir):
    return Tables(spark, source_dir).landed_line


def run_delivery_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_reports(_ll(spark, source_dir))


def run_delivery_detail(spark: SparkSession, source_dir: str, account: str = "", day="", page_no="") -> DataFrame:
    return delivery_detail(delivery_reports(_ll(spark, source_dir)), account, day, page_no)


def run_delivery_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_status_counts(delivery_reports(_ll(spark, source_dir)))


def run_carrier_daily_counts(spark: SparkSession, source_dir: str, start="2024-06-01", end="2024-07-01") -> DataFrame:
    return carrier_daily_counts(delivery_reports(_ll(spark, source_dir)), start, end)


def run_traffic_flag(spark: SparkSession, source_dir: str, start="2024-06-01", end="2024-07-01") -> DataFrame:
    return traffic_flag(delivery_reports(_ll(spark, source_dir)), spark, start, end)


def run_inbound_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return inbound_replies(_ll(spark, source_dir))


def run_upload_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return upload_preview(_ll(spark, source_dir))


def run_recipients_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store prepared recipients and, apart from them, rejected lines with their reason; return the prepared ones."""
    return prepare_recipients(_ll(spark, source_dir), store_dir(spark, source_dir, "recipients_prepared"),
                              store_dir(spark, source_dir, "recipients_rejected"))


def run_recipients_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    return recipients_rejected(_ll(spark, source_dir))


def run_landed_line_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lines that cannot be used in a quarantine table and return it."""
    path = store_dir(spark, source_dir, "landed_line_quarantine")
    landed_line_validation(_ll(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
