"""Condition-based search over whitelisted tables: one page with the total,
grouped counts by day and app, CSV export, and column descriptions.

A search is a list of (field, start, end) conditions combined with AND.
Each condition becomes a typed Column predicate (never SQL text), so
Catalyst pushes it into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, TimestampNTZType, TimestampType

from lendscope.operators.core import page, total_rows
from lendscope.plans.profile import export_csv
from lendscope.sources.tables import SEARCHABLE_TABLES, Tables

SEARCH_PAGE_SIZE = 100
DEFAULT_TABLE = "application"
DEFAULT_CONDITIONS = (("created_at", "2024-06-01", "2024-06-30 23:59:59"), ("status", ">60", ""))
APP_TABLES = ("user_account", "user_identity", "bill", "application")


class SearchError(ValueError):
    """A search names an unknown table or field, or a condition without bounds."""


def _text(c: F.Column, dtype: DataType) -> F.Column:
    """A value as the search form shows it: times to the second, decimals with all their places."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss") if isinstance(dtype, TimestampType) else c.cast("string")


def condition(df: DataFrame, field: str, start: str, end: str) -> F.Column | None:
    """Predicate of one (field, start, end) condition; None when the field is empty."""
    if not field:
        return None
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if field not in types:
        raise SearchError(f"unknown field: {field}")
    start, end = (start or "").strip(), (end or "").strip()
    if not start and not end:
        raise SearchError(f"condition on {field} has no bounds")
    dtype = types[field]
    c = F.col(field)

    def typed(v: str) -> F.Column:
        return F.lit(v).try_cast(dtype)

    if not start:
        pred = c <= typed(end)
    elif start[0] in "<>":
        pred = (c > typed(start[1:].strip())) if start[0] == ">" else (c < typed(start[1:].strip()))
    elif isinstance(dtype, BooleanType):
        pred = c == F.lit(start == "1")
    elif not end:
        pred = F.lower(_text(c, dtype)).contains(F.lower(F.lit(start)))
    else:
        pred = (c >= typed(start)) & (c <= typed(end))
    # A null field or an unparseable bound makes the comparison null, which a filter
    # treats as false; plain comparisons with literals reach the parquet scan.
    return c.isNotNull() & pred


def search_rows(df: DataFrame, conditions: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows of ``df`` matching every condition."""
    cond = F.lit(True)
    for field, start, end in conditions:
        p = condition(df, field, start, end)
        if p is not None:
            cond = cond & p
    return df.where(cond)


def _table(tables: Tables, name: str, allowed=SEARCHABLE_TABLES) -> DataFrame:
    if name not in allowed:
        raise SearchError(f"table not searchable: {name}")
    return tables.searchable(name)


def table_search(df: DataFrame, conditions=DEFAULT_CONDITIONS, page_no: int = 2) -> DataFrame:
    """One page of 100 matching rows ordered by the first column descending, plus the total."""
    matches = search_rows(df, conditions)
    total = total_rows(matches)
    rows = page(matches, [F.col(df.columns[0]).desc()], page_no, SEARCH_PAGE_SIZE)
    return rows.select("*", total.alias("total_count"))


def search_count_by_day(df: DataFrame, conditions=DEFAULT_CONDITIONS) -> DataFrame:
    return (search_rows(df, conditions).groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("day").desc()))


def search_count_by_app(df: DataFrame, conditions=DEFAULT_CONDITIONS) -> DataFrame:
    return (search_rows(df, conditions).groupBy("app_name")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("app_name").desc()))


def search_count_by_day_app(df: DataFrame, conditions=DEFAULT_CONDITIONS) -> DataFrame:
    return (search_rows(df, conditions).groupBy(F.to_date("created_at").alias("day"), "app_name")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("day").desc(), F.col("app_name").desc()))


def search_export(df: DataFrame, folder: str, conditions=DEFAULT_CONDITIONS, page_no: int = -1) -> DataFrame:
    """Write the first page_no*100 matching rows (all when page_no is -1) as CSV with a header."""
    matches = search_rows(df, conditions)
    if page_no != -1:
        if page_no < 1:
            raise SearchError("page must be -1 or at least 1")
        matches = matches.orderBy(F.col(df.columns[0]).desc()).limit(page_no * SEARCH_PAGE_SIZE)
    export_csv(matches, folder)
    return matches


def describe_tables(spark: SparkSession, tables: Tables) -> DataFrame:
    """Columns and types of each searchable table, as read, for building search forms."""
    rows = []
    for name in SEARCHABLE_TABLES:
        for pos, f in enumerate(tables.searchable(name).schema.fields, start=1):
            t = f.dataType
            rows.append((name, f.name, pos, t.simpleString(),
                         isinstance(t, (TimestampType, TimestampNTZType, DateType)),
                         isinstance(t, DecimalType), isinstance(t, BooleanType)))
    schema = ("table_name string, column_name string, position int, data_type string, "
              "is_time boolean, is_money boolean, is_flag boolean")
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ runners

def run_table_search(spark: SparkSession, source_dir: str, table=DEFAULT_TABLE, conditions=DEFAULT_CONDITIONS,
                     page_no: int = 2) -> DataFrame:
    return table_search(_table(Tables(spark, source_dir), table), conditions, page_no)


def run_search_count_by_day(spark: SparkSession, source_dir: str, table=DEFAULT_TABLE,
                            conditions=DEFAULT_CONDITIONS) -> DataFrame:
    return search_count_by_day(_table(Tables(spark, source_dir), table), conditions)


def run_search_count_by_app(spark: SparkSession, source_dir: str, table=DEFAULT_TABLE,
                            conditions=DEFAULT_CONDITIONS) -> DataFrame:
    return search_count_by_app(_table(Tables(spark, source_dir), table, APP_TABLES), conditions)


def run_search_count_by_day_app(spark: SparkSession, source_dir: str, table=DEFAULT_TABLE,
                                conditions=DEFAULT_CONDITIONS) -> DataFrame:
    return search_count_by_day_app(_table(Tables(spark, source_dir), table, APP_TABLES), conditions)


def run_search_export(spark: SparkSession, source_dir: str, folder: str | None = None, table=DEFAULT_TABLE,
                      conditions=DEFAULT_CONDITIONS, page_no: int = -1) -> DataFrame:
    from lendscope.session import store_dir
    folder = folder or store_dir(spark, source_dir, f"search_export_{table}")
    return search_export(_table(Tables(spark, source_dir), table), folder, conditions, page_no)


def run_describe_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_tables(spark, Tables(spark, source_dir))
