"""Formats at the edges: user-entered times, ISO times with offsets, JSON
record output, column-name styles and chart day labels."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_user_time(c) -> Column:
    """A time typed by a user: 'yyyy-M-d H:m:s' with one- or two-digit fields, or a bare date.

    Unparseable text gives null instead of an error.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(F.try_to_timestamp(s, F.lit("yyyy-M-d H:m:s")), F.try_to_timestamp(s, F.lit("yyyy-M-d")))


def iso_to_plain(c) -> Column:
    """'yyyy-MM-ddTHH:mm:ss+offset' as 'yyyy-MM-dd HH:mm:ss' (the local time as written)."""
    s = F.col(c) if isinstance(c, str) else c
    local = F.split(s, r"\+").getItem(0)
    return F.date_format(F.try_to_timestamp(local, F.lit("yyyy-MM-dd'T'HH:mm:ss")), "yyyy-MM-dd HH:mm:ss")


def compact_stamp(c, with_time: bool = True) -> Column:
    """yyyyMMddHHmmss (or yyyyMMdd) text of a timestamp, as supplier requests expect."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyyMMddHHmmss" if with_time else "yyyyMMdd")


def day_axis_label(day: str, first_day: str) -> Column:
    """Chart axis label: the full date on the first point, the two-digit day elsewhere."""
    return F.when(F.col(day) == F.col(first_day), F.date_format(day, "yyyy-MM-dd")).otherwise(
        F.date_format(day, "dd"))


def as_json_records(df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                    date_format: str = "yyyy-MM-dd") -> DataFrame:
    """One JSON object per row (column ``json``), times in the given formats, decimals as numbers."""
    return df.select(F.to_json(F.struct(*df.columns),
                               {"timestampFormat": timestamp_format, "dateFormat": date_format}).alias("json"))


def snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename camelCase columns (as landed JSON has them) to snake_case."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def camel_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[camel_case(c) for c in df.columns])


def count_with_share(n, pct) -> Column:
    """Display label 'n (p.pp%)' of a count and its percentage."""
    c = F.col(n) if isinstance(n, str) else n
    p = F.col(pct) if isinstance(pct, str) else pct
    return F.format_string("%d (%.2f%%)", c, p)


def parse_json_list(c, element_ddl: str) -> Column:
    """A JSON array stored as text; a missing value reads as the empty list."""
    s = F.col(c) if isinstance(c, str) else c
    return F.from_json(F.coalesce(s, F.lit("[]")), f"array<{element_ddl}>")


def parse_int_list(text) -> list[int]:
    """'0,10, 20' (or an iterable of numbers) as a list of ints; empty items are skipped."""
    if text is None:
        return []
    items = text.split(",") if isinstance(text, str) else list(text)
    return [int(str(i).strip()) for i in items if str(i).strip()]
