"""Reusable DataFrame operators: latest version per key, calendars, paging."""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    TimestampType,
)


_FIXED_WIDTH = (BooleanType, ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DateType,
                TimestampType, DecimalType)


def _packed_order(df: DataFrame, order: Sequence[str]) -> Column | None:
    """(timestamp, bigint id) as one DECIMAL(38,0): micros * 10^19 + id, ordered like the pair.

    One fixed-width ordering value lets Spark keep the aggregation buffers in
    its hash aggregate.  Valid for non-negative ids (time-ordered ids are).
    """
    if len(order) != 2:
        return None
    types = {f.name: f.dataType for f in df.schema.fields}
    if not (isinstance(types[order[0]], TimestampType) and isinstance(types[order[1]], LongType)):
        return None
    return order_key(order[0], order[1])


def order_key(ts: str, ident: str) -> Column:
    """Fixed-width ordering value of (timestamp, non-negative bigint id) pairs."""
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    return micros * F.lit(decimal.Decimal(10 ** 19)).cast("decimal(38,0)") + F.col(ident).cast("decimal(38,0)")


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    cols = df.columns
    packed = _packed_order(df, order)
    if packed is not None:
        ordering = packed
    else:
        ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    others = [c for c in cols if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    single = packed is not None or len(order) == 1
    if single and all(isinstance(types[c], _FIXED_WIDTH) for c in others):
        # Per-column picks by a unique ordering: all buffers are fixed-width (hash aggregate).
        return df.groupBy(*keys).agg(*[pick(c, ordering).alias(c) for c in others]).select(*cols)
    return (df.groupBy(*keys)
              .agg(pick(F.struct(*[F.col(c) for c in cols]), ordering).alias("_r"))
              .select("_r.*"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (unique within a key).

    ``max_by`` keeps all columns; Spark aggregates partially on the map side,
    so a hot key is reduced inside each task before the shuffle.
    """
    return _pick(df, keys, order, F.max_by)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (unique within a key)."""
    return _pick(df, keys, order, F.min_by)


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the row with the greatest ``version``, when rows tying on (key, version) are copies.

    Each column is taken with its own ``max_by(column, version)``.  Because
    tying rows are identical, all columns come from the same version; and with
    fixed-width columns every buffer is fixed-width, so Spark plans a hash
    aggregate with map-side partial aggregation (no sort, and a hot key is
    reduced inside each task before the shuffle).
    """
    others = [c for c in df.columns if c not in (key, version)]
    aggs = [F.max(version).alias(version)] + [F.max_by(c, version).alias(c) for c in others]
    return df.groupBy(key).agg(*aggs).select(*df.columns)


def current_state(bill_sub: DataFrame) -> DataFrame:
    """Instalments in current state: per id the version with the latest updated_at.

    Versions equal in (id, updated_at) are exact copies, so any of them is the state.
    """
    return latest_version(bill_sub, "id", "updated_at")


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def midnight(d) -> Column:
    """The start of a day in the session's time zone, whatever zone the driver's machine has."""
    return F.lit(as_date(d).isoformat()).cast("timestamp")


def next_month(d) -> dt.date:
    d = as_date(d)
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def day_range(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """Every date in [start, end) as a distributed one-column DataFrame."""
    s, e = as_date(start), as_date(end)
    n = max((e - s).days, 0)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def with_segments(df: DataFrame, name: str, values: Sequence) -> DataFrame:
    """Repeat every row once per segment value (a fixed, small list)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def gap_fill(spine: DataFrame, facts: DataFrame, keys: Sequence[str],
             measures: Sequence[str]) -> DataFrame:
    """Left-join aggregated facts onto a complete spine; missing measures become 0."""
    out = spine.join(facts, list(keys), "left")
    return out.select(*keys, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def snapshot_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What turns the rows of ``before`` into those of ``after``: the keys, change, old and new.

    Both have the same columns; old and new hold those that are not keys.  Equal
    rows cancel each other out, as often as both sides have them.  What remains
    of a key is paired: a row on both sides has 'changed', one on a single
    side is 'deleted' or 'inserted'.
    """
    others = [c for c in before.columns if c not in keys]
    sides = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    left = sides.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    rows = left.select(*keys, F.struct(*others).alias("_row"), (F.col("_n") < 0).alias("_is_new"),
                       F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy"))
    # Equal rows are gone by now, so a key has as many rows here as it has changes.
    place = F.row_number().over(Window.partitionBy(*keys, "_is_new").orderBy(F.xxhash64("_row"), "_copy"))
    pairs = rows.withColumn("_place", place).groupBy(*keys, "_place").agg(
        F.first(F.when(~F.col("_is_new"), F.col("_row")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("_is_new"), F.col("_row")), ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("changed")
    return pairs.select(*keys, change.alias("change"), "old", "new")


def total_rows(df: DataFrame) -> Column:
    """Number of rows of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def page(df: DataFrame, order: Sequence[Column], page_no: int, size: int) -> DataFrame:
    """Rows at positions (page-1)*size+1 … page*size of ``df`` in ``order``.

    Planned as a top-k (TakeOrderedAndProject) with an offset: each task keeps
    only its best page_no*size rows, so nothing unbounded reaches one task.
    """
    if page_no < 1:
        raise ValueError("page numbers start at 1")
    return df.orderBy(*order).offset((page_no - 1) * size).limit(size)


def page_after(df: DataFrame, order: Sequence[tuple[str, bool]], after: Sequence | None, size: int) -> DataFrame:
    """The ``size`` rows that follow the row whose order values are ``after`` (keyset paging).

    ``order`` lists (column, descending) pairs and must identify rows uniquely.
    Each task keeps only ``size`` candidates however deep the page is, unlike
    an offset, which keeps every row before the page.  ``after=None`` gives
    the first page.
    """
    if after is not None:
        cond = None
        for i, (name, desc) in enumerate(order):
            # rows tied with the last row on the first i columns and strictly after it on column i
            step = (F.col(name) < F.lit(after[i])) if desc else (F.col(name) > F.lit(after[i]))
            for j in range(i):
                step = step & (F.col(order[j][0]) == F.lit(after[j]))
            cond = step if cond is None else (cond | step)
        df = df.where(cond)
    return df.orderBy(*[F.col(n).desc() if d else F.col(n).asc() for n, d in order]).limit(size)


def total_pages(total: Column, size: int) -> Column:
    return F.call_function("div", F.greatest(total, F.lit(1)) - 1, F.lit(size)) + 1
