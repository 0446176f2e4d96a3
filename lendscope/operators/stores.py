"""Idempotent stored tables on parquet folders.

Four write patterns cover the stored tables of the jobs:

* ``replace_partitions`` — dynamic partition overwrite: a re-run replaces the
  partitions (days) it covers and leaves the others alone.
* ``insert_new_keys`` — insert-if-absent on a unique key: rows whose key is
  already stored are skipped, so re-runs add nothing twice.
* ``upsert_partitions`` — keyed merge that keeps, per key, the row with the
  greatest version, rewriting only the partitions the new records touch.
* ``upsert_latest`` — the same merge for small tables without a stable
  partition column: each merge writes a new generation folder and readers take
  the newest committed one, so a failed merge never leaves a half table.

Spark's commit protocol only publishes a job's files on success, so an
interrupted run leaves the stored table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.core import latest_per_key


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was committed yet.

    Only committed files are visible: uncommitted task output stays in the
    writer's hidden staging folders, which readers skip.
    """
    visible = [n for n in list_children(spark, path) if not n.startswith(("_", "."))]
    if not visible:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions present.

    Rows are first grouped by the partition columns, so a small partition gets
    one file per write; Spark deals a large one out over several tasks.
    """
    (df.hint("rebalance", *map(F.col, partition_cols)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def replace_value(df: DataFrame, path: str, column: str, value) -> None:
    """Replace the partition ``column`` = ``value`` with ``df``, also when ``df`` has no rows."""
    df.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{column}={value}")


def insert_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows of ``df`` whose key is not stored yet (one row per key)."""
    fresh = df.dropDuplicates(list(keys))
    existing = read_stored(spark, path)
    if existing is not None:
        fresh = fresh.join(existing.select(*keys), list(keys), "left_anti")
    fresh.write.mode("append").parquet(path)


def _generations(spark: SparkSession, path: str) -> list[int]:
    gens = []
    for name in list_children(spark, path):
        if name.startswith("gen=") and name[4:].isdigit() and committed(spark, f"{path}/{name}"):
            gens.append(int(name[4:]))
    return sorted(gens)


def read_latest_generation(spark: SparkSession, path: str) -> DataFrame | None:
    gens = _generations(spark, path)
    if not gens:
        return None
    return spark.read.parquet(f"{path}/gen={gens[-1]}")


def upsert_latest(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
                  version: Sequence[str]) -> DataFrame:
    """Merge ``df`` into the keyed table at ``path``; per key the greatest version wins.

    Replays and out-of-order arrivals leave the same table: the merge is a
    max over versions, which is associative and commutative.
    """
    gens = _generations(spark, path)
    merged = df
    if gens:
        current = spark.read.parquet(f"{path}/gen={gens[-1]}")
        merged = current.unionByName(df.select(*current.columns))
    result = latest_per_key(merged, keys, version)
    target = f"{path}/gen={(gens[-1] + 1) if gens else 0}"
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_partitions(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str], version: str,
                      partition: str) -> DataFrame:
    """Merge ``df`` into a table partitioned by ``partition``, rewriting only the partitions it touches.

    ``partition`` must be a column whose value never changes for a key (for
    example the month carried in a time-ordered id), so every key lives in
    one partition.  The touched partitions are read, merged with the new
    records (greatest ``version`` per key, so replays change nothing), cut
    from the table's lineage with a reliable checkpoint and written back
    with dynamic partition overwrite; untouched partitions are not read or
    written.  Each partition is replaced as a whole, so a stop half-way
    leaves every key in either its old or its new state, and repeating the
    merge completes it.
    """
    from lendscope.operators.core import latest_version
    touched = [r[0] for r in df.select(partition).distinct().collect()]
    merged = df
    existing = read_stored(spark, path)
    if existing is not None and touched:
        merged = existing.where(F.col(partition).isin(touched)).select(*df.columns).unionByName(df)
    result = latest_version(merged, keys[0], version) if len(keys) == 1 else latest_per_key(merged, keys, [version])
    replace_partitions(result.checkpoint(), path, [partition])
    return read_stored(spark, path)


def max_value(df: DataFrame, column: str):
    """Largest value of one column (a single scalar brought to the driver)."""
    return df.agg(F.max(column)).first()[0]
