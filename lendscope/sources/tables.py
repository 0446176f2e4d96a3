"""Readers for the lending and outreach tables.

Each table is a parquet dataset named ``<name>.parquet`` under a folder given
by the caller.  Reads are lazy: Catalyst prunes columns and pushes filters
into the parquet scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.schemas import SCHEMAS

LENDING_TABLES = (
    "user_account", "user_identity", "user_detail", "application", "bill",
    "bill_sub", "remittance", "repayment_history", "login_log",
    "sendmessage_log", "balance_reading", "landed_line", "collector_assignment",
)

# Tables open to condition-based search, in the order the search form lists them.
SEARCHABLE_TABLES = (
    "user_account", "user_identity", "bill", "application",
    "repayment_history", "remittance",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table by name from ``source_dir`` with its declared schema."""
    if name not in LENDING_TABLES:
        raise ValueError(f"unknown table: {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).bill_sub`` reads that table."""

    def __init__(self, spark: SparkSession, source_dir: str):
        from lendscope.session import apply_job_conf
        apply_job_conf(spark)
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LENDING_TABLES:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def searchable(self, name: str) -> DataFrame:
        if name not in SEARCHABLE_TABLES:
            raise ValueError(f"table not searchable: {name}")
        return read_table(self.spark, self.source_dir, name)


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Read one table as a stream of its parquet files.

    A table stored as a folder is streamed as that folder; a table stored as
    a single file is streamed from its parent folder with a file-name filter.
    """
    import os
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
