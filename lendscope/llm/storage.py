"""Intermediate tables of the corpus operators, kept on storage all executors share."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from lendscope.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


#: Settings while a table is written: shuffle files go at the job's end, not when the driver next collects garbage,
#: and Python workers get few rows at a time, since whole texts may be long.
_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


@contextlib.contextmanager
def _writing(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in _WRITING}
    for key, value in _WRITING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    This cuts the lineage: what follows reads files that outlive an executor,
    and values that depend on how tasks were numbered stay as written.
    """
    path = new_folder(df.sparkSession, name)
    with _writing(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
