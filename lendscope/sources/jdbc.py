"""Reading the operational database directly, partitioned by a numeric column.

The jobs read parquet extracts; where a table is read straight from the
source database, a range-partitioned JDBC read keeps the load parallel:
Spark issues ``num_partitions`` queries, each over one slice of
``partition_column`` between ``lower`` and ``upper``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
                    num_partitions: int, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
