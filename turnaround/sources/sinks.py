"""Partitioned table sinks that a re-run or restart replaces cleanly.

A day's rows live in ``<table>/run_date=<day>/``. Writing a day overwrites
exactly that folder, so a re-run replaces it and touches no other day; an
empty re-run leaves the day's folder with no rows. Spark's committer
writes into a staging folder first, so a stopped write never leaves half a
day behind a successful marker, and the next run replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def partition_path(table: str, column: str, value) -> str:
    return f"{table.rstrip('/')}/{column}={value}"


def write_partition(df: DataFrame, table: str, column: str, value) -> None:
    """Replace one partition with ``df`` (which lacks the partition column)."""
    df.write.mode("overwrite").parquet(partition_path(table, column, value))


def replace_partitions(df: DataFrame, table: str, column: str, values) -> None:
    """Replace the partitions ``values`` of ``table`` with the rows of ``df``
    (partitioned by ``column``); partitions in ``values`` without rows end
    empty, and partitions outside ``values`` are untouched.

    ``df`` should be materialised (checkpointed or read from storage): it is
    read once for the write and once for the list of days with rows.
    """
    values = list(values)
    present = {r[0] for r in df.select(column).distinct().collect()}
    (
        df.where(df[column].isin(values))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table)
    )
    body = df.drop(column)
    for v in values:
        if v not in present:
            body.limit(0).write.mode("overwrite").parquet(partition_path(table, column, v))


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType, column: str, value=None) -> DataFrame:
    """Read a partitioned table with its declared schema; with ``value``,
    only that partition is listed and read."""
    reader = spark.read.schema(schema).option("basePath", table)
    if value is None:
        return reader.parquet(table)
    return reader.parquet(partition_path(table, column, value))


def day_range(first, last) -> list[dt.date]:
    first, last = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
