"""Steps that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.operators.common import common_keys, fresh_folder, hadoop_path, join_spread, stored

__all__ = ["BLANKS", "common_keys", "fresh_folder", "hadoop_path", "join_spread", "let", "read", "stored"]

#: White space that separates words and is stripped from lines.
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row, even where
    ``body`` uses it inside the function of another array expression."""
    return F.transform(F.array(value), body)[0]
