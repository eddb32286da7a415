"""Parallel extract of a table from an operational database over JDBC.

The table is read in ``num_partitions`` ranges of a numeric column (the
admission number for visits): Spark issues one query per range, each
running in its own task, so the extract is spread over the cluster instead
of funnelled through one connection. The bounds are taken from the
database itself with one small MIN/MAX query, so the ranges cover every
row; rows outside them still land in the first or last range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_bounds_query(table: str, column: str) -> str:
    """Subquery returning the column's bounds, run in the database."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"


def read_ranges(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
    properties: dict | None = None, lower: int | None = None, upper: int | None = None, fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``column``.

    Without ``lower``/``upper`` the bounds are read from the database first.
    Filters and column selections applied to the result are pushed into
    each range query by Spark.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        b = spark.read.jdbc(url, range_bounds_query(table, column), properties=props).first()
        lower, upper = (b[0], b[1]) if b is not None else (0, 0)
        if lower is None:
            lower, upper = 0, 0
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def load_visits_jdbc(spark: SparkSession, url: str, table: str = "visits", num_partitions: int = 64,
                     properties: dict | None = None) -> DataFrame:
    """Extract the visit table in parallel ranges of ``admission_id``, cast
    to the declared visit schema."""
    from pyspark.sql import functions as F

    from turnaround.sources.schemas import VISITS

    raw = read_ranges(spark, url, table, "admission_id", num_partitions, properties)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in VISITS.fields])
