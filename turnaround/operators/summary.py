"""Per-report averages over detail rows.

The averages are of whole timestamps, not times of day: orders at 22:00 and
at 10:00 the next morning average to 04:00. Sums are of integer epoch
seconds, so the aggregate is partial on the map side and exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.functions.clock import combine_date_time, epoch_seconds, mean_clock


def order_timestamp() -> Column:
    """Order timestamp of a detail row from its date and dotted time text."""
    return combine_date_time("order_date", "order_time")


def detail_discharge_timestamp() -> Column:
    return combine_date_time("discharge_date", "discharge_time")


def round_half_up(c: Column, digits: int = 2) -> Column:
    return F.round(c, digits)


def average_columns() -> list[Column]:
    order_s = epoch_seconds(order_timestamp())
    disch_s = epoch_seconds(detail_discharge_timestamp())
    minutes = F.col("order_to_discharge_minutes")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(order_s).alias("n_orders"),
        mean_clock(order_s).alias("avg_order_time"),
        F.count(disch_s).alias("n_discharges"),
        mean_clock(disch_s).alias("avg_discharge_time"),
        F.count(minutes).alias("n_measured"),
        round_half_up(F.avg(minutes)).alias("avg_order_to_discharge_minutes"),
    ]


def report_averages(detail: DataFrame, by=("report_name",)) -> DataFrame:
    """One row per group of detail rows with counts and the three averages."""
    return detail.groupBy(*by).agg(*average_columns())


def report_summary(detail: DataFrame, by=("report_name",)) -> DataFrame:
    return report_averages(detail, by).select(
        *by, "n_rows", "avg_order_time", "avg_discharge_time", "avg_order_to_discharge_minutes"
    )
