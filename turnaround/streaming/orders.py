"""Streaming order feed: ingest, hourly discharge-order counts and the
latest discharge order per admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.config import DEFAULT, ReportConfig
from turnaround.operators import quality as q
from turnaround.operators.common import fresh_folder
from turnaround.operators.orders import qualifying_test
from turnaround.sources.schemas import CARE_ORDERS
from turnaround.sources.tables import tables
from turnaround.streaming.common import (
    latest_per_key, read_epochs, run_to_end, start, table_stream, write_epoch,
)


def start_order_ingest(spark: SparkSession, orders: DataFrame, out_dir: str, **trigger):
    """Ingest an order stream into ``out_dir/orders`` and quarantine
    unusable orders in ``out_dir/quarantine``.

    Redelivered copies are dropped by a streaming de-duplication on the
    order number, whose state lives in the checkpoint, so a copy arriving
    in a later batch adds nothing.
    """
    unique = orders.dropDuplicates(["order_id"])

    def sink(batch: DataFrame, epoch: int) -> None:
        checked = q.check_orders(batch).persist()
        write_epoch(checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/orders", epoch)
        write_epoch(checked.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine", epoch)
        checked.unpersist()

    return start(unique.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", **trigger)


def read_ingested_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, f"{out_dir}/orders", CARE_ORDERS).drop("epoch")


def stream_order_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Ingest the order feed as a stream and return the order table."""
    out = out_dir or fresh_folder(spark, "stream_order_ingest")
    run_to_end(start_order_ingest(spark, table_stream(spark, data_dir, "care_orders", source), out))
    return read_ingested_orders(spark, out)


def hour_start(ts) -> F.Column:
    """Start of the clock hour of a wall-clock timestamp (zone-free)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.substring(c.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


HOURLY_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampNTZType()), T.StructField("n_orders", T.LongType())])


def start_hourly_orders(spark: SparkSession, orders: DataFrame, out_dir: str, cfg: ReportConfig = DEFAULT, **trigger):
    """Count distinct qualifying orders per hour of entry. Only hours touched
    by a batch are written (update mode); late rows update their hour."""
    qual = orders.where(F.col("entered_ts").isNotNull() & qualifying_test(cfg)).select("order_id", "entered_ts")
    counts = qual.dropDuplicates(["order_id"]).groupBy(hour_start("entered_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{out_dir}/hours", epoch)

    return start(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/_checkpoint", **trigger)


def read_hourly_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, f"{out_dir}/hours", HOURLY_SCHEMA), "hour_start", ["n_orders"])


def stream_hourly_discharge_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Qualifying discharge orders per hour of entry, from the order stream."""
    out = out_dir or fresh_folder(spark, "stream_hourly_discharge_orders")
    run_to_end(start_hourly_orders(spark, table_stream(spark, data_dir, "care_orders", source), out))
    return read_hourly_orders(spark, out)


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("latest_entered_ts", T.TimestampNTZType()),
        T.StructField("n_orders", T.LongType()),
    ]
)


def start_latest_orders(spark: SparkSession, orders: DataFrame, visits: DataFrame, out_dir: str, cfg: ReportConfig = DEFAULT, **trigger):
    """Keep each admission's latest qualifying order and order count as
    streaming aggregation state; each batch writes the admissions it
    changed. An order entered earlier than the stored latest one cannot
    replace it, because the state keeps the maximum."""
    qual = orders.where(qualifying_test(cfg)).select("order_id", "admission_id", "patient_id", "entered_ts")
    unique = qual.dropDuplicates(["order_id"])
    matched = unique.join(visits.select("admission_id", "patient_id"), ["admission_id", "patient_id"], "inner")
    agg = matched.groupBy("admission_id").agg(
        F.max("entered_ts").alias("latest_entered_ts"), F.count(F.lit(1)).alias("n_orders")
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{out_dir}/latest", epoch)

    return start(agg.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/_checkpoint", **trigger)


def read_latest_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_epochs(spark, f"{out_dir}/latest", LATEST_SCHEMA)
    return latest_per_key(deltas, "admission_id", ["latest_entered_ts", "n_orders"])


def stream_latest_order_per_admission(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Latest qualifying discharge order per admission, kept current from
    the order stream joined to the visit table."""
    out = out_dir or fresh_folder(spark, "stream_latest_order_per_admission")
    visits = tables(spark, data_dir).visits
    run_to_end(start_latest_orders(spark, table_stream(spark, data_dir, "care_orders", source), visits, out))
    return read_latest_orders(spark, out)


# ---------------------------------------------------------------- reference SQL
# Final results once the whole feed has streamed in.

STREAM_HOURLY_DISCHARGE_ORDERS_SQL = """
SELECT date_trunc('hour', entered_ts) AS hour_start, count(DISTINCT order_id) AS n_orders
FROM care_orders
WHERE entered_ts IS NOT NULL
  AND rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
  AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
GROUP BY 1
"""
