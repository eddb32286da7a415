"""Streams: the final result equals the batch job, whatever the batch sizes,
and a query restarted from its checkpoint neither loses nor repeats input."""

import os

from pyspark.sql import functions as F

import oracle
from turnaround.plans import discharge, feeds
from turnaround.streaming import orders as so
from turnaround.streaming import visits as sv
from turnaround.streaming.common import run_to_end, stream_source
from turnaround.sources.schemas import SCHEMAS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split(spark, data_dir, name, folder, parts, order=None):
    """Write a table as several files, each a later batch of the stream."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts)) if order is None else F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)
    )
    tagged = df.withColumn("_part", bucket)
    for p in range(parts):
        tagged.where(F.col("_part") == (p if order is None else p + 1)).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p:03d}")
        )
    return [os.path.join(folder, f"part{p:03d}") for p in range(parts)]


def _stage(spark, parts, upto, target):
    """Make the first ``upto`` parts visible in the source folder."""
    os.makedirs(target, exist_ok=True)
    for p in parts[:upto]:
        dest = os.path.join(target, os.path.basename(p) + ".parquet")
        if not os.path.exists(dest):
            f = next(x for x in os.listdir(p) if x.endswith(".parquet"))
            os.link(os.path.join(p, f), dest)


def test_order_ingest_resumes_without_loss_or_duplicates(spark, scratch_dir):
    data = oracle.data_dir("odd")
    parts = _split(spark, data, "care_orders", os.path.join(scratch_dir, "parts"), 4)
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for upto in (2, 4, 4):  # stop after half the feed, resume, then re-run with nothing new
        _stage(spark, parts, upto, src)
        stream = stream_source(spark, src, SCHEMAS["care_orders"], max_files_per_trigger=1)
        run_to_end(so.start_order_ingest(spark, stream, out))
    got = so.read_ingested_orders(spark, out)
    assert _rows(got) == _rows(feeds.ingest_care_orders(spark, data, os.path.join(scratch_dir, "batch")))


def test_latest_order_state_survives_restart(spark, scratch_dir):
    data = oracle.data_dir("sf0.001")
    parts = _split(spark, data, "care_orders", os.path.join(scratch_dir, "parts"), 3)
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    visits = spark.read.parquet(os.path.join(data, "visits.parquet"))
    for upto in (1, 3):
        _stage(spark, parts, upto, src)
        stream = stream_source(spark, src, SCHEMAS["care_orders"], max_files_per_trigger=1)
        run_to_end(so.start_latest_orders(spark, stream, visits, out))
    assert _rows(so.read_latest_orders(spark, out)) == _rows(discharge.latest_discharge_order(spark, data))


def test_hourly_counts_do_not_double_count_after_restart(spark, scratch_dir):
    data = oracle.data_dir("odd")
    parts = _split(spark, data, "care_orders", os.path.join(scratch_dir, "parts"), 3)
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for upto in (2, 3, 3):
        _stage(spark, parts, upto, src)
        stream = stream_source(spark, src, SCHEMAS["care_orders"], max_files_per_trigger=1)
        run_to_end(so.start_hourly_orders(spark, stream, out))
    con = oracle.duck(data)
    oracle.assert_same(so.read_hourly_orders(spark, out), con, so.STREAM_HOURLY_DISCHARGE_ORDERS_SQL)


import pytest


@pytest.mark.parametrize("compact_every", [0, 2])
def test_visit_upsert_in_arrival_batches_equals_batch_merge(spark, scratch_dir, compact_every):
    data = oracle.data_dir("odd")
    parts = _split(spark, data, "visit_changes", os.path.join(scratch_dir, "parts"), 4, order="received_ts")
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    visits = spark.read.parquet(os.path.join(data, "visits.parquet"))
    for upto in (1, 3, 4):
        _stage(spark, parts, upto, src)
        stream = stream_source(spark, src, SCHEMAS["visit_changes"], max_files_per_trigger=1)
        run_to_end(sv.start_visit_upsert(spark, stream, visits, f"{out}/visits", f"{out}/_checkpoint",
                                         compact_every=compact_every))
    got = sv.read_visit_table(spark, f"{out}/visits")
    con = oracle.duck(data)
    oracle.assert_same(got, con, feeds.MERGE_VISIT_CHANGES_SQL)


def test_late_monitor_counts_first_arrivals(spark, scratch_dir):
    data = oracle.data_dir("odd")
    parts = _split(spark, data, "visit_changes", os.path.join(scratch_dir, "parts"), 3, order="received_ts")
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for upto in (2, 3):
        _stage(spark, parts, upto, src)
        stream = stream_source(spark, src, SCHEMAS["visit_changes"], max_files_per_trigger=1)
        run_to_end(sv.start_late_monitor(spark, stream, out))
    con = oracle.duck(data)
    oracle.assert_same(sv.read_late_monitor(spark, out), con, sv.STREAM_LATE_CHANGE_MONITOR_SQL)


def test_daily_outbox_follows_late_changes(spark, scratch_dir):
    data = oracle.data_dir("sf0.001")
    parts = _split(spark, data, "visit_changes", os.path.join(scratch_dir, "parts"), 3, order="received_ts")
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for upto in (1, 3):
        _stage(spark, parts, upto, src)
        stream = stream_source(spark, src, SCHEMAS["visit_changes"], max_files_per_trigger=1)
        run_to_end(sv.start_daily_outbox(spark, data, stream, out))
    got = discharge.read_outbox(spark, f"{out}/outbox")
    # expected: the outbox of every day computed in one go on the merged visits
    merged = feeds.merge_visit_changes(spark, data, os.path.join(scratch_dir, "merged"))
    from turnaround.sources.tables import tables
    from turnaround.sources.sinks import day_range

    t = sv._Tables(tables(spark, data), merged)
    want = sv.outbox_for_days(t, day_range("2026-03-02", "2026-05-01"))
    assert _rows(got) == _rows(want)
    assert got.groupBy("run_date", "report_name").count().where("count > 1").count() == 0
