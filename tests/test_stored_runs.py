"""Stored outputs: re-runs replace a day, exports read back, feeds do not
duplicate on re-run, merges are idempotent."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

import oracle
from turnaround.plans import discharge, feeds
from turnaround.plans.discharge import DETAIL_COLUMNS
from turnaround.sources.schemas import SCHEMAS


def _copy_data(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


TABLES = ["visits", "patients", "doctors", "care_orders", "routes", "visit_changes", "schedules", "schedule_recipients"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_run_stores_day_and_rerun_replaces_it(spark, scratch_dir):
    data = oracle.data_dir("sf0.001")
    out = os.path.join(scratch_dir, "store")
    first = _rows(discharge.daily_report_run(spark, data, "2026-04-02", out))
    other = _rows(discharge.daily_report_run(spark, data, "2026-04-03", out))
    again = _rows(discharge.daily_report_run(spark, data, "2026-04-02", out))
    assert first == again == _rows(discharge.discharge_outbox(spark, data, "2026-04-02"))
    outbox = spark.read.parquet(f"{out}/outbox")
    assert outbox.where("run_date = '2026-04-02'").count() == len(first)
    assert outbox.where("run_date = '2026-04-03'").count() == len(other)
    assert spark.read.parquet(f"{out}/detail").where("run_date = '2026-04-02'").count() == \
        discharge.discharge_detail(spark, data, "2026-04-02").count()
    assert spark.read.parquet(f"{out}/summary").where("run_date = '2026-04-02'").count() == len(first)


def test_empty_rerun_clears_the_day(spark, scratch_dir):
    src = oracle.data_dir("sf0.001")
    data = os.path.join(scratch_dir, "data")
    _copy_data(src, data, TABLES)
    out = os.path.join(scratch_dir, "store")
    assert discharge.daily_report_run(spark, data, "2026-04-02", out).count() > 0
    # the same visits without the day's discharges: the re-run finds no report
    empty = os.path.join(scratch_dir, "data_empty")
    _copy_data(src, empty, [t for t in TABLES if t != "visits"])
    v = spark.read.parquet(os.path.join(src, "visits.parquet"))
    v.where(F.col("discharge_date").isNull() | (F.col("discharge_date") != dt.date(2026, 4, 1))).write.parquet(
        os.path.join(empty, "visits.parquet")
    )
    assert discharge.daily_report_run(spark, empty, "2026-04-02", out).count() == 0
    assert spark.read.parquet(f"{out}/outbox").where("run_date = '2026-04-02'").count() == 0


def test_backfill_replaces_only_days_in_range(spark, scratch_dir):
    data = oracle.data_dir("sf0.001")
    out = os.path.join(scratch_dir, "backfill")
    wide = discharge.discharge_backfill(spark, data, "2026-03-02", "2026-05-01", out)
    n_wide = wide.count()
    narrow = discharge.discharge_backfill(spark, data, "2026-04-01", "2026-04-03", out)
    stored = spark.read.parquet(out)
    assert stored.count() == n_wide
    assert stored.where("run_date between '2026-04-01' and '2026-04-03'").count() == narrow.count()
    one_day = discharge.discharge_detail(spark, data, "2026-04-02")
    assert _rows(stored.where("run_date = '2026-04-02'").select(*DETAIL_COLUMNS)) == _rows(one_day)


def test_report_export_reads_back(spark, scratch_dir):
    data = oracle.data_dir("odd")
    out = os.path.join(scratch_dir, "export")
    rows = discharge.report_table_export(spark, data, "2026-04-02", out)
    want = _rows(rows.fillna(""))
    back = spark.read.option("header", True).csv(out)
    assert sorted(back.columns) == sorted(["report_name", *DETAIL_COLUMNS])
    got = _rows(back.select("report_name", *DETAIL_COLUMNS).fillna(""))
    assert got == want
    for d in os.listdir(out):
        if d.startswith("report_name="):
            with open(next(os.path.join(out, d, f) for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv"))) as fh:
                assert fh.readline().strip().split(",") == DETAIL_COLUMNS


def test_order_ingest_rerun_adds_nothing(spark, scratch_dir):
    data = oracle.data_dir("odd")
    out = os.path.join(scratch_dir, "orders")
    first = feeds.ingest_care_orders(spark, data, out).count()
    second = feeds.ingest_care_orders(spark, data, out).count()
    assert first == second
    quarantine = feeds.read_orders(spark, out, valid=False)
    assert 0 < quarantine.count() == quarantine.select("order_id").distinct().count()
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "null_entered_ts", "null_order_name", "null_order_status"
    }


def test_visit_ingest_sets_invalid_rows_aside(spark, scratch_dir):
    data = oracle.data_dir("odd")
    out = os.path.join(scratch_dir, "visits")
    valid = feeds.ingest_visits(spark, data, out).count()
    bad = feeds.read_checked(spark, out, SCHEMAS["visits"], valid=False).count()
    assert valid + bad == spark.read.parquet(os.path.join(data, "visits.parquet")).count()


def test_merge_reapplied_changes_nothing(spark, scratch_dir):
    data = oracle.data_dir("odd")
    out = os.path.join(scratch_dir, "merged")
    once = _rows(feeds.merge_visit_changes(spark, data, out))
    twice = _rows(feeds.merge_visit_changes(spark, data, out))
    assert once == twice


def test_merge_keeps_deleted_admission_deleted(spark, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    base = dt.datetime(2026, 3, 10, 8, 0)
    visit = (1, "0000000001", "2E", "1-A", "MED", 5, dt.date(2026, 3, 1), None, None, None, "1", "I", None, base)
    spark.createDataFrame([visit], SCHEMAS["visits"]).write.parquet(f"{data}/visits.parquet")
    body = ("0000000001", "2E", "1-A", "MED", 5, dt.date(2026, 3, 1), None, None, None, "1", "I", None)
    none = (None,) * 12
    changes = [
        (10, 1, "D", base + dt.timedelta(hours=2), base + dt.timedelta(hours=3), *none),
        # an older update arriving after the delete must not bring the visit back
        (11, 1, "U", base + dt.timedelta(hours=1), base + dt.timedelta(hours=5), *body),
        (10, 1, "D", base + dt.timedelta(hours=2), base + dt.timedelta(hours=6), *none),
        (12, 2, "U", base, base, *body),
    ]
    spark.createDataFrame(changes, SCHEMAS["visit_changes"]).write.parquet(f"{data}/visit_changes.parquet")
    got = feeds.merge_visit_changes(spark, data, os.path.join(scratch_dir, "m")).collect()
    assert [r.admission_id for r in got] == [2]
    assert got[0].updated_ts == base
