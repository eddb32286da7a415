"""Properties of the report: results do not depend on input order, file
layout, shuffle partitions or session time zone; orders that do not qualify
change nothing; every detail row lands in exactly one report; an admission
holding a third of all orders is handled like any other."""

import os
import shutil

from pyspark.sql import functions as F

import oracle
from turnaround.plans import discharge, feeds


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _copy(src, dst, skip=()):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet") and f[:-8] not in skip:
            shutil.copy(os.path.join(src, f), os.path.join(dst, f))


def test_order_layout_and_partitions_do_not_matter(spark, scratch_dir):
    src = oracle.data_dir("odd")
    data = os.path.join(scratch_dir, "data")
    _copy(src, data, skip=("care_orders",))
    o = spark.read.parquet(os.path.join(src, "care_orders.parquet"))
    o.orderBy(F.rand(3)).repartition(7).write.parquet(os.path.join(data, "care_orders.parquet"))
    want = _rows(discharge.discharge_detail(spark, src))
    assert _rows(discharge.discharge_detail(spark, data)) == want
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert _rows(discharge.discharge_summary(spark, data)) == _rows(discharge.discharge_summary(spark, src))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_session_time_zone_does_not_matter(spark):
    data = oracle.data_dir("odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = (_rows(discharge.discharge_outbox(spark, data)), _rows(discharge.order_to_discharge_minutes(spark, data)))
        spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
        other = (_rows(discharge.discharge_outbox(spark, data)), _rows(discharge.order_to_discharge_minutes(spark, data)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other


def test_non_qualifying_orders_change_nothing(spark, scratch_dir):
    src = oracle.data_dir("sf0.001")
    data = os.path.join(scratch_dir, "data")
    _copy(src, data, skip=("care_orders",))
    o = spark.read.parquet(os.path.join(src, "care_orders.parquet"))
    v = spark.read.parquet(os.path.join(src, "visits.parquet")).where("discharge_date = '2026-04-01'")
    # made-up orders for the day's visits, each failing one test: name, status or patient
    fake = v.select(
        (F.lit(9_000_000_000_000) + F.col("admission_id")).alias("order_id"), "admission_id", "patient_id",
        F.lit("DISCHARGE PATIENT HOME").alias("order_name"), F.lit("COMP").alias("order_status"),
        F.col("discharge_date").cast("timestamp_ntz").alias("entered_ts"), F.lit(None).cast("string").alias("order_comment"),
    )
    fake = fake.unionByName(fake.withColumn("order_id", F.col("order_id") + 1).withColumns(
        {"order_name": F.lit("Discharge Patient"), "order_status": F.lit("CANC")}))
    fake = fake.unionByName(fake.withColumn("order_id", F.col("order_id") + 2).withColumns(
        {"order_name": F.lit("DISCHARGE PATIENT"), "order_status": F.lit("AUC1"), "patient_id": F.lit("X")}))
    o.unionByName(fake).write.parquet(os.path.join(data, "care_orders.parquet"))
    assert _rows(discharge.discharge_detail(spark, data)) == _rows(discharge.discharge_detail(spark, src))


def test_each_detail_row_is_in_exactly_one_report(spark):
    data = oracle.data_dir("odd")
    detail = discharge.discharge_detail(spark, data)
    routed = discharge.route_discharges(spark, data)
    assert routed.count() == detail.count()
    summary = discharge.discharge_summary(spark, data)
    assert summary.agg(F.sum("n_rows")).first()[0] == detail.count()


def test_hot_admission_with_a_third_of_orders(spark, scratch_dir):
    src = oracle.data_dir("sf0.001")
    data = os.path.join(scratch_dir, "data")
    _copy(src, data, skip=("care_orders",))
    o = spark.read.parquet(os.path.join(src, "care_orders.parquet"))
    n = o.count()
    hot = spark.read.parquet(os.path.join(src, "visits.parquet")).where("discharge_date = '2026-04-01'").orderBy("admission_id").first()
    # made-up orders: one admission receives half as many extra orders as the table has
    extra = spark.range(n // 2).select(
        (F.lit(8_000_000_000_000) + F.col("id")).alias("order_id"),
        F.lit(hot.admission_id).alias("admission_id"), F.lit(hot.patient_id).alias("patient_id"),
        F.when(F.col("id") % 3 == 0, "DISCHARGE PATIENT").otherwise("LAB PANEL").alias("order_name"),
        F.lit("COMP").alias("order_status"),
        (F.lit(hot.discharge_date).cast("timestamp_ntz") - F.expr("make_dt_interval(0, 0, 0, 0)") - F.make_dt_interval(
            F.lit(0), F.lit(0), (F.col("id") % 600).cast("int"))).alias("entered_ts"),
        F.lit(None).cast("string").alias("order_comment"),
    )
    o.unionByName(extra).write.parquet(os.path.join(data, "care_orders.parquet"))
    con = oracle.duck(data)
    oracle.assert_same(discharge.discharge_detail(spark, data), con, discharge.DISCHARGE_DETAIL_SQL)
    oracle.assert_same(discharge.latest_discharge_order(spark, data), con, discharge.LATEST_DISCHARGE_ORDER_SQL)


def test_hot_admission_with_a_third_of_changes(spark, scratch_dir):
    src = oracle.data_dir("sf0.001")
    data = os.path.join(scratch_dir, "data")
    _copy(src, data, skip=("visit_changes",))
    ch = spark.read.parquet(os.path.join(src, "visit_changes.parquet"))
    n = ch.count()
    base = ch.orderBy("change_id").first()
    # made-up changes: one admission receives half as many extra changes as
    # the feed has, some redelivered and some sharing a change time
    extra = (
        spark.range(n // 2)
        .select(
            (F.lit(9_000_000_000_000) + (F.col("id") % (n // 3 + 1))).alias("change_id"),
            F.lit(base.admission_id).alias("admission_id"),
            F.when(F.col("id") % 97 == 0, "D").otherwise("U").alias("op"),
            (F.lit(base.change_ts) + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("id") % 400).cast("int"))).alias("change_ts"),
            (F.lit(base.received_ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("id").cast("decimal(18,6)"))).alias("received_ts"),
            *[F.lit(base[c]).alias(c) for c in ch.columns[5:]],
        )
    )
    ch.unionByName(extra).write.parquet(os.path.join(data, "visit_changes.parquet"))
    con = oracle.duck(data)
    oracle.assert_same(feeds.visit_version_history(spark, data), con, feeds.VISIT_VERSION_HISTORY_SQL)
