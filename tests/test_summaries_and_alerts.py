"""Stored summaries, orders stored by admission, alerts from streams that stop, and
messages that were delivered since. The visits, orders and log entries are made up."""

import bisect

import pytest
from pyspark.sql import functions as F

import oracle
from turnaround.plans.audit import still_owed
from turnaround.plans.orders import bucketed_care_orders, unique_orders
from turnaround.plans.sketches import EXACT_RANGES_SQL, answer_ranges, store_sketches, turnaround_sketches
from turnaround.sources.bucketed import store_by_key
from turnaround.sources.tables import tables
from turnaround.streaming.alerts import overdue_discharge_alerts


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ranges_are_answered_within_the_bounds(spark, scratch_dir, data):
    exact = {r[:3]: r[3:] for r in oracle.duck(oracle.data_dir(data)).execute(EXACT_RANGES_SQL).fetchall()}
    rows = turnaround_sketches(spark, oracle.data_dir(data), out_dir=f"{scratch_dir}/sketches").collect()
    assert {(r["first_day"], r["last_day"], r["report_name"]) for r in rows} == set(exact)
    for r in rows:
        n, minutes, patients = exact[r["first_day"], r["last_day"], r["report_name"]]
        minutes = minutes or []
        assert (r["n_discharges"], r["n_values"]) == (n, len(minutes))
        assert abs(r["approx_patients"] - patients) <= (0.05 * patients if patients >= 40 else 2)
        for share, value in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            if not minutes:
                assert value is None
                continue
            wanted, first, last = -(-len(minutes) * round(share * 10) // 10), bisect.bisect_left(minutes, value) + 1, bisect.bisect_right(minutes, value)
            assert first <= last and max(first - wanted, wanted - last) <= max(1, 0.01 * len(minutes))


def test_a_day_summarized_again_is_replaced(spark, scratch_dir):
    data, table, week = oracle.data_dir("sf0.001"), f"{scratch_dir}/sketches", [("2026-04-06", "2026-04-12")]
    store_sketches(spark, data, table, *week[0])
    count = lambda: answer_ranges(spark, table, week).agg(F.sum("n_discharges")).first()[0]
    before = count()
    store_sketches(spark, data, table, "2026-04-08", "2026-04-09")
    assert before > 0 and count() == before


def test_stored_orders_join_visits_without_a_shuffle(spark, scratch_dir):
    data = oracle.data_dir("sf0.001")
    for _ in range(2):  # storing them again leaves the same rows
        orders = bucketed_care_orders(spark, data, f"{scratch_dir}/orders", buckets=8)
        assert orders.count() == tables(spark, data).care_orders.select("order_id").distinct().count()
    joined = orders.hint("merge").join(tables(spark, data).visits.select("admission_id", "station"), "admission_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1  # that of the visits
    assert "Exchange" not in orders.groupBy("admission_id").count()._jdf.queryExecution().executedPlan().toString()


def test_a_key_with_half_of_the_rows_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(0, 40_000, 1, 8).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.hash("id")).alias("k"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(size)
    try:
        spark.conf.set(size, "20k")  # as if there were far more rows
        kept = store_by_key(rows, "rows_by_k", f"{scratch_dir}/rows", "k", buckets=4)
    finally:
        spark.conf.set(size, old)
    assert kept.exceptAll(rows).isEmpty() and kept.count() == 40_000
    files = [r[0] for r in kept.where("k = 7").select(F.input_file_name()).distinct().collect()]
    assert len(files) > 3 and len({name.split("_")[-1].split(".")[0] for name in files}) == 1  # parts of one bucket
    for name in files:
        keys = [r["k"] for r in spark.read.parquet(name).coalesce(1).collect()]
        assert keys == sorted(keys)
    assert "Exchange" not in kept.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()


def test_orders_are_not_sorted_before_they_are_dealt_out(spark):
    orders = unique_orders(tables(spark, oracle.data_dir("sf0.001")).care_orders)
    above, below = orders._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "Sort" in above and "Sort" not in below


def test_alerts_stay_the_same_after_stops_and_late_files(spark, scratch_dir):
    data, out = oracle.data_dir("sf0.001"), f"{scratch_dir}/alerts"
    t, sources = tables(spark, data), {"orders_source": f"{scratch_dir}/orders", "visits_source": f"{scratch_dir}/visits"}
    parts = [F.pmod(F.xxhash64("admission_id"), F.lit(3)) == i for i in range(3)]
    found = []
    for i in range(3):  # each run finds new files: orders of some admissions, visits of others
        t.care_orders.where(parts[i]).write.mode("append").parquet(sources["orders_source"])
        t.visits.where(parts[2 - i]).write.mode("append").parquet(sources["visits_source"])
        found.append(overdue_discharge_alerts(spark, data, out_dir=out, **sources).count())
    again = overdue_discharge_alerts(spark, data, out_dir=out, **sources)
    assert found[0] < found[2] == again.count()
    assert oracle.rows_of_spark(again) == oracle.rows_of_spark(overdue_discharge_alerts(spark, data))


def test_only_addresses_without_a_delivery_are_owed(spark):
    outbox = spark.createDataFrame([("d1", "A", "audit@x; Ann@x;bob@x;;ann@X", "1"), ("d1", "B", "audit@x;cy@x", "2"), ("d2", "A", "audit@x", "3")],
                                   "run_date string, report_name string, recipients string, body string")
    log = [("d1", "A", "SENT", "AUDIT@x "), ("d1", "A", "FAILED", "bob@x"), ("d1", "B", "SENT", "cy@x"), ("d1", "B", "SENT", "audit@x"), ("d1", "A", "STORED", None)]
    log = spark.createDataFrame(log, "run_date string, report_name string, event string, recipient string")
    owed = lambda entries: {r["body"]: r["recipients"] for r in still_owed(outbox, entries).collect()}
    assert owed(log) == {"1": "Ann@x;bob@x", "3": "audit@x"}
    assert owed(log.limit(0)) == {"1": "audit@x;Ann@x;bob@x", "2": "audit@x;cy@x", "3": "audit@x"}
