"""Physical plans: filters reach the scan, no Python in the report path,
no Cartesian product, top-k per group limited before the shuffle."""

import oracle
from turnaround.plans import analysis, discharge, feeds


def _plan(df):
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_detail_pushes_day_filter_and_stays_in_jvm(spark):
    data = oracle.data_dir("sf0.001")
    cohort_plan = _plan(discharge.discharge_cohort(spark, data))
    scan = next(line for line in cohort_plan.split("\n") if line.startswith("PushedFilters") and "EqualTo(discharge_date,2026-04-01)" in line)
    assert "StringStartsWith(disposition,A)" in scan and "In(visit_status, [2,3])" in scan
    plan = _plan(discharge.discharge_detail(spark, data))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_detail_reads_the_visit_table_once(spark):
    # the day's cohort is stored once; the order reduction and the detail
    # rows read the stored copy, not the visit table
    data = oracle.data_dir("sf0.001")
    plan = _plan(discharge.discharge_detail(spark, data))
    assert "visits.parquet" not in plan


def test_detail_reads_only_needed_order_columns(spark):
    data = oracle.data_dir("sf0.001")
    plan = _plan(discharge.discharge_detail(spark, data))
    assert "order_comment" not in plan


def test_top_k_per_report_is_limited_per_task(spark):
    data = oracle.data_dir("sf0.001")
    plan = _plan(analysis.slowest_discharges_per_report(spark, data))
    assert "WindowGroupLimit" in plan


def test_no_cartesian_products_anywhere(spark):
    data = oracle.data_dir("sf0.001")
    jobs = [analysis.readmissions_within_30_days, analysis.cohort_counts_rollup, analysis.daily_turnaround_trend,
            discharge.discharge_outbox, discharge.discharge_summary_backfill]
    for job in jobs:
        plan = _plan(job(spark, data))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_day_orders_are_reduced_by_broadcast_keys(spark):
    data = oracle.data_dir("sf0.001")
    plan = _plan(discharge.discharge_detail(spark, data))
    semi = [line for line in plan.split("\n") if "Join LeftSemi" in line or "Join  LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


def test_merged_visits_are_read_without_a_shuffle(spark, scratch_dir):
    plan = _plan(feeds.merge_visit_changes(spark, oracle.data_dir("sf0.001"), scratch_dir))
    assert "BroadcastHashJoin LeftAnti" in plan and "hashpartitioning" not in plan
