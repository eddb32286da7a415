"""Every job that has reference SQL returns exactly the rows of that SQL,
on the smallest data set and on the copy with nulls and repeated keys."""

import pytest

import oracle
from turnaround.plans import analysis, audit, corrections, digest, discharge, feeds, orders, recipients, stays, visits, waiting
from turnaround.streaming import alerts
from turnaround.streaming import orders as stream_orders
from turnaround.streaming import visits as stream_visits

CASES = {
    "order_timestamp_parts": (orders.order_timestamp_parts, orders.ORDER_TIMESTAMP_PARTS_SQL),
    "discharge_timestamps": (visits.discharge_timestamps, visits.DISCHARGE_TIMESTAMPS_SQL),
    "order_to_discharge_minutes": (discharge.order_to_discharge_minutes, discharge.ORDER_TO_DISCHARGE_MINUTES_SQL),
    "clock_labels": (visits.clock_labels, visits.CLOCK_LABELS_SQL),
    "formatted_cells": (visits.formatted_cells, visits.FORMATTED_CELLS_SQL),
    "addressed_messages": (discharge.addressed_messages, discharge.ADDRESSED_MESSAGES_SQL),
    "trimmed_visit_projection": (discharge.trimmed_visit_projection, discharge.TRIMMED_VISIT_PROJECTION_SQL),
    "previous_day_discharges": (discharge.previous_day_discharges, discharge.PREVIOUS_DAY_DISCHARGES_SQL),
    "qualifying_visit_codes": (discharge.qualifying_visit_codes, discharge.QUALIFYING_VISIT_CODES_SQL),
    "routed_station_visits": (discharge.routed_station_visits, discharge.ROUTED_STATION_VISITS_SQL),
    "alive_discharges": (discharge.alive_discharges, discharge.ALIVE_DISCHARGES_SQL),
    "discharge_cohort": (discharge.discharge_cohort, discharge.DISCHARGE_COHORT_SQL),
    "discharge_order_matches": (orders.discharge_order_matches, orders.DISCHARGE_ORDER_MATCHES_SQL),
    "qualifying_order_status": (orders.qualifying_order_status, orders.QUALIFYING_ORDER_STATUS_SQL),
    "discharge_status_class": (visits.discharge_status_class, visits.DISCHARGE_STATUS_CLASS_SQL),
    "distinct_station_service": (visits.distinct_station_service, visits.DISTINCT_STATION_SERVICE_SQL),
    "discharge_detail": (discharge.discharge_detail, discharge.DISCHARGE_DETAIL_SQL),
    "discharge_summary": (discharge.discharge_summary, discharge.DISCHARGE_SUMMARY_SQL),
    "discharge_backfill": (discharge.discharge_backfill, analysis.DISCHARGE_BACKFILL_SQL),
    "discharge_summary_backfill": (discharge.discharge_summary_backfill, analysis.DISCHARGE_SUMMARY_BACKFILL_SQL),
    "recipient_lookup": (recipients.recipient_lookup, recipients.RECIPIENT_LOOKUP_SQL),
    "project_recipient_lists": (recipients.project_recipient_lists, recipients.PROJECT_RECIPIENT_LISTS_SQL),
    "ingest_visits": (feeds.ingest_visits, feeds.INGEST_VISITS_SQL),
    "ingest_care_orders": (feeds.ingest_care_orders, feeds.INGEST_CARE_ORDERS_SQL),
    "dedupe_visit_changes": (feeds.dedupe_visit_changes, feeds.DEDUPE_VISIT_CHANGES_SQL),
    "merge_visit_changes": (feeds.merge_visit_changes, feeds.MERGE_VISIT_CHANGES_SQL),
    "visit_version_history": (feeds.visit_version_history, feeds.VISIT_VERSION_HISTORY_SQL),
    "late_visit_changes": (feeds.late_visit_changes, feeds.LATE_VISIT_CHANGES_SQL),
    "validation_report": (feeds.validation_report, feeds.VALIDATION_REPORT_SQL),
    "unknown_reference_counts": (feeds.unknown_reference_counts, feeds.UNKNOWN_REFERENCE_COUNTS_SQL),
    "orphan_care_orders": (orders.orphan_care_orders, orders.ORPHAN_CARE_ORDERS_SQL),
    "visits_with_patient_doctor": (discharge.visits_with_patient_doctor, discharge.VISITS_WITH_PATIENT_DOCTOR_SQL),
    "visits_with_qualifying_orders": (discharge.visits_with_qualifying_orders, discharge.VISITS_WITH_QUALIFYING_ORDERS_SQL),
    "route_discharges": (discharge.route_discharges, discharge.ROUTE_DISCHARGES_SQL),
    "latest_discharge_order": (discharge.latest_discharge_order, discharge.LATEST_DISCHARGE_ORDER_SQL),
    "sorted_discharge_detail": (discharge.sorted_discharge_detail, discharge.SORTED_DISCHARGE_DETAIL_SQL),
    "visits_without_discharge_order": (analysis.visits_without_discharge_order, analysis.VISITS_WITHOUT_DISCHARGE_ORDER_SQL),
    "unrouted_station_discharges": (visits.unrouted_station_discharges, visits.UNROUTED_STATION_DISCHARGES_SQL),
    "report_recipients": (recipients.report_recipients, recipients.REPORT_RECIPIENTS_SQL),
    "readmissions_within_30_days": (analysis.readmissions_within_30_days, analysis.READMISSIONS_WITHIN_30_DAYS_SQL),
    "orders_after_discharge": (analysis.orders_after_discharge, analysis.ORDERS_AFTER_DISCHARGE_SQL),
    "discharge_before_noon_share": (analysis.discharge_before_noon_share, analysis.DISCHARGE_BEFORE_NOON_SHARE_SQL),
    "cohort_counts_rollup": (analysis.cohort_counts_rollup, analysis.COHORT_COUNTS_ROLLUP_SQL),
    "in_house_long_stays": (visits.in_house_long_stays, visits.IN_HOUSE_LONG_STAYS_SQL),
    "discharge_order_status_mix": (orders.discharge_order_status_mix, orders.DISCHARGE_ORDER_STATUS_MIX_SQL),
    "stream_order_ingest": (stream_orders.stream_order_ingest, feeds.INGEST_CARE_ORDERS_SQL),
    "stream_visit_upsert": (stream_visits.stream_visit_upsert, feeds.MERGE_VISIT_CHANGES_SQL),
    "stream_hourly_discharge_orders": (stream_orders.stream_hourly_discharge_orders, stream_orders.STREAM_HOURLY_DISCHARGE_ORDERS_SQL),
    "stream_latest_order_per_admission": (stream_orders.stream_latest_order_per_admission, discharge.LATEST_DISCHARGE_ORDER_SQL),
    "stream_late_change_monitor": (stream_visits.stream_late_change_monitor, stream_visits.STREAM_LATE_CHANGE_MONITOR_SQL),
    "avg_order_time_per_report": (discharge.avg_order_time_per_report, discharge.AVG_ORDER_TIME_PER_REPORT_SQL),
    "avg_discharge_time_per_report": (discharge.avg_discharge_time_per_report, discharge.AVG_DISCHARGE_TIME_PER_REPORT_SQL),
    "avg_turnaround_per_report": (discharge.avg_turnaround_per_report, discharge.AVG_TURNAROUND_PER_REPORT_SQL),
    "report_patient_lists": (discharge.report_patient_lists, discharge.REPORT_PATIENT_LISTS_SQL),
    "daily_turnaround_trend": (analysis.daily_turnaround_trend, analysis.DAILY_TURNAROUND_TREND_SQL),
    "turnaround_percentiles": (analysis.turnaround_percentiles, analysis.TURNAROUND_PERCENTILES_SQL),
    "doctor_turnaround_ranking": (analysis.doctor_turnaround_ranking, analysis.DOCTOR_TURNAROUND_RANKING_SQL),
    "slowest_discharges_per_report": (analysis.slowest_discharges_per_report, analysis.SLOWEST_DISCHARGES_PER_REPORT_SQL),
    "discharge_hour_histogram": (analysis.discharge_hour_histogram, analysis.DISCHARGE_HOUR_HISTOGRAM_SQL),
    "station_midnight_census": (visits.station_midnight_census, visits.STATION_MIDNIGHT_CENSUS_SQL),
    "length_of_stay_mismatch": (visits.length_of_stay_mismatch, visits.LENGTH_OF_STAY_MISMATCH_SQL),
    "repeat_discharge_patients": (analysis.repeat_discharge_patients, analysis.REPEAT_DISCHARGE_PATIENTS_SQL),
    "turnaround_by_order_hour": (analysis.turnaround_by_order_hour, analysis.TURNAROUND_BY_ORDER_HOUR_SQL),
    "discharge_corrections": (corrections.discharge_corrections, corrections.DISCHARGE_CORRECTIONS_SQL),
    "awaiting_discharge": (waiting.awaiting_discharge, waiting.AWAITING_DISCHARGE_SQL),
    "orders_holding_up_discharge": (waiting.orders_holding_up_discharge, waiting.ORDERS_HOLDING_UP_DISCHARGE_SQL),
    "discharge_comment_words": (waiting.discharge_comment_words, waiting.DISCHARGE_COMMENT_WORDS_SQL),
    "discharge_wait_curve": (waiting.discharge_wait_curve, waiting.DISCHARGE_WAIT_CURVE_SQL),
    "patient_episodes": (stays.patient_episodes, stays.PATIENT_EPISODES_SQL),
    "bucketed_care_orders": (orders.bucketed_care_orders, orders.BUCKETED_CARE_ORDERS_SQL),
    "overdue_discharge_alerts": (alerts.overdue_discharge_alerts, alerts.OVERDUE_DISCHARGE_ALERTS_SQL),
    "outbox_resend": (audit.outbox_resend, audit.OUTBOX_RESEND_SQL),
    "weekly_discharge_digest": (digest.weekly_discharge_digest, digest.WEEKLY_DISCHARGE_DIGEST_SQL),
    "report_delivery_audit": (audit.report_delivery_audit, audit.REPORT_DELIVERY_AUDIT_SQL),
    "rank_discharge_orders": (discharge.rank_discharge_orders, discharge.RANK_DISCHARGE_ORDERS_SQL),
    "estimated_order_to_discharge_minutes": (
        discharge.estimated_order_to_discharge_minutes, discharge.ESTIMATED_ORDER_TO_DISCHARGE_MINUTES_SQL),
    "report_table_export": (discharge.report_table_export, discharge.REPORT_TABLE_EXPORT_SQL),
    "column_widths": (discharge.column_widths_job, discharge.COLUMN_WIDTHS_SQL),
    "html_detail_rows": (discharge.html_detail_rows, discharge.HTML_DETAIL_ROWS_SQL),
    "html_report_bodies": (discharge.html_report_bodies, discharge.HTML_REPORT_BODIES_SQL),
    "discharge_outbox": (discharge.discharge_outbox, discharge.DISCHARGE_OUTBOX_SQL),
    "daily_report_run": (discharge.daily_report_run, discharge.DISCHARGE_OUTBOX_SQL),
    "outbox_preview": (discharge.outbox_preview, discharge.OUTBOX_PREVIEW_SQL),
    "stream_daily_outbox": (stream_visits.stream_daily_outbox, stream_visits.STREAM_DAILY_OUTBOX_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    d = oracle.data_dir(request.param)
    return d, oracle.duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    data_dir, con = dataset
    job, sql = CASES[name]
    oracle.assert_same(job(spark, data_dir), con, sql)
