"""Alerts for patients who haven't left some hours after their discharge order.

Orders and visits arrive as two streams, in any order and however late. Each batch
stores what the alerts need of it in a folder of its own, which a replay after a stop
overwrites. The alerts follow from what is stored, so none is lost or repeated, and
no row has to be kept in memory until its counterpart comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.config import DEFAULT, ReportConfig
from turnaround.operators.cohort import routed
from turnaround.operators.common import fresh_folder
from turnaround.operators.orders import VISIT_KEYS, qualifying_orders
from turnaround.plans.waiting import admitted_by, not_gone
from turnaround.sources.schemas import CARE_ORDERS, VISITS
from turnaround.sources.tables import tables
from turnaround.streaming.common import latest_per_key, read_epochs, run_to_end, start, table_stream, write_epoch

ORDER_TIMES = T.StructType([CARE_ORDERS[c] for c in (*VISIT_KEYS, "entered_ts")])
STAYS = T.StructType([VISITS[c] for c in (*VISIT_KEYS, "station", "bed", "care_type", "admit_date", "discharge_date", "discharge_time")])


def start_order_times(orders: DataFrame, out_dir: str, cfg: ReportConfig = DEFAULT, **trigger):
    """Store when the qualifying discharge orders of each batch were entered."""

    def sink(batch: DataFrame, epoch: int) -> None:
        found = qualifying_orders(batch, cfg).where(F.col("entered_ts").isNotNull())
        write_epoch(found.select(*ORDER_TIMES.names).distinct(), f"{out_dir}/orders", epoch)

    return start(orders.writeStream.foreachBatch(sink), f"{out_dir}/_orders_checkpoint", **trigger)


def start_stays(visits: DataFrame, out_dir: str, **trigger):
    """Store the visits of each batch; a later batch replaces what it has again."""

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.select(*STAYS.names), f"{out_dir}/visits", epoch)

    return start(visits.writeStream.foreachBatch(sink), f"{out_dir}/_visits_checkpoint", **trigger)


def read_alerts(spark: SparkSession, out_dir: str, routes: DataFrame, hours: int = 6, now=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The alerts from what both streams have stored: one for each discharge order
    that no other followed within ``hours``, if the patient was still there then. With
    ``now``, only those due by that moment."""
    times = read_epochs(spark, f"{out_dir}/orders", ORDER_TIMES).select(*ORDER_TIMES.names).distinct()
    times = times.withColumn("due_ts", F.col("entered_ts") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    following = F.lead("entered_ts").over(Window.partitionBy(*VISIT_KEYS).orderBy("entered_ts"))
    alone = times.withColumn("next", following).where(F.col("next").isNull() | (F.col("next") > F.col("due_ts")))
    if now is not None:
        alone = alone.where(F.col("due_ts") <= F.lit(str(now)).cast("timestamp_ntz"))
    stays = latest_per_key(read_epochs(spark, f"{out_dir}/visits", STAYS), "admission_id", STAYS.names[1:])
    due = F.col("due_ts")
    there = routed(stays, routes).join(alone, VISIT_KEYS).where(admitted_by(due, cfg) & not_gone(due))
    return there.select("admission_id", F.col("entered_ts").alias("order_ts"), "due_ts", "report_name", "station", "bed", "patient_id")


def overdue_discharge_alerts(spark: SparkSession, data_dir: str, hours: int = 6, out_dir: str | None = None, orders_source: str | None = None,
                             visits_source: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Read both streams to their end and return all alerts."""
    out = out_dir or fresh_folder(spark, "overdue_discharge_alerts")
    queries = [start_order_times(table_stream(spark, data_dir, "care_orders", orders_source), out, cfg),
               start_stays(table_stream(spark, data_dir, "visits", visits_source), out)]
    for query in queries:
        run_to_end(query)
    return read_alerts(spark, out, tables(spark, data_dir).routes, hours, cfg=cfg)


# ---------------------------------------------------------------- reference SQL

OVERDUE_DISCHARGE_ALERTS_SQL = """
WITH o AS (
  SELECT DISTINCT admission_id, patient_id, entered_ts AS ts, entered_ts + INTERVAL 6 HOUR AS due FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT' AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
    AND entered_ts IS NOT NULL
)
SELECT v.admission_id, o.ts AS order_ts, o.due AS due_ts, r.report_name, r.station, v.bed, v.patient_id
FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station JOIN o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
WHERE v.care_type = 'I' AND v.admit_date <= CAST(o.due AS DATE)
  AND NOT EXISTS (SELECT 1 FROM o p WHERE p.admission_id = o.admission_id AND p.patient_id = o.patient_id AND p.ts > o.ts AND p.ts <= o.due)
  AND (v.discharge_date IS NULL OR v.discharge_date > CAST(o.due AS DATE) OR v.discharge_date = CAST(o.due AS DATE)
    AND CASE WHEN regexp_full_match(v.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(v.discharge_date AS VARCHAR) || ' ' || v.discharge_time, '%Y-%m-%d %H:%M:%S') END > o.due)
"""
