"""Order-level queries: display parts, name and status tests, orphans and
the status mix of discharge orders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import date_text, dotted_time
from turnaround.functions.predicates import normalized_code
from turnaround.operators.cohort import cohort
from turnaround.operators.common import stable_folder
from turnaround.operators.orders import discharge_name_test, qualifying_status_test
from turnaround.sources.bucketed import store_by_key
from turnaround.sources.tables import tables


def unique_orders(care_orders: DataFrame) -> DataFrame:
    """One row per order number: redelivered orders repeat the whole row, so
    any copy stands for the order.

    Copies are few, so orders are dealt out by number first: looking for copies
    before that would sort all that a task reads, to drop next to nothing."""
    return care_orders.repartition("order_id").dropDuplicates(["order_id"])


def order_timestamp_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's entry time as date text and dotted time text."""
    o = unique_orders(tables(spark, data_dir).care_orders.select("order_id", "entered_ts"))
    o = o.where(F.col("entered_ts").isNotNull())
    return o.select("order_id", date_text("entered_ts").alias("order_date"), dotted_time("entered_ts").alias("order_time"))


def discharge_order_matches(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each distinct order name with its row count and whether it passes the
    fixed-width discharge name test."""
    o = tables(spark, data_dir).care_orders.where(F.col("order_name").isNotNull())
    counts = o.groupBy("order_name").agg(F.count(F.lit(1)).alias("n_orders"))
    return counts.select("order_name", "n_orders", discharge_name_test(cfg).alias("is_match"))


def qualifying_order_status(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each distinct order status with its row count and whether it
    qualifies a discharge order."""
    o = tables(spark, data_dir).care_orders.where(F.col("order_status").isNotNull())
    counts = o.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    return counts.select("order_status", "n_orders", qualifying_status_test(cfg).alias("qualifies"))


def orphan_care_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders pointing to no visit, or to a visit of another patient."""
    t = tables(spark, data_dir)
    o = unique_orders(t.care_orders.select("order_id", "admission_id", "patient_id"))
    v = t.visits.select("admission_id", F.col("patient_id").alias("visit_patient_id"), F.lit(True).alias("_known"))
    j = o.join(v, "admission_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_visit"))
        .when(F.col("patient_id").isNull() | ~F.col("patient_id").eqNullSafe(F.col("visit_patient_id")), F.lit("other_patient"))
    )
    return j.select("order_id", "admission_id", "patient_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def discharge_order_status_mix(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per discharge day: discharge-named orders of cohort visits counted by
    normalized status, and whether that status qualifies."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).select("admission_id", "patient_id", "discharge_date")
    o = t.care_orders.where(discharge_name_test(cfg)).select("admission_id", "patient_id", "order_status")
    j = o.join(c, ["admission_id", "patient_id"], "inner")
    status = normalized_code("order_status")
    counts = j.groupBy("discharge_date", status.alias("status")).agg(F.count(F.lit(1)).alias("n_orders"))
    return counts.select(
        "discharge_date", "status", "n_orders",
        F.coalesce(F.col("status").isin(list(cfg.order_statuses)), F.lit(False)).alias("qualifies"),
    )


def bucketed_care_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Store every order once, by admission, and return the stored orders.

    Jobs that join this table to visits, or count per admission, don't have to
    regroup the largest table each time. Nothing but copies is left out."""
    path = out_dir or stable_folder(spark, "bucketed_care_orders", data_dir)
    name = "care_orders_" + hashlib.sha1(path.encode()).hexdigest()[:12]
    return store_by_key(unique_orders(tables(spark, data_dir).care_orders), name, path, "admission_id", buckets)


# ---------------------------------------------------------------- reference SQL

ORDER_TIMESTAMP_PARTS_SQL = """
SELECT DISTINCT order_id, strftime(entered_ts, '%Y-%m-%d') AS order_date, strftime(entered_ts, '%H.%M.%S') AS order_time
FROM care_orders WHERE entered_ts IS NOT NULL
"""

DISCHARGE_ORDER_MATCHES_SQL = """
SELECT order_name, count(*) AS n_orders,
  rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT' AS is_match
FROM care_orders WHERE order_name IS NOT NULL GROUP BY order_name
"""

QUALIFYING_ORDER_STATUS_SQL = """
SELECT order_status, count(*) AS n_orders,
  rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2') AS qualifies
FROM care_orders WHERE order_status IS NOT NULL GROUP BY order_status
"""

ORPHAN_CARE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, admission_id, patient_id FROM care_orders)
SELECT o.order_id, o.admission_id, o.patient_id,
  CASE WHEN v.admission_id IS NULL THEN 'no_visit' ELSE 'other_patient' END AS reason
FROM o LEFT JOIN visits v ON o.admission_id = v.admission_id
WHERE v.admission_id IS NULL OR o.patient_id IS NULL OR o.patient_id IS DISTINCT FROM v.patient_id
"""

DISCHARGE_ORDER_STATUS_MIX_SQL = """
WITH c AS (
  SELECT v.admission_id, v.patient_id, v.discharge_date
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
  WHERE v.discharge_date IS NOT NULL AND v.visit_status IN ('2', '3') AND v.care_type = 'I'
    AND starts_with(v.disposition, 'A')
)
SELECT c.discharge_date, rtrim(upper(o.order_status), ' ') AS status, count(*) AS n_orders,
  coalesce(rtrim(upper(o.order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2'), false) AS qualifies
FROM care_orders o JOIN c ON o.admission_id = c.admission_id AND o.patient_id = c.patient_id
WHERE rtrim(substr(upper(o.order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
GROUP BY ALL
"""

BUCKETED_CARE_ORDERS_SQL = "SELECT DISTINCT * FROM care_orders"
