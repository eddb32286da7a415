"""Small daily summaries that answer questions about any range of days.

One row per report and discharge day holds exact counts, a quantile sketch of the
minutes from order to discharge and a sketch of the distinct patients. Sketches of
several days can be merged, so a range is answered from these rows alone, and a
patient who was discharged on several of its days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import elapsed_minutes
from turnaround.operators.cohort import as_date, cohort
from turnaround.operators.common import stable_folder, stored
from turnaround.operators.detail import discharge_timestamp
from turnaround.operators.orders import VISIT_KEYS, latest_entry
from turnaround.sources.sinks import day_range, replace_partitions
from turnaround.sources.tables import tables

DEFAULT_RANGES = (("2026-03-01", "2026-04-30"), ("2026-04-01", "2026-04-30"), ("2026-04-06", "2026-04-12"))
#: Sizes of the sketches: rank errors of about 0.3%, and errors of about 0.8% in the number of patients.
KLL_K, THETA_LOG = 1000, 14
SKETCHES = "report_name string, n_discharges long, n_values long, minutes binary, patients binary, discharge_date date"


def store_sketches(spark: SparkSession, data_dir: str, table: str, first_day, last_day, cfg: ReportConfig = DEFAULT) -> None:
    """Summarize the cohort discharges of each day from ``first_day`` to ``last_day``
    and store the summaries in place of those that ``table`` had for these days."""
    t = tables(spark, data_dir)
    visits = t.visits.where(F.col("discharge_date").between(F.lit(as_date(first_day)), F.lit(as_date(last_day))))
    visits = stored(cohort(visits, t.routes, cfg).select(*VISIT_KEYS, "report_name", "discharge_date", "discharge_time"), "cohort")
    rows = visits.join(latest_entry(t.care_orders, cfg, visits=visits), VISIT_KEYS, "left").withColumn(
        "minutes", elapsed_minutes("latest_entered_ts", discharge_timestamp()))
    days = rows.groupBy("report_name", "discharge_date").agg(
        F.count("*").alias("n_discharges"), F.count("minutes").alias("n_values"), F.kll_sketch_agg_bigint("minutes", KLL_K).alias("minutes"),
        F.theta_sketch_agg("patient_id", THETA_LOG).alias("patients"))
    replace_partitions(stored(days, "sketches"), table, "discharge_date", day_range(first_day, last_day))


def answer_ranges(spark: SparkSession, table: str, ranges=DEFAULT_RANGES) -> DataFrame:
    """Per range of days and report: discharges, median and 90th percentile of the
    minutes, and distinct patients, from the stored summaries alone."""
    wanted = spark.createDataFrame([(as_date(a), as_date(b)) for a, b in ranges], "first_day date, last_day date").distinct()
    days = spark.read.schema(SKETCHES).parquet(table)
    inside = days.join(F.broadcast(wanted), F.col("discharge_date").between(F.col("first_day"), F.col("last_day")))
    merged = inside.groupBy("first_day", "last_day", "report_name").agg(
        F.sum("n_discharges").alias("n_discharges"), F.sum("n_values").alias("n_values"),
        F.kll_merge_agg_bigint(F.when(F.col("n_values") > 0, F.col("minutes"))).alias("minutes"), F.theta_union_agg("patients", THETA_LOG).alias("patients"))
    rank = lambda share: F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_bigint("minutes", F.lit(share)))
    return merged.select("first_day", "last_day", "report_name", "n_discharges", "n_values", rank(0.5).alias("p50_minutes"), rank(0.9).alias("p90_minutes"),
                         F.theta_sketch_estimate("patients").alias("approx_patients"))


def turnaround_sketches(spark: SparkSession, data_dir: str, ranges=DEFAULT_RANGES, out_dir: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Store the summaries of all days in ``ranges`` and answer each range from them."""
    table = out_dir or stable_folder(spark, "turnaround_sketches", data_dir)
    store_sketches(spark, data_dir, table, min(a for a, _ in ranges), max(b for _, b in ranges), cfg)
    return answer_ranges(spark, table, ranges)


# ---------------------------------------------------------------- reference SQL

# All minutes and the exact number of patients of the default ranges.
EXACT_RANGES_SQL = """
WITH o AS (
  SELECT admission_id, patient_id, max(entered_ts) AS ts FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT' AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
  GROUP BY ALL
),
v AS (
  SELECT r.report_name, v.patient_id, v.discharge_date,
    date_sub('minute', o.ts, CASE WHEN regexp_full_match(v.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(v.discharge_date AS VARCHAR) || ' ' || v.discharge_time, '%Y-%m-%d %H:%M:%S') END) AS minutes
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station LEFT JOIN o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
  WHERE v.discharge_date IS NOT NULL AND v.visit_status IN ('2', '3') AND v.care_type = 'I' AND starts_with(v.disposition, 'A')
)
SELECT a AS first_day, b AS last_day, report_name, count(*) AS n_discharges, list(minutes ORDER BY minutes) FILTER (WHERE minutes IS NOT NULL) AS minutes,
  count(DISTINCT patient_id) AS patients
FROM v JOIN (VALUES (DATE '2026-03-01', DATE '2026-04-30'), (DATE '2026-04-01', DATE '2026-04-30'), (DATE '2026-04-06', DATE '2026-04-12')) r(a, b)
  ON v.discharge_date BETWEEN a AND b GROUP BY ALL
"""
