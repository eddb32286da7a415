"""Hospital stays that span several admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.sources.tables import tables


def episodes(visits: DataFrame) -> DataFrame:
    """Merge the ``visits`` of each patient that share a day, directly or through
    others. A visit opens a new episode if it begins after all earlier ones have
    ended, so one pass in order of admission is enough."""
    forever = F.lit("9999-12-31").cast("date")
    rows = visits.select("patient_id", "admission_id", "admit_date", F.coalesce("discharge_date", forever).alias("end"))
    order = Window.partitionBy("patient_id").orderBy("admit_date", "admission_id")
    latest = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("opens", F.coalesce(F.col("admit_date") > latest, F.lit(True)).cast("int"))
    grouped = opened.withColumn("episode", F.sum("opens").over(order)).groupBy("patient_id", "episode").agg(
        F.min("admit_date").alias("start_date"), F.max("end").alias("end"), F.sort_array(F.collect_list(F.struct("admit_date", "admission_id"))).alias("visits"))
    before = F.lag("end").over(Window.partitionBy("patient_id").orderBy("episode"))
    return grouped.select("patient_id", "start_date", F.nullif("end", forever).alias("end_date"), F.col("visits.admission_id").alias("admission_ids"),
                          F.datediff("start_date", before).alias("days_since_previous"))


def patient_episodes(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each patient's stays, with overlapping and touching inpatient admissions joined
    into one, so that a transfer doesn't look like a readmission."""
    sound = F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("admit_date"))
    return episodes(tables(spark, data_dir).visits.where(F.col("care_type").isin(list(cfg.care_types)) & F.col("patient_id").isNotNull() & sound))


# ---------------------------------------------------------------- reference SQL

# Episodes by their days: a new one starts on each day that has a visit and whose day before has none.
PATIENT_EPISODES_SQL = """
WITH v AS (
  SELECT patient_id, admission_id, admit_date, discharge_date, coalesce(discharge_date, DATE '2027-12-31') AS e FROM visits
  WHERE care_type = 'I' AND patient_id IS NOT NULL AND (discharge_date IS NULL OR discharge_date >= admit_date)
),
starts AS (
  SELECT DISTINCT patient_id, admit_date AS s FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v o WHERE o.patient_id = v.patient_id AND o.admit_date < v.admit_date AND o.e >= v.admit_date)
),
n AS (SELECT v.*, (SELECT max(s) FROM starts WHERE starts.patient_id = v.patient_id AND s <= v.admit_date) AS s FROM v),
g AS (
  SELECT patient_id, s AS start_date, CASE WHEN bool_or(discharge_date IS NULL) THEN NULL ELSE max(discharge_date) END AS end_date,
    list(admission_id ORDER BY admit_date, admission_id) AS admission_ids FROM n GROUP BY ALL
)
SELECT *, start_date - lag(end_date) OVER (PARTITION BY patient_id ORDER BY start_date) AS days_since_previous FROM g
"""
