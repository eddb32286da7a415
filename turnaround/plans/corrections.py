"""Corrections to past reports.

A report tells what was known when it was made. Changes that arrive later can add
a discharge to a past day, remove one or alter it. This job finds these, so that the
wards that got the old report can be told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.text import trim_blanks
from turnaround.operators.changes import first_arrivals
from turnaround.operators.cohort import as_date, cohort
from turnaround.operators.common import stored
from turnaround.plans.discharge import DEFAULT_FIRST_RUN, DEFAULT_LAST_RUN
from turnaround.sources.schemas import VISIT_BODY_COLUMNS
from turnaround.sources.tables import tables

#: What a ward sees of a discharge; a change in any of these alters it.
SHOWN = ["station", "service", "bed", "patient_id", "doctor_id", "discharge_time", "length_of_stay"]


def known_versions(visits: DataFrame, changes: DataFrame, first_run, last_run, report_hour: int = 6) -> DataFrame:
    """What each run knew of every changed admission: its version, from the run
    ``known_from`` to the one before ``known_to`` (null: to this day).

    A run knows the changes that arrived before ``report_hour`` of its day. Of all
    changes that arrive between two runs only the latest event matters, and it is
    picked before the shuffle; so an admission has at most one row for each run,
    however many changes it has."""
    changes, first = first_arrivals(changes), F.lit(as_date(first_run))

    def version(ts: str, kind: int, change: Column, deleted: Column) -> Column:
        return F.struct(F.col(ts).alias("ts"), F.lit(kind).alias("kind"), change.cast("long").alias("change"), deleted.alias("deleted"), *VISIT_BODY_COLUMNS).alias("v")

    run = F.date_add(F.col("received_ts").cast("date"), F.when(F.hour("received_ts") >= report_hour, 1).otherwise(0))
    run = F.least(F.greatest(run, first), F.date_add(F.lit(as_date(last_run)), 1))
    # other admissions are the same to every run
    touched = visits.join(changes.select("admission_id").distinct(), "admission_id", "left_semi")
    events = touched.select("admission_id", first.alias("known_from"), version("updated_ts", 0, F.lit(None), F.lit(False))).unionByName(
        changes.select("admission_id", run.alias("known_from"), version("change_ts", 1, F.col("change_id"), F.col("op") == "D")))
    latest = events.groupBy("admission_id", "known_from").agg(F.max("v").alias("v"))
    runs = Window.partitionBy("admission_id").orderBy("known_from")
    return latest.select("admission_id", "known_from", F.lead("known_from").over(runs).alias("known_to"), F.max("v").over(runs).alias("v")).select(
        "admission_id", "known_from", "known_to", "v.deleted", *[f"v.{c}" for c in VISIT_BODY_COLUMNS])


def discharge_corrections(spark: SparkSession, data_dir: str, first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN,
                          cfg: ReportConfig = DEFAULT) -> DataFrame:
    """For every past run date, the discharges that changes received since have
    added to its report, removed from it or altered, with the report that had them
    then and the one that has them now.

    A version of an admission belongs to the report of one run date only, so it is
    enough to see whether that run knew it."""
    t = tables(spark, data_dir)
    versions = stored(known_versions(t.visits, t.visit_changes, first_run, last_run), "versions")
    rows = cohort(versions.where(~F.col("deleted")), t.routes, cfg).withColumn("run_date", F.date_add("discharge_date", 1))
    rows = rows.where(F.col("run_date").between(F.lit(as_date(first_run)), F.lit(as_date(last_run))))
    shown = F.struct(*[trim_blanks(c).alias(c) if c == "service" else F.col(c) for c in SHOWN])
    rows = rows.select("run_date", "admission_id", "report_name", shown.alias("shown"), "known_from", "known_to")
    then = (F.col("known_from") <= F.col("run_date")) & (F.col("known_to").isNull() | (F.col("run_date") < F.col("known_to")))
    pick = lambda test, column: F.max(F.when(test, F.col(column)))
    now = F.col("known_to").isNull()
    # at most one row of an admission was known to a run, and one is known now
    both = rows.groupBy("run_date", "admission_id").agg(
        pick(then, "report_name").alias("old_report"), pick(now, "report_name").alias("new_report"),
        pick(then, "shown").alias("old"), pick(now, "shown").alias("new"))
    kind = (F.when(F.col("old").isNull() & F.col("new").isNotNull(), "added").when(F.col("old").isNotNull() & F.col("new").isNull(), "removed")
            .when(~F.col("old").eqNullSafe(F.col("new")), "altered"))
    return both.select("run_date", "admission_id", kind.alias("kind"), "old_report", "new_report").where("kind is not null")


# ---------------------------------------------------------------- reference SQL

# The visit table merged anew for every run date, with the changes that its run knew.
DISCHARGE_CORRECTIONS_SQL = """
WITH c AS (
  SELECT * FROM visit_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_ts) = 1
),
e AS (
  SELECT admission_id, updated_ts AS ts, 0 AS kind, 0 AS cid, 'B' AS op, TIMESTAMP '1900-01-01' AS received, station, service, bed, patient_id,
    doctor_id, discharge_date, discharge_time, length_of_stay, visit_status, care_type, disposition FROM visits
  UNION ALL
  SELECT admission_id, change_ts, 1, change_id, op, received_ts, station, service, bed, patient_id,
    doctor_id, discharge_date, discharge_time, length_of_stay, visit_status, care_type, disposition FROM c
),
runs AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2026-03-02', DATE '2026-05-01', INTERVAL 1 DAY) s(d)),
merged AS (
  SELECT w.which, r.run_date, e.* FROM runs r CROSS JOIN (VALUES ('then'), ('now')) w(which)
  JOIN e ON w.which = 'now' OR e.received < r.run_date + INTERVAL 6 HOUR
  QUALIFY row_number() OVER (PARTITION BY w.which, r.run_date, e.admission_id ORDER BY e.ts DESC, e.kind DESC, e.cid DESC) = 1
),
cohort AS (
  SELECT m.*, r.report_name FROM merged m JOIN routes r ON trim(m.station, ' ') = r.station
  WHERE m.op <> 'D' AND m.discharge_date = m.run_date - 1 AND m.visit_status IN ('2', '3') AND m.care_type = 'I' AND starts_with(m.disposition, 'A')
),
o AS (SELECT * FROM cohort WHERE which = 'then'),
n AS (SELECT * FROM cohort WHERE which = 'now')
SELECT coalesce(o.run_date, n.run_date) AS run_date, coalesce(o.admission_id, n.admission_id) AS admission_id,
  CASE WHEN o.admission_id IS NULL THEN 'added' WHEN n.admission_id IS NULL THEN 'removed' ELSE 'altered' END AS kind,
  o.report_name AS old_report, n.report_name AS new_report
FROM o FULL JOIN n ON o.run_date = n.run_date AND o.admission_id = n.admission_id
WHERE o.admission_id IS NULL OR n.admission_id IS NULL OR trim(o.station, ' ') IS DISTINCT FROM trim(n.station, ' ')
  OR trim(o.service, ' ') IS DISTINCT FROM trim(n.service, ' ') OR o.bed IS DISTINCT FROM n.bed OR o.patient_id IS DISTINCT FROM n.patient_id
  OR o.doctor_id IS DISTINCT FROM n.doctor_id OR o.discharge_time IS DISTINCT FROM n.discharge_time
  OR o.length_of_stay IS DISTINCT FROM n.length_of_stay
"""
