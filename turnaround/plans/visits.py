"""Visit-level queries: timestamps, labels, display text, classes, counts,
stay checks and the daily census."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import clock_label
from turnaround.functions.predicates import DISCHARGE_STATUS_CLASSES, classify_by_prefix
from turnaround.functions.text import trim_blanks
from turnaround.operators.cohort import alive_test, as_date, qualifying_codes_test
from turnaround.operators.detail import discharge_timestamp
from turnaround.operators.render import formatted
from turnaround.sources.tables import tables


def discharge_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's discharge date and time of day as one wall-clock
    timestamp; null when a part is missing or the time is invalid."""
    v = tables(spark, data_dir).visits
    return v.select("admission_id", discharge_timestamp().alias("discharge_ts"))


def clock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge time of day shortened to ``HH:mm`` (seconds cut)."""
    v = tables(spark, data_dir).visits.where(F.col("discharge_time").isNotNull())
    return v.select("admission_id", clock_label("discharge_time").alias("label"))


def formatted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit column as display text by its type, for export."""
    return formatted(tables(spark, data_dir).visits)


def discharge_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharged visits classified Alive or Expired by disposition."""
    v = tables(spark, data_dir).visits.where(F.col("discharge_date").isNotNull())
    return v.select("admission_id", "disposition", classify_by_prefix("disposition", DISCHARGE_STATUS_CLASSES).alias("status_dc"))


def distinct_station_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed (station, service) pairs of discharged visits, with
    their visit counts."""
    v = tables(spark, data_dir).visits.where(F.col("discharge_date").isNotNull())
    return v.groupBy(trim_blanks("station").alias("station"), trim_blanks("service").alias("service")).agg(
        F.count(F.lit(1)).alias("n_visits")
    )


def length_of_stay_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose stored length of stay disagrees with their dates."""
    v = tables(spark, data_dir).visits
    computed = F.datediff("discharge_date", "admit_date")
    return v.where(
        F.col("admit_date").isNotNull() & F.col("discharge_date").isNotNull() & F.col("length_of_stay").isNotNull()
        & (F.col("length_of_stay") != computed)
    ).select(
        "admission_id", "length_of_stay", computed.cast("int").alias("computed_days"),
        (F.col("length_of_stay") - computed).cast("int").alias("difference"),
    )


def in_house_long_stays(
    spark: SparkSession, data_dir: str, as_of="2026-04-30", min_days: int = 7, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Inpatients still in house on ``as_of`` whose stay reached ``min_days``."""
    day = as_date(as_of)
    v = tables(spark, data_dir).visits
    v = v.where(
        F.col("discharge_date").isNull() & F.col("care_type").isin(list(cfg.care_types))
        & (F.col("admit_date") <= F.lit(day - dt.timedelta(days=min_days)))
    )
    return v.select(
        "admission_id", trim_blanks("station").alias("station"), "patient_id", "admit_date",
        F.datediff(F.lit(day), "admit_date").cast("int").alias("days_in_house"),
    )


def midnight_census(visits: DataFrame, first_day, last_day, care_types=("I",)) -> DataFrame:
    """Inpatients present on each station at the start of each day.

    A visit is present on day d when admit_date < d <= discharge_date (or it
    is not discharged). Each visit adds +1 on its first present day and -1
    the day after its last, clipped to the period; a running sum of these
    deltas per station gives the census on every day where it changes, and
    each value is spread over the days until the next change. The work is
    linear in visits plus output rows, however long the stays are.
    """
    first, last = as_date(first_day), as_date(last_day)
    end_excl = F.lit(last + dt.timedelta(days=1))
    v = visits.where(F.col("care_type").isin(list(care_types)) & F.col("admit_date").isNotNull())
    spans = v.select(
        trim_blanks("station").alias("station"),
        F.greatest(F.date_add("admit_date", 1), F.lit(first)).alias("start"),
        F.least(F.coalesce(F.date_add("discharge_date", 1), end_excl), end_excl).alias("stop"),
    ).where(F.col("start") < F.col("stop"))
    deltas = spans.select("station", F.col("start").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("stop") < end_excl).select("station", F.col("stop").alias("day"), F.lit(-1).alias("d"))
    )
    per_day = deltas.groupBy("station", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("station").orderBy("day")
    levels = per_day.select(
        "station", "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("census"),
        F.coalesce(F.lead("day").over(w), end_excl).alias("next_day"),
    ).where(F.col("census") > 0)
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day")
    return levels.select(days, "station", F.col("census").cast("long").alias("census"))


def station_midnight_census(
    spark: SparkSession, data_dir: str, first_day="2026-03-01", last_day="2026-04-30", cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Inpatients present on each station at the start of each day."""
    return midnight_census(tables(spark, data_dir).visits, first_day, last_day, cfg.care_types)


def unrouted_station_discharges(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Alive inpatient discharges per day at stations no report covers."""
    t = tables(spark, data_dir)
    v = t.visits.where(F.col("discharge_date").isNotNull() & qualifying_codes_test(cfg) & alive_test(cfg))
    v = v.select("discharge_date", trim_blanks("station").alias("station"))
    unrouted = v.join(t.routes.select("station"), "station", "left_anti")
    return unrouted.groupBy("discharge_date", "station").agg(F.count(F.lit(1)).alias("n_visits"))


# ---------------------------------------------------------------- reference SQL

DISCHARGE_TIMESTAMPS_SQL = """
SELECT admission_id,
  CASE WHEN regexp_full_match(discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_strptime(CAST(discharge_date AS VARCHAR) || ' ' || discharge_time, '%Y-%m-%d %H:%M:%S') END AS discharge_ts
FROM visits
"""

CLOCK_LABELS_SQL = """
SELECT admission_id, substr(replace(discharge_time, '.', ':'), 1, 5) AS label FROM visits WHERE discharge_time IS NOT NULL
"""

# White space as Python's str.strip() sees it.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

FORMATTED_CELLS_SQL = f"""
SELECT CAST(admission_id AS VARCHAR) AS admission_id,
  regexp_replace(patient_id, '^{_WS}+|{_WS}+$', '', 'g') AS patient_id,
  regexp_replace(station, '^{_WS}+|{_WS}+$', '', 'g') AS station,
  regexp_replace(bed, '^{_WS}+|{_WS}+$', '', 'g') AS bed,
  regexp_replace(service, '^{_WS}+|{_WS}+$', '', 'g') AS service,
  CAST(doctor_id AS VARCHAR) AS doctor_id,
  strftime(admit_date, '%Y-%m-%d') AS admit_date,
  strftime(discharge_date, '%Y-%m-%d') AS discharge_date,
  regexp_replace(discharge_time, '^{_WS}+|{_WS}+$', '', 'g') AS discharge_time,
  CAST(length_of_stay AS VARCHAR) AS length_of_stay,
  regexp_replace(visit_status, '^{_WS}+|{_WS}+$', '', 'g') AS visit_status,
  regexp_replace(care_type, '^{_WS}+|{_WS}+$', '', 'g') AS care_type,
  regexp_replace(disposition, '^{_WS}+|{_WS}+$', '', 'g') AS disposition,
  strftime(updated_ts, '%Y-%m-%d %I:%M %p') AS updated_ts
FROM visits
"""

DISCHARGE_STATUS_CLASS_SQL = """
SELECT admission_id, disposition,
  CASE WHEN starts_with(disposition, 'A') THEN 'Alive'
       WHEN starts_with(disposition, 'C') OR starts_with(disposition, 'D') THEN 'Expired' END AS status_dc
FROM visits WHERE discharge_date IS NOT NULL
"""

DISTINCT_STATION_SERVICE_SQL = """
SELECT trim(station, ' ') AS station, trim(service, ' ') AS service, count(*) AS n_visits
FROM visits WHERE discharge_date IS NOT NULL GROUP BY ALL
"""

LENGTH_OF_STAY_MISMATCH_SQL = """
SELECT admission_id, length_of_stay, CAST(discharge_date - admit_date AS INTEGER) AS computed_days,
  CAST(length_of_stay - (discharge_date - admit_date) AS INTEGER) AS difference
FROM visits
WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL AND length_of_stay IS NOT NULL
  AND length_of_stay <> discharge_date - admit_date
"""

IN_HOUSE_LONG_STAYS_SQL = """
SELECT admission_id, trim(station, ' ') AS station, patient_id, admit_date,
  CAST(DATE '2026-04-30' - admit_date AS INTEGER) AS days_in_house
FROM visits
WHERE discharge_date IS NULL AND care_type = 'I' AND admit_date <= DATE '2026-04-30' - 7
"""

STATION_MIDNIGHT_CENSUS_SQL = """
SELECT CAST(d.day AS DATE) AS day, trim(v.station, ' ') AS station, count(*) AS census
FROM range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-05-01', INTERVAL 1 DAY) d(day)
JOIN visits v ON v.care_type = 'I' AND v.admit_date IS NOT NULL AND v.admit_date < CAST(d.day AS DATE)
  AND (v.discharge_date IS NULL OR v.discharge_date >= CAST(d.day AS DATE))
GROUP BY ALL
"""

UNROUTED_STATION_DISCHARGES_SQL = """
SELECT discharge_date, trim(station, ' ') AS station, count(*) AS n_visits
FROM visits
WHERE discharge_date IS NOT NULL AND visit_status IN ('2', '3') AND care_type = 'I' AND starts_with(disposition, 'A')
  AND (station IS NULL OR trim(station, ' ') NOT IN (SELECT station FROM routes))
GROUP BY ALL
"""
