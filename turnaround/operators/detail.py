"""The discharge detail: one row per distinct shown discharge.

cohort -> latest qualifying order -> patient and doctor names -> shown
columns -> DISTINCT. The admission number is not shown, so two admissions
whose shown values agree collapse into one row; duplicate removal happens
before the times are shortened for display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import (
    combine_date_time,
    date_text,
    dotted_time,
    elapsed_minutes,
    estimated_minutes,
)
from turnaround.functions.text import trim_blanks
from turnaround.operators.cohort import day_cohort, range_cohort
from turnaround.operators.common import stored
from turnaround.operators.enrich import with_patient_doctor
from turnaround.operators.orders import latest_entry

DETAIL_COLUMNS = [
    "station", "bed", "service", "patient_id", "first_name", "last_name", "attending",
    "order_date", "order_time", "discharge_date", "discharge_time",
    "order_to_discharge_minutes", "length_of_stay",
]

# Report order: discharge time first, then every other shown column; each
# ascending with nulls last, strings by code point.
ORDER_COLUMNS = [
    "discharge_time", "station", "bed", "service", "patient_id", "first_name", "last_name", "attending",
    "order_date", "order_time", "discharge_date", "order_to_discharge_minutes", "length_of_stay",
]


def order_by_report(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c).asc_nulls_last() for c in ORDER_COLUMNS]


def order_clause(prefix: str = "") -> str:
    """The report order as SQL text, for ``WITHIN GROUP (ORDER BY ...)``."""
    return ", ".join(f"`{prefix}{c}` ASC NULLS LAST" for c in ORDER_COLUMNS)


def discharge_timestamp(date_col="discharge_date", time_col="discharge_time") -> Column:
    return combine_date_time(date_col, time_col)


def minutes_between(start, end, cfg: ReportConfig = DEFAULT) -> Column:
    if cfg.minutes == "estimated":
        return estimated_minutes(start, end)
    return elapsed_minutes(start, end)


def shown_columns(cfg: ReportConfig = DEFAULT) -> list[Column]:
    ts = F.col("latest_entered_ts")
    return [
        F.col("station"),
        F.col("bed"),
        trim_blanks("service").alias("service"),
        F.col("patient_id"),
        F.col("first_name"),
        F.col("last_name"),
        F.col("attending"),
        date_text(ts).alias("order_date"),
        dotted_time(ts).alias("order_time"),
        F.col("discharge_date").cast("string").alias("discharge_date"),
        F.translate("discharge_time", ":", ".").alias("discharge_time"),
        minutes_between(ts, discharge_timestamp(), cfg).alias("order_to_discharge_minutes"),
        F.col("length_of_stay"),
    ]


def _enriched(cohort: DataFrame, t, cfg: ReportConfig) -> DataFrame:
    # stored once, the cohort feeds both joins, and its size on disk tells
    # Spark whether it can be broadcast
    cohort = stored(cohort, "cohort")
    latest = latest_entry(t.care_orders, cfg, visits=cohort)
    rows = cohort.join(latest, ["admission_id", "patient_id"], "left")
    return with_patient_doctor(rows, t.patients, t.doctors)


def day_detail(t, run_date, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Detail rows of one run date, with ``report_name`` and ``recipients``
    of each row's station."""
    c = day_cohort(t.visits, t.routes, run_date, cfg)
    rows = _enriched(c, t, cfg)
    return rows.select("report_name", "recipients", *shown_columns(cfg)).distinct()


def range_detail(t, first_run, last_run, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Detail rows of every run date in a range at once, with ``run_date``.

    The latest order is chosen over all orders, whatever their dates, and
    duplicates are removed within each run date."""
    c = range_cohort(t.visits, t.routes, first_run, last_run, cfg)
    rows = _enriched(c, t, cfg)
    return rows.select("run_date", "report_name", "recipients", *shown_columns(cfg)).distinct()
