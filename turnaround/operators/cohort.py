"""Cohort selection: the visits a discharge report covers.

A visit belongs to the cohort when it was discharged on the reported day,
its status code and care type qualify, its nursing station (blanks trimmed)
is listed in the routing table and its disposition marks the patient as
discharged alive. All tests are exact and case-sensitive; null fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.predicates import starts_with_exact
from turnaround.functions.text import trim_blanks


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def reported_day(run_date) -> dt.date:
    """The day a run reports on: the day before its run date."""
    return as_date(run_date) - dt.timedelta(days=1)


def previous_day(visits: DataFrame, run_date, column: str = "discharge_date") -> DataFrame:
    """Rows dated the day before ``run_date``; an equality on the bare date
    column, so it prunes partitions and pushes into the parquet scan."""
    return visits.where(F.col(column) == F.lit(reported_day(run_date)))


def qualifying_codes_test(cfg: ReportConfig = DEFAULT) -> Column:
    return F.col("visit_status").isin(list(cfg.visit_statuses)) & F.col("care_type").isin(list(cfg.care_types))


def alive_test(cfg: ReportConfig = DEFAULT) -> Column:
    return starts_with_exact("disposition", cfg.alive_prefix)


def qualifying_codes(visits: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return visits.where(qualifying_codes_test(cfg))


def alive(visits: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return visits.where(alive_test(cfg))


def validate_routes(routes: DataFrame) -> None:
    """The routing table must map each station once, and give each report a
    single recipient list; otherwise a row could land in two reports or a
    report could have two addresses. Raises ``ValueError``."""
    bad = routes.groupBy("station").count().where("count > 1").limit(5).collect()
    if bad:
        raise ValueError(f"routes: stations listed more than once: {[r.station for r in bad]}")
    bad = (
        routes.groupBy("report_name").agg(F.countDistinct("recipients").alias("n"))
        .where("n > 1").limit(5).collect()
    )
    if bad:
        raise ValueError(f"routes: reports with several recipient lists: {[r.report_name for r in bad]}")


def routed(visits: DataFrame, routes: DataFrame) -> DataFrame:
    """Visits whose trimmed station is in ``routes``; the station column is
    replaced by its trimmed form and the report name and recipients added."""
    v = visits.withColumn("station", trim_blanks("station"))
    return v.join(routes.select("station", "report_name", "recipients"), "station", "inner")


def cohort(visits: DataFrame, routes: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Routed, alive inpatient discharges with a qualifying status, of any
    discharge day; callers add the day filter (before this call, so that it
    reaches the scan)."""
    v = visits.where(F.col("discharge_date").isNotNull() & qualifying_codes_test(cfg) & alive_test(cfg))
    return routed(v, routes)


def day_cohort(visits: DataFrame, routes: DataFrame, run_date, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The reporting cohort of one run date."""
    return cohort(previous_day(visits, run_date), routes, cfg)


def range_cohort(visits: DataFrame, routes: DataFrame, first_run, last_run, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort of every run date from ``first_run`` to ``last_run``, with a
    ``run_date`` column one day after the discharge date."""
    lo, hi = reported_day(first_run), reported_day(last_run)
    v = visits.where(F.col("discharge_date").between(F.lit(lo), F.lit(hi)))
    return cohort(v, routes, cfg).withColumn("run_date", F.date_add("discharge_date", 1))
