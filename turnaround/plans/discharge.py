"""The daily discharge report and its parts.

``discharge_detail`` lists the previous day's routed inpatient discharges
with patient, attending doctor, latest qualifying discharge order and the
minutes from that order to discharge. ``discharge_summary`` averages them
per report, and ``discharge_outbox`` renders one addressed HTML message per
non-empty report. ``daily_report_run`` stores all three for a run date so
that a re-run replaces the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import clock_label, combine_date_time, elapsed_minutes
from turnaround.functions.text import strip_space
from turnaround.operators import cohort as cohort_ops
from turnaround.operators.cohort import day_cohort, reported_day, validate_routes
from turnaround.operators.common import stable_folder, stored
from turnaround.operators.detail import DETAIL_COLUMNS, day_detail, discharge_timestamp, order_by_report, range_detail
from turnaround.operators.enrich import with_patient_doctor
from turnaround.operators.orders import latest_qualifying, pair_qualifying, rank_latest_first
from turnaround.operators.positions import with_position
from turnaround.operators.render import cells_array, column_widths, ordered_values, report_bodies, row_html
from turnaround.operators.routing import address, preview
from turnaround.operators.summary import report_averages, report_summary
from turnaround.sources.sinks import day_range, read_partitioned, replace_partitions, write_partition
from turnaround.sources.tables import tables

DEFAULT_RUN_DATE = "2026-04-02"
DEFAULT_FIRST_RUN = "2026-03-02"
DEFAULT_LAST_RUN = "2026-05-01"

OUTBOX_COLUMNS = ["run_date", "report_name", "sender", "recipients", "subject", "body", "content_type"]


# ---------------------------------------------------------------- cohort parts

def previous_day_discharges(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Visits discharged on the day before the run date."""
    v = tables(spark, data_dir).visits
    return cohort_ops.previous_day(v, run_date).select("admission_id", "station", "discharge_date", "discharge_time")


def qualifying_visit_codes(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Visits with a completed-stay status code and inpatient care type."""
    v = tables(spark, data_dir).visits
    return cohort_ops.qualifying_codes(v, cfg).select("admission_id", "visit_status", "care_type")


def routed_station_visits(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Visits whose trimmed station is listed in the routing table."""
    t = tables(spark, data_dir)
    return cohort_ops.routed(t.visits.select("admission_id", "station"), t.routes).select("admission_id", "station")


def alive_discharges(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Visits whose disposition marks a discharge alive."""
    v = tables(spark, data_dir).visits
    return cohort_ops.alive(v, cfg).select("admission_id", "disposition")


def discharge_cohort(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The reporting cohort of a run date, before enrichment."""
    t = tables(spark, data_dir)
    return day_cohort(t.visits, t.routes, run_date, cfg).select("admission_id", "patient_id", "station", "report_name")


def trimmed_visit_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits projected to the shown columns; station and service trimmed of
    blanks, bed and patient number exactly as stored."""
    v = tables(spark, data_dir).visits
    return v.select(
        "admission_id", F.trim("station").alias("station"), "bed", F.trim("service").alias("service"),
        "patient_id", "doctor_id", "discharge_date", "discharge_time", "length_of_stay",
    )


def visits_with_patient_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with trimmed patient names and attending doctor name."""
    t = tables(spark, data_dir)
    v = t.visits.select("admission_id", "patient_id", "doctor_id")
    return with_patient_doctor(v, t.patients, t.doctors).select(
        "admission_id", "patient_id", "doctor_id", "first_name", "last_name", "attending"
    )


def visits_with_qualifying_orders(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each cohort visit paired with every qualifying discharge order."""
    t = tables(spark, data_dir)
    c = day_cohort(t.visits, t.routes, run_date, cfg).select("admission_id", "patient_id")
    return pair_qualifying(c, t.care_orders, cfg).select("admission_id", "order_id", "entered_ts")


def rank_discharge_orders(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each cohort admission's qualifying orders numbered latest first, with
    the signed minutes from each order to discharge."""
    t = tables(spark, data_dir)
    c = day_cohort(t.visits, t.routes, run_date, cfg).select(
        "admission_id", "patient_id", "discharge_date", "discharge_time"
    )
    pairs = pair_qualifying(c, t.care_orders, cfg).where(F.col("order_id").isNotNull())
    pairs = pairs.dropDuplicates(["order_id"])
    ranked = rank_latest_first(pairs)
    return ranked.select(
        "admission_id", "order_id", "entered_ts",
        elapsed_minutes("entered_ts", discharge_timestamp()).alias("gap_minutes"),
        F.col("rn").cast("int").alias("rn"),
    )


def latest_discharge_order(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """For every visit: entry time of its latest qualifying discharge order
    and the number of such orders. The aggregate is partial before the
    shuffle, so an admission with a large share of all orders is no hot
    spot."""
    t = tables(spark, data_dir)
    latest = latest_qualifying(t.care_orders, cfg)
    v = t.visits.select("admission_id", "patient_id")
    return v.join(latest, ["admission_id", "patient_id"], "inner").select(
        "admission_id", "latest_entered_ts", "n_orders"
    )


def _minutes_per_admission(spark: SparkSession, data_dir: str, cfg: ReportConfig) -> DataFrame:
    t = tables(spark, data_dir)
    latest = latest_qualifying(t.care_orders, cfg)
    v = t.visits.select("admission_id", "patient_id", "discharge_date", "discharge_time")
    return v.join(latest, ["admission_id", "patient_id"], "inner").withColumn("_dts", discharge_timestamp())


def order_to_discharge_minutes(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Signed exact minutes from each visit's latest qualifying order to its
    discharge."""
    df = _minutes_per_admission(spark, data_dir, cfg)
    return df.select("admission_id", elapsed_minutes("latest_entered_ts", "_dts").alias("minutes"))


def estimated_order_to_discharge_minutes(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The same gap as exact minutes and as a 30-day-month calendar estimate."""
    from turnaround.functions.clock import estimated_minutes

    df = _minutes_per_admission(spark, data_dir, cfg)
    return df.select(
        "admission_id",
        elapsed_minutes("latest_entered_ts", "_dts").alias("exact_minutes"),
        estimated_minutes("latest_entered_ts", "_dts").alias("estimated_minutes"),
    )


# ---------------------------------------------------------------- the report

def discharge_detail(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The previous day's discharge detail (13 shown columns, distinct)."""
    return day_detail(tables(spark, data_dir), run_date, cfg).select(*DETAIL_COLUMNS)


def route_discharges(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each detail row with the report and recipients of its station."""
    d = day_detail(tables(spark, data_dir), run_date, cfg)
    return d.select(
        "report_name", "recipients", "station", "bed", "patient_id", "discharge_time", "order_to_discharge_minutes"
    )


def discharge_summary(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report: detail row count, average order time, average discharge
    time and average order-to-discharge minutes."""
    return report_summary(day_detail(tables(spark, data_dir), run_date, cfg))


def avg_order_time_per_report(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report: mean discharge-order timestamp of the day's detail rows as ``HH:mm``."""
    a = report_averages(day_detail(tables(spark, data_dir), run_date, cfg))
    return a.select("report_name", "n_orders", "avg_order_time")


def avg_discharge_time_per_report(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report: mean discharge timestamp of the day's detail rows as ``HH:mm``."""
    a = report_averages(day_detail(tables(spark, data_dir), run_date, cfg))
    return a.select("report_name", "n_discharges", "avg_discharge_time")


def avg_turnaround_per_report(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report: mean order-to-discharge minutes of the day's detail rows."""
    a = report_averages(day_detail(tables(spark, data_dir), run_date, cfg))
    return a.select("report_name", "n_measured", F.col("avg_order_to_discharge_minutes").alias("avg_minutes"))


def sorted_discharge_detail(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The detail in report order with a 1-based position."""
    d = discharge_detail(spark, data_dir, run_date, cfg)
    return with_position(d, order_by_report()).select("position", *DETAIL_COLUMNS)


def html_detail_rows(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each sorted detail row as its 13 cell texts and one HTML table row."""
    d = sorted_discharge_detail(spark, data_dir, run_date, cfg)
    return d.select("position", cells_array(cfg).alias("cells"), row_html(cfg).alias("html"))


def report_patient_lists(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report, the patient numbers of its detail rows in report order."""
    d = day_detail(tables(spark, data_dir), run_date, cfg)
    return d.groupBy("report_name").agg(ordered_values("patient_id").alias("patient_ids"))


def html_report_bodies(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each non-empty report's HTML body with its rows and average lines."""
    b = report_bodies(day_detail(tables(spark, data_dir), run_date, cfg), cfg=cfg)
    return b.select("report_name", "n_rows", "order_line", "discharge_line", "body")


def addressed_messages(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Sender, recipients, subject and content type of each non-empty report."""
    d = day_detail(tables(spark, data_dir), run_date, cfg)
    reports = d.select("report_name", "recipients").distinct()
    return address(reports, cohort_ops.as_date(run_date), cfg)


def outbox_of(detail: DataFrame, run_date, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Outbox rows (one message per report) from one day's routed detail."""
    bodies = report_bodies(detail, by=("report_name", "recipients"), cfg=cfg)
    return address(bodies, cohort_ops.as_date(run_date), cfg).select(*OUTBOX_COLUMNS)


def discharge_outbox(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One addressed HTML message per non-empty report of the run date."""
    return outbox_of(day_detail(tables(spark, data_dir), run_date, cfg), run_date, cfg)


def outbox_preview(
    spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, skip=("2 West", "6 South"),
    redirect_to: str = "preview@example.org", cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """A test copy of the outbox: chosen reports skipped, every message sent
    to one address with the real recipients named in the body."""
    return preview(discharge_outbox(spark, data_dir, run_date, cfg), list(skip), redirect_to)


# ---------------------------------------------------------------- exports

def export_cells(detail: DataFrame) -> DataFrame:
    """Detail rows as export text: outer white space stripped, integers in
    decimal, nulls kept null (an empty CSV cell)."""
    cols = []
    for name in DETAIL_COLUMNS:
        c = F.col(name).cast("string")
        cols.append(strip_space(c).alias(name))
    return detail.select("report_name", *cols, *[F.col(n).alias("_k_" + n) for n in DETAIL_COLUMNS])


def export_report_tables(detail: DataFrame, path: str) -> None:
    """Write one CSV folder per report (``report_name=<name>``) with a header
    row, rows in report order. Each report is one file, sorted in its task."""
    cells = export_cells(detail)
    keys = [F.col("_k_" + c).asc_nulls_last() for c in ["discharge_time", "station", "bed", "service", "patient_id",
            "first_name", "last_name", "attending", "order_date", "order_time", "discharge_date",
            "order_to_discharge_minutes", "length_of_stay"]]
    out = cells.repartition("report_name").sortWithinPartitions("report_name", *keys)
    out = out.select("report_name", *DETAIL_COLUMNS)
    out.write.mode("overwrite").partitionBy("report_name").option("header", True).option("emptyValue", "").csv(path)


def report_table_export(
    spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, out_dir: str | None = None, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Export each report's detail as CSV with a header, one folder per
    report, and return the exported rows as text."""
    d = day_detail(tables(spark, data_dir), run_date, cfg)
    d = stored(d, "detail")
    path = out_dir or stable_folder(spark, "report_table_export", f"{data_dir}|{run_date}")
    export_report_tables(d, path)
    return export_cells(d).select("report_name", *DETAIL_COLUMNS)


def column_widths_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Display widths of each report's exported columns."""
    d = day_detail(tables(spark, data_dir), run_date, cfg)
    return column_widths(export_cells(d), "report_name", DETAIL_COLUMNS)


# ---------------------------------------------------------------- stored runs

def daily_report_run(
    spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, out_dir: str | None = None, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """Run the report for one day and store detail, summary and outbox in
    ``out_dir`` as ``<table>/run_date=<day>`` partitions.

    The routing table is validated first. The detail is written once and
    read back, so the summary and the outbox start from stored rows rather
    than recomputing the joins. Each partition write replaces the day, so a
    re-run or a restart after a stop leaves one copy, and a day whose re-run
    yields no rows ends empty. Returns the stored outbox rows of the day.
    """
    t = tables(spark, data_dir)
    validate_routes(t.routes)
    root = out_dir or stable_folder(spark, "daily_report_run", data_dir)
    day = cohort_ops.as_date(run_date)
    detail_table, summary_table, outbox_table = f"{root}/detail", f"{root}/summary", f"{root}/outbox"

    detail = day_detail(t, day, cfg)
    write_partition(detail, detail_table, "run_date", day)
    day_rows = spark.read.schema(detail.schema).parquet(f"{detail_table}/run_date={day}")

    write_partition(report_summary(day_rows), summary_table, "run_date", day)
    outbox = outbox_of(day_rows, day, cfg).drop("run_date")
    write_partition(outbox, outbox_table, "run_date", day)
    return read_outbox(spark, outbox_table, day)


def read_outbox(spark: SparkSession, outbox_table: str, day=None) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in OUTBOX_COLUMNS if c != "run_date"]
        + [T.StructField("run_date", T.DateType())]
    )
    return read_partitioned(spark, outbox_table, schema, "run_date", day).select(*OUTBOX_COLUMNS)


def discharge_backfill(
    spark: SparkSession, data_dir: str, first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN,
    out_dir: str | None = None, cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Detail rows of every run date in the range at once, stored partitioned
    by run date (only the range's days are replaced) and returned."""
    rows = backfill_rows(spark, data_dir, first_run, last_run, cfg)
    rows = stored(rows, "detail")
    table = out_dir or stable_folder(spark, "discharge_backfill", data_dir)
    replace_partitions(rows.drop("report_name", "recipients"), table, "run_date", day_range(first_run, last_run))
    return rows.select("run_date", *DETAIL_COLUMNS)


def backfill_rows(spark: SparkSession, data_dir: str, first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN,
                  cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Backfill detail rows with ``run_date``, ``report_name`` and
    ``recipients`` (not stored)."""
    return range_detail(tables(spark, data_dir), first_run, last_run, cfg)


def discharge_summary_backfill(
    spark: SparkSession, data_dir: str, first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """The per-report summary of every run date in the range."""
    rows = backfill_rows(spark, data_dir, first_run, last_run, cfg)
    return report_summary(rows, by=("run_date", "report_name"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the tables, stating what each job
# returns with its default parameters. Tests compare the jobs with them.

# Cohort and detail of run date 2026-04-02 (discharges of 2026-04-01), with
# the report name and recipients of each row's station.
ROUTED_DETAIL_SQL = """
WITH cohort AS (
  SELECT v.*, r.station AS st, r.report_name, r.recipients
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
  WHERE v.discharge_date = DATE '2026-04-02' - 1
    AND v.visit_status IN ('2', '3') AND v.care_type = 'I' AND starts_with(v.disposition, 'A')
),
latest AS (
  SELECT admission_id, patient_id, max(entered_ts) AS ts
  FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
    AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
  GROUP BY admission_id, patient_id
),
joined AS (
  SELECT c.*, l.ts,
    CASE WHEN regexp_full_match(c.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(c.discharge_date AS VARCHAR) || ' ' || c.discharge_time, '%Y-%m-%d %H:%M:%S') END AS dts
  FROM cohort c LEFT JOIN latest l ON c.admission_id = l.admission_id AND c.patient_id = l.patient_id
)
SELECT DISTINCT j.report_name, j.recipients, j.st AS station, j.bed, trim(j.service, ' ') AS service, j.patient_id,
  trim(p.first_name, ' ') AS first_name, trim(p.last_name, ' ') AS last_name, trim(d.doctor_name, ' ') AS attending,
  strftime(j.ts, '%Y-%m-%d') AS order_date, strftime(j.ts, '%H.%M.%S') AS order_time,
  CAST(j.discharge_date AS VARCHAR) AS discharge_date, replace(j.discharge_time, ':', '.') AS discharge_time,
  date_sub('minute', j.ts, j.dts) AS order_to_discharge_minutes, j.length_of_stay
FROM joined j
LEFT JOIN patients p ON j.patient_id = p.patient_id
LEFT JOIN doctors d ON j.doctor_id = d.doctor_id
"""

DISCHARGE_DETAIL_SQL = f"""
SELECT station, bed, service, patient_id, first_name, last_name, attending, order_date, order_time,
  discharge_date, discharge_time, order_to_discharge_minutes, length_of_stay
FROM ({ROUTED_DETAIL_SQL})
"""

# Per-report averages of the detail: timestamps averaged as epoch seconds,
# shown as HH:mm of the floored mean.
REPORT_AVERAGES_SQL = f"""
WITH d AS ({ROUTED_DETAIL_SQL}),
s AS (
  SELECT report_name, recipients, order_to_discharge_minutes AS m,
    CAST(epoch(try_strptime(order_date || ' ' || replace(order_time, '.', ':'), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS os,
    CASE WHEN regexp_full_match(discharge_time, '([01][0-9]|2[0-3])\\.[0-5][0-9]\\.[0-5][0-9]')
      THEN CAST(epoch(try_strptime(discharge_date || ' ' || replace(discharge_time, '.', ':'), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS ds
  FROM d
),
a AS (
  SELECT report_name, recipients, count(*) AS n_rows, count(os) AS n_orders, count(ds) AS n_discharges,
    count(m) AS n_measured,
    CASE WHEN count(os) > 0 THEN floor(CAST(sum(os) AS DOUBLE) / count(os)) END AS om,
    CASE WHEN count(ds) > 0 THEN floor(CAST(sum(ds) AS DOUBLE) / count(ds)) END AS dm,
    round(avg(m), 2) AS avg_minutes
  FROM s GROUP BY report_name, recipients
)
SELECT report_name, recipients, n_rows, n_orders, n_discharges, n_measured, avg_minutes,
  lpad(CAST(CAST(floor((om % 86400) / 3600) AS BIGINT) AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST(CAST(floor((om % 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0') AS avg_order_time,
  lpad(CAST(CAST(floor((dm % 86400) / 3600) AS BIGINT) AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST(CAST(floor((dm % 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0') AS avg_discharge_time
FROM a
"""

DISCHARGE_SUMMARY_SQL = f"""
SELECT report_name, n_rows, avg_order_time, avg_discharge_time, avg_minutes AS avg_order_to_discharge_minutes
FROM ({REPORT_AVERAGES_SQL})
"""

AVG_ORDER_TIME_PER_REPORT_SQL = f"SELECT report_name, n_orders, avg_order_time FROM ({REPORT_AVERAGES_SQL})"
AVG_DISCHARGE_TIME_PER_REPORT_SQL = f"SELECT report_name, n_discharges, avg_discharge_time FROM ({REPORT_AVERAGES_SQL})"
AVG_TURNAROUND_PER_REPORT_SQL = f"SELECT report_name, n_measured, avg_minutes FROM ({REPORT_AVERAGES_SQL})"

ADDRESSED_MESSAGES_SQL = f"""
SELECT DISTINCT DATE '2026-04-02' AS run_date, report_name,
  'Discharge Reports <reports@example.org>' AS sender,
  'discharge-audit@example.org;' || recipients AS recipients,
  report_name || ' - 2026-04-02' AS subject,
  'text/html;charset=utf-8' AS content_type
FROM ({ROUTED_DETAIL_SQL})
"""

ROUTE_DISCHARGES_SQL = f"""
SELECT report_name, recipients, station, bed, patient_id, discharge_time, order_to_discharge_minutes
FROM ({ROUTED_DETAIL_SQL})
"""

SORTED_DISCHARGE_DETAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY discharge_time ASC NULLS LAST, station ASC NULLS LAST, bed ASC NULLS LAST,
    service ASC NULLS LAST, patient_id ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
    attending ASC NULLS LAST, order_date ASC NULLS LAST, order_time ASC NULLS LAST, discharge_date ASC NULLS LAST,
    order_to_discharge_minutes ASC NULLS LAST, length_of_stay ASC NULLS LAST) AS INTEGER) AS position,
  station, bed, service, patient_id, first_name, last_name, attending, order_date, order_time,
  discharge_date, discharge_time, order_to_discharge_minutes, length_of_stay
FROM ({ROUTED_DETAIL_SQL})
"""

REPORT_PATIENT_LISTS_SQL = f"""
SELECT report_name, list(patient_id ORDER BY discharge_time ASC NULLS LAST, station ASC NULLS LAST,
    bed ASC NULLS LAST, service ASC NULLS LAST, patient_id ASC NULLS LAST, first_name ASC NULLS LAST,
    last_name ASC NULLS LAST, attending ASC NULLS LAST, order_date ASC NULLS LAST, order_time ASC NULLS LAST,
    discharge_date ASC NULLS LAST, order_to_discharge_minutes ASC NULLS LAST, length_of_stay ASC NULLS LAST) AS patient_ids
FROM ({ROUTED_DETAIL_SQL})
GROUP BY report_name
"""

DISCHARGE_COHORT_SQL = """
SELECT v.admission_id, v.patient_id, r.station, r.report_name
FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
WHERE v.discharge_date = DATE '2026-04-02' - 1
  AND v.visit_status IN ('2', '3') AND v.care_type = 'I' AND starts_with(v.disposition, 'A')
"""

PREVIOUS_DAY_DISCHARGES_SQL = """
SELECT admission_id, station, discharge_date, discharge_time FROM visits
WHERE discharge_date = DATE '2026-04-02' - 1
"""

QUALIFYING_VISIT_CODES_SQL = """
SELECT admission_id, visit_status, care_type FROM visits
WHERE visit_status IN ('2', '3') AND care_type = 'I'
"""

ROUTED_STATION_VISITS_SQL = """
SELECT v.admission_id, r.station FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
"""

ALIVE_DISCHARGES_SQL = "SELECT admission_id, disposition FROM visits WHERE starts_with(disposition, 'A')"

TRIMMED_VISIT_PROJECTION_SQL = """
SELECT admission_id, trim(station, ' ') AS station, bed, trim(service, ' ') AS service, patient_id, doctor_id,
  discharge_date, discharge_time, length_of_stay
FROM visits
"""

VISITS_WITH_PATIENT_DOCTOR_SQL = """
SELECT v.admission_id, v.patient_id, v.doctor_id, trim(p.first_name, ' ') AS first_name, trim(p.last_name, ' ') AS last_name,
  trim(d.doctor_name, ' ') AS attending
FROM visits v LEFT JOIN patients p ON v.patient_id = p.patient_id LEFT JOIN doctors d ON v.doctor_id = d.doctor_id
"""

# Qualifying discharge orders of any visit, by admission and patient.
QUALIFYING_ORDERS_SQL = """
SELECT * FROM care_orders
WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
  AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
"""

VISITS_WITH_QUALIFYING_ORDERS_SQL = f"""
SELECT c.admission_id, o.order_id, o.entered_ts
FROM ({DISCHARGE_COHORT_SQL}) c
LEFT JOIN ({QUALIFYING_ORDERS_SQL}) o ON c.admission_id = o.admission_id AND c.patient_id = o.patient_id
"""

LATEST_DISCHARGE_ORDER_SQL = f"""
SELECT v.admission_id, max(o.entered_ts) AS latest_entered_ts, count(DISTINCT o.order_id) AS n_orders
FROM visits v JOIN ({QUALIFYING_ORDERS_SQL}) o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
GROUP BY v.admission_id
"""

# Exact minutes from each visit's latest qualifying order to its discharge.
ORDER_TO_DISCHARGE_MINUTES_SQL = f"""
SELECT l.admission_id,
  date_sub('minute', l.latest_entered_ts,
    CASE WHEN regexp_full_match(v.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(v.discharge_date AS VARCHAR) || ' ' || v.discharge_time, '%Y-%m-%d %H:%M:%S') END) AS minutes
FROM ({LATEST_DISCHARGE_ORDER_SQL}) l JOIN visits v ON v.admission_id = l.admission_id
"""

RANK_DISCHARGE_ORDERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT c.admission_id, o.order_id, o.entered_ts, v.discharge_date, v.discharge_time
  FROM ({DISCHARGE_COHORT_SQL}) c
  JOIN visits v ON v.admission_id = c.admission_id
  JOIN ({QUALIFYING_ORDERS_SQL}) o ON c.admission_id = o.admission_id AND c.patient_id = o.patient_id
)
SELECT admission_id, order_id, entered_ts,
  date_sub('minute', entered_ts,
    CASE WHEN regexp_full_match(discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(discharge_date AS VARCHAR) || ' ' || discharge_time, '%Y-%m-%d %H:%M:%S') END) AS gap_minutes,
  CAST(row_number() OVER (PARTITION BY admission_id ORDER BY entered_ts DESC NULLS LAST, order_id) AS INTEGER) AS rn
FROM p
"""

# Calendar estimate: field-by-field difference with borrows, 30-day months
# and 365-day years.
ESTIMATED_ORDER_TO_DISCHARGE_MINUTES_SQL = f"""
WITH b AS (
  SELECT l.admission_id, l.latest_entered_ts AS s,
    CASE WHEN regexp_full_match(v.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(v.discharge_date AS VARCHAR) || ' ' || v.discharge_time, '%Y-%m-%d %H:%M:%S') END AS e
  FROM ({LATEST_DISCHARGE_ORDER_SQL}) l JOIN visits v ON v.admission_id = l.admission_id
),
f AS (SELECT *, CASE WHEN e >= s THEN 1 ELSE -1 END AS sg, least(s, e) AS a, greatest(s, e) AS z FROM b),
g AS (
  SELECT *,
    (hour(z) * 3600 + minute(z) * 60) * 1000000 + microsecond(z) - ((hour(a) * 3600 + minute(a) * 60) * 1000000 + microsecond(a)) AS us0,
    day(z) - day(a) AS d0, month(z) - month(a) AS m0, year(z) - year(a) AS y0
  FROM f
),
h AS (SELECT *, CASE WHEN us0 < 0 THEN us0 + 86400000000 ELSE us0 END AS us1, CASE WHEN us0 < 0 THEN d0 - 1 ELSE d0 END AS d1 FROM g),
i AS (SELECT *, CASE WHEN d1 < 0 THEN d1 + day(last_day(a)) ELSE d1 END AS d2, CASE WHEN d1 < 0 THEN m0 - 1 ELSE m0 END AS m1 FROM h),
j AS (SELECT *, CASE WHEN m1 < 0 THEN m1 + 12 ELSE m1 END AS m2, CASE WHEN m1 < 0 THEN y0 - 1 ELSE y0 END AS y1 FROM i)
SELECT admission_id, date_sub('minute', s, e) AS exact_minutes,
  CASE WHEN s IS NULL OR e IS NULL THEN NULL
       ELSE CAST(sg * ((365 * y1 + 30 * m2 + d2) * 1440 + us1 // 60000000) AS BIGINT) END AS estimated_minutes
FROM j
"""

# White space as Python's str.strip() sees it.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


REPORT_TABLE_EXPORT_SQL = (
    "SELECT report_name, "
    + ", ".join(f"{_strip(c)} AS {c}" for c in DETAIL_COLUMNS)
    + f" FROM ({ROUTED_DETAIL_SQL})"
)

COLUMN_WIDTHS_SQL = (
    "WITH x AS (" + REPORT_TABLE_EXPORT_SQL + "), w AS (SELECT report_name, "
    + ", ".join(f"greatest(coalesce(max(length({c})), 0), {len(c) + 3}) + 3 AS {c}" for c in DETAIL_COLUMNS)
    + " FROM x GROUP BY report_name) "
    + " UNION ALL ".join(f"SELECT report_name, '{c}' AS column_name, CAST({c} AS INTEGER) AS width FROM w" for c in DETAIL_COLUMNS)
)


def _cell(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    if col in ("order_time", "discharge_time"):
        text = f"substr(replace({col}, '.', ':'), 1, 5)"
    return f"coalesce(replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'None')"


HTML_DETAIL_ROWS_SQL = (
    "SELECT position, list_value(" + ", ".join(_cell(c) for c in DETAIL_COLUMNS) + ") AS cells, "
    + "'<tr>' || " + " || ".join(f"'<td>' || {_cell(c)} || '</td>'" for c in DETAIL_COLUMNS) + " || '</tr>' AS html "
    + f"FROM ({SORTED_DISCHARGE_DETAIL_SQL})"
)


def bodies_sql(detail_sql: str, keys: tuple[str, ...] = ("report_name",)) -> str:
    """Reference SQL of the report bodies over any routed detail statement,
    grouped by ``keys`` (the report, or the run date and the report)."""
    from turnaround.operators.render import STYLE, header_html

    head = (STYLE + '<table class="report">' + header_html(DEFAULT)).replace("'", "''")
    row = "'<tr>' || " + " || ".join(f"'<td>' || {_cell(c)} || '</td>'" for c in DETAIL_COLUMNS) + " || '</tr>'"
    order = ", ".join(f"{c} ASC NULLS LAST" for c in (
        "discharge_time", "station", "bed", "service", "patient_id", "first_name", "last_name", "attending",
        "order_date", "order_time", "discharge_date", "order_to_discharge_minutes", "length_of_stay"))
    k = ", ".join(keys)
    hhmm = lambda x: (f"lpad(CAST(CAST(floor(({x} % 86400) / 3600) AS BIGINT) AS VARCHAR), 2, '0') || ':' || "
                      f"lpad(CAST(CAST(floor(({x} % 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0')")
    return f"""
WITH d AS ({detail_sql}),
s AS (
  SELECT *, {row} AS row_html,
    CAST(epoch(try_strptime(order_date || ' ' || replace(order_time, '.', ':'), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS os,
    CASE WHEN regexp_full_match(discharge_time, '([01][0-9]|2[0-3])\\.[0-5][0-9]\\.[0-5][0-9]')
      THEN CAST(epoch(try_strptime(discharge_date || ' ' || replace(discharge_time, '.', ':'), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS ds
  FROM d
),
a AS (
  SELECT {k}, recipients, count(*) AS n_rows,
    CASE WHEN count(os) > 0 THEN floor(CAST(sum(os) AS DOUBLE) / count(os)) END AS om,
    CASE WHEN count(ds) > 0 THEN floor(CAST(sum(ds) AS DOUBLE) / count(ds)) END AS dm,
    string_agg(row_html, '' ORDER BY {order}) AS rows_html
  FROM s GROUP BY {k}, recipients
),
b AS (
  SELECT *, 'Average Order Time: ' || {hhmm("om")} AS order_line,
    'Average Discharge Time: ' || {hhmm("dm")} AS discharge_line
  FROM a
)
SELECT {k}, recipients, n_rows, order_line, discharge_line,
  replace(replace('{head}' || rows_html || '</table><br>' || coalesce('<br>' || order_line, '')
    || coalesce('<br>' || discharge_line, ''), chr(13), ''), chr(10), '') AS body
FROM b
"""


REPORT_BODIES_SQL = bodies_sql(ROUTED_DETAIL_SQL)

HTML_REPORT_BODIES_SQL = f"SELECT report_name, n_rows, order_line, discharge_line, body FROM ({REPORT_BODIES_SQL})"

DISCHARGE_OUTBOX_SQL = f"""
SELECT DATE '2026-04-02' AS run_date, report_name, 'Discharge Reports <reports@example.org>' AS sender,
  'discharge-audit@example.org;' || recipients AS recipients, report_name || ' - 2026-04-02' AS subject,
  body, 'text/html;charset=utf-8' AS content_type
FROM ({REPORT_BODIES_SQL})
"""

OUTBOX_PREVIEW_SQL = f"""
SELECT run_date, report_name, sender, 'preview@example.org' AS recipients, subject,
  'This report would go to: ' || recipients || '.<br><br>' || body AS body, content_type
FROM ({DISCHARGE_OUTBOX_SQL})
WHERE NOT contains(subject, '2 West') AND NOT contains(subject, '6 South')
"""
