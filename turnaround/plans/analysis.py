"""Analyses over the whole period: turnaround statistics per report and
day, rankings, readmissions, repeat patients and approximate summaries.

Statistics over "detail rows of the whole period" use the backfill (the
detail of every run date at once). Statistics over "cohort visits" use one
row per admission with the exact minutes from its latest qualifying order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import combine_date_time, day_number, epoch_seconds
from turnaround.functions.text import trim_blanks
from turnaround.operators.cohort import cohort
from turnaround.operators.detail import discharge_timestamp
from turnaround.operators.orders import latest_entry, latest_qualifying
from turnaround.functions.clock import elapsed_minutes
from turnaround.plans.discharge import DEFAULT_FIRST_RUN, DEFAULT_LAST_RUN, backfill_rows
from turnaround.sources.tables import tables


def cohort_minutes(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort visits of any day with the exact minutes from the latest
    qualifying order to discharge (null without an order or a valid time)."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg)
    latest = latest_entry(t.care_orders, cfg)
    j = c.join(latest, ["admission_id", "patient_id"], "left")
    return j.withColumn("minutes", elapsed_minutes("latest_entered_ts", discharge_timestamp()))


def period_rows(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Detail rows of every run date of the period (backfill)."""
    return backfill_rows(spark, data_dir, DEFAULT_FIRST_RUN, DEFAULT_LAST_RUN, cfg)


# ---------------------------------------------------------------- per report and day

def orders_after_discharge(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report and discharge day: detail rows whose chosen order was
    entered after the discharge itself (to the second)."""
    r = period_rows(spark, data_dir, cfg)
    o = epoch_seconds(combine_date_time("order_date", "order_time"))
    d = epoch_seconds(combine_date_time("discharge_date", "discharge_time"))
    return r.groupBy("report_name", F.col("discharge_date").cast("date").alias("discharge_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("order_date").alias("n_with_order"),
        F.count(F.when(o > d, 1)).alias("n_order_after_discharge"),
    )


def discharge_before_noon_share(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report and discharge day: share of cohort discharges before noon."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).where(discharge_timestamp().isNotNull())
    g = c.groupBy("report_name", "discharge_date").agg(
        F.count(F.lit(1)).alias("n_discharges"),
        F.count(F.when(F.col("discharge_time") < "12:00:00", 1)).alias("n_before_noon"),
    )
    return g.withColumn("share", F.col("n_before_noon") / F.col("n_discharges"))


def discharge_hour_histogram(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report: cohort discharges in each hour of the day, with shares."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).where(discharge_timestamp().isNotNull())
    g = c.groupBy("report_name", F.hour(discharge_timestamp()).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_discharges")
    )
    total = F.sum("n_discharges").over(Window.partitionBy("report_name"))
    return g.select("report_name", F.col("hour").cast("int"), "n_discharges", (F.col("n_discharges") / total).alias("share"))


def daily_turnaround_trend(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report and discharge day: the day's mean minutes and the mean over
    the trailing seven days (row-weighted). Days are aggregated first, so
    the window per report holds one row per day."""
    r = period_rows(spark, data_dir, cfg)
    m = F.col("order_to_discharge_minutes")
    days = r.groupBy("report_name", F.col("discharge_date").cast("date").alias("discharge_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(m).alias("s"), F.count(m).alias("k")
    )
    w = Window.partitionBy("report_name").orderBy(day_number("discharge_date")).rangeBetween(-6, 0)
    return days.select(
        "report_name", "discharge_date", "n_rows",
        (F.col("s") / F.nullif(F.col("k"), F.lit(0))).alias("day_avg_minutes"),
        (F.sum("s").over(w) / F.nullif(F.sum("k").over(w), F.lit(0))).alias("trailing_avg_minutes"),
    )


def cohort_counts_rollup(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort discharges and distinct patients by report, service and month,
    with report, month and grand subtotals (grouping sets)."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).select(
        "report_name", trim_blanks("service").alias("service"),
        F.trunc("discharge_date", "month").alias("month"), "admission_id", "patient_id",
    )
    g = c.groupingSets(
        [["report_name", "service", "month"], ["report_name", "month"], ["month"], []],
        "report_name", "service", "month",
    ).agg(
        F.count(F.lit(1)).alias("n_discharges"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.grouping_id("report_name", "service", "month").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 2, "report")
        .when(F.col("_gid") == 6, "month").otherwise("total")
    )
    return g.select(level.alias("level"), "report_name", "service", "month", "n_discharges", "n_patients")


# ---------------------------------------------------------------- distributions

def nearest_rank_percentiles(values: DataFrame, by, value: str) -> DataFrame:
    """Exact nearest-rank p50 and p90 per group, with count, min and max.

    Values are first counted per distinct value (partial aggregation), so a
    group's window holds its distinct values only. The rank test is integer
    arithmetic: v is the p-th percentile when at least p*n values are <= v.
    """
    by = [by] if isinstance(by, str) else list(by)
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*by).orderBy(value)
    cum = counts.select(
        *by, value,
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(Window.partitionBy(*by)).alias("n"),
    )
    return cum.groupBy(*by).agg(
        F.first("n").alias("n_values"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col(value))).alias("p50_minutes"),
        F.min(F.when(F.col("cum") * 10 >= F.col("n") * 9, F.col(value))).alias("p90_minutes"),
        F.min(value).alias("min_minutes"),
        F.max(value).alias("max_minutes"),
    )


def turnaround_by_order_hour(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report and hour of order entry over the period: how many cohort
    discharges had their latest qualifying order entered in that hour, and
    the exact nearest-rank median and 90th percentile of their minutes. It
    shows when in the day discharge orders lead to quick discharges."""
    c = cohort_minutes(spark, data_dir, cfg).where(F.col("minutes").isNotNull())
    c = c.select("report_name", F.hour("latest_entered_ts").cast("int").alias("order_hour"), "minutes")
    p = nearest_rank_percentiles(c, ["report_name", "order_hour"], "minutes")
    return p.select("report_name", "order_hour", F.col("n_values").alias("n_discharges"), "p50_minutes", "p90_minutes")


def turnaround_percentiles(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Exact median and 90th percentile of minutes per report over the period."""
    r = period_rows(spark, data_dir, cfg).where(F.col("order_to_discharge_minutes").isNotNull())
    return nearest_rank_percentiles(r, "report_name", "order_to_discharge_minutes")


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Median and 90th percentile per report from a mergeable quantile
    sketch (rank error about 1/accuracy of the count); the count is exact."""
    r = period_rows(spark, data_dir, cfg).where(F.col("order_to_discharge_minutes").isNotNull())
    g = r.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("order_to_discharge_minutes", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("report_name", "n_values", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))


def approx_order_to_discharge_mean(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean minutes per report over values within one day either way.

    A one-pass partial aggregate reads every row anyway, so the mean is
    computed exactly; its error bound is zero."""
    m = F.col("order_to_discharge_minutes")
    r = period_rows(spark, data_dir, cfg).where(m.between(-1440, 1440))
    return r.groupBy("report_name").agg(F.count(F.lit(1)).alias("n_values"), F.avg(m).alias("est_mean_minutes"))


def approx_distinct_patients_per_station(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct patients discharged per trimmed station, from a HyperLogLog++
    sketch (relative standard deviation ``rsd``); visit counts are exact."""
    v = tables(spark, data_dir).visits.where(F.col("discharge_date").isNotNull() & F.col("patient_id").isNotNull())
    return v.groupBy(trim_blanks("station").alias("station")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.approx_count_distinct("patient_id", rsd).alias("approx_patients")
    )


def approx_frequent_order_names(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Order names making up at least ``share`` of all orders.

    Counts are combined on the map side before the shuffle, so the work is
    one pass over the orders plus one row per distinct name and task; the
    counts reported are exact, well inside any stated error."""
    o = tables(spark, data_dir).care_orders.where(F.col("order_name").isNotNull())
    n = o.count()
    counts = o.groupBy("order_name").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(n * share))


# ---------------------------------------------------------------- rankings

def doctor_turnaround_ranking(spark: SparkSession, data_dir: str, top: int = 10, min_measured: int = 5, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The ``top`` attending doctors with the highest mean minutes (at least
    ``min_measured`` measured discharges), ranked."""
    c = cohort_minutes(spark, data_dir, cfg).where(F.col("doctor_id").isNotNull() & F.col("minutes").isNotNull())
    g = c.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n_measured"), F.avg("minutes").alias("avg_minutes"))
    best = g.where(F.col("n_measured") >= min_measured).orderBy(F.col("avg_minutes").desc(), "doctor_id").limit(top)
    w = Window.orderBy(F.col("avg_minutes").desc(), "doctor_id")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "doctor_id", "n_measured", "avg_minutes")


def slowest_discharges_per_report(spark: SparkSession, data_dir: str, top: int = 5, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report, the ``top`` admissions with the most minutes. The
    rank filter becomes a per-task group limit before the shuffle."""
    c = cohort_minutes(spark, data_dir, cfg).where(F.col("minutes").isNotNull())
    w = Window.partitionBy("report_name").orderBy(F.col("minutes").desc(), "admission_id")
    ranked = c.select("report_name", "admission_id", "minutes", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= top).select("report_name", "rank", "admission_id", "minutes")


# ---------------------------------------------------------------- patients over time

def visits_without_discharge_order(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort discharges of the period without any qualifying discharge order,
    with the number of their admission's other orders."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).select("admission_id", "patient_id", "station", "discharge_date")
    keys = latest_entry(t.care_orders, cfg).select("admission_id", "patient_id")
    missing = c.join(keys, ["admission_id", "patient_id"], "left_anti")
    others = (
        t.care_orders.select("admission_id", "order_id")
        .join(missing.select("admission_id"), "admission_id", "left_semi")
        .groupBy("admission_id").agg(F.count_distinct("order_id").alias("n_other_orders"))
    )
    return missing.join(others, "admission_id", "left").select(
        "admission_id", "station", "discharge_date", F.coalesce("n_other_orders", F.lit(0)).alias("n_other_orders")
    )


def next_admissions(index: DataFrame, visits: DataFrame, horizon_days: int) -> DataFrame:
    """For each index discharge, the same patient's earliest other admission
    admitted from the discharge day through ``horizon_days`` later (ties by
    the smaller admission number).

    No pairs are formed. Days are cut into buckets of ``horizon_days + 1``;
    an index row lives in its discharge day's bucket, and each candidate
    admission in its own bucket and the one before, so every candidate in
    reach shares a bucket with the index row. Within a (patient, bucket)
    window sorted by day, the first candidate at or after the index row is
    the answer; if that is the index admission itself, its successor is.
    """
    width = horizon_days + 1
    cand = visits.where(F.col("patient_id").isNotNull() & F.col("admit_date").isNotNull()).select(
        "patient_id", F.col("admission_id").alias("cid"), F.col("admit_date").alias("cday")
    )
    cbucket = F.floor(day_number("cday") / width)
    cand = cand.withColumn("b", cbucket).unionByName(cand.withColumn("b", cbucket - 1))
    cw = Window.partitionBy("patient_id", "b").orderBy("cday", "cid")
    cand = cand.select(
        "patient_id", "b",
        F.col("cday").alias("day"),
        F.lit(1).alias("kind"),
        F.col("cid").alias("id"),
        F.struct("cid", "cday", F.lead("cid").over(cw).alias("ncid"), F.lead("cday").over(cw).alias("ncday")).alias("cand"),
    )
    idx = index.select(
        "patient_id", F.floor(day_number("discharge_date") / width).alias("b"),
        F.col("discharge_date").alias("day"), F.lit(0).alias("kind"), F.col("admission_id").alias("id"),
        F.lit(None).cast(cand.schema["cand"].dataType).alias("cand"),
    )
    # Scanning in descending order, the candidate nearest at or after a row is
    # the last one seen so far: a running frame, linear in the partition size.
    desc = [F.col(c).desc() for c in ("day", "kind", "id")] + [F.col("cand.ncday").desc_nulls_first(), F.col("cand.ncid").desc_nulls_first()]
    w = Window.partitionBy("patient_id", "b").orderBy(*desc).rowsBetween(Window.unboundedPreceding, 0)
    found = idx.unionByName(cand).withColumn("first", F.last("cand", ignorenulls=True).over(w)).where(F.col("kind") == 0)
    own = F.col("first.cid") == F.col("id")
    rid = F.when(own, F.col("first.ncid")).otherwise(F.col("first.cid"))
    rday = F.when(own, F.col("first.ncday")).otherwise(F.col("first.cday"))
    in_reach = rday <= F.date_add("day", horizon_days)
    return found.select(
        F.col("id").alias("admission_id"),
        F.when(in_reach, rid).alias("readmission_id"),
        F.when(in_reach, F.datediff(rday, "day")).cast("int").alias("days_to_readmission"),
    )


def readmissions_within_30_days(spark: SparkSession, data_dir: str, horizon_days: int = 30, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each cohort discharge with the patient's next admission within 30 days."""
    t = tables(spark, data_dir)
    index = cohort(t.visits, t.routes, cfg).where(F.col("patient_id").isNotNull()).select(
        "admission_id", "patient_id", "report_name", "discharge_date"
    )
    nxt = next_admissions(index, t.visits, horizon_days)
    return index.join(nxt, "admission_id", "left").select(
        "admission_id", "patient_id", "report_name", "discharge_date", "readmission_id", "days_to_readmission"
    )


def repeat_discharge_patients(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Patients discharged in the cohort more than once, with the shortest
    gap between discharges. Days are counted per patient first, so the
    window per patient holds one row per discharge day."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).where(F.col("patient_id").isNotNull())
    days = c.groupBy("patient_id", "discharge_date").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("patient_id").orderBy("discharge_date")
    gaps = days.select(
        "patient_id", "discharge_date", "k",
        F.datediff("discharge_date", F.lag("discharge_date").over(w)).alias("gap"),
    )
    g = gaps.groupBy("patient_id").agg(
        F.sum("k").alias("n_discharges"),
        F.min("discharge_date").alias("first_discharge"),
        F.max("discharge_date").alias("last_discharge"),
        F.least(F.min("gap"), F.min(F.when(F.col("k") > 1, F.lit(0)))).alias("min_gap_days"),
    )
    return g.where(F.col("n_discharges") >= 2).select(
        "patient_id", F.col("n_discharges").cast("long"), "first_discharge", "last_discharge",
        F.col("min_gap_days").cast("int"),
    )


# ---------------------------------------------------------------- reference SQL

# Detail rows of every run date 2026-03-02 .. 2026-05-01 with their reports.
BACKFILL_ROUTED_SQL = """
WITH cohort AS (
  SELECT v.*, r.station AS st, r.report_name, r.recipients
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
  WHERE v.discharge_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'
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
SELECT DISTINCT CAST(j.discharge_date + 1 AS DATE) AS run_date, j.report_name, j.recipients, j.st AS station, j.bed,
  trim(j.service, ' ') AS service, j.patient_id,
  trim(p.first_name, ' ') AS first_name, trim(p.last_name, ' ') AS last_name, trim(d.doctor_name, ' ') AS attending,
  strftime(j.ts, '%Y-%m-%d') AS order_date, strftime(j.ts, '%H.%M.%S') AS order_time,
  CAST(j.discharge_date AS VARCHAR) AS discharge_date, replace(j.discharge_time, ':', '.') AS discharge_time,
  date_sub('minute', j.ts, j.dts) AS order_to_discharge_minutes, j.length_of_stay
FROM joined j
LEFT JOIN patients p ON j.patient_id = p.patient_id
LEFT JOIN doctors d ON j.doctor_id = d.doctor_id
"""

# Cohort visits of any day with their exact minutes.
COHORT_MINUTES_SQL = """
WITH cohort AS (
  SELECT v.*, r.station AS st, r.report_name
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
  WHERE v.discharge_date IS NOT NULL
    AND v.visit_status IN ('2', '3') AND v.care_type = 'I' AND starts_with(v.disposition, 'A')
),
latest AS (
  SELECT admission_id, patient_id, max(entered_ts) AS ts
  FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
    AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
  GROUP BY admission_id, patient_id
)
SELECT c.*, date_sub('minute', l.ts,
    CASE WHEN regexp_full_match(c.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(c.discharge_date AS VARCHAR) || ' ' || c.discharge_time, '%Y-%m-%d %H:%M:%S') END) AS minutes,
  CASE WHEN regexp_full_match(c.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(c.discharge_date AS VARCHAR) || ' ' || c.discharge_time, '%Y-%m-%d %H:%M:%S') END AS dts
FROM cohort c LEFT JOIN latest l ON c.admission_id = l.admission_id AND c.patient_id = l.patient_id
"""

ORDERS_AFTER_DISCHARGE_SQL = f"""
SELECT report_name, CAST(discharge_date AS DATE) AS discharge_date, count(*) AS n_rows,
  count(order_date) AS n_with_order,
  count(*) FILTER (WHERE try_strptime(order_date || ' ' || replace(order_time, '.', ':'), '%Y-%m-%d %H:%M:%S')
    > CASE WHEN regexp_full_match(discharge_time, '([01][0-9]|2[0-3])\\.[0-5][0-9]\\.[0-5][0-9]')
        THEN try_strptime(discharge_date || ' ' || replace(discharge_time, '.', ':'), '%Y-%m-%d %H:%M:%S') END)
    AS n_order_after_discharge
FROM ({BACKFILL_ROUTED_SQL}) GROUP BY ALL
"""

DISCHARGE_BEFORE_NOON_SHARE_SQL = f"""
SELECT report_name, discharge_date, count(*) AS n_discharges,
  count(*) FILTER (WHERE discharge_time < '12:00:00') AS n_before_noon,
  count(*) FILTER (WHERE discharge_time < '12:00:00') / count(*) AS share
FROM ({COHORT_MINUTES_SQL}) WHERE dts IS NOT NULL GROUP BY ALL
"""

DISCHARGE_HOUR_HISTOGRAM_SQL = f"""
SELECT report_name, CAST(hour(dts) AS INTEGER) AS hour, count(*) AS n_discharges,
  count(*) / sum(count(*)) OVER (PARTITION BY report_name) AS share
FROM ({COHORT_MINUTES_SQL}) WHERE dts IS NOT NULL GROUP BY report_name, hour(dts)
"""

DAILY_TURNAROUND_TREND_SQL = f"""
WITH d AS (
  SELECT report_name, CAST(discharge_date AS DATE) AS discharge_date, count(*) AS n_rows,
    sum(order_to_discharge_minutes) AS s, count(order_to_discharge_minutes) AS k
  FROM ({BACKFILL_ROUTED_SQL}) GROUP BY ALL
)
SELECT a.report_name, a.discharge_date, a.n_rows, a.s / nullif(a.k, 0) AS day_avg_minutes,
  (SELECT sum(b.s) / nullif(sum(b.k), 0) FROM d b WHERE b.report_name = a.report_name
     AND b.discharge_date BETWEEN a.discharge_date - 6 AND a.discharge_date) AS trailing_avg_minutes
FROM d a
"""

COHORT_COUNTS_ROLLUP_SQL = f"""
WITH c AS (SELECT report_name, trim(service, ' ') AS service, CAST(date_trunc('month', discharge_date) AS DATE) AS month,
  admission_id, patient_id FROM ({COHORT_MINUTES_SQL}))
SELECT 'detail' AS level, report_name, service, month, count(*) AS n_discharges, count(DISTINCT patient_id) AS n_patients
  FROM c GROUP BY report_name, service, month
UNION ALL SELECT 'report', report_name, NULL, month, count(*), count(DISTINCT patient_id) FROM c GROUP BY report_name, month
UNION ALL SELECT 'month', NULL, NULL, month, count(*), count(DISTINCT patient_id) FROM c GROUP BY month
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), count(DISTINCT patient_id) FROM c HAVING count(*) > 0
"""

TURNAROUND_PERCENTILES_SQL = f"""
WITH v AS (
  SELECT report_name, order_to_discharge_minutes AS m,
    row_number() OVER (PARTITION BY report_name ORDER BY order_to_discharge_minutes) AS rk,
    count(*) OVER (PARTITION BY report_name) AS n
  FROM ({BACKFILL_ROUTED_SQL}) WHERE order_to_discharge_minutes IS NOT NULL
)
SELECT report_name, max(n) AS n_values,
  min(m) FILTER (WHERE rk * 2 >= n) AS p50_minutes, min(m) FILTER (WHERE rk * 10 >= n * 9) AS p90_minutes,
  min(m) AS min_minutes, max(m) AS max_minutes
FROM v GROUP BY report_name
"""

DOCTOR_TURNAROUND_RANKING_SQL = f"""
WITH g AS (
  SELECT doctor_id, count(*) AS n_measured, avg(minutes) AS avg_minutes
  FROM ({COHORT_MINUTES_SQL}) WHERE doctor_id IS NOT NULL AND minutes IS NOT NULL
  GROUP BY doctor_id HAVING count(*) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY avg_minutes DESC, doctor_id) AS INTEGER) AS rank, doctor_id, n_measured, avg_minutes
FROM g ORDER BY avg_minutes DESC, doctor_id LIMIT 10
"""

SLOWEST_DISCHARGES_PER_REPORT_SQL = f"""
SELECT report_name, CAST(rank AS INTEGER) AS rank, admission_id, minutes FROM (
  SELECT report_name, admission_id, minutes,
    row_number() OVER (PARTITION BY report_name ORDER BY minutes DESC, admission_id) AS rank
  FROM ({COHORT_MINUTES_SQL}) WHERE minutes IS NOT NULL
) WHERE rank <= 5
"""

VISITS_WITHOUT_DISCHARGE_ORDER_SQL = f"""
WITH c AS ({COHORT_MINUTES_SQL}),
q AS (
  SELECT DISTINCT admission_id, patient_id FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
    AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
)
SELECT c.admission_id, c.st AS station, c.discharge_date,
  (SELECT count(DISTINCT o.order_id) FROM care_orders o WHERE o.admission_id = c.admission_id
     AND NOT (coalesce(rtrim(substr(upper(o.order_name), 1, 19), ' ') = 'DISCHARGE PATIENT', false)
              AND coalesce(rtrim(upper(o.order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2'), false)
              AND coalesce(o.patient_id = c.patient_id, false))) AS n_other_orders
FROM c LEFT JOIN q ON c.admission_id = q.admission_id AND c.patient_id = q.patient_id
WHERE q.admission_id IS NULL
"""

READMISSIONS_WITHIN_30_DAYS_SQL = f"""
WITH idx AS (SELECT admission_id, patient_id, report_name, discharge_date FROM ({COHORT_MINUTES_SQL})
  WHERE patient_id IS NOT NULL),
cand AS (
  SELECT i.admission_id, v.admission_id AS rid, v.admit_date,
    row_number() OVER (PARTITION BY i.admission_id ORDER BY v.admit_date, v.admission_id) AS rk
  FROM idx i JOIN visits v ON v.patient_id = i.patient_id AND v.admission_id <> i.admission_id
    AND v.admit_date BETWEEN i.discharge_date AND i.discharge_date + 30
)
SELECT i.admission_id, i.patient_id, i.report_name, i.discharge_date, c.rid AS readmission_id,
  CAST(c.admit_date - i.discharge_date AS INTEGER) AS days_to_readmission
FROM idx i LEFT JOIN cand c ON c.admission_id = i.admission_id AND c.rk = 1
"""

REPEAT_DISCHARGE_PATIENTS_SQL = f"""
WITH c AS (SELECT patient_id, discharge_date FROM ({COHORT_MINUTES_SQL}) WHERE patient_id IS NOT NULL),
g AS (SELECT patient_id, discharge_date,
  discharge_date - lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY discharge_date) AS gap FROM c)
SELECT patient_id, count(*) AS n_discharges, min(discharge_date) AS first_discharge, max(discharge_date) AS last_discharge,
  CAST(min(gap) AS INTEGER) AS min_gap_days
FROM g GROUP BY patient_id HAVING count(*) >= 2
"""

DISCHARGE_BACKFILL_SQL = f"""
SELECT run_date, station, bed, service, patient_id, first_name, last_name, attending, order_date, order_time,
  discharge_date, discharge_time, order_to_discharge_minutes, length_of_stay
FROM ({BACKFILL_ROUTED_SQL})
"""

DISCHARGE_SUMMARY_BACKFILL_SQL = f"""
WITH s AS (
  SELECT run_date, report_name, order_to_discharge_minutes AS m,
    CAST(epoch(try_strptime(order_date || ' ' || replace(order_time, '.', ':'), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS os,
    CASE WHEN regexp_full_match(discharge_time, '([01][0-9]|2[0-3])\\.[0-5][0-9]\\.[0-5][0-9]')
      THEN CAST(epoch(try_strptime(discharge_date || ' ' || replace(discharge_time, '.', ':'), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS ds
  FROM ({BACKFILL_ROUTED_SQL})
),
a AS (
  SELECT run_date, report_name, count(*) AS n_rows,
    CASE WHEN count(os) > 0 THEN floor(CAST(sum(os) AS DOUBLE) / count(os)) END AS om,
    CASE WHEN count(ds) > 0 THEN floor(CAST(sum(ds) AS DOUBLE) / count(ds)) END AS dm,
    round(avg(m), 2) AS avg_minutes
  FROM s GROUP BY run_date, report_name
)
SELECT run_date, report_name, n_rows,
  lpad(CAST(CAST(floor((om % 86400) / 3600) AS BIGINT) AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST(CAST(floor((om % 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0') AS avg_order_time,
  lpad(CAST(CAST(floor((dm % 86400) / 3600) AS BIGINT) AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST(CAST(floor((dm % 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0') AS avg_discharge_time,
  avg_minutes AS avg_order_to_discharge_minutes
FROM a
"""

TURNAROUND_BY_ORDER_HOUR_SQL = """
WITH c AS (
  SELECT v.*, r.report_name FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
  WHERE v.discharge_date IS NOT NULL AND v.visit_status IN ('2', '3') AND v.care_type = 'I'
    AND starts_with(v.disposition, 'A')
),
l AS (
  SELECT admission_id, patient_id, max(entered_ts) AS ts FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
    AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
  GROUP BY admission_id, patient_id
),
x AS (
  SELECT c.report_name, l.ts, date_sub('minute', l.ts,
    CASE WHEN regexp_full_match(c.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(c.discharge_date AS VARCHAR) || ' ' || c.discharge_time, '%Y-%m-%d %H:%M:%S') END) AS m
  FROM c JOIN l ON c.admission_id = l.admission_id AND c.patient_id = l.patient_id
),
v AS (
  SELECT report_name, CAST(hour(ts) AS INTEGER) AS order_hour, m,
    row_number() OVER (PARTITION BY report_name, hour(ts) ORDER BY m) AS rk,
    count(*) OVER (PARTITION BY report_name, hour(ts)) AS n
  FROM x WHERE m IS NOT NULL
)
SELECT report_name, order_hour, max(n) AS n_discharges,
  min(m) FILTER (WHERE rk * 2 >= n) AS p50_minutes, min(m) FILTER (WHERE rk * 10 >= n * 9) AS p90_minutes
FROM v GROUP BY report_name, order_hour
"""
