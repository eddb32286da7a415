"""Patients who wait between their discharge order and leaving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import elapsed_minutes
from turnaround.functions.text import trim_blanks
from turnaround.operators.cohort import alive_test, cohort, qualifying_codes_test, routed
from turnaround.operators.common import join_spread, stored
from turnaround.operators.detail import discharge_timestamp
from turnaround.operators.enrich import with_patient_doctor
from turnaround.operators.orders import VISIT_KEYS, latest_entry, qualifying_orders, reduce_to
from turnaround.sources.tables import tables

DEFAULT_AS_OF = "2026-04-20 12:00:00"
DEFAULT_CURVE_AS_OF = "2026-05-01 00:00:00"


def not_gone(moment: Column) -> Column:
    """Whether a patient is still there at a moment. One who left that day at an
    unknown time counts as gone."""
    day, leaves = moment.cast("date"), F.col("discharge_date")
    return F.coalesce(leaves.isNull() | (leaves > day) | ((leaves == day) & (discharge_timestamp() > moment)), F.lit(False))


def admitted_by(moment: Column, cfg: ReportConfig = DEFAULT) -> Column:
    """Whether a visit is an inpatient's who was admitted by the day of a moment."""
    return F.col("care_type").isin(list(cfg.care_types)) & (F.col("admit_date") <= moment.cast("date"))


def awaiting_discharge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each ward's inpatients who had a discharge order at ``as_of`` but hadn't left,
    with the minutes since the latest order by then.

    Orders and discharges after that moment change nothing, so an earlier moment
    gives again what was seen then."""
    t, moment = tables(spark, data_dir), F.lit(str(as_of)).cast("timestamp_ntz")
    columns = ["admission_id", "report_name", "station", "bed", "patient_id", "doctor_id"]
    there = stored(routed(t.visits.where(admitted_by(moment, cfg) & not_gone(moment)), t.routes).select(*columns), "present")
    latest = latest_entry(t.care_orders.where(F.col("entered_ts") <= moment), cfg, visits=there)
    rows = with_patient_doctor(there.join(latest, ["admission_id", "patient_id"]), t.patients, t.doctors)
    return rows.select("admission_id", "report_name", "station", "bed", "patient_id", "first_name", "last_name", "attending",
                       F.col("latest_entered_ts").alias("order_ts"), elapsed_minutes("latest_entered_ts", moment).alias("waiting_minutes"))


def waits(t, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort visits of any day that ended after their latest discharge order, with
    both moments and the minutes between them."""
    columns = ["admission_id", "patient_id", "report_name", "discharge_ts"]
    visits = stored(cohort(t.visits, t.routes, cfg).withColumn("discharge_ts", discharge_timestamp()).select(*columns), "cohort")
    found = visits.join(latest_entry(t.care_orders, cfg, visits=visits), ["admission_id", "patient_id"])
    found = found.where(F.col("discharge_ts") > F.col("latest_entered_ts"))
    return found.select("admission_id", "report_name", "latest_entered_ts", "discharge_ts", elapsed_minutes("latest_entered_ts", "discharge_ts").alias("minutes"))


def orders_holding_up_discharge(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report and order name: orders entered while patients waited to leave, the
    waits that had one, their share of all waits, and the mean minutes of the waits
    with and without one.

    An admission can hold a large part of all orders, so these stay where they are
    and its wait goes to them. Orders are then counted per wait before anything else."""
    t = tables(spark, data_dir)
    waiting = stored(waits(t, cfg), "waits")
    orders = t.care_orders.select("admission_id", "order_id", "order_name", "entered_ts")
    inside = join_spread(orders, waiting, ["admission_id"]).where(
        (F.col("entered_ts") > F.col("latest_entered_ts")) & (F.col("entered_ts") <= F.col("discharge_ts")))
    inside = inside.withColumn("order_name", F.upper(trim_blanks("order_name"))).dropDuplicates(["order_id"])
    per_wait = inside.groupBy("report_name", "order_name", "admission_id").agg(F.count("*").alias("n"), F.first("minutes").alias("minutes"))
    named = per_wait.groupBy("report_name", "order_name").agg(
        F.sum("n").alias("n_orders"), F.count("*").alias("n_discharges"), F.sum("minutes").alias("_minutes"))
    every = waiting.groupBy("report_name").agg(F.count("*").alias("_all"), F.sum("minutes").alias("_total"))
    others = F.nullif(F.col("_all") - F.col("n_discharges"), F.lit(0))
    return named.join(every, "report_name").select(
        "report_name", "order_name", "n_orders", "n_discharges", (F.col("n_discharges") / F.col("_all")).alias("share"),
        (F.col("_minutes") / F.col("n_discharges")).alias("avg_minutes"), ((F.col("_total") - F.col("_minutes")) / others).alias("avg_minutes_without"))


def discharge_comment_words(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Words in the comments on discharge orders: the cohort visits that have one,
    their share, and the mean minutes to leaving of the visits with and without it.

    A visit counts once for a word however often its comments have it."""
    t = tables(spark, data_dir)
    visits = stored(cohort(t.visits, t.routes, cfg).withColumn("discharge_ts", discharge_timestamp()).select(*VISIT_KEYS, "discharge_ts"), "cohort")
    minutes = elapsed_minutes("latest_entered_ts", "discharge_ts").alias("minutes")
    timed = stored(visits.join(latest_entry(t.care_orders, cfg, visits=visits), VISIT_KEYS).select(*VISIT_KEYS, minutes).where("minutes is not null"), "waits")
    comments = reduce_to(qualifying_orders(t.care_orders, cfg).where(F.col("order_comment").isNotNull()), timed)
    words = F.explode(F.regexp_extract_all(F.lower("order_comment"), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)))
    found = comments.select(*VISIT_KEYS, words.alias("word")).distinct().join(timed, VISIT_KEYS)
    named = found.groupBy("word").agg(F.count("*").alias("n_discharges"), F.sum("minutes").alias("_minutes"))
    every = timed.agg(F.count("*").alias("_all"), F.sum("minutes").alias("_total"))
    others = F.nullif(F.col("_all") - F.col("n_discharges"), F.lit(0))
    return named.join(F.broadcast(every)).select(  # one row
        "word", "n_discharges", (F.col("n_discharges") / F.col("_all")).alias("share"),
        (F.col("_minutes") / F.col("n_discharges")).alias("avg_minutes"), ((F.col("_total") - F.col("_minutes")) / others).alias("avg_minutes_without"))


def discharge_wait_curve(spark: SparkSession, data_dir: str, as_of=DEFAULT_CURVE_AS_OF, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per report, the share of patients still waiting so many minutes after their
    discharge order, by the product-limit estimate.

    Averages over discharges leave out the patients who are still there, who tend to
    wait longest. Here they count as waiting up to ``as_of``, and so do those who left
    in a way that the report doesn't cover, up to then. The windows hold one row for
    each length of a wait."""
    t, moment = tables(spark, data_dir), F.lit(str(as_of)).cast("timestamp_ntz")
    left = ~not_gone(moment) & qualifying_codes_test(cfg) & alive_test(cfg)
    end = F.when(not_gone(moment), moment).otherwise(discharge_timestamp())
    visits = routed(t.visits.where(admitted_by(moment, cfg)), t.routes).select(*VISIT_KEYS, "report_name", end.alias("end"), F.coalesce(left, F.lit(False)).alias("left"))
    visits = stored(visits.where(F.col("end").isNotNull()), "visits")
    latest = latest_entry(t.care_orders.where(F.col("entered_ts") <= moment), cfg, visits=visits)
    ended = visits.join(latest, VISIT_KEYS).where(F.col("end") >= F.col("latest_entered_ts"))
    counts = ended.groupBy("report_name", elapsed_minutes("latest_entered_ts", "end").alias("minutes")).agg(
        F.count("*").alias("n"), F.count_if("left").alias("n_discharged"))
    report = Window.partitionBy("report_name")
    still = counts.withColumn("n_waiting", F.sum("n").over(report.orderBy(F.col("minutes").desc()))).where("n_discharged > 0")
    stay = F.product(1 - F.col("n_discharged") / F.col("n_waiting")).over(report.orderBy("minutes"))
    return still.select("report_name", "minutes", "n_waiting", "n_discharged", stay.alias("share_waiting"))


# ---------------------------------------------------------------- reference SQL

_QUALIFYING = """rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
    AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')"""
_DISCHARGE_TS = """CASE WHEN regexp_full_match(v.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_strptime(CAST(v.discharge_date AS VARCHAR) || ' ' || v.discharge_time, '%Y-%m-%d %H:%M:%S') END"""

AWAITING_DISCHARGE_SQL = f"""
WITH o AS (
  SELECT admission_id, patient_id, max(entered_ts) AS order_ts FROM care_orders
  WHERE {_QUALIFYING} AND entered_ts <= TIMESTAMP '2026-04-20 12:00:00' GROUP BY ALL
)
SELECT v.admission_id, r.report_name, r.station, v.bed, v.patient_id, trim(p.first_name, ' ') AS first_name, trim(p.last_name, ' ') AS last_name,
  trim(d.doctor_name, ' ') AS attending, o.order_ts, date_sub('minute', o.order_ts, TIMESTAMP '2026-04-20 12:00:00') AS waiting_minutes
FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
JOIN o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
LEFT JOIN patients p ON v.patient_id = p.patient_id LEFT JOIN doctors d ON v.doctor_id = d.doctor_id
WHERE v.care_type = 'I' AND v.admit_date <= DATE '2026-04-20' AND (v.discharge_date IS NULL OR v.discharge_date > DATE '2026-04-20'
  OR v.discharge_date = DATE '2026-04-20' AND {_DISCHARGE_TS} > TIMESTAMP '2026-04-20 12:00:00')
"""

ORDERS_HOLDING_UP_DISCHARGE_SQL = f"""
WITH o AS (
  SELECT admission_id, patient_id, max(entered_ts) AS ts FROM care_orders WHERE {_QUALIFYING} GROUP BY ALL
),
w AS (
  SELECT v.admission_id, r.report_name, o.ts, {_DISCHARGE_TS} AS dts
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station JOIN o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
  WHERE v.discharge_date IS NOT NULL AND v.visit_status IN ('2', '3') AND v.care_type = 'I' AND starts_with(v.disposition, 'A')
),
waits AS (SELECT *, date_sub('minute', ts, dts) AS minutes FROM w WHERE dts > ts),
names AS (
  SELECT DISTINCT w.report_name, w.admission_id, w.minutes, upper(trim(c.order_name, ' ')) AS order_name, c.order_id
  FROM waits w JOIN care_orders c ON c.admission_id = w.admission_id AND c.entered_ts > w.ts AND c.entered_ts <= w.dts
),
groups AS (SELECT report_name, order_name, count(DISTINCT order_id) AS n_orders FROM names GROUP BY ALL)
SELECT g.report_name, g.order_name, g.n_orders, count(*) FILTER (WHERE has) AS n_discharges, count(*) FILTER (WHERE has) / count(*) AS share,
  avg(minutes) FILTER (WHERE has) AS avg_minutes, avg(minutes) FILTER (WHERE NOT has) AS avg_minutes_without
FROM (
  SELECT g.*, w.minutes, EXISTS (SELECT 1 FROM names n WHERE n.admission_id = w.admission_id AND n.order_name IS NOT DISTINCT FROM g.order_name) AS has
  FROM groups g JOIN waits w ON g.report_name = w.report_name
) g GROUP BY ALL
"""

DISCHARGE_COMMENT_WORDS_SQL = f"""
WITH q AS (SELECT * FROM care_orders WHERE {_QUALIFYING}),
o AS (SELECT admission_id, patient_id, max(entered_ts) AS ts FROM q GROUP BY ALL),
w AS (
  SELECT v.admission_id, v.patient_id, date_sub('minute', o.ts, {_DISCHARGE_TS}) AS minutes
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station JOIN o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
  WHERE v.discharge_date IS NOT NULL AND v.visit_status IN ('2', '3') AND v.care_type = 'I' AND starts_with(v.disposition, 'A')
),
waits AS (SELECT * FROM w WHERE minutes IS NOT NULL),
words AS (
  SELECT DISTINCT w.admission_id, w.minutes, unnest(regexp_extract_all(lower(q.order_comment), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS word
  FROM waits w JOIN q ON w.admission_id = q.admission_id AND w.patient_id = q.patient_id
)
SELECT word, count(*) AS n_discharges, count(*) / (SELECT count(*) FROM waits) AS share, avg(minutes) AS avg_minutes,
  ((SELECT sum(minutes) FROM waits) - sum(minutes)) / nullif((SELECT count(*) FROM waits) - count(*), 0) AS avg_minutes_without
FROM words GROUP BY word
"""

DISCHARGE_WAIT_CURVE_SQL = f"""
WITH o AS (
  SELECT admission_id, patient_id, max(entered_ts) AS ts FROM care_orders WHERE {_QUALIFYING} AND entered_ts <= TIMESTAMP '2026-05-01' GROUP BY ALL
),
v AS (
  SELECT v.*, r.report_name, o.ts, {_DISCHARGE_TS} AS dts, v.discharge_date IS NULL OR v.discharge_date > DATE '2026-05-01'
    OR (v.discharge_date = DATE '2026-05-01' AND coalesce({_DISCHARGE_TS} > TIMESTAMP '2026-05-01', false)) AS there
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station JOIN o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
  WHERE v.care_type = 'I' AND v.admit_date <= DATE '2026-05-01'
),
e AS (
  SELECT report_name, ts, CASE WHEN there THEN TIMESTAMP '2026-05-01' ELSE dts END AS ended,
    coalesce(NOT there AND visit_status IN ('2', '3') AND starts_with(disposition, 'A'), false) AS gone FROM v
),
w AS (SELECT report_name, date_sub('minute', ts, ended) AS minutes, gone FROM e WHERE ended >= ts),
c AS (
  SELECT d.report_name, d.minutes, (SELECT count(*) FROM w WHERE w.report_name = d.report_name AND w.minutes >= d.minutes) AS n_waiting, d.n_discharged
  FROM (SELECT report_name, minutes, count(*) AS n_discharged FROM w WHERE gone GROUP BY ALL) d
)
SELECT *, product(1 - n_discharged / n_waiting) OVER (PARTITION BY report_name ORDER BY minutes) AS share_waiting FROM c
"""
