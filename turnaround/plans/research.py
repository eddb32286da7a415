"""Turnaround data that can leave the hospital."""

from __future__ import annotations

import secrets
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.text import col_of
from turnaround.plans.analysis import cohort_minutes
from turnaround.sources.tables import tables


def keyed_hash(value, secret: str) -> Column:
    """HMAC-SHA256 of a text as 64 hexadecimal digits. Without the secret, a value
    can't be found by hashing all possible ones."""
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, col_of(value).cast("binary")), 256))), 256)


def completed_years(birth, day) -> Column:
    """Birthdays until ``day``. Who was born on 29 February has theirs on 1 March in
    other years. Null if the birth is later."""
    b, d = col_of(birth), col_of(day)
    before = F.month(d) * 100 + F.dayofmonth(d) < F.month(b) * 100 + F.dayofmonth(b)
    return F.when(b <= d, F.year(d) - F.year(b) - before.cast("int"))


def deidentified_turnaround(spark: SparkSession, data_dir: str, k: int = 5, secret: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Report, month, age group and minutes from order to discharge of cohort visits,
    with a key in place of the patient.

    Visits are left out if fewer than ``k`` patients share their report, month and
    age group. Keys depend on ``secret``: releases with the same one can be linked.
    Without one, each run draws its own and forgets it."""
    t = tables(spark, data_dir)
    years = completed_years("birth_date", "discharge_date")
    age = F.when(years < 18, "0-17").when(years < 65, "18-64").when(years >= 65, "65+")
    rows = cohort_minutes(spark, data_dir, cfg).where(F.col("patient_id").isNotNull()).join(t.patients.select("patient_id", "birth_date"), "patient_id", "left")
    rows = rows.select(keyed_hash("patient_id", secret or secrets.token_hex(32)).alias("patient_key"), "report_name",
                       F.trunc("discharge_date", "month").alias("month"), age.alias("age_group"), "minutes")
    group = ["report_name", "month", "age_group"]
    large = rows.groupBy(*group).agg(F.count_distinct("patient_key").alias("n")).where(F.col("n") >= k).select(*[F.col(c).alias("_" + c) for c in group])
    same = [rows[c].eqNullSafe(large["_" + c]) for c in group]
    return rows.join(large, same, "left_semi")


# ---------------------------------------------------------------- reference SQL

# The rows with their patient_id, which the job replaces by a key.
IDENTIFIED_TURNAROUND_SQL = """
WITH o AS (
  SELECT admission_id, patient_id, max(entered_ts) AS ts FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT' AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
  GROUP BY ALL
),
v AS (
  SELECT v.patient_id, r.report_name, date_trunc('month', v.discharge_date)::DATE AS month,
    date_sub('year', p.birth_date, v.discharge_date) - CASE WHEN month(p.birth_date) = 2 AND day(p.birth_date) = 29 AND month(v.discharge_date) = 2
      AND day(v.discharge_date) = 28 AND date_sub('year', p.birth_date, v.discharge_date) > date_sub('year', p.birth_date, v.discharge_date - 1) THEN 1 ELSE 0 END AS years,
    p.birth_date <= v.discharge_date AS born,
    date_sub('minute', o.ts, CASE WHEN regexp_full_match(v.discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(CAST(v.discharge_date AS VARCHAR) || ' ' || v.discharge_time, '%Y-%m-%d %H:%M:%S') END) AS minutes
  FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station LEFT JOIN patients p ON v.patient_id = p.patient_id
  LEFT JOIN o ON v.admission_id = o.admission_id AND v.patient_id = o.patient_id
  WHERE v.patient_id IS NOT NULL AND v.discharge_date IS NOT NULL AND v.visit_status IN ('2', '3') AND v.care_type = 'I' AND starts_with(v.disposition, 'A')
),
g AS (SELECT *, CASE WHEN born THEN CASE WHEN years < 18 THEN '0-17' WHEN years < 65 THEN '18-64' ELSE '65+' END END AS age_group FROM v)
SELECT patient_id, report_name, month, age_group, minutes FROM g
WHERE (SELECT count(DISTINCT patient_id) FROM g h WHERE h.report_name = g.report_name AND h.month = g.month AND h.age_group IS NOT DISTINCT FROM g.age_group) >= 5
"""
