"""Feeds into the report: ingesting visits and orders, the visit change
feed, and counts of rule breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.operators import changes as ch
from turnaround.operators import quality as q
from turnaround.operators.cohort import cohort
from turnaround.operators.common import stable_folder
from turnaround.operators.orders import latest_entry
from turnaround.sources import deltas
from turnaround.sources.schemas import CARE_ORDERS, VISITS
from turnaround.sources.tables import tables

from pyspark.sql import types as T

VISIT_STATE_SCHEMA = T.StructType(
    VISITS.fields
    + [
        T.StructField("_event_ts", T.TimestampNTZType()),
        T.StructField("_event_kind", T.IntegerType()),
        T.StructField("_event_change", T.LongType()),
        T.StructField("_deleted", T.BooleanType()),
    ]
)


def write_checked(checked: DataFrame, path: str) -> None:
    """Store rows in one pass, the valid ones apart from those with a ``reason``."""
    checked.withColumn("valid", F.col("reason").isNull()).write.mode("overwrite").partitionBy("valid").parquet(path)


def read_checked(spark: SparkSession, root: str, schema: T.StructType, valid: bool = True, paths: list[str] | None = None) -> DataFrame:
    """The valid rows that :func:`write_checked` stored, or the quarantined ones
    with their ``reason``; ``paths`` lists folders in ``root``, by default all."""
    fields = schema.fields + [T.StructField("reason", T.StringType()), T.StructField("valid", T.BooleanType())]
    rows = spark.read.schema(T.StructType(fields)).option("basePath", root).parquet(*(paths or [root]))
    return rows.where(F.col("valid") == valid).select(*schema.names, *([] if valid else ["reason"]))


# ---------------------------------------------------------------- ingest

def ingest_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw visits with the declared schema, set invalid rows aside with
    the first rule they break, and store the valid rows with a combined
    discharge timestamp. Returns the stored valid rows."""
    root = out_dir or stable_folder(spark, "ingest_visits", data_dir)
    checked = q.check_visits(tables(spark, data_dir).visits)
    write_checked(checked, root)
    return read_checked(spark, root, checked.drop("reason").schema)


def read_orders(spark: SparkSession, root: str, valid: bool = True) -> DataFrame | None:
    """The order table (or its quarantine) from all finished loads."""
    loads = [f"{root}/load={n}" for n in deltas.committed(spark, root, "load")]
    return read_checked(spark, root, CARE_ORDERS, valid, loads) if loads else None


def ingest_care_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the order feed with the declared schema, drop redelivered
    copies, quarantine orders missing a time, name or status (with the first
    missing column as reason) and add the rest to the order table. Returns
    the order table.

    Each load is one pass over the feed into a folder of its own and holds
    only orders that no earlier load has, so a re-run adds nothing; a load
    stopped half-way doesn't count and is written anew."""
    root = out_dir or stable_folder(spark, "ingest_care_orders", data_dir)
    orders, loads = tables(spark, data_dir).care_orders, deltas.committed(spark, root, "load")
    if loads:
        known = spark.read.schema(CARE_ORDERS).parquet(*[f"{root}/load={n}" for n in loads]).select(F.col("order_id").alias("_known"))
        orders = orders.join(known, orders["order_id"].eqNullSafe(known["_known"]), "left_anti")
    write_checked(q.check_orders(orders.dropDuplicates(["order_id"])), f"{root}/load={max(loads, default=0) + 1}")
    return read_orders(spark, root)


# ---------------------------------------------------------------- change feed

def dedupe_visit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with redelivered copies removed (first arrival kept)."""
    return ch.first_arrivals(tables(spark, data_dir).visit_changes)


def merge_batch(spark: SparkSession, table: str, visits: DataFrame, changes: DataFrame, batch: int, compact_every: int = 50) -> tuple[DataFrame, DataFrame]:
    """Merge changes into the stored visit table as batch number ``batch``.

    The table starts as a copy of ``visits``. A batch reads the stored rows of
    the admissions it touches and writes those that it alters, tombstones of
    deleted admissions among them, so what it writes follows the batch and not
    the table. Changes that the table knows alter nothing. Every
    ``compact_every`` batches the table is folded into a new base. Returns the
    touched admissions' rows before the merge, and the rows written."""
    if not deltas.has_base(spark, table):
        deltas.write_base(ch.visit_state(visits), table, 0)
    changes = ch.first_arrivals(changes)
    touched = changes.select("admission_id").distinct()
    known = deltas.read_rows(spark, table, VISIT_STATE_SCHEMA, before=batch).join(touched, "admission_id", "left_semi")
    before = deltas.current(known, "admission_id")
    deltas.write_delta(ch.changed_rows(before, changes), table, batch)
    if compact_every and (batch + 1) % compact_every == 0:
        deltas.compact(spark, table, VISIT_STATE_SCHEMA, "admission_id", batch + 1)
    return before, spark.read.schema(VISIT_STATE_SCHEMA).parquet(deltas.delta_path(table, batch))


def read_visit_table(spark: SparkSession, table: str) -> DataFrame:
    """The current visits of a stored visit table."""
    return ch.visible(deltas.current_table(spark, table, VISIT_STATE_SCHEMA, "admission_id"))


def merge_visit_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the change feed into the stored visit table and return the
    current visits. A merge stopped half-way leaves the table as it was."""
    t = tables(spark, data_dir)
    table = out_dir or stable_folder(spark, "merge_visit_changes", data_dir)
    merge_batch(spark, table, t.visits, t.visit_changes, deltas.next_batch(spark, table))
    return read_visit_table(spark, table)


def visit_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of each admission with validity intervals."""
    return ch.version_history(ch.first_arrivals(tables(spark, data_dir).visit_changes))


def late_visit_changes(spark: SparkSession, data_dir: str, max_delay_hours: float = 24) -> DataFrame:
    """Changes that arrived more than ``max_delay_hours`` after they happened."""
    return ch.late_changes(ch.first_arrivals(tables(spark, data_dir).visit_changes), max_delay_hours)


# ---------------------------------------------------------------- rule breaks

def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data rule, per table, with the table's row count."""
    t = tables(spark, data_dir)
    return q.visit_rule_counts(t.visits, t.patients, t.doctors, t.routes).unionByName(
        q.order_rule_counts(t.care_orders, t.visits)
    )


def unknown_reference_counts(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per discharge day: cohort visits whose patient, doctor or qualifying
    discharge order cannot be found."""
    t = tables(spark, data_dir)
    c = cohort(t.visits, t.routes, cfg).select("admission_id", "patient_id", "doctor_id", "discharge_date")
    c = q.flag_known(c, t.patients, "patient_id", "_p")
    c = q.flag_known(c, t.doctors, "doctor_id", "_d")
    orders = latest_entry(t.care_orders, cfg).select("admission_id", "patient_id", F.lit(True).alias("_o"))
    c = c.join(orders, ["admission_id", "patient_id"], "left")
    miss = lambda flag: F.sum(F.when(F.col(flag).isNull() | ~F.col(flag), 1).otherwise(0)).cast("long")
    return c.groupBy("discharge_date").agg(
        F.count(F.lit(1)).alias("n_visits"), miss("_p").alias("no_patient"), miss("_d").alias("no_doctor"),
        miss("_o").alias("no_order"),
    )


# ---------------------------------------------------------------- reference SQL

_VALID_CLOCK = "regexp_full_match(discharge_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"

INGEST_VISITS_SQL = f"""
SELECT *, CASE WHEN {_VALID_CLOCK}
    THEN try_strptime(CAST(discharge_date AS VARCHAR) || ' ' || discharge_time, '%Y-%m-%d %H:%M:%S') END AS discharge_ts
FROM visits
WHERE NOT (discharge_time IS NOT NULL AND NOT {_VALID_CLOCK})
  AND NOT (discharge_time IS NOT NULL AND discharge_date IS NULL)
  AND NOT coalesce(discharge_date < admit_date, false)
"""

INGEST_CARE_ORDERS_SQL = """
SELECT DISTINCT * FROM care_orders
WHERE entered_ts IS NOT NULL AND order_name IS NOT NULL AND order_status IS NOT NULL
"""

# First arrival of each change number; ties in arrival broken by the other
# columns in order, nulls first.
DEDUPE_VISIT_CHANGES_SQL = """
SELECT change_id, admission_id, op, change_ts, received_ts, patient_id, station, bed, service, doctor_id,
  admit_date, discharge_date, discharge_time, length_of_stay, visit_status, care_type, disposition
FROM visit_changes
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_ts, admission_id NULLS FIRST, op NULLS FIRST,
  change_ts NULLS FIRST, patient_id NULLS FIRST, station NULLS FIRST, bed NULLS FIRST, service NULLS FIRST,
  doctor_id NULLS FIRST, admit_date NULLS FIRST, discharge_date NULLS FIRST, discharge_time NULLS FIRST,
  length_of_stay NULLS FIRST, visit_status NULLS FIRST, care_type NULLS FIRST, disposition NULLS FIRST) = 1
"""

MERGE_VISIT_CHANGES_SQL = f"""
WITH c AS ({DEDUPE_VISIT_CHANGES_SQL}),
events AS (
  SELECT admission_id, patient_id, station, bed, service, doctor_id, admit_date, discharge_date, discharge_time,
    length_of_stay, visit_status, care_type, disposition, updated_ts, updated_ts AS ts, 0 AS kind,
    CAST(NULL AS BIGINT) AS cid, 'B' AS op
  FROM visits
  UNION ALL
  SELECT admission_id, patient_id, station, bed, service, doctor_id, admit_date, discharge_date, discharge_time,
    length_of_stay, visit_status, care_type, disposition, change_ts, change_ts, 1, change_id, op
  FROM c
),
latest AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY ts DESC, kind DESC, cid DESC NULLS LAST) = 1
)
SELECT admission_id, patient_id, station, bed, service, doctor_id, admit_date, discharge_date, discharge_time,
  length_of_stay, visit_status, care_type, disposition, updated_ts
FROM latest WHERE op <> 'D'
"""

VISIT_VERSION_HISTORY_SQL = f"""
WITH c AS ({DEDUPE_VISIT_CHANGES_SQL})
SELECT admission_id, change_id, op,
  CAST(row_number() OVER (PARTITION BY admission_id ORDER BY change_ts, change_id) AS INTEGER) AS version,
  change_ts AS valid_from,
  lead(change_ts) OVER (PARTITION BY admission_id ORDER BY change_ts, change_id) AS valid_to,
  (lead(change_ts) OVER (PARTITION BY admission_id ORDER BY change_ts, change_id) IS NULL AND op <> 'D') AS is_current
FROM c
"""

LATE_VISIT_CHANGES_SQL = f"""
WITH c AS ({DEDUPE_VISIT_CHANGES_SQL})
SELECT change_id, admission_id, change_ts, received_ts, date_sub('minute', change_ts, received_ts) AS delay_minutes
FROM c WHERE received_ts - change_ts > INTERVAL 24 HOUR
"""

VALIDATION_REPORT_SQL = f"""
SELECT 'visits' AS table_name, r.rule, r.failing, (SELECT count(*) FROM visits) AS total
FROM (
  SELECT 'bad_discharge_time' AS rule, count(*) FILTER (WHERE discharge_time IS NOT NULL AND NOT {_VALID_CLOCK}) AS failing FROM visits
  UNION ALL SELECT 'discharge_before_admit', count(*) FILTER (WHERE discharge_date < admit_date) FROM visits
  UNION ALL SELECT 'stay_mismatch', count(*) FILTER (WHERE length_of_stay <> discharge_date - admit_date) FROM visits
  UNION ALL SELECT 'unknown_patient', count(*) FILTER (WHERE patient_id IS NOT NULL
    AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) FROM visits
  UNION ALL SELECT 'unknown_doctor', count(*) FILTER (WHERE doctor_id IS NOT NULL
    AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)) FROM visits
  UNION ALL SELECT 'unrouted_station', count(*) FILTER (WHERE station IS NOT NULL
    AND trim(station, ' ') NOT IN (SELECT station FROM routes)) FROM visits
) r
UNION ALL
SELECT 'care_orders', r.rule, r.failing, (SELECT count(*) FROM care_orders)
FROM (
  SELECT 'repeated_row' AS rule, count(*) - count(DISTINCT order_id) AS failing FROM care_orders
  UNION ALL SELECT 'null_entered_ts', count(*) FILTER (WHERE entered_ts IS NULL) FROM care_orders
  UNION ALL SELECT 'unknown_admission', count(*) FILTER (WHERE admission_id NOT IN (SELECT admission_id FROM visits))
    FROM care_orders
) r
"""

UNKNOWN_REFERENCE_COUNTS_SQL = """
WITH c AS (
  SELECT v.* FROM visits v JOIN routes r ON trim(v.station, ' ') = r.station
  WHERE v.discharge_date IS NOT NULL AND v.visit_status IN ('2', '3') AND v.care_type = 'I'
    AND starts_with(v.disposition, 'A')
),
o AS (
  SELECT DISTINCT admission_id, patient_id FROM care_orders
  WHERE rtrim(substr(upper(order_name), 1, 19), ' ') = 'DISCHARGE PATIENT'
    AND rtrim(upper(order_status), ' ') IN ('AUC1', 'AUC3', 'COMP', 'AUA2')
)
SELECT c.discharge_date, count(*) AS n_visits,
  count(*) FILTER (WHERE p.patient_id IS NULL) AS no_patient,
  count(*) FILTER (WHERE d.doctor_id IS NULL) AS no_doctor,
  count(*) FILTER (WHERE o.admission_id IS NULL) AS no_order
FROM c
LEFT JOIN patients p ON c.patient_id = p.patient_id
LEFT JOIN doctors d ON c.doctor_id = d.doctor_id
LEFT JOIN o ON c.admission_id = o.admission_id AND c.patient_id = o.patient_id
GROUP BY c.discharge_date
"""
