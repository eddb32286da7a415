"""Did every ward get its report? Reports compared with the log of their messages,
and the messages that have to be sent again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.text import trim_blanks
from turnaround.operators.cohort import as_date
from turnaround.operators.common import stable_folder, stored
from turnaround.operators.detail import range_detail
from turnaround.operators.render import report_bodies
from turnaround.operators.routing import address, report_addresses
from turnaround.plans.discharge import DEFAULT_FIRST_RUN, DEFAULT_LAST_RUN, OUTBOX_COLUMNS, backfill_rows, read_outbox
from turnaround.sources.sinks import day_range, replace_partitions
from turnaround.sources.tables import tables


def same_address(text) -> Column:
    """What two spellings of a mail address have in common."""
    return F.lower(trim_blanks(text))


def deliveries(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Per run date and report in the message log: whether the message was stored, and
    how many of the report's addresses it was sent to at least once."""
    wanted = report_addresses(routes).select("report_name", same_address("address").alias("_address"), F.lit(True).alias("_wanted")).distinct()
    sent = log.withColumn("_address", F.when(F.col("event") == "SENT", same_address("recipient")))
    return sent.join(wanted, ["report_name", "_address"], "left").groupBy("run_date", "report_name").agg(
        F.bool_or(F.coalesce(F.col("event") == "STORED", F.lit(False))).alias("stored"),
        F.count_distinct(F.when(F.col("_wanted"), F.col("_address"))).alias("n_reached"))


def report_delivery_audit(spark: SparkSession, data_dir: str, first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN,
                          cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per run date and report that has rows or messages: its rows, whether it was
    produced and stored, its addresses and how many of them were reached. ``confirmed``
    means that a produced report was stored and reached every address.

    Reports without messages and messages without a report both show up."""
    t = tables(spark, data_dir)
    rows = backfill_rows(spark, data_dir, first_run, last_run, cfg).groupBy("run_date", "report_name").agg(F.count("*").alias("n_rows"))
    log = t.message_log.where(F.col("run_date").between(F.lit(as_date(first_run)), F.lit(as_date(last_run))))
    addresses = report_addresses(t.routes).groupBy("report_name").agg(F.count_distinct(same_address("address")).alias("n_addresses"))
    both = rows.join(deliveries(log, t.routes), ["run_date", "report_name"], "full").join(addresses, "report_name", "left")
    none = {"n_rows": 0, "stored": False, "n_addresses": 0, "n_reached": 0}
    both = both.fillna(none).withColumn("produced", F.col("n_rows") > 0)
    reached = (F.col("n_addresses") > 0) & (F.col("n_reached") == F.col("n_addresses"))
    return both.select("run_date", "report_name", "n_rows", "produced", "stored", "n_addresses", "n_reached",
                       (F.col("produced") & F.col("stored") & reached).alias("confirmed"))


def still_owed(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """The messages of an outbox that haven't reached all their addresses, each for
    those that it hasn't. An address that a message lists twice gets it once."""
    sent = log.where(F.col("event") == "SENT").groupBy("run_date", "report_name").agg(F.collect_set(same_address("recipient")).alias("_reached"))
    listed = F.transform(F.split("recipients", ";"), trim_blanks)
    known = F.transform("_listed", same_address)
    owed = F.filter("_listed", lambda address, i: (address != "") & ~F.array_contains("_done", same_address(address)) & (
        F.array_position(known, same_address(address)) == i + 1))
    rows = outbox.join(sent, ["run_date", "report_name"], "left").withColumns(
        {"_listed": listed, "_done": F.coalesce("_reached", F.array().cast("array<string>"))}).withColumn("_owed", owed)
    return rows.where(F.size("_owed") > 0).withColumn("recipients", F.array_join("_owed", ";")).select(*outbox.columns)


def outbox_resend(spark: SparkSession, data_dir: str, first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN, out_dir: str | None = None,
                  cfg: ReportConfig = DEFAULT) -> DataFrame:
    """After failed or stopped deliveries, the report messages still owed, stored by
    run date. Another run replaces them, and leaves none once all were delivered."""
    t, days = tables(spark, data_dir), day_range(first_run, last_run)
    table = out_dir or stable_folder(spark, "outbox_resend", data_dir)
    detail = range_detail(t, first_run, last_run, cfg)
    bodies = report_bodies(detail, by=("run_date", "report_name", "recipients"), cfg=cfg)
    outbox = address(bodies, None, cfg, run_date_col="run_date").select(*OUTBOX_COLUMNS)
    log = t.message_log.where(F.col("run_date").between(F.lit(days[0]), F.lit(days[-1])))
    replace_partitions(stored(still_owed(outbox, log), "outbox"), table, "run_date", days)
    return read_outbox(spark, table).where(F.col("run_date").between(F.lit(days[0]), F.lit(days[-1])))


# ---------------------------------------------------------------- reference SQL

def _audit_sql() -> str:
    from turnaround.plans.analysis import DISCHARGE_SUMMARY_BACKFILL_SQL

    return f"""
WITH s AS ({DISCHARGE_SUMMARY_BACKFILL_SQL}),
l AS (SELECT * FROM message_log WHERE run_date BETWEEN DATE '2026-03-02' AND DATE '2026-05-01'),
a AS (
  SELECT DISTINCT report_name, lower(trim(x, ' ')) AS address FROM (SELECT report_name, unnest(string_split(recipients, ';')) AS x FROM routes)
  WHERE trim(x, ' ') <> ''
),
k AS (SELECT run_date, report_name FROM s UNION SELECT run_date, report_name FROM l),
f AS (
  SELECT k.run_date, k.report_name, coalesce((SELECT n_rows FROM s WHERE s.run_date = k.run_date AND s.report_name = k.report_name), 0) AS n_rows,
    EXISTS (SELECT 1 FROM l WHERE l.run_date = k.run_date AND l.report_name = k.report_name AND event = 'STORED') AS stored,
    (SELECT count(*) FROM a WHERE a.report_name = k.report_name) AS n_addresses,
    (SELECT count(*) FROM a WHERE a.report_name = k.report_name AND EXISTS (
      SELECT 1 FROM l WHERE l.run_date = k.run_date AND l.report_name = k.report_name AND event = 'SENT' AND lower(trim(recipient, ' ')) = a.address)) AS n_reached
  FROM k
)
SELECT run_date, report_name, n_rows, n_rows > 0 AS produced, stored, n_addresses, n_reached,
  n_rows > 0 AND stored AND n_addresses > 0 AND n_reached = n_addresses AS confirmed FROM f
"""


REPORT_DELIVERY_AUDIT_SQL = _audit_sql()


def _resend_sql() -> str:
    from turnaround.plans.analysis import BACKFILL_ROUTED_SQL
    from turnaround.plans.discharge import bodies_sql

    return f"""
WITH m AS (
  SELECT run_date, report_name, body, 'discharge-audit@example.org;' || recipients AS recipients FROM ({bodies_sql(BACKFILL_ROUTED_SQL, ("run_date", "report_name"))})
),
a AS (
  SELECT run_date, report_name, unnest(string_split(recipients, ';')) AS x, generate_subscripts(string_split(recipients, ';'), 1) AS i FROM m
),
owed AS (
  SELECT run_date, report_name, trim(x, ' ') AS x, i FROM a
  WHERE trim(x, ' ') <> '' AND NOT EXISTS (SELECT 1 FROM message_log l WHERE l.run_date = a.run_date AND l.report_name = a.report_name
    AND event = 'SENT' AND lower(trim(recipient, ' ')) = lower(trim(a.x, ' ')))
  QUALIFY row_number() OVER (PARTITION BY run_date, report_name, lower(trim(x, ' ')) ORDER BY i) = 1
)
SELECT m.run_date, m.report_name, 'Discharge Reports <reports@example.org>' AS sender, string_agg(o.x, ';' ORDER BY o.i) AS recipients,
  m.report_name || ' - ' || CAST(m.run_date AS VARCHAR) AS subject, m.body, 'text/html;charset=utf-8' AS content_type
FROM m JOIN owed o ON m.run_date = o.run_date AND m.report_name = o.report_name GROUP BY ALL
"""


OUTBOX_RESEND_SQL = _resend_sql()
