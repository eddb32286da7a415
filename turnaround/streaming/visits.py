"""Streaming visit changes: upsert into the stored visit table, a late-change monitor and the daily outbox kept
current as changes arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.config import DEFAULT, ReportConfig
from turnaround.functions.clock import epoch_micros
from turnaround.operators import changes as ch
from turnaround.operators.cohort import as_date
from turnaround.operators.common import fresh_folder, stored
from turnaround.operators.detail import range_detail
from turnaround.operators.render import report_bodies
from turnaround.operators.routing import address
from turnaround.plans.discharge import DEFAULT_FIRST_RUN, DEFAULT_LAST_RUN, OUTBOX_COLUMNS, read_outbox
from turnaround.plans.feeds import VISIT_STATE_SCHEMA, merge_batch, read_visit_table
from turnaround.sources import deltas
from turnaround.sources.schemas import VISIT_CHANGES
from turnaround.sources.sinks import day_range, replace_partitions
from turnaround.sources.tables import tables
from turnaround.streaming.common import read_epochs, run_to_end, start, table_stream, write_epoch


class _Tables:
    """The tables of a data folder with the visit table replaced."""

    def __init__(self, base, visits: DataFrame):
        self._base, self.visits = base, visits

    def __getattr__(self, name):
        return getattr(self._base, name)


def start_visit_upsert(spark: SparkSession, changes: DataFrame, visits: DataFrame, table: str, checkpoint: str, on_merge=None,
                       compact_every: int = 50, **trigger):
    """Merge each batch of changes into the stored visit table.

    The merge takes the latest change of each admission whatever came first,
    so late and redelivered changes need no state of their own. A replay after
    a stop rewrites the batch's own rows. ``on_merge(before, written, epoch)``
    runs after each merge with the rows of :func:`merge_batch`."""

    def sink(batch: DataFrame, epoch: int) -> None:
        before, written = merge_batch(spark, table, visits, batch, epoch, compact_every)
        if on_merge is not None:
            on_merge(before, written, epoch)

    return start(changes.writeStream.foreachBatch(sink), checkpoint, **trigger)


def visits_discharged(spark: SparkSession, table: str, dates: list) -> DataFrame:
    """The current visits discharged on some days, found without merging the
    whole table: rows dated on those days name the candidate admissions, whose
    newest rows are then checked."""
    rows = deltas.read_rows(spark, table, VISIT_STATE_SCHEMA)
    found = rows.where(F.col("discharge_date").isin(dates)).select("admission_id").distinct()
    newest = deltas.current(rows.join(found, "admission_id", "left_semi"), "admission_id")
    return ch.visible(newest.where(F.col("discharge_date").isin(dates)))


def stream_visit_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Apply the change feed to the visit table as a stream; returns the
    current visits."""
    out = out_dir or fresh_folder(spark, "stream_visit_upsert")
    t = tables(spark, data_dir)
    q = start_visit_upsert(spark, table_stream(spark, data_dir, "visit_changes", source), t.visits, f"{out}/visits", f"{out}/_checkpoint")
    run_to_end(q)
    return read_visit_table(spark, f"{out}/visits")


# ---------------------------------------------------------------- late changes

ARRIVALS = T.StructType([VISIT_CHANGES[c] for c in ("change_id", "received_ts", "change_ts")])


def _first_arrivals(arrivals: DataFrame) -> DataFrame:
    first = arrivals.groupBy("change_id").agg(F.min(F.struct("received_ts", "change_ts")).alias("first"))
    return first.select("change_id", "first.*")


def start_late_monitor(spark: SparkSession, changes: DataFrame, out_dir: str, **trigger):
    """Store when each change of a batch first arrived."""

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(_first_arrivals(batch), f"{out_dir}/arrivals", epoch)

    return start(changes.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", **trigger)


def read_late_monitor(spark: SparkSession, out_dir: str, max_delay_hours: float = 24) -> DataFrame:
    """Per arrival day, the changes that first arrived then and how many of them
    trail their source time by more than ``max_delay_hours``. A copy that
    arrived earlier counts even if a later batch brought it."""
    firsts = _first_arrivals(read_epochs(spark, f"{out_dir}/arrivals", ARRIVALS))
    late = (epoch_micros("received_ts") - epoch_micros("change_ts")) > F.lit(int(max_delay_hours * 3600 * 1_000_000))
    return firsts.groupBy(F.col("received_ts").cast("date").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_if(late).alias("n_late"))


def stream_late_change_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Changes first received per day and how many of them were late."""
    out = out_dir or fresh_folder(spark, "stream_late_change_monitor")
    run_to_end(start_late_monitor(spark, table_stream(spark, data_dir, "visit_changes", source), out))
    return read_late_monitor(spark, out)


# ---------------------------------------------------------------- daily outbox

def outbox_for_days(t, days: list, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Outbox rows of several run dates at once (one message per run date
    and report)."""
    detail = range_detail(t, min(days), max(days), cfg).where(F.col("run_date").isin(days))
    bodies = report_bodies(detail, by=("run_date", "report_name", "recipients"), cfg=cfg)
    return address(bodies, None, cfg, run_date_col="run_date").select(*OUTBOX_COLUMNS)


def start_daily_outbox(
    spark: SparkSession, data_dir: str, changes: DataFrame, out_dir: str,
    first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN, cfg: ReportConfig = DEFAULT, **trigger,
):
    """Keep the stored outbox of every run date in range equal to the
    report computed on the current visits. After each merge, only the run
    dates whose discharges changed (old or new discharge day) are
    recomputed, and their partitions replaced; the first batch, or its replay
    after a stop, computes all of them."""
    base = tables(spark, data_dir)
    all_days = day_range(first_run, last_run)
    lo, hi = as_date(first_run), as_date(last_run)

    def on_merge(before: DataFrame, written: DataFrame, epoch: int) -> None:
        if epoch == 0:
            days = all_days
        else:
            old = before.join(written, "admission_id", "left_semi").select("discharge_date")
            new = written.select("discharge_date")
            dates = old.unionByName(new).where(F.col("discharge_date").isNotNull()).select(
                F.date_add("discharge_date", 1).alias("d")
            ).where(F.col("d").between(F.lit(lo), F.lit(hi))).distinct()
            days = sorted(r.d for r in dates.collect())
        if not days:
            return
        t = _Tables(base, visits_discharged(spark, f"{out_dir}/visits", [d - dt.timedelta(days=1) for d in days]))
        outbox = stored(outbox_for_days(t, days, cfg), "outbox")
        replace_partitions(outbox, f"{out_dir}/outbox", "run_date", days)

    return start_visit_upsert(
        spark, changes, base.visits, f"{out_dir}/visits", f"{out_dir}/_checkpoint", on_merge=on_merge, **trigger
    )


def stream_daily_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """The outbox of every run date of the period, kept current from the
    streaming change feed; returns the stored messages."""
    out = out_dir or fresh_folder(spark, "stream_daily_outbox")
    run_to_end(start_daily_outbox(spark, data_dir, table_stream(spark, data_dir, "visit_changes", source), out))
    return read_outbox(spark, f"{out}/outbox")


# ---------------------------------------------------------------- reference SQL

STREAM_LATE_CHANGE_MONITOR_SQL = """
WITH c AS (
  SELECT * FROM visit_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_ts) = 1
)
SELECT CAST(received_ts AS DATE) AS received_date, count(*) AS n_changes,
  count(*) FILTER (WHERE received_ts - change_ts > INTERVAL 24 HOUR) AS n_late
FROM c GROUP BY 1
"""

def _daily_outbox_sql() -> str:
    from turnaround.plans.analysis import BACKFILL_ROUTED_SQL
    from turnaround.plans.discharge import bodies_sql
    from turnaround.plans.feeds import MERGE_VISIT_CHANGES_SQL

    merged_detail = BACKFILL_ROUTED_SQL.replace("FROM visits v", f"FROM ({MERGE_VISIT_CHANGES_SQL}) v")
    return f"""
SELECT run_date, report_name, 'Discharge Reports <reports@example.org>' AS sender,
  'discharge-audit@example.org;' || recipients AS recipients, report_name || ' - ' || CAST(run_date AS VARCHAR) AS subject,
  body, 'text/html;charset=utf-8' AS content_type
FROM ({bodies_sql(merged_detail, ("run_date", "report_name"))})
"""


# Every run date's outbox computed on the visits after the whole change feed.
STREAM_DAILY_OUTBOX_SQL = _daily_outbox_sql()
