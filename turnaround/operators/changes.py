"""The visit change feed: de-duplication, merging, versions and lateness.

A change carries an operation (``I`` insert, ``U`` update, ``D`` delete),
the time it happened at the source and the time it arrived, and the full
new visit row. Redelivered copies repeat the change number with a later
arrival time; changes may arrive late and out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.operators.positions import with_position
from turnaround.functions.clock import epoch_micros, truncating_div
from turnaround.sources.schemas import VISIT_BODY_COLUMNS, VISIT_CHANGES

CHANGE_COLUMNS = [f.name for f in VISIT_CHANGES.fields]
VISIT_COLUMNS = ["admission_id", *VISIT_BODY_COLUMNS, "updated_ts"]


def first_arrivals(changes: DataFrame) -> DataFrame:
    """One row per change number: the copy that arrived first (ties broken by
    the remaining columns, so the choice is deterministic). ``min_by`` is
    aggregated partially on the map side."""
    others = [c for c in CHANGE_COLUMNS if c not in ("change_id", "received_ts")]
    order = F.struct(F.col("received_ts"), *[F.col(c) for c in others])
    row = F.struct(*[F.col(c) for c in CHANGE_COLUMNS])
    picked = changes.groupBy("change_id").agg(F.min_by(row, order).alias("r"))
    return picked.select(*[F.col("r")[c].alias(c) for c in CHANGE_COLUMNS])


# Stored visit state: the visible columns plus the event that produced each
# row, so later merges can compare against it; deleted admissions are kept
# as tombstones, so an older update arriving later cannot bring them back.
STATE_EXTRA = ["_event_ts", "_event_kind", "_event_change", "_deleted"]


def visit_state(visits: DataFrame) -> DataFrame:
    """Initial state from a visit table: every row is an event at its
    ``updated_ts`` that loses ties to changes (kind 0)."""
    return visits.select(
        *VISIT_COLUMNS,
        F.col("updated_ts").alias("_event_ts"),
        F.lit(0).alias("_event_kind"),
        F.lit(None).cast("long").alias("_event_change"),
        F.lit(False).alias("_deleted"),
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Changes as state rows (kind 1); a delete becomes a tombstone."""
    return changes.select(
        "admission_id",
        *VISIT_BODY_COLUMNS,
        F.col("change_ts").alias("updated_ts"),
        F.col("change_ts").alias("_event_ts"),
        F.lit(1).alias("_event_kind"),
        F.col("change_id").alias("_event_change"),
        (F.col("op") == "D").alias("_deleted"),
    )


def _latest_events(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Per admission the latest event by (time, kind, change number); of equal
    ones that of the state (``_known``). The ``max_by`` aggregates partially
    before the shuffle, so an admission with very many changes is no hot spot."""
    events = state.withColumn("_known", F.lit(True)).unionByName(change_events(changes).withColumn("_known", F.lit(False)))
    order = F.struct("_event_ts", "_event_kind", F.coalesce("_event_change", F.lit(-(2**62))), "_known")
    row = F.struct(*[F.col(c) for c in (*VISIT_COLUMNS, *STATE_EXTRA, "_known")])
    return events.groupBy("admission_id").agg(F.max_by(row, order).alias("r")).select("r.*")


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to a state. Commutative and idempotent, so neither the
    order of arrival nor repeated changes matter."""
    return _latest_events(state, changes).drop("_known")


def changed_rows(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of :func:`merge_state` that differ from those of the state:
    none for changes that it knows or that are older than what it holds."""
    return _latest_events(state, changes).where(~F.col("_known")).drop("_known")


def visible(state: DataFrame) -> DataFrame:
    """Current visits: the state without tombstones or bookkeeping."""
    return state.where(~F.col("_deleted")).select(*VISIT_COLUMNS)


def version_history(changes: DataFrame) -> DataFrame:
    """One row per change with its version number and validity interval.

    Versions are positions within the admission over range partitions, so an
    admission with very many changes spans several tasks; each version's end
    is the next version's start, found by a join on (admission, version)
    whose keys spread a hot admission as well."""
    order = [F.col("change_ts").asc_nulls_last(), F.col("change_id").asc_nulls_last()]
    v = with_position(changes.select("admission_id", "change_id", "op", "change_ts"), order, "version", "admission_id")
    nxt = v.select(
        F.col("admission_id").alias("_next_admission"),
        (F.col("version") - 1).alias("_prev_version"),
        F.col("change_ts").alias("valid_to"),
    )
    cond = v["admission_id"].eqNullSafe(nxt["_next_admission"]) & (v["version"] == nxt["_prev_version"])
    j = v.join(nxt, cond, "left")
    return j.select(
        "admission_id", "change_id", "op", "version",
        F.col("change_ts").alias("valid_from"),
        "valid_to",
        (F.col("_prev_version").isNull() & (F.col("op") != "D")).alias("is_current"),
    )


def delay_minutes(received="received_ts", happened="change_ts") -> Column:
    return truncating_div(epoch_micros(received) - epoch_micros(happened), 60_000_000)


def late_changes(changes: DataFrame, max_delay_hours: float) -> DataFrame:
    """Changes whose arrival trails their source time by more than the bound."""
    gap = epoch_micros("received_ts") - epoch_micros("change_ts")
    return changes.where(gap > F.lit(int(max_delay_hours * 3600 * 1_000_000))).select(
        "change_id", "admission_id", "change_ts", "received_ts", delay_minutes().alias("delay_minutes")
    )
